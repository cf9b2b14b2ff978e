"""Calculator outcome counts kept current while requests stream in.

A stateful stream: requests are deduplicated on ``request_id`` in the state
store (a request id seen in an earlier micro-batch is dropped), evaluated with
the batch rules and counted per ``(op, status)``.  The aggregate is tiny, so
every micro-batch writes the whole current table (complete mode) under its
batch id, in a new attempt folder; the reader takes the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seqgrid.plans.calculator import evaluate
from seqgrid.plans.output import attempt_dir, latest_attempts
from seqgrid.sources.tables import read_stream


def start_live_calc_audit(spark: SparkSession, source: str, ops: DataFrame, path: str, checkpoint: str,
                          files_per_trigger: int | None = None) -> StreamingQuery:
    requests = read_stream(spark, source, "calc_requests", files_per_trigger).dropDuplicates(["request_id"])
    status, result = evaluate(F.col("a"), F.col("b"), F.col("op"))
    counts = requests.select("op", status.alias("status"), result.alias("result")).groupBy("op", "status").agg(
        F.count(F.lit(1)).alias("n"), F.min("result").alias("min_result"), F.max("result").alias("max_result"))
    names = ops.select("op", "name")
    base = path.rstrip("/")

    def publish(batch: DataFrame, batch_id: int) -> None:
        out = batch.join(names, "op", "left").select("op", "name", "status", "n", "min_result", "max_result")
        out.write.mode("errorifexists").parquet(attempt_dir(f"{base}/batch={batch_id}"))

    return (counts.writeStream.outputMode("complete").foreachBatch(publish)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_audit(spark: SparkSession, path: str) -> DataFrame:
    """The latest published audit table."""
    allb = spark.read.parquet(path)
    last = allb.agg(F.max("batch").alias("batch"))
    return latest_attempts(allb.join(last, "batch", "left_semi"))
