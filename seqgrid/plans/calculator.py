"""Jobs over the four-operation calculator's requests.

Codes: 1 add, 2 subtract, 3 multiply, 4 true division.  Every outcome is a
``CASE`` over the ``try_`` arithmetic, so overflow and division by zero are
statuses instead of errors or wrapped values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqgrid.plans.output import emit
from seqgrid.sources.tables import read


def evaluate(a: Column, b: Column, op: Column) -> tuple[Column, Column]:
    """(status, result) of one coded calculation."""
    exact = (F.when(op == 1, F.try_add(a, b))
             .when(op == 2, F.try_subtract(a, b))
             .when(op == 3, F.try_multiply(a, b)))
    status = (F.when(op.isNull() | ~op.between(1, 4), F.lit("invalid_op"))
              .when(a.isNull() | b.isNull(), F.lit("missing_operand"))
              .when((op == 4) & (b == 0), F.lit("divide_by_zero"))
              .when((op != 4) & exact.isNull(), F.lit("overflow"))
              .otherwise(F.lit("ok")))
    value = F.when(op == 4, a.cast("double") / b.cast("double")).otherwise(exact.cast("double"))
    return status, F.when(status == "ok", value)


def results(requests: DataFrame) -> DataFrame:
    """``request_id, a, b, op, status, result``, one row per request id."""
    status, result = evaluate(F.col("a"), F.col("b"), F.col("op"))
    return (requests.dropDuplicates(["request_id"])
            .select("request_id", "a", "b", "op", status.alias("status"), result.alias("result")))


def audit(evaluated: DataFrame, ops: DataFrame) -> DataFrame:
    """Outcome counts and result ranges per (op, status), named from ``ops``.

    The aggregate is tiny (codes x statuses), so the name lookup joins after
    aggregating and never touches the request rows.
    """
    counts = evaluated.groupBy("op", "status").agg(
        F.count(F.lit(1)).alias("n"), F.min("result").alias("min_result"), F.max("result").alias("max_result"))
    return (counts.join(ops.select("op", "name"), "op", "left")
            .select("op", "name", "status", "n", "min_result", "max_result"))


def calculator_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and exact result of every calculator request."""
    out = results(read(spark, data_dir, "calc_requests"))
    return emit(spark, "calculator_results", {"results": out}, main="results")


def arithmetic_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality report: requests per operation and status, with result ranges."""
    return audit(results(read(spark, data_dir, "calc_requests")), read(spark, data_dir, "calc_ops"))
