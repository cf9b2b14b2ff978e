"""Jobs over the array exercises' console submissions.

Each submission's text holds a length and then the values.  ``array_values``
parses the raw table into the long value table ``(sub_id, program, pos,
value)`` plus a quarantine of submissions that carry no array; every report
below starts from it.  Rows repeated under one ``sub_id`` are copies and count
once; a resubmission under a new ``sub_id`` is a separate submission.

Per-submission reports group by ``sub_id``: one submission's values came from
one text row, so those groups are bounded and plain windows are safe.
Program-wide and global figures use plans that stay exact and balanced when
one group holds the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqgrid.operators import sequences as seq
from seqgrid.operators.spread import attach, global_positions
from seqgrid.operators.stats import describe, rank_values, value_counts_by
from seqgrid.plans.output import emit
from seqgrid.sources.merged import MergedTable
from seqgrid.sources.records import read_sequences, read_shapes
from seqgrid.sources.tables import read

MAX_POWER = 4
# Stored reports are cut into this many parts by submission.
SUBMISSION_PARTS = 16


def array_values(spark: SparkSession, data_dir: str, program: str | None = None) -> tuple[DataFrame, DataFrame]:
    """``(values, quarantine)`` of the array submissions, optionally of one program.

    The program filter is pushed into the Parquet scan before parsing.
    """
    subs = read(spark, data_dir, "array_submissions")
    if program is not None:
        subs = subs.where(F.col("program") == program)
    subs = subs.dropDuplicates(["sub_id"])
    return read_sequences(subs, "sub_id", "body", keep=["program"])


def _non_null(values: DataFrame) -> DataFrame:
    return values.where(F.col("value").isNotNull())


def array_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every array submission into ordered values and quarantine the rest."""
    values, quarantine = array_values(spark, data_dir)
    return emit(spark, "array_ingest",
                {"values": values.select("sub_id", "program", "pos", "value"), "quarantine": quarantine},
                main="values")


def stats_report(values: DataFrame) -> DataFrame:
    """Count, mean, exact median and sample deviation per submission."""
    return describe(values, "value", ["sub_id"], bounded=True)


def array_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every accepted 'stats' submission."""
    values, quarantine = array_values(spark, data_dir, "stats")
    return emit(spark, "array_stats_report",
                {"report": stats_report(values), "quarantine": quarantine}, main="report")


def array_frequency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of every 'frequency' submission with counts and first position."""
    values, quarantine = array_values(spark, data_dir, "frequency")
    report = seq.value_counts(values, "value", "pos", ["sub_id"])
    return emit(spark, "array_frequency_report", {"report": report, "quarantine": quarantine}, main="report")


def array_reverse_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 'reverse' submission as one line of its values, last first."""
    values, quarantine = array_values(spark, data_dir, "reverse")
    lines = seq.to_lines(values, "value", [-F.col("pos")], ["sub_id"])
    return emit(spark, "array_reverse_export", {"lines_table": lines, "quarantine": quarantine},
                main="lines_table", lines={"lines": (lines, "line")})


def array_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each value of each 'duplicates' submission, the other positions holding it."""
    values, quarantine = array_values(spark, data_dir, "duplicates")
    report = seq.duplicate_counts(values, "value", ["sub_id"]).select("sub_id", "pos", "value", "duplicates")
    return emit(spark, "array_duplicate_report", {"report": report, "quarantine": quarantine}, main="report")


def array_parity_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Even and odd values of each 'parity' submission in reverse input order."""
    values, quarantine = array_values(spark, data_dir, "parity")
    split = seq.parity_split(values, "value", ["pos"], ["sub_id"])
    lines = seq.to_lines(split, "value", [F.col("out_pos")], ["sub_id", "parity"])
    return emit(spark, "array_parity_export", {"report": split, "quarantine": quarantine}, main="report",
                lines={"lines": (lines.orderBy("sub_id", "parity"), "line")})


def sort_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of every accepted submission in ascending order."""
    values, _ = array_values(spark, data_dir)
    return seq.sort_values(values, "value", ["pos"], ["sub_id"])


def power_sums(spark: SparkSession, data_dir: str, max_p: int = MAX_POWER) -> DataFrame:
    """Exact sums of value^p, p = 1..max_p, per accepted submission."""
    values, _ = array_values(spark, data_dir)
    return power_sum_table(values, "value", ["sub_id"], max_p)


def power_sum_table(df: DataFrame, col: str, by: list[str], max_p: int) -> DataFrame:
    """``by, p, n, total``: Σ value^p exactly, NULL when a term or the total
    leaves signed 64 bits.

    All powers are summed in one aggregation pass (decimal sums, so a running
    sum may leave 64 bits as long as the total fits) and then unpivoted.
    """
    if max_p < 1:
        raise ValueError("max_p must be at least 1")
    v = F.col(col)
    terms = [v]
    for _ in range(1, max_p):
        terms.append(F.try_multiply(terms[-1], v))
    aggs = [F.count(F.lit(1)).alias("n")]
    for p, t in enumerate(terms, start=1):
        aggs.append(F.sum(t.cast("decimal(38,0)")).alias(f"s{p}"))
        aggs.append(F.count(t).alias(f"c{p}"))
    sums = df.where(v.isNotNull()).groupBy(*by).agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(p).alias("p"), F.col(f"s{p}").alias("s"), F.col(f"c{p}").alias("c"))
        for p in range(1, max_p + 1)]))
    out = sums.select(*by, "n", rows.alias("_r"))
    total = F.when(F.col("_r.c") == F.col("n"), F.col("_r.s").try_cast("bigint"))
    return out.select(*by, F.col("_r.p").alias("p"), "n", total.alias("total"))


def value_stats_by_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, exact median, deviation and extremes of all values per program."""
    values, _ = array_values(spark, data_dir)
    out = describe(values, "value", ["program"], extremes=True, distinct_of="sub_id")
    return out.withColumnRenamed("groups", "submissions")


def global_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count, mean, median and deviation of every array value as one group."""
    values, _ = array_values(spark, data_dir)
    return describe(values, "value", [])


def value_counts_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each distinct value over all submissions."""
    values, _ = array_values(spark, data_dir)
    return (_non_null(values).groupBy("value").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("sub_id").alias("submissions"),
        F.min("sub_id").alias("first_sub_id")))


def global_duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every value position, how many other positions anywhere hold the same value.

    A few values are held by a large share of all rows, so the counts are
    aggregated and joined back, with the rows of these values spread.
    """
    values, _ = array_values(spark, data_dir)
    return (seq.duplicate_counts(values, "value", [], name="others", bounded_groups=False)
            .select("sub_id", "pos", "value", "others"))


def sequence_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions per program and declared length, with NULL values and rejections."""
    subs = read(spark, data_dir, "array_submissions").dropDuplicates(["sub_id"])
    shapes, quarantine = read_shapes(subs, "sub_id", "body", ["length"], keep=["program"])
    accepted = shapes.groupBy("program", "length").agg(
        F.count(F.lit(1)).alias("submissions"), F.sum("nulls").alias("null_values"))
    rejected = quarantine.groupBy("program").agg(F.count(F.lit(1)).alias("submissions")).select(
        "program", F.lit(None).cast("bigint").alias("length"), "submissions",
        F.lit(0).cast("bigint").alias("null_values"))
    return accepted.unionByName(rejected)


def submission_resubmits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of accepted submissions with the same program and parsed values.

    Each submission's values are folded into one canonical text (its own
    bounded group) and submissions are grouped by program, length and the
    SHA-256 of that text, so a shuffle key is 32 bytes however long the
    submission.
    """
    values, _ = array_values(spark, data_dir)
    subs = read(spark, data_dir, "array_submissions").dropDuplicates(["sub_id"]).select("sub_id", "submitted_at")
    lines = seq.to_lines(values, "value", [F.col("pos")], ["sub_id", "program"])
    keyed = lines.select("sub_id", "program", "n", F.sha2("line", 256).alias("digest")).join(subs, "sub_id", "inner")
    groups = keyed.groupBy("program", "n", "digest").agg(
        F.min("sub_id").alias("first_sub_id"),
        F.count(F.lit(1)).alias("copies"),
        F.min("submitted_at").alias("first_at"),
        F.max("submitted_at").alias("last_at"))
    return groups.where(F.col("copies") >= 2).select(
        "first_sub_id", "program", F.col("n").alias("length"), "copies", "first_at", "last_at")


def global_value_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every array value's place and rank in the ascending order of all values of all submissions.

    Equal values follow their submission and position, and share a rank.
    """
    values = _non_null(array_values(spark, data_dir)[0]).select("sub_id", "pos", "value")
    placed = global_positions(values, [F.col("value"), F.col("sub_id"), F.col("pos")])
    first = placed.groupBy("value").agg((F.min("out_pos") + 1).alias("rank"), F.count(F.lit(1)).alias("n"))
    return attach(placed, first, ["value"], "n").drop("n")


QUANTILE_LEVELS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
HEAVY_SHARE = 0.01


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of all values per program, each an actual value of the program.

    Level q is answered by the exact k-th smallest value, k = ceil(q n) - 1,
    located by the bit-refinement rank search: exact (so well inside one
    percent of rank), never a value that is not in the data (a sketch works
    in doubles and can return one), and balanced however many values a
    program holds.
    """
    counts = value_counts_by(array_values(spark, data_dir)[0], "value", ["program"])
    totals = counts.groupBy("program").agg(F.sum("_c").cast("bigint").alias("n"))
    levels = F.explode(F.array(*[F.lit(q) for q in QUANTILE_LEVELS]))
    targets = totals.select("program", "n", levels.alias("which"))
    k = F.greatest(F.least(F.ceil(F.col("which") * F.col("n")) - 1, F.col("n") - 1), F.lit(0))
    targets = targets.withColumn("k", k.cast("bigint"))
    found = rank_values(counts, ["program"], targets.select("program", "which", "k"))
    out = found.join(totals, "program", "inner")
    return out.select("program", F.col("which").cast("double").alias("q"), "n", "value")


def approx_top_values(spark: SparkSession, data_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Values holding at least ``share`` of all values, with their counts.

    Counts are exact (a map-side combined count per value), which is within
    any allowed estimate error; the total is a one-row aggregate joined to
    every value on a constant key, a broadcast of one row.
    """
    values = _non_null(array_values(spark, data_dir)[0])
    counts = values.groupBy("value").agg(F.count(F.lit(1)).alias("n_est")).withColumn("_k", F.lit(0))
    total = values.agg(F.count(F.lit(1)).alias("_N")).withColumn("_k", F.lit(0))
    out = counts.join(F.broadcast(total), "_k").where(F.col("n_est") >= F.col("_N") * share)
    return out.select("value", "n_est", (F.col("n_est") / F.col("_N")).alias("share"))


class StatsReportStore:
    """The 'stats' report kept current over batches of raw submissions.

    Reports and rejections merge into tables of their own by submission.  A
    submission id is one submission however often it arrives (its rows are
    copies), and a batch that runs again changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str):
        part = F.pmod(F.xxhash64("sub_id"), F.lit(SUBMISSION_PARTS)).cast("string")
        self.reports = MergedTable(spark, f"{path.rstrip('/')}/report", self._one_report, part)
        self.rejected = MergedTable(spark, f"{path.rstrip('/')}/quarantine", lambda rows: rows.dropDuplicates(["sub_id"]), part)

    @staticmethod
    def _one_report(rows: DataFrame) -> DataFrame:
        one = rows.groupBy("sub_id").agg(F.min(F.struct("n", "mean", "median", "stddev")).alias("r"))
        return one.select("sub_id", "r.n", "r.mean", "r.median", "r.stddev")

    def apply(self, batch: DataFrame, batch_id: str | int) -> None:
        values, quarantine = read_sequences(batch.dropDuplicates(["sub_id"]), "sub_id", "body", keep=["program"])
        self.reports.add(stats_report(values.where(F.col("program") == "stats")), batch_id)
        self.rejected.add(quarantine, batch_id)

    def report(self) -> DataFrame:
        return self.reports.read()

    def quarantine(self) -> DataFrame:
        return self.rejected.read()
