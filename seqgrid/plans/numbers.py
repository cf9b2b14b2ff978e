"""Jobs over numbers typed into the single-integer exercises.

``number_values`` parses the raw entries (a base and an exponent for the
'power' program) and every check below is a column expression over the parsed
value, evaluated in one narrow pass.  Profiles aggregate all bit positions or
digit sums in a single map-side-combined aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqgrid.functions import integers as I
from seqgrid.plans.output import emit
from seqgrid.sources.tables import read

PROFILE_BITS = 63


def parse_entries(entries: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``entry_id, program, *keep, ok, value, exponent, reason`` for raw number entries."""
    tok = I.tokens(F.col("raw"))
    first, second = I.parse_int(F.get(tok, 0)), I.parse_int(F.get(tok, 1))
    is_power = F.col("program") == "power"
    reason = (F.when(F.col("raw").isNull(), F.lit("null_raw"))
              .when(F.size(tok) == 0, F.lit("blank_raw"))
              .when(first.isNull(), F.lit("bad_value"))
              .when(is_power & (F.size(tok) < 2), F.lit("missing_exponent"))
              .when(is_power & second.isNull(), F.lit("bad_exponent")))
    ok = reason.isNull()
    return entries.select(
        "entry_id", "program", *(keep or []), ok.alias("ok"),
        F.when(ok, first).alias("value"),
        F.when(ok & is_power, second).alias("exponent"),
        reason.alias("reason"))


def number_values(spark: SparkSession, data_dir: str, program: str | None = None) -> DataFrame:
    entries = read(spark, data_dir, "number_entries")
    if program is not None:
        entries = entries.where(F.col("program") == program)
    return parse_entries(entries)


def _accepted(spark: SparkSession, data_dir: str, program: str | None = None) -> DataFrame:
    return number_values(spark, data_dir, program).where(F.col("ok"))


def number_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every entry; entries holding no number also go to quarantine."""
    parsed = number_values(spark, data_dir)
    return emit(spark, "number_ingest", {
        "parsed": parsed.select("entry_id", "program", "ok", "value", "exponent"),
        "quarantine": parsed.where(~F.col("ok")).select("entry_id", "program", "reason"),
    }, main="parsed")


def binary_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The binary form of every accepted 'binary' entry (no digits for negatives)."""
    v = F.col("value")
    out = _accepted(spark, data_dir, "binary").select("entry_id", "value", I.binary_digits(v).alias("binary"))
    out = out.withColumn("digits", F.length("binary"))
    return emit(spark, "binary_strings", {"results": out}, main="results")


def even_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return _accepted(spark, data_dir, "even").select("entry_id", "value", I.parity(F.col("value")).alias("parity"))


def perfect_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return _accepted(spark, data_dir, "perfect").select(
        "entry_id", "value", I.is_perfect(F.col("value")).alias("is_perfect"))


def strong_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return _accepted(spark, data_dir, "strong").select(
        "entry_id", "value", I.is_strong(F.col("value")).alias("is_strong"))


def fibonacci_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return _accepted(spark, data_dir, "fibonacci").select(
        "entry_id", F.col("value").alias("n"), I.fibonacci(F.col("value")).alias("fib"))


def digit_sum_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return _accepted(spark, data_dir, "digit_sum").select(
        "entry_id", "value", I.digit_sum(F.col("value")).alias("digit_sum"))


def power_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact base^exponent of every accepted 'power' entry, with a status."""
    rows = _accepted(spark, data_dir, "power")
    status, result = I.exact_power(F.col("value"), F.col("exponent"))
    return rows.select("entry_id", F.col("value").alias("base"), "exponent",
                       status.alias("status"), result.alias("result"))


def number_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every single-number check applied to every accepted entry."""
    v = F.col("value")
    return _accepted(spark, data_dir).select(
        "entry_id", "program", "value",
        I.parity(v).alias("parity"), I.is_perfect(v).alias("is_perfect"), I.is_strong(v).alias("is_strong"),
        I.digit_sum(v).alias("digit_sum"), F.length(I.binary_digits(v)).alias("binary_digits"))


def bit_profile(spark: SparkSession, data_dir: str, bits: int = PROFILE_BITS) -> DataFrame:
    """How often each bit is set among the non-negative entered values, per program."""
    return bit_profile_table(_accepted(spark, data_dir), "value", ["program"], bits)


def bit_profile_table(df: DataFrame, col: str, by: list[str], bits: int) -> DataFrame:
    """``by, bit, n, ones`` over the non-negative values of ``col``.

    All ``bits`` counters are summed in one aggregation (partial per map task)
    and unpivoted afterwards, instead of exploding every value ``bits`` times.
    """
    v = F.col(col)
    sums = df.where(v >= 0).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.getbit(v, F.lit(b))).alias(f"b{b}") for b in range(bits)])
    cells = F.explode(F.array(*[F.struct(F.lit(b).alias("bit"), F.col(f"b{b}").cast("bigint").alias("ones"))
                                for b in range(bits)]))
    return sums.select(*by, "n", cells.alias("_c")).select(*by, "_c.bit", "n", "_c.ones")


def digit_sum_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries per program and decimal digit sum."""
    return (_accepted(spark, data_dir)
            .groupBy("program", I.digit_sum(F.col("value")).alias("digit_sum"))
            .agg(F.count(F.lit(1)).alias("n")))
