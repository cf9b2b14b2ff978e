"""Grouped statistics: count, mean, exact median, sample deviation, extremes.

Means are summed exactly as ``decimal(38,0)`` (no 64-bit overflow) and divided
once in double.  Deviations are 0 for equal values and NULL for one value.
They are exact values rounded once, as long as a group's deviation times its
number of values stays under 2^60, and within 1e-15 of them beyond.

Medians are exact.  Two plans are offered:

* ``bounded``: for groups known to be small (one submission, whose values all
  came from one text row), sort the collected values and average the middle
  pair in decimal;
* ``exact_median``: for groups of any size, including one group holding the
  whole table.  Values are first counted per distinct value (map-side
  partial aggregation), then the two middle ranks are located by refining
  over the bits of the value -- high 22 bits, middle 21, low 21 -- so every
  window in the plan sees at most about two million rows per group whatever
  the data.  Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqgrid.functions.integers import idiv
from seqgrid.plans.output import stored

# Bit positions at which the median search refines a value: bucket = value >> shift.
REFINE_SHIFTS = (42, 21, 0)


def _key(df: DataFrame, by: list[str]) -> tuple[DataFrame, list[str]]:
    if by:
        return df, by
    return df.withColumn("_all", F.lit(0)), ["_all"]


def mid_average(lo: Column, hi: Column) -> Column:
    """(lo + hi) / 2 exactly, rounded once to double."""
    return ((lo.cast("decimal(20,0)") + hi.cast("decimal(20,0)")) / F.lit(2)).cast("double")


def value_counts_by(df: DataFrame, col: str, by: list[str]) -> DataFrame:
    """``by, _v, _c``: rows per distinct non-NULL value, stored once because
    the rank search reads it in every refinement step."""
    counts = df.where(F.col(col).isNotNull()).groupBy(*by, F.col(col).alias("_v")).agg(
        F.count(F.lit(1)).alias("_c"))
    return stored(counts, "value-counts")


def rank_values(counts: DataFrame, by: list[str], targets: DataFrame) -> DataFrame:
    """The exact k-th smallest value (0-based) for every target row.

    ``counts`` comes from ``value_counts_by``; ``targets`` holds
    ``by..., which, k``; the result is ``by..., which, value``.  Each target
    is located by refining over the bits of the value --
    high 22, middle 21, low 21 -- so every window sees at most about two
    million buckets per group, whatever the group size.
    """
    targets = targets.select(*by, "which", "k", F.lit(0).cast("bigint").alias("_parent"))
    prev_shift = None
    for shift in REFINE_SHIFTS:
        parent = F.lit(0).cast("bigint") if prev_shift is None else F.shiftright("_v", prev_shift)
        cand = counts.withColumn("_parent", parent)
        if prev_shift is not None:
            cand = cand.join(targets.select(*by, "_parent").distinct(), [*by, "_parent"], "left_semi")
        hist = cand.groupBy(*by, "_parent", F.shiftright("_v", shift).alias("_bucket")).agg(
            F.sum("_c").alias("_c"))
        w = Window.partitionBy(*by, "_parent").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
        hist = hist.withColumn("_hi", F.sum("_c").over(w)).withColumn("_lo", F.col("_hi") - F.col("_c"))
        targets = (targets.join(hist, [*by, "_parent"], "inner")
                   .where((F.col("k") >= F.col("_lo")) & (F.col("k") < F.col("_hi")))
                   .select(*by, "which", (F.col("k") - F.col("_lo")).alias("k"), F.col("_bucket").alias("_parent")))
        prev_shift = shift
    return targets.select(*by, "which", F.col("_parent").alias("value"))


def exact_median(df: DataFrame, col: str, by: list[str]) -> DataFrame:
    """``by, median`` over the non-NULL values of ``col``; see the module docs."""
    rows, key = _key(df.where(F.col(col).isNotNull()), by)
    counts = value_counts_by(rows, col, key)
    totals = counts.groupBy(*key).agg(F.sum("_c").alias("_n"))
    targets = totals.select(*key, F.explode(F.array(
        F.struct(F.lit("lo").alias("which"), idiv(F.col("_n") - 1, 2).alias("k")),
        F.struct(F.lit("hi").alias("which"), idiv(F.col("_n"), 2).alias("k")),
    )).alias("_t")).select(*key, "_t.which", "_t.k")
    found = rank_values(counts, key, targets)
    med = found.groupBy(*key).agg(
        F.max(F.when(F.col("which") == "lo", F.col("value"))).alias("_lo"),
        F.max(F.when(F.col("which") == "hi", F.col("value"))).alias("_hi"))
    out = med.select(*key, mid_average(F.col("_lo"), F.col("_hi")).alias("median"))
    return out if by else out.drop("_all")


def exact_mean(total: Column, n: Column) -> Column:
    """``total / n`` rounded once: sums under 2^53 divide as doubles, larger ones as decimals."""
    small = F.abs(total) < 2 ** 53
    whole = F.call_function("div", total, n).cast("decimal(20,0)")
    rest = ((total - whole * n).cast("decimal(20,0)") / n.cast("decimal(20,0)")).cast("decimal(18,17)")
    return F.when(small, total.cast("double") / n).otherwise((whole + rest).cast("double"))


def rough_deviation(total: Column, squares: Column, n: Column) -> Column:
    """Sample deviation from sums of distances to a whole number near the mean, in double; NULL for one value."""
    return F.when(n > 1, F.sqrt(F.greatest((squares - total * total / n) / (n - 1), F.lit(0.0))))


def exact_deviation(rough: Column, total: Column, squares: Column, n: Column) -> Column:
    """The sample deviation rounded once, from a rough value and exact decimal sums of distances.

    The rough value, scaled to a whole number of 30 bits or more, is squared
    exactly.  What is missing to the true variance gives a small correction,
    and only adding that one rounds.
    """
    wide = lambda c: c.cast("decimal(38,0)")
    scale = F.call_function("shiftleft", F.lit(1).cast("long"), F.greatest(F.lit(0), 30 - F.floor(F.log2(rough))).cast("int"))
    whole = F.round(rough * scale).cast("long")
    pairs = wide(n) * wide(n - 1)
    missing = (wide(n) * squares - total * total) * wide(scale) * wide(scale) - pairs * wide(whole) * wide(whole)
    step = missing.cast("double") / (2 * pairs.cast("double") * whole)
    return F.when((rough > 0) & (rough * n < 2.0 ** 60), (whole + (step - step * step / (2 * whole))) / scale).otherwise(rough)


def describe(df: DataFrame, col: str, by: list[str], bounded: bool = False,
             extremes: bool = False, distinct_of: str | None = None) -> DataFrame:
    """``by, [groups,] n, mean, median, stddev[, min, max]`` of non-NULL values.

    ``bounded`` selects the in-row median for small groups.  ``distinct_of``
    adds ``groups``, the number of distinct values of that column holding a
    value (for example submissions per program).
    """
    v = F.col(col)
    rows, key = _key(df.where(v.isNotNull()), by)
    aggs = [F.count(F.lit(1)).alias("n"),
            F.sum(v.cast("decimal(38,0)")).alias("_sum")]
    if extremes:
        aggs += [F.min(v).alias("min"), F.max(v).alias("max")]
    if distinct_of:
        aggs.append(F.count_distinct(F.col(distinct_of)).alias("groups"))
    if bounded:
        aggs.append(F.array_sort(F.collect_list(v)).alias("_sorted"))
    stats = (rows.groupBy(*key).agg(*aggs).withColumn("mean", exact_mean(F.col("_sum"), F.col("n")))
             .withColumn("_anchor", F.expr("_sum div n")))
    if bounded:
        away = lambda x: x.cast("decimal(20,0)") - F.col("_anchor")
        total = lambda kind, f: F.aggregate("_sorted", F.lit(0).cast(kind), lambda a, x: F.try_add(a, f(away(x).cast(kind))).cast(kind))
        square = lambda d: F.try_multiply(d, d)
        stats = (stats.withColumn("_rough", rough_deviation(total("double", lambda d: d), total("double", square), F.col("n")))
                 .withColumn("_total", total("decimal(38,0)", lambda d: d)).withColumn("_squares", total("decimal(38,0)", square)))
        lo = F.element_at("_sorted", (idiv(F.col("n") - 1, 2) + 1).cast("int"))
        hi = F.element_at("_sorted", (idiv(F.col("n"), 2) + 1).cast("int"))
        stats = stats.withColumn("median", mid_average(lo, hi))
    else:
        away = (v.cast("decimal(20,0)") - F.col("_anchor")).cast("decimal(38,0)")
        near = away.cast("double")
        spread = (rows.join(stats.select(*key, "_anchor"), key).groupBy(*key)
                  .agg(rough_deviation(F.sum(near), F.sum(near * near), F.count(F.lit(1))).alias("_rough"),
                       F.try_sum(away).alias("_total"), F.try_sum(F.try_multiply(away, away)).alias("_squares")))
        stats = stats.join(spread, key).join(exact_median(rows, col, key), key)
    stats = stats.withColumn("stddev", exact_deviation(*map(F.col, ("_rough", "_total", "_squares", "n"))))
    cols = [*by] + (["groups"] if distinct_of else []) + ["n", "mean", "median", "stddev"]
    if extremes:
        cols += ["min", "max"]
    return stats.select(*cols)
