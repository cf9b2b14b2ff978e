"""Operators over sequences in long format: one row per ``(by..., pos, value)``.

``by`` lists the grouping columns (an empty list means the whole table) and
``order`` the columns that order a group totally.  Every operator returns a
lazy DataFrame built from built-in expressions.

Shuffles and skew.  Frequencies aggregate partially on the map side, so a
value held by a third of all rows costs no more than any other.  Per-row
counts of equal values (``duplicate_counts``) either use a window, when the
groups are known to be bounded (one submission), or aggregate and join back
with the rows of hot values spread.  Orders over a whole table are ranked in
ranges instead of one window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqgrid.functions.integers import canonical, parity
from seqgrid.operators.spread import attach, global_positions


def _cols(names: list[str]) -> list[Column]:
    return [F.col(c) for c in names]


def value_counts(df: DataFrame, col: str, pos: str, by: list[str]) -> DataFrame:
    """``by, value, n, first_pos``: how often each non-NULL value occurs and
    the first position holding it (the order values first appear in)."""
    v = F.col(col)
    return (df.where(v.isNotNull())
            .groupBy(*by, v.alias("value"))
            .agg(F.count(F.lit(1)).alias("n"), F.min(pos).alias("first_pos")))


def duplicate_counts(df: DataFrame, col: str, by: list[str], name: str = "duplicates",
                     bounded_groups: bool = True) -> DataFrame:
    """Each non-NULL row with ``name`` = the number of other rows of its group
    holding an equal value.

    With ``bounded_groups`` a window counts within ``(by, value)``; otherwise
    the counts are aggregated (map-side partial) and joined back on
    ``(by, value)``, with the rows of frequent values spread over all tasks.
    """
    v = F.col(col)
    rows = df.where(v.isNotNull())
    if bounded_groups:
        w = Window.partitionBy(*by, col)
        return rows.withColumn(name, F.count(F.lit(1)).over(w) - 1)
    counts = rows.groupBy(*by, col).agg(F.count(F.lit(1)).alias(name))
    return attach(rows, counts, [*by, col], name).withColumn(name, F.col(name) - 1)


def parity_split(df: DataFrame, col: str, order: list[str], by: list[str]) -> DataFrame:
    """``by, parity, n, out_pos, value``: even then odd values, each class in
    reverse input order, with the class size.  Empty classes give no rows."""
    v = F.col(col)
    rows = df.where(v.isNotNull()).withColumn("parity", parity(v))
    if not by:
        # The even class comes first in the order, so the odd one starts after it.
        placed = global_positions(rows, [F.col("parity"), *[F.col(c).desc() for c in order]])
        n = {r.parity: r["count"] for r in placed.groupBy("parity").count().collect()}
        even = F.lit(n.get("even", 0))
        return placed.select("parity", F.when(F.col("parity") == "even", even).otherwise(n.get("odd", 0)).cast("bigint").alias("n"),
                             (F.col("out_pos") - F.when(F.col("parity") == "even", 0).otherwise(even)).cast("bigint").alias("out_pos"),
                             v.alias("value"))
    w = Window.partitionBy(*by, "parity")
    wo = w.orderBy(*[F.col(c).desc() for c in order])
    return rows.select(*by, "parity",
                       F.count(F.lit(1)).over(w).alias("n"),
                       (F.row_number().over(wo) - 1).cast("bigint").alias("out_pos"),
                       v.alias("value"))


def sort_values(df: DataFrame, col: str, order: list[str], by: list[str]) -> DataFrame:
    """``by, out_pos, value``: non-NULL values in ascending order, duplicates kept."""
    v = F.col(col)
    if not by:
        return global_positions(df.where(v.isNotNull()), [v, *_cols(order)]).select("out_pos", v.alias("value"))
    w = Window.partitionBy(*by).orderBy(v, *_cols(order))
    return (df.where(v.isNotNull())
            .select(*by, (F.row_number().over(w) - 1).cast("bigint").alias("out_pos"), v.alias("value")))


def reverse_sequence(df: DataFrame, col: str, pos: str, by: list[str]) -> DataFrame:
    """``by, out_pos, value`` with values in reverse order of a dense 0-based
    ``pos``: ``out_pos = n - 1 - pos``, one count per group and no sort."""
    key = by or ["_all"]
    rows = df if by else df.withColumn("_all", F.lit(0))
    n = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    # NULL is a group like any other.
    n = n.select(*[F.col(k).alias(f"_n_{k}") for k in key], "_n")
    joined = rows.join(n, [F.col(k).eqNullSafe(F.col(f"_n_{k}")) for k in key], "inner")
    return joined.select(*by, (F.col("_n") - 1 - F.col(pos)).alias("out_pos"), F.col(col).alias("value"))


def to_lines(df: DataFrame, col: str, order: list[Column], by: list[str], line: str = "line") -> DataFrame:
    """``by, n, line``: each group's values in ``order`` as canonical decimal
    text joined by single spaces; NULL is written as ``NULL`` and keeps its
    place.  A group becomes one row, so one group must fit in a row."""
    keyed = F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)], canonical(F.col(col)).alias("_t"))
    agg = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list(keyed)).alias("_items"))
    return agg.select(*by, "n", F.array_join(F.transform("_items", lambda s: s["_t"]), " ").alias(line))
