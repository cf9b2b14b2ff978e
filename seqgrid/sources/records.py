"""Bulk loaders for console-style text records: a header of sizes, then values.

A record is one row whose text holds a length (arrays) or a row and column
count (matrices) followed by the values.  Loading turns each accepted record
into long-format rows -- ``(id, pos, value)`` for sequences and
``(id, row_idx, col_idx, value)`` for matrices -- and sends every other record
to a quarantine table with a reason.

Values take one narrow pass: tokens are split with a JVM regular expression and
exploded with their positions, so no shuffle is needed and no per-row Python
runs.  A header may promise more values than the text holds; the missing
positions are generated as NULL in bounded chunks, so even a header of two
billion never builds one huge array; jobs that only count them use ``read_shapes``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqgrid.functions.integers import INT32_MAX, parse_int, tokens

# Missing values are generated in chunks of this many positions per row.
NULL_CHUNK = 1 << 16


def header_token(text: Column, i: int) -> Column:
    """Token ``i`` (0-based) of a text, '' when it has fewer tokens.

    Only the header is read, so rejected records are classified without
    splitting their whole text.  Java's ``\\s`` is exactly ASCII whitespace.
    """
    pattern = r"^\s*" + r"\S+\s+" * i + r"(\S+)"
    return F.regexp_extract(text, pattern, 1)


def _size_checks(body: Column, names: list[str]) -> tuple[list[Column], Column]:
    """Header sizes read from the first tokens, and the rejection reason."""
    heads = [header_token(body, i) for i in range(len(names))]
    sizes = [parse_int(h) for h in heads]
    reason = (F.when(body.isNull(), F.lit("null_body"))
              .when(heads[0] == "", F.lit("empty_body")))
    for name, size in zip(names, sizes):
        reason = (reason.when(size.isNull(), F.lit(f"bad_{name}"))
                  .when((size < 1) | (size > INT32_MAX), F.lit(f"{name}_out_of_range")))
    return sizes, reason


def reject_reason(text: Column, sizes: list[str]) -> Column:
    """Why a record with the header ``sizes`` goes to quarantine; NULL for an accepted one."""
    return _size_checks(text, sizes)[1]


def _null_tail(df: DataFrame, keep: list[str], start: Column, stop: Column) -> DataFrame:
    """Rows with ``k`` in ``[start, stop)`` and a NULL value.

    A range is cut into 65,536 parts at most, and these again, so that no array
    grows with it; the last parts are dealt over all tasks before they become rows.
    """
    spans = df.where(stop > start).select(*keep, start.alias("_lo"), stop.alias("_hi"))
    for size in (NULL_CHUNK ** 3, NULL_CHUNK ** 2, NULL_CHUNK):
        number = F.sequence(F.lit(0).cast("bigint"), F.call_function("div", F.col("_hi") - F.col("_lo") - 1, F.lit(size)))
        spans = (spans.select(*keep, "_lo", "_hi", F.explode(number).alias("_no"))
                 .withColumn("_lo", F.col("_lo") + F.col("_no") * size)
                 .withColumn("_hi", F.col("_lo") + F.least(F.lit(size), F.col("_hi") - F.col("_lo"))).drop("_no"))
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (spans.repartition(tasks, keep[0], "_lo")
            .select(*keep, F.explode(F.sequence("_lo", F.col("_hi") - 1)).alias("k"))
            .withColumn("value", F.lit(None).cast("bigint")))


def read_shapes(records: DataFrame, id_col: str, text_col: str, sizes: list[str],
                keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """The declared ``sizes`` of every record, how many ``values`` they promise, and how many of these are ``nulls``.

    Returns ``(shapes, quarantine)``.  Missing values are counted, never made, so
    a header of any size costs no more than its text.
    """
    keep = keep or []
    found, reason = _size_checks(F.col(text_col), sizes)
    headed = records.select(id_col, *keep, text_col, *[f.alias(s) for f, s in zip(found, sizes)], reason.alias("reason"))
    promised = F.lit(1).cast("bigint")
    for s in sizes:
        promised = promised * F.col(s)
    shapes = (headed.where(F.col("reason").isNull())
              .select(id_col, *keep, *sizes, promised.alias("values"), tokens(F.col(text_col)).alias("_tok")))
    given = F.slice("_tok", len(sizes) + 1, F.least(F.col("values"), F.size("_tok").cast("bigint")).cast("int"))
    valid = F.size(F.filter(given, lambda t: parse_int(t).isNotNull()))
    return (shapes.select(id_col, *keep, *sizes, "values", (F.col("values") - valid).alias("nulls")),
            headed.where(F.col("reason").isNotNull()).select(id_col, *keep, "reason"))


def read_sequences(records: DataFrame, id_col: str, text_col: str,
                   keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse ``length v1 v2 ...`` records into ``(id, *keep, pos, value)`` rows.

    Returns ``(values, quarantine)``.  ``pos`` is dense and 0-based; a bad or
    missing value token gives a NULL value at its position; tokens beyond the
    declared length are ignored.  Quarantine rows carry ``id``, ``keep`` and a
    ``reason``.
    """
    keep = keep or []
    (n,), reason = _size_checks(F.col(text_col), ["length"])
    headed = records.select(id_col, *keep, text_col, n.alias("n"), reason.alias("reason"))
    quarantine = headed.where(F.col("reason").isNotNull()).select(id_col, *keep, "reason")
    ok = (headed.where(F.col("reason").isNull())
          .select(id_col, *keep, "n", tokens(F.col(text_col)).alias("_tok")))
    present = ok.select(id_col, *keep, F.posexplode(F.slice("_tok", 2, F.col("n").cast("int"))).alias("k", "_t"))
    present = present.select(id_col, *keep, F.col("k").cast("bigint").alias("k"), parse_int(F.col("_t")).alias("value"))
    missing = _null_tail(ok, [id_col, *keep], (F.size("_tok") - 1).cast("bigint"), F.col("n"))
    values = present.unionByName(missing).withColumnRenamed("k", "pos")
    return values, quarantine


def read_matrices(records: DataFrame, id_col: str, text_col: str,
                  keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse ``rows cols v...`` records into row-major cells.

    Returns ``(cells, quarantine)`` with cells
    ``(id, *keep, row_idx, col_idx, rows_n, cols_n, value)``.
    """
    keep = keep or []
    (r, c), reason = _size_checks(F.col(text_col), ["rows", "cols"])
    headed = records.select(id_col, *keep, text_col, r.alias("rows_n"), c.alias("cols_n"), reason.alias("reason"))
    quarantine = headed.where(F.col("reason").isNotNull()).select(id_col, *keep, "reason")
    ok = (headed.where(F.col("reason").isNull())
          .select(id_col, *keep, "rows_n", "cols_n", tokens(F.col(text_col)).alias("_tok"))
          .withColumn("_cells", F.col("rows_n") * F.col("cols_n")))
    dims = [id_col, *keep, "rows_n", "cols_n"]
    take = F.least(F.col("_cells"), F.size("_tok").cast("bigint")).cast("int")
    present = ok.select(*dims, F.posexplode(F.slice("_tok", 3, take)).alias("k", "_t"))
    present = present.select(*dims, F.col("k").cast("bigint").alias("k"), parse_int(F.col("_t")).alias("value"))
    missing = _null_tail(ok, dims, F.greatest(F.size("_tok") - 2, F.lit(0)).cast("bigint"), F.col("_cells"))
    cells = present.unionByName(missing)
    cells = cells.select(id_col, *keep,
                         F.call_function("div", F.col("k"), F.col("cols_n")).alias("row_idx"),
                         (F.col("k") % F.col("cols_n")).alias("col_idx"),
                         "rows_n", "cols_n", "value")
    return cells, quarantine
