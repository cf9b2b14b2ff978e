"""Jobs over the matrix exercise's submissions: ingest, transpose, shape profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqgrid.operators.matrices import transpose
from seqgrid.operators.sequences import to_lines
from seqgrid.plans.output import emit, stored
from seqgrid.sources.records import read_matrices, read_shapes
from seqgrid.sources.tables import read


def matrix_cells(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(cells, quarantine)`` of the matrix submissions, copies counted once."""
    subs = read(spark, data_dir, "matrix_submissions").dropDuplicates(["sub_id"])
    return read_matrices(subs, "sub_id", "body")


def matrix_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every matrix submission into row-major cells and quarantine the rest."""
    cells, quarantine = matrix_cells(spark, data_dir)
    return emit(spark, "matrix_ingest", {"cells": cells, "quarantine": quarantine}, main="cells")


def row_lines(cells: DataFrame) -> DataFrame:
    """``sub_id, row_idx, rows_n, cols_n, line``: each matrix row as text."""
    lines = to_lines(cells, "value", [F.col("col_idx")], ["sub_id", "row_idx", "rows_n", "cols_n"])
    return lines.select("sub_id", "row_idx", "rows_n", "cols_n", "line")


def matrix_transpose_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transpose every accepted matrix and write original and transposed rows as lines."""
    cells, quarantine = matrix_cells(spark, data_dir)
    # Both line exports and the table read the parsed cells: parse once.
    cells = stored(cells, "matrix-cells")
    original = row_lines(cells)
    transposed = row_lines(transpose(cells))
    return emit(spark, "matrix_transpose_export",
                {"transposed": transposed, "quarantine": quarantine}, main="transposed",
                lines={"original_lines": (original.orderBy("sub_id", "row_idx"), "line"),
                       "transposed_lines": (transposed.orderBy("sub_id", "row_idx"), "line")})


def matrix_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matrices, cells and NULL cells per declared shape."""
    subs = read(spark, data_dir, "matrix_submissions").dropDuplicates(["sub_id"])
    shapes, _ = read_shapes(subs, "sub_id", "body", ["rows_n", "cols_n"])
    # Sums of the largest sizes can leave 64 bits; they are NULL then.
    total = lambda c: F.sum(F.col(c).cast("decimal(38,0)")).try_cast("bigint")
    return shapes.groupBy("rows_n", "cols_n").agg(
        F.count(F.lit(1)).alias("matrices"), total("values").alias("cells"), total("nulls").alias("null_cells"))
