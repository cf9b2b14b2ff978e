"""Matrix operators on cell tables ``(matrix_id..., row_idx, col_idx, [rows_n, cols_n,] value)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def transpose(cells: DataFrame, row: str = "row_idx", col: str = "col_idx",
              rows_n: str = "rows_n", cols_n: str = "cols_n") -> DataFrame:
    """Move cell (i, j) to (j, i) for any rectangular matrix.

    A projection that swaps the index columns (and the shape columns when
    present): no shuffle, whatever the matrix size.  Unlike
    ``DataFrame.transpose`` it has no row limit and keeps every matrix apart.
    """
    swap = {row: F.col(col), col: F.col(row)}
    if rows_n in cells.columns and cols_n in cells.columns:
        swap.update({rows_n: F.col(cols_n), cols_n: F.col(rows_n)})
    return cells.select(*[swap.get(c, F.col(c)).alias(c) for c in cells.columns])
