"""Writing job outputs and handing back what was written.

A job that must leave tables behind writes each under a fresh folder of the
shared folder (``spark.checkpoint.dir``) and returns its main table read back
from storage.  Reading back also cuts the lineage, so later steps start from
the written files instead of recomputing the plan.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqgrid.session import run_dir


def attempt_dir(path: str) -> str:
    """A new folder for one attempt at writing one batch under ``path``.

    Stores never delete: a replayed batch writes a new attempt beside the
    old one (same content), and readers keep the latest attempt per batch.
    """
    return f"{path.rstrip('/')}/attempt={time.time_ns()}"


def latest_attempts(df: DataFrame, batch: str = "batch") -> DataFrame:
    """The rows of each batch's latest attempt, without the folder columns."""
    last = df.groupBy(batch).agg(F.max("attempt").alias("attempt"))
    return df.join(last, [batch, "attempt"], "left_semi").drop(batch, "attempt")


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under a fresh folder of the shared folder and read back.

    Used between the rounds of a multi-round plan: later rounds read the
    files instead of recomputing the plan, and a lost executor costs only
    the round it was running.
    """
    return write_parquet(df, run_dir(df.sparkSession, name))


def write_lines(df: DataFrame, column: str, path: str) -> None:
    """One text line per row of ``column``."""
    df.select(column).write.mode("errorifexists").text(path)


def emit(spark: SparkSession, job: str, tables: dict[str, DataFrame], main: str,
         lines: dict[str, tuple[DataFrame, str]] | None = None) -> DataFrame:
    """Write ``tables`` (parquet) and ``lines`` (text) for one run of ``job``
    and return the ``main`` table as written."""
    base = run_dir(spark, job)
    written = {}
    for name, df in tables.items():
        written[name] = write_parquet(df, f"{base}/{name}")
    # A line export of a table just written reads the written files instead
    # of computing the table again.
    same = {id(df): written[name] for name, df in tables.items()}
    for name, (df, column) in (lines or {}).items():
        write_lines(same.get(id(df), df), column, f"{base}/{name}")
    return written[main]
