"""Explicit schemas of the raw input tables and their readers.

Every job reads its inputs through ``read``, so nothing is inferred: a file
with a drifted column type fails at the scan instead of deep in a plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

KEY_LOG = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("player_id", T.LongType()),
    T.StructField("tick", T.LongType()),
    T.StructField("keycode", T.IntegerType()),
    T.StructField("client_ts", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

GAME_SESSIONS = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("player_id", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("argv", T.ArrayType(T.StringType())),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("client_version", T.StringType()),
])

BERRY_SPAWNS = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("spawn_no", T.LongType()),
    T.StructField("tick", T.LongType()),
    T.StructField("x", T.IntegerType()),
    T.StructField("y", T.IntegerType()),
])

ARRAY_SUBMISSIONS = T.StructType([
    T.StructField("sub_id", T.LongType()),
    T.StructField("program", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

MATRIX_SUBMISSIONS = T.StructType([
    T.StructField("sub_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

NUMBER_ENTRIES = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("program", T.StringType()),
    T.StructField("entered_at", T.TimestampType()),
    T.StructField("raw", T.StringType()),
])

CALC_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("a", T.LongType()),
    T.StructField("b", T.LongType()),
    T.StructField("op", T.IntegerType()),
])

CALC_OPS = T.StructType([
    T.StructField("op", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("symbol", T.StringType()),
])

SCHEMAS = {
    "key_log": KEY_LOG,
    "game_sessions": GAME_SESSIONS,
    "berry_spawns": BERRY_SPAWNS,
    "array_submissions": ARRAY_SUBMISSIONS,
    "matrix_submissions": MATRIX_SUBMISSIONS,
    "number_entries": NUMBER_ENTRIES,
    "calc_requests": CALC_REQUESTS,
    "calc_ops": CALC_OPS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


# Files that are new to a stream go into batches of this many bytes, however small each file is.
BATCH_BYTES = 1 << 30


def read_stream(spark: SparkSession, path: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read one raw table as a file stream, in file (arrival) order.

    Batches hold up to ``BATCH_BYTES``, or ``files_per_batch`` files where that is
    given.  The former keeps the number of batches in step with the data, when
    writers leave many small files.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    return reader.option("maxBytesPerTrigger", BATCH_BYTES).parquet(path)
