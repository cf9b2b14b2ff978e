"""Whole-table ranks, joins with frequent keys, and headers far larger than their text."""

import random

import pytest
from pyspark.sql import functions as F

from seqgrid.operators import sequences as seq
from seqgrid.operators.spread import attach
from seqgrid.sources.records import read_sequences, read_shapes


@pytest.fixture(scope="module")
def values(spark):
    draw = random.Random(1)
    rows = [(i, draw.choice([7, 7, 7, draw.randrange(-50, 50), None])) for i in range(3000)]
    return rows, spark.createDataFrame(rows, "pos long, value long").repartition(6)


def test_whole_table_orders_equal_plain_sorts(values):
    rows, df = values
    known = [(v, p) for p, v in rows if v is not None]
    assert sorted(map(tuple, seq.sort_values(df, "value", ["pos"], []).collect())) == list(enumerate(v for v, _ in sorted(known)))
    want = []
    for name, odd in (("even", 0), ("odd", 1)):
        found = [v for v, _ in sorted(known, key=lambda r: -r[1]) if v % 2 == odd]
        want += [(name, len(found), i, v) for i, v in enumerate(found)]
    assert sorted(map(tuple, seq.parity_split(df, "value", ["pos"], []).collect())) == want
    assert seq.sort_values(df.where("false"), "value", ["pos"], []).isEmpty()


def test_duplicates_count_null_groups_and_frequent_values(values):
    rows, df = values
    grouped = df.withColumn("part", F.when(F.col("pos") % 3 > 0, F.col("pos") % 3))
    found = seq.duplicate_counts(grouped, "value", ["part"], bounded_groups=False)
    part = lambda p: p % 3 or None
    counts = {}
    for p, v in rows:
        counts[part(p), v] = counts.get((part(p), v), 0) + 1
    want = sorted((p, v, counts[part(p), v] - 1) for p, v in rows if v is not None)
    assert sorted(map(tuple, found.select("pos", "value", "duplicates").collect())) == want


def test_rows_of_a_frequent_key_reach_several_tasks(spark):
    rows = spark.range(40000).select("id", F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id")).alias("key"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = attach(rows, rows.groupBy("key").agg(F.count("*").alias("n")), ["key"], "n").withColumn("task", F.spark_partition_id())
        shares = [r["count"] for r in joined.where("key = 1").groupBy("task").count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(shares) == 20001 and len(shares) > 4 and max(shares) < 6000


def test_largest_headers_count_without_rows(spark):
    bodies = spark.createDataFrame([(1, "2147483647 2147483647 5 x 7"), (2, "2 2 1 2 3 4 5"), (3, "2147483648 1 1"), (4, None)], "id long, body string")
    shapes, quarantine = read_shapes(bodies, "id", "body", ["rows", "cols"])
    assert sorted(map(tuple, shapes.collect())) == [(1, 2147483647, 2147483647, 2147483647 ** 2, 2147483647 ** 2 - 2), (2, 2, 2, 4, 0)]
    assert sorted(map(tuple, quarantine.collect())) == [(3, "rows_out_of_range"), (4, "null_body")]


def test_missing_values_are_dealt_over_tasks(spark):
    values, _ = read_sequences(spark.createDataFrame([(1, "3000000 5")], "id long, body string"), "id", "body")
    placed = values.withColumn("task", F.spark_partition_id()).groupBy("task").agg(F.count("*").alias("n"), F.min("pos"), F.max("pos")).collect()
    assert sum(r.n for r in placed) == 3000000 and len(placed) > 3
