"""Joins and rankings that stay balanced when one key or the whole table is a single group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqgrid.plans.output import stored

# A key is frequent when it holds at least one in so many rows; so there are at most so many frequent keys.
FREQUENT = 1000
# A task sorts about this many rows, so the memory of one task does not grow with the table.
TASK_ROWS = 1 << 20


def deal(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """``rows``, about ``size`` of them, dealt by ``keys`` to as many tasks as keep each one's share small."""
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, size // TASK_ROWS + 1)
    return rows.repartition(tasks, *keys)


def attach(rows: DataFrame, facts: DataFrame, keys: list[str], weight: str) -> DataFrame:
    """``rows`` with the columns of ``facts``, which has one row per ``keys`` and its number of rows in ``weight``.

    The facts of frequent keys, at most ``FREQUENT``, are broadcast.  Their rows
    go through the shuffle for all other keys as well, but under keys of their
    own that spread them over all tasks.  NULL keys match each other.
    """
    names = [c for c in facts.columns if c not in keys]
    # Stored as a column: a literal would drop out of the join's keys.
    facts = stored(facts.withColumn("_zero", F.lit(0).cast("bigint")), "facts")
    total = facts.agg(F.sum(weight)).first()[0] or 0

    def side(part: DataFrame, mark: str, *more: str) -> DataFrame:
        return part.select(*more, *[F.col(k).alias(f"{mark}{k}") for k in keys], F.struct(*names).alias(mark))

    def same(mark: str) -> list[Column]:
        return [F.col(k).eqNullSafe(F.col(f"{mark}{k}")) for k in keys]

    often = F.col(weight) * FREQUENT >= total
    frequent = rows.join(F.broadcast(side(facts.where(often), "_often")), same("_often"), "left")
    spread = F.when(F.col("_often").isNull(), 0).otherwise(F.xxhash64(*rows.columns).bitwiseOR(1))
    others = side(facts.where(~often), "_other", "_zero")
    found = frequent.withColumn("_spread", spread).join(others, [*same("_other"), F.col("_spread") == F.col("_zero")], "left")
    return found.select(*rows.columns, *[F.coalesce(f"_often.{c}", f"_other.{c}").alias(c) for c in names])


def global_positions(rows: DataFrame, order: list[Column], name: str = "out_pos") -> DataFrame:
    """``rows`` with ``name``, their 0-based place in ``order`` over the whole table.

    ``order`` should be total.  Tasks sort ranges of it; a row's place is its
    number within its range plus the sizes of the ranges before.  The result is
    stored, because ranges may be cut elsewhere when they are computed again.
    """
    # The id counts a task's rows in its lower 33 bits and holds the task's number above them.
    ranged = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("_id", F.monotonically_increasing_id()), "sorted-ranges")
    task, place = F.shiftright("_id", 33), F.col("_id").bitwiseAND((1 << 33) - 1)
    sizes = ranged.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("n")).orderBy("_task").collect()
    starts, before = [], 0
    for task_no, n in sizes:
        starts.append((task_no, before))
        before += n
    table = F.broadcast(rows.sparkSession.createDataFrame(starts, "_task long, _start long"))
    return (ranged.withColumn("_task", task).join(table, "_task")
            .withColumn(name, F.col("_start") + place).drop("_id", "_task", "_start"))
