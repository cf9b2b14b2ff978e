"""How the track of a log is computed: what is shuffled, and how often."""

import pytest
from pyspark.sql import functions as F

from seqgrid.operators import spread
from seqgrid.operators import tracks as T
from seqgrid.plans import sessions as S
from seqgrid.sources.tables import read


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_track_shuffles_its_rows_once(spark, monkeypatch):
    """Made-up log of two sessions that cross several tick buckets."""
    log = spark.range(3000).select((F.col("id") % 2).alias("session_id"), F.col("id").alias("tick"),
                                   F.when(F.col("id") % 31 == 0, "D").when(F.col("id") % 17 == 0, "L").alias("cmd"))
    kept = []
    monkeypatch.setattr(T, "stored", lambda df, name, stored=T.stored: kept.append(df) or stored(df, name))
    tracked = T.track(T.game_rows(log), bucket_ticks=500, hits=False)
    assert T.positions(tracked).count() == 3000
    large = [df for df in [*kept, tracked] if df.count() >= 3000]
    assert sum(_shuffles(df) for df in large) == 1


def test_near_visits_take_one_shuffle_and_cross_buckets(spark):
    """Made-up log: the head goes round in a square, so every fifth position is on the cell of the first."""
    turns = F.element_at(F.array(*map(F.lit, "DLUR")), (F.col("id") % 4 + 1).cast("int"))
    log = spark.range(400).select(F.lit(1).cast("bigint").alias("session_id"), F.col("id").alias("tick"), turns.alias("cmd"))
    tracked = T.track(T.game_rows(log), hits=False)
    near = T.previous_visits(tracked, bucket_ticks=6, within=4)
    assert _shuffles(near) == 1
    rows = [(r.rn, r.prev and r.prev.rn) for r in near.orderBy("tick").collect()]
    assert rows == [(n, n - 4 if n > 4 else None) for n in range(1, 401)]
    assert T.previous_visits(tracked, within=3).where("prev IS NOT NULL").isEmpty()


@pytest.mark.parametrize("job, within", [(S.berry_placement_audit, T.SCORE_CAP), (S.session_summary, T.SCORE_CAP),
                                         (S.recent_revisits, S.REVISIT_ROWS)])
def test_jobs_look_back_no_further_than_needed(spark, data_root, monkeypatch, job, within):
    asked, find = [], T.previous_visits
    monkeypatch.setattr(T, "previous_visits", lambda df, **given: asked.append(given["within"]) or find(df, **given))
    assert job(spark, f"{data_root}/sf0.001").columns and asked == [within]


# Jobs with placements shuffle these, a small table, once more to drop copies.
@pytest.mark.parametrize("job, shuffles", [(S.head_positions, 1), (S.run_scores, 2)])
def test_no_task_tracks_more_rows_in_a_larger_log(spark, sf001, monkeypatch, job, shuffles):
    """The log is dealt by its size, straight from the raw deliveries, so the sort of one task stays small."""
    monkeypatch.setattr(spread, "TASK_ROWS", 2000)
    kept = {}
    monkeypatch.setattr(T, "stored", lambda df, name, stored=T.stored: kept.setdefault(name, df) and stored(df, name))
    job(spark, sf001)
    tasks = kept["bucket-tracks"].rdd.getNumPartitions()
    assert tasks == read(spark, sf001, "key_log").count() // 2000 + 1 > 8
    assert _shuffles(kept["bucket-tracks"].where("kind = 0")) == shuffles


def test_wall_exits_are_found_without_sorting_positions(spark, sf001):
    """A sort would hold all positions outside the boards that a task reads."""
    plan = S.wall_exits(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan and "Sort [" not in plan


def test_track_keeps_the_first_delivery_of_a_tick(spark):
    """Made-up deliveries: tick 2 arrives three times, and the one that reached the server first says D."""
    log = spark.createDataFrame([(1, 1, None, 5, 1, -1), (1, 2, "U", 9, 2, 259), (1, 2, "D", 7, 4, 258), (1, 2, "U", 7, 5, 259)],
                                "session_id long, tick long, cmd string, received_at long, event_id long, keycode int")
    rows = T.track(T.deal_rows(T.game_rows(log), 4), hits=False).orderBy("tick").collect()
    assert [(r.tick, r.x, r.y) for r in rows] == [(1, 1, 0), (2, 1, 1)]


def test_readings_without_a_command_are_tracked_as_one_row(spark):
    """Made-up log of 1,000 ticks without tick 500, with a turn at tick 300 and a restart at tick 700."""
    cmd = F.when(F.col("id") == 300, "D").when(F.col("id") == 700, "restart")
    log = spark.range(1, 1001).where("id <> 500").select(F.lit(1).cast("bigint").alias("session_id"), F.col("id").alias("tick"), cmd.alias("cmd"))
    rows = T.deal_rows(T.game_rows(log), 1000)
    assert [r.tick for r in T._stretches(rows).orderBy("tick").collect()] == [1, 300, 501, 700, 1000]
    found = {r.tick: (r.run, r.rn, r.x, r.y) for r in T.track(rows, hits=False).collect()}
    assert len(found) == 999
    assert [found[t] for t in (1, 299, 300, 499, 501, 699, 700, 701, 1000)] == [
        (0, 1, 1, 0), (0, 299, 299, 0), (0, 300, 299, 1), (0, 499, 299, 200), (0, 500, 299, 201), (0, 698, 299, 399),
        (1, 699, 0, 0), (1, 700, 1, 0), (1, 999, 300, 0)]
