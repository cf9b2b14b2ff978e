"""Personal bests and hourly peaks against plain walks over the same rows."""

import os
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from seqgrid.plans import operations, players, sessions


def test_personal_bests_match_a_walk_over_every_players_runs(spark, sf001):
    starts = sessions.readings(spark, sf001).select("session_id", F.col("tick").alias("first_tick"), "client_ts")
    owners = sessions.read(spark, sf001, "game_sessions").select("session_id", "player_id")
    runs = sessions.run_scores(spark, sf001).join(starts, ["session_id", "first_tick"]).join(owners, "session_id").collect()
    best, played, expected = {}, {}, set()
    for r in sorted(runs, key=lambda r: (r.client_ts, r.session_id, r.run)):
        before = best.get(r.player_id, 0)
        if r.score > before:
            expected.add((r.player_id, r.session_id, r.run, r.client_ts, r.score, before, played.get(r.player_id, 0)))
            best[r.player_id] = r.score
        played[r.player_id] = played.get(r.player_id, 0) + 1
    found = players.personal_bests(spark, sf001).collect()
    assert expected and len(found) == len(expected) and set(map(tuple, found)) == expected


def test_an_equal_score_is_no_improvement_and_ties_in_time_follow_session_and_run(spark):
    at = datetime(2026, 9, 1, 23, 59)
    made = [(1, 5, 0, at, 2), (1, 4, 1, at, 1), (1, 4, 0, at, 0), (1, 6, 0, at + timedelta(days=3), 2), (1, 7, 0, at + timedelta(days=4), 3)]
    table = spark.createDataFrame(made, "player_id long, session_id long, run long, started_at timestamp, score long")
    found = sorted((r.session_id, r.run, r.previous, r.runs_before) for r in players.improvements(table).collect())
    assert found == [(4, 1, 0, 1), (5, 0, 1, 2), (7, 0, 2, 4)]


def test_peaks_count_both_ends_and_hours_without_a_reading(spark):
    minute = lambda h, m: (h * 60 + m) * 60 * operations.SECOND_US
    spans = [(minute(10, 50), minute(11, 10)), (minute(11, 10), minute(11, 20)), (minute(11, 15), minute(11, 15)),
             (minute(13, 0), minute(16, 0)), (minute(16, 0), minute(16, 5))]
    found = operations.hourly_peaks(spark.createDataFrame(spans, "start long, end long"))
    us = found.select(F.unix_micros("hour"), "sessions", "peak", F.unix_micros("peak_at")).collect()
    assert sorted(map(tuple, us)) == [
        (minute(10, 0), 1, 1, minute(10, 50)), (minute(11, 0), 3, 2, minute(11, 10)), (minute(13, 0), 1, 1, minute(13, 0)),
        (minute(14, 0), 1, 1, minute(14, 0)), (minute(15, 0), 1, 1, minute(15, 0)), (minute(16, 0), 2, 2, minute(16, 0))]


def test_forecast_is_calibrated_ranks_players_and_ignores_later_starts(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.1")
    found = players.return_forecast(spark, folder).toPandas()
    assert found.probability.between(0, 1).all() and abs(found.probability.mean() - found.returned.mean()) < 0.1

    def area(score):
        rank, back = score.rank(), found.returned
        return (rank[back].sum() - back.sum() * (back.sum() + 1) / 2) / back.sum() / (~back).sum()

    assert area(found.probability) > area(found.starts) - 0.05
    before = F.col("started_at") < F.timestamp_seconds(F.lit(int(players.FORECAST_FROM.timestamp())))
    sessions.read(spark, folder, "game_sessions").where(before).orderBy(F.rand(3)).write.parquet(f"{tmp_path}/game_sessions.parquet")
    sessions.read(spark, folder, "key_log").limit(0).write.parquet(f"{tmp_path}/key_log.parquet")
    again = players.return_forecast(spark, str(tmp_path)).toPandas()
    columns = ["player_id", "starts", "probability"]
    assert found[columns].sort_values("player_id").values.tolist() == again[columns].sort_values("player_id").values.tolist()
    assert not again.returned.any()


def test_segments_are_settled_and_agree_with_the_player_summary(spark, sf001):
    found = players.player_segments(spark, sf001).toPandas()
    points = found[list(players.MEASURES)].astype(float)
    points = ((points - points.mean()) / points.std(ddof=0)).to_numpy()
    means = np.stack([points[found.segment == s].mean(axis=0) for s in range(4)])
    far = np.linalg.norm(points[:, None] - means, axis=2)
    assert (far[np.arange(len(far)), found.segment] <= 1.01 * far.min(axis=1) + 1e-9).all()
    summary = sessions.player_summary(spark, sf001).where("played > 0").toPandas().set_index("player_id")
    found = found.set_index("player_id").sort_index()
    summary = summary.sort_index()
    assert (found.played == summary.played).all() and np.allclose(found.session_ticks, summary.ticks / summary.played)
    assert np.allclose(found.hit_rate, summary.hits / summary.ticks)


def test_few_kinds_of_players_get_a_segment_each(spark):
    table = spark.range(12).select(F.col("id").alias("player_id"), F.lit(1).alias("same"), F.pmod("id", F.lit(3)).alias("kind"))
    for kinds in (1, 2, 3):
        found = players.segment(table.where(F.col("kind") < kinds), ("same", "kind")).select("kind", "segment").distinct().collect()
        assert len(found) == kinds == len({r.segment for r in found})
    assert players.segment(table.limit(0), ("same", "kind")).isEmpty()
