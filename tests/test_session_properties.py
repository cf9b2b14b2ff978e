"""Jobs without a single right answer, checked by their laws at sf0.01."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from seqgrid.operators import tracks as T
from seqgrid.plans import arrays as A
from seqgrid.plans import sessions as S


@pytest.fixture(scope="module")
def d(sf001):
    return sf001


def test_free_cells_are_free_interior_distinct_and_stable(spark, d):
    samples = S.free_cell_samples(spark, d)
    again = S.free_cell_samples(spark, d)
    rows = sorted(samples.collect())
    assert rows == sorted(again.collect())
    other_seed = sorted(S.free_cell_samples(spark, d, seed=7).collect())
    assert rows != other_seed
    pos = T.positions(S.game_track(spark, d, spawns=False, with_boards=True))
    boards = {r.session_id: (r.width, r.height) for r in S.session_boards(spark, d).where("accepted").collect()}
    visited = {(r.session_id, r.x, r.y) for r in pos.select("session_id", "x", "y").distinct().collect()}
    seen = {}
    for r in rows:
        w, h = boards[r.session_id]
        assert 1 <= r.x <= w - 2 and 1 <= r.y <= h - 2
        assert (r.session_id, r.x, r.y) not in visited
        seen.setdefault(r.session_id, set()).add((r.x, r.y))
    for sid, cells in seen.items():
        w, h = boards[sid]
        interior_free = sum(1 for x in range(1, w - 1) for y in range(1, h - 1) if (sid, x, y) not in visited)
        assert len(cells) == min(3, interior_free)
    ranks = {}
    for r in rows:
        ranks.setdefault(r.session_id, []).append(r.rank)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in ranks.values())


def test_quantiles_within_one_percent_of_rank(spark, d):
    values = A.array_values(spark, d)[0].where("value IS NOT NULL").select("program", "value").toPandas()
    for r in A.approx_value_quantiles(spark, d).collect():
        v = values[values.program == r.program].value
        n = len(v)
        assert r.n == n and r.value in set(v)
        assert (v <= r.value).sum() >= (r.q - 0.01) * n
        assert (v < r.value).sum() <= (r.q + 0.01) * n


def test_heavy_hitters_bounds(spark, d):
    values = A.array_values(spark, d)[0].where("value IS NOT NULL").select("value").toPandas().value
    total = len(values)
    counts = values.value_counts()
    got = {r.value: r for r in A.approx_top_values(spark, d).collect()}
    for v, c in counts.items():
        if c >= 0.01 * total:
            assert v in got
        if c < 0.005 * total:
            assert v not in got
    for v, r in got.items():
        assert abs(r.n_est - counts[v]) <= 0.001 * total
        assert r.share == pytest.approx(r.n_est / total)


def test_distinct_estimates_within_bounds(spark, d):
    pos = T.positions(S.game_track(spark, d, spawns=False))
    exact = {r.session_id: (r.rows, r.c) for r in pos.groupBy("session_id").agg(
        F.count("*").alias("rows"), F.count_distinct("x", "y").alias("c")).collect()}
    for r in S.approx_distinct_cells(spark, d).collect():
        rows, c = exact[r.session_id]
        assert r.rows == rows and abs(r.cells_est - c) <= 0.05 * c
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    path = os.path.join(d, "key_log.parquet")
    want = dict(con.sql(f"""
        WITH r AS (SELECT *, row_number() OVER (PARTITION BY session_id, tick ORDER BY received_at, event_id) rk
                   FROM read_parquet('{path}'))
        SELECT client_ts::DATE, count(DISTINCT player_id) FROM r WHERE rk = 1 AND player_id IS NOT NULL GROUP BY 1
    """).fetchall())
    for r in S.approx_daily_players(spark, d).collect():
        assert abs(r.players_est - want[r.day]) <= 0.05 * want[r.day]


def test_summaries_agree_with_scores(spark, d):
    scores = S.run_scores(spark, d)
    per = {r.session_id: r for r in scores.groupBy("session_id").agg(
        F.sum("ticks").alias("t"), F.max("score").alias("b"), F.sum("hits").alias("h")).collect()}
    summary = S.session_summary(spark, d).collect()
    for r in summary:
        if r.session_id in per:
            p = per[r.session_id]
            assert (r.kept_ticks, r.best_score, r.hits) == (p.t, p.b, p.h)
        else:
            assert r.kept_ticks == 0 and r.runs == 0
    board = S.board_coverage(spark, d).collect()
    assert all(0 <= r.coverage <= 1 and r.visited <= r.cells for r in board)
    heat = S.cell_visit_heatmap(spark, d).agg(F.sum("visits")).first()[0]
    inside = S.inside_positions(spark, d).count()
    assert heat == inside
    top = S.player_leaderboard(spark, d).orderBy("rank").collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    keys = [(-r.best_score, -r.hits, r.player_id) for r in top]
    assert keys == sorted(keys)
