"""Track jobs against the step-by-step game model, on sf0.01 and on the odd tables."""

import os

import pandas as pd
import pytest

import game_model as M
from seqgrid.operators import tracks as T
from seqgrid.plans import sessions as S


def _boards(spark, data_dir):
    b = S.session_boards(spark, data_dir).where("accepted").toPandas()
    return {r.session_id: (r.width, r.height) for r in b.itertuples(index=False)}


def _rows(df, cols=None):
    pdf = df.toPandas()
    cols = cols or list(pdf.columns)
    return sorted(tuple(None if pd.isna(v) else (v.item() if hasattr(v, "item") else v) for v in r)
                  for r in pdf[cols].itertuples(index=False))


def _norm(rows):
    return sorted(tuple(v.item() if hasattr(v, "item") else v for v in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    data_dir = os.path.join(data_root, request.param)
    key_log = pd.read_parquet(os.path.join(data_dir, "key_log.parquet"))
    spawns = pd.read_parquet(os.path.join(data_dir, "berry_spawns.parquet"))
    model = M.simulate(M.clean_readings(key_log), spawns)
    return data_dir, model, spawns


def test_headings_and_positions(spark, case):
    data_dir, model, _ = case
    want = _norm((sid, t, c, h, rej, dx, dy) for sid, t, c, h, rej, dx, dy, *_ in model["ticks"])
    assert _rows(S.resolve_headings(spark, data_dir)) == want
    want = _norm((sid, t, run, x, y) for sid, t, _c, _h, _r, _dx, _dy, run, x, y, _ in model["ticks"])
    assert _rows(S.head_positions(spark, data_dir)) == want


def test_hits_and_scores(spark, case):
    data_dir, model, _ = case
    assert _rows(S.berry_hits(spark, data_dir)) == _norm(model["hits"])
    assert _rows(S.run_scores(spark, data_dir)) == _norm(M.run_scores(model["ticks"]))


def test_collisions_and_revisits(spark, case):
    data_dir, model, _ = case
    assert _rows(S.body_collisions(spark, data_dir)) == _norm(model["collisions"])
    assert _rows(S.recent_revisits(spark, data_dir)) == _norm(model["revisits"])


def test_walls_and_placements(spark, case):
    data_dir, model, spawns = case
    boards = _boards(spark, data_dir)
    assert _rows(S.wall_exits(spark, data_dir)) == _norm(M.wall_exits(model["ticks"], boards))
    assert _rows(S.berry_placement_audit(spark, data_dir)) == _norm(M.placement_audit(model["ticks"], spawns, boards))


def test_small_bucket_changes_nothing(spark, case):
    """Splitting sessions into many tick buckets gives the same track."""
    data_dir, model, _ = case
    tracked = S.game_track(spark, data_dir, bucket_ticks=7, running_hits=True)
    got = _rows(tracked.where("kind = 0").select("session_id", "tick", "run", "x", "y", "hits"))
    want = _norm((sid, t, run, x, y, h) for sid, t, _c, _h, _r, _dx, _dy, run, x, y, h in model["ticks"])
    assert got == want


def test_stretches_and_occupied_cells(spark, case):
    data_dir, model, spawns = case
    want = _norm(M.run_lengths(model["ticks"]))
    assert _rows(S.run_lengths(spark, data_dir)) == want
    assert _rows(S.run_lengths(spark, data_dir, bucket_ticks=7)) == want
    assert _rows(S.occupied_filter(spark, data_dir)) == _norm(M.occupied(model["ticks"], spawns))


def test_placements_after_a_quit_belong_to_the_last_run_played(spark):
    """Made-up log: a restart after the quit must not count."""
    log = spark.createDataFrame([(1, t, c) for t, c in enumerate(["R", "D", "quit", "restart", None], 1)], "session_id long, tick long, cmd string")
    berry = spark.createDataFrame([(1, 1, 5, 0, 0)], "session_id long, spawn_no long, tick long, x int, y int")
    placed = T.track(T.game_rows(log, berry)).where("kind = 1").first()
    assert (placed.run, placed.x, placed.y) == (0, 1, 1)


def test_every_hit_is_a_cell_match(spark, data_root):
    folder = f"{data_root}/sf0.001"
    pairs = S.cell_matches(spark, folder).select("session_id", "tick").distinct()
    hits = S.berry_hits(spark, folder).select("session_id", "tick")
    assert hits.count() > 0
    assert hits.join(pairs, ["session_id", "tick"], "left_anti").isEmpty()
