"""Streams and batch stores: any split, order, replay or restart gives the batch result."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from seqgrid.plans import arrays as A
from seqgrid.plans import calculator as C
from seqgrid.plans import sessions as S
from seqgrid.operators import tracks as T
from seqgrid.sources.keylog import ReadingStore, clean_readings
from seqgrid.sources.merged import MergedTable
from seqgrid.sources.tables import read
from seqgrid.streaming import calculator as LC
from seqgrid.streaming import keylog as K


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@pytest.fixture(scope="module")
def d(sf001):
    return sf001


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="seqgrid-test-")


def _split(df, n):
    """Cut rows into n pieces by a hash, so each piece mixes early and late rows."""
    piece = F.pmod(F.xxhash64(*df.columns), F.lit(n))
    return [df.where(piece == i) for i in range(n)]


def _feed(parts, source, run):
    """Two waves of files, the stream stopped and resumed between them."""
    for wave in (parts[:2], parts[2:]):
        for p in wave:
            p.write.mode("append").parquet(source)
        run().awaitTermination()


def test_key_log_stream_equals_batch(spark, d, scratch):
    parts = _split(read(spark, d, "key_log"), 4)
    src, ck, store = (os.path.join(scratch, x) for x in ("src", "ck", "store"))
    _feed(parts, src, lambda: K.start_key_log_ingest(spark, src, store, ck, files_per_trigger=1))
    assert _rows(K.KeyLogViews(spark, store).readings()) == _rows(S.readings(spark, d))


def _batch_views(spark, d):
    """The live tables as the batch jobs compute them."""
    pos = S.head_positions(spark, d)
    heading = S.resolve_headings(spark, d).select("session_id", "tick", "heading")
    last = (pos.join(heading, ["session_id", "tick"])
            .groupBy("session_id").agg(F.max(F.struct("tick", "run", "x", "y", "heading")).alias("s"),
                                       F.count("*").alias("ticks"))
            .select("session_id", "s.tick", "s.run", "s.x", "s.y", "s.heading", "ticks"))
    return {"positions": last, "scores": S.scores_table(S.game_track(spark, d)), "exits": S.wall_exits(spark, d),
            "minutes": K.minute_counts(S.readings(spark, d))}


@pytest.mark.parametrize("range_ticks, scale", [(2000, "sf0.01"), (400, "odd")])
def test_live_views_equal_batch(spark, data_root, scratch, range_ticks, scale):
    d = os.path.join(data_root, scale)
    parts = _split(read(spark, d, "key_log"), 4)
    src, ck, state = (os.path.join(scratch, x) for x in ("src", "ck", "state"))
    spawns, boards = read(spark, d, "berry_spawns"), S.boards(spark, d).where("accepted")
    want = _batch_views(spark, d)
    _feed(parts, src, lambda: K.start_live_views(spark, src, state, ck, tuple(want), spawns, 2, boards, range_ticks))
    views = K.KeyLogViews(spark, state, range_ticks=range_ticks)
    for name, rows in want.items():
        assert _rows(views.view(name), rows.columns) == _rows(rows), name


def test_batch_upsert_replay_and_late_rows(spark, d, scratch):
    """Late rows in the last batch may remove runs; replaying a batch changes nothing."""
    raw = read(spark, d, "key_log")
    late = F.unix_micros("received_at") - F.unix_micros("client_ts") >= 3600 * 1_000_000
    parts = [raw.where(~late & (F.col("tick") < 900)), raw.where(~late & (F.col("tick") >= 900)), raw.where(late)]
    views = K.KeyLogViews(spark, scratch, read(spark, d, "berry_spawns"), range_ticks=300)
    for i, p in enumerate(parts):
        views.apply(p, i, ("scores",))
    views.apply(parts[0], 0, ("scores",))
    assert _rows(views.view("scores")) == _rows(S.scores_table(S.game_track(spark, d)))


def test_new_ticks_read_no_earlier_range(spark, scratch, monkeypatch):
    """Made-up key log: one long session that turns now and then; its last ticks arrive in a batch of their own."""
    rows = spark.range(5000).selectExpr(
        "id AS event_id", "7L AS session_id", "1L AS player_id", "id + 1 AS tick",
        "CAST(CASE WHEN id % 97 = 0 THEN 258 + id % 4 WHEN id % 1999 = 0 THEN 32 ELSE -1 END AS int) AS keycode",
        "timestamp_seconds(id) AS client_ts", "timestamp_seconds(id) AS received_at")
    views = K.KeyLogViews(spark, scratch, range_ticks=1000)
    views.apply(rows.where("tick <= 4500"), 0, ("positions",))
    seen = []
    monkeypatch.setattr(K.T, "track", lambda r, hits, track=K.T.track: seen.append(r) or track(r, hits=hits))
    views.apply(rows.where("tick > 4500"), 1, ("positions",))
    assert seen[0].where("kind = 0").agg(F.min("tick")).first()[0] == 4000
    last = T.positions(T.track(T.game_rows(clean_readings(rows)), hits=False)).orderBy(F.desc("tick")).first()
    assert _rows(views.view("positions")) == [(7, 5000, last.run, last.x, last.y, last.heading, 5000)]


def test_merged_table_compacts_without_changing_its_rows(spark, d, scratch):
    raw = read(spark, d, "key_log")
    store = ReadingStore(spark, scratch, range_ticks=500)
    for i, p in enumerate([*_split(raw, 3), raw.limit(0)]):
        store.write(p, i)
        store.write(p, i)
    want, before = _rows(S.readings(spark, d)), store.table.files()
    assert _rows(store.readings()) == want
    store.table.compact()
    assert store.table.files() < before
    store.table.remove_replaced()
    again = ReadingStore(spark, scratch, range_ticks=500)
    assert _rows(again.readings()) == want
    files = again.table.files()
    again.table.compact()
    assert again.table.files() == files


def test_a_batch_is_shuffled_once_on_its_way_into_the_store(spark, d, scratch, monkeypatch):
    written = []
    monkeypatch.setattr(MergedTable, "_write", lambda self, rows, *given, write=MergedTable._write, **named: (
        written.append(rows), write(self, rows, *given, **named)))
    store = ReadingStore(spark, scratch)
    store.write(read(spark, d, "key_log"), 0)
    assert written[0]._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert "part" in written[0].columns
    assert _rows(store.readings()) == _rows(S.readings(spark, d))


def test_calc_audit_stream_counts_each_request_once(spark, d, scratch):
    requests = read(spark, d, "calc_requests")
    parts = _split(requests, 3) + [requests.limit(50)]
    src, ck, out = (os.path.join(scratch, x) for x in ("src", "ck", "out"))
    ops = read(spark, d, "calc_ops")
    _feed(parts, src, lambda: LC.start_live_calc_audit(spark, src, ops, out, ck, files_per_trigger=1))
    want = C.audit(C.results(requests), ops)
    assert _rows(LC.read_audit(spark, out), want.columns) == _rows(want)


def test_stats_store_rerun_and_copies(spark, d, scratch):
    subs = read(spark, d, "array_submissions")
    parts = _split(subs, 3)
    store = A.StatsReportStore(spark, scratch)
    for i, p in enumerate(parts):
        store.apply(p, i)
    store.apply(parts[1], 1)
    store.apply(subs.limit(100), 3)
    values, _ = A.array_values(spark, d, "stats")
    assert _rows(store.report()) == _rows(A.stats_report(values))


def test_many_small_files_make_one_batch(spark, d, scratch):
    src, ck = (os.path.join(scratch, x) for x in ("src", "ck"))
    read(spark, d, "key_log").repartition(12).write.parquet(src)
    seen = []
    K.start(spark, src, ck, lambda df, i: seen.append(df.count())).awaitTermination()
    assert seen == [read(spark, d, "key_log").count()]


def test_only_changed_ranges_are_shuffled_once(spark, d, scratch, monkeypatch):
    """Sessions that a batch does not touch stay out of the track, and their stored readings are not merged for it."""
    raw = read(spark, d, "key_log")
    views = K.KeyLogViews(spark, scratch)
    some = raw.where("session_id % 50 = 0")
    views.apply(raw, 0, ("scores",))
    merged, tracked = [], []
    monkeypatch.setattr(views.store.table, "merge", lambda rows, merge=views.store.table.merge: merged.append(rows) or merge(rows))
    monkeypatch.setattr(K.T, "track", lambda r, hits, track=K.T.track: tracked.append(r) or track(r, hits=hits))
    views.apply(some, 1, ("scores",))
    assert not merged
    assert _rows(tracked[0].select("session_id").distinct()) == _rows(some.select("session_id").distinct())
    assert views.store.readings(some.select("session_id", views.store.span().alias("span")).distinct()).count() == merged[0].select("session_id", "tick").distinct().count()
