"""Jobs over the grid game's logs: clean readings, tracks, scores and reports.

Every job starts from the clean key log (one reading per session tick, see
``sources.keylog``) and, when it needs positions, from one ``track`` of it
(``operators.tracks``).  The track carries placements and board sizes inside
the ordered per-session stream, so no job joins the large, skewed log on the
session key; the only joins left are on small per-session or per-placement
tables, or on keys that include the tick or cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqgrid.functions.integers import idiv
from seqgrid.operators import tracks as T
from seqgrid.operators.scan import DEFAULT_BUCKET, running
from seqgrid.plans.output import emit, stored, write_parquet
from seqgrid.session import run_dir
from seqgrid.sources.boards import session_boards as parse_boards
from seqgrid.sources.keylog import ReadingStore, clean_readings, decode
from seqgrid.sources.tables import read

# Revisits within this many position rows count as a loop.
REVISIT_ROWS = 4
# Cells sampled per session, and the default seed, for negative sampling.
SAMPLE_CELLS = 3
SAMPLE_SEED = 42
# A prime above every possible board size (boards are at most 2^31 x 2^31):
# its residue modulo the cell count is a stride coprime to that count, so
# stepping by it visits every cell once before repeating.
SAMPLE_STRIDE_PRIME = 9223372036854775783
# A reading is late when it reached the server this long after the client tick.
LATE_SECONDS = 3600
LEADERBOARD_SIZE = 10

POSITION_COLS = ["session_id", "tick", "run", "x", "y"]


def readings(spark: SparkSession, data_dir: str, fields: list[str] | None = None) -> DataFrame:
    """Clean readings; ``fields`` narrows the carried columns (see ``keylog.summarize``)."""
    raw = read(spark, data_dir, "key_log")
    return clean_readings(raw, fields, raw.count())


def boards(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_boards(read(spark, data_dir, "game_sessions"))


def game_track(spark: SparkSession, data_dir: str, spawns: bool = True, with_boards: bool = False,
               bucket_ticks: int = DEFAULT_BUCKET, running_hits: bool = False) -> DataFrame:
    """The resolved track of every session (readings and placement rows).

    ``running_hits`` adds each run's hits so far, which takes one more round.
    """
    raw = read(spark, data_dir, "key_log")
    log = raw.select("session_id", "tick", decode(F.col("keycode")).alias("cmd"), *T.DELIVERY)
    spawn_rows = read(spark, data_dir, "berry_spawns") if spawns else None
    board_rows = None
    if with_boards:
        board_rows = boards(spark, data_dir).where(F.col("accepted")).select("session_id", "width", "height")
    rows = T.deal_rows(T.game_rows(log, spawn_rows, board_rows), raw.count(), bucket_ticks)
    return T.track(rows, bucket_ticks=bucket_ticks, hits=running_hits)


# ---------------------------------------------------------------- clean log

def key_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean reading per session tick, merged into a table of its own.

    ``ReadingStore.write`` merges further arrivals into such a table.
    """
    store = ReadingStore(spark, run_dir(spark, "key_log_ingest"))
    store.write(read(spark, data_dir, "key_log"), "first")
    return store.readings()


def session_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Board size each session's arguments give, or rejection."""
    return boards(spark, data_dir)


def late_arrivals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: readings, late readings (an hour or more), largest delay."""
    delay = F.unix_micros("received_at") - F.unix_micros("client_ts")
    late = delay >= LATE_SECONDS * 1_000_000
    return readings(spark, data_dir, ["client_ts"]).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(late).alias("late"),
        F.floor(F.max(delay) / F.lit(1_000_000)).cast("bigint").alias("max_delay_s"),
        F.min(F.when(late, F.col("tick"))).alias("first_late_tick"))


def delivery_duplicates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: rows, readings, exact repeats, re-sends and conflicting ticks.

    Three aggregation levels -- whole row, session tick, session -- each
    combined on the map side, so the endless session costs no single task.
    """
    raw = read(spark, data_dir, "key_log")
    whole = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("c"))
    reading = F.struct("keycode", "client_ts")
    per_tick = whole.groupBy("session_id", "tick").agg(
        F.sum("c").alias("rows"),
        F.sum(F.col("c") - 1).alias("repeats"),
        (F.count(F.lit(1)) - 1).alias("resends"),
        F.min(reading).alias("lo"), F.max(reading).alias("hi"))
    conflict = ~(F.col("lo.keycode").eqNullSafe(F.col("hi.keycode"))
                 & F.col("lo.client_ts").eqNullSafe(F.col("hi.client_ts")))
    return per_tick.groupBy("session_id").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("readings"),
        F.sum("repeats").cast("bigint").alias("exact_repeats"),
        F.sum("resends").cast("bigint").alias("resends"),
        F.count_if(conflict).alias("conflicts"))


def tick_gap_report(spark: SparkSession, data_dir: str, bucket_ticks: int = DEFAULT_BUCKET) -> DataFrame:
    """Every stretch of missing ticks between two present ticks of a session.

    The previous present tick comes from the bucketed running scan, so the
    endless session is split by tick range instead of landing in one task.
    """
    ticks = read(spark, data_dir, "key_log").select("session_id", "tick").distinct()
    prev = running(ticks, ["session_id"], ["tick"], idiv(F.col("tick"), bucket_ticks),
                   {"prev": ("max_before", F.col("tick"))})
    gaps = prev.where(F.col("tick") - F.col("prev") > 1)
    return gaps.select("session_id", (F.col("prev") + 1).alias("gap_start"), (F.col("tick") - 1).alias("gap_end"),
                       (F.col("tick") - F.col("prev") - 1).alias("missing"))


def keycode_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings, sessions and first tick per key code of the clean log."""
    out = readings(spark, data_dir, ["keycode"]).groupBy("keycode").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("session_id").alias("sessions"),
        F.min("tick").alias("first_tick"))
    return out.select("keycode", decode(F.col("keycode")).alias("cmd"), "readings", "sessions", "first_tick")


def utc_day(ts: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.expr(f"unix_seconds({ts}) div 86400").cast("int"))


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: sessions started, their players, clean readings, active sessions."""
    started = read(spark, data_dir, "game_sessions").groupBy(utc_day("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("started"), F.count_distinct("player_id").alias("players"))
    active = readings(spark, data_dir, ["client_ts"]).groupBy(utc_day("client_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("session_id").alias("active"))
    out = started.join(active, "day", "full")
    return out.select("day", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                               for c in ["started", "players", "readings", "active"]])


def approx_daily_players(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact readings and HyperLogLog++ estimate of distinct players."""
    rows = readings(spark, data_dir, ["player_id", "client_ts"]).where(F.col("player_id").isNotNull())
    return rows.groupBy(utc_day("client_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("player_id", rsd).cast("double").alias("players_est"))


# ---------------------------------------------------------------- tracks

def resolve_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heading, rejection and move of every kept clean tick."""
    tracked = T.positions(game_track(spark, data_dir, spawns=False))
    return tracked.select("session_id", "tick", "cmd", "heading", "rejected",
                          F.col("dx").cast("int").alias("dx"), F.col("dy").cast("int").alias("dy"))


def head_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and head cell after every kept clean tick, written as the track table."""
    tracked = T.positions(game_track(spark, data_dir, spawns=False))
    return emit(spark, "head_positions", {"track": tracked.select(*POSITION_COLS)}, main="track")


def rejected_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: direction commands, those rejected as reversals, and turns.

    A heading changes exactly at a command that sets it (one on the other
    axis); a restart resets to R, which is also what a run's first tick is
    compared with, so restarts never count as turns.
    """
    tracked = T.positions(game_track(spark, data_dir, spawns=False))
    return tracked.groupBy("session_id", "run").agg(
        F.count_if(F.col("is_dir")).alias("commands"),
        F.count_if(F.col("rejected")).alias("rejected"),
        F.count_if(F.col("setter") & ~F.col("is_restart")).alias("turns"))


def run_lengths(spark: SparkSession, data_dir: str, bucket_ticks: int = DEFAULT_BUCKET) -> DataFrame:
    """Every stretch of successive kept ticks of a run on one heading.

    A stretch starts where a command sets the heading, which is always a command
    on the other axis or a restart.  Stretches are numbered by a running count,
    so one that crosses a border between tick buckets stays whole.
    """
    pos = T.positions(game_track(spark, data_dir, spawns=False, bucket_ticks=bucket_ticks))
    pos = stored(pos.select("session_id", "tick", "run", "heading", F.col("setter").cast("bigint").alias("turn")), "headings")
    numbered = running(pos, ["session_id"], ["tick"], idiv(F.col("tick"), bucket_ticks), {"stretch": ("sum", F.col("turn"))})
    found = numbered.groupBy("session_id", "run", "heading", "stretch").agg(
        F.min("tick").alias("first_tick"), F.max("tick").alias("last_tick"), F.count(F.lit(1)).alias("ticks"))
    return found.select("session_id", "first_tick", "last_tick", "run", "heading", "ticks")


def wall_exits_table(tracked: DataFrame) -> DataFrame:
    """First position outside the board per run (sessions with a board only).

    The figures of a run are plain numbers, which are gathered without sorting its
    positions.  Positions inside are left out by the aggregates: a filter would be
    moved before the track's last step and compute every position several times.
    """
    outside = ((F.col("x") < 0) | (F.col("x") >= F.col("width"))
               | (F.col("y") < 0) | (F.col("y") >= F.col("height")))
    left = F.when(F.col("width").isNotNull() & outside, F.col("tick"))
    exits = T.positions(tracked).groupBy("session_id", "run").agg(
        F.min(left).alias("tick"), F.min_by("x", left).alias("x"), F.min_by("y", left).alias("y"))
    return exits.where("tick IS NOT NULL")


def wall_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    return wall_exits_table(game_track(spark, data_dir, spawns=False, with_boards=True))


def hits_table(tracked: DataFrame) -> DataFrame:
    return (T.positions(tracked).where(F.col("is_hit"))
            .select("session_id", "tick", "run", F.col("berry.spawn_no").alias("spawn_no")))


def berry_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks at which the head lands on the berry current at that tick."""
    return hits_table(game_track(spark, data_dir))


def cell_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every head position with all berries ever placed on its cell in the same session."""
    points = T.positions(game_track(spark, data_dir, spawns=False)).select("session_id", "tick", "run", "x", "y")
    targets = (read(spark, data_dir, "berry_spawns").dropDuplicates(["session_id", "spawn_no"])
               .select("session_id", "x", "y", F.struct("spawn_no", F.col("tick").alias("placed")).alias("target")))
    return (T.cell_matches(points, targets, ["session_id"], "target")
            .select("session_id", "tick", "target.spawn_no", "run", "x", "y", "target.placed"))


def occupied_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Berry placements on cells that the session's head ever held, and those on other cells.

    Both sets are written as tables of their own, ``occupied`` and ``free``; the
    result holds them together, told apart by ``occupied``.
    """
    head = T.positions(game_track(spark, data_dir, spawns=False)).select("session_id", "x", "y")
    cells = stored(head.distinct(), "held-cells")
    points = read(spark, data_dir, "berry_spawns").dropDuplicates(["session_id", "spawn_no"])
    base, sets = run_dir(spark, "occupied_filter"), []
    for name, keep in (("occupied", True), ("free", False)):
        found = write_parquet(T.occupied_filter(points, cells, ["session_id"], keep), f"{base}/{name}")
        sets.append(found.select("session_id", "spawn_no", "tick", "x", "y", F.lit(keep).alias("occupied")))
    return sets[0].unionByName(sets[1])


def scores_table(tracked: DataFrame) -> DataFrame:
    """Ticks, hits, capped score and tick range of every run."""
    runs = T.positions(tracked).groupBy("session_id", "run").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count_if(F.col("is_hit")).alias("hits"),
        F.min("tick").alias("first_tick"),
        F.max("tick").alias("last_tick"))
    return T.capped_scores(runs)


def run_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every run, written as the score table."""
    return emit(spark, "run_scores", {"scores": scores_table(game_track(spark, data_dir))}, main="scores")


def collisions_table(visited: DataFrame) -> DataFrame:
    """Position rows whose cell is held by the body (the last ``length`` rows of the run)."""
    pos = T.positions(visited)
    length = T.body_length_before(pos)
    prev = F.col("prev")
    hit = prev.isNotNull() & (F.col("rn") - prev["rn"] <= length)
    return pos.where(hit).select(*POSITION_COLS, length.alias("length"), (F.col("tick") - prev["tick"]).alias("gap"))


def body_visits(tracked: DataFrame) -> DataFrame:
    """Placements and positions that may lie on the body, with their previous visit and the run's hits so far.

    A body is never longer than the cap on the score, so no earlier visit counts.
    """
    rows = tracked.select(*POSITION_COLS, "_bucket", "kind", "rn", "spawn_no", "sx", "sy", "width", "height", "is_hit", "is_restart")
    visited = T.previous_visits(rows, within=T.SCORE_CAP)
    needed = F.col("prev").isNotNull() | F.col("is_hit") | F.col("is_restart") | (F.col("kind") == T.SPAWN)
    return T.run_hits(stored(visited.where(needed), "body-visits"))


def body_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return collisions_table(body_visits(game_track(spark, data_dir)))


def revisits_table(visited: DataFrame, k: int) -> DataFrame:
    pos = T.positions(visited)
    prev = F.col("prev")
    hit = prev.isNotNull() & (F.col("rn") - prev["rn"] <= k)
    return pos.where(hit).select(*POSITION_COLS, (F.col("tick") - prev["tick"]).alias("gap"))


def recent_revisits(spark: SparkSession, data_dir: str, k: int = REVISIT_ROWS) -> DataFrame:
    """Ticks whose cell equals one of the previous ``k`` positions of the run."""
    return revisits_table(T.previous_visits(game_track(spark, data_dir, spawns=False), within=k), k)


def berry_placement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every placement of sessions with a board: interior, on head or body, valid.

    A placement row of the track holds the latest position at or before it
    and the run's hits so far; its previous visit on the placement's cell
    (head row included) lies on the body when it is within that many rows.
    """
    visited = body_visits(game_track(spark, data_dir, with_boards=True))
    spawn = visited.where((F.col("kind") == T.SPAWN) & F.col("width").isNotNull())
    x, y = F.col("sx"), F.col("sy")
    interior = x.between(1, F.col("width") - 2) & y.between(1, F.col("height") - 2)
    length = F.least(F.col("hits"), F.lit(T.SCORE_CAP))
    prev = F.col("prev")
    no_position = F.col("rn") == 0
    on_body = F.when(no_position, (x == 0) & (y == 0)).otherwise(
        prev.isNotNull() & (F.col("rn") - prev["rn"] <= length))
    return spawn.select("session_id", "spawn_no", "tick", x.alias("x"), y.alias("y"),
                        interior.alias("interior"), on_body.alias("on_body"), (interior & ~on_body).alias("valid"))


def berry_time_to_eat(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every placement: first hit, ticks until it and number of hits."""
    spawns = read(spark, data_dir, "berry_spawns").dropDuplicates(["session_id", "spawn_no"])
    hits = hits_table(game_track(spark, data_dir)).groupBy("session_id", "spawn_no").agg(
        F.min("tick").alias("first_hit"), F.count(F.lit(1)).alias("hits"))
    out = spawns.join(hits, ["session_id", "spawn_no"], "left")
    return out.select("session_id", "spawn_no", "tick", "first_hit",
                      (F.col("first_hit") - F.col("tick")).alias("wait"),
                      F.coalesce(F.col("hits"), F.lit(0)).cast("bigint").alias("hits"))


# ---------------------------------------------------------------- cells

def inside_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position rows inside a positive board of a session with accepted arguments."""
    pos = T.positions(game_track(spark, data_dir, spawns=False, with_boards=True))
    inside = ((F.col("width") > 0) & (F.col("height") > 0)
              & (F.col("x") >= 0) & (F.col("x") < F.col("width"))
              & (F.col("y") >= 0) & (F.col("y") < F.col("height")))
    return pos.where(inside)


def cell_visit_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits and distinct sessions per board size and cell."""
    return inside_positions(spark, data_dir).groupBy("width", "height", "x", "y").agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("session_id").alias("sessions"))


def board_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the board each session's head covered, over all runs."""
    pos = T.positions(game_track(spark, data_dir, spawns=False, with_boards=True))
    pos = pos.where((F.col("width") > 0) & (F.col("height") > 0))
    inside = ((F.col("x") >= 0) & (F.col("x") < F.col("width"))
              & (F.col("y") >= 0) & (F.col("y") < F.col("height")))
    cells = pos.select("session_id", "width", "height",
                       F.when(inside, F.struct("x", "y")).alias("cell")).distinct()
    out = cells.groupBy("session_id", "width", "height").agg(F.count("cell").alias("visited"))
    size = (F.col("width").cast("bigint") * F.col("height").cast("bigint"))
    return out.select("session_id", size.alias("cells"), "visited",
                      (F.col("visited") / size).alias("coverage"))


def approx_distinct_cells(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact position rows and HyperLogLog++ estimate of distinct cells per session."""
    pos = T.positions(game_track(spark, data_dir, spawns=False))
    return pos.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.xxhash64("x", "y"), rsd).cast("double").alias("cells_est"))


def free_cell_samples(spark: SparkSession, data_dir: str, k: int = SAMPLE_CELLS,
                      seed: int = SAMPLE_SEED) -> DataFrame:
    """``k`` interior cells per session that its head never visited.

    Candidates are the interior cells in a seeded order: index ``j`` maps to
    cell ``(offset + j * stride) mod N`` of the ``N`` interior cells, a
    permutation because the stride is coprime to ``N``.  The first ``k + V``
    candidates of a session with ``V`` visited interior cells hold at least
    ``k`` free ones (or all of them), so only those are generated -- never
    the whole board -- and the first ``k`` free ones by ``j`` are kept.  The
    choice depends only on the seed, the session and its visits.
    """
    pos = T.positions(game_track(spark, data_dir, spawns=False, with_boards=True))
    pos = pos.where(F.col("width") >= 3).where(F.col("height") >= 3)
    interior = (F.col("x").between(1, F.col("width") - 2) & F.col("y").between(1, F.col("height") - 2))
    visited = pos.where(interior).select("session_id", "x", "y").distinct()
    visited_n = visited.groupBy("session_id").agg(F.count(F.lit(1)).alias("v"))
    sessions = (pos.select("session_id", "width", "height").distinct()
                .join(visited_n, "session_id", "left"))
    iw = F.col("width").cast("bigint") - 2
    n = iw * (F.col("height").cast("bigint") - 2)
    m = F.least(n, F.coalesce(F.col("v"), F.lit(0)) + k)
    stride = F.pmod(F.lit(SAMPLE_STRIDE_PRIME), n)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("session_id")), n)
    base = sessions.select("session_id", iw.alias("iw"), n.alias("n"), m.alias("m"),
                           stride.alias("stride"), offset.alias("offset"))
    cand = explode_range(base, ["session_id", "iw", "n", "stride", "offset"], F.lit(0).cast("bigint"),
                         F.col("m"), "j")
    cell = F.pmod((F.col("offset").cast("decimal(38,0)")
                   + F.col("j").cast("decimal(38,0)") * F.col("stride").cast("decimal(38,0)")),
                  F.col("n").cast("decimal(38,0)")).cast("bigint")
    cand = cand.select("session_id", "j", (F.pmod(cell, F.col("iw")) + 1).alias("x"),
                       (idiv(cell, F.col("iw")) + 1).alias("y"))
    free = cand.join(visited, ["session_id", "x", "y"], "left_anti")
    w = Window.partitionBy("session_id").orderBy("j")
    ranked = free.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("session_id", F.col("rank").cast("int"), F.col("x").cast("int"), F.col("y").cast("int"))


def explode_range(df: DataFrame, keep: list[str], start, stop, name: str, chunk: int = 1 << 16) -> DataFrame:
    """One row per integer in ``[start, stop)`` of each row, generated in chunks
    of ``chunk`` so a long range never becomes one huge array."""
    spans = df.select(*keep, start.alias("_start"), stop.alias("_stop")).where(F.col("_stop") > F.col("_start"))
    spans = spans.withColumn("_c", F.explode(F.sequence(
        F.lit(0).cast("bigint"), idiv(F.col("_stop") - F.col("_start") - 1, chunk))))
    lo = F.col("_start") + F.col("_c") * chunk
    hi = F.least(lo + chunk, F.col("_stop")) - 1
    return spans.select(*keep, F.explode(F.sequence(lo, hi)).alias(name))


# ---------------------------------------------------------------- summaries

def session_figures(tracked: DataFrame, clean: DataFrame) -> DataFrame:
    """Per-session figures of the clean log and its track, one row per session."""
    reads = clean.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("readings"), F.max("tick").alias("last_tick"),
        F.min(F.when(F.col("cmd") == "quit", F.col("tick"))).alias("quit_tick"))
    scores = scores_table(tracked).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("runs"), F.sum("ticks").alias("kept_ticks"),
        F.max("score").alias("best_score"), F.sum("hits").alias("hits"))
    return reads.join(scores, "session_id", "left")


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per session of the session table or the log, written as a table."""
    # Scores, exits and collisions all read the track, which is stored.
    tracked = game_track(spark, data_dir, with_boards=True)
    visited = body_visits(tracked)
    figures = session_figures(tracked, readings(spark, data_dir, ["keycode"]))
    exits = wall_exits_table(tracked).groupBy("session_id").agg(F.count(F.lit(1)).alias("exits"))
    collisions = collisions_table(visited).groupBy("session_id").agg(F.count(F.lit(1)).alias("collisions"))
    sessions = read(spark, data_dir, "game_sessions").select("session_id", "player_id")
    board = boards(spark, data_dir)
    out = (sessions.join(board, "session_id", "left")
           .join(figures, "session_id", "full")
           .join(exits, "session_id", "left")
           .join(collisions, "session_id", "left"))
    zero = F.lit(0).cast("bigint")
    has_board = F.coalesce(F.col("accepted"), F.lit(False))
    out = out.select(
        "session_id", "player_id", "accepted", "width", "height",
        F.coalesce("readings", zero).alias("readings"), F.coalesce("kept_ticks", zero).cast("bigint").alias("kept_ticks"),
        "last_tick", "quit_tick", F.coalesce("runs", zero).alias("runs"),
        F.coalesce("best_score", zero).alias("best_score"), F.coalesce("hits", zero).cast("bigint").alias("hits"),
        F.when(has_board, F.coalesce("exits", zero)).alias("exits"),
        F.coalesce("collisions", zero).alias("collisions"))
    return emit(spark, "session_summary", {"summary": out}, main="summary")


def player_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per player of the session table."""
    tracked = game_track(spark, data_dir)
    per_session = scores_table(tracked).groupBy("session_id").agg(
        F.sum("ticks").alias("ticks"), F.max("score").alias("best_score"), F.sum("hits").alias("hits"))
    sessions = read(spark, data_dir, "game_sessions").select("session_id", "player_id", "started_at")
    joined = sessions.join(per_session, "session_id", "left")
    return joined.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count("ticks").alias("played"),
        F.coalesce(F.sum("ticks"), F.lit(0)).cast("bigint").alias("ticks"),
        F.coalesce(F.max("best_score"), F.lit(0)).cast("bigint").alias("best_score"),
        F.coalesce(F.sum("hits"), F.lit(0)).cast("bigint").alias("hits"),
        F.min("started_at").alias("first_start"),
        F.max("started_at").alias("last_start"))


def player_leaderboard(spark: SparkSession, data_dir: str, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """The top players by best run score, then hits, then id."""
    players = player_summary(spark, data_dir).where(F.col("played") > 0)
    order = [F.col("best_score").desc(), F.col("hits").desc(), F.col("player_id")]
    # A top-k (TakeOrderedAndProject): each task keeps its own best ``size``
    # rows, so only ``size`` rows per task reach the final merge.
    top = players.orderBy(*order).limit(size)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int"), "player_id", "best_score", "hits")
