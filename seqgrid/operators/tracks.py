"""Movement analysis over per-tick command logs: headings, positions, runs,
targets (berries), revisits and collisions.

The rules are those of a grid game's main loop, restated for tables:

* the heading starts at R; a restart sets it to R; a command L, R, U or D sets
  it unless it is the exact opposite of the current heading (then it is
  *rejected*); the first quit ends the log;
* each tick moves the head one cell in the heading (a restart tick moves to
  (0, 0)); a restart opens a new *run* and every run starts at (0, 0);
* the current target of a tick is the placement with the greatest number
  among those placed at an earlier tick; landing on it is a *hit*.

The heading needs no sequential loop: a command on the heading's axis either
repeats it or is rejected, and one on the other axis is always accepted, so
the heading is set exactly by the commands whose axis differs from the
previous command's (a restart counting as an R).  The heading is then "the
latest such command", the position a running sum, the hit count a running
sum restarted at each run: all prefix computations.

Windows over ``(session, tick bucket)`` compute them, so a session holding a
large share of all ticks spreads over many tasks.  What a bucket cannot know, the
state in which the session enters it, follows from the last rows of the buckets
before it; only moves before the bucket's first sure turn depend on the heading
then, so they are counted and placed afterwards.  Placements and board sizes
travel in the same ordered stream as extra row kinds, which hands each tick its
current target and its board without any join on the session key (which would be
skewed).  The log is shuffled and sorted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from seqgrid.functions.integers import idiv
from seqgrid.operators.scan import DEFAULT_BUCKET, running
from seqgrid.operators.spread import deal
from seqgrid.plans.output import stored

READING, SPAWN, BOARD, START, QUIT = 0, 1, 2, 3, 4

# Opposite headings: a command equal to the opposite of the heading is rejected.
DIRECTIONS = ["L", "R", "U", "D"]
HORIZONTAL = ["L", "R"]
# Target hits per run stop counting toward the score (and body length) at this cap.
SCORE_CAP = 256

KEY = ["session_id"]
ORDER = ["tick", "kind"]
# Of several deliveries of a tick, the first by these columns counts.
DELIVERY = ["received_at", "event_id", "keycode"]


def _lit_null(t: str) -> Column:
    return F.lit(None).cast(t)


def game_rows(readings: DataFrame, spawns: DataFrame | None = None, boards: DataFrame | None = None,
              starts: DataFrame | None = None, quits: bool = False) -> DataFrame:
    """One ordered stream per session: readings, placements and the board.

    ``readings``: ``session_id, tick, cmd``; ``spawns``: ``session_id,
    spawn_no, tick, x, y`` (copies allowed); ``boards``: ``session_id,
    width, height``.  Placements sort after the reading of the same tick, so
    a reading at tick t sees only placements of earlier ticks; the board row
    sorts first (tick -1).

    ``readings`` may hold raw deliveries, several per tick, if they carry the
    ``DELIVERY`` columns; the track then keeps the first one of every tick.

    ``starts`` resumes sessions whose earlier ticks are left out: ``session_id,
    tick, run, x, y, heading`` as of a tick before all others.

    With ``quits`` the track keeps the quit that ends a session, as a row of ``kind`` 4.
    """
    cols = ["session_id", "tick", "kind", "cmd", "spawn_no", "sx", "sy", "width", "height"]
    raw = [c for c in DELIVERY if c in readings.columns]
    cols += raw
    parts = [readings.select("session_id", "tick", F.lit(READING).alias("kind"), "cmd", *raw,
                             _lit_null("bigint").alias("spawn_no"), _lit_null("int").alias("sx"),
                             _lit_null("int").alias("sy"), _lit_null("int").alias("width"),
                             _lit_null("int").alias("height"))]
    if spawns is not None:
        parts.append(spawns.dropDuplicates(["session_id", "spawn_no"]).select(
            "session_id", "tick", F.lit(SPAWN).alias("kind"), _lit_null("string").alias("cmd"), "spawn_no",
            F.col("x").alias("sx"), F.col("y").alias("sy"), _lit_null("int").alias("width"),
            _lit_null("int").alias("height")))
    if boards is not None:
        parts.append(boards.select(
            "session_id", F.lit(-1).cast("bigint").alias("tick"), F.lit(BOARD).alias("kind"),
            _lit_null("string").alias("cmd"), _lit_null("bigint").alias("spawn_no"),
            _lit_null("int").alias("sx"), _lit_null("int").alias("sy"), "width", "height"))
    if starts is not None:
        parts.append(starts.select(
            "session_id", "tick", F.lit(START).alias("kind"), F.col("heading").alias("cmd"),
            F.struct(F.col("run"), F.col("x"), F.col("y")).alias("start")))
        cols.append("start")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.select(*cols, *[F.lit(True).alias("quits")] * quits)


def deal_rows(rows: DataFrame, size: int, bucket_ticks: int = DEFAULT_BUCKET) -> DataFrame:
    """``game_rows``, about ``size`` of them, dealt to tasks as ``track`` needs them (with the same ``bucket_ticks``)."""
    return deal(rows.withColumn("_bucket", idiv(F.col("tick"), bucket_ticks)), size, *KEY, "_bucket")


def _stretches(rows: DataFrame) -> DataFrame:
    """One row for a reading and the ``_more`` readings after it that bring no command and miss no tick.

    Of several deliveries of a tick only the first counts.  The rows stay in the
    order that the track needs, so they are sorted only here.
    """
    order = [*ORDER, *[c for c in DELIVERY if c in rows.columns]]
    w = Window.partitionBy(*KEY, "_bucket").orderBy(*order)
    before, after_reading = F.lag("tick").over(w), (F.col("kind") == READING) & (F.lag("kind").over(w) == READING)
    again = after_reading & F.col("tick").eqNullSafe(before) if set(DELIVERY) <= set(rows.columns) else F.lit(False)
    goes_on = after_reading & F.col("cmd").isNull() & (F.col("tick") == before + 1)
    rows = rows.withColumns({"_again": F.coalesce(again, F.lit(False)), "_goes_on": F.coalesce(goes_on, F.lit(False)),
                             "_till": before, "_last": F.lead("kind").over(w).isNull()})
    # The row after a stretch knows its last tick, so a bucket's last row stays until that is read.
    rows = rows.where("_last OR NOT (_again OR _goes_on)").withColumn("_till", F.lead("_till").over(w))
    more = F.when((F.col("kind") == READING) & ~F.coalesce(F.col("cmd") == "quit", F.lit(False)), F.col("_till") - F.col("tick"))
    return (rows.where("NOT _again").withColumn("_more", F.coalesce(more, F.lit(0)))
            .drop("_again", "_goes_on", "_till", "_last", *DELIVERY))


def _single_ticks(rows: DataFrame) -> DataFrame:
    """The rows of ``_stretches``, with the state after their last reading, as one row per reading with its own state."""
    rows = rows.withColumn("_i", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_more"))))
    first, left = F.col("_i") == 0, F.col("_more") - F.col("_i")
    unsure, opened = F.col("_head").isNull(), F.col("_first").isNotNull()
    own = {"tick": F.col("tick") + F.col("_i"), "cmd": F.when(first, F.col("cmd")), "_end": F.col("_end") & (left == 0),
           "rn": F.col("rn") - left, "_n0": F.col("_n0") - F.when(unsure & ~opened, left).otherwise(0),
           "_n1": F.col("_n1") - F.when(unsure & opened, left).otherwise(0)}
    own |= {c: F.col(c) & first for c in ["is_restart", "is_dir", "setter", "_opens", "_quit"]}
    own |= {c: F.col(c) - step * left for c, step in zip("xy", _step(F.col("_head")))}
    return rows.select(*[own[c].alias(c) if c in own else F.col(c) for c in rows.columns if c not in ("_i", "_more")])


def _axis(heading: Column) -> Column:
    """H or V, the axis of a heading or command; a restart counts as an R."""
    return F.when(heading.isin([*HORIZONTAL, "restart"]), F.lit("H")).when(heading.isNotNull(), F.lit("V"))


def _step(heading: Column) -> tuple[Column, Column]:
    """What one move in ``heading`` adds to x and y."""
    return (F.when(heading == "R", 1).when(heading == "L", -1).otherwise(0),
            F.when(heading == "D", 1).when(heading == "U", -1).otherwise(0))


def _latest(col: Column, over: WindowSpec) -> Column:
    return F.last(col, ignorenulls=True).over(over)


def _bucket_tracks(rows: DataFrame, bucket_ticks: int) -> DataFrame:
    """Each tick bucket's track as far as the bucket itself tells it.

    Until the first command that surely sets the heading (``_head``), moves are
    only counted: ``_n0`` before the bucket's first command (``_first``), ``_n1``
    after it.  ``_fresh`` rows follow a restart, so their position is final.
    ``_end`` marks a bucket's last row, whose running values sum the bucket up.

    Most readings bring no command: the head goes on as before.  A stretch of them
    is computed as one row, and laid out tick by tick at the end.
    """
    reading, start_row, cmd = F.col("kind") == READING, F.col("kind") == START, F.col("cmd")
    start = {c: F.coalesce(F.col(f"start.{c}"), F.lit(0)) if "start" in rows.columns else F.lit(0) for c in ["run", "x", "y"]}
    w = Window.partitionBy(*KEY, "_bucket").orderBy(*ORDER)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    if "_bucket" not in rows.columns:
        rows = rows.withColumn("_bucket", idiv(F.col("tick"), bucket_ticks))
    rows = _stretches(rows)
    # A NULL command is no command: every test on it is false, never NULL.
    rows = rows.withColumns({
        "is_restart": reading & F.coalesce(cmd == "restart", F.lit(False)),
        "is_dir": reading & F.coalesce(cmd.isin(DIRECTIONS), F.lit(False)),
        "_quit": reading & F.coalesce(cmd == "quit", F.lit(False))})
    rows = rows.withColumns({
        "_quits": F.count_if("_quit").over(upto),
        "_before": _latest(F.when(F.col("is_dir") | F.col("is_restart") | start_row, _axis(cmd)), before),
        "_board": F.max(F.when(F.col("kind") == BOARD, F.struct("width", "height"))).over(upto),
        "_berry": F.max(F.when(F.col("kind") == SPAWN, F.struct("spawn_no", "sx", "sy"))).over(upto)})
    # The first quit stays for now, to end the buckets after it as well.
    rows = rows.where(~reading | (F.col("_quits") == 0) | (F.col("_quit") & (F.col("_quits") == 1)))
    played = reading & ~F.col("_quit")
    rows = rows.withColumns({
        "setter": F.col("is_restart") | start_row | (F.col("is_dir") & F.coalesce(_axis(cmd) != F.col("_before"), F.lit(False))),
        "_opens": F.col("is_dir") & F.col("_before").isNull()})
    rows = rows.withColumns({
        "_head": _latest(F.when(F.col("setter"), F.when(F.col("is_restart"), F.lit("R")).otherwise(cmd)), upto),
        "_first": _latest(F.when(F.col("_opens"), cmd), upto),
        "run": F.sum(F.col("is_restart").cast("bigint") + start["run"]).over(upto),
        "rn": F.sum(F.when(played, F.col("_more") + 1).otherwise(0)).over(upto),
        "_end": F.lead("tick").over(w).isNull()})
    # A restart itself does not move the head, the readings after it do.
    moves, unsure = F.col("_more") + F.when(F.col("is_restart"), 0).otherwise(1), played & F.col("_head").isNull()
    dx, dy = _step(F.col("_head"))
    rows = rows.withColumns({
        "x": F.sum(F.when(played, dx * moves).otherwise(start["x"]).cast("bigint")).over(upto),
        "y": F.sum(F.when(played, dy * moves).otherwise(start["y"]).cast("bigint")).over(upto),
        "_n0": F.sum(F.when(unsure & F.col("_first").isNull(), moves).otherwise(0)).over(upto),
        "_n1": F.sum(F.when(unsure & F.col("_first").isNotNull(), moves).otherwise(0)).over(upto)})
    at_restart = F.struct((F.col("x") - dx * F.col("_more")).alias("x"), (F.col("y") - dy * F.col("_more")).alias("y"))
    rows = rows.withColumn("_reset", _latest(F.when(F.col("is_restart"), at_restart), upto))
    fresh = F.col("_reset").isNotNull()
    return _single_ticks(rows.select(
        *KEY, "_bucket", *ORDER, "_more", "cmd", "spawn_no", "sx", "sy", "is_restart", "is_dir", "setter", "_opens", "_quit",
        (F.col("_quits") > 0).alias("_over"), "_board", "_berry", "_head", "_first", "run", "rn", "_end", fresh.alias("_fresh"),
        *[(F.col(c) - F.coalesce(F.col("_reset")[c], F.lit(0))).alias(c) for c in "xy"],
        *[F.when(fresh, 0).otherwise(F.col(c)).alias(c) for c in ["_n0", "_n1"]]))


def _entries(ends: DataFrame) -> DataFrame:
    """The state in which a session enters each of its tick buckets but the first, from every bucket's last row."""
    w = Window.partitionBy(*KEY).orderBy("_bucket")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.withColumns({
        "over": F.coalesce(F.max("_over").over(before), F.lit(False)), "no": F.row_number().over(w),
        "board": F.max("_board").over(before), "berry": F.max("_berry").over(before),
        "axis": F.coalesce(_latest(_axis(F.coalesce("_head", "_first")), before), F.lit("H"))})
    opened = F.when(_axis(F.col("_first")) != F.col("axis"), F.col("_first"))
    ends = ends.withColumn("head", F.coalesce(_latest(F.coalesce("_head", opened), before), F.lit("R")))
    after_first, live = F.coalesce(opened, "head"), ~F.col("over")
    ends = ends.withColumns({f"_d{c}": F.when(live, F.col(c) + F.col("_n0") * n0 + F.col("_n1") * n1).otherwise(0)
                             for c, n0, n1 in zip("xy", _step(F.col("head")), _step(after_first))})
    total = {f"_t{c}": F.sum(f"_d{c}").over(upto) for c in "xy"}
    ends = ends.withColumns(total).withColumn(
        "_base", _latest(F.when(F.col("_fresh") & live, F.struct(*[(F.col(f"_t{c}") - F.col(f"_d{c}")).alias(c) for c in "xy"])), before))
    so_far = {c: F.sum(F.when(live, F.col(c)).otherwise(0)).over(before) for c in ["run", "rn"]}
    so_far |= {c: F.col(f"_t{c}") - F.col(f"_d{c}") - F.coalesce(F.col("_base")[c], F.lit(0)) for c in "xy"}
    state = F.struct("over", "board", "berry", "head", *[v.alias(c) for c, v in so_far.items()])
    return ends.select(*KEY, "_bucket", "no", state.alias("_in")).where("no > 1").drop("no")


def track(rows: DataFrame, bucket_ticks: int = DEFAULT_BUCKET, hits: bool = True, store: bool = True) -> DataFrame:
    """Resolve headings, positions, runs, targets and hits of ``game_rows``.

    Returns reading rows (``kind`` 0) up to but excluding each session's first
    quit, plus placement rows (``kind`` 1), with: ``run``, ``heading``,
    ``rejected``, ``setter`` (the command set the heading), ``dx, dy``,
    ``x, y`` (for a placement row: the latest position at or before it),
    ``rn`` (position rows so far), ``width, height`` (NULL without a board),
    ``berry`` (current target struct ``spawn_no, sx, sy``), ``is_hit`` and
    ``hits`` (hits of the run so far, inclusive).

    With ``store`` the buckets' own tracks are written to the shared folder
    and read back: the rows are shuffled and sorted once, however often the
    result is used.
    """
    quits = "quits" in rows.columns
    keep = (lambda df, name: stored(df, name)) if store else (lambda df, name: df)
    rows = keep(_bucket_tracks(rows, bucket_ticks), "bucket-tracks")
    # Few sessions last longer than a bucket, so this table is small and its join needs no shuffle.
    entries = keep(_entries(rows.where("_end")), "bucket-entries")
    rows = rows.join(entries, [*KEY, "_bucket"], "left")
    came = {c: F.coalesce(F.col(f"_in.{c}"), F.lit(v)) for c, v in
            {"over": False, "head": "R", "run": 0, "rn": 0, "x": 0, "y": 0}.items()}
    ends = F.col("_quit") if not quits else F.lit(False)
    rows = rows.where((F.col("kind") != BOARD) & ((F.col("kind") != READING) | ~(ends | came["over"])))
    if quits:
        rows = rows.withColumn("kind", F.when(F.col("_quit"), QUIT).otherwise(F.col("kind")))
    opened = F.when(_axis(F.col("_first")) != _axis(came["head"]), F.col("_first"))
    live, after_first = ~came["over"], F.coalesce(opened, came["head"])
    own = {c: F.when(live, F.col(c)).otherwise(0) for c in ["run", "rn"]}
    moves = {c: F.when(live, F.col(c) + F.col("_n0") * n0 + F.col("_n1") * n1).otherwise(0)
             for c, n0, n1 in zip("xy", _step(came["head"]), _step(after_first))}
    board, berry = (F.greatest(F.col(f"_in.{c}"), F.col(f"_{c}")) for c in ["board", "berry"])
    rows = rows.select(
        *KEY, "_bucket", *ORDER, "cmd", "spawn_no", "sx", "sy", "is_restart", "is_dir",
        (F.col("setter") | (F.col("_opens") & opened.isNotNull())).alias("setter"),
        F.when(live, F.coalesce("_head", after_first)).otherwise(came["head"]).alias("heading"),
        *[(came[c] + v).alias(c) for c, v in own.items()],
        *[F.when(live & F.col("_fresh"), F.col(c)).otherwise(came[c] + v).alias(c) for c, v in moves.items()],
        board["width"].alias("width"), board["height"].alias("height"), berry.alias("berry"))
    moving, b = (F.col("kind") == READING) & ~F.col("is_restart"), F.col("berry")
    rows = rows.withColumns({
        "rejected": F.col("is_dir") & ~F.col("setter") & F.coalesce(F.col("cmd") != F.col("heading"), F.lit(False)),
        **{name: F.when(moving, step).otherwise(0) for name, step in zip(["dx", "dy"], _step(F.col("heading")))},
        "is_hit": (F.col("kind") == READING) & b.isNotNull() & (F.col("x") == b["sx"]) & (F.col("y") == b["sy"])})
    return run_hits(rows) if hits else rows


def run_hits(tracked: DataFrame) -> DataFrame:
    """Add ``hits``, the hits of the run so far; rows that are neither a hit nor a restart may be left out before."""
    return running(tracked, KEY, ORDER, "_bucket", {
        "hits": ("segsum", F.col("is_hit").cast("bigint"), F.col("is_restart")),
    })


def positions(tracked: DataFrame) -> DataFrame:
    """The reading rows of a ``track`` result."""
    return tracked.where(F.col("kind") == READING)


def body_length_before(tracked: DataFrame) -> Column:
    """Hits of the run strictly before this row, capped: the body length."""
    return F.least(F.col("hits") - F.col("is_hit").cast("bigint"), F.lit(SCORE_CAP))


def capped_scores(runs: DataFrame) -> DataFrame:
    """Score table from the totals of every run: hits count up to the cap."""
    return runs.select("session_id", "run", "ticks", "hits",
                       F.least(F.col("hits"), F.lit(SCORE_CAP)).cast("bigint").alias("score"),
                       (F.col("hits") > SCORE_CAP).alias("over_cap"), "first_tick", "last_tick")


def previous_visits(tracked: DataFrame, bucket_ticks: int = DEFAULT_BUCKET, within: int | None = None) -> DataFrame:
    """Add ``prev``, the latest earlier position row of the same run on the same cell.

    For reading rows the cell is the head's; for placement rows the cell is
    the placement's, and ``prev`` is the latest position row on it at or
    before the placement, within the run current at the placement.  ``prev``
    is a struct ``tick, rn``.  The scan is keyed by cell, bucketed by tick, so
    a cell visited by a large share of all rows is still split.

    With ``within``, ``prev`` is NULL when it lies more than so many position rows
    back.  Buckets then hold ``bucket_ticks`` positions and the last ``within`` of
    the bucket before, so none needs to know more of the others.
    """
    spawn = F.col("kind") == SPAWN
    cells = tracked.withColumns({
        "cx": F.when(spawn, F.col("sx").cast("bigint")).otherwise(F.col("x")),
        "cy": F.when(spawn, F.col("sy").cast("bigint")).otherwise(F.col("y")),
    })
    by, seen = ["session_id", "run", "cx", "cy"], F.when(F.col("kind") == READING, F.struct("tick", "rn"))
    if within is None:
        return running(cells, by, ORDER, idiv(F.col("tick"), bucket_ticks), {"prev": ("max_before", seen)})
    size = max(bucket_ticks, within)
    own = idiv(F.col("rn"), size)
    also_next = (F.col("kind") == READING) & (F.col("rn") % size >= size - within)
    # Dealt by part and not by cell: neighbours stay together, so their rows shrink well on the way.
    cells = (cells.withColumn("_part", F.explode(F.when(also_next, F.array(own, own + 1)).otherwise(F.array(own))))
             .repartition("session_id", "_part"))
    before = Window.partitionBy(*by, "_part").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1)
    found = cells.withColumn("prev", _latest(seen, before)).where(F.col("_part") == own).drop("_part")
    return found.withColumn("prev", F.when(F.col("rn") - F.col("prev.rn") <= within, F.col("prev")))


# Default board of the game, used when no size is given.
DEFAULT_WIDTH, DEFAULT_HEIGHT = 46, 20


def running_positions(moves: DataFrame, order: list[str], by: list[str], bucket: Column,
                      dx: str = "dx", dy: str = "dy") -> DataFrame:
    """Positions from displacements: ``x, y`` after each row's move, from (0, 0).

    ``bucket`` cuts each group's order into ranges (say ``step div 65536``),
    so a group holding a large share of all rows is spread over many tasks.
    """
    return running(moves, by, order, bucket, {
        "x": ("sum", F.col(dx).cast("bigint")), "y": ("sum", F.col(dy).cast("bigint"))})


def bounds_exits(points: DataFrame, by: list[str], step: str = "step",
                 width: int = DEFAULT_WIDTH, height: int = DEFAULT_HEIGHT) -> DataFrame:
    """``by, step, x, y``: each group's first point outside ``[0, width) x [0, height)``."""
    outside = (F.col("x") < 0) | (F.col("x") >= width) | (F.col("y") < 0) | (F.col("y") >= height)
    first = points.where(outside).groupBy(*by).agg(F.min(F.struct(step, "x", "y")).alias("_f"))
    return first.select(*by, F.col(f"_f.{step}").alias(step), "_f.x", "_f.y")


def cell_matches(points: DataFrame, targets: DataFrame, by: list[str], target_id: str = "target_id") -> DataFrame:
    """Every point paired with each target on the same cell (equi-join on ``by, x, y``).

    The join key holds the cell, so a busy group is spread over its cells;
    adaptive execution splits a hot cell.
    """
    t = targets.select(*by, target_id, "x", "y")
    return points.join(t, [*by, "x", "y"], "inner")


def occupied_filter(points: DataFrame, occupied: DataFrame, by: list[str], keep: bool = True) -> DataFrame:
    """The points on (``keep``) or off an occupied cell; a semi or anti join,
    so a point appears at most once however often its cell is listed."""
    cells = occupied.select(*by, "x", "y")
    return points.join(cells, [*by, "x", "y"], "left_semi" if keep else "left_anti")
