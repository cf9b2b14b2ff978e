"""Key log jobs that run as streams or as repeated batches.

The raw key log arrives out of order, with copies, re-sends and rows up to
three days late, and a late row for an early tick changes every later
position of its session.  All jobs here share one pattern:

1. the rows of a micro-batch (or nightly batch) merge into the ``ReadingStore``;
2. for every session that the batch touches, the track goes on from the state
   stored before its earliest changed range of ticks.  New ticks at the end of
   an endless session thus never read its earlier ranges, and a late row costs
   the ranges from its own one on;
3. one summary per session and range is merged into a table: where the head was
   at its end, and the totals of every run within it.  A newer summary of a range
   replaces the older one, so runs that a late restart or quit takes away vanish.

The live tables (positions, scores, wall exits, minutes) are sums over these
summaries.  Streams use ``foreachBatch`` with a checkpoint folder, so a stopped
stream resumes where its offsets stop, and a batch that runs again is known by
its id and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seqgrid.operators import tracks as T
from seqgrid.plans.output import stored
from seqgrid.sources.keylog import RANGE_TICKS, ReadingStore, part_of
from seqgrid.sources.merged import MergedTable
from seqgrid.sources.tables import read_stream

RANGE = ["session_id", "span"]
# What is current of a range is its newest row; ``version`` counts the table's changes.
TRACK_VIEWS = {"positions", "scores", "exits"}


def newest(rows: DataFrame) -> DataFrame:
    """The newest summary of every range."""
    rest = [c for c in rows.columns if c not in RANGE]
    found = rows.groupBy(*RANGE).agg(F.max_by(F.struct(*rest), "version").alias("_r"))
    return found.select(*RANGE, *[F.col(f"_r.{c}").alias(c) for c in rest])


def range_summaries(tracked: DataFrame, ranges: DataFrame, span: Column) -> DataFrame:
    """One row for each of ``ranges``: the session's ``quit`` lies in it, ``ticks`` kept, the ``last`` position, and ``runs`` with their totals.

    ``tracked`` comes with ``quits``.  A run's figures are plain numbers, which are gathered without sorting its positions.
    """
    rows = tracked.where(F.col("kind").isin(T.READING, T.QUIT)).withColumn("span", span)
    tick = F.when(F.col("kind") == T.READING, F.col("tick"))
    outside = ~F.col("x").between(0, F.col("width") - 1) | ~F.col("y").between(0, F.col("height") - 1)
    left = F.when(F.col("width").isNotNull() & outside, tick)
    heading = sum(F.when(F.col("heading") == name, i).otherwise(0) for i, name in enumerate(T.DIRECTIONS, 1))
    runs = rows.groupBy(*RANGE, "run").agg(
        F.count(tick).alias("ticks"), F.count_if("is_hit").alias("hits"),
        F.min(tick).alias("first_tick"), F.max(tick).alias("last_tick"),
        F.min(left).alias("exit_tick"), *[F.min_by(c, left).alias(f"exit_{c}") for c in "xy"],
        *[F.max_by(c, tick).alias(c) for c in "xy"], F.max_by(heading, tick).alias("heading"),
        F.bool_or(F.col("kind") == T.QUIT).alias("quit"))
    played = F.col("ticks") > 0
    runs = runs.withColumns({
        "exit": F.when(F.col("exit_tick").isNotNull(), F.struct(*[F.col(f"exit_{c}").alias(c) for c in ["tick", "x", "y"]])),
        "last": F.when(played, F.struct(F.col("last_tick").alias("tick"), "run", "x", "y",
                                        F.element_at(F.array(*map(F.lit, T.DIRECTIONS)), F.col("heading")).alias("heading")))})
    kept = runs.groupBy(*RANGE).agg(
        F.bool_or("quit").alias("quit"), F.sum("ticks").alias("ticks"), F.max("last").alias("last"),
        F.collect_list(F.when(played, F.struct("run", "ticks", "hits", "first_tick", "last_tick", "exit"))).alias("runs"))
    # Ranges after a quit have readings but keep none of them.
    return ranges.join(kept, RANGE, "left").select(
        *RANGE, F.coalesce("quit", F.lit(False)).alias("quit"), F.coalesce("ticks", F.lit(0)).alias("ticks"), "last", "runs")


def minute_counts(readings: DataFrame, by: tuple[str, ...] = ("session_id",)) -> DataFrame:
    """Readings, commands and garbled readings per session and client minute."""
    return readings.groupBy(*by, F.date_trunc("minute", "client_ts").alias("minute")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count("cmd").alias("commands"),
        F.count_if(F.col("garbled")).alias("garbled"))


class KeyLogViews:
    """The clean readings under ``path`` and the live tables kept current from them.

    ``spawns`` (berry placements) is needed for hits and ``boards`` for wall exits.
    Give all batches of a path the same views, placements, boards and range size.
    """

    def __init__(self, spark: SparkSession, path: str, spawns: DataFrame | None = None, boards: DataFrame | None = None,
                 range_ticks: int = RANGE_TICKS):
        self.spark, self.path, self.spawns, self.boards = spark, path.rstrip("/"), spawns, boards
        self.range_ticks = range_ticks
        self.store = ReadingStore(spark, f"{self.path}/readings", range_ticks)
        self._summaries: dict[str, MergedTable] = {}

    def summaries(self, name: str) -> MergedTable:
        """The table of range summaries behind a view: ``tracks`` or ``minutes``."""
        if name not in self._summaries:
            # All ranges of a session share a part here: there is one row per 2^18 ticks.
            part = part_of(F.col("session_id"), F.lit("all"))
            self._summaries[name] = MergedTable(self.spark, f"{self.path}/{name}", newest, part)
        return self._summaries[name]

    def apply(self, batch: DataFrame, batch_id: str | int, views: tuple[str, ...]) -> None:
        """Merge one batch of raw rows in and refresh the named views: positions, scores, exits or minutes."""
        self.store.write(batch, batch_id)
        changed = stored(batch.select("session_id", self.store.span().alias("span")).distinct(), "changed-ranges")
        if "minutes" in views:
            self._refresh_minutes(changed, batch_id)
        if TRACK_VIEWS & set(views):
            self._refresh_tracks(changed, batch_id)

    def _refresh_minutes(self, changed: DataFrame, batch_id: str | int) -> None:
        table = self.summaries("minutes")
        if table.holds(batch_id):
            return
        readings = self.store.readings(changed).withColumn("span", self.store.span())
        minutes = minute_counts(readings, tuple(RANGE)).groupBy(*RANGE).agg(
            F.collect_list(F.struct("minute", "ticks", "commands", "garbled")).alias("minutes"))
        table.add(minutes.withColumn("version", F.lit(table.version() + 1)), batch_id)

    def _refresh_tracks(self, changed: DataFrame, batch_id: str | int) -> None:
        table = self.summaries("tracks")
        if table.holds(batch_id):
            return
        first = changed.groupBy("session_id").agg(F.min("span").alias("first"))
        spans, starts = changed, None
        if table.version():
            known = stored(table.read().select(*RANGE, "quit", "last").join(first, "session_id"), "known-ranges")
            spans = changed.union(known.where("span >= first").select(*RANGE)).distinct()
            before = known.where("span < first").groupBy("session_id", "first").agg(F.max("last").alias("last"), F.max("quit").alias("quit"))
            starts = before.select("session_id", (F.col("first") * self.range_ticks - 1).alias("tick"), "quit",
                                   *[F.col(f"last.{c}") for c in ["run", "x", "y", "heading"]])
            spans = stored(spans, "ranges")
        played, spawns, boards = spans, None, None
        if starts is not None:
            starts = stored(starts, "range-starts")
            played = spans.join(starts.where("quit").select("session_id"), "session_id", "left_anti")
            starts = starts.where("NOT quit AND run IS NOT NULL")
        # The track keeps the first delivery of every tick, so what the batches brought is shuffled once.
        log = self.store.deliveries(played)
        if self.spawns is not None:
            spawns = self._spawns_from(first)
        if self.boards is not None:
            boards = self.boards.join(first, "session_id", "left_semi")
        tracked = T.track(T.deal_rows(T.game_rows(log, spawns, boards, starts, quits=True), log.count()), hits=False)
        found = range_summaries(tracked, spans, self.store.span())
        table.add(found.withColumn("version", F.lit(table.version() + 1)), batch_id)

    def _spawns_from(self, first: DataFrame) -> DataFrame:
        """Placements from each session's first changed range on, and the one that is current at its start."""
        at = F.col("first") * self.range_ticks - 1
        rows = self.spawns.select("session_id", "spawn_no", "tick", "x", "y").join(first, "session_id")
        earlier = rows.where(F.col("tick") < at).groupBy("session_id", at.alias("tick")).agg(F.max(F.struct("spawn_no", "x", "y")).alias("s"))
        later = rows.where(F.col("tick") >= at).drop("first")
        return later.unionByName(earlier.select("session_id", "tick", "s.*"))

    def readings(self) -> DataFrame:
        return self.store.readings()

    def view(self, name: str) -> DataFrame:
        """The current rows of one live table."""
        if name == "minutes":
            rows = self.summaries("minutes").read().select("session_id", F.explode("minutes").alias("m")).select("session_id", "m.*")
            return rows.groupBy("session_id", "minute").agg(*[F.sum(c).alias(c) for c in ["ticks", "commands", "garbled"]])
        rows = self.summaries("tracks").read().where("last IS NOT NULL")
        if name == "positions":
            last = rows.groupBy("session_id").agg(F.max("last").alias("s"), F.sum("ticks").alias("ticks"))
            return last.select("session_id", "s.tick", "s.run", "s.x", "s.y", "s.heading", "ticks")
        runs = rows.select("session_id", F.explode("runs").alias("r")).select("session_id", "r.*").groupBy("session_id", "run")
        if name == "exits":
            return runs.agg(F.min("exit").alias("e")).where("e IS NOT NULL").select("session_id", "run", "e.*")
        return T.capped_scores(runs.agg(F.sum("ticks").alias("ticks"), F.sum("hits").alias("hits"),
                                        F.min("first_tick").alias("first_tick"), F.max("last_tick").alias("last_tick")))


def start(spark: SparkSession, source: str, checkpoint: str, handler, files_per_trigger: int | None = None,
          table: str = "key_log") -> StreamingQuery:
    """Run ``handler(batch, batch_id)`` over ``table`` files arriving in ``source``.

    The trigger processes everything available and stops; call again to pick up
    new files.  Micro-batches are cut by size, or hold ``files_per_trigger`` files:
    each of them goes over the ranges it touches anew, so few large ones cost less.
    """
    stream = read_stream(spark, source, table, files_per_trigger)
    return (stream.writeStream.foreachBatch(handler)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def start_key_log_ingest(spark: SparkSession, source: str, path: str, checkpoint: str,
                         files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream raw key log files into the clean reading store at ``path``."""
    views = KeyLogViews(spark, path)
    return start(spark, source, checkpoint, lambda df, i: views.store.write(df, i), files_per_trigger)


def start_live_views(spark: SparkSession, source: str, path: str, checkpoint: str, views: tuple[str, ...],
                     spawns: DataFrame | None = None, files_per_trigger: int | None = None,
                     boards: DataFrame | None = None, range_ticks: int = RANGE_TICKS) -> StreamingQuery:
    """Stream raw key log files and keep the named live tables current."""
    state = KeyLogViews(spark, path, spawns, boards, range_ticks)
    return start(spark, source, checkpoint, lambda df, i: state.apply(df, i, views), files_per_trigger)
