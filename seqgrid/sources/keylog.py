"""Clean readings of the per-tick key log, and their incremental store.

The raw log holds exact duplicate deliveries, re-sends under new event ids,
late rows and gaps.  A clean reading is one row per ``(session_id, tick)``:
the delivery with the earliest ``received_at`` (then the smallest
``event_id``), with ``copies`` counting every delivery of the pair.

Both parts are merges of associative summaries -- a count and a minimum -- so
readings can be folded in any order and in any split between runs.  The store
is a ``MergedTable`` of such summaries, cut by session and range of ticks: late
rows and the newest ticks of an endless session touch their own ranges only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqgrid.functions.integers import idiv
from seqgrid.operators.scan import DEFAULT_BUCKET
from seqgrid.operators.spread import deal
from seqgrid.sources.merged import MergedTable

# Key codes the game reacts to; every other code, -1 (no key) and NULL give no command.
KEY_COMMANDS = {260: "L", 261: "R", 259: "U", 258: "D", 32: "restart", 27: "quit"}

# The kept delivery is the first by these columns; the rest ride along.
_ORDER = ["received_at", "event_id"]
FIELDS = ["player_id", "keycode", "client_ts"]
# Summaries hold these as microseconds: whole numbers that rise slowly take little room in files.
_TIMES = {"received_at", "client_ts"}


def decode(keycode: Column) -> Column:
    """The command of a key code: L, R, U, D, restart, quit or NULL."""
    out = None
    for code, cmd in KEY_COMMANDS.items():
        out = (F.when(keycode == code, F.lit(cmd)) if out is None
               else out.when(keycode == code, F.lit(cmd)))
    return out


def by_bucket(rows: DataFrame, size: int) -> DataFrame:
    """``rows`` dealt by session and ``_bucket`` of ticks: neighbours stay together, so they shrink well on the way."""
    return deal(rows.withColumn("_bucket", idiv(F.col("tick"), DEFAULT_BUCKET)), size, "session_id", "_bucket")


def summarize(raw: DataFrame, fields: list[str] | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Per ``(session_id, tick)``: delivery count and the best delivery so far.

    ``fields`` limits the carried columns, so a job that needs only the key
    code reads only that column (and the ordering ones) from storage.  ``by``
    names columns that follow from session and tick and by which ``raw`` is dealt.
    """
    fields = FIELDS if fields is None else fields
    return raw.groupBy(*by, "session_id", "tick").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct(*[F.unix_micros(c).alias(c) if c in _TIMES else F.col(c) for c in [*_ORDER, *fields]])).alias("best"))


def merge_summaries(parts: DataFrame) -> DataFrame:
    """Fold summaries of any number of runs into one per ``(session_id, tick)``."""
    return by_bucket(parts, parts.count()).groupBy("session_id", "_bucket", "tick").agg(
        F.sum("copies").alias("copies"), F.min("best").alias("best")).drop("_bucket")


def finish(summary: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """The clean reading table from merged summaries (of the same ``fields``)."""
    fields = FIELDS if fields is None else fields
    b = F.col("best")
    cols = [F.col("session_id"), F.col("tick"), b["event_id"].alias("event_id")]
    if "player_id" in fields:
        cols.append(b["player_id"].alias("player_id"))
    if "keycode" in fields:
        cols += [b["keycode"].alias("keycode"), decode(b["keycode"]).alias("cmd"),
                 b["keycode"].isNull().alias("garbled")]
    if "client_ts" in fields:
        cols.append(F.timestamp_micros(b["client_ts"]).alias("client_ts"))
    cols += [F.timestamp_micros(b["received_at"]).alias("received_at"), F.col("copies").cast("bigint").alias("copies")]
    return summary.select(*cols)


def clean_readings(raw: DataFrame, fields: list[str] | None = None, size: int | None = None) -> DataFrame:
    """One clean reading per ``(session_id, tick)`` of a raw key log, which has ``size`` rows if that is known."""
    if size is None:
        return finish(summarize(raw, fields), fields)
    return finish(summarize(by_bucket(raw, size), fields, ("_bucket",)), fields)


# A stored range of a session holds this many ticks, eight hours of play.
RANGE_TICKS = 1 << 18
# Sessions are spread over this many parts per range.
SESSION_PARTS = 16
# A part's rows of one batch are written in slices of about this many.
SLICE_ROWS = 1 << 18


def part_of(session: Column, span: Column) -> Column:
    """The part of a table that holds a session's range ``span``."""
    return F.concat_ws("-", span, F.pmod(F.xxhash64(session), F.lit(SESSION_PARTS)))


class ReadingStore:
    """The clean readings under ``path``, merged from batches of raw rows by ``(session_id, tick)``."""

    def __init__(self, spark: SparkSession, path: str, range_ticks: int = RANGE_TICKS):
        self.range_ticks = range_ticks
        self.table = MergedTable(spark, path, merge_summaries, part_of(F.col("session_id"), self.span()))

    def span(self) -> Column:
        """The number of the range that a row's tick lies in."""
        return idiv(F.col("tick"), self.range_ticks)

    def write(self, raw: DataFrame, batch: str | int) -> None:
        """Merge ``raw`` rows in as ``batch``; a batch that runs again changes nothing."""
        if self.table.holds(batch):
            return
        size = raw.count()
        # Dealt by part of the table, large parts in slices: rows are shuffled and sorted once to be merged and written.
        slices = F.pmod(F.xxhash64("session_id", idiv(F.col("tick"), DEFAULT_BUCKET)), F.lit(size // SLICE_ROWS // SESSION_PARTS + 1))
        rows = deal(raw.withColumns({"part": self.table.part, "_slice": slices}), size, "part", "_slice")
        self.table.add(summarize(rows, by=("part", "_slice")).drop("_slice"), batch)

    def readings(self, spans: DataFrame | None = None) -> DataFrame:
        """The clean reading table, or only the ranges ``session_id, span`` listed in ``spans``.

        Only the parts that hold these ranges are read.
        """
        return finish(self.table.read() if spans is None else self._ranges(spans))

    def deliveries(self, spans: DataFrame) -> DataFrame:
        """The commands of the ranges listed in ``spans``, with each batch's first delivery of a tick.

        The first one of all by ``received_at``, ``event_id`` and ``keycode`` is the clean reading.
        """
        code = F.col("best.keycode")
        return self._ranges(spans, merged=False).select(
            "session_id", "tick", decode(code).alias("cmd"), "best.received_at", "best.event_id", code.alias("keycode"))

    def _ranges(self, spans: DataFrame, merged: bool = True) -> DataFrame:
        parts = spans.select(part_of(F.col("session_id"), F.col("span")).alias("part")).distinct().collect()
        wanted = spans.select("session_id", F.col("span").alias("_span"))
        keep = lambda rows: rows.join(wanted, (rows.session_id == wanted.session_id) & (self.span() == wanted._span), "left_semi")
        return self.table.read([r.part for r in parts], keep, merged)
