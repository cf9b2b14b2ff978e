"""Jobs for those who run the service: load, frame times and the health of the feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqgrid.functions.integers import idiv
from seqgrid.operators.scan import DEFAULT_BUCKET, running
from seqgrid.operators.spread import attach
from seqgrid.operators.stats import exact_mean, mid_average, rank_values
from seqgrid.plans.calculator import evaluate
from seqgrid.plans.numbers import parse_entries
from seqgrid.plans.output import stored
from seqgrid.plans.sessions import readings, utc_day
from seqgrid.sources.boards import session_boards
from seqgrid.sources.records import reject_reason
from seqgrid.sources.tables import read

SECOND_US = 1_000_000
HOUR_US = 3600 * SECOND_US
# The game waits 110 ms per frame; a frame of twice that time is a visible stutter.
STUTTER_US = 220_000


def hourly_peaks(spans: DataFrame) -> DataFrame:
    """Per UTC hour: how many spans touch it, the most that are open at one moment, and the first such moment.

    ``spans`` holds ``start`` and ``end`` in microseconds, both included.  The
    count changes at starts and ends only, so a running sum over these moments,
    cut by second, finds the peak within an hour.  What is open when an hour
    begins follows from one row per earlier hour, so a long span costs no more
    than a short one.
    """
    start = F.struct(F.col("start").alias("at"), F.lit(0).alias("kind"), F.lit(1).alias("change"))
    end = F.struct(F.col("end").alias("at"), F.lit(1).alias("kind"), F.lit(-1).alias("change"))
    moments = (spans.select(F.explode(F.array(start, end)).alias("m")).groupBy("m.at", "m.kind")
               .agg(F.sum("m.change").alias("change"))
               .withColumn("hour", F.col("at") - F.pmod("at", F.lit(HOUR_US))))
    opened = F.col("kind") == 0
    counted = running(stored(moments, "moments"), ["hour"], ["at", "kind"], F.col("at") - F.pmod("at", F.lit(SECOND_US)),
                      {"open": ("sum", F.col("change"))})
    hours = counted.groupBy("hour").agg(
        F.sum("change").alias("net"), F.coalesce(F.sum(F.when(opened, F.col("change"))), F.lit(0)).alias("started"),
        F.max(F.when(opened, F.struct("open", (-F.col("at")).alias("before")))).alias("top"))
    # One row per hour of history, a table that the number of sessions does not enlarge.
    in_order = Window.orderBy("hour")
    hours = hours.withColumns({"left": F.sum("net").over(in_order), "next": F.lead("hour").over(in_order)})
    carried = F.col("left") - F.col("net")
    rises = F.coalesce(F.col("top.open") > 0, F.lit(False))
    busy = hours.select("hour", (carried + F.col("started")).alias("sessions"),
                        F.when(rises, carried + F.col("top.open")).otherwise(carried).alias("peak"),
                        F.when(rises, -F.col("top.before")).otherwise(F.col("hour")).alias("peak_at"))
    between = F.when((F.col("left") > 0) & (F.col("next") - F.col("hour") > HOUR_US),
                     F.sequence(F.col("hour") + HOUR_US, F.col("next") - HOUR_US, F.lit(HOUR_US)))
    quiet = (hours.select("left", F.explode(between).alias("hour"))
             .select("hour", F.col("left").alias("sessions"), F.col("left").alias("peak"), F.col("hour").alias("peak_at")))
    return busy.unionByName(quiet).select(F.timestamp_micros("hour").alias("hour"), "sessions", "peak",
                                          F.timestamp_micros("peak_at").alias("peak_at"))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour by hour, the most games open at the same moment; a game is open from its first to its last reading."""
    at = F.unix_micros("client_ts")
    return hourly_peaks(readings(spark, data_dir, ["client_ts"]).groupBy("session_id")
                        .agg(F.min(at).alias("start"), F.max(at).alias("end")))


def frame_pacing(spark: SparkSession, data_dir: str, bucket_ticks: int = DEFAULT_BUCKET) -> DataFrame:
    """Frame times per client version: mean, median, 99th percentile and stutters.

    A frame lies between readings of successive ticks.  Equal times of a session
    are counted before they meet its version, and the ranks are exact.
    """
    clean = readings(spark, data_dir, ["client_ts"]).select("session_id", "tick", F.unix_micros("client_ts").alias("at"))
    pairs = running(stored(clean, "reading-times"), ["session_id"], ["tick"], idiv(F.col("tick"), bucket_ticks),
                    {"prev": ("max_before", F.struct("tick", "at"))})
    frames = stored(pairs.where(F.col("tick") - F.col("prev.tick") == 1)
                    .groupBy("session_id", (F.col("at") - F.col("prev.at")).alias("_v")).agg(F.count(F.lit(1)).alias("_c")),
                    "frame-times")
    # A version as a key that is never NULL: '=' and the version, or nothing.
    version = F.coalesce(F.concat(F.lit("="), F.col("client_version")), F.lit("")).alias("version")
    sessions = stored(frames.groupBy("session_id").agg(F.count(F.lit(1)).alias("times"))
                      .join(read(spark, data_dir, "game_sessions"), "session_id", "left")
                      .select("session_id", version, "times"), "frame-sessions")
    counts = stored(attach(frames, sessions, ["session_id"], "times").groupBy("version", "_v").agg(F.sum("_c").alias("_c")),
                    "version-times")
    totals = counts.groupBy("version").agg(
        F.sum("_c").alias("frames"), F.sum(F.col("_v") * F.col("_c")).alias("total"),
        F.coalesce(F.sum(F.when(F.col("_v") >= STUTTER_US, F.col("_c"))), F.lit(0)).alias("stutters"))
    n = F.col("frames")
    places = {"low": idiv(n - 1, 2), "high": idiv(n, 2), "p99": idiv(99 * n + 99, 100) - 1}
    targets = totals.select("version", F.explode(F.array(*[
        F.struct(F.lit(name).alias("which"), k.alias("k")) for name, k in places.items()])).alias("t")).select("version", "t.*")
    ranks = rank_values(counts, ["version"], targets).groupBy("version").agg(
        *[F.max(F.when(F.col("which") == name, F.col("value"))).alias(name) for name in places])
    held = sessions.groupBy("version").agg(F.count(F.lit(1)).alias("sessions"))
    return totals.join(ranks, "version").join(held, "version").select(
        F.when(F.col("version") != "", F.expr("substring(version, 2)")).alias("client_version"), "sessions", "frames",
        exact_mean(F.col("total"), n).alias("mean_us"), mid_average(F.col("low"), F.col("high")).alias("median_us"),
        F.col("p99").alias("p99_us"), "stutters")


def feed_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, feed and exercise: rows delivered, distinct inputs, and inputs that the loaders reject.

    Each feed is judged where it is read, so only an id, a time and a verdict per
    row are shuffled, never a text.
    """
    def feed(source: str, rows: DataFrame, key: str, at: str, rejected: Column, program: str | None = None) -> DataFrame:
        name = F.col(program) if program else F.lit(None).cast("string")
        narrow = rows.select(F.col(key).alias("id"), F.col(at).alias("at"), rejected.alias("rejected"), name.alias("program"))
        # Rows with one id are copies of each other.
        return narrow.groupBy("id").agg(
            F.count(F.lit(1)).alias("copies"), F.min("at").alias("at"), F.max("rejected").alias("rejected"),
            F.min("program").alias("program")).select(F.lit(source).alias("source"), "program", "at", "copies", "rejected")

    def table(name: str) -> DataFrame:
        return read(spark, data_dir, name)

    body, (status, _) = F.col("body"), evaluate(F.col("a"), F.col("b"), F.col("op"))
    inputs = readings(spark, data_dir, ["keycode", "client_ts"]).select(
        F.lit("key_log").alias("source"), F.lit(None).cast("string").alias("program"), F.col("client_ts").alias("at"),
        "copies", F.col("garbled").alias("rejected"))
    for part in (
            feed("array_submissions", table("array_submissions"), "sub_id", "submitted_at",
                 reject_reason(body, ["length"]).isNotNull(), "program"),
            feed("matrix_submissions", table("matrix_submissions"), "sub_id", "submitted_at",
                 reject_reason(body, ["rows", "cols"]).isNotNull()),
            feed("number_entries", parse_entries(table("number_entries"), ["entered_at"]), "entry_id", "entered_at", ~F.col("ok"), "program"),
            feed("calc_requests", table("calc_requests"), "request_id", "requested_at", status != "ok"),
            feed("game_sessions", session_boards(table("game_sessions"), ["started_at"]), "session_id", "started_at", ~F.col("accepted"))):
        inputs = inputs.unionByName(part)
    return inputs.groupBy(utc_day("at").alias("day"), "source", "program").agg(
        F.sum("copies").alias("deliveries"), F.count(F.lit(1)).alias("inputs"), F.count_if("rejected").alias("rejected"))
