"""Jobs that follow players over time: who comes back, and who improves."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqgrid.functions.integers import idiv
from seqgrid.operators.scan import running
from seqgrid.operators.tracks import positions
from seqgrid.plans.output import stored
from seqgrid.plans.sessions import game_track, readings, scores_table, utc_day
from seqgrid.sources.tables import read

DAY_SECONDS = 86400
WEEK_SECONDS = 7 * DAY_SECONDS
# How far ahead returns are forecast, and from when on.
AHEAD_WEEKS = 4
FORECAST_FROM = datetime(2026, 11, 2, tzinfo=UTC)
# Values tried for how fast the chance of a return fades with every idle week.
FADES = (0.0, 0.02, 0.05, 0.1, 0.2, 0.4, 0.8)
SEGMENTS = 4
STARTS = 20
MEASURES = ("played", "session_ticks", "hit_rate", "command_rate")


def player_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week of first play: how many of its players started a session in each week from then on.

    Weeks run from Monday to Sunday in UTC.  A player's distinct weeks, a short
    list however often they play, come together in one aggregation.
    """
    day = utc_day("started_at")
    starts = read(spark, data_dir, "game_sessions").select("player_id", F.date_sub(day, F.weekday(day)).alias("week"))
    weeks = starts.groupBy("player_id").agg(F.collect_set("week").alias("weeks"))
    seen = weeks.select(F.array_min("weeks").alias("cohort"), F.explode("weeks").alias("week"))
    week_no = idiv(F.datediff("week", "cohort"), 7).cast("int")
    returned = seen.groupBy("cohort", week_no.alias("week_no")).agg(F.count(F.lit(1)).alias("returned"))
    size = F.max(F.when(F.col("week_no") == 0, F.col("returned"))).over(Window.partitionBy("cohort"))
    return (returned.withColumn("size", size)
            .select("cohort", "week_no", "size", "returned", (F.col("returned") / F.col("size")).alias("share")))


def improvements(runs: DataFrame) -> DataFrame:
    """The runs that score above 0 and above every earlier run of their player.

    ``runs`` holds ``player_id, session_id, run, started_at, score``.  A player's
    runs are ordered by start, session and run, and cut by day, so a player with
    a large share of all runs is spread over many tasks.
    """
    day = idiv(F.unix_seconds("started_at"), DAY_SECONDS)
    ranked = running(stored(runs, "player-runs"), ["player_id"], ["started_at", "session_id", "run"], day, {
        "best": ("max_before", F.col("score")), "runs": ("sum", F.lit(1).cast("bigint"))})
    previous = F.coalesce(F.col("best"), F.lit(0)).cast("bigint")
    return ranked.where(F.col("score") > previous).select(
        "player_id", "session_id", "run", "started_at", "score", previous.alias("previous"),
        (F.col("runs") - 1).alias("runs_before"))


def personal_bests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run in which a player beat all their earlier runs."""
    runs = scores_table(game_track(spark, data_dir)).select("session_id", "run", "score", F.col("first_tick").alias("tick"))
    starts = readings(spark, data_dir, ["client_ts"]).select("session_id", "tick", F.col("client_ts").alias("started_at"))
    players = read(spark, data_dir, "game_sessions").select("session_id", "player_id")
    return improvements(runs.join(starts, ["session_id", "tick"]).join(players, "session_id")
                        .select("player_id", "session_id", "run", "started_at", "score"))


def habits(starts: DataFrame, cutoff: int) -> DataFrame:
    """Players with a start before ``cutoff`` (seconds): number of starts, full idle weeks, and whether they
    ``returned`` within four weeks from then."""
    at = F.unix_seconds("started_at")
    soon = (at >= cutoff) & (at < cutoff + AHEAD_WEEKS * WEEK_SECONDS)
    return starts.groupBy("player_id").agg(
        F.count_if(at < cutoff).alias("starts"), F.bool_or(soon).alias("returned"),
        idiv(cutoff - F.max(F.when(at < cutoff, at)), WEEK_SECONDS).alias("idle")).where("starts > 0")


def return_chance(history: float, shape: Column, prior: Column, fade: Column) -> Column:
    """The chance that a player with ``starts`` in ``history`` weeks and ``idle`` weeks since starts again soon.

    Players start at random at a rate of their own.  Over all players these
    rates follow a gamma distribution, worth ``shape`` starts in ``prior`` weeks;
    a player's own starts sharpen it.
    """
    quiet = F.pow((prior + history) / (prior + history + AHEAD_WEEKS), shape + F.col("starts"))
    return (1 - quiet) * F.exp(-fade * F.col("idle"))


def fit_returns(players: DataFrame, history: float) -> tuple[float, float, float]:
    """The ``shape``, ``prior`` and ``fade`` under which the known returns of ``players`` are likeliest.

    Players with equal habits are counted first, and errors add up as whole
    numbers, so the order of rows has no influence.
    """
    cells = players.groupBy("starts", "idle").agg(F.count(F.lit(1)).alias("n"), F.count_if("returned").alias("back"))
    powers = F.sequence(F.lit(0), F.lit(8))
    tried = (cells.select("*", F.explode(powers).alias("i")).select("*", F.explode(powers).alias("j"))
             .select("*", F.explode(F.array(*map(F.lit, FADES))).alias("fade"))
             .withColumns({"shape": 0.05 * F.pow(F.lit(2.0), "i"), "prior": 0.25 * F.pow(F.lit(2.0), "j")}))
    chance = F.least(F.greatest(return_chance(history, F.col("shape"), F.col("prior"), F.col("fade")), F.lit(1e-6)), F.lit(1 - 1e-6))
    error = -(F.col("back") * F.log(chance) + (F.col("n") - F.col("back")) * F.log(1 - chance))
    best = (tried.groupBy("shape", "prior", "fade").agg(F.sum(F.round(error * 1_000_000).cast("decimal(20,0)")).alias("error"))
            .orderBy("error", "shape", "prior", "fade").first())
    return (best.shape, best.prior, best.fade) if best else (1.0, 4.0, 0.0)


def return_forecast(spark: SparkSession, data_dir: str, moment: datetime = FORECAST_FROM) -> DataFrame:
    """For every player, how likely they start another game in the four weeks from ``moment``, and whether they did.

    What happened in the four weeks before ``moment`` teaches how habits and
    returns go together; nothing later has an influence on a probability.
    """
    cutoff = int(moment.timestamp())
    starts = read(spark, data_dir, "game_sessions").select("session_id", "player_id", "started_at")
    first = starts.agg(F.min(F.unix_seconds("started_at"))).first()[0]
    earlier = cutoff - AHEAD_WEEKS * WEEK_SECONDS
    weeks = lambda until: max(0.0, (until - (until if first is None else first)) / WEEK_SECONDS)
    fitted = fit_returns(habits(starts, earlier), weeks(earlier))
    ticks = (read(spark, data_dir, "key_log").where(F.col("received_at") < F.timestamp_seconds(F.lit(cutoff)))
             .select("session_id", "tick").distinct().groupBy("session_id").agg(F.count(F.lit(1)).alias("ticks")))
    played = (starts.where(F.unix_seconds("started_at") < cutoff).join(ticks, "session_id")
              .groupBy("player_id").agg(F.sum("ticks").alias("ticks")))
    return habits(starts, cutoff).join(played, "player_id", "left").select(
        "player_id", "starts", F.coalesce("ticks", F.lit(0)).cast("bigint").alias("ticks"),
        return_chance(weeks(cutoff), *map(F.lit, fitted)).alias("probability"), "returned")


def play_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player with a played session: sessions, ticks per session, hits per tick and share of ticks with a direction key."""
    per_session = positions(game_track(spark, data_dir)).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("ticks"), F.count_if("is_hit").alias("hits"), F.count_if("is_dir").alias("commands"))
    ticks = F.sum("ticks")
    return (read(spark, data_dir, "game_sessions").select("session_id", "player_id").join(per_session, "session_id")
            .groupBy("player_id").agg(
                F.count(F.lit(1)).alias("played"), (ticks / F.count(F.lit(1))).alias("session_ticks"),
                (F.sum("hits") / ticks).alias("hit_rate"), (F.sum("commands") / ticks).alias("command_rate")))


def settled_clusters(points: DataFrame, k: int) -> KMeansModel:
    """Clusters of the vectors ``features``, none of them empty, after the centres have come to rest.

    A start can miss one of very few different points; then the next seed is tried.
    Points that differ by rounding alone may stay together after all ``STARTS``.
    """
    k = min(k, points.select("features").distinct().limit(k).count())
    for seed in range(STARTS):
        model = KMeans(k=max(k, 2), seed=seed, tol=1e-7, maxIter=1000, initSteps=5).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) >= k:
            break
    return model


def segment(players: DataFrame, measures: tuple[str, ...] = MEASURES, k: int = SEGMENTS) -> DataFrame:
    """``players`` with their ``segment``, numbered from 0.

    Measures count in standard deviations from their mean; one that is equal for
    all players counts as 0.  Fewer than ``k`` kinds of players get a segment each.
    """
    players = stored(players, "play-styles")
    if players.isEmpty():
        return players.withColumn("segment", F.lit(0))
    figures = players.agg(*[f(m).alias(f"{n}_{m}") for m in measures for n, f in
                            (("mean", F.mean), ("spread", F.stddev_pop), ("low", F.min), ("high", F.max))]).first()
    scaled = [(F.col(m) - figures[f"mean_{m}"]) / figures[f"spread_{m}"] if figures[f"low_{m}"] < figures[f"high_{m}"] else F.lit(0.0)
              for m in measures]
    points = stored(players.withColumn("features", array_to_vector(F.array(*scaled))), "play-points")
    model = settled_clusters(points, k).setPredictionCol("segment")
    return model.transform(points).drop("features")


def player_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players in four segments by how often, how long, how well and how busily they play."""
    return segment(play_styles(spark, data_dir)).select("player_id", "segment", *MEASURES)
