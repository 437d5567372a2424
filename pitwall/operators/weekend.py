"""Merging what several sources say about the drivers of a race weekend."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import ms_to_s
from pitwall.operators.roster import driver_teams, roster_clean


def weekend_overview(current: DataFrame, qualifying: DataFrame, entries: DataFrame, results: DataFrame,
                     pit_stops: DataFrame, pace: DataFrame) -> DataFrame:
    """One row per race and driver found in the laps, the results or the roster: team, best practice lap, qualifying,
    grid, finish, race pace and pit stops. What no source tells is null; laps and stops are then 0.

    Each source first gets one row per driver. Their union is grouped once, which merges any number of sources with
    one shuffle and misses nobody. ``pace`` is the clean-air pace."""
    practice, race = F.col("session").isin("FP1", "FP2", "FP3"), F.col("session") == "R"
    laps = current.groupBy("race_id", "driver").agg(
        ms_to_s(F.min(F.when(practice, F.col("lap_ms")))).alias("practice_best_s"), F.count_if(race).alias("race_laps"),
        ms_to_s(F.avg(F.when(race, F.col("lap_ms")))).alias("race_mean_s"))
    # Repeated rows of a result are copies, so any of them will do.
    result = results.groupBy("race_id", "driver").agg(*[F.max(c).alias(c) for c in ("grid_pos", "finish_pos", "status")])
    roster = roster_clean(qualifying).select("race_id", "driver", "quali_s")
    stops = pit_stops.groupBy("race_id", "driver").agg(F.count_distinct("in_lap").alias("stops"))
    extra = [driver_teams(entries), stops, pace.select("race_id", "driver", "pace_s")]
    sources = [x.withColumn("found", F.lit(True)) for x in (laps, result, roster)] + extra
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources)
    values = ["team", "practice_best_s", "quali_s", "grid_pos", "finish_pos", "status", "race_laps", "race_mean_s", "pace_s", "stops"]
    none = F.lit(0).cast("long")
    return (merged.groupBy("race_id", "driver").agg(F.max("found").alias("found"), *[F.max(c).alias(c) for c in values])
            .where("found").drop("found").withColumns({c: F.coalesce(c, none) for c in ("race_laps", "stops")}))


def qualifying_from_feed(current: DataFrame, qualifying: DataFrame) -> DataFrame:
    """The qualifying list out of the timing feed, beside the typed one: per race and driver the best lap of the
    qualifying session, the typed time, their difference, and the order by the time to use (the feed's, if any)."""
    feed = (current.where(F.col("session") == "Q").groupBy("race_id", "driver")
            .agg(ms_to_s(F.min("lap_ms")).alias("feed_s")))
    typed = roster_clean(qualifying).select("race_id", "driver", F.col("quali_s").alias("typed_s"))
    by_time = Window.partitionBy("race_id").orderBy(F.asc_nulls_last("quali_s"), "driver")
    return (feed.join(typed, ["race_id", "driver"], "full")
            .select("race_id", "driver", "feed_s", "typed_s", (F.col("typed_s") - F.col("feed_s")).alias("diff_s"),
                    F.coalesce("feed_s", "typed_s").alias("quali_s"))
            .withColumn("quali_pos", F.row_number().over(by_time)))
