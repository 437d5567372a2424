"""Clean-air race pace.

A lap is in "clean air" unless the car one place ahead started the same lap
at exactly the same session time. There is deliberately no gap threshold:
a car 1 ms behind counts as clean, a null start time never matches, and only
laps that survive the earlier filters (valid, modal compound, with an end
time and a position) can hide another lap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import ms_to_s, place_label, safe_div
from pitwall.operators.stints import with_stints


def valid_race_laps(current: DataFrame) -> DataFrame:
    """Race-session laps after lap 1 that the feed marks accurate."""
    return current.where((F.col("session") == "R") & (F.col("lap_number") > 1)
                         & F.coalesce(F.col("is_accurate"), F.lit(False)))


def modal_compound(current: DataFrame) -> DataFrame:
    """Per race, the most used non-null compound on valid laps; ties go to the
    alphabetically first. Two small aggregations: laps -> (race, compound)
    counts -> one row per race."""
    valid = valid_race_laps(current)
    counts = valid.groupBy("race_id", "compound").agg(F.count(F.lit(1)).alias("n"))
    return (counts.groupBy("race_id").agg(
        F.min_by(F.col("compound"), F.when(F.col("compound").isNotNull(),
                                           F.struct((-F.col("n")).alias("k"), F.col("compound"))))
        .alias("compound"),
        F.max(F.when(F.col("compound").isNotNull(), F.col("n"))).alias("compound_laps"),
        F.sum("n").alias("valid_laps"))
        .where(F.col("compound").isNotNull()))


def candidate_laps(current: DataFrame, modes: DataFrame | None = None) -> DataFrame:
    """Valid laps on the race's modal compound with an end time and a position.

    ``modes`` holds one row per race; it joins by race_id and is as small as
    the race calendar, so Spark broadcasts it on its size estimate."""
    valid = valid_race_laps(current)
    if modes is None:
        modes = modal_compound(current)
    return (valid.join(modes.select("race_id", "compound"), ["race_id", "compound"], "left_semi")
            .where(F.col("lap_end_ms").isNotNull() & F.col("position").isNotNull()))


def flagged_laps(current: DataFrame, modes: DataFrame | None = None) -> DataFrame:
    """Candidate laps with ``is_clean``: no other candidate one place ahead
    started at the same time. One window over the laps that share a start
    time, which the size of the field bounds.

    A null start time never equals anything. Such laps are clean, and each is
    a window of its own, so they never gather in one task."""
    alone = F.when(F.col("lap_start_ms").isNull(), F.col("lap_id"))
    one_ahead = (Window.partitionBy("race_id", "lap_start_ms", alone)
                 .orderBy("position").rangeBetween(-1, -1))
    return candidate_laps(current, modes).withColumn("is_clean", F.count(F.lit(1)).over(one_ahead) == 0)


def clean_air_laps(current: DataFrame, modes: DataFrame | None = None) -> DataFrame:
    """Candidate laps in clean air."""
    return flagged_laps(current, modes).where("is_clean").drop("is_clean")


def clean_air_pace(current: DataFrame, races: DataFrame, modes: DataFrame | None = None) -> DataFrame:
    """Per race and driver: clean laps, mean pace in s and in s/km.

    ``modes`` (``modal_compound`` of the same laps) may be passed in when the
    caller has it materialised; otherwise it is derived here."""
    if modes is None:
        modes = modal_compound(current)
    clean = clean_air_laps(current, modes)
    pace = clean.groupBy("race_id", "driver").agg(
        F.count(F.lit(1)).alias("clean_laps"),
        ms_to_s(F.avg("lap_ms")).alias("pace_s"))
    return (pace.join(modes.select("race_id", "compound"), "race_id")
            .join(races.select("race_id", "track_km"), "race_id", "left")
            .select("race_id", "driver", "compound", "clean_laps", "pace_s",
                    safe_div("pace_s", "track_km").alias("pace_s_per_km")))


def clean_air_summary(current: DataFrame, races: DataFrame, modes: DataFrame | None = None) -> DataFrame:
    """Per race with a candidate lap: compound, clean and candidate counts,
    drivers with a clean lap and the stored track length."""
    if modes is None:
        modes = modal_compound(current)
    per_driver = flagged_laps(current, modes).groupBy("race_id", "driver").agg(
        F.count_if("is_clean").alias("clean"), F.count(F.lit(1)).alias("candidates"))
    counts = per_driver.groupBy("race_id").agg(
        F.sum("clean").alias("clean_laps"), F.count_if(F.col("clean") > 0).alias("drivers"),
        F.sum("candidates").alias("candidate_laps"))
    return (counts.join(modes.select("race_id", "compound"), "race_id")
            .join(races.select("race_id", "track_km"), "race_id", "left")
            .select("race_id", "compound", "clean_laps", "drivers", "candidate_laps", "track_km"))


def sector_consistency(current: DataFrame, modes: DataFrame | None = None) -> DataFrame:
    """Per race and driver, how much each sector time varies over clean-air
    laps: sample standard deviation and interquartile range in seconds. A
    sector's null times are left out of that sector only."""
    spreads = [F.count(F.lit(1)).alias("clean_laps")]
    for n in (1, 2, 3):
        ms = f"sector{n}_ms"
        spreads += [F.count(ms).alias(f"s{n}_laps"), ms_to_s(F.stddev_samp(ms)).alias(f"s{n}_sd_s"),
                    ms_to_s(F.percentile(ms, F.lit(0.75)) - F.percentile(ms, F.lit(0.25))).alias(f"s{n}_iqr_s")]
    return clean_air_laps(current, modes).groupBy("race_id", "driver").agg(*spreads)


def stint_pace(current: DataFrame, pit_stops: DataFrame, modes: DataFrame | None = None) -> DataFrame:
    """Clean-air pace and mean tyre age of each stint, the laps between two
    pit stops."""
    clean = clean_air_laps(current, modes).select("race_id", "driver", "lap_number", "lap_ms")
    return (with_stints(clean, pit_stops).groupBy("race_id", "driver", "stint_no")
            .agg(F.min("lap_number").alias("first_lap"), F.max("lap_number").alias("last_lap"),
                 F.count(F.lit(1)).alias("clean_laps"), ms_to_s(F.avg("lap_ms")).alias("pace_s"),
                 F.avg(F.when(F.col("lap_ms").isNotNull(), F.col("tyre_age"))).alias("mean_tyre_age")))


def pace_leaderboard(pace: DataFrame) -> DataFrame:
    """Number each race's drivers by pace per km, then pace, then driver."""
    w = Window.partitionBy("race_id").orderBy(F.asc_nulls_last("pace_s_per_km"),
                                              F.asc_nulls_last("pace_s"), F.col("driver"))
    return pace.select("race_id", F.row_number().over(w).alias("pace_rank"), "driver",
                       "pace_s", "pace_s_per_km")


def pace_podium(board: DataFrame, k: int = 3) -> DataFrame:
    """The first k places of each race with a printable label."""
    return (board.where(F.col("pace_rank") <= k)
            .select("race_id", "pace_rank", "driver", "pace_s",
                    place_label("pace_rank", "driver", "pace_s").alias("label")))


def season_pace_summary(pace: DataFrame, races: DataFrame) -> DataFrame:
    """Per series, season and driver: the mean of race-level pace per km,
    every race weighing the same."""
    return (pace.join(races.select("race_id", "series", "season"), "race_id")
            .groupBy("series", "season", "driver").agg(
                F.count(F.lit(1)).alias("races"),
                F.count("pace_s_per_km").alias("paced_races"),
                F.avg("pace_s_per_km").alias("mean_pace_s_per_km")))


def teammate_pace_gap(pace: DataFrame, teams: DataFrame) -> DataFrame:
    """Per race and driver with a clean-air pace: the gap to the fastest
    teammate of the same race, in seconds and percent. Team-mates share a
    car, so the gap isolates the driver from the car.

    ``teams`` has one (race_id, driver, team) row per driver; drivers
    without a team or without a paced teammate are absent."""
    paced = (pace.where(F.col("pace_s").isNotNull())
             .join(teams.where(F.col("team").isNotNull()).select("race_id", "driver", "team"),
                   ["race_id", "driver"]))
    w = Window.partitionBy("race_id", "team")
    best = F.min("pace_s").over(w)
    n = F.count(F.lit(1)).over(w)
    return (paced.withColumn("team_best_s", best).withColumn("team_drivers", n)
            .where(F.col("team_drivers") > 1)
            .select("race_id", "team", "driver", "pace_s", "team_best_s",
                    (F.col("pace_s") - F.col("team_best_s")).alias("gap_s"),
                    safe_div(F.col("pace_s") - F.col("team_best_s"), "team_best_s").alias("_r"),
                    F.col("team_drivers").cast("bigint").alias("team_drivers"))
            .withColumn("gap_pct", F.col("_r") * 100).drop("_r"))
