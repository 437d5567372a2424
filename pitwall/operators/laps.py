"""Lap-feed operators: validation, current laps and per-driver lap statistics.

The feed delivers one message per lap; messages can repeat exactly, arrive
late, or be re-sent later with corrected times. "Current laps" keep, per
lap_id, the latest message that passes validation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import SESSIONS, ms_to_s, safe_div
from pitwall.sources.tables import LAP_COLUMNS

SECTORS = ["sector1_ms", "sector2_ms", "sector3_ms"]


def bad_reason() -> F.Column:
    """Why a lap message is unusable, or null for a good message.

    The first failing rule wins, so each bad message has one reason.
    """
    checks = [
        (F.col("driver").isNull() | (F.trim("driver") == ""), "blank_driver"),
        (F.col("lap_number").isNull() | (F.col("lap_number") < 1), "bad_lap_number"),
        (F.col("session").isNull() | ~F.col("session").isin(SESSIONS), "unknown_session"),
        (F.col("lap_ms") <= 0, "non_positive_lap_ms"),
    ]
    checks += [(F.col(c) < 0, f"negative_{c}") for c in SECTORS + ["lap_start_ms", "lap_end_ms"]]
    expr = None
    for cond, reason in checks:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def split_messages(laps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good messages, quarantined messages with a ``reason`` column)."""
    tagged = laps.withColumn("reason", bad_reason())
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad


def latest_per_lap(messages: DataFrame) -> DataFrame:
    """Keep, per lap_id, the message with the latest received_at.

    Written as ``row_number() = 1`` so that Spark plans a partial
    window-group limit before the shuffle on lap_id (map-side de-duplication).
    Messages equal in lap_id and received_at are copies, so ties are harmless.
    """
    w = Window.partitionBy("lap_id").orderBy(F.col("received_at").desc())
    return (messages.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def current_laps(laps: DataFrame) -> DataFrame:
    """The laps the lap store keeps: latest good message per lap_id."""
    good, _ = split_messages(laps.select(*LAP_COLUMNS))
    return latest_per_lap(good).select(*LAP_COLUMNS)


def complete_lap() -> F.Column:
    """A lap with a lap time and all three sector times."""
    return F.col("lap_ms").isNotNull() & F.col("sector1_ms").isNotNull() \
        & F.col("sector2_ms").isNotNull() & F.col("sector3_ms").isNotNull()


def mean_lap_time(current: DataFrame) -> DataFrame:
    """Per race, session and driver: mean lap time over timed laps and over
    fully timed laps (the label of the sector presets), in seconds."""
    complete = complete_lap()
    return (current.groupBy("race_id", "session", "driver").agg(
        F.count("lap_ms").alias("laps"),
        ms_to_s(F.avg("lap_ms")).alias("mean_lap_s"),
        F.count(F.when(complete, 1)).alias("complete_laps"),
        ms_to_s(F.avg(F.when(complete, F.col("lap_ms")))).alias("mean_complete_lap_s"),
    ))


def mean_sector_times(current: DataFrame) -> DataFrame:
    """Per race, session and driver: sector means over fully timed laps."""
    out = (current.where(complete_lap())
           .groupBy("race_id", "session", "driver").agg(
               F.count(F.lit(1)).alias("complete_laps"),
               ms_to_s(F.avg("sector1_ms")).alias("s1_s"),
               ms_to_s(F.avg("sector2_ms")).alias("s2_s"),
               ms_to_s(F.avg("sector3_ms")).alias("s3_s")))
    return out.withColumn("total_sector_s", F.col("s1_s") + F.col("s2_s") + F.col("s3_s"))


def driver_lap_stats(current: DataFrame) -> DataFrame:
    """Lap means and sector means of every (race, session, driver) in one
    aggregation, so that feature building scans and shuffles the laps once."""
    complete = complete_lap()
    out = current.groupBy("race_id", "session", "driver").agg(
        F.count("lap_ms").alias("laps"),
        ms_to_s(F.avg("lap_ms")).alias("mean_lap_s"),
        F.count(F.when(complete, 1)).alias("complete_laps"),
        ms_to_s(F.avg(F.when(complete, F.col("lap_ms")))).alias("mean_complete_lap_s"),
        ms_to_s(F.avg(F.when(complete, F.col("sector1_ms")))).alias("s1_s"),
        ms_to_s(F.avg(F.when(complete, F.col("sector2_ms")))).alias("s2_s"),
        ms_to_s(F.avg(F.when(complete, F.col("sector3_ms")))).alias("s3_s"),
    )
    return out.withColumn("total_sector_s", F.col("s1_s") + F.col("s2_s") + F.col("s3_s"))


def distinct_drivers(current: DataFrame) -> DataFrame:
    """Drivers seen in each session, with their lap count and last lap."""
    return current.groupBy("race_id", "session", "driver").agg(
        F.count(F.lit(1)).alias("laps"), F.max("lap_number").alias("last_lap"))


def approx_lap_quantiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th/50th/90th percentile lap time per driver and session.

    ``percentile_approx`` keeps a mergeable sketch per group, so the work is
    partial-aggregated before the shuffle and memory per group is bounded.
    """
    q = F.percentile_approx("lap_ms", [0.1, 0.5, 0.9], accuracy)
    return (current.where(F.col("lap_ms").isNotNull())
            .groupBy("race_id", "session", "driver")
            .agg(F.count(F.lit(1)).alias("laps"), q.alias("_q"))
            .select("race_id", "session", "driver", "laps",
                    ms_to_s(F.col("_q")[0]).alias("p10_s"),
                    ms_to_s(F.col("_q")[1]).alias("p50_s"),
                    ms_to_s(F.col("_q")[2]).alias("p90_s")))


def approx_distinct_drivers(current: DataFrame, races: DataFrame, precision: int = 14) -> DataFrame:
    """Per series and season: estimated distinct drivers (a HyperLogLog sketch
    of 2**precision registers, near exact for fields of normal size) and the
    exact number of races. Laps of races not in the calendar are ignored."""
    cal = races.select("race_id", "series")
    return (current.select("race_id", "season", "driver").join(cal, "race_id")
            .groupBy("series", "season")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("driver", F.lit(precision))).cast("bigint").alias("drivers_est"),
                 F.countDistinct("race_id").alias("races")))


def lap_quality_report(laps: DataFrame) -> DataFrame:
    """Per race and session: messages the jobs drop, merge or distrust.

    Messages are shuffled once, by lap_id: grouping identical messages and
    then grouping per lap both run inside those partitions (their keys
    contain lap_id), and only one row per lap moves to the per-session count.
    """
    msgs = laps.select(*LAP_COLUMNS).withColumn("reason", bad_reason()).repartition("lap_id")
    distinct_msgs = msgs.groupBy(*LAP_COLUMNS, "reason").agg(F.count(F.lit(1)).alias("copies"))
    good = F.col("reason").isNull()
    cur_cols = ["lap_ms", "is_accurate", "compound", "position"] + SECTORS
    per_lap = distinct_msgs.groupBy("race_id", "session", "lap_id").agg(
        F.sum("copies").alias("messages"),
        F.count(F.lit(1)).alias("distinct_messages"),
        F.sum(F.when(~good, F.col("copies")).otherwise(0)).alias("bad_messages"),
        F.max(good.cast("int")).alias("has_good"),
        F.max_by(F.struct(*cur_cols), F.when(good, F.col("received_at"))).alias("cur"),
    )
    has = F.col("has_good") == 1
    return per_lap.groupBy("race_id", "session").agg(
        F.sum("messages").alias("messages"),
        (F.sum("messages") - F.sum("distinct_messages")).alias("repeated_messages"),
        F.count(F.when(F.col("distinct_messages") > 1, 1)).alias("corrected_laps"),
        F.sum("bad_messages").alias("bad_messages"),
        F.count(F.when(has, 1)).alias("current_laps"),
        F.count(F.when(has & F.col("cur.lap_ms").isNull(), 1)).alias("null_lap_time"),
        F.count(F.when(has & (F.col("cur.sector1_ms").isNull() | F.col("cur.sector2_ms").isNull()
                              | F.col("cur.sector3_ms").isNull()), 1)).alias("null_any_sector"),
        F.count(F.when(has & ~F.coalesce(F.col("cur.is_accurate"), F.lit(False)), 1)).alias("not_accurate"),
        F.count(F.when(has & F.col("cur.position").isNull(), 1)).alias("null_position"),
        F.count(F.when(has & F.col("cur.compound").isNull(), 1)).alias("null_compound"),
    )


def session_filter(df: DataFrame, season: int, race_id: int, session: str) -> DataFrame:
    """Rows of one session; on the partitioned store the season and race
    filters prune directories and the session filter is pushed to Parquet."""
    return df.where((F.col("season") == season) & (F.col("race_id") == race_id)
                    & (F.col("session") == session))


__all__ = [
    "bad_reason", "split_messages", "latest_per_lap", "current_laps", "complete_lap",
    "mean_lap_time", "mean_sector_times", "driver_lap_stats", "distinct_drivers",
    "approx_lap_quantiles", "approx_distinct_drivers", "lap_quality_report",
    "session_filter", "safe_div",
]
