"""Wet-weather index: how much slower (in %) a driver is in the wet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import ms_to_s
from pitwall.operators.calendar import dry_reference


def race_means(current: DataFrame, race_ids: DataFrame | None = None) -> DataFrame:
    """Mean race-session lap time per race and driver over timed laps."""
    laps = current.where((F.col("session") == "R") & F.col("lap_ms").isNotNull())
    if race_ids is not None:
        laps = laps.join(race_ids, "race_id", "left_semi")
    return laps.groupBy("race_id", "driver").agg(ms_to_s(F.avg("lap_ms")).alias("mean_s"))


def _change(wet_mean: str, dry_mean: str) -> list:
    delta = F.col(wet_mean) - F.col(dry_mean)
    return [delta.alias("delta_s"),
            F.try_divide(delta, F.when(F.col(dry_mean) != 0, F.col(dry_mean))) * F.lit(100.0)]


def wet_index_pair(current: DataFrame, wet_race_id: int, dry_race_id: int) -> DataFrame:
    """Per driver present in both races: wet and dry mean lap time, the
    difference in seconds and in percent of the dry mean."""
    laps = current.where(F.col("race_id").isin(wet_race_id, dry_race_id))
    means = race_means(laps)
    wet = means.where(F.col("race_id") == wet_race_id).select("driver", F.col("mean_s").alias("wet_mean_s"))
    dry = means.where(F.col("race_id") == dry_race_id).select("driver", F.col("mean_s").alias("dry_mean_s"))
    delta, pct = _change("wet_mean_s", "dry_mean_s")
    return wet.join(dry, "driver").select("driver", "wet_mean_s", "dry_mean_s", delta,
                                          pct.alias("wet_change_pct"))


def wet_index(current: DataFrame | None, races: DataFrame, means: DataFrame | None = None) -> DataFrame:
    """For every wet race with a dry reference, each driver's change against
    that dry race. Only laps of races that take part are aggregated.

    ``means`` -- (race_id, driver, mean_s) rows as ``race_means`` gives --
    replaces the lap aggregation when a caller already has them."""
    pairs = dry_reference(races)
    if means is None:
        involved = (pairs.select(F.col("wet_race_id").alias("race_id"))
                    .union(pairs.select(F.col("dry_race_id").alias("race_id"))).distinct())
        means = race_means(current, involved)
    wet = means.select(F.col("race_id").alias("wet_race_id"), "driver", F.col("mean_s").alias("wet_mean_s"))
    dry = means.select(F.col("race_id").alias("dry_race_id"), "driver", F.col("mean_s").alias("dry_mean_s"))
    delta, pct = _change("wet_mean_s", "dry_mean_s")
    return (pairs.join(wet, "wet_race_id").join(dry, ["dry_race_id", "driver"])
            .select("wet_race_id", "dry_race_id", "driver", "wet_mean_s", "dry_mean_s",
                    delta, pct.alias("wet_change_pct")))


def driver_wet_factor(wet: DataFrame, races: DataFrame) -> DataFrame:
    """For each race T and driver d: d's most recent wet index in T's series
    with a wet race strictly before T.

    An as-of join without a range join: per (series, driver) the wet-index
    rows and the races that need a factor are merged in date order, and
    ``last(ignorenulls)`` carries the latest earlier wet row forward. Races on
    the same date sort before wet rows, so a same-day wet race never counts.
    Groups are one driver's history in one series -- bounded by the calendar.
    """
    cal = races.select("race_id", "series", "race_date")
    wrows = (wet.join(cal.withColumnRenamed("race_id", "wet_race_id"), "wet_race_id")
             .select("series", "driver", "race_date", F.col("wet_race_id").alias("src"),
                     "wet_change_pct"))
    first = wrows.groupBy("series", "driver").agg(F.min("race_date").alias("first_date"))
    targets = (cal.join(first, "series").where(F.col("race_date") > F.col("first_date"))
               .select("series", "driver", "race_date", "race_id"))
    events = (targets.select("series", "driver", "race_date", F.lit(0).alias("kind"),
                             F.col("race_id").alias("order_id"), "race_id",
                             F.lit(None).cast("struct<src:bigint,pct:double>").alias("w"))
              .unionByName(wrows.select("series", "driver", "race_date", F.lit(1).alias("kind"),
                                        F.col("src").alias("order_id"),
                                        F.lit(None).cast("bigint").alias("race_id"),
                                        F.struct(F.col("src"), F.col("wet_change_pct").alias("pct")).alias("w"))))
    w = (Window.partitionBy("series", "driver").orderBy("race_date", "kind", "order_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = events.withColumn("latest", F.last("w", ignorenulls=True).over(w))
    return (carried.where((F.col("kind") == 0) & F.col("latest").isNotNull())
            .select("race_id", "driver", F.col("latest.src").alias("source_race_id"),
                    F.col("latest.pct").alias("wet_change_pct")))
