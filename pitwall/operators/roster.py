"""Hand-entered lookups: rosters, teams, standings and past results.

Typed-in tables repeat rows, vary the case and spacing of codes and
sometimes disagree. Every lookup here is reduced to one row per key before
it is joined, so a join can never add rows to the roster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import norm_driver, norm_team, safe_div, usable_seconds


def roster_clean(qualifying: DataFrame) -> DataFrame:
    """One row per race and normalised driver code, with the best usable
    qualifying time (null if none) and the number of typed rows merged."""
    q = (qualifying.select("race_id", norm_driver("driver").alias("driver"),
                           usable_seconds("quali_s").alias("quali_s"))
         .where(F.col("driver") != ""))
    return q.groupBy("race_id", "driver").agg(F.min("quali_s").alias("quali_s"),
                                              F.count(F.lit(1)).alias("n_rows"))


def _audit(df: DataFrame, source: str) -> DataFrame:
    """Keys with more than one row: rows and distinct values (null is a value)."""
    return (df.groupBy("race_id", "key_value").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.countDistinct("value") + F.max(F.col("value").isNull().cast("int"))).alias("n_values"))
        .where(F.col("n_rows") > 1)
        .select(F.lit(source).alias("source_table"), "race_id", "key_value", "n_rows",
                F.col("n_values").cast("bigint").alias("n_values"),
                (F.col("n_values") > 1).alias("conflict")))


def lookup_key_audit(entries: DataFrame, team_points: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Keys of the hand-entered lookups whose rows repeat or disagree."""
    e = entries.select("race_id", norm_driver("driver").alias("key_value"),
                       norm_team("team").alias("value"))
    t = team_points.select("race_id", norm_team("team").alias("key_value"),
                           F.col("points").alias("value"))
    q = qualifying.select("race_id", norm_driver("driver").alias("key_value"),
                          usable_seconds("quali_s").alias("value"))
    return _audit(e, "entries").unionByName(_audit(t, "team_points")).unionByName(_audit(q, "qualifying"))


def team_score(team_points: DataFrame) -> DataFrame:
    """Points before the race over the largest points value of that race."""
    teams = (team_points.select("race_id", norm_team("team").alias("team"), "points")
             .groupBy("race_id", "team").agg(F.max("points").alias("points")))
    top = F.max("points").over(Window.partitionBy("race_id"))
    return teams.select("race_id", "team", "points", safe_div(F.col("points"), top).alias("team_score"))


def driver_teams(entries: DataFrame) -> DataFrame:
    """One team per race and driver; null when the rows are missing a team
    or name different teams."""
    e = entries.select("race_id", norm_driver("driver").alias("driver"), norm_team("team").alias("team"))
    agg = e.groupBy("race_id", "driver").agg(
        F.countDistinct("team").alias("n_teams"), F.count(F.lit(1)).alias("n"),
        F.count("team").alias("n_named"), F.min("team").alias("team"))
    ok = (F.col("n_teams") == 1) & (F.col("n_named") == F.col("n"))
    return agg.select("race_id", "driver", F.when(ok, F.col("team")).alias("team"))


def driver_team_score(roster: DataFrame, entries: DataFrame, team_points: DataFrame) -> DataFrame:
    """Per roster row: team and team score; a miss at either hop is null."""
    scores = team_score(team_points).select("race_id", "team", "team_score")
    return (roster.select("race_id", "driver")
            .join(driver_teams(entries), ["race_id", "driver"], "left")
            .join(scores, ["race_id", "team"], "left")
            .select("race_id", "driver", "team", "team_score"))


def position_change(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per race T and driver: mean places gained (grid - finish) at earlier
    races of T's series and circuit.

    Running totals per series, circuit and driver give one state per visit. A
    state holds for the later races up to the driver's next visit, so each
    output row comes from one state and no race is paired with all earlier ones."""
    cal = races.select("race_id", "series", "circuit_id", "race_date")
    place = ["series", "circuit_id"]
    visits = cal.groupBy(*place).agg(F.collect_set(F.struct("race_id", "race_date")).alias("visits"))
    by_day = (results.select("race_id", "driver", "grid_pos", "finish_pos", "status").distinct()
              .where((F.col("grid_pos") >= 1) & F.col("finish_pos").isNotNull())
              .join(cal, "race_id")
              .groupBy(*place, "driver", "race_date")
              .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("grid_pos") - F.col("finish_pos")).alias("gain")))
    in_order = Window.partitionBy(*place, "driver").orderBy("race_date")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = by_day.select(*place, "driver", "race_date", F.lead("race_date").over(in_order).alias("next_date"),
                           F.sum("n").over(so_far).alias("races_counted"), F.sum("gain").over(so_far).alias("gain"))
    covered = F.filter("visits", lambda v: (v["race_date"] > F.col("race_date"))
                       & (F.col("next_date").isNull() | (v["race_date"] <= F.col("next_date"))))
    return (states.join(visits, place)
            .select(F.explode(covered).alias("visit"),
                    "driver", "races_counted", (F.col("gain") / F.col("races_counted")).alias("position_change"))
            .select("visit.race_id", "driver", "races_counted", "position_change"))
