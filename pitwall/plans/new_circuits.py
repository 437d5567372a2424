"""Forecasts for circuits that a series did not visit last season.

The presets learn from last season's race at the same circuit, so they have nothing to say about a new or returning one.
What carries over between circuits is how fast a driver is against the field. One model for all series learns that from
every earlier season."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.calendar import history_race_map
from pitwall.operators.roster import driver_team_score, roster_clean
from pitwall.plans.walk_forward import driven_laps, forecast_seasons

FEATURES = ["quali_ratio", "team_score", "past_ratio", "past_races", "team_ratio"]
FORECAST_COLUMNS = ["race_id", "driver", "predicted_ratio", "predicted_rank", "actual_ratio"]
FORECAST_SCHEMA = "driver string, predicted_ratio double, predicted_rank int, actual_ratio double, race_id long"


def driver_form(race_laps: DataFrame, races: DataFrame, qualifying: DataFrame, entries: DataFrame, team_points: DataFrame) -> DataFrame:
    """One row per race and driver on the roster (``listed``) or with a fully timed lap: ``ratio``, the driver's mean lap time
    over the mean of the race's drivers, and what was known before the race.

    quali_ratio compares qualifying times in the same way. past_ratio and past_races sum up the driver's earlier races in
    the series, team_ratio the team's. A driver without a time, team or past counts as average."""
    race = Window.partitionBy("race_id")
    driven = driven_laps(race_laps).select("race_id", "driver", (F.col("actual_s") / F.avg("actual_s").over(race)).alias("ratio"))
    roster = roster_clean(qualifying)
    listed = (roster.join(driver_team_score(roster, entries, team_points), ["race_id", "driver"])
              .select("race_id", "driver", "team", "team_score", (F.col("quali_s") / F.avg("quali_s").over(race)).alias("quali_ratio"),
                      F.lit(True).alias("listed")))
    rows = (listed.join(driven, ["race_id", "driver"], "full")
            .join(races.select("race_id", "season", "series", F.unix_date("race_date").alias("day")), "race_id"))

    def before(*who: str) -> Window:
        return Window.partitionBy("series", *who).orderBy("day").rangeBetween(Window.unboundedPreceding, -1)

    one = F.lit(1.0)
    return rows.select(
        "race_id", "driver", "season", "ratio", F.coalesce("listed", F.lit(False)).alias("listed"),
        F.coalesce("quali_ratio", one).alias("quali_ratio"),
        F.coalesce("team_score", F.avg("team_score").over(race), F.lit(0.5)).alias("team_score"),
        F.coalesce(F.avg("ratio").over(before("driver")), one).alias("past_ratio"),
        F.count("ratio").over(before("driver")).cast("double").alias("past_races"),
        F.coalesce(F.when(F.col("team").isNotNull(), F.avg("ratio").over(before("team"))), one).alias("team_ratio"))


def new_circuit_forecast(form: DataFrame, races: DataFrame, models: str, trees: int = 60, depth: int = 6) -> DataFrame:
    """Predict the ratio of every roster driver of the races without a history race, and rank them (FORECAST_COLUMNS).

    ``form`` comes from driver_form. A forest's prediction is a mean of ratios that were driven, so it is positive and
    finite whatever the features hold."""
    mapped = history_race_map(races).select("race_id", F.lit(True).alias("mapped"))
    rows = form.join(mapped, "race_id", "left").withColumn("asked", F.col("listed") & F.col("mapped").isNull()).drop("mapped").checkpoint()
    forest = RandomForestRegressor(featuresCol="vector", labelCol="ratio", numTrees=trees, maxDepth=depth, minInstancesPerNode=5, seed=11)
    pipeline = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="vector"), forest])
    found = forecast_seasons(rows, "ratio", pipeline, models, F.col("asked"))
    order = Window.partitionBy("race_id").orderBy("prediction", "driver")
    return found.select("race_id", "driver", F.col("prediction").alias("predicted_ratio"), F.row_number().over(order).alias("predicted_rank"),
                        F.col("ratio").alias("actual_ratio"))
