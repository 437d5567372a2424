"""Forecasts judged by the laps that were driven: models that only know earlier seasons, and ranges from past errors.

The per-race models learn from last season's laps and are tested on rows of the same race. That says how well the model
fits, not how far off a forecast will be. Here the truth is the mean lap time of the race itself, which no forecast of
that race has seen."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.laps import mean_lap_time
from pitwall.plans.features import feature_table
from pitwall.plans.presets import Preset, get_preset

FORECAST_COLUMNS = ["race_id", "driver", "prediction", "predicted_rank", "actual_s", "error_s"]
# Rows that one task of a model fit gets: enough work to be worth a task, far below what fits in memory.
FIT_ROWS = 50_000
MODELS_AT_ONCE = 4


def driven_laps(race_laps: DataFrame) -> DataFrame:
    """Per race and driver ``actual_s``, the mean over fully timed laps of the race."""
    return (mean_lap_time(race_laps.where(F.col("session") == "R")).where(F.col("mean_complete_lap_s").isNotNull())
            .select("race_id", "driver", F.col("mean_complete_lap_s").alias("actual_s")))


def relative_rows(features: DataFrame, preset: Preset, races: DataFrame, actual: DataFrame) -> DataFrame:
    """Rows that races of any length can share a model on: race_id, driver, season, actual_s, the race's ``level`` (its
    mean label), ``gap`` (actual_s - level) and the features, those in seconds as differences from their race's mean.
    Races without a label have no level and are left out."""
    race = Window.partitionBy("race_id")
    off = {c: F.col(c) - F.avg(c).over(race) for c in preset.seconds_features}
    rows = features.withColumns({"level": F.avg("label").over(race)} | off).where(F.col("level").isNotNull())
    return (rows.join(races.select("race_id", "season"), "race_id").join(actual, ["race_id", "driver"], "left")
            .select("race_id", "driver", "season", "actual_s", "level", (F.col("actual_s") - F.col("level")).alias("gap"),
                    *[F.col(c).cast("double").alias(c) for c in preset.features]))


def forecast_seasons(rows: DataFrame, target: str, pipeline: Pipeline, models: str, asked: Column | None = None) -> DataFrame:
    """``rows`` (those that are ``asked`` for, else all) with a ``prediction`` of ``target`` by a model that learned from all
    earlier seasons. Each season's model is saved as <models>/season=<season>; seasons without any earlier target are
    left out.

    A model is fitted by Spark on however many rows there are. Small fits are mostly waiting for the scheduler, so a few
    seasons are fitted at the same time."""
    trained = {r.season: r.n for r in rows.groupBy("season").agg(F.count(target).alias("n")).collect()}
    known = {s: sum(n for t, n in trained.items() if t < s) for s in sorted(trained)}
    wanted = rows if asked is None else rows.where(asked)

    def fit(season: int) -> DataFrame:
        earlier = rows.where((F.col("season") < season) & F.col(target).isNotNull()).repartition(-(-known[season] // FIT_ROWS), "race_id", "driver")
        fitted = pipeline.fit(earlier.sortWithinPartitions("race_id", "driver"))
        fitted.write().overwrite().save(f"{models}/season={season}")
        return fitted.transform(wanted.where(F.col("season") == season))

    with ThreadPoolExecutor(MODELS_AT_ONCE) as pool:
        scored = list(pool.map(inheritable_thread_target(rows.sparkSession)(fit), [s for s, n in known.items() if n]))
    found = rows.limit(0).withColumn("prediction", F.lit(0.0))
    for season in scored:
        found = found.unionByName(season.drop("vector"))
    return found


def walk_forward_forecast(features: DataFrame, preset: str | Preset, races: DataFrame, actual: DataFrame, models: str) -> DataFrame:
    """Forecast every season with a model of all earlier ones (FORECAST_COLUMNS and season).

    ``features`` is the preset's feature table and ``actual`` comes from driven_laps. Each season's model is saved as
    <models>/season=<season>. Seasons without earlier rows that have an ``actual_s`` are left out."""
    preset = get_preset(preset) if isinstance(preset, str) else preset
    rows = relative_rows(features, preset, races, actual).checkpoint()
    model = GBTRegressor(  # Spark's booster steps along the gradient, which is twice the residual
        featuresCol="vector", labelCol="gap", maxIter=preset.trees, maxDepth=preset.depth, stepSize=preset.learning_rate / 2,
        subsamplingRate=preset.subsample, featureSubsetStrategy="all" if preset.colsample >= 1 else str(preset.colsample), seed=preset.seed)
    pipeline = Pipeline(stages=[VectorAssembler(inputCols=list(preset.features), outputCol="vector", handleInvalid="keep"), model])
    found = forecast_seasons(rows, "gap", pipeline, models)
    prediction = F.col("prediction") + F.col("level")
    order = Window.partitionBy("race_id").orderBy("prediction", "driver")
    return (found.select("season", "race_id", "driver", prediction.alias("prediction"), "actual_s")
            .withColumn("predicted_rank", F.row_number().over(order)).withColumn("error_s", F.col("prediction") - F.col("actual_s"))
            .select(*FORECAST_COLUMNS, "season"))


def season_errors(forecasts: DataFrame) -> DataFrame:
    """Per season the number of forecasts that can be judged and their mean absolute error."""
    return forecasts.where(F.col("error_s").isNotNull()).groupBy("season").agg(
        F.count(F.lit(1)).alias("forecasts"), F.avg(F.abs("error_s")).alias("mae_s"))


def past_percentiles(days: list[list[float]], shares: tuple[float, ...]) -> list[tuple]:
    """For days in order, each with a list of values: how many values the days before have, and their percentiles
    (None without any). The values so far stay sorted, so a day costs no more than merging in its own."""
    past, found = np.zeros(0), []
    for values in days:
        if len(past):
            at = (len(past) - 1) * np.array(shares)
            low = np.floor(at).astype(int)
            high = np.minimum(low + 1, len(past) - 1)
            found.append((len(past), *(past[low] + (past[high] - past[low]) * (at - low)).tolist()))
        else:
            found.append((0, *[None] * len(shares)))
        new = np.sort(np.array(values, float))
        past = np.insert(past, np.searchsorted(past, new), new)
    return found


def prediction_range(predictions: DataFrame, races: DataFrame, actual: DataFrame, low: float = 0.1, high: float = 0.9) -> DataFrame:
    """An 80% range for each prediction, from how earlier predictions of the series compare with the laps driven.

    A series' history is one row per race day with the day's ratios of driven to predicted time. It is read once in
    order; no race is paired with the earlier ones. Predictions without any past ratio are left out."""
    dated = predictions.select("race_id", "driver", "prediction").join(races.select("race_id", "series", "race_date"), "race_id")
    ratio = F.col("actual_s") / F.when(F.col("prediction") != 0, F.col("prediction"))
    days = dated.join(actual, ["race_id", "driver"], "left").groupBy("series", "race_date").agg(F.collect_list(ratio).alias("ratios"))

    def walk(series: pa.Table) -> pa.Table:
        series = series.sort_by("race_date")
        found = past_percentiles(series.column("ratios").to_pylist(), (low, high))
        columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.int64(), pa.float64(), pa.float64()), strict=True)]
        return pa.table([series.column("series"), series.column("race_date"), *columns],
                        names=["series", "race_date", "past_ratios", "low", "high"])

    past = days.groupBy("series").applyInArrow(walk, "series string, race_date date, past_ratios long, low double, high double")
    return (dated.join(past.where(F.col("past_ratios") > 0), ["series", "race_date"])
            .select("race_id", "driver", "prediction", "past_ratios", (F.col("prediction") * F.col("low")).alias("low_s"),
                    (F.col("prediction") * F.col("high")).alias("high_s")))
