"""Train, score and evaluate lap-time models for every race of a preset.

``predict_race`` trains one model per race (see operators.boosting) on that
race's training rows and scores every roster row. Downstream reports (hold-out error,
importances, podiums, effects, backtests) are plain DataFrame operations on
the scored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import norm_driver, place_label
from pitwall.operators.boosting import PREDICTION_SCHEMA, fit_races
from pitwall.plans.features import feature_table, holdout_split
from pitwall.plans.presets import PRESETS, Preset, get_preset

PREDICTION_COLUMNS = ["race_id", "driver", "label", "is_test", "prediction", "predicted_rank"]


def _settings(p: Preset) -> dict:
    return {"trees": p.trees, "learning_rate": p.learning_rate, "depth": p.depth, "seed": p.seed,
            "subsample": p.subsample, "colsample": p.colsample}


def split_rows(inputs: DataFrame, p: Preset) -> DataFrame:
    """preset, race_id, driver, label, is_test and the feature array ``x``."""
    split = holdout_split(feature_table(inputs, p), p)
    return split.select(F.lit(p.name).alias("preset"), "race_id", "driver", "label", "is_test",
                        F.array(*[F.col(c).cast("double") for c in p.features]).alias("x"))


def score_races(rows: DataFrame) -> DataFrame:
    """Train and score every (preset, race) group of ``split_rows`` output in
    one Python stage. Returns preset, race_id, driver, label, is_test,
    prediction, importances; races without training rows are absent.

    A group is one race's roster, which the race's grid bounds."""
    settings = {name: _settings(p) for name, p in PRESETS.items()}
    # Model inputs are a few KB, so adaptive execution would merge them into
    # one task; an explicit hash repartition by race keeps the models spread
    # over every core (and needs no further shuffle, unlike one by preset too:
    # with a single preset, Spark drops that constant from the grouping).
    spark = rows.sparkSession
    parallelism = spark.sparkContext.defaultParallelism * 2
    if parallelism == int(spark.conf.get("spark.sql.shuffle.partitions")):
        parallelism += 1   # else Spark takes the features' own shuffle by race, with merged partitions, for this one
    return (rows.repartition(parallelism, "race_id")
            .groupBy("preset", "race_id").agg(F.sort_array(F.collect_list(F.struct("driver", "label", "is_test", "x"))).alias("roster"))
            .mapInArrow(fit_races(settings), PREDICTION_SCHEMA))


def rank_predictions(scored: DataFrame) -> DataFrame:
    """Number each race's rows by ascending prediction, ties by driver."""
    keys = ["preset", "race_id"] if "preset" in scored.columns else ["race_id"]
    w = Window.partitionBy(*keys).orderBy(F.asc_nulls_last("prediction"), "driver")
    return scored.withColumn("predicted_rank", F.row_number().over(w))


def predict_races(inputs: DataFrame, presets: list[str]) -> DataFrame:
    """Scored, ranked rows of several presets at once (column ``preset``),
    with each race's importances attached."""
    rows = None
    for name in presets:
        r = split_rows(inputs, get_preset(name))
        rows = r if rows is None else rows.unionByName(r)
    return rank_predictions(score_races(rows))


def predict_race(inputs: DataFrame, preset: str | Preset) -> DataFrame:
    """Scored and ranked rows of one preset."""
    p = get_preset(preset) if isinstance(preset, str) else preset
    return predict_races(inputs, [p.name])


def holdout_mae(predictions: DataFrame) -> DataFrame:
    """Per preset and race with a test row: test rows and mean |label - prediction|."""
    return (predictions.where(F.col("is_test"))
            .groupBy("preset", "race_id").agg(F.count(F.lit(1)).alias("test_rows"),
                                              F.avg(F.abs(F.col("label") - F.col("prediction"))).alias("mae")))


def _feature_names() -> F.Column:
    names = None
    for name, p in PRESETS.items():
        arr = F.array(*[F.lit(f) for f in p.features])
        names = F.when(F.col("preset") == name, arr) if names is None else names.when(F.col("preset") == name, arr)
    return names


def feature_importance(predictions: DataFrame) -> DataFrame:
    """One row per preset, race and feature: 1-based position and normalised importance."""
    per_race = (predictions.groupBy("preset", "race_id").agg(F.first("importances").alias("imp"))
                .withColumn("names", _feature_names()))
    return (per_race.select("preset", "race_id", F.posexplode(F.arrays_zip(F.col("names").alias("feature"),
                                                                          F.col("imp").alias("importance"))))
            .select("preset", "race_id", F.col("col.feature").alias("feature"),
                    (F.col("pos") + 1).cast("int").alias("feature_pos"),
                    F.col("col.importance").alias("importance")))


def predicted_podium(predictions: DataFrame, k: int = 3) -> DataFrame:
    """The k fastest predicted drivers of each preset and race, with labels."""
    return (predictions.where(F.col("predicted_rank") <= k)
            .select("preset", "race_id", "predicted_rank", "driver", "prediction",
                    place_label("predicted_rank", "driver", "prediction").alias("label")))


def feature_effect(predictions: DataFrame, features: DataFrame, preset: str | Preset, feature: str) -> DataFrame:
    """A feature's filled value beside the prediction and qualifying feature."""
    p = get_preset(preset) if isinstance(preset, str) else preset
    f = features.select("race_id", "driver", F.col(feature).alias("value"),
                        F.col(p.quali_feature).alias("quali_s"))
    return (predictions.select("race_id", "driver", "prediction").join(f, ["race_id", "driver"], "left")
            .select(F.lit(p.name).alias("preset"), "race_id", "driver", F.lit(feature).alias("feature"),
                    "value", "quali_s", "prediction"))


def prediction_backtest(predictions: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Per series and season: winner hits and podium overlap against the
    official classification, over predicted races that have results."""
    res = (results.select("race_id", norm_driver("driver").alias("driver"), "finish_pos").distinct()
           .groupBy("race_id", "driver").agg(F.min("finish_pos").alias("finish_pos")))
    has_res = res.select("race_id").distinct()
    top = (predictions.where(F.col("predicted_rank") <= 3)
           .select("race_id", norm_driver("driver").alias("driver"), "predicted_rank")
           .join(res, ["race_id", "driver"], "left"))
    per_race = (top.groupBy("race_id").agg(
        F.max(F.when((F.col("predicted_rank") == 1) & (F.col("finish_pos") == 1), 1).otherwise(0)).alias("hit"),
        F.count(F.when(F.col("finish_pos") <= 3, 1)).alias("overlap"))
        .join(has_res, "race_id").join(races.select("race_id", "series", "season"), "race_id"))
    return per_race.groupBy("series", "season").agg(
        F.count(F.lit(1)).alias("races"), F.sum("hit").cast("bigint").alias("winner_hits"),
        (F.sum("hit") / F.count(F.lit(1))).alias("hit_rate"),
        F.avg("overlap").alias("podium_overlap"))


def preset_comparison(maes: DataFrame, races: DataFrame) -> DataFrame:
    """Per series, season and preset: races, mean MAE and races won (ties
    count for every tied preset)."""
    best = F.min("mae").over(Window.partitionBy("race_id"))
    m = (maes.withColumn("_best", best)
         .join(races.select("race_id", "series", "season"), "race_id"))
    return m.groupBy("series", "season", "preset").agg(
        F.count(F.lit(1)).alias("races"), F.avg("mae").alias("mean_mae"),
        F.count(F.when(F.col("mae") == F.col("_best"), 1)).alias("best_races"))


def pooled_model(inputs: DataFrame, preset: str | Preset, model_path: str | None = None) -> DataFrame:
    """One Spark ML booster over every race of a preset.

    Label and second-valued features enter as differences from their race's
    mean over training rows, so circuits of different length share one
    model; the race's mean training label is added back to the prediction.
    Training is distributed over the rows of all races."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    p = get_preset(preset) if isinstance(preset, str) else preset
    split = holdout_split(feature_table(inputs, p), p)
    train = F.col("label").isNotNull() & ~F.coalesce(F.col("is_test"), F.lit(True))
    w = Window.partitionBy("race_id")
    centred = split
    for c in ("label", *p.seconds_features):
        centred = centred.withColumn(f"_m_{c}", F.avg(F.when(train, F.col(c))).over(w))
    centred = centred.where(F.col("_m_label").isNotNull())
    for c in p.seconds_features:
        centred = centred.withColumn(f"_c_{c}", F.col(c) - F.col(f"_m_{c}"))
    centred = centred.withColumn("_y", F.col("label") - F.col("_m_label"))
    cols = [f"_c_{c}" if c in p.seconds_features else c for c in p.features]
    centred = centred.checkpoint()
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="fv", handleInvalid="keep"),
        GBTRegressor(featuresCol="fv", labelCol="_y", maxIter=p.trees, maxDepth=p.depth,
                     stepSize=p.learning_rate / 2, subsamplingRate=p.subsample,
                     featureSubsetStrategy="all" if p.colsample >= 1 else str(p.colsample),
                     seed=p.seed)])
    model = pipe.fit(centred.where(train))
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(centred).select(
        "race_id", "driver", "label", "is_test", (F.col("prediction") + F.col("_m_label")).alias("prediction"))
    return rank_predictions(scored).select(*PREDICTION_COLUMNS)


__all__ = ["PRESETS", "predict_race", "score_races", "rank_predictions", "holdout_mae",
           "feature_importance", "predicted_podium", "feature_effect", "prediction_backtest",
           "preset_comparison", "pooled_model", "PREDICTION_COLUMNS", "predict_races", "split_rows"]
