"""Race-start weather from stored forecasts, with a fallback."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.sources.forecasts import forecast_slots

WET_RAIN_PROB = 0.75  # rain probability from which a race counts as wet


def covering_slots(slots: DataFrame, races: DataFrame) -> DataFrame:
    """Slots whose text time equals the race's local start text exactly."""
    starts = races.select("race_id", F.col("race_start").alias("slot_time"))
    return slots.join(starts, ["race_id", "slot_time"])


def race_weather(slots: DataFrame, races: DataFrame) -> DataFrame:
    """Per race: the latest covering fetch (by fetched_at, then fetch_id) and
    its first covering slot; otherwise rain 0 and the race's default
    temperature, flagged as a fallback."""
    cover = covering_slots(slots, races)
    best = cover.groupBy("race_id").agg(F.max_by(
        F.struct("fetch_id", "pop", "temp_c"),
        F.struct("fetched_at", "fetch_id", (-F.col("slot_pos")).alias("first"))).alias("b"))
    return (races.select("race_id", "default_temp_c").join(best, "race_id", "left")
            .select("race_id", F.col("b.fetch_id").alias("fetch_id"),
                    F.when(F.col("b").isNull(), F.lit(0.0))
                    .otherwise(F.coalesce(F.col("b.pop"), F.lit(0.0))).alias("rain_prob"),
                    F.when(F.col("b").isNull(), F.col("default_temp_c"))
                    .otherwise(F.col("b.temp_c")).alias("temp_c"),
                    F.col("b").isNull().alias("is_fallback")))


def race_weather_from_forecasts(forecasts: DataFrame, races: DataFrame) -> DataFrame:
    slots, _ = forecast_slots(forecasts)
    return race_weather(slots, races)


def forecast_coverage(forecasts: DataFrame, races: DataFrame) -> DataFrame:
    """Per series and season: races covered by a forecast slot, fallbacks,
    races without any fetch, unusable fetches and wet forecasts."""
    slots, quarantine = forecast_slots(forecasts)
    weather = race_weather(slots, races)
    fetches = forecasts.groupBy("race_id").agg(F.count(F.lit(1)).alias("fetches"))
    bad = quarantine.groupBy("race_id").agg(F.count(F.lit(1)).alias("unusable"))
    per_race = (races.select("race_id", "series", "season").join(weather, "race_id")
                .join(fetches, "race_id", "left").join(bad, "race_id", "left"))
    return per_race.groupBy("series", "season").agg(
        F.count(F.lit(1)).alias("races"),
        F.count(F.when(~F.col("is_fallback"), 1)).alias("covered"),
        F.count(F.when(F.col("is_fallback"), 1)).alias("fallback"),
        F.count(F.when(F.col("fetches").isNull(), 1)).alias("no_fetch"),
        F.coalesce(F.sum("unusable"), F.lit(0)).cast("bigint").alias("unusable_fetches"),
        F.count(F.when(~F.col("is_fallback") & (F.col("rain_prob") >= WET_RAIN_PROB), 1))
        .alias("wet_forecasts"))


def forecast_error(weather: DataFrame, races: DataFrame, reports: DataFrame) -> DataFrame:
    """Per race with a forecast: forecast rain and temperature against what
    the race report says. Positive errors were too rainy or too warm."""
    rained = F.when(F.col("conditions").isin("wet", "mixed"), True).when(F.col("conditions") == "dry", False)
    return (weather.where(~F.col("is_fallback")).join(races.select("race_id", "conditions"), "race_id")
            .join(reports.select("race_id", "air_temp_c"), "race_id", "left")
            .select("race_id", "rain_prob", "temp_c", "conditions", rained.alias("rained"),
                    (F.col("rain_prob") >= WET_RAIN_PROB).alias("called_wet"),
                    (F.col("rain_prob") - rained.cast("double")).alias("rain_error"), "air_temp_c",
                    (F.col("temp_c") - F.col("air_temp_c")).alias("temp_error_c")))
