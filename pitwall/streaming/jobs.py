"""Runnable streaming jobs over a table folder.

Each job streams its feed from the folder to the end of what is there
(``availableNow``), keeping progress in a checkpoint under the shared folder,
and returns the final state of its live table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.config import apply_defaults, run_dir, shared_dir
from pitwall.sources import lap_store
from pitwall.sources.tables import Tables
from pitwall.streaming.live import (ForecastFeedJob, LapFeedJob, LivePredictionJob, feed_path, lap_views)

MEAN_LAP_COLUMNS = ["race_id", "session", "driver", "laps", "mean_lap_s", "complete_laps", "mean_complete_lap_s"]
PACE_COLUMNS = ["race_id", "driver", "compound", "clean_laps", "pace_s", "pace_s_per_km"]
ORDER_COLUMNS = ["race_id", "driver", "laps_done", "last_end_ms", "running_pos"]
SILENCE_COLUMNS = ["race_id", "driver", "silent_from_ms", "last_lap", "resumed_ms", "silent_s"]
QUALITY_COLUMNS = ["race_id", "session", "messages", "repeated_messages", "corrected_laps", "bad_messages",
                   "current_laps", "null_lap_time", "null_any_sector", "not_accurate", "null_position",
                   "null_compound"]


def _setup(spark: SparkSession, base: str) -> Tables:
    apply_defaults(spark)
    shared_dir(spark)
    return Tables(spark, base)


def lap_stream_ingest(spark: SparkSession, base: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the lap feed into a lap store; returns the store."""
    _setup(spark, base)
    job = LapFeedJob(spark, feed_path(base, "laps"), run_dir(spark, "lap_stream"), files_per_batch=files_per_batch)
    job.run()
    return lap_store.read_store(spark, job.store)


def _live_view(spark: SparkSession, base: str, name: str, columns: list[str],
               files_per_batch: int | None = None) -> DataFrame:
    t = _setup(spark, base)
    views = {name: lap_views(t.races)[name]}
    job = LapFeedJob(spark, feed_path(base, "laps"), run_dir(spark, f"live_{name}"), views,
                     files_per_batch=files_per_batch)
    job.run()
    return job.view(name, columns)


def live_mean_lap_time(spark: SparkSession, base: str) -> DataFrame:
    return _live_view(spark, base, "mean_lap_time", MEAN_LAP_COLUMNS)


def live_clean_air_pace(spark: SparkSession, base: str) -> DataFrame:
    return _live_view(spark, base, "clean_air_pace", PACE_COLUMNS)


def live_running_order(spark: SparkSession, base: str) -> DataFrame:
    return _live_view(spark, base, "running_order", ORDER_COLUMNS).withColumn(
        "running_pos", F.col("running_pos").cast("int"))


def live_stopped_cars(spark: SparkSession, base: str) -> DataFrame:
    """Alarms for cars that send no laps while their race goes on. Every batch judges the races it touches anew, so an
    alarm comes up while the car stays silent, and goes when late laps disprove it."""
    return _live_view(spark, base, "stopped_cars", SILENCE_COLUMNS)


def live_lap_quality(spark: SparkSession, base: str) -> DataFrame:
    return _live_view(spark, base, "lap_quality", QUALITY_COLUMNS)


def live_race_weather(spark: SparkSession, base: str) -> DataFrame:
    t = _setup(spark, base)
    job = ForecastFeedJob(spark, feed_path(base, "forecasts"), t.races, run_dir(spark, "live_weather"))
    job.run()
    return job.result()


def live_race_prediction(spark: SparkSession, base: str, preset: str = "clean_air") -> DataFrame:
    """Predicted order of every race, kept current as rosters, entries,
    standings and forecasts stream in; returns the final predictions."""
    from pitwall.operators.laps import current_laps

    t = _setup(spark, base)
    out = run_dir(spark, "live_prediction")
    current_laps(t.laps.where(F.col("session") == "R")).write.parquet(f"{out}/race_laps")
    job = LivePredictionJob(spark, base, spark.read.parquet(f"{out}/race_laps"), t.races, t.results,
                            preset, out)
    job.run()
    return job.result()
