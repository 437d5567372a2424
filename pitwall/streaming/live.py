"""Live lap and weather feeds with Structured Streaming.

Every job here follows one pattern: a file stream of raw messages is
processed with ``foreachBatch``; each micro-batch

1. quarantines bad messages (overwriting its own batch partition, so a
   replayed batch never duplicates them),
2. merges good messages into a partitioned store (latest message per key
   wins, so replays and late or out-of-order batches converge), and
3. recomputes the live views only for the races the batch touched, from the
   store, replacing those races' rows of each view table.

Progress is kept in a checkpoint folder; stopping and restarting from it
gives the same final tables as one uninterrupted run. Nothing is dropped for
lateness: the store keeps every lap, and a view is always a function of the
store, so there is no watermark to expire state.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.operators import clean_air, laps as lapops, racecraft
from pitwall.operators.weather import race_weather
from pitwall.sources import lap_store
from pitwall.sources.forecasts import forecast_slots
from pitwall.sources.sinks import path_exists, race_group, read_races, replace_races, write_result
from pitwall.sources.tables import LAP_COLUMNS, SCHEMAS

# Files of a feed that one micro-batch takes, so that a backlog is worked off in steps.
FILES_PER_BATCH = 1000


@dataclass(frozen=True)
class View:
    """A live view: rows keyed by race_id computed from the current laps of
    some races, or -- with ``from_messages`` -- from all their raw messages."""
    compute: Callable[[DataFrame], DataFrame]
    from_messages: bool = False


def feed_path(base: str, name: str) -> str:
    """Stream source for table ``name`` under ``base``: a one-file table or a
    folder of files (the bracket keeps the path a pattern, not a file)."""
    return f"{base.rstrip('/')}/{name}[.]parquet"


def read_feed(spark: SparkSession, source: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    return (spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch or FILES_PER_BATCH)
            .parquet(source))


def running_order(current: DataFrame) -> DataFrame:
    """Per race and driver in session R: laps done, end time of that lap and
    the running position (more laps first, then earlier end, then driver)."""
    r = current.where(F.col("session") == "R")
    per = r.groupBy("race_id", "driver").agg(
        F.max("lap_number").alias("laps_done"),
        F.max_by("lap_end_ms", "lap_number").alias("last_end_ms"))
    w = Window.partitionBy("race_id").orderBy(F.desc("laps_done"), F.asc_nulls_last("last_end_ms"), "driver")
    return per.withColumn("running_pos", F.row_number().over(w))


def _race_ids(rows: DataFrame) -> list[int]:
    """The races that some rows mention, bounded by the calendar."""
    return [r.race_id for r in rows.select("race_id").distinct().collect()]


def _races(spark: SparkSession, race_ids: list[int]) -> DataFrame:
    return spark.createDataFrame(pa.table({"race_id": pa.array(race_ids, pa.int64())}))


def _land(spark: SparkSession, rows: DataFrame, path: str, batch_id: int, touched: list[int]) -> DataFrame:
    """Add a batch's rows to those of their races and return all rows landed
    for the ``touched`` races. Folders and files grow in number neither with
    the batches nor with the races. Rows that an earlier, broken-off attempt at
    the same batch left are replaced."""
    races, batch = _races(spark, touched), F.lit(batch_id).cast("bigint").alias("batch_id")
    if not path_exists(spark, path):   # nothing to merge with
        write_result(rows.select("*", batch, race_group()), path, partition_by=["race_group"])
        return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
    landed = replace_races(rows.select("*", batch), path, races.select("race_id", batch))
    return landed.drop("batch_id").join(races, "race_id", "left_semi").select(*rows.columns)


def read_view(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return read_races(spark, path).select(*columns)


class LapFeedJob:
    """Streaming lap ingestion with live views refreshed per touched race.

    ``views`` maps a view name to a :class:`View`. After each batch a view
    is recomputed for the races whose current laps changed (or, for views
    of raw messages, for every race the batch mentions)."""

    def __init__(self, spark: SparkSession, source: str, out: str, views: dict[str, View] | None = None,
                 files_per_batch: int | None = None, keep_raw: bool = False):
        self.spark = spark
        self.source = source
        self.out = out.rstrip("/")
        self.views = views or {}
        self.files_per_batch = files_per_batch
        self.keep_raw = keep_raw or any(v.from_messages for v in self.views.values())

    @property
    def store(self) -> str:
        return f"{self.out}/store"

    def view_path(self, name: str) -> str:
        return f"{self.out}/views/{name}"

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        # Reading the batch's files again costs less than keeping a copy of their rows.
        batch = batch.select(*LAP_COLUMNS)
        good, bad = lapops.split_messages(batch)
        (bad.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(f"{self.out}/quarantine"))
        mentioned = _race_ids(batch) if self.keep_raw else []
        raw = _land(spark, batch, f"{self.out}/raw", batch_id, mentioned) if self.keep_raw else None
        # The current laps of every race with a new good message; other races'
        # laps did not change.
        current = lap_store.upsert(spark, good, self.store, grouped=True)
        changed = _race_ids(current) if any(not v.from_messages for v in self.views.values()) else []
        for name, view in self.views.items():
            rows, races = (raw, mentioned) if view.from_messages else (current, changed)
            if races:
                replace_races(view.compute(rows), self.view_path(name), _races(spark, races))

    def view(self, name: str, columns: list[str]) -> DataFrame:
        """A live view as it stands; without rows while no lap has arrived."""
        if path_exists(self.spark, self.view_path(name)):
            return read_view(self.spark, self.view_path(name), columns)
        return self.views[name].compute(self.spark.createDataFrame([], SCHEMAS["laps"])).select(*columns)

    def run(self, until_done: bool = True):
        """Process what the source holds (availableNow) from the saved
        progress, then stop. Call again after a stop to resume."""
        stream = read_feed(self.spark, self.source, "laps", self.files_per_batch)
        writer = (stream.writeStream.foreachBatch(self._process)
                  .option("checkpointLocation", f"{self.out}/checkpoint"))
        q = writer.trigger(availableNow=True).start() if until_done else writer.start()
        if until_done:
            q.awaitTermination()
        return q


def lap_views(races: DataFrame) -> dict[str, View]:
    """The live views the lap feed keeps current."""
    return {
        "mean_lap_time": View(lapops.mean_lap_time),
        "clean_air_pace": View(lambda cur: clean_air.clean_air_pace(cur, races)),
        "running_order": View(running_order),
        "stopped_cars": View(racecraft.stopped_cars),
        "lap_quality": View(lapops.lap_quality_report, from_messages=True),
    }


class ForecastFeedJob:
    """Streaming forecast ingestion keeping each race's start weather current."""

    def __init__(self, spark: SparkSession, source: str, races: DataFrame, out: str,
                 files_per_batch: int | None = None):
        self.spark = spark
        self.source = source
        self.races = races
        self.out = out.rstrip("/")
        self.files_per_batch = files_per_batch

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        slots, bad = forecast_slots(batch)
        (bad.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(f"{self.out}/quarantine"))
        touched = _race_ids(batch)
        if touched:
            landed = _land(spark, slots, f"{self.out}/slots", batch_id, touched)
            races = _races(spark, touched)
            weather = race_weather(landed, self.races.join(races, "race_id", "left_semi"))
            replace_races(weather, f"{self.out}/views/race_weather", races)

    def run(self):
        stream = read_feed(self.spark, self.source, "forecasts", self.files_per_batch)
        q = (stream.writeStream.foreachBatch(self._process)
             .option("checkpointLocation", f"{self.out}/checkpoint")
             .trigger(availableNow=True).start())
        q.awaitTermination()
        return q

    def result(self) -> DataFrame:
        """Weather of every race: the live view, else the fallback."""
        path = f"{self.out}/views/race_weather"
        cols = ["race_id", "fetch_id", "rain_prob", "temp_c", "is_fallback"]
        if path_exists(self.spark, path):
            view = read_view(self.spark, path, cols)
        else:
            view = self.spark.createDataFrame([], "race_id bigint, fetch_id bigint, rain_prob double, "
                                                  "temp_c double, is_fallback boolean")
        return (self.races.select("race_id", "default_temp_c").join(view, "race_id", "left")
                .select("race_id", "fetch_id", F.coalesce("rain_prob", F.lit(0.0)).alias("rain_prob"),
                        F.when(F.col("is_fallback").isNull(), F.col("default_temp_c"))
                        .otherwise(F.col("temp_c")).alias("temp_c"),
                        F.coalesce("is_fallback", F.lit(True)).alias("is_fallback")))


class LivePredictionJob:
    """Keep each race's predicted order current as hand-entered tables and
    forecasts arrive.

    qualifying, entries, team_points and forecasts are read as file streams
    and unioned into one streaming query: each source's rows travel in their
    own struct column (typed as the table, null for the other sources), so
    one checkpoint tracks all four feeds and a micro-batch that brings
    rosters, standings and forecasts of a race re-scores that race once.
    Every micro-batch lands its rows with their races (a replay replaces them)
    and then re-scores only the races it touched, from what has landed for
    these plus the static history: race laps and results of past races. A race's
    prediction depends only on its own roster, lookups and weather and on
    history tables, so re-scoring touched races keeps every race exact.
    """

    STREAMED = ("qualifying", "entries", "team_points", "forecasts")

    def __init__(self, spark: SparkSession, base: str, race_laps: DataFrame, races: DataFrame,
                 results: DataFrame, preset: str, out: str, files_per_batch: int | None = None):
        from pitwall.plans.presets import get_preset

        self.spark = spark
        self.base = base
        self.race_laps = race_laps
        self.races = races
        self.results = results
        self.preset = get_preset(preset).name
        self.out = out.rstrip("/")
        self.files_per_batch = files_per_batch
        self._laps = None

    def _lap_inputs(self):
        """History statistics, clean-air pace and wet factors: the laps are
        fixed while the job runs, so these are derived once and every batch
        joins them -- a batch never re-aggregates the lap history."""
        if self._laps is None:
            from pitwall.plans.features import lap_inputs

            self._laps = lap_inputs(self.race_laps, self.races).checkpoint()
        return self._laps

    def _refresh(self, landed: dict[str, DataFrame], touched: list[int]) -> None:
        from pitwall.plans.features import race_inputs
        from pitwall.plans.prediction import predict_races

        inputs = race_inputs(None, self.races, landed["qualifying"], landed["entries"], landed["team_points"],
                             self.results, landed["forecasts"], laps=self._lap_inputs())
        scored = predict_races(inputs, [self.preset]).drop("preset", "importances")
        replace_races(scored, f"{self.out}/predictions", _races(self.spark, touched))

    def _feeds(self) -> DataFrame:
        """The four feeds as one stream of (source, race_id, one struct per
        source)."""
        merged = None
        for name in self.STREAMED:
            stream = read_feed(self.spark, feed_path(self.base, name), name, self.files_per_batch)
            cols = [F.lit(name).alias("source"), F.col("race_id").cast("bigint").alias("race_id")]
            for other in self.STREAMED:
                if other == name:
                    cols.append(F.struct(*SCHEMAS[name].fieldNames()).alias(other))
                else:
                    cols.append(F.lit(None).cast(SCHEMAS[other]).alias(other))
            stream = stream.select(*cols)
            merged = stream if merged is None else merged.unionByName(stream)
        return merged

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        touched = _race_ids(batch)
        if touched:
            landed = {name: _land(self.spark, batch.where(F.col("source") == name).select(f"{name}.*"),
                                  f"{self.out}/landing/{name}", batch_id, touched)
                      for name in self.STREAMED}
            self._refresh(landed, touched)
        batch.unpersist()

    def run(self, until_done: bool = True):
        """Process what the feeds hold (availableNow) from the saved progress,
        then stop; or, with ``until_done=False``, keep running."""
        writer = (self._feeds().writeStream.foreachBatch(self._process)
                  .option("checkpointLocation", f"{self.out}/checkpoint"))
        q = writer.trigger(availableNow=True).start() if until_done else writer.start()
        if until_done:
            q.awaitTermination()
        return q

    def result(self) -> DataFrame:
        cols = ["race_id", "driver", "label", "is_test", "prediction", "predicted_rank"]
        return read_view(self.spark, f"{self.out}/predictions", cols).withColumn(
            "predicted_rank", F.col("predicted_rank").cast("int"))
