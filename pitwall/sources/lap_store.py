"""The lap store: current laps as Parquet, partitioned by season and race.

Readers that filter on season and race_id prune whole directories, and
batch or streaming writers replace only the partitions they touch. Bad
messages never reach the store; they are written to a quarantine folder of
the same layout with the reason they were rejected.

A live feed's store has a fixed number of folders a season instead, each for a
group of races: it is rewritten batch by batch, and every file costs the same
few milliseconds, however small it is. ``read_store`` reads both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.laps import bad_reason, latest_per_lap, session_filter, split_messages
from pitwall.sources.sinks import path_exists, race_group, write_result
from pitwall.sources.tables import LAP_COLUMNS, SCHEMAS

PARTITIONS = ["season", "race_id"]
GROUPED = ["season", "race_group"]
QUARANTINE_COLUMNS = LAP_COLUMNS + ["reason"]


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Current laps from the store, columns in feed order."""
    stored = spark.read.schema(SCHEMAS["laps"]).parquet(path).select(*LAP_COLUMNS)
    # Every lap has a driver; a row without one marks an emptied race.
    return stored.where(F.col("driver").isNotNull())


def quarantine(bad: DataFrame, path: str) -> None:
    """Add bad messages to the quarantine, which is laid out like the store.
    Those it already holds, copy for copy, are left out, so a repeated run
    adds nothing. Only the races with bad messages in this run are read and
    written, however much the quarantine holds."""
    bad = bad.select(*QUARANTINE_COLUMNS)
    if path_exists(bad.sparkSession, path):
        bad = bad.checkpoint()
        # Only a filtered side makes Spark prune the other side's folders.
        touched = bad.where(F.col("reason") != "").select(*PARTITIONS).distinct()
        held = (bad.sparkSession.read.schema(bad.schema).parquet(path).select(*QUARANTINE_COLUMNS)
                .join(touched, PARTITIONS, "left_semi").select(*QUARANTINE_COLUMNS))
        # Materialised, as the write replaces the folders that were read.
        bad = held.unionAll(bad.exceptAll(held)).checkpoint()
    write_result(bad, path, partition_by=PARTITIONS, few_rows=True)


def ingest(laps: DataFrame, store: str, quarantine_path: str) -> None:
    """Validate raw messages, quarantine bad ones and write the latest good
    message of every lap, replacing only the partitions present in the input.
    A race whose messages are all bad ends without laps.

    The feed is read once for bad messages and once for good ones. A store that
    has laps already is also searched for races that the feed leaves without."""
    good, bad = split_messages(laps.select(*LAP_COLUMNS))
    quarantine(bad, quarantine_path)
    emptied = None
    if path_exists(laps.sparkSession, store):
        held = laps.sparkSession.read.schema(SCHEMAS["laps"]).parquet(store).select(*PARTITIONS).distinct()
        emptied = (laps.join(held, PARTITIONS, "left_semi").groupBy(*PARTITIONS)
                   .agg(F.bool_and(bad_reason().isNotNull()).alias("all_bad")).where("all_bad").select(*PARTITIONS))
    write_result(latest_per_lap(good), store, partition_by=PARTITIONS, emptied=emptied)


def upsert(spark: SparkSession, batch: DataFrame, store: str, quarantine_path: str | None = None,
           grouped: bool = False) -> DataFrame:
    """Merge a batch of messages into the store: per lap the good message with
    the latest received_at wins, whether stored or new. Only partitions the
    batch touches are read and rewritten; merging the same batch twice
    changes nothing. ``grouped`` says that the store's folders hold groups of
    races, which it then has to say for every batch.

    Returns the new laps of the touched races, so callers can refresh views.
    They are to be read before the next batch is merged."""
    good, bad = split_messages(batch.select(*LAP_COLUMNS))
    if quarantine_path:
        quarantine(bad, quarantine_path)
    incoming, folders = latest_per_lap(good), GROUPED if grouped else PARTITIONS
    if not path_exists(spark, store):
        write_result(incoming.select("*", race_group()) if grouped else incoming, store, partition_by=folders)
        return read_store(spark, store)
    if not grouped:
        touched = incoming.select(*PARTITIONS).distinct()
        stored = read_store(spark, store).join(touched, PARTITIONS, "left_semi")
    else:
        touched = incoming.select(*PARTITIONS).distinct().checkpoint()
        stored = (spark.read.schema(SCHEMAS["laps"]).parquet(store)
                  .join(touched.select("season", race_group()).distinct(), GROUPED, "left_semi").select(*LAP_COLUMNS))
    # The merge reads partitions it is about to replace: materialise it in
    # the checkpoint folder first so the write no longer depends on them.
    merged = latest_per_lap(stored.unionByName(incoming)).checkpoint(eager=True)
    write_result(merged.select("*", race_group()) if grouped else merged, store, partition_by=folders)
    return merged.join(touched, PARTITIONS, "left_semi").select(*LAP_COLUMNS) if grouped else merged


def backfill(laps: DataFrame, store: str, quarantine_path: str, first_season: int, last_season: int) -> None:
    """Rebuild the seasons first_season..last_season from the raw feed.

    Each season's folder is overwritten as a whole (static overwrite), so a
    race or a season that has no good message any more ends empty, while
    other seasons stay as they were."""
    in_range = laps.select(*LAP_COLUMNS).where(F.col("season").between(first_season, last_season))
    good, bad = split_messages(in_range)
    quarantine(bad, quarantine_path)
    current = latest_per_lap(good).checkpoint(eager=True)
    for season in range(first_season, last_season + 1):
        (current.where(F.col("season") == season).drop("season")
         .hint("rebalance", "race_id").write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy("race_id")
         .parquet(f"{store.rstrip('/')}/season={season}"))


def read_session(spark: SparkSession, store: str, season: int, race_id: int, session: str) -> DataFrame:
    """Current laps of one session; season and race prune partitions."""
    return session_filter(read_store(spark, store), season, race_id, session)
