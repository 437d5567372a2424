"""Writing result tables.

Results are small next to the lap feed, but they are published per race so
that reruns replace only the races they cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Folders of a table whose races are replaced in groups. Every file costs the same few milliseconds, however small it is.
RACE_GROUPS = 64


def write_result(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                 replace_partitions: bool = True, emptied: DataFrame | None = None, few_rows: bool = False) -> None:
    """Write ``df`` as parquet, csv (with a header) or json.

    With ``partition_by``, only the partitions present in ``df`` are replaced
    (dynamic overwrite); without it the whole folder is replaced. ``emptied``
    holds the keys of partitions that lose all their rows. One write cannot
    leave a partition empty, so each gets a row of nulls, which
    ``without_emptied`` drops again. ``few_rows`` says that partitions are
    many and small: creating their files, not their bytes, is then the work
    that is dealt out to all cores."""
    if emptied is not None:
        df = df.unionByName(emptied, allowMissingColumns=True)
    if partition_by and few_rows:
        df = df.repartition(df.sparkSession.sparkContext.defaultParallelism * 4, *partition_by)
    elif partition_by:
        # Adaptive execution sizes the write tasks and splits a partition
        # that holds a large share of the rows over several files.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        if replace_partitions:
            writer = writer.option("partitionOverwriteMode", "dynamic")
    if fmt == "csv":
        writer.option("header", "true").csv(path)
    elif fmt in ("parquet", "json"):
        getattr(writer, fmt)(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")


def without_emptied(df: DataFrame, keys: list[str]) -> DataFrame:
    """A table read back, without the rows that only mark a partition as empty."""
    return df.dropna("all", subset=[c for c in df.columns if c not in keys])


def race_group() -> F.Column:
    """The group of a race, which names its folder in tables that have a fixed number of these."""
    return F.pmod(F.hash("race_id"), F.lit(RACE_GROUPS)).alias("race_group")


def replace_races(rows: DataFrame, path: str, covered: DataFrame) -> DataFrame:
    """Replace what a table holds for the keys in ``covered`` (race_id, perhaps
    with further columns) by ``rows``. Keys without rows any more lose theirs.

    The table has a fixed number of folders, each with a group of races, so the
    files written do not grow in number with the calendar. Only groups with a
    covered race are read and written; their new contents are returned."""
    spark, group = rows.sparkSession, race_group()
    table, groups = rows.select("*", group), covered.select(group).distinct().checkpoint()
    if path_exists(spark, path):
        held = without_emptied(spark.read.schema(table.schema).parquet(path), ["race_group"])
        held = held.where(F.col("race_group").isin([g.race_group for g in groups.collect()]))
        same = [F.col(f"held.{c}").eqNullSafe(F.col(f"covered.{c}")) for c in covered.columns]
        table = table.unionByName(held.alias("held").join(covered.alias("covered"), same, "left_anti"))
    # Read before the write replaces what was read.
    table = table.checkpoint()
    write_result(table, path, partition_by=["race_group"], emptied=groups.join(table, "race_group", "left_anti"))
    return table.drop("race_group")


def read_races(spark: SparkSession, path: str) -> DataFrame:
    """A table that ``replace_races`` wrote."""
    return without_emptied(spark.read.parquet(path), ["race_group"]).drop("race_group")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)
