"""Readers for the input tables, each with a fixed schema.

Reading with an explicit schema skips schema inference (one footer read per
file on a large table) and makes a drifting upstream schema fail loudly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LAP_COLUMNS = [
    "lap_id", "season", "race_id", "session", "driver", "lap_number", "lap_ms",
    "sector1_ms", "sector2_ms", "sector3_ms", "is_accurate", "compound", "position",
    "lap_start_ms", "lap_end_ms", "received_at",
]

SCHEMAS: dict[str, T.StructType] = {
    "laps": T.StructType([
        T.StructField("lap_id", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("race_id", T.LongType()),
        T.StructField("session", T.StringType()),
        T.StructField("driver", T.StringType()),
        T.StructField("lap_number", T.IntegerType()),
        T.StructField("lap_ms", T.LongType()),
        T.StructField("sector1_ms", T.LongType()),
        T.StructField("sector2_ms", T.LongType()),
        T.StructField("sector3_ms", T.LongType()),
        T.StructField("is_accurate", T.BooleanType()),
        T.StructField("compound", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("lap_start_ms", T.LongType()),
        T.StructField("lap_end_ms", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    "races": T.StructType([
        T.StructField("race_id", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("series", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("aliases", T.ArrayType(T.StringType())),
        T.StructField("circuit_id", T.LongType()),
        T.StructField("track_km", T.DoubleType()),
        T.StructField("race_date", T.DateType()),
        T.StructField("race_start", T.StringType()),
        T.StructField("default_temp_c", T.DoubleType()),
        T.StructField("conditions", T.StringType()),
    ]),
    "circuits": T.StructType([
        T.StructField("circuit_id", T.LongType()),
        T.StructField("circuit_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("utc_offset_min", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]),
    "qualifying": T.StructType([
        T.StructField("race_id", T.LongType()),
        T.StructField("driver", T.StringType()),
        T.StructField("quali_s", T.DoubleType()),
    ]),
    "entries": T.StructType([
        T.StructField("race_id", T.LongType()),
        T.StructField("driver", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("car_number", T.IntegerType()),
    ]),
    "team_points": T.StructType([
        T.StructField("race_id", T.LongType()),
        T.StructField("team", T.StringType()),
        T.StructField("points", T.DoubleType()),
    ]),
    "results": T.StructType([
        T.StructField("race_id", T.LongType()),
        T.StructField("driver", T.StringType()),
        T.StructField("grid_pos", T.IntegerType()),
        T.StructField("finish_pos", T.IntegerType()),
        T.StructField("status", T.StringType()),
    ]),
    "forecasts": T.StructType([
        T.StructField("fetch_id", T.LongType()),
        T.StructField("race_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]),
    "pit_stops": T.StructType([
        T.StructField("race_id", T.LongType()),
        T.StructField("driver", T.StringType()),
        T.StructField("in_lap", T.IntegerType()),
        T.StructField("pit_in_ms", T.LongType()),
        T.StructField("pit_out_ms", T.LongType()),
    ]),
    "race_reports": T.StructType([
        T.StructField("race_id", T.LongType()),
        T.StructField("air_temp_c", T.DoubleType()),
        T.StructField("track_temp_c", T.DoubleType()),
    ]),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one input table from ``base`` with its fixed schema.

    ``fmt`` may be ``parquet``, ``json`` or ``csv`` (csv only for flat tables).
    """
    reader = spark.read.schema(SCHEMAS[name])
    if fmt == "parquet":
        return reader.parquet(table_path(base, name))
    if fmt == "json":
        return reader.json(f"{base.rstrip('/')}/{name}.json")
    if fmt == "csv":
        return reader.option("header", "true").csv(f"{base.rstrip('/')}/{name}.csv")
    raise ValueError(f"unknown format {fmt!r}")


class Tables:
    """Lazily read input tables from one folder, each at most once per object."""

    def __init__(self, spark: SparkSession, base: str, fmt: str = "parquet"):
        self.spark = spark
        self.base = base
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name, self.fmt)
        return self._cache[name]
