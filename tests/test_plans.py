"""Physical-plan checks: the lap-level work stays in the JVM, reaches the
Parquet scan with its filters, and never pairs rows with a product join."""

import pytest

from conftest import data_dir
from pitwall.operators import clean_air, laps as lapops, wet
from pitwall.sources.tables import Tables

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, data_dir("sf0.001"))


def jobs(t):
    cur = lapops.current_laps(t.laps)
    race = lapops.current_laps(t.laps.where("session = 'R'"))
    return {
        "mean_lap_time": lapops.mean_lap_time(cur),
        "lap_quality_report": lapops.lap_quality_report(t.laps),
        "clean_air_pace": clean_air.clean_air_pace(race, t.races),
        "wet_index": wet.wet_index(race, t.races),
        "driver_wet_factor": wet.driver_wet_factor(wet.wet_index(race, t.races), t.races),
        "approx_lap_quantiles": lapops.approx_lap_quantiles(cur),
    }


@pytest.mark.parametrize("name", ["mean_lap_time", "lap_quality_report", "clean_air_pace", "wet_index",
                                  "driver_wet_factor", "approx_lap_quantiles"])
def test_no_python_or_product_joins(tables, name):
    text = plan_text(jobs(tables)[name])
    for op in FORBIDDEN:
        assert op not in text, (name, op)


def test_session_filter_reaches_scan(tables):
    text = plan_text(clean_air.clean_air_pace(lapops.current_laps(tables.laps.where("session = 'R'")),
                                              tables.races))
    assert "PushedFilters: [IsNotNull(session), EqualTo(session,R)" in text


def test_dedup_is_limited_before_the_shuffle(tables):
    text = plan_text(lapops.mean_lap_time(lapops.current_laps(tables.laps)))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_scan_reads_only_needed_columns(spark, tables):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df = lapops.distinct_drivers(lapops.current_laps(tables.laps))
    scan = [line for line in plan_text(df).splitlines() if "FileScan parquet" in line][0]
    schema = scan.split("ReadSchema: ")[1]
    assert "lap_number" in schema and "received_at" in schema
    for unused in ("compound", "position", "is_accurate"):
        assert unused not in schema
