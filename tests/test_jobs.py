"""Entry-point jobs: parameters, errors, reruns and published tables."""

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from conftest import data_dir
from pitwall.plans import catalog, features as feat
from pitwall.plans.presets import PRESETS


@pytest.fixture(scope="module")
def base():
    return data_dir("odd")


def test_unknown_preset_fails_before_work(spark, base):
    with pytest.raises(ValueError, match="unknown preset"):
        catalog.race_prediction_run(spark, "/no/such/folder", preset="monaco")


def test_prediction_run_replaces_only_its_races(spark, base, scratch):
    season = catalog._tables(spark, base).races.agg(F.max("season")).first()[0]
    first = catalog.race_prediction_run(spark, base, season=season, refs=["1", "no such race"],
                                        preset="sectors", out=scratch)
    second = catalog.race_prediction_run(spark, base, season=season, refs=["2"], preset="sectors", out=scratch)
    written = spark.read.parquet(f"{scratch}/predictions").withColumn("race_id", F.col("race_id").cast("bigint"))
    ids1 = {r.race_id for r in first.select("race_id").distinct().collect()}
    ids2 = {r.race_id for r in second.select("race_id").distinct().collect()}
    assert {r.race_id for r in written.select("race_id").distinct().collect()} == ids1 | ids2
    mae = spark.read.parquet(f"{scratch}/holdout_mae")
    assert mae.count() > 0 and mae.where(F.col("mae") < 0).count() == 0
    imp = spark.read.parquet(f"{scratch}/feature_importance")
    assert {r.feature for r in imp.collect()} <= set(PRESETS["sectors"].features)


def test_run_rows_equal_the_preset_predictions_of_those_races(spark, base, scratch):
    season = catalog._tables(spark, base).races.agg(F.max("season")).first()[0]
    run = catalog.race_prediction_run(spark, base, season=season, refs=["1"], preset="clean_air", out=scratch)
    allp = catalog.predict_race_clean_air(spark, base)
    ids = run.select("race_id").distinct()
    assert_same(run, allp.join(ids, "race_id", "left_semi").toPandas())


def test_reference_must_name_exactly_one_race(spark):
    from test_operators import race, races_df

    races = races_df(spark, [race(1, rnd=1, series="S"), race(2, rnd=1, series="T", name="Beta GP")])
    with pytest.raises(ValueError, match="candidates"):
        catalog._one_race(races, 2024, "1")
    with pytest.raises(ValueError, match="candidates"):
        catalog._one_race(races, 2024, "Gamma")
    assert catalog._one_race(races, 2024, "beta gp") == 2


def test_wet_score_report_default_pair(spark, base):
    df = catalog.wet_score_report(spark, base)
    assert df.columns == ["driver", "wet_mean_s", "dry_mean_s", "delta_s", "wet_change_pct"]


def test_race_pace_report_writes_summary(spark, base, scratch):
    board = catalog.race_pace_report(spark, base, ref="1", out=scratch)
    summary = spark.read.parquet(f"{scratch}/summary")
    assert set(r.race_id for r in board.select("race_id").distinct().collect()) <= \
        set(r.race_id for r in summary.collect())
    empty = catalog.race_pace_report(spark, base, ref="no such race", out=f"{scratch}/none")
    assert empty.count() == 0


def test_training_table_holds_filled_features_in_order(spark, base):
    for preset in ("team_pace", "clean_air_sampled"):
        table = catalog.training_table(spark, base, preset)
        p = PRESETS[preset]
        features = feat.feature_table(catalog._inputs(catalog._tables(spark, base)), preset)
        joined = table.join(features, ["race_id", "driver"])
        assert joined.count() == table.count() == features.count()
        for i, name in enumerate(p.features):
            assert joined.where(F.col("features")[i] != F.col(name)).count() == 0
        assert table.where(F.size("features") != len(p.features)).count() == 0
        assert table.where(F.exists("features", lambda v: v.isNull())).count() == 0


def test_rerun_drops_reports_of_races_without_rows(spark, scratch):
    schema = ("preset string, race_id bigint, driver string, label double, is_test boolean, prediction double, "
              "predicted_rank int, importances array<double>")
    rows = [("sectors", race, "AAA", 90.0, True, 91.0, 1, [0.5, 0.5, 0.0, 0.0, 0.0, 0.0]) for race in (1, 2, 3)]
    covered = spark.createDataFrame([("sectors", 1), ("sectors", 2)], "preset string, race_id bigint")
    everything = covered.union(spark.createDataFrame([("sectors", 3)], covered.schema))
    catalog.publish_predictions(spark, spark.createDataFrame(rows, schema), scratch, everything)
    catalog.publish_predictions(spark, spark.createDataFrame(rows[:1], schema), scratch, covered)
    for name in ("predictions", "holdout_mae", "feature_importance", "predicted_podium"):
        left = catalog.read_published(spark, scratch, name)
        assert {r.race_id for r in left.collect()} == {1, 3}, name


def test_first_predictions_after_a_run_without_any(spark, scratch):
    """A race can get its first predictions from late laps, when the tables published before are all empty. Reports of
    many races share a few files."""
    schema = ("preset string, race_id bigint, driver string, label double, is_test boolean, prediction double, "
              "predicted_rank int, importances array<double>")
    rows = [("sectors", race, "AAA", 90.0, True, 91.0, 1, [1.0, 0.0, 0.0, 0.0, 0.0, 0.0]) for race in range(100)]
    scored = spark.createDataFrame(rows, schema)
    covered = scored.select("preset", "race_id")
    catalog.publish_predictions(spark, scored.limit(0), scratch, covered)
    catalog.publish_predictions(spark, scored, scratch, covered)
    for name in ("predictions", "holdout_mae", "predicted_podium"):
        assert catalog.read_published(spark, scratch, name).count() == 100, name
    assert len([f for f in os.listdir(f"{scratch}/holdout_mae") if "=" in f]) <= 64
