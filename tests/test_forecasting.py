"""Forecasts of later seasons, ranges from past errors, refreshed predictions and pace breaks. All rows are made up
unless they come from the test tables."""

import datetime as dt
import itertools
import os

import numpy as np
import pytest
from conftest import data_dir
from pitwall.operators import laps as lapops, stints
from pitwall.plans import catalog, features as feat, walk_forward
from pitwall.plans.presets import PRESETS
from pitwall.sources import lap_store
from pitwall.sources.tables import Tables
from test_operators import lap, laps_df, race, races_df


def _league(spark, seasons=(2021, 2022, 2023), drivers=12, shift=0.0):
    """Made-up feature rows: each driver is a fixed time off the field, and so is the truth; every race has its own length."""
    rows, actual, races = [], [], []
    for k, season in enumerate(seasons):
        for n in range(4):
            race_id, length = season * 10 + n, 80.0 + 7 * n + k
            races.append(race(race_id, season=season, rnd=n + 1, date=dt.date(season, n + 3, 1)))
            for d in range(drivers):
                off = 0.3 * d
                rows.append((race_id, f"D{d:02}", length + off, 0.0, 20.0, float(d), length + off, 0.0, length + 5))
                actual.append((race_id, f"D{d:02}", length + 5 + off + (shift if season == seasons[-1] else 0.0)))
    names = ", ".join(f"{c} double" for c in PRESETS["clean_air"].features)
    return (spark.createDataFrame(rows, f"race_id long, driver string, {names}, label double"), races_df(spark, races),
            spark.createDataFrame(actual, "race_id long, driver string, actual_s double"))


def test_seasons_are_forecast_from_earlier_ones_only(spark, scratch):
    found = {}
    for shift in (0.0, 50.0):  # laps of the last season itself
        table, races, actual = _league(spark, shift=shift)
        found[shift] = walk_forward.walk_forward_forecast(table, "clean_air", races, actual, f"{scratch}/{shift}").toPandas()
    one = found[0.0]
    assert sorted(one.season.unique()) == [2022, 2023] and len(one) == 2 * 4 * 12
    assert one.error_s.abs().mean() < 0.5
    last = one.season == 2023
    assert (one.sort_values(["race_id", "driver"]).prediction.to_numpy() == found[50.0].sort_values(["race_id", "driver"]).prediction.to_numpy()).all()
    assert abs(found[50.0].error_s[last] + 50).mean() < 0.5
    for _, own in one.groupby("race_id"):
        assert sorted(own.predicted_rank) == list(range(1, 13))
        assert own.sort_values("predicted_rank").prediction.is_monotonic_increasing
    assert sorted(os.listdir(f"{scratch}/0.0")) == ["season=2022", "season=2023"]
    errors = {r.season: r.forecasts for r in walk_forward.season_errors(spark.createDataFrame(one)).collect()}
    assert errors == {2022: 48, 2023: 48}


def test_one_season_cannot_be_forecast(spark, scratch):
    table, races, actual = _league(spark, seasons=(2021,))
    found = walk_forward.walk_forward_forecast(table, "clean_air", races, actual, scratch)
    assert found.count() == 0 and found.columns == [*walk_forward.FORECAST_COLUMNS, "season"]


def test_ranges_against_sorting_the_whole_past(spark):
    random = np.random.default_rng(1)
    races = [race(i, series="ST"[i % 2], date=dt.date(2020, 1, 1) + dt.timedelta(days=i // 3)) for i in range(24)]
    rows = [(i, f"D{d}", float(random.uniform(80, 90)), None if random.random() < 0.2 else float(random.uniform(80, 95))) for i in range(24) for d in range(5)]
    table = spark.createDataFrame(rows, "race_id long, driver string, prediction double, actual_s double")
    found = {(r.race_id, r.driver): r for r in walk_forward.prediction_range(
        table.drop("actual_s"), races_df(spark, races), table.select("race_id", "driver", "actual_s").dropna()).collect()}
    expected = 0
    for i, driver, prediction, _ in rows:
        past = [a / p for j, _, p, a in rows if a and races[j][3] == races[i][3] and races[j][8] < races[i][8]]
        if not past:
            assert (i, driver) not in found
            continue
        expected, r = expected + 1, found[i, driver]
        assert r.past_ratios == len(past)
        assert np.allclose([r.low_s, r.high_s], prediction * np.percentile(past, [10, 90]), rtol=1e-12)
    assert len(found) == expected


def _all_cuts(times, penalty):
    """Every way to cut a run, as (cost, stretches, cuts)."""
    for count in range(len(times)):
        for cuts in itertools.combinations(range(1, len(times)), count):
            parts = np.split(np.array(times, float), cuts)
            yield round(sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * len(parts), 6), len(parts), [*cuts, len(times)]


def test_stretches_against_every_way_to_cut():
    random = np.random.default_rng(2)
    for _ in range(60):
        times = random.integers(0, 6, random.integers(1, 9)) * 2
        penalty = float(random.choice([0.5, 2.0, 8.0]))
        assert stints.steady_stretches(times.astype(float), penalty) == min(_all_cuts(times, penalty))[2]


def test_pace_breaks_by_hand(spark):
    times = [90, 90.2, 90.1, 93, 93.1]  # the tyres give up after lap 4
    rows = [lap(i, "AAA", i + 2, 1, 100 * i, s) for i, s in enumerate(times)] + [lap(9, "AAA", 8, 1, 900, 89), lap(10, "BBB", 2, 1, 0, 95)]
    stops = spark.createDataFrame([(1, "AAA", 7, None, None)] * 2, "race_id long, driver string, in_lap int, pit_in_ms long, pit_out_ms long")
    found = stints.pace_breaks(lapops.current_laps(laps_df(spark, rows)), stops).orderBy("driver", "stint_no", "stretch_no").collect()
    assert [(r.driver, r.stint_no, r.stretch_no, r.first_lap, r.last_lap, r.laps) for r in found] == [
        ("AAA", 1, 1, 2, 4, 3), ("AAA", 1, 2, 5, 6, 2), ("AAA", 2, 1, 8, 8, 1), ("BBB", 1, 1, 2, 2, 1)]
    assert np.allclose([r.mean_s for r in found], [90.1, 93.05, 89, 95]) and found[0].change_s is None
    assert abs(found[1].change_s - 2.95) < 1e-9


def test_written_qualifying_list_feeds_the_presets(spark, scratch):
    base = data_dir("odd")
    found = catalog.qualifying_from_feed(spark, base, scratch)
    written = Tables(spark, scratch).qualifying
    assert written.count() == found.count() > 0
    assert lap_store.PARTITIONS and feat.roster_clean(written).count() > 0
