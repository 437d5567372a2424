"""Forecasts for races without a race of last season to learn from. All rows are made up unless they come from the test
tables."""

import datetime as dt
import os

import pytest

from conftest import data_dir
from pitwall.operators import laps as lapops
from pitwall.plans import catalog, new_circuits
from pitwall.sources.tables import SCHEMAS
from test_operators import lap, laps_df, race, races_df

DRIVERS = [f"D{d:02}" for d in range(10)]


def _tables(spark, last_race_shift=0.0):
    """Three seasons of three races. Every driver is a fixed share off the field. Circuits 1 and 2 are visited every
    season; the third race is always somewhere new. The shift slows one driver in the very last race."""
    races, laps, quali = [], [], []
    for season in (2021, 2022, 2023):
        for n in (1, 2, 3):
            race_id = season * 10 + n
            races.append(race(race_id, season=season, rnd=n, circuit=n if n < 3 else season, date=dt.date(season, n + 2, 1)))
            for d, driver in enumerate(DRIVERS):
                own = 80 * n * (1 + 0.004 * d) + (last_race_shift if race_id == 20233 and d == 0 else 0)
                laps.append(lap(race_id * 100 + d, driver, 2, 1, 0, own, race=race_id, season=season))
                if driver != "D09":  # never typed in
                    quali.append((race_id, driver.lower() if d % 2 else driver, 75.0 * n * (1 + 0.004 * d)))
    quali.append((20233, "NEW", None))  # no time, no past
    none = [spark.createDataFrame([], SCHEMAS[t]) for t in ("entries", "team_points")]
    typed = spark.createDataFrame(quali, "race_id long, driver string, quali_s double")
    return lapops.current_laps(laps_df(spark, laps)), races_df(spark, races), typed, *none


def _forecast(spark, folder, **change):
    tables = _tables(spark, **change)
    return {(r.race_id, r.driver): r for r in new_circuits.new_circuit_forecast(new_circuits.driver_form(*tables), tables[1], folder).collect()}


def test_only_new_circuits_of_later_seasons_are_forecast(spark, scratch):
    found = _forecast(spark, scratch)
    assert {r for r, _ in found} == {20223, 20233} and len(found) == 9 + 10
    for race_id in (20223, 20233):
        ranked = sorted((r for (i, _), r in found.items() if i == race_id), key=lambda r: r.predicted_rank)
        assert [r.predicted_rank for r in ranked] == list(range(1, len(ranked) + 1))
        assert [r.predicted_ratio for r in ranked] == sorted(r.predicted_ratio for r in ranked)
        known = [r.driver for r in ranked if r.driver != "NEW"]
        assert set(known[:3]) <= set(DRIVERS[:4]) and set(known[-3:]) <= set(DRIVERS[5:])
    assert found[20233, "NEW"].actual_ratio is None and 0.98 < found[20233, "NEW"].predicted_ratio < 1.02
    assert found[20223, "D00"].actual_ratio == pytest.approx(1 / 1.018)
    assert sorted(os.listdir(scratch)) == ["season=2022", "season=2023"]


def test_a_race_does_not_know_its_own_laps(spark, scratch):
    one, two = _forecast(spark, f"{scratch}/a"), _forecast(spark, f"{scratch}/b", last_race_shift=60.0)
    assert {k: r.predicted_ratio for k, r in one.items()} == {k: r.predicted_ratio for k, r in two.items()}
    assert two[20233, "D00"].actual_ratio > one[20233, "D00"].actual_ratio + 0.1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_forecasts_are_written_by_race(spark, scratch, folder):
    found = catalog.new_circuit_forecast(spark, data_dir(folder), scratch).collect()
    assert {f"race_id={r.race_id}" for r in found} == {f for f in os.listdir(f"{scratch}/predictions") if f.startswith("race_id")}
    assert all(0 < r.predicted_ratio < 10 for r in found)
