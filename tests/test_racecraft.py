"""Pit stops and driver strength. All rows are made up."""

import math

import pytest

from pitwall.operators import laps as lapops, racecraft, strength
from pitwall.sources.tables import SCHEMAS
from test_operators import lap, laps_df, race, races_df


def test_pit_stop_cost_by_hand(spark):
    ends = {"AAA": [100, 250, 330], "BBB": [101, 200, 300], "CCC": [102, 210, 340], "DDD": [99, 190, 290], "EEE": [103, 205]}
    rows = [lap(100 * i + n, driver, n + 1, 1, end - 10, 10) for i, (driver, own) in enumerate(ends.items()) for n, end in enumerate(own)]
    stops = spark.createDataFrame([
        (1, "AAA", 2, 150_000, 205_000), (1, "AAA", 2, 150_000, 205_000),  # sent twice
        (1, "BBB", 1, 101_000, 101_000), (1, "CCC", 2, None, 205_000), (1, "EEE", 2, 0, 4_000_000), (2, "AAA", 2, 5, 1)], SCHEMAS["pit_stops"])
    found = {(r.race_id, r.driver, r.in_lap): tuple(r)[3:] for r in racecraft.pit_stop_cost(lapops.current_laps(laps_df(spark, rows)), stops).collect()}
    assert found == {
        (1, "AAA", 2): (55.0, 3, 1),  # BBB, DDD and EEE go by (EEE just at the end); only BBB was behind and is ahead
        (1, "BBB", 1): (0.0, 0, None),  # no lap before the first
        (1, "CCC", 2): (None, None, 0),
        (1, "EEE", 2): (4000.0, 4, None),  # over an hour, and no lap afterwards
        (2, "AAA", 2): (-0.004, 0, None)}  # a race without laps


def _log_chance(logs, orders):
    """The penalised log chance of all orders, straight from its definition."""
    total = -sum(x * x for x in logs.values()) / 2
    for order in orders:
        for i, driver in enumerate(order):
            total += logs[driver] - math.log(sum(math.exp(logs[d]) for d in order[i:]))
    return total


def _results(spark, orders):
    rows = [(race_id, d, None, n + 1, None) for race_id, order in orders.items() for n, d in enumerate(order)]
    return spark.createDataFrame(rows + rows[:3], SCHEMAS["results"])  # some rows twice


def test_strengths_make_the_orders_likeliest(spark):
    # Two eras that share only driver C; the other series has one race with one finisher.
    orders = {n: ["ABC", "BAC", "ACB", "CED", "ECD", "FCE"][n % 6] for n in range(60)} | {100: "A"}
    races = races_df(spark, [race(n, series="T" if n == 100 else "S") for n in orders])
    found = strength.driver_strength(_results(spark, orders).union(spark.createDataFrame([(1, "Z", 1, None, "DNF"), (999, "Y", 1, 1, None)], SCHEMAS["results"])), races).collect()
    assert {(r.series, r.driver, r.races) for r in found} == {
        ("S", "A", 30), ("S", "B", 30), ("S", "C", 60), ("S", "D", 20), ("S", "E", 30), ("S", "F", 10), ("T", "A", 1)}
    assert [(r.strength, r.strength_rank) for r in found if r.series == "T"] == [(1.0, 1)]
    logs = {r.driver: math.log(r.strength) for r in found if r.series == "S"}
    assert abs(sum(logs.values())) < 1e-9
    own = [o for n, o in orders.items() if n != 100]
    for driver in logs:  # no slope is left in any direction
        up, down = (_log_chance(logs | {driver: logs[driver] + h}, own) for h in (1e-4, -1e-4))
        assert abs(up - down) / 2e-4 < 1e-3
    ranked = sorted((r for r in found if r.series == "S"), key=lambda r: r.strength_rank)
    assert [r.strength_rank for r in ranked] == list(range(1, 7))
    assert [r.strength for r in ranked] == sorted((r.strength for r in ranked), reverse=True)


def test_strengths_of_a_series_do_not_depend_on_others(spark):
    orders = {1: "ABCD", 2: "BADC", 3: "DABC", 11: "XAB", 12: "AXB"}
    races = races_df(spark, [race(n, series="S" if n < 10 else "T") for n in orders])
    both = strength.driver_strength(_results(spark, orders), races).where("series = 'S'")
    alone = strength.driver_strength(_results(spark, {n: o for n, o in orders.items() if n < 10}), races)
    one, two = ({r.driver: r.strength for r in x.collect()} for x in (both, alone))
    assert one == pytest.approx(two, rel=1e-9)


def test_no_finishers_no_strengths(spark):
    found = strength.driver_strength(spark.createDataFrame([(1, "A", 1, None, "DNF")], SCHEMAS["results"]), races_df(spark, [race(1)]))
    assert found.count() == 0 and found.columns == ["series", "driver", "races", "strength", "strength_rank"]
    assert found.dtypes[-1] == ("strength_rank", "int")
