"""Property tests: generated data against brute-force versions, and
invariances of the feature build on the given tables."""

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st

from pitwall.operators import clean_air, laps as lapops
from pitwall.operators.boosting import boost
from pitwall.sources.tables import SCHEMAS
from test_operators import T0


def brute_clean_air(rows):
    """Per lap: the textbook nested scan over the filtered field."""
    valid = [r for r in rows if r["lap_number"] > 1 and r["is_accurate"]]
    counts = {}
    for r in valid:
        if r["compound"] is not None:
            counts[r["compound"]] = counts.get(r["compound"], 0) + 1
    if not counts:
        return set()
    top = max(counts.values())
    mode = min(c for c, n in counts.items() if n == top)
    cand = [r for r in valid if r["compound"] == mode and r["lap_end_ms"] is not None
            and r["position"] is not None]
    clean = set()
    for a in cand:
        blocked = any(b["lap_start_ms"] is not None and a["lap_start_ms"] is not None
                      and b["lap_start_ms"] == a["lap_start_ms"] and b["position"] == a["position"] - 1
                      for b in cand)
        if not blocked:
            clean.add(a["lap_id"])
    return clean


lap_rows = st.lists(st.fixed_dictionaries({
    "lap_number": st.integers(1, 4),
    "is_accurate": st.booleans(),
    "compound": st.sampled_from(["SOFT", "HARD", None]),
    "position": st.one_of(st.none(), st.integers(1, 4)),
    "lap_start_ms": st.one_of(st.none(), st.sampled_from([0, 1000, 1001])),
    "lap_end_ms": st.one_of(st.none(), st.just(5000)),
}), min_size=1, max_size=25)


@settings(max_examples=12, deadline=None)
@given(lap_rows)
def test_clean_air_matches_nested_scan(spark, rows):
    for i, r in enumerate(rows):
        r["lap_id"] = i + 1
    data = [(r["lap_id"], 2024, 1, "R", f"D{r['lap_id']}", r["lap_number"], 90000, 1, 1, 1, r["is_accurate"],
             r["compound"], r["position"], r["lap_start_ms"], r["lap_end_ms"], T0) for r in rows]
    df = spark.createDataFrame(data, SCHEMAS["laps"])
    got = {x.lap_id for x in clean_air.clean_air_laps(lapops.current_laps(df)).collect()}
    assert got == brute_clean_air(rows)


def naive_tree(x, r, rows, depth):
    """Exhaustive split search over every feature and midpoint."""
    if depth == 0 or len(rows) < 2:
        return ("leaf", float(np.mean(r[rows])))
    best = None
    base = ((r[rows] - r[rows].mean()) ** 2).sum()
    for f in range(x.shape[1]):
        values = sorted(set(x[rows, f]))
        for lo, hi in zip(values, values[1:]):
            thr = (lo + hi) / 2
            left = [i for i in rows if x[i, f] <= thr]
            right = [i for i in rows if x[i, f] > thr]
            sse = ((r[left] - r[left].mean()) ** 2).sum() + ((r[right] - r[right].mean()) ** 2).sum()
            gain = base - sse
            if gain > 1e-9 and (best is None or gain > best[0] + 1e-9):
                best = (gain, f, thr, left, right)
    if best is None:
        return ("leaf", float(np.mean(r[rows])))
    _, f, thr, left, right = best
    return ("split", f, thr, naive_tree(x, r, left, depth - 1), naive_tree(x, r, right, depth - 1))


def predict(tree, row):
    while tree[0] == "split":
        tree = tree[3] if row[tree[1]] <= tree[2] else tree[4]
    return tree[1]


@settings(max_examples=30, deadline=None)
@given(st.integers(0, 10_000), st.integers(3, 12), st.integers(1, 3), st.integers(1, 3))
def test_booster_matches_naive_boosting(seed, n, p, depth):
    rng = np.random.default_rng(seed)
    x = rng.integers(0, 5, size=(n, p)).astype(float)
    y = rng.normal(size=n) * 3 + 90
    got, _ = boost(x, y, x, trees=5, learning_rate=0.3, depth=depth, seed=seed)
    f = np.full(n, y.mean())
    for _ in range(5):
        tree = naive_tree(x, y - f, list(range(n)), depth)
        f = f + 0.3 * np.array([predict(tree, x[i]) for i in range(n)])
    assert np.allclose(got, f, atol=1e-9)


def test_a_race_features_do_not_depend_on_other_races(spark):
    from pyspark.sql import functions as F

    from compare import assert_same
    from conftest import data_dir
    from pitwall.operators.laps import current_laps
    from pitwall.plans import features as feat
    from pitwall.sources.tables import Tables

    t = Tables(spark, data_dir("odd"))
    cur = current_laps(t.laps).cache()
    args = (t.races, t.qualifying, t.entries, t.team_points, t.results, t.forecasts)
    every = feat.race_inputs(cur, *args).cache()
    race = every.select("race_id").orderBy("race_id").first().race_id
    alone = feat.race_inputs(cur.repartition(3), t.races, t.qualifying.where(F.col("race_id") == race),
                             *args[2:])
    for preset in ("sectors", "team_pace", "clean_air"):
        assert_same(feat.feature_table(alone, preset),
                    feat.feature_table(every, preset).where(F.col("race_id") == race).toPandas())


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_inputs_from_the_needed_races_laps_equal_the_full_inputs(spark, folder):
    from pyspark.sql import functions as F

    from compare import assert_same
    from conftest import data_dir
    from pitwall.operators.laps import current_laps
    from pitwall.plans import features as feat
    from pitwall.sources.tables import Tables

    t = Tables(spark, data_dir(folder))
    cur = current_laps(t.laps.where(F.col("session") == "R")).cache()
    args = (t.entries, t.team_points, t.results, t.forecasts)
    every = feat.race_inputs(cur, t.races, t.qualifying, *args).cache()
    # the latest season's races, where history and wet factors reach furthest back
    last = t.races.agg(F.max("season")).first()[0]
    ids = t.races.where(F.col("season") == last).select("race_id").orderBy("race_id").limit(3)
    needed = feat.races_needed(t.races, ids)
    some = feat.race_inputs(cur.join(needed, "race_id", "left_semi"), t.races,
                            t.qualifying.join(ids, "race_id", "left_semi"), *args)
    assert_same(some, every.join(ids, "race_id", "left_semi").toPandas())
