"""Invariants of the per-race boosted models. Feature rows are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.operators.boosting import boost
from pitwall.plans import prediction as pred
from pitwall.plans.presets import PRESETS


def test_single_split_tree_is_exact():
    x = np.array([[1.0], [2.0], [3.0], [4.0]])
    y = np.array([1.0, 1.0, 5.0, 5.0])
    p, imp = boost(x, y, x, trees=1, learning_rate=1.0, depth=1, seed=0)
    assert p.tolist() == [1.0, 1.0, 5.0, 5.0] and imp.tolist() == [1.0]


def test_start_value_is_mean_and_steps_shrink():
    x = np.array([[1.0], [2.0]])
    y = np.array([0.0, 10.0])
    p, _ = boost(x, y, x, trees=1, learning_rate=0.1, depth=1, seed=0)
    assert p.tolist() == pytest.approx([5.0 - 0.5, 5.0 + 0.5])


def test_constant_feature_gets_no_importance_and_sum_is_one():
    rng = np.random.default_rng(1)
    x = np.column_stack([rng.normal(size=30), np.full(30, 3.0), rng.normal(size=30)])
    y = 2 * x[:, 0] + rng.normal(size=30) * 0.1
    p, imp = boost(x, y, x, trees=50, learning_rate=0.1, depth=3, seed=3)
    assert imp[1] == 0.0 and imp.sum() == pytest.approx(1.0) and np.isfinite(p).all()


def test_no_split_possible_gives_zero_importances():
    x = np.ones((5, 2))
    p, imp = boost(x, np.arange(5.0), x, trees=5, learning_rate=0.1, depth=3, seed=0)
    assert imp.tolist() == [0.0, 0.0] and p.tolist() == pytest.approx([2.0] * 5)


def test_sampling_is_repeatable_for_a_seed():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(20, 4))
    y = rng.normal(size=20)
    a = boost(x, y, x, 20, 0.1, 6, np.random.SeedSequence([37, 5]), 0.8, 0.8)
    b = boost(x, y, x, 20, 0.1, 6, np.random.SeedSequence([37, 5]), 0.8, 0.8)
    assert np.array_equal(a[0], b[0]) and np.array_equal(a[1], b[1])


def feature_rows(spark, races=2, n=14, seed=0):
    rng = np.random.default_rng(seed)
    rows = []
    for r in range(races):
        for i in range(n):
            q = 80 + rng.normal() + r * 10
            label = None if i == n - 1 else q * 1.1 + rng.normal() * 0.2
            test = None if label is None else bool(i < 3)
            rows.append(("sectors", 100 + r, f"D{i:02d}", label, test,
                         [q, 0.0, 27.0, 25.0 + rng.normal(), 30.0, 31.0 + rng.normal()]))
    return spark.createDataFrame(rows, "preset string, race_id long, driver string, label double, "
                                       "is_test boolean, x array<double>")


def test_per_race_scoring_laws(spark):
    rows = feature_rows(spark)
    scored = pred.rank_predictions(pred.score_races(rows)).cache()
    got = scored.collect()
    assert len(got) == 28 and all(np.isfinite(r.prediction) for r in got)
    for race in (100, 101):
        ranks = sorted(r.predicted_rank for r in got if r.race_id == race)
        assert ranks == list(range(1, 15))
    imp = scored.groupBy("race_id").agg(F.first("importances").alias("i")).collect()
    for r in imp:
        assert sum(r.i) == pytest.approx(1.0) and r.i[1] == 0.0 and r.i[2] == 0.0
    # test labels never reach the fit: changing them changes no prediction
    changed = rows.withColumn("label", F.when(F.col("is_test"), F.lit(1e6)).otherwise(F.col("label")))
    again = {(r.race_id, r.driver): r.prediction for r in pred.score_races(changed.repartition(3)).collect()}
    assert again == {(r.race_id, r.driver): r.prediction for r in got}
    # a race's predictions do not depend on other races
    alone = {(r.race_id, r.driver): r.prediction
             for r in pred.score_races(rows.where("race_id = 100")).collect()}
    assert all(alone[k] == v for k, v in again.items() if k[0] == 100)


def test_pooled_model_learns_differences_from_each_race_mean(spark, monkeypatch):
    """Two circuits of different length: a slower qualifier loses eight seconds a lap at both."""
    preset = PRESETS["sectors"]

    def row(race, driver, base, slow, label, test):
        own = {c: base + 4.0 * slow if c in preset.seconds_features else 1.0 for c in preset.features}
        return (race, driver, label, test, *[own[c] for c in preset.features])

    rows = [row(race, f"D{i:02d}", base, i % 2, base + 10 + 8.0 * (i % 2), False)
            for race, base in ((1, 80.0), (2, 60.0)) for i in range(20)]
    rows += [row(1, "TST", 80.0, 1, 1e6, True), row(2, "NEW", 60.0, 0, None, None), row(3, "ONE", 70.0, 0, 80.0, True)]
    types = "race_id long, driver string, label double, is_test boolean, " + ", ".join(f"{c} double" for c in preset.features)
    monkeypatch.setattr(pred, "feature_table", lambda inputs, p: inputs)
    monkeypatch.setattr(pred, "holdout_split", lambda table, p: table)
    got = pred.pooled_model(spark.createDataFrame(rows, types), preset).collect()
    expected = {(r[0], r[1]): r[2] for r in rows[:40]} | {(1, "TST"): 98.0, (2, "NEW"): 70.0}
    assert {(r.race_id, r.driver): r.prediction for r in got} == pytest.approx(expected, abs=1e-6)
    assert sorted(r.predicted_rank for r in got if r.race_id == 1) == list(range(1, 22))


def test_race_without_training_rows_is_absent(spark):
    rows = spark.createDataFrame([("sectors", 1, "A", None, None, [1.0] * 6),
                                  ("sectors", 1, "B", 90.0, True, [2.0] * 6)],
                                 "preset string, race_id long, driver string, label double, "
                                 "is_test boolean, x array<double>")
    assert pred.score_races(rows).count() == 0


def test_neighbouring_doubles_split_into_two_leaves():
    from pitwall.operators.boosting import boost
    low = 1.0 + np.finfo(float).eps
    x = np.array([[low], [np.nextafter(low, 2.0)]] * 5)
    y = np.array([80.0, 90.0] * 5)
    found, _ = boost(x, y, x, trees=50, learning_rate=0.5, depth=2, seed=1)
    assert np.allclose(found, y, atol=1e-6)


def test_models_of_a_single_preset_are_spread_over_all_cores(spark):
    rows = feature_rows(spark).withColumn("preset", F.lit("sectors"))
    assert pred.score_races(rows).rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism * 2


def test_trees_share_the_nodes_they_have_in_common(monkeypatch):
    from pitwall.operators import boosting

    random, made = np.random.default_rng(4), []
    start = boosting._Nodes.__init__
    monkeypatch.setattr(boosting._Nodes, "__init__", lambda nodes, *given: (made.append(nodes), start(nodes, *given))[1])
    x, counted = random.normal(size=(12, 3)), []
    for trees in (200, 400):
        boost(x, 80 + x[:, 0] + random.normal(size=12) / 9, x, trees, 0.1, 3, 1)
        counted.append(made[-1].count)
    assert len(made) == 2 and max(counted) < 200 * 4


def test_holdout_mae_and_podium(spark):
    df = spark.createDataFrame([
        ("p", 1, "AAA", 90.0, True, 91.0, 2), ("p", 1, "BBB", 92.0, True, 90.0, 1),
        ("p", 1, "CCC", 95.0, False, 99.0, 3), ("p", 1, "DDD", None, None, 100.0, 4)],
        "preset string, race_id long, driver string, label double, is_test boolean, prediction double, "
        "predicted_rank int")
    m = pred.holdout_mae(df).first()
    assert (m.test_rows, m.mae) == (2, 1.5)
    pod = [r.label for r in pred.predicted_podium(df).orderBy("predicted_rank").collect()]
    assert pod == ["P1: BBB 90.000 s", "P2: AAA 91.000 s", "P3: CCC 99.000 s"]


def test_ranking_breaks_ties_by_driver(spark):
    df = spark.createDataFrame([(1, "BBB", 90.0), (1, "AAA", 90.0), (1, "CCC", None), (1, "DDD", 89.0)],
                               "race_id long, driver string, prediction double")
    got = [r.driver for r in pred.rank_predictions(df).orderBy("predicted_rank").collect()]
    assert got == ["DDD", "AAA", "BBB", "CCC"]


def test_presets_are_complete():
    assert set(PRESETS) == {"sectors", "sectors_wet", "team_form", "team_pace", "clean_air", "clean_air_sampled"}
    with pytest.raises(ValueError):
        from pitwall.plans.presets import get_preset
        get_preset("monaco")


def test_feature_effect_puts_value_beside_prediction(spark):
    preds = spark.createDataFrame([(1, "AAA", 91.0), (1, "BBB", 92.5)], "race_id long, driver string, prediction double")
    p = PRESETS["team_form"]
    feats = spark.createDataFrame([(1, "AAA", 0.8, 88.0), (1, "CCC", 0.1, 99.0)],
                                  f"race_id long, driver string, team_score double, {p.quali_feature} double")
    got = {tuple(r) for r in pred.feature_effect(preds, feats, "team_form", "team_score").collect()}
    assert got == {("team_form", 1, "AAA", "team_score", 0.8, 88.0, 91.0),
                   ("team_form", 1, "BBB", "team_score", None, None, 92.5)}


def test_backtest_counts_winners_and_podium_places(spark):
    preds = spark.createDataFrame(
        [(race, d, i + 1) for race, order in ((1, "ABCD"), (2, "ABCD"), (3, "ABCD")) for i, d in enumerate(order)],
        "race_id long, driver string, predicted_rank int")
    # Race 1: winner right, podium A, B, D. Race 2: winner wrong, podium B, A, C. Race 3 has no result.
    results = spark.createDataFrame(
        [(race, d, i + 1) for race, order in ((1, "ABDC"), (2, "BACD")) for i, d in enumerate(order)],
        "race_id long, driver string, finish_pos int")
    races = spark.createDataFrame([(r, "S", 2024) for r in (1, 2, 3)], "race_id long, series string, season int")
    row = pred.prediction_backtest(preds, results, races).collect()
    assert [tuple(r) for r in row] == [("S", 2024, 2, 1, 0.5, 2.5)]


def test_preset_comparison_counts_ties_for_each(spark):
    maes = spark.createDataFrame([("a", 1, 0.5), ("b", 1, 0.5), ("a", 2, 0.75), ("b", 2, 0.25)],
                                 "preset string, race_id long, mae double")
    races = spark.createDataFrame([(1, "S", 2024), (2, "S", 2024)], "race_id long, series string, season int")
    got = {tuple(r) for r in pred.preset_comparison(maes, races).collect()}
    assert got == {("S", 2024, "a", 2, 0.625, 1), ("S", 2024, "b", 2, 0.375, 2)}


def test_races_fitted_side_by_side_equal_single_ones():
    from pitwall.operators.boosting import boost_races

    random, counts = np.random.default_rng(2), np.array([1, 4, 9])
    x, y = random.normal(size=(3, 9, 4)).round(1), random.normal(90, 2, (3, 9))
    for k, n in enumerate(counts):
        x[k, n:], y[k, n:] = np.nan, np.nan
    found, shares = boost_races(x, y, x, 30, 0.1, 4, [5, 6, 7], 0.8, 0.8, counts)
    for k, n in enumerate(counts):
        alone, share = boost(x[k, :n], y[k, :n], x[k, :n], 30, 0.1, 4, 5 + k, 0.8, 0.8)
        assert (found[k, :n] == alone).all() and (shares[k] == share).all()
