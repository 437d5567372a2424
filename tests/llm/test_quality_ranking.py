"""Quality ranking by its accuracy on documents that it did not learn from. All texts are made up."""

import os
import zlib

import numpy as np
from conftest import data_dir

from pitwall.llm.quality_ranking import SHARES, RankingModel, fit_ranking, learn_quality, measure_texts, measures, rounded, score_quality


def _held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_held_out_documents_are_told_apart(spark):
    folder = data_dir("sf0.01")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    found = {r.doc_id: r for r in score_quality(docs, learn_quality(docs, labels)).collect()}
    assert len(found) == docs.count() and all(r.held_out == _held_out(i) and 0 <= r.score <= 1 for i, r in found.items())
    held = [(found[r.doc_id], r.quality) for r in labels.collect() if _held_out(r.doc_id)]
    assert np.mean([r.predicted == q for r, q in held]) > 0.95
    good, bad = ([r.score for r, q in held if q == k] for k in (1, 0))
    assert np.mean([[g > b for g in good] for b in bad]) > 0.97


def test_held_out_labels_change_nothing(spark):
    random = np.random.default_rng(1)
    rows = [(i, " ".join(f"w{k}" if i % 3 else f"#{k}" for k in random.integers(0, 99, 40)), 1) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    marks = [(i, int(i % 3 > 0)) for i in range(90)]
    models = [learn_quality(docs.repartition(n), spark.createDataFrame(m, "doc_id long, quality int")) for n, m in (
        (3, marks), (5, [(i, 1 - q if _held_out(i) else q) for i, q in marks] + [(1, None), (None, 0), (1, 1)]))]
    assert (models[0].weights == models[1].weights).all() and models[0].cut == models[1].cut
    found = score_quality(docs, models[0]).collect()
    assert np.mean([r.predicted == int(r.doc_id % 3 > 0) for r in found]) > 0.95


def test_all_labelled_documents_are_learned_from(spark):
    random = np.random.default_rng(2)
    rows = [(i, " ".join(f"w{k}" if i % 3 else f"#{k}" for k in random.integers(0, 99, random.integers(5, 60)))) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    marks = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)], "doc_id long, quality int")
    dealt = learn_quality(docs, marks, 0, 60)
    learned = [(t, i % 3 > 0) for i, t in rows if not _held_out(i)]
    values, good = rounded(measure_texts([t for t, _ in learned])), np.array([g for _, g in learned])
    for k, edges in enumerate(dealt.edges):
        assert np.allclose(edges, np.unique(np.concatenate([np.quantile(values[good == g, k], SHARES) for g in (True, False)])))
    assert np.mean([r.predicted == int(r.doc_id % 3 > 0) for r in score_quality(docs, dealt).collect()]) > 0.95


def test_odd_rows_have_a_score(spark):
    docs = spark.createDataFrame([(1, None), (None, ""), (2, "a b " * 200_000), (2, "\n"), (3, "ok")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = learn_quality(docs, none)
    assert isinstance(model, RankingModel) and [r.predicted for r in score_quality(docs, model).collect()] == [1] * 5
    assert score_quality(docs.limit(0), model).count() == 0
    only_bad = fit_ranking(np.zeros((2, len(measures("")))), np.zeros(2, bool))
    assert [r.predicted for r in score_quality(docs, only_bad).collect()] == [0] * 5
