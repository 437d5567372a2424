"""Corpus operators that compare documents or vectors, against brute force on small made-up rows."""

import collections
import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from pitwall.llm import embeddings, language_model, near_duplicates, repeated_passages
from pitwall.llm.components import connected_components


def _smallest(ids, links):
    best = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            best[a] = best[b] = min(best[a], best[b])
    return best


def _words(random, count):
    return " ".join(f"w{k}" for k in random.integers(0, 3000, count))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: unlike ones, near and exact copies, shared passages, periodic text, empty and null ones."""
    random = np.random.default_rng(5)
    found = [_words(random, 120) for _ in range(12)]
    for k in range(6):
        words = found[0].split()
        words[k * 17] = f"new{k}"
        found.append(" ".join(words))
    passage = _words(random, 60)
    found += [found[1], found[1], _words(random, 30) + " " + passage + " " + _words(random, 20), passage + "é" + _words(random, 9)]
    return [*found, "la " * 90, "ab" * 103, "short text", "short text", "", None, " \n"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, dropped_id long")


def test_components(spark):
    links = [(1, 2), (2, 3), (9, 8), (8, 7), (7, 6), (6, 5), (20, 21), (21, 20), (30, 30), (5, 4)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {1: 1, 2: 1, 3: 1, **{i: 4 for i in range(4, 10)}, 20: 20, 21: 20}


def test_near_duplicates_against_all_pairs(docs, texts):
    sets = []
    for text in texts:
        words = (text or "").split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = [(a, b) for b in range(len(sets)) for a in range(b)
             if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    best, count = _smallest(range(len(sets)), links), collections.Counter(i for link in links for i in link)
    found = near_duplicates.near_duplicate_classes(docs).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == {i: (best[i], count[i]) for i in range(len(sets))}
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.schema == docs.schema and sorted(r.doc_id for r in kept.collect()) == sorted(set(best.values()))


def test_near_duplicates_without_or_with_repeated_ids(spark):
    random = np.random.default_rng(4)
    one, other = _words(random, 200), _words(random, 200)
    rows = [(None, one), (5, one + " x"), (5, one + " y"), (7, one + " z"), (8, other), (8, other), (None, "alone it stands"), (None, None)]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.class_id or 0, r.n_links) for r in found) == [
        (0, 0, 0), (0, 0, 0), (0, 5, 3), (5, 5, 3), (5, 5, 3), (7, 5, 3), (8, 8, 1), (8, 8, 1)]


def test_half_similar_texts_do_not_chain(spark, monkeypatch):
    """Each text shares half of its words with the next. Most neighbours share a band, but no group comes of it."""
    random = np.random.default_rng(9)
    words = _words(random, 60 * 301).split()
    docs = spark.createDataFrame([(i, " ".join(words[60 * i:60 * i + 180])) for i in range(299)], "doc_id long, text string")
    links = []
    monkeypatch.setattr(near_duplicates, "connected_components", lambda x: links.append(x.count()) or connected_components(x))
    found = near_duplicates.near_duplicate_classes(docs).collect()
    assert all((r.class_id, r.n_links) == (r.doc_id, 0) for r in found) and len(found) == 299
    assert links == [0, 0]


def test_pairs_within_groups():
    groups = np.array([3, 3, 3, 5, 6, 6])
    assert list(zip(*map(np.ndarray.tolist, near_duplicates.pairs_within(groups)), strict=True)) == [(0, 1), (0, 2), (1, 2), (4, 5)]


def test_pruning_keeps_pairs_at_the_threshold():
    least = near_duplicates.least_matches(0.8, 1e-6)
    assert least[0] == 0 and all(0.4 * k < least[k] < 0.8 * k for k in range(100, 126))


def _without_repeats(texts, length=200):
    raw = [(t or "").encode() for t in texts]
    count = collections.Counter(t[i:i + length] for t in raw for i in range(len(t) - length + 1))
    for text in raw:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - length + 1):
            if count[text[i:i + length]] > 1:
                gone[i:i + length] = True
        yield bytes(b for b, g in zip(text, gone, strict=False) if not g), int((np.diff(gone.astype(int), prepend=0) == 1).sum())


@pytest.mark.parametrize("shard_runs", [2048, 1, 3])
def test_repeated_passages_against_all_windows(docs, texts, shard_runs):
    found = repeated_passages.without_repeats(docs, shard_runs=shard_runs).selectExpr("id", "cast(kept as binary) kept", "size(spans) n").collect()
    assert {r.id: (bytes(r.kept), r.n) for r in found} == dict(enumerate(_without_repeats(texts)))
    assert repeated_passages.drop_repeats(docs).schema.names == docs.columns


def test_passage_with_many_surroundings_is_found_across_shards(spark):
    random = np.random.default_rng(3)
    passage = _words(random, 50)
    texts = [f"{_words(random, 8)} {passage} {_words(random, 8)}" for _ in range(40)]
    found = repeated_passages.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shard_runs=2)
    assert {r.id: (r.kept.encode(), len(r.spans)) for r in found.collect()} == dict(enumerate(_without_repeats(texts)))


def test_passage_shared_with_a_document_without_id(spark):
    random = np.random.default_rng(11)
    passage = _words(random, 80)
    around = [(f"{_words(random, 40)} {k}", f"{k} {_words(random, 40)}") for k in "xy"]
    rows = [(i, passage.join(a)) for i, a in zip((None, 1), around, strict=True)]
    found = repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.id: r.kept for r in found} == {i: "".join(a) for i, a in zip((None, 1), around, strict=True)}


def test_suffix_order_and_common_prefixes():
    text = np.frombuffer(b"mississippi river, mississippi delta, issi issi issi", np.uint8)
    raw = text.tobytes()
    order = repeated_passages.suffix_order(text, 64)
    assert [raw[i:] for i in order] == sorted(raw[i:] for i in range(len(raw)))
    shared = repeated_passages.common_prefixes(text, order, 64)
    for k in range(1, len(order)):
        a, b = raw[order[k - 1]:], raw[order[k]:]
        assert shared[k] == next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def test_embedding_links_against_all_pairs(spark):
    random = np.random.default_rng(2)
    centres = random.normal(size=(40, 16))
    rows = [(i, int(i % 3), (centres[i % 40] + 0.04 * random.normal(size=16)).tolist()) for i in range(300)]
    rows += [(300 + i, 1, rows[1][2]) for i in range(5)]
    bad = [(400, 1, None), (401, 1, [0.0] * 16), (402, 1, [math.nan] * 16), (403, None, rows[1][2]), (404, 1, [None, *[1.0] * 15])]
    found = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.linked_vectors(
        spark.createDataFrame(rows + bad, "vec_id long, label int, embedding array<double>")).collect()}
    x = np.array([r[2] for r in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label, ids = np.array([r[1] for r in rows]), [r[0] for r in rows]
    linked = np.triu((x @ x.T >= 0.98) & (label[:, None] == label), 1)
    links = [(ids[a], ids[b]) for a, b in np.argwhere(linked)]
    count = collections.Counter(i for link in links for i in link)
    assert sum(found[i][0] for i in ids) >= 0.9 * sum(count.values()) > 0
    assert all(found[i][0] <= count[i] for i in ids)
    best = _smallest(ids, links)
    assert sum(found[i][1] == best[i] for i in ids) >= 0.9 * len(ids)
    assert all(found[r[0]] == (0, r[0]) for r in bad)


def test_words_of_texts():
    texts = [" Ab\x0bÄb\r\nab ", "", "\t", "c\u00a0d"]
    words, places, starts = language_model.words_of(pa.array(texts))
    assert [words[i].as_py() for i in places] == ["ab", "Äb", "ab", "\n", "\n", "\n", "c\u00a0d", "\n"]
    assert starts.tolist() == [0, 4, 5, 6]
    words, places, _ = language_model.words_of(pa.array(texts)[3:])
    assert [words[i].as_py() for i in places] == ["c\u00a0d", "\n"]


@pytest.mark.parametrize("held", [0, 3000, 1 << 20])
def test_word_counts_in_parts(held):
    random = np.random.default_rng(2)
    texts = [" ".join(f"w{k}" for k in random.integers(0, 90, 40)) for _ in range(100)]
    found = collections.Counter()
    for batch in language_model._word_counts(pa.table({"doc_id": range(100), "text": texts}).to_batches(7), held):
        for row in batch.to_pylist():
            found[row["word"]] += row["n"]
    assert found == collections.Counter(w for t in texts for w in [*t.split(), "\n"])


@pytest.mark.parametrize("size", [1, 333, 5000])
def test_texts_are_learned_in_the_same_groups_however_they_arrive(size):
    rows = pa.table({"shard": pa.array([0] * 1200 + [3] * 500 + [4] * 2, pa.int32()), "text": [str(i) for i in range(1702)]})
    found = [(shard, texts[0].as_py(), len(texts)) for shard, texts in language_model._groups(iter(rows.to_batches(size)))]
    assert found == [(0, "0", 500), (0, "500", 500), (0, "1000", 200), (3, "1200", 500), (4, "1700", 2)]


def test_language_model_scores(spark):
    # Two made-up languages, so that the words before tell which words come next.
    random = np.random.default_rng(4)
    rows = [(i, " ".join(f"{'XY'[i % 2]}{k}" for k in random.integers(0, 20, 80))) for i in range(400)] + [(900, None), (901, "never seen")]
    found = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    tokens = {i: [*(t or "").lower().split(), "\n"] for i, t in rows}
    count = collections.Counter(w for i, t in tokens.items() if zlib.crc32(str(i).encode()) % 5 != 1 for w in t)
    total = sum(count.values())
    for r in found:
        own = tokens[r.doc_id]
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(count[w] > 0 for w in own), total)
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 1) and abs(r.base_score - base) < 1e-6
    held = [r for r in found if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


@pytest.mark.parametrize("known_words", [language_model.KNOWN_WORDS, 300])
def test_language_model_learns_from_all_words(spark, known_words):
    # Made-up texts of 600 pairs of words, all about as frequent: the first of a pair tells the second.
    random = np.random.default_rng(6)
    rows = [(i, " ".join(f"a{k} b{k}" for k in random.integers(0, 600, 100))) for i in range(1500)]
    found = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), known_words=known_words)
    held = found.where("held_out").selectExpr("sum(score) / sum(n_tokens) score", "sum(base_score) / sum(n_tokens) base").first()
    # More than from knowing only whether the first or the second word of a pair comes next.
    assert held.score > held.base + math.log10(2)


def test_language_model_does_not_depend_on_partitions(spark):
    random = np.random.default_rng(6)
    rows = [(i, " ".join(f"a{k} b{k}" for k in random.integers(0, 60, 90))) for i in range(700)] + [(None, "a1 b1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    for parts, shuffled in ((2, 8), (11, 3)):
        spark.conf.set("spark.sql.shuffle.partitions", shuffled)
        found.append({r.doc_id: r.score for r in language_model.score_documents(docs.repartition(parts), shard_tokens=10_000).collect()})
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]


@pytest.mark.parametrize("groups", [1, 40])
def test_model_probabilities_add_up(groups):
    vocabulary = language_model.Vocabulary([f"w{i}" for i in range(300)], np.arange(300, 0, -1), np.full(groups, 30.0), 60_000, 900)
    outcomes = np.arange(300 + groups)
    weights = np.random.default_rng(1).normal(size=(vocabulary.table_rows(), language_model.BRANCHES)).astype(np.float32)
    model = language_model.MaxentModel(vocabulary.tree, weights)
    features = np.tile(np.array([[3], [5], [7], [9]], np.uint32), len(outcomes))
    assert abs((10 ** model.log10(features, outcomes)).sum() - 1) < 1e-4


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    assert near_duplicates.near_duplicate_classes(none).count() == 0
    assert repeated_passages.without_repeats(none).count() == 0
    assert language_model.score_documents(none).count() == 0
    assert embeddings.linked_vectors(spark.createDataFrame([], "vec_id long, label int, embedding array<float>")).count() == 0


def test_pipeline_packs_the_good_documents(spark, scratch):
    random = np.random.default_rng(8)
    good = [(i, _words(random, 150)) for i in range(30)]
    junk = [(100, "one two"), (101, good[0][1]), (102, None)]
    folder = scratch + "/tables"
    spark.createDataFrame([(i, t, len(t or "")) for i, t in good + junk], "doc_id long, text string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(30)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == set(range(30))
