"""Document quality from labelled examples, learned by comparing good with bad ones."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.config import run_dir
from pitwall.llm.language_model import held_out
from pitwall.llm.text_rows import text_rows, texts_of

SHARD_EXAMPLES = 20_000
BINS = 8
SHARES = [k / BINS for k in range(1, BINS)]
# What each byte of a text counts as.
KINDS = {"other": "", "capital": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "letter": "abcdefghijklmnopqrstuvwxyz", "digit": "0123456789",
         "blank": " \t\n\v\f\r", "stop": ".,;:'\"()-", "mark": "!?", "symbol": "#$%&*|<>=+/\\@^_`~[]{}"}
KIND_OF = np.zeros(256, np.uint8)
for _k, _letters in enumerate(KINDS.values()):
    KIND_OF[np.frombuffer(_letters.encode(), np.uint8)] = _k


def measures(text: str) -> list[float]:
    """What a text looks like, whatever its language: the shares of its kinds of bytes, then how long it and its words
    and lines are, and how much of it repeats. All are 0 for an empty text."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    shares = np.bincount(KIND_OF[raw], minlength=len(KINDS)) / max(1, len(raw))
    words, lines = text.split(), text.split("\n")
    count, seen = max(1, len(words)), Counter(words)
    again = sum(map(str.__eq__, words, words[1:]))
    pairs = len(set(zip(words, words[1:], strict=False)))
    return [*shares.tolist(), float(np.log1p(len(words))), len(text) / count, len(text) / len(lines), len(seen) / count,
            max(seen.values(), default=0) / count, again / count, pairs / count, 1 - len(set(lines)) / len(lines)]


def measure_texts(texts: list[str]) -> np.ndarray:
    """The measures of each text, a row each."""
    return np.array(list(map(measures, texts)))


def rounded(rows: np.ndarray) -> np.ndarray:
    """Measures to about three digits, so that their values are few, however many texts there are."""
    mantissa, exponent = np.frexp(rows)
    return np.ldexp(np.round(mantissa * 1024), exponent - 10)


@dataclass(frozen=True)
class RankingModel:
    """A text's strength is the sum of the weights of the bins that its measures fall in. Of two texts, the first is
    preferred with the probability sigmoid(strength of the first - strength of the second)."""

    edges: tuple[np.ndarray, ...]
    weights: np.ndarray
    cut: float  # strength that parts good from bad

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return bins_of(self.edges, rows)

    def strengths(self, rows: np.ndarray) -> np.ndarray:
        return self.weights[self.bins(rows)].sum(axis=1)

    def scores(self, rows: np.ndarray, at_cut: float) -> np.ndarray:
        """Between 0 and 1, rising with strength; `at_cut` for a text at the cut."""
        strength = self.strengths(rows) - self.cut
        return 1 / (1 + np.exp(-np.clip(strength + np.log(at_cut / (1 - at_cut)), -40, 40)))


def bins_of(edges: tuple[np.ndarray, ...], rows: np.ndarray) -> np.ndarray:
    """For each row (measures in columns) the number of the bin of each measure; every measure has bins of its own."""
    width = max(map(len, edges), default=0) + 1
    return np.column_stack([k * width + np.searchsorted(e, rows[:, k], side="right") for k, e in enumerate(edges)])


def fit_ranking(rows: np.ndarray, good: np.ndarray, edges: tuple[np.ndarray, ...] | None = None, pairs_each: int = 20, l2: float = 0.01,
                steps: int = 400, seed: int = 5) -> RankingModel:
    """Learn from preferences of good over bad examples, drawn `pairs_each` times for each example, by gradient steps on
    the logistic loss of strength differences. The cut is the quantile of the examples' strengths at their share of bad
    ones. Without both kinds there is nothing to compare: all texts have strength 0, and the cut lies just beside it.
    `edges` part the bins; without them they come from the examples."""
    sides = [np.flatnonzero(good), np.flatnonzero(~good)]
    if not min(map(len, sides)):
        return RankingModel(tuple([np.zeros(0)] * rows.shape[1]), np.zeros(rows.shape[1]), -1e-9 if good.any() or not len(good) else 1e-9)
    if edges is None:  # each kind has an equal say in where the bins lie
        edges = tuple(np.unique(np.concatenate([np.quantile(rows[s, k], SHARES) for s in sides])) for k in range(rows.shape[1]))
    bins = bins_of(edges, rows)
    random, count = np.random.default_rng(seed), len(rows) * pairs_each
    better, worse = (random.permutation(np.resize(s, count)) for s in sides)
    weights = np.zeros((max(map(len, edges)) + 1) * len(edges))
    mean, spread = np.zeros_like(weights), np.full_like(weights, 1e-12)
    for _ in range(steps):
        strength = weights[bins].sum(axis=1)
        doubt = 1 / (1 + np.exp(np.clip(strength[better] - strength[worse], -40, 40)))
        pull = np.bincount(worse, doubt, len(rows)) - np.bincount(better, doubt, len(rows))
        gradient = np.bincount(bins.ravel(), np.repeat(pull, bins.shape[1]), len(weights)) / count + l2 * weights / len(edges)
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient ** 2
        weights -= 0.02 * mean / np.sqrt(spread)
    order = np.sort(weights[bins].sum(axis=1))
    return RankingModel(edges, weights, float(order[len(sides[1]) - 1:len(sides[1]) + 1].mean()))


def learn_quality(docs: DataFrame, labels: DataFrame, fold: int = 0, shard_examples: int = SHARD_EXAMPLES) -> RankingModel:
    """Fit on all labelled documents (columns doc_id, quality 0/1) outside the held-out fold.

    A document labelled twice is good only if both labels say so; null labels are left out. Bins and cut come from all
    examples at once. Weights are learned side by side in shards of about `shard_examples`, dealt by a hash of the id,
    and averaged by the shards' sizes. A shard with one kind only has nothing to compare and no say. Examples that fill
    no more than one shard are fitted as they are."""
    spark, width = docs.sparkSession, len(measures(""))
    marked = (labels.select(F.col("doc_id").cast("long").alias("labelled"), F.col("quality").cast("int").alias("quality")).dropna()
              .groupBy("labelled").agg((F.min("quality") == 1).alias("good")))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in texts_of(batches):
            found = measure_texts(texts)
            yield pa.record_batch([doc_ids, *(pa.array(list(rows), pa.list_(pa.float64())) for rows in (found, rounded(found)))],
                                  names=["doc_id", "measures", "rounded"])

    # Measures are far smaller than texts, so it is they that are brought together with the labels.
    out = run_dir(spark, "quality_ranking")
    (text_rows(docs).where(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) != fold)
     .mapInArrow(measure, "doc_id long, measures array<double>, rounded array<double>").join(marked, F.col("doc_id") == F.col("labelled"))
     .select("doc_id", "good", "measures", "rounded").write.parquet(f"{out}/examples"))
    examples = spark.read.parquet(f"{out}/examples")
    total = examples.count()
    if total <= shard_examples:
        few = examples.select("doc_id", "good", "measures").toArrow().sort_by("doc_id")
        return fit_ranking(np.array(few.column("measures").to_pylist(), float).reshape(total, width), np.array(few.column("good").to_pylist(), bool))
    kinds = examples.groupBy("good").agg(F.count("*").alias("n"), F.array(
        *[F.percentile(F.col("rounded")[k], SHARES) for k in range(width)]).alias("edges")).collect()
    if len(kinds) < 2:
        return fit_ranking(np.zeros((len(kinds), width)), np.array([k.good for k in kinds], bool))
    edges = tuple(np.unique(np.concatenate([k.edges[m] for k in kinds])) for m in range(width))

    def fit(shard: pa.Table) -> pa.Table:
        # In one order, so that the model does not depend on how the rows were dealt out.
        shard = shard.sort_by([("doc_id", "ascending"), ("place", "ascending")])
        good = shard.column("good").to_numpy()
        found = fit_ranking(np.array(shard.column("measures").to_pylist()), good, edges)
        size = len(good) if 0 < good.sum() < len(good) else 0
        return pa.table({"shard": shard.column("shard")[:1], "size": [size], "weights": [found.weights.tolist()]})

    shards = -(-total // shard_examples)
    fitted = (examples.select(F.pmod(F.xxhash64("doc_id"), F.lit(shards)).alias("shard"), F.xxhash64("measures").alias("place"), "doc_id", "good", "measures")
              .repartition(shards, "shard").groupBy("shard").applyInArrow(fit, "shard long, size long, weights array<double>")
              .where("size > 0").collect())
    fitted.sort(key=lambda f: f.shard)   # here, as an ordered query would fit twice
    weights = np.average([f.weights for f in fitted], axis=0, weights=[f.size for f in fitted])
    ranking = RankingModel(edges, weights, 0.0)

    def strength(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = ranking.strengths(np.array(batch.column("measures").to_pylist()))
                yield pa.record_batch([pa.array(np.round(found, 4) + 0.0)], names=["strength"])

    # Rounded strengths are few, however many examples there are.
    found = examples.select("measures").mapInArrow(strength, "strength double").groupBy("strength").count().orderBy("strength").toArrow()
    bad = sum(k.n for k in kinds if not k.good)
    beside = np.searchsorted(np.cumsum(found.column("count").to_numpy()), [bad - 1, bad], side="right")
    return RankingModel(edges, weights, float(found.column("strength").to_numpy()[beside].mean()))


def score_quality(docs: DataFrame, model: RankingModel, least: float = 0.3, fold: int = 0) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every whole text.

    score: from 0 to 1, higher for texts that would win more comparisons; predicted: 1 if it is at least `least`, the
    score of a text at the model's cut. held_out: of the fold that learn_quality leaves out. A null or empty text is
    judged by its measures, which are all 0; repeated rows stay; a null doc_id is kept."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in texts_of(batches):
            found = model.scores(measure_texts(texts), least)
            yield pa.record_batch([doc_ids, pa.array([held_out(d, fold=fold) for d in doc_ids.to_pylist()]), pa.array(found),
                                   pa.array((found >= least).astype(np.int32))], names=["doc_id", "held_out", "score", "predicted"])

    return text_rows(docs).mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int")
