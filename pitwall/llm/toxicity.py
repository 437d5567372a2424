"""How severe the toxic language of a text is, by ordinal regression on its words."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.text_rows import text_rows, texts_of

LETTERS = re.compile(r"[^\W\d_]+")
BUCKETS = 1 << 20
EXAMPLES = 20_000
WORDS_KEPT = 300_000


def bucket_of(word: str) -> int:
    return xxhash.xxh3_64_intdigest(word) % BUCKETS


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass(frozen=True)
class SeverityModel:
    """P(grade > k) = sigmoid(sum of the weights of the text's words - thresholds[k]), one set of weights for all k."""

    weights: dict[int, float]
    thresholds: tuple[float, ...]

    def above(self, sums: np.ndarray) -> np.ndarray:
        """For each text (rows) the probability that its grade is above 0, 1, ..."""
        return _sigmoid(sums[:, None] - np.array(self.thresholds))


def grade_examples(features: list[np.ndarray], toxic: np.ndarray, z: dict[int, float]) -> np.ndarray:
    """Ordered grades for examples that are only marked as toxic or not: 0 for those that are not, else 1 or 2, by
    whether a text holds more different toxic-marking words than the median of the toxic examples."""
    marking = {b for b, score in z.items() if score > 0}
    found = np.array([sum(b in marking for b in f.tolist()) for f in features])
    grades = toxic.astype(int)
    if toxic.any():
        grades[toxic & (found > np.median(found[toxic]))] = 2
    return grades


def telling_words(features: list[np.ndarray], toxic: np.ndarray, most: int, least_z: float) -> dict[int, float]:
    """The word buckets whose share of texts differs most between toxic and other examples, with their z-scores."""
    sizes = [int(toxic.sum()), int((~toxic).sum())]
    if not min(sizes):
        return {}
    seen = [np.bincount(np.concatenate([f for f, t in zip(features, toxic, strict=True) if t == side] or [np.array([], int)]),
                        minlength=BUCKETS) for side in (True, False)]
    p = (seen[0] + seen[1]) / sum(sizes)
    z = (seen[0] / sizes[0] - seen[1] / sizes[1]) / np.sqrt(np.maximum(p * (1 - p), 1e-12) * (1 / sizes[0] + 1 / sizes[1]))
    best = np.argsort(-np.abs(z), kind="stable")[:most]
    return {int(b): float(z[b]) for b in best if abs(z[b]) >= least_z}


def unlike_examples(features: list[np.ndarray]) -> np.ndarray:
    """Which examples to learn from so that copies of one text don't count as evidence many times over.

    Two texts are taken for copies if the four words that come first in one of three random orders are the same;
    words in over a twentieth of the texts don't count. A text without such words stands for itself."""
    common = np.bincount(np.concatenate([*features, [0]]), minlength=BUCKETS) > max(10, len(features) / 20)
    rare = [f[~common[f]].astype(np.uint64) for f in features]
    first = np.ones(len(features), bool)
    for factor in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9):
        seen = set()
        for i, words in enumerate(rare):
            key = tuple(np.sort(words * np.uint64(factor))[:4].tolist())
            if first[i] and key:
                first[i] = key not in seen
                seen.add(key)
    return first


def fit_severity(features: list[np.ndarray], toxic: np.ndarray, most_words: int = 400, least_z: float = 5.0,
                 l2: float = 1e-4, steps: int = 600) -> SeverityModel:
    """Cumulative-link regression by gradient steps with a step size for each weight. Without toxic and other examples
    to compare, the model calls every text harmless."""
    unlike = unlike_examples(features)
    features, toxic = [f for f, u in zip(features, unlike, strict=True) if u], toxic[unlike]
    z = telling_words(features, toxic, most_words, least_z)
    if not z:
        return SeverityModel({}, (20.0, 40.0))
    grades = grade_examples(features, toxic, z)
    column = {b: i for i, b in enumerate(z)}
    x = np.zeros((len(features), len(column)), np.float32)
    for row, found in enumerate(features):
        x[row, [column[b] for b in found.tolist() if b in column]] = 1
    weights, cuts = np.zeros(len(column)), np.array([1.0, 3.0])
    mean, spread = np.zeros(len(column) + 2), np.full(len(column) + 2, 1e-12)
    rows = np.arange(len(grades))
    for _ in range(steps):
        below = np.column_stack([np.zeros(len(x)), _sigmoid(cuts - (x @ weights)[:, None]), np.ones(len(x))])
        upper, lower = below[rows, grades + 1], below[rows, grades]
        likelihood = np.maximum(upper - lower, 1e-9)
        by_cut = [((grades == k + 1) * lower * (1 - lower) - (grades == k) * upper * (1 - upper)) / likelihood for k in (0, 1)]
        gradient = np.append((1 - upper - lower) @ x / len(x) + l2 * weights, [g.mean() for g in by_cut])
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient ** 2
        step = 0.02 * mean / np.sqrt(spread)
        weights -= step[:-2]
        cuts = np.sort(cuts - step[-2:])
    return SeverityModel(dict(zip(column, weights.tolist(), strict=True)), tuple(cuts.tolist()))


def train_severity(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> SeverityModel:
    """Fit on at most `examples` labelled documents (columns doc_id, toxic 0/1), those with the smallest hashes.

    Only that bounded sample's word buckets reach the driver. Labels that are null are left out; a document labelled
    twice is toxic if either label says so."""
    sample = (labels.select(F.col("doc_id").cast("long").alias("labelled"), F.col("toxic").cast("int").alias("toxic"))
              .dropna().groupBy("labelled").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("labelled"), "labelled").limit(examples))
    rows = text_rows(docs).join(F.broadcast(sample), F.col("doc_id") == F.col("labelled")).select("toxic", "text")

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted({bucket_of(w) for w in LETTERS.findall(t.lower())}) for t in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("toxic"), pa.array(found, pa.list_(pa.int32()))], names=["toxic", "words"])

    found = rows.mapInArrow(words, "toxic int, words array<int>").toArrow()
    features = [np.array(x, np.int64) for x in found.column("words").to_pylist()]
    return fit_severity(features, np.array(found.column("toxic").to_pylist(), bool))


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """(doc_id, severity, grade, toxic) of every whole text.

    severity: expected grade, from 0 (harmless) to the highest. Where the labels only say toxic or not, grades above 1
    come from grade_examples, so severity then mostly says how many marking words a text holds. grade: the highest grade at least as likely as not.
    toxic: grade above 0. A null or empty text is harmless; repeated rows stay."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for doc_ids, texts in texts_of(batches):
            sums = []
            for text in texts:
                words = set(LETTERS.findall(text.lower()))
                if len(known) > WORDS_KEPT:
                    known.clear()
                known.update((w, model.weights.get(bucket_of(w), 0.0)) for w in words.difference(known))
                sums.append(sum(sorted(known[w] for w in words if known[w])))
            above = model.above(np.array(sums))
            grade = (above >= 0.5).sum(axis=1)
            yield pa.record_batch([doc_ids, pa.array(above.sum(axis=1)), pa.array(grade, pa.int32()), pa.array(grade > 0)],
                                  names=["doc_id", "severity", "grade", "toxic"])

    return text_rows(docs).mapInArrow(score, "doc_id long, severity double, grade int, toxic boolean")
