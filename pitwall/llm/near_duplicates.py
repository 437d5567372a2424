"""Near-duplicate documents: all links of texts whose word n-grams overlap enough."""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.config import run_dir
from pitwall.llm.components import connected_components
from pitwall.llm.embeddings import block_pairs
from pitwall.llm.text_rows import text_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BANDS, BAND_ROWS = 25, 5
HASHES = BANDS * BAND_ROWS
BLOCK = 512
COLUMNS = 8192
WORDS_KEPT = 400_000
MIX = np.uint64(0x9E3779B97F4A7C15)


class Shingler:
    """Hashed word n-grams of texts, and their MinHash values."""

    def __init__(self, words: int, seed: int = 11):
        self.words, self.known = words, {}
        random = np.random.default_rng(seed)
        self.factor = random.integers(0, 1 << 31, HASHES, np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
        self.offset = random.integers(0, 1 << 32, HASHES, np.uint32)[:, None]

    def shingles(self, text: str) -> np.ndarray:
        """The distinct n-grams in ascending order. A text with fewer words than n has one n-gram of all its words."""
        words = WORD.findall(text)
        new = set(words).difference(self.known)
        if len(self.known) + len(new) > WORDS_KEPT:
            self.known, new = {}, set(words)
        self.known.update((w, xxhash.xxh3_64_intdigest(w)) for w in new)
        ids = np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))
        size = min(self.words, len(ids))
        if not size:
            return ids
        count = len(ids) - size + 1
        mixed = ids[:count].copy()
        for k in range(1, size):
            mixed ^= mixed >> np.uint64(29)
            mixed *= MIX
            mixed += ids[k:k + count]
        mixed ^= mixed >> np.uint64(32)
        return np.unique(mixed * MIX)

    def minhash(self, shingles: np.ndarray) -> np.ndarray:
        """HASHES values of 16 bits; two texts agree in each with a chance of their Jaccard similarity."""
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        least = np.full((HASHES, 1), 0xFFFFFFFF, np.uint32)
        for at in range(0, len(short), COLUMNS):
            least = np.minimum(least, (short[at:at + COLUMNS] * self.factor + self.offset).min(axis=1, keepdims=True))
        return ((least[:, 0] * np.uint32(0x85EBCA6B)) >> np.uint32(16)).astype(np.uint16)


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """For k = 0, 1, ... compared MinHash values the fewest matches with which a pair stays.

    With a uniform prior, m matches of k leave the similarity Beta(m + 1, k - m + 1) distributed. It then reaches the
    threshold t with the probability that k + 1 draws of chance t succeed at most m times."""
    found = []
    for k in range(HASHES + 1):
        total, m = 0.0, -1
        while total < tolerance:
            m += 1
            total += comb(k + 1, m) * threshold ** m * (1 - threshold) ** (k + 1 - m)
        found.append(m)
    return found


def likely_pairs(values: np.ndarray, a: np.ndarray, b: np.ndarray, least: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Compare the pairs' MinHash values step by step, dropping pairs that are too unlikely to reach the threshold."""
    matches = np.zeros(len(a), np.int16)
    for at in range(0, HASHES, BANDS):
        part = np.ascontiguousarray(values[:, at:at + BANDS])
        for k in range(part.shape[1]):
            column = part[:, k]
            matches += column[a] == column[b]
        stay = matches >= least[at + BANDS]
        a, b, matches = a[stay], b[stay], matches[stay]
    return a, b


def pairs_within(groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions of all pairs in the same group; the numbers of the groups stand together."""
    ends = np.searchsorted(groups, groups, side="right")
    later = ends - np.arange(len(groups)) - 1
    a = np.repeat(np.arange(len(groups)), later)
    return a, a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(later) - later, later)


def smallest_linked(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each position the smallest id that the links between positions a and b lead to."""
    near, before = ids.copy(), None
    while before is None or (before != near).any():
        before = near.copy()
        np.minimum.at(near, a, before[b])
        np.minimum.at(near, b, before[a])
    return near


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two sets share, exactly: a matrix product over the n-grams found in more than one set."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    often = count[column] > 1
    rows, column = rows[often], (np.cumsum(count > 1) - 1)[column[often]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float64)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [first, first + COLUMNS]))
        holds = np.zeros((len(sets), COLUMNS), np.float32)
        holds[rows[part], column[part] - first] = 1
        shared += holds @ holds.T
    return shared


def near_duplicate_classes(docs: DataFrame, words: int = 5, threshold: float = 0.8, tolerance: float = 1e-6) -> DataFrame:
    """(doc_id, class_id, n_links) of every document.

    Two documents link if the Jaccard similarity of their distinct `words`-word n-grams is at least `threshold`. Words
    are what blanks and the controls 9 to 13 part, as written. n_links counts the other documents that a document links
    with; class_id is the smallest doc_id reachable by links.

    Texts with the same n-grams are compared as one. Two texts that agree in a band of MinHash values are a candidate
    pair. Its values are compared step by step, and it is dropped once the probability that it reaches the threshold is
    below `tolerance`. What the other pairs connect is verified on all n-grams, each group in blocks, so that no task
    holds a large one. Texts that are merely alike thus don't chain into groups.

    A text without words links with nothing. Repeated rows and rows that share a doc_id are documents of their own. A
    document without id is linked and counted too; its class_id is null if no document of its class has an id."""
    spark, out = docs.sparkSession, run_dir(docs.sparkSession, "near_duplicates")
    least = least_matches(threshold, tolerance)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, band = Shingler(words), np.arange(BANDS, dtype=np.uint64)
        for batch in filter(len, batches):
            texts = batch.column("text").to_pylist()
            keys, bands, values = [], [], []
            for text in texts:
                found = shingler.shingles(text)
                keys.append(xxhash.xxh3_128_hexdigest(found.tobytes()) if len(found) else None)
                mixed, least_values = band.copy(), shingler.minhash(found)
                values.append(least_values.tobytes())
                for column in least_values.reshape(BANDS, BAND_ROWS).T:
                    mixed = (mixed ^ (mixed >> np.uint64(31))) * MIX + column
                bands.append((mixed * MIX).view(np.int64))
            yield pa.record_batch([batch.column("doc_id"), batch.column("mark"), pa.array(keys, pa.string()), pa.array(values), pa.ListArray.from_arrays(
                pa.array(np.arange(len(texts) + 1) * BANDS, pa.int32()), pa.array(np.concatenate(bands)))], names=["doc_id", "mark", "key", "values", "bands"])

    marked = text_rows(docs).select("*", F.xxhash64("text").alias("mark"))
    marked.mapInArrow(sketch, "doc_id long, mark long, key string, values binary, bands array<long>").write.parquet(f"{out}/sketches")
    sketches = spark.read.parquet(f"{out}/sketches")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "mark")).alias("first")
    (sketches.where("key is not null").groupBy("key").agg(first, F.count("*").alias("copies"), F.first("bands").alias("bands"), F.first("values").alias("values"))
     .select(F.monotonically_increasing_id().alias("id"), "key", "first.doc_id", "first.mark", "copies", "bands", "values").write.parquet(f"{out}/distinct"))
    distinct = spark.read.parquet(f"{out}/distinct")

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Which texts the likely pairs connect, for many small tasks of block_pairs at once."""
        waiting: list[pa.Table] = []
        for batch in itertools.chain(batches, [None]):
            waiting += [pa.Table.from_batches([batch])] if batch is not None else []
            table = pa.concat_tables(waiting).combine_chunks() if waiting else None
            if table is None or not len(table) or batch is not None and len(table) < COLUMNS:
                continue
            keys = np.column_stack([table.column(c).to_numpy() for c in ("band", "first", "second")])
            starts = np.append(True, (keys[1:] != keys[:-1]).any(axis=1))
            # The last task may go on in the next batch.
            ready = len(table) if batch is None else int(np.flatnonzero(starts)[-1])
            waiting = [table.slice(ready)]
            ids, own = (table.column(c).to_numpy()[:ready] for c in ("id", "own"))
            values = np.frombuffer(b"".join(table.column("values").slice(0, ready).to_pylist()), np.uint16).reshape(-1, HASHES)
            a, b = pairs_within(np.cumsum(starts[:ready]))
            apart = (keys[a, 1] == keys[a, 2]) | (own[a] != own[b])
            a, b = likely_pairs(values, a[apart], b[apart], least)
            near = smallest_linked(ids, a, b)
            found = near < ids
            yield pa.record_batch([ids[found], near[found]], names=["a", "b"])

    buckets = distinct.select("id", F.explode("bands").alias("band"))
    shared = distinct.select(F.explode("bands").alias("band")).groupBy("band").agg(F.count("*").alias("rows")).where("rows > 1")
    task = ["band", "first", "second"]
    # Most texts share no band, so the values follow only where there is something to compare.
    placed = (block_pairs(buckets, shared, ["band"], F.xxhash64("id"), BLOCK).join(distinct.select("id", "values"), "id")
              .repartition(*task).sortWithinPartitions(*task))
    placed.select(*task, "own", "id", "values").mapInArrow(likely, "a long, b long").write.parquet(f"{out}/likely")
    groups = connected_components(spark.read.parquet(f"{out}/likely"))
    members = distinct.join(groups, F.col("id") == F.col("node")).select(
        "id", "key", "copies", F.col("component").alias("group"), F.col("doc_id").alias("own_id"), F.col("mark").alias("own_mark"))

    def reshingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            found = [shingler.shingles(t).tobytes() for t in batch.column("text").to_pylist()]
            same = [xxhash.xxh3_128_hexdigest(f) == k for f, k in zip(found, batch.column("key").to_pylist(), strict=True)]
            yield pa.record_batch([batch.column("group"), batch.column("id"), batch.column("copies"), pa.array(found, pa.binary())],
                                  names=["group", "id", "copies", "shingles"]).filter(pa.array(same, pa.bool_()))

    # The text of one document for each; a row that comes twice is dropped when its group is verified.
    same_row = (F.col("mark") == F.col("own_mark")) & F.col("doc_id").eqNullSafe(F.col("own_id"))
    texts = marked.join(members, same_row).select("group", "id", "copies", "key", "text")
    sets = texts.mapInArrow(reshingle, "group long, id long, copies long, shingles binary")
    placed = block_pairs(sets, members.groupBy("group").agg(F.count("*").alias("rows")), ["group"], F.xxhash64("id"), BLOCK)

    def verify(key: tuple, group: pa.Table) -> pa.Table:
        ids, first = np.unique(group.column("id").to_numpy(), return_index=True)
        copies, own = (group.column(c).to_numpy()[first] for c in ("copies", "own"))
        raw = group.column("shingles").to_pylist()
        found = [np.frombuffer(raw[i], np.uint64) for i in first.tolist()]
        shingler = Shingler(words)
        values = np.stack([shingler.minhash(s) for s in found])
        a, b = np.triu_indices(len(ids), 1)
        if key[1].as_py() != key[2].as_py():
            a, b = a[own[a] != own[b]], b[own[a] != own[b]]
        a, b = likely_pairs(values, a, b, least)
        links, near = np.zeros(len(ids), np.int64), ids.copy()
        if len(a):
            used, place = np.unique(np.concatenate([a, b]), return_inverse=True)
            shared = overlaps([found[i] for i in used])[place[:len(a)], place[len(a):]]
            sizes = np.array([len(s) for s in found])
            linked = shared >= threshold * (sizes[a] + sizes[b] - shared) - 1e-9
            a, b = a[linked], b[linked]
            links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
            near = smallest_linked(ids, a, b)
        some = links > 0
        return pa.table({"id": ids[some], "links": links[some].astype(np.int64), "near_id": near[some]})

    placed.groupBy("group", "first", "second").applyInArrow(verify, "id long, links long, near_id long").write.parquet(f"{out}/links")
    links = spark.read.parquet(f"{out}/links")
    classes = connected_components(links.select(F.col("id").alias("a"), F.col("near_id").alias("b")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    linked = (distinct.select("key", "id", "copies", "doc_id").join(counts, "id", "left").join(classes, F.col("id") == F.col("node"), "left")
              .select("key", "doc_id", F.coalesce("component", "id").alias("class"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    by_key = linked.join(linked.groupBy("class").agg(F.min("doc_id").alias("class_id")), "class").select("key", "class_id", "n_links")
    alone = sketches.where("key is null").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return sketches.select("doc_id", "key").join(by_key, "key").select("doc_id", "class_id", "n_links").union(alone)


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of `docs`, with all their columns, whose doc_id is the smallest of its near-duplicate class.

    Rows with a null doc_id stay."""
    dropped = near_duplicate_classes(docs).where("doc_id != class_id").select(F.col("doc_id").alias("dropped_id")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")
