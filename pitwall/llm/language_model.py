"""Log probabilities of texts from a hashed maximum-entropy language model."""

from __future__ import annotations

import functools
import itertools
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.config import run_dir
from pitwall.llm.text_rows import columns_of, text_rows

END = "\n"
BRANCHES = 16
KNOWN_WORDS = 1 << 18
BYTES_HELD = 32 << 20
STEP = 2048
BLOCK_ROWS = 2048
GROUP = 500
SHARD_TOKENS = 6_000_000
RATE = 0.25
FEATURES = 4
ONES = np.ones(BRANCHES, np.float32)


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of texts laid end to end, A-Z in lower case, each text followed by one end mark: the different words, the
    place of each word among these, and where the texts start. Only the blank and the controls 9 to 13 part words."""
    # Lower case comes last, as ascii_lower misreads what a cast makes of a slice.
    parts = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
    words, ends = pc.ascii_lower(parts.flatten()), np.cumsum(parts.value_lengths().to_numpy())
    there = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    found = words.dictionary_encode()
    ends = np.append(0, np.cumsum(there))[ends]
    places = np.insert(found.indices.to_numpy()[there].astype(np.int64), ends, len(found.dictionary))
    return pa.concat_arrays([found.dictionary, pa.array([END], pa.large_string())]), places, np.append(0, ends + np.arange(1, len(ends) + 1))[:-1]


def held_out(doc_id: int | None, folds: int = 5, fold: int = 1) -> bool:
    """Whether a document is kept from training: by the checksum of its id written as text."""
    return zlib.crc32(str(doc_id).encode()) % folds == fold


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all training documents. Each task adds up its own words before they are shuffled."""

    return (text_rows(docs).where(_of_training(F.col("doc_id"))).mapInArrow(_word_counts, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _word_counts(batches: Iterator[pa.RecordBatch], held: int = BYTES_HELD) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in the texts. A word comes again where the counts outgrow `held` bytes."""
    counts, size = [], 0
    for _, texts in columns_of(batches):
        words, places, _ = words_of(texts)
        n = np.bincount(places, minlength=len(words))
        counts.append(pa.table({"word": words.cast(pa.string()), "n": n}).filter(n > 0))
        size += counts[-1].nbytes
        if size > held:
            counts = [_summed(counts)]
            size = counts[0].nbytes
            if size > held // 2:
                yield from counts.pop().to_batches()
                size = 0
    if counts:
        yield from _summed(counts).to_batches()


def _summed(counts: list[pa.Table]) -> pa.Table:
    found = pa.concat_tables(counts).group_by("word", use_threads=False).aggregate([("n", "sum")])
    return pa.table({"word": found.column("word"), "n": found.column("n_sum")})


class OutcomeTree:
    """A Huffman tree with BRANCHES branches a node, so that frequent outcomes are few choices away from the root.

    The choices on the way to outcome i are `node` and `branch` from first[i], size[i] of them."""

    def __init__(self, weights: np.ndarray):
        leaves = len(weights)
        nodes = max(1, -(-(leaves - 1) // (BRANCHES - 1)))
        parent, branch = np.zeros(leaves + nodes, np.int64), np.zeros(leaves + nodes, np.int8)
        share = np.zeros((nodes, BRANCHES))
        # Leaves in ascending order and nodes as they are made both get heavier, so the lightest is always the next of one
        # of them. The first node takes what is left over, so that all others are full.
        order, made = np.argsort(weights, kind="stable").tolist(), []
        light, leaf, inner = weights.tolist(), 0, 0
        taken = leaves - (nodes - 1) * (BRANCHES - 1)
        for node in range(nodes):
            total = 0.0
            for k in range(taken):
                if inner < len(made) and (leaf == leaves or made[inner] < light[order[leaf]]):
                    i, weight, inner = leaves + inner, made[inner], inner + 1
                else:
                    i, weight, leaf = order[leaf], light[order[leaf]], leaf + 1
                parent[i], branch[i], share[node, k] = node, k, weight
                total += weight
            made.append(total)
            taken = BRANCHES
        self.start = np.log(np.maximum(share / share.sum(axis=1, keepdims=True), 1e-26)).astype(np.float32)
        steps, at = [], np.arange(leaves)
        owner = at
        while len(owner):
            steps.append((owner, parent[at], branch[at]))
            going = parent[at] < nodes - 1
            owner, at = owner[going], leaves + parent[at][going]
        owner, node, branch = (np.concatenate(x) for x in zip(*steps, strict=True))
        order = np.argsort(owner, kind="stable")
        self.node, self.branch = node[order].astype(np.int32), branch[order]
        self.size = np.bincount(owner, minlength=leaves)
        self.first = np.cumsum(self.size) - self.size

    def choices(self, outcomes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each choice on the way to each outcome: the outcome's position, the node and the branch taken."""
        size = self.size[outcomes]
        ends = np.cumsum(size)
        at = np.arange(size.sum()) + np.repeat(self.first[outcomes] - ends + size, size)
        return np.repeat(np.arange(len(outcomes)), size), self.node[at], self.branch[at]


@dataclass
class Vocabulary:
    """The most frequent words with their counts, most frequent first, and the totals over all words.

    Each of them is an outcome of the model. All other words are dealt to further outcomes by checksum; `rare` has the
    summed counts of each, with half a count added for each word. An unseen word counts as half a word of its outcome."""

    words: list[str]
    counts: np.ndarray
    rare: np.ndarray
    tokens: int
    distinct: int

    def __post_init__(self) -> None:
        self.scale = self.tokens + 0.5 * (self.distinct + 1)
        self.log_base = np.log10((np.append(self.counts, 0) + 0.5) / self.scale)
        self.log_rare = np.log10((self.rare + 0.5) / self.scale)
        self.tree = OutcomeTree(np.concatenate([self.counts, self.rare]) + 0.5)

    @functools.cached_property
    def place(self) -> dict[str, int]:
        """The outcome of each word; made where it is first asked for, so it need not be sent."""
        return {w: i for i, w in enumerate(self.words)}

    def table_rows(self) -> int:
        """Rows of the model's weight table: the power of two that has one for each outcome."""
        return 1 << max(12, (len(self.words) + len(self.rare) - 1).bit_length())


class MaxentModel:
    """P(word) is the product of the choices on the way to it in a tree, each a softmax over summed weights of hashed
    context features.

    Features: the last word, the one before it, the one before that, and the last two together. Weights are rows of
    a table by feature and node of the tree."""

    def __init__(self, tree: OutcomeTree, weights: np.ndarray):
        self.tree, self.weights = tree, weights
        self.seen = np.zeros(len(weights), np.float32)
        self.shift = np.uint32(33 - len(weights).bit_length())

    @staticmethod
    def features(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Hashed features (rows) for each position of texts laid end to end, from a number for each different word; `starts`
        are the places of the texts' first words."""
        position = np.arange(len(words))
        begin = np.repeat(starts, np.diff(starts, append=len(words)))
        back = [np.where(position - k >= begin, np.roll(words, k) + 1, 0).astype(np.uint64) for k in (1, 2, 3)]
        both = _mixed(back[0]) + back[1]
        return np.stack([_mixed(x * np.uint64(FEATURES) + np.uint64(k)).astype(np.uint32) for k, x in enumerate([*back, both])])

    def _forward(self, features: np.ndarray, outcomes: np.ndarray) -> tuple:
        position, node, branch = self.tree.choices(outcomes)
        x, salt, slots = self.tree.start.take(node, axis=0), (node.astype(np.uint32) + np.uint32(1)) * np.uint32(0x85EBCA6B), []
        for feature in features:
            slots.append((feature.take(position) ^ salt) * np.uint32(0x9E3779B1) >> self.shift)
            x += self.weights.take(slots[-1], axis=0)
        # Sums of a few bounded weights are far from the limits of exp.
        return position, slots, branch, np.exp(np.minimum(x, 60, out=x), out=x)

    def log10(self, features: np.ndarray, outcomes: np.ndarray) -> np.ndarray:
        """The log10 probability of each outcome, in batches."""
        found = np.zeros(len(outcomes))
        for at in range(0, len(outcomes), STEP):
            part = slice(at, at + STEP)
            position, _, branch, odds = self._forward(features[:, part], outcomes[part])
            # Unlike a matrix product, this adds up a row in the same order wherever it stands.
            share = odds[np.arange(len(branch)), branch] / np.einsum("ij,j->i", odds, ONES)
            chosen = np.log10(np.maximum(share, 1e-30))
            found[part] = np.bincount(position, chosen)
        return found

    def learn(self, features: np.ndarray, outcomes: np.ndarray) -> None:
        """One gradient step for each batch of positions, smaller for features seen often."""
        rows = self.weights.view(f"V{self.weights.itemsize * BRANCHES}").ravel()
        for at in range(0, len(outcomes), STEP):
            _, slots, branch, share = self._forward(features[:, at:at + STEP], outcomes[at:at + STEP])
            share /= (share @ ONES)[:, None]
            places = np.arange(len(branch), dtype=np.uint32)
            share[places, branch] -= 1
            # Slot and place in one number sort faster than places by slot, and short numbers faster than long ones.
            bits = len(branch).bit_length()
            kind = np.uint32 if len(self.weights) << bits <= 1 << 32 else np.uint64
            for own in slots:
                order = np.sort(own.astype(kind) << kind(bits) | places)
                ranked, place = order >> kind(bits), (order & kind((1 << bits) - 1)).astype(np.int64)
                firsts = np.append(0, np.flatnonzero(ranked[1:] != ranked[:-1]) + 1)
                slot, count = ranked[firsts].astype(np.int64), np.diff(firsts, append=len(ranked))
                total = share.take(place[firsts], axis=0)
                # Most slots occur once and need no sum, and most others twice, which is summed faster in one go.
                twice, more = np.flatnonzero(count == 2), np.flatnonzero(count > 2)
                total.view(rows.dtype).put(twice, (total.take(twice, axis=0) + share.take(place[firsts[twice] + 1], axis=0)).view(rows.dtype))
                if len(more):
                    several = count[more]
                    total[more] = np.add.reduceat(share.take(place[np.repeat(count > 2, count)], axis=0), np.cumsum(several) - several, axis=0)
                seen = self.seen.take(slot) + count.astype(np.float32)
                self.seen.put(slot, seen)
                total *= (RATE / np.sqrt(count * seen)).astype(np.float32)[:, None]
                # A row is written as one item, which is faster than number by number.
                rows.put(slot, np.subtract(self.weights.take(slot, axis=0), total, out=total).view(rows.dtype))


def _mixed(keys: np.ndarray) -> np.ndarray:
    keys = keys * np.uint64(0x9E3779B97F4A7C15)
    return keys ^ keys >> np.uint64(32)


def _outcomes(vocabulary: Vocabulary, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The outcome of each word, and a number that tells it from other words."""
    listed, words = len(vocabulary.words), words.to_numpy(zero_copy_only=False).tolist()
    numbers = np.fromiter(map(vocabulary.place.get, words, itertools.repeat(listed)), np.int64, len(words))
    outcomes, absent = numbers.copy(), np.flatnonzero(numbers == listed)
    sums = np.fromiter((zlib.crc32(words[i].encode()) for i in absent.tolist()), np.int64, len(absent))
    numbers[absent] += sums
    outcomes[absent] += sums % len(vocabulary.rare)
    return outcomes, numbers


def _of_training(doc_id: Column) -> Column:
    """The opposite of held_out, for a column of ids."""
    return F.pmod(F.crc32(_id_text(doc_id).cast("binary")), F.lit(5)) != 1


def _id_text(doc_id: Column) -> Column:
    return F.coalesce(doc_id.cast("string"), F.lit("None"))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array]]:
    """The texts of each shard in arrays of GROUP, however the rows, in order of shards, were cut into batches."""
    shard, held, size = None, [], 0
    for batch in batches:
        shards, texts, at = batch.column("shard").to_numpy(), batch.column("text").cast(pa.large_string()), 0
        while at < len(texts):
            if size == GROUP or (size and shards[at] != shard):
                yield shard, pa.concat_arrays(held)
                held, size = [], 0
            shard = int(shards[at])
            end = min(int(np.searchsorted(shards, shard, "right")), at + GROUP - size)
            held.append(texts[at:end])
            size, at = size + end - at, end
    if size:
        yield shard, pa.concat_arrays(held)


def train_round(docs: DataFrame, vocabulary, start: np.ndarray, part: int, parts: int, shards: int) -> None:
    """Learn from one part of the training documents in parallel and add what the shards found to `start`.

    A document's shard and its place there come from a hash, so the result does not depend on cores or partitions.
    Every shard starts from the same weights. A row's new weights are the mean over shards, weighted by how often each
    of them saw the row's feature, so rare features aren't thinned by shards that never met them."""
    weights = docs.sparkSession.sparkContext.broadcast(start)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for shard, groups in itertools.groupby(_groups(batches), lambda group: group[0]):
            model = MaxentModel(known.tree, weights.value.copy())
            for _, texts in groups:
                words, places, starts = words_of(texts)
                outcomes, numbers = _outcomes(known, words)
                model.learn(model.features(numbers[places], starts), outcomes[places])
            for block, seen in enumerate(model.seen.reshape(-1, BLOCK_ROWS)):
                if seen.any():
                    rows = np.flatnonzero(seen) + block * BLOCK_ROWS
                    yield _block(block, shard, model.weights[rows] - weights.value[rows], seen)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for block, own in itertools.groupby(rows, lambda row: row["block"]):
            total, seen = np.zeros((BLOCK_ROWS, BRANCHES), np.float32), np.zeros(BLOCK_ROWS, np.float32)
            for row in own:
                more = np.frombuffer(row["seen"], np.float32)
                total[more > 0] += np.frombuffer(row["change"], np.float16).reshape(-1, BRANCHES) * more[more > 0, None]
                seen += more
            yield _block(block, 0, total[seen > 0] / seen[seen > 0, None], seen)

    schema = "block int, shard int, change binary, seen binary"
    place = F.xxhash64("doc_id", "text")
    rows = (text_rows(docs).where(_of_training(F.col("doc_id")))
            .where(F.pmod(F.crc32(F.concat(F.lit("part "), _id_text(F.col("doc_id"))).cast("binary")), F.lit(parts)) == part)
            .select(F.pmod(place, F.lit(shards)).cast("int").alias("shard"), place.alias("place"), "doc_id", "text"))
    found = (rows.repartition("shard").sortWithinPartitions("shard", "place", "doc_id").select("shard", "text").mapInArrow(learn, schema)
             .repartition("block").sortWithinPartitions("block", "shard").mapInArrow(add, schema))
    for row in found.collect():  # no more than the table's blocks
        at = np.flatnonzero(np.frombuffer(row.seen, np.float32)) + row.block * BLOCK_ROWS
        start[at] += np.frombuffer(row.change, np.float16).reshape(-1, BRANCHES)
    weights.destroy()


def _block(block: int, shard: int, change: np.ndarray, seen: np.ndarray) -> pa.RecordBatch:
    """How the rows of a block of the weight table that saw anything changed, and how often each row did."""
    return pa.record_batch([pa.array([block], pa.int32()), pa.array([shard], pa.int32()), pa.array([change.astype(np.float16).tobytes()]), pa.array([seen.tobytes()])],
                           names=["block", "shard", "change", "seen"])


def score_documents(docs: DataFrame, rounds: int = 3, known_words: int = KNOWN_WORDS, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Learn from the training documents and score every whole text.

    Returns doc_id, held_out (not learned from), n_tokens (words and the end), n_known (tokens seen in training),
    train_tokens, base_score (log10 probability by smoothed word counts) and score (log10 probability by the model).
    Counts cover all training documents, and in `rounds` rounds the model learns from each of them once. It tells apart
    the `known_words` most frequent words, which every task holds, and up to as many groups of rarer words. A rare word
    has its group's probability, shared out by the words' counts. As context, every word counts as itself. In each
    round the documents are learned from in shards of about `shard_tokens` words.

    A null or empty text has only the end. Repeated rows stay; a null doc_id counts as the text "None". Without training documents every word is unseen."""
    spark = docs.sparkSession
    out = run_dir(spark, "language_model")
    count_words(docs).write.parquet(f"{out}/counts")
    counts = spark.read.parquet(f"{out}/counts")
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("distinct")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(known_words).toArrow()
    found = sorted(zip(top.column("n").to_pylist(), top.column("word").to_pylist(), strict=True), key=lambda x: (-x[0], x[1]))
    rare = np.zeros(max(1, min(known_words, totals.distinct - len(found))))
    if totals.distinct > len(found):
        n, word = found[-1]
        group = F.pmod(F.crc32(F.col("word").cast("binary")), F.lit(len(rare)))
        sums = counts.where((F.col("n") < n) | ((F.col("n") == n) & (F.col("word") > F.lit(word)))).groupBy(
            group.alias("group")).agg(F.sum(F.col("n") + 0.5).alias("n")).toArrow()
        rare[sums.column("group").to_numpy()] = sums.column("n").to_numpy()
    vocabulary = Vocabulary([w for _, w in found], np.array([n for n, _ in found], np.int64), rare, totals.tokens, totals.distinct)
    shared = spark.sparkContext.broadcast(vocabulary)
    weights, scale = np.zeros((vocabulary.table_rows(), BRANCHES), np.float32), vocabulary.scale
    del vocabulary, found, top
    shards = max(1, round(totals.tokens / (rounds * shard_tokens)))
    for part in range(rounds):
        train_round(docs, shared, weights, part, rounds, shards)
    trained = spark.sparkContext.broadcast(weights)
    del weights

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, row = shared.value, TaskContext.get().partitionId() << 40
        model = MaxentModel(known.tree, trained.value)
        for doc_ids, texts in columns_of(batches):
            words, places, starts = words_of(texts)
            outcomes, numbers = (x[places] for x in _outcomes(known, words))
            absent = outcomes >= len(known.words)
            base = np.where(absent, 0, known.log_base[np.minimum(outcomes, len(known.words))])
            full = model.log10(model.features(numbers, starts), outcomes)
            full[absent] -= known.log_rare[outcomes[absent] - len(known.words)]
            tail = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(np.add.reduceat(absent.astype(np.int32), starts))), pa.int32()),
                                            words.take(pa.array(places[absent])).cast(pa.string()))
            yield pa.record_batch([
                pa.array(np.arange(row, row + len(texts))), doc_ids, pa.array([held_out(d) for d in doc_ids.to_pylist()]),
                pa.array(np.diff(starts, append=len(places))), pa.array(np.add.reduceat((~absent).astype(np.int64), starts)),
                pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(full, starts)),
                tail], names=names)
            row += len(texts)

    names = ["row", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "tail"]
    text_rows(docs).mapInArrow(score, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, "
                               "base_score double, score double, tail array<string>"
                               ).write.parquet(f"{out}/scored")
    shared.destroy()
    trained.destroy()
    scored = spark.read.parquet(f"{out}/scored")
    # Words too rare for the shared list get their counts by a join.
    rare = scored.select("row", F.explode("tail").alias("word"))
    c = F.coalesce("n", F.lit(0))
    rest = rare.join(counts, "word", "left").groupBy("row").agg(
        F.count_if(c > 0).alias("more_known"), F.sum(F.log10((c + 0.5) / F.lit(scale))).alias("more_base"))
    none = F.lit(0)
    return scored.drop("tail").join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", none)).alias("n_known"),
        F.lit(totals.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_base", none)).alias("base_score"),
        (F.col("score") + F.coalesce("more_base", none)).alias("score"))
