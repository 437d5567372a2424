"""Removing long passages that occur more than once, within a document or across documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.config import run_dir
from pitwall.llm.text_rows import bound_batches, text_rows

GRAM = 60
CHUNK = 1 << 22
SHARD_BYTES = 1 << 22
SHARD_RUNS = 2048
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
# A window as shards exchange it: its hash, whose text it stands in and where, and whether its shard has it only once.
WINDOW = np.dtype([("hash", np.uint64), ("content", np.int64), ("start", np.int64), ("alone", bool)])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every `width` neighbours: the end of one block joined with the start of the next."""
    most = np.uint64(2 ** 64 - 1)
    blocks = np.append(values, np.full(-len(values) % width, most)).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:len(values) - width + 1], behind[width - 1:len(values)])


class RunFinder:
    """Cuts texts into runs of neighbouring window starts that have the same smallest hash of a GRAM-byte string.

    That hash depends on the window's bytes alone, so equal windows lie in runs of equal hash wherever they occur."""

    def __init__(self, length: int):
        self.length = length
        self.powers = np.cumprod(np.full(CHUNK + 1, BASE, np.uint64))
        self.inverses = np.cumprod(np.full(CHUNK + 1, INVERSE, np.uint64))

    def runs(self, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        """Of texts with CHUNK bytes in all at most: text number, start, number of starts, anchor hash, hash of all
        bytes, and whether the run may hold equal windows itself."""
        joined = np.frombuffer(b"".join(texts), np.uint8)
        ends = np.cumsum([len(t) for t in texts])
        width = self.length - GRAM + 1
        if len(joined) < self.length:
            return (*[np.zeros(0, np.int64)] * 5, np.zeros(0, bool))
        sums = np.zeros(len(joined) + 1, np.uint64)
        np.cumsum((joined + np.uint64(1)) * self.powers[:len(joined)], out=sums[1:])
        grams = _mix((sums[GRAM:] - sums[:-GRAM]) * self.inverses[:len(sums) - GRAM])
        least = sliding_min(grams, width)
        start = np.arange(len(least))
        text = np.searchsorted(ends, start, side="right")
        whole = start + self.length <= ends[text]
        change = np.ones(len(least) + 1, bool)
        change[1:-1] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])
        cuts = np.flatnonzero(change)
        first, count = cuts[:-1][whole[cuts[:-1]]], np.diff(cuts)[whole[cuts[:-1]]]
        content = _mix((sums[first + count - 1 + self.length] - sums[first]) * self.inverses[first]) + count.astype(np.uint64)
        begins = ends[text[first]] - np.array([len(t) for t in texts])[text[first]]
        return (text[first], first - begins, count, least[first].view(np.int64), content.view(np.int64),
                self._periodic(grams, least, width, first))

    @staticmethod
    def _periodic(grams: np.ndarray, least: np.ndarray, width: int, first: np.ndarray) -> np.ndarray:
        """Whether windows of a run hold the anchor string twice, which they must if two windows of the run are equal."""
        edge = np.zeros(width - 1, np.uint64)
        anchors = np.flatnonzero(grams == ~sliding_min(~np.concatenate([edge, least, edge]), width))
        near = np.flatnonzero((np.diff(anchors) < width) & (grams[anchors[1:]] == grams[anchors[:-1]]))
        marks = np.zeros(len(first) + 2, np.int64)
        np.add.at(marks, np.searchsorted(first, anchors[near + 1] - width + 1, side="right").clip(1) - 1, 1)
        np.add.at(marks, np.searchsorted(first, anchors[near], side="right"), -1)
        return np.cumsum(marks)[:len(first)] > 0


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """All positions of `text` (uint8) in the order of what follows them, exact for at least `depth` bytes.

    Sorted by eight bytes first. Then, as Larsson and Sadakane do, only groups of equal rank are refined, by the rank of
    the position that stands as far ahead as the group is already sorted; each round doubles that distance."""
    size = len(text)
    padded = np.append(text, np.zeros(8, np.uint8))
    keys = np.lib.stride_tricks.sliding_window_view(padded, 8)[:size].copy().view(">u8").ravel().astype(np.uint64)
    order = np.argsort(keys, kind="stable")
    new = np.append(True, np.diff(keys[order]) != 0)
    rank = np.zeros(size + depth * 2, np.int64)
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1] + 1
    sorted_to = 8
    while sorted_to < depth:
        alone = new & np.append(new[1:], True)
        slots = np.flatnonzero(~alone)
        if not len(slots):
            break
        at = order[slots]
        keys = rank[at] * (size + 1) + rank[at + sorted_to]
        by = np.argsort(keys, kind="stable")
        at, keys = at[by], keys[by]
        order[slots] = at
        new[slots] = np.append(True, np.diff(keys) != 0)
        rank[at] = slots[np.maximum.accumulate(np.where(new[slots], np.arange(len(slots)), 0))] + 1
        sorted_to *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each place in `order` how many bytes it shares with the one before, up to `most` or more.

    Kasai's rule: one position further on, the shared prefix is at most one byte shorter. Where the bytes before both
    positions agree it is exactly one shorter, so only the other positions are compared."""
    size = len(order)
    before = np.zeros(size, np.int64)
    before[order[1:]], before[order[0]] = order[:-1], -1
    position = np.arange(size)
    follows = np.zeros(size, bool)
    follows[1:] = (before[1:] > 0) & (before[1:] - 1 == before[:-1]) & (text[:-1] == text[before[1:] - 1])
    compare = np.flatnonzero(~follows & (before >= 0))
    shared = np.zeros(size, np.int64)
    padded = np.append(text, np.zeros(8, np.uint8))
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    # Followers lose a byte each, so a head is compared far enough for all of them.
    heads = np.flatnonzero(~follows)
    reach = np.diff(heads, append=size)[np.searchsorted(heads, compare)] + most
    a, b, rows = compare, before[compare], compare
    while len(a):
        inside = np.maximum(a, b) + 8 <= size
        equal = inside & (words[a] == words[b]).all(axis=1)
        rest = ~equal
        same = (words[a[rest]] == words[b[rest]])
        shared[rows[rest]] += np.where(same.all(axis=1), 8, same.argmin(axis=1))
        shared[rows[equal]] += 8
        equal &= shared[rows] < reach
        a, b, rows, reach = a[equal] + 8, b[equal] + 8, rows[equal], reach[equal]
    head = np.maximum.accumulate(np.where(follows, 0, position))
    return np.maximum(shared[head] - (position - head), 0)[order]


class Shard:
    """All windows of `length` bytes in some texts, told apart by a suffix array.

    Only the first `starts` windows of each text count. A text that stands for several copies counts as often."""

    def __init__(self, texts: list[bytes], starts: np.ndarray, copies: np.ndarray, length: int):
        # 0xFF is in no UTF-8 text; with the text's number behind it no match runs over a border.
        marks = [b"\xff" + i.to_bytes(7, "big") for i in range(len(texts))]
        self.joined = np.frombuffer(b"".join(x for pair in zip(texts, marks, strict=True) for x in pair), np.uint8)
        self.length, self.starts = length, starts
        order = suffix_order(self.joined, length)
        begins = np.cumsum([0, *(len(t) + 8 for t in texts)])[:-1]
        self.text = np.repeat(np.arange(len(texts)), starts)
        self.start = np.arange(starts.sum()) - np.repeat(np.cumsum(starts) - starts, starts)
        self.at = begins[self.text] + self.start
        kind = np.zeros(len(self.joined), np.int64)
        kind[order] = np.cumsum(common_prefixes(self.joined, order, length) < length)
        self.kind = kind[self.at]
        self.often = np.bincount(self.kind, copies[self.text])[self.kind] > 1

    def repeated(self) -> list[tuple[int, int, int]]:
        """Text, first and last start of each stretch of windows that occur more than once."""
        flags = np.split(self.often, np.cumsum(self.starts)[:-1])
        return [(i, first, last) for i, own in enumerate(flags) for first, last in stretches(own)]

    def windows(self, texts: np.ndarray, contents: np.ndarray) -> np.ndarray:
        """One window of each kind in the chosen texts, for comparison with other shards."""
        inside = np.flatnonzero(np.isin(self.text, texts))
        first = inside[np.unique(self.kind[inside], return_index=True)[1]]
        powers = np.cumprod(np.full(len(self.joined), BASE, np.uint64))
        sums = np.append(np.uint64(0), np.cumsum((self.joined + np.uint64(1)) * powers))
        at = self.at[first]
        found = np.zeros(len(first), WINDOW)
        found["hash"] = _mix((sums[at + self.length] - sums[at]) * np.cumprod(np.full(len(self.joined), INVERSE, np.uint64))[at])
        found["content"], found["start"], found["alone"] = contents[self.text[first]], self.start[first], ~self.often[first]
        return found


def met_elsewhere(windows: np.ndarray) -> np.ndarray:
    """Of the windows of several shards those that their own shard has once and another shard has too.

    Each is looked up by binary search among the sorted hashes of all."""
    hashes = np.sort(windows["hash"])
    mine = windows[windows["alone"]]
    return mine[np.searchsorted(hashes, mine["hash"], "right") - np.searchsorted(hashes, mine["hash"]) > 1]


def stretches(flags: np.ndarray) -> list[tuple[int, int]]:
    """First and last place of each stretch of true values."""
    edges = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0))
    return list(zip(edges[::2].tolist(), (edges[1::2] - 1).tolist(), strict=True))


def repeated_spans(docs: DataFrame, length: int = 200, shard_runs: int = SHARD_RUNS) -> DataFrame:
    """(doc_id, tie, spans array<struct<start, end>>) of the documents in which bytes lie in a `length`-byte string that
    also starts anywhere else. Spans are byte positions of the UTF-8 text, end exclusive, ascending and apart.

    tie is the checksum of the text, which tells rows apart that share a doc_id.

    1. Each text is cut into runs of window starts with the same anchor hash. Equal windows have equal anchors, so
       anchors of one run are done with, unless its text is periodic.
    2. If all runs of an anchor are equal, all their windows repeat.
    3. Else one text of each different run goes to its anchor's shard, where a suffix array finds the equal windows.
    4. An anchor with very many runs has several shards. Their windows are then merged, in parts by hash, so that no
       task holds all texts around a passage however often it occurs."""
    spark, out = docs.sparkSession, run_dir(docs.sparkSession, "repeated_passages")
    rows = text_rows(docs).select("doc_id", F.crc32(F.col("text").cast("binary")).alias("tie"), F.col("text").cast("binary").alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = RunFinder(length)
        for batch in batches:
            pieces = []  # (row, offset, bytes), long texts in overlapping parts
            for row, text in enumerate(batch.column("text").to_pylist()):
                step = CHUNK - length + 1
                pieces += [(row, at, text[at:at + CHUNK]) for at in range(0, max(1, len(text) - length + 1), step)]
            while pieces:
                size, taken = 0, 0
                while taken < len(pieces) and (not taken or size + len(pieces[taken][2]) <= CHUNK):
                    size += len(pieces[taken][2])
                    taken += 1
                part, pieces = pieces[:taken], pieces[taken:]
                text, start, count, anchor, content, periodic = finder.runs([p[2] for p in part])
                row, offset = (np.array([p[k] for p in part], np.int64)[text] for k in (0, 1))
                yield pa.record_batch([batch.column("doc_id").take(pa.array(row)), batch.column("tie").take(pa.array(row)),
                                       pa.array(start + offset), pa.array(count), pa.array(anchor), pa.array(content), pa.array(periodic)],
                                      names=["doc_id", "tie", "start", "starts", "anchor", "content", "periodic"])

    runs = rows.mapInArrow(find, "doc_id long, tie long, start long, starts long, anchor long, content long, periodic boolean")

    def written(table: DataFrame, name: str) -> DataFrame:
        """Joins with a table, unlike those with an aggregate, can be split where one anchor has very many rows."""
        table.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    often = runs.groupBy("anchor").agg(F.count("*").alias("n"), F.max("periodic").alias("any")).where("n > 1 or any").select("anchor")
    shared = written(runs.join(written(often, "anchors"), "anchor"), "runs")
    distinct = written(shared.groupBy("anchor", "content").agg(
        F.min(F.struct("doc_id", "tie", "start", "starts")).alias("at"), F.count("*").alias("copies")), "distinct")
    kinds = written(distinct.groupBy("anchor").agg(((F.count("*") == 1) & (F.sum("copies") > 1)).alias("equal"),
                                                   F.ceil(F.count("*") / shard_runs).alias("shards")), "kinds")
    whole = shared.join(kinds.where("equal"), "anchor").select(
        "doc_id", "tie", F.col("start").alias("first"), (F.col("start") + F.col("starts") - 1).alias("last"))

    chosen = distinct.join(kinds.where("not equal"), "anchor")
    wanted = chosen.groupBy(F.col("at.doc_id").alias("id"), F.col("at.tie").alias("crc")).agg(F.collect_list(F.struct("anchor", "content", "shards", "copies", "at.start", "at.starts")).alias("runs"))
    cut = rows.join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("tie") == F.col("crc"))).select("text", F.explode("runs").alias("r")).select(
        "r.anchor", F.pmod("r.content", "r.shards").alias("shard"), "r.content", "r.shards", "r.copies", "r.starts",
        F.substring("text", F.col("r.start").cast("int") + 1, (F.col("r.starts") + length - 1).cast("int")).alias("text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[dict] = []
        size = 0
        for batch in batches:
            for row in batch.to_pylist():
                if size >= SHARD_BYTES and (row["anchor"], row["shard"]) != (waiting[-1]["anchor"], waiting[-1]["shard"]):
                    yield _compared(waiting, length)
                    waiting, size = [], 0
                if not waiting or (row["anchor"], row["content"]) != (waiting[-1]["anchor"], waiting[-1]["content"]):
                    waiting.append(row)
                    size += len(row["text"])
        if waiting:
            yield _compared(waiting, length)

    def merge(key: tuple, group: pa.Table) -> pa.Table:
        found = met_elsewhere(np.frombuffer(b"".join(group.column("windows").to_pylist()), WINDOW))
        return pa.table({"anchor": pa.array([key[0].as_py()] * len(found), pa.int64()), "content": found["content"].copy(),
                         "first": found["start"].copy(), "last": found["start"].copy()})

    compared = written(cut.repartition("anchor", "shard").sortWithinPartitions("anchor", "shard", "content").mapInArrow(
        compare, "anchor long, content long, first long, last long, part long, windows binary"), "found")
    merged = compared.where("windows is not null").select("anchor", "part", "windows").groupBy("anchor", "part").applyInArrow(
        merge, "anchor long, content long, first long, last long")
    found = compared.where("windows is null").select("anchor", "content", "first", "last").union(merged)
    parts = shared.join(found, ["anchor", "content"]).select(
        "doc_id", "tie", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last"))
    return whole.union(parts).groupBy("doc_id", "tie").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("found")).select(
        "doc_id", "tie", joined_spans("found", length).alias("spans"))


def _compared(rows: list[dict], length: int) -> pa.RecordBatch:
    """The stretches that repeat within these rows and, of anchors with more shards, the windows to compare with those."""
    anchor, content, shards, starts, copies = (np.array([r[k] for r in rows], np.int64) for k in ("anchor", "content", "shards", "starts", "copies"))
    shard = Shard([r["text"] for r in rows], starts, copies, length)
    found = [(anchor[i], content[i], a, b, None, None) for i, a, b in shard.repeated()]
    for one in np.unique(anchor[shards > 1]).tolist():
        texts = np.flatnonzero(anchor == one)
        windows = shard.windows(texts, content)
        part = windows["hash"] % np.uint64(shards[texts[0]])
        found += [(one, None, None, None, int(p), windows[part == p].tobytes()) for p in np.unique(part)]
    columns = list(zip(*found, strict=True)) or [()] * 6
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 5 + [pa.binary()], strict=True)],
                           names=["anchor", "content", "first", "last", "part", "windows"])


def joined_spans(found: str, length: int):
    """Sorted stretches of window starts (first, last) as the spans of bytes that the windows cover."""
    start = F.array().cast("array<struct<start: bigint, end: bigint>>")

    def add(spans, one):
        last = F.element_at(spans, -1)
        own = F.struct(one["first"].alias("start"), (one["last"] + length).alias("end"))
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], own["end"]).alias("end"))
        touches = (F.size(spans) > 0) & (F.try_element_at(spans, F.lit(-1))["end"] >= one["first"])
        return F.when(touches, F.concat(F.slice(spans, F.lit(1), F.size(spans) - 1), F.array(joined))).otherwise(F.concat(spans, F.array(own)))

    return F.aggregate(found, start, add)


def without_repeats(docs: DataFrame, length: int = 200, text_col: str = "text", shard_runs: int = SHARD_RUNS) -> DataFrame:
    """Every row of `docs`, its columns in a struct `row`, with the spans removed from its text and what is left, `kept`.

    kept has the remaining bytes one after the other, so a character can be cut at a border. A null text counts as empty;
    a text shorter than `length` bytes stays whole."""
    bound_batches(docs.sparkSession)
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), docs["doc_id"].cast("long").alias("id"), F.crc32(text.cast("binary")).alias("crc"),
                       text.alias("text"))
    spans = repeated_spans(docs, length, shard_runs)
    found = rows.join(spans, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("crc") == F.col("tie")), "left")
    none = F.array().cast("array<struct<start: bigint, end: bigint>>")
    found = found.select("row", "id", "text", F.coalesce("spans", none).alias("spans"))
    raw = F.col("text").cast("binary")
    starts = F.concat(F.array(F.lit(0).cast("long")), F.col("spans.end"))
    ends = F.concat(F.col("spans.start"), F.array(F.length(raw).cast("long")))
    pieces = F.zip_with(starts, ends, lambda a, b: F.substring(raw, (a + 1).cast("int"), (b - a).cast("int")).cast("string"))
    return found.select("row", "id", "text", "spans", F.when(F.size("spans") == 0, F.col("text")).otherwise(F.array_join(pieces, "")).alias("kept"))


def drop_repeats(docs: DataFrame, length: int = 200, text_col: str = "text") -> DataFrame:
    """The same rows and columns, without the repeated passages in the texts.

    What is left of a character cut at a border becomes U+FFFD. Null texts stay null."""
    left = without_repeats(docs, length, text_col)
    text = F.when(F.col("row")[text_col].isNotNull(), F.make_valid_utf8("kept"))
    return left.select(*[(text if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])
