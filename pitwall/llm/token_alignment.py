"""How the tokens of two tokenizers correspond, counted over a whole corpus."""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitwall.config import run_dir
from pitwall.llm.text_rows import text_rows, texts_of
from pitwall.llm.token_ids import byte_letters

# The public split pattern of this family of byte-level tokenizers.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_TEXT = 500_000
ROWS_DDL = ("chunk long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
            "pairs array<long>, counts array<long>, singles array<int>, single_counts array<long>")
RESULT_DDL = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class ByteTokens:
    """Ids of a byte-level BPE file, special tokens' strings being plain text."""

    def __init__(self, model: str):
        self.library = Tokenizer.from_str(model)
        self.library.encode_special_tokens = True
        letters, spec = byte_letters(), json.loads(model)["model"]
        merged = [spec["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["merges"]]
        if merged != sorted(merged):
            raise ValueError("a byte-level BPE file whose ids follow its merges is needed")
        ranks = {bytes(letters[c] for c in piece): i for piece, i in spec["vocab"].items()}
        self.fast = tiktoken.Encoding("pieces", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.spelled = [b""] * (max(ranks.values()) + 1)
        for piece, i in ranks.items():
            self.spelled[i] = piece

    def encode(self, texts: list[str]) -> list[list[int]]:
        # The fast encoder gives up on very long runs of white space; the library takes any text.
        return [self.fast.encode_ordinary(t) if len(t) < LONG_TEXT else self.library.encode(t, add_special_tokens=False).ids for t in texts]


class PieceTokens:
    """Ids of a sentencepiece model, which puts a blank before the text."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.spelled = [self._bytes(self.library.id_to_piece(i)) for i in range(self.library.get_piece_size())]

    @staticmethod
    def _bytes(piece: str) -> bytes:
        one = re.fullmatch("<0x([0-9A-F]{2})>", piece)
        return bytes([int(one[1], 16)]) if one else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.library.encode(texts, num_threads=1)


@dataclass
class Aligned:
    """The links of some documents laid end to end. A link is a token of A and one of B that share bytes."""

    doc: np.ndarray  # of each link
    a: np.ndarray  # ids
    b: np.ndarray
    alone: np.ndarray  # whether the two make up a group on their own
    groups: np.ndarray  # of each document
    digests: list[str]


class Aligner:
    def __init__(self, model_a: str, model_b: bytes):
        self.a, self.b = ByteTokens(model_a), PieceTokens(model_b)
        self.size = [np.array([len(s) for s in x.spelled]) for x in (self.a, self.b)]
        same = {}
        for i, spelled in enumerate(self.b.spelled):
            if spelled and not self.b.library.is_byte(i):  # a byte's own token is used only where no piece fits
                same.setdefault(spelled, i)
        #: For each id of A the id of B with the same bytes, else -1.
        self.same = np.array([same.get(s, -1) for s in self.a.spelled])
        # An id with what may follow it in a digest: a comma within a side, a bar between the sides, a semicolon after both.
        self.marked = [f"{i}{mark}" for mark in ",|;" for i in range(max(map(len, self.size)))]

    def tokens(self, text: str, a: list[int], b: list[int]) -> bool:
        """Whether both tokenizers kept every byte of the text."""
        raw = b" " + text.encode("utf-8", "surrogatepass")
        return bool(text) and all(b"".join(map(x.spelled.__getitem__, ids)) == raw for x, ids in ((self.a, a), (self.b, b)))

    def align(self, ids_a: list[list[int]], ids_b: list[list[int]]) -> Aligned:
        """Both lists hold the ids of the same documents."""
        sides = [np.fromiter((i for x in ids for i in x), np.int64, sum(map(len, ids))) for ids in (ids_a, ids_b)]
        ends = [np.cumsum(size[ids]) for size, ids in zip(self.size, sides, strict=True)]
        marks = np.zeros(int(ends[0][-1]) + 1 if len(ends[0]) else 1, np.int8)
        marks[ends[0]] = 1
        marks[ends[1]] += 2
        marks[0] = 0
        # Between two neighbouring ends lies exactly one link: the two tokens that cover these bytes.
        at = np.flatnonzero(marks)
        kind = marks[at]
        closes = kind == 3
        group = np.cumsum(closes) - closes
        token = [np.cumsum(kind & side != 0) - (kind & side != 0) for side in (1, 2)]
        last = [np.cumsum([len(x) for x in ids]) for ids in (ids_a, ids_b)]
        doc = np.searchsorted(last[0], token[0], side="right")
        doc_groups = np.searchsorted(doc[closes], np.arange(len(ids_a) + 1))
        return Aligned(doc, sides[0][token[0]], sides[1][token[1]], np.bincount(group, minlength=1)[group] == 1, np.diff(doc_groups),
                       self._digests(sides, [group[kind & side != 0] for side in (1, 2)], last))

    def _digests(self, sides: list[np.ndarray], group: list[np.ndarray], last: list[np.ndarray]) -> list[str]:
        """Of each document `a1,a2|b1;a3|b2,b3`, hashed: the ids of A and of B in each group."""
        upto = [np.append(0, np.cumsum(np.bincount(g, minlength=1))) for g in group]
        width, laid = len(self.marked) // 3, np.zeros(len(sides[0]) + len(sides[1]), np.int64)
        for side, (ids, own) in enumerate(zip(sides, group, strict=True)):
            ends_side = np.append(own[1:] != own[:-1], True)[:len(own)]
            # Before a token of A stand B's tokens of earlier groups, before one of B also A's of its own group.
            laid[np.arange(len(ids)) + upto[1 - side][own + side]] = ids + width * np.where(ends_side, 1 + side, 0)
        strings, cuts = list(map(self.marked.__getitem__, laid.tolist())), [0, *(last[0] + last[1]).tolist()]
        return [hashlib.sha256("".join(strings[i:j])[:-1].encode()).hexdigest() if j > i else "" for i, j in zip(cuts, cuts[1:], strict=False)]


@functools.lru_cache(maxsize=1)
def aligner(model_a: str, model_b: bytes) -> Aligner:
    """The aligner of this Python worker, kept between tasks."""
    return Aligner(model_a, model_b)


def _lists(doc: np.ndarray, keys: np.ndarray, docs: int, span: int) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
    """The different keys (below `span`) of each document as lists, their flat values and how often each occurs."""
    found, count = np.unique(doc * span + keys, return_counts=True)
    offsets = np.searchsorted(found, np.arange(docs + 1) * span).astype(np.int32)
    return offsets, found % span, count


def align_documents(docs: DataFrame, byte_bpe: str | None = None, piece_bpe: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE file (A) and of a sentencepiece model (B) correspond in every whole text.

    Both encode the text with a blank before it. Byte offsets at which tokens of both end cut a text into groups; two
    tokens link if they share bytes. Returns doc_id, n_a and n_b (tokens), n_groups, n_links, count_sum (over the
    links: in how many links of the corpus the same two ids meet), n_best (links whose ids meet at least as often as
    the id of B meets any other) and groups_sha256 (of the ids by group).

    Most groups are one token of A and the one of B with the same bytes. These are counted in a vector by id of A.
    Only the other links are shuffled, summed by batch of documents.

    A null or empty text, or one that a tokenizer does not keep byte for byte, has zeros and an empty groups_sha256.
    Repeated rows are all counted and returned; a null doc_id is kept; an empty table gives no rows."""
    spark = docs.sparkSession
    folder = Path(os.environ.get("TOKENIZER_DIR", ""))
    model_a = spark.sparkContext.broadcast(Path(byte_bpe or folder / "byte_bpe_50k.json").read_text(encoding="utf-8"))
    model_b = spark.sparkContext.broadcast(Path(piece_bpe or folder / "piece_bpe_32k.model").read_bytes())
    local = Aligner(model_a.value, model_b.value)
    same, span_a, span_b = local.same, len(local.a.spelled), len(local.b.spelled)
    out = run_dir(spark, "token_alignment")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole, chunk = np.zeros(span_a, np.int64), TaskContext.get().partitionId() << 32
        for doc_ids, texts in texts_of(batches):
            known = aligner(model_a.value, model_b.value)
            a, b = known.a.encode([f" {t}" for t in texts]), known.b.encode(texts)
            for i, text in enumerate(texts):
                if not known.tokens(text, a[i], b[i]):
                    a[i] = b[i] = []
            found = known.align(a, b)
            single = found.alone & (known.same[found.a] == found.b)
            whole += np.bincount(found.a[single], minlength=span_a)
            singles = _lists(found.doc[single], found.a[single], len(texts), span_a)
            pairs = _lists(found.doc[~single], found.a[~single] * span_b + found.b[~single], len(texts), span_a * span_b)
            columns = [pa.array(np.full(len(texts), chunk)), doc_ids, *[pa.array([len(x) for x in ids], pa.int64()) for ids in (a, b)],
                       pa.array(found.groups), pa.array(np.bincount(found.doc, minlength=len(texts))), pa.array(found.digests)]
            for (offsets, keys, count), kind in ((pairs, pa.int64()), (singles, pa.int32())):
                columns += [pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys, kind)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(count))]
            yield pa.record_batch(columns, names=names)
            chunk += 1
        used = np.flatnonzero(whole)
        if len(used):  # the task's vector, as a row without a chunk
            yield pa.record_batch([pa.array([x], t) for x, t in zip(
                [None] * 7 + [(used * span_b + same[used]).tolist(), whole[used].tolist(), None, None], types, strict=True)], names=names)

    names = [f.split(" ")[0] for f in ROWS_DDL.split(", ")]
    types = [*[pa.int64()] * 6, pa.string(), *[pa.list_(t) for t in (pa.int64(), pa.int64(), pa.int32(), pa.int64())]]
    text_rows(docs).mapInArrow(align, ROWS_DDL).write.parquet(f"{out}/documents")
    rows = spark.read.parquet(f"{out}/documents")
    met = (rows.select("chunk", F.explode(F.arrays_zip("pairs", "counts")).alias("x")).select("chunk", "x.pairs", "x.counts")
           .groupBy("chunk", "pairs").agg(F.sum("counts").alias("n")))
    met.write.parquet(f"{out}/met")
    met = spark.read.parquet(f"{out}/met")
    met.groupBy("pairs").agg(F.sum("n").alias("total")).write.parquet(f"{out}/totals")
    totals = spark.read.parquet(f"{out}/totals").withColumn("b", F.col("pairs") % span_b)
    best = totals.groupBy("b").agg(F.max("total").alias("best"))  # at most a row for each id of B
    judged = totals.join(F.broadcast(best), "b").select("pairs", "total", (F.col("total") == F.col("best")).alias("is_best"))
    # At most a row for each id of A.
    own = judged.join(F.broadcast(spark.createDataFrame([(int(i) * span_b + int(same[i]),) for i in np.flatnonzero(same >= 0)], "pairs long")), "pairs").toArrow()
    single_total, single_best = np.zeros(span_a, np.int64), np.zeros(span_a, np.int64)
    ids = own.column("pairs").to_numpy() // span_b
    single_total[ids], single_best[ids] = own.column("total").to_numpy(), own.column("is_best").to_numpy()
    single = spark.sparkContext.broadcast((single_total, single_best))

    def finish(rows: pa.Table, asked: pa.Table) -> pa.Table:
        known = asked.sort_by("pairs")
        place = np.searchsorted(known.column("pairs").to_numpy(), _flat(rows, "pairs"))
        total, is_best = (known.column(c).to_numpy().astype(np.int64)[place] for c in ("total", "is_best"))
        alone = _flat(rows, "singles")
        sums = [_sums(rows, "counts", x) + _sums(rows, "single_counts", y[alone])
                for x, y in ((is_best, single.value[1]), (total, single.value[0]))]
        return pa.table([*[rows.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")], *map(pa.array, sums), rows.column("groups_sha256")],
                        names=[f.split(" ")[0] for f in RESULT_DDL.split(", ")])

    asked = met.where("chunk is not null").join(judged, "pairs").select("chunk", "pairs", "total", "is_best")
    return rows.where("chunk is not null").groupBy("chunk").cogroup(asked.groupBy("chunk")).applyInArrow(finish, RESULT_DDL)


def _flat(rows: pa.Table, column: str) -> np.ndarray:
    return rows.column(column).combine_chunks().flatten().to_numpy()


def _sums(rows: pa.Table, counts: str, values: np.ndarray) -> np.ndarray:
    """For each row the sum of its counts times their values, in whole numbers."""
    sums = np.append(0, np.cumsum(_flat(rows, counts) * values))
    ends = np.cumsum(rows.column(counts).combine_chunks().value_lengths().to_numpy())
    return sums[ends] - sums[np.append(0, ends[:-1])]
