"""Packing documents into training sequences of equal length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.text_rows import columns_of, text_rows
from pitwall.llm.token_ids import ID_TYPE, default_tokenizer, shared_file, text_encoder

PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])
PIECES_DDL = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of each length (1 to capacity), longest first, each into the first bin with room.

    The room of all bins stands in the leaves of a tournament tree whose inner nodes hold the larger of their two
    children, so the first bin with room is found by one walk from the root."""
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[item]), 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins, offsets


def pack_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = 1, length: int = 2048,
                   group_size: int = 8192, seed: int = 7) -> DataFrame:
    """Cut and pack the token ids of all documents into sequences of at most `length` ids.

    A document's ids are those of its whole text and `end_id`. A document longer than a sequence fills whole sequences
    first; what remains of it is packed with the remains of others by first-fit decreasing. That runs in groups of up
    to `group_size` documents, put together at random (by a hash, so a rerun gives the same groups).

    Returns a row for each piece: doc_id, start (ids of the document before it), length, doc_tokens (all ids of the
    document), sequence_id, offset (ids of the sequence before it) and ids (little-endian unsigned 32-bit).
    A null or empty text gives one piece with only `end_id`; repeated rows are packed as often as they come; an empty
    table gives no rows; a null doc_id is kept."""
    model = shared_file(docs.sparkSession, tokenizer or default_tokenizer())
    end = np.array([end_id], ID_TYPE).tobytes()
    full = length * ID_TYPE.itemsize

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequence, waiting = text_encoder(model.value), TaskContext.get().partitionId() << 40, []
        for doc_ids, texts in columns_of(batches):
            whole = []
            for doc_id, ids in zip(doc_ids.to_pylist(), encoder.encode(texts), strict=True):
                ids += end
                count, rest = len(ids) // ID_TYPE.itemsize, len(ids) % full
                for at in range(0, len(ids) - rest, full):
                    whole.append((doc_id, at // ID_TYPE.itemsize, length, count, sequence, 0, ids[at:at + full]))
                    sequence += 1
                if rest:
                    waiting.append((doc_id, count - rest // ID_TYPE.itemsize, rest // ID_TYPE.itemsize, count, ids[len(ids) - rest:]))
            yield _rows(whole)
            while len(waiting) >= group_size:
                packed, sequence = _packed(waiting[:group_size], length, sequence)
                waiting = waiting[group_size:]
                yield packed
        yield _packed(waiting, length, sequence)[0]

    spread = F.xxhash64(F.lit(seed), "doc_id", "text").alias("spread")
    groups = text_rows(docs).select("*", spread).repartition("spread").sortWithinPartitions("spread", "doc_id")
    return groups.select("doc_id", "text").mapInArrow(pack, PIECES_DDL)


def _packed(pieces: list[tuple], length: int, sequence: int) -> tuple[pa.RecordBatch, int]:
    """The pieces of one group with their places, and the next free sequence id."""
    bins, offsets = first_fit_decreasing(np.array([p[2] for p in pieces], np.int64), length)
    rows = [(*p[:4], sequence + b, o, p[4]) for p, b, o in zip(pieces, bins.tolist(), offsets.tolist(), strict=True)]
    return _rows(rows), sequence + int(bins.max(initial=-1)) + 1


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(PIECES)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, PIECES, strict=True)], schema=PIECES)
