"""Token ids as Arrow files of equal-length sequences, for zero-copy random access."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.text_rows import bound_batches, columns_of, text_rows
from pitwall.llm.token_ids import ID_TYPE, default_tokenizer, shared_file, text_encoder

ROWS_PER_BATCH = 512


def file_schema(length: int, vocabulary: int) -> pa.Schema:
    """A row is a sequence. mask: a token, not padding. ends: the last token of a document. doc_ids: whose end it holds."""
    id_type = pa.uint16() if vocabulary <= 1 << 16 else pa.uint32()
    return pa.schema([("ids", pa.list_(id_type, length)), ("mask", pa.list_(pa.bool_(), length)),
                      ("ends", pa.list_(pa.bool_(), length)), ("doc_ids", pa.list_(pa.int64()))])


class SequenceWriter:
    """Writes one file. Every record batch but the last holds ROWS_PER_BATCH sequences, so sequence i is row
    i % ROWS_PER_BATCH of batch i // ROWS_PER_BATCH."""

    def __init__(self, sink, length: int, vocabulary: int):
        self.length, self.schema = length, file_schema(length, vocabulary)
        self.file = pa.ipc.new_file(sink, self.schema)
        self.ids, self.doc_ids, self.sizes, self.waiting = [], [], [], 0
        self.documents = self.tokens = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        size = len(ids) // ID_TYPE.itemsize
        self.ids.append(ids)
        self.doc_ids.append(doc_id)
        self.sizes.append(size)
        self.waiting += size
        self.documents += 1
        self.tokens += size
        if self.waiting >= ROWS_PER_BATCH * self.length:
            self._write(self.waiting // (ROWS_PER_BATCH * self.length) * ROWS_PER_BATCH)

    def _write(self, rows: int) -> None:
        """The first `rows` sequences that wait; the last of them may need padding."""
        room = rows * self.length
        ids, last = np.frombuffer(b"".join(self.ids), ID_TYPE), np.cumsum(self.sizes, dtype=np.int64) - 1
        used, done = min(room, len(ids)), int(np.searchsorted(last, room))
        flat = np.zeros((3, room), np.uint32)
        flat[0, :used], flat[1, :used], flat[2, last[:done]] = ids[:used], 1, 1
        in_row = np.searchsorted(last[:done], np.arange(rows + 1) * self.length).astype(np.int32)
        types = [f.type for f in self.schema]
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x.astype(t.value_type.to_pandas_dtype())), type=t)
                   for x, t in zip(flat, types, strict=False)]
        columns.append(pa.ListArray.from_arrays(pa.array(in_row), pa.array(self.doc_ids[:done], pa.int64())))
        batch = pa.record_batch(columns, schema=self.schema)
        for at in range(0, rows, ROWS_PER_BATCH):
            self.file.write_batch(batch.slice(at, ROWS_PER_BATCH))
        self.ids, self.doc_ids = [ids[used:].tobytes()], self.doc_ids[done:]
        self.waiting = len(ids) - used
        self.sizes = np.diff(last[done:] + 1 - used, prepend=0).tolist()

    def close(self) -> None:
        if self.waiting:
            self._write(-(-self.waiting // self.length))
        self.file.close()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = 2,
                      length: int = 2048) -> DataFrame:
    """Write the ids of all documents, each closed by `end_id`, as sequences of `length` ids in ascending doc_id order.

    `folder` is a path or URI that all executors reach. Each task writes the documents of one doc_id range to a file
    of its own name; only files listed in the table <folder>/files count, so a task that ran twice does no harm.
    That table is returned: part (order of the files), path, documents, tokens.
    A null or empty text has only `end_id`; a null doc_id comes first; repeated rows are all written; an empty table
    gives no files."""
    spark = docs.sparkSession
    model = shared_file(spark, tokenizer or default_tokenizer())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, end = None, np.array([end_id], ID_TYPE).tobytes()
        for doc_ids, texts in columns_of(batches):
            encoder = text_encoder(model.value)
            if writer is None:
                files, root = FileSystem.from_uri(folder)
                files.create_dir(f"{root}/sequences", recursive=True)
                part = TaskContext.get().partitionId()
                name = f"sequences/{part:06d}-{uuid.uuid4().hex}.arrow"
                sink = files.open_output_stream(f"{root}/{name}")
                writer = SequenceWriter(sink, length, max(end_id + 1, encoder.tokenizer.get_vocab_size()))
            for doc_id, ids in zip(doc_ids.to_pylist(), encoder.encode(texts), strict=True):
                writer.add(doc_id, ids + end)
        if writer is not None:
            writer.close()
            sink.close()
            yield pa.record_batch([[part], [name], [writer.documents], [writer.tokens]],
                                  names=["part", "path", "documents", "tokens"])

    tie = F.xxhash64("text").alias("tie")
    in_order = text_rows(docs).select("*", tie).repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    files = in_order.select("doc_id", "text").mapInArrow(write, "part long, path string, documents long, tokens long")
    files.write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in the files of `folder`: doc_id, start (ids of all documents before it) and ids (little-endian
    unsigned 32-bit). The driver sees one row a file."""
    bound_batches(spark)
    listed, start = [], 0
    for row in spark.read.parquet(f"{folder}/files").orderBy("part").collect():
        listed.append((row.path, start))
        start += row.tokens

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with files.open_input_file(f"{root}/{row['path']}") as source:
                    yield from _documents(pa.ipc.open_file(source), row["start"])

    return spark.createDataFrame(listed, "path string, start long").mapInArrow(read, "doc_id long, start long, ids binary")


def _documents(file: pa.ipc.RecordBatchFileReader, start: int) -> Iterator[pa.RecordBatch]:
    """The documents of one file; one may run over several batches."""
    open_part: list[bytes] = []
    for i in range(file.num_record_batches):
        batch = file.get_batch(i)
        flat = [batch.column(k).flatten().to_numpy(zero_copy_only=False) for k in ("ids", "mask", "ends")]
        raw = flat[0][:int(flat[1].sum())].astype(ID_TYPE).tobytes()
        found, at = [], 0
        for end in ((np.flatnonzero(flat[2]) + 1) * ID_TYPE.itemsize).tolist():
            found.append(b"".join([*open_part, raw[at:end]]))
            open_part, at = [], end
        open_part.append(raw[at:])
        sizes = np.array([len(x) // ID_TYPE.itemsize for x in found], np.int64)
        starts = start + np.cumsum(sizes) - sizes
        start += int(sizes.sum())
        yield pa.record_batch([batch.column("doc_ids").flatten(), pa.array(starts), pa.array(found, pa.binary())],
                              names=["doc_id", "start", "ids"])
