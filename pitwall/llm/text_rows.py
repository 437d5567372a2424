"""What the corpus operators share: their view of a document table and the size of the batches that Python tasks get."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows and bytes of a batch handed to a Python task, so that a run of very long texts stays small in memory.
BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20),
}


def bound_batches(spark: SparkSession) -> None:
    """Bound the Arrow batches of this session's Python tasks."""
    for key, value in BATCH_SETTINGS.items():
        spark.conf.set(key, value)


def text_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only (doc_id long, text string) of a document table; a null text becomes an empty one.

    Other columns are left behind, whatever their names, so none can clash with an operator's own."""
    bound_batches(docs.sparkSession)
    return docs.select(docs[id_col].cast("long").alias("doc_id"),
                       F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"))


def columns_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    """The ids and texts of each batch that has rows."""
    for batch in batches:
        if batch.num_rows:
            yield batch.column("doc_id"), batch.column("text")


def texts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """The ids (as Arrow) and texts (as Python strings) of each batch that has rows."""
    for doc_ids, texts in columns_of(batches):
        yield doc_ids, texts.to_pylist()
