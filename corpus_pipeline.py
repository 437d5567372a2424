"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and gets what the stage before it kept. All but the last return the columns of
`documents`. `folder` holds the other tables that a stage may need, such as the labels.

In every stage null texts count as empty, texts are read whole however long, further columns stay as they are, and an
empty table gives an empty one. Repeated rows are documents of their own until near duplicates are removed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.config import run_dir
from pitwall.llm import jobs, near_duplicates, packing, quality, repeated_passages, secrets


def _with_length(docs: DataFrame) -> DataFrame:
    """n_chars brought up to date after a change of the texts."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.keep_good(docs, jobs.trusted_ids(spark, folder))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return near_duplicates.keep_one_of_each(docs)


def drop_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document without the passages that occur more than once."""
    return _with_length(repeated_passages.drop_repeats(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document with its credentials masked."""
    return _with_length(secrets.mask_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids, packed into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", drop_repeats),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of `folder`. Each stage's result is a table in the shared folder, so a lost
    executor costs no more than the stage that runs."""
    out = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
