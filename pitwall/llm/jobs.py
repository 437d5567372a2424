"""Runnable corpus jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.config import run_dir
from pitwall.llm import (
    bpe,
    embeddings,
    filter_audit,
    language_model,
    near_duplicates,
    packing,
    quality,
    quality_ranking,
    repeated_passages,
    secrets,
    token_alignment,
    token_files,
    toxicity,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in the packed training sequences, with a checksum of its ids."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    decoded = bpe.decode_documents(bpe.encode_documents(_table(spark, folder, "documents")))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids to Arrow files under the shared folder and return where each document stands there."""
    out = run_dir(spark, "token_files")
    token_files.write_token_files(_table(spark, folder, "documents"), out)
    return token_files.read_token_files(spark, out).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each general kind every document holds, and where all its secrets are."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    kinds = [rule.kind for rule in secrets.BASE_RULES]
    counts = [F.size(F.filter(F.col("spans.kind"), F.lit(kind).__eq__)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(secrets.span_digest(kinds=tuple(kinds)), 256).alias("base_sha256"),
                        secrets.span_digest().alias("spans"))


def trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that people have labelled as good."""
    return _table(spark, folder, "labels").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules count in every document, its likeness to trusted documents, and whether it is kept."""
    return quality.quality_report(_table(spark, folder, "documents"), trusted_ids(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "likeness")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's near-duplicate links and component; one vector of each component is kept."""
    links = embeddings.linked_vectors(_table(spark, folder, "embeddings"))
    return links.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability by word counts and by the language model."""
    return language_model.score_documents(_table(spark, folder, "documents"))


def toxic_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's expected severity of toxic language, by a model fitted on labelled documents."""
    docs = _table(spark, folder, "documents")
    return toxicity.score_severity(docs, toxicity.train_severity(docs, _table(spark, folder, "labels")))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's near-duplicate class and links; one document of each class is kept."""
    classes = near_duplicates.near_duplicate_classes(_table(spark, folder, "documents"))
    return classes.select("*", (F.col("doc_id") == F.col("class_id")).alias("kept"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document's bytes lies in 200-byte strings found elsewhere, and a digest of the rest."""
    left = repeated_passages.without_repeats(_table(spark, folder, "documents"))
    n_bytes, kept = F.octet_length("text").cast("long"), F.col("kept").cast("binary")
    return left.select(F.col("id").alias("doc_id"), n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2(kept, 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove in every language, at every step of every order they can run in."""
    return filter_audit.audit_filters(filter_audit.text_failures(_table(spark, folder, "documents"), _table(spark, folder, "labels")))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, and how common these correspondences are."""
    return token_alignment.align_documents(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learned from comparisons of labelled documents."""
    docs = _table(spark, folder, "documents")
    return quality_ranking.score_quality(docs, quality_ranking.learn_quality(docs, _table(spark, folder, "labels")))
