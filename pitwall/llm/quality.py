"""Choosing documents by text rules and by their likeness to trusted documents, in built-in Spark functions only."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[ \t-\r]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
TRUSTED_ROWS = 50_000
BUCKETS = 1 << 14
PRIOR = 20.0


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, BLANKS), "")


def _pairs(values: Column, use: Callable[[Column, Column], Column]) -> Column:
    """use(a, b) for every two neighbours of an array."""
    most = F.greatest(F.size(values) - 1, F.lit(0))
    return F.zip_with(F.slice(values, F.lit(1), most), F.slice(values, F.lit(2), most), use)


def _repeated_words(hashes: Column) -> Column:
    """Words that lie in a window of five words found twice or more in the text."""
    last = F.size(hashes) - WINDOW
    windows = F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))).otherwise(F.array().cast("array<long>"))

    def covered(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        equal = _with(placed, lambda p: _pairs(p, lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"]))
                                               .otherwise(F.array().cast("array<int>"))))
        starts = F.sort_array(F.array_distinct(F.flatten(equal)))
        return _with(starts, lambda s: F.aggregate(_pairs(s, lambda a, b: F.least(b - a, F.lit(WINDOW))), F.lit(WINDOW),
                                                   lambda total, step: total + step))

    return _with(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0)).cast("long")


def _buckets(hashes: Column, buckets: int) -> Column:
    """The hashed words and word pairs of a text."""
    return F.concat(F.transform(hashes, lambda h: F.pmod(h, F.lit(buckets)).cast("int")),
                    _pairs(hashes, lambda a, b: F.pmod(F.xxhash64(a, b), F.lit(buckets)).cast("int")))


def _hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def likeness_weights(docs: DataFrame, trusted_ids: DataFrame, buckets: int = BUCKETS,
                     trusted_rows: int = TRUSTED_ROWS) -> np.ndarray:
    """log(p_trusted / p_raw) of each bucket of hashed words and word pairs.

    Both counts get PRIOR more, the trusted count being compared with the one that the raw share lets expect. So a
    bucket seen too seldom to tell stays near 0, and few trusted documents don't count against texts unlike them.

    The raw counts cover every document. The trusted ones cover at most `trusted_rows` of the ids given (column
    doc_id), those with the smallest hashes, so their list has a fixed bound and can be broadcast."""
    chosen = (trusted_ids.select(F.col("doc_id").cast("long").alias("trusted_id")).dropna().distinct()
              .orderBy(F.xxhash64("trusted_id"), "trusted_id").limit(trusted_rows))
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    marked = rows.join(F.broadcast(chosen), F.col("doc_id") == F.col("trusted_id"), "left")
    found = marked.select(F.col("trusted_id").isNotNull().cast("long").alias("trusted"),
                          F.explode(_with(_hashes(_words(F.col("text"))), lambda h: _buckets(h, buckets))).alias("bucket"))
    trusted, raw = np.zeros(buckets), np.zeros(buckets)
    for row in found.groupBy("bucket").agg(F.count("*").alias("raw"), F.sum("trusted").alias("trusted")).collect():
        trusted[row.bucket], raw[row.bucket] = row.trusted, row.raw
    expected = raw * (trusted.sum() / max(raw.sum(), 1))
    return np.log((trusted + PRIOR) / (expected + PRIOR))


def quality_measures(text: Column, weights: np.ndarray, least_likeness: float = -0.06) -> Column:
    """A struct with what the rules count in a text, its likeness and the verdict.

    Words are runs of characters other than the blank and the controls 9 to 13. n_dup_lines counts lines with a word
    that equal an earlier line; n_repeat_words the words in five-word windows found twice or more. base_failed: under
    ten words, or over a fifth of them repeated. likeness: mean log-likelihood ratio of the text's hashed words and word
    pairs between trusted and all documents. kept: not base_failed, and likeness at least `least_likeness`.
    A null or empty text has no words and is not kept."""
    plain = F.coalesce(text.cast("string"), F.lit(""))
    table = F.lit(weights)

    def measured(words: Column, hashes: Column) -> Column:
        lines = F.filter(F.split(plain, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
        likeness = _with(_buckets(hashes, len(weights)), lambda b: F.aggregate(
            b, F.lit(0.0), lambda total, x: total + F.get(table, x)) / F.greatest(F.size(b), F.lit(1)))
        return F.struct(F.size(words).cast("long").alias("n_words"),
                        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                        F.regexp_count(plain, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                        _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                        _repeated_words(hashes).alias("n_repeat_words"), likeness.alias("likeness"))

    def judged(m: Column) -> Column:
        failed = (m["n_words"] < 10) | (m["n_repeat_words"] * 100 > m["n_words"] * 20)
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "likeness"]
        return F.struct(*[m[n].alias(n) for n in names], failed.alias("base_failed"),
                        (~failed & (m["likeness"] >= least_likeness)).alias("kept"))

    return _with(_with(_words(plain), lambda w: _with(_hashes(w), lambda h: measured(w, h))), judged)


def quality_report(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """doc_id and the quality measures of every document. Repeated rows stay; an empty table gives no rows."""
    weights = likeness_weights(docs, trusted_ids)
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"),
                       quality_measures(docs["text"], weights).alias("measures")).select("doc_id", "measures.*")


def keep_good(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """The rows of `docs`, with all their columns, that the rules and the likeness to trusted documents keep."""
    return docs.where(quality_measures(docs["text"], likeness_weights(docs, trusted_ids))["kept"])
