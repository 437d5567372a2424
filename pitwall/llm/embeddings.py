"""Near-duplicate embeddings through a pivot-permutation index."""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.config import run_dir
from pitwall.llm.components import connected_components
from pitwall.llm.text_rows import bound_batches

BLOCK = 1024
LEAST_PIVOTS, MOST_PIVOTS = 256, 2048


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, no null or non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def nearest_pivots(rows: np.ndarray, pivots: np.ndarray, count: int) -> np.ndarray:
    """For each row the numbers of its nearest pivots, nearest first."""
    return np.argsort(-(rows @ pivots.T), axis=1, kind="stable")[:, :count]


def block_pairs(rows: DataFrame, sizes: DataFrame, keys: list[str], spread: Column, block: int) -> DataFrame:
    """Send each row of a group to the tasks that compare it with the rest of the group, in blocks.

    sizes has the columns `keys` and rows, the size of each group.
    A group of up to `block` rows is one task (first = second = 0). A larger one is cut into blocks by hash, and every
    pair of blocks is a task of its own, so no task holds more than about two blocks and no pair is left out.
    Adds the columns own (the row's block), first and second."""
    placed = rows.join(sizes.select(*keys, F.ceil(F.col("rows") / block).alias("blocks")), keys).withColumn("own", F.pmod(spread, F.col("blocks")))
    others = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return others.select("*", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second")).drop("other", "blocks")


def smallest_reachable(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row of a square Boolean matrix the smallest id among the rows that its links lead to."""
    best = ids.copy()
    a, b = np.nonzero(linked)
    while True:
        before = best.copy()
        np.minimum.at(best, a, before[b])
        if (best == before).all():
            return best


def pivots_for(rows: int) -> int:
    """Reference vectors for a table: four times the root of its size, within the bounds that a task can hold. So lists
    get longer more slowly than the table grows. Beyond the upper bound they grow with it and are compared in blocks."""
    return min(MOST_PIVOTS, max(LEAST_PIVOTS, 4 * isqrt(rows)))


def linked_vectors(vectors: DataFrame, threshold: float = 0.98, pivots: int | None = None, prefix: int = 12,
                   shared: int = 3) -> DataFrame:
    """(vec_id, n_links, component_id) of every row of `vectors` (vec_id, label, embedding).

    Two vectors link if their labels are equal and not null and their cosine is at least `threshold`. A vector is
    described by its `prefix` nearest of `pivots` reference vectors (those with the smallest hashes of vec_id; by
    default as many as pivots_for says). Inverted lists hold the vectors of each label and pivot. Pairs that share at
    least `shared` pivots are verified in double precision, once each, in the list of the first pivot they share.
    Exact copies are compared as one and count as links of each other.

    Vectors that are null, zero or hold null or non-finite components, or have no label, link with nothing: n_links 0,
    component_id their own vec_id. Rows that share a vec_id but differ in their vectors don't link with each other.
    component_id is the smallest vec_id reachable by links."""
    spark = vectors.sparkSession
    bound_batches(spark)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label"), F.col("embedding").cast("array<double>"))
    can_link = usable(F.col("embedding")) & F.col("label").isNotNull()
    # 128 bits stand for label and vector; adding 0.0 makes the two zeros one.
    clean = F.transform("embedding", lambda x: x + F.lit(0.0))
    keyed = rows.where(can_link).select("vec_id", "label", "embedding", F.xxhash64("label", clean).alias("key"),
                                        F.xxhash64(F.lit(1), "label", clean).alias("key2"))
    out = run_dir(spark, "embeddings")
    keyed.groupBy("key", "key2").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("label").alias("label"),
                                     F.first("embedding").alias("embedding")).write.parquet(f"{out}/distinct")
    distinct = spark.read.parquet(f"{out}/distinct").withColumn("width", F.size("embedding"))
    pivots, chosen = pivots or pivots_for(distinct.count()), {}
    for row in distinct.select("width", "embedding", "vec_id").orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect():
        chosen.setdefault(row.width, []).append(row.embedding)
    points = {w: unit_rows(pa.array(v)) for w, v in chosen.items()}

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for width in np.unique(widths).tolist():
                part = batch.filter(pa.array(widths == width))
                own = points.get(width)
                near = (nearest_pivots(unit_rows(part.column("embedding")), own, prefix) if own is not None
                        else np.zeros((part.num_rows, 1), np.int64))
                yield pa.record_batch([*part.columns, pa.array(near.tolist(), pa.list_(pa.int32()))],
                                      names=[*part.schema.names, "near"])

    fields = distinct.select("vec_id", "copies", "label", "width", "embedding")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields.schema) + ", near array<int>"
    lists = fields.mapInArrow(describe, schema).withColumn("pivot", F.explode("near"))
    keys = ["label", "width", "pivot"]
    tasks = block_pairs(lists, lists.groupBy(*keys).agg(F.count("*").alias("rows")), keys, F.xxhash64("vec_id"), BLOCK)

    def verify(key: tuple, group: pa.Table) -> pa.Table:
        pivot, first, second = (k.as_py() for k in key[2:])
        ids, copies = (group.column(c).to_numpy() for c in ("vec_id", "copies"))
        own = group.column("own").to_numpy()
        x = unit_rows(group.column("embedding").combine_chunks())
        near = np.array(group.column("near").to_pylist())
        holds = np.zeros((len(ids), max(pivots, 1)), np.float32)
        np.put_along_axis(holds, near, 1, axis=1)
        linked = (holds @ holds.T >= min(shared, near.shape[1])) & (holds[:, :pivot] @ holds[:, :pivot].T == 0)
        linked &= (x @ x.T >= threshold) & (ids[:, None] != ids)
        if first != second:
            linked &= own[:, None] != own
        found = linked.any(axis=1)
        return pa.table({"vec_id": ids[found], "links": (linked @ copies)[found],
                         "near_id": smallest_reachable(linked, ids)[found]})

    tasks.groupBy("label", "width", "pivot", "first", "second").applyInArrow(
        verify, "vec_id long, links long, near_id long").write.parquet(f"{out}/links")
    links = spark.read.parquet(f"{out}/links")
    groups = connected_components(links.select(F.col("vec_id").alias("a"), F.col("near_id").alias("b")))
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    classes = (spark.read.parquet(f"{out}/distinct").select("key", "key2", "copies", "vec_id")
               .join(counts, "vec_id", "left").join(groups, F.col("vec_id") == F.col("node"), "left")
               .select("key", "key2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "vec_id").alias("component_id")))
    alone = rows.where(~can_link).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return keyed.select("vec_id", "key", "key2").join(classes, ["key", "key2"]).select("vec_id", "n_links", "component_id").union(alone)
