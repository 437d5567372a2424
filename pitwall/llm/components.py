"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.config import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): for each node of the links (columns a, b), the smallest node it can be reached from.

    Every round hangs each node's neighbours on the smallest node near it, first the larger neighbours, then the
    smaller ones, until only stars are left. That takes about as many rounds as the logarithm of the longest chain.
    A round's links are checkpointed in the shared folder; only their count and checksum reach the driver.
    Nodes without a link to another node are left out, and so are null ones."""
    shared_dir(links.sparkSession)
    edges = (links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
             .distinct().checkpoint())
    state = _checksum(edges)
    while True:
        both = edges.union(edges.select("near", "node"))
        smallest = both.groupBy("node").agg(F.min("near").alias("best")).select(
            F.col("node").alias("at"), F.least("node", "best").alias("best"))
        hung = (both.where("near > node").join(smallest, F.col("node") == F.col("at"))
                .select(F.col("near").alias("node"), F.col("best").alias("near")).distinct())
        lowest = hung.groupBy("node").agg(F.min("near").alias("best")).withColumnRenamed("node", "at")
        moved = hung.join(lowest, F.col("node") == F.col("at"))
        edges = (moved.where("near != best").select(F.col("near").alias("node"), F.col("best").alias("near"))
                 .union(lowest.select("at", "best")).distinct().checkpoint())
        before, state = state, _checksum(edges)
        if state == before:
            return edges.select("node", F.col("near").alias("component")).union(
                edges.select("near", "near").distinct())


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first())
