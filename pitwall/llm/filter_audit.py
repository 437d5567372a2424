"""What each text filter removes, and how that depends on the order in which the filters run."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.config import run_dir

# The filters in the order of their bits in a failure mask.
FILTERS = {
    "A": "fewer than 100 words",
    "B": "fewer than 80 different words in 100",
    "C": "more than 10 capitals A-Z in 100 characters",
    "D": "one of the symbols # $ % & * |",
    "E": "a copy of an earlier document",
}
BLANKS = r"[ \t-\r]+"
STEPS_DDL = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
             "good_lost long, toxic_lost long, shapley long")
Weight = tuple[int, ...]


class MaskDiagram:
    """A decision diagram over failure masks: a level for each filter, and below the last one how many documents have
    the mask that the path spells.

    A node is the pair of the nodes to go on to when its filter passes and when it fails; equal nodes of a level are
    one. Every node knows the summed weights below it."""

    def __init__(self, weights: dict[int, Weight], filters: int):
        self.order = list(range(filters))
        zero = (0,) * len(next(iter(weights.values())))
        leaves: dict[Weight, int] = {}
        below = [leaves.setdefault(weights.get(mask, zero), len(leaves)) for mask in range(1 << filters)]
        self.levels: list[list[tuple[int, int]]] = []
        self.sums = [list(leaves)]
        # From the last filter up, whose bit is the highest: masks that differ in it only share a node.
        for _ in range(filters):
            half = len(below) // 2
            nodes: dict[tuple[int, int], int] = {}
            below = [nodes.setdefault(pair, len(nodes)) for pair in zip(below[:half], below[half:], strict=True)]
            self.levels.insert(0, list(nodes))
            self.sums.insert(0, self._summed(list(nodes), self.sums[0]))

    @staticmethod
    def _summed(nodes: list[tuple[int, int]], below: list[Weight]) -> list[Weight]:
        return [tuple(a + b for a, b in zip(below[p], below[f], strict=True)) for p, f in nodes]

    def swap(self, level: int) -> None:
        """Let a filter and the next one change places. Only these two levels change: every node of the upper one
        still stands for the same documents, so nothing above needs to know."""
        lower, nodes = self.levels[level + 1], {}
        self.levels[level] = [tuple(nodes.setdefault((lower[p][k], lower[f][k]), len(nodes)) for k in (0, 1))
                              for p, f in self.levels[level]]
        self.levels[level + 1] = list(nodes)
        self.sums[level + 1] = self._summed(self.levels[level + 1], self.sums[level + 2])
        self.order[level:level + 2] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[int, Weight, Weight]]:
        """Along the path on which everything passes: the filter, what it keeps and what it removes."""
        node = 0
        for level, name in enumerate(self.order):
            passed, failed = self.levels[level][node]
            yield name, self.sums[level + 1][passed], self.sums[level + 1][failed]
            node = passed


def neighbour_swaps(count: int) -> list[int]:
    """Places at which to swap neighbours, one after another, to see every order of `count` things once."""
    if count < 2:
        return []
    found: list[int] = []
    # The last thing walks through all places; between two walks the others take their next order.
    for k, inner in enumerate([*neighbour_swaps(count - 1), None]):
        found += range(count - 1) if k % 2 else range(count - 2, -1, -1)
        if inner is not None:
            found.append(inner + (k + 1) % 2)
    return found


def order_steps(weights: dict[int, Weight], names: str) -> list[tuple]:
    """(order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley) for each order of the
    filters `names` and each step, from how many documents have each failure mask: all, good and toxic ones."""
    diagram, orders = MaskDiagram(weights, len(names)), []
    for place in [None, *neighbour_swaps(len(names))]:
        if place is not None:
            diagram.swap(place)
        orders.append(list(diagram.steps()))
    fails, alone, total = {}, {}, dict.fromkeys(range(len(names)), 0)
    for steps in orders:
        fails[steps[0][0]] = steps[0][2][0]  # the first filter removes all that fail it,
        alone[steps[-1][0]] = steps[-1][2][0]  # and the last one those that fail no other
        for name, _, removed in steps:
            total[name] += removed[0]
    return [("".join(names[s[0]] for s in steps), k, kept[0], removed[0], fails[name] - removed[0], alone[name], removed[1], removed[2], total[name])
            for steps in orders for k, (name, kept, removed) in enumerate(steps, 1)]


def text_failures(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """(part, mask, n, good, toxic): how many documents of each part fail exactly the filters whose bits are set in
    mask, and how many of these are labelled as good and as toxic.

    A copy is a document whose whole text equals that of a smaller doc_id, in any part. The first of all equal texts is
    found by one aggregation over 128-bit hashes, so a text with very many copies burdens no task.

    Null texts are empty; a null part is the empty string. A document without id comes after all others; of rows that
    share text and id, one is the first. A document labelled twice is good or toxic if either label says so."""
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, BLANKS), "")
    count = F.size(words)
    failed = [count < 100, F.size(F.array_distinct(words)) * 100 < count * 80,
              F.regexp_count(text, F.lit("[A-Z]")).cast("long") * 100 > F.length(text).cast("long") * 10, text.rlike("[#$%&*|]")]
    mask = sum((f.cast("int") * (1 << bit) for bit, f in enumerate(failed)), F.lit(0))
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.coalesce(docs[part].cast("string"), F.lit("")).alias("part"),
                       mask.alias("mask"), F.xxhash64(text).alias("text_key"), F.xxhash64(F.lit(1), text).alias("text_key2"))
    marks = labels.groupBy(labels["doc_id"].cast("long").alias("labelled")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    none = F.lit(0).cast("long")
    marked = rows.join(marks, F.col("doc_id") == F.col("labelled"), "left").select(
        *rows.columns, F.coalesce("good", none).alias("good"), F.coalesce("toxic", none).alias("toxic"))
    out = run_dir(docs.sparkSession, "filter_audit")
    marked.write.parquet(f"{out}/documents")  # a few numbers for each document, read twice below
    marked = docs.sparkSession.read.parquet(f"{out}/documents")
    first = marked.groupBy("text_key", "text_key2").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", "part", "mask", "good", "toxic")).alias("first")).select("first.*")
    # Count every document as a copy, then move the first of each text to the mask without that bit.
    copy = 1 << len(failed)
    fields = ["part", "good", "toxic"]
    moves = [marked.select(*fields, (F.col("mask") + copy).alias("mask"), F.lit(1).alias("n")),
             first.select(*fields, (F.col("mask") + copy).alias("mask"), F.lit(-1).alias("n")),
             first.select(*fields, "mask", F.lit(1).alias("n"))]
    return moves[0].union(moves[1]).union(moves[2]).groupBy("part", "mask").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def audit_filters(masks: DataFrame, names: str = "".join(FILTERS)) -> DataFrame:
    """What every filter does at every step of every order, for each part of `masks` (see text_failures).

    Columns: part, filter_order, step (1 for the first filter), kept (documents left after it), removed (by it),
    redundant (fail it but went earlier), unique_fails (fail it alone), good_lost and toxic_lost (removed here though
    labelled as good, or as toxic) and shapley (removed by the filter in all orders together).
    A part has at most two to the power of the number of filters masks; its diagram is one small task's work. A table
    without documents gives no rows."""

    def audit(key: tuple, group: pa.Table) -> pa.Table:
        weights = {r["mask"]: (r["n"], r["good"], r["toxic"]) for r in group.to_pylist()}
        columns = list(zip(*order_steps(weights, names), strict=True))
        part = pa.array([key[0].as_py()] * len(columns[0]), pa.string())
        types = [pa.string(), pa.int32(), *[pa.int64()] * 7]
        return pa.table([part, *[pa.array(c, t) for c, t in zip(columns, types, strict=True)]],
                        names=[f.split(" ")[0] for f in STEPS_DDL.split(", ")])

    return masks.groupBy("part").applyInArrow(audit, STEPS_DDL)
