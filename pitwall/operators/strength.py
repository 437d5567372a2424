"""How strong drivers are, from the orders in which they finished."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MEMORY = 12
MAX_STEPS = 500


def finishing_orders(results: DataFrame, races: DataFrame) -> DataFrame:
    """(series, race_id, drivers): who finished each race, first to last, ties by driver. Repeated results count once."""
    finished = results.where(F.col("finish_pos").isNotNull()).select("race_id", "driver", "finish_pos").distinct()
    order = F.array_sort(F.collect_list(F.struct("finish_pos", "driver")))
    return (finished.groupBy("race_id").agg(order.alias("finishers"))
            .join(races.select("race_id", "series"), "race_id").select("series", "race_id", F.col("finishers.driver").alias("drivers")))


def order_terms(logs: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """For one race with the log strengths of its drivers, first to last: the log chance of that order, its slope for
    each driver and how strongly it bends there."""
    own = np.exp(logs)
    left = np.cumsum(own[::-1])[::-1]  # of the driver and all who finished behind
    share = own * np.cumsum(1 / left)
    return float((logs - np.log(left)).sum()), 1 - share, share - own * own * np.cumsum(1 / left ** 2)


def driver_strength(results: DataFrame, races: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Per series and driver: races, strength (1 is the average on a log scale) and strength_rank.

    The chance that a driver is the next to finish is their strength among that of all who are still to come. Strengths
    make the orders of all races likeliest, less half the squared log of each, so drivers who never met share a scale
    through those who met both, and a driver with few races stays near 1.

    Spark adds up the slopes over all races at every step; only one number for each driver passes through the driver
    program, which takes quasi-Newton steps for all series at once, each with a history and step length of its own. As the
    penalty bends every direction by 1 at least, no log strength is further off than the length of the slope left over:
    ``tolerance`` bounds it."""
    spark = results.sparkSession
    orders = finishing_orders(results, races).checkpoint()
    known = orders.select("series", F.explode("drivers").alias("driver")).groupBy("series", "driver").agg(F.count(F.lit(1)).alias("races"))
    table = known.orderBy("series", "driver").toPandas()
    if table.empty:
        return known.select("*", F.lit(1.0).alias("strength"), F.lit(1).alias("strength_rank"))
    place = {key: i for i, key in enumerate(zip(table.series, table.driver, strict=True))}
    series = table.series.fillna("").factorize()[0]
    shared = spark.sparkContext.broadcast(place)
    numbered = orders.mapInArrow(lambda batches: _numbered(batches, shared.value), "places array<int>").checkpoint()
    shared.destroy()

    def total(values: np.ndarray) -> np.ndarray:
        """The sum over each driver's series, for every driver."""
        return np.bincount(series, values)[series]

    def measure(logs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sums = (numbered.mapInArrow(lambda batches: _slopes(batches, logs), "place int, chance double, slope double, bend double")
                .groupBy("place").agg(F.sum("chance"), F.sum("slope"), F.sum("bend")).toArrow())
        found = np.zeros((3, len(logs)))
        found[:, sums.column(0).to_numpy()] = [sums.column(k).to_numpy() for k in (1, 2, 3)]
        return total(found[0] - logs * logs / 2), found[1] - logs, found[2] + 1

    logs = np.zeros(len(table))
    value, slope, bend = measure(logs)
    step, history = np.ones(len(logs)), []
    for _ in range(MAX_STEPS):
        open_ = total(slope * slope) > tolerance ** 2
        if not open_.any():
            break
        way = np.where(open_, _direction(slope, bend, history, total), 0)
        tried = logs + step * way
        new_value, new_slope, new_bend = measure(tried)
        # Near the top gains drown in rounding; there a shorter slope tells.
        better = (new_value >= value + 1e-4 * step * total(slope * way)) | (total(new_slope ** 2) < total(slope ** 2) / 4)
        took = open_ & better
        history = [*history[1 - MEMORY:], (np.where(took, tried - logs, 0), np.where(took, slope - new_slope, 0))]
        logs, value = np.where(took, tried, logs), np.where(took, new_value, value)
        slope, bend = np.where(took, new_slope, slope), np.where(took, new_bend, bend)
        step = np.where(took, 1.0, step / 2)
    else:
        raise RuntimeError(f"driver strengths did not settle in {MAX_STEPS} steps")
    table["strength"] = np.exp(logs - total(logs) / total(np.ones(len(logs))))
    rank = F.row_number().over(Window.partitionBy("series").orderBy(F.desc("strength"), "driver"))
    return spark.createDataFrame(table, "series string, driver string, races long, strength double").withColumn("strength_rank", rank)


def _direction(slope: np.ndarray, bend: np.ndarray, history: list, total) -> np.ndarray:
    """The uphill step that the latest changes of place and slope suggest (limited-memory BFGS), by series."""
    way, used = slope.copy(), []
    for moved, fell in reversed(history):
        along = total(moved * fell)
        scale = np.divide(1.0, along, out=np.zeros_like(along), where=along > 0)
        part = scale * total(moved * way)
        way -= part * fell
        used.append((moved, fell, scale, part))
    way /= bend
    for moved, fell, scale, part in reversed(used):
        way += (part - scale * total(fell * way)) * moved
    return way


def _numbered(batches: Iterator[pa.RecordBatch], place: dict) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(batch.column("series").to_pylist(), batch.column("drivers").to_pylist(), strict=True)
        yield pa.record_batch([pa.array([[place[series, d] for d in drivers] for series, drivers in rows], pa.list_(pa.int32()))], names=["places"])


def _slopes(batches: Iterator[pa.RecordBatch], logs: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A task's sums for each driver it met. A race's log chance is counted with its winner."""
    sums, met = np.zeros((3, len(logs))), np.zeros(len(logs), bool)
    for batch in batches:
        for places in batch.column("places"):
            at = places.values.to_numpy()
            chance, slope, bend = order_terms(logs[at])
            sums[0, at[0]] += chance
            np.add.at(sums[1], at, slope)
            np.add.at(sums[2], at, bend)
            met[at] = True
    found = np.flatnonzero(met)
    yield pa.record_batch([pa.array(found, pa.int32()), *map(pa.array, sums[:, found])], names=["place", "chance", "slope", "bend"])
