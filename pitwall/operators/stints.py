"""Tyre stints: the laps between two pit stops, how tyres wear over them and where a driver's pace changes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import ms_to_s, safe_div

RUN = ["race_id", "driver", "stint_no", "compound"]


def with_stints(laps: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Add ``stint_no`` (1 before the first stop) and ``tyre_age``, the laps since the last stop or the start.

    A driver's stops in one race are a short list, joined to the driver's laps. Repeated stops count once."""
    stops = pit_stops.groupBy("race_id", "driver").agg(F.collect_set("in_lap").alias("stops"))
    before = F.filter(F.coalesce("stops", F.array().cast("array<int>")), lambda lap: lap < F.col("lap_number"))
    return (laps.join(stops, ["race_id", "driver"], "left").withColumn("before", before)
            .withColumn("stint_no", F.size("before") + 1)
            .withColumn("tyre_age", F.col("lap_number") - F.coalesce(F.array_max("before"), F.lit(0)))
            .drop("stops", "before"))


def timed_runs(current: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Accurate race laps after lap 1 with a time and a compound, with their stint and tyre age. The laps of one race,
    driver, stint and compound are a run."""
    used = current.where((F.col("session") == "R") & (F.col("lap_number") > 1) & F.coalesce("is_accurate", F.lit(False))
                         & F.col("lap_ms").isNotNull() & F.col("compound").isNotNull())
    return with_stints(used.select("race_id", "driver", "compound", "lap_id", "lap_number", "lap_ms"), pit_stops)


def tyre_wear(current: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Per race and compound: laps, runs and the seconds a lap gets slower with each lap of tyre age.

    The slope is the least-squares one over all runs after taking each run's mean off its ages and times, so it does
    not matter who drives. It comes from each run's sums, which Spark adds up before the shuffle."""
    age, ms = F.col("tyre_age").cast("long"), F.col("lap_ms")
    n, x, y, xy, xx = (F.col(c) for c in ("n", "x", "y", "xy", "xx"))
    runs = timed_runs(current, pit_stops).groupBy(*RUN).agg(
        F.count(F.lit(1)).alias("n"), F.sum(age).alias("x"), F.sum(ms).alias("y"), F.sum(age * ms).alias("xy"), F.sum(age * age).alias("xx"))
    # Whole numbers up to the division: a run with one age adds exactly 0.
    return (runs.groupBy("race_id", "compound").agg(
        F.sum("n").alias("laps"), F.count(F.lit(1)).alias("runs"),
        F.sum((n * xy - x * y) / n).alias("together"), F.sum((n * xx - x * x) / n).alias("spread"))
        .select("race_id", "compound", "laps", "runs", ms_to_s(safe_div("together", "spread")).alias("wear_s_per_lap")))


def steady_stretches(times: np.ndarray, penalty: float) -> list[int]:
    """Where to end each stretch of a run so that the squared distances of the times to their stretch's mean and
    ``penalty`` for every stretch add up to the least. Of equal sums the fewest stretches win, then the earliest cuts.

    The best way to cut up the end of a run is found from the last lap backwards."""
    n = len(times)
    off = times - times[0]
    one, two = np.append(0.0, np.cumsum(off)), np.append(0.0, np.cumsum(off * off))
    total, count, end = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for i in range(n - 1, -1, -1):
        ends = np.arange(i + 1, n + 1)
        sums = two[ends] - two[i] - (one[ends] - one[i]) ** 2 / (ends - i) + penalty + total[ends]
        least = np.flatnonzero(sums <= sums.min() + 1e-9 * max(1.0, abs(sums.min())))
        best = least[np.argmin(count[ends[least]])]
        total[i], count[i], end[i] = sums[best], count[ends[best]] + 1, ends[best]
    cuts = [int(end[0])]
    while cuts[-1] < n:
        cuts.append(int(end[cuts[-1]]))
    return cuts


def pace_breaks(current: DataFrame, pit_stops: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Each run cut into stretches of steady pace, with the change from one stretch to the next.

    ``penalty`` is in square seconds: how much closer the times have to lie to their means for one more stretch. A run
    is one row with its laps as a list, at most a race long, so tasks hold a few runs at a time."""
    lap = F.struct("lap_number", "lap_id", "lap_ms")
    runs = timed_runs(current, pit_stops).groupBy(*RUN).agg(F.sort_array(F.collect_list(lap)).alias("laps"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            laps = batch.column("laps")
            ms, sizes = laps.flatten().field("lap_ms").to_numpy(), laps.value_lengths().to_numpy()
            # Square milliseconds keep the sums of squares whole numbers.
            ends = [steady_stretches(own.astype(float), penalty * 1e6) for own in np.split(ms, np.cumsum(sizes)[:-1])] if len(sizes) else []
            yield pa.record_batch([*batch.columns, pa.array(ends, pa.list_(pa.int32()))], names=[*batch.schema.names, "ends"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in runs.schema)
    stretches = runs.mapInArrow(cut, f"{fields}, ends array<int>").select(
        *RUN, "laps", F.posexplode("ends").alias("pos", "end"), F.col("ends"))
    start = F.when(F.col("pos") > 0, F.get("ends", F.col("pos") - 1)).otherwise(0)

    def mean_of(first, last):
        own = F.slice("laps", first + 1, last - first)
        return F.aggregate(own, F.lit(0).cast("long"), lambda total, x: total + x["lap_ms"]) / (last - first) / 1000

    before = F.when(F.col("pos") > 1, F.get("ends", F.col("pos") - 2)).otherwise(0)
    return stretches.withColumn("start", start).select(
        *RUN, (F.col("pos") + 1).alias("stretch_no"), F.get("laps", F.col("start"))["lap_number"].alias("first_lap"),
        F.get("laps", F.col("end") - 1)["lap_number"].alias("last_lap"), (F.col("end") - F.col("start")).cast("long").alias("laps"),
        mean_of(F.col("start"), F.col("end")).alias("mean_s"),
        F.when(F.col("pos") > 0, mean_of(F.col("start"), F.col("end")) - mean_of(before, F.col("start"))).alias("change_s"))
