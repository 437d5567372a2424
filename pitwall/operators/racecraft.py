"""Cars against each other on track: gaps, traffic, places lost in the pits and cars that fall silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import ms_to_s
from pitwall.operators.clean_air import candidate_laps, modal_compound


def race_gaps(current: DataFrame) -> DataFrame:
    """For every race lap with an end time: the order at the end of that lap number and the gaps to the first car and
    to the one ahead. Cars are compared after equal distance, so a lapped car can be over a lap time behind."""
    same_lap = Window.partitionBy("race_id", "lap_number").orderBy("lap_end_ms", "driver", "lap_id")
    end = F.col("lap_end_ms")
    return (current.where((F.col("session") == "R") & end.isNotNull())
            .select("race_id", "lap_id", "driver", "lap_number", F.row_number().over(same_lap).alias("order_pos"),
                    ms_to_s(end - F.first("lap_end_ms").over(same_lap)).alias("gap_leader_s"),
                    ms_to_s(end - F.lag("lap_end_ms").over(same_lap)).alias("gap_ahead_s")))


def dirty_air_cost(current: DataFrame, gap_s: float = 2.0, modes: DataFrame | None = None) -> DataFrame:
    """Per race and driver: laps begun in traffic and in the clear, their mean times and the difference.

    A lap is in traffic if another driver began any race lap up to ``gap_s`` seconds before it. Laps judged are the
    candidates for clean-air pace whose beginning (end time less lap time) is known.

    A race is cut into time cells as long as the gap. Every lap also counts in the next cell, so what came up to one gap
    earlier is at hand there, and no task holds a whole race."""
    gap = int(gap_s * 1000)
    race = current.where((F.col("session") == "R") & F.col("lap_ms").isNotNull() & F.col("lap_end_ms").isNotNull())
    begun = race.withColumn("begin_ms", F.col("lap_end_ms") - F.col("lap_ms"))
    judged = candidate_laps(begun, modal_compound(current) if modes is None else modes).select(F.col("lap_id").alias("judged_id"))
    cell = F.floor(F.col("begin_ms") / gap)
    spread = begun.select("race_id", "lap_id", "driver", "lap_ms", "begin_ms", cell.alias("home"),
                          F.explode(F.array(cell, cell + 1)).alias("cell"))
    ahead = Window.partitionBy("race_id", "cell").orderBy("begin_ms").rangeBetween(-gap, -1)
    # Another driver is among those ahead if the first or the last of their codes is not one's own.
    others = F.coalesce((F.min("driver").over(ahead) != F.col("driver")) | (F.max("driver").over(ahead) != F.col("driver")), F.lit(False))
    laps = (spread.withColumn("traffic", others).where("cell = home")
            .join(judged, F.col("lap_id") == F.col("judged_id"), "left_semi"))
    in_traffic, clear = F.when(F.col("traffic"), F.col("lap_ms")), F.when(~F.col("traffic"), F.col("lap_ms"))
    return (laps.groupBy("race_id", "driver").agg(
        F.count(in_traffic).alias("traffic_laps"), F.count(clear).alias("clear_laps"),
        ms_to_s(F.avg(in_traffic)).alias("traffic_s"), ms_to_s(F.avg(clear)).alias("clear_s"))
        .withColumn("cost_s", F.col("traffic_s") - F.col("clear_s")))


def pit_stop_cost(current: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """For every pit stop its length, the other cars that ended a lap meanwhile (``cars_past``) and the places it cost:
    the cars behind at the end of the lap before the stop's and ahead at the end of the lap after it.

    A stop without both times has no length and no ``cars_past``. ``places_lost`` is null for a driver without an end of
    either lap. Repeated stops count once."""
    stop = ["race_id", "driver", "in_lap"]
    stops = pit_stops.groupBy(*stop).agg(F.min(F.struct("pit_in_ms", "pit_out_ms")).alias("t")).select(*stop, "t.*")
    ends = current.where((F.col("session") == "R") & F.col("lap_end_ms").isNotNull()).select("race_id", "driver", "lap_number", "lap_end_ms")
    past = _ends_during(ends, stops).groupBy(*stop).agg(F.count_distinct("rival").alias("past"))

    number = F.col("lap_number").cast("long")
    around = (ends.select("race_id", "driver", F.explode(F.array(
        F.struct((number + 1).alias("lap"), F.col("lap_end_ms").alias("before"), F.lit(None).cast("long").alias("after")),
        F.struct((number - 1).alias("lap"), F.lit(None).cast("long").alias("before"), F.col("lap_end_ms").alias("after")))).alias("e"))
        .groupBy("race_id", "driver", "e.lap").agg(F.min("e.before").alias("before"), F.min("e.after").alias("after"))
        .where("before IS NOT NULL AND after IS NOT NULL"))
    own = stops.select(*stop).join(around.withColumnRenamed("lap", "in_lap"), stop)
    rivals = around.select("race_id", F.col("lap").alias("in_lap"), F.col("before").alias("rival_before"), F.col("after").alias("rival_after"))
    # The rivals around one lap are no more than the grid, and the driver's own row is neither later nor earlier.
    lost = own.join(rivals, ["race_id", "in_lap"]).groupBy(*stop).agg(
        F.count_if((F.col("rival_before") > F.col("before")) & (F.col("rival_after") < F.col("after"))).alias("places_lost"))

    length = F.col("pit_out_ms") - F.col("pit_in_ms")
    return (stops.join(past, stop, "left").join(lost, stop, "left")
            .select(*stop, ms_to_s(length).alias("stop_s"),
                    F.when(length.isNotNull(), F.coalesce("past", F.lit(0))).alias("cars_past"), "places_lost"))


def _ends_during(ends: DataFrame, stops: DataFrame) -> DataFrame:
    """Each stop with the other drivers (``rival``) who ended a lap after its beginning and not after its end.

    Time is cut into cells at least as long as the stop, a power of two, so a stop lies in two cells at most. Laps are
    dealt to cells of those lengths only that stops of their race have: nearly always one, as few stops last over a
    minute. No stop is compared with a whole race."""
    width = F.expr("shiftleft(1L, greatest(16, length(bin(pit_out_ms - pit_in_ms))))")
    stops = stops.where("pit_out_ms > pit_in_ms").withColumn("width", width)
    cells = stops.withColumn("cell", F.explode(F.expr("array_distinct(array(pit_in_ms div width, pit_out_ms div width))")))
    dealt = (ends.join(stops.select("race_id", "width").distinct(), "race_id")
             .select("race_id", "width", F.expr("lap_end_ms div width").alias("cell"), F.col("driver").alias("rival"), "lap_end_ms"))
    return cells.join(dealt, ["race_id", "width", "cell"]).where(
        "rival != driver AND lap_end_ms > pit_in_ms AND lap_end_ms <= pit_out_ms")


def stopped_cars(current: DataFrame, quiet_s: float = 600.0) -> DataFrame:
    """Silences of over ``quiet_s`` seconds: times in a race at which a driver ended no lap while it went on.

    A race is over once the first car ends its last lap. A silence lasts up to the driver's next end of a lap
    (``resumed_ms``) or, without one, until the race is over."""
    ends = (current.where((F.col("session") == "R") & F.col("lap_end_ms").isNotNull())
            .groupBy("race_id", "driver", "lap_end_ms").agg(F.max("lap_number").alias("last_lap")))
    last = F.max(F.struct("last_lap", (-F.col("lap_end_ms")).alias("end")))
    over = ends.groupBy("race_id").agg((-last["end"]).alias("over_ms"))
    own = Window.partitionBy("race_id", "driver").orderBy("lap_end_ms")
    silent = (F.coalesce("resumed_ms", "over_ms") - F.col("lap_end_ms")) / 1000.0
    return (ends.withColumn("resumed_ms", F.lead("lap_end_ms").over(own)).join(over, "race_id")
            .select("race_id", "driver", F.col("lap_end_ms").alias("silent_from_ms"), "last_lap", "resumed_ms", silent.alias("silent_s"))
            .where(F.col("silent_s") > quiet_s))
