"""Weather-service payloads -> one row per three-hourly forecast slot.

Whether a payload is usable depends only on its being valid JSON with a top
level array ``list``. A field that is absent or does not read as a number is
null and costs neither its slot nor its payload. All of it stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.config import shared_dir


def deal_out(forecasts: DataFrame) -> DataFrame:
    """The fetches spread over all cores. Payloads take little room but long to
    parse, and a small file would be parsed by one core. They are written down
    because Spark otherwise moves filters, and the parsing in them, ahead."""
    spark = forecasts.sparkSession
    shared_dir(spark)
    return forecasts.repartition(spark.sparkContext.defaultParallelism * 2, "fetch_id").checkpoint()


def parse_payloads(forecasts: DataFrame) -> DataFrame:
    """Add the payload's slots and an ``unusable`` reason (null if usable)."""
    # The parser stops after the first value and ignores what follows. Inside an array and inside an object, anything
    # that follows breaks one of the two, unless it is a further element.
    inside = F.try_parse_json(F.concat(F.lit("["), "payload", F.lit("]"))).try_cast("array<variant>")
    valid = (F.size(inside) == 1) & F.try_parse_json(F.concat(F.lit('{"v":'), "payload", F.lit("}"))).isNotNull()
    slots = F.try_variant_get(F.get(inside, F.lit(0)), F.lit("$.list"), "array<variant>")
    reason = (F.when(F.col("payload").isNull(), F.lit("null_payload"))
              .when(~F.coalesce(valid, F.lit(False)), F.lit("invalid_json"))
              .when(slots.isNull(), F.lit("no_list")))
    return forecasts.select("*", slots.alias("slots"), reason.alias("unusable"))


def _number(slot: str, path: str) -> F.Column:
    value = F.try_variant_get(F.col(slot), path, "double")
    return F.when(~F.isnan(value), value)


def forecast_slots(forecasts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(slots, quarantine).

    slots: fetch_id, race_id, fetched_at, slot_pos, slot_time, pop, temp_c --
    one row per element of a usable payload's list, numbers as written.
    quarantine: fetch_id, race_id, fetched_at, reason for unusable payloads.
    """
    parsed = parse_payloads(deal_out(forecasts.select("fetch_id", "race_id", "fetched_at", "payload")))
    usable = parsed.where(F.col("unusable").isNull())
    slots = (usable.select("fetch_id", "race_id", "fetched_at",
                           F.posexplode("slots").alias("slot_pos", "s"))
             .select("fetch_id", "race_id", "fetched_at", F.col("slot_pos").cast("int").alias("slot_pos"),
                     F.try_variant_get(F.col("s"), "$.dt_txt", "string").alias("slot_time"),
                     _number("s", "$.pop").alias("pop"), _number("s", "$.main.temp").alias("temp_c")))
    quarantine = (parsed.where(F.col("unusable").isNotNull())
                  .select("fetch_id", "race_id", "fetched_at", F.col("unusable").alias("reason")))
    return slots, quarantine
