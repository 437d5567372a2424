"""Race calendar operators: history races, dry references, event lookup.

The calendar holds one row per race weekend, so these joins are tiny next to
the lap feed; Spark broadcasts them on its own size estimate.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import norm_text


def history_race_map(races: DataFrame) -> DataFrame:
    """Map each race to the latest race of the same series and circuit in
    the previous season (by race_date, then race_id)."""
    t = races.select("race_id", "series", "circuit_id", "season")
    h = races.select(F.col("race_id").alias("h_id"), F.col("series").alias("h_series"),
                     F.col("circuit_id").alias("h_circuit"), F.col("season").alias("h_season"),
                     F.col("race_date").alias("h_date"))
    joined = t.join(h, (t.series == h.h_series) & (t.circuit_id == h.h_circuit)
                    & (h.h_season == t.season - 1))
    return (joined.groupBy("race_id", "series", "circuit_id", "season")
            .agg(F.max_by("h_id", F.struct("h_date", "h_id")).alias("history_race_id"))
            .select("race_id", "history_race_id", "series", "circuit_id", "season"))


def dry_reference(races: DataFrame) -> DataFrame:
    """For each wet race: the latest earlier dry race of the same series and
    circuit (by race_date, then race_id). Wet races without one are absent."""
    wet = races.where(F.col("conditions") == "wet").select(
        F.col("race_id").alias("wet_race_id"), "series", "circuit_id", "race_date")
    dry = races.where(F.col("conditions") == "dry").select(
        F.col("race_id").alias("d_id"), F.col("series").alias("d_series"),
        F.col("circuit_id").alias("d_circuit"), F.col("race_date").alias("d_date"))
    joined = wet.join(dry, (wet.series == dry.d_series) & (wet.circuit_id == dry.d_circuit)
                      & (dry.d_date < wet.race_date))
    return joined.groupBy("wet_race_id").agg(
        F.max_by("d_id", F.struct("d_date", "d_id")).alias("dry_race_id"))


def resolve_event(races: DataFrame, season: int, ref: str) -> DataFrame:
    """Races of ``season`` that ``ref`` names: by round number, by event name
    or by one of the aliases (text compared trimmed, lower case, with single
    spaces). A race matching several ways reports the first of these."""
    ref_text = ref.strip()
    by_round = F.lit(False)
    if re.fullmatch(r"[0-9]+", ref_text):
        by_round = F.col("round") == int(ref_text)
    norm_ref = " ".join(ref.lower().split())
    by_name = norm_text("event_name") == F.lit(norm_ref)
    by_alias = F.coalesce(F.exists("aliases", lambda a: norm_text(a) == F.lit(norm_ref)), F.lit(False))
    matched = (F.when(by_round, F.lit("round")).when(by_name, F.lit("name"))
               .when(by_alias, F.lit("alias")))
    return (races.where(F.col("season") == season)
            .select("race_id", "season", "round", "series", "event_name", matched.alias("matched_by"))
            .where(F.col("matched_by").isNotNull()))


def resolve_events(races: DataFrame, season: int, refs: list[str]) -> tuple[DataFrame, list[str]]:
    """Union of :func:`resolve_event` over ``refs``, and the refs matching nothing.

    Checking each ref costs one tiny calendar query; calendars are small."""
    found = None
    unmatched = []
    for ref in refs:
        hit = resolve_event(races, season, ref)
        if hit.limit(1).count() == 0:
            unmatched.append(ref)
            continue
        found = hit if found is None else found.unionByName(hit)
    if found is None:
        found = resolve_event(races, season, "").where(F.lit(False))
    precedence = F.when(F.col("matched_by") == "round", 0).when(F.col("matched_by") == "name", 1).otherwise(2)
    w = found.groupBy("race_id").agg(F.min_by(F.struct(*found.columns), precedence).alias("r"))
    return w.select("r.*"), unmatched
