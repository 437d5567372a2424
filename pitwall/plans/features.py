"""Race inputs and the per-preset feature tables.

``race_inputs`` joins every roster driver of a race to last season's lap
statistics at the same circuit, clean-air pace, team form, wet factor,
position change and forecast weather. All joins are left joins on keys made
unique beforehand, so the roster is never multiplied or thinned. The heavy
part -- lap de-duplication and aggregation -- runs once and feeds every
downstream join; the rest works on roster-sized data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.config import shared_dir
from pitwall.operators.calendar import dry_reference, history_race_map
from pitwall.operators.clean_air import clean_air_pace, modal_compound
from pitwall.operators.laps import driver_lap_stats
from pitwall.operators.roster import driver_team_score, position_change, roster_clean
from pitwall.operators.weather import WET_RAIN_PROB, race_weather_from_forecasts
from pitwall.operators.wet import driver_wet_factor, wet_index
from pitwall.plans.presets import Preset, get_preset

INPUT_COLUMNS = [
    "race_id", "driver", "history_race_id", "has_history", "quali_s", "s1_s", "s2_s", "s3_s",
    "total_sector_s", "label_complete_s", "label_lap_s", "pace_s", "pace_s_per_km", "team",
    "team_score", "wet_change_pct", "position_change", "rain_prob", "temp_c", "is_fallback",
]


@dataclass(frozen=True)
class LapInputs:
    """What the race inputs take from the laps: per (history race, driver)
    lap statistics and clean-air pace, and per (race, driver) wet factor.
    All three are bounded by races x drivers, not by laps."""
    history: DataFrame
    pace: DataFrame
    wet: DataFrame

    def checkpoint(self) -> "LapInputs":
        """Materialise the three tables, for a job that reuses them while
        the laps stay the same (a stream re-scoring races batch by batch)."""
        return LapInputs(*(df.checkpoint(eager=True) for df in (self.history, self.pace, self.wet)))


def lap_inputs(current: DataFrame, races: DataFrame) -> LapInputs:
    """The lap-derived race inputs from current laps (race sessions are used).

    The lap statistics (one row per race and driver) and the modal compound
    (one row per race) are computed once and checkpointed: several branches
    read them, and Catalyst would otherwise rebuild each from the laps in
    every branch. The statistics also give the wet index its means."""
    shared_dir(current.sparkSession)
    race_laps = current.where(F.col("session") == "R")
    stats = driver_lap_stats(race_laps).checkpoint(eager=True)
    modes = modal_compound(race_laps).checkpoint(eager=True)
    means = stats.where(F.col("mean_lap_s").isNotNull()).select("race_id", "driver",
                                                                F.col("mean_lap_s").alias("mean_s"))
    hist = stats.select(F.col("race_id").alias("history_race_id"), "driver", "s1_s", "s2_s", "s3_s",
                        "total_sector_s", F.col("mean_complete_lap_s").alias("label_complete_s"),
                        F.col("mean_lap_s").alias("label_lap_s"),
                        (F.col("complete_laps") > 0).alias("_complete"))
    pace = clean_air_pace(race_laps, races, modes).select(
        F.col("race_id").alias("history_race_id"), "driver", "pace_s", "pace_s_per_km")
    wet = driver_wet_factor(wet_index(None, races, means), races).select("race_id", "driver", "wet_change_pct")
    return LapInputs(hist, pace, wet)


def races_needed(races: DataFrame, race_ids: DataFrame) -> DataFrame:
    """The races whose laps the inputs of ``race_ids`` depend on: their
    history races, the wet races of their series up to their date, and those
    wet races' dry references. One race_id per row, bounded by the calendar;
    lap inputs built from only these races' laps are exact for ``race_ids``."""
    chosen = races.join(race_ids, "race_id", "left_semi").select(
        F.col("series").alias("t_series"), F.col("race_date").alias("t_date"))
    history = (history_race_map(races).join(race_ids, "race_id", "left_semi")
               .select(F.col("history_race_id").alias("race_id")))
    pairs = dry_reference(races).join(
        races.select(F.col("race_id").alias("wet_race_id"), "series", "race_date"), "wet_race_id")
    wet = pairs.join(chosen, (F.col("series") == F.col("t_series")) & (F.col("race_date") <= F.col("t_date")),
                     "left_semi")
    return (history.union(wet.select(F.col("wet_race_id").alias("race_id")))
            .union(wet.select(F.col("dry_race_id").alias("race_id"))).distinct())


def races_affected(races: DataFrame, touched: DataFrame) -> DataFrame:
    """The races whose inputs may change with the laps of ``touched`` races, the reverse of races_needed: those with one
    of these as history race, and those of a series from the date of the first wet race whose index has changed."""
    history = (history_race_map(races).join(touched.select(F.col("race_id").alias("history_race_id")), "history_race_id", "left_semi")
               .select("race_id"))
    pairs = dry_reference(races)
    changed = (pairs.join(touched.select(F.col("race_id").alias("wet_race_id")), "wet_race_id", "left_semi")
               .union(pairs.join(touched.select(F.col("race_id").alias("dry_race_id")), "dry_race_id", "left_semi").select(*pairs.columns))
               .select(F.col("wet_race_id").alias("race_id")))
    first = (races.join(changed, "race_id", "left_semi").groupBy("series").agg(F.min("race_date").alias("changed_from")))
    wet = races.join(first, "series").where(F.col("race_date") >= F.col("changed_from")).select("race_id")
    return history.union(wet).distinct()


def race_inputs(current: DataFrame | None, races: DataFrame, qualifying: DataFrame, entries: DataFrame,
                team_points: DataFrame, results: DataFrame, forecasts: DataFrame,
                laps: LapInputs | None = None) -> DataFrame:
    """One row per cleaned roster row of every race that has a history race.

    ``laps`` (``lap_inputs`` of the current laps) replaces ``current`` when
    the caller already has it."""
    hmap = history_race_map(races).select("race_id", "history_race_id")
    roster = roster_clean(qualifying)
    if laps is None:
        laps = lap_inputs(current, races)
    hist, pace, wet = laps.history, laps.pace, laps.wet
    teams = driver_team_score(roster, entries, team_points)
    pos = position_change(results, races).select("race_id", "driver", "position_change")
    weather = race_weather_from_forecasts(forecasts, races).select("race_id", "rain_prob", "temp_c", "is_fallback")
    out = (roster.join(hmap, "race_id")
           .join(hist, ["history_race_id", "driver"], "left")
           .join(pace, ["history_race_id", "driver"], "left")
           .join(teams, ["race_id", "driver"], "left")
           .join(wet, ["race_id", "driver"], "left")
           .join(pos, ["race_id", "driver"], "left")
           .join(weather, "race_id", "left")
           .withColumn("has_history", F.coalesce(F.col("_complete"), F.lit(False))))
    return out.select(*INPUT_COLUMNS)


def rain_rules(quali: str = "quali_s", pct: str = "wet_change_pct", rain: str = "rain_prob") -> dict:
    """The three ways rain adjusts a qualifying time (all null-propagating):
    add the wet factor (a percentage added to seconds, as the project always
    has), scale by 1 + factor/100, or add a flat 5%."""
    wet = F.col(rain) >= WET_RAIN_PROB
    q = F.col(quali)
    return {
        "add": F.when(wet, q + F.col(pct)).otherwise(q),
        "mult": F.when(wet, q * (F.lit(1.0) + F.col(pct) / F.lit(100.0))).otherwise(q),
        "flat": F.when(wet, q * F.lit(1.05)).otherwise(q),
    }


def rain_adjusted_qualifying(roster: DataFrame, weather: DataFrame, wet_factor: DataFrame) -> DataFrame:
    """Per roster row: rain probability, wet factor and the three adjusted times."""
    base = (roster.select("race_id", "driver", "quali_s")
            .join(weather.select("race_id", "rain_prob"), "race_id", "left")
            .join(wet_factor.select("race_id", "driver", "wet_change_pct"), ["race_id", "driver"], "left"))
    r = rain_rules()
    return base.select("race_id", "driver", "rain_prob", "quali_s", "wet_change_pct",
                       r["add"].alias("quali_add_s"), r["mult"].alias("quali_mult_s"),
                       r["flat"].alias("quali_flat_s"))


def _mean_fill(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.avg(c).over(Window.partitionBy("race_id")), F.lit(0.0)).alias(c)


def _median_fill(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.median(c).over(Window.partitionBy("race_id")), F.lit(0.0)).alias(c)


def feature_table(inputs: DataFrame, preset: str | Preset) -> DataFrame:
    """The filled feature table of a preset: race_id, driver, features, label."""
    p = get_preset(preset) if isinstance(preset, str) else preset
    rules = rain_rules()
    feats = list(p.features)
    if p.name == "sectors":
        df = inputs.select("race_id", "driver", "quali_s", F.lit(0.0).alias("rain_prob"),
                           F.lit(27.0).alias("temp_c"), "s1_s", "s2_s", "s3_s",
                           F.col("label_complete_s").alias("label"))
        return df.select("race_id", "driver", *[_mean_fill(c) for c in feats], "label")
    if p.name == "sectors_wet":
        df = inputs.select("race_id", "driver", "quali_s", (F.col("rain_prob") * 100).alias("rain_pct"),
                           "temp_c", "s1_s", "s2_s", "s3_s", "wet_change_pct",
                           F.col("label_complete_s").alias("label"))
        return df.select("race_id", "driver", *[_mean_fill(c) for c in feats], "label")
    if p.name == "team_form":
        df = inputs.withColumn("quali_adj_s", rules["add"]).withColumn("label", F.col("label_complete_s"))
        df = df.dropna(subset=["quali_s", "wet_change_pct", "team", "team_score", "total_sector_s",
                               "label", "quali_adj_s"])
        return df.select("race_id", "driver", *feats, "label")
    if p.name == "team_pace":
        df = inputs.withColumn("quali_adj_s", rules["add"]).withColumn("label", F.col("label_lap_s"))
        w = Window.partitionBy("race_id")
        return df.select("race_id", "driver", *[_mean_fill(c) for c in feats],
                         F.coalesce(F.col("label"), F.avg("label").over(w)).alias("label"),
                         (F.col("label").isNull() & F.avg("label").over(w).isNotNull()).alias("label_imputed"))
    if p.name in ("clean_air", "clean_air_sampled"):
        rule = rules["mult"] if p.name == "clean_air" else rules["flat"]
        df = (inputs.where(F.col("has_history")).withColumn("quali_adj_s", rule)
              .withColumn("label", F.col("label_complete_s")))
        return df.select("race_id", "driver", *[_median_fill(c) for c in feats], "label")
    raise ValueError(f"no feature table for preset {p.name!r}")


def split_order(seed: int) -> F.Column:
    """A pseudo-random order that depends only on seed, race and driver, so a
    split never changes with partitioning, other races or reruns. md5 keeps
    it portable to other engines."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("race_id").cast("string"), F.col("driver")))


def holdout_split(features: DataFrame, preset: str | Preset) -> DataFrame:
    """Add ``is_test``: per race exactly ceil(n * share) of the n labelled rows
    are test rows; rows without a label get null."""
    p = get_preset(preset) if isinstance(preset, str) else preset
    labelled = F.col("label").isNotNull()
    w_all = Window.partitionBy("race_id")
    w_ord = Window.partitionBy("race_id").orderBy(F.when(labelled, 0).otherwise(1), split_order(p.seed), "driver")
    n = F.count(F.when(labelled, 1)).over(w_all)
    k = F.floor((n * p.test_pct + 99) / 100)
    return features.withColumn("is_test", F.when(labelled, F.row_number().over(w_ord) <= k))


def roster_coverage(inputs: DataFrame) -> DataFrame:
    """Per race: how many roster drivers have each input the model needs."""
    def has(c):
        return F.count(c).alias(f"with_{c}")
    return inputs.groupBy("race_id").agg(
        F.count(F.lit(1)).alias("roster"),
        F.count("quali_s").alias("with_quali"),
        F.count(F.when(F.col("has_history"), 1)).alias("with_history"),
        F.count("label_lap_s").alias("with_label_lap"),
        F.count("team").alias("with_team"),
        F.count("team_score").alias("with_team_score"),
        F.count("wet_change_pct").alias("with_wet_factor"),
        F.count("pace_s").alias("with_clean_air_pace"),
        F.count("position_change").alias("with_position_change"),
        F.first("is_fallback").alias("is_fallback"))


def drivers_with_history(current: DataFrame, races: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Roster rows whose driver has a fully timed race lap in the history race
    (a semi-join: the roster is never multiplied)."""
    hmap = history_race_map(races).select("race_id", "history_race_id")
    complete = (current.where((F.col("session") == "R") & F.col("lap_ms").isNotNull()
                              & F.col("sector1_ms").isNotNull() & F.col("sector2_ms").isNotNull()
                              & F.col("sector3_ms").isNotNull())
                .select(F.col("race_id").alias("history_race_id"), "driver"))
    return (roster_clean(qualifying).join(hmap, "race_id")
            .join(complete, ["history_race_id", "driver"], "left_semi")
            .select("race_id", "driver", "history_race_id"))


def training_rows(inputs: DataFrame, preset: str | Preset) -> DataFrame:
    """race_id, driver, features (array in preset order), label, is_test."""
    p = get_preset(preset) if isinstance(preset, str) else preset
    split = holdout_split(feature_table(inputs, p), p)
    return split.select("race_id", "driver",
                        F.array(*[F.col(c).cast("double") for c in p.features]).alias("features"),
                        "label", "is_test")
