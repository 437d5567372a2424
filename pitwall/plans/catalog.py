"""Runnable jobs: each takes a session and the folder holding the input
tables, runs one report or pipeline over the whole tables and returns its
result as a DataFrame.

Jobs that publish tables (lap store, predictions, training tables) write
them under the shared folder named by ``spark.checkpoint.dir`` and return
what they wrote, read back. Where a job needs a parameter (a season, an
event reference, a cut-off time) the catalog derives a sensible one from
the tables; the underlying functions take it as an argument.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.config import apply_defaults, run_dir, shared_dir
from pitwall.operators import calendar, clean_air, laps as lapops, racecraft, roster, stints, strength, weather, weekend, wet
from pitwall.plans import features as feat
from pitwall.plans import new_circuits, prediction as pred, refresh, walk_forward
from pitwall.plans.presets import PRESETS
from pitwall.sources import lap_store
from pitwall.sources.forecasts import forecast_slots
from pitwall.sources.sinks import path_exists, replace_races, without_emptied, write_result
from pitwall.sources.tables import Tables

log = logging.getLogger(__name__)

DEFAULT_PRESET = "clean_air"


def _tables(spark: SparkSession, base: str) -> Tables:
    apply_defaults(spark)
    shared_dir(spark)
    return Tables(spark, base)


def _current(t: Tables) -> DataFrame:
    return lapops.current_laps(t.laps)


def _race_current(t: Tables, race_ids: list[int] | None = None, store: str | None = None) -> DataFrame:
    """Current race-session laps (optionally of some races), from a lap store
    if there is one. From the feed, a lap_id names its race and session, so
    both filters apply before de-duplication and reach the Parquet scan."""
    laps = lap_store.read_store(t.spark, store) if store else t.laps
    laps = laps.where(F.col("session") == "R")
    if race_ids is not None:
        laps = laps.where(F.col("race_id").isin(race_ids))
    return laps if store else lapops.current_laps(laps)


def _race_laps(t: Tables, race_ids: list[int] | None = None) -> DataFrame:
    """Current laps of race sessions (optionally of some races), de-duplicated
    once and written to the run folder, for jobs that read them in several
    branches (clean air, wet index, history statistics). A lap_id names its
    race and session, so filtering both first is exact -- and the filters
    reach the Parquet scan."""
    out = run_dir(t.spark, "race_laps")
    _race_current(t, race_ids).write.parquet(out)
    return t.spark.read.parquet(out)


def _inputs(t: Tables) -> DataFrame:
    """race_inputs, materialised once in the checkpoint folder: every preset
    and report of a run reads it, and it is roster-sized."""
    return feat.race_inputs(_race_laps(t), t.races, t.qualifying, t.entries, t.team_points, t.results,
                            t.forecasts).checkpoint(eager=True)


def _latest_season(t: Tables) -> int:
    return t.races.agg(F.max("season")).first()[0]


# ---------------------------------------------------------------- lap store

def lap_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Validate the raw feed, quarantine bad messages and write the store."""
    t = _tables(spark, base)
    out = run_dir(spark, "lap_ingest")
    lap_store.ingest(t.laps, f"{out}/store", f"{out}/quarantine")
    return lap_store.read_store(spark, f"{out}/store")


def lap_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Store of messages received before a cut-off, then the later messages
    merged in. The cut-off is the middle of the feed's received_at range."""
    t = _tables(spark, base)
    bounds = t.laps.agg(F.min("received_at").alias("lo"), F.max("received_at").alias("hi")).first()
    cutoff = bounds.lo + (bounds.hi - bounds.lo) / 2
    out = run_dir(spark, "lap_upsert")
    early = t.laps.where(F.col("received_at") < F.lit(cutoff))
    late = t.laps.where(F.col("received_at") >= F.lit(cutoff))
    lap_store.ingest(early, f"{out}/store", f"{out}/quarantine")
    lap_store.upsert(spark, late, f"{out}/store", f"{out}/quarantine")
    return lap_store.read_store(spark, f"{out}/store")


def lap_backfill(spark: SparkSession, base: str, first: int | None = None, last: int | None = None,
                 store: str | None = None) -> DataFrame:
    """Rebuild a range of seasons (default: the two latest) of a lap store
    from the raw feed and return their laps. Only those seasons are read;
    without a store, a new one holds them alone."""
    t = _tables(spark, base)
    last = _latest_season(t) if last is None else last
    first = last - 1 if first is None else first
    out = run_dir(spark, "lap_backfill")
    store = store or f"{out}/store"
    lap_store.backfill(t.laps, store, f"{out}/quarantine", first, last)
    return lap_store.read_store(spark, store).where(F.col("season").between(first, last))


def session_laps(spark: SparkSession, base: str, race_id: int | None = None, session: str = "R",
                 store: str | None = None) -> DataFrame:
    """Current laps of one session (default: the race of the first event in
    the calendar), from a lap store if there is one, else from the feed. A
    lap_id names its race and session, so the feed is filtered first."""
    t = _tables(spark, base)
    races = t.races if race_id is None else t.races.where(F.col("race_id") == race_id)
    race = races.orderBy("race_date", "race_id").select("race_id", "season").first()
    if race is None:
        raise ValueError(f"no race {race_id} in the calendar" if race_id is not None else "the calendar is empty")
    if store:
        return lap_store.read_session(spark, store, race.season, race.race_id, session)
    return lapops.current_laps(lapops.session_filter(t.laps, race.season, race.race_id, session))


def lap_quality_report(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return lapops.lap_quality_report(t.laps)


def distinct_drivers(spark: SparkSession, base: str) -> DataFrame:
    return lapops.distinct_drivers(_current(_tables(spark, base)))


def mean_lap_time(spark: SparkSession, base: str) -> DataFrame:
    return lapops.mean_lap_time(_current(_tables(spark, base)))


def mean_sector_times(spark: SparkSession, base: str) -> DataFrame:
    return lapops.mean_sector_times(_current(_tables(spark, base)))


def approx_lap_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return lapops.approx_lap_quantiles(_current(_tables(spark, base)))


def approx_distinct_drivers(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return lapops.approx_distinct_drivers(_current(t), t.races)


# ---------------------------------------------------------------- clean air

def modal_compound(spark: SparkSession, base: str) -> DataFrame:
    return clean_air.modal_compound(_race_current(_tables(spark, base)))


def _modes(current: DataFrame) -> DataFrame:
    """The modal compound per race, checkpointed: the clean-air jobs read it
    in several branches, and it is one row per race."""
    return clean_air.modal_compound(current).checkpoint(eager=True)


def clean_air_laps(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Laps in clean air, from a lap store if there is one, else from the feed."""
    cur = _race_current(_tables(spark, base), store=store)
    return clean_air.clean_air_laps(cur, _modes(cur)).select(
        "race_id", "lap_id", "driver", "lap_number", "position", "lap_start_ms", "lap_ms", "compound")


def _pace(t: Tables, store: str | None = None) -> DataFrame:
    cur = _race_current(t, store=store)
    return clean_air.clean_air_pace(cur, t.races, _modes(cur))


def clean_air_pace(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Clean-air pace per race and driver, from a lap store if there is one, else from the feed."""
    return _pace(_tables(spark, base), store)


def clean_air_summary(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Clean-air counts per race, from a lap store if there is one, else from the feed."""
    t = _tables(spark, base)
    cur = _race_current(t, store=store)
    return clean_air.clean_air_summary(cur, t.races, _modes(cur))


def pace_leaderboard(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    return clean_air.pace_leaderboard(clean_air_pace(spark, base, store))


def pace_podium(spark: SparkSession, base: str) -> DataFrame:
    return clean_air.pace_podium(pace_leaderboard(spark, base))


def teammate_pace_gap(spark: SparkSession, base: str) -> DataFrame:
    """Clean-air pace gap of every driver to the fastest teammate of the race."""
    t = _tables(spark, base)
    return clean_air.teammate_pace_gap(_pace(t), roster.driver_teams(t.entries))


def season_pace_summary(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return clean_air.season_pace_summary(_pace(t), t.races)


# ------------------------------------------------------------- wet weather

def _wet_races(t: Tables) -> list[int]:
    """Wet races and their dry references: all that a wet index reads."""
    pairs = calendar.dry_reference(t.races).select("wet_race_id", "dry_race_id").collect()
    return sorted({race for pair in pairs for race in pair})


def wet_index(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return wet.wet_index(_race_current(t, _wet_races(t)), t.races)


def wet_index_pair(spark: SparkSession, base: str, wet_race_id: int | None = None,
                   dry_race_id: int | None = None) -> DataFrame:
    """A wet race against a dry one; by default the first wet race with a dry
    reference, against that reference."""
    t = _tables(spark, base)
    if wet_race_id is None or dry_race_id is None:
        pair = calendar.dry_reference(t.races).orderBy("wet_race_id").first()
        if pair is None:
            raise ValueError("no wet race with a dry reference")
        wet_race_id, dry_race_id = pair[0], pair[1]
    return wet.wet_index_pair(_race_current(t, [wet_race_id, dry_race_id]), wet_race_id, dry_race_id)


def _wet_factor(t: Tables) -> DataFrame:
    # The wet index (wet races x drivers) is read twice by the as-of merge.
    index = wet.wet_index(_race_current(t, _wet_races(t)), t.races).checkpoint(eager=True)
    return wet.driver_wet_factor(index, t.races)


def driver_wet_factor(spark: SparkSession, base: str) -> DataFrame:
    return _wet_factor(_tables(spark, base))


# ------------------------------------------------- calendar, roster, teams

def history_race_map(spark: SparkSession, base: str) -> DataFrame:
    return calendar.history_race_map(_tables(spark, base).races)


def resolve_event(spark: SparkSession, base: str) -> DataFrame:
    """Round 1 of the latest season, in every series."""
    t = _tables(spark, base)
    return calendar.resolve_event(t.races, _latest_season(t), "1")


def roster_clean(spark: SparkSession, base: str) -> DataFrame:
    return roster.roster_clean(_tables(spark, base).qualifying)


def lookup_key_audit(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return roster.lookup_key_audit(t.entries, t.team_points, t.qualifying)


def team_score(spark: SparkSession, base: str) -> DataFrame:
    return roster.team_score(_tables(spark, base).team_points)


def driver_team_score(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return roster.driver_team_score(roster.roster_clean(t.qualifying), t.entries, t.team_points)


def position_change(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return roster.position_change(t.results, t.races)


# ------------------------------------------------------------------ weather

def forecast_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Forecast slots; unusable payloads are written to a quarantine folder."""
    t = _tables(spark, base)
    slots, bad = forecast_slots(t.forecasts)
    bad.write.mode("overwrite").parquet(run_dir(spark, "forecast_quarantine"))
    return slots


def race_weather(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return weather.race_weather_from_forecasts(t.forecasts, t.races)


def forecast_error(spark: SparkSession, base: str) -> DataFrame:
    """Forecast rain and temperature against the race reports."""
    t = _tables(spark, base)
    return weather.forecast_error(weather.race_weather_from_forecasts(t.forecasts, t.races), t.races, t.race_reports)


def sector_consistency(spark: SparkSession, base: str) -> DataFrame:
    """How much each driver's sector times vary over clean-air laps."""
    cur = _race_current(_tables(spark, base))
    return clean_air.sector_consistency(cur, _modes(cur))


def stint_pace(spark: SparkSession, base: str) -> DataFrame:
    """Clean-air pace and tyre age per driver and stint."""
    t = _tables(spark, base)
    cur = _race_current(t)
    return clean_air.stint_pace(cur, t.pit_stops, _modes(cur))


def tyre_wear(spark: SparkSession, base: str) -> DataFrame:
    """Seconds a lap gets slower with each lap of tyre age, per race and compound."""
    t = _tables(spark, base)
    return stints.tyre_wear(_race_current(t), t.pit_stops)


def pace_breaks(spark: SparkSession, base: str, penalty: float = 1.0) -> DataFrame:
    """Every tyre stint cut into stretches of steady pace."""
    t = _tables(spark, base)
    return stints.pace_breaks(_race_current(t), t.pit_stops, penalty)


def race_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Gaps to the leader and to the car ahead at the end of every race lap."""
    return racecraft.race_gaps(_race_current(_tables(spark, base)))


def dirty_air_cost(spark: SparkSession, base: str, gap_s: float = 2.0) -> DataFrame:
    """How much slower each driver's laps are when begun close behind another car."""
    cur = _race_current(_tables(spark, base))
    return racecraft.dirty_air_cost(cur, gap_s, _modes(cur))


def pit_stop_cost(spark: SparkSession, base: str) -> DataFrame:
    """What every pit stop cost: its length, the cars that went by and the places lost."""
    t = _tables(spark, base)
    return racecraft.pit_stop_cost(_race_laps(t), t.pit_stops)


def driver_strength(spark: SparkSession, base: str) -> DataFrame:
    """All drivers of a series on one scale, from the finishing orders of all its seasons."""
    t = _tables(spark, base)
    return strength.driver_strength(t.results, t.races)


def weekend_overview(spark: SparkSession, base: str) -> DataFrame:
    """One row per race and driver with what all sources say about the weekend."""
    t = _tables(spark, base)
    return weekend.weekend_overview(_current(t), t.qualifying, t.entries, t.results, t.pit_stops, _pace(t))


def qualifying_from_feed(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The qualifying list from the timing feed beside the typed one. The times to use are also written in the form of
    the qualifying table, so that a run can read them instead of the typed list."""
    t = _tables(spark, base)
    found = weekend.qualifying_from_feed(lapops.current_laps(t.laps.where(F.col("session") == "Q")), t.qualifying).checkpoint()
    out = out or run_dir(spark, "qualifying_from_feed")
    found.select("race_id", "driver", "quali_s").write.mode("overwrite").parquet(f"{out}/qualifying.parquet")
    return found


def forecast_coverage(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return weather.forecast_coverage(t.forecasts, t.races)


def rain_adjusted_qualifying(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return feat.rain_adjusted_qualifying(roster.roster_clean(t.qualifying),
                                         weather.race_weather_from_forecasts(t.forecasts, t.races), _wet_factor(t))


# ------------------------------------------------------- features and model

def race_inputs(spark: SparkSession, base: str) -> DataFrame:
    return _inputs(_tables(spark, base))


def roster_coverage(spark: SparkSession, base: str) -> DataFrame:
    return feat.roster_coverage(_inputs(_tables(spark, base)))


def drivers_with_history(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return feat.drivers_with_history(_race_current(t), t.races, t.qualifying)


def _features(preset: str):
    def job(spark: SparkSession, base: str) -> DataFrame:
        return feat.feature_table(_inputs(_tables(spark, base)), preset)
    job.__name__ = f"race_features_{preset}"
    job.__doc__ = f"Filled feature table of the {preset} preset."
    return job


race_features_sectors = _features("sectors")
race_features_sectors_wet = _features("sectors_wet")
race_features_team_form = _features("team_form")
race_features_team_pace = _features("team_pace")
race_features_clean_air = _features("clean_air")
race_features_clean_air_sampled = _features("clean_air_sampled")


def holdout_split(spark: SparkSession, base: str, preset: str = DEFAULT_PRESET) -> DataFrame:
    inputs = _inputs(_tables(spark, base))
    return feat.holdout_split(feat.feature_table(inputs, preset), preset).select("race_id", "driver", "is_test")


def training_table(spark: SparkSession, base: str, preset: str = DEFAULT_PRESET) -> DataFrame:
    """Write the training table of a preset partitioned by race; read it back."""
    inputs = _inputs(_tables(spark, base))
    out = run_dir(spark, f"training_table_{preset}")
    (feat.training_rows(inputs, preset).hint("rebalance", "race_id").write.mode("overwrite")
     .partitionBy("race_id").parquet(out))
    return spark.read.parquet(out).select(F.col("race_id").cast("bigint").alias("race_id"), "driver",
                                          "features", "label", "is_test")


def publish_predictions(spark: SparkSession, scored: DataFrame, out: str, covered: DataFrame | None = None) -> DataFrame:
    """Write scored rows partitioned by preset and race, with hold-out MAE,
    importance and podium reports beside them; return the scored rows.

    Predictions have a folder for each race. Reports are a few rows per race.
    They are plain tables unless ``covered`` names the (preset, race_id) pairs
    of this run: then only these are replaced, in all tables, and one without
    rows any more loses its earlier ones."""
    # Training runs once: the scored rows are materialised in the checkpoint
    # folder and every published table is derived from that copy.
    scored = scored.checkpoint(eager=True)
    keys, path, emptied = ["preset", "race_id"], f"{out}/predictions", None
    if covered is not None:
        covered = covered.select(*keys).checkpoint()
        if path_exists(spark, path):
            held = spark.read.schema(scored.schema).parquet(path).select(*keys).distinct()
            emptied = covered.join(held, keys, "left_semi").join(scored, keys, "left_anti")
    write_result(scored, path, partition_by=keys, emptied=emptied, few_rows=True)
    for name, table in (("holdout_mae", pred.holdout_mae(scored)), ("feature_importance", pred.feature_importance(scored)),
                        ("predicted_podium", pred.predicted_podium(scored))):
        if covered is None:
            write_result(table, f"{out}/{name}")
        else:
            replace_races(table, f"{out}/{name}", covered)
    return scored


def read_published(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A table that ``publish_predictions`` wrote: predictions, holdout_mae, feature_importance or predicted_podium."""
    keys = ["preset", "race_id"] if name == "predictions" else ["race_group"]
    return without_emptied(spark.read.parquet(f"{out}/{name}"), keys).drop("race_group")


def all_predictions(spark: SparkSession, base: str, presets=None) -> DataFrame:
    """Predictions of several presets, trained in one Python stage and kept
    in the checkpoint folder for the reports built from them."""
    t = _tables(spark, base)
    presets = list(presets or PRESETS)
    return pred.predict_races(_inputs(t), presets).checkpoint(eager=True)


def _predict(preset: str):
    def job(spark: SparkSession, base: str) -> DataFrame:
        scored = pred.predict_races(_inputs(_tables(spark, base)), [preset])
        out = run_dir(spark, f"predict_race_{preset}")
        return publish_predictions(spark, scored, out).select(*pred.PREDICTION_COLUMNS)
    job.__name__ = f"predict_race_{preset}"
    job.__doc__ = f"Per-race models of the {preset} preset: scored and ranked roster."
    return job


predict_race_sectors = _predict("sectors")
predict_race_sectors_wet = _predict("sectors_wet")
predict_race_team_form = _predict("team_form")
predict_race_team_pace = _predict("team_pace")
predict_race_clean_air = _predict("clean_air")
predict_race_clean_air_sampled = _predict("clean_air_sampled")


def holdout_mae(spark: SparkSession, base: str) -> DataFrame:
    return pred.holdout_mae(all_predictions(spark, base)).select("preset", "race_id", "test_rows", "mae")


def feature_importance(spark: SparkSession, base: str) -> DataFrame:
    return pred.feature_importance(all_predictions(spark, base))


def predicted_podium(spark: SparkSession, base: str) -> DataFrame:
    return pred.predicted_podium(all_predictions(spark, base))


def feature_effect(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    inputs = _inputs(t)
    scored = pred.predict_races(inputs, ["team_form", "clean_air_sampled"]).checkpoint(eager=True)
    out = None
    for preset, feature in (("team_form", "team_score"), ("clean_air_sampled", "pace_s")):
        part = pred.feature_effect(scored.where(F.col("preset") == preset),
                                   feat.feature_table(inputs, preset), preset, feature)
        out = part if out is None else out.unionByName(part)
    return out


def prediction_backtest(spark: SparkSession, base: str, preset: str = DEFAULT_PRESET) -> DataFrame:
    t = _tables(spark, base)
    return pred.prediction_backtest(all_predictions(spark, base, [preset]), t.results, t.races)


def preset_comparison(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return pred.preset_comparison(pred.holdout_mae(all_predictions(spark, base)), t.races)


def pooled_race_model(spark: SparkSession, base: str, preset: str = DEFAULT_PRESET) -> DataFrame:
    t = _tables(spark, base)
    out = run_dir(spark, f"pooled_{preset}")
    scored = pred.pooled_model(_inputs(t), preset, model_path=f"{out}/model")
    scored.hint("rebalance", "race_id").write.mode("overwrite").partitionBy("race_id").parquet(f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions").select(
        F.col("race_id").cast("bigint").alias("race_id"), "driver", "label", "is_test", "prediction",
        "predicted_rank")


def walk_forward_forecast(spark: SparkSession, base: str, preset: str = DEFAULT_PRESET, out: str | None = None) -> DataFrame:
    """Forecast every season's races from earlier seasons only, beside the lap times driven. The seasons' models and
    mean errors are written to ``out``."""
    t = _tables(spark, base)
    laps = _race_laps(t)
    inputs = feat.race_inputs(laps, t.races, t.qualifying, t.entries, t.team_points, t.results, t.forecasts)
    out = out or run_dir(spark, f"walk_forward_{preset}")
    found = walk_forward.walk_forward_forecast(feat.feature_table(inputs, preset), preset, t.races,
                                               walk_forward.driven_laps(laps), f"{out}/models").checkpoint()
    write_result(walk_forward.season_errors(found), f"{out}/season_errors")
    return found.select(*walk_forward.FORECAST_COLUMNS)


def new_circuit_forecast(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Rank the drivers of races that have no race of last season to learn from. The seasons' models and, by race, the
    predictions are written to ``out``."""
    t = _tables(spark, base)
    out = out or run_dir(spark, "new_circuits")
    rows = new_circuits.driver_form(_race_current(t), t.races, t.qualifying, t.entries, t.team_points)
    write_result(new_circuits.new_circuit_forecast(rows, t.races, f"{out}/models"), f"{out}/predictions", partition_by=["race_id"])
    return spark.read.schema(new_circuits.FORECAST_SCHEMA).parquet(f"{out}/predictions").select(*new_circuits.FORECAST_COLUMNS)


def prediction_range(spark: SparkSession, base: str, preset: str = DEFAULT_PRESET) -> DataFrame:
    """Every prediction of a preset with an 80% range from the errors of earlier ones."""
    t = _tables(spark, base)
    laps = _race_laps(t)
    inputs = feat.race_inputs(laps, t.races, t.qualifying, t.entries, t.team_points, t.results, t.forecasts)
    return walk_forward.prediction_range(pred.predict_races(inputs, [preset]).checkpoint(), t.races, walk_forward.driven_laps(laps))


def refresh_predictions(t: Tables, batch: DataFrame, store: str, quarantine: str, out: str, preset: str) -> DataFrame:
    """Merge a batch of lap messages into the store and republish the predictions of races whose features changed.

    Only races that depend on laps in the batch are looked at, and only the laps these need are read. Returns
    refresh.changed_races; the published tables in ``out`` then equal a full run's."""
    spark = t.spark
    touched = batch.where(F.col("session") == "R").select("race_id").distinct()
    # Both lists are bounded by the calendar.
    affected = feat.races_affected(t.races, touched).checkpoint()
    needed = [r.race_id for r in feat.races_needed(t.races, affected).collect()]

    def inputs() -> DataFrame:
        laps = _race_current(t, needed, store)
        roster = t.qualifying.join(affected, "race_id", "left_semi")
        return feat.race_inputs(laps, t.races, roster, t.entries, t.team_points, t.results, t.forecasts).checkpoint()

    before = feat.feature_table(inputs(), preset).checkpoint()
    lap_store.upsert(spark, batch, store, quarantine)
    merged = inputs()
    changes = refresh.changed_races(before, feat.feature_table(merged, preset)).checkpoint()
    covered = changes.select(F.lit(preset).alias("preset"), "race_id")
    if not covered.isEmpty():
        publish_predictions(spark, pred.predict_races(merged.join(covered, "race_id", "left_semi"), [preset]), out, covered)
    return changes


def prediction_refresh(spark: SparkSession, base: str, preset: str = DEFAULT_PRESET, cutoff: str = "2023-07-01 00:00:00") -> DataFrame:
    """Publish predictions from the laps received before a cut-off, then bring them up to date with the later ones."""
    t = _tables(spark, base)
    out = run_dir(spark, "prediction_refresh")
    store, bad, received = f"{out}/store", f"{out}/quarantine", F.col("received_at") < F.lit(cutoff).cast("timestamp")
    lap_store.ingest(t.laps.where(received), store, bad)
    inputs = feat.race_inputs(_race_current(t, store=store), t.races, t.qualifying, t.entries, t.team_points, t.results, t.forecasts)
    publish_predictions(spark, pred.predict_races(inputs.checkpoint(), [preset]), out,
                        t.races.select(F.lit(preset).alias("preset"), "race_id"))
    return refresh_predictions(t, t.laps.where(~received), store, bad, out, preset)


# ------------------------------------------------------------- entry points

def race_prediction_run(spark: SparkSession, base: str, season: int | None = None,
                        refs: list[str] | None = None, preset: str = DEFAULT_PRESET,
                        out: str | None = None) -> DataFrame:
    """Resolve event references, then train, predict and publish those races.

    Re-running for the same races replaces their outputs only. Read published
    tables with ``read_published``."""
    if preset not in PRESETS:
        raise ValueError(f"unknown preset {preset!r}; choose one of {sorted(PRESETS)}")
    t = _tables(spark, base)
    season = season if season is not None else _latest_season(t)
    refs = refs if refs is not None else ["1", "2"]
    chosen, unmatched = calendar.resolve_events(t.races, season, refs)
    for ref in unmatched:
        log.warning("event reference %r matches no race in season %s", ref, season)
    ids = chosen.select("race_id")
    # Only the laps of the races these inputs depend on are read: a list
    # bounded by the calendar, pushed into the scan as an IN filter.
    needed = [r.race_id for r in feat.races_needed(t.races, ids).collect()]
    inputs = feat.race_inputs(_race_laps(t, needed), t.races, t.qualifying.join(ids, "race_id", "left_semi"),
                              t.entries, t.team_points, t.results, t.forecasts).checkpoint(eager=True)
    scored = pred.predict_races(inputs, [preset])
    out = out or run_dir(spark, "race_prediction_run")
    covered = ids.select(F.lit(preset).alias("preset"), "race_id")
    return publish_predictions(spark, scored, out, covered).select(*pred.PREDICTION_COLUMNS)


def race_pace_report(spark: SparkSession, base: str, season: int | None = None, ref: str = "1",
                     out: str | None = None) -> DataFrame:
    """Clean-air leaderboard of the races a reference names; the per-race
    summary is written beside it."""
    t = _tables(spark, base)
    season = season if season is not None else _latest_season(t)
    chosen = [r.race_id for r in calendar.resolve_event(t.races, season, ref).collect()]
    if not chosen:
        log.error("event reference %r matches no race in season %s", ref, season)
    cur = _race_laps(t, chosen)
    races = t.races.where(F.col("race_id").isin(chosen))
    out = out or run_dir(spark, "race_pace_report")
    modes = _modes(cur)
    clean_air.clean_air_summary(cur, races, modes).write.mode("overwrite").parquet(f"{out}/summary")
    return clean_air.pace_leaderboard(clean_air.clean_air_pace(cur, races, modes))


def _one_race(races: DataFrame, season: int, ref: str) -> int:
    hits = calendar.resolve_event(races, season, ref).collect()
    if len(hits) != 1:
        names = [f"{h.race_id} ({h.series}: {h.event_name})" for h in hits]
        raise ValueError(f"reference {ref!r} in season {season} must name one race; candidates: {names}")
    return hits[0].race_id


def wet_score_report(spark: SparkSession, base: str, wet_season: int | None = None, wet_ref: str | None = None,
                     dry_season: int | None = None, dry_ref: str | None = None) -> DataFrame:
    """Wet-weather score of every driver from a named wet and dry race.

    Without arguments, the first wet race whose name is unique in its season
    is compared with its dry reference (named by race name as well)."""
    t = _tables(spark, base)
    if wet_ref is None:
        wet_season, wet_ref, dry_season, dry_ref = _default_wet_pair(t)
    wet_id = _one_race(t.races, wet_season, wet_ref)
    dry_id = _one_race(t.races, dry_season, dry_ref)
    return wet.wet_index_pair(_race_current(t, [wet_id, dry_id]), wet_id, dry_id)


def _default_wet_pair(t: Tables):
    pairs = calendar.dry_reference(t.races)
    r = t.races.select("race_id", "season", "event_name")
    counts = t.races.groupBy("season", "event_name").count().where("count = 1").drop("count")
    uniq = r.join(counts, ["season", "event_name"])
    w = uniq.select(F.col("race_id").alias("wet_race_id"), F.col("season").alias("ws"), F.col("event_name").alias("wn"))
    d = uniq.select(F.col("race_id").alias("dry_race_id"), F.col("season").alias("ds"), F.col("event_name").alias("dn"))
    row = pairs.join(w, "wet_race_id").join(d, "dry_race_id").orderBy("wet_race_id").first()
    if row is None:
        raise ValueError("no wet race with a uniquely named dry reference")
    return row.ws, row.wn, row.ds, row.dn


__all__ = [n for n in dir() if not n.startswith("_") and n not in ("annotations", "logging")]
