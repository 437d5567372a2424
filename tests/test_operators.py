"""Hand-worked cases for the operators. All rows are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from pitwall.functions.columns import place_label, seconds_label
from pitwall.operators import calendar, clean_air, laps as lapops, roster, weather, wet
from pitwall.plans import features as feat
from pitwall.plans.presets import get_preset
from pitwall.sources.forecasts import forecast_slots
from pitwall.sources.tables import LAP_COLUMNS, SCHEMAS

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def lap(lap_id, driver, n, pos, start_s, lap_s, compound="HARD", accurate=True, race=1, session="R",
        end=True, sectors=(1000, 1000, 1000), received=T0, season=2024):
    start = None if start_s is None else int(round(start_s * 1000))
    ms = None if lap_s is None else int(round(lap_s * 1000))
    end_ms = (start or 0) + (ms or 0) if end else None
    return (lap_id, season, race, session, driver, n, ms, *sectors, accurate, compound, pos, start, end_ms, received)


def laps_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["laps"])


def races_df(spark, rows):
    """rows: (race_id, season, round, series, event_name, aliases, circuit_id, track_km, date, start, temp, cond)"""
    return spark.createDataFrame(rows, SCHEMAS["races"])


def race(race_id, season=2024, rnd=1, series="S", name="Alpha GP", aliases=("Alpha",), circuit=7, km=5.0,
         date=dt.date(2024, 3, 1), start="2024-03-01 15:00:00", temp=20.0, cond="dry"):
    return (race_id, season, rnd, series, name, list(aliases), circuit, km, date, start, temp, cond)


def clean_air_case(spark):
    rows = [
        lap(1, "AAA", 1, 1, 0, 95),
        lap(2, "AAA", 2, 1, 100, 90),
        lap(3, "BBB", 2, 2, 100, 91),
        lap(4, "CCC", 2, 3, 100.001, 92),
        lap(5, "AAA", 3, 1, 190, 89, compound="SOFT"),
        lap(6, "BBB", 3, 2, 190, 93),
        lap(7, "CCC", 3, 3, None, 94),
        lap(8, "AAA", 4, 1, 279, 120, accurate=False),
        lap(9, "BBB", 4, None, 284, 90),
    ]
    return laps_df(spark, rows), races_df(spark, [race(1)])


def test_clean_air_hand_case(spark):
    laps, races = clean_air_case(spark)
    cur = lapops.current_laps(laps)
    clean = sorted(r.lap_id for r in clean_air.clean_air_laps(cur).collect())
    assert clean == [2, 4, 6, 7]
    pace = {r.driver: r for r in clean_air.clean_air_pace(cur, races).collect()}
    assert {d: (p.compound, p.clean_laps, p.pace_s) for d, p in pace.items()} == {
        "AAA": ("HARD", 1, 90.0), "BBB": ("HARD", 1, 93.0), "CCC": ("HARD", 2, 93.0)}
    assert pace["AAA"].pace_s_per_km == pytest.approx(18.0)
    board = [(r.pace_rank, r.driver) for r in clean_air.pace_leaderboard(
        clean_air.clean_air_pace(cur, races)).orderBy("pace_rank").collect()]
    assert board == [(1, "AAA"), (2, "BBB"), (3, "CCC")]
    summary = clean_air.clean_air_summary(cur, races).first()
    assert (summary.compound, summary.clean_laps, summary.drivers, summary.candidate_laps) == ("HARD", 4, 3, 5)


def test_modal_compound_tie_goes_to_first_name_and_ignores_null(spark):
    rows = [lap(1, "A", 2, 1, 0, 90, compound="SOFT"), lap(2, "B", 2, 2, 0, 90, compound="HARD"),
            lap(3, "C", 2, 3, 0, 90, compound=None), lap(4, "D", 2, 4, 0, 90, compound=None),
            lap(5, "E", 2, 5, 0, 90, compound=None)]
    m = clean_air.modal_compound(lapops.current_laps(laps_df(spark, rows))).first()
    assert (m.compound, m.compound_laps, m.valid_laps) == ("HARD", 1, 5)


def test_track_length_zero_gives_null_pace_per_km(spark):
    laps, _ = clean_air_case(spark)
    races = races_df(spark, [race(1, km=0.0)])
    rows = clean_air.clean_air_pace(lapops.current_laps(laps), races).collect()
    assert all(r.pace_s_per_km is None for r in rows)


def test_current_laps_keep_latest_good_message(spark):
    later = T0 + dt.timedelta(hours=3)
    rows = [
        lap(1, "AAA", 2, 1, 0, 90), lap(1, "AAA", 2, 1, 0, 90),           # exact copy
        lap(2, "BBB", 2, 2, 0, 91), lap(2, "BBB", 2, 2, 0, 95, received=later),  # correction
        lap(3, "CCC", 2, 3, 0, 92), lap(3, "CCC", 2, 3, 0, -1, received=later),  # bad correction
        lap(4, " ", 2, 4, 0, 92),                                         # blank driver
        lap(5, "DDD", 0, 4, 0, 92),                                       # lap 0
        lap(6, "EEE", 2, 5, 0, 92, session="X"),                          # unknown session
    ]
    cur = {r.lap_id: r.lap_ms for r in lapops.current_laps(laps_df(spark, rows)).collect()}
    assert cur == {1: 90000, 2: 95000, 3: 92000}
    good, bad = lapops.split_messages(laps_df(spark, rows))
    reasons = sorted(r.reason for r in bad.collect())
    assert reasons == ["bad_lap_number", "blank_driver", "non_positive_lap_ms", "unknown_session"]


def test_lap_quality_counts(spark):
    later = T0 + dt.timedelta(hours=3)
    rows = [lap(1, "AAA", 2, 1, 0, 90), lap(1, "AAA", 2, 1, 0, 90),
            lap(2, "BBB", 2, 2, 0, 91), lap(2, "BBB", 2, None, 0, 95, received=later),
            lap(3, "CCC", 0, 3, 0, 92)]
    q = lapops.lap_quality_report(laps_df(spark, rows)).first()
    assert (q.messages, q.repeated_messages, q.corrected_laps, q.bad_messages, q.current_laps,
            q.null_position) == (5, 1, 1, 1, 2, 1)


def test_wet_index_pair(spark):
    rows = [lap(1, "AAA", 2, 1, 0, 99, race=10), lap(2, "AAA", 3, 1, 0, 101, race=10),
            lap(3, "AAA", 2, 1, 0, 80, race=20), lap(4, "AAA", 3, 1, 0, None, race=20),
            lap(5, "BBB", 2, 2, 0, 76, race=10), lap(6, "BBB", 2, 2, 0, 80, race=20),
            lap(7, "CCC", 2, 3, 0, 70, race=10)]
    out = {r.driver: r for r in wet.wet_index_pair(lapops.current_laps(laps_df(spark, rows)), 10, 20).collect()}
    assert set(out) == {"AAA", "BBB"}
    assert out["AAA"].delta_s == pytest.approx(20.0) and out["AAA"].wet_change_pct == pytest.approx(25.0)
    assert out["BBB"].delta_s == pytest.approx(-4.0) and out["BBB"].wet_change_pct == pytest.approx(-5.0)


def test_driver_wet_factor_takes_latest_earlier_wet_race(spark):
    races = races_df(spark, [
        race(1, date=dt.date(2023, 3, 1), cond="dry"),
        race(2, date=dt.date(2023, 6, 1), cond="wet"),
        race(3, date=dt.date(2024, 3, 1), cond="wet"),
        race(4, date=dt.date(2024, 3, 1), cond="dry", circuit=8),
        race(5, date=dt.date(2024, 6, 1), cond="dry", circuit=8)])
    wi = spark.createDataFrame([(2, 1, "AAA", 1.0, 1.0, 0.0, 5.0), (3, 1, "AAA", 1.0, 1.0, 0.0, 7.0)],
                               "wet_race_id long, dry_race_id long, driver string, wet_mean_s double, "
                               "dry_mean_s double, delta_s double, wet_change_pct double")
    got = {r.race_id: (r.source_race_id, r.wet_change_pct) for r in wet.driver_wet_factor(wi, races).collect()}
    assert got == {3: (2, 5.0), 4: (2, 5.0), 5: (3, 7.0)}


def test_team_score_and_driver_team(spark):
    tp = spark.createDataFrame([(1, "Red ", 200.0), (1, "blue", 50.0), (1, "GREEN", 0.0),
                                (2, "red", 0.0), (2, "blue", 0.0)], SCHEMAS["team_points"])
    got = {(r.race_id, r.team): r.team_score for r in roster.team_score(tp).collect()}
    assert got == {(1, "red"): 1.0, (1, "blue"): 0.25, (1, "green"): 0.0, (2, "red"): None, (2, "blue"): None}
    q = spark.createDataFrame([(1, "aaa", 80.0), (1, " AAA", float("nan")), (1, "bbb", 0.0), (1, "ccc", 81.0)],
                              SCHEMAS["qualifying"])
    ent = spark.createDataFrame([(1, "AAA", "Red", 1), (1, "BBB", "red", 2), (1, "BBB", "Blue", 2),
                                 (1, "CCC", None, 3)], SCHEMAS["entries"])
    r = roster.roster_clean(q)
    assert {x.driver: (x.quali_s, x.n_rows) for x in r.collect()} == {
        "AAA": (80.0, 2), "BBB": (None, 1), "CCC": (81.0, 1)}
    dts = {x.driver: (x.team, x.team_score) for x in roster.driver_team_score(r, ent, tp).collect()}
    assert dts == {"AAA": ("red", 1.0), "BBB": (None, None), "CCC": (None, None)}


def test_lookup_key_audit_counts_null_as_a_value(spark):
    ent = spark.createDataFrame([(1, "AAA", "Red", 1), (1, "aaa ", None, 1), (1, "BBB", "x", 2),
                                 (1, "BBB", "X ", 2)], SCHEMAS["entries"])
    tp = spark.createDataFrame([(1, "red", 1.0)], SCHEMAS["team_points"])
    q = spark.createDataFrame([(1, "AAA", 80.0)], SCHEMAS["qualifying"])
    got = {(r.key_value): (r.n_rows, r.n_values, r.conflict)
           for r in roster.lookup_key_audit(ent, tp, q).collect()}
    assert got == {"AAA": (2, 2, True), "BBB": (2, 1, False)}


def test_rain_rules(spark):
    df = spark.createDataFrame([(80.0, 2.0, 0.75), (80.0, 2.0, 0.74), (80.0, None, 0.75)],
                               "quali_s double, wet_change_pct double, rain_prob double")
    r = feat.rain_rules()
    got = [tuple(x) for x in df.select(r["add"], r["mult"], r["flat"]).collect()]
    assert got[0] == pytest.approx((82.0, 81.6, 84.0))
    assert got[1] == (80.0, 80.0, 80.0)
    assert got[2][0] is None and got[2][1] is None and got[2][2] == pytest.approx(84.0)


def forecast_rows(spark):
    good = ('{"list":[{"dt_txt":"2024-03-01 12:00:00","pop":0.2,"main":{"temp":10}},'
            '{"dt_txt":"2024-03-01 15:00:00","pop":0.8,"main":{"temp":18.5}},'
            '{"dt_txt":"2024-03-01 15:00:00","pop":0.1,"main":{"temp":11}}]}')
    older = '{"list":[{"dt_txt":"2024-03-01 15:00:00","main":{"temp":5}}]}'
    return spark.createDataFrame([
        (1, 1, T0, good), (2, 1, T0 - dt.timedelta(days=1), older), (3, 2, T0, None),
        (4, 2, T0, '{"cod":"401"}'), (5, 2, T0, '{"list":[{"dt_txt":"2024'), (6, 3, T0, '{"list":[]}'),
    ], SCHEMAS["forecasts"])


def test_payloads_of_one_file_are_parsed_by_all_cores(spark):
    slots, bad = forecast_slots(forecast_rows(spark).coalesce(1))
    for parsed in (slots, bad):
        assert parsed.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
        assert "Exchange" not in parsed._jdf.queryExecution().executedPlan().toString()


def test_forecast_slots_and_quarantine(spark):
    slots, bad = forecast_slots(forecast_rows(spark))
    assert slots.count() == 4
    assert {r.fetch_id: r.reason for r in bad.collect()} == {3: "null_payload", 4: "no_list", 5: "invalid_json"}
    s = {(r.fetch_id, r.slot_pos): (r.slot_time, r.pop, r.temp_c) for r in slots.collect()}
    assert s[(1, 1)] == ("2024-03-01 15:00:00", 0.8, 18.5) and s[(2, 0)][1] is None


def test_race_weather_first_slot_of_latest_fetch_else_fallback(spark):
    slots, _ = forecast_slots(forecast_rows(spark))
    races = races_df(spark, [race(1), race(2, temp=25.0), race(3)])
    got = {r.race_id: (r.fetch_id, r.rain_prob, r.temp_c, r.is_fallback)
           for r in weather.race_weather(slots, races).collect()}
    assert got == {1: (1, 0.8, 18.5, False), 2: (None, 0.0, 25.0, True), 3: (None, 0.0, 20.0, True)}


def test_resolve_event_by_round_name_and_alias(spark):
    races = races_df(spark, [
        race(1, rnd=1, name="Alpha  Grand Prix", aliases=("Northland", " ALPHA gp ")),
        race(2, rnd=2, series="T", name="Beta GP", aliases=("Alpha grand   prix",)),
        race(3, season=2023, rnd=1, name="Alpha Grand Prix")])
    got = {r.race_id: r.matched_by for r in calendar.resolve_event(races, 2024, " alpha grand prix").collect()}
    assert got == {1: "name", 2: "alias"}
    assert {r.race_id for r in calendar.resolve_event(races, 2024, " 2 ").collect()} == {2}
    assert {r.race_id: r.matched_by for r in calendar.resolve_event(races, 2024, "alpha gp").collect()} == {1: "alias"}
    assert calendar.resolve_event(races, 2024, "Gamma").count() == 0


def test_history_map_takes_later_visit(spark):
    races = races_df(spark, [race(1, season=2023, date=dt.date(2023, 3, 1)),
                             race(2, season=2023, date=dt.date(2023, 9, 1)),
                             race(3, season=2024), race(4, season=2024, series="U")])
    got = {r.race_id: r.history_race_id for r in calendar.history_race_map(races).collect()}
    assert got == {3: 2}


def test_position_change_counts_earlier_visits_once(spark):
    races = races_df(spark, [race(1, season=2022, date=dt.date(2022, 3, 1)),
                             race(2, season=2023, date=dt.date(2023, 3, 1)),
                             race(3, season=2024, date=dt.date(2024, 3, 1))])
    res = spark.createDataFrame([(1, "AAA", 5, 2, "Finished"), (1, "AAA", 5, 2, "Finished"),
                                 (2, "AAA", 1, 4, "Finished"), (2, "BBB", 0, 1, "Finished"),
                                 (2, "CCC", 3, None, "DNF")], SCHEMAS["results"])
    got = {(r.race_id, r.driver): (r.races_counted, r.position_change)
           for r in roster.position_change(res, races).collect()}
    assert got == {(2, "AAA"): (1, 3.0), (3, "AAA"): (2, 0.0)}


def test_fills_mean_and_median(spark):
    rows = [(1, "A", 1.0), (1, "B", 2.0), (1, "C", 3.0), (1, "D", 10.0), (1, "E", None), (2, "F", None)]
    df = spark.createDataFrame(rows, "race_id long, driver string, x double")
    mean = {r.driver: r.x for r in df.select("driver", feat._mean_fill("x")).collect()}
    median = {r.driver: r.x for r in df.select("driver", feat._median_fill("x")).collect()}
    assert mean["E"] == 4.0 and median["E"] == 2.5 and mean["F"] == 0.0 and median["F"] == 0.0


@pytest.mark.parametrize("n,preset,expected", [(11, "sectors", 3), (13, "sectors", 3), (14, "sectors", 3),
                                               (15, "sectors", 3), (13, "clean_air", 4), (10, "clean_air", 3)])
def test_holdout_split_has_exact_size(spark, n, preset, expected):
    rows = [(7, f"D{i:02d}", 90.0 + i) for i in range(n)] + [(7, "NOLABEL", None)]
    df = spark.createDataFrame(rows, "race_id long, driver string, label double")
    out = feat.holdout_split(df, get_preset(preset))
    got = {r.driver: r.is_test for r in out.collect()}
    assert sum(1 for v in got.values() if v) == expected and got["NOLABEL"] is None
    again = {r.driver: r.is_test for r in feat.holdout_split(df.repartition(5), get_preset(preset)).collect()}
    assert again == got




def test_place_labels(spark):
    df = spark.createDataFrame([(1, "ABC", 92.3455), (2, "DEF", 90.0), (3, "GHI", None), (1, "JKL", 0.0004999)],
                               "r int, d string, s double")
    got = [r.l for r in df.select(place_label("r", "d", "s").alias("l")).collect()]
    assert got == ["P1: ABC 92.346 s", "P2: DEF 90.000 s", "P3: GHI no time", "P1: JKL 0.000 s"]
    assert df.select(seconds_label(F.lit(1.0005)).alias("x")).first().x == "1.001"


def test_lap_columns_match_schema():
    assert LAP_COLUMNS == SCHEMAS["laps"].fieldNames()


def test_interval_seconds_keep_milliseconds(spark):
    from pitwall.functions.columns import interval_seconds, interval_to_ms

    df = spark.sql("SELECT INTERVAL '0 00:01:30.423' DAY TO SECOND AS t")
    got = df.select(interval_seconds("t").alias("s"), interval_to_ms("t").alias("ms")).first()
    assert got.s == 90.423 and got.ms == 90423


def test_result_sink_round_trip(spark, scratch):
    from pitwall.sources.sinks import write_result

    df = spark.createDataFrame([(1, "AAA", 90.5), (2, "BBB", None)], "race_id long, driver string, pace_s double")
    write_result(df, f"{scratch}/p", partition_by=["race_id"])
    write_result(df.where("race_id = 2").withColumn("pace_s", F.lit(1.0)), f"{scratch}/p", partition_by=["race_id"])
    back = {r.driver: r.pace_s for r in spark.read.parquet(f"{scratch}/p").collect()}
    assert back == {"AAA": 90.5, "BBB": 1.0}
    write_result(df, f"{scratch}/c", fmt="csv")
    assert spark.read.option("header", "true").csv(f"{scratch}/c").count() == 2


def test_resolve_events_reports_unmatched_refs(spark):
    races = races_df(spark, [race(1, rnd=1, name="Alpha GP"), race(2, rnd=2, name="Beta GP", aliases=("B",))])
    found, unmatched = calendar.resolve_events(races, 2024, ["1", "beta gp", "Gamma"])
    assert {r.race_id: r.matched_by for r in found.collect()} == {1: "round", 2: "name"}
    assert unmatched == ["Gamma"]


def test_distinct_driver_estimate_is_exact_for_normal_fields(spark):
    from conftest import data_dir
    from pitwall.plans import catalog
    base = data_dir("sf0.1")
    races = spark.read.parquet(f"{base}/races.parquet").select("race_id", "series")
    exact = {(r.series, r.season): r.n for r in catalog.distinct_drivers(spark, base).join(races, "race_id")
             .join(spark.read.parquet(f"{base}/races.parquet").select("race_id", "season"), "race_id")
             .groupBy("series", "season").agg(F.countDistinct("driver").alias("n")).collect()}
    found = catalog.approx_distinct_drivers(spark, base).collect()
    assert found and all(abs(r.drivers_est - exact[r.series, r.season]) <= 0.05 * exact[r.series, r.season] for r in found)


def test_forecast_payloads_are_judged_by_json_and_list_only(spark):
    # Made-up payloads, some of them damaged on purpose.
    from pitwall.sources.forecasts import forecast_slots
    payloads = ['{"list":[{"dt_txt":"t","pop":"warm","main":{"temp":20}}, 5, null]}', '{"list":[]} junk', '{"list":[{"pop":NaN}]}',
                '{"list":{}}', '{"cod":"404"}', None, '{"list":[{"pop":0.5}', '{"list":[{"pop":0.5}]}']
    rows = spark.createDataFrame(list(enumerate(payloads)), "fetch_id long, payload string").selectExpr(
        "fetch_id", "1L race_id", "timestamp'2024-01-01' fetched_at", "payload")
    slots, bad = forecast_slots(rows)
    assert sorted((r.fetch_id, r.slot_pos, r.pop, r.temp_c) for r in slots.collect() if r.fetch_id == 0) == [
        (0, 0, None, 20.0), (0, 1, None, None), (0, 2, None, None)]
    assert [r.pop for r in slots.collect() if r.fetch_id == 7] == [0.5]
    assert {r.fetch_id: r.reason for r in bad.collect()} == {
        1: "invalid_json", 2: "invalid_json", 3: "no_list", 4: "no_list", 5: "null_payload", 6: "invalid_json"}


def test_approximate_quantiles_stay_within_their_rank_error(spark):
    from pitwall.operators.laps import approx_lap_quantiles

    n, accuracy = 20_000, 100
    laps = spark.range(n).select(F.lit(1).alias("race_id"), F.lit("R").alias("session"), F.lit("AAA").alias("driver"),
                                 (F.col("id") * 7919 % n + 1).alias("lap_ms"))    # every value from 1 to n once
    row = approx_lap_quantiles(laps, accuracy).first()
    for share, value in ((0.1, row.p10_s), (0.5, row.p50_s), (0.9, row.p90_s)):
        assert abs(value * 1000 - share * n) <= n / accuracy + 1


def test_only_one_whole_json_value_is_a_payload(spark):
    # Made-up payloads, some of them damaged on purpose; json.loads is the judge of what is one whole value.
    good = '{"list":[{"dt_txt":"t"}]}'
    payloads = [good, good + "\n", "\r\n " + good + " \t", good + good, good + " junk}", good + "\n" + good, good + "\n junk}",
                good + "," + good, good + "]", "[" + good + "]", good + "] [", good + '}, {"v":1', good[:-1], "", " ", "[]", "{}",
                '{"list":[], "list":[{"dt_txt":"t"}]}', '{"list":[]}}', '{"cod":1e400, "list":[{"dt_txt":"t"}]}']
    expected = set()
    for i, text in enumerate(payloads):
        try:
            value = json.loads(text)
        except ValueError:
            continue
        if isinstance(value, dict) and value.get("list"):
            expected.add(i)
    rows = spark.createDataFrame(list(enumerate(payloads)), "fetch_id long, payload string").selectExpr(
        "fetch_id", "1L race_id", "timestamp'2024-01-01' fetched_at", "payload")
    slots, bad = forecast_slots(rows)
    assert {r.fetch_id for r in slots.collect()} == expected
    assert {r.fetch_id for r in bad.collect()} == set(range(len(payloads))) - expected
