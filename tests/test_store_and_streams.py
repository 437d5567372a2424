"""Laws of the lap store and the streaming jobs on the small odd tables
(nulls, repeated rows, corrections)."""

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from conftest import data_dir
from test_operators import lap, laps_df
from pitwall.operators import laps as lapops
from pitwall.sources import lap_store
from pitwall.sources.tables import LAP_COLUMNS, read_table
from pitwall.streaming.live import ForecastFeedJob, LapFeedJob, View, lap_views, read_view
from pitwall.operators.weather import race_weather_from_forecasts
from pitwall.operators import clean_air, racecraft


@pytest.fixture(scope="module")
def odd_laps(spark):
    return read_table(spark, data_dir("odd"), "laps").cache()


def test_ingest_laws(spark, odd_laps, scratch):
    lap_store.ingest(odd_laps, f"{scratch}/store", f"{scratch}/q")
    store = lap_store.read_store(spark, f"{scratch}/store").cache()
    assert store.count() == store.select("lap_id").distinct().count()
    assert store.subtract(odd_laps).count() == 0   # every row is an input row
    assert_same(store, lapops.current_laps(odd_laps).toPandas())
    q = spark.read.parquet(f"{scratch}/q")
    assert q.count() == lapops.split_messages(odd_laps)[1].count() and q.where("reason is null").count() == 0
    # adding copies of rows and re-ingesting changes nothing
    lap_store.ingest(odd_laps.unionByName(odd_laps.limit(500)).repartition(7), f"{scratch}/store2", f"{scratch}/q2")
    assert_same(lap_store.read_store(spark, f"{scratch}/store2"), store.toPandas())


@pytest.mark.parametrize("fraction", [0.2, 0.5, 0.9])
def test_upsert_equals_full_ingest_for_any_cutoff(spark, odd_laps, scratch, fraction):
    lo, hi = odd_laps.agg(F.min("received_at"), F.max("received_at")).first()
    cut = lo + (hi - lo) * fraction
    store = f"{scratch}/store"
    lap_store.ingest(odd_laps.where(F.col("received_at") < F.lit(cut)), store, f"{scratch}/q")
    batch = odd_laps.where(F.col("received_at") >= F.lit(cut))
    lap_store.upsert(spark, batch, store, f"{scratch}/q")
    expected = lapops.current_laps(odd_laps).toPandas()
    assert_same(lap_store.read_store(spark, store), expected)
    lap_store.upsert(spark, batch, store)                       # the same batch again
    assert_same(lap_store.read_store(spark, store), expected)


def test_older_message_never_replaces_stored_one(spark, odd_laps, scratch):
    store = f"{scratch}/store"
    lap_store.ingest(odd_laps, store, f"{scratch}/q")
    old = odd_laps.withColumn("received_at", F.col("received_at") - F.expr("INTERVAL 3650 DAYS")) \
        .withColumn("lap_ms", F.lit(1))
    lap_store.upsert(spark, old.limit(300), store)
    assert_same(lap_store.read_store(spark, store), lapops.current_laps(odd_laps).toPandas())


def test_backfill_replaces_only_chosen_seasons(spark, odd_laps, scratch):
    store = f"{scratch}/store"
    lap_store.ingest(odd_laps, store, f"{scratch}/q")
    seasons = sorted(r.season for r in odd_laps.select("season").distinct().collect())
    first = seasons[-1]
    keep = lap_store.read_store(spark, store).where(F.col("season") < first).toPandas()
    # rebuild the last season from a feed that lost one race of it entirely
    race = odd_laps.where(F.col("season") == first).select("race_id").first().race_id
    feed = odd_laps.where(F.col("race_id") != race)
    lap_store.backfill(feed, store, f"{scratch}/qb", first, first)
    after = lap_store.read_store(spark, store)
    assert_same(after.where(F.col("season") < first), keep)
    assert_same(after.where(F.col("season") == first),
                lapops.current_laps(feed).where(F.col("season") == first).toPandas())
    assert after.where(F.col("race_id") == race).count() == 0
    lap_store.backfill(feed, store, f"{scratch}/qb", first, first)   # idempotent
    again = lap_store.read_store(spark, store)
    assert_same(again.where(F.col("season") == first),
                lapops.current_laps(feed).where(F.col("season") == first).toPandas())


def write_feed(df, folder, parts, order_col):
    """Split a table into files in arrival order, as a feed would deliver them."""
    (df.repartitionByRange(parts, order_col).sortWithinPartitions(order_col)
     .write.mode("overwrite").parquet(folder))
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    return [os.path.join(folder, f) for f in files]


def test_lap_stream_resumes_after_stop(spark, odd_laps, scratch):
    races = read_table(spark, data_dir("odd"), "races")
    files = write_feed(odd_laps, f"{scratch}/all", 6, "received_at")
    feed = f"{scratch}/feed"
    os.makedirs(feed)
    for f in files[:3]:
        os.link(f, os.path.join(feed, os.path.basename(f)))
    views = lap_views(races)
    job = LapFeedJob(spark, feed, f"{scratch}/out", views, files_per_batch=1)
    job.run()                                       # stops at the end of what is there
    for f in files[3:]:
        os.link(f, os.path.join(feed, os.path.basename(f)))
    LapFeedJob(spark, feed, f"{scratch}/out", views, files_per_batch=2).run()   # restart
    current = lapops.current_laps(odd_laps)
    assert_same(lap_store.read_store(spark, job.store), current.toPandas())
    mean = lapops.mean_lap_time(current)
    assert_same(read_view(spark, job.view_path("mean_lap_time"), mean.columns), mean.toPandas())
    pace = clean_air.clean_air_pace(current, races)
    assert_same(read_view(spark, job.view_path("clean_air_pace"), pace.columns), pace.toPandas())
    silent = racecraft.stopped_cars(current)
    assert_same(read_view(spark, job.view_path("stopped_cars"), silent.columns), silent.toPandas())
    quality = lapops.lap_quality_report(odd_laps)
    assert_same(read_view(spark, job.view_path("lap_quality"), quality.columns), quality.toPandas())
    quarantined = spark.read.parquet(f"{scratch}/out/quarantine")
    assert quarantined.count() == lapops.split_messages(odd_laps)[1].count()


def test_forecast_stream_matches_batch(spark, scratch):
    base = data_dir("odd")
    fc = read_table(spark, base, "forecasts")
    races = read_table(spark, base, "races")
    write_feed(fc, f"{scratch}/feed", 4, "fetched_at")
    job = ForecastFeedJob(spark, f"{scratch}/feed", races, f"{scratch}/out", files_per_batch=1)
    job.run()
    assert_same(job.result(), race_weather_from_forecasts(fc, races).toPandas())
    assert all("race_group=" in f for f in _files(f"{scratch}/out/slots") + _files(f"{scratch}/out/views"))


def test_live_prediction_ends_equal_to_batch(spark):
    from pitwall.plans import catalog
    from pitwall.streaming import jobs

    base = data_dir("odd")
    live = jobs.live_race_prediction(spark, base, "clean_air")
    batch = catalog.predict_race_clean_air(spark, base)
    assert_same(live, batch.toPandas())


def test_live_prediction_resumes_after_stop(spark, scratch):
    from pitwall.plans import catalog
    from pitwall.streaming.live import LivePredictionJob

    base = data_dir("odd")
    order = {"qualifying": "race_id", "entries": "race_id", "team_points": "race_id",
             "forecasts": "fetched_at"}
    parts = {name: write_feed(read_table(spark, base, name), f"{scratch}/all/{name}", 2, col)
             for name, col in order.items()}
    feeds = f"{scratch}/feeds"
    for name in order:
        os.makedirs(f"{feeds}/{name}.parquet")

    def deliver(files):
        for f in files:
            name = os.path.basename(os.path.dirname(f))
            os.link(f, f"{feeds}/{name}.parquet/{os.path.basename(f)}")

    race_laps = lapops.current_laps(read_table(spark, base, "laps").where(F.col("session") == "R")).cache()
    races, results = read_table(spark, base, "races"), read_table(spark, base, "results")

    def job():
        return LivePredictionJob(spark, feeds, race_laps, races, results, "clean_air", f"{scratch}/out")

    deliver([fs[0] for fs in parts.values()])
    job().run()
    deliver([f for fs in parts.values() for f in fs[1:]])
    job().run()   # restart from the saved progress
    assert_same(job().result(), catalog.predict_race_clean_air(spark, base).toPandas())


def test_race_whose_messages_all_turned_bad_ends_empty(spark, odd_laps, scratch):
    store, bad = f"{scratch}/store", f"{scratch}/q"
    race = odd_laps.first().race_id
    lap_store.ingest(odd_laps, store, bad)
    before = lap_store.read_store(spark, store).toPandas()
    spoiled = odd_laps.where(F.col("race_id") == race).withColumn("driver", F.lit(" "))   # made up for the test
    lap_store.ingest(spoiled, store, bad)
    assert_same(lap_store.read_store(spark, store), before[before.race_id != race])
    lap_store.upsert(spark, odd_laps.where(F.col("race_id") == race), store)
    assert_same(lap_store.read_store(spark, store), before)


def test_repeated_runs_quarantine_once(spark, odd_laps, scratch):
    expected = lapops.split_messages(odd_laps)[1].count()
    for _ in range(2):
        lap_store.ingest(odd_laps, f"{scratch}/store", f"{scratch}/q")
    lap_store.upsert(spark, odd_laps, f"{scratch}/store", f"{scratch}/q")
    assert spark.read.parquet(f"{scratch}/q").count() == expected > 0


def test_landed_files_do_not_grow_with_batches(spark, scratch):
    from pitwall.streaming.live import _land

    def parquet_files():
        return sum(f.endswith(".parquet") for _, _, files in os.walk(f"{scratch}/landed") for f in files)

    counts = []
    for batch_id in range(6):
        rows = spark.createDataFrame([(7, f"D{batch_id}")], "race_id bigint, driver string")
        got = _land(spark, rows, f"{scratch}/landed", batch_id, [7])
        counts.append(parquet_files())
        assert got.count() == batch_id + 1
    assert _land(spark, rows, f"{scratch}/landed", 5, [7]).count() == 6    # the last batch again
    assert counts[-1] == counts[0] == 1


def test_landed_files_do_not_grow_with_races(spark, scratch):
    """A file costs milliseconds however small it is, so a long calendar must not mean a file for each race."""
    from pitwall.streaming.live import _land

    races = list(range(300))
    rows = spark.createDataFrame([(race, "first") for race in races], "race_id bigint, driver string")
    _land(spark, rows, f"{scratch}/landed", 0, races)
    assert len(_files(f"{scratch}/landed")) <= 64
    got = _land(spark, rows.where("race_id = 5").replace("first", "second"), f"{scratch}/landed", 1, [5])
    assert sorted(tuple(r) for r in got.collect()) == [(5, "first"), (5, "second")]
    assert _land(spark, rows.where("race_id = 6"), f"{scratch}/landed", 2, [6]).count() == 2


def test_live_view_of_an_empty_feed_has_no_rows(spark, scratch):
    from pitwall.streaming.jobs import MEAN_LAP_COLUMNS

    os.makedirs(f"{scratch}/feed")
    job = LapFeedJob(spark, f"{scratch}/feed", f"{scratch}/out", {"mean_lap_time": lap_views(None)["mean_lap_time"]})
    job.run()
    assert job.view("mean_lap_time", MEAN_LAP_COLUMNS).count() == 0


def test_lap_feed_keeps_no_copy_of_a_batch(spark, scratch):
    kept, before = [], spark.sparkContext._jsc.getPersistentRDDs().size()

    def look(current):
        kept.append(spark.sparkContext._jsc.getPersistentRDDs().size() - before)
        return current.select("race_id").distinct()

    LapFeedJob(spark, f"{data_dir('sf0.001')}/laps[.]parquet", scratch, {"races": View(look)}).run()
    assert kept and max(kept) <= 0


def test_first_ingest_reads_the_feed_twice(spark, scratch, monkeypatch):
    """Once for bad and once for good messages, and a rerun looks for bad ones only in races that it covers."""
    scans = []

    def scanned(df, path, **options):
        plan = df._jdf.queryExecution().executedPlan().toString()
        scans.append(plan.count("laps.parquet"))
        write(df, path, **options)

    write = lap_store.write_result
    monkeypatch.setattr(lap_store, "write_result", scanned)
    lap_store.ingest(read_table(spark, data_dir("odd"), "laps"), f"{scratch}/store", f"{scratch}/q")
    assert scans == [1, 1]


def test_quarantine_reads_only_touched_races(spark, odd_laps, scratch):
    lap_store.ingest(odd_laps, f"{scratch}/store", f"{scratch}/q")
    before = spark.read.parquet(f"{scratch}/q").toPandas()
    races = sorted(before.race_id.unique().tolist())
    files = {f for f in _files(f"{scratch}/q") if f"race_id={races[0]}/" not in f}
    again = odd_laps.where(F.col("race_id") == races[0])
    more = again.limit(3).withColumn("driver", F.lit(" "))   # made up for the test
    lap_store.upsert(spark, again.union(more), f"{scratch}/store", f"{scratch}/q")
    assert files <= set(_files(f"{scratch}/q")) and len(races) > 1
    assert spark.read.parquet(f"{scratch}/q").count() == len(before) + more.count()


def test_live_store_has_as_many_folders_however_many_races(spark, scratch):
    """Laps of 300 races, made up for the test, arrive in two batches; the second one corrects a lap of one race."""
    from pitwall.sources.sinks import RACE_GROUPS
    rows = [lap(race_id, "AAA", 1, 1, 0, 90_000, race=race_id) for race_id in range(300)]
    first = laps_df(spark, rows)
    second = first.where("race_id = 7").withColumn("lap_ms", F.lit(80_000).cast("bigint")).withColumn(
        "received_at", F.col("received_at") + F.expr("interval 1 hour"))
    assert lap_store.upsert(spark, first, f"{scratch}/live", grouped=True).count() == 300
    assert len({os.path.dirname(f) for f in _files(f"{scratch}/live")}) <= RACE_GROUPS
    changed = lap_store.upsert(spark, second, f"{scratch}/live", grouped=True).collect()
    assert [(r.race_id, r.lap_ms) for r in changed] == [(7, 80_000)]
    assert_same(lap_store.read_store(spark, f"{scratch}/live"), first.where("race_id != 7").union(second).toPandas())


def _files(folder):
    return [os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")]
