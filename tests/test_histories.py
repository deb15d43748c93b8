"""Versions, outliers, gaps and changes in histories against plain versions; all rows are made up for the tests."""

import datetime as dt
import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from heatcast.operators import known_weather, level_changes, load_versions, outliers, resampled_errors, stations
from heatcast.plans import jobs, load, review
from heatcast.session import scratch_path
from heatcast.sources.readings import clean_readings, reading_quality_report
from heatcast.sources.weather import PAYLOAD_SCHEMA, WEATHER_VARIABLES, station_hours
from heatcast.streaming.hourly_load import HourlyLoadStore, incremental_hourly_load
from tests.conftest import data_dir
from tests.oracle import differences

RAW = "reading_id bigint, meter_id bigint, start_time string, value string, received_at timestamp"
UTC = dt.timezone.utc


def moving_readings(spark, seed, n=220):
    """Readings of two meters in a few hours, sent again with other times, loads and junk."""
    random = np.random.default_rng(seed)
    rows = []
    for _ in range(n):
        minute = int(random.integers(0, 8)) * 20 + 60 * 24 * 31 * int(random.integers(0, 2))
        start = dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(minutes=minute)
        value = str(random.choice(["1.5", "2", "3.25", "-4", "bad", "1e3"], p=[.3, .3, .2, .1, .05, .05]))
        received = dt.datetime(2024, 3, 1, tzinfo=UTC) + dt.timedelta(minutes=int(random.integers(0, 60)))
        rows.append((int(random.integers(0, 60)), int(random.integers(1, 3)), start.isoformat(), value, received))
    return spark.createDataFrame(rows, RAW)


@pytest.mark.parametrize("seed", [1, 2])
def test_versions_give_the_table_of_any_time(spark, seed):
    raw = moving_readings(spark, seed).cache()
    versions = load_versions.hourly_load_versions(raw).cache()
    for minute in (0, 3, 17, 31, 44, 60):
        moment = dt.datetime(2024, 3, 1, 0, minute, tzinfo=UTC) if minute < 60 else dt.datetime(2025, 1, 1, tzinfo=UTC)
        expected = load.hourly_load(raw.where(F.col("received_at") <= F.lit(moment))).toPandas()
        assert differences(review.hourly_load_at(versions, moment).toPandas(), expected, ["meter_id", "hour_start"]) == []
    found = versions.toPandas().sort_values(["meter_id", "hour_start", "valid_from"])
    before = found.groupby(["meter_id", "hour_start"]).shift()
    assert not ((before.valid_to == found.valid_from) & (before.heat_load == found.heat_load) & (before.n_readings == found.n_readings)).any()


@pytest.mark.parametrize("minute", [5, 30])
def test_readings_that_return_with_another_time_leave_the_store(spark, minute):
    raw = moving_readings(spark, 3)
    merged = incremental_hourly_load(spark, raw, dt.datetime(2024, 3, 1, 0, minute, tzinfo=UTC), scratch_path(spark, "test-moved"))
    assert differences(merged.toPandas(), load.hourly_load(raw).toPandas(), ["meter_id", "hour_start"]) == []


def test_store_has_more_slices_for_more_meters_and_old_stores_open(spark):
    raw = moving_readings(spark, 4)
    many = raw.drop("meter_id").join(spark.range(100).withColumnRenamed("id", "meter_id"))
    few, more = (HourlyLoadStore(spark, scratch_path(spark, "test-layout")) for _ in range(2))
    few.merge(raw)
    more.merge(many.select(raw.columns))
    assert few.buckets < more.buckets == HourlyLoadStore(spark, more.root).buckets
    old = scratch_path(spark, "test-old-store")  # one without a layout
    clean = clean_readings(raw).withColumn("day", F.to_date(F.date_format("reading_time", "yyyy-MM-01"))).withColumn(
        "bucket", F.pmod(F.xxhash64("meter_id"), F.lit(16)).cast("int"))
    clean.write.partitionBy("day", "bucket").parquet(f"{old}/state")
    store = HourlyLoadStore(spark, old)
    store.merge(raw)
    assert (store.period, store.buckets) == ("month", 16)
    assert differences(store.hourly().toPandas(), load.hourly_load(raw).toPandas(), ["meter_id", "hour_start"]) == []


def test_quality_report_counts_the_clean_table(spark):
    raw = spark.read.parquet(f"{data_dir('odd')}/meter_readings.parquet")
    clean = {r.meter_id: r["count"] for r in clean_readings(raw).groupBy("meter_id").count().collect()}
    assert {r.meter_id: r.n_clean for r in reading_quality_report(raw).collect() if r.n_clean} == clean


def test_suspicious_readings_equal_a_plain_search(spark):
    random = np.random.default_rng(5)
    rows = []
    for meter, n in ((1, 400), (2, 7), (3, 1)):
        loads = np.round(10 + np.sin(np.arange(n) / 9) + random.normal(size=n) / 5, 2)
        loads[random.random(n) < 0.04] *= -3
        loads[100:140] = 5.0
        times = np.cumsum(random.integers(1, 200, n))
        rows += [(meter, dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(minutes=int(t)), float(v)) for t, v in zip(times, loads)]
    expected = set()
    for meter in (1, 2, 3):
        own = sorted(r for r in rows if r[0] == meter)
        for i, (_, time, value) in enumerate(own):
            near = np.array([r[2] for r in own[max(0, i - 12):i + 13]])
            median = np.median(near)
            if abs(value - median) > 10 * np.median(np.abs(near - median)):
                expected.add((meter, time.replace(tzinfo=None), value))
    df = spark.createDataFrame(rows, "meter_id long, reading_time timestamp, load double")
    for stretch in (30, 20_000):
        got = outliers.suspicious_readings(df, stretch=stretch).collect()
        assert {(r.meter_id, r.reading_time, r.load) for r in got} == expected and len(got) == len(expected)


def payloads(spark):
    """Months of made-up weather, some fetched again later; one station changes its region."""
    random, rows = np.random.default_rng(6), []
    for i, (station, day, fetched) in enumerate(itertools.product("abc", (0, 1, 2), (5, 30, 70))):
        if random.random() < 0.7:
            hours = [f"2024-01-{1 + day:02d}T{h:02d}:00" for h in range(0, 24, 6)]
            values = {v: [None if random.random() < 0.3 else float(random.integers(0, 50)) for _ in hours] for v in WEATHER_VARIABLES}
            region = "r2" if station == "c" and fetched == 70 else "r1"
            at = dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(hours=fetched, minutes=int(random.integers(0, 2)) * 30)
            rows.append((i, station, region, 60.0 + ord(station) / 10, 25.0 + i / 100, at, {"time": hours, **values}))
    return spark.createDataFrame(rows, PAYLOAD_SCHEMA)


def test_known_weather_equals_a_rebuild_for_each_origin(spark):
    sent = payloads(spark).cache()
    hours = [dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(hours=h) for h in range(0, 110, 4)]
    asked = spark.createDataFrame([(r, h) for r in ("r1", "r2", "r3") for h in hours], "region_code string, origin timestamp")
    got = {(r.region_code, r.origin): r for r in known_weather.weather_known_at(asked, sent).collect()}
    for hour in hours:
        clock = hour.replace(tzinfo=None) + dt.timedelta(hours=2)
        known = station_hours(sent.where(F.col("fetched_at") <= F.lit(hour))).where(F.col("local_time") <= F.lit(clock)).toPandas()
        for region in ("r1", "r2", "r3"):
            rows = known[known.region_code == region]
            found = got.get((region, hour.replace(tzinfo=None)))
            if rows.empty:
                assert found is None
                continue
            newest = rows[rows.local_time == rows.local_time.max()]
            assert (found.weather_time, found.n_stations) == (newest.local_time.iloc[0], len(newest))
            assert found.age_hours == (clock - found.weather_time).total_seconds() // 3600
            for v in WEATHER_VARIABLES:
                assert found[v] == pytest.approx(newest[v].mean()) or (found[v] is None and newest[v].isna().all())


def test_stations_are_filled_from_their_neighbours(spark):
    sent = payloads(spark)
    delivered, places = station_hours(sent), stations.station_places(sent)
    rows, at = delivered.toPandas(), {r.station: r for r in places.collect()}
    got = {(r.station, r.local_time, r.variable): r for r in
           stations.filled_values(stations.fill_from_neighbours(delivered, places)).collect()}
    value = {(r.station, r.local_time, v): getattr(r, v) for r in rows.itertuples() for v in WEATHER_VARIABLES if getattr(r, v) == getattr(r, v)}

    def km(a, b):
        p, q = np.radians([at[a].latitude, at[a].longitude]), np.radians([at[b].latitude, at[b].longitude])
        return 6371 * np.arccos(np.clip(np.sin(p[0]) * np.sin(q[0]) + np.cos(p[0]) * np.cos(q[0]) * np.cos(p[1] - q[1]), -1, 1))

    expected = {}
    for station in at:
        region = [s for s in at if at[s].region_code == at[station].region_code]
        for time, v in itertools.product(set(rows[rows.station.isin(region)].local_time), WEATHER_VARIABLES):
            sources = sorted(s for s in region if s != station and (s, time, v) in value)
            if (station, time, v) not in value and sources:
                weights = [1 / (1 + km(station, s)) for s in sources]
                expected[station, time, v] = np.average([value[s, time, v] for s in sources], weights=weights), sources
    assert got.keys() == expected.keys() and got
    assert all(r.value == pytest.approx(expected[k][0]) and r.sources == expected[k][1] for k, r in got.items())


def test_cuts_are_the_best_of_all(spark):
    random = np.random.default_rng(7)
    for n in range(0, 15):
        levels = np.round(random.normal(size=n) + np.repeat(random.integers(0, 4, 5), 3)[:n], 1)
        options = [c for k in range(5) for c in itertools.combinations(range(1, n), k) if min(np.diff([0, *c, n])) >= 3 or not c]
        spread = lambda c: sum(((levels[a:b] - levels[a:b].mean()) ** 2).sum() for a, b in zip([0, *c], [*c, n]))
        total = spread(()) if n else 0
        cost = [round(spread(c) + 0.05 * len(c) * total, 9) if n else 0 for c in options]
        best = min(options, key=lambda c: (cost[options.index(c)], len(c), c))
        assert level_changes.best_cuts(levels, 3, 0.05) == list(best)


def test_planted_change_is_found_apart_from_weather(spark):
    days = pd.date_range("2018-01-01", "2022-12-31")
    cold = 15 - 12 * np.cos(np.arange(len(days)) * 2 * np.pi / 365.25)
    noise = np.random.default_rng(8).normal(size=len(days)) / 2
    rows = pd.DataFrame({"meter_id": 1, "local_date": days.date, "hdh": cold, "heat_load": 20 + 2 * cold + noise - 6 * (days >= "2020-03-10")})
    rows = pd.concat([rows, rows.assign(meter_id=2, heat_load=5.0), rows.head(300).assign(meter_id=3)])
    found = level_changes.level_changes(spark.createDataFrame(rows)).collect()
    assert [(r.meter_id, r.change_date) for r in found] == [(1, dt.date(2020, 3, 10))]
    assert found[0]["shift"] == pytest.approx(-6, abs=0.5)


def test_intervals_agree_with_redrawing_origins_one_by_one(spark):
    random = np.random.default_rng(9)
    rows = [(m, 1, dt.datetime(2024, 1, 1) + dt.timedelta(hours=o), h, 0.0, float(e), 0.0, 0.0)
            for o in range(60) for m, wide in (("a", 1.0), ("b", 1.3)) if m == "a" or o >= 10
            for h, e in enumerate(np.abs(random.normal(size=3)) * wide + o % 3, 1)]
    df = spark.createDataFrame(rows, "model string, meter_id long, origin timestamp, h int, y double, q50 double, q10 double, q90 double")
    (got,), (again,) = (resampled_errors.compare_with_intervals(df.repartition(n)).collect() for n in (1, 7))
    assert got[:4] == ("a", "b", 60, 50) and list(got[4:]) == pytest.approx(list(again[4:]), abs=1e-9)
    errors = pd.DataFrame(rows).groupby([0, 2])[5].agg(["sum", "count"]).unstack(0).fillna(0)
    times = random.multinomial(60, np.full(60, 1 / 60), size=20_000)
    drawn = {m: times @ errors["sum"][m].to_numpy() / (times @ errors["count"][m].to_numpy()) for m in "ab"}
    low, high = np.percentile(drawn["a"] - drawn["b"], [2.5, 97.5])
    assert abs(got.ci_low - low) < 0.1 * (high - low) and abs(got.ci_high - high) < 0.1 * (high - low)


def test_sequence_windows_follow_the_series(spark):
    d = data_dir("sf0.001")
    got = jobs.build_sequence_windows(spark, d, past=48).toPandas()
    resid = jobs.residual_targets(spark, d).toPandas().set_index(["meter_id", "origin", "h"]).sort_index()
    hourly = {m: g.sort_values("hour_start").reset_index() for m, g in jobs.calendar_parts(spark, d).toPandas().groupby("meter_id")}
    loads = jobs.hourly_mean_load(spark, d).toPandas().set_index(["meter_id", "hour_start"]).heat_load
    assert len(got) == sum(max(0, len(g) - 47 - 24) for g in hourly.values())
    for r in got.iloc[::97].itertuples():
        series = hourly[r.meter_id]
        at = int(series.index[series.hour_start == r.origin][0])
        assert list(r.past_load) == [loads[r.meter_id, t] for t in series.hour_start[at - 47:at + 1]]
        own = resid.loc[(r.meter_id, r.origin)]
        assert list(r.base) == own.base.tolist() and list(r.resid) == own.resid.tolist()
        assert list(r.next_hour) == series.hour[at + 1:at + 25].tolist()
        assert list(r.next_dayofweek) == series.dayofweek[at + 1:at + 25].tolist()


def test_sequence_windows_of_many_meters_are_dealt_to_many_tasks(spark, tmp_path):
    # made-up readings of 40 meters
    hours = spark.range(40 * 60).selectExpr(
        "id AS reading_id", "id % 40 AS meter_id", "date_format(timestamp_seconds(1704067200 + 3600 * (id div 40)), \"yyyy-MM-dd'T'HH:mm:ss'Z'\") AS start_time",
        "'1.5' AS value", "timestamp_seconds(1704067200 + 3600 * id) AS received_at")
    hours.write.parquet(f"{tmp_path}/meter_readings.parquet")
    spark.read.parquet(f"{data_dir('sf0.001')}/holidays.parquet").limit(0).write.parquet(f"{tmp_path}/holidays.parquet")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        windows = jobs.build_sequence_windows(spark, str(tmp_path), past=25, out=f"{tmp_path}/out")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    files = windows.groupBy(F.input_file_name()).agg(F.count_distinct("meter_id").alias("n")).collect()
    assert windows.count() == 40 * (60 - 24 - 24) and max(f.n for f in files) < 40
