"""Small hand-built cases with values worked out by hand."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from heatcast.functions.calendar import placeholder_price
from heatcast.functions.timeparse import instant_of_wall_clock, local_wall_clock
from heatcast.operators import baselines, metrics, targets
from heatcast.operators.weather import station_mean, weather_features
from heatcast.operators.windows import fill_forward_backward
from heatcast.plans import load
from heatcast.sources.logs import best_validation_step, loss_points

RAW = "reading_id bigint, meter_id bigint, start_time string, value string, received_at timestamp"
UTC = dt.timezone.utc


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def raw_readings(spark, rows):
    return spark.createDataFrame(rows, RAW)


def test_readings_to_hourly_features_and_month(spark):
    got = ts(2024, 1, 2)
    raw = raw_readings(spark, [
        (1, 7, "2024-01-01T00:00:00.000Z", "100", got),
        (2, 7, "2024-01-01T00:03:00.000Z", "110", got),
        (3, 7, "2024-01-01T00:06:00.000Z", "bad", got),
        (4, 7, "2024-01-01T01:00:00.000Z", "120", got),
        (5, 7, "2024-01-01T03:00:00.000Z", "90", got),
        (6, 7, "2024-01-01T03:30:00.000Z", None, got),
    ])
    hourly = load.hourly_load(raw)
    feats = load.build_hourly_load(hourly).orderBy("hour_start").collect()
    assert [r.hour for r in feats] == [2, 3, 5]
    assert [r.heat_load for r in feats] == [105.0, 120.0, 90.0]
    assert [r.heat_lag_1h for r in feats] == [None, 105.0, 120.0]
    assert [r.heat_roll24h_mean for r in feats] == [105.0, 112.5, 105.0]
    assert [r.heat_roll24h_std for r in feats] == [None, 10.61, 15.0]
    month = load.monthly_load_summary(hourly).collect()[0]
    assert (month.total_heat_mwh, month.mean_heat_load_mwh_h, month.hours_of_data) == (315.0, 105.0, 3)
    assert month.data_completeness_pct == 0.4
    assert (month.hp_base_mwh, month.fossil_mwh) == (142.0, 173.0)


def test_corrections_repeats_and_offsets(spark):
    # made-up readings: a repeat, a later correction, and one instant written with two offsets
    raw = raw_readings(spark, [
        (1, 7, "2024-01-01T00:00:00Z", "10", ts(2024, 1, 1, 0, 5)),
        (1, 7, "2024-01-01T00:00:00Z", "10", ts(2024, 1, 1, 0, 5)),
        (2, 7, "2024-01-01T02:00:00+02:00", "30", ts(2024, 1, 3)),
        (3, 7, "2024-01-01T00:30:00Z", " 5.5 ", ts(2024, 1, 1, 0, 35)),
        (4, 7, "2024-01-01T00:45:00Z", "1,234.5", ts(2024, 1, 1, 0, 50)),
        (5, 7, "2024-01-01T00:50:00Z", "NaN", ts(2024, 1, 1, 0, 55)),
        (6, 7, "2024-01-01 00:55:00", "1", ts(2024, 1, 1, 0, 59)),
        (7, 7, "2024-01-01T00:56:00Z", "1e3", ts(2024, 1, 1, 0, 59)),
        (8, 7, "2024-01-01T00:57:00Z", "−1", ts(2024, 1, 1, 0, 59)),
    ])
    from heatcast.sources.readings import clean_readings, reading_quality_report

    clean = {r.reading_time: (r.load, r.reading_id) for r in clean_readings(raw).collect()}
    assert clean == {dt.datetime(2024, 1, 1, 0, 0): (30.0, 2), dt.datetime(2024, 1, 1, 0, 30): (5.5, 3)}
    q = reading_quality_report(raw).collect()[0].asDict()
    assert q == {"meter_id": 7, "n_rows": 9, "n_repeats": 1, "n_bad_time": 1, "n_bad_value": 4,
                 "n_superseded": 1, "n_clean": 2}


def test_invalid_corrections_never_win_and_copies_count_once(spark):
    # made-up readings: a later correction with a bad value, an instant with only bad values,
    # a bad time, and one reading repeated many times across several input partitions
    raw = raw_readings(spark, [
        (1, 7, "2024-01-01T00:00:00Z", "10", ts(2024, 1, 1, 0, 5)),
        (2, 7, "2024-01-01T00:00:00Z", "n/a", ts(2024, 1, 2)),
        (3, 7, "2024-01-01T00:15:00Z", "bad", ts(2024, 1, 1, 0, 20)),
        (4, 7, "2024-01-01T00:15:00Z", "", ts(2024, 1, 1, 0, 25)),
        (5, 7, "not a time", "12", ts(2024, 1, 1, 0, 30)),
        (6, 8, "2024-01-01T00:00:00Z", " -2.5", ts(2024, 1, 1, 0, 1)),
        *[(9, 7, "2024-01-01T00:30:00+00:00", "20", ts(2024, 1, 1, 0, 31))] * 50,
    ]).repartition(5)
    from heatcast.sources.readings import clean_readings

    clean = sorted((r.meter_id, r.reading_time, r.load, r.reading_id) for r in clean_readings(raw).collect())
    assert clean == [(7, dt.datetime(2024, 1, 1, 0, 0), 10.0, 1), (7, dt.datetime(2024, 1, 1, 0, 30), 20.0, 9),
                     (8, dt.datetime(2024, 1, 1, 0, 0), -2.5, 6)]
    hourly = {(r.meter_id, r.hour_start): (r.heat_load, r.n_readings) for r in load.hourly_load(raw).collect()}
    assert hourly == {(7, dt.datetime(2024, 1, 1)): (15.0, 2), (8, dt.datetime(2024, 1, 1)): (-2.5, 1)}


def test_clock_changes(spark):
    df = spark.createDataFrame([(ts(2024, 10, 27, 0),), (ts(2024, 10, 27, 1),)], "t timestamp")
    local = [r[0] for r in df.select(local_wall_clock(F.col("t"))).collect()]
    assert local == [dt.datetime(2024, 10, 27, 3), dt.datetime(2024, 10, 27, 3)]
    back = df.select(instant_of_wall_clock(local_wall_clock(F.col("t"))).alias("u")).collect()
    assert {r.u for r in back} == {dt.datetime(2024, 10, 27, 0)}
    spring = spark.createDataFrame([(dt.datetime(2024, 3, 31, 3),), (dt.datetime(2024, 3, 31, 4),)], "w timestamp_ntz")
    assert [r[0] for r in spring.select(instant_of_wall_clock(F.col("w"))).collect()] == [
        dt.datetime(2024, 3, 31, 1), dt.datetime(2024, 3, 31, 1)]


def test_station_means_and_degree_hours(spark):
    t1, t2, t3 = (dt.datetime(2024, 1, 1, h) for h in range(3))
    stations = spark.createDataFrame(
        [("a", "r", t1, -10.0), ("b", "r", t1, -12.0), ("c", "r", t1, None),
         ("a", "r", t2, 14.0), ("b", "r", t2, 17.0), ("c", "r", t2, 20.0),
         ("a", "r", t3, None), ("b", "r", t3, None)],
        "station string, region_code string, local_time timestamp_ntz, temperature_2m double")
    means = station_mean(stations, ["temperature_2m"])
    from heatcast.operators.weather import add_degree_hours

    rows = add_degree_hours(means).orderBy("local_time").collect()
    assert [r.temperature_2m for r in rows] == [-11.0, 17.0, None]
    assert [r.hdh for r in rows] == [28.0, 0.0, None]
    assert [r.n_stations for r in rows] == [3, 3, 2]


def test_fill_forward_then_backward_is_idempotent(spark):
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate([None, None, 3.0, None, 5.0, None])] + [(2, 0, None)],
                               "k int, t int, x double")
    once = fill_forward_backward(df, ["k"], "t", ["x"])
    assert [r.x for r in once.where("k = 1").orderBy("t").collect()] == [3.0, 3.0, 3.0, 3.0, 5.0, 5.0]
    assert once.where("k = 2").collect()[0].x is None
    twice = fill_forward_backward(once, ["k"], "t", ["x"])
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_naive_backtest_on_a_ramp(spark):
    hourly = spark.createDataFrame([(1, ts(2024, 1, 1) + dt.timedelta(hours=i), float(i)) for i in range(100)],
                                   "meter_id bigint, hour_start timestamp, heat_load double")
    origins = targets.build_origins(hourly, ["meter_id"], years=targets.SplitYears(test=(2024, 2024)))
    bt = {r.h: r for r in baselines.naive_backtest(origins, ["meter_id"]).collect()}
    assert bt[1].n_origins == 52
    assert [bt[h].mae_persistence for h in (1, 2, 3, 24)] == [2.0, 4.0, 27.0, 48.0]
    assert [bt[h].mae_seasonal for h in (1, 2, 3, 24)] == [25.0, 26.0, 27.0, 48.0]
    assert sum(bt[h].mae_persistence for h in bt) / 24 == pytest.approx(34.625)
    report = baselines.naive_backtest_report(baselines.naive_error_sums(origins, ["meter_id"]), ["meter_id"]).collect()[0]
    assert report.persistence_from_base.mae_mean == pytest.approx(34.625)
    assert report.seasonal_naive_24h.mae_mean == pytest.approx(36.5)


def test_pooled_metrics(spark):
    rows = [("m", 100.0, 90.0, 110.0, 120.0), ("m", 200.0, 200.0, 180.0, 220.0),
            ("m", 0.5, 1.0, 1.5, 2.0), ("m", 50.0, 60.0, 50.0, 40.0)]
    df = spark.createDataFrame(rows, "model string, y double, q10 double, q50 double, q90 double")
    r = metrics.forecast_accuracy(df, ["model"]).collect()[0]
    assert r.mae == pytest.approx(7.75)
    assert r.rmse == pytest.approx(11.1915, abs=1e-4)
    assert r.mape == pytest.approx(6.6667, abs=1e-4)
    assert r.smape == pytest.approx(30.0125, abs=1e-4)
    assert r.coverage_pct == pytest.approx(50.0)
    assert r.width == pytest.approx(7.75)


def test_best_validation_step_first_of_ties(spark):
    # a made-up training log
    body = '{"run": {"val_loss": [{"step": 0, "value": 9}, {"step": 10, "value": 4}, {"step": 20, "value": 4}, {"step": 30, "value": 6}], "train_loss_epoch": []}}'
    logs = spark.createDataFrame([(1, body), (2, "{not json")], "log_id bigint, body string")
    best = best_validation_step(loss_points(logs)).collect()
    assert [(r.log_id, r.run, r.best_step, r.best_value, r.n_points) for r in best] == [(1, "run", 10, 4.0, 4)]


def test_placeholder_price(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 8, 31),), (dt.datetime(2021, 9, 1),), (dt.datetime(2022, 4, 1, 6),),
                                (dt.datetime(2023, 1, 1),)], "t timestamp_ntz")
    assert [r[0] for r in df.select(placeholder_price(F.col("t"))).collect()] == [42.5, 103.63, 238.0, 50.0]


def test_weather_features_rounding_and_lags(spark):
    rows = [("r", dt.datetime(2024, 1, 1) + dt.timedelta(hours=i)) + tuple([float(i) * 0.1] * 8) for i in range(30)]
    cols = ("region_code string, local_time timestamp_ntz, temperature_2m double, wind_speed_10m double, "
            "relative_humidity_2m double, precipitation double, snowfall double, surface_pressure double, "
            "shortwave_radiation double, apparent_temperature double")
    out = weather_features(spark.createDataFrame(rows, cols)).orderBy("local_time").collect()
    assert out[0].temp_lag_1h is None and out[1].temp_lag_1h == 0.0
    assert out[25].temp_change_24h == pytest.approx(2.4)
    assert out[0].hour_sin == 0.0 and out[6].hour_sin == 1.0
    assert out[0].dayofweek == 0 and out[0].is_weekend == 0 and out[7].morning_ramp == 1
    assert out[0].daylight_hours == 6
    assert all(math.isclose(r.hdh, round(17 - r.temperature_2m, 2)) for r in out)
