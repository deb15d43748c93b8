"""The full build writes every table, partitioned as documented, and a rerun replaces its output."""

import logging
import os
import tempfile

import pytest
from heatcast.plans import jobs
from heatcast.plans.materialize import materialize
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def built(spark):
    out = tempfile.mkdtemp(prefix="heatcast-build-")
    paths = materialize(spark, data_dir("sf0.001"), out)
    return out, paths


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_every_table_is_written(spark, built):
    out, paths = built
    assert set(paths) >= {"clean_readings", "rejected_readings", "page_readings", "quarantined_pages", "hourly_load",
                          "monthly_load_summary", "station_weather", "weather_features", "training_table",
                          "hourly_prices", "training_table_priced", "naive_backtest", "naive_backtest_report",
                          "forecasts"}
    for path in paths.values():
        assert os.path.isdir(path)
    assert any(n.startswith("meter_id=") for n in os.listdir(paths["training_table"]))
    assert any(n.startswith("year=") for n in os.listdir(paths["hourly_load"]))
    assert any(n.startswith("model=") for n in os.listdir(paths["forecasts"]))


def test_written_tables_equal_the_jobs(spark, built):
    _, paths = built
    d = data_dir("sf0.001")
    training = spark.read.parquet(paths["training_table"])
    expected = jobs.build_training_table(spark, d)
    cols = ["meter_id", "hour_start", "heat_load", "temperature_2m", "is_holiday_eve", "time_idx"]
    assert _rows(training, cols) == _rows(expected, cols)
    naive = spark.read.parquet(paths["naive_backtest"])
    cols = ["meter_id", "h", "n_origins", "mae_persistence", "mae_seasonal"]
    assert _rows(naive, cols) == _rows(jobs.naive_backtest(spark, d), cols)
    clean = spark.read.parquet(paths["clean_readings"])
    assert clean.count() == jobs.clean_meter_readings(spark, d).count()
    reports = spark.read.json(paths["naive_backtest_report"])
    assert reports.count() == naive.select("meter_id").distinct().count()


def test_rerun_replaces_output(spark, built, caplog):
    out, paths = built
    counts = {n: spark.read.parquet(p).count() for n, p in paths.items() if n != "naive_backtest_report"}
    with caplog.at_level(logging.INFO, logger="heatcast.materialize"):
        materialize(spark, data_dir("sf0.001"), out)
    again = {n: spark.read.parquet(p).count() for n, p in paths.items() if n != "naive_backtest_report"}
    assert again == counts
    assert any("before the weather join" in r.getMessage() for r in caplog.records)
    assert any("electricity_price after refresh" in r.getMessage() for r in caplog.records)
