"""Physical plans stay on the JVM, avoid Cartesian products and prune the scan."""

import datetime as dt
import re

import pytest

from heatcast import LOCAL_TZ
from heatcast.operators import load_versions
from heatcast.plans import jobs
from tests.conftest import data_dir

BAD_NODES = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [jobs.naive_backtest, jobs.build_hourly_load, jobs.build_training_table,
                                 jobs.refresh_prices, jobs.forecast_accuracy, jobs.ingest_meter_pages,
                                 jobs.build_weather_features, jobs.reading_quality_report])
def test_no_python_or_cartesian_nodes(spark, job):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(job(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert not [n for n in BAD_NODES if n in text]


def test_naive_backtest_shuffles_once_for_each_key(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(jobs.naive_backtest(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # rows of one reading by its id and readings by (meter, hour, instant), both after a map-side partial
    # dedupe; partial hourly sums by (meter, hour); hourly rows by meter, whose partitioning the window
    # and per-meter aggregate share
    keys = [re.findall(r"(\w+)#", found) for found in re.findall(r"Exchange hashpartitioning\(([^)]*)\)", text)]
    assert keys == [["meter_id"], ["meter_id", "hour_start"], ["meter_id", "hour_start", "reading_time"], ["meter_id", "reading_id"]]
    assert text.count("Window [") == 1
    assert "partial_max_by" in text and "partial_avg" in text


def test_scan_reads_only_needed_columns(spark):
    text = plan_text(jobs.hourly_mean_load(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<reading_id:bigint,meter_id:bigint,start_time:string,value:string,received_at:timestamp>" in text
    text = plan_text(jobs.split_by_period(spark, data_dir("sf0.001")))
    assert "FileScan parquet" in text


def static_plan(spark, job, folder="sf0.001"):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return plan_text(job(spark, data_dir(folder)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("job", [jobs.calendar_parts, jobs.demand_period_flags])
def test_local_clock_is_worked_out_once_a_row(spark, job):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(LOCAL_TZ) == 1


def test_readings_are_compared_without_their_text(spark):
    compared = re.findall(r"SortAggregate.*", static_plan(spark, jobs.hourly_mean_load))
    assert compared and not [line for line in compared if "start_time" in line]


def shuffle_keys(text):
    return [re.findall(r"(\w+)#", found) for found in re.findall(r"Exchange hashpartitioning\(([^)]*)\)", text)]


def test_training_rows_are_shuffled_to_their_meter_once(spark):
    assert shuffle_keys(static_plan(spark, jobs.build_training_table)).count(["meter_id"]) == 1


def test_prices_are_looked_up_before_the_table_gets_its_columns(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to be broadcast
    try:
        text = static_plan(spark, jobs.refresh_prices)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert shuffle_keys(text)[0] == ["meter_id"]


def test_load_versions_shuffle_readings_once_for_each_key(spark):
    raw = spark.createDataFrame([(1, 1, "2024-01-01T00:00:00Z", "10", dt.datetime(2024, 1, 1))],
                                "reading_id long, meter_id long, start_time string, value string, received_at timestamp")
    keys = shuffle_keys(static_plan(spark, lambda *_: load_versions.hourly_load_versions(raw)))
    assert keys.count(["meter_id", "hour_start"]) == 1
    assert not [k for k in keys if k in (["meter_id", "reading_id", "known_from"], ["meter_id", "hour_start", "valid_from"])]


def test_null_profile_shuffles_marks_instead_of_values(spark, monkeypatch):
    seen = []
    profile = jobs.summaries.null_profile
    monkeypatch.setattr(jobs.summaries, "null_profile", lambda rows, *a: seen.append(rows) or profile(rows, *a))
    jobs.null_profile(spark, data_dir("sf0.001"))
    values = seen[0].select("heat_load", "temperature_2m", "temp_lag_168h").distinct().collect()
    assert {v for row in values for v in row} <= {0.0, None}
