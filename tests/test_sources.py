"""Payload parsers on hand-built pages, reports and weather payloads."""

import datetime as dt

from heatcast.sources.logs import metric_report_rows
from heatcast.sources.pages import page_readings, quarantined_pages
from heatcast.sources.weather import station_hours
from tests.conftest import data_dir

PAGES = "page_id bigint, meter_id bigint, fetched_at timestamp, body string"
NOW = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)


def test_meter_pages_numbers_text_and_bad_pages(spark):
    # made-up API pages: good elements, junk values, an error object, an empty list and truncated JSON
    good = ('{"data": [{"startTime": "2024-01-01T00:00:00.000Z", "endTime": null, "value": 94.5},'
            ' {"startTime": "2024-01-01T01:00:00+02:00", "value": " 98.4 "},'
            ' {"startTime": "2024-01-01T02:00:00Z", "value": "1e5"},'
            ' {"startTime": "2024-01-01T03:00:00Z", "value": 1e2},'
            ' {"startTime": null, "value": "5"}, {"value": "6"}, {"startTime": "2024-01-01T04:00:00Z", "value": null},'
            ' {"startTime": "2024-01-01T05:00:00Z", "value": "NaN"}], "pagination": {"page": 1}}')
    pages = spark.createDataFrame([
        (1, 7, NOW, good), (2, 7, NOW, '{"error": {"code": 500}}'), (3, 7, NOW, '{"data": []}'),
        (4, 7, NOW, '{"data": [{"startTime": "2024-01-0'), (5, 7, NOW, good),
    ], PAGES)
    rows = sorted((r.page_id, r.pos, r.reading_time, r.load) for r in page_readings(pages).collect())
    t = dt.datetime(2024, 1, 1)
    expected_page = [(1, t, 94.5), (2, dt.datetime(2023, 12, 31, 23), 98.4), (4, dt.datetime(2024, 1, 1, 3), 100.0)]
    assert rows == [(1, *e) for e in expected_page] + [(5, *e) for e in expected_page]
    reasons = {r.page_id: r.reason for r in quarantined_pages(pages).collect()}
    assert reasons == {2: "no_data", 3: "empty_data", 4: "invalid_json"}


def test_metric_reports_top_level_and_nested(spark):
    # made-up saved reports
    bodies = [
        (1, '{"n_test_windows": 5, "persistence_from_base": {"mae_per_horizon": [1.0, 2.0]}, "seasonal_naive_24h": {"mae_per_horizon": [3.0]}}'),
        (2, '{"model": "tft_abs", "mae_per_horizon": [4.0, null, 6.0]}'),
        (3, '{"model": "x", "note": "no arrays"}'),
    ]
    df = spark.createDataFrame(bodies, "report_id bigint, body string")
    rows = sorted((r.report_id, r.model, r.h, r.mae) for r in metric_report_rows(df).collect())
    assert rows == [(1, "persistence_from_base", 1, 1.0), (1, "persistence_from_base", 2, 2.0),
                    (1, "seasonal_naive_24h", 1, 3.0), (2, "tft_abs", 1, 4.0), (2, "tft_abs", 2, None),
                    (2, "tft_abs", 3, 6.0)]


def test_weather_payloads_refetch_and_repeated_hour(spark):
    schema = ("payload_id bigint, station string, region_code string, fetched_at timestamp, "
              "hourly struct<time: array<string>, temperature_2m: array<double>>")
    early = (1, "s", "r", NOW, (["2024-10-27T02:00", "2024-10-27T03:00", "2024-10-27T03:00"], [1.0, 2.0, 3.0]))
    late = (2, "s", "r", NOW + dt.timedelta(days=1), (["2024-10-27T02:00"], None))
    df = spark.createDataFrame([early, late], schema)
    rows = sorted((r.local_time.hour, r.temperature_2m) for r in station_hours(df, ["temperature_2m"]).collect())
    assert rows == [(2, None), (3, 2.0)]


def test_weather_odd_tables_one_row_per_station_hour(spark):
    from heatcast.plans import jobs

    df = jobs.ingest_weather_payloads(spark, data_dir("odd"))
    assert df.count() == df.select("station", "local_time").distinct().count()
