"""Jobs that examine and repair histories, against reference SQL and made-up rows."""

import datetime as dt
import json

import pandas as pd
import pytest

from heatcast.plans import review, review_sql
from tests.conftest import data_dir
from tests.oracle import differences, run_sql

CASES = [
    (review.list_load_gaps, review_sql.LIST_LOAD_GAPS_SQL, ["meter_id", "gap_start"]),
    (review.target_drift_report, review_sql.TARGET_DRIFT_REPORT_SQL, ["meter_id", "h"]),
    (review.weather_adjusted_load, review_sql.WEATHER_ADJUSTED_LOAD_SQL, ["meter_id", "year"]),
    (review.skill_over_persistence, review_sql.SKILL_OVER_PERSISTENCE_SQL, ["model", "h"]),
    (review.recalibrate_intervals, review_sql.RECALIBRATE_INTERVALS_SQL, ["model", "meter_id", "origin", "h", "y", "q50", "q10"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql, keys):
    d = data_dir(folder)
    assert differences(job(spark, d).toPandas(), run_sql(d, sql), keys) == []


def test_pages_fill_only_hours_that_the_feed_missed(spark, tmp_path):
    # made-up readings and pages of two meters
    at = lambda hour: dt.datetime(2024, 1, 1, hour)
    spark.createDataFrame([(1, 1, "2024-01-01T00:10:00Z", "5", at(1)), (2, 1, "2024-01-01T02:10:00Z", "7", at(3))],
                          "reading_id long, meter_id long, start_time string, value string, received_at timestamp"
                          ).write.parquet(f"{tmp_path}/meter_readings.parquet")
    body = lambda *rows: json.dumps({"data": [{"startTime": f"2024-01-01T{t}:00Z", "value": v} for t, v in rows]})
    spark.createDataFrame([(1, 1, at(4), body(("00:10", 99), ("01:00", 10), ("01:30", 20))), (2, 1, at(5), body(("01:30", 40))),
                           (3, 1, at(3), body(("01:30", 1000))), (4, 2, at(3), body(("09:00", 3), ("09:00", 4)))],
                          "page_id long, meter_id long, fetched_at timestamp, body string").write.parquet(f"{tmp_path}/meter_pages.parquet")
    rows = review.backfill_hourly_load(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert sorted(map(tuple, rows)) == [(1, at(0), 5.0, 1, "feed"), (1, at(1), 25.0, 2, "pages"), (1, at(2), 7.0, 1, "feed"),
                                        (2, at(9), 4.0, 1, "pages")]
