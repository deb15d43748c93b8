"""Each job against its reference SQL on the smallest tables and on the odd tables
(nulls, repeated rows and repeated keys)."""

import pytest

from heatcast.plans import jobs, load_sql, metrics_sql, targets_sql, training_sql, weather_sql
from tests.conftest import data_dir
from tests.oracle import differences, run_sql

CASES = [
    (jobs.clean_meter_readings, load_sql.CLEAN_METER_READINGS_SQL, ["meter_id", "reading_time"], None),
    (jobs.normalize_reading_times, load_sql.NORMALIZE_READING_TIMES_SQL, ["reading_id"], None),
    (jobs.reading_quality_report, load_sql.READING_QUALITY_REPORT_SQL, ["meter_id"], None),
    (jobs.late_reading_audit, load_sql.LATE_READING_AUDIT_SQL, ["meter_id", "year_month"], None),
    (jobs.filter_time_range, load_sql.FILTER_TIME_RANGE_SQL, ["meter_id", "reading_time"], None),
    (jobs.hourly_mean_load, load_sql.HOURLY_MEAN_LOAD_SQL, ["meter_id", "hour_start"], None),
    (jobs.build_hourly_load, load_sql.BUILD_HOURLY_LOAD_SQL, ["meter_id", "hour_start"],
     {"heat_roll24h_mean": 2, "heat_roll24h_std": 2}),
    (jobs.load_lags, load_sql.LOAD_LAGS_SQL, ["meter_id", "hour_start"], None),
    (jobs.load_rolling_stats, load_sql.LOAD_ROLLING_STATS_SQL, ["meter_id", "hour_start"], {"roll_mean": 2, "roll_std": 2}),
    (jobs.calendar_parts, load_sql.CALENDAR_PARTS_SQL, ["meter_id", "hour_start"], None),
    (jobs.demand_period_flags, load_sql.DEMAND_PERIOD_FLAGS_SQL, ["meter_id", "hour_start"], None),
    (jobs.daylight_hours_job, load_sql.DAYLIGHT_HOURS_SQL, ["meter_id", "hour_start"], None),
    (jobs.placeholder_price_job, load_sql.PLACEHOLDER_PRICE_SQL, ["meter_id", "hour_start"], None),
    (jobs.add_static_covariates, load_sql.ADD_STATIC_COVARIATES_SQL, ["meter_id", "hour_start"], None),
    (jobs.monthly_load_summary, load_sql.MONTHLY_LOAD_SUMMARY_SQL, ["meter_id", "year_month"],
     {"hp_base_mwh": 0, "fossil_mwh": 0}),
    (jobs.latest_months, load_sql.LATEST_MONTHS_SQL, ["meter_id", "year_month"], None),
    (jobs.describe_hourly_load, load_sql.DESCRIBE_HOURLY_LOAD_SQL, ["meter_id"],
     {"mean": 1, "std": 1, "min": 1, "p25": 1, "p50": 1, "p75": 1, "max": 1}),
    (jobs.horizon_targets, targets_sql.HORIZON_TARGETS_SQL, ["meter_id", "origin", "h"], None),
    (jobs.complete_origins, targets_sql.COMPLETE_ORIGINS_SQL, ["meter_id", "origin"], None),
    (jobs.split_by_period, targets_sql.SPLIT_BY_PERIOD_SQL, ["meter_id", "hour_start"], None),
    (jobs.split_counts, targets_sql.SPLIT_COUNTS_SQL, ["meter_id", "split"], None),
    (jobs.residual_targets, targets_sql.RESIDUAL_TARGETS_SQL, ["meter_id", "origin", "h"], None),
    (jobs.persistence_forecast, targets_sql.PERSISTENCE_FORECAST_SQL, ["meter_id", "origin", "h"], None),
    (jobs.seasonal_naive_forecast, targets_sql.SEASONAL_NAIVE_FORECAST_SQL, ["meter_id", "origin", "h"], None),
    (jobs.naive_backtest, targets_sql.NAIVE_BACKTEST_SQL, ["meter_id", "h"], None),
    (jobs.ingest_weather_payloads, weather_sql.INGEST_WEATHER_PAYLOADS_SQL, ["station", "local_time"], None),
    (jobs.station_mean_weather, weather_sql.STATION_MEAN_WEATHER_SQL, ["region_code", "local_time"], None),
    (jobs.heating_degree_hours, weather_sql.HEATING_DEGREE_HOURS_SQL, ["region_code", "local_time"], {"hdh": 2}),
    (jobs.temperature_changes, weather_sql.TEMPERATURE_CHANGES_SQL, ["region_code", "local_time"],
     {"temp_change_1h": 2, "temp_change_24h": 2}),
    (jobs.cyclical_encoding, weather_sql.CYCLICAL_ENCODING_SQL, ["region_code", "local_time"], None),
    (jobs.weather_coverage, weather_sql.WEATHER_COVERAGE_SQL, ["station", "year_month"], None),
    (jobs.build_weather_features, weather_sql.BUILD_WEATHER_FEATURES_SQL, ["region_code", "local_time"],
     {"temp_roll24h": 2, "temp_roll168h": 2, "temp_change_1h": 2, "temp_change_24h": 2, "hdh": 2}),
    (jobs.join_load_weather, weather_sql.JOIN_LOAD_WEATHER_SQL, ["meter_id", "hour_start"], {"temp_roll24h": 2, "hdh": 2}),
    (jobs.flag_holidays, weather_sql.FLAG_HOLIDAYS_SQL, ["meter_id", "hour_start"], None),
    (jobs.flag_school_terms, weather_sql.FLAG_SCHOOL_TERMS_SQL, ["meter_id", "hour_start"], None),
    (jobs.flag_holiday_eve, weather_sql.FLAG_HOLIDAY_EVE_SQL, ["meter_id", "hour_start"], None),
    (jobs.build_training_table, training_sql.BUILD_TRAINING_TABLE_SQL, ["meter_id", "hour_start"],
     {"heat_roll24h_mean": 2, "heat_roll24h_std": 2, "temp_roll24h": 2, "temp_roll168h": 2,
      "temp_change_1h": 2, "temp_change_24h": 2, "hdh": 2}),
    (jobs.null_profile, training_sql.NULL_PROFILE_SQL, ["meter_id", "column_name"], None),
    (jobs.forecast_accuracy, metrics_sql.FORECAST_ACCURACY_SQL, ["model"], None),
    (jobs.errors_by_horizon, metrics_sql.ERRORS_BY_HORIZON_SQL, ["model", "meter_id", "h"], None),
    (jobs.horizon_summary, metrics_sql.HORIZON_SUMMARY_SQL, ["model", "meter_id"], None),
    (jobs.compare_models_by_horizon, metrics_sql.COMPARE_MODELS_BY_HORIZON_SQL, ["h"], None),
    (jobs.calibration_report, metrics_sql.CALIBRATION_REPORT_SQL, ["model"], None),
    (jobs.model_scoreboard, metrics_sql.MODEL_SCOREBOARD_SQL, ["model"], None),
    (jobs.write_forecasts_table, metrics_sql.WRITE_FORECASTS_SQL,
     ["model", "meter_id", "origin", "h", "y", "q10", "q50", "q90"], None),
    (jobs.restore_level, metrics_sql.RESTORE_LEVEL_SQL, ["model", "meter_id", "origin", "h"], None),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,keys,rounded", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql, keys, rounded):
    d = data_dir(folder)
    actual = job(spark, d).toPandas()
    expected = run_sql(d, sql)
    assert differences(actual, expected, keys, rounded) == []
