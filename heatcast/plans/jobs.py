"""Jobs over a folder of landed tables.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds one
``<table>.parquet`` per landed table, and returns a lazy DataFrame.  Jobs
compose the operators of :mod:`heatcast.operators`; writing results is left
to :mod:`heatcast.sinks` so that every job can also be inspected, explained
or tested without side effects.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatcast import LOCAL_TZ
from heatcast.functions.calendar import daylight_hours, demand_period_columns, placeholder_price
from heatcast.functions.timeparse import local_day_start, local_wall_clock, utc_wall_clock
from heatcast.operators import baselines, summaries, targets
from heatcast.operators.windows import LOAD_LAGS, add_lags, add_rolling_stats, fill_forward_backward
from heatcast.plans import load
from heatcast.session import prepare_session
from heatcast.sources import readings
from heatcast.sources.tables import read_table, table_path

KEYS = ["meter_id"]


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, data_dir, "meter_readings")


def _hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.hourly_load(_raw(spark, data_dir))


def hourly_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hourly row as an origin with its base lags and next 24 loads."""
    return targets.build_origins(_hourly(spark, data_dir), KEYS)


# ---- readings ---------------------------------------------------------------------------------------------------

def clean_meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One valid reading per meter and instant; the latest arrival wins."""
    return readings.clean_readings(_raw(spark, data_dir))


def rejected_meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings refused by validation, with the reason."""
    return readings.rejected_readings(_raw(spark, data_dir))


def normalize_reading_times(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Each parsable reading time as UTC instant, local wall clock and both offsets."""
    return readings.normalize_reading_times(_raw(spark, data_dir), tz)


def reading_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter: rows, repeats, bad times, bad values, superseded corrections and clean readings."""
    return readings.reading_quality_report(_raw(spark, data_dir))


def late_reading_audit(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Per meter and local month: valid readings, those over 24 h late, and the largest delay."""
    return readings.late_reading_audit(_raw(spark, data_dir), tz)


def filter_time_range(spark: SparkSession, data_dir: str, start_day: dt.date = dt.date(2016, 1, 1),
                      end_day: dt.date = dt.date(2024, 12, 31), tz: str = LOCAL_TZ) -> DataFrame:
    """Clean readings from local midnight of ``start_day`` up to the end of ``end_day``."""
    start = local_day_start(F.lit(start_day), tz)
    stop = local_day_start(F.date_add(F.lit(end_day), 1), tz)
    clean = readings.clean_readings(_raw(spark, data_dir))
    return clean.where((F.col("reading_time") >= start) & (F.col("reading_time") < stop))


# ---- hourly load --------------------------------------------------------------------------------------------------

def hourly_mean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean load and reading count per meter and UTC hour."""
    return _hourly(spark, data_dir)


def build_hourly_load(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Hourly load feature table: calendar parts, row lags, trailing 24-row mean and deviation."""
    return load.build_hourly_load(_hourly(spark, data_dir), tz)


def load_lags(spark: SparkSession, data_dir: str, lags=LOAD_LAGS) -> DataFrame:
    """Hourly load with its row lags."""
    hourly = _hourly(spark, data_dir).select("meter_id", "hour_start", "heat_load")
    return add_lags(hourly, KEYS, "hour_start", "heat_load", lags, "heat_lag_{k}h")


def load_rolling_stats(spark: SparkSession, data_dir: str, n: int = 24) -> DataFrame:
    """Trailing n-row mean and sample deviation of hourly load."""
    hourly = _hourly(spark, data_dir).select("meter_id", "hour_start", "heat_load")
    return add_rolling_stats(hourly, KEYS, "hour_start", "heat_load", n, "roll_mean", "roll_std")


def calendar_parts(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Local calendar parts and period labels of each hourly row."""
    hourly = _hourly(spark, data_dir).select("meter_id", "hour_start")
    return load.add_local_calendar(hourly, tz=tz, extra_labels=True)


def demand_period_flags(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Weekend, morning-ramp and evening-peak flags of each hourly row's local clock."""
    cal = calendar_parts(spark, data_dir, tz)
    return cal.select("meter_id", "hour_start", *[c.alias(n) for n, c in
                      demand_period_columns(F.col("dayofweek"), F.col("hour")).items()])


def daylight_hours_job(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Fixed daylight hours of each hourly row's local month."""
    cal = calendar_parts(spark, data_dir, tz)
    return cal.select("meter_id", "hour_start", daylight_hours(F.col("month")).alias("daylight_hours"))


def placeholder_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministic stand-in electricity price of each hourly row (UTC clock)."""
    hourly = _hourly(spark, data_dir).select("meter_id", "hour_start")
    return hourly.withColumn("electricity_price", placeholder_price(utc_wall_clock(F.col("hour_start"))))


def add_static_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hourly row with its meter's static attributes (NULL when the meter is unknown)."""
    from heatcast.plans.training import attach_static

    hourly = _hourly(spark, data_dir).select("meter_id", "hour_start")
    return attach_static(hourly, read_table(spark, data_dir, "meters"))


def monthly_load_summary(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Hourly load rolled up to local months with completeness and the supply split."""
    return load.monthly_load_summary(_hourly(spark, data_dir), tz)


def latest_months(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """Each meter's n latest local months with total and mean load."""
    monthly = monthly_load_summary(spark, data_dir)
    ranked = summaries.latest_periods(monthly, KEYS, "year_month", n)
    return ranked.select("meter_id", "year_month", "rank", "total_heat_mwh", "mean_heat_load_mwh_h")


def describe_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of hourly load per meter."""
    return summaries.describe_column(_hourly(spark, data_dir), KEYS, "heat_load")


def fill_forward_backward_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly load lags and rolling deviation, gap-filled per meter."""
    cols = ["heat_lag_1h", "heat_lag_2h", "heat_lag_24h", "heat_lag_48h", "heat_lag_168h", "heat_roll24h_std"]
    table = build_hourly_load(spark, data_dir).select("meter_id", "hour_start", *cols)
    return fill_forward_backward(table, KEYS, "hour_start", cols)


# ---- supervised framing and naive backtest --------------------------------------------------------------------

def horizon_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next 24 hourly loads of every origin row."""
    return targets.explode_horizons(hourly_origins(spark, data_dir), ["meter_id", "origin"])


def complete_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origins with all 24 targets and lags 1, 2 and 24 present, with their split."""
    return targets.complete_origins(hourly_origins(spark, data_dir), KEYS)


def split_by_period(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Train / val / test label of each hourly row by its local year."""
    hourly = _hourly(spark, data_dir).select("meter_id", "hour_start")
    return targets.add_split(hourly, "hour_start", tz)


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete origins per meter and split."""
    return summaries.split_counts(hourly_origins(spark, data_dir), KEYS)


def residual_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete origins by horizon with graded base and residual."""
    return targets.residual_targets(hourly_origins(spark, data_dir), KEYS)


def persistence_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded-base forecast of each complete test origin and horizon."""
    return baselines.persistence_forecast(hourly_origins(spark, data_dir), KEYS)


def seasonal_naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag-24 forecast of each complete test origin, flat over horizons."""
    return baselines.seasonal_naive_forecast(hourly_origins(spark, data_dir), KEYS)


def naive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter and horizon: origin count and MAE of persistence and seasonal naive on the test year."""
    return baselines.naive_backtest(hourly_origins(spark, data_dir), KEYS)


def naive_backtest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested naive-backtest report per meter."""
    sums = baselines.naive_error_sums(hourly_origins(spark, data_dir), KEYS)
    return baselines.naive_backtest_report(sums, KEYS)


# ---- weather ------------------------------------------------------------------------------------------------------

def _stations(spark: SparkSession, data_dir: str) -> DataFrame:
    from heatcast.sources.weather import read_weather_payloads, station_hours

    prepare_session(spark)
    return station_hours(read_weather_payloads(spark, table_path(data_dir, "weather_payloads")))


def _regional(spark: SparkSession, data_dir: str) -> DataFrame:
    from heatcast.operators.weather import station_mean

    return station_mean(_stations(spark, data_dir))


def ingest_weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station and local hour with eight weather variables; the latest fetch wins."""
    return _stations(spark, data_dir)


def station_mean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each region's stations per local hour, with the station count."""
    return _regional(spark, data_dir)


def build_weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional hourly weather features: degree hours, calendar, cyclical, rolling, changes and lags."""
    from heatcast.operators.weather import weather_features

    return weather_features(_regional(spark, data_dir))


def heating_degree_hours(spark: SparkSession, data_dir: str, base: float = 17.0) -> DataFrame:
    """Heating degree hours of each region-hour's mean temperature."""
    from heatcast.operators.weather import add_degree_hours

    return add_degree_hours(_regional(spark, data_dir), base).select("region_code", "local_time", "temperature_2m", "hdh")


def temperature_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature minus its value 1 and 24 rows earlier, per region."""
    from heatcast.operators.weather import add_temperature_changes

    return add_temperature_changes(_regional(spark, data_dir)).select(
        "region_code", "local_time", "temp_change_1h", "temp_change_24h")


def cyclical_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sine and cosine of local hour, month and weekday per region-hour."""
    from heatcast.operators.weather import add_cyclical

    return add_cyclical(_regional(spark, data_dir)).select(
        "region_code", "local_time", "hour_sin", "hour_cos", "month_sin", "month_cos", "dow_sin", "dow_cos")


def weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and local month: delivered hours and missing values of each variable."""
    from heatcast.operators.weather import weather_coverage as coverage

    return coverage(_stations(spark, data_dir))


def join_load_weather(spark: SparkSession, data_dir: str, align: str = "instant") -> DataFrame:
    """Each meter's hourly load with its region's weather at the matching local hour."""
    from heatcast.operators.weather import weather_features
    from heatcast.plans.training import WEATHER_JOIN_COLUMNS, join_load_weather as join

    weather = weather_features(_regional(spark, data_dir))
    hourly = _hourly(spark, data_dir).select("meter_id", "hour_start", "heat_load")
    joined = join(hourly, read_table(spark, data_dir, "meters"), weather, align, WEATHER_JOIN_COLUMNS)
    return joined.select("meter_id", "hour_start", "heat_load", "region_code", *WEATHER_JOIN_COLUMNS)


# ---- calendars and the training table -----------------------------------------------------------------------------

def _hourly_local_dates(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    hourly = _hourly(spark, data_dir).select("meter_id", "hour_start")
    return hourly.withColumn("_local_date", F.to_date(local_wall_clock(F.col("hour_start"), tz)))


def flag_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 on hourly rows whose local date is a recurring or dated holiday."""
    from heatcast.operators.calendars import flag_holidays as flag

    rows = flag(_hourly_local_dates(spark, data_dir), "_local_date", read_table(spark, data_dir, "holidays"))
    return rows.select("meter_id", "hour_start", "is_holiday")


def flag_school_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 on hourly rows whose local date lies inside any school term."""
    from heatcast.operators.calendars import flag_terms

    rows = flag_terms(_hourly_local_dates(spark, data_dir), "_local_date", read_table(spark, data_dir, "school_terms"))
    return rows.select("meter_id", "hour_start", "is_school_term")


def flag_holiday_eve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holiday flag and the flag 24 rows later in the meter's series."""
    from heatcast.operators.calendars import add_holiday_eve, flag_holidays as flag

    rows = flag(_hourly_local_dates(spark, data_dir), "_local_date", read_table(spark, data_dir, "holidays"))
    return add_holiday_eve(rows, KEYS, "hour_start").select("meter_id", "hour_start", "is_holiday", "is_holiday_eve")


def _training_rows(spark: SparkSession, data_dir: str, hourly: DataFrame | None = None, meters: DataFrame | None = None,
                   keep: tuple[str, ...] = (), values: bool = True) -> DataFrame:
    """The training table before gap filling; without ``values``, loads and measured weather only tell what is missing."""
    from heatcast.operators.weather import weather_features
    from heatcast.plans.training import MEASURED_WEATHER, training_rows

    weather = weather_features(_regional(spark, data_dir))
    hourly = _hourly(spark, data_dir) if hourly is None else hourly
    if not values:
        mark = lambda c: F.when(F.col(c).isNotNull(), F.lit(0.0))
        weather, hourly = weather.withColumns({c: mark(c) for c in MEASURED_WEATHER}), hourly.withColumn("heat_load", mark("heat_load"))
    return training_rows(hourly,
                         read_table(spark, data_dir, "meters") if meters is None else meters, weather,
                         read_table(spark, data_dir, "holidays"), read_table(spark, data_dir, "school_terms"), keep=keep)


def build_training_table(spark: SparkSession, data_dir: str, hourly: DataFrame | None = None,
                         meters: DataFrame | None = None) -> DataFrame:
    """The wide per-meter hourly training table, gap-filled and rounded.

    ``hourly`` and ``meters`` replace the hourly loads and meters of the folder, for series other than single meters.
    """
    from heatcast.plans.training import finish_training_table

    return finish_training_table(_training_rows(spark, data_dir, hourly, meters))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per meter and column of the training table before gap filling.

    Equal marks stand in for loads and weather values, which compress to almost nothing when rows are shuffled to their meters.
    """
    rows = _training_rows(spark, data_dir, values=False)
    return summaries.null_profile(rows, KEYS, [c for c in rows.columns if c not in KEYS])


# ---- prices -------------------------------------------------------------------------------------------------------

def ingest_price_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One price per area and UTC hour from the market XML documents; later deliveries win."""
    from heatcast.sources.prices import hourly_prices

    prepare_session(spark)
    return hourly_prices(read_table(spark, data_dir, "price_documents"))


def describe_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of hourly prices per area."""
    return summaries.describe_column(ingest_price_documents(spark, data_dir), ["area"], "price")


def refresh_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table with real area prices in place of the placeholder, gaps at the meter's median.

    Prices are looked up for the hourly loads, before these get the table's
    many other columns.
    """
    from heatcast.operators.prices import hour_prices, settle_price
    from heatcast.plans.training import finish_training_table

    hourly = hour_prices(_hourly(spark, data_dir), read_table(spark, data_dir, "meters"), ingest_price_documents(spark, data_dir), "area_price")
    rows = _training_rows(spark, data_dir, hourly, keep=("area_price",))
    return settle_price(finish_training_table(rows, keep=("area_price",)), "area_price")


# ---- outside forecasts and metrics -----------------------------------------------------------------------------------

def outside_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outside model forecasts, identical rows counted once."""
    prepare_session(spark)
    return read_table(spark, data_dir, "model_forecasts").distinct()


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled MAE, RMSE, MAPE, sMAPE, interval coverage and width per outside model."""
    from heatcast.operators import metrics

    return metrics.forecast_accuracy(outside_forecasts(spark, data_dir), ["model"])


def errors_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE and RMSE per outside model, meter and horizon."""
    from heatcast.operators import metrics

    return metrics.errors_by_horizon(outside_forecasts(spark, data_dir), ["model", "meter_id"])


def horizon_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and meter: scored origins, mean of per-horizon MAEs, MAE at h=1 and h=2."""
    from heatcast.operators import metrics

    return metrics.horizon_summary(outside_forecasts(spark, data_dir), ["model", "meter_id"])


COMPARED_MODELS = ("gbm_abs", "gbm_resid", "tft_abs", "tft_resid")


def compare_models_by_horizon(spark: SparkSession, data_dir: str, models: list[str] | None = None) -> DataFrame:
    """Each model's pooled MAE by horizon side by side, with a final row of per-model means.

    Without ``models``, the usual four come first, whether they have rows or
    not, then all others present in name order (a small distinct list).
    """
    from heatcast.operators import metrics

    forecasts = outside_forecasts(spark, data_dir)
    if models is None:
        present = {r[0] for r in forecasts.select("model").distinct().collect()}
        models = [*COMPARED_MODELS, *sorted(present - set(COMPARED_MODELS))]
    return metrics.compare_models_by_horizon(forecasts, models)


def calibration_report(spark: SparkSession, data_dir: str, nominal: float = 80.0) -> DataFrame:
    """Each model's 80% interval coverage against its nominal level."""
    from heatcast.operators import metrics

    return metrics.calibration_report(outside_forecasts(spark, data_dir), nominal)


def model_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, sMAPE and coverage of every outside model and of both naive forecasts."""
    from heatcast.operators import metrics

    naive = baselines.naive_forecasts(hourly_origins(spark, data_dir), KEYS)
    return metrics.model_scoreboard(outside_forecasts(spark, data_dir), naive)


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of absolute error per model and horizon."""
    from heatcast.operators import metrics

    return metrics.approx_error_quantiles(outside_forecasts(spark, data_dir), ["model", "h"])


def write_forecasts_table(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Outside forecasts written by model and read back: distinct rows, crossed quantiles and NULL actuals kept.

    ``out`` is by default a fresh folder of the checkpoint folder.
    """
    from heatcast import sinks
    from heatcast.session import scratch_path

    forecasts, path = outside_forecasts(spark, data_dir), out or scratch_path(spark, "forecasts")
    sinks.write_forecasts(forecasts, path)
    return spark.read.schema(forecasts.schema).parquet(path).select(forecasts.columns)


def restore_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual-model quantiles turned back into levels by adding the origin's graded base."""
    base = targets.GradedBase()
    forecasts = outside_forecasts(spark, data_dir).where(F.col("model").endswith("_resid"))
    lags = hourly_origins(spark, data_dir).select("meter_id", "origin", *[f"lag_{k}" for k in base.lags()])
    joined = forecasts.join(lags, ["meter_id", "origin"], "inner").withColumn("base", base.column(F.col("h")))
    restored = targets.restore_level(joined)
    return restored.select("model", "meter_id", "origin", "h", "base", "level_q10", "level_q50", "level_q90")


# ---- sketches -----------------------------------------------------------------------------------------------------------

def approx_hourly_load_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of hourly load per meter."""
    from heatcast.operators.sketches import approx_quantiles

    out = approx_quantiles(_hourly(spark, data_dir), KEYS, "heat_load", (0.05, 0.5, 0.95))
    return out.select("meter_id", "q", "n", "value")


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate temperature deciles per region and local month."""
    from heatcast.functions.calendar import year_month_label
    from heatcast.operators.sketches import approx_quantiles

    regional = _regional(spark, data_dir).withColumn("year_month", year_month_label(F.col("local_time")))
    out = approx_quantiles(regional, ["region_code", "year_month"], "temperature_2m", [i / 10 for i in range(1, 10)])
    return out.select("region_code", "year_month", "q", "value", "n")


def approx_reporting_hours(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Approximate count of distinct reporting hours per region and local year."""
    from heatcast.functions.timeparse import local_wall_clock
    from heatcast.operators.sketches import approx_distinct

    hourly = _hourly(spark, data_dir).select("meter_id", "hour_start")
    meters = read_table(spark, data_dir, "meters").select("meter_id", "region_code")
    rows = hourly.join(meters, "meter_id", "inner").withColumn(
        "year", F.year(local_wall_clock(F.col("hour_start"), tz)).cast("int"))
    return approx_distinct(rows, ["region_code", "year"], "hour_start", 0.01, "n_hours_approx")


# ---- logs, reports and pages --------------------------------------------------------------------------------------

def read_loss_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training logs flattened to one row per run, curve and logged point."""
    from heatcast.sources.logs import loss_points

    prepare_session(spark)
    return loss_points(read_table(spark, data_dir, "loss_curves"))


def best_validation_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest validation loss of each logged run and the step where it first occurred."""
    from heatcast.sources.logs import best_validation_step as best

    return best(read_loss_curves(spark, data_dir))


def read_metric_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-horizon MAE arrays of saved reports as ``(report_id, model, h, mae)``."""
    from heatcast.sources.logs import metric_report_rows

    prepare_session(spark)
    return metric_report_rows(read_table(spark, data_dir, "metric_reports"))


def ingest_meter_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved meter API pages flattened to one typed reading per good element."""
    from heatcast.sources.pages import page_readings

    prepare_session(spark)
    return page_readings(read_table(spark, data_dir, "meter_pages"))


# ---- incremental maintenance ----------------------------------------------------------------------------------------

def incremental_hourly_load_merge(spark: SparkSession, data_dir: str,
                                  cutoff: dt.datetime = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc),
                                  root: str | None = None) -> DataFrame:
    """Hourly load built from readings received before ``cutoff`` and upserted with the rest.

    The store lives under ``root`` (a fresh folder of the checkpoint folder
    when not given); the result equals a full rebuild for any cutoff.
    """
    from heatcast.session import scratch_path
    from heatcast.streaming.hourly_load import incremental_hourly_load

    raw = _raw(spark, data_dir)
    return incremental_hourly_load(spark, raw, cutoff, root or scratch_path(spark, "hourly-merge"))


# ---- learning from histories ------------------------------------------------------------------------------------------

def linear_backtest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Test-year errors of one linear model per meter and horizon, fitted to the meter's own training years.

    The forecasts of the test year are written to ``out`` with their actuals.
    """
    from heatcast import sinks
    from heatcast.plans import linear
    from heatcast.session import scratch_path

    table = build_training_table(spark, data_dir)
    origins = linear.model_origins(table).where("complete and split in ('train', 'test')")
    path = out or scratch_path(spark, "linear-forecasts")
    sinks.write_table(linear.forecast_meters(origins, linear.feature_columns(table.columns)).drop("split"), path, replace="table",
                      order_by=["meter_id", "origin", "h"])
    return linear.backtest(spark.read.parquet(path))


def weather_known_at_origin(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """For each hourly row of each meter, the newest weather of its region that had been received by then."""
    from heatcast.operators.known_weather import weather_known_at
    from heatcast.sources.weather import WEATHER_VARIABLES, read_weather_payloads

    meters = read_table(spark, data_dir, "meters").select("meter_id", "region_code")
    origins = _hourly(spark, data_dir).select("meter_id", F.col("hour_start").alias("origin")).join(meters, "meter_id", "left")
    known = weather_known_at(origins.where("region_code is not null"), read_weather_payloads(spark, table_path(data_dir, "weather_payloads")), tz)
    return origins.join(known, ["region_code", "origin"], "left").select(
        "meter_id", "origin", "weather_time", "age_hours", *WEATHER_VARIABLES, "n_stations")


METERS_PER_TASK = 4  # of sequence windows: a meter has about 20 MB of them a year


def build_sequence_windows(spark: SparkSession, data_dir: str, past: int = 168, out: str | None = None) -> DataFrame:
    """Windows for sequence models: the last ``past`` loads, what is known of the next 24 rows, and their residuals.

    They are written to ``out`` by split and read back.  A window is some forty
    times as large as the row it starts from, so the meters are dealt to as many
    tasks as the windows need, not the rows.
    """
    from heatcast import sinks
    from heatcast.operators.calendars import flag_holidays as flag
    from heatcast.operators.windows import series_window
    from heatcast.session import scratch_path

    hourly = load.add_local_calendar(_hourly(spark, data_dir).select("meter_id", "hour_start", "heat_load"))
    hourly = flag(hourly.withColumn("_date", F.to_date(local_wall_clock(F.col("hour_start")))), "_date", read_table(spark, data_dir, "holidays"))
    series = series_window(KEYS, "hour_start")
    n_meters = _raw(spark, data_dir).select(F.approx_count_distinct("meter_id")).first()[0]
    rows = targets.add_split(hourly, "hour_start").repartition(-(-n_meters // METERS_PER_TASK) or 1, *KEYS).select(
        "meter_id", F.col("hour_start").alias("origin"), "split",
        F.collect_list("heat_load").over(series.rowsBetween(1 - past, 0)).alias("past_load"),
        F.collect_list(F.struct("heat_load", "hour", "dayofweek", "is_holiday")).over(series.rowsBetween(1, targets.HORIZON)).alias("next"))
    base = targets.GradedBase()
    lag = lambda h: F.element_at("past_load", -1 - dict(base.by_horizon).get(h, base.default_lag))
    whole = rows.where((F.size("past_load") == past) & (F.size("next") == targets.HORIZON)).withColumn(
        "base", F.array(*[lag(h) for h in range(1, targets.HORIZON + 1)]))
    windows = whole.select("meter_id", "origin", "split", "past_load", "base",
                           F.zip_with("next", "base", lambda row, b: row["heat_load"] - b).alias("resid"),
                           *[F.col(f"next.{c}").alias(f"next_{c}") for c in ("hour", "dayofweek", "is_holiday")])
    path = out or scratch_path(spark, "sequence-windows")
    sinks.write_table(windows, path, ["split"], "table", ["meter_id", "origin"])
    return spark.read.schema(windows.schema).parquet(path).select(windows.columns)


def quarantined_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved meter pages that yield no readings, with the reason (invalid JSON, no data list, empty list)."""
    from heatcast.sources.pages import quarantined_pages as bad_pages

    prepare_session(spark)
    return bad_pages(read_table(spark, data_dir, "meter_pages"))
