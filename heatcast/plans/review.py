"""Jobs that examine and repair histories, and weigh outside forecasts against simple ones.

Each takes ``(spark, data_dir)`` like the jobs of :mod:`heatcast.plans.jobs`.
Those that store their result also take the folder to write to, by default a
fresh one in the checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatcast import LOCAL_TZ, sinks
from heatcast.functions.timeparse import local_wall_clock
from heatcast.operators import load_versions, metrics, reconciliation, stations, targets
from heatcast.operators.level_changes import level_changes
from heatcast.operators.outliers import suspicious_readings
from heatcast.operators.resampled_errors import compare_with_intervals
from heatcast.operators.resample import hourly_mean
from heatcast.operators.windows import series_window
from heatcast.plans import jobs, linear
from heatcast.session import cut_lineage, scratch_path
from heatcast.sources.pages import latest_page_readings
from heatcast.sources.tables import read_table, table_path
from heatcast.sources.weather import read_weather_payloads

KEYS = ["meter_id"]
HOUR = 3600


def list_load_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of missing hours between two rows of a meter, where row lags reach further back than their name says."""
    hourly = jobs.hourly_mean_load(spark, data_dir).select("meter_id", F.unix_timestamp("hour_start").alias("at"))
    following = hourly.withColumn("next", F.lead("at").over(series_window(KEYS, "at")))
    return following.where(F.col("next") - F.col("at") > HOUR).select(
        "meter_id", F.timestamp_seconds(F.col("at") + HOUR).alias("gap_start"),
        F.timestamp_seconds(F.col("next") - HOUR).alias("gap_end"),
        F.expr(f"(next - at) div {HOUR} - 1").alias("n_hours"))


def backfill_hourly_load(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Hourly load of the reading feed, with the hours it missed taken from saved API pages.

    An hour of the feed is never changed by pages.  ``source`` tells where an
    hour comes from.
    """
    feed = jobs.hourly_mean_load(spark, data_dir).withColumn("source", F.lit("feed"))
    paged = hourly_mean(latest_page_readings(read_table(spark, data_dir, "meter_pages")), KEYS)
    paged = paged.select(*KEYS, "hour_start", F.struct("heat_load", "n_readings", F.lit("pages").alias("source")).alias("page"))
    feed = feed.select(*KEYS, "hour_start", F.struct("heat_load", "n_readings", "source").alias("feed"))
    hours = feed.join(paged, [*KEYS, "hour_start"], "full").select(
        *KEYS, "hour_start", F.coalesce("feed", "page").alias("hour")).select(*KEYS, "hour_start", "hour.*")
    path = out or scratch_path(spark, "repaired-hourly-load")
    sinks.write_table(hours, path, replace="table")
    return spark.read.parquet(path)


def target_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far load level and residual target move from the training years to the test year, per meter and horizon.

    The shifts are also given in standard deviations of the training years.
    """
    rows = jobs.residual_targets(spark, data_dir).where(F.col("split").isin("train", "test"))
    of = lambda split, value: F.when(F.col("split") == split, F.col(value))
    stats = rows.groupBy("meter_id", "h").agg(
        F.count(of("train", "h")).alias("n_train"), F.count(of("test", "h")).alias("n_test"),
        *[(F.avg(of("test", v)) - F.avg(of("train", v))).alias(f"{v}_shift") for v in ("y", "resid")],
        *[F.stddev_samp(of("train", v)).alias(f"{v}_sd") for v in ("y", "resid")])
    in_deviations = lambda v: F.when(F.col(f"{v}_sd") > 0, F.col(f"{v}_shift") / F.col(f"{v}_sd")).alias(f"{v}_shift_sd")
    return stats.where("n_train > 0 and n_test > 0").select(
        "meter_id", "h", "n_train", "n_test", "y_shift", "resid_shift", in_deviations("y"), in_deviations("resid"))


def weather_adjusted_load(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Each meter's mean load by local year, and what it would have been at the meter's usual weather.

    A line through the year's hours gives the load by heating degree hours;
    ``adjusted_load`` is its value at the meter's mean over all years.
    """
    hours = jobs.join_load_weather(spark, data_dir).where(F.col("hdh").isNotNull())
    years = hours.groupBy("meter_id", F.year(local_wall_clock(F.col("hour_start"), tz)).alias("year")).agg(
        F.count("*").alias("n_hours"), F.avg("heat_load").alias("mean_load"), F.sum("hdh").alias("sum_hdh"),
        F.when(F.min("hdh") < F.max("hdh"), F.regr_slope("heat_load", "hdh")).alias("slope"))
    meter = Window.partitionBy("meter_id")  # one row a year
    usual = F.sum("sum_hdh").over(meter) / F.sum("n_hours").over(meter)
    mean_hdh = F.col("sum_hdh") / F.col("n_hours")
    return years.select(
        "meter_id", "year", "n_hours", "mean_load", mean_hdh.alias("mean_hdh"), "slope",
        (F.col("mean_load") - F.col("slope") * mean_hdh).alias("intercept"),
        (F.col("mean_load") + F.col("slope") * (usual - mean_hdh)).alias("adjusted_load"))


def skill_over_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of each outside model against persistence on the same meters, origins and horizons.

    One row per model and horizon, and one per model without a horizon that
    pools all of its rows.
    """
    base = targets.GradedBase()
    lags = jobs.hourly_origins(spark, data_dir).select("meter_id", "origin", *[f"lag_{k}" for k in base.lags()])
    scored = metrics.scored(jobs.outside_forecasts(spark, data_dir)).join(lags, ["meter_id", "origin"])
    scored = scored.withColumn("base", base.column(F.col("h"))).where(F.col("base").isNotNull())
    errors = scored.groupingSets([["model", "h"], ["model"]], "model", "h").agg(
        F.count("*").alias("n_rows"), metrics.mae().alias("mae"), F.avg(F.abs(F.col("base") - F.col("y"))).alias("mae_persistence"))
    return errors.withColumn("skill_pct", F.when(
        F.col("mae_persistence") != 0, 100 * (1 - F.col("mae") / F.col("mae_persistence"))))


def interval_margins(forecasts: DataFrame, by: list[str], nominal: Fraction = Fraction(4, 5)) -> DataFrame:
    """The margin by which past intervals of each group must widen to hold the share ``nominal`` of actuals.

    A miss is how far an actual lies outside its interval, negative inside.
    The margin is the miss of rank ``nominal * (n + 1)``, rounded up; groups
    with too few rows for that rank have none.  A group holds the rows of one
    model and meter, so the calibration period bounds its sort.
    """
    misses = forecasts.where(F.col("y").isNotNull()).select(
        *by, F.greatest(F.col("q10") - F.col("y"), F.col("y") - F.col("q90")).alias("margin"))
    group = Window.partitionBy(*by)
    rank = F.expr(f"({nominal.numerator} * (n + 1) + {nominal.denominator - 1}) div {nominal.denominator}")
    return (misses.withColumns({"place": F.row_number().over(group.orderBy("margin")), "n": F.count("*").over(group)})
            .where(F.col("place") == rank).select(*by, "margin"))


def recalibrate_intervals(spark: SparkSession, data_dir: str, out: str | None = None,
                          cutoff: dt.datetime = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Outside forecasts from ``cutoff`` on, with intervals corrected by the misses before it.

    ``out`` gets the folders ``forecasts``, which also keeps the bounds as
    delivered, and ``report`` (JSON): each model's coverage and mean width
    before and after, over the rows that have an actual and a margin.
    """
    forecasts = jobs.outside_forecasts(spark, data_dir)
    margins = interval_margins(forecasts.where(F.col("origin") < F.lit(cutoff)), ["model", "meter_id"])
    corrected = forecasts.where(F.col("origin") >= F.lit(cutoff)).join(margins, ["model", "meter_id"], "left").select(
        "model", "meter_id", "origin", "h", "y", (F.col("q10") - F.col("margin")).alias("q10"), "q50",
        (F.col("q90") + F.col("margin")).alias("q90"), "margin",
        F.col("q10").alias("delivered_q10"), F.col("q90").alias("delivered_q90"))
    root = out or scratch_path(spark, "recalibrated")
    sinks.write_table(corrected, f"{root}/forecasts", replace="table")
    written = spark.read.parquet(f"{root}/forecasts")
    before = ("delivered_q10", "delivered_q90")
    report = written.where(F.col("y").isNotNull() & F.col("margin").isNotNull()).groupBy("model").agg(
        F.count("*").alias("n_rows"), metrics.coverage(*before).alias("coverage_before"), metrics.coverage().alias("coverage_after"),
        metrics.width(*before).alias("width_before"), metrics.width().alias("width_after"))
    sinks.write_json_documents(report, f"{root}/report")
    return written.drop(*before)


def find_level_changes(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """When each meter's load level changed for good, apart from weather and season, and by how much."""
    hours = jobs.join_load_weather(spark, data_dir).withColumn("local_date", F.to_date(local_wall_clock(F.col("hour_start"), tz)))
    return level_changes(hours)


def flag_suspicious_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings far from their neighbours in time, such as spikes and wrong signs."""
    return suspicious_readings(jobs.clean_meter_readings(spark, data_dir))


def fill_station_gaps(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Values that weather stations missed, filled from the other stations of their region, with the sources' names.

    The complete station-hour table, filled values in place, is written to ``out``.
    """
    payloads = read_weather_payloads(spark, table_path(data_dir, "weather_payloads"))
    rows = stations.fill_from_neighbours(jobs.ingest_weather_payloads(spark, data_dir), stations.station_places(payloads))
    path = out or scratch_path(spark, "complete-station-hours")
    sinks.write_table(rows, path, replace="table", order_by=["station", "local_time"])
    return stations.filled_values(spark.read.parquet(path))


def hourly_load_versions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every version of each hourly load, written to ``out``; :func:`hourly_load_at` reads the table of any past time."""
    path = out or scratch_path(spark, "hourly-load-versions")
    versions = load_versions.hourly_load_versions(read_table(spark, data_dir, "meter_readings"))
    sinks.write_table(versions, path, replace="table", order_by=["meter_id", "hour_start", "valid_from"])
    return spark.read.parquet(path)


def hourly_load_at(versions: DataFrame, moment: dt.datetime) -> DataFrame:
    """The hourly load table as it was known at ``moment``."""
    known = (F.col("valid_from") <= F.lit(moment)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment)))
    return versions.where(known).select("meter_id", "hour_start", "heat_load", "n_readings")


def compare_models_with_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether an outside model is more accurate than another, or only lucky with its origins."""
    return compare_with_intervals(jobs.outside_forecasts(spark, data_dir))


def reconcile_region_forecasts(spark: SparkSession, data_dir: str, out: str | None = None, tz: str = LOCAL_TZ,
                               years: targets.SplitYears = targets.SplitYears()) -> DataFrame:
    """Test-year forecasts of all meters and regions, adjusted so that the meters of a region add up to its total.

    Both come from linear models; a region's row has no ``meter_id``.  Origins
    followed by a gap are left out, since their rows aren't those of other
    meters.  ``out`` gets the folders ``forecasts`` and ``report`` (JSON): mean
    absolute errors of meters and regions before and after.
    """
    hourly = cut_lineage(jobs.hourly_mean_load(spark, data_dir).select("meter_id", "hour_start", "heat_load"))
    meters = read_table(spark, data_dir, "meters")
    trained = F.year(local_wall_clock(F.col("hour_start"), tz)).between(*years.train)
    usual = cut_lineage(reconciliation.usual_loads(hourly, meters, trained))
    regions = usual.select(reconciliation.region_id().alias("meter_id"), "region_code").distinct()
    table = jobs.build_training_table(spark, data_dir, hourly.unionByName(reconciliation.region_series(hourly, usual)),
                                      meters.unionByName(regions, allowMissingColumns=True))
    origins = targets.add_split(linear.model_origins(table, years=years), "origin", tz, years).where("complete and split is not null")
    forecasts = linear.forecast_meters(origins, linear.feature_columns(table.columns), asked="steady").drop("base", "n_train")
    series = scratch_path(spark, "series-forecasts")
    sinks.write_table(forecasts, series, ["split"], "table")
    forecasts = spark.read.schema(forecasts.schema).parquet(series)
    root = out or scratch_path(spark, "reconciled")
    sinks.write_table(reconciliation.reconcile(forecasts, usual), f"{root}/forecasts", replace="table",
                      order_by=["region_code", "meter_id", "origin", "h"])
    written = spark.read.parquet(f"{root}/forecasts")
    error = lambda name: F.avg(F.abs(F.col(name) - F.col("y")))
    report = written.groupBy("region_code", F.col("meter_id").isNull().alias("is_region")).agg(
        F.count("*").alias("n_rows"), error("forecast").alias("mae_before"), error("reconciled").alias("mae_after"))
    sinks.write_json_documents(report, f"{root}/report")
    return written
