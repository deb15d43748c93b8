"""Build and write every output table of the data preparation and the naive backtest, in order.

This is the batch run a data team schedules: landed tables in ``data_dir``
become written tables under ``out_dir``::

    readings/clean, readings/rejected          valid deduplicated readings and their quarantine
    pages/readings, pages/quarantined          readings from saved API pages and the pages refused
    hourly_load                                hourly load features, partitioned by local year
    monthly_load_summary                       local months per meter
    weather/stations, weather/features         station hours and regional weather features
    training_table                             wide per-meter table, partitioned by meter
    prices/hourly                              one price per area and UTC hour
    training_table_priced                      training table with real prices (never over its input)
    naive_error_sums                           per-meter naive error arrays, shared by the next two
    naive_backtest, naive_backtest_report      per-horizon naive errors and one JSON document per meter
    forecasts                                  outside forecasts, partitioned by model

Every step after the first reads the tables written before it, so each
written table is also where lineage is cut: a lost executor costs at most
the step it was running, and nothing is held in memory between steps.
Whole-table outputs are replaced on rerun; the forecast table replaces only
the partitions of the models present.  Row counts of each written table and
of the training join's inputs are logged (counts of written Parquet come from
file metadata, not from a rescan of the rows).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from heatcast import LOCAL_TZ, sinks
from heatcast.operators import baselines, summaries, targets
from heatcast.plans import load
from heatcast.session import prepare_session
from heatcast.sources import readings
from heatcast.sources.tables import read_table, table_path

log = logging.getLogger("heatcast.materialize")

KEYS = ["meter_id"]


def _path(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}"


def _written(spark: SparkSession, path: str, name: str) -> DataFrame:
    df = spark.read.parquet(path)
    log.info("%s: %d rows written to %s", name, df.count(), path)
    return df


def write_readings(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Clean readings and their quarantine (each refused reading with its reason)."""
    raw = read_table(spark, data_dir, "meter_readings")
    paths = {"clean_readings": _path(out_dir, "readings/clean"), "rejected_readings": _path(out_dir, "readings/rejected")}
    sinks.write_table(readings.clean_readings(raw), paths["clean_readings"], order_by=["meter_id", "reading_time"])
    sinks.write_table(readings.rejected_readings(raw), paths["rejected_readings"])
    for name, path in paths.items():
        _written(spark, path, name)
    return paths


def write_pages(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Readings flattened from saved API pages, and the pages that yield none with the reason."""
    from heatcast.sources.pages import page_readings, quarantined_pages

    pages = read_table(spark, data_dir, "meter_pages")
    paths = {"page_readings": _path(out_dir, "pages/readings"), "quarantined_pages": _path(out_dir, "pages/quarantined")}
    sinks.write_table(page_readings(pages), paths["page_readings"])
    sinks.write_table(quarantined_pages(pages), paths["quarantined_pages"])
    for name, path in paths.items():
        _written(spark, path, name)
    return paths


def write_hourly_tables(spark: SparkSession, data_dir: str, out_dir: str, tz: str = LOCAL_TZ) -> dict[str, str]:
    """Hourly load features (partitioned by local year) and the monthly summary.

    Readings are shuffled once by meter and hour; the hourly rows are
    computed once and written, and the monthly summary is rolled up from the
    written table instead of from the readings again.
    """
    hourly = load.hourly_load(read_table(spark, data_dir, "meter_readings"))
    features = load.build_hourly_load(hourly, tz)
    paths = {"hourly_load": _path(out_dir, "hourly_load"), "monthly_load_summary": _path(out_dir, "monthly_load_summary")}
    sinks.write_hourly_load(features, paths["hourly_load"])
    written = _written(spark, paths["hourly_load"], "hourly_load")
    hours = written.select("meter_id", "hour_start", "heat_load")
    sinks.write_table(load.monthly_load_summary(hours, tz), paths["monthly_load_summary"])
    _written(spark, paths["monthly_load_summary"], "monthly_load_summary")
    return paths


def write_weather_tables(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Station hours (latest fetch wins) and the regional weather feature table built from them."""
    from heatcast.operators.weather import station_mean, weather_features
    from heatcast.sources.weather import read_weather_payloads, station_hours

    paths = {"station_weather": _path(out_dir, "weather/stations"), "weather_features": _path(out_dir, "weather/features")}
    sinks.write_table(station_hours(read_weather_payloads(spark, table_path(data_dir, "weather_payloads"))), paths["station_weather"],
                      order_by=["station", "local_time"])
    stations = _written(spark, paths["station_weather"], "station_weather")
    sinks.write_table(weather_features(station_mean(stations)), paths["weather_features"], order_by=["region_code", "local_time"])
    _written(spark, paths["weather_features"], "weather_features")
    return paths


def write_training_table(spark: SparkSession, data_dir: str, out_dir: str, tz: str = LOCAL_TZ) -> dict[str, str]:
    """The gap-filled training table from the written hourly load and weather tables, by meter.

    Logs the hourly row count going into the weather join and the row count
    coming out of it (meters without a region and hours without weather drop).
    """
    from heatcast.plans.training import finish_training_table, training_rows

    hourly = spark.read.parquet(_path(out_dir, "hourly_load")).select(*load.HOURLY_LOAD_COLUMNS)
    weather = spark.read.parquet(_path(out_dir, "weather/features"))
    rows = training_rows(hourly, read_table(spark, data_dir, "meters"), weather, read_table(spark, data_dir, "holidays"),
                         read_table(spark, data_dir, "school_terms"), tz)
    path = _path(out_dir, "training_table")
    sinks.write_training_table(finish_training_table(rows), path)
    before = hourly.count()
    after = spark.read.parquet(path).count()
    log.info("training_table: %d hourly rows before the weather join, %d rows after it (%d dropped)",
             before, after, before - after)
    return {"training_table": path}


def write_priced_training_table(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Hourly area prices, and the training table with them in place of the placeholder.

    The priced table goes to its own path, never over the training table it
    reads; the price distribution before and after the swap is logged.
    """
    from heatcast.operators.prices import replace_price
    from heatcast.sources.prices import hourly_prices

    prices_path = _path(out_dir, "prices/hourly")
    sinks.write_table(hourly_prices(read_table(spark, data_dir, "price_documents")), prices_path, order_by=["area", "price_time"])
    prices = _written(spark, prices_path, "hourly_prices")
    source = _path(out_dir, "training_table")
    target = _path(out_dir, "training_table_priced")
    table = spark.read.parquet(source)
    priced = replace_price(table, read_table(spark, data_dir, "meters"), prices)
    sinks.write_refreshed(priced, source, target, ["meter_id"])
    for label, path in (("before", source), ("after", target)):
        stats = summaries.describe_column(spark.read.parquet(path), [], "electricity_price").first()
        log.info("electricity_price %s refresh: %s", label, stats.asDict() if stats else {})
    return {"hourly_prices": prices_path, "training_table_priced": target}


def write_naive_backtest(spark: SparkSession, out_dir: str) -> dict[str, str]:
    """Naive per-horizon backtest read from the written hourly load table, and one JSON report per meter.

    The per-meter error sums are computed once and written, and both outputs
    are derived from them.
    """
    hourly = spark.read.parquet(_path(out_dir, "hourly_load")).select("meter_id", "hour_start", "heat_load")
    sums = baselines.naive_error_sums(targets.build_origins(hourly, KEYS), KEYS)
    paths = {"naive_backtest": _path(out_dir, "naive_backtest"),
             "naive_backtest_report": _path(out_dir, "naive_backtest_report")}
    sums_path = _path(out_dir, "naive_error_sums")
    sinks.write_table(sums, sums_path)
    written = spark.read.parquet(sums_path)
    sinks.write_table(baselines.naive_backtest_rows(written, KEYS), paths["naive_backtest"])
    _written(spark, paths["naive_backtest"], "naive_backtest")
    sinks.write_json_documents(baselines.naive_backtest_report(written, KEYS), paths["naive_backtest_report"])
    return paths


def write_forecast_table(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Outside forecasts without repeated rows, partitioned by model; only the models present are replaced."""
    path = _path(out_dir, "forecasts")
    sinks.write_forecasts(read_table(spark, data_dir, "model_forecasts"), path)
    _written(spark, path, "forecasts")
    return {"forecasts": path}


def materialize(spark: SparkSession, data_dir: str, out_dir: str, tz: str = LOCAL_TZ) -> dict[str, str]:
    """Run every step in order; returns the written path of each table."""
    prepare_session(spark)
    paths: dict[str, str] = {}
    paths.update(write_readings(spark, data_dir, out_dir))
    paths.update(write_pages(spark, data_dir, out_dir))
    paths.update(write_hourly_tables(spark, data_dir, out_dir, tz))
    paths.update(write_weather_tables(spark, data_dir, out_dir))
    paths.update(write_training_table(spark, data_dir, out_dir, tz))
    paths.update(write_priced_training_table(spark, data_dir, out_dir))
    paths.update(write_naive_backtest(spark, out_dir))
    paths.update(write_forecast_table(spark, data_dir, out_dir))
    return paths
