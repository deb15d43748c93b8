"""Access to a folder of landed Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "meters",
    "meter_readings",
    "meter_pages",
    "weather_payloads",
    "price_documents",
    "holidays",
    "school_terms",
    "loss_curves",
    "model_forecasts",
    "metric_reports",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one landed table; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_csv_table(spark: SparkSession, path: str, schema, timestamp_format: str | None = None) -> DataFrame:
    """Scan a headered CSV table (a file or a folder of parts) with an explicit schema.

    The schema is given, never inferred, so the scan needs no extra pass over
    the data and types do not depend on the rows sampled.  Timestamps are read
    in the session time zone unless the text carries an offset;
    ``timestamp_format`` overrides Spark's ISO-8601 default.  Quotes in text
    are doubled, and quoted text may hold line breaks.  An empty cell is NULL,
    a quoted empty one is empty text.
    """
    # Spark reads an empty cell as this value, then as NULL; no text is equal to it.
    missing = uuid.uuid4().hex
    reader = (spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE").option("escape", '"')
              .option("multiLine", True).option("nullValue", missing))
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    return reader.csv(path)
