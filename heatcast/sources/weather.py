"""Station weather payloads: parallel hourly lists per station-month.

``hourly.time`` holds local wall-clock text; element ``i`` of each variable
list belongs to time ``i``.  Re-fetched payloads overlap earlier ones; the
latest fetch wins per station and local hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WEATHER_VARIABLES = [
    "temperature_2m",
    "wind_speed_10m",
    "relative_humidity_2m",
    "precipitation",
    "snowfall",
    "surface_pressure",
    "shortwave_radiation",
    "apparent_temperature",
]

HOURLY_SCHEMA = T.StructType(
    [T.StructField("time", T.ArrayType(T.StringType()))]
    + [T.StructField(v, T.ArrayType(T.DoubleType())) for v in WEATHER_VARIABLES]
)

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("station", T.StringType()),
        T.StructField("region_code", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("hourly", HOURLY_SCHEMA),
    ]
)

LOCAL_CLOCK_FORMAT = "yyyy-MM-dd'T'HH:mm"


def wall_clock_of_text(text):
    """``TIMESTAMP_NTZ`` of ``YYYY-MM-DDTHH:MM`` text; NULL when malformed.

    The text is parsed as if it were UTC and read back as a UTC wall clock,
    which keeps the result independent of the session time zone.
    """
    from heatcast.functions.timeparse import utc_wall_clock

    instant = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(LOCAL_CLOCK_FORMAT + "X"))
    return utc_wall_clock(instant)


def read_weather_payloads(spark, path: str) -> DataFrame:
    """Scan saved payloads with the explicit nested schema (no inference)."""
    return spark.read.schema(PAYLOAD_SCHEMA).parquet(path)


def payload_hours(payloads: DataFrame, variables: list[str] = WEATHER_VARIABLES) -> DataFrame:
    """Every element of every payload as a row with its position ``pos``; ``local_time`` is NULL if its text is malformed.

    A payload's lists are zipped element by element and exploded with their
    position (a NULL or short list gives NULL values), so an exploded row
    carries only its own elements.
    """
    empty = F.array().cast("array<double>")
    zipped = F.arrays_zip(
        F.col("hourly.time").alias("time_text"),
        *[F.coalesce(F.col(f"hourly.{v}"), empty).alias(v) for v in variables],
    )
    exploded = payloads.select(
        "payload_id", "station", "region_code", "fetched_at", F.posexplode(zipped).alias("pos", "e"),
    )
    return exploded.select(
        "payload_id", "station", "region_code", "fetched_at", "pos",
        wall_clock_of_text(F.col("e.time_text")).alias("local_time"),
        *[F.col(f"e.{v}").alias(v) for v in variables],
    )


def station_hours(payloads: DataFrame, variables: list[str] = WEATHER_VARIABLES) -> DataFrame:
    """One row per station and local hour with the weather variables.

    Overlapping payloads resolve per ``(station, local_time)`` to the latest
    ``fetched_at``, then the larger ``payload_id``, then the first element of
    a repeated clock-change hour; the aggregation key is fine-grained, so no
    single station or month concentrates in one task.

    Elements with malformed time text are dropped after the aggregation (they
    share one NULL key per station and collapse map-side), not by a filter
    before it, which would make Spark parse every time text twice.
    """
    rows = payload_hours(payloads, variables)
    order = F.struct(F.col("fetched_at"), F.col("payload_id"), (-F.col("pos")).alias("first"))
    best = F.max_by(F.struct(F.col("local_time").isNotNull().alias("timed"), "region_code", *variables), order)
    return (
        rows.groupBy("station", "local_time")
        .agg(best.alias("w"))
        .where(F.col("w.timed"))
        .select("station", "w.region_code", "local_time", *[f"w.{v}" for v in variables])
    )
