"""Raw meter readings: validation, quarantine and the clean one-per-instant table.

A raw reading is valid when ``start_time`` is ISO-8601 with seconds and an
explicit offset and ``value`` is plain decimal text.  A reading is known by its
meter and ``reading_id``; if its rows differ, one stands for it
(:func:`standing_readings`), in every table and report alike.  Corrections
arrive as new readings of the same meter and instant; the latest arrival wins,
ties going to the larger ``reading_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatcast.functions.numeric import parse_plain_decimal
from heatcast.functions.timeparse import parse_iso_instant

CLEAN_COLUMNS = ["meter_id", "reading_time", "load", "reading_id", "received_at"]

REASON_BAD_TIME = "bad_time"
REASON_BAD_VALUE = "bad_value"


def classify_readings(raw: DataFrame) -> DataFrame:
    """Add ``reading_time``, ``load`` and ``reject_reason`` (NULL when valid)."""
    reading_time = parse_iso_instant(F.col("start_time"))
    load = parse_plain_decimal(F.col("value"))
    return (
        raw.withColumn("reading_time", reading_time)
        .withColumn("load", load)
        .withColumn(
            "reject_reason",
            F.when(F.col("reading_time").isNull(), F.lit(REASON_BAD_TIME)).when(
                F.col("load").isNull(), F.lit(REASON_BAD_VALUE)
            ),
        )
    )


def standing_readings(raw: DataFrame, keys: tuple[str, ...] = ("meter_id", "reading_id")) -> DataFrame:
    """One row per reading with ``reading_time``, ``load``, ``reject_reason`` and the number of its rows (``n_copies``).

    A valid row stands before one with only a good time, and that before
    others; then the latest arrival, the later instant and the larger load.
    Readings are counted by an ordinary aggregation, so repeated rows collapse
    inside each input task.  Nothing is filtered before it, since a filter on
    parsed columns would make Spark parse every row twice.
    """
    time, load = F.col("reading_time"), F.col("load")
    order = F.struct((time.isNotNull() & load.isNotNull()).alias("valid"), time.isNotNull().alias("timed"), "received_at", time, load,
                     "start_time")
    others = ["start_time", "received_at", "reading_time", "load", "reject_reason", *[c for c in ("meter_id",) if c not in keys]]
    return (classify_readings(raw).groupBy(*keys).agg(F.max_by(F.struct(*others), order).alias("r"), F.count("*").alias("n_copies"))
            .select(*keys, "r.*", "n_copies"))


def valid_readings(raw: DataFrame) -> DataFrame:
    """The valid ones of :func:`standing_readings`: ``meter_id, reading_id, received_at, reading_time, load``.

    A valid row stands before all others, so only valid rows are compared, and
    only by what later steps use; no text is sorted or shuffled.
    """
    row = F.when(F.col("reject_reason").isNull(), F.struct("received_at", "reading_time", "load"))
    return (classify_readings(raw).groupBy("meter_id", "reading_id").agg(F.max(row).alias("r")).where(F.col("r").isNotNull())
            .select("meter_id", "reading_id", "r.*"))


def latest_per_instant(readings: DataFrame) -> DataFrame:
    """The winner of each meter and instant among valid readings, with its UTC ``hour_start``.

    The shuffle key is as fine as the instants, so a meter with a large share
    of all readings spreads over many tasks.  The winner's id and arrival are
    an aggregate of their own, which falls away where only loads are used.
    """
    from heatcast.functions.timeparse import utc_hour_start

    rows = readings.withColumn("hour_start", utc_hour_start(F.col("reading_time")))
    return rows.groupBy("meter_id", "hour_start", "reading_time").agg(
        F.max_by("load", F.struct("received_at", "reading_id", "load")).alias("load"),
        F.max(F.struct("received_at", "reading_id")).alias("w"),
    ).select("meter_id", "hour_start", "reading_time", "load", "w.reading_id", "w.received_at")


def clean_readings_by_hour(raw: DataFrame) -> DataFrame:
    """Clean readings with their UTC ``hour_start``: one winner per meter and instant."""
    return latest_per_instant(valid_readings(raw))


def clean_readings(raw: DataFrame) -> DataFrame:
    """One valid reading per ``(meter_id, reading_time)``: the latest arrival wins, then the larger ``reading_id``."""
    return clean_readings_by_hour(raw).select(*CLEAN_COLUMNS)


def rejected_readings(raw: DataFrame) -> DataFrame:
    """Quarantine: each rejected raw row with the reason it was refused."""
    return (
        classify_readings(raw)
        .where(F.col("reject_reason").isNotNull())
        .select("reading_id", "meter_id", "start_time", "value", "received_at", "reject_reason")
    )


def normalize_reading_times(raw: DataFrame, tz: str) -> DataFrame:
    """Each distinct reading with a parsable time as UTC instant, local wall clock and offsets."""
    from heatcast.functions.timeparse import local_wall_clock, utc_offset_minutes, written_offset_minutes

    t = F.col("reading_time")
    return standing_readings(raw, ("reading_id",)).where(t.isNotNull()).select(
        "reading_id",
        t.alias("reading_time"),
        local_wall_clock(t, tz).alias("local_time"),
        utc_offset_minutes(t, tz).alias("utc_offset_minutes"),
        written_offset_minutes(F.col("start_time")).alias("source_offset_minutes"),
    )


def reading_quality_report(raw: DataFrame) -> DataFrame:
    """Per meter: all rows, repeats, and the fate of each distinct reading.

    Distinct readings split into bad time, bad value, superseded corrections
    and clean winners, which together add up to the distinct count.
    """
    readings = standing_readings(raw)
    count = lambda condition, name: F.count_if(condition).alias(name)
    instants = readings.groupBy("meter_id", "reading_time").agg(
        F.sum("n_copies").alias("n_rows"), F.count("*").alias("n_distinct"),
        count(F.col("reject_reason") == REASON_BAD_TIME, "n_bad_time"),
        count(F.col("reject_reason") == REASON_BAD_VALUE, "n_bad_value"), count(F.col("reject_reason").isNull(), "n_valid"))
    clean = F.count_if(F.col("n_valid") > 0)  # one winner per instant
    return instants.groupBy("meter_id").agg(
        F.sum("n_rows").alias("n_rows"), (F.sum("n_rows") - F.sum("n_distinct")).alias("n_repeats"),
        F.sum("n_bad_time").alias("n_bad_time"), F.sum("n_bad_value").alias("n_bad_value"),
        (F.sum("n_valid") - clean).alias("n_superseded"), clean.alias("n_clean"))


def late_reading_audit(raw: DataFrame, tz: str, late_after_hours: float = 24.0) -> DataFrame:
    """Per meter and local month of the reading: valid readings, late ones and the largest delay."""
    from heatcast.functions.calendar import year_month_label
    from heatcast.functions.timeparse import local_wall_clock

    valid = standing_readings(raw).where(F.col("reject_reason").isNull())
    delay_hours = (F.unix_micros("received_at") - F.unix_micros("reading_time")).cast("double") / F.lit(3.6e9)
    return (
        valid.select(
            "meter_id",
            year_month_label(local_wall_clock(F.col("reading_time"), tz)).alias("year_month"),
            delay_hours.alias("delay_hours"),
        )
        .groupBy("meter_id", "year_month")
        .agg(
            F.count(F.lit(1)).alias("n_valid"),
            F.count_if(F.col("delay_hours") > F.lit(late_after_hours)).alias("n_late"),
            F.max("delay_hours").alias("max_delay_hours"),
        )
    )
