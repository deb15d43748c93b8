"""Instant and wall-clock conversions that do not depend on the session time zone.

``TIMESTAMP`` columns hold instants (microseconds since the epoch in UTC);
``TIMESTAMP_NTZ`` columns hold wall-clock readings.  Conversions between the two
go through epoch microseconds and ``convert_timezone`` on wall clocks, so the
results are the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from heatcast import LOCAL_TZ

# ISO-8601 date-time with seconds, an optional fraction and a Z or +-HH:MM offset.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$"
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"

_LONGEST = len("2024-01-01T00:00:00.123456+00:00")
MICROS_PER_HOUR = 3_600_000_000

def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def parse_iso_instant(text: Column) -> Column:
    """Instant of an ISO-8601 text with an explicit offset; NULL when malformed.

    The pattern check admits only the strict form; the cast then parses it
    (about twice as fast as a pattern-driven parser) and returns NULL for
    impossible dates such as month 13.
    """
    # Digits after the sixth of a fraction are below the precision of a timestamp.
    short = F.when(F.length(text) > _LONGEST, F.regexp_replace(text, r"(\.[0-9]{6})[0-9]+", "$1")).otherwise(text)
    return F.when(F.coalesce(text.rlike(ISO_INSTANT), F.lit(False)), short.try_cast("timestamp"))


def written_offset_minutes(text: Column) -> Column:
    """The UTC offset written at the end of an ISO text, in minutes (0 for Z)."""
    sign = F.when(F.regexp_extract(text, r"([+-])[0-9]{2}:[0-9]{2}$", 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.regexp_extract(text, r"[+-]([0-9]{2}):[0-9]{2}$", 1)
    minutes = F.regexp_extract(text, r"[+-][0-9]{2}:([0-9]{2})$", 1)
    return (
        F.when(text.endswith("Z"), F.lit(0))
        .when(hours != "", sign * (hours.cast("int") * 60 + minutes.cast("int")))
        .cast("int")
    )


def utc_wall_clock(instant: Column) -> Column:
    """UTC wall clock of an instant as ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch_ntz())


def local_wall_clock(instant: Column, tz: str = LOCAL_TZ) -> Column:
    """Wall clock of an instant in ``tz`` as ``TIMESTAMP_NTZ``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall_clock(instant))


def instant_of_wall_clock(wall_clock: Column, tz: str = LOCAL_TZ) -> Column:
    """Instant of a wall clock read in ``tz``.

    In the autumn change an ambiguous wall clock maps to its first (summer
    time) instant; a spring-gap wall clock maps one hour later.
    """
    utc = F.convert_timezone(F.lit(tz), F.lit("UTC"), wall_clock)
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), utc))


def utc_offset_minutes(instant: Column, tz: str = LOCAL_TZ) -> Column:
    """Local minus UTC wall clock, in minutes."""
    return F.timestamp_diff("MINUTE", utc_wall_clock(instant), local_wall_clock(instant, tz)).cast("int")


def utc_hour_start(instant: Column) -> Column:
    """The instant truncated to the start of its UTC hour."""
    micros = F.unix_micros(instant)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def local_day_start(day: Column, tz: str = LOCAL_TZ) -> Column:
    """Instant of local midnight at the start of a ``DATE``."""
    return instant_of_wall_clock(day.cast("timestamp_ntz"), tz)
