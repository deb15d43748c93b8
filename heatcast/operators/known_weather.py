"""Regional weather as it was known at a given time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatcast import LOCAL_TZ
from heatcast.functions.timeparse import instant_of_wall_clock, local_wall_clock
from heatcast.sources.weather import WEATHER_VARIABLES, payload_hours

_LEVELS = 20  # hours since 1970 are below 2**20 until 2089


def _hour_from(instant: Column) -> Column:
    """The first whole hour since 1970 at or after an instant."""
    return F.ceil(F.unix_micros(instant) / 3.6e9)


def _blocks(start: Column, end: Column) -> Column:
    """The fewest blocks of 1, 2, 4, ... hours that make up the hours from ``start`` to before ``end``."""

    def at(level: Column) -> Column:
        size = F.expr("1L").cast("long")
        size = F.call_function("shiftleft", size, level)
        first, stop = F.ceil(start / size), F.floor(end / size)
        block = lambda number: F.struct(level.alias("level"), number.alias("block"))
        return F.when(first < stop, F.filter(F.array(F.when(first % 2 == 1, block(first)), F.when(stop % 2 == 1, block(stop - 1))),
                                             lambda b: b.isNotNull()))

    return F.array_distinct(F.flatten(F.filter(F.transform(F.sequence(F.lit(0), F.lit(_LEVELS)), at), lambda b: b.isNotNull())))


def station_versions(payloads: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Every version of each station's hours, with the whole hours (since 1970) at which it is the one to use.

    A version is known from ``start``, when its payload has been received and
    the hour itself has begun, to before ``end``, when a later payload has it too.
    """
    order = F.struct("payload_id", (-F.col("pos")).alias("first"))
    one = F.max_by(F.struct("region_code", *WEATHER_VARIABLES), order).alias("w")
    hours = payload_hours(payloads).groupBy("station", "local_time", "fetched_at").agg(one).where(F.col("local_time").isNotNull())
    later = F.lead("fetched_at").over(Window.partitionBy("station", "local_time").orderBy("fetched_at"))
    begun = instant_of_wall_clock(F.col("local_time"), tz)
    return hours.select("station", "local_time", "w.*", _hour_from(F.greatest("fetched_at", begun)).alias("start"),
                        F.coalesce(_hour_from(later), F.lit(1 << _LEVELS)).alias("end")).where("start < end")


def weather_known_at(origins: DataFrame, payloads: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """The newest regional weather known at each ``(region_code, origin)``, whole hours; those without any are left out.

    ``weather_time`` is the latest local hour up to the origin that a payload
    received by then tells about, and the variables are the means over the
    stations as known then.  The latest hour is found without comparing origins
    with all payloads: each version's hours are a few blocks of 1, 2, 4, ...
    hours, and an origin lies in one block of each size.
    """
    versions = station_versions(payloads, tz)
    known = (versions.select("region_code", "local_time", F.explode(_blocks(F.col("start"), F.col("end"))).alias("b"))
             .groupBy("region_code", "b.level", "b.block").agg(F.max("local_time").alias("local_time")))
    asked = origins.select("region_code", "origin", _hour_from(F.col("origin")).alias("hour")).distinct()
    within = asked.select("*", F.explode(F.sequence(F.lit(0), F.lit(_LEVELS))).alias("level")).withColumn(
        "block", F.expr("shiftright(hour, level)"))
    latest = within.join(known, ["region_code", "level", "block"]).groupBy("region_code", "origin", "hour").agg(
        F.max("local_time").alias("local_time"))
    used = latest.join(versions, ["region_code", "local_time"]).where("hour >= start and hour < end")
    age = F.timestamp_diff("HOUR", F.col("local_time"), local_wall_clock(F.col("origin"), tz))
    return used.groupBy("region_code", "origin", F.col("local_time").alias("weather_time"), age.alias("age_hours")).agg(
        *[F.avg(v).alias(v) for v in WEATHER_VARIABLES], F.count("*").alias("n_stations"))
