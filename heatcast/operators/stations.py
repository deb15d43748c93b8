"""Missing values of weather stations, filled from the other stations of their region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatcast.sources.weather import WEATHER_VARIABLES

EARTH_RADIUS_KM = 6371.0


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance of two places given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    chord = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def station_places(payloads: DataFrame) -> DataFrame:
    """Region and position of each station, from its latest payload."""
    return payloads.groupBy("station").agg(
        F.max_by(F.struct("region_code", "latitude", "longitude"), F.struct("fetched_at", "payload_id")).alias("p")).select("station", "p.*")


def fill_from_neighbours(stations: DataFrame, places: DataFrame, variables: list[str] = WEATHER_VARIABLES) -> DataFrame:
    """Every station at every hour that its region has, with missing values filled.

    A filled value is the mean of what the region's other stations measured,
    weighted by ``1 / (1 + distance in km)``.  ``filled`` maps each filled
    variable to the names of its sources.  Only hours with a missing value meet
    the neighbours of their station.
    """
    places = places.join(stations.select("station").distinct(), "station", "left_semi")
    delivered = stations.drop("region_code").join(places.select("station", "region_code"), "station")
    hours = delivered.select("region_code", "local_time").distinct()
    grid = hours.join(places.select("region_code", "station"), "region_code").join(
        delivered.drop("region_code"), ["station", "local_time"], "left")
    incomplete = F.lit(False)
    for v in variables:
        incomplete = incomplete | F.col(v).isNull()
    other = places.select(*[F.col(c).alias(f"{c}_b") for c in places.columns])
    near = places.join(other, F.col("region_code") == F.col("region_code_b")).where("station != station_b").select(
        "station", F.col("station_b").alias("source"),
        (1 / (1 + distance_km(*map(F.col, ("latitude", "longitude", "latitude_b", "longitude_b"))))).alias("weight"))
    values = delivered.select(F.col("station").alias("source"), "local_time", *[F.col(v).alias(f"{v}_b") for v in variables])
    offered = grid.where(incomplete).select("station", "local_time").join(near, "station").join(values, ["source", "local_time"])
    of = lambda v, column: F.when(F.col(f"{v}_b").isNotNull(), column)
    means = offered.groupBy("station", "local_time").agg(*[F.struct(
        (F.sum(F.col("weight") * F.col(f"{v}_b")) / F.sum(of(v, F.col("weight")))).alias("value"),
        F.array_sort(F.collect_list(of(v, F.col("source")))).alias("sources")).alias(f"{v}_b") for v in variables])
    rows = grid.join(means, ["station", "local_time"], "left")
    gap = lambda v: F.col(v).isNull() & F.col(f"{v}_b")["value"].isNotNull()
    filled = F.map_from_entries(F.filter(F.array(*[F.when(gap(v), F.struct(F.lit(v), F.col(f"{v}_b")["sources"])) for v in variables]),
                                         lambda e: e.isNotNull()))
    return rows.select("station", "region_code", "local_time",
                       *[F.coalesce(F.col(v), F.col(f"{v}_b")["value"]).alias(v) for v in variables], filled.alias("filled"))


def filled_values(rows: DataFrame, variables: list[str] = WEATHER_VARIABLES) -> DataFrame:
    """The filled values of :func:`fill_from_neighbours`, one a row, with their sources."""
    value = F.create_map(*[c for v in variables for c in (F.lit(v), F.col(v))])
    return rows.select("station", "local_time", "region_code", value.alias("all"), F.explode("filled").alias("variable", "sources")).select(
        "station", "local_time", "variable", "region_code", F.try_element_at("all", F.col("variable")).alias("value"), "sources")
