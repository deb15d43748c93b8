"""Every version of the hourly load table, so that it can be read as it was known at any time."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatcast.functions.timeparse import utc_hour_start
from heatcast.sources.readings import classify_readings

WINNERS = "meter_id long, reading_time timestamp, known_from timestamp, load double"


def reading_versions(raw: DataFrame) -> DataFrame:
    """What was believed of each valid reading, from one arrival to the next: ``known_from`` to ``known_to``.

    ``leaves`` marks versions after which the reading has another time.  Rows
    are shuffled once, to their reading, without their text.
    """
    valid = F.col("reject_reason").isNull()
    rows = classify_readings(raw).select("meter_id", "reading_id", F.col("received_at").alias("known_from"),
                                         F.when(valid, F.col("reading_time")).alias("reading_time"), F.when(valid, F.col("load")).alias("load"))
    row = F.when(F.col("reading_time").isNotNull(), F.struct("reading_time", "load"))
    arrivals = (rows.repartition("meter_id", "reading_id").groupBy("meter_id", "reading_id", "known_from").agg(F.max(row).alias("r"))
                .where(F.col("r").isNotNull()).select("meter_id", "reading_id", "known_from", "r.*"))
    following = Window.partitionBy("meter_id", "reading_id").orderBy("known_from")
    return arrivals.withColumns({"known_to": F.lead("known_from").over(following),
                                 "leaves": F.lead("reading_time").over(following) != F.col("reading_time")})


def _winners_with_gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The winner of an instant after each arrival and departure, from rows in order of instant and time.

    An arrival beats all before it.  When a winner leaves, the latest of those
    that are still valid wins again; they wait in a heap.
    """
    instant, waiting, present = None, [], {}  # present: when each valid reading arrived
    for batch in batches:
        out = []
        for meter, time, at, arrives, reading, load in zip(*(column.to_pylist() for column in batch.columns)):
            if (meter, time) != instant:
                instant, waiting, present = (meter, time), [], {}
            if arrives:
                present[reading] = at
                heapq.heappush(waiting, (-at, -reading, load))
            else:
                present.pop(reading, None)
            while waiting and present.get(-waiting[0][1]) != -waiting[0][0]:
                heapq.heappop(waiting)
            out.append((meter, time, at, waiting[0][2] if waiting else None))
        columns = list(zip(*out)) or [()] * 4
        moment = pa.timestamp("us", "UTC")
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()).cast(moment),
                                          pa.array(columns[2], pa.int64()).cast(moment), pa.array(columns[3], pa.float64())],
                                         names=["meter_id", "reading_time", "known_from", "load"])


def instant_versions(raw: DataFrame) -> DataFrame:
    """The winning load of each meter and instant from ``known_from`` on; NULL if no reading has that time any more."""
    versions = reading_versions(raw)
    instant = Window.partitionBy("meter_id", "reading_time")
    versions = versions.withColumn("changes", F.coalesce(F.bool_or("leaves").over(instant), F.lit(False)))
    steady = versions.where("not changes").groupBy("meter_id", "reading_time", "known_from").agg(F.max_by("load", "reading_id").alias("load"))
    # Readings that got another time are rare; only instants that lost one are followed step by step.
    moved = versions.where("changes")
    micros = lambda c: F.unix_micros(c).alias(c)
    arrive = moved.select("meter_id", micros("reading_time"), F.unix_micros("known_from").alias("at"), F.lit(True).alias("arrives"), "reading_id", "load")
    leave = moved.where("leaves").select("meter_id", micros("reading_time"), F.unix_micros("known_to").alias("at"), F.lit(False).alias("arrives"),
                                         "reading_id", F.lit(None).cast("double").alias("load"))
    stepped = (arrive.union(leave).repartition("meter_id", "reading_time")
               .sortWithinPartitions("meter_id", "reading_time", "at", F.desc("arrives"), "reading_id").mapInArrow(_winners_with_gaps, WINNERS))
    stepped = stepped.withColumn("step", F.monotonically_increasing_id()).groupBy("meter_id", "reading_time", "known_from").agg(F.max_by(F.struct("load"), "step").alias("w"))
    return steady.unionByName(stepped.select("meter_id", "reading_time", "known_from", "w.load"))


def hourly_load_versions(raw: DataFrame) -> DataFrame:
    """Mean load and number of readings of every hour, from ``valid_from`` to before ``valid_to`` (NULL: still).

    A change of one reading moves the hour's sum and count; both are added up in
    order of arrival, as exact decimals.  An hour has few readings and fewer
    changes, so every hour is a small group, and all steps take place where its
    rows were shuffled to.
    """
    own = Window.partitionBy("meter_id", "hour_start", "reading_time").orderBy("known_from")
    exact = lambda c: F.coalesce(F.col(c).try_cast("decimal(30,10)"), F.lit(0).cast("decimal(30,10)"))
    fits = lambda c: F.coalesce(F.col(c).try_cast("decimal(30,10)").cast("double") == F.col(c), F.col(c).isNull())
    instants = instant_versions(raw).withColumn("hour_start", utc_hour_start(F.col("reading_time"))).repartition("meter_id", "hour_start")
    changes = instants.withColumn("before", F.lag("load").over(own)).select(
        "meter_id", "hour_start", F.col("known_from").alias("valid_from"),
        (exact("load") - exact("before")).alias("exact"), (F.coalesce("load", F.lit(0.0)) - F.coalesce("before", F.lit(0.0))).alias("rough"),
        (F.col("load").isNotNull().cast("long") - F.col("before").isNotNull().cast("long")).alias("n"),
        ((~fits("load")).cast("long") - (~fits("before")).cast("long")).alias("large"))
    steps = changes.groupBy("meter_id", "hour_start", "valid_from").agg(*[F.sum(c).alias(c) for c in ("exact", "rough", "n", "large")])
    hour = Window.partitionBy("meter_id", "hour_start").orderBy("valid_from")
    running = steps.select("meter_id", "hour_start", "valid_from", *[F.sum(c).over(hour).alias(c) for c in ("exact", "rough", "n", "large")])
    mean = F.when(F.col("large") > 0, F.col("rough") / F.col("n")).otherwise(
        (F.col("exact").cast("decimal(30,10)") / F.col("n").cast("decimal(10,0)")).cast("double"))
    known = running.select("meter_id", "hour_start", "valid_from", F.when(F.col("n") > 0, F.struct(mean.alias("heat_load"), F.col("n").alias("n_readings"))).alias("v"))
    differs = ~F.col("v").eqNullSafe(F.lag("v").over(hour))
    kept = known.withColumn("differs", differs).where("differs").withColumn("valid_to", F.lead("valid_from").over(hour))
    return kept.where("v is not null").select("meter_id", "hour_start", "valid_from", "valid_to", "v.heat_load", "v.n_readings")
