"""Alerts for meters that fall silent, raised from the live reading feed.

Spark keeps one arrival time per meter and a timer that runs on the arrival
times of the whole feed, not on the wall clock.  A meter whose timer runs out
gets an alert while it is still silent; its next reading adds the end.  State
and timers are part of the stream's checkpoint, and the files of alerts are
committed with it, so a restart neither repeats nor loses any.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from heatcast.session import prepare_session
from heatcast.sources.readings import classify_readings

ALERTS = "meter_id bigint, silent_since timestamp, alerted_at timestamp, ended_at timestamp"
_EVENTS = "meter_id long, since long, until long"
_MICROS = dt.timedelta(microseconds=1)


def fresh_readings(raw: DataFrame, freshness: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Valid readings that arrived within ``freshness`` after their own time: ``meter_id``, ``received_at``.

    Late readings and corrections tell nothing about whether a meter reports now.
    """
    delay = F.unix_micros("received_at") - F.unix_micros("reading_time")
    longest = freshness // _MICROS
    # The same as 0 <= delay <= longest. With two comparisons Spark would parse the time of every reading twice.
    fresh = F.col("load").isNotNull() & (F.abs(2 * delay - longest) <= longest)
    return classify_readings(raw).where(fresh).select("meter_id", "received_at")


def _ends(times: Iterator[np.ndarray], slot: int) -> np.ndarray:
    """The first and last time of every slot, in order; no gap longer than a slot lies between the two."""
    kept = np.zeros(0, np.int64)
    for some in times:
        kept = np.unique(np.concatenate([kept, some]))
        slots = kept // slot
        edge = np.r_[True, slots[1:] != slots[:-1]]
        kept = kept[edge | np.r_[edge[1:], True]]
    return kept


def _follow(silence: int):
    """Silences of one meter: ``until`` is null while a silence lasts."""

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            last, = state.get
            state.update((last,))  # without a timer: one alert is enough
            since, until = [last], [None]
        else:
            times = _ends((b["at"].to_numpy(np.int64) for b in batches), silence)
            if state.exists:
                times = np.concatenate([state.get, times])
            gaps = np.flatnonzero(np.diff(times) > silence)
            since, until = times[gaps], times[gaps + 1]
            last = int(times.max())
            state.update((last,))
            state.setTimeoutTimestamp((last + silence) // 1000 - 1)
        if len(since):
            yield pd.DataFrame({"meter_id": pd.array([key[0]] * len(since), "Int64"), "since": pd.array(since, "Int64"),
                                "until": pd.array(until, "Int64")})

    return follow


def run_outage_alert_stream(spark: SparkSession, feed_dir: str, schema, out: str, checkpoint: str,
                            silence: dt.timedelta = dt.timedelta(hours=6), freshness: dt.timedelta = dt.timedelta(hours=1),
                            files_per_trigger: int | None = None) -> None:
    """Follow every reading file that has landed in ``feed_dir`` since the last run, add to the alerts in ``out``, and stop.

    Files must land in the order of ``received_at``.  The feed has come as far
    as its latest fresh reading, to the millisecond; a meter is silent when its
    own latest one is more than ``silence`` older.
    """
    prepare_session(spark)
    source = spark.readStream.schema(schema)
    if files_per_trigger:
        source = source.option("maxFilesPerTrigger", files_per_trigger)
    # Spark drops rows at or before the watermark. One millisecond keeps those that arrived together with the latest.
    fresh = fresh_readings(source.parquet(feed_dir), freshness).withWatermark("received_at", "1 millisecond")
    micros = silence // _MICROS
    events = fresh.withColumn("at", F.unix_micros("received_at")).groupBy("meter_id").applyInPandasWithState(
        _follow(micros), _EVENTS, "last long", "append", GroupStateTimeout.EventTimeTimeout)
    alerts = events.select("meter_id", F.timestamp_micros("since").alias("silent_since"),
                           F.timestamp_micros(F.col("since") + micros).alias("alerted_at"), F.timestamp_micros("until").alias("ended_at"))
    alerts.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint).outputMode("append").trigger(
        availableNow=True).start().awaitTermination()


def outage_alerts(spark: SparkSession, out: str) -> DataFrame:
    """One row per silence from the alerts written so far; ``ended_at`` is null while it lasts."""
    written = spark.read.schema(ALERTS).parquet(out)
    return written.groupBy("meter_id", "silent_since", "alerted_at").agg(F.max("ended_at").alias("ended_at"))
