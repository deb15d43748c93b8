"""Outage alerts equal a plain search over the whole feed, however it is cut into files and runs."""

import datetime as dt

import numpy as np
import pytest

from heatcast.streaming.outages import fresh_readings, outage_alerts, run_outage_alert_stream

RAW = "reading_id bigint, meter_id bigint, start_time string, value string, received_at timestamp"
START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
HOUR = dt.timedelta(hours=1)


def reading(number, meter, received, delay=dt.timedelta(minutes=5), value="1.5"):
    return number, meter, (received - delay).isoformat(), value, received


def made_up_feed(seed):
    """Readings of four meters with pauses of about six hours, late and broken rows, repeats and shared arrival times."""
    random, rows = np.random.default_rng(seed), []
    for meter in range(1, 5):
        at = START
        while at < START + 90 * HOUR:
            at += dt.timedelta(minutes=int(random.choice([30, 60, 350, 360, 370, 900], p=[.4, .4, .05, .05, .05, .05])))
            delay = dt.timedelta(minutes=int(random.choice([0, 10, 60, 61, -1, 3000], p=[.3, .3, .2, .1, .05, .05])))
            rows.append(reading(len(rows), meter, at, delay, str(random.choice(["2", "bad"], p=[.95, .05]))))
            if random.random() < 0.1:
                rows.append(rows[-1])
    rows.append(reading(len(rows), 9, START + 50 * HOUR, 2 * HOUR))  # never fresh
    return sorted(rows, key=lambda r: r[4])


def silences(rows):
    fresh = {}
    for _, meter, start, value, received in rows:
        if value != "bad" and dt.timedelta(0) <= received - dt.datetime.fromisoformat(start) <= HOUR:
            fresh.setdefault(meter, set()).add(received)
    latest = max((max(times) for times in fresh.values()), default=None)
    found = set()
    for meter, times in fresh.items():
        times = sorted(times)
        found |= {(meter, a, a + 6 * HOUR, b) for a, b in zip(times, times[1:]) if b - a > 6 * HOUR}
        if latest - times[-1] > 6 * HOUR:
            found.add((meter, times[-1], times[-1] + 6 * HOUR, None))
    return found


def alerts(spark, out):
    aware = lambda t: t and t.astimezone(dt.timezone.utc)
    rows = [(r.meter_id, aware(r.silent_since), aware(r.alerted_at), aware(r.ended_at)) for r in outage_alerts(spark, out).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("seed, cuts, files", [(1, [], None), (2, [40, 41, 150], None), (3, [60, 90, 120, 200], 1)])
def test_alerts_equal_a_plain_search_after_every_run(spark, tmp_path, seed, cuts, files):
    rows = made_up_feed(seed)
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "alerts", "checkpoint"))
    bounds = [0, *cuts, len(rows)]
    for run, (a, b) in enumerate(zip(bounds, bounds[1:])):
        spark.createDataFrame(rows[a:b], RAW).coalesce(1).write.mode("append").parquet(landing)
        if files is None or run % 2 == 0 or b == len(rows):  # several files wait for some runs
            run_outage_alert_stream(spark, landing, RAW, out, checkpoint, files_per_trigger=files)
            assert alerts(spark, out) == silences(rows[:b])
    run_outage_alert_stream(spark, landing, RAW, out, checkpoint)  # nothing new has landed
    assert alerts(spark, out) == silences(rows)


def test_a_feed_without_fresh_readings_gives_no_alerts(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "alerts")
    spark.createDataFrame([reading(1, 1, START, 9 * HOUR), reading(2, 1, START + 30 * HOUR, 9 * HOUR)], RAW).write.parquet(landing)
    run_outage_alert_stream(spark, landing, RAW, out, str(tmp_path / "checkpoint"))
    assert outage_alerts(spark, out).count() == 0


def test_fresh_readings_up_to_both_limits_with_one_parse_of_the_time(spark):
    micro = dt.timedelta(microseconds=1)
    delays = [-HOUR, -micro, 0 * HOUR, micro, HOUR - micro, HOUR, HOUR + micro, 9 * HOUR]
    rows = [reading(n, n, START, delay) for n, delay in enumerate(delays)]
    # made-up gaps: no meter, no id, no time, no value, no arrival, and a time and a value that can't be read
    text = START.isoformat()
    rows += [(20, None, text, "1", START), (None, 21, text, "1", START), (22, 22, None, "1", START), (23, 23, text, None, START),
             (24, 24, text, "1", None), (25, 25, "yesterday", "1", START), (26, 26, text, "much", START)]
    fresh = fresh_readings(spark.createDataFrame(rows + rows[3:4], RAW))
    assert sorted((r.meter_id or 0) for r in fresh.collect()) == [0, 2, 3, 3, 4, 5, 21]
    assert fresh._jdf.queryExecution().executedPlan().toString().count("RLIKE(start_time") == 1
