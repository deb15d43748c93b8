"""The incrementally maintained hourly table equals a full rebuild."""

import datetime as dt

import pytest

from heatcast.plans import load
from heatcast.session import scratch_path
from heatcast.sources.readings import reading_quality_report
from heatcast.streaming.hourly_load import HourlyLoadStore, incremental_hourly_load, run_hourly_load_stream
from tests.oracle import differences

RAW = "reading_id bigint, meter_id bigint, start_time string, value string, received_at timestamp"


def t(day, hour=0, minute=0):
    return dt.datetime(2024, 1, day, hour, minute, tzinfo=dt.timezone.utc)


@pytest.fixture()
def raw(spark):
    # made-up feed: on-time readings, a late correction, a late reading for an old hour, a repeat, junk
    rows = [
        (1, 1, "2024-01-01T00:00:00Z", "10", t(1, 0, 5)),
        (2, 1, "2024-01-01T00:30:00Z", "20", t(1, 0, 35)),
        (3, 1, "2024-01-01T01:00:00Z", "30", t(1, 1, 5)),
        (4, 2, "2024-01-31T23:00:00Z", "40", t(31, 23, 5)),
        (5, 1, "2024-01-01T00:30:00Z", "25", t(20)),
        (6, 1, "2024-01-01T01:15:00Z", "35", t(25)),
        (6, 1, "2024-01-01T01:15:00Z", "35", t(25)),
        (7, 2, "2024-01-31T23:10:00Z", "bad", t(31, 23, 15)),
    ]
    return spark.createDataFrame(rows, RAW)


@pytest.mark.parametrize("cutoff", [t(1), t(1, 1), t(10), t(22), t(31)])
def test_merge_equals_rebuild_for_any_cutoff(spark, raw, cutoff):
    root = scratch_path(spark, "test-merge")
    merged = incremental_hourly_load(spark, raw, cutoff, root).toPandas()
    full = load.hourly_load(raw).toPandas()
    assert differences(merged, full, ["meter_id", "hour_start"]) == []


def test_rerunning_a_batch_changes_nothing(spark, raw):
    store = HourlyLoadStore(spark, scratch_path(spark, "test-rerun"), period="day", buckets=2)
    assert store.merge(raw, "b1")
    before = store.hourly().toPandas()
    assert not store.merge(raw, "b1")
    assert store.merge(raw, "b1-replayed-under-new-id")
    after = store.hourly().toPandas()
    assert differences(after, before, ["meter_id", "hour_start"]) == []
    assert set(store.committed()) == {"b1", "b1-replayed-under-new-id"}


def test_second_stream_on_a_store_loses_nothing(spark, raw, tmp_path):
    root, landing = scratch_path(spark, "test-two-streams"), str(tmp_path / "landing")
    early = raw.where("reading_id <= 3")
    for number, part in enumerate([early, raw.where("reading_id > 3")]):
        part.coalesce(1).write.parquet(f"{landing}{number}/a")
        store = run_hourly_load_stream(spark, f"{landing}{number}/*", RAW, root, str(tmp_path / f"checkpoint{number}"))
    full = load.hourly_load(raw)
    assert store.hourly().exceptAll(full).isEmpty() and full.exceptAll(store.hourly()).isEmpty()


def test_very_long_numbers_are_averaged(spark):
    rows = [(1, 1, "2024-01-01T00:00:00Z", "9" * 30, t(1)), (2, 1, "2024-01-01T01:00:00.1234567890123Z", "0.1", t(1)),
            (3, 1, "2024-01-01T01:10:00Z", "0.2", t(1))]
    got = {r.hour_start.hour: r.heat_load for r in load.hourly_load(spark.createDataFrame(rows, RAW)).collect()}
    assert got == {0: 1e30, 1: 0.15}


def test_quality_counts_add_up_when_meters_share_ids(spark, raw):
    shared = raw.union(raw.selectExpr("reading_id", "meter_id + 1", "start_time", "value", "received_at"))
    for r in reading_quality_report(shared).collect():
        distinct = shared.where(f"meter_id = {r.meter_id}").select("reading_id").distinct().count()
        assert r.n_bad_time + r.n_bad_value + r.n_superseded + r.n_clean == distinct == r.n_rows - r.n_repeats


def counting(raw):
    """The same rows, and a count of how many of them have been read."""
    read = raw.sparkSession.sparkContext.accumulator(0)

    def pass_on(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return raw.mapInArrow(pass_on, raw.schema), read


def test_a_merge_reads_its_batch_once(spark, raw):
    store = HourlyLoadStore(spark, scratch_path(spark, "test-reads"))
    for part in ("reading_id <= 3", "reading_id > 3"):
        batch, read = counting(raw.where(part))
        assert store.merge(batch)
        assert read.value == raw.where(part).count()
    assert not store.merge(raw.where("reading_id <= 3").repartition(3))  # known by its readings, in any order
    assert store.hourly().exceptAll(load.hourly_load(raw)).isEmpty()


def test_files_of_other_periods_are_not_read(spark, raw):
    store = HourlyLoadStore(spark, scratch_path(spark, "test-periods"), period="day", buckets=1)
    store.merge(raw)
    first, last = (store.state().where(f"day = '2024-01-{day}'") for day in ("01", "31"))
    slices, expected = first.select("day", "bucket").distinct().localCheckpoint(), sorted(first.collect())
    assert last.count() == 1
    broken = "this text stands in for a damaged file, made up for the test"
    spark.createDataFrame([(broken,)], "value string").coalesce(1).write.mode("append").text(f"{store.state_path}/day=2024-01-31/bucket=0")
    assert sorted(store.state_of(slices).select(first.columns).collect()) == expected
    with pytest.raises(Exception, match="not a Parquet file"):
        store.state().collect()


def test_a_first_batch_without_valid_readings_leaves_the_layout_open(spark, raw):
    store = HourlyLoadStore(spark, scratch_path(spark, "test-junk-first"))
    assert store.merge(raw.where("value = 'bad'"), info={"part": "junk"})
    assert store.hourly().isEmpty() and store.buckets is None
    assert list(store.committed().values()) == [{"part": "junk"}]
    many = raw.drop("meter_id").join(spark.range(100).withColumnRenamed("id", "meter_id")).select(raw.columns)
    assert store.merge(many) and store.buckets > 1
    assert differences(store.hourly().toPandas(), load.hourly_load(many).toPandas(), ["meter_id", "hour_start"]) == []


def test_readings_without_meter_id_or_text(spark, raw):
    # made-up gaps: no meter, no id, no time, no value
    gaps = [(8, None, "2024-01-01T00:10:00Z", "1", t(1, 0, 15)), (None, 1, "2024-01-01T00:20:00Z", "60", t(1, 0, 25)),
            (None, 1, "2024-01-01T00:20:00Z", "60", t(21)), (9, 1, None, "1", t(1)), (10, 1, "2024-01-01T00:40:00Z", None, t(21))]
    rows = raw.union(spark.createDataFrame(gaps, RAW))
    merged = incremental_hourly_load(spark, rows, t(10), scratch_path(spark, "test-gaps")).toPandas()
    full = load.hourly_load(rows).where("meter_id is not null").toPandas()
    assert differences(merged, full, ["meter_id", "hour_start"]) == []
