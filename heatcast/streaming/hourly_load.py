"""Hourly load kept up to date as readings arrive, late and corrected ones included.

State is one row per valid reading.  A batch of raw readings is merged by
keeping, per meter and ``reading_id``, the latest arrival among the stored row
and the batch's; then every hour of the slices the batch touched is recomputed
from the state.  Both tables are partitioned into slices of a UTC period (month
by default, or day) and a meter bucket; dynamic partition overwrite rewrites
only the touched slices.  A reading that returns with another time leaves its
old slice, so that slice is touched too; to find it, only the ids of stored
readings in the batch's range of ids are read.

Merging is idempotent (a winner merged again stays the winner) and each
batch is recorded in a commit log, so re-running a batch changes nothing and
a restarted stream does not double count.  The merged state is cut from its
lineage with ``checkpoint()`` into the cluster's checkpoint folder before it
replaces its own input partitions.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from heatcast.operators.resample import hourly_mean
from heatcast.session import checkpoint_dir, cut_lineage
from heatcast.sources.readings import latest_per_instant, valid_readings
from heatcast.functions.timeparse import utc_hour_start

STATE_COLUMNS = ["meter_id", "reading_time", "load", "reading_id", "received_at"]
HOURLY_COLUMNS = ["meter_id", "hour_start", "heat_load", "n_readings"]
STATE_SCHEMA = ("meter_id bigint, reading_time timestamp, load double, reading_id bigint, received_at timestamp, "
                "day date, bucket int")
HOURLY_SCHEMA = "meter_id bigint, hour_start timestamp, heat_load double, n_readings bigint, day date, bucket int"


def _period(col: str, period: str) -> F.Column:
    """First UTC day of the day or month holding the instant ``col``."""
    fmt = {"day": "yyyy-MM-dd", "month": "yyyy-MM-01"}[period]
    return F.to_date(F.date_format(utc_hour_start(F.col(col)), fmt))


class HourlyLoadStore:
    """A folder holding ``state/`` (valid readings), ``hourly/``, ``_commits/`` and ``_layout``.

    A merge rewrites whole slices: a ``period`` (``month`` or ``day``) of one of
    ``buckets`` groups of meters.  By default the first batch decides how many:
    one for every ``METERS_PER_BUCKET`` of its meters.  The layout is kept with
    the store and holds for all later merges; stores without one have months and
    sixteen buckets.  Feeds that mostly touch the last days want days.
    """

    METERS_PER_BUCKET = 20

    def __init__(self, spark: SparkSession, root: str, period: str = "month", buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.state_path = f"{self.root}/state"
        self.hourly_path = f"{self.root}/hourly"
        self.commits_path = f"{self.root}/_commits"
        checkpoint_dir(spark)
        stored = self._read_json(self.root).get("_layout") or ({"period": "month", "buckets": 16} if self._exists(self.state_path) else {})
        self.period: str = stored.get("period", period)
        self.buckets: int | None = stored.get("buckets", buckets)

    # -- commit log --------------------------------------------------------------------------------------------
    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.commits_path)
        return path.getFileSystem(conf), jvm

    def committed(self) -> dict[str, dict]:
        """Batches merged so far, with what was recorded for each."""
        return self._read_json(self.commits_path)

    def _read_json(self, folder: str) -> dict[str, dict]:
        """Content of the JSON files in a folder, by name."""
        fs, jvm = self._fs()
        base = jvm.org.apache.hadoop.fs.Path(folder)
        if not fs.exists(base):
            return {}
        out = {}
        for status in fs.listStatus(base):
            name = status.getPath().getName()
            if name.endswith(".json"):
                stream = fs.open(status.getPath())
                reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
                out[name[:-5]] = json.loads(reader.readLine())
                reader.close()
        return out

    def _record(self, name: str, info: dict) -> None:
        fs, jvm = self._fs()
        path = jvm.org.apache.hadoop.fs.Path(f"{name}.json")
        stream = fs.create(path, True)
        stream.write(bytearray(json.dumps(info).encode("utf-8")))
        stream.close()

    def _exists(self, path: str) -> bool:
        fs, jvm = self._fs()
        return fs.exists(jvm.org.apache.hadoop.fs.Path(path))

    # -- tables ------------------------------------------------------------------------------------------------
    def state(self) -> DataFrame:
        """Valid readings with their slice."""
        stored = self.spark.read.schema(STATE_SCHEMA).parquet(self.state_path)
        return stored.where("meter_id is not null").select(*STATE_COLUMNS, "day", "bucket")

    def state_of(self, slices: DataFrame) -> DataFrame:
        """Valid readings of some slices.

        Their periods are looked up first, so that files of other periods are
        not read; a join alone reads the whole state.
        """
        period = F.unix_date("day")
        periods = [row[0] for row in slices.select(period).distinct().collect()]
        return self.state().where(period.isin(periods)).join(slices, ["day", "bucket"], "left_semi")

    def hourly(self) -> DataFrame:
        """The maintained hourly load table."""
        if not self._exists(self.hourly_path):
            return self.spark.createDataFrame([], HOURLY_SCHEMA).select(*HOURLY_COLUMNS)
        stored = self.spark.read.schema(HOURLY_SCHEMA).parquet(self.hourly_path)
        return stored.where("meter_id is not null").select(*HOURLY_COLUMNS)

    def _slice(self, df: DataFrame, time_col: str) -> DataFrame:
        """Tag rows with their rewrite slice: the period (``day`` column) and the meter bucket."""
        return self._deal(df.withColumn("day", _period(time_col, self.period)))

    def _deal(self, df: DataFrame) -> DataFrame:
        """Tag rows with their meter bucket."""
        return df.withColumn("bucket", F.pmod(F.xxhash64("meter_id"), F.lit(self.buckets)).cast("int"))

    def _write(self, df: DataFrame, slices: DataFrame, path: str) -> None:
        """Replace exactly the ``slices``; those without rows keep an empty mark, so that their old rows go.

        Slices that are much larger than others are written by several tasks.
        """
        rows = df.unionByName(slices, allowMissingColumns=True).hint("rebalance", "day", "bucket")
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "bucket").parquet(path)

    # -- merge -------------------------------------------------------------------------------------------------
    def merge(self, raw_batch: DataFrame, batch_id: str | None = None, info: dict | None = None) -> bool:
        """Merge one batch of raw readings; returns False when the batch was already committed.

        Without a ``batch_id`` the batch is named by a digest of its valid
        readings, so a replayed batch is recognised and new data never is
        mistaken for it, whichever stream or run it comes from.  The raw rows
        are read once; everything else is taken from their valid readings.
        """
        if batch_id and self._is_committed(batch_id):
            return False
        valid = valid_readings(raw_batch).select(*STATE_COLUMNS)
        arrived = cut_lineage(valid.withColumn("day", _period("reading_time", self.period)))
        found = _describe(arrived)
        batch_id = batch_id or found.digest
        if self._is_committed(batch_id):
            return False
        if found.readings:
            self._merge_valid(arrived, found)
        self._record(f"{self.commits_path}/{batch_id}", info or {})
        return True

    def _is_committed(self, batch_id: str) -> bool:
        return self._exists(f"{self.commits_path}/{batch_id}.json")

    def _merge_valid(self, arrived: DataFrame, found: Row) -> None:
        """Merge valid readings into the state and recompute the hours of the slices they touch."""
        if self.buckets is None:
            self.buckets = max(1, -(-found.meters // self.METERS_PER_BUCKET))
        if not self._exists(self.state_path):
            self._record(f"{self.root}/_layout", {"period": self.period, "buckets": self.buckets})
        readings = arrived = self._deal(arrived)
        slices = arrived.select("day", "bucket").distinct()
        if self._exists(self.state_path):
            stored = self.state()
            again = stored.where(F.col("reading_id").between(F.lit(found.first_id), F.lit(found.last_id)))
            slices = slices.union(again.join(arrived, ["meter_id", "reading_id"], "left_semi").select("day", "bucket")).distinct()
            slices = cut_lineage(slices)
            readings = cut_lineage(_latest_per_reading(self.state_of(slices).unionByName(arrived)))
        self._write(readings, slices, self.state_path)
        hourly = self._slice(hourly_mean(latest_per_instant(readings), ["meter_id"]), "hour_start")
        self._write(hourly.select(*HOURLY_COLUMNS, "day", "bucket"), slices, self.hourly_path)


def _describe(readings: DataFrame) -> Row:
    """Digest, number of readings and meters, and range of ids of a batch, in one pass."""
    columns = sorted(STATE_COLUMNS)
    total = F.sum(F.xxhash64(F.lit(1), *columns).cast("decimal(38,0)"))
    found = readings.agg(
        F.count("*").alias("readings"), F.approx_count_distinct("meter_id").alias("meters"),
        F.min("reading_id").alias("first_id"), F.max("reading_id").alias("last_id"),
        F.bit_xor(F.xxhash64(*columns)).alias("mixed"), total.alias("total")).first()
    digest = f"rows-{found.readings}-{(found.mixed or 0) % 2**64:016x}-{int(found.total or 0) % 2**64:016x}"
    return Row(digest=digest, **found.asDict())


def _latest_per_reading(readings: DataFrame) -> DataFrame:
    """The row that stands for each reading, over stored and newly arrived ones."""
    others = ["reading_time", "load", "received_at", "day", "bucket"]
    best = F.max_by(F.struct(*others), F.struct("received_at", "reading_time", "load"))
    return readings.groupBy("meter_id", "reading_id").agg(best.alias("r")).select("meter_id", "reading_id", "r.*")


def incremental_hourly_load(spark: SparkSession, raw: DataFrame, cutoff, root: str, period: str = "month",
                            buckets: int | None = None) -> DataFrame:
    """Build the hourly table from readings received before ``cutoff``, then merge the rest.

    The result equals the hourly mean over all readings for any cutoff.
    """
    store = HourlyLoadStore(spark, root, period, buckets)
    before = raw.where(F.col("received_at") < F.lit(cutoff))
    after = raw.where(F.col("received_at") >= F.lit(cutoff))
    store.merge(before, info={"cutoff": str(cutoff), "part": "before"})
    store.merge(after, info={"cutoff": str(cutoff), "part": "after"})
    return store.hourly()


def run_hourly_load_stream(spark: SparkSession, feed_dir: str, schema, root: str, checkpoint: str,
                           files_per_trigger: int = 1, period: str = "month", buckets: int | None = None) -> HourlyLoadStore:
    """Process every reading file that has landed in ``feed_dir`` and stop.

    Files are taken in arrival order, ``files_per_trigger`` per micro-batch;
    each micro-batch is merged into the store.  The stream's own checkpoint
    records which files were processed, so a restart resumes without
    double counting, and the store's commit log makes a replayed batch a no-op.
    """
    store = HourlyLoadStore(spark, root, period, buckets)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(feed_dir)

    def merge_batch(batch: DataFrame, epoch_id: int) -> None:
        store.merge(batch, info={"epoch": epoch_id})

    query = (
        stream.writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store
