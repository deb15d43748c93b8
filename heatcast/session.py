"""Spark session helpers.

All time arithmetic in this package is written to be independent of the
session time zone, but the session is still pinned to UTC so that displayed
and collected ``TIMESTAMP`` values are UTC instants.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Results handed to pandas (reports, checks) move as Arrow batches, not pickled rows.
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName("heatcast")
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings a job relies on in an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared checkpoint folder of the cluster, also made known to the Spark context.

    The folder named by ``spark.checkpoint.dir`` (or given to the context) is
    used when there is one.  When there is none, a session that runs inside one
    process (tests, a laptop) gets a fresh folder; any other master is refused,
    since a folder on the driver's disk is not visible to the executors and
    would not survive the loss of a machine.
    """
    context = spark.sparkContext
    current = context.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None) or current
    if not configured:
        if context.master != "local" and not context.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder on a shared file system")
        configured = tempfile.mkdtemp(prefix="heatcast-ckpt-")
    if not current:
        context.setCheckpointDir(configured)
    return configured.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write the rows to the checkpoint folder now and go on from there.

    Later steps neither recompute what came before nor depend on any executor
    staying alive.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the checkpoint folder for one run's state or output."""
    base = checkpoint_dir(spark)
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"
