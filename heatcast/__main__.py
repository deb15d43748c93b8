"""Command line: build and write every output table from a folder of landed tables.

    python -m heatcast --data /landed/tables --out /shared/output [--master local[*]]

On a cluster, submit the same module with ``spark-submit`` and leave out
``--master``; the session then comes from the submit configuration, and
``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import json
import logging

from heatcast import LOCAL_TZ
from heatcast.plans.materialize import materialize
from heatcast.session import build_session


def main(argv: list[str] | None = None) -> dict[str, str]:
    parser = argparse.ArgumentParser(prog="heatcast", description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="folder holding <table>.parquet for each landed table")
    parser.add_argument("--out", required=True, help="folder the output tables are written under")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[*]")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    parser.add_argument("--tz", default=LOCAL_TZ, help="local time zone of the calendars")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    if args.master:
        spark = build_session(args.master, args.shuffle_partitions)
    else:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName("heatcast").getOrCreate()
    paths = materialize(spark, args.data, args.out, args.tz)
    print(json.dumps(paths, indent=2))
    return paths


if __name__ == "__main__":
    main()
