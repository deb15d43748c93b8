"""heatcast: district-heating demand data preparation, forecasting and backtesting on Spark.

Every public operator is a ``DataFrame -> DataFrame`` function (usable with
``DataFrame.transform``) that keeps one series per key column such as
``meter_id`` or ``region_code``.  Jobs in :mod:`heatcast.plans.jobs` read a
folder of Parquet tables and compose those operators into the published
queries.
"""

__version__ = "0.1.0"

LOCAL_TZ = "Europe/Helsinki"
