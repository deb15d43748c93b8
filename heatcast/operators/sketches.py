"""Approximate quantiles and distinct counts.

Both use mergeable sketches (Greenwald-Khanna quantile summaries and
HyperLogLog++), so they aggregate partially on each partition and their
memory does not grow with the group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_quantiles(df: DataFrame, by: list[str], col: str, quantiles, accuracy: int = 10000) -> DataFrame:
    """Per group and quantile ``q``: an element whose rank is within ``n / accuracy`` of ``ceil(q * n)``.

    ``n`` is the exact non-null count; groups without values are absent.
    """
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    g = df.where(F.col(col).isNotNull()).groupBy(*by).agg(
        F.count(col).alias("n"), F.percentile_approx(col, qs, accuracy).alias("values"))
    zipped = F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))
    return g.select(*by, "n", F.inline(zipped))


def approx_distinct(df: DataFrame, by: list[str], col: str, rsd: float = 0.01, name: str = "n_distinct_approx") -> DataFrame:
    """Approximate distinct count per group (HyperLogLog++ with relative standard deviation ``rsd``)."""
    return df.groupBy(*by).agg(F.approx_count_distinct(col, rsd).alias(name))
