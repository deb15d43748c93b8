"""Bounded samples of rows for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(id_col: str, divisor: int) -> Column:
    """CRC-32 of the id as text, modulo ``divisor``: a split that never changes for a row."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % divisor


def sample_per_class(df: DataFrame, class_col: str, id_col: str, rows: int) -> DataFrame:
    """About ``rows`` rows of each class, chosen by a hash of the id; all of a smaller class.

    Classes are counted first, so no sort or window has to hold a large class.
    The result has ``rows`` rows a class on average and is safe to collect.
    Rows without a class are left out.
    """
    known = df.where(F.col(class_col).isNotNull())
    shares = (known.groupBy(F.col(class_col).alias("_class")).count()
              .select("_class", (F.lit(float(rows)) / F.col("count")).alias("_share")))
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit(17)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return (known.join(F.broadcast(shares), F.col(class_col) == F.col("_class"))
            .where(draw < F.col("_share")).drop("_class", "_share"))
