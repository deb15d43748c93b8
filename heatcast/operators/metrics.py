"""Forecast accuracy and interval calibration over long forecast tables.

A forecast table has one row per model, series, origin and horizon with the
actual ``y`` and quantiles ``q10``, ``q50`` (the point forecast) and ``q90``.
Metrics pool every scored row of a group in a single aggregation pass, so
they combine map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SMAPE_EPS = 1e-8
MAPE_FLOOR = 1.0


def scored(forecasts: DataFrame, point: str = "q50") -> DataFrame:
    """Rows with an actual and a point forecast; ``m`` is the point forecast."""
    return forecasts.where(F.col("y").isNotNull() & F.col(point).isNotNull()).withColumn("m", F.col(point))


def mae() -> Column:
    return F.avg(F.abs(F.col("m") - F.col("y")))


def rmse() -> Column:
    return F.sqrt(F.avg(F.pow(F.col("m") - F.col("y"), 2)))


def mape(floor: float = MAPE_FLOOR) -> Column:
    """Percentage error over rows with ``y > floor``; NULL when there are none."""
    return F.lit(100.0) * F.avg(F.when(F.col("y") > F.lit(floor), F.abs((F.col("m") - F.col("y")) / F.col("y"))))


def smape(eps: float = SMAPE_EPS) -> Column:
    """Symmetric percentage error on a 0-200 scale."""
    return F.lit(100.0) * F.avg(
        F.lit(2.0) * F.abs(F.col("m") - F.col("y")) / (F.abs(F.col("m")) + F.abs(F.col("y")) + F.lit(eps))
    )


def coverage(lo: str = "q10", hi: str = "q90") -> Column:
    """Percent of actuals inside ``[lo, hi]``, ends included."""
    return F.lit(100.0) * F.avg(F.col("y").between(F.col(lo), F.col(hi)).cast("double"))


def width(lo: str = "q10", hi: str = "q90") -> Column:
    """Mean interval width; crossed quantiles count as negative."""
    return F.avg(F.col(hi) - F.col(lo))


def forecast_accuracy(forecasts: DataFrame, by: list[str]) -> DataFrame:
    return scored(forecasts).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"), mae().alias("mae"), rmse().alias("rmse"), mape().alias("mape"),
        smape().alias("smape"), coverage().alias("coverage_pct"), width().alias("width"),
    )


def errors_by_horizon(forecasts: DataFrame, by: list[str]) -> DataFrame:
    return scored(forecasts).groupBy(*by, "h").agg(
        F.count(F.lit(1)).alias("n_origins"), mae().alias("mae"), rmse().alias("rmse")
    )


def horizon_summary(forecasts: DataFrame, by: list[str]) -> DataFrame:
    """Scored origins, unweighted mean of the per-horizon MAEs, and MAE at h=1 and h=2."""
    rows = scored(forecasts)
    per_h = rows.groupBy(*by, "h").agg(mae().alias("mae"))
    summary = per_h.groupBy(*by).agg(
        F.avg("mae").alias("mae_mean"),
        F.max(F.when(F.col("h") == 1, F.col("mae"))).alias("mae_h1"),
        F.max(F.when(F.col("h") == 2, F.col("mae"))).alias("mae_h2"),
    )
    origins = rows.groupBy(*by).agg(F.count_distinct("origin").alias("n_origins"))
    return origins.join(summary, by).select(*by, "n_origins", "mae_mean", "mae_h1", "mae_h2")


def compare_models_by_horizon(forecasts: DataFrame, models: list[str]) -> DataFrame:
    """Pooled MAE per horizon with one column per model, plus a final row (h NULL) of per-model means.

    ``models`` is passed to ``pivot`` explicitly, which avoids an extra job to
    discover the pivot values and fixes the output columns.
    """
    rows = scored(forecasts).where(F.col("model").isin(models))
    per_h = rows.groupBy("h").pivot("model", models).agg(mae())
    per_h = per_h.select(F.col("h").cast("int").alias("h"), *[F.col(m).alias(f"mae_{m}") for m in models])
    means = per_h.agg(*[F.avg(f"mae_{m}").alias(f"mae_{m}") for m in models]).select(
        F.lit(None).cast("int").alias("h"), *[f"mae_{m}" for m in models]
    )
    return per_h.unionByName(means)


def calibration_report(forecasts: DataFrame, nominal: float = 80.0) -> DataFrame:
    return (
        scored(forecasts).groupBy("model").agg(coverage().alias("coverage_pct"))
        .withColumn("nominal", F.lit(float(nominal)))
        .withColumn("gap", F.col("coverage_pct") - F.col("nominal"))
    )


def model_scoreboard(interval_forecasts: DataFrame, point_forecasts: DataFrame) -> DataFrame:
    """MAE, sMAPE and coverage per model; coverage is NULL for point-only models.

    ``point_forecasts`` carries ``model``, ``y`` and ``forecast``.
    """
    with_intervals = scored(interval_forecasts).groupBy("model").agg(
        mae().alias("mae"), smape().alias("smape"), coverage().alias("coverage_pct"))
    points = (
        point_forecasts.where(F.col("y").isNotNull() & F.col("forecast").isNotNull())
        .withColumn("m", F.col("forecast"))
        .groupBy("model").agg(mae().alias("mae"), smape().alias("smape"), F.lit(None).cast("double").alias("coverage_pct"))
    )
    return with_intervals.unionByName(points)


def approx_error_quantiles(forecasts: DataFrame, by: list[str], quantiles=(0.5, 0.9), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the absolute error per group (mergeable sketch, rank error <= n/accuracy)."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    g = scored(forecasts).withColumn("abs_err", F.abs(F.col("m") - F.col("y"))).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("abs_err", qs, accuracy).alias("values"))
    zipped = F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))
    return g.select(*by, F.inline(zipped), "n").select(*by, "q", "n", "value")
