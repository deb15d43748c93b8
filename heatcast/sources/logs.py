"""Training logs and saved metric reports (JSON text)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("step", T.LongType()), T.StructField("value", T.DoubleType())])

# run name -> curve name -> list of {step, value}
LOSS_LOG_SCHEMA = T.MapType(T.StringType(), T.MapType(T.StringType(), T.ArrayType(POINT)))

REPORT_SCHEMA = T.MapType(T.StringType(), T.VariantType())


def loss_points(logs: DataFrame) -> DataFrame:
    """One row per log, run, curve and logged point; ``pos`` is 0-based. Empty or missing curves add nothing."""
    runs = logs.select("log_id", F.explode(F.from_json("body", LOSS_LOG_SCHEMA)).alias("run", "curves"))
    curves = runs.select("log_id", "run", F.explode("curves").alias("curve", "points"))
    return curves.select("log_id", "run", "curve", F.posexplode("points").alias("pos", "p")).select(
        "log_id", "run", "curve", F.col("pos").cast("int"), F.col("p.step").alias("step"), F.col("p.value").alias("value")
    )


def best_validation_step(points: DataFrame, curve: str = "val_loss") -> DataFrame:
    """Lowest validation loss per run and the step of its first occurrence."""
    val = points.where((F.col("curve") == curve) & F.col("value").isNotNull())
    return val.groupBy("log_id", "run").agg(
        F.min_by("step", F.struct("value", "pos")).alias("best_step"),
        F.min("value").alias("best_value"),
        F.count(F.lit(1)).alias("n_points"),
    )


def metric_report_rows(reports: DataFrame, array_field: str = "mae_per_horizon", label_field: str = "model") -> DataFrame:
    """Per-horizon errors from report JSON as ``(report_id, model, h, mae)``.

    A report contributes its top-level array (labelled by its ``model``
    field) and the array of every top-level member object that has one
    (labelled by the member name).  ``h`` is 1-based; NULL elements stay NULL.
    """
    members = reports.select("report_id", F.explode(F.from_json("body", REPORT_SCHEMA)).alias("key", "v"))
    top = reports.select(
        "report_id",
        F.try_variant_get(F.try_parse_json("body"), f"$.{label_field}", "string").alias("model"),
        F.try_variant_get(F.try_parse_json("body"), f"$.{array_field}", "array<double>").alias("errors"),
    )
    nested = members.select(
        "report_id", F.col("key").alias("model"),
        F.try_variant_get(F.col("v"), f"$.{array_field}", "array<double>").alias("errors"),
    )
    both = top.unionByName(nested).where(F.col("errors").isNotNull())
    return both.select("report_id", "model", F.posexplode("errors").alias("pos", "mae")).select(
        "report_id", "model", (F.col("pos") + 1).cast("int").alias("h"), "mae"
    )
