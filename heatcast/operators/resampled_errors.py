"""Whether one model is really more accurate than another: errors over many redrawn sets of origins."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatcast.operators.metrics import scored

_TIMES = np.cumsum([np.exp(-1) / f for f in (1, 1, 2, 6, 24, 120, 720, 5040, 40320, 362880)])  # Poisson with mean 1
_ROWS = 2048


def _mixed(x: np.ndarray) -> np.ndarray:
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def times_drawn(keys: np.ndarray, draws: int) -> np.ndarray:
    """How often each key is drawn in each redrawn set (keys x draws); depends on nothing but the key."""
    mixed = _mixed(_mixed(keys.astype(np.uint64))[:, None] + np.arange(1, draws + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return np.searchsorted(_TIMES, mixed / 2.0**64, side="right")


def compare_with_intervals(forecasts: DataFrame, draws: int = 4000, level: float = 0.95) -> DataFrame:
    """Difference of the mean absolute errors of each pair of models, and the interval that holds it if origins are redrawn.

    An origin of a meter is drawn with all its horizons and models.  How often
    follows from a hash, so every task knows it without asking, tasks add up
    their errors on their own, and the result doesn't depend on how rows are
    dealt.  Draws that leave a model of a pair without rows don't count.
    """
    origins = (scored(forecasts).groupBy("model", "meter_id", "origin")
               .agg(F.sum(F.abs(F.col("m") - F.col("y"))).alias("error"), F.count("*").alias("n"))
               .withColumn("key", F.xxhash64("meter_id", "origin")))

    def redraw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            models = batch["model"].to_numpy(zero_copy_only=False)
            values = np.stack([batch[c].to_numpy().astype(float) for c in ("error", "n")])
            keys = batch["key"].to_numpy()
            for start in range(0, len(keys), _ROWS):
                part = slice(start, start + _ROWS)
                times = times_drawn(keys[part], draws).astype(float)
                for model in set(models[part].tolist()):
                    own = models[part] == model
                    sums[model] = sums.get(model, 0) + values[:, part][:, own] @ times[own]
        for model, (error, n) in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([model] * draws), pa.array(np.arange(draws)), pa.array(error), pa.array(n)],
                                             names=["model", "draw", "error", "n"])

    redrawn = (origins.select("model", "key", "error", "n").mapInArrow(redraw, "model string, draw long, error double, n double")
               .groupBy("model", "draw").agg((F.sum("error") / F.nullif(F.sum("n"), F.lit(0.0))).alias("mae")).where("mae is not null"))
    own = lambda df, side: df.select(*[F.col(c).alias(c if c == "draw" else f"{c}_{side}") for c in df.columns])
    ends = F.percentile(F.col("mae_a") - F.col("mae_b"), F.array(F.lit((1 - level) / 2), F.lit((1 + level) / 2)))
    intervals = (own(redrawn, "a").join(own(redrawn, "b"), "draw").where("model_a < model_b")
                 .groupBy("model_a", "model_b").agg(ends.alias("ends")))
    whole = origins.groupBy("model").agg(F.count("*").alias("n_origins"), (F.sum("error") / F.sum("n")).alias("mae"))
    return (intervals.join(own(whole, "a"), "model_a").join(own(whole, "b"), "model_b")
            .select("model_a", "model_b", "n_origins_a", "n_origins_b", (F.col("mae_a") - F.col("mae_b")).alias("diff"),
                    F.col("ends")[0].alias("ci_low"), F.col("ends")[1].alias("ci_high")))
