"""Connected components of a link table, computed with joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatcast.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node that links lead to) of every linked node.

    ``links`` has two columns of one integer type; direction, repeats and loops
    don't matter.  Alternating steps (Kiveris et al., 2014) hang every node's
    neighbours under the smallest of them until only stars are left; the number
    of steps grows with the logarithm of the graph's size.  Each step counts
    neighbours by partial aggregation and is written to the checkpoint folder.
    """
    a, b = links.columns
    edges = cut_lineage(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                        .where("u != v").distinct())
    before = None
    while (state := _state(edges)) != before:
        before = state
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        hung = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        hung = hung.where("u != v").distinct()
        lower = hung.groupBy("u").agg(F.min("v").alias("m"))
        edges = cut_lineage(hung.join(lower, "u").select(F.when(F.col("v") == F.col("m"), F.col("u"))
                                                         .otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
                            .where("u != v").distinct())
    roots = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.union(edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("v", "u").cast("long"))).first())
