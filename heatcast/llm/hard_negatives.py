"""Hard negatives: for an anchor and each of its positives, rows of other labels that are nearly as close.

Anchors meet all rows in blocks of bounded size.  What a block finds for an
anchor goes to one stream, ordered by anchor and falling score.  There, each
positive opens a window of scores below its own, and the negatives that pass
while it is open are handed out, so that a task holds only the few positives
of one anchor at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatcast.session import cut_lineage

FOUND = "anchor_id long, score long, negative boolean, vec_id long"
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
_AT_ONCE = 64  # anchors whose scores are held at a time
_EXACT = 2**53  # doubles hold every whole number up to here


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _first(scores: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` first of ``rows`` by falling score, then id."""
    if len(rows) > k:
        rows = rows[scores[rows] >= np.partition(scores[rows], -k)[-k]]
    return rows[np.lexsort((ids[rows], -scores[rows]))[:k]]


def _in_block(positives: int, negatives: int, low: int, high: int, opened: bool):
    """What a block adds: its nearest positives, or the first negatives in each window that is ``opened``."""

    def run(asked: pa.Table, held: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if len(asked) and len(held):
            ids, labels, vectors = held["vec_id"].to_numpy(), held["label"].to_numpy(), _matrix(held["vector"])
            anchors, own, label = _matrix(asked["vector"]), asked["vec_id"].to_numpy(), asked["label"].to_numpy()
            windows = asked["windows"].to_pylist() if opened else None
            largest = float(np.abs(vectors).max()) * float(np.abs(anchors).max()) * vectors.shape[1]
            kind = np.float64 if largest < _EXACT else np.int64
            vectors, anchors = vectors.astype(kind).T, anchors.astype(kind)
            for start in range(0, len(anchors), _AT_ONCE):
                for i, scores in enumerate(anchors[start:start + _AT_ONCE] @ vectors, start):
                    scores = scores.astype(np.int64)
                    if opened:
                        others = np.flatnonzero(labels != label[i])
                        of_others = scores[others]
                        found = [_first(scores, ids, others[(100 * of_others >= low * s) & (100 * of_others <= high * s)], negatives)
                                 for s in set(windows[i])]
                        found = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
                    else:
                        found = _first(scores, ids, np.flatnonzero((labels == label[i]) & (ids != own[i])), positives)
                    out.append((np.full(len(found), own[i]), scores[found], ids[found]))
        anchor, score, vec_id = (np.concatenate(c) for c in zip(*out)) if out else [np.zeros(0, np.int64)] * 3
        return pa.table({"anchor_id": pa.array(anchor, pa.int64()), "score": pa.array(score, pa.int64()),
                         "negative": pa.array(np.full(len(anchor), opened)), "vec_id": pa.array(vec_id, pa.int64())})

    return run


def _hand_out(negatives: int, low: int, high: int):
    """Negatives of each positive's window, from rows ordered by anchor, falling score, positives first, and id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, opened = None, []
        for batch in batches:
            out = []
            for own, score, negative, vec_id in zip(*(column.to_pylist() for column in batch.columns)):
                if own != anchor:
                    anchor, opened = own, []
                if not negative:
                    opened.append([vec_id, score, 0])
                    continue
                for window in opened:
                    positive_id, positive, given = window
                    if given < negatives and low * positive <= 100 * score <= high * positive:
                        window[2] += 1
                        out.append((anchor, positive_id, given + 1, vec_id, positive, score))
            columns = list(zip(*out)) or [()] * 6
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), names=[c.split()[0] for c in MINED.split(", ")])

    return run


def mine_hard_negatives(df: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label: Column | str = "label", scale: int = 256, positives: int = 5, negatives: int = 10,
                        low: int = 30, high: int = 90, block_rows: int = 32_768, block_anchors: int = 8192) -> DataFrame:
    """The first ``negatives`` rows of another label for each anchor and each of its nearest ``positives``.

    Scores are inner products of components times ``scale``, rounded down, and
    thus whole numbers.  A negative scores from ``low`` to ``high`` percent of
    the positive.  Higher scores come first, ties by smaller id.  Returns
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows take no part if the label, the id, the vector or a component is null,
    a component isn't finite, or the vector is shorter or longer than most.  Of
    rows that share an id one takes part.  Anchors without positives and
    positives without negatives give no rows, and neither does an empty table.
    """
    spark, vector = df.sparkSession, F.col(vector_col).cast("array<double>")
    label = F.col(label) if isinstance(label, str) else label
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.where(usable & F.col(id_col).isNotNull() & label.isNotNull()).select(
        F.col(id_col).cast("long").alias("vec_id"), label.cast("long").alias("label"), is_anchor.alias("asked"),
        F.transform(vector, lambda x: F.floor(x * scale).cast("long")).alias("vector"))
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n"), F.count_if("asked").alias("asked"))
    common = lengths.orderBy(F.desc("n"), "length").first()
    if common is None or not common.length:
        return spark.createDataFrame([], MINED)
    one = F.min_by(F.struct("label", "asked", "vector"), F.xxhash64("label", "vector")).alias("row")
    rows = cut_lineage(rows.where(F.size("vector") == common.length).groupBy("vec_id").agg(one).select("vec_id", "row.*"))

    blocks, parts = -(-common.n // block_rows), max(1, -(-common.asked // block_anchors))
    deal = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    held = rows.select("vec_id", "label", "vector", deal(blocks, 3).alias("block"), each(parts).alias("part")).groupBy("part", "block")

    def meet(anchors: DataFrame, opened: bool) -> DataFrame:
        own = [F.col(c).alias(c) for c in anchors.columns]  # columns apart from those of the rows that they meet
        asked = anchors.select(*own, deal(parts, 5).alias("part"), each(blocks).alias("block")).groupBy("part", "block")
        return asked.cogroup(held).applyInArrow(_in_block(positives, negatives, low, high, opened), FOUND)

    anchors = rows.where("asked").drop("asked")
    nearest = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    near = cut_lineage(meet(anchors, False).withColumn("place", F.row_number().over(nearest))
                       .where(F.col("place") <= positives).drop("place"))
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("windows"))
    found = meet(anchors.join(windows, "vec_id"), True).unionByName(near)
    return (found.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "vec_id")
            .mapInArrow(_hand_out(negatives, low, high), MINED))
