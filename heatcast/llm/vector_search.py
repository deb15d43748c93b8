"""Nearest neighbours by inner product with multi-index hashing.

A rotation learned from a sample turns vectors into binary codes that keep
neighbours close.  Codes are cut into substrings of eight bits, each with an
index from its value to the rows that have it.  Of m substrings, two codes
within a Hamming radius r differ in at most r // m bits in at least one, so
probing the near values of every substring finds all codes within the radius.
The vectors found are then ranked by their exact inner product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_DISTANCE = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)[None, :])


@dataclass(frozen=True)
class BinaryCodes:
    """Codes of vectors: the signs of their coordinates after centring and rotation."""

    center: np.ndarray
    rotation: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.center) @ self.rotation > 0, axis=1)


def learn_codes(sample: np.ndarray, bits: int = 128, found: float = 0.99, k: int = 20, rounds: int = 25,
                queries: int = 500) -> BinaryCodes:
    """Rotations that bring the sample close to its own signs, and the radius that finds its neighbours.

    Each rotation is improved in turns (iterative quantisation): signs of the
    rotated vectors, then the best rotation onto these signs.  More bits than
    dimensions take several rotations.  The radius holds the share ``found`` of
    the ``k`` nearest neighbours of sample vectors; neighbours in the whole
    table are nearer still.
    """
    center = sample.mean(axis=0)
    moved, dims, random = sample - center, sample.shape[1], np.random.default_rng(7)
    parts = []
    for _ in range(-(-bits // dims)):
        rotation, _ = np.linalg.qr(random.normal(size=(dims, dims)))
        for _ in range(rounds):
            left, _, right = np.linalg.svd(moved.T @ np.sign(moved @ rotation))
            rotation = left @ right
        parts.append(rotation)
    codes = BinaryCodes(center, np.hstack(parts)[:, :bits], 0)
    packed, distances = codes.encode(sample), []
    for i in range(min(queries, len(sample))):
        near = np.argsort(-(sample @ sample[i]), kind="stable")[:k + 1]
        distances.append(_DISTANCE[packed[near], packed[i]].sum(axis=1))
    radius = int(np.quantile(np.concatenate(distances), found)) if distances else bits
    return BinaryCodes(center, codes.rotation, radius)


def _words(codes: np.ndarray) -> np.ndarray:
    """Codes as 64-bit words, one row for each word of all codes."""
    padded = np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8)))
    return np.ascontiguousarray(padded.view(np.uint64).T)


class SubstringIndex:
    """Rows of a block by the value of each substring of their code."""

    def __init__(self, codes: np.ndarray):
        self._words = _words(codes)
        self._order = np.ascontiguousarray(np.argsort(codes, axis=0, kind="stable").astype(np.int32).T)
        self._counts = [np.bincount(column, minlength=256) for column in codes.T]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose codes differ from ``code`` in at most ``radius`` bits."""
        seen = np.zeros(self._words.shape[1], bool)
        for i, value in enumerate(code):
            probed = _DISTANCE[value] <= radius // len(code)
            seen[self._order[i][np.repeat(probed, self._counts[i])]] = True
        rows = np.flatnonzero(seen)
        apart = np.zeros(len(rows), np.int32)
        for held, word in zip(self._words, _words(code[None, :])[:, 0]):
            apart += np.bitwise_count(held[rows] ^ word)
        return rows[apart <= radius]


def _search(codes: BinaryCodes, k: int):
    def matrix(column: pa.ChunkedArray) -> np.ndarray:
        lists = column.combine_chunks()
        return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)

    def nearest(asked: pa.Table, held: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if len(asked) and len(held):
            ids, vectors = held["vec_id"].to_numpy(), matrix(held["vector"])
            index = SubstringIndex(codes.encode(vectors))
            queries = matrix(asked["vector"])
            for own, query, code in zip(asked["vec_id"].to_numpy(), queries, codes.encode(queries)):
                radius, rows = codes.radius, np.zeros(0, np.int64)
                while len(rows) < min(k, (ids != own).sum()):
                    rows = index.within(code, radius)
                    rows = rows[ids[rows] != own]
                    radius += len(code)
                if len(rows) > k:  # a fast product first; near ties stay for the exact one
                    rough = vectors[rows] @ query
                    rows = rows[rough >= np.partition(rough, -k)[-k] - 1e-9 * (1 + np.abs(rough).max())]
                score = (vectors[rows] * query).sum(axis=1)
                best = np.lexsort((ids[rows], -score))[:k]
                out.append((np.full(len(best), own), ids[rows][best], score[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    return nearest


def nearest_vectors(df: DataFrame, is_query, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20,
                    bits: int = 128, sample_rows: int = 20_000, block_bytes: int = 32 << 20) -> DataFrame:
    """The ``k`` nearest rows of each query row: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``is_query`` is a condition on ``df``; every other row than the query's own
    is a candidate.  Ties go to the smaller id.  Vectors that are null, zero, of
    another length than most, or hold null or non-finite components take no
    part, and neither do null ids; of rows that share an id, one takes part.
    The codes are learned from about ``sample_rows`` vectors, drawn by a hash
    of the id; every row is indexed.  Rows and queries meet in blocks, and each
    block returns at most ``k`` rows a query.  A block holds ``block_bytes`` of
    vectors and half as much of queries: a vector of 64 components is sent once
    for every 32,768 queries, a query once for every 65,536 vectors.  Tables of
    fewer blocks than the cluster has cores are cut finer.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists(vector, lambda x: x != 0)
    rows = (df.where(usable & F.col(id_col).isNotNull())
            .select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector"), is_query.alias("asked")))
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n"), F.count_if("asked").alias("asked"))
    common = lengths.orderBy(F.desc("n"), "length").first()
    if common is None:
        return df.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == common.length).dropDuplicates(["vec_id"])
    draw = F.pmod(F.xxhash64("vec_id", F.lit(11)), F.lit(1 << 30))
    sample = rows.where(draw < int(min(1.0, sample_rows / common.n) * (1 << 30))).select("vector").collect()
    codes = learn_codes(np.array([row.vector for row in sample] or [[1.0] * common.length]), bits, k=k)

    block_rows = max(2, block_bytes // (8 * common.length))
    cores = df.sparkSession.sparkContext.defaultParallelism
    blocks = max(-(-common.n // block_rows), min(cores, -(-common.n // 4096)))
    query_blocks = max(1, -(-common.asked // (block_rows // 2)))
    deal = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    held = rows.select("vec_id", "vector", deal(blocks, 3).alias("block"), each(query_blocks).alias("part"))
    asked = rows.where("asked").select("vec_id", "vector", deal(query_blocks, 5).alias("part"), each(blocks).alias("block"))
    found = (asked.groupBy("part", "block").cogroup(held.groupBy("part", "block"))
             .applyInArrow(_search(codes, k), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

