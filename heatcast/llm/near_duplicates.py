"""Near-duplicate documents by SimHash and covering masks.

Two fingerprints that differ in at most r bits agree on all bits of at least
one of 2**(r+1) - 1 masks.  Each bit position gets a non-zero vector of r+1
binary digits, and mask v keeps the positions whose vector has an odd number of
digits in common with v.  The vectors of r differing bits can't span all r+1
dimensions, so some v is at right angles to all of them, and its mask keeps
none of the differing bits.  Equal masked fingerprints therefore find every
pair within the radius, without a miss.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatcast.llm.components import connected_components
from heatcast.session import cut_lineage

BITS = 64
#: Fingerprints that one task compares with each other; larger buckets are divided by further masks.
BUCKET = 1024

_UPPER_TO_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def simhash(text: str | None, words: int = 3, seed: int = 42) -> int:
    """Fingerprint of a text: bit i is set when over half of its shingles' hashes have bit i.

    Words are split at ASCII white space, A-Z in lower case; a text with fewer
    words than a shingle is one shingle, and one without words gives zero.
    """
    found = (text or "").encode("utf-8", "replace").translate(_UPPER_TO_LOWER).split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(len(found) - words, 0)
    spans = zip(starts[:last + 1].tolist(), ends[min(words, len(found)) - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in spans), np.uint64, last + 1)
    votes = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 65_536):
        votes += np.unpackbits(hashes[i:i + 65_536, None].view(np.uint8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def simhash_column(text: Column | str, words: int = 3, seed: int = 42) -> Column:
    """:func:`simhash` of each text as a signed 64-bit integer; null counts as empty."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            prints = np.fromiter((simhash(value.as_py(), words, seed) for value in batch), np.uint64, len(batch))
            yield pa.array(prints.view(np.int64))

    return F.arrow_udf(run, "long")(text)


def covering_masks(radius: int, within: int = 0) -> list[int]:
    """Masks of which at least one keeps no differing bit of any pair within ``radius``.

    The pairs are known to agree on the bits of ``within``; the masks add bits
    to these, about half of the others each.
    """
    free = [i for i in range(BITS) if not within >> i & 1]
    kinds = 2 ** (radius + 1) - 1
    return [within | sum(1 << i for n, i in enumerate(free) if ((n % kinds + 1) & v).bit_count() % 2)
            for v in range(1, kinds + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _bucket_links(distance: int):
    """Links inside buckets: each fingerprint with the smallest of its linked group in the bucket."""

    def of_run(prints: np.ndarray) -> np.ndarray:
        near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= distance
        label, before = np.arange(len(prints)), None
        while before is None or (label != before).any():
            before = label
            label = np.where(near, label[None, :], len(prints)).min(axis=1)
            label = label[label]
        return label

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def links(rows: np.ndarray) -> pa.RecordBatch:
            cuts = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
            starts, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(rows)]])
            prints = rows[:, 2].view(np.uint64)
            two = starts[ends - starts == 2]
            two = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= distance]
            out = [np.stack([rows[two, 2], rows[two + 1, 2]], axis=1)]
            for a, b in zip(starts[ends - starts > 2].tolist(), ends[ends - starts > 2].tolist()):
                label = of_run(prints[a:b])
                moved = np.flatnonzero(label != np.arange(b - a))
                out.append(np.stack([rows[a + label[moved], 2], rows[a + moved, 2]], axis=1))
            found = np.concatenate(out)
            return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

        for batch in batches:
            rows = np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns], axis=1)
            if not len(rows):
                continue
            rows = np.concatenate([*held, rows])
            whole = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1))
            end = int(whole[-1]) + 1 if len(whole) else 0  # the last bucket may go on in the next batch
            held = [rows[end:]]
            if end:
                yield links(rows[:end])
        if held:
            yield links(held[0])

    return run


def near_links(prints: DataFrame, distance: int = 3, bucket: int = BUCKET) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints ``fp`` within ``distance`` bits.

    Not every close pair is listed: a bucket of n fingerprints gives at most
    n - 1 links, which connect what is connected.  A bucket of more than
    ``bucket`` fingerprints is divided by further masks on its free bits,
    until few enough bits are free; no pair within the distance is lost.
    """
    spark = prints.sparkSession
    rows, level = prints.select("fp", F.lit(0).cast("long").alias("mask")), [0]
    found = []
    while level:
        deeper = [(_signed(old), _signed(new)) for old in level for new in covering_masks(distance, old)]
        masks = spark.createDataFrame(deeper, "mask long, new long")
        keyed = rows.join(F.broadcast(masks), "mask").select(
            F.col("new").alias("mask"), F.col("new").bitwiseAND(F.col("fp")).alias("key"), "fp")
        large = cut_lineage(keyed.groupBy("mask", "key").count().where(F.col("count") > bucket).select("mask", "key"))
        level = [new % (1 << BITS) for new in sorted({new for _, new in deeper})]
        if large.isEmpty() or all(BITS - new.bit_count() <= bucket.bit_length() - 1 for new in level):
            level = []
        else:
            rows = cut_lineage(keyed.join(large, ["mask", "key"], "left_semi").select("fp", "mask").distinct())
            keyed = keyed.join(large, ["mask", "key"], "left_anti").select("mask", "key", "fp")
        found.append(keyed.repartition("mask", "key").sortWithinPartitions("mask", "key", "fp")
                     .mapInArrow(_bucket_links(distance), "a long, b long"))
    return reduce(DataFrame.unionByName, found).distinct()


def near_duplicate_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                          distance: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hex) and ``component_id`` of every row.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked; ``component_id`` is the smallest id that links lead to, the
    document's own included.  Null and empty texts have fingerprint zero and
    are linked like any other.  Rows with equal fingerprints are counted once
    in all comparisons, however many there are.  Null ids are kept and never
    name a group unless no other id does; other columns are left out.
    """
    documents = cut_lineage(df.select(F.col(id_col).alias("doc_id"),
                                      simhash_column(F.col(text_col), words, seed).alias("fp")))
    groups = cut_lineage(documents.groupBy("fp").agg(F.min("doc_id").alias("first")))
    linked = connected_components(near_links(groups, distance))
    roots = groups.join(linked.select(F.col("node").alias("fp"), "root"), "fp", "left") \
        .select("fp", "first", F.coalesce("root", "fp").alias("root"))
    names = roots.groupBy("root").agg(F.min("first").alias("component_id"))
    named = roots.join(names, "root").select("fp", "component_id")
    return (documents.join(named, "fp")
            .select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"))
