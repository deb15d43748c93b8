"""Long passages that repeat, within a document or between documents, found by recompression.

Words get symbols, and symbols that follow each other are joined to longer ones
in rounds.  What is joined depends only on the symbols' names, and a name on
nothing but the words that it stands for.  So equal passages get equal symbols
inside, wherever they occur, and only symbols near their ends may differ.
Symbols that occur twice, together with some words around them, reveal where
passages may repeat; only there, whole passages are compared.

Equal neighbours are on the same side of every pairing and never join, so a run
of one word or symbol stays a run in every copy, and its inner parts share one
key, which crosses the network once for each portion of text.

Why no repeat is missed: each round may change the outermost symbol that is
still sure at either end of a passage, which takes 1, 2 and 4 of its 20 words.
The 6 words in the middle therefore belong to the same symbols in every copy.
One of these symbols stands for the passage.  It begins 5 to 12 words after the
passage, so the 5 words before its start and the 8 from there on lie inside.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatcast.session import cut_lineage

WINDOW = 20
ROUNDS = 3
SURE = range(7, 13)
BEFORE, AFTER = 5, 8
_COUNT_BITS = 5
_TEXT_AT_ONCE = 4 << 20

_A, _B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _A
    x = (x ^ (x >> np.uint64(27))) * _B
    return x ^ (x >> np.uint64(31))


def joined(parts: np.ndarray, starts: np.ndarray, length: int, seed: int) -> np.ndarray:
    """One number for each sequence of ``length`` parts."""
    out = np.full(len(starts), seed, np.uint64)
    for i in range(length):
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + parts[starts + i])
    return out


def words_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Names of the words of all texts, and where each text begins among them (and the end)."""
    words = [text.split() for text in texts]
    begins = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)
    names = (xxhash.xxh64_intdigest(word) for text in words for word in text)
    return np.fromiter(names, np.uint64, begins[-1]), begins


def symbols(words: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """First words of all symbols after the last round.

    In every round a name is on the left or on the right side, and a left one
    joins the right one that follows it.
    """
    first = np.zeros(len(words) + 1, bool)
    first[begins] = True
    names, start = words, np.arange(len(words))
    for round_ in range(ROUNDS):
        left = mixed(names + np.uint64(round_)) & np.uint64(1) == 1
        joins = left[:-1] & ~left[1:] & ~first[start[1:]]
        at = np.flatnonzero(joins)
        names = names.copy()
        names[at] = mixed(names[at] * np.uint64(3) + names[at + 1])
        stays = np.concatenate([[True], ~joins])[:len(names)]
        names, start = names[stays], start[stays]
    return start


def passages_by_symbol(words: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All passages as rows (first passage, how many follow each other, key) with one symbol that stands for them.

    Of the symbols that begin among the sure words of a passage, the one with
    the smallest key stands for it; if none begins there, the one that covers them.
    """
    start = symbols(words, begins)
    inside = start[(start >= BEFORE) & (start + AFTER <= len(words))]
    keys = np.full(len(words), np.iinfo(np.uint64).max, np.uint64)
    keys[inside] = joined(words, inside - BEFORE, BEFORE + AFTER, 1)
    fits = np.ones(len(words), bool)
    for i in range(1, WINDOW):  # passages end with their document
        at = begins[1:] - i
        fits[at[at >= begins[:-1]]] = False
    passage = np.flatnonzero(fits)
    symbol_of = np.zeros(len(words), np.int64)
    symbol_of[start] = start
    symbol_of = np.maximum.accumulate(symbol_of)
    best, owner = np.full(len(passage), np.iinfo(np.uint64).max, np.uint64), symbol_of[passage + SURE[0]]
    for i in SURE:
        key = keys[passage + i]
        less = key < best
        best[less], owner[less] = key[less], passage[less] + i
    one = np.flatnonzero(np.diff(owner, prepend=-1) | (np.diff(passage, prepend=-2) != 1))
    return passage[one], np.diff(np.append(one, len(passage))), keys[owner[one]]


def _in_runs(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Rows in portions of bounded text, with the texts of their column ``text`` as bytes."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(sizes // _TEXT_AT_ONCE, prepend=0))
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            if b > a:
                part = batch.slice(a, b - a)
                yield part, [value or b"" for value in part.column(text).cast(pa.binary()).to_pylist()]


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every symbol that stands for passages, by its key.

    ``place`` packs the first passage and their number.  Symbols met again in
    one portion are ``known`` to repeat and get a key of their own, so that a
    key crosses the network once a portion, however common it is.
    """
    for part, texts in _in_runs(batches, 1):
        words, begins = words_of(texts)
        first, count, keys = passages_by_symbol(words, begins)
        text = np.searchsorted(begins, first, side="right") - 1
        _, one, where, copies = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
        known = copies[where] > 1
        travels = np.zeros(len(keys), bool)
        travels[one] = True
        keys = np.where(travels, keys, mixed(keys + np.arange(len(keys), dtype=np.uint64)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.view(np.int64)), part.column(0).take(pa.array(text)),
             pa.array((first - begins[text]) << _COUNT_BITS | count), pa.array(known)], names=["key", "row", "place", "known"])


def _starts(places: np.ndarray) -> np.ndarray:
    """First words of all passages of some places, in order."""
    first, count = places >> _COUNT_BITS, places & (1 << _COUNT_BITS) - 1
    return np.sort(np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum()))


def _named(each: bool):
    """Function that names every place of a text as a whole, or ``each`` of its passages, with 96 bits made of all words.

    ``place`` is the place itself, or the first word of the passage.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in _in_runs(batches, 2):
            words, begins = words_of(texts)
            places = [p.values.to_numpy() for p in part.column(3)]
            own = [_starts(p) for p in places] if each else places
            text = np.repeat(np.arange(len(own)), [len(f) for f in own])
            own = np.concatenate(own)
            first, more = (own, 0) if each else (own >> _COUNT_BITS, (own & (1 << _COUNT_BITS) - 1) - 1)
            starts = first + begins[text]
            high, low = (joined(words, starts, WINDOW, seed) for seed in (2, 3))
            if not each:  # the first and the last passage cover all words of a place
                high, low = (mixed(name + joined(words, starts + more, WINDOW, seed) * np.uint64(3) + more.astype(np.uint64))
                             for name, seed in ((high, 4), (low, 5)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(high.view(np.int64)), pa.array((low >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                 part.column(1).take(pa.array(text)), part.column(0).take(pa.array(text)), pa.array(own)],
                names=["high", "low", "doc_id", "row", "place"])

    return run


def _without(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    """Words of each text that are not in a passage among ``places`` that isn't the first of its kind."""
    for texts, originals, places, firsts in batches:
        totals, removed, kept = [], [], []
        for text, original, place, first in zip(texts.cast(pa.binary()), originals, places, firsts):
            words = (text.as_py() or b"").split()
            totals.append(len(words))
            removed.append(0)
            if not original.is_valid and len(words) >= WINDOW:  # the same text occurs earlier
                removed[-1], words = len(words), []
            elif original.is_valid and place.is_valid:
                again = np.setdiff1d(_starts(place.values.to_numpy()), first.values.to_numpy() if first.is_valid else np.zeros(0, np.int64))
                edges = np.zeros(len(words) + 1, np.int64)
                edges[again] += 1
                edges[again + WINDOW] -= 1
                stays = np.cumsum(edges[:-1]) == 0
                removed[-1] = len(words) - int(stays.sum())
                words = [words[i] for i in np.flatnonzero(stays).tolist()]
            kept.append(b" ".join(words))
        yield pa.StructArray.from_arrays([pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                                          pa.array(kept, pa.binary()).cast(pa.string())], names=["n_words", "n_removed", "kept"])


def remove_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the words of passages that occur earlier: ``doc_id``, ``n_words``, ``n_removed``, ``kept``.

    A passage is ``WINDOW`` words of one document, whatever space divides them.
    It occurs earlier if the same words also start in a document with a
    smaller id, or further up in the same one.  ``kept`` holds the other words,
    with a space between them.

    Null texts count as empty.  Null ids come last.  Different texts with one id
    are told apart by a hash, which also orders them; a row that is repeated as
    a whole is one document and gets the same result each time.  Other columns
    are left out, and an empty table gives no rows.
    """
    text = F.col(text_col)
    documents = df.select(F.xxhash64(F.col(id_col), text).alias("row"), F.col(id_col).alias("doc_id"), text.alias("text"))
    kind = dict(documents.dtypes)["doc_id"]
    order = [F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), F.col("row")]
    originals = cut_lineage(documents.groupBy(F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("said"))
                            .agg(F.min(F.struct(*order)).alias("first")).select("first.row", F.lit(True).alias("original")))
    marks = documents.select("row", "text").mapInArrow(_marks, "key long, row long, place long, known boolean")
    shared = marks.withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("known or n > 1")
    places = shared.groupBy("row").agg(F.collect_set("place").alias("places"))
    places = cut_lineage(originals.join(places, "row", "left"))  # copies of whole texts are told by ``originals`` alone

    def first_of_a_kind(places: DataFrame, each: bool) -> DataFrame:
        rows = documents.join(places, "row").select("row", "doc_id", "text", "places").mapInArrow(
            _named(each), f"high long, low int, doc_id {kind}, row long, place long")
        return (rows.groupBy("high", "low").agg(F.min(F.struct(*order, "place")).alias("first"))
                .groupBy("first.row").agg(F.collect_set("first.place").alias("places")))

    # Places that are the same as a whole need only be looked into once.
    leading = first_of_a_kind(places.where("places is not null"), each=False)
    firsts = first_of_a_kind(leading, each=True).withColumnRenamed("places", "firsts")
    found = F.arrow_udf(_without, "n_words long, n_removed long, kept string")("text", "original", "places", "firsts")
    return (documents.join(places.join(firsts, "row", "left"), "row", "left")
            .select("doc_id", found.alias("found")).select("doc_id", "found.*"))
