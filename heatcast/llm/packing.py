"""Packing tokenized documents into training sequences of a fixed length.

Bounded-space online best fit: a task reads its documents once and keeps a
fixed number of sequences open.  A piece goes where the least room is left
after it; when too many sequences are open, the fullest closes.  Nothing is
shuffled and memory does not grow with the input.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatcast.llm.byte_bpe import binary_array, encoder, runs

PIECES_SCHEMA = "doc_id {id}, piece int, start long, length long, sequence_id long, offset long, ids binary"


class OpenSequences:
    """Open sequences by free space: a bit is set for each amount of room that some sequence has."""

    def __init__(self, capacity: int, limit: int, first: int = 0):
        self.capacity, self.limit = capacity, limit
        self._next, self._open, self._bits = first, 0, 0
        self._by_room: dict[int, deque[int]] = defaultdict(deque)

    def _take(self, room: int) -> int:
        waiting = self._by_room[room]
        sequence = waiting.popleft()
        if not waiting:
            self._bits &= ~(1 << room)
        self._open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece of 1 to ``capacity`` tokens."""
        if fitting := self._bits >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            room, sequence = self.capacity, self._next
            self._next += 1
        if left := room - length:
            self._by_room[left].append(sequence)
            self._bits |= 1 << left
            self._open += 1
            if self._open > self.limit:
                self._take((self._bits & -self._bits).bit_length() - 1)
        return sequence, self.capacity - room


def cut_points(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, number, start and length of the pieces of documents of the given lengths.

    Only the first piece of a document may be shorter than ``capacity``.
    """
    pieces = -(-lengths // capacity)
    document = np.repeat(np.arange(len(lengths)), pieces)
    number = np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = lengths - (pieces - 1) * capacity
    start = np.where(number > 0, first[document] + (number - 1) * capacity, 0)
    return document, number, start, np.where(number > 0, capacity, first[document])


def pack_documents(df: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 2048, end_id: int = 0, open_sequences: int = 32_768) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id``, and give every piece a place in a sequence.

    Returns ``doc_id`` (the type of ``id_col``), ``piece``, ``start`` (the
    document's ids before the piece), ``length``, ``sequence_id``, ``offset``
    and ``ids`` (little-endian unsigned 32-bit).  A null text counts as empty
    and still yields its end id; null and repeated ids are kept as they are;
    an empty table gives no rows; other columns are left out.

    Texts are read in runs of bounded size and the longest pieces of a run are
    placed first, so that the short ones fill the gaps.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(definition)
        sequences = OpenSequences(capacity, open_sequences, TaskContext.get().partitionId() << 40)
        for batch in batches:
            done = 0
            for texts in runs(batch.column(1)):
                ids, counts = model.encode(texts)
                ids = np.insert(ids, np.cumsum(counts), end_id)
                document, number, start, length = cut_points(counts + 1, capacity)
                order = np.argsort(-length, kind="stable")
                places = np.zeros((len(length), 2), np.int64)
                places[order] = np.array(list(map(sequences.place, length[order].tolist()))).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(document + done)), pa.array(number, pa.int32()), pa.array(start),
                     pa.array(length), pa.array(places[:, 0]), pa.array(places[:, 1]),
                     binary_array(ids.astype("<u4"), length * 4)],
                    names=["doc_id", "piece", "start", "length", "sequence_id", "offset", "ids"])
                done += len(texts)

    rows = df.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, PIECES_SCHEMA.format(id=dict(rows.dtypes)["doc_id"]))
