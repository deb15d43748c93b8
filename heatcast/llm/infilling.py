"""Texts rearranged so that a model learns to fill in a missing middle.

A text is cut twice, at borders of its lines, into a prefix, a middle and a
suffix, and the middle moves to the end.  Cuts are given as numbers of lines.
To find them in texts of any length, a Fenwick tree keeps how many lines end
and how many characters begin in each block of the text; a descent by powers
of two leads to the block that holds a cut, and only that block is searched.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
BLOCK = 4096

RESULT = "n long, form string, prefix_chars long, middle_chars long, output string"


class BlockTree:
    """Lines that end and characters that begin in the blocks of a UTF-8 text, as a Fenwick tree."""

    def __init__(self, data: bytes, block: int = BLOCK):
        self.data, self.block = data, block
        raw = np.frombuffer(data, np.uint8)
        starts = np.arange(0, len(raw), block)
        tree = np.zeros((len(starts) + 1, 2), np.int64)
        if len(starts):
            tree[1:, 0] = np.add.reduceat(raw == 10, starts, dtype=np.int64)
            tree[1:, 1] = np.add.reduceat((raw & 0xC0) != 0x80, starts, dtype=np.int64)
        self.lines = int(tree[:, 0].sum()) + (len(data) > 0 and data[-1] != 10)
        self.chars = int(tree[:, 1].sum())
        step = 1
        while step < len(tree):  # each node takes in the node half its span before it
            tree[2 * step::2 * step] += tree[step:len(tree) - step:2 * step]
            step *= 2
        self.tree = tree.tolist()

    def cut(self, lines: int) -> tuple[int, int]:
        """Bytes and characters before the end of the line with number ``lines``, counted from 1; 0 is the start."""
        if lines <= 0:
            return 0, 0
        if lines >= self.lines:
            return len(self.data), self.chars
        block, left, chars = 0, lines, 0
        step = 1 << (len(self.tree) - 1).bit_length()
        while step:
            if block + step < len(self.tree) and self.tree[block + step][0] < left:
                block += step
                left -= self.tree[block][0]
                chars += self.tree[block][1]
            step //= 2
        start = at = block * self.block
        for _ in range(left):
            at = self.data.index(b"\n", at) + 1
        begun = (np.frombuffer(self.data, np.uint8, at - start, start) & 0xC0) != 0x80
        return at, chars + int(np.count_nonzero(begun))


@dataclass(frozen=True)
class Infilling:
    """What share of texts is rearranged, how many of these start with the suffix, and the seed of all draws."""

    percent: int = 100
    suffix_first_percent: int = 50
    seed: int = 7

    def draws(self, key: str) -> list[int]:
        """Four numbers that belong to a text's key: two for the cuts, one for taking part, one for the form."""
        digest = hashlib.sha256(f"{self.seed}:{key}".encode()).hexdigest()
        return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]

    def rearrange(self, data: bytes, key: str) -> tuple:
        """Number of lines, form, characters of the prefix and the middle (None if plain) and the new text."""
        tree = BlockTree(data)
        first, second, part, form = self.draws(key)
        if not data or part % 100 >= self.percent or any(m.encode() in data for m in (PREFIX, SUFFIX, MIDDLE)):
            return tree.lines, PLAIN, None, None, data
        cuts = sorted((first % (tree.lines + 1), second % (tree.lines + 1)))
        (a, before), (b, until) = (tree.cut(lines) for lines in cuts)
        prefix, middle, suffix = data[:a], data[a:b], data[b:]
        if form % 100 < self.suffix_first_percent:
            form, parts = SUFFIX_FIRST, (SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)
        else:
            form, parts = PREFIX_FIRST, (PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)
        return tree.lines, form, before, until - before, b"".join(p.encode() if isinstance(p, str) else p for p in parts)


def fill_in_middle(text: Column | str, key: Column | str, settings: Infilling = Infilling()) -> Column:
    """Each whole text rearranged: ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``key`` decides about cuts and form, so a text with one key always gives
    the same result; a null key counts as empty text.  A null text counts as
    empty.  Empty texts and texts that hold one of the three markers stay as
    they are (``plain``), so that every result can be turned back.
    """

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, keys in batches:
            parts, rows, size = [], [], 0

            def packed() -> pa.Array:
                columns = list(zip(*rows))
                kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64())
                return pa.StructArray.from_arrays(
                    [*map(pa.array, columns[:4], kinds), pa.array(columns[4], pa.binary()).cast(pa.string())],
                    names=["n", "form", "prefix_chars", "middle_chars", "output"])

            for value, key in zip(texts.cast(pa.binary()), keys):
                rows.append(settings.rearrange(value.as_py() or b"", key.as_py() or ""))
                size += len(rows[-1][4])
                if size > 8 << 20:  # long texts wait as Arrow data, not as Python values
                    parts.append(packed())
                    rows, size = [], 0
            if rows or not parts:
                parts.append(packed() if rows else pa.array([], pa.struct(
                    [("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()),
                     ("output", pa.string())])))
            yield pa.concat_arrays(parts)

    return F.arrow_udf(run, RESULT)(text, F.col(key).cast("string") if isinstance(key, str) else key.cast("string"))


def restore_text(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)), -1)
    return (F.when(form == PREFIX_FIRST, F.concat(parts[1], parts[3], parts[2]))
            .when(form == SUFFIX_FIRST, F.concat(parts[2], parts[3], parts[1])).otherwise(output))
