"""Byte-level BPE encoding and decoding of text columns.

A text is cut into pieces (words with their leading space, numbers, runs of
punctuation, white space) and each piece is turned into token ids by the
``tokenizers`` library.  Pieces repeat a lot, so a task encodes each distinct
piece once and looks the rest up; texts outside the Latin range go through the
library whole.

Token ids travel as little-endian unsigned 32-bit integers in one binary
value per text: ``numpy.frombuffer(ids, "<u4")`` reads them.
"""

from __future__ import annotations

import base64
import functools
import itertools
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, pre_tokenizers

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task keeps to its own core

#: Contractions, letters, numbers, other signs (each with one leading space), white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The same pattern for Python's own ``re``, right for the characters that _BEYOND does not match.
_LETTERS, _NUMBERS = "a-zA-ZªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼½¾"
_LATIN_PIECES = re.compile(rf" ?[{_LETTERS}]+|'(?:[stmd]|re|ve|ll)| ?[{_NUMBERS}]+| ?[^\s{_LETTERS}{_NUMBERS}]+|\s+(?!\S)|\s+")
_BEYOND = re.compile("[^\x00-\x1b\x20-ɏ]")

_MAX_PIECES = 400_000
_LINES = 2000
_RUN = 2_000_000


@functools.lru_cache(maxsize=1)
def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in a vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = itertools.count(0x100)
    return {b: chr(b if b in printable else next(spare)) for b in range(256)}


def tokenizer_from_ranks(lines: Iterable[bytes]) -> str:
    """A ``tokenizers`` definition (JSON) of a rank file: one base64 token and its rank per line.

    Ranked merging joins, again and again, the neighbours whose joined bytes
    have the lowest rank, however those bytes are divided.  Every division of
    every token into two tokens is therefore listed as a merge, in rank order.
    """
    ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    alphabet = byte_alphabet()
    name = {token: "".join(map(alphabet.__getitem__, token)) for token in ranks}
    merges = [(name[token[:i]], name[token[i:]])
              for token in sorted(ranks, key=ranks.get) for i in range(1, len(token))
              if token[:i] in ranks and token[i:] in ranks]
    tokenizer = Tokenizer(models.BPE(vocab={name[t]: r for t, r in ranks.items()}, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(SPLIT_PATTERN), behavior="isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer.to_str()


def read_tokenizer(path: str) -> str:
    """Definition of the tokenizer in a file: ``.json`` of the library, or ``.tiktoken`` ranks."""
    with open(path, "rb") as file:
        return tokenizer_from_ranks(file) if path.endswith(".tiktoken") else file.read().decode()


class _Codes(dict):
    """Numbers pieces in the order in which they are first looked up."""

    def __missing__(self, piece: str) -> int:
        self[piece] = code = len(self)
        return code


class Encoder:
    """Encodes texts with one tokenizer; keeps the ids of the pieces that it has met."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self._newline = self._encoded(["\n"])[0][0]
        self._forget()

    def _forget(self) -> None:
        self._codes = _Codes()
        self._ids = np.zeros(0, np.uint32)
        self._starts, self._counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _encoded(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self) -> None:
        """Encode the pieces numbered since the last call.

        Line ends always are pieces of their own next to other signs, so many
        pieces go through the library as the lines of one text.
        """
        new = list(itertools.islice(self._codes, len(self._counts), None))
        is_space = np.fromiter(map(str.isspace, new), bool, len(new))
        words = [piece for piece in new if not piece.isspace()]
        lines = self._encoded(["\n".join(words[i:i + _LINES]) + "\n" for i in range(0, len(words), _LINES)])
        spaces = self._encoded([piece for piece in new if piece.isspace()])
        ids = np.concatenate([self._ids[:0], *lines])
        ends = np.flatnonzero(ids == self._newline)
        starts, counts = np.zeros(len(new), np.int64), np.zeros(len(new), np.int64)
        starts[~is_space] = np.concatenate([[0], ends[:-1] + 1])[:len(words)]
        counts[~is_space] = np.diff(ends, prepend=-1) - 1
        counts[is_space] = list(map(len, spaces))
        starts[is_space] = len(ids) + np.cumsum(counts[is_space]) - counts[is_space]
        self._starts = np.concatenate([self._starts, starts + len(self._ids)])
        self._counts = np.concatenate([self._counts, counts])
        self._ids = np.concatenate([self._ids, ids, *spaces])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and the number of ids of each text."""
        if len(self._codes) > _MAX_PIECES:
            self._forget()
        codes, pieces, whole = array("q"), np.zeros(len(texts), np.int64), []
        look_up = self._codes.__getitem__
        for i, text in enumerate(texts):
            if _BEYOND.search(text):
                whole.append(i)
            else:
                before = len(codes)
                codes.extend(map(look_up, _LATIN_PIECES.findall(text)))
                pieces[i] = len(codes) - before
        self._learn()
        which = np.array(codes, np.int64)
        flat = gather(self._ids, self._starts, self._counts, which)
        per_text = segment_sums(self._counts[which], pieces)
        if whole:
            parts = np.split(flat, np.cumsum(per_text)[:-1])
            for i, ids in zip(whole, self._encoded([texts[i] for i in whole])):
                parts[i], per_text[i] = ids, len(ids)
            flat = np.concatenate(parts)
        return flat, per_text


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray, which: np.ndarray) -> np.ndarray:
    """Concatenation of the runs ``flat[starts[i]:starts[i] + lengths[i]]`` for i in ``which``."""
    n = lengths[which]
    before = np.cumsum(n) - n
    return flat[np.repeat(starts[which] - before, n) + np.arange(int(n.sum()))]


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum of each of the consecutive segments of ``values``."""
    sums = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(lengths)
    return sums[ends] - sums[ends - lengths]


@functools.lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """The task process's encoder of a definition; building one takes a while."""
    return Encoder(definition)


@functools.lru_cache(maxsize=2)
def token_bytes(definition: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all tokens in id order, one after another, with the start and length of each."""
    back = {c: b for b, c in byte_alphabet().items()}
    content = json.loads(definition)
    special = {t["content"] for t in content.get("added_tokens", [])}
    vocab = content["model"]["vocab"] | {t["content"]: t["id"] for t in content.get("added_tokens", [])}
    table = [b""] * (max(vocab.values()) + 1)
    for token, i in vocab.items():
        table[i] = token.encode() if token in special else bytes(map(back.__getitem__, token))
    lengths = np.array([len(t) for t in table], np.int64)
    return np.frombuffer(b"".join(table), np.uint8), np.cumsum(lengths) - lengths, lengths


def binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Arrow binary values of the given sizes in bytes, cut from ``data`` in order."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def runs(values: pa.Array, empty: str | bytes = "") -> Iterator[list]:
    """The values of an Arrow batch (null: ``empty``) in runs of bounded size."""
    run, size = [], 0
    for value in values:
        run.append(value.as_py() or empty)
        size += len(run[-1])
        if size > _RUN:
            yield run
            run, size = [], 0
    if run:
        yield run


def _joined(parts: list[pa.Array], kind: pa.DataType) -> pa.Array:
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def encode_text(text: Column | str, definition: str) -> Column:
    """Token ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""

    def of_batch(batch: pa.Array, model: Encoder) -> pa.Array:
        parts = []
        for texts in runs(batch):
            ids, counts = model.encode(texts)
            parts.append(binary_array(ids.astype("<u4", copy=False), counts * 4))
        return _joined(parts, pa.binary())

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = encoder(definition)
        for batch in batches:
            yield of_batch(batch, model)

    return F.arrow_udf(run, "binary")(text)


def decode_ids(ids: Column | str, definition: str) -> Column:
    """Bytes of the tokens of each binary value of ids; null gives empty bytes.

    The result is bytes, not text, since a cut between two tokens may divide a
    character.  :func:`decode_text` joins such halves or marks what is left over.
    """

    def of_batch(batch: pa.Array) -> pa.Array:
        data, starts, lengths = token_bytes(definition)
        parts = []
        for values in runs(batch, b""):
            which = np.frombuffer(b"".join(values), "<u4")
            sizes = segment_sums(lengths[which], np.array([len(v) // 4 for v in values], np.int64))
            parts.append(binary_array(gather(data, starts, lengths, which), sizes))
        return _joined(parts, pa.binary())

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield of_batch(batch)

    return F.arrow_udf(run, "binary")(ids)


def decode_text(chunks: Iterable[np.ndarray], definition: str) -> Iterator[str]:
    """Text of each chunk of ids of one document, in order.

    Bytes at a chunk's end that begin a character wait for the next chunk;
    bytes that can't become a character turn into U+FFFD.
    """
    import codecs

    data, starts, lengths = token_bytes(definition)
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for chunk in chunks:
        yield decoder.decode(gather(data, starts, lengths, np.asarray(chunk, np.int64)).tobytes())
    if rest := decoder.decode(b"", final=True):
        yield rest


def token_offsets(text: str, ids: np.ndarray, definition: str) -> np.ndarray:
    """Start and end of each token in characters of the text (n x 2).

    Tokens that hold parts of one character all span that character.
    """
    raw = np.frombuffer(text.encode("utf-8"), np.uint8)
    begun = np.cumsum((raw & 0xC0) != 0x80)  # characters begun up to each byte
    lengths = token_bytes(definition)[2][np.asarray(ids, np.int64)]
    ends = np.cumsum(lengths)
    if not len(ends):
        return np.zeros((0, 2), np.int64)
    return np.stack([begun[ends - lengths] - 1, begun[ends - 1]], axis=1)
