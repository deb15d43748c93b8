"""Document quality: counting rules and distance to the language's usual text.

A document's mix of character classes and of common words is compared with the
mix in all documents of its language.  The Jensen-Shannon distance (0: equal,
1: nothing in common) tells tables, symbol runs and shouting from prose.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, divergence double, kept boolean")

_SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\v\f\r"

#: Character classes of UTF-8 bytes; a longer character counts by its first byte, as another letter.
_CLASSES = ("lower", "upper", "digit", "space", "sentence mark", "other sign", "other letter", None)
_CLASS_OF_BYTE = np.array([
    0 if 97 <= b <= 122 else 1 if 65 <= b <= 90 else 2 if 48 <= b <= 57 else 3 if b in b" \t\n\v\f\r"
    else 4 if b in b".,;:!?'\"()-" else 5 if b < 128 else 7 if b < 192 else 6 for b in range(256)], np.uint8)
_KINDS = len(_CLASSES) - 1

_WORD = re.compile("[^ \t-\r]+")
_HELD_WORDS = 100_000


def _classes(text: str) -> np.ndarray:
    return np.bincount(_CLASS_OF_BYTE[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)], minlength=_KINDS + 1)[:_KINDS]


def learn_references(df: DataFrame, text_col: str = "text", lang_col: str = "lang", words: int = 100) -> dict[str, dict]:
    """Usual mix of character classes and of the ``words`` commonest words of each language.

    All words of all documents count.  A task hands on its counts whenever it
    holds ``_HELD_WORDS`` different words, so its memory stays bounded.  Rows
    without a language are left out.  The result is as small as the number of
    languages.
    """

    def counted(lang: str, kind: str, counts: dict[str, int]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.repeat(lang, len(counts)), pa.repeat(kind, len(counts)), pa.array(counts.keys(), pa.string()),
             pa.array(counts.values(), pa.int64())], names=["lang", "kind", "item", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes: dict[str, np.ndarray] = {}
        found: dict[str, Counter] = {}
        totals: Counter = Counter()
        for batch in batches:
            for lang, value in zip(batch.column(0), batch.column(1)):
                name, text = lang.as_py(), value.as_py() or ""
                split = text.lower().split()
                classes[name] = classes.get(name, 0) + _classes(text)
                totals[name] += len(split)
                counts = found.setdefault(name, Counter())
                counts.update(split)
                if len(counts) > _HELD_WORDS:
                    yield counted(name, "word", found.pop(name))
        for name, mix in classes.items():
            yield counted(name, "class", {str(i): int(n) for i, n in enumerate(mix)})
            yield counted(name, "word", found.get(name, {}))
            yield counted(name, "words", {"": totals[name]})

    totals = (df.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).cast("string"), text_col)
              .mapInArrow(count, "lang string, kind string, item string, n long")
              .groupBy("lang", "kind", "item").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "item")
    top = totals.withColumn("place", F.row_number().over(order)).where(F.col("place") <= words).collect()
    learned = {}
    for lang, rows in itertools.groupby(sorted(top), key=lambda r: r.lang):
        rows = list(rows)
        mix = {int(r.item): r.n for r in rows if r.kind == "class"}
        common = {r.item: r.n for r in rows if r.kind == "word"}
        rest = sum(r.n for r in rows if r.kind == "words") - sum(common.values())
        if common:
            learned[lang] = {"classes": [mix.get(i, 0) for i in range(_KINDS)], "words": common, "rest": rest}
    return learned


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance of two histograms: 0 when proportional, 1 when nothing is shared."""
    p, q = np.asarray(p, float) / max(np.sum(p), 1), np.asarray(q, float) / max(np.sum(q), 1)
    mean = (p + q) / 2

    def against(x: np.ndarray) -> float:
        some = x > 0
        return float(np.sum(x[some] * np.log2(x[some] / mean[some])))

    return max(0.0, (against(p) + against(q)) / 2) ** 0.5


def repeated_words(words: list[str], window: int = 3) -> int:
    """Words that lie in a window of ``window`` words found twice or more."""
    windows = list(zip(*(words[i:] for i in range(window))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    again = np.fromiter((counts[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for i in range(window):
        covered[i:len(windows) + i] |= again
    return int(covered.sum())


def duplicate_lines(text: str) -> int:
    """Lines with a word that are equal to an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    return len(lines) - len(set(lines))


def assess_quality(text: Column | str, references: dict[str, dict], min_words: int = 50, max_repeated: float = 0.5,
                   max_divergence: float = 0.31, min_compared: int = 50) -> Column:
    """A struct for each text: its counts, ``base_failed``, ``divergence`` and ``kept``.

    Words are split at ASCII white space.  ``base_failed``: fewer than
    ``min_words`` words, or more than ``max_repeated`` of them inside repeated
    three-word windows.  ``divergence`` is the distance to the nearest
    language: the mean of the distances of character classes and of common
    words; it is null below ``min_compared`` words, where a histogram says
    little, and without references.  A text is ``kept`` unless a rule fails or
    its divergence exceeds ``max_divergence``.  A null text has no words.
    """
    mixes = [(np.array(r["classes"]), list(r["words"]), np.array([*r["words"].values(), r["rest"]]))
             for r in references.values()]

    def divergence(text: str, words: list[str]) -> float | None:
        if len(words) < min_compared or not mixes:
            return None
        classes, counts = _classes(text), Counter(text.lower().split())

        def distance(usual: np.ndarray, common: list[str], usual_words: np.ndarray) -> float:
            found = [counts[w] for w in common]
            return (jensen_shannon(classes, usual) + jensen_shannon([*found, len(words) - sum(found)], usual_words)) / 2

        return min(distance(*mix) for mix in mixes)

    def judge(value: str | None) -> dict:
        text = value or ""
        words = _WORD.findall(text)
        repeated = repeated_words(words)
        failed = len(words) < min_words or repeated > max_repeated * len(words)
        apart = divergence(text, words)
        return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(map(text.count, _SYMBOLS)),
                "n_dup_lines": duplicate_lines(text), "n_repeat_words": repeated, "base_failed": failed,
                "divergence": apart, "kept": not failed and (apart is None or apart <= max_divergence)}

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([*((n, pa.int64()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                                      "n_repeat_words")),
                          ("base_failed", pa.bool_()), ("divergence", pa.float64()), ("kept", pa.bool_())])
        for batch in batches:
            yield pa.array([judge(value.as_py()) for value in batch], kind)

    # Not deterministic only in name: Spark then runs it once, before filters on its result.
    return F.arrow_udf(run, RESULT).asNondeterministic()(text)
