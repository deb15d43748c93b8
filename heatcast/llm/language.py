"""Language identification by compression.

Text compresses best next to text of its own language.  Each language has a
raw-content dictionary of sample text; a document is compressed with each of
them, and the language with the smallest result wins.  When the two smallest
results are nearly equal, the document is rejected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatcast.llm.sampling import sample_per_class

UNDETERMINED = "und"
RESULT = "lang string, score double, margin double, accepted boolean"

_BLOCK = 4096
_LEVEL = 6


def learn_dictionaries(df: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                       documents: int = 400, size: int = 262_144) -> dict[str, bytes]:
    """Sample text of each language, at most ``size`` bytes of it.

    About ``documents`` documents of each language are drawn by a hash of
    their id and cut into blocks; the dictionary takes turns among them, so
    that a long document doesn't fill it.  Null and empty texts and rows
    without a language teach nothing.
    """
    usable = df.where(F.length(F.trim(F.col(text_col))) > 0).select(id_col, text_col, lang_col)
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.length("text") - 1) / 1000).cast("int")),
                         lambda i: F.substring(F.col("text"), i * 1000 + 1, F.lit(1000)))
    rows = (sample_per_class(usable, lang_col, id_col, documents)
            .select(F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("draw"), F.col(text_col).alias("text"))
            .select("lang", "draw", F.slice(blocks, 1, math.ceil(size / 1000)).alias("blocks")).collect())
    samples: dict[str, list[tuple[int, int, str]]] = {}
    for row in rows:
        samples.setdefault(row.lang, []).extend((turn, row.draw, block) for turn, block in enumerate(row.blocks))
    return {lang: _prepare("\n".join(b for _, _, b in sorted(found)))[:size] for lang, found in sorted(samples.items())}


def _prepare(text: str) -> bytes:
    """Case says nothing about the language but hides what words have in common."""
    return text.lower().encode("utf-8", "replace")


def _compressors(dictionaries: dict[str, bytes]) -> dict[str, zstandard.ZstdCompressor]:
    made = {}
    for lang, sample in dictionaries.items():
        content = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(level=_LEVEL)
        made[lang] = zstandard.ZstdCompressor(dict_data=content, write_content_size=False, write_dict_id=False)
    return made


def identify_language(text: Column | str, dictionaries: dict[str, bytes], min_margin: float = 0.005) -> Column:
    """A struct for each text: ``lang``, ``score``, ``margin`` and ``accepted``.

    Whole texts are compressed, in blocks, so that a dictionary helps the end
    of a long text as much as its start.  ``margin`` is the share of bytes that
    the best language saves over the second best; ``accepted`` is false below
    ``min_margin``.  ``score`` (0 to 1) grows with that margin and is one half
    at a tie.  A null text, a text without a letter, or no dictionary at all
    gives ``und`` with score 0, not accepted.  Ties go to the language that
    comes first in the alphabet.
    """

    def judge(value: str | None, compressors: dict[str, zstandard.ZstdCompressor]) -> dict:
        if not value or not compressors or not any(map(str.isalpha, value)):
            return {"lang": UNDETERMINED, "score": 0.0, "margin": 0.0, "accepted": False}
        data = _prepare(value)
        blocks = [data[i:i + _BLOCK] for i in range(0, len(data), _BLOCK)]
        sizes = sorted((sum(len(c.compress(b)) for b in blocks), lang) for lang, c in compressors.items())
        best, second = sizes[0][0], sizes[min(1, len(sizes) - 1)][0]
        margin = 1.0 if len(sizes) == 1 else (second - best) / second
        return {"lang": sizes[0][1], "score": 1 / (1 + math.exp(-60 * margin)), "margin": margin,
                "accepted": margin >= min_margin}

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = _compressors(dictionaries)
        kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("margin", pa.float64()),
                          ("accepted", pa.bool_())])
        for batch in batches:
            yield pa.array([judge(value.as_py(), compressors) for value in batch], kind)

    # Not deterministic only in name: Spark then runs it once, before filters on its result.
    return F.arrow_udf(run, RESULT).asNondeterministic()(text)
