"""Finding and masking credentials in text, with built-in functions only.

Three patterns find assignments, access keys and long hexadecimal strings.
Two character Markov models, one of random strings and one of ordinary
identifiers, judge every other long token by the ratio of its likelihoods.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatcast.llm.sampling import sample_per_class

#: Kind, pattern, and the group whose length counts with its minimum.
PATTERNS = (
    ("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
RANDOM = "random"

#: Runs that the models judge: no letter beyond ASCII on either side, so that words aren't cut into parts.
_TOKEN = r"(?<![\p{L}\p{N}+/_=-])[A-Za-z0-9+/_=-]{20,}(?![\p{L}\p{N}+/_=-])"

_SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"

# Characters of tokens lie between "+" and "z"; a pair of them has the place first * _WIDTH + second.
_FIRST, _WIDTH = ord("+"), ord("z") - ord("+") + 1


def _places(text: Column, pattern: str, group: int, least: int) -> Column:
    """Start and end, in code points, of the matches whose ``group`` has ``least`` characters.

    The text between matches comes from a split at the same pattern, so each
    start is the length of all that lies before it.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    between = F.split(text, pattern, -1)
    parts = F.arrays_zip(F.transform(matches, F.length).alias("long"), F.transform(values, F.length).alias("value"),
                         F.slice(F.transform(between, F.length), 1, F.size(matches)).alias("gap"))
    found = F.aggregate(
        parts, F.struct(F.lit(0).alias("at"), F.lit(None).cast("array<struct<start:int,end:int>>").alias("spans")),
        lambda done, part: F.struct(
            (done["at"] + part["gap"] + part["long"]).alias("at"),
            F.when(part["value"] >= least, F.concat(
                F.coalesce(done["spans"], F.array().cast("array<struct<start:int,end:int>>")),
                F.array(F.struct((done["at"] + part["gap"]).alias("start"),
                                 (done["at"] + part["gap"] + part["long"]).alias("end")))))
            .otherwise(done["spans"]).alias("spans")))["spans"]
    return F.when(text.rlike(pattern), found)


def _pairs(token: Column) -> Column:
    """The place of each pair of neighbouring characters."""
    codes = F.transform(F.split(token, ""), lambda c: F.ascii(c) - _FIRST)
    return F.zip_with(F.slice(codes, 1, F.length(token) - 1), F.slice(codes, 2, F.length(token) - 1),
                      lambda first, second: first * _WIDTH + second)


def fit_markov_models(samples: DataFrame, token_col: str = "token", label_col: str = "is_random",
                      unseen: float = 0.05) -> list[float]:
    """Log-likelihood ratio of each pair of characters, from tokens labelled random or ordinary.

    Tokens with other characters than ``A-Za-z0-9+/_.=-``, shorter ones than
    two characters and rows without a label teach nothing.  ``unseen`` is the
    probability left to pairs that a model hasn't met, the same for both, so
    that these don't count either way.  The result has a fixed size, however
    many tokens there are.
    """
    usable = samples.where(F.col(token_col).rlike("^[A-Za-z0-9+/_.=-]{2,}$") & F.col(label_col).isNotNull())
    counts = (usable.select(F.col(label_col).cast("boolean").alias("random"), F.explode(_pairs(F.col(token_col))).alias("pair"))
              .groupBy("random", "pair").count().collect())
    logs = {}
    for random in (True, False):
        pair = {row.pair: row["count"] for row in counts if row.random == random}
        first: dict[int, float] = {}
        for place, n in pair.items():
            first[place // _WIDTH] = first.get(place // _WIDTH, 0) + n
        logs[random] = [math.log((1 - unseen) * pair.get(i, 0) / first.get(i // _WIDTH, 1) + unseen / _WIDTH)
                        for i in range(_WIDTH * _WIDTH)]
    return [round(a - b, 4) for a, b in zip(logs[True], logs[False])]


def labelled_tokens(df: DataFrame, text_col: str = "text", id_col: str = "doc_id", documents: int = 4000) -> DataFrame:
    """Training samples for :func:`fit_markov_models`: ``token`` and ``is_random``.

    Values that the patterns find are random; words of eight letters and more
    from the same texts are ordinary.  About ``documents`` documents with such
    a value are drawn by a hash of the id, and as many without.
    """
    kind, assign, group, least = PATTERNS[0]
    rows = df.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = sample_per_class(rows.withColumn("_marked", F.col("text").rlike(assign)), "_marked", id_col, documents)
    values = F.regexp_extract_all("text", F.lit(assign), F.lit(group))
    words = F.regexp_extract_all(F.regexp_replace("text", assign, " "), F.lit(r"(?<![\p{L}\p{N}])[A-Za-z_]{8,}(?![\p{L}\p{N}])"),
                                 F.lit(0))
    return (rows.select(F.explode(F.array(F.struct(values.alias("tokens"), F.lit(True).alias("is_random")),
                                          F.struct(words.alias("tokens"), F.lit(False).alias("is_random")))).alias("s"))
            .select(F.explode("s.tokens").alias("token"), "s.is_random")
            .where(~F.col("is_random") | (F.length("token") >= 16)))


def secret_spans(text: Column, ratios: list[float], threshold: float = 0.5) -> Column:
    """All secrets of a text as structs (``start``, ``rank``, ``kind``, ``end``), by start, then kind.

    Positions count code points, ends are exclusive.  The kinds are those of
    ``PATTERNS`` and ``random``: tokens of 20 and more characters whose pairs
    are more likely, by ``threshold`` on average, in random strings, and that
    have at least eight different characters.  Spans of
    different kinds may overlap.  A null text has none.
    """
    text = F.coalesce(text, F.lit(""))
    spans = []
    for rank, (kind, pattern, group, least) in enumerate(PATTERNS):
        spans.append(_as_spans(_places(text, pattern, group, least), rank, kind))
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    ratio = lambda token: F.aggregate(_pairs(token), F.lit(0.0), lambda total, i: total + F.get(table, i)) \
        / (F.length(token) - 1)
    varied = lambda token: F.size(F.array_distinct(F.split(token, ""))) >= 8
    is_random = lambda token: varied(token) & (ratio(token) >= threshold)
    long = F.filter(F.coalesce(_places(text, _TOKEN, 0, 20), F.array().cast("array<struct<start:int,end:int>>")),
                    lambda s: is_random(F.substring(text, s["start"] + 1, s["end"] - s["start"])))
    spans.append(_as_spans(long, len(PATTERNS), RANDOM))
    return F.sort_array(F.concat(*spans))


def _as_spans(places: Column, rank: int, kind: str) -> Column:
    named = F.transform(places, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"),
                                                   F.lit(kind).alias("kind"), s["end"].alias("end")))
    return F.coalesce(named.cast(_SPANS), F.array().cast(_SPANS))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def mask_spans(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with every run of overlapping spans replaced by one ``mask``; null stays null."""
    done = F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        lambda done, s: F.struct(
            F.greatest(done["at"], s["end"]).alias("at"),
            F.when((s["start"] >= done["at"]) & ((s["start"] > 0) | (done["text"] == "")), F.concat(
                done["text"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mask)))
            .otherwise(done["text"]).alias("text")))
    return F.when(F.size(spans) > 0, F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))) \
        .otherwise(text)
