"""Toxicity scores by weak supervision.

Many weak voters (offensive words, word stems that take further endings, and
patterns such as a word in capitals or an insult after "you") each look for one
sign of toxic text.  A generative model of their votes alone estimates how often
each voter speaks up in toxic and in clean documents and discounts voters that
repeat each other.  A linear classifier is then trained on the probabilities
that this model gives, and scores every document.

Labels say which signs are worth a vote and what share of texts is toxic.  No
document's own label enters its probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatcast.llm.sampling import sample_per_class

_WORD = re.compile(r"\w+")
_STEMS = range(4, 9)

#: Patterns that may be worth a vote, whatever the words are.
PATTERNS = {
    "~insult after you": re.compile(r"(?i)\byou(?:'re| are)?,? (?:a |an |such |all |so |fucking |bloody |damn )"),
    "~masked word": re.compile(r"\b[^\W\d_]+[*@$#]+[^\W\d_]+\b"),
    "~shouting": re.compile(r"\b[A-Z]{4,}(?: [A-Z]{2,})*!|!!!"),
    "~wish of harm": re.compile(r"(?i)\b(?:go (?:to hell|die)|shut up|hope you)\b"),
}


def signs(text: str | None) -> set[str]:
    """Everything in a text that a voter can look for: its words, stems of longer words as ``stem+``, and patterns."""
    words = set(_WORD.findall((text or "").lower()))
    found = words | {name for name, pattern in PATTERNS.items() if pattern.search(text or "")}
    for n in _STEMS:
        found.update(w[:n] + "+" for w in words if len(w) > n)
    return found


@dataclass(frozen=True)
class ToxicityModel:
    """Voters with the weight that the linear classifier gives them."""

    weights: dict[str, float]
    several: float  # for the logarithm of one more than the number of voters that speak up
    bias: float

    def scorer(self):
        """A function from a text to its score."""
        words = {s: w for s, w in self.weights.items() if not s.endswith("+")}
        stems = [(n, {s[:-1]: w for s, w in self.weights.items() if s.endswith("+") and len(s) == n + 1})
                 for n in _STEMS]
        stems = [(n, of_length) for n, of_length in stems if of_length]
        patterns = [(PATTERNS[s], w) for s, w in self.weights.items() if s in PATTERNS]

        def score(text: str | None) -> float:
            found = set(_WORD.findall((text or "").lower()))
            hits = [words[w] for w in found & words.keys()]
            for n, of_length in stems:
                hits += [of_length[s] for s in {w[:n] for w in found if len(w) > n} & of_length.keys()]
            hits += [w for pattern, w in patterns if pattern.search(text or "")]
            return float(1 / (1 + np.exp(-np.clip(sum(hits) + self.several * np.log1p(len(hits)) + self.bias, -30, 30))))

        return score


def _sign_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and clean texts of one task that hold each sign; only their sums over all tasks say what a sign is worth."""
    counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
    for batch in batches:
        for label, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            counts[label].update(signs(text.as_py()))
    found = list(counts[0].keys() | counts[1].keys())
    yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array([counts[1][s] for s in found], pa.int64()),
                                      pa.array([counts[0][s] for s in found], pa.int64())],
                                     names=["sign", "toxic", "clean"])


def _different(ranked: list) -> list[str]:
    """The best of the signs that begin alike: they mostly see the same words."""
    chosen: dict[str, str] = {}
    for row in ranked:
        chosen.setdefault(row.sign[:min(_STEMS)], row.sign)
    return list(chosen.values())


def _part_of(text: Column | str) -> Column:
    """The three words in a row with the smallest hash: near-copies mostly share them, other texts don't."""

    def smallest(text: str | None) -> int:
        words = (text or "").split()
        return min(xxhash.xxh64_intdigest(" ".join(words[i:i + 3])) for i in range(max(1, len(words) - 2))) >> 1

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([smallest(value.as_py()) for value in batch], pa.int64())

    return F.arrow_udf(run, "long")(text)


def label_model(votes: np.ndarray, share: float, rounds: int = 50) -> np.ndarray:
    """Probability that each document is toxic, from the votes (documents x voters, 0 or 1) and the ``share`` of toxic ones.

    Expectation-maximisation: how often each voter speaks up in toxic and in
    clean documents is estimated from the current probabilities, and the
    probabilities from those rates.  A single voter's silence says nothing,
    since no voter knows more than a few documents' words; that all are silent
    does, and its rates are estimated too.  A voter's evidence is divided by
    the sum of its correlations with all voters among toxic documents, so that
    ten stems of one word count about as much as the word.  Their fourth power
    is taken: voters that only tend to meet in toxic texts keep their say.
    """
    heard = votes.any(axis=1)
    share = min(max(share, 0.01), 0.99)
    belief = np.where(heard, 0.9, 0.05)
    for _ in range(rounds):
        rate = lambda said, weight: (said.T @ weight + 0.5) / (weight.sum() + 1)
        speaks, errs = rate(votes, belief), rate(votes, 1 - belief)
        silence = np.log(rate(~heard, belief) / rate(~heard, 1 - belief))
        apart = (votes - speaks) * np.sqrt(belief)[:, None]
        spread = apart.T @ apart
        scale = np.sqrt(np.clip(np.diag(spread), 1e-9, None))
        part = 1 / (np.clip(spread / scale[:, None] / scale[None, :], 0, 1) ** 4).sum(axis=1).clip(1)
        odds = np.log(share / (1 - share)) + np.where(heard, votes @ (np.log(speaks / errs) * part), silence)
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(new - belief).max() < 1e-4:
            break
        belief = new
    return belief


def fit_linear(features: np.ndarray, target: np.ndarray, weight: np.ndarray, ridge: float = 0.05,
               steps: int = 30) -> np.ndarray:
    """Weighted logistic regression on probabilities by Newton steps; the last coefficient is the constant."""
    x = np.hstack([features, np.ones((len(features), 1))])
    beta, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (target - p)) - penalty * beta
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(penalty + 1e-9)
        step = np.linalg.solve(curve, slope)
        beta += step * min(1.0, 4 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-5:
            break
    return beta


def fit_toxicity(texts: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", documents: int = 4000, voters: int = 300) -> ToxicityModel:
    """Choose voters, estimate their accuracy and train the classifier.

    Fits on a sample of about ``documents`` labelled rows of each class, drawn
    by a hash of the id.  Of near-copies in the sample mostly one is kept, since
    all words of a text that was copied often would seem to be signs.  Rows without a label, labels other than 0 and 1, and
    ids on one side only teach nothing; without rows of both classes the model
    gives every text the score 0.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col), F.col(label_col).cast("int").alias("label"))
    totals = {row.label: row["count"] for row in known.groupBy("label").count().collect()}
    empty = ToxicityModel({}, 0.0, -30.0)
    if len(totals) < 2:
        return empty
    drawn = sample_per_class(known, "label", id_col, documents).dropDuplicates([id_col])
    sample = texts.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(drawn), id_col).select("label", "text")
    sample = sample.withColumn("part", _part_of("text")).dropDuplicates(["label", "part"]).select("label", "text").cache()
    counts = (sample.mapInArrow(_sign_counts, "sign string, toxic long, clean long")
              .groupBy("sign").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    drawn_of = {row.label: row["count"] for row in sample.groupBy("label").count().collect()}
    toxic_share = drawn_of.get(1, 0) / max(1, sum(drawn_of.values()))
    if not 0 < toxic_share < 1:
        return empty
    # A sign must lean towards toxic texts far more than the luckiest of as many chance signs would.
    seen = F.col("toxic") + F.col("clean")
    surprise = (F.col("toxic") * F.log(F.col("toxic") / seen / toxic_share)
                + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / seen / (1 - toxic_share))).otherwise(0.0))
    ranked = (counts.where((F.col("toxic") >= 3) & (F.col("toxic") > 4 * F.col("clean")) & (surprise > 2 * math.log(max(1, counts.count()))))
              .orderBy(F.desc(surprise), F.length("sign"), "sign").limit(5 * voters).collect())
    chosen = _different(ranked)[:voters]

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {s: i for i, s in enumerate(chosen)}
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([sorted(place[s] for s in signs(t.as_py()) & place.keys()) for t in batch.column(1)], pa.list_(pa.int32()))],
                names=["votes"])

    rows = sample.mapInArrow(vote, "votes array<int>").collect()
    sample.unpersist()
    if not chosen:
        return empty
    votes = np.zeros((len(rows), len(chosen)))
    for i, row in enumerate(rows):
        votes[i, row.votes] = 1
    belief = label_model(votes, toxic_share)
    weight = belief * totals[1] / drawn_of[1] + (1 - belief) * totals[0] / drawn_of[0]
    weight *= len(rows) / weight.sum()
    beta = fit_linear(np.hstack([votes, np.log1p(votes.sum(axis=1, keepdims=True))]), belief, weight)
    return ToxicityModel(dict(zip(chosen, beta[:-2].tolist())), float(beta[-2]), float(beta[-1]))


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Score of each whole text from 0 to 1; 0.5 and more means toxic.  Null counts as empty."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        score = model.scorer()
        for batch in batches:
            yield pa.array([score(value.as_py()) for value in batch], pa.float64())

    # Not deterministic only in name: Spark then runs it once, before filters on its result.
    return F.arrow_udf(run, "double").asNondeterministic()(text)
