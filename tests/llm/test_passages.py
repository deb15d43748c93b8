"""Infilling, repeated passages and hard negatives against plain versions; all rows are made up for the tests."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from heatcast.llm import hard_negatives, infilling, repeats

WORD = re.compile("[^\\x20\\x09-\\x0D]+")


def plain_infilling(key, text):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text or "")
    digest = hashlib.sha256(f"7:{key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text or ""
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(lines[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_equals_plain_version_and_restores(spark):
    random = np.random.default_rng(1)
    pieces = ["ä", "日本", "\n", "\r\n", "x y", "<P", ">", "😀", "\n\n", "-" * 50]
    texts = ["".join(random.choice(pieces, random.integers(0, 400))) for _ in range(60)]
    texts += [None, "", "\n", "no line end", "a<M>b\nc", "ä\n" * 30_000, "one line " * 20_000, texts[3]]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, output string")
    got = (rows.select("doc_id", infilling.fill_in_middle("text", "doc_id").alias("found")).select("doc_id", "found.*")
           .withColumn("restored", infilling.restore_text(F.col("output"), F.col("form"))).collect())
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_infilling(r.doc_id, texts[r.doc_id])
        assert r.restored == (texts[r.doc_id] or "")
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_block_tree_cuts_like_a_walk_over_lines():
    text = "".join("é" * (i % 5) + "\n" for i in range(500)) + "end"
    tree = infilling.BlockTree(text.encode(), block=7)
    lines = text.splitlines(keepends=True)
    assert (tree.lines, tree.chars) == (len(lines), len(text))
    for k in range(len(lines) + 1):
        before = "".join(lines[:k])
        assert tree.cut(k) == (len(before.encode()), len(before))


def plain_removal(rows):
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        out.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


@pytest.mark.parametrize("vocabulary", [1, 2, 3, 40])
def test_repeats_equal_a_comparison_of_all_windows(spark, vocabulary):
    """Few different words give runs and periods; passages of 18 to 60 words are copied about."""
    random = np.random.default_rng(vocabulary)
    word = lambda n: [f"w{i}" for i in random.integers(0, vocabulary, n)]
    passages = [word(n) for n in (18, 19, 20, 21, 25, 40, 60)] + [["a"] * 30, ["a", "b"] * 15, ["a"] * 10 + ["b"] * 10]
    rows = []
    for i in range(120):
        parts = [w for _ in range(random.integers(0, 5)) for w in word(random.integers(0, 9)) + passages[random.integers(len(passages))]]
        rows.append((i, str(random.choice([" ", "\n", " \t"])).join(parts)))
    rows += [(200, None), (201, ""), (202, "   ".join(["x"] * 40)), (203, rows[5][1]), (204, rows[5][1])]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
    assert sorted(map(tuple, got.collect())) == plain_removal(rows)


def test_repeats_with_shared_ids_and_no_rows(spark):
    long = " ".join(f"w{i}" for i in range(30))
    rows = spark.createDataFrame([(1, long, 0), (1, long, 1), (None, long, 2), (1, "other", 3)], "doc_id long, text string, row int")
    got = sorted((r.doc_id or 0, r.n_removed) for r in repeats.remove_repeats(rows).collect())
    assert got == [(0, 30), (1, 0), (1, 0), (1, 0)]
    assert repeats.remove_repeats(rows.limit(0)).collect() == []


def plain_mining(rows, every=3):
    usable = {i: (label, np.floor(np.array(v) * 256).astype(int)) for i, v, label in rows
              if i is not None and label is not None and v is not None and len(v) == 4 and all(x is not None and np.isfinite(x) for x in v)}
    out = []
    for anchor in usable:
        if anchor % every:
            continue
        own, vector = usable[anchor]
        ranked = sorted((-int(v @ vector), i, label) for i, (label, v) in usable.items() if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == own][:5]:
            fits = [r for r in ranked if r[2] != own and -30 * score <= -100 * r[0] <= -90 * score][:10]
            out += [(anchor, positive, n, i, -score, -s) for n, (s, i, _) in enumerate(fits, 1)]
    return sorted(out)


def test_hard_negatives_equal_a_search_of_all_pairs(spark):
    random = np.random.default_rng(3)
    vectors = np.round(random.normal(size=(300, 4)), 1)
    vectors[40:60] = vectors[7]  # ties
    vectors[60:70] = 0
    rows = [(i, v.tolist(), int(random.integers(0, 3))) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (903, [1.0, None, 1.0, 1.0], 1), (906, [float("nan")] * 4, 1), (909, [1.0], 1), (912, [1.0] * 4, None),
             (None, [1.0] * 4, 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("score", F.lit("x"))
    for size in ({}, {"block_rows": 50, "block_anchors": 20}):
        got = hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 3 == 0, **size)
        assert sorted(map(tuple, got.collect())) == plain_mining(rows)
    assert hard_negatives.mine_hard_negatives(df.union(df), F.col("vec_id") % 3 == 0).count() == len(plain_mining(rows))
    assert hard_negatives.mine_hard_negatives(df.limit(0), F.col("vec_id") % 3 == 0).collect() == []
