"""Quotations, licenses and vectors on small tables that the tests build."""

import numpy as np
from pyspark.sql import functions as F

from heatcast.llm.licenses import TEMPLATES, file_licenses, license_mentions
from heatcast.llm.quotations import link_quotations, split_quotes
from heatcast.llm.vector_search import nearest_vectors


def test_split_quotes_by_level():
    own, quoted = split_quotes("Ann wrote:\n> > old\n> new\n> lines\n\nMy answer\n> more")
    assert own == "My answer" and quoted == [(2, "old"), (1, "new\nlines"), (1, "more")]
    assert split_quotes(None) == ("", []) and split_quotes("a > b") == ("a > b", [])


def test_replies_follow_what_they_quote(spark):
    # A made-up exchange with two branches, a rewrapped quote and odd rows.
    rows = [(1, 0, "u", "How do I\nstart?"), (1, 1, "a", "> How do I start?\nPress the button."),
            (1, 2, "u", "> How do I\n> start?\nI also wonder."), (1, 3, "u", "> > how do i start?\n> Press  the button.\nWhich one?"),
            (1, 4, "a", "A new subject."), (1, 4, "a", "A new subject."), (1, 5, "u", "> unknown words\nHm."),
            (2, 0, "u", None), (None, 0, "u", "Lost"), (None, 1, "a", "> Lost\nFound"), (3, None, "u", "No turn")]
    df = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").withColumn("root", F.lit("x"))
    got = {(r.thread, r.turn): r for r in link_quotations(df).collect()}
    assert len(got) == 10
    assert [got[1, i].reply_to for i in range(6)] == [None, 0, 0, 1, None, None]
    assert [(got[1, i].root, got[1, i].depth, got[1, i].position) for i in range(4)] == [(0, 0, 0), (0, 1, 1), (0, 1, 2), (0, 2, 3)]
    assert got[1, 3].text == "Which one?" and got[2, 0].text == "" and got[None, 1].reply_to == 0 and got[3, None].root is None
    assert link_quotations(df.limit(0)).collect() == []


def test_long_chains_reach_their_first_message(spark):
    rows = [(1, i, "u", f"> message {i - 1}\nmessage {i}") for i in range(100)]
    got = link_quotations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).toPandas()
    assert (got.root == 0).all() and (got.depth == got.turn).all() and (got.position == got.turn).all()


def test_licenses_are_found_and_inherited(spark):
    mit, apache = TEMPLATES["MIT"], TEMPLATES["Apache-2.0"]
    files = [("a/LICENSE", mit[1]), ("a/x.py", "code"), ("a/b/y.py", "/* " + apache[1].replace("; ", ";\n") + " */\n\ncode"),
             ("a/b/c/z.py", None), ("a/b/c/LICENSE.txt", "\n".join(apache)), ("top.py", "licensed fun " * 5), ("d/e", ""), (None, mit[0]),
             ("a/x.py", "code"), ("f/long.txt", "word " * 50_000 + "\n" + mit[0])]
    df = spark.createDataFrame(files, "path string, text string").withColumn("license", F.lit(1))
    got = {r.path: (r.license, r.found_in) for r in file_licenses(df).collect()}
    assert got == {"a/LICENSE": ("MIT", "a/LICENSE"), "a/x.py": ("MIT", "a/LICENSE"), "a/b/y.py": ("Apache-2.0", "a/b/y.py"),
                   "a/b/c/z.py": ("Apache-2.0", "a/b/c/LICENSE.txt"), "a/b/c/LICENSE.txt": ("Apache-2.0", "a/b/c/LICENSE.txt"),
                   "top.py": (None, None), "d/e": (None, None), None: (None, None), "f/long.txt": ("MIT", "f/long.txt")}
    assert file_licenses(df).count() == len(files) and file_licenses(df.limit(0)).collect() == []


def test_nearest_vectors_against_all_products(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 16)) + 3 * rng.normal(size=(20, 16))[rng.integers(20, size=1500)]
    vectors[100:140] = vectors[99]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [1.0] * 15 + [float("nan")]), (5060, [1.0] * 15 + [None]), (5080, [1.0]), (None, [1.0] * 16)]
    df = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<double>").withColumn("rank", F.lit(0))
    got = nearest_vectors(df, F.col("vec_id") % 20 == 0, k=10, block_bytes=60 * 16 * 8).toPandas()
    assert sorted(set(got.query_id)) == list(range(0, 1500, 20)) and (got.groupby("query_id").size() == 10).all()
    hits = 0
    for query, found in got.sort_values("rank").groupby("query_id"):
        score = (vectors * vectors[query]).sum(axis=1)
        score[query] = -np.inf
        best = np.lexsort((np.arange(1500), -score))[:10]
        hits += len(set(best) & set(found.vec_id))
        assert np.allclose(found.score, score[found.vec_id], atol=1e-12) and (np.diff(found.score) <= 0).all()
    assert hits >= 0.95 * 750
    few = nearest_vectors(df.where("vec_id < 5"), F.col("vec_id") == 0, k=10).toPandas()
    assert sorted(few.vec_id) == [1, 2, 3, 4]
    assert nearest_vectors(df.limit(0), F.col("vec_id") == 0).collect() == []


def test_own_license_templates_without_the_usual_words(spark):
    notice = "Anyone may copy this work for any purpose."
    files = spark.createDataFrame([("a.py", f"# {notice}\nx = 1"), ("b.py", "x = 1"), ("c.py", None)], "path string, text string")
    found = license_mentions(files, templates={"Own": [notice]}).collect()
    assert [(r.path, r.license) for r in found] == [("a.py", "Own")]


def test_related_licenses_are_told_apart(spark):
    named = {
        "GPL-2.0": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                   "Public License as published by the Free Software Foundation; either version 2 of the License",
        "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007", "AGPL-3.0": "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3",
        "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 2.1, February 1999", "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
        "BSD-2-Clause": "BSD 2-Clause License\n\n" + TEMPLATES["BSD-2-Clause"][-1], "ISC": TEMPLATES["ISC"][-1],
        "BSD-3-Clause": "BSD 3-Clause License\n\n" + TEMPLATES["BSD-2-Clause"][-1],
        "Unlicense": "This is free and unencumbered software released into the public domain."}
    found = license_mentions(spark.createDataFrame(list(named.items()), "path string, text string"))
    assert {r.path: r.license for r in found.collect()} == {name: name for name in named}


def test_quoted_paragraph_with_lines_wrapped_anew(spark):
    # Made-up messages.
    turns = [(1, 0, "a", "Hello all,\n\nthe pump in the cellar\nhas stopped again.\n\nBye"),
             (1, 1, "b", "> the pump in\n> the cellar has stopped\n> again.\nI will look at it.")]
    linked = link_quotations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert {r.turn: r.reply_to for r in linked} == {0: None, 1: 0}


def test_bsd_licenses_without_titles_are_told_apart(spark):
    """License texts as they are usually wrapped."""
    two = ("Copyright (c) 2020, Somebody\n\nRedistribution and use in source and binary forms, with or without\nmodification, are "
           "permitted provided that the following conditions are met:\n\n1. Redistributions of source code must retain the above "
           "copyright notice, this\n   list of conditions and the following disclaimer.\n")
    three = two + ("\n3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or promote "
                   "products derived from\n   this software without specific prior written permission.\n")
    files = [("a/LICENSE", two), ("b/COPYING", three), *((f"{d}/{i}.c", None) for d in "ab" for i in range(40))]
    got = file_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    assert {(r.path[0], r.license) for r in got} == {("a", "BSD-2-Clause"), ("b", "BSD-3-Clause")} and len(got) == 82
