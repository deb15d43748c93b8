"""Finding the license of every file of a source tree, with built-in functions only.

Passages of a file are compared with license templates by the cosine of their
TF-IDF weights.  Files that name no license inherit the one of the nearest
directory above them that holds a license file.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BSD_CONDITIONS = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
                   "the following conditions are met")

#: License identifiers with the notices and opening words that announce them.
TEMPLATES = {
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version.",
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ],
    "BSD-2-Clause": [
        "Released under the BSD 2-Clause License.",
        "BSD 2-Clause License",
        _BSD_CONDITIONS,
    ],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License.",
        "BSD 3-Clause License",
        _BSD_CONDITIONS,
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation; either version 2 of the License, or (at your option) any "
        "later version.",
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    ],
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL-2.1": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
        "as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any "
        "later version.",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version.",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    ],
    "MIT": [
        "Released under the MIT License.",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
        'documentation files (the "Software"), to deal in the Software without restriction',
        "The MIT License (MIT)",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla Public License Version 2.0",
    ],
    "Unlicense": [
        "Released under the Unlicense.",
        "This is free and unencumbered software released into the public domain.",
    ],
}

#: Words of which every template above holds one; passages without any are not compared with them.
_ANNOUNCES = r"(?i)licen[cs]|redistribut|permission is hereby|hereby\s+granted|unencumbered|endorse\s+or\s+promote"
#: Parts into which the files of a directory are dealt, so that a large one doesn't land in one task.
_PARTS = 16
_LICENSE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.\-_][^/]*)?$"
_SEPARATORS = r"[^a-z0-9.]+|\.(?![0-9])"


def _weights(templates: dict[str, list[str]]) -> tuple[list[tuple[str, str, float]], dict[str, float], float]:
    """Unit TF-IDF weights of each template's terms, the rarity of each term, and that of unknown terms."""
    texts = [(name, Counter(t for t in re.split(_SEPARATORS, text.lower()) if t))
             for name, texts in templates.items() for text in texts]
    seen = Counter(term for _, terms in texts for term in terms)
    rarity = {term: math.log((1 + len(texts)) / (1 + n)) + 1 for term, n in seen.items()}
    rows = []
    for i, (name, terms) in enumerate(texts):
        length = math.hypot(*(n * rarity[t] for t, n in terms.items()))
        rows += [(f"{name}#{i}", term, n * rarity[term] / length) for term, n in terms.items()]
    return rows, rarity, math.log(1 + len(texts)) + 1


def license_mentions(files: DataFrame, path_col: str = "path", text_col: str = "text", least: float = 0.6,
                     templates: dict[str, list[str]] | None = None) -> DataFrame:
    """The best license of each file that names one: ``path``, ``license``, ``similarity``.

    Lines and paragraphs of the whole text are passages of their own.  Of
    equally similar licenses, the one whose templates are more similar in all
    wins, as some licenses share passages; then the first in the alphabet.
    """
    spark: SparkSession = files.sparkSession
    templates = templates or TEMPLATES
    weights, rarity, unknown = _weights(templates)
    announced = all(re.search(_ANNOUNCES, text) for texts in templates.values() for text in texts)
    may_name = lambda column: F.col(column).rlike(_ANNOUNCES) if announced else F.col(column).isNotNull()
    by_term = spark.createDataFrame(weights, "template string, term string, weight double")
    rarities = spark.createDataFrame(list(rarity.items()), "term string, rarity double")

    text = F.regexp_replace(F.col(text_col), r"\r", "")
    passages = F.array_distinct(F.concat(F.split(text, r"\n"), F.split(text, r"\n[ \t]*\n")))
    terms = F.filter(F.split(F.lower(F.col("passage")), _SEPARATORS), lambda t: t != "")
    found = (files.where(may_name(text_col))
             .select(F.struct(F.col(path_col).alias("path")).alias("file"), F.explode(passages).alias("passage"))
             .where(may_name("passage"))
             .select("file", F.xxhash64("passage").alias("passage"), F.explode(terms).alias("term"))
             .groupBy("file", "passage", "term").count()
             .join(F.broadcast(rarities), "term", "left")  # as many rows as the templates have terms
             .withColumn("weight", F.col("count") * F.coalesce("rarity", F.lit(unknown))))
    lengths = found.groupBy("file", "passage").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    products = (found.join(F.broadcast(by_term.withColumnRenamed("weight", "other")), "term")
                .groupBy("file", "passage", "template").agg(F.sum(F.col("weight") * F.col("other")).alias("product")))
    similar = (products.join(lengths, ["file", "passage"])
               .select("file", "template", F.substring_index("template", "#", 1).alias("license"),
                       F.round(F.col("product") / F.col("length"), 9).alias("similarity"))
               .where(F.col("similarity") >= least)
               .groupBy("file", "license", "template").agg(F.max("similarity").alias("similarity"))
               .groupBy("file", "license").agg(F.max("similarity").alias("similarity"), F.round(F.sum("similarity"), 6).alias("in_all")))
    order = F.struct((-F.col("similarity")).alias("order"), (-F.col("in_all")).alias("in_all"), "license")
    return (similar.groupBy("file").agg(F.min(order).alias("best"))
            .select(F.col("file.path").alias("path"), F.col("best.license").alias("license"),
                    (-F.col("best.order")).alias("similarity")))


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def _above(directory: Column) -> Column:
    """The directory and all directories above it, the top ("") included."""
    parts = F.when(directory == "", F.array().cast("array<string>")).otherwise(F.split(directory, "/"))
    return F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))


def file_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text", least: float = 0.6,
                  templates: dict[str, list[str]] | None = None) -> DataFrame:
    """``path``, ``license``, ``similarity`` and ``found_in`` of every row of ``files``.

    ``found_in`` is the file that names the license: the file itself, or the
    license file (LICENSE, COPYING, ...) in the nearest directory above.  A
    directory with several license files passes on the one most similar to its
    template.  Where nothing is found, the three columns are null.  Null paths
    and texts are kept and find nothing; rows that share a path share its
    license; other columns are left out.
    """
    rows = files.select(F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    own = license_mentions(rows.where(F.col("path").isNotNull()), least=least, templates=templates)
    name = F.substring_index("path", "/", -1)
    holders = (own.where(name.rlike(_LICENSE_FILE)).groupBy(_directory(F.col("path")).alias("above"))
               .agg(F.min(F.struct((-F.col("similarity")).alias("order"), "license", "path")).alias("held")))
    directories = rows.where(F.col("path").isNotNull()).select(_directory(F.col("path")).alias("directory")).distinct()
    passed_on = (directories.select("directory", F.explode(_above(F.col("directory"))).alias("above"))
                 .join(holders, "above").groupBy("directory")
                 .agg(F.max_by("held", F.length("above")).alias("held"))
                 .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1)))))
    part = F.pmod(F.xxhash64("path"), F.lit(_PARTS)).cast("int").alias("part")
    return (rows.select("path", _directory(F.col("path")).alias("directory"), part)
            .join(own, "path", "left").join(passed_on, ["directory", "part"], "left")
            .select("path", F.coalesce("license", "held.license").alias("license"),
                    F.coalesce(F.col("similarity"), -F.col("held.order")).alias("similarity"),
                    F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("held.path")).alias("found_in")))
