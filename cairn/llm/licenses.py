"""Licence notices in texts, by a trained classifier whose findings a template must confirm.

A sparse logistic regression over words and word pairs names the licence family of a
paragraph, or ``unknown``.  It is trained on the notices below, against sentences that
use the same words in other senses and lines of the corpus: those that hold a notice's
words but resemble no notice come first, as they are what the classifier must judge.  A
family counts only above a probability that hardly any held-out unknown line reaches,
and only if the paragraph repeats enough of one of the family's templates.

Everything is DataFrame operations and Spark's own machine learning.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Notices as projects and pages print them, by family.
NOTICES = {
    "mit": (
        "Released under the MIT License.",
        "This project is MIT licensed.",
        "Licensed under the MIT license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the License. You may obtain a copy of the Apache License",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "Released under the GPL license, version 2 or later",
    ),
    "lgpl": ("Licensed under the GNU Lesser General Public License, version 2.1.", "Released under the LGPL license"),
    "agpl": ("Licensed under the GNU Affero General Public License, version 3.", "Released under the AGPL license"),
    "bsd": (
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ),
    "isc": (
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "epl": (
        "Licensed under the Eclipse Public License, version 2.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    ),
    "boost": ("Distributed under the Boost Software License, Version 1.0.",),
    "zlib": (
        "Released under the zlib License.",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.",
    ),
    "mpl": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "cc-by-sa": ("Licensed under CC BY-SA 4.0.", "Text is available under the Creative Commons Attribution-ShareAlike License"),
    "cc-by": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    "public-domain": ("This work is dedicated to the public domain under the CC0 license.", "Released into the public domain under the Unlicense"),
    "all-rights-reserved": ("All rights reserved.", "Copyright by the authors. All rights reserved."),
}
#: Names of the families in SPDX tags.
SPDX_NAMES = {
    "mit": ("MIT",),
    "apache": ("Apache-2.0",),
    "gpl": ("GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later"),
    "lgpl": ("LGPL-2.1", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later"),
    "agpl": ("AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later"),
    "bsd": ("BSD-2-Clause", "BSD-3-Clause"),
    "isc": ("ISC",),
    "epl": ("EPL-1.0", "EPL-2.0"),
    "boost": ("BSL-1.0",),
    "zlib": ("Zlib",),
    "mpl": ("MPL-2.0",),
    "cc-by-nc": ("CC-BY-NC-4.0",),
    "cc-by-sa": ("CC-BY-SA-4.0",),
    "cc-by": ("CC-BY-4.0",),
    "public-domain": ("CC0-1.0", "Unlicense"),
}
TEMPLATES = {family: texts + tuple(f"SPDX-License-Identifier: {name}" for name in SPDX_NAMES.get(family, ())) for family, texts in NOTICES.items()}
#: The same words in other senses.
OTHER_SENSES = (
    "He lost his driving license after the accident.",
    "The restaurant was licensed to serve wine until midnight.",
    "Their license to fish in the lake runs out in May.",
    "The general public was not permitted to enter the building.",
    "She studied physics at MIT before she moved to Berlin.",
    "The Apache people lived in the south west.",
    "Patients have rights, and all of them must be told.",
    "The table was reserved for all of us.",
    "A free copy of the paper was left at the door, version two of the plan.",
    "The public library opened a new building for modern art.",
    "You may use this room under the terms of the house.",
    "Poets take license with the truth, and so do painters.",
)
#: Share of a template that a notice repeats at least.
LEAST_OVERLAP = 0.6
FEATURES = 1 << 12
#: Documents whose lines the classifier may learn as unknown, and lines that it learns, at most.
CORPUS_SAMPLE = 2000
#: Share of a template from which a line of the corpus may be a part of a notice, so isn't learnt as unknown.
_RESEMBLES = 0.3


def cues(least_overlap: float) -> list[str]:
    """Words of which each text has one that repeats ``least_overlap`` of a template.

    Long words of a template are taken until the rest of its terms is too small a share.
    """
    found = set()
    for template in (text for texts in TEMPLATES.values() for text in texts):
        words = [word for word in re.split(r"[^a-z0-9.-]+|[.](?!\d)", template.lower()) if word]
        terms = {(word,) for word in words} | set(zip(words, words[1:]))
        left = [term for term in terms if found.isdisjoint(term)]
        for word in sorted(set(words), key=lambda word: (-len(word), word)):
            if len(left) < least_overlap * len(terms):
                break
            found.add(word)
            left = [term for term in left if word not in term]
    return sorted(found)


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.-]+|[.](?!\d)"), lambda word: word != "")


def _with_terms(df: DataFrame, text: str) -> DataFrame:
    """Add ``terms``, the words and pairs of neighbouring words of a column."""
    df = df.select("*", F.explode(F.array(_words(F.col(text)))).alias("words"))
    pairs = F.zip_with(F.slice("words", F.lit(1), F.greatest(F.size("words") - 1, F.lit(0))), F.slice("words", 2, 2**31 - 1), lambda a, b: F.concat_ws(" ", a, b))
    return df.withColumn("terms", F.concat("words", pairs)).drop("words")


def _features(df: DataFrame) -> DataFrame:
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="terms", outputCol="features").transform(df)


def _templates(spark: SparkSession) -> DataFrame:
    rows = [(family, text) for family, texts in TEMPLATES.items() for text in texts]
    return _with_terms(spark.createDataFrame(rows, "family string, template string"), "template")


def _unknown_lines(docs: DataFrame) -> DataFrame:
    """``text`` of different corpus lines that resemble no notice, those with a cue first."""
    ids = docs.where("doc_id IS NOT NULL").select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(CORPUS_SAMPLE)
    lines = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select(F.posexplode(F.split("text", "\n")).alias("at", "text"))
    cue = _has_cue(F.col("text"))
    lines = lines.where(cue | (F.col("at") == 0)).select("text").distinct().orderBy(~cue, F.xxhash64("text")).limit(CORPUS_SAMPLE)
    size = F.size(F.array_distinct("terms")).alias("size")
    parts = _templates(docs.sparkSession).select("template", size, F.explode(F.array_distinct("terms")).alias("term"))
    terms = _with_terms(lines, "text").select("text", F.explode(F.array_distinct("terms")).alias("term"))
    shared = terms.join(F.broadcast(parts), "term").groupBy("text", "template", "size").count()
    return lines.join(shared.where(F.col("count") >= _RESEMBLES * F.col("size")), "text", "left_anti")


def train(docs: DataFrame) -> tuple[LogisticRegressionModel, list[str], float]:
    """The classifier, its families by label, and the least probability that counts.

    Trains on the notices and at most ``CORPUS_SAMPLE`` lines of ``docs``.  A third of
    the unknown lines is held out; one in a hundred of them may reach the least probability.
    """
    spark = docs.sparkSession
    families = ["unknown", *TEMPLATES]
    notices = spark.createDataFrame([(float(i), text) for i, family in enumerate(families[1:], 1) for text in TEMPLATES[family]], "label double, text string")
    framed = [F.col("text"), *[F.concat(F.lit(before), F.col("text"), F.lit(after)) for before, after in (("This file is ", " See the file for details."), ("The code and its documentation: ", ""), ("", " For more, ask the authors."))]]
    notices = notices.select("label", F.explode(F.array(*framed)).alias("text"))
    senses = spark.createDataFrame([(text,) for text in OTHER_SENSES for _ in range(5)], "text string")
    others = _unknown_lines(docs).unionByName(senses).select(F.lit(0.0).alias("label"), "text")
    rows = _features(_with_terms(notices.unionByName(others), "text")).withColumn("held_out", (F.col("label") == 0) & (F.pmod(F.xxhash64("text"), F.lit(3)) == 0)).coalesce(1).cache()
    model = LogisticRegression(family="multinomial", regParam=0.001, elasticNetParam=0.1, maxIter=60).fit(rows.where("NOT held_out"))
    highest = F.array_max(F.slice(vector_to_array("probability"), 2, len(families)))
    reached = model.transform(rows.where("held_out")).agg(F.percentile(highest, F.lit(0.99))).first()[0]
    rows.unpersist()
    return model, families, max(0.5, reached or 0.0)


def _has_cue(text: Column, least_overlap: float = LEAST_OVERLAP) -> Column:
    lower, found = F.lower(text), F.lit(False)
    for cue in cues(least_overlap):
        found = found | F.contains(lower, F.lit(cue))
    return found


def _paragraphs(docs: DataFrame) -> DataFrame:
    """``start``, the first line's number, and ``lines`` of each run of lines without a blank one."""
    lines = docs.select("doc_id", F.explode(F.array(F.split("text", "\n"))).alias("all"))
    solid = lambda i: F.coalesce(F.get("all", i).rlike(r"\S"), F.lit(False))
    numbers = F.sequence(F.lit(0), F.size("all") - 1)
    firsts = F.filter(numbers, lambda i: solid(i) & ~solid(i - 1))
    lasts = F.filter(numbers, lambda i: solid(i) & ~solid(i + 1))
    runs = F.zip_with(firsts, lasts, lambda a, b: F.struct(a.alias("start"), F.slice("all", a + 1, b - a + 1).alias("lines")))
    return lines.select("doc_id", F.inline(runs))


def find_licenses(docs: DataFrame, least_overlap: float = LEAST_OVERLAP) -> DataFrame:
    """Licence notices in ``docs`` (doc_id, text), a row for each one.

    A notice is a line, or lines up to a blank one that hold it only together.  Returns
    doc_id, paragraph (the number of its first line, from 0), family, probability and
    overlap: the share of a template's words and word pairs that it repeats, for the
    family's nearest template.
    """
    model, families, least = train(docs)
    has_cue = lambda text: _has_cue(text, least_overlap)
    paragraphs = _paragraphs(docs.where(has_cue(F.col("text")))).where(has_cue(F.concat_ws(" ", "lines")))
    joined = F.when(F.size("lines") > 1, F.array(F.concat_ws(" ", "lines"))).otherwise(F.array().cast("array<string>"))
    lines = paragraphs.select("doc_id", "start", F.xxhash64("lines").alias("run"), F.size("lines").alias("n_lines"), F.posexplode(F.concat("lines", joined)).alias("at", "line"))
    scored = model.transform(_features(_with_terms(lines.where(has_cue(F.col("line"))), "line")))
    family = F.element_at(F.array(*map(F.lit, families)), F.col("prediction").cast("int") + 1)
    scored = scored.select("doc_id", "start", "run", "n_lines", "at", "terms", family.alias("family"), F.array_max(vector_to_array("probability")).alias("probability"))
    templates = _templates(docs.sparkSession).groupBy("family").agg(F.collect_list("terms").alias("templates"))
    likely = scored.where((F.col("family") != "unknown") & (F.col("probability") > least)).join(F.broadcast(templates), "family")
    overlap = F.array_max(F.transform("templates", lambda t: F.size(F.array_intersect("terms", t)) / F.size(F.array_distinct(t))))
    found = likely.withColumn("overlap", overlap).where(F.col("overlap") >= least_overlap)
    alone = F.col("at") < F.col("n_lines")
    known = F.max(alone).over(Window.partitionBy("doc_id", "start", "run", "family"))
    nearest = F.max(F.when(alone, F.col("overlap"))).over(Window.partitionBy("doc_id", "start", "run"))
    found = found.withColumns({"known": known, "nearest": F.coalesce(nearest, F.lit(0.0))})
    found = found.where(alone | (~F.col("known") & (F.col("overlap") >= F.col("nearest"))))
    return found.select("doc_id", (F.col("start") + F.when(alone, F.col("at")).otherwise(0)).alias("paragraph"), "family", "probability", "overlap")
