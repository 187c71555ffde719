"""Licence notices in documents: a trained paragraph classifier, confirmed against notice texts."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.checkpoints import staged

#: Titles and public notices by licence family, as projects and pages usually word them.
NOTICES = {
    "mit": [
        "MIT License",
        "The MIT License (MIT)",
        "Released under the MIT License.",
        "Licensed under the MIT license. See the LICENSE file in the project root for details.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "apache-2.0": [
        "Apache License Version 2.0, January 2004",
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "lgpl": [
        "GNU Lesser General Public License Version 3, 29 June 2007",
        "GNU Lesser General Public License Version 2.1, February 1999",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "Licensed under the LGPL, version 2.1 or later.",
    ],
    "agpl": [
        "GNU Affero General Public License Version 3, 19 November 2007",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
        "Licensed under the AGPL, version 3 or later.",
    ],
    "isc": [
        "ISC License",
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ],
    "boost": [
        "Boost Software License - Version 1.0 - August 17th, 2003",
        "Distributed under the Boost Software License, Version 1.0.",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
    ],
    "unlicense": [
        "This is free and unencumbered software released into the public domain.",
    ],
    "epl": [
        "Eclipse Public License - v 2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    ],
    "cc0": [
        "CC0 1.0 Universal",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ],
    "gpl": [
        "GNU General Public License Version 3, 29 June 2007",
        "GNU General Public License Version 2, June 1991",
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "Licensed under the GPL, version 2 or later.",
    ],
    "bsd": [
        "BSD 3-Clause License",
        "BSD 2-Clause License",
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "mpl-2.0": [
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "cc-by": [
        "Creative Commons Attribution 4.0 International",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
        "Content is available under CC BY-SA 4.0.",
    ],
    "cc-by-nc": [
        "Creative Commons Attribution-NonCommercial 4.0 International",
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "all-rights-reserved": [
        "All rights reserved.",
        "Copyright 2024 the authors. All rights reserved.",
    ],
}
#: Documents whose paragraphs stand for the unknown class, and paragraphs taken from them, at most.
ORDINARY_DOCS, ORDINARY = 500, 2000
#: Share of ordinary lines with a telling word that may pass the classifier, and of a notice's words and word pairs to be found.
FALSE_ALARMS, CONFIRMED = 0.001, 0.75
FEATURES = 1 << 12
NO_WORD = r"[^\p{L}\p{N}]+"


def words_of(text: Column) -> Column:
    """Words in lower case, without the signs of comments and boxes around them."""
    return F.filter(F.split(F.lower(text), NO_WORD), lambda w: w != "")


def grams(text: Column) -> Column:
    """Words and pairs of neighbouring words, in lower case."""
    return F.transform(F.array(words_of(text)), with_pairs)[0]  # splits the text once


def with_pairs(words: Column) -> Column:
    pairs = F.zip_with(words, F.slice(words, 2, 1 << 30), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(words, F.filter(pairs, lambda p: p.isNotNull()))


def constant(value: list, schema: str) -> Column:
    """A nested list as one constant; built from single values, a plan with the notices in it takes seconds to make."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def shares(found: Column, notices: list[tuple[str, list[str], list[str]]]) -> Column:
    """For each notice text, the part of its words and pairs that is among `found`; 0 without any of its telling_words()."""
    told = constant([{"known": known, "telling": telling} for _, known, telling in notices],
                    "array<struct<known: array<string>, telling: array<string>>>")

    def of_all(found: Column) -> Column:
        return F.transform(told, lambda notice: F.when(F.exists(notice["telling"], lambda word: F.array_contains(found, word)), F.size(
            F.array_intersect(found, notice["known"])) / F.size(notice["known"])).otherwise(0.0))

    return F.transform(F.array(found), of_all)[0]  # finds the words and pairs once, not for each notice


def likeness(found: Column, notices: list[tuple[str, list[str], list[str]]]) -> Column:
    """Largest part of a notice text whose words and pairs are among `found`."""
    return F.array_max(shares(found, notices))


def length(known: list[str]) -> int:
    """Different words of a notice text."""
    return sum(" " not in g for g in known)


def together(words: Column, notices: list[tuple[str, list[str], list[str]]], family: Column) -> Column:
    """Largest part of a notice text of `family` that stands together in `words`: within a quarter more words than it has."""
    told = constant([{"family": f, "known": known, "reach": length(known) * 5 // 4 + 1} for f, known, _ in notices],
                    "array<struct<family: string, known: array<string>, reach: int>>")

    def among(words: Column) -> Column:
        def best(notice: Column) -> Column:
            begins = F.filter(F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1))), lambda i: F.array_contains(notice["known"], F.get(words, i - 1)))
            return F.array_max(F.transform(begins, lambda i: F.size(F.array_intersect(
                with_pairs(F.slice(words, i, notice["reach"])), notice["known"])) / F.size(notice["known"])))

        return F.array_max(F.transform(F.filter(told, lambda notice: notice["family"] == family), best))

    return F.transform(F.array(words), among)[0]  # splits the text once


def telling_words(known: list[str], common: Counter) -> list[str]:
    """Words of a notice text of which a paragraph must hold one to be confirmed, if possible those that other notices need as well.

    Without them, too few of the notice's words and pairs are left to confirm anything.
    """
    words = sorted((g for g in known if " " not in g), key=lambda w: (len(w) > 5, common[w], w))
    chosen, left = [], known
    while len(left) >= CONFIRMED * len(known):
        chosen.append(words.pop())
        left = [g for g in left if chosen[-1] not in g.split(" ")]
    return chosen


def _notice_grams(spark: SparkSession) -> list[tuple[str, list[str], list[str]]]:
    """Family, grams() and telling_words() of every notice text."""
    rows = F.array(*[F.struct(F.lit(f).alias("family"), F.lit(n).alias("notice")) for f, ns in NOTICES.items() for n in ns])
    told = spark.range(1).select(F.inline(rows)).select("family", F.array_distinct(grams(F.col("notice"))).alias("grams"))
    rows = told.collect()
    common = Counter(g for r in rows for g in r["grams"])
    return [(r["family"], r["grams"], telling_words(r["grams"], common)) for r in rows]


def scan_licences(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, paragraph, family, probability, likeness, notice) of each licence notice in whole texts.

    Paragraphs are lines, numbered from 1. A notice that is wrapped over several lines counts as one, at the last line
    from which it is still whole enough to be confirmed. A logistic regression over words and word pairs names the likeliest
    family; its threshold is set so that hardly any other line of all documents passes, and a notice text of that family
    must confirm the finding: `likeness` is the part of its words and word pairs that stands together there. Null and empty texts have
    no rows, documents without an id keep a null id, and repeated rows are scanned each time.
    """
    notices = _notice_grams(docs.sparkSession)
    likely = staged(_candidates(docs, doc_id, text, notices), "licence_lines")
    # The other documents show what is no notice; in these, any line could be a piece of one.
    holders = likely.select(F.col("doc_id").alias("__holder")).distinct()
    model, threshold = _train(docs.join(holders, F.col(doc_id) == F.col("__holder"), "left_anti"), doc_id, text, notices)
    judged = model.transform(_features(likely)).withColumn("odds", vector_to_array("probability"))
    best = F.col("prediction").cast("int")
    found = judged.where(best > 0).select(
        "doc_id", "paragraph", F.get(F.array(*map(F.lit, NOTICES)), best - 1).alias("family"),
        F.get("odds", best).alias("probability"), words_of(F.col("notice")).alias("words"), "notice")
    return found.where(F.col("probability") >= threshold).withColumn(
        "likeness", together(F.col("words"), notices, F.col("family"))).where(F.col("likeness") >= CONFIRMED).select(
        "doc_id", "paragraph", "family", "probability", "likeness", "notice")


def _candidates(docs: DataFrame, doc_id: str, text: str, notices: list) -> DataFrame:
    """(doc_id, paragraph, notice): lines that hold a notice text, alone or with the next ones of their paragraph."""
    telling = _telling(notices)
    most = max(length(known) for _, known, _ in notices) * 5 // 4 + 1  # words, and so lines with words, that any notice can reach over
    split = docs.select(F.col(doc_id).alias("doc_id"), F.split(text, "\n").alias("lines"), F.transform(
        F.split(F.lower(text), "\n"), telling).alias("telling")).where(F.exists("telling", lambda t: t))
    split = split.withColumn("squeezed", F.transform("lines", lambda line: F.array_join(F.slice(words_of(line), 1, most), " ")))

    def following(i: Column) -> Column:
        after = F.slice("squeezed", i + 2, most)
        blank = F.array_position(after, "")
        return F.when(blank > 0, F.slice(after, 1, (blank - 1).cast("int"))).otherwise(after)

    near = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: F.exists(
        F.slice("telling", i + 1, most + 1), lambda t: t) & (F.get("squeezed", i) != ""))
    rows = split.select("doc_id", F.explode(F.transform(near, lambda i: F.struct(
        (i + 1).cast("long").alias("paragraph"), F.get("lines", i).alias("line"), following(i).alias("next")))).alias("at"))
    rows = rows.select("doc_id", "at.*").withColumn("rest", F.array_join(F.slice(F.split(F.array_join("next", " "), " "), 1, most), " "))
    rows = rows.withColumn("whole", F.concat_ws("\n", "line", "rest")).where(telling(F.lower("whole")))
    rows = rows.withColumn("parts", shares(grams(F.col("whole")), notices)).where(F.array_max("parts") >= CONFIRMED)

    # Only few lines are left here. Of a wrapped notice, the shortest piece that confirms it is classified.
    begun = F.zip_with("parts", shares(grams(F.col("rest")), notices), lambda whole, later: (whole >= CONFIRMED) & (later < CONFIRMED))
    rows = rows.withColumn("alone", likeness(grams(F.col("line")), notices) >= CONFIRMED).withColumn("begun", begun)
    pieces = F.transform(F.sequence(F.lit(1), F.greatest(F.size("next"), F.lit(1))), lambda n: F.concat_ws("\n", "line", F.slice("next", 1, n)))

    def confirmed(piece: Column) -> Column:
        found = F.zip_with(shares(grams(piece), notices), "begun", lambda part, own: own & (part >= CONFIRMED))
        return F.exists(found, lambda f: f)

    return rows.where(F.col("alone") | F.exists("begun", lambda b: b)).select("doc_id", "paragraph", F.when(
        F.col("alone"), F.col("line")).otherwise(F.get(F.filter(pieces, confirmed), F.lit(0))).alias("notice"))


def _telling(notices: list):
    """A test whether a text in lower case holds any notice's telling_words()."""
    words = constant(sorted({word for *_, telling in notices for word in telling}), "array<string>")
    return lambda told: F.arrays_overlap(F.split(told, NO_WORD), words)


def _lines(docs: DataFrame, text: str) -> DataFrame:
    """(notice): every line that is not blank."""
    return docs.select(F.explode(F.split(text, "\n")).alias("notice")).where(F.trim("notice") != "")


def _features(lines: DataFrame) -> DataFrame:
    return _hashed(lines.withColumn("grams", grams(F.col("notice"))))


def _hashed(lines: DataFrame) -> DataFrame:
    return HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True).transform(lines)


def _train(docs: DataFrame, doc_id: str, text: str, notices: list) -> tuple[LogisticRegressionModel, float]:
    """The classifier (class 0: unknown) and the probability that a family needs, from documents without notices."""
    ids = docs.select(F.col(doc_id).alias("__id")).where("__id is not null").distinct()
    some = staged(ids.orderBy(F.xxhash64("__id"), "__id").limit(ORDINARY_DOCS), "ordinary_ids")
    lines = _lines(docs.join(some, F.col(doc_id) == F.col("__id"), "left_semi"), text)
    ordinary = lines.select("notice").distinct().withColumn("grams", grams(F.col("notice"))).where(likeness(F.col("grams"), notices) < CONFIRMED / 2)
    ordinary = staged(ordinary.select("notice").orderBy(F.xxhash64("notice"), "notice").limit(ORDINARY), "ordinary")
    # Each notice as it is, and with any one of its words missing.
    told_grams, notices = notices, F.array(*[F.struct(F.lit(i + 1.0).alias("label"), F.lit(n).alias("whole"))
                        for i, ns in enumerate(NOTICES.values()) for n in ns])
    words = F.split("whole", " ")
    short = F.transform(F.sequence(F.lit(1), F.size(words)), lambda i: F.concat_ws(
        " ", F.slice(words, 1, i - 1), F.slice(words, i + 1, F.size(words))))
    told = docs.sparkSession.range(1).select(F.inline(notices)).select(
        "label", F.explode(F.concat(F.array_repeat("whole", 10), short)).alias("notice"))
    blank = docs.sparkSession.range(10).select(F.lit(0.0).alias("label"), F.lit("").alias("notice"))
    rows = told.union(blank).union(ordinary.select(F.lit(0.0).alias("label"), "notice"))
    model = LogisticRegression(family="multinomial", regParam=0.001, elasticNetParam=0.5, maxIter=30).fit(
        staged(_features(rows).select("label", "features").coalesce(1), "licence_rows"))
    # The threshold heeds every line of all these documents that has a telling word.
    near = _lines(docs, text).where(_telling(told_grams)(F.lower("notice"))).withColumn("grams", grams(F.col("notice")))
    unknown = model.transform(_hashed(near.where(likeness(F.col("grams"), told_grams) < CONFIRMED / 2))).select(
        (1 - F.element_at(vector_to_array("probability"), 1)).alias("p"))
    passing = unknown.approxQuantile("p", [1 - FALSE_ALARMS], FALSE_ALARMS / 10)
    return model, max([0.5, *passing])
