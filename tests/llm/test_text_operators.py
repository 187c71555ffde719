"""Text operators against brute force on small made-up rows, odd ones included."""

import os
import re
import time
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from encore.llm import packing, site_style, toxicity, url_rules
from encore.llm.licences import scan_licences
from encore.llm.line_runs import drop_repeated_lines
from encore.llm.mixing import mix_sources, word_count
from encore.llm.simhash import near_duplicates

DOCS = "doc_id long, text string, source string, n_lines int"
LONG = "A line that several documents share, Été"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, near copies, null and empty texts, a missing id, a repeated row."""
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(i, f"{base} end{i % 3}\n{LONG if i % 2 else '  ' + LONG.upper().replace('É', 'É')}\nown line number {i} of this text", "ab"[i % 2], i) for i in range(12)]
    rows += [(20, None, None, 1), (21, "", "a", None), (22, "\n\n", "a", 0), (None, LONG, "b", 1), (23, "one two", "c", 1), (23, "one two", "c", 1)]
    rows += [(30 + i, " ".join(f"{w}{i}" for w in "qrstuvw") * 3, "c", 0) for i in range(8)]
    return spark.createDataFrame(rows, DOCS)


def _lower(s):
    return re.sub("[A-Z]", lambda m: m[0].lower(), s)


def test_simhash_groups(docs):
    def fingerprint(t):
        w = re.findall(r"[^\x20\x09-\x0D]+", _lower(t or ""))
        grams = [" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        h = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    rows = [(r.doc_id, fingerprint(r.text)) for r in docs.collect()]
    label = list(range(len(rows)))
    for _ in rows:
        for i, (_, a) in enumerate(rows):
            for j, (_, b) in enumerate(rows):
                if (a ^ b).bit_count() <= 2:
                    label[i] = label[j] = min(label[i], label[j])
    least = defaultdict(lambda: None)
    for (i, _), k in zip(rows, label):
        least[k] = i if least[k] is None else least[k] if i is None else min(i, least[k])
    want = sorted(((i, f, least[k]) for (i, f), k in zip(rows, label)), key=str)
    got = [(r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in near_duplicates(docs).collect()]
    assert sorted(got, key=str) == want
    assert near_duplicates(docs.limit(0)).count() == 0


def test_repeated_lines(docs):
    rows, held = docs.collect(), defaultdict(set)
    key = lambda line: _lower(line.strip(" \t\n\x0b\x0c\r"))
    for r in rows:
        for line in (r.text or "").split("\n"):
            if len(key(line)) >= 20 and r.doc_id is not None:
                held[key(line)].add(r.doc_id)
    gone = {k: max(v) for k, v in held.items() if len(v) >= 3}
    want = []
    for r in rows:
        lines = (r.text or "").split("\n")
        kept = [x for x in lines if r.doc_id is None or gone.get(key(x), r.doc_id) == r.doc_id]
        want.append((r.doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    got = [(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and any(w[3] for w in want)
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_mix_reaches_targets(spark):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.lit("big")).when(
        F.col("id") % 7 > 0, F.lit("mid")).alias("source"), F.array_join(F.array_repeat(F.lit("w"), (F.col("id") % 9).cast("int")), " ").alias("text"))
    mixed = mix_sources(rows.withColumn("size", word_count(F.col("text"))))
    by = {r["source"]: r for r in mixed.groupBy("source").agg(
        F.first("target").alias("target"), F.first("source_size").alias("size"), F.sum(F.col("size") * F.col("copies")).alias("taken"),
        F.max("copies").alias("most")).collect()}
    total = 1.5 * sum(r["size"] for r in by.values())
    assert sum(r["target"] for r in by.values()) == pytest.approx(total)
    assert by[None]["target"] == 2 * by[None]["size"] and by["big"]["target"] == pytest.approx(3 * by["mid"]["target"])
    for r in by.values():
        assert r["taken"] == pytest.approx(r["target"], rel=0.01) and r["most"] <= 2
    assert mixed.exceptAll(mix_sources(rows.withColumn("size", word_count(F.col("text"))))).count() == 0


def test_packing_is_a_round_trip(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    odd = ["x²½ Ⅷ  two   blanks\n \nit's we'll", "<|endoftext|> in text", "日本語 \U0001f642!!", "long " * 5000]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(odd)], "doc_id long, text string"))
    pieces = packing.pack(rows.where("doc_id is not null").dropDuplicates(["doc_id"]), path).toPandas()
    tokenizer = Tokenizer.from_file(path)
    texts = {r.doc_id: r.text or "" for r in rows.collect()}
    for i, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["tokens"]), "<u4").tolist()
        assert ids == [*tokenizer.encode(texts[i], add_special_tokens=False).ids, 1] and set(own["doc_tokens"]) == {len(ids)}
    placed = pieces.sort_values(["sequence_id", "offset"])
    assert (placed["offset"] == placed.groupby("sequence_id")["length"].cumsum() - placed["length"]).all()
    sizes = placed.groupby("sequence_id")["length"].sum()
    assert sizes.max() <= 2048 and sum(2048 - n for n in sizes if n & (n - 1)) < 0.01 * sizes.sum()
    assert packing.pack(docs.limit(0), path).count() == 0


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<p>a<p>b &amp; c&nbsp;d", "a b & c d"),
    ("<nav><a>menu</a></nav><article><h1>T</h1><p>x <b>y</b>z<br><p>w</article><footer>f</footer>", "T x yz w"),
    ("<article><p>x</p><section class='comments'><p>hi</p></section></article><script>'</p>'</script>", "x"),
    ("<div class='ad'>buy</div>1 < 2<!-- no -->", "1 < 2"),
    ("<body class='single has-sidebar'><p>x</p><div class='sidebar'>y</div></body>", "x"),
    ("<div class='no-sidebar'><h1>T</h1><p>x</p><div class='related'>y</div></div><p>z</p>", "T x z"),
    ("<article class='post comments-open'><p>x</p><div id='comments'><article>y</article></div></article>", "x"),
    ("<main><h1>T</h1><div class='has-sidebar'><article>x</article></div></main>", "T x"),
    ("<div class='has-sidebar'><article>x</article><div class='comments'><article>y</article></div></div>", "x"),
])
def test_page_text(html, text):
    assert site_style.Page(html).main_text() == text


@pytest.mark.parametrize("piece", ["<a ", "<link ", "<div>", "<div>x", "<b>", "<b><p>", "<p class='", "<a '>'", "<a b=\"'>", "<!--", "</div", "<li class=a9>"])
def test_broken_pages_take_no_longer(piece):
    source = piece * (1_000_000 // len(piece))
    began = time.process_time()
    site_style.Page(source).main_text()
    assert url_rules.targets(source) == [] and time.process_time() - began < 6


def test_deep_pages_keep_their_text():
    source = "".join(f"<div><p>t{i}</p>" for i in range(300)) + "<b>" * 300 + "end"
    assert site_style.Page(source).main_text() == " ".join(f"t{i}" for i in range(300)) + " end"


def test_repeated_branches_are_cut(spark):
    # Made-up site: every page carries the same box, which no name gives away.
    page = "<div class='x'><p>Always the same words</p></div><div class='y'><p>Story {0} tells of {0}</p></div>"
    rows = [(i, "http://a.example/", page.format(i), i) for i in range(60)] + [(99, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, cut int")
    got = {r.page_id: r.text for r in site_style.main_text(pages, url_rules.host_of(F.col("url"))).collect()}
    assert got == {i: f"Story {i} tells of {i}" for i in range(60)} | {99: ""}


def test_copies_and_shared_headings_stay(spark):
    # Made-up sites: one shows each of its articles under 50 urls, the others mirror one article; all articles share a heading.
    page = "<div class='x'><p>Always the same words</p></div><article><h1>{0}</h1><h2>Summary</h2><p>Story {0}</p></article><p>{1}</p>"
    rows = [(i, "http://a.example/", page.format(i // 50, i)) for i in range(1000)]
    rows += [(1000 + i, f"http://m{i}.example/", f"<article class=m><div><p>One story</p></div></article><p>{i}</p>") for i in range(60)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    got = {r.page_id: r.text for r in site_style.main_text(pages, url_rules.host_of(F.col("url"))).collect()}
    assert got == {i: f"{i // 50} Summary Story {i // 50}" if i < 1000 else "One story" for i in range(1060)}


def test_url_rules(spark):
    rules = [url_rules.Rule("allow", "com", "/"), url_rules.Rule("block", "bad.com", "/x"), url_rules.Rule("block", "net", "/")]
    link = "<link rel='canonical' href='{}'>"
    rows = [(1, "http://A.bad.com/x?q", ""), (2, "http://bad.com/y", None), (3, "http://o.org/1", link.format("http://o.org/2")),
            (4, "http://o.org/2#z", ""), (5, "http://o.org/2", "<meta http-equiv=refresh content='0; url=https://z.net/'>"),
            (6, None, None), (7, "no scheme", ""), (8, "http://notbad.com", "")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules, url_rules.page_links(pages)).collect()}
    assert got == {1: ("bad.com/x", "block"), 2: ("com/", "allow"), 3: (None, "block"), 4: (None, "allow"), 5: (None, "block"),
                   6: (None, "allow"), 7: (None, "allow"), 8: (None, "allow")}


def test_links_are_resolved(spark):
    page = "http://o.org/a/b/page?x=1"
    targets = {"index.html": "http://o.org/a/b/index.html", "?id=3&amp;n=4": "http://o.org/a/b/page?id=3&n=4", "../c": "http://o.org/a/c",
               "/d?to=http://z.net/": "http://o.org/d?to=http://z.net/", "//z.net/e": "http://z.net/e",
               "http://z.net/?a=1&amp;b=2": "http://z.net/?a=1&b=2", "mailto:me": None, "http://[z/": "http://[z/", "//[z/": None}
    forms = ["<link rel=canonical href='{}'>", "<meta http-equiv='refresh' content='0; url={}'>"]
    pages = spark.createDataFrame([(page, form.format(t)) for t in targets for form in forms], "url string, html string")
    got = [r.other for r in url_rules.page_links(pages).collect()]
    assert sorted(got) == sorted(2 * [t for t in targets.values() if t])


@pytest.mark.parametrize("html, found", [
    ("<!-- <link rel=canonical href=/x> --><script>'<link rel=canonical href=/x>'</script>", []), ("<link rel=canonical href=/x><link rel=canonical href=/y>", ["/x"]),
    ("<meta http-equiv=refresh content='600; url=/x'>", []), ("<META content=\"0;URL='/x'\" http-equiv=Refresh>", ["/x"]), ("<link rel='canonical nofollow'>", []),
    ("<link rel=stylesheet href=/canonical>", []), ("<meta http-equiv=refresh content=5>", []),
])
def test_declared_links(html, found):
    assert url_rules.targets(html) == found


def test_licences_are_found(spark):
    rows = [(1, "Intro.\nReleased under the MIT License."), (2, "All rights reserved"), (3, None), (4, "We hold no rights here"),
            *[(10 + i, f"ordinary words about topic {i}\nand under another line {i}") for i in range(60)]]
    got = scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in got} == {(1, 2, "mit"), (2, 1, "all-rights-reserved")}


def test_wrapped_licences_are_found(spark):
    texts = {
        1: "MIT License\n\nCopyright (c) 2024 A. Body\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\n"
           "of this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction",
        2: "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
           "# the Free Software Foundation",
        3: "BSD 3-Clause License\n\nRedistribution and use in source and binary forms, with or without\n"
           "modification, are permitted provided that the following conditions are met:"}
    rows = [*texts.items(), *[(10 + i, f"ordinary words about topic {i}\nand under another line {i}") for i in range(60)]]
    got = scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in got) == [(1, 1, "mit"), (1, 5, "mit"), (2, 1, "gpl"), (3, 1, "bsd"), (3, 3, "bsd")]


def test_boxed_and_scattered_words(spark):
    box = lambda text: "".join(f" *   {line:<120}   *\n" for line in text)
    mit = ["Permission is hereby granted, free of charge,", "to any person obtaining", "a copy of this software", "and associated documentation", "files (the Software)"]
    texts = {
        1: "/" + "*" * 130 + "\n" + box(mit) + " " + "*" * 130 + "/",
        2: "All the people met. Some said all rights of way were reserved for walkers, and the old rights reserved a path.",
        3: "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\nLicense as published",
        4: "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that",
        5: "Distributed under the Boost Software License, Version 1.0.", 6: "x " * 20_000 + "all rights reserved " + "y " * 20_000}
    rows = [*texts.items(), *[(10 + i, f"ordinary words about topic {i}\nand a licence to say all the rights {i}") for i in range(60)]]
    got = scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in got) == [
        (1, 2, "mit"), (3, 1, "lgpl"), (4, 1, "isc"), (5, 1, "boost"), (6, 1, "all-rights-reserved")]
    assert scan_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_toxicity_on_held_out_texts(spark):
    # Made-up texts: every fifth one holds invented insults.
    words = ["snarg", "blorfing", "blorfed", "vutz"]
    text = lambda i: f"text {i} about thing {i % 17}" + (f" you {words[i % 4]} and {words[(i + 1) % 4]}" if i % 5 == 0 else "")
    docs = spark.createDataFrame([(i, text(i)) for i in range(800)] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    assert all((got[i] >= 0.5) == (i % 5 == 0) for i in range(600, 800)) and got[900] == got[901] < 0.5
    assert toxicity.fit(docs, labels.limit(0)).scores([None])[0] < 0.5


def test_toxicity_counts_clean_texts_of_all_batches(spark):
    # Made-up texts: every fifth one holds an invented insult, and every third one a harmless word.
    text = lambda i: f"text {i}" + " harmless" * (i % 3 == 0) + " snarg" * (i % 5 == 0)
    docs = spark.createDataFrame([(i, text(i)) for i in range(1500)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(1500)], "doc_id long, toxic int")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(size)
    try:
        spark.conf.set(size, "2")
        assert set(toxicity.fit(docs, labels).weights) == {"snarg", "snar*"}
    finally:
        spark.conf.set(size, usual)
