"""Filter interactions against applying the filters one after another, on small made-up rows."""

import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from encore.llm import filter_audit


def _fails(rows, doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    copied = doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, *_ in rows)
    return {"A": len(words) < 5, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": copied}


@pytest.mark.parametrize("group", [filter_audit.GROUP_COPIES, 3])
def test_every_order(spark, monkeypatch, group):
    monkeypatch.setattr(filter_audit, "GROUP_COPIES", group)
    texts = ["one two three four five six", "one two", "a a a a b b b c", "LOUD words in HERE and more", "x | y # z of the end", "", None,
             "a\x0ba\x0ba A$", "Été été one two three four five"]
    rows = [(i, texts[i * i % 9], ["de", None, "en", ""][i % 4], "x") for i in range(60)]
    rows += [(None, texts[0], "en", "x"), (None, "own text that is here once only", "en", "x"), (7, texts[7], "de", "x"), (7, "another text", "de", "x")]
    rows += [(100 + i, "one text many times over and over", "fr", "x") for i in range(40)]
    labels = [(i, i % 3 == 0, i % 5 == 0) for i in range(0, 120, 2)] + [(7, True, None), (7, False, True), (None, True, True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, fails string")
    told = spark.createDataFrame(labels, "doc_id long, good boolean, toxic boolean")

    def audit(rows):
        return filter_audit.audit_filters(rows, filter_audit.text_failures(F.coalesce("text", F.lit("")), least_words=5), told, "lang")

    want = {}
    good, toxic = {i for i, g, _ in labels if g and i is not None}, {i for i, _, t in labels if t and i is not None}
    failed = [(i, lang or "", _fails(rows, i, t)) for i, t, lang, _ in rows]
    for part in {lang for _, lang, _ in failed}:
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = [(i, f) for i, lang, f in failed if lang == part]
            gone = []
            for step, name in enumerate(order, 1):
                out = [(i, f) for i, f in left if f[name]]
                left = [(i, f) for i, f in left if not f[name]]
                redundant = sum(f[name] for _, f in gone)
                gone += out
                unique = sum(f[name] and sum(f.values()) == 1 for _, f in left + gone)
                removed_by[name] += len(out)
                want[part, "".join(order), step] = [len(left), len(out), redundant, unique, sum(i in good for i, _ in out), sum(i in toxic for i, _ in out)]
        for (p, order, step), counts in want.items():
            if p == part:
                counts.append(removed_by[order[step - 1]])
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    got = audit(docs).collect()
    assert {(r.part, r.filter_order, r.step): [r[n] for n in names] for r in got} == want and len(got) == len(want) == 4 * 600
    assert audit(docs.limit(0)).count() == 0
