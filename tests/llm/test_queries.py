"""The jobs over whole tables against brute force, and every pipeline stage, on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import re
import zlib

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from encore.llm import queries

SPACE = " \t\n\x0b\x0c\r"
SHARED = "A line that several of the documents share"
DOCS = "doc_id long, text string, lang string, source string, n_chars long, n_lines int, target string"


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def rows():
    words = lambda i: " ".join(f"w{(i * 7 + j * j) % 97}" for j in range(i % 60 + 1))
    texts = [(i, f"{words(i)}\n{SHARED if i % 3 else SHARED.upper() + '  '}\nline of {i} alone, which stays" + " snarg blorf" * (i % 5 == 0)) for i in range(200)]
    texts += [(300, None), (301, ""), (302, "\n\n"), (303, "one two"), (304, "x \u00bd \u65e5\u672c"), *[(310 + i, f"{words(59)} {words(58)} the same text") for i in range(5)]]
    return [(i, t, ["en", "de", None][i % 3], ["a", "b", "c", None][i % 4], len(t or ""), 7, "own") for i, t in texts]


@pytest.fixture(scope="module")
def root(spark, rows, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{root}/documents.parquet")
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(200)] + [(999, 1, 1), (0, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    rng = np.random.default_rng(6)
    vectors = [(i, rng.normal(size=8).tolist(), i % 5) for i in range(500)] + [(600, None, 1), (700, [float("nan")] * 8, 2), (800, [0.0] * 8, None)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{root}/embeddings.parquet")
    pages = [(i, f"http://{'www.' * (i % 2)}example.com/{['en', 'de'][i % 3 % 2]}/{i}?q", f"<nav>menu</nav><article><h1>T{i}</h1><p>a{i} &amp; b</p></article>") for i in range(40)]
    pages += [(50, None, None), (51, "ftp://A.NET/fr/x#y", "")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{root}/pages.parquet")
    return root


def test_repeated_lines(spark, root, rows):
    key = lambda line: _lower(line.strip(SPACE))
    held = {}
    for i, text, *_ in rows:
        for line in {key(x) for x in (text or "").split("\n")}:
            held.setdefault(line, set()).add(i)
    want = set()
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(held[key(x)]) < 3 or max(held[key(x)]) == i]
        want.add((i, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    got = queries.repeated_lines(spark, root)
    assert got.columns == ["doc_id", "n_lines", "n_dropped", "kept_sha256"] and set(map(tuple, got.collect())) == want


def test_fingerprints(spark, root, rows):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text or ""))
        found = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), seed=42) for i in range(max(1, len(words) - 2))] if words else []
        return sum((2 * sum(h >> b & 1 for h in found) > len(found)) << b for b in range(64))

    prints = {i: fingerprint(text) for i, text, *_ in rows}
    least = dict(zip(prints, prints))
    while True:
        near = {i: min(least[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
        if near == least:
            break
        least = near
    got = queries.simhash_groups(spark, root).select("doc_id", "fingerprint", "component_id").collect()
    assert {tuple(r) for r in got} == {(i, f"{prints[i]:016x}", least[i]) for i in prints} and len(got) == len(rows)


def test_stored_tokens_and_packed_sequences(spark, root, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(queries.vocabulary())
    ids = {i: tokenizer.encode(text or "", add_special_tokens=False).ids for i, text, *_ in rows}
    crc = lambda tokens: zlib.crc32(np.array(tokens, "<u4").tobytes())
    start, want = 0, set()
    for i in sorted(ids):
        want.add((i, start, len(ids[i]) + 1, crc([*ids[i], 2])))
        start += len(ids[i]) + 1
    assert set(map(tuple, queries.stored_tokens(spark, root).collect())) == want
    pieces = queries.packed_sequences(spark, root)
    assert pieces.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    for r in pieces.collect():
        assert r.ids_crc32 == crc([*ids[r.doc_id], 1][r.start : r.start + r.length]) and r.doc_tokens == len(ids[r.doc_id]) + 1


def test_vector_jobs(spark, root):
    table = {r.vec_id: (np.array(r.embedding, float), r.label) for r in spark.read.parquet(f"{root}/embeddings.parquet").where("vec_id < 500").collect()}
    ids = np.array(sorted(table))
    x = np.stack([table[i][0] for i in ids])
    v = np.floor(1024 * np.vstack([x, np.zeros(8)])).astype(int)
    every = np.append(ids, 800)
    want = set()
    for q in np.flatnonzero(every % 100 == 0):
        score = v @ v[q]
        want |= {(every[q], n + 1, every[j], score[j]) for n, j in enumerate([j for j in np.lexsort((every, -score)) if j != q][:10])}
    assert set(map(tuple, queries.similar_vectors(spark, root).collect())) == want
    near = queries.neighbour_vectors(spark, root).collect()
    assert all(r.score == pytest.approx(np.linalg.norm(table[r.query_id][0] - table[r.vec_id][0])) for r in near) and len(near) == 50

    v, labels = np.floor(256 * x).astype(int), np.array([(table[i][1] + (i % 7 == 0)) % 10 for i in ids])
    want = set()
    for a in range(0, 500, 50):
        score = v @ v[a]
        order = [j for j in np.lexsort((ids, -score)) if j != a]
        for p in [j for j in order if labels[j] == labels[a]][:5]:
            fits = [j for j in order if labels[j] != labels[a] and 50 * score[p] <= 100 * score[j] <= 95 * score[p]][:3]
            want |= {(a, p, n + 1, j, score[p], score[j]) for n, j in enumerate(fits)}
    got = queries.mined_negatives(spark, root)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"] and set(map(tuple, got.collect())) == want


def test_page_jobs(spark, root):
    texts = {r.page_id: (r.text, r.n_chars) for r in queries.page_texts(spark, root).collect()}
    assert texts == {i: (f"T{i} a{i} & b", len(f"T{i} a{i} & b")) for i in range(40)} | {50: ("", 0), 51: ("", 0)}
    verdicts = {r.page_id: tuple(r)[1:] for r in queries.url_verdicts(spark, root).collect()}
    for i in range(40):
        www, english = i % 2 == 1, i % 3 % 2 == 0
        rule = ("www.example.com/en/" if www else "example.com/en/") if english else "com/"
        path = f"/{'en' if english else 'de'}/{i}"
        assert verdicts[i] == ("www." * www + "example.com", path, rule, "block" if rule == "example.com/en/" else "allow")
    assert verdicts[50] == ("", "", None, "allow") and verdicts[51] == ("a.net", "/fr/x", "net/fr/", "block")


def test_scores_mix_and_audit(spark, root, rows):
    scores = queries.toxicity_scores(spark, root).collect()
    assert len(scores) == len(rows) and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in scores)
    assert all(r.predicted == (r.score >= 0.5) == (r.doc_id < 200 and r.doc_id % 5 == 0) for r in scores)
    mix = queries.source_mix(spark, root).collect()
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text, *_ in rows}
    assert {r.doc_id: r["size"] for r in mix} == size and all(r.taken <= 2 * r["size"] for r in mix)
    audit = queries.filter_interactions(spark, root)
    assert audit.count() == 3 * 600 and audit.where("step = 5").selectExpr("sum(kept + removed + redundant) > 0").first()[0]


def test_every_stage_keeps_the_columns(spark, root, rows):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    odd = docs.unionByName(docs.limit(2)).unionByName(spark.createDataFrame([(None,) * 7, (None, SHARED, "en", "a", 1, 7, "own")], DOCS))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        for table in (docs, odd):
            kept = stage(spark, table, root)
            assert kept.columns == docs.columns
            assert kept.where("n_lines != 7 or target != 'own'").isEmpty() and not kept.isEmpty(), name
        assert stage(spark, docs.limit(0), root).count() == 0
    assert corpus_pipeline.packing(spark, odd, root).selectExpr("count(distinct doc_id)").first()[0] == len(rows)
    ids = lambda table: {r.doc_id for r in table.collect()}
    assert ids(docs) - ids(corpus_pipeline.toxicity(spark, docs, root)) == set(range(0, 200, 5))
    assert {i for i in ids(corpus_pipeline.near_dedup(spark, docs, root)) if i >= 310} == {310}


def test_the_whole_pipeline(spark, root):
    assert corpus_pipeline.run(spark, root).selectExpr("max(offset + length) <= 2048").first()[0]
