"""Token files are exact round trips, and their codes as short as plain Huffman codes where the limit allows."""

import heapq
import os

import numpy as np
import pytest

from encore.checkpoints import shared_dir
from encore.llm import token_files
from encore.llm.token_files import Code, code_lengths, read_tokens, write_tokens


def _huffman_total(counts):
    heap, total = [int(c) for c in counts], 0
    heapq.heapify(heap)
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        total += both
        heapq.heappush(heap, both)
    return total


def test_code_lengths():
    rng = np.random.default_rng(5)
    for counts in (rng.integers(1, 9, 300), rng.zipf(1.5, 1000).clip(max=10**6), [1, 1], [1, 1, 2, 3, 5, 8, 13]):
        bits = code_lengths(np.array(counts), longest=30)
        assert (np.array(counts) * bits).sum() == _huffman_total(counts) and (0.5**bits).sum() == 1
    powers = 2 ** np.arange(20)
    assert code_lengths(powers, longest=30).max() == 19
    limited = code_lengths(powers, longest=6)
    assert limited.max() == 6 and (0.5**limited).sum() <= 1 and (np.diff(limited) <= 0).all()
    assert code_lengths(np.array([7])).tolist() == [1] and len(code_lengths(np.array([], int))) == 0
    assert code_lengths(np.ones(9, int), longest=2).max() == 4


@pytest.mark.parametrize("size", [1, 255, 256, 257, 5000])
def test_streams(size):
    rng = np.random.default_rng(size)
    ids = rng.zipf(1.3, size).clip(max=49_999)
    used, counts = np.unique(np.append(ids, np.arange(0, 50_000, 7)), return_counts=True)
    code = Code(used, code_lengths(counts))
    stream, checkpoints = code.encode(ids)
    assert (code.decode(stream, checkpoints, size) == ids).all() and len(checkpoints) == -(-size // token_files.STRIDE)
    only = Code(np.array([3]), np.array([1]))
    assert only.decode(*only.encode(np.full(size, 3)), size).tolist() == [3] * size


@pytest.mark.parametrize("block", [token_files.BLOCK_IDS, 10])
def test_files_give_back_all_documents(spark, monkeypatch, tmp_path, block):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "BLOCK_IDS", block)
    texts = ["one two three", None, "", "x²½ Ⅷ  two   blanks\n \nit's we'll", "<|endoftext|> in text", "日本語 \U0001f642!!", "long " * 5000]
    rows = [(i * 37 % 101 - 20, texts[i % 7], "x") for i in range(100)] + [(5, "a second text of this id", "y"), (5, "one two three", "y"), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    vocabulary, path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), str(tmp_path / "tokens")
    write_tokens(docs, path, vocabulary)
    got = read_tokens(spark, path).toPandas().sort_values("start")
    tokenizer = Tokenizer.from_file(vocabulary)
    want = sorted((-99 if i is None else i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]) for i, t, _ in rows)
    ids = got["doc_id"].fillna(-99).astype(int).tolist()
    assert ids == sorted(ids)
    assert sorted(zip(ids, (np.frombuffer(t, "<u4").tolist() for t in got["tokens"]))) == want
    assert (got["start"] == got["n_tokens"].cumsum() - got["n_tokens"]).all() and (got["n_tokens"] == got["tokens"].map(len) // 4).all()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = f"{shared_dir(spark)}/no-tokens"
    write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert read_tokens(spark, path).count() == 0
