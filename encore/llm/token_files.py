"""Token ids of a corpus in compact files: length-limited canonical Huffman codes in independent blocks.

A written folder holds two Parquet tables. `codes` has the code length of every id in use, from which the canonical
codes follow. `blocks` has whole documents in ascending order of id: `part` numbers the files, `start` counts the ids before the block in
its file, `doc_ids` and `lengths` name the documents, `bits` is the code stream, and `checkpoints` holds the bit offset
of every STRIDE-th id in it. Any block can be decoded alone, and all stretches between checkpoints at the same time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.checkpoints import staged
from encore.functions import ship_package_to_workers
from encore.llm.packing import ByteBpe

#: Ids between checkpoints, ids from which a block is closed, and bits of the longest code of an ordinary vocabulary.
STRIDE, BLOCK_IDS, LONGEST = 256, 1 << 18, 18
BLOCKS = "start long, doc_ids array<long>, lengths array<int>, checkpoints array<int>, bits binary"


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Bits of each symbol's code: the shortest total for the given counts with no code over `longest` bits.

    Package-merge: at every level the cheapest pairs of the level below compete with single symbols. More symbols
    than `longest` bits can tell apart raise the limit.
    """
    order = np.argsort(counts, kind="stable")
    single = np.asarray(counts, np.int64)[order]
    n = len(single)
    if n < 2:
        return np.ones(n, np.int64)
    levels, merged = [], np.empty(0, np.int64)
    for _ in range(max(longest, (n - 1).bit_length())):
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([single, pairs])
        place = np.argsort(both, kind="stable")
        merged = both[place]
        levels.append(np.cumsum(place < n))
    bits, taken = np.zeros(n, np.int64), 2 * n - 2
    for singles in reversed(levels):
        if taken:
            used = singles[taken - 1]
            bits[order[:used]] += 1
            taken = 2 * (taken - used)
    return bits


class Code:
    """Canonical code for symbols with the given code lengths, in order of length, then symbol."""

    def __init__(self, symbols: np.ndarray, bits: np.ndarray):
        order = np.lexsort((symbols, bits))
        self.symbols, self.bits = np.asarray(symbols, np.int64)[order], np.asarray(bits, np.int64)[order]
        self.longest = int(self.bits.max(initial=1))
        room = 1 << (self.longest - self.bits)  # entries of the decoding table that begin with the code
        self.codes = (np.cumsum(room) - room) >> (self.longest - self.bits)
        self.of = np.zeros(int(self.symbols.max(initial=0)) + 1, np.int64)
        self.of[self.symbols] = np.arange(len(order))
        self.entry = np.repeat(np.arange(len(order)), room)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The code stream and its checkpoints."""
        which = self.of[ids]
        bits = self.bits[which]
        ends = np.cumsum(bits)
        begins = ends - bits
        # A code lies in at most two words of 32 bits. Codes do not overlap, so what they put into a word adds up.
        window = self.codes[which].astype(np.uint64) << (64 - bits - (begins & 31)).astype(np.uint64)
        word, size = begins >> 5, int(ends[-1] + 7) // 8
        out = np.bincount(word, window >> np.uint64(32), size // 4 + 2) + np.bincount(word + 1, window & np.uint64(0xFFFFFFFF), size // 4 + 2)
        return out.astype(">u4").tobytes()[:size], begins[::STRIDE]

    def decode(self, stream: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """`count` ids of a code stream, read from all checkpoints side by side."""
        buffer = np.frombuffer(stream + bytes(8), np.uint8)
        words = np.ndarray(len(buffer) - 7, ">u4", buffer, strides=(1,))  # the four bytes from every byte on
        at = np.array(checkpoints, np.int64)
        out = np.empty((STRIDE, len(at)), np.uint32)
        last = len(stream) * 8
        for i in range(min(STRIDE, count)):
            ahead = words[at >> 3].astype(np.int64) >> (32 - self.longest - (at & 7))
            found = self.entry[ahead & (1 << self.longest) - 1]
            out[i] = self.symbols[found]
            at = np.minimum(at + self.bits[found], last)
        return out.T.reshape(-1)[:count]


def _planes(ids: bytes) -> bytes:
    """All first bytes of the ids, then all second bytes and so on, which compresses well."""
    return np.frombuffer(ids, np.uint8).reshape(-1, 4).T.tobytes()


def _ids(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _tokenized(docs: DataFrame, vocabulary: str, end_id: int, doc_id: str, text: str) -> DataFrame:
    """(doc_id, ids, order): _planes() of each row's ids, and what orders rows of one doc_id."""
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = ByteBpe(vocabulary)
        for batch in batches:
            for i in range(0, len(batch), 500):
                some = batch.iloc[i : i + 500]
                yield pd.DataFrame({"doc_id": some["doc_id"], "ids": [_planes(bpe.ids(t or "") + end) for t in some["text"]]})

    named = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return named.mapInPandas(encode, "doc_id long, ids binary").withColumn("order", F.xxhash64("ids"))


def _counts(rows: DataFrame) -> DataFrame:
    """(id, count) of every id in use."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for i in range(0, len(batch), 100):
                own = np.bincount(np.concatenate([_ids(ids) for ids in batch["ids"][i : i + 100]]), minlength=len(total))
                own[: len(total)] += total
                total = own
        used = np.flatnonzero(total)
        yield pd.DataFrame({"id": used, "count": total[used]})

    return rows.select("ids").mapInPandas(count, "id long, count long").groupBy("id").agg(F.sum("count").alias("count"))


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int = 2, doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the token ids of every document, each followed by `end_id`, to a new folder `path`.

    `vocabulary` is a byte-level BPE file that all workers can read. Null and empty texts are `end_id` alone. Documents without an id come
    first, and repeated ids stay side by side. An empty table gives empty tables. Code lengths come from the counts of
    all ids, of which there are at most as many as the vocabulary has.
    """
    ship_package_to_workers()
    rows = staged(_tokenized(docs, vocabulary, end_id, doc_id, text), "token_ids", compression="zstd")
    counts = _counts(rows).toPandas().sort_values("id")  # as long as the vocabulary, at most
    symbols, bits = counts["id"].to_numpy("int64"), code_lengths(counts["count"].to_numpy("int64"))
    lengths = pd.DataFrame({"id": symbols, "bits": bits})
    docs.sparkSession.createDataFrame(lengths, "id long, bits long").coalesce(1).write.parquet(f"{path}/codes")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        code = Code(symbols, bits)
        doc_ids, held, size, start = [], [], 0, 0

        def block() -> pd.DataFrame:
            stream, checkpoints = code.encode(np.concatenate(held))
            named = [None if pd.isna(i) else int(i) for i in doc_ids]
            return pd.DataFrame([(start, named, [len(h) for h in held], checkpoints, stream)],
                                columns=["start", "doc_ids", "lengths", "checkpoints", "bits"])

        for batch in batches:
            for i, ids in zip(batch["doc_id"], batch["ids"]):
                doc_ids.append(i)
                held.append(_ids(ids))
                size += len(held[-1])
                if size >= BLOCK_IDS:
                    yield block()
                    doc_ids, held, size, start = [], [], 0, start + size
        if held:
            yield block()

    ordered = rows.repartitionByRange("doc_id", "order").sortWithinPartitions("doc_id", "order")
    blocks = ordered.select("doc_id", "ids").mapInPandas(encode, BLOCKS)
    blocks.withColumn("part", F.spark_partition_id()).write.parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, tokens) of every document in a folder of write_tokens().

    `start` counts the ids of all documents before it, and `tokens` are little-endian unsigned 32-bit ids.
    """
    ship_package_to_workers()
    lengths = spark.read.parquet(f"{path}/codes").toPandas()
    symbols, bits = lengths["id"].to_numpy("int64"), lengths["bits"].to_numpy("int64")
    blocks = spark.read.parquet(f"{path}/blocks")
    ids = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    sizes = blocks.groupBy("part").agg(F.sum(ids).alias("ids"))  # a row for each file
    before = F.sum("ids").over(Window.orderBy("part")) - F.col("ids")
    places = staged(sizes.select("part", before.alias("before")), "places")

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        code = Code(symbols, bits)
        for batch in batches:
            for start, doc_ids, sizes, checkpoints, stream in batch.itertuples(index=False):
                ends = np.cumsum(sizes, dtype=np.int64)
                tokens = code.decode(stream, checkpoints, int(ends[-1])).astype("<u4").tobytes()
                yield pd.DataFrame({
                    "doc_id": pd.array([None if pd.isna(i) else int(i) for i in doc_ids], "Int64"), "start": start + ends - sizes,
                    "n_tokens": sizes, "tokens": [tokens[4 * (e - n) : 4 * e] for e, n in zip(ends, sizes)]})

    placed = blocks.join(places, "part").select((F.col("before") + F.col("start")).alias("start"), "doc_ids", "lengths", "checkpoints", "bits")
    return placed.mapInPandas(decode, "doc_id long, start long, n_tokens long, tokens binary")
