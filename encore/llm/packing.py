"""Packing documents into token sequences of a fixed length, by harmonic classes."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import ship_package_to_workers

#: Tokens that a worker packs together. Each such window is packed on its own, which bounds memory.
WINDOW_TOKENS = 4_000_000
#: Pieces of text whose ids a worker remembers.
REMEMBERED = 400_000
#: How the vocabulary's texts are cut before merging: contractions, letters, numbers, other signs, white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPACES = re.compile(r"\s \s| {2}")
SCHEMA = ("doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long")


class ByteBpe:
    """Token ids of a byte-level BPE vocabulary file, as the tokenizers library gives them.

    Texts repeat most of their words, so each different word is encoded once and looked up later.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            told = json.load(file)
        special = {t["content"]: t["id"] for t in told["added_tokens"]}
        raw = {c: b for b, c in _byte_letters().items()}
        ranks = {bytes(raw[c] for c in word): i for word, i in told["model"]["vocab"].items() if word not in special}
        self.bpe = tiktoken.Encoding("bpe", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.special = {word: np.uint32(i).tobytes() for word, i in special.items()}
        self.split = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.known: dict[str, bytes] = {}

    def ids(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if self.split and self.split.search(text):
            return b"".join(self.special.get(part) or self.ids(part) for part in self.split.split(text) if part)
        if SPACES.search(text):
            return self._encode(text)
        # No token reaches over a single blank, so the text can be cut in front of each.
        first, *others = text.split(" ")
        known = self.known
        found = [known.get(word) or self._remember(word) for word in others]
        return self._encode(first) + b"".join(found)

    def _remember(self, word: str) -> bytes:
        ids = self._encode(" " + word)
        if len(self.known) < REMEMBERED and len(word) < 40:
            self.known[word] = ids
        return ids

    def _encode(self, text: str) -> bytes:
        return array("I", self.bpe.encode_ordinary(text)).tobytes()


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in the vocabulary file: itself where printable, else from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def pack(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 1, doc_id: str = "doc_id",
         text: str = "text") -> DataFrame:
    """Every document's tokens, cut into pieces that fill sequences of at most `capacity` tokens.

    A row is one piece: doc_id, start (tokens of its document before it), length, tokens (little-endian
    unsigned 32-bit ids), doc_tokens, sequence_id and offset (place in the sequence). Each document ends with
    `end_id`; a null or empty text is that id alone. Workers pack the rows they read without a shuffle.
    `vocabulary` is a byte-level BPE file that all workers can read. Repeated rows are packed each time.
    """
    ship_package_to_workers()
    end = np.uint32(end_id).tobytes()

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe, first = ByteBpe(vocabulary), TaskContext.get().partitionId() << 33
        ids: list = []
        tokens: list[bytes] = []
        size = 0
        for batch in batches:
            for i, t in zip(batch["doc_id"], batch["text"]):
                ids.append(i)
                tokens.append(bpe.ids(t or "") + end)
                size += len(tokens[-1]) // 4
                if size >= WINDOW_TOKENS:
                    first = yield from _rows(ids, tokens, first, capacity)
                    ids, tokens, size = [], [], 0
        if ids:
            yield from _rows(ids, tokens, first, capacity)

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInPandas(packed, SCHEMA)


def _rows(ids: list, tokens: list[bytes], first: int, capacity: int, step: int = 4000):
    """Yield the pieces of one window as frames; returns the next free sequence id."""
    lengths = np.array([len(t) // 4 for t in tokens])
    pieces = plan(lengths, capacity)
    for i in range(0, len(pieces), step):
        part = pieces.iloc[i : i + step]
        yield pd.DataFrame({
            "doc_id": pd.array([None if pd.isna(ids[d]) else int(ids[d]) for d in part["doc"]], dtype="Int64"),
            "start": part["start"].to_numpy(), "length": part["length"].to_numpy(),
            "tokens": [tokens[d][4 * s : 4 * (s + n)] for d, s, n in zip(part["doc"], part["start"], part["length"])],
            "doc_tokens": lengths[part["doc"]], "sequence_id": first + part["sequence"].to_numpy(),
            "offset": part["offset"].to_numpy()})
    return first + int(pieces["sequence"].max()) + 1


def plan(lengths: np.ndarray, capacity: int) -> pd.DataFrame:
    """Pieces (doc, start, length, sequence, offset) of documents of the given lengths, all at least 1.

    Full sequences are cut off long documents first. The rests fall into classes: class k holds those of
    which exactly k fit, more than capacity/(k+1) and at most capacity/k long, and each of its sequences
    gets k of them. The room that is left at their ends is filled with slices of some rests that are set
    aside for it, longest first, just enough of them. What then remains of these forms sequences of its own,
    the last ones as long as powers of two, which need no padding.
    """
    whole = lengths // capacity
    doc = np.repeat(np.arange(len(lengths)), whole)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(whole) - whole, whole)
    cut = pd.DataFrame({"doc": doc, "start": nth * capacity, "length": capacity, "sequence": np.arange(len(doc)), "offset": 0})
    used = len(doc)

    rest = lengths % capacity
    docs = np.flatnonzero(rest)
    docs = docs[np.argsort(-rest[docs], kind="stable")]
    sizes = rest[docs]
    # The fewest of the longest rests that can fill the room left by all others.
    low, high = 0, len(docs)
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if sizes[:middle].sum() >= _room(sizes[middle:], capacity).sum() else (middle + 1, high)
    filler, members = docs[:low], docs[low:]

    sequence, offset = _classes(sizes[low:], capacity)
    cut = pd.concat([cut, pd.DataFrame({"doc": members, "start": whole[members] * capacity, "length": rest[members],
                                        "sequence": used + sequence, "offset": offset})])
    room = _room(sizes[low:], capacity)
    left = int(rest[filler].sum() - room.sum())
    own = [capacity] * (left // capacity) + [1 << b for b in range(capacity.bit_length(), -1, -1) if left % capacity >> b & 1]
    slots = np.concatenate([room, np.array(own, dtype=np.int64)]).astype(np.int64)
    begin = np.concatenate([capacity - room, np.zeros(len(own), np.int64)])

    # Filler rests and slots are two divisions of the same stretch of tokens; pieces end where either does.
    rest_ends, slot_ends = np.cumsum(rest[filler]), np.cumsum(slots)
    ends = np.union1d(rest_ends, slot_ends)
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64) if len(ends) else ends
    f, s = np.searchsorted(rest_ends, starts, side="right"), np.searchsorted(slot_ends, starts, side="right")
    if len(ends):
        source = filler[f]
        cut = pd.concat([cut, pd.DataFrame({
            "doc": source, "start": whole[source] * capacity + starts - (rest_ends - rest[filler])[f],
            "length": ends - starts, "sequence": used + s, "offset": begin[s] + starts - (slot_ends - slots)[s]})])
    return cut.sort_values(["doc", "start"], kind="stable").astype("int64")


def _classes(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each rest, given longest first: k of class k to a sequence."""
    if not len(sizes):
        return sizes, sizes
    k = capacity // sizes
    index = np.arange(len(sizes))
    first = np.searchsorted(k, k)  # where the class begins
    opens = (index - first) % k == 0
    sequence = np.cumsum(opens) - 1
    before = np.cumsum(sizes) - sizes
    return sequence, before - before[opens][sequence]


def _room(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Free tokens at the end of each sequence of _classes()."""
    if not len(sizes):
        return np.zeros(0, np.int64)
    return capacity - np.bincount(_classes(sizes, capacity)[0], weights=sizes).astype(np.int64)
