"""Near-duplicate groups by SimHash, with links found through a generalised pigeonhole.

A 64-bit fingerprint is cut into parts. Two fingerprints that differ in at most D bits must be
within a part's own threshold on at least one part, provided the thresholds plus one add up to
D + 1. Correlated bits go into one part, so that the others stay selective, and a small dynamic
program gives each part the threshold that keeps the estimated number of candidates low.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations, repeat
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.checkpoints import staged
from encore.functions import ship_package_to_workers
from encore.operators.components import connected_components

BITS = 64
HASH_SEED = 42
#: Fingerprints a bucket may hold for its members to be compared pair by pair; fuller buckets
#: link their members through shared neighbour values instead, which is exact at any size.
PAIRWISE_BUCKET = 64
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text as a signed 64-bit integer; 0 when it holds no word.

    Words are runs of anything but ASCII white space, with A-Z in lower case. Every shingle of
    `shingle` words counts as often as it occurs; a shorter text is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if n > 1 else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(HASH_SEED)), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, _HASHES_AT_ONCE):
        part = hashes[i : i + _HASHES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint", shingle: int = 3) -> DataFrame:
    """`docs` with a column `name`: the fingerprint of each whole text."""
    ship_package_to_workers()

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn(name, fingerprints(F.col(text)))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of `docs`.

    Documents are linked when their fingerprints differ in at most `max_bits` bits, and
    component_id is the smallest id reachable over links. Null and wordless texts share
    fingerprint 0 and so one component. Rows without an id take part in links, but a component
    of such rows alone has a null component_id. Repeated rows stay repeated.
    """
    marked = staged(with_fingerprint(docs.select(F.col(doc_id).alias("doc_id"), text), text, shingle=shingle)
                    .select("doc_id", "fingerprint"), "fingerprints")
    classes = staged(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "classes")
    groups = connected_components(links(classes.select("fingerprint"), max_bits))
    linked = classes.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    linked = staged(linked, "linked")
    least = staged(linked.groupBy("component").agg(F.min("first_id").alias("component_id")), "least")
    named = staged(linked.join(least, "component").select("fingerprint", "component_id"), "components")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """(a, b): links that connect all distinct `fingerprint` values within `max_bits` bits of each other.

    Every returned pair is within the distance (or, from a full bucket, within it of a value
    next to both), and following the links reaches every fingerprint that true pairs reach.
    """
    parts = choose_parts(prints, max_bits)
    home = _keys(prints, [(mask, 0) for mask, limit in parts if limit >= 0])
    probe = _keys(prints, [(mask, limit) for mask, limit in parts if limit >= 0])
    full = staged(home.groupBy("part", "key").count().where(F.col("count") > PAIRWISE_BUCKET)
                  .select("part", "key"), "full")
    ordinary = home.join(full, ["part", "key"], "left_anti").withColumnRenamed("fingerprint", "a")
    # Each fingerprint of a pair probes the other's own key, so one order of the two is enough.
    pairs = ordinary.join(probe.withColumnRenamed("fingerprint", "b"), ["part", "key"]).where(
        F.expr(f"a < b and bit_count(a ^ b) <= {int(max_bits)}")).select("a", "b")
    crowded = probe.join(full, ["part", "key"], "left_semi").select("fingerprint").distinct()
    return pairs.distinct().union(_links_by_neighbour(crowded, max_bits))


def _links_by_neighbour(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links without comparing pairs: values within D bits share a value halfway between them.

    Each fingerprint names all values within half the distance; those naming the same value are
    linked to the smallest of them. One value has few possible neighbours, so no group is large.
    For an odd distance one side reaches one bit further, which the check below makes exact.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2
    reach = _keys(prints, [(-1, far)]).select(F.col("key").alias("middle"), "fingerprint")
    if near == far:
        group = reach.groupBy("middle").agg(F.sort_array(F.collect_set("fingerprint")).alias("all"))
        return group.where("size(all) > 1").select(
            F.col("all")[0].alias("a"), F.explode(F.slice("all", 2, comb_sum(far))).alias("b")).distinct()
    short = _keys(prints, [(-1, near)]).select(F.col("key").alias("middle"), F.col("fingerprint").alias("a"))
    return short.join(reach.withColumnRenamed("fingerprint", "b"), "middle").where("a != b").select("a", "b").distinct()


def comb_sum(limit: int, width: int = BITS) -> int:
    """Number of values within `limit` bits of one value."""
    return sum(comb(width, k) for k in range(limit + 1))


def _keys(prints: DataFrame, parts: list[tuple[int, int]]) -> DataFrame:
    """(part, key, fingerprint): each part's bits, and all values within its threshold of them."""
    def keys(number: int, mask: int, limit: int) -> Column:
        part = F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long"))
        return F.transform(F.lit(list(_flips(mask, limit))).cast("array<long>"),
                           lambda flip: F.struct(F.lit(number).alias("part"), part.bitwiseXOR(flip).alias("key")))

    entries = [keys(number, mask, limit) for number, (mask, limit) in enumerate(parts)]
    return prints.select("fingerprint", F.inline(F.concat(*entries))).select("part", "key", "fingerprint")


@cache
def _flips(mask: int, limit: int) -> tuple[int, ...]:
    bits = [b for b in range(BITS) if mask >> b & 1]
    return tuple(_signed(sum(1 << b for b in chosen)) for k in range(limit + 1) for chosen in combinations(bits, k))


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) & 1 else x


def choose_parts(prints: DataFrame, max_bits: int) -> list[tuple[int, int]]:
    """(mask, threshold) of each part, with the fewest candidates estimated over all fingerprints."""
    n, both = bit_counts(prints)
    share = both / max(n, 1)
    one = np.diag(share)
    # Chance that two fingerprints agree on bit i, and on bits i and j.
    cells = [share, one[:, None] - share, one[None, :] - share, 1 - one[:, None] - one[None, :] + share]
    agree_both = np.clip(sum(c * c for c in cells), 1e-6, 1)
    agree = np.clip(one**2 + (1 - one) ** 2, 1e-6, 1)
    tie = np.abs(agree_both / np.outer(agree, agree) - 1)
    order = [int(tie.sum(0).argmax())]
    while len(order) < BITS:
        rest = [b for b in range(BITS) if b not in order]
        order.append(max(rest, key=lambda b: tie[b, order[-8:]].sum()))
    best: tuple[float, list[tuple[int, int]]] = (np.inf, [])
    for m in range(1, max_bits + 2):
        groups = [g.tolist() for g in np.array_split(np.array(order), m)]
        costs = [[0.0] + [_cost(g, t, n, agree, agree_both) for t in range(max_bits + 1)] for g in groups]
        # least[s]: lowest cost with thresholds plus one adding up to s so far
        least: list[tuple[float, list[int]]] = [(0.0, [])] + [(np.inf, [])] * (max_bits + 1)
        for cost in costs:
            least = [min(((least[s - k][0] + cost[k], least[s - k][1] + [k - 1]) for k in range(s + 1)),
                         key=lambda x: x[0]) for s in range(max_bits + 2)]
        total, limits = least[-1]
        if total < best[0]:
            best = total, [(_signed(sum(1 << b for b in g)), t) for g, t in zip(groups, limits)]
    return best[1]


def _cost(bits: list[int], limit: int, n: int, agree: np.ndarray, agree_both: np.ndarray) -> float:
    """Keys written plus candidate pairs expected when `bits` may differ in `limit` places."""
    chance = agree[bits[0]]
    for a, b in zip(bits, bits[1:]):
        chance *= min(1.0, agree_both[a, b] / agree[a])
    odds = [1.0] + [0.0] * limit
    for b in bits:
        differ = (1 - agree[b]) / agree[b]
        odds = [odds[0]] + [odds[k] + odds[k - 1] * differ for k in range(1, limit + 1)]
    return n * comb_sum(limit, len(bits)) + n * n / 2 * min(1.0, chance * sum(odds))


def bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have both bit i and bit j set, for all i and j."""

    def count(batches):
        total, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            raw = batch["fingerprint"].to_numpy("int64").astype("<i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
            n += len(bits)
        yield pd.DataFrame({"cell": np.arange(-1, BITS * BITS), "n": np.append(n, total.ravel()).astype("int64")})

    sums = prints.mapInPandas(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    cells = sums.sort_values("cell")["n"].to_numpy()
    return (int(cells[0]), cells[1:].reshape(BITS, BITS)) if len(cells) else (0, np.zeros((BITS, BITS)))
