"""Artists that share listeners."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.checkpoints import staged
from encore.operators.keys import dealt_for_pairs, ordered_ids
from encore.operators.star import plays

#: Accounts with the most artists, kept out of the pair join. Each is one bit of an artist's `widely`.
WIDE_ACCOUNTS = 8


def _best(df: DataFrame, keys: list[str], order: list, k: int) -> DataFrame:
    return df.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)


def artist_similarity(events: DataFrame, k: int = 10) -> DataFrame:
    """Per artist, the k artists with the highest share of common listeners, ties by name.

    The share is listeners of both over listeners of either. An account that plays nearly everything
    would relate all artists to each other, so the pairs of the widest accounts are not built. Artists that
    only such accounts connect have a score that follows from their numbers of listeners, and of
    those with the same wide accounts only the k with the fewest listeners can reach a list.
    """
    heard = staged(plays(events).where(F.col("userId").isNotNull() & F.col("artist").isNotNull()).select(
        "artist", "userId").distinct(), "artist_listeners")
    wide = heard.groupBy("userId").agg(F.count("*").alias("artists")).orderBy(F.desc("artists"), "userId").limit(WIDE_ACCOUNTS)
    bits = {r["userId"]: 1 << i for i, r in enumerate(wide.collect())}
    bit = F.coalesce(*[F.when(F.col("userId") == u, F.lit(b)) for u, b in bits.items()], F.lit(0))
    names = ordered_ids(heard.groupBy("artist").agg(F.count("*").alias("listeners"), F.bit_or(bit).alias("widely")), "artist")
    artists = names.select(F.col("id").alias("artist"), "listeners", "widely")

    def score(shared):
        return shared / (F.col("listeners") + F.col("b_listeners") - shared)

    # One more than k candidates, as an artist finds itself among them.
    each_bit = F.explode(F.array(*[F.lit(b) for b in bits.values()]) if bits else F.array().cast("array<int>"))
    fewest = _best(artists.where("widely != 0"), ["widely"], ["listeners", "artist"], k + 1).select(
        F.col("artist").alias("b"), F.col("listeners").alias("b_listeners"), F.col("widely").alias("b_widely"), each_bit.alias("bit"))
    kinds = artists.where("widely != 0").select("listeners", "widely").distinct().select("*", each_bit.alias("bit"))
    meet = kinds.where(F.col("widely").bitwiseAND(F.col("bit")) != 0).join(
        fewest.where(F.col("b_widely").bitwiseAND(F.col("bit")) != 0), "bit").drop("bit").distinct()
    common = F.bit_count(F.col("widely").bitwiseAND(F.col("b_widely")))
    # An artist that shares other accounts too only scores higher than it does here, and `near` holds that count.
    far = _best(meet.withColumn("score", score(common)), ["listeners", "widely"], [F.desc("score"), "b"], k + 1).join(
        artists.select(F.col("artist").alias("a"), "listeners", "widely"), ["listeners", "widely"]).where("a != b").select(
        "a", "b", F.lit(0).cast("long").alias("narrow"))

    shared = F.col("narrow") + common

    # Each artist of an account takes along the account's whole list, so pairs are counted and ranked where they arise.
    told = F.struct(F.col("id").alias("b"), F.col("listeners").cast("int").alias("b_listeners"), F.col("widely").cast("short").alias("b_widely"))
    lists = staged(heard.where(bit == 0).join(names, "artist").groupBy("userId").agg(F.collect_list(told).alias("all")).where(
        F.size("all") > 1), "account_lists")
    total = lists.agg(F.sum(F.expr("bigint(size(all)) * size(all)"))).first()[0]
    columns = ["b", "b_listeners", "b_widely"]
    sent = dealt_for_pairs(lists.select(F.explode("all.b").alias("a"), *[F.col(f"all.{c}").alias(c) for c in columns]), "a", total)
    pairs = sent.select("a", F.inline(F.arrays_zip(*columns))).where("a != b").groupBy("a", *columns).agg(F.count("*").alias("narrow"))
    own = artists.withColumnRenamed("artist", "a")
    near = _best(pairs.join(own, "a").withColumn("score", score(shared)), ["a"], [F.desc("score"), "b"], k).select("a", "b", "narrow")

    candidates = near.unionByName(far).groupBy("a", "b").agg(F.max("narrow").alias("narrow"))
    known = candidates.join(own, "a").join(artists.select(
        F.col("artist").alias("b"), F.col("listeners").alias("b_listeners"), F.col("widely").alias("b_widely")), "b")
    best = _best(known.withColumn("shared", shared).withColumn("score", score(F.col("shared"))), ["a"], [F.desc("score"), "b"], k)
    artist, related = (names.select(F.col("id").alias(i), F.col("artist").alias(name)) for i, name in (("a", "artist"), ("b", "related_artist")))
    return best.join(artist, "a").join(related, "b").select(
        "artist", "rank", "related_artist", F.col("shared").cast("long").alias("shared_listeners"), "score")
