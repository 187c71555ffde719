"""Graphs over listening: transition random walks, co-play clusters and co-played pairs.

Iterative algorithms keep their state as DataFrames and cut lineage with checkpoint() into
the session's checkpoint folder, so no table passes through the driver; per iteration the
driver only reads a convergence number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.checkpoints import checkpointed, staged
from encore.operators.components import connected_components
from encore.operators.keys import dealt_for_pairs, ordered_ids, previous_in_order
from encore.operators.sequences import hour_bucket
from encore.operators.star import PLAY_PAGE

DAMPING = 0.85


def transitions(rows: DataFrame, keys: list[str], order: list[str], value: str, keep: Column | None = None) -> DataFrame:
    """(src, dst, weight): consecutive values within each key, counted.

    `keep`, if given, is a condition on (prev_<value>, <value>) deciding which pairs count.
    """
    prev = previous_in_order(rows, keys, order, [value], hour_bucket(F.col("ts")))
    pairs = prev.where(F.col(f"prev_{value}").isNotNull())
    if keep is not None:
        pairs = pairs.where(keep)
    return pairs.groupBy(F.col(f"prev_{value}").alias("src"), F.col(value).alias("dst")).agg(
        F.count(F.lit(1)).alias("weight")
    )


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = DAMPING, tol: float = 1e-9,
             max_iter: int = 500, checkpoint_every: int = 10) -> DataFrame:
    """Stationary random-walk scores: teleport (1 - d)/n, dangling mass spread evenly.

    nodes: (node); edges: (src, dst, weight). Returns (node, score), scores summing to 1.
    Each iteration is one distributed job, which also yields the L1 change and the next dangling
    mass; iteration stops when the change falls below `tol`, and fails if it never does.
    """
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    links = checkpointed(edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("out")).alias("p")))
    flagged = nodes.join(out_w.select(F.col("src").alias("node"), F.lit(False).alias("_has_out")), "node", "left")
    flagged = checkpointed(flagged.select("node", F.col("_has_out").isNull().alias("dangling")))
    counts = flagged.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("dangling"), 1)).alias("d")).first()
    n = counts.n
    if n == 0:
        return flagged.select("node", F.lit(0.0).alias("score"))
    scores = flagged.select("node", "dangling", F.lit(1.0 / n).alias("score"))
    dangling_mass = counts.d / n
    for i in range(max_iter):
        flow = links.join(scores.select(F.col("node").alias("src"), "score"), "src").groupBy(
            F.col("dst").alias("node")).agg(F.sum(F.col("score") * F.col("p")).alias("inflow"))
        base = (1 - damping) / n + damping * dangling_mass / n
        new = flagged.join(flow, "node", "left").select(
            "node", "dangling", (F.lit(base) + damping * F.coalesce("inflow", F.lit(0.0))).alias("score")
        )
        new = checkpointed(new) if (i + 1) % checkpoint_every == 0 else new.cache()
        stats = new.join(scores.select("node", F.col("score").alias("old")), "node").agg(
            F.sum(F.abs(F.col("score") - F.col("old"))).alias("delta"),
            F.sum(F.when(F.col("dangling"), F.col("score")).otherwise(0.0)).alias("dangling"),
        ).first()
        scores.unpersist()
        scores = new
        dangling_mass = stats.dangling or 0.0
        if stats.delta is not None and stats.delta < tol:
            return scores.select("node", "score")
    raise RuntimeError(f"scores still change by {stats.delta} after {max_iter} iterations")


def page_flow_rank(events: DataFrame) -> DataFrame:
    """Random-walk score and visits of every page over page-to-page moves within sessions."""
    rows = events.where(F.col("page").isNotNull()).select("sessionId", "userId", "ts", "itemInSession", "page")
    edges = transitions(rows, ["sessionId", "userId"], ["ts", "itemInSession"], "page")
    visits = rows.groupBy(F.col("page").alias("node")).agg(F.count(F.lit(1)).alias("visits"))
    scores = pagerank(visits.select("node"), edges)
    out = scores.join(visits, "node")
    return out.select(F.col("node").alias("page"), "score", "visits")


def artist_transition_rank(events: DataFrame) -> DataFrame:
    """Random-walk score and incoming weight of every played artist over artist changes in sessions."""
    rows = events.where(
        (F.col("page") == PLAY_PAGE) & F.col("userId").isNotNull() & F.col("artist").isNotNull()
    ).select("sessionId", "userId", "ts", "itemInSession", "artist")
    edges = transitions(rows, ["userId", "sessionId"], ["ts", "itemInSession"], "artist",
                        keep=F.col("prev_artist") != F.col("artist"))
    nodes = rows.select(F.col("artist").alias("node")).distinct()
    scores = pagerank(nodes, edges)
    incoming = edges.groupBy(F.col("dst").alias("node")).agg(F.sum("weight").alias("in_weight"))
    out = scores.join(incoming, "node", "left")
    return out.select(F.col("node").alias("artist"), "score",
                      F.coalesce("in_weight", F.lit(0)).cast("long").alias("in_weight"))


def session_songs(events: DataFrame) -> DataFrame:
    """Distinct (userId, sessionId, song) of plays in sessions of non-null accounts.

    Few titles come twice in a session, so plays are dealt out first; joining them before would fill memory and save nothing.
    """
    return (
        events.where((F.col("page") == PLAY_PAGE) & F.col("userId").isNotNull() & F.col("song").isNotNull())
        .select("userId", "sessionId", "song").repartition("userId", "sessionId", "song").distinct()
    )


def coplay_components(events: DataFrame) -> DataFrame:
    """Connected clusters of titles linked by shared sessions, labelled by their least title.

    Titles are numbered in their order, so the least number of a cluster is its least title. Each title of a session is linked
    to the session's least one, so no song pairs are built and links hold two numbers.
    """
    plays = staged(session_songs(events), "session_songs")
    ids = ordered_ids(plays.select("song").distinct(), "song")
    numbered = staged(plays.join(ids, "song").select("userId", "sessionId", "id"), "session_ids")
    first = numbered.groupBy(F.col("userId").alias("user"), F.col("sessionId").alias("session")).agg(F.min("id").alias("first"))
    same_session = (F.col("userId") == F.col("user")) & F.col("sessionId").eqNullSafe(F.col("session"))
    clusters = connected_components(numbered.join(first, same_session).select("first", "id"), "first", "id")
    titles = ids.join(clusters, F.col("id") == F.col("node"), "left").select("song", F.coalesce("component", "id").alias("least"))
    sizes = titles.groupBy("least").agg(F.count(F.lit(1)).alias("component_size"))
    names = ids.select(F.col("id").alias("least"), F.col("song").alias("component_id"))
    return titles.join(sizes.join(names, "least"), "least").select("song", "component_id", "component_size")


def coplayed_song_pairs(events: DataFrame, min_sessions: int = 3) -> DataFrame:
    """Pairs of titles played in at least `min_sessions` common sessions, with listeners.

    A title in fewer than min_sessions sessions cannot be in such a pair, so those titles are
    dropped first (the a-priori rule). Each title of a session then takes along the ids of the
    titles after it, as one list, to where its pairs are counted; pairs themselves are not shuffled.
    """
    ss = session_songs(events)
    frequent = ordered_ids(ss.groupBy("song").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_sessions).select("song"), "song")
    sessions = staged(ss.join(frequent, "song").groupBy("userId", "sessionId").agg(F.sort_array(F.collect_list("id")).alias("ids")).where(
        F.size("ids") > 1), "session_lists")
    total = sessions.agg(F.sum(F.expr("bigint(size(ids)) * (size(ids) - 1) div 2"))).first()[0]
    lists = sessions.select("userId", "ids", F.posexplode("ids").alias("at", "a")).where(
        F.col("at") + 1 < F.size("ids")).select("userId", "a", F.slice("ids", F.col("at") + 2, F.size("ids")).alias("later"))
    pairs = dealt_for_pairs(lists, "a", total).select("a", F.explode("later").alias("b"), "userId")
    by_account = pairs.groupBy("a", "b", "userId").agg(F.count(F.lit(1)).alias("n"))
    counted = by_account.groupBy("a", "b").agg(F.sum("n").alias("sessions"), F.count(F.lit(1)).alias("listeners")).where(
        F.col("sessions") >= min_sessions)
    first, second = (frequent.select(F.col("id").alias(i), F.col("song").alias(f"song_{i}")) for i in "ab")
    return counted.join(first, "a").join(second, "b").select("song_a", "song_b", "sessions", "listeners")
