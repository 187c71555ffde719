"""Connected components of a graph of any size and diameter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.checkpoints import staged


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Every node of `edges` with the smallest node reachable from it: node, component.

    Nodes are any orderable type; nulls and self-links are ignored. Alternating large-star and
    small-star steps relink neighbours to the smallest one seen, which takes a number of rounds
    that grows with the logarithm of the graph, and run until nothing changes.
    """
    links = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    links = staged(
        links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct(), "links"
    )
    before = _digest(links)
    while before[0]:
        links = staged(_small_star(staged(_large_star(links), "links")), "links")
        after = _digest(links)
        if after == before:
            break
        before = after
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        links.select("lo", "lo").distinct()
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = links.union(links.select("lo", "hi")).toDF("u", "v")
    least = staged(both.groupBy("u").agg(F.min("v").alias("m")), "least")
    smallest = F.least("u", "m")
    return both.join(least, "u").where("v > u").select(F.col("v").alias("hi"), smallest.alias("lo")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to the smallest of them."""
    least = staged(links.groupBy("hi").agg(F.min("lo").alias("m")), "least")
    moved = links.join(least, "hi").where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.union(least.select("hi", "m")).distinct()


def _digest(links: DataFrame) -> tuple:
    """Number of links and an order-free checksum of them."""
    total = F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), total).first())
