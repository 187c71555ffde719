"""URL allow and block rules, with block decisions carried over to aliases of a page."""

from __future__ import annotations

import re
from typing import NamedTuple
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.checkpoints import staged
from encore.functions import ship_package_to_workers
from encore.llm.markup import attributes_of, tokens
from encore.operators.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A refresh that waits longer than this many seconds is no redirect.
INSTANT = 0
REFRESH = re.compile(r"\s*(\d*+)[\d.]*+\s*+[;,]?\s*+(?:url\s*+=\s*+)?(.*)", re.I | re.S)


class Rule(NamedTuple):
    """Holds for `host` and its subdomains where the path starts with `path`."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """Between the first :// and the next /, ? or #, with A-Z in lower case; empty without ://."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ? or #; empty without ://."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def resolve(page: str, target: str) -> str | None:
    """The url that a page's link leads to; null where there is none with ://."""
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", target):
        return target if "://" in target else None
    try:
        found = urljoin(page, target)
    except ValueError:  # a host that is no valid address
        return None
    return found if re.match(r"[^/?#]*://", found) else None


def targets(html: str) -> list[str]:
    """Where a page's canonical link and its instant redirect lead to, the first of each."""
    found: dict[str, str] = {}
    for _, ends, name, given in tokens(html):
        if ends or name not in ("link", "meta"):
            continue
        told = attributes_of(given)
        if name == "link" and "canonical" in told.get("rel", "").lower().split():
            found.setdefault(name, told.get("href", "").strip())
        elif told.get("http-equiv", "").strip().lower() == "refresh":
            seconds, to = REFRESH.match(told.get("content", "")).groups()
            if int(seconds or 0) <= INSTANT:
                found.setdefault(name, to.strip().strip("'\""))
    return [to for to in found.values() if to]


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(url, other): canonical links and instant redirects that whole pages declare, outside comments and scripts.

    Character references in targets are decoded, and relative targets are resolved against the page's url.
    """
    ship_package_to_workers()

    @F.pandas_udf("array<string>")
    def linked(urls: pd.Series, sources: pd.Series) -> pd.Series:
        return pd.Series([[resolve(u, to) for to in targets(s)] for u, s in zip(urls, sources)], dtype="object")

    # Most pages have neither, which is told without leaving the scan.
    declares = F.col(html).rlike(r"(?i)\bcanonical\b|\brefresh\b")
    found = pages.where(F.col(url).isNotNull() & declares).select(F.col(url).alias("url"), F.explode(linked(url, html)).alias("other"))
    return found.where("other is not null and other != url")


def judge_urls(pages: DataFrame, rules: list[Rule], aliases: DataFrame, url: str = "url") -> DataFrame:
    """`pages` with host, path, rule and verdict for every row.

    The longest fitting rule decides. `rules` is a short policy list that becomes part of the plan;
    of two equally long rules, allow wins. A url without a rule takes over a block from the urls that
    `aliases` (url, other) connects it with, over any number of steps, unless one of them is
    explicitly allowed; otherwise it is allowed. Null urls and urls without :// have an empty host
    and path, fit no rule and are allowed. Columns of `pages` named like a result are replaced.
    """
    ranked = sorted(rules, key=lambda r: (-len(r.host + r.path), r.verdict != "allow"))

    def first(value) -> Column:
        chosen = F.lit(None).cast("string")
        for r in reversed(ranked):
            fits = (F.col("host") == r.host) | F.col("host").endswith("." + r.host)
            chosen = F.when(fits & F.col("path").startswith(r.path), F.lit(value(r))).otherwise(chosen)
        return chosen

    def ruled(df: DataFrame, name: str) -> DataFrame:
        parted = df.withColumns({"host": host_of(F.col(name)), "path": path_of(F.col(name))})
        return parted.withColumns({"rule": first(lambda r: r.host + r.path), "verdict": first(lambda r: r.verdict)})

    members = ruled(connected_components(aliases, "url", "other"), "node")
    told = members.groupBy("component").agg(
        F.max(F.col("verdict") == "block").alias("block"), F.max(F.col("verdict") == "allow").alias("allow"))
    blocked = told.where("block and not coalesce(allow, false)").select("component")
    doomed = staged(members.join(blocked, "component").where("verdict is null").select(
        F.col("node").alias("__alias"), F.lit("block").alias("__taken_over")), "aliases")
    judged = ruled(pages, url)
    return judged.join(doomed, judged[url] == doomed["__alias"], "left").withColumn(
        "verdict", F.coalesce("verdict", "__taken_over", F.lit("allow"))).drop("__alias", "__taken_over")
