"""Main text of web pages, found by comparing the pages of each site.

All pages of a host are merged into one style tree, whose branches are the paths of element labels. A
branch is important when its presentation or its texts differ from page to page; what repeats is menus,
notices and adverts. Copies of an article under other urls count as one page. Low branches are cut from every page, together with elements that say what they are.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from html import unescape
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.checkpoints import staged
from encore.functions import ship_package_to_workers
from encore.llm.markup import tokens

#: Elements without an end tag, and elements that a new one of the same group ends.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
SELF_ENDING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
               "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that never hold the main text, by name and by words in class, id or role. Words alone say nothing
#: about the elements of FRAME and those around the article, as in "has-sidebar".
FRAME = {"html", "body", "main", "article"}
ASIDE = {"aside", "button", "canvas", "dialog", "footer", "form", "head", "iframe", "menu", "nav", "noscript", "object",
         "script", "select", "style", "svg", "template", "textarea", "title"}
ASIDE_WORDS = re.compile(
    r"(?:^|[^a-z])(?:ads?|advert\w*|alert|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|copyright"
    r"|disclaimer|disqus|footer|legal|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup"
    r"|promo\w*|related|replies|reply|search|share|sharing|sidebar|signup|skip|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[^a-z])")
#: Below this importance a branch goes. Branches of small sites lean on what all sites together show.
THRESHOLD, PRESENTATION, LEAN = 0.3, 0.1, 16


#: Elements nested deeper lie side by side, and longer labels go by their hash. Broken pages may never end an element.
DEPTH, LABEL_CHARS = 64, 80
HEADING = re.compile(r"(.*)/h[1-6](?![^./])", re.S)
NAMES = re.compile(r"\b(class|id|role)\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>]++))", re.I)


class Element(NamedTuple):
    tag: str
    path: str
    main: bool
    aside: bool
    named: tuple[int, ...]  # numbers of the elements around it that only their words call side matter


class Page:
    """Blocks of text of one page in order: (path of the enclosing element, text, main, aside)."""

    def __init__(self, source: str | None):
        self.blocks: list[tuple[str, str, bool, bool]] = []
        self.styles: dict[str, list[str]] = {}
        self.open = [Element("", "", False, False, ())]
        self.named: list[tuple[int, ...]] = []  # of each block
        self.titles: list[tuple[int, ...]] = []  # of each h1
        self.elements = 0
        self.text: list[str] = []
        for text, ends, tag, attributes in tokens(source or ""):
            self.text.append(text)
            if tag:
                (self._end if ends else self._start)(tag, attributes)
        self._end_block()
        self._judge_words()

    def _judge_words(self) -> None:
        """Blocks in elements with telling words are side matter, unless the article lies in these elements too."""
        free = [(named, main and not HEADING.match(path)) for (path, _, main, aside), named in zip(self.blocks, self.named) if not aside]
        around = set(min([n for n, article in free if article] or self.titles or [n for n, _ in free], key=len, default=()))
        self.blocks = [(path, text, main, aside or not around.issuperset(named))
                       for (path, text, main, aside), named in zip(self.blocks, self.named)]

    def _end_block(self) -> None:
        text = "".join(self.text)
        self.text.clear()
        if text and not text.isspace():
            text = " ".join(unescape(text).split())
            _, path, main, aside, named = self.open[-1]
            self.blocks.append((path, text, main, aside))
            self.named.append(named)

    def _start(self, tag: str, attributes: str) -> None:
        given = _names(attributes) if "=" in attributes else ""
        if tag in INLINE and not ASIDE_WORDS.search(given):
            if len(self.open) <= DEPTH:
                self.open.append(self.open[-1]._replace(tag=tag))
            return
        if tag == "br":
            self.text.append(" ")
            return
        self._end_block()
        if tag in VOID:
            return
        del self.open[DEPTH:]
        if tag in SELF_ENDING:
            block = next(i for i in range(len(self.open) - 1, -1, -1) if self.open[i].tag not in INLINE)
            if self.open[block].tag in SELF_ENDING[tag]:
                del self.open[block:]
        _, path, main, aside, named = self.open[-1]
        label = tag + "".join("." + re.sub(r"\d+", "0", name) for name in given.split()[:3])
        self.styles.setdefault(path, []).append(label)
        if len(label) > LABEL_CHARS:
            label = f"{tag}.{digest(label):x}"
        marks = tag in ("article", "main") or "role=main" in given
        aside = aside or tag in ASIDE or tag == "header" and not main
        if given and tag not in FRAME and not marks and ASIDE_WORDS.search(given):
            self.elements += 1
            named = (*named, self.elements)
        if tag == "h1" and not aside:
            self.titles.append(named)
        main = main or marks
        self.styles.setdefault(f"{path}/{label}", [])
        self.open.append(Element(tag, f"{path}/{label}", main, aside, named))

    def _end(self, tag: str, _) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                if tag not in INLINE or self.open[i].path != self.open[i - 1].path:
                    self._end_block()
                del self.open[i:]
                return

    def main_text(self, cut: Collection[int] = (), known: dict | None = None) -> str:
        """Text of the article, or of the whole page if it marks none, without side matter and cut branches.

        Headings of a cut branch stay where text under them stays.
        """
        known = {} if known is None else known
        marked = any(main and not aside for _, _, main, aside in self.blocks)
        kept: list[str] = []
        below = None  # path of the text under a heading, if that text stays
        for path, text, main, aside in reversed(self.blocks):
            stays = not aside and main >= marked
            heading = HEADING.match(path) if cut and stays else None
            if cut and stays and any(b in cut for b in branches(path, known)):
                stays = bool(heading and below and below.startswith(heading[1] + "/"))
            if stays:
                kept.append(text)
            if not heading:
                below = path if stays else None
        return " ".join(reversed(kept))


def _names(attributes: str) -> str:
    """Class, id and role of an element in lower case."""
    found = {name.lower(): unescape("".join(value)) for name, *value in NAMES.findall(attributes)}
    role = found.get("role")
    return " ".join(filter(None, [found.get("class"), found.get("id"), role and f"role={role}"])).lower()


def branches(path: str, known: dict[str, list[int]]) -> list[int]:
    """Hashes of the path and of the paths of all elements around it; `known` remembers them."""
    if path not in known:
        if len(known) > 100_000:
            known.clear()
        ends = [i for i, c in enumerate(path) if c == "/"][1:] + [len(path)]
        known[path] = [digest(path[:end]) for end in ends] if path else []
    return known[path]


def digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def low_branches(pages: DataFrame, host: str, html: str) -> DataFrame:
    """(host, cut): hashes of the branches of each host's style tree that are not important."""
    ship_package_to_workers()

    def features(batches):
        known: dict[str, list[int]] = {}
        for batch in batches:
            rows = {}
            for name, source in zip(batch["host"], batch["html"]):
                page = Page(source)
                told = sorted({(b, digest(text)) for path, text, _, _ in page.blocks for b in branches(path, known)})
                styled = sorted((digest(p), digest(" ".join(dict.fromkeys(labels)))) for p, labels in page.styles.items())
                found = [b for b, _ in told + styled], [f for _, f in told + styled], len(told)
                key = name, digest(page.main_text())
                rows[key] = min(rows.get(key, found), found)
            yield pd.DataFrame([(*key, *found) for key, found in rows.items()], columns=["host", "article", "branch", "feature", "told"])

    def counted(different: DataFrame, *keys: str) -> DataFrame:
        """In how many pages each branch shows each feature."""
        each = different.select(*keys, "page.told", F.posexplode(F.arrays_zip("page.branch", "page.feature")).alias("at", "seen"))
        return each.groupBy(*keys, F.col("seen.branch").alias("branch"), (F.col("at") < F.col("told")).alias("content"),
                            F.col("seen.feature").alias("feature")).agg(F.count("*").alias("pages"))

    # Pages with the same article count once, in their host and in all hosts together.
    read = pages.select(F.col(host).alias("host"), F.col(html).alias("html")).mapInPandas(
        features, "host string, article long, branch array<long>, feature array<long>, told int")
    different = staged(read.groupBy("host", "article").agg(F.min(F.struct("branch", "feature", "told")).alias("page")), "features")

    def importance(rows: DataFrame, keys: list[str]) -> DataFrame:
        """1 where all texts differ, 0 where every page has the same; likewise for the presentation."""
        size = rows.groupBy(*keys).agg(F.sum(F.when(~F.col("content"), F.col("pages"))).alias("styled"),
                                       F.max("pages").alias("most"), F.sum(F.when(F.col("content"), F.col("pages"))).alias("told"),
                                       F.avg(F.when(F.col("content"), F.log("pages"))).alias("repeated"),
                                       F.sum(F.when(~F.col("content"), F.col("pages") * F.log("pages"))).alias("alike"))
        m = F.greatest("most", F.coalesce("styled", F.lit(1)))
        texts = F.when(m > 1, 1 - F.coalesce("repeated", F.lit(0.0)) / F.log(m)).otherwise(1.0)
        styles = F.when(F.col("styled") > 1, 1 - F.col("alike") / F.col("styled") / F.log("styled")).otherwise(0.0)
        return size.select(*keys, m.alias("m"), (PRESENTATION * F.coalesce(styles, F.lit(0.0)) + (1 - PRESENTATION) * texts).alias("worth"))

    own = importance(counted(different, "host"), ["host", "branch"])
    everywhere = importance(counted(different.groupBy("article").agg(F.min("page").alias("page"))), ["branch"])
    both = own.join(staged(everywhere.select("branch", F.col("worth").alias("usual")), "usual"), "branch")
    worth = (F.col("worth") * F.col("m") + F.col("usual") * LEAN) / (F.col("m") + LEAN)
    return both.where(worth < THRESHOLD).groupBy("host").agg(F.sort_array(F.collect_set("branch")).alias("cut"))


def main_text(pages: DataFrame, host: Column, html: str = "html", name: str = "text") -> DataFrame:
    """`pages` with `name`: the main text of each page, from its whole html.

    White space inside a block becomes one space and blocks are joined by one. A null or empty html gives
    an empty text. Pages without a host are compared with each other. Repeated rows each get their text, and count as one
    page in the comparison. A column called `name` is replaced.
    """
    hosted = pages.withColumn("__host", F.coalesce(host, F.lit("")))
    cuts = staged(low_branches(hosted, "__host", html), "cuts").withColumnsRenamed({"host": "__host", "cut": "__cut"})

    @F.pandas_udf("string")
    def extract(sources: pd.Series, cut: pd.Series) -> pd.Series:
        known: dict[str, list[int]] = {}
        return pd.Series([Page(s).main_text(set() if c is None else set(c.tolist()), known) for s, c in zip(sources, cut)],
                         dtype="object")

    return hosted.join(cuts, "__host", "left").withColumn(name, extract(F.col(html), "__cut")).drop("__host", "__cut")
