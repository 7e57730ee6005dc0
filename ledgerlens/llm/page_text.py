"""Main text of web pages by a style tree for each site.

The element trees of all pages of a host are merged: a node stands for one kind of branch
(its element names and classes), and below it one for each text found there. A text that
repeats from page to page says little: its importance is one minus its entropy over the
host's pages. A branch is as important as the texts it brings to a page. Nodes below the
threshold are removed from every page; inside an article they count for more. Only elements
that declare themselves furniture (nav, footer, ...) are left out without statistics.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.runtime import broadcast_if_small, freeze

IMPORTANT = 0.4
#: How much more a node inside an article counts.
ARTICLE_WEIGHT = 1.5
#: Pages a host needs before repetition counts.
PAGES = 5

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][\w:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"""(?:\bclass|\bid|\brole)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Numbers in names (post-1234) differ from page to page.
_NUMBER = re.compile(r"\d+")
#: Elements inside a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements of page furniture, and whole class, id and role names that mean nothing else.
FURNITURE = frozenset("nav footer aside form button select dialog menu head".split())
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement adverts ad-banner banner breadcrumb breadcrumbs comments cookie cookies cookie-banner cookie-bar cookie-consent cookie-notice "
    "footer site-footer masthead site-header nav navbar navigation main-navigation site-navigation newsletter newsletter-signup popup promo related related-posts "
    "share share-buttons sharing sidebar signup social-links social-share sponsor sponsored subscribe toolbar complementary contentinfo".split()
)
#: Elements that hold a page or an article, whatever their names say (no-sidebar, comments-open).
HOLDERS = frozenset(["html", "body", "article", "main"])
ARTICLE = frozenset(["article", "main"])
#: Elements that a new block closes when they are still open.
CLOSED_BY_BLOCK = frozenset(["p"])


def _signature(tag: str, rest: str) -> str:
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(rest)).lower() if "=" in rest else ""
    return f"{tag}.{'.'.join(_NUMBER.sub('0', names).split())}" if names else tag


def _kind(node: str, within_article: bool) -> str:
    """'x' for furniture, 'a' for the article, '' if the site's statistics decide."""
    tag, _, names = node.partition(".")
    names = set(names.split("."))
    if tag in FURNITURE or (tag not in HOLDERS and names & FURNITURE_NAMES) or (tag == "header" and not within_article):
        return "x"
    return "a" if tag in ARTICLE or "main" in names else ""


def blocks(page: str | None) -> list[tuple[str, str, str]]:
    """(branch, kind, text) of every text block in page order; broken markup is read as far as it goes."""
    out: list[tuple[str, str, str]] = []
    stack: list[tuple[str, str, str]] = []  # element name, branch, kind
    parts: list[str] = []
    at, page = 0, page or ""

    def close_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            out.append((stack[-1][1] if stack else "", stack[-1][2] if stack else "", text))

    for m in _MARKUP.finditer(page):
        parts.append(page[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            continue
        close_block()
        if m["end"]:
            if any(s[0] == tag for s in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in VOID:
            while stack and stack[-1][0] in CLOSED_BY_BLOCK:
                stack.pop()
            node = _signature(tag, m["rest"])
            above, kind = (stack[-1][1], stack[-1][2]) if stack else ("", "")
            own = _kind(node, kind == "a")
            stack.append((tag, f"{above}/{node}", "x" if "x" in (kind, own) else kind or own))
    parts.append(page[at:])
    close_block()
    return out


def _nodes(branch: str, text: str) -> tuple[int, int]:
    """The tree's nodes for a branch and for one text on it."""
    return xxhash.xxh3_64_intdigest(branch) - (1 << 63), xxhash.xxh3_64_intdigest(f"{branch}\n{text}") - (1 << 63)


def main_text(page: str | None, removed: frozenset[int] = frozenset()) -> str:
    """The page's blocks without furniture and without the site's ``removed`` nodes."""
    return "\n".join(t for branch, kind, t in blocks(page) if kind != "x" and not (removed and removed.intersection(_nodes(branch, t))))


def style_tree(pages: DataFrame) -> DataFrame:
    """(host, removed): the nodes below the threshold, over the pages (host, html) of each host.

    Pages of a host that say the same count once, so an article stored under several
    addresses does not pass for a repeated text.
    """

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, page in zip(batch["host"], batch["html"]):
                found = {(*_nodes(b, t), kind == "a") for b, kind, t in blocks(page) if kind != "x"}
                if found:
                    # a branch is listed as its own node too: that counts the pages that have it
                    nodes = sorted(found | {(b, b, a) for b, _, a in found})
                    rows.append((host, xxhash.xxh3_64_intdigest(repr(nodes)) - (1 << 63), *map(list, zip(*nodes))))
            yield pd.DataFrame(rows, columns=["host", "page", "branch", "node", "article"])

    schema = "host string, page long, branch array<long>, node array<long>, article array<boolean>"
    seen = pages.select("host", "html").mapInPandas(merged, schema).dropDuplicates(["host", "page"])
    seen = freeze(seen)
    sizes = seen.groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") >= PAGES)
    nodes = seen.select("host", F.explode(F.arrays_zip("branch", "node", "article")).alias("at")).select("host", "at.*")
    counted = nodes.groupBy("host", "branch", "node", "article").agg(F.count("*").alias("n")).join(sizes, "host")
    weight = F.when(F.col("article"), ARTICLE_WEIGHT).otherwise(1.0)
    text = F.col("node") != F.col("branch")
    rated = counted.withColumn("importance", 1 - F.log("n") / F.log("pages"))
    branches = rated.groupBy("host", "branch", "article").agg(
        (F.sum(F.when(text, F.col("n") * F.col("importance"))) / F.max(F.when(~text, F.col("n")))).alias("importance"),
        F.collect_list(F.when(text & (F.col("importance") * weight < IMPORTANT), F.col("node"))).alias("repeated"),
    )
    low = F.when(F.col("importance") * weight < IMPORTANT, F.array("branch")).otherwise(F.col("repeated"))
    return branches.select("host", low.alias("nodes")).where(F.size("nodes") > 0).groupBy("host").agg(F.flatten(F.collect_list("nodes")).alias("removed"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every page of (page_id, url, html).

    Null pages give an empty text; pages without a readable host share one tree; repeated
    rows and further columns do no harm.
    """
    pages = pages.select("page_id", "url", "html", F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit("")).alias("host"))
    with_tree = pages.join(broadcast_if_small(freeze(style_tree(pages)), 20_000), "host", "left")

    @F.pandas_udf("string")
    def text(html_column: pd.Series, removed: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, frozenset(r) if r is not None else frozenset()) for p, r in zip(html_column, removed)], dtype=object)

    out = with_tree.select("page_id", "url", text("html", "removed").alias("text"))
    return out.withColumn("n_chars", F.length("text").cast("long"))
