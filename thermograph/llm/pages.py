"""Main text of web pages as the maximum-scoring run of words and tags.

A page is read as a sequence of words and tags. Each word scores by the kind of
element it stands in and each tag by its name, mostly above zero in articles
and below zero in the page's furniture. The contiguous run with the largest sum
is the content region; one linear scan finds it. The weights are learnt from
pages that label their own content with an ``article`` or ``main`` element.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermograph.llm.shared import small_batches

#: Elements whose text is never page text.
_HIDDEN = {"script", "style", "noscript", "template", "svg", "iframe", "object", "textarea", "select", "button", "title"}
#: Elements that read up to their own end tag, whatever stands in between.
_RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg"}
#: Elements of a page's furniture.
_FURNITURE = {"nav", "footer", "aside", "form", "menu", "dialog", "head"}
#: Elements without an end tag.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that begin a new block of text.
_BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "dd", "details", "dialog", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html",
    "li", "main", "menu", "nav", "ol", "option", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot",
    "th", "thead", "tr", "ul",
}
#: Words in class names, ids and roles of furniture.
_FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|banner|breadcrumbs?|comments?|consent|cookies?|disqus|"
    r"footer|header|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|"
    r"promoted|related|replies|respond|share|sharing|sidebar|signup|skip|social|sponsor|sponsored|subscribe|toolbar|"
    r"widget|complementary|contentinfo|search)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Elements that hold the page or its text; their names tell of the layout around them, as in "has-sidebar".
_TEXT = {"html", "body", "main", "article"}
#: Furniture whose articles are not the page's own: comments, and teasers of other pages.
_OTHERS = {"nav", "footer", "aside", "menu", "dialog"}
_OTHERS_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|comments?|disqus|promo|promoted|related|replies|respond|"
    r"sponsor|sponsored)(?:$|[\s_-])",
    re.IGNORECASE,
)
_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>", re.DOTALL)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Scores before any page was seen, in the unit of the learnt ones.
PRIOR = {
    "word:content": 1.0, "word:plain": 1.0, "word:link": -0.5, "word:furniture": -0.5, "tag:inline": -0.1,
    "tag:block": -0.3,
}

Token = tuple[str, str, int, bool]
"""Feature, text, number of its block, and whether it stands in an article or main element."""


def tokens(page: str) -> Iterator[Token]:
    """Text runs and tags of a page in order, hidden text left out.

    Unclosed elements end with the one around them; a raw element without an
    end tag and an unclosed comment take the rest of the page.
    """
    open_elements: list[tuple[str, str, str]] = []  # name, kind, and its class names, id and role
    kind, block, at = "plain", 0, 0
    while True:
        tag = _TAG.search(page, at)
        text = page[at : tag.start() if tag else len(page)]
        if text:
            yield f"word:{kind}", text, block, kind == "content"
        if not tag:
            return
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        closing = bool(tag[1])
        if not closing and name in _RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in _BLOCKS:
            block += 1
        if closing:
            if any(n == name for n, _, _ in open_elements):
                while open_elements.pop()[0] != name:
                    pass
        elif name not in _VOID:
            names = "" if name in _TEXT else " ".join(a or b or c for a, b, c in _NAMED.findall(tag[3]))
            if name == "body":
                new = "plain"
            elif kind == "furniture" and name in ("article", "main") and not any(
                n in _OTHERS or _OTHERS_NAMES.search(own) for n, _, own in open_elements
            ):
                new = "content"
            elif kind in ("furniture", "hidden"):
                new = kind
            elif name in _HIDDEN:
                new = "hidden"
            elif name in _FURNITURE or name == "header" and kind != "content" or _FURNITURE_NAMES.search(names):
                new = "furniture"
            else:
                new = "content" if name in ("article", "main") else "link" if name == "a" and kind == "plain" else kind
            if name == "p" and open_elements and open_elements[-1][0] == "p":
                open_elements.pop()
            open_elements.append((name, new, names))
        kind = open_elements[-1][1] if open_elements else "plain"
        if name == "br":
            yield "tag:inline", " ", block, kind == "content"
        else:
            yield f"tag:{'block' if name in _BLOCKS else 'inline'}", "", block, kind == "content"


def content(page: str | None, weights: dict[str, float]) -> str:
    """Main text of a page: a line per block, white space within a block as one space."""
    best = total = 0.0
    start, region, read = 0, (0, 0), []
    for i, token in enumerate(tokens(page or "")):
        read.append(token)
        feature, text, _, _ = token
        total += weights.get(feature, 0.0) * (len(text.split()) if feature[0] == "w" else 1)
        if total <= 0:
            start, total = i + 1, 0.0
        elif total > best:
            best, region = total, (start, i + 1)
    blocks: dict[int, list[str]] = {}
    for feature, text, block, _ in read[slice(*region)]:
        if text and feature not in ("word:furniture", "word:hidden"):
            blocks.setdefault(block, []).append(text)
    lines = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def learn_weights(pages: DataFrame, sample_rows: int = 20_000) -> dict[str, float]:
    """Weights from about ``sample_rows`` pages that hold an ``article`` or ``main`` element.

    A weight is the log of how much more of a feature lies inside the labelled
    element than outside, relative to all words; a feature seen less than 100
    times leans on ``PRIOR``. Without labelled pages the weights are ``PRIOR``.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[tuple[str, bool]] = Counter()
        for batch in batches:
            for page in batch["html"]:
                for feature, text, _, inside in tokens(page):
                    seen[feature, inside] += len(text.split()) if feature[0] == "w" else 1
        yield pd.DataFrame([(f, i, n) for (f, i), n in seen.items()], columns=["feature", "inside", "n"])

    labelled = pages.select(F.col("html").cast("string")).where(F.col("html").rlike(r"(?i)<(article|main)[\s>]"))
    total = labelled.count()
    share = min(1.0, sample_rows / total) if total else 0.0
    sample = labelled.where(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < int(share * 1_000_000))
    counts = sample.mapInPandas(count, "feature string, inside boolean, n long").groupBy("feature", "inside")
    with small_batches(pages.sparkSession):
        rows = counts.agg(F.sum("n").alias("n")).collect()  # a few features
    seen = {(r["feature"], r["inside"]): r["n"] for r in rows}
    weights = dict(PRIOR)
    for feature in PRIOR:
        inside, outside = seen.get((feature, True), 0), seen.get((feature, False), 0)
        learnt = math.log((inside + 1) / (outside + 1)) / 4
        trust = (inside + outside) / (inside + outside + 100)
        # A feature keeps its sign, and one advert amid a text must not outweigh the text after it.
        score = trust * max(-0.5, min(3.0, learnt)) + (1 - trust) * PRIOR[feature]
        weights[feature] = score if score * PRIOR[feature] > 0 else PRIOR[feature]
    return weights


def main_text(page: Column, weights: dict[str, float]) -> Column:
    """Main text of a column of pages; empty if there is none or the page is null."""

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([content(p, weights) for p in batch], dtype=object)

    return texts(page.cast("string"))


def extract(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page; other columns are ignored."""
    return pages.select("page_id", "url", main_text(F.col("html"), weights).alias("text"))
