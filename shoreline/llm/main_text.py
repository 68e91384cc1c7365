"""Main text of web pages by text-to-tag ratio.

A streaming parser turns each page into lines (blocks of text) with the
number of tags met in each. The ratio of characters to tags, smoothed over
neighbouring lines with a Gaussian, is high in articles and low in lists of
links. Regions of the page with lines above a threshold show where the article
is; the element that holds it is then kept whole, so short paragraphs,
sections and table cells inside an article survive. Parts that are never article
text (menus, footers, forms, scripts, adverts, comments) are left out while
parsing, by tag or by their class, id or role.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIDDEN_TAGS = {"aside", "button", "footer", "form", "head", "header", "iframe", "math", "nav",
               "noscript", "object", "script", "select", "style", "svg", "template", "textarea"}
HIDDEN_WORDS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs",
                "comment", "comments", "consent", "cookie", "cookies", "disqus", "footer", "header",
                "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
                "related", "share", "sharing", "sidebar", "social", "sponsored", "subscribe"}
# Parts of names that say where or what kind of box, but not what is in it.
PLACE_WORDS = {"area", "bar", "block", "bottom", "box", "buttons", "container", "inner", "item", "items", "left", "links", "list", "main",
               "outer", "page", "panel", "primary", "right", "row", "secondary", "section", "site", "slot", "top", "unit", "widget", "wrap", "wrapper"}
SHOWN, IN_FORM, HIDDEN = 0, 1, 2
INLINE_TAGS = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font",
               "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike",
               "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
HEAD_TAGS = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "center", "details", "dialog", "dir", "div", "dl",
                  "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header",
                  "hgroup", "hr", "li", "dd", "dt", "main", "menu", "nav", "ol", "p", "pre", "search", "section",
                  "summary", "table", "ul"}
CELLS, ROWS = {"td", "th"}, {"td", "th", "tr"}
GROUPS = ROWS | {"caption", "colgroup", "tbody", "tfoot", "thead"}
IN_TABLE, IN_FLOW = {"table", "template"}, {"button", "caption", "object", "table", "td", "template", "th"}
IN_LIST = IN_FLOW | {"dl", "menu", "ol", "ul"}
# Start tag: the open elements it ends, and those beyond which it ends nothing.
IMPLIED_ENDS = {"li": ({"li"}, IN_LIST), "dt": ({"dd", "dt"}, IN_LIST), "dd": ({"dd", "dt"}, IN_LIST),
                "option": ({"option"}, {"select"}), "optgroup": ({"optgroup", "option"}, {"select"}),
                "td": (CELLS, IN_TABLE), "th": (CELLS, IN_TABLE), "tr": (ROWS, IN_TABLE),
                "tbody": (GROUPS, IN_TABLE), "tfoot": (GROUPS, IN_TABLE), "thead": (GROUPS, IN_TABLE)}
REGION_TAGS = {"article", "body", "div", "main", "section", "table", "td"}


def names_hidden_part(attrs: list[tuple[str, str | None]]) -> bool:
    """Whether a class, id or role as a whole names something that isn't article text.

    ``ad-box`` does; ``category-social``, ``no-sidebar`` and ``share-price`` don't.
    """
    for key, value in attrs:
        if key in ("class", "id", "role") and value:
            for name in value.lower().split():
                words = {w for w in re.split(r"[^a-z]+", name) if w}
                if words & HIDDEN_WORDS and words <= HIDDEN_WORDS | PLACE_WORDS:
                    return True
    return False


class PageLines(HTMLParser):
    """Collects ``(region, characters per tag, text)`` for each block of a page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, int]] = [("", SHOWN, 0)]  # tag, whether shown, region
        self.lines: list[tuple[int, float, str]] = []
        self.regions: list[tuple[str, int]] = [("", 0)]  # tag and the region around it
        self.tags, self.parts = 1, []

    def end_line(self):
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((self.open[-1][2], len(text) / self.tags, text))
        self.tags, self.parts = 1, []

    def end_open(self, ended: set[str], beyond: set[str]):
        """Close the outermost open element of ``ended`` that lies inside all of ``beyond``."""
        cut = None
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] in ended:
                cut = depth
            elif self.open[depth][0] in beyond:
                break
        if cut is not None:
            del self.open[cut:]

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE_TAGS:
            self.end_line()
        # HTML lets authors leave out these end tags; what follows is a sibling, not a child.
        if self.open[-1][0] == "head" and tag not in HEAD_TAGS:
            self.end_line()
            self.open.pop()
        if tag in IMPLIED_ENDS:
            self.end_open(*IMPLIED_ENDS[tag])
        if tag in ENDS_PARAGRAPH:
            self.end_open({"p"}, IN_FLOW)
        self.tags += 1
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID_TAGS:
            return
        _, hidden, region = self.open[-1]
        if tag in REGION_TAGS:
            self.regions.append((tag, region))
            region = len(self.regions) - 1
        if tag in ("article", "main"):  # some sites wrap the whole page in a form
            hidden = SHOWN if hidden == IN_FORM else hidden
        elif tag in HIDDEN_TAGS or (tag not in ("html", "body") and names_hidden_part(attrs)):
            hidden = max(hidden, IN_FORM if tag == "form" else HIDDEN)
        self.open.append((tag, hidden, region))

    def handle_endtag(self, tag):
        if tag not in INLINE_TAGS:
            self.end_line()
        self.tags += 1
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                del self.open[depth:]
                return
            if tag in INLINE_TAGS and self.open[depth][0] not in INLINE_TAGS:
                return

    def handle_data(self, data):
        if not self.open[-1][1]:
            self.parts.append(data)


def smoothed(values: np.ndarray, spread: float = 0.5, radius: int = 2) -> np.ndarray:
    """Gaussian smoothing, with weights renormalised at both ends."""
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / spread) ** 2)
    full = lambda x: np.convolve(x, kernel)[radius:radius + len(x)]
    return full(values) / full(np.ones(len(values)))


def content_regions(regions: list[tuple[str, int]], dense: dict[int, float]) -> set[int]:
    """The outermost regions to keep whole, given the size of the dense text in each.

    Where article or main elements hold most of the dense text, the outermost
    of these are kept. On other pages it is the smallest region that holds all
    dense text.
    """
    def around(region: int) -> list[int]:
        path = [region]
        while region:
            region = regions[region][1]
            path.append(region)
        return path[::-1]

    paths = {region: around(region) for region in dense}
    named = {region: r for region, path in paths.items() if (r := next((r for r in path if regions[r][0] in ("article", "main")), None)) is not None}
    if 2 * sum(dense[region] for region in named) >= sum(dense.values()):
        return set(named.values())
    return {[same[0] for same in zip(*paths.values()) if len(set(same)) == 1][-1]}


def main_text(html: str | None, strictness: float = 0.5) -> str:
    """The article's blocks joined by blank lines; empty if the page has none.

    Text is dense where its smoothed ratio reaches ``strictness`` times the
    page's mean ratio per character. Every visible block of the element that
    holds the dense text is kept.
    """
    page = PageLines()
    page.feed(html or "")
    page.close()
    page.end_line()
    if not page.lines:
        return ""
    regions = np.array([line[0] for line in page.lines])
    ratios = smoothed(np.array([line[1] for line in page.lines]))
    sizes = np.array([len(line[2]) for line in page.lines], dtype=float)
    threshold = strictness * min((ratios * sizes).sum() / sizes.sum(), np.median(ratios) * 4)
    dense = ratios >= threshold
    held = np.bincount(regions[dense], sizes[dense])
    kept = content_regions(page.regions, {int(r): held[r] for r in np.flatnonzero(held)})
    for region, (_, outer) in enumerate(page.regions):  # outer regions come first
        if outer in kept:
            kept.add(region)
    return "\n\n".join(text for region, _, text in page.lines if region in kept)


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                      html_column: str = "html") -> DataFrame:
    """One row per page: id, url, ``text`` and ``n_chars`` (its code points).

    A null or empty page gives empty text. Character references are decoded
    and white space inside a block becomes one space. Repeated rows give
    repeated results; other columns are not read.
    """
    source = pages.select(F.col(id_column), F.col(url_column), F.col(html_column).alias("text"))
    schema = source.withColumn("n_chars", F.lit(0).cast("bigint")).schema

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["text"] = [main_text(html) for html in batch["text"]]
            batch["n_chars"] = batch["text"].str.len().astype("int64")
            yield batch

    return source.mapInPandas(extract, schema)
