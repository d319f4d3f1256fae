"""Main text of web pages, by the density of text among their tags.

A page passes once through the standard library's event parser. Its text falls
into blocks, the lines that a browser would break it into. Each block has a
ratio of text to tags; the ratios are smoothed with a Gaussian along the page,
so that a short paragraph between long ones counts as part of them, and split
into two clusters by a threshold. The dense blocks choose the element that
holds the article, and the clusters also decide about the parts in it.

What is left out:

* scripts, styles, buttons, menus, footers and sidebars, by their elements;
* parts whose class, id or role says just that they are adverts, notices, comments
  and the like. A longer name that only has such a word, as in related-work or
  share-price, counts only where the part is thin in text, too;
* forms, and lists or parts of little but links.

A form or a named part around the page's article is a wrapper and stays, and a
name such as no-sidebar or with-comments says nothing about the part itself.
All else in the article stays, however short. Time is linear in the page.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Elements without readable text of their own.
SILENT = {
    "script", "style", "noscript", "template", "iframe", "svg", "math", "object", "canvas", "audio", "video", "title", "button", "select",
    "textarea", "datalist",
}
# Elements that hold something other than main text.
ASIDE = {"nav", "footer", "aside", "dialog", "menu"}
# Elements without content and end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that may hold the main text as a whole, and other parts of a page.
HOLDERS = {"article", "main", "section", "div", "td"}
PARTS = HOLDERS | {"ul", "ol", "dl", "table"}
# Elements inside a line of text.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
    "tt", "u", "var", "wbr",
}
# Elements whose end tag may be missing before these; a paragraph ends before any block.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
# Words for what readers or advertisers add, for other parts beside an article, and
# words that say nothing about a part.
ADDED = set("ad ads advert adverts advertisement advertising comment comments disqus replies sponsored sponsor".split())
BESIDE = set(
    "banner breadcrumb breadcrumbs consent cookie cookies footer gdpr login masthead menu modal nav navbar navigation newsletter notice"
    " notices pagination popup promo promos promotion related search share sharing sidebar signup skip social subscribe toolbar widget"
    " complementary contentinfo".split()
)
PLAIN = set(
    "area articles bar block body bottom box buttons card container content form group icons inner item items left link links list main"
    " outer page panel posts right row section site slot stories thread to top unit wrap wrapper".split()
)
# Names that say what a page or part has or lacks, not what it is.
HAVING = {"no", "not", "has", "have", "with", "without"}
# How far a block's ratio spreads to its neighbours.
SMOOTHING = 2.0
# Below this factor between the clusters, a page has only one kind of text.
CONTRAST = 4.0

# What an element's tag and names say about it.
TEXT, HIDDEN, FORM, NAMED, HINTED = range(5)


def named(tag: str, attrs: list[tuple[str, str | None]]) -> int:
    """What the class, id and role of an element say about it."""
    found = TEXT
    for name, value in attrs:
        # The id of a heading or paragraph is a place to link to.
        if not value or name not in ("class", "id", "role") or name == "id" and tag[0] in "hp":
            continue
        for part in value.lower().split():
            words = {word for word in re.split(r"[\W_\d]+", part) if word}
            if HAVING & words or not words & (ADDED | BESIDE):
                continue
            if words <= ADDED | PLAIN:
                return HIDDEN
            # Ids of whole sections are often made from their headings.
            sure = words <= ADDED | BESIDE | PLAIN and (name != "id" or len(words) > 1 or tag != "section")
            found = NAMED if sure or found == NAMED else HINTED
    return found


class PageParts(HTMLParser):
    """Collects a page's blocks of text and the elements that hold them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool]] = []  # tag, and whether its text is unreadable
        self.counts: Counter[str] = Counter()  # open elements by tag
        self.silent = 0
        self.parents, self.kinds, self.says, self.at = [0], ["html"], [TEXT], 0
        self.titles: list[int] = []  # elements with a heading of the first level
        self.parts: list[str] = []
        self.tags = self.linked = 0
        self.link = self.skipped = False  # inside a link, and one that is left out
        self.blocks: list[tuple[str, int, int, int]] = []  # text, tags, letters in links, element

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.blocks.append((text, self.tags, self.linked, self.at))
            self.tags = 0
        self.parts, self.linked, self.link, self.skipped = [], 0, False, False

    def leave(self) -> str:
        tag, silent = self.open.pop()
        self.counts[tag] -= 1
        if silent:
            self.silent -= 1
        else:
            self.at = self.parents[self.at]
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        breaks = tag not in INLINE and tag not in SILENT
        if breaks and not self.silent:
            self.end_block()
            while self.open and (tag in ENDED_BY.get(self.open[-1][0], ()) or self.open[-1][0] == "p"):
                self.leave()
        if tag in VOID or tag in ("html", "head", "body"):
            return
        if self.silent or tag in SILENT:
            self.silent += 1
            self.open.append((tag, True))
            self.counts[tag] += 1
            return
        if tag in INLINE:
            if tag == "a":
                self.link, self.skipped = True, named(tag, attrs) in (HIDDEN, NAMED)
            return
        says = TEXT if tag in ("article", "main") else named(tag, attrs)
        if tag in ASIDE or tag == "header" and not self.counts["article"] and not self.counts["main"]:
            says = HIDDEN
        elif tag == "form" and says != HIDDEN:
            says = FORM
        if says != TEXT or tag in PARTS:
            self.open.append((tag, False))
            self.counts[tag] += 1
            self.parents.append(self.at)
            self.kinds.append(tag)
            self.says.append(says)
            self.at = len(self.parents) - 1
        if tag == "h1":
            self.titles.append(self.at)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag == "a":
            self.link = self.skipped = False
        if not self.silent and tag not in INLINE and tag not in SILENT:
            self.end_block()
        if self.counts[tag]:
            if self.silent and not self.open[-1][1]:
                self.end_block()
            while self.leave() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self.silent or self.skipped:
            return
        self.parts.append(data)
        if self.link:
            self.linked += len(data.strip())


def dense(sizes: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Which blocks lie in regions of much text and few tags."""
    ratios = np.log1p(sizes / np.maximum(1, tags))
    reach = np.arange(-int(3 * SMOOTHING), int(3 * SMOOTHING) + 1)
    weights = np.exp(-0.5 * (reach / SMOOTHING) ** 2)
    # Near the ends of a page only the neighbours that exist count.
    smooth = np.convolve(ratios, weights)[len(reach) // 2 :][: len(ratios)]
    smooth /= np.convolve(np.ones(len(ratios)), weights)[len(reach) // 2 :][: len(ratios)]
    low, high = smooth.min(), smooth.max()
    while high - low >= np.log(CONTRAST):  # two clusters; the threshold lies between their means
        above = smooth >= (low + high) / 2
        means = smooth[~above].mean(), smooth[above].mean()
        if np.allclose(means, (low, high)):
            return above
        low, high = means
    return np.ones(len(ratios), bool)


def main_text(html: str) -> str:
    """The article of a page as one line; empty if the page has no text."""
    page = PageParts()
    page.feed(html)
    page.close()
    page.end_block()
    if not page.blocks:
        return ""
    texts, tags, links, places = zip(*page.blocks, strict=True)
    sizes, tags, links, places = np.array([len(text) for text in texts]), np.array(tags), np.array(links), np.array(places)
    parents, kinds, says = page.parents, page.kinds, page.says
    elements = range(1, len(parents))  # each after the one that holds it

    def sums(values: np.ndarray) -> list[float]:
        """Per element, the sum over the blocks in it at any depth."""
        totals = np.bincount(places, values, len(parents)).tolist()
        for part in reversed(elements):
            totals[parents[part]] += totals[part]
        return totals

    hidden, article = [False] * len(parents), [False] * len(parents)
    for part in elements:
        hidden[part] = hidden[parents[part]] or says[part] == HIDDEN
        article[part] = article[parents[part]] or kinds[part] in ("article", "main")
    rich = dense(sizes, tags)
    left = sizes * ~np.array(hidden)[places]
    size, full, linked = sums(left), sums(left * rich), sums(np.minimum(links, left))
    own = sums(left * np.array(article)[places])
    for part in elements:
        thin = full[part] < size[part] / 2 or linked[part] > size[part] / 2
        share = own[part] / own[0] if own[0] else size[part] / max(1, size[0])
        hidden[part] = (
            hidden[part]
            or hidden[parents[part]]
            or says[part] == FORM and share < 0.5
            or says[part] == NAMED and share < 0.9
            or says[part] == HINTED and share < 0.9 and thin
            # A menu without a name.
            or kinds[part] in PARTS and share < 0.5 and full[part] < size[part] / 2 and linked[part] > 0.8 * size[part]
        )
    shown = ~np.array(hidden)[places]
    votes = sums(sizes * shown * rich)
    if not votes[0]:
        votes = sums(sizes * shown)
    # The innermost article with most votes, or else the innermost element with nearly
    # all. If the page has one title, it must be in it.
    titles = [part for part in page.titles if not hidden[part]]
    around = set(elements)
    if len(titles) == 1:
        around = {part := titles[0]}
        while part := parents[part]:
            around.add(part)
    fits = [part for part in elements if not hidden[part] and part in around]
    best = max((part for part in fits if kinds[part] in ("article", "main") and votes[part] > votes[0] / 2), default=0)
    if not best:
        best = max((part for part in fits if kinds[part] in HOLDERS and votes[part] >= 0.9 * votes[0] > 0), default=0)
        # Dense text right beside it belongs to it.
        beside = np.bincount(places, sizes * shown * rich, len(parents))
        while best and beside[parents[best]]:
            best = parents[best]
    inside = [not best] * len(parents)
    inside[best] = True
    for part in elements:
        inside[part] = inside[part] or inside[parents[part]]
    return " ".join(text for text, place, seen in zip(texts, places.tolist(), shown.tolist(), strict=True) if seen and inside[place])


def extract_pages(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text (empty if none) and n_chars. A null
    html counts as empty. Nothing is shuffled."""

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [main_text(html) if html else "" for html in part.column(2).to_pylist()]
                sizes = pa.array(map(len, texts), pa.int64())
                columns = [part.column(0), part.column(1), pa.array(texts, pa.string()), sizes]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
