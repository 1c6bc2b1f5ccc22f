"""The main text of web pages.

The standard library's parser streams a page's events.  Every block of the
page (a paragraph, a heading, a list entry) is a line with a text-to-tag
ratio.  The ratios are smoothed with a Gaussian and split into two clusters
by a threshold.  The dense cluster tells which region of the page holds the
content; all lines of that region are kept, short ones too, except what its
markup declares to be something else: menus, adverts, forms, comments.  A
declaration by a name, or by a form, does not count for an element that holds
the article itself.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin and end a line.
BLOCK = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that a content region can be.
REGION = frozenset("article body div main section table td".split())
#: Elements that never hold article text.
OTHER = frozenset(
    "annotation annotation-xml aside audio button canvas dialog embed footer head iframe input label menu nav noscript object script select "
    "style svg template textarea title video".split()
)
#: Elements whose end tag may be left out: what they end when they begin, and the elements that this does not reach beyond.
ENDS = {
    **dict.fromkeys(["li"], (frozenset(["li"]), frozenset("ul ol menu dir".split()))),
    **dict.fromkeys(["dt", "dd"], (frozenset(["dt", "dd"]), frozenset(["dl"]))),
    **dict.fromkeys(["td", "th"], (frozenset(["td", "th"]), frozenset(["tr", "table"]))),
    **dict.fromkeys(["tr"], (frozenset(["tr"]), frozenset(["table"]))),
    **dict.fromkeys(["tbody", "tfoot"], (frozenset("thead tbody tfoot".split()), frozenset(["table"]))),
}
#: Names in class, id or role that declare an element to be no article text.
OTHER_NAMES = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising breadcrumb breadcrumbs consent cookie cookies footer masthead menu menubar "
    "nav navbar navigation newsletter pagination popup promo promoted related share sharing sidebar social sponsor sponsored subscribe toolbar".split()
)
#: Names that do so only when they stand alone.
WHOLE_NAMES = frozenset(
    "alert alertdialog banner complementary contentinfo modal notice notices recommended related-articles related-posts search search-form "
    "site-header widget widget-area".split()
)
#: Last words of a compound name that say no more than the word before them.
BOXES = frozenset("area banner bar block box buttons container form inner item items links list notice section signup slot thread unit wrap wrapper".split())
#: First words of names that describe a page's layout.
LAYOUTS = frozenset("has is no with without".split())
#: Those of readers' comments, which may be articles of their own.
COMMENT_NAMES = frozenset("comment comments commentlist disqus replies respond".split())
#: Elements whose id names their subject.
TITLED = frozenset("h1 h2 h3 h4 h5 h6 section".split())


def subject(name: str) -> str:
    """What a class name stands for.  Of a compound that is its last word
    which is not just some box: ``comments`` for ``user-comments``, ``ad``
    for ``ad-block``, but ``work`` for ``related-work``."""
    words = [w for w in re.split("[-_]+", name) if w]
    if not words or words[0] in LAYOUTS:
        return ""
    while len(words) > 1 and words[-1] in BOXES:
        words.pop()
    return words[-1]


class Aside(NamedTuple):
    """An element declared to be no article text by a name or as a form."""

    parent: int
    region: int
    in_article: bool
    is_comments: bool


class PageLines(HTMLParser):
    """Collects the lines of a page: text, number of tags, region and aside."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, int, bool, int]] = []  # tag, region and aside around its content, whether it is hidden
        self.open: Counter[str] = Counter()
        self.regions: list[tuple[int, str]] = [(-1, "")]  # parent and tag
        self.asides: list[Aside] = []
        self.lines: list[tuple[str, int, int, int]] = []
        self.text: list[str] = []
        self.tags = 1

    def end_line(self) -> None:
        line = " ".join("".join(self.text).split())
        if line:
            _, region, _, aside = self.stack[-1] if self.stack else ("", 0, False, -1)
            self.lines.append((line, self.tags, region, aside))
            self.tags = 1
        self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCK:
            self.end_line()
            if self.open["p"]:
                self.handle_endtag("p")  # a block ends an open paragraph
            if tag in ENDS:
                self.end_omitted(*ENDS[tag])
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        _, region, hidden, aside = self.stack[-1] if self.stack else ("", 0, False, -1)
        if not hidden:
            hidden = tag in OTHER or (tag == "header" and not (self.open["article"] or self.open["main"]))
        if not hidden and attrs and tag not in ("html", "body", "article", "main"):
            hidden = any(k == "hidden" for k, _ in attrs)
        if not hidden and (attrs or tag == "form") and tag not in ("html", "body", "article", "main"):
            judged = ("class", "role") if tag in TITLED else ("class", "role", "id")
            names = {n for k, v in attrs if k in judged for n in (v or "").lower().split()}
            subjects = set(map(subject, names))
            is_comments = not COMMENT_NAMES.isdisjoint(subjects)
            if tag == "form" or is_comments or not (OTHER_NAMES.isdisjoint(subjects) and WHOLE_NAMES.isdisjoint(names)):
                is_comments |= aside >= 0 and self.asides[aside].is_comments
                self.asides.append(Aside(aside, region, self.open["article"] > 0, is_comments))
                aside = len(self.asides) - 1
        if tag in REGION:
            self.regions.append((region, tag))
            region = len(self.regions) - 1
        self.stack.append((tag, region, hidden, aside))
        self.open[tag] += 1

    def end_omitted(self, ended: frozenset[str], within: frozenset[str]) -> None:
        """Ends the innermost open element of ``ended``, unless one of ``within`` lies inside it."""
        if any(self.open[t] for t in ended):
            tag = next(t for t, *_ in reversed(self.stack) if t in ended or t in within)
            if tag in ended:
                self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK:
            self.end_line()
        if self.open[tag]:
            while True:
                top = self.stack.pop()[0]
                self.open[top] -= 1
                if top == tag:
                    break

    def handle_data(self, data: str) -> None:
        if not (self.stack and self.stack[-1][2]):
            self.text.append(data)

    def close(self) -> None:
        super().close()
        self.end_line()


def dense_lines(ratios: np.ndarray, width: float = 1.0) -> np.ndarray:
    """Which lines belong to the dense cluster of the smoothed ratios."""
    reach = int(3 * width) + 1
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / width) ** 2)
    smooth = np.convolve(ratios, kernel)[reach:-reach] / np.convolve(np.ones(len(ratios)), kernel)[reach:-reach]
    threshold, before = smooth.mean(), None
    while threshold != before and (smooth < threshold).any():
        before = threshold
        threshold = (smooth[smooth < before].mean() + smooth[smooth >= before].mean()) / 2
        if abs(threshold - before) < 1e-6 or not (smooth < threshold).any() or not (smooth >= threshold).any():
            break
    return smooth >= min(threshold, smooth.max())


def article_lines(page: PageLines) -> list[tuple[str, int, int, int]]:
    """The lines of a page outside its asides.  An aside counts as part of the
    page if it holds the only article, or most of the dense text while no
    single article stands outside."""
    if not page.asides:
        return page.lines

    def around(region: int) -> list[int]:
        found = []
        while region >= 0:
            found.append(region)
            region = page.regions[region][0]
        return found

    held: Counter[int] = Counter()
    outside: set[int] = set()  # outermost articles with text outside all asides
    with_article: set[int] = set()
    total = 0
    for (text, _, region, aside), is_dense in zip(page.lines, dense_lines(np.array([len(x[0]) / x[1] for x in page.lines]))):
        size = len(text) if is_dense else 0
        total += size
        articles = [r for r in around(region) if page.regions[r][1] in ("article", "main")]
        if aside < 0:
            outside.update(articles[-1:])
        while aside >= 0:
            held[aside] += size
            # Regions are numbered in page order: a later one is inside the aside.
            if articles and articles[0] > page.asides[aside].region:
                with_article.add(aside)
            aside = page.asides[aside].parent
    kept = {-1}
    for i, a in enumerate(page.asides):
        others = outside.difference(around(a.region))
        most = 2 * held[i] > total and len(others) != 1
        only = i in with_article and not (others or a.in_article or a.is_comments)
        if a.parent in kept and (most or only):
            kept.add(i)
    return [x for x in page.lines if x[3] in kept]


def main_text(html: str | None) -> str:
    """The text of a page's article; empty if it has none.

    Blocks are joined by one space in page order, and white space in a block
    becomes one space.  The region is the innermost article, or else main
    element, that holds half of the dense text; a page without one gives the
    innermost element that holds all of it."""
    page = PageLines()
    page.feed(html or "")
    page.close()
    lines = article_lines(page)
    if not lines:
        return ""
    dense = dense_lines(np.array([len(text) / tags for text, tags, *_ in lines]))
    held: Counter[int] = Counter()
    for (text, _, region, _), is_dense in zip(lines, dense):
        while is_dense and region >= 0:
            held[region] += len(text)
            region = page.regions[region][0]
    total = held[0]
    # Regions are numbered in page order, so of nested ones the innermost is the last.
    best = max((r for r, n in held.items() if n == total), default=0)
    for tag in ("main", "article"):
        best = max((r for r, n in held.items() if 2 * n >= total and page.regions[r][1] == tag), default=best)
    inside = {best}
    for r in range(best + 1, len(page.regions)):
        if page.regions[r][0] in inside:
            inside.add(r)
    return " ".join(text for text, _, region, _ in lines if region in inside)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` per row of ``pages``.  A NULL or empty
    page has an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [main_text(h.as_py()) for h in b.column(2)]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
