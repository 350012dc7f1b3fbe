"""Main text of web pages, by text density.

A streaming parser turns a page into lines, one per block element, and leaves
out what is marked as menu, advert, notice, comment and the like.  A line's
ratio of characters to tags, smoothed over its neighbours, tells running text
from furniture.  Articles that a page marks are its text, in page order.  On
other pages the lines above the threshold point to the smallest region that
holds all of them; all of that region's lines are the text, short ones too.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong "
    "sub sup time tt u var wbr img".split()
)
#: Elements that never hold article text.
LEFT_OUT = frozenset(
    "aside button dialog footer form head iframe menu nav noscript object script select style svg template textarea".split()
)
#: Names in class, id and role that mark the same.
LEFT_OUT_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo related respond "
    "search share sidebar social sponsor sponsored subscribe toolbar".split()
)
#: Words that may stand beside those in a longer name, such as main-nav or comment-list.
BESIDE = frozenset(
    "area bar block body bottom box buttons container content footer global header holder icons inner item items left links list "
    "main message outer overlay page panel primary right secondary section site slot this top unit widget widgets wrap wrapper".split()
)
#: Words that mark reader comments.
COMMENTS = frozenset("comment comments disqus respond".split())
#: Words that mark a name whatever stands before them, as in post-comments or google-ads, unless it tells what a page has.
MARKING_ENDS = COMMENTS | frozenset("ad ads advert advertisement adverts".split())
TELLING = frozenset("has have hide no show with without".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that a start tag ends when their own end tag is missing.
ENDED_BY = {
    **dict.fromkeys(
        "address article aside blockquote details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
        "hr main menu nav ol p pre section table ul".split(),
        frozenset(("p",)),
    ),
    "li": frozenset(("li", "p")),
    **dict.fromkeys(("dd", "dt"), frozenset(("dd", "dt", "p"))),
    **dict.fromkeys(("td", "th"), frozenset(("td", "th", "p"))),
    "tr": frozenset(("tr", "td", "th", "p")),
}
REGIONS = frozenset("article body div html main section table td".split())
ARTICLES = frozenset(("article", "main"))

_SPACES = re.compile(r"[\x20\x09-\x0D]+")
_WORDS = re.compile(r"[a-z]+")


def marks(name: str, known: frozenset[str] = LEFT_OUT_WORDS) -> bool:
    """Whether a whole name stands for furniture, by the words in ``known``."""
    words = _WORDS.findall(name)
    if known.isdisjoint(words):
        return False
    return all(w in known or w in BESIDE for w in words) or (words[-1] in MARKING_ENDS & known and TELLING.isdisjoint(words))


def left_out(tag: str, attrs: list[tuple[str, str | None]], in_article: bool = False) -> bool:
    """Whether a class, id or role marks an element as furniture.

    A heading's id is an anchor that readers jump to and marks nothing; those of
    other elements inside an article mark reader comments only.
    """
    for key, value in attrs:
        if key not in ("class", "role", "id") or (key == "id" and tag in HEADINGS):
            continue
        known = COMMENTS if key == "id" and in_article else LEFT_OUT_WORDS
        if any(marks(name, known) for name in (value or "").lower().split()):
            return True
    return False


class _Lines(HTMLParser):
    """Collects (text, number of tags, regions around it) for each block of a page.

    Elements are numbered by their start tags; those in ``spared`` are never left out.
    """

    def __init__(self, spared: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, tuple[int, ...]]] = []
        self.articles: set[int] = set()
        self.open: list[str] = []
        self.numbers: list[int] = []
        self.started = 0
        self.spared = spared
        #: Elements around an article or main that is left out with them.
        self.around: dict[str, set[int]] = {"article": set(), "main": set()}
        self.shown: set[str] = set()
        self.regions: list[int] = []
        self.hidden_at: int | None = None
        self.text: list[str] = []
        self.tags = self.count = 0

    def end_line(self) -> None:
        text = _SPACES.sub(" ", "".join(self.text)).strip(" ")
        if text:
            self.lines.append((text, self.tags, tuple(self.regions)))
        self.text, self.tags = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden_at is None:
            self.tags += 1
            if tag == "br":
                self.text.append(" ")
            elif tag not in INLINE:
                self.end_line()
        self.end_unclosed(tag)
        if tag in VOID:
            return
        self.started += 1
        self.open.append(tag)
        self.numbers.append(self.started)
        if self.hidden_at is not None:
            # A form may wrap a whole page; articles in an aside, a menu and the like are teasers.
            if tag in ARTICLES and not (LEFT_OUT - {"form"}).intersection(self.open[self.hidden_at - 1 :]):
                self.around[tag].update(self.numbers[self.hidden_at - 1 :])
            return
        in_article = not self.articles.isdisjoint(self.regions)
        page_header = tag == "header" and not in_article
        furniture = tag in LEFT_OUT or page_header or any(k == "hidden" for k, _ in attrs)
        if not furniture and tag not in ARTICLES and tag not in ("body", "html"):
            furniture = left_out(tag, attrs, in_article)
        if furniture and self.started not in self.spared:
            self.hidden_at = len(self.open)
        elif tag in REGIONS:
            self.count += 1
            self.regions.append(self.count)
            if tag in ARTICLES:
                self.articles.add(self.count)
                self.shown.add(tag)

    def end_unclosed(self, tag: str) -> None:
        """Ends the paragraph, list item or cell that the start of ``tag`` ends."""
        ended = ENDED_BY.get(tag, ())
        while ended:
            at = len(self.open) - 1
            while at >= 0 and self.open[at] in INLINE:
                at -= 1
            if at < 0 or self.open[at] not in ended:
                return
            last = self.open[at]
            self.close_from(at)
            if last == tag:
                return

    def close_from(self, at: int) -> None:
        """Closes the open elements from place ``at`` on."""
        while len(self.open) > at:
            last = self.open.pop()
            self.numbers.pop()
            if self.hidden_at is None:
                if last in REGIONS:
                    self.regions.pop()
            elif len(self.open) < self.hidden_at:
                self.hidden_at = None

    def handle_endtag(self, tag: str) -> None:
        if tag not in self.open:
            return
        if self.hidden_at is None and tag not in INLINE:
            self.end_line()
        at = len(self.open) - 1
        while self.open[at] != tag:
            at -= 1
        self.close_from(at)

    def handle_data(self, data: str) -> None:
        if self.hidden_at is None:
            self.text.append(data)


def dense(ratios: np.ndarray) -> np.ndarray:
    """Which lines have a text-to-tag ratio, smoothed and their own, of at least half the smoothed mean."""
    offsets = np.arange(-2, 3)
    weights = np.exp(-(offsets**2) / 2)
    smooth = np.convolve(ratios, weights, "full")[2:-2] / np.convolve(np.ones(len(ratios)), weights, "full")[2:-2]
    return np.minimum(smooth, ratios) >= smooth.mean() / 2


def parsed(html: str) -> _Lines:
    """The lines of a page; what holds its main, or its only articles, is not left out."""
    parser = _Lines()
    for _ in range(2):
        parser.feed(html)
        parser.close()
        parser.end_line()
        spared = parser.around["main"] | (set() if "article" in parser.shown else parser.around["article"])
        if not spared or parser.spared:
            break
        parser = _Lines(frozenset(spared))
    return parser


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty for null, empty or textless pages."""
    parser = parsed(html or "")
    lines = parser.lines
    if not lines:
        return ""
    sizes = np.array([len(text) for text, _, _ in lines])
    chosen = dense(sizes / np.array([max(tags, 1) for _, tags, _ in lines]))
    around = [set(regions) for (_, _, regions), is_dense in zip(lines, chosen.tolist()) if is_dense]
    wanted = parser.articles
    if all(wanted.isdisjoint(regions) for regions in around):
        shared = set.intersection(*around) if around else set()
        wanted = {max(shared)} if shared else set()
    return "\n".join(text for text, _, regions in lines if not wanted or not wanted.isdisjoint(regions))


def extracted(html: Column) -> Column:
    """``main_text`` as a Spark column."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype="object")

    return extract(html)
