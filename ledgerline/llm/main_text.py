"""The main text of web pages.

A page becomes a tree of block elements. Every paragraph earns points for its length and its
commas, less the share of its text that stands in links, and passes them on to the elements
around it, half as many with each step up. The element with most points holds the article.
If it is only a part of an ``article`` or ``main`` element, that whole element is taken, and
siblings with a good share of its points. Elsewhere everything beside it that reads as text is
kept: what is long and has few links, and short parts, such as titles, before other kept ones.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
comments neither earn points nor reach the result, wherever they stand. Nothing else inside
the kept elements is dropped. A form, a header or an element with such a name that holds most of
the page's text is only a wrapper, and stays. A page that is NULL, empty or without text gives ''.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read

#: Elements that stand inside a line of text; all others begin a new block.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd
    label mark q rb rp rt ruby s samp small span strike strong sub sup time tt u var wbr
    math annotation maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom
    mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder
    munderover semantics""".split())
VOID = frozenset("""area base br col embed hr img input link meta param source track wbr""".split())
#: Elements that never hold article text.
DROPPED = frozenset("""aside audio button canvas datalist dialog footer head iframe map menu nav
    noscript object script select style svg template textarea title video""".split())
#: Names of reader comments, which can be longer than the article.
READERS = frozenset("""comment comments commenter commenters disqus replies""".split())
#: Words that mark comments, notices and adverts whatever they are joined with, as in user-comments.
CLEAR = READERS | frozenset("""ad ads advert advertisement adverts consent cookie cookies
    gdpr newsletter sponsored""".split())
#: Words that turn a name into a statement about an article, as in has-comments or tag-cookies.
ABOUT = frozenset("""category closed disabled enabled format has is no open tag topic type with
    without""".split())
#: Names, in an element's class, id or role, that mark what is not the article.
DROPPED_NAMES = CLEAR | frozenset("""banner breadcrumb breadcrumbs complementary contentinfo
    footer login menu modal nav navbar navigation notice notices pagination popup promo related
    search share sharing sidebar signup social sponsor subscribe toolbar widget""".split())
#: Words that the other names can be joined with, as in site-footer. Others change their meaning, as
#: in related-work.
JOINED = frozenset("""area article articles bar block bottom box button buttons container entry form
    global group inner item items left link links list main outer page panel policy post posts
    primary privacy right secondary section site slot stories thread top unit wrap wrapper""".split())
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
#: Elements whose ids are links into the text, not names of parts of the page.
TEXT = HEADINGS | frozenset("""blockquote dd dt figure li p pre table td th""".split())
ARTICLE = frozenset(["article", "main"])
#: What a sibling needs of the best element's points, and at the least.
SIBLING_SHARE, SIBLING_POINTS = 0.3, 8.0
#: Outside articles, a sibling's characters that make it long, and its share of links at most.
LONG, LINKED = 80, 0.4

_WORDS = re.compile(r"[^\W\d_]+")
_HUMP = re.compile(r"(?<=[a-z])(?=[A-Z])")
#: Elements that end an open element of the same group.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
         "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@lru_cache(maxsize=10_000)
def _marks(value: str) -> frozenset[str]:
    """The dropped names in a class, id or role."""
    names = [frozenset(_WORDS.findall(_HUMP.sub("-", name).lower())) for name in value.split()]
    return frozenset().union(*[
        words & (DROPPED_NAMES if words <= DROPPED_NAMES | JOINED else CLEAR)
        for words in names if words.isdisjoint(ABOUT)])


class _Element:
    """An open or closed block element; blocks ``first`` to ``last`` stand inside it.

    ``around`` is true if it looks like a part of the article's surroundings.
    """

    __slots__ = ("name", "parent", "dropped", "around", "in_article", "points", "first", "last")

    def __init__(self, name: str, parent: _Element | None, dropped: bool, around: bool, first: int):
        self.name, self.parent, self.dropped, self.around = name, parent, dropped, around
        self.in_article = name in ARTICLE or (parent is not None and parent.in_article)
        self.points, self.first, self.last = 0.0, first, first


class _Page(HTMLParser):
    """Collects the blocks of text of a page, each with the element it stands in."""

    #: Elements in which ``<`` opens neither elements nor comments.
    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea", "title")

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", None, False, False, 0)]
        self.elements = self.open[:]
        self.names = Counter()
        self.blocks: list[tuple[_Element, str, float]] = []
        self.text: list[str] = []
        self.links = self.linked = 0
        self.noted = False  # inside a formula's source code, which browsers do not show

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((self.open[-1], text, min(1.0, self.linked / len(text))))
        self.text, self.linked, self.noted = [], 0, False

    def close_from(self, i: int) -> None:
        self.end_block()
        for element in self.open[i:]:
            element.last = len(self.blocks)
            self.names[element.name] -= 1
        del self.open[i:]

    def _close(self, names: set[str], stop: frozenset = frozenset()) -> None:
        """Close the innermost open element among ``names``, and all inside it."""
        if not any(self.names[name] for name in names):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].name in names:
                self.close_from(i)
                return
            if self.open[i].name in stop:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in INLINE:
            if tag == "br":
                self.text.append(" ")
            self.links += tag == "a"
            self.noted |= tag == "annotation"
            if not self._marked(tag, attrs):
                return
            if tag in VOID:
                return
        self.end_block()
        self._close({"p"}, frozenset(["table", "button", "object"]))
        if tag in _ENDS:
            self._close(_ENDS[tag], frozenset(["ul", "ol", "dl", "table", "select"]))
        if tag in VOID:
            return
        parent = self.open[-1]
        marks = frozenset() if tag in ("html", "body") else self._marked(tag, attrs)
        dropped = parent.dropped or tag in DROPPED or not READERS.isdisjoint(marks)
        around = bool(marks) or tag == "form" or (tag == "header" and not parent.in_article)
        self.open.append(_Element(tag, parent, dropped, around, len(self.blocks)))
        self.elements.append(self.open[-1])
        self.names[tag] += 1

    def _marked(self, tag: str, attrs: list) -> frozenset[str]:
        """The dropped names of an element. Ids that come from headings' texts do not count."""
        keys = {"class", "id", "role"}
        if (tag in TEXT or self.open[-1].name in HEADINGS
                or (tag == "section" and self.names["article"])):
            keys.remove("id")
        return frozenset().union(*[_marks(value) for key, value in attrs if key in keys and value])

    def parse_comment(self, i: int, report: bool = True) -> int:
        """Where the comment at ``i`` ends. An open comment hides the rest of the page."""
        end = self.rawdata.find("-->", i + 2)
        return end + 3 if end >= 0 else len(self.rawdata)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.links -= tag == "a" and self.links > 0
        self.noted &= tag not in ("annotation", "math")
        if tag not in INLINE or self.open[-1].name == tag:
            self._close({tag})

    def handle_data(self, data: str) -> None:
        if self.noted:
            return
        self.text.append(data)
        if self.links:
            self.linked += len(data)


def _points(text: str, linked: float) -> float:
    return (1 + min(len(text) / 100, 10) + text.count(",")) * (1 - linked)


def _drop_surroundings(page: _Page) -> None:
    """Drop what looks like surroundings, except around most of the page's text.

    Where there are articles, only what holds all of them can be such a wrapper.
    """
    points = [0.0, *accumulate(0.0 if element.dropped else _points(text, linked)
                               for element, text, linked in page.blocks)]
    articles = [e for e in page.elements
                if e.name in ARTICLE and not e.dropped and points[e.last] > points[e.first]]
    first = min((e.first for e in articles), default=len(page.blocks))
    last = max((e.last for e in articles), default=0)
    for e in page.elements[1:]:  # parents come before their children
        wrapper = (points[e.last] - points[e.first] > points[-1] / 2
                   and e.first <= first and e.last >= last)
        e.dropped |= e.parent.dropped or (e.around and not wrapper)


def _with_siblings(page: _Page, best: _Element) -> list[tuple[int, int]]:
    """The first and last block of ``best`` and of all that belongs to the same text."""
    shown = [0, *accumulate(not element.dropped for element, _, _ in page.blocks)]
    while best.parent and (shown[best.parent.last] - shown[best.parent.first]
                           == shown[best.last] - shown[best.first]):
        best = best.parent  # a mere wrapper has no siblings, but what it wraps may
    beside = [(e.name, e.first, e.last) for e in page.elements
              if e is not best and e.parent is best.parent]
    beside += [("p", i, i + 1) for i, block in enumerate(page.blocks) if block[0] is best.parent]
    found = []
    for name, first, last in beside:
        texts = [(text, linked) for element, text, linked in page.blocks[first:last]
                 if not element.dropped]
        length = sum(len(text) for text, _ in texts)
        if length and sum(len(text) * linked for text, linked in texts) <= LINKED * length:
            sentence = name == "p" and texts[-1][0].endswith((".", "!", "?", "…", "。"))
            found.append((first, last, length >= LONG or sentence))
    end = max([best.first, *[first for first, _, sure in found if sure]])
    return [(best.first, best.last), *[(first, last) for first, last, sure in found
                                       if sure or first < end]]


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, separated by an empty line."""
    if not html:
        return ""
    page = _Page()
    page.feed(html.replace("<![", "<!"))  # the parser stops at unknown marked sections
    page.close()
    page.close_from(0)
    _drop_surroundings(page)
    scored: dict[_Element, None] = {}
    for element, text, linked in page.blocks:
        if element.dropped:
            continue
        points = _points(text, linked)
        node = element.parent if element.name in ("p", "li") and element.parent else element
        while node is not None and points > 0.01:
            node.points += points
            scored[node] = None
            node, points = node.parent, points / 2
    if not scored:
        return ""
    best = max(scored, key=lambda e: e.points)
    around = best
    while around is not None:
        if around.name in ARTICLE:
            best = around
        around = around.parent
    if best.name in ARTICLE:
        least = max(SIBLING_POINTS, SIBLING_SHARE * best.points)
        kept = [(best.first, best.last), *[(e.first, e.last) for e in scored
                                           if e.parent is best.parent and e.points >= least]]
    else:
        kept = _with_siblings(page, best)
    inside = {i for first, last in kept for i in range(first, last)}
    return "\n\n".join(page.blocks[i][1] for i in sorted(inside) if not page.blocks[i][0].dropped)


def extracted_text(html: str) -> Column:
    """The main text of the page in column ``html``."""
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) for page in pages], dtype=object)
    return F.pandas_udf(extract, "string").asNondeterministic()(html)


def run_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of all pages and its length in characters."""
    return (read(spark, root, "pages")
            .select("page_id", "url", extracted_text("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
