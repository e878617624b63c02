"""Main text of web pages: text-to-tag ratios over parser events."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements whose text is never part of an article.
_NEVER = frozenset("head title script style noscript template nav footer aside button select textarea "
                   "svg iframe object audio video canvas dialog menu annotation annotation-xml".split())
#: Words in class, id and role of parts that hold prose, but not the article's.
_BESIDE = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|adsense|captcha|comments|commentlist|complementary|consent|contentinfo|disqus|"
    r"cookies?[-_]?(?:alert|banner|bar|box|law|message|modal|notice|overlay|popup)|footer|gdpr|modal|newsletter|"
    r"popup|promos?|promoted|replies|sidebars?|signup|sponsor\w*|subscribe)(?![a-z])")
#: Words of menus, notices and the like, which also turn up in articles: the text-to-tag ratio decides.
_MARKED = re.compile(
    r"(?<![a-z])(?:alert|banner|breadcrumbs?|comment|cookies?|login|masthead|menus?|nav|navbar|navigation|notices?|"
    r"overlay|pager|pagination|related|respond|search|share|sharing|skip|social|toolbar|widgets?)(?![a-z])")
#: Words of ``_BESIDE`` that also mark out an article; beside these names the text-to-tag ratio decides.
_FEATURED = re.compile(r"(?<![a-z])(?:promos?|promoted|sponsor\w*)(?![a-z])")
_ARTICLE = re.compile(r"(?<![a-z])(?:article|entry|hentry|post|story)(?![a-z])")
_HEADER = re.compile(r"(?<![a-z])(?:header|topbar)(?![a-z])")
_LAYOUT = re.compile(r"(?<![a-z])(?:has|with|no|without)[-_]")
#: Names that tell an article's subject or state, not what the element is.
_SUBJECT = re.compile(
    r"(?<!\S)(?:(?:author|cat|category|format|keyword|post_tag|series|status|subject|tag|tax|taxonomy|term|topic)[-_]\S+|"
    r"comments?[-_](?:allowed|closed|disabled|enabled|off|on|open))(?!\S)", re.IGNORECASE)
#: Unlinked characters per tag, headings aside, from which text counts as prose.
_PROSE = 50
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_REGION = frozenset("html body div main article section center td".split())
_HEADING = frozenset("h1 h2 h3 h4 h5 h6".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt "
                    "ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements of formulas, which are part of their line and say nothing about its ratio.
_MATH = frozenset("math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms "
                  "mspace msqrt mstyle msub msubsup msup mtext munder munderover semantics annotation annotation-xml".split())
_WITHIN_LINE = _INLINE | _MATH
#: Elements that are no containers; the last ones are left out by a doubtful word only if all their text is linked.
_KEPT = _WITHIN_LINE | _HEADING | {"html", "body", "main", "article", "pre"}
_PARAGRAPH = frozenset("p blockquote li dt dd figure figcaption caption tr th".split())
#: An element of these is closed by the next one beside it.
_CLOSES = {"li": {"li"}, "p": {"p"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
           "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: What decides on a marked element.
_NAMES, _RATIO, _FORM = range(3)
_KERNEL = np.exp(-0.5 * np.arange(-2, 3)**2)
_KERNEL /= _KERNEL.sum()


class _Lines(HTMLParser):
    """Collects the lines of a page: the text between two block boundaries.

    A line knows its tags, how much of it is linked, its element and whether
    that is a heading.  Elements form a tree by ``parent``.  ``marked`` has
    the elements whose names suggest that they are not part of the article,
    and what decides: the names alone, the text-to-tag ratio, or for forms
    whether the article lies in them.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parent, self.tag = [-1], ["html"]
        self.open, self.counts = [0], Counter()
        self.skipped = None  # depth of the outermost element that is left out
        self.links, self.articles = 0, 0
        self.text, self.tags, self.linked = [], 1, 0
        self.lines = []
        self.marked = {}

    def updatepos(self, i, j):
        return j  # line numbers are not needed

    def _end_line(self):
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, self.linked, self.open[-1]))
        self.text, self.tags, self.linked = [], 1, 0

    def _left_out(self, tag, attrs):
        if tag in _NEVER:
            return True
        if tag == "header":
            return self.articles == 0
        if tag in ("html", "body", "main"):
            return False
        return any(name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attrs)

    def _mark(self, tag, attrs):
        if tag in _KEPT:
            return
        for name, value in attrs:
            if value and name in ("class", "id", "role") and not _LAYOUT.search(value):
                value = _SUBJECT.sub("", value)
                value = f"{value} {re.sub(r'(?<=[a-z])(?=[A-Z])', '-', value)}".lower()  # sideBar, topMenu
                if _BESIDE.search(_FEATURED.sub("", value) if _ARTICLE.search(value) else value):
                    self.marked[self.open[-1]] = _NAMES
                    return
                if _FEATURED.search(value) or _MARKED.search(value) or self.articles == 0 and _HEADER.search(value):
                    self.marked[self.open[-1]] = _RATIO

    def handle_starttag(self, tag, attrs):
        if tag in _VOID:
            if tag in _INLINE:
                self.tags += 1
            elif self.skipped is None:
                self._end_line()
            return
        if tag in _INLINE and self.skipped is None and not attrs:
            self.tags += 1
        elif tag not in _WITHIN_LINE:
            closes = _CLOSES.get(tag)
            if closes and self.tag[self.open[-1]] in closes:
                self._close(len(self.open) - 1)
            elif self.skipped is None:
                self._end_line()
        self.parent.append(self.open[-1])
        self.tag.append(tag)
        self.open.append(len(self.tag) - 1)
        self.counts[tag] += 1
        if self.skipped is None:
            if tag == "a":
                self.links += 1
            elif tag in ("article", "main"):
                self.articles += 1
            if (attrs or tag in _NEVER or tag == "header") and self._left_out(tag, attrs):
                self.skipped = len(self.open) - 1
            elif tag == "form":
                self.marked[self.open[-1]] = _FORM
            elif attrs:
                self._mark(tag, attrs)

    def _close(self, depth):
        """Closes all open elements from ``depth`` on."""
        if self.skipped is None and any(self.tag[e] not in _WITHIN_LINE for e in self.open[depth:]):
            self._end_line()
        for element in self.open[depth:]:
            self.counts[self.tag[element]] -= 1
            if self.skipped is None:
                self.links -= self.tag[element] == "a"
        del self.open[depth:]
        if self.skipped is not None and depth <= self.skipped:
            self.skipped = None
            self.links = self.counts["a"]

    def handle_endtag(self, tag):
        for depth in range(len(self.open) - 1, 0, -1) if self.counts[tag] else ():
            if self.tag[self.open[depth]] == tag:
                self._close(depth)
                return
            if tag in _WITHIN_LINE and self.tag[self.open[depth]] not in _WITHIN_LINE:
                return  # an inline end tag closes nothing outside its block
        self.tags += 1

    def handle_data(self, data):
        if self.skipped is None:
            self.text.append(data)
            if self.links:
                self.linked += len(data)


def _events(html: str) -> _Lines:
    parser = _Lines()
    try:
        parser.feed(html)
        parser.close()
    except AssertionError:  # the parser rejects some broken declarations
        parser = _Lines()
        parser.feed(html.replace("<![", "&lt;!["))
        parser.close()
    parser._end_line()
    return parser


def _inherited(page: _Lines, own: set[int]) -> list[bool]:
    """For every element whether it or one around it is among ``own``; parents come before their children."""
    found = []
    for element, parent in enumerate(page.parent):
        found.append(element in own or parent >= 0 and found[parent])
    return found


def _around(page: _Lines, tags: tuple[str, ...]) -> list[bool]:
    """For every element whether one of ``tags`` is in it, or it is one."""
    found = [tag in tags for tag in page.tag]
    for element in range(len(found) - 1, 0, -1):
        found[page.parent[element]] |= found[element]
    return found


def _article_lines(page: _Lines) -> list[tuple[str, int, int, int]]:
    """The page's lines outside the marked elements that are not part of the article.

    An element of doubtful name goes if its text is no prose and less than
    half of the page's; one that names other prose goes unless the page's main
    heading or ``main`` element lies in it.  A form goes unless it holds the
    article, as where a whole page is one form.
    """
    if not page.marked:
        return page.lines
    unlinked, tags, total = [0] * len(page.tag), [0] * len(page.tag), 0
    for text, count, linked, element in page.lines:
        size = max(0, len(text) - linked)
        total += size
        unlinked[element] += size
        tags[element] += 0 if page.tag[element] in _HEADING else count
    for element in range(len(page.tag) - 1, 0, -1):
        unlinked[page.parent[element]] += unlinked[element]
        tags[page.parent[element]] += tags[element]
    heading, article = _around(page, ("h1", "main")), _around(page, ("h1", "main", "article"))

    def goes(element: int) -> bool:
        if page.marked[element] == _NAMES:
            return not heading[element]
        most = 2 * unlinked[element] > total
        if page.marked[element] == _FORM:
            return not (most or article[element])
        least = 1 if page.tag[element] in _PARAGRAPH else _PROSE * tags[element]
        return unlinked[element] < least and not most

    gone = _inherited(page, {e for e in page.marked if goes(e)})
    return [line for line in page.lines if not gone[line[3]]]


def main_text(html: str | None) -> str:
    """Text of the page's article, its blocks joined by one space; empty if there is none.

    Menus, adverts, forms and the like are known by their elements, and by
    class, id and role together with their own text.  Over the remaining lines the ratio of unlinked text to
    tags is smoothed with a Gaussian; lines at or above its standard deviation
    are content.  Every region that holds content belongs to the article, with
    its short lines, those between such regions and the headings beside them.
    """
    page = _events(html or "")
    lines = _article_lines(page)
    if not lines:
        return ""
    ratio = np.array([max(0, len(text) - linked) / tags for text, tags, linked, _ in lines])
    smooth = np.convolve(np.pad(ratio, 2, mode="edge"), _KERNEL, "valid")
    content = smooth >= smooth.std()

    # Beside long lines the smoothed ratio of a short one is high as well: alone it makes no region.
    alone = ratio >= min(smooth.std(), _PROSE)
    found = np.flatnonzero(content & alone & (ratio > 0))
    if not len(found):
        found = np.flatnonzero(content)

    regions = set()
    for element in {lines[i][3] for i in found.tolist()}:
        while page.tag[element] not in _REGION:
            element = page.parent[element]
        regions.add(element)
    holding = [False] * len(page.tag)
    for element in regions:
        holding[element] = True
    for element in range(len(holding) - 1, 0, -1):
        holding[page.parent[element]] |= holding[element]
    declared = {e for e, tag in enumerate(page.tag) if holding[e] and tag in ("article", "main")}  # the whole article
    in_region, in_declared = _inherited(page, regions | declared), _inherited(page, declared)

    kept = [in_region[line[3]] for line in lines]
    first, last = kept.index(True), len(kept) - kept[::-1].index(True)
    for i in range(first, last):
        kept[i] = kept[i] or lines[i][2] < len(lines[i][0])
    # Headings beside the article: those in an element whose other lines are all kept.
    holds, lacks = set(), set()
    for (_, _, _, element), inside in zip(lines, kept):
        around = holds if inside else lacks if page.tag[element] not in _HEADING else None
        while around is not None and element >= 0 and element not in around:
            around.add(element)
            element = page.parent[element]
    whole = _inherited(page, holds - lacks)
    return " ".join(text for (text, _, linked, element), inside in zip(lines, kept)
                    if (inside or page.tag[element] in _HEADING and whole[element])
                    and (linked < len(text) or page.tag[element] != "li" or in_declared[element]))


def extract(html: Column) -> Column:
    """Column of main texts; a null page has an empty one."""
    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype="object")

    return texts(html)
