"""Lenient markup parsing for landed pages and app-screen dumps.

Spark's ``xpath`` family needs well-formed XML and fails the whole job on a
single bad document, while landed web pages are browser HTML (void tags,
unclosed elements, script bodies with ``<``) and a few screen dumps are cut
off.  This module holds the only Python that runs on executors, and it only
parses:

* :func:`page_elements` reads HTML the way a browser builds its tree.
* :func:`screen_nodes` parses a UI hierarchy dump with expat (``NULL`` when
  the dump is not well-formed).

Both return a document's elements as one array of structs in document order.
What to take from them is decided in Spark, with array expressions
(:mod:`shelfwise.functions.elements`).
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type

from shelfwise.session import ship_package

# Parsed elements take many times the memory of their document, so a batch is
# parsed and handed back in pieces of about this many characters.
PIECE_CHARACTERS = 1_000_000

# HTML elements that never have content or an end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)

# Start tags that close an open <p>, as in the HTML tree-construction rules.
P_CLOSERS = frozenset(
    (
        "address article aside blockquote center details dialog dir div dl fieldset "
        "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu "
        "nav ol p pre section summary table ul li dd dt"
    ).split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_XML_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_.\-]*$")

_NAME = r"[A-Za-z][^\t\n\f\r />]*"
_NAME_ENDS = r"(?=[\t\n\f\r />])"
_ATTRS = r"""[^>"']*(?:(?:"[^"]*"|'[^']*')[^>"']*)*"""
# One match per piece of markup and the text after it: an end tag; an element
# that holds only text, up to its end tag; a start tag; a comment, declaration,
# processing instruction or a tag cut off by the end; or a "<" that is text.
_TOKEN = re.compile(
    rf"<(?:/({_NAME})[^>]*>"
    rf"|(?ai:(script|style|textarea|title){_NAME_ENDS}({_ATTRS})>([^<]*(?:<(?!/\2{_NAME_ENDS})[^<]*)*)(?:</\2[^>]*(?:>|\Z)|\Z))"
    rf"|({_NAME})({_ATTRS})>"
    r"|!--.*?(?:-->|\Z)|![^>]*(?:>|\Z)|\?[^>]*(?:>|\Z)|/?[A-Za-z][^>]*\Z)([^<]*)"
    r"|(<[^<]*)",
    re.S,
)
_ATTR = re.compile(r"""([^\t\n\f\r />"'=][^\t\n\f\r />"'=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\t\n\f\r >]+)))?""")
# Elements that hold only text, in which entities are decoded.
DECODED_TEXT = frozenset(("textarea", "title"))


def _closed_by() -> dict[str, tuple[tuple[str, frozenset[str]], ...]]:
    """What each start tag closes: the open element of a name, looked for up to an enclosing one of the given names."""
    lists, terms, tables = frozenset(("ul", "ol")), frozenset(("dl",)), frozenset(("table", "select"))
    closed = {"li": [("li", lists)], "a": [("a", frozenset())], "tr": [("tr", tables)], "option": [("option", tables)]}
    closed |= {tag: [("dt", terms), ("dd", terms)] for tag in ("dt", "dd")}
    closed |= {tag: [("td", tables | {"tr"}), ("th", tables | {"tr"})] for tag in ("td", "th")}
    for tag in P_CLOSERS:
        closed.setdefault(tag, []).append(("p", frozenset(("button", "table", "td", "th"))))
    return {tag: tuple(names) for tag, names in closed.items()}


CLOSED_BY = _closed_by()


@lru_cache(maxsize=4096)
def _attr_name(name: str) -> str | None:
    """The name in lower case; None if XML has no such name."""
    return name.lower() if _XML_NAME.match(name.lower()) else None


def _parse_attrs(attr_text: str) -> dict[str, str]:
    """Attributes in source order; the first of repeated names wins."""
    kept: dict[str, str] = {}
    for name, double_quoted, single_quoted, bare in _ATTR.findall(attr_text):
        name = _attr_name(name)
        if name is not None and name not in kept:
            raw = double_quoted or single_quoted or bare
            kept[name] = unescape(raw) if "&" in raw else raw
    return kept


_NO_ATTRS: dict[str, str] = {}

# Templates repeat their short attribute lists, such as class names, on every page.
SHORT_ATTRS = 80
_parse_short_attrs = lru_cache(maxsize=4096)(_parse_attrs)


class _ElementTable:
    """The elements of parsed pages as columns, one entry per element.

    Builds each page's tree with the browser's error recovery (a subset):
    entities are decoded in text and attribute values; script, style, textarea
    and title hold only text; void elements never take children; an end tag
    closes every element opened after its match; an end tag without an open
    match is ignored; ``li``, ``dt``/``dd``, ``p``, ``a``, table cells and
    rows, options and headings close their open predecessor as browsers do;
    whatever is still open at the end closes with its parent.  A tag cut off
    by the end of a truncated document is dropped.  The first element of a
    page is always ``html``, written or not.
    """

    def __init__(self) -> None:
        self.tags: list[str] = []
        self.parents: list[int] = []
        self.ends: list[int] = []
        self.nths: list[int] = []
        self.attrs: list[dict[str, str]] = []
        self.texts: list[str] = []
        self.tails: list[str] = []

    def add_page(self, html: str) -> int:
        """Parses one page; returns how many elements the table then holds.

        Pages are long and have a tag every few characters, so the loop keeps
        to local names and looks for elements to close only if one is open.
        """
        tags, parents, ends, nths = self.tags, self.parents, self.ends, self.nths
        all_attrs, texts, tails = self.attrs, self.texts, self.tails
        first = len(tags)
        # The open elements, outermost first: name, place, last child (-1: none), children counted by name.
        names, places, last_child, counted = ["html"], [0], [-1], [{}]

        def close_from(depth: int) -> None:
            end = len(tags) - first
            for place in places[depth:]:
                ends[first + place] = end
            del names[depth:], places[depth:], last_child[depth:], counted[depth:]

        def close(name: str, scope: frozenset[str] = frozenset()) -> None:
            for depth in range(len(names) - 1, 0, -1):
                if names[depth] == name:
                    close_from(depth)
                    return
                if names[depth] in scope:
                    return

        def add_text(text: str) -> None:
            if last_child[-1] < 0:
                texts[first + places[-1]] += text
            else:
                tails[first + last_child[-1]] += text

        start = html.find("<")
        before = html if start < 0 else html[:start]
        tags.append("html")
        parents.append(-1)
        ends.append(1)
        nths.append(1)
        all_attrs.append(_NO_ATTRS)
        texts.append(unescape(before) if "&" in before else before)
        tails.append("")
        for end_tag, raw_tag, raw_attrs, body, tag, attrs, text, loose in _TOKEN.findall(html, len(before)):
            if "&" in text:
                text = unescape(text)
            if end_tag:
                end_tag = end_tag.lower()
                if end_tag == names[-1] and len(names) > 1:
                    ends[first + places.pop()] = len(tags) - first
                    names.pop()
                    last_child.pop()
                    counted.pop()
                elif end_tag in names:
                    close(end_tag)
            elif tag or raw_tag:
                tag, attrs = (tag or raw_tag).lower(), attrs or raw_attrs
                if tag == "html":
                    all_attrs[first] = _parse_attrs(attrs) | all_attrs[first]
                    add_text(text)
                    continue
                for name, scope in CLOSED_BY.get(tag, ()):
                    if name in names:
                        close(name, scope)
                if tag in HEADINGS and names[-1] in HEADINGS:
                    close_from(len(names) - 1)
                place = len(tags) - first
                siblings = counted[-1]
                nth = siblings[tag] = siblings.get(tag, 0) + 1
                last_child[-1] = place
                tags.append(tag)
                parents.append(places[-1])
                ends.append(place + 1)
                nths.append(nth)
                if not attrs:
                    all_attrs.append(_NO_ATTRS)
                else:
                    all_attrs.append(_parse_short_attrs(attrs) if len(attrs) <= SHORT_ATTRS else _parse_attrs(attrs))
                if raw_tag:
                    texts.append(unescape(body) if tag in DECODED_TEXT else body)
                    tails.append(text)
                elif tag in VOID_ELEMENTS:
                    texts.append("")
                    tails.append(text)
                else:
                    texts.append(text)
                    tails.append("")
                    names.append(tag)
                    places.append(place)
                    last_child.append(-1)
                    counted.append({})
                continue
            elif loose:
                text = unescape(loose) if "&" in loose else loose
            if text:
                add_text(text)
        close_from(0)
        return len(tags)

    def to_arrow(self, page_starts: list[int], missing: list[bool]) -> pa.Array:
        """The pages as lists of element structs; ``missing`` pages are NULL."""
        attr_starts = [0]
        for attrs in self.attrs:
            attr_starts.append(attr_starts[-1] + len(attrs))
        names = [name for attrs in self.attrs for name in attrs]
        values = [value for attrs in self.attrs for value in attrs.values()]
        maps = pa.MapArray.from_arrays(pa.array(attr_starts, pa.int32()), pa.array(names, pa.string()),
                                       pa.array(values, pa.string()))
        positions = [i - start for start, stop in zip(page_starts, page_starts[1:]) for i in range(start, stop)]
        numbers = [pa.array(values, pa.int32()) for values in (positions, self.parents, self.ends, self.nths)]
        tags, texts, tails = [pa.array(values, pa.string()) for values in (self.tags, self.texts, self.tails)]
        elements = pa.StructArray.from_arrays([*numbers, tags, maps, texts, tails],
                                              names=[field.name for field in PAGE_ELEMENT_TYPE.elementType])
        return pa.ListArray.from_arrays(pa.array(page_starts, pa.int32()), elements, mask=pa.array(missing, pa.bool_()))


PAGE_ELEMENT_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("pos", T.IntegerType()),
            T.StructField("parent", T.IntegerType()),
            T.StructField("end", T.IntegerType()),
            T.StructField("nth", T.IntegerType()),
            T.StructField("tag", T.StringType()),
            T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
            T.StructField("text", T.StringType()),
            T.StructField("tail", T.StringType()),
        ]
    )
)


def parse_pages(pages: list[str | None]) -> pa.Array:
    """The elements of each page; NULL and empty pages give NULL."""
    table = _ElementTable()
    starts = [0]
    for html in pages:
        starts.append(table.add_page(html) if html else starts[-1])
    return table.to_arrow(starts, [not html for html in pages])


def in_pieces(documents: pa.Array, characters: int = PIECE_CHARACTERS) -> Iterator[list[str | None]]:
    """The documents in order, in lists that end once they hold ``characters``."""
    piece, held = [], 0
    for document in documents:
        piece.append(document.as_py())
        held += len(piece[-1] or "")
        if held >= characters:
            yield piece
            piece, held = [], 0
    if piece:
        yield piece


@arrow_udf(PAGE_ELEMENT_TYPE)
def _page_elements(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for pages in batches:
        yield from map(parse_pages, in_pieces(pages))


def page_elements(html: Column) -> Column:
    """Column of the page's elements in document order, the ``html`` element first.

    ``pos`` counts from 0; ``parent`` is the parent's ``pos`` (-1 for
    ``html``); the elements from ``pos + 1`` up to before ``end`` lie inside;
    ``nth`` is the place among siblings of the same name, from 1.  ``text`` is
    the text before the first child, ``tail`` the text between this element
    and the next sibling, so every character is held once.  NULL and empty
    pages give NULL.  Marked as non-deterministic, so that Spark never parses
    a page again to evaluate a filter.
    """
    ship_package()
    return _page_elements.asNondeterministic()(html)


# --------------------------------------------------------------------------
# App-screen dumps
# --------------------------------------------------------------------------

SCREEN_NODE_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("tag", T.StringType()),
            T.StructField("cls", T.StringType()),
            T.StructField("text", T.StringType()),
            T.StructField("desc", T.StringType()),
            T.StructField("bounds", T.StringType()),
        ]
    )
)


def parse_screen(xml: str | None) -> list[dict] | None:
    """Elements of a UI dump in document order; ``None`` if not well-formed."""
    if xml is None:
        return None
    try:
        root = ET.fromstring(xml)
    except ET.ParseError:
        return None
    except ValueError:
        return None
    return [
        {
            "tag": el.tag,
            "cls": el.get("class"),
            "text": el.get("text"),
            "desc": el.get("content-desc"),
            "bounds": el.get("bounds"),
        }
        for el in root.iter()
    ]


@arrow_udf(SCREEN_NODE_TYPE)
def _screen_nodes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for screens in batches:
        for piece in in_pieces(screens):
            yield pa.array(map(parse_screen, piece), to_arrow_type(SCREEN_NODE_TYPE))


def screen_nodes(xml: Column) -> Column:
    """Column of ``array<struct<tag, cls, text, desc, bounds>>`` per dump.

    Marked as non-deterministic, so that Spark never parses a dump again to
    evaluate a filter.
    """
    ship_package()
    return _screen_nodes.asNondeterministic()(xml)
