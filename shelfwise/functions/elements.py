"""Choosing elements of parsed pages with Spark array expressions.

The functions take the arrays that :func:`shelfwise.functions.markup.page_elements`
returns, or a part of one cut out by :func:`subtree`.

Location paths are data: :func:`location_steps` turns a column of them into
arrays of steps, and :func:`element_at_path` follows the steps of each row
through that row's elements.  Readable are steps of ``/`` or ``//``, a name or
``*``, a place (``[2]`` or ``[last()]``) after a name, then any number of tests
``[@a]``, ``[@a='v']``, ``[.='v']``, ``[contains(@a, 'v')]`` and
``[contains(., 'v')]``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.text import fullmatch

_QUOTED = r"""(?:'[^']*'|"[^"]*")"""
_OPERAND = r"(?:@[\w:\-]+|\.)"
_TEST = rf"\[\s*(?:@[\w:\-]+|{_OPERAND}\s*=\s*{_QUOTED}|contains\(\s*{_OPERAND}\s*,\s*{_QUOTED}\s*\))\s*\]"
_PLACE = r"\[(?:\d{1,9}|last\(\))\]"
_STEP = rf"//?(?:[\w\-]+(?:{_PLACE})?|\*)(?:{_TEST})*"
_LAST = -1


def has_class(element: Column, *names: str) -> Column:
    """Whether the element's class list holds all ``names``."""
    text = element["attrs"]["class"]
    classes = F.split(text, r"[ \t\n\f\r]+")
    # Most lists don't hold the name at all, which is quicker to see before they are split.
    held = [text.contains(name) & F.array_contains(classes, name) for name in names]
    return reduce(lambda a, b: a & b, held)


def first(elements: Column, chosen) -> Column:
    """The first element for which ``chosen`` holds; NULL without one."""
    return F.get(F.filter(elements, chosen), F.lit(0))


def _offset(elements: Column) -> Column:
    return F.get(elements, F.lit(0))["pos"]


def inside(elements: Column, element: Column) -> Column:
    """The elements within ``element``, which is one of ``elements``."""
    return F.slice(elements, element["pos"] - _offset(elements) + 2, element["end"] - element["pos"] - 1)


def subtree(elements: Column, element: Column) -> Column:
    """``element`` and the elements within it."""
    return F.slice(elements, element["pos"] - _offset(elements) + 1, element["end"] - element["pos"])


def parent(elements: Column, element: Column) -> Column:
    """The element's parent; NULL if it isn't among ``elements``."""
    return F.get(elements, element["parent"] - _offset(elements))


def all_text(elements: Column, element: Column) -> Column:
    """All text inside the element, in document order; NULL without an element."""
    parts = F.transform(inside(elements, element), lambda e: F.concat(e["text"], e["tail"]))
    return F.concat(element["text"], F.array_join(parts, ""))


def readable_path(path: Column) -> Column:
    """Whether :func:`location_steps` understands the path; NULL for NULL."""
    return fullmatch(path, rf"(?:{_STEP})+")


def location_steps(path: Column) -> Column:
    """The steps of a location path, for :func:`element_at_path`; NULL if it is NULL or can't be read."""

    def test(text: Column) -> Column:
        return F.struct(
            F.regexp_extract(text, r"^\[\s*(?:contains\(\s*)?@?([\w:\-]+|\.)", 1).alias("operand"),
            text.rlike(r"^\[\s*contains\(").alias("partly"),
            F.when(text.rlike("['\"]"), F.regexp_extract(text, r"""(?s)^[^'"]*['"](.*)['"][^'"]*$""", 1)).alias("value"),
        )

    def step(text: Column) -> Column:
        place = F.regexp_extract(text, r"^//?[\w\-]+\[(\d+|last\(\))\]", 1)
        return F.struct(
            text.startswith("//").alias("deep"),
            F.regexp_extract(text, r"^//?([\w\-]+|\*)", 1).alias("tag"),
            F.when(place == "last()", F.lit(_LAST)).when(place != "", place.try_cast("int")).alias("place"),
            F.transform(F.regexp_extract_all(text, F.lit(f"({_TEST})")), test).alias("tests"),
        )

    return F.when(readable_path(path), F.transform(F.regexp_extract_all(path, F.lit(f"({_STEP})")), step))


def _passes(elements: Column, element: Column, step: Column) -> Column:
    """Whether the element has the step's name and place and passes its tests."""
    later = F.exists(elements, lambda e: (e["parent"] == element["parent"]) & (e["tag"] == element["tag"])
                     & (e["nth"] > element["nth"]))
    in_place = F.when(step["place"].isNull(), True).when(step["place"] == _LAST, ~later).otherwise(
        element["nth"] == step["place"])

    def holds(test: Column) -> Column:
        found = F.when(test["operand"] == ".", all_text(elements, element)).otherwise(element["attrs"][test["operand"]])
        held = F.when(test["value"].isNull(), found.isNotNull()).when(test["partly"], found.contains(test["value"]))
        return F.coalesce(held.otherwise(found == test["value"]), F.lit(False))

    return ((step["tag"] == "*") | (element["tag"] == step["tag"])) & in_place & F.forall(step["tests"], holds)


def element_at_path(elements: Column, steps: Column) -> Column:
    """The first element, in document order, that the steps lead to; NULL without one.

    ``elements`` is a whole page.
    """
    span = "array<struct<pos:int,end:int>>"
    page = F.array(F.struct(F.lit(-1).alias("pos"), F.lit(2**31 - 1).alias("end"))).cast(span)

    def follow(reached: Column, step: Column) -> Column:
        def below(element: Column) -> Column:
            return F.exists(reached, lambda r: F.when(
                step["deep"], (element["pos"] > r["pos"]) & (element["pos"] < r["end"])).otherwise(element["parent"] == r["pos"]))

        chosen = F.filter(elements, lambda e: _passes(elements, e, step) & below(e))
        return F.transform(chosen, lambda e: F.struct(e["pos"].alias("pos"), e["end"].alias("end"))).cast(span)

    return F.get(elements, F.get(F.aggregate(steps, page, follow), F.lit(0))["pos"])
