"""String rules as Spark column expressions.

White space means Unicode white space throughout (Java's ``(?U)\\s``), which
covers the ideographic space U+3000 that Spark's ``trim`` leaves alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WS = r"(?U)\s"


def strip(c: Column) -> Column:
    """Remove surrounding Unicode white space."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def is_blank(c: Column) -> Column:
    """NULL, empty or only white space."""
    return c.isNull() | (strip(c) == "")


def tokens(c: Column) -> Column:
    """White-space-separated tokens (``['']`` for a blank text)."""
    return F.split(strip(c), r"(?U)\s+")


def first_token(c: Column) -> Column:
    return F.get(tokens(c), 0)


def delete_all(c: Column, words: list[str] | tuple[str, ...]) -> Column:
    """Delete every literal occurrence of each word, in the given order."""
    for w in words:
        c = F.replace(c, F.lit(w), F.lit(""))
    return c


def contains_any(c: Column, words: list[str] | tuple[str, ...]) -> Column:
    """Exact, case-sensitive substring test against several words."""
    out = F.lit(False)
    for w in words:
        out = out | c.contains(w)
    return out


def fullmatch(c: Column, pattern: str) -> Column:
    """Whether the whole of ``c`` matches; unlike ``$``, ``\\z`` lets no final newline pass."""
    return c.rlike(rf"\A(?:{pattern})\z")


# Number shapes (ASCII digits only).
INTEGER = r"[+-]?[0-9]+"
DECIMAL = r"[+-]?[0-9]+(?:\.[0-9]+)?"
FLOAT_LIKE = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
GROUPED = r"[0-9]+|[0-9]{1,3}(?:,[0-9]{3})+"


def read_integer(c: Column, dtype: str = "bigint") -> Column:
    """Optional sign and ASCII digits (after stripping) as an integer, else NULL."""
    s = strip(c)
    return F.when(fullmatch(s, INTEGER), s.try_cast(dtype))


def read_decimal(c: Column) -> Column:
    """Optional sign, ASCII digits, optional fraction (after stripping) as double."""
    s = strip(c)
    return F.when(fullmatch(s, DECIMAL), s.try_cast("double"))


def read_float(c: Column) -> Column:
    """A decimal number with optional fraction or exponent, as double."""
    s = strip(c)
    return F.when(fullmatch(s, FLOAT_LIKE), s.try_cast("double"))


def ascii_digits_number(c: Column) -> Column:
    """Commas deleted and white space stripped; ASCII digits only, as bigint."""
    s = strip(F.replace(c, F.lit(","), F.lit("")))
    return F.when(fullmatch(s, "[0-9]+"), s.try_cast("bigint"))
