"""Price, shipping and discount rules as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.text import GROUPED, first_token, fullmatch, read_integer, strip, tokens

WON = "원"
# Words that mean free shipping.
FREE_WORD = "무료"
# A won amount at the start of a token, as written on option screens.
PRICE_TOKEN = f"[0-9]+,?[0-9]*{WON}"
PRICE_ANYWHERE = f"[0-9]+{WON}"


def parse_won(c: Column) -> Column:
    """Whole won: delete every ',' and '원', strip, read sign and digits."""
    return read_integer(F.translate(c, f",{WON}", ""))


def shipping_fee(text: Column) -> Column:
    """0 when the text says free; else the first token that is wholly a number
    (plain or comma-grouped digits, optionally ending in 원); else 0."""
    numeric = F.filter(tokens(text), lambda t: fullmatch(t, f"(?:{GROUPED}){WON}?"))
    first = F.get(numeric, 0)
    value = F.translate(first, f",{WON}", "").try_cast("bigint")
    return (
        F.when(text.isNull(), F.lit(None).cast("bigint"))
        .when(text.contains(FREE_WORD), F.lit(0).cast("bigint"))
        .otherwise(F.coalesce(value, F.lit(0).cast("bigint")))
    )


def has_price(text: Column) -> Column:
    return text.rlike(PRICE_ANYWHERE)


def leads_with_price(text: Column) -> Column:
    """The first white-space-separated token contains a won amount."""
    return F.coalesce(first_token(text).rlike(PRICE_TOKEN), F.lit(False))


def price_pieces(price_text: Column) -> Column:
    """Pieces of a price text split at every 원, stripped, blanks dropped."""
    return F.filter(F.transform(F.split(price_text, WON), strip), lambda p: p != "")


def sale_and_list(price_text: Column) -> tuple[Column, Column]:
    """(sale_price, list_price): two or more pieces give first and second,
    one piece is the list price only, none gives NULLs."""
    pieces = price_pieces(price_text)
    n = F.size(pieces)
    sale = F.when(n >= 2, F.get(pieces, 0))
    lst = F.when(n >= 2, F.get(pieces, 1)).when(n == 1, F.get(pieces, 0))
    return sale, lst


def discount_rate(list_price: Column, sale_price: Column) -> Column:
    """(list - sale) / list * 100 in doubles, truncated toward zero, with '%'."""
    lst = F.replace(list_price, F.lit(","), F.lit("")).try_cast("double")
    sale = F.replace(sale_price, F.lit(","), F.lit("")).try_cast("double")
    rate = F.try_divide(lst - sale, lst) * F.lit(100.0)
    whole = F.when(lst != 0, rate).try_cast("bigint")
    return F.when(whole.isNotNull(), F.concat(whole.cast("string"), F.lit("%")))


def effective_price(sale_price: Column, list_price: Column) -> Column:
    return F.when(sale_price.isNull() | (sale_price == ""), list_price).otherwise(sale_price)
