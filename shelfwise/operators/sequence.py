"""Order-dependent screen-text jobs: noise removal, sold-out markers, pairing.

A screen's texts stay together as one ``array<struct<pos, text>>`` in
document order, so markers, look-backs and steps of two are array
expressions evaluated inside the row: no window, no shuffle, and no
dependence on row order across tasks.  Operators explode at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.prices import leads_with_price, sale_and_list, discount_rate, effective_price
from shelfwise.functions.text import contains_any, fullmatch, strip
from shelfwise.operators.extract import (
    DELIVERY_LABELS,
    OPTION_SHEET_MARK,
    text_array,
    with_nodes,
)

SOLD_OUT = "(품절)"  # sold-out marker
OPTION_KIND = "옵션"  # option
DEFAULT_ANCHOR = "검색결과"  # search results

# Control phrases dropped from option screens: quantity down, quantity up,
# restock alert, add, and the delivery labels.
OPTION_NOISE = ("수량내리기", "수량올리기", "재입고 알림", "담기", *DELIVERY_LABELS)
# Control phrases dropped from search screens: quantity down, quantity up,
# restock alert, add to cart, sold out.
SEARCH_NOISE = ("수량내리기", "수량올리기", "재입고 알림", "장바구니 담기", SOLD_OUT)


def is_noise(text: Column, mode: str = "option") -> Column:
    """Control texts and texts made only of ASCII digits."""
    if mode not in ("option", "search"):
        raise ValueError(f"mode must be 'option' or 'search', not {mode!r}")
    phrases = OPTION_NOISE if mode == "option" else SEARCH_NOISE
    return contains_any(text, phrases) | fullmatch(text, "[0-9]+")


def clean_text(text: Column, mode: str) -> Column:
    return F.replace(text, F.lit("*"), F.lit("")) if mode == "option" else text


def kept_texts(texts: Column, mode: str = "option") -> Column:
    """Texts that are not noise, '*' deleted in option mode; pos kept."""
    kept = F.filter(texts, lambda t: ~is_noise(t["text"], mode))
    return F.transform(kept, lambda t: F.struct(t["pos"].alias("pos"), clean_text(t["text"], mode).alias("text")))


def with_carried_sold_out(df: DataFrame, src: str = "texts", out: str = "texts") -> DataFrame:
    """Sold-out markers of ``src`` become a prefix of the next kept text.

    A text that strips to the marker is removed; the next text that option
    noise removal keeps gets '(품절) '.  Consecutive markers act as one, a
    trailing marker is lost, '*' is deleted from kept texts.  The marked
    array is its own column so the look-back reads it instead of
    recomputing it.
    """
    marked = F.filter(
        F.transform(
            F.col(src),
            lambda t: F.struct(
                t["pos"].alias("pos"), t["text"].alias("text"), (strip(t["text"]) == SOLD_OUT).alias("marker")
            ),
        ),
        lambda t: t["marker"] | ~is_noise(t["text"], "option"),
    )
    df = df.withColumn("_marked", marked)
    prefixed = F.transform(
        F.col("_marked"),
        lambda t, i: F.struct(
            t["pos"].alias("pos"),
            F.concat(
                F.when((i > 0) & F.get(F.col("_marked"), i - 1)["marker"], F.lit(SOLD_OUT + " ")).otherwise(F.lit("")),
                F.replace(t["text"], F.lit("*"), F.lit("")),
            ).alias("text"),
            t["marker"].alias("marker"),
        ),
    )
    kept = F.transform(
        F.filter(prefixed, lambda t: ~t["marker"]),
        lambda t: F.struct(t["pos"].alias("pos"), t["text"].alias("text")),
    )
    return df.withColumn(out, kept).drop("_marked")


def pair_array(texts: Column) -> Column:  # texts: a column reference
    """Name/price pairs walking back from the last text in steps of two.

    For i = n-1, n-3, ... >= 1, texts[i] pairs with texts[i-1] when its first
    token holds a won amount; a failed step does not realign.  Returns
    array<struct<pair_no, option_name, price_text>> in screen order.
    """
    n = F.size(texts)
    steps = F.filter(
        F.transform(texts, lambda t, i: F.struct(i.alias("i"), t["text"].alias("text"))),
        lambda s: (s["i"] >= 1) & (((n - 1 - s["i"]) % 2) == 0) & leads_with_price(s["text"]),
    )
    return F.transform(
        steps,
        lambda s, k: F.struct(
            (k + 1).alias("pair_no"),
            F.get(texts, s["i"] - 1)["text"].alias("option_name"),
            s["text"].alias("price_text"),
        ),
    )


def screen_texts(app_screens: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """screen_id, extra columns and ``texts`` (array<struct<pos, text>>)."""
    screens = with_nodes(app_screens.select("screen_id", *extra, "xml"))
    return screens.select("screen_id", *extra, text_array(F.col("nodes")).alias("texts"))


def option_sheets(app_screens: DataFrame, require_option_sheet: bool = True) -> DataFrame:
    if not require_option_sheet:
        return app_screens
    return app_screens.where(F.col("xml").contains(OPTION_SHEET_MARK))


def drop_ui_noise(app_screens: DataFrame, mode: str = "option") -> DataFrame:
    """Screen texts without control phrases and bare numbers: screen_id, pos, text."""
    return screen_texts(app_screens).select("screen_id", F.inline(kept_texts(F.col("texts"), mode)))


def carry_sold_out(app_screens: DataFrame, require_option_sheet: bool = True) -> DataFrame:
    """Kept option-screen texts with sold-out prefixes: screen_id, pos, text."""
    texts = with_carried_sold_out(screen_texts(option_sheets(app_screens, require_option_sheet)))
    return texts.select("screen_id", F.inline("texts"))


def screen_pairs(app_screens: DataFrame, extra: tuple[str, ...] = (), require_option_sheet: bool = True) -> DataFrame:
    """One row per name/price pair of each option screen.

    Columns: screen_id, extra columns, pair_no, option_name, price_text,
    pair_count (pairs on the screen).
    """
    texts = with_carried_sold_out(screen_texts(option_sheets(app_screens, require_option_sheet), extra))
    pairs = texts.select("screen_id", *extra, pair_array(F.col("texts")).alias("pairs"))
    return pairs.select("screen_id", *extra, F.size("pairs").alias("pair_count"), F.inline("pairs"))


def pair_names_with_prices(app_screens: DataFrame) -> DataFrame:
    return screen_pairs(app_screens).select("screen_id", "pair_no", "option_name", "price_text")


def label_option_groups(pairs: DataFrame, kind: str = OPTION_KIND) -> DataFrame:
    """kind per pair: the given kind, or with kind '' '옵션' on screens with two or more pairs."""
    if kind:
        label = F.lit(kind)
    else:
        label = F.when(F.col("pair_count") >= 2, F.lit(OPTION_KIND)).otherwise(F.lit(""))
    return pairs.withColumn("kind", label)


def price_option_pairs(pairs: DataFrame) -> DataFrame:
    """Adds sale_price, list_price, discount_rate and option_price to pairs."""
    sale, lst = sale_and_list(F.col("price_text"))
    priced = pairs.withColumn("sale_price", sale).withColumn("list_price", lst)
    return priced.withColumn("discount_rate", discount_rate(F.col("list_price"), F.col("sale_price"))).withColumn(
        "option_price", effective_price(F.col("sale_price"), F.col("list_price"))
    )


def texts_after_anchor(app_screens: DataFrame, anchor: str = DEFAULT_ANCHOR) -> DataFrame:
    """Search-screen texts after the first text equal to ``anchor`` (all if absent)."""
    kept = screen_texts(app_screens).select("screen_id", kept_texts(F.col("texts"), "search").alias("t"))
    anchor_pos = F.get(F.filter("t", lambda x: x["text"] == anchor), 0)["pos"]
    after = F.filter("t", lambda x: anchor_pos.isNull() | (x["pos"] > anchor_pos))
    return kept.select("screen_id", F.inline(after))
