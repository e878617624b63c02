"""Extraction jobs: one landed document to many rows.

Markup is parsed once, by :mod:`shelfwise.functions.markup`: a page or screen
dump becomes one array of its elements.  Cards, titles, seller fields and
everything on a screen are then chosen with array expressions inside the row,
so none of these operators shuffles to read a document.

Pages that landed twice (same ``page_id``, identical rows) are parsed where
they are and de-duplicated on the small extracted rows, never by shuffling
the HTML itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import elements as E
from shelfwise.functions.markup import page_elements, screen_nodes
from shelfwise.functions.text import contains_any, strip

# A product card of a listing page, and the blocks whose links hold its fields.
CARD_CLASSES = ("prod_item", "prod_layer")
CARD_BLOCKS = {
    "name": ("p", "prod_name"),
    "price": ("p", "price_sect"),
    "spec": ("div", "info"),
    "thumb": ("div", "thumb_image"),
}

# A recommendation results page.
RESULTS_ID = "resultList"
TITLE_CLASS = "card-title"

# App-screen vocabulary.
BUTTON_CLASS = "android.widget.Button"
TEXT_VIEW_CLASS = "android.widget.TextView"
VIEW_CLASS = "android.view.View"
ADD_WORD = "담기"  # add (to cart)
RESTOCK_WORD = "재입고 알림"  # restock alert
TOTAL_WORD = "총"  # total
# Delivery labels shown on listing tiles.
DELIVERY_LABELS = ("빠른배달", "새벽도착")


PARSE_PARTITIONS = "shelfwise.parsePartitions"


def pages_of_kind(web_pages: DataFrame, kind: str) -> DataFrame:
    return web_pages.where(F.col("page_kind") == kind)


def spread(df: DataFrame) -> DataFrame:
    """Rows dealt over as many parse tasks as the setting ``shelfwise.parsePartitions`` names.

    Unset, documents are parsed in the splits they are read in and are never
    shuffled.  Set it for tables stored as a few large row groups, which Spark
    cannot split.
    """
    partitions = df.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


# --------------------------------------------------------------------------
# Listing pages
# --------------------------------------------------------------------------


def _block_link(card: Column, links: Column, tag: str, name: str) -> Column:
    """The first of the card's ``links`` that stands directly in a ``tag`` of class ``name``."""

    def chosen(link: Column) -> Column:
        block = E.parent(card, link)
        return (block["tag"] == tag) & E.has_class(block, name)

    return E.first(links, chosen)


def extract_product_cards(web_pages: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per product card of the listing pages, each page once.

    Columns: page_id, card_pos (1-based), name, price_text, href, has_img,
    data_original, src, spec, plus the page's run_id and fetched_at.  With
    ``dedupe=False`` a page that landed twice yields its (identical) cards
    twice; callers that reduce cards by key anyway skip a shuffle that way.
    """
    pages = spread(pages_of_kind(web_pages, "listing").select("page_id", "run_id", "fetched_at", "html"))
    origin = ["page_id", "run_id", "fetched_at"]
    parsed = pages.select(*origin, page_elements(F.col("html")).alias("elements"))
    elements, card, image = F.col("elements"), F.col("card"), F.col("image")
    items = F.filter(elements, lambda e: (e["tag"] == "li") & E.has_class(e, *CARD_CLASSES))
    cards = parsed.select(*origin, F.posexplode(F.transform(items, lambda e: E.subtree(elements, e))).alias("pos", "card"))
    anchors = cards.withColumn("anchors", F.filter(card, lambda e: e["tag"] == "a"))
    links = anchors.select(*origin, "pos", "card", *(_block_link(card, F.col("anchors"), *block).alias(f"{field}_link")
                                                     for field, block in CARD_BLOCKS.items()))
    thumb = F.col("thumb_link")
    shown = links.withColumn("image", E.first(card, lambda e: (e["tag"] == "img") & (e["parent"] == thumb["pos"])))
    fields = F.struct(
        strip(E.all_text(card, F.col("name_link"))).alias("name"),
        strip(E.all_text(card, F.col("price_link"))).alias("price_text"),
        thumb["attrs"]["href"].alias("href"),
        image.isNotNull().alias("has_img"),
        image["attrs"]["data-original"].alias("data_original"),
        image["attrs"]["src"].alias("src"),
        strip(E.all_text(card, F.col("spec_link"))).alias("spec"),
    )
    # Spark doesn't move filters below inline(). Without it, each condition on a field would work the field out again.
    out = shown.select("page_id", (F.col("pos") + 1).alias("card_pos"), F.inline(F.array(fields)), "run_id", "fetched_at")
    return out.dropDuplicates(["page_id", "card_pos"]) if dedupe else out


CARD_COLUMNS = ["page_id", "card_pos", "name", "price_text", "href", "has_img", "data_original", "src", "spec"]


# --------------------------------------------------------------------------
# Seller pages
# --------------------------------------------------------------------------

def _rule_paths(seller_rules: DataFrame) -> tuple[DataFrame, Column]:
    """The rules by seller, and the fallback rule (NULL seller) as a scalar; copies count once."""
    rule = F.min(F.struct("price_path", "shipping_path", "marker_path", "marker_text"))
    named = seller_rules.where(F.col("seller").isNotNull()).groupBy("seller").agg(rule.alias("rule"))
    return named, seller_rules.where(F.col("seller").isNull()).agg(rule.alias("rule")).scalar()


def extract_seller_fields(web_pages: DataFrame, price_sheet: DataFrame, seller_rules: DataFrame,
                          chosen: DataFrame | None = None) -> DataFrame:
    """Price and shipping text of each seller page, by its seller's rule.

    The rule whose seller equals the sheet's seller exactly wins; otherwise the
    fallback rule (NULL seller) applies when the stripped text at its marker
    path equals its marker text; otherwise the page is unsupported.  Rules are
    joined as data, so there may be any number of them, and each page is
    parsed once for its own paths.

    A rule whose paths can't be read (see :mod:`shelfwise.functions.elements`)
    leaves its own pages unsupported.

    The sheet and the rules are joined to the pages' ids first; the page
    bodies take part in one join only.  ``chosen`` (page_id) limits the pages.

    Columns: page_id, row_no, rule_kind, price_text, shipping_text (plus
    fetched_at).  Pages with NULL or empty HTML give no rows.
    """
    named, fallback = _rule_paths(seller_rules)
    pages = pages_of_kind(web_pages, "seller")
    ids = pages.select("page_id", "row_no").distinct()
    ids = ids if chosen is None else ids.join(chosen, "page_id", "left_semi")
    ruled = (ids.join(price_sheet.select("row_no", "seller"), "row_no").join(named, "seller", "left")
             .select("page_id", "row_no", F.col("rule").isNotNull().alias("own"), F.coalesce("rule", fallback).alias("rule")))
    paths = F.array("rule.price_path", "rule.shipping_path", F.when(~F.col("own"), F.col("rule.marker_path")))
    ruled = ruled.select("*", F.forall(paths, lambda path: F.coalesce(E.readable_path(path), F.lit(True))).alias("readable"),
                         F.transform(paths, E.location_steps).alias("steps"))
    bodies = spread(pages.where(F.col("html") != "").select("page_id", "fetched_at", "html"))
    ruled = bodies.join(ruled, "page_id")
    elements = F.col("elements")
    read = (ruled.withColumn("elements", page_elements(F.col("html"))).drop("html")
            .withColumn("found", F.transform("steps", lambda steps: E.element_at_path(elements, steps)))
            .withColumn("texts", F.transform("found", lambda element: strip(E.all_text(elements, element)))))
    price, shipping, marker = (F.get("texts", F.lit(i)) for i in range(3))
    marked = F.when(F.col("rule.marker_path").isNull(), F.col("rule").isNotNull() & F.col("rule.marker_text").isNull())
    marked = marked.otherwise(F.coalesce(marker, F.lit("")) == F.col("rule.marker_text"))
    kind = F.when(F.col("own"), "seller").when(marked, "fallback").otherwise("unsupported")
    out = read.withColumn("rule_kind", F.when(F.col("readable"), kind).otherwise("unsupported"))
    supported = F.col("rule_kind") != "unsupported"
    return out.select(
        "page_id", "row_no", "rule_kind",
        F.when(supported, price).alias("price_text"),
        F.when(supported, shipping).alias("shipping_text"),
        "fetched_at",
    ).dropDuplicates(["page_id"])


# --------------------------------------------------------------------------
# Results pages
# --------------------------------------------------------------------------


def extract_ranked_titles(web_pages: DataFrame, first: int = 5, limit: int = 20) -> DataFrame:
    """Titles of container children ``first`` .. ``first + limit - 1`` in order.

    Children without a title are skipped and later ranks close up.  Columns:
    page_id, profile_id, channel, rank, title (plus fetched_at).
    """
    origin = ["page_id", "profile_id", "channel", "fetched_at"]
    pages = spread(pages_of_kind(web_pages, "results").select(*origin, "html"))
    elements, results = F.col("elements"), F.col("results")
    listed = (pages.select(*origin, page_elements(F.col("html")).alias("elements"))
              .withColumn("results", E.first(elements, lambda e: (e["tag"] == "div") & (e["attrs"]["id"] == RESULTS_ID))))
    window = F.slice(F.filter(elements, lambda e: e["parent"] == results["pos"]), first, limit)
    headings = F.transform(window, lambda child: E.first(
        E.inside(elements, child), lambda e: (e["tag"] == "h3") & E.has_class(e, TITLE_CLASS)))
    titles = F.filter(F.transform(headings, lambda h: strip(E.all_text(elements, h))), lambda t: t.isNotNull())
    out = listed.select(*origin, F.posexplode(titles).alias("pos", "title")).select(
        "page_id", "profile_id", "channel", (F.col("pos") + 1).alias("rank"), "title", "fetched_at")
    return out.dropDuplicates(["page_id", "rank"])


# --------------------------------------------------------------------------
# App-screen dumps
# --------------------------------------------------------------------------


def with_nodes(app_screens: DataFrame) -> DataFrame:
    """Adds ``nodes``: the dump's elements in document order (NULL if malformed)."""
    return spread(app_screens).withColumn("nodes", screen_nodes(F.col("xml")))


def text_array(nodes: Column) -> Column:
    """array<struct<pos, text>> of non-empty text attributes in document order."""
    texts = F.filter(nodes, lambda n: n["text"].isNotNull() & (n["text"] != ""))
    return F.transform(texts, lambda n, i: F.struct(i.alias("pos"), n["text"].alias("text")))


def explode_screen_texts(app_screens: DataFrame) -> DataFrame:
    """Every non-empty text attribute of each dump: screen_id, pos, text."""
    screens = with_nodes(app_screens.select("screen_id", "xml"))
    return screens.select("screen_id", F.inline(text_array(F.col("nodes"))))


def button_array(nodes: Column, words: tuple[str, ...] = (ADD_WORD, RESTOCK_WORD)) -> Column:
    """Buttons with one of ``words`` and exactly four numbers in their bounds,
    as array<struct<ordinal, x, y, text>> in document order."""
    def is_button(n):
        nums = F.regexp_extract_all(n["bounds"], F.lit("[0-9]+"), 0)
        return (
            (n["cls"] == BUTTON_CLASS)
            & n["text"].isin(*words)
            & (F.coalesce(F.size(nums), F.lit(-1)) == 4)
        )

    buttons = F.filter(nodes, is_button)

    def centre(n, i):
        nums = F.transform(F.regexp_extract_all(n["bounds"], F.lit("[0-9]+"), 0), lambda s: s.try_cast("bigint"))
        x = F.floor((F.get(nums, 0) + F.get(nums, 2)) / 2).cast("int")
        y = F.floor((F.get(nums, 1) + F.get(nums, 3)) / 2).cast("int")
        return F.struct((i + 1).alias("ordinal"), x.alias("x"), y.alias("y"), n["text"].alias("text"))

    return F.transform(buttons, centre)


def extract_action_buttons(app_screens: DataFrame) -> DataFrame:
    """Add-to-cart and restock buttons with their centre: screen_id, ordinal, x, y, text."""
    screens = with_nodes(app_screens.select("screen_id", "xml"))
    return screens.select("screen_id", F.inline(button_array(F.col("nodes"))))


def declared_total(nodes: Column) -> Column:
    """Digits of the first TextView whose text contains 총, as bigint.

    NULL when there is no such element or it holds no digit; callers tell the
    two apart with :func:`has_total_label`.
    """
    label = F.get(F.filter(nodes, lambda n: (n["cls"] == TEXT_VIEW_CLASS) & n["text"].contains(TOTAL_WORD)), 0)
    digits = F.regexp_replace(label["text"], "[^0-9]", "")
    return F.when(digits != "", digits.try_cast("bigint"))


def has_total_label(nodes: Column) -> Column:
    return F.exists(nodes, lambda n: (n["cls"] == TEXT_VIEW_CLASS) & n["text"].contains(TOTAL_WORD))


def extract_declared_total(app_screens: DataFrame) -> DataFrame:
    """Declared product count per screen: screen_id, session_id, screen_no, declared_total."""
    screens = with_nodes(app_screens.select("screen_id", "session_id", "screen_no", "xml"))
    return screens.where(F.coalesce(has_total_label(F.col("nodes")), F.lit(False))).select(
        "screen_id", "session_id", "screen_no", declared_total(F.col("nodes")).alias("declared_total")
    )


def description_array(nodes: Column, labels: tuple[str, ...] = DELIVERY_LABELS) -> Column:
    """content-desc of View elements mentioning the add word or a label, in order."""
    words = (ADD_WORD, *labels)
    views = F.filter(
        nodes,
        lambda n: ((n["tag"] == VIEW_CLASS) | (n["cls"] == VIEW_CLASS))
        & F.coalesce(contains_any(n["desc"], words), F.lit(False)),
    )
    return F.transform(views, lambda n, i: F.struct(i.alias("pos"), n["desc"].alias("content_desc")))


def extract_listing_descriptions(app_screens: DataFrame, labels: tuple[str, ...] = DELIVERY_LABELS) -> DataFrame:
    """Listing-tile descriptions: screen_id, session_id, screen_no, pos, content_desc."""
    screens = with_nodes(app_screens.select("screen_id", "session_id", "screen_no", "xml"))
    return screens.select(
        "screen_id", "session_id", "screen_no", F.inline(description_array(F.col("nodes"), labels))
    )


# Phrases that mark an option sheet and a product detail page.
OPTION_SHEET_MARK = "장바구니 담기"  # add to cart
DETAIL_PAGE_MARK = "구매하기"  # buy


def classify_screens(app_screens: DataFrame) -> DataFrame:
    """is_option_sheet and is_detail_page from substring tests on the raw dump."""
    return app_screens.select(
        "screen_id",
        F.col("xml").contains(OPTION_SHEET_MARK).alias("is_option_sheet"),
        F.col("xml").contains(DETAIL_PAGE_MARK).alias("is_detail_page"),
    )
