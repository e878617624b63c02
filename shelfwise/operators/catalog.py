"""Catalog jobs: card screening, de-duplication, change detection and merges.

A catalog row is ``model_name, price_text, image_url, detail_url, spec``;
``model_name`` is the key and compares as an exact binary string.  Every
reduction is a map-side-combined aggregate (``max_by``), so a model name
seen on a tenth of all pages costs one partial row per task, not a hot task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.functions.text import contains_any

CATALOG_COLUMNS = ["model_name", "price_text", "image_url", "detail_url", "spec"]
VALUE_COLUMNS = CATALOG_COLUMNS[1:]

# Name words that keep a card out of the catalog: used, refurbished, out of stock.
EXCLUDED_TERMS = ("중고", "리퍼비시", "재고 없음")
NOT_AVAILABLE = "N/A"
# Model names up to which a batch of them is broadcast (some 20 MB).
BROADCAST_NAMES = 200_000


# --------------------------------------------------------------------------
# Card screening
# --------------------------------------------------------------------------


def card_link(cards: DataFrame) -> Column:
    """data_original unless NULL or empty, else src."""
    do = F.col("data_original")
    return F.when(do.isNull() | (do == ""), F.col("src")).otherwise(do)


def flag_malformed_cards(cards: DataFrame) -> DataFrame:
    """Adds ``link`` and ``reject_reason`` (NULL for an accepted card).

    The first failing check names the reason: no_name, no_price, no_image,
    no_spec, bad_image_link (a non-empty link without '//').  A card without
    any link is accepted.
    """
    link = card_link(cards)
    reason = (
        F.when(F.col("name").isNull(), "no_name")
        .when(F.col("price_text").isNull(), "no_price")
        .when(~F.col("has_img"), "no_image")
        .when(F.col("spec").isNull(), "no_spec")
        .when((F.coalesce(link, F.lit("")) != "") & ~link.contains("//"), "bad_image_link")
    )
    return cards.withColumn("link", link).withColumn("reject_reason", reason)


def exclude_by_keywords(cards: DataFrame, column: str = "name", terms=EXCLUDED_TERMS) -> DataFrame:
    """Rows whose ``column`` is non-NULL and contains none of ``terms``."""
    c = F.col(column)
    return cards.where(c.isNotNull() & ~contains_any(c, tuple(terms)))


def normalize_card_links(cards: DataFrame) -> DataFrame:
    """image_url in ``https://host/path`` form (or N/A) and detail_url (or N/A).

    The image link keeps the part between the first and second '//' (or to
    its end), cut before the first '?'.
    """
    link = F.col("link") if "link" in cards.columns else card_link(cards)
    host_path = F.substring_index(F.get(F.split(link, "//"), 1), "?", 1)
    image_url = F.when(link.isNull() | (link == ""), F.lit(NOT_AVAILABLE)).otherwise(
        F.concat(F.lit("https://"), F.coalesce(host_path, F.lit("")))
    )
    detail_url = F.coalesce(F.col("href"), F.lit(NOT_AVAILABLE))
    return cards.withColumn("image_url", image_url).withColumn("detail_url", detail_url)


def incoming_rows(cards: DataFrame, terms=EXCLUDED_TERMS) -> DataFrame:
    """Accepted, kept cards as catalog rows with their sighting order.

    Columns: the catalog columns plus page_id, card_pos, fetched_at, run_id.
    """
    flagged = flag_malformed_cards(cards).where(F.col("reject_reason").isNull())
    kept = exclude_by_keywords(flagged, "name", terms)
    return normalize_card_links(kept).select(
        F.col("name").alias("model_name"), "price_text", "image_url", "detail_url", "spec",
        "page_id", "card_pos", "fetched_at", "run_id",
    )


def sighting_order() -> Column:
    """Later sightings win: latest fetched_at, then larger page_id, then card_pos."""
    return F.struct("fetched_at", "page_id", "card_pos")


# --------------------------------------------------------------------------
# De-duplication, delta and merge
# --------------------------------------------------------------------------


def dedupe_by_key(rows: DataFrame, key: str = "model_name", order: Column | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` (a struct).

    ``max_by`` over a struct is the deterministic form of ``dropDuplicates``
    and combines map-side before the shuffle.
    """
    order = order if order is not None else sighting_order()
    others = [c for c in rows.columns if c != key]
    best = F.max_by(F.struct(*others), order).alias("best")
    return rows.groupBy(key).agg(best).select(key, "best.*")


def values_differ(left: str, right: str) -> Column:
    """Any of the four value columns differs between aliases (NULL equals NULL)."""
    return reduce(lambda a, b: a | b, [~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in VALUE_COLUMNS])


def rows_named_in(catalog: DataFrame, names: DataFrame) -> DataFrame:
    """``catalog`` cut down to the models of ``names``, before any shuffle if those are few.

    ``names`` is counted first, so it should be a stored or checkpointed table.
    """
    wanted = names.select("model_name")
    few = wanted.limit(BROADCAST_NAMES + 1).count() <= BROADCAST_NAMES
    return catalog.join(F.broadcast(wanted) if few else wanted, "model_name", "left_semi")


def catalog_delta(incoming: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Incoming rows (one per name) that differ from the snapshot on any column.

    change is 'new' when the name is absent from the snapshot, else
    'changed'.  The snapshot holds one row per name, so the row with equal
    name is the only one that could equal the incoming row.  Only snapshot
    rows of incoming names are compared; ``incoming`` is read twice.
    """
    inc = incoming.select(*CATALOG_COLUMNS).alias("i")
    snap = rows_named_in(snapshot.select(*CATALOG_COLUMNS), incoming).alias("s")
    joined = inc.join(snap, F.col("i.model_name") == F.col("s.model_name"), "left")
    is_new = F.col("s.model_name").isNull()
    return joined.where(is_new | values_differ("i", "s")).select(
        *[F.col(f"i.{c}").alias(c) for c in CATALOG_COLUMNS],
        F.when(is_new, "new").otherwise("changed").alias("change"),
    )


def catalog_sync(incoming: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Next snapshot with change marks: incoming rows replace same-name rows.

    One row per name of snapshot or incoming; change is 'new', 'changed'
    (any other column differs, NULL equals NULL) or NULL.  One full outer
    join on the key; names never seen again pass through unchanged.
    """
    inc = incoming.select(*CATALOG_COLUMNS).alias("i")
    snap = snapshot.select(*CATALOG_COLUMNS).alias("s")
    joined = inc.join(snap, F.col("i.model_name") == F.col("s.model_name"), "full_outer")
    has_inc = F.col("i.model_name").isNotNull()
    has_snap = F.col("s.model_name").isNotNull()
    change = F.when(has_inc & ~has_snap, "new").when(has_inc & values_differ("i", "s"), "changed")
    cols = [F.when(has_inc, F.col(f"i.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in CATALOG_COLUMNS]
    return joined.select(*cols, change.alias("change"))


def merge_upsert(target: DataFrame, delta: DataFrame, key: str = "model_name") -> DataFrame:
    """Target rows whose key is not in the delta, plus every delta row."""
    cols = [c for c in target.columns]
    kept = target.join(delta.select(key), target[key].eqNullSafe(delta[key]), "left_anti")
    return kept.unionByName(delta.select(*cols))


def union_batches(*frames: DataFrame) -> DataFrame:
    """Bag union by column name; every row of every input is kept."""
    return reduce(lambda a, b: a.unionByName(b), frames)


# --------------------------------------------------------------------------
# Per-run history
# --------------------------------------------------------------------------


def per_run_rows(incoming: DataFrame) -> DataFrame:
    """One row per (model_name, run_id): the latest sighting of that run."""
    others = [c for c in incoming.columns if c not in ("model_name", "run_id")]
    best = F.max_by(F.struct(*others), sighting_order()).alias("best")
    return (
        incoming.where(F.col("run_id").isNotNull())
        .groupBy("model_name", "run_id").agg(best).select("model_name", "run_id", "best.*")
    )


def run_changes(incoming: DataFrame, snapshot: DataFrame) -> DataFrame:
    """What each sync run would report when runs are applied in run_id order.

    Each run's own winner per name replaces the snapshot row, so the value a
    run is compared with is the previous run's value for that name, or the
    snapshot's before the first run.  Columns: model_name, run_id, the run's
    values and change ('new', 'changed' or NULL).  One window per model name;
    no run loop.
    """
    runs = per_run_rows(incoming).select("model_name", "run_id", *VALUE_COLUMNS)
    snap = snapshot.select(*CATALOG_COLUMNS, F.lit(True).alias("in_snapshot"))
    joined = runs.join(snap.select("model_name", "in_snapshot", *[F.col(c).alias(f"snap_{c}") for c in VALUE_COLUMNS]),
                       "model_name", "left")
    w = Window.partitionBy("model_name").orderBy("run_id")
    prev = {c: F.lag(c).over(w) for c in VALUE_COLUMNS}
    first = F.row_number().over(w) == 1
    with_prev = joined.select(
        "model_name", "run_id", "in_snapshot", *VALUE_COLUMNS,
        *[F.when(first, F.col(f"snap_{c}")).otherwise(prev[c]).alias(f"prev_{c}") for c in VALUE_COLUMNS],
        first.alias("first_run"),
    )
    is_new = F.col("first_run") & F.col("in_snapshot").isNull()
    differs = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"prev_{c}")) for c in VALUE_COLUMNS])
    return with_prev.select(
        *CATALOG_COLUMNS, "run_id", F.when(is_new, "new").when(differs, "changed").alias("change")
    )


def undelivered_rows(changes: DataFrame, delivered_runs: DataFrame) -> DataFrame:
    """Models whose last change came from a run that was never delivered, as that run left them.

    ``changes`` comes from :func:`run_changes`; ``delivered_runs`` has one
    row (run_id) per run that was posted successfully.
    """
    last = changes.where(F.col("change").isNotNull()).groupBy("model_name").agg(
        F.max_by(F.struct("run_id", *VALUE_COLUMNS), "run_id").alias("last"))
    return last.select("model_name", "last.*").join(delivered_runs, "run_id", "left_anti").select(
        "model_name", "run_id", *VALUE_COLUMNS)


def price_history(incoming: DataFrame) -> DataFrame:
    """Versions of each model's price text over the runs that saw it.

    A version starts at the first run and at every run whose price_text
    differs from the previous seen run (NULL equals NULL).  Columns:
    model_name, valid_from_run, price_text, valid_to_run (NULL = current).
    """
    runs = per_run_rows(incoming).select("model_name", "run_id", "price_text")
    w = Window.partitionBy("model_name").orderBy("run_id")
    starts = runs.withColumn("prev_price", F.lag("price_text").over(w)).withColumn(
        "first", F.row_number().over(w) == 1
    ).where(F.col("first") | ~F.col("price_text").eqNullSafe(F.col("prev_price")))
    return starts.select(
        "model_name",
        F.col("run_id").alias("valid_from_run"),
        "price_text",
        F.lead("run_id").over(w).alias("valid_to_run"),
    )


def crawl_yield(cards: DataFrame, listing_pages: DataFrame, snapshot: DataFrame) -> DataFrame:
    """New and changed catalog rows that each listing address brings per fetched page.

    ``cards`` are incoming rows of every landed page once.  A card is compared
    with what was last known of its model: the card before it in sighting
    order, or the snapshot's row.  That is looked up within each day first and
    then between days, so the cards of a model shown everywhere are not
    ordered in one task.
    """
    cards = cards.select("model_name", F.to_date("fetched_at").alias("day"), sighting_order().alias("seen"), "page_id",
                         F.struct(*VALUE_COLUMNS).alias("values"))
    days = cards.groupBy("model_name", "day").agg(F.max_by("values", "seen").alias("last"))
    known = snapshot.select("model_name", F.struct(*VALUE_COLUMNS).alias("stored"))
    yesterday = F.lag("last").over(Window.partitionBy("model_name").orderBy("day"))
    days = days.withColumn("earlier", yesterday).join(known, "model_name", "left").select(
        "model_name", "day", F.coalesce("earlier", "stored").alias("earlier"))
    within = F.lag("values").over(Window.partitionBy("model_name", "day").orderBy("seen"))
    compared = cards.withColumn("before", within).join(days, ["model_name", "day"]).withColumn(
        "before", F.coalesce("before", "earlier"))
    pages = listing_pages.select("page_id", "url").distinct()
    found = compared.join(pages, "page_id").groupBy("url").agg(
        F.count("*").alias("cards"), F.count_if(F.col("before").isNull()).alias("new_rows"),
        F.count_if(~F.col("before").eqNullSafe(F.col("values")) & F.col("before").isNotNull()).alias("changed_rows"))
    counts = pages.groupBy("url").agg(F.count("*").alias("pages")).join(found, "url", "left").fillna(0)
    return counts.select("url", "pages", "cards", "new_rows", "changed_rows",
                         ((F.col("new_rows") + F.col("changed_rows")) / F.col("pages")).alias("rows_per_page"))


# --------------------------------------------------------------------------
# Catalog health
# --------------------------------------------------------------------------


def stale_models(snapshot: DataFrame, incoming: DataFrame, listing_pages: DataFrame, days: int = 14) -> DataFrame:
    """Snapshot models with no card fetched in the last ``days`` days.

    The cutoff is the latest fetched_at of any listing page minus ``days``.
    last_seen is the model's latest card, NULL if it never appeared.
    """
    cutoff = listing_pages.select(F.max("fetched_at") - F.make_interval(days=F.lit(days))).scalar()
    seen = incoming.groupBy("model_name").agg(F.max("fetched_at").alias("last_seen"))
    joined = snapshot.select("model_name").join(seen, "model_name", "left")
    return joined.where(F.col("last_seen").isNull() | (F.col("last_seen") < cutoff)).select("model_name", "last_seen")


def distinct_models_per_run(cards: DataFrame, listing_pages: DataFrame) -> DataFrame:
    """Distinct non-NULL card names per run of the listing pages.

    Counted exactly with a two-level aggregate: (run, name) pairs are
    combined map-side, then counted per run.  The result meets any
    estimation tolerance, including exact small counts, which HyperLogLog
    does not guarantee.  Runs whose pages show no named card count 0.
    """
    pairs = cards.where(F.col("name").isNotNull() & F.col("run_id").isNotNull()).select("run_id", "name").distinct()
    counts = pairs.groupBy("run_id").agg(F.count("*").alias("approx_models"))
    runs = listing_pages.where(F.col("run_id").isNotNull()).select("run_id").distinct()
    return runs.join(counts, "run_id", "left").select(
        "run_id", F.coalesce(F.col("approx_models"), F.lit(0)).cast("bigint").alias("approx_models")
    )
