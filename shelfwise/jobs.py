"""Jobs over the stored tables: each takes (spark, base folder) and returns a DataFrame.

``base`` holds one Parquet file per table (``web_pages.parquet``,
``catalog_snapshot.parquet``, ...).  Jobs that write (snapshots, option
tables, reports) write into a fresh folder under the session's shared
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.prices import leads_with_price, has_price, parse_won
from shelfwise.operators import audit as A
from shelfwise.operators import catalog as C
from shelfwise.operators import extract as X
from shelfwise.operators import listings as L
from shelfwise.operators import offers as OF
from shelfwise.operators import options as O
from shelfwise.operators import qa as Q
from shelfwise.operators import sequence as S
from shelfwise.operators.clusters import model_identity_clusters as _clusters
from shelfwise.plans import catalog_sync as CS
from shelfwise.plans import cross_channel_qa as QA
from shelfwise.plans import listing_inventory as LI
from shelfwise.plans import option_catalog as OC
from shelfwise.plans import price_audit as PA
from shelfwise.plans import run_history as RH
from shelfwise.session import reliable_checkpoint, run_dir
from shelfwise.sources import catalog_store as CST
from shelfwise.sources import sheets as SH
from shelfwise.tables import load, table_path


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return load(spark, base, name)


# --------------------------------------------------------------------------
# Listing pages and the catalog
# --------------------------------------------------------------------------


def _cards(spark, base):
    return X.extract_product_cards(_t(spark, base, "web_pages"))


def extract_product_cards(spark, base):
    """Product cards of the landed listing pages."""
    return _cards(spark, base).select(*X.CARD_COLUMNS)


def flag_malformed_cards(spark, base):
    """Reject reason of every card (NULL when accepted)."""
    return C.flag_malformed_cards(_cards(spark, base)).select("page_id", "card_pos", "reject_reason")


def exclude_by_keywords(spark, base):
    """Cards whose name carries no used/refurbished/out-of-stock term."""
    return C.exclude_by_keywords(_cards(spark, base)).select("page_id", "card_pos", "name")


def normalize_card_links(spark, base):
    """Normalized image and detail links of accepted cards."""
    flagged = C.flag_malformed_cards(_cards(spark, base)).where(F.col("reject_reason").isNull())
    return C.normalize_card_links(flagged).select("page_id", "card_pos", "image_url", "detail_url")


def _incoming(spark, base):
    # Copies of a landed page give identical cards, which every user of the
    # incoming rows reduces by key, so the copy de-duplication is skipped.
    return C.incoming_rows(X.extract_product_cards(_t(spark, base, "web_pages"), dedupe=False))


def dedupe_by_key(spark, base):
    """One incoming catalog row per model name, latest sighting winning."""
    return C.dedupe_by_key(_incoming(spark, base)).select(*C.CATALOG_COLUMNS, "page_id", "card_pos")


def union_batches(spark, base):
    """Snapshot plus every incoming row (each landed page once), as a bag."""
    return C.union_batches(
        _t(spark, base, "catalog_snapshot").select(*C.CATALOG_COLUMNS),
        C.incoming_rows(_cards(spark, base)).select(*C.CATALOG_COLUMNS),
    )


def catalog_delta(spark, base):
    """Incoming rows new or changed against the snapshot."""
    incoming = reliable_checkpoint(CS.incoming_catalog(_t(spark, base, "web_pages")))
    return C.catalog_delta(incoming, _t(spark, base, "catalog_snapshot"))


def merge_upsert(spark, base):
    """The snapshot with the delta merged in by model name."""
    snapshot = _t(spark, base, "catalog_snapshot").select(*C.CATALOG_COLUMNS)
    delta = C.catalog_delta(reliable_checkpoint(CS.incoming_catalog(_t(spark, base, "web_pages"))), snapshot)
    return C.merge_upsert(snapshot, delta.drop("change"))


def catalog_sync(spark, base, jdbc: CS.JdbcTarget | None = None, store: str | None = None, keep: int = 3):
    """Next catalog snapshot with new/changed marks.

    Runs the full sync: the delta is upserted into the relational products
    table ``jdbc`` (when given) first, then the snapshot is published as a
    new version, rejected cards are logged and the run is reported.

    ``store`` is the lasting folder of all that.  Its latest version is the
    snapshot that the next run starts from; the stored table
    ``catalog_snapshot`` is where the first one does.  The last ``keep``
    versions stay.  Without ``store`` a run has a folder of its own.
    """
    folder = store or run_dir(spark, "catalog_sync")
    versions = f"{folder}/snapshot"
    snapshot = _t(spark, base, "catalog_snapshot").select(*C.CATALOG_COLUMNS)
    if CST.latest_version(spark, versions) is not None:
        snapshot = CST.read_latest(spark, versions)
    result = CS.run_catalog_sync(
        _t(spark, base, "web_pages"), snapshot, publish_root=versions, keep=keep, jdbc=jdbc,
        reject_log=f"{folder}/rejected_cards", run_report=f"{folder}/runs",
    )
    return result.catalog


def _latest_run(web_pages: DataFrame) -> int:
    row = X.pages_of_kind(web_pages, "listing").agg(F.max("run_id")).collect()[0]
    return int(row[0]) if row[0] is not None else 0


def read_catalog_snapshot(spark, base):
    """The stored snapshot read with its declared five-column schema."""
    return CST.read_catalog(spark, table_path(base, "catalog_snapshot"))


def write_catalog_snapshot(spark, base):
    """Publish the synced catalog as a new version and read the latest back."""
    root = f"{run_dir(spark, 'write_catalog_snapshot')}/snapshot"
    web_pages = _t(spark, base, "web_pages")
    result = CS.plan_catalog_sync(web_pages, _t(spark, base, "catalog_snapshot"))
    CST.write_catalog(result.catalog.drop("change"), root, _latest_run(web_pages))
    return CST.read_latest(spark, root)


def dedupe_landed_pages(spark, base):
    """Each landed page once, with the length of its HTML."""
    pages = _t(spark, base, "web_pages").select(
        "page_id", "page_kind", "url", "run_id", "fetched_at", "landed_at", "row_no", "profile_id", "channel",
        F.length("html").cast("int").alias("html_length"),
    )
    return pages.dropDuplicates(["page_id"])


def _run_cards(spark, base, store: str | None):
    """Accepted cards with their runs; with ``store``, only pages that landed since the last call are parsed."""
    if store is None:
        return _incoming(spark, base)
    RH.add_landed_pages(_t(spark, base, "web_pages"), store)
    return RH.stored_cards(spark, store).read()


def load_summary(spark, base, store: str | None = None):
    """Per sync run: rows delivered, nothing-new flag, delivery outcome.

    ``store`` is a lasting folder for what earlier runs showed.
    """
    web_pages = _t(spark, base, "web_pages")
    deliveries = _t(spark, base, "delivery_log")
    runs = (
        X.pages_of_kind(web_pages, "listing").select("run_id")
        .unionByName(deliveries.select("run_id")).where(F.col("run_id").isNotNull()).distinct()
    )
    changes = C.run_changes(_run_cards(spark, base, store), _t(spark, base, "catalog_snapshot"))
    return Q.load_summary(runs, changes, deliveries)


def undelivered_catalog_rows(spark, base, store: str | None = None):
    """Catalog rows whose last change the receiving service never got, to be sent again."""
    outcomes = Q.delivery_outcomes(_t(spark, base, "delivery_log"))
    changes = C.run_changes(_run_cards(spark, base, store), _t(spark, base, "catalog_snapshot"))
    return C.undelivered_rows(changes, outcomes.where(F.col("delivery") == "success").select("run_id"))


def catalog_price_history(spark, base, store: str | None = None):
    """Versioned price history per model over the sync runs.

    With ``store``, a lasting folder, a call parses only the pages that
    landed since the last one; a page that lands late is put into its run.
    """
    return C.price_history(_run_cards(spark, base, store))


def catalog_versions(spark, base, store: str | None = None, keep: int = 3):
    """The catalog as each of the last ``keep`` sync runs left it, to roll a bad run back.

    ``store`` is a lasting folder; without it the call has one of its own.
    """
    return RH.sync_versions(_t(spark, base, "web_pages"), _t(spark, base, "catalog_snapshot"),
                            store or run_dir(spark, "catalog_versions"), keep)


def crawl_yield(spark, base):
    """New and changed catalog rows per fetch of every listing address."""
    return C.crawl_yield(C.incoming_rows(_cards(spark, base)), X.pages_of_kind(_t(spark, base, "web_pages"), "listing"),
                         _t(spark, base, "catalog_snapshot"))


def stale_catalog_models(spark, base, days: int = 14):
    """Snapshot models not seen on any listing page in the last ``days`` days."""
    web_pages = _t(spark, base, "web_pages")
    return C.stale_models(
        _t(spark, base, "catalog_snapshot"), _incoming(spark, base), X.pages_of_kind(web_pages, "listing"), days
    )


def model_identity_clusters(spark, base):
    """Models linked by shared detail or image links, as connected clusters."""
    return _clusters(_t(spark, base, "catalog_snapshot"))


def distinct_models_per_run_approx(spark, base):
    """Distinct card names shown per sync run."""
    web_pages = _t(spark, base, "web_pages")
    cards = X.extract_product_cards(web_pages, dedupe=False)
    return C.distinct_models_per_run(cards, X.pages_of_kind(web_pages, "listing"))


# --------------------------------------------------------------------------
# Price audit
# --------------------------------------------------------------------------


def _seller_fields(spark, base):
    return X.extract_seller_fields(
        _t(spark, base, "web_pages"), _t(spark, base, "price_sheet"), _t(spark, base, "seller_rules")
    )


def extract_seller_fields(spark, base):
    """Price and shipping text of each seller page by its seller's rule."""
    return _seller_fields(spark, base).select("page_id", "row_no", "rule_kind", "price_text", "shipping_text")


def parse_prices(spark, base):
    """Listed prices of the sheet in whole won."""
    return _t(spark, base, "price_sheet").select("row_no", parse_won(F.col("listed_price")).alias("listed"))


def parse_shipping_fees(spark, base):
    """Shipping fee of each seller page."""
    return A.landed_prices(_seller_fields(spark, base)).select("page_id", "shipping_fee")


def landed_prices(spark, base):
    """Item price plus shipping of each seller page."""
    return A.landed_prices(_seller_fields(spark, base)).select("page_id", "price", "shipping_fee", "landed_price")


def _audited(spark, base):
    return PA.audited_prices(_t(spark, base, "price_sheet"), _t(spark, base, "web_pages"), _t(spark, base, "seller_rules"))


def audit_prices(spark, base):
    """Status of every sheet row's listed price."""
    return _audited(spark, base).select("row_no", "landed_price", "listed", "status")


def resolve_reviews(spark, base):
    """Reviewer outcome of every price mismatch."""
    mismatches = _audited(spark, base).where(F.col("status") == "mismatch")
    return A.resolve_reviews(mismatches, _t(spark, base, "review_answers"))


def apply_cell_updates(spark, base):
    """verified_price of every sheet row after reviewer answers."""
    return A.apply_cell_updates(_t(spark, base, "price_sheet"), _t(spark, base, "review_answers"))


def select_row_range(spark, base, start_row: int = 2, count: int | None = None):
    """Sheet rows from ``start_row`` on (optionally one page of ``count``)."""
    return A.select_row_range(_t(spark, base, "price_sheet"), start_row, count)


def price_audit(spark, base, start_row: int = 2):
    """Audit from ``start_row``: writes verified prices back and queues open mismatches."""
    folder = run_dir(spark, "price_audit")
    return PA.run_price_audit(
        _t(spark, base, "price_sheet"), _t(spark, base, "web_pages"), _t(spark, base, "seller_rules"),
        _t(spark, base, "review_answers"), start_row,
        sheet_out=f"{folder}/price_sheet", queue_out=f"{folder}/review_queue",
    )


def audit_status_by_seller(spark, base):
    """Audit outcomes counted per seller and status."""
    audit = PA.plan_price_audit(
        _t(spark, base, "price_sheet"), _t(spark, base, "web_pages"), _t(spark, base, "seller_rules"),
        _t(spark, base, "review_answers"),
    )
    return A.audit_status_by_seller(audit)


def price_gap_vs_catalog(spark, base):
    """Landed seller price against the catalog price of the same model."""
    return A.price_gap_vs_catalog(_audited(spark, base), _t(spark, base, "catalog_snapshot"))


def link_titles_to_models(spark, base):
    """The catalog model that each price-sheet title names."""
    return OF.link_titles_to_models(_t(spark, base, "price_sheet"), _t(spark, base, "catalog_snapshot"))


def best_offers(spark, base):
    """Cheapest seller offer of every catalog model, shipping included, and what it saves."""
    return OF.best_offers(_t(spark, base, "catalog_snapshot"), _audited(spark, base), link_titles_to_models(spark, base))


def cheaper_alternatives(spark, base):
    """For every catalog model, the cheapest other model with at least the same features."""
    return OF.cheaper_alternatives(_t(spark, base, "catalog_snapshot"))


# --------------------------------------------------------------------------
# Option sheet and option screens
# --------------------------------------------------------------------------


def _sheet(spark, base):
    return _t(spark, base, "option_sheet")


def filter_day(spark, base, as_of=None, days_back: int = 0):
    """Sheet rows of one day (default: the latest)."""
    return O.filter_day(_sheet(spark, base), as_of, days_back)


def drop_blank_names(spark, base):
    """Sheet rows with a non-blank product name."""
    return O.drop_blank_names(_sheet(spark, base))


def route_by_name_pattern(spark, base):
    """needs_lookup flag of every named sheet row."""
    return O.route_by_name_pattern(O.drop_blank_names(_sheet(spark, base))).select(
        "row_no", "product_name", "needs_lookup"
    )


def passthrough_options(spark, base, as_of=None):
    """Plain products of the day passed through."""
    return O.passthrough_options(O.day_rows(_sheet(spark, base), as_of))


def new_since_yesterday(spark, base, as_of=None):
    """Day rows whose product was absent the day before."""
    return O.new_since_yesterday(_sheet(spark, base), as_of).select("row_no", "obs_date", "product_name")


def relisted_products(spark, base, as_of=None, store: str | None = None):
    """Day rows of products absent yesterday but seen before.

    ``store`` is a lasting folder for every product's first day; with it, old
    sheet rows are not read again.
    """
    sheet = _sheet(spark, base)
    seen = SH.seen_products(sheet, store) if store else None
    return O.relisted_products(sheet, as_of, seen).select("row_no", "obs_date", "product_name")


def option_catalog(spark, base, as_of=None):
    """The day's option table; appends it, renders payloads and lists missing screens."""
    folder = run_dir(spark, "option_catalog")
    run = OC.run_option_catalog(
        _sheet(spark, base), _t(spark, base, "app_screens"), as_of, table=f"{folder}/options",
        payload_out=f"{folder}/payloads", worklist_out=f"{folder}/lookup_worklist",
    )
    return run.rows


def option_append(spark, base, as_of=None):
    """Append the day's option rows to a new date-partitioned table; read it back."""
    table = f"{run_dir(spark, 'option_append')}/options"
    rows = OC.build_option_catalog(_sheet(spark, base), _t(spark, base, "app_screens"), as_of)
    SH.append_options(rows, table)
    return SH.read_options(spark, table)


def option_payloads(spark, base, size: int = 50):
    """Each day's sheet rows as ordered JSON payloads of ``size`` rows."""
    return SH.batch_payloads(_sheet(spark, base), size)


def option_price_changes(spark, base):
    """Day-over-day option price changes."""
    return O.option_price_changes(_sheet(spark, base))


def daily_price_index(spark, base):
    """Chained daily price index of the option sheet."""
    return O.daily_price_index(_sheet(spark, base))


def discount_claims(spark, base, days: int = 30):
    """Claimed discounts against the lowest price of the ``days`` days before."""
    return O.discount_claims(_sheet(spark, base), days)


def option_price_quantiles_approx(spark, base):
    """Approximate median and 90th percentile of option prices per day."""
    return O.option_price_quantiles(_sheet(spark, base))


def top_discounts_per_day(spark, base):
    """The ten deepest discounts per day."""
    return O.top_discounts(_sheet(spark, base))


def sold_out_share_per_day(spark, base):
    """Share of sold-out options per day and product."""
    return O.sold_out_share(_sheet(spark, base))


def option_sheet_validation(spark, base):
    """First broken rule per sheet row; writes clean and quarantine tables."""
    folder = run_dir(spark, "option_sheet_validation")
    checked = reliable_checkpoint(O.validate_sheet(_sheet(spark, base)))
    checked.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(f"{folder}/clean")
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{folder}/quarantine")
    return checked.select("row_no", "reason")


def _screens(spark, base):
    return _t(spark, base, "app_screens")


def classify_screens(spark, base):
    """Option-sheet and detail-page flags per screen."""
    return X.classify_screens(_screens(spark, base))


def explode_screen_texts(spark, base):
    """Every non-empty text attribute of each screen, in order."""
    return X.explode_screen_texts(_screens(spark, base))


def drop_ui_noise(spark, base, mode: str = "option"):
    """Screen texts without control phrases and bare numbers."""
    return S.drop_ui_noise(_screens(spark, base), mode)


def carry_sold_out(spark, base):
    """Option-sheet texts with sold-out markers carried forward."""
    return S.carry_sold_out(_screens(spark, base))


def pair_names_with_prices(spark, base):
    """Option name and price pairs of each option sheet."""
    return S.pair_names_with_prices(_screens(spark, base))


def label_option_groups(spark, base, kind: str = S.OPTION_KIND):
    """Option kind of each pair."""
    return S.label_option_groups(S.screen_pairs(_screens(spark, base)), kind).select("screen_id", "pair_no", "kind")


def _priced_pairs(spark, base):
    return S.price_option_pairs(S.screen_pairs(_screens(spark, base)))


def split_price_pairs(spark, base):
    """Sale and list price strings of each pair."""
    return _priced_pairs(spark, base).select("screen_id", "pair_no", "list_price", "sale_price")


def discount_rates(spark, base):
    """Truncated discount percentage of each pair."""
    return _priced_pairs(spark, base).select("screen_id", "pair_no", "discount_rate")


def effective_prices(spark, base):
    """Effective option price of each pair."""
    return _priced_pairs(spark, base).select("screen_id", "pair_no", "option_price")


def flag_price_text(spark, base):
    """Price flags of every screen text."""
    texts = X.explode_screen_texts(_screens(spark, base))
    return texts.select(
        "screen_id", "pos", has_price(F.col("text")).alias("has_price"), leads_with_price(F.col("text")).alias("leads_with_price")
    )


def texts_after_anchor(spark, base, anchor: str = S.DEFAULT_ANCHOR):
    """Search-screen texts after the anchor text."""
    return S.texts_after_anchor(_screens(spark, base), anchor)


def extract_action_buttons(spark, base):
    """Add-to-cart and restock buttons with their centre points."""
    return X.extract_action_buttons(_screens(spark, base))


def extract_declared_total(spark, base):
    """Declared product count per screen."""
    return X.extract_declared_total(_screens(spark, base))


def match_search_hits(spark, base):
    """Chosen result button per search screen."""
    screens = X.with_nodes(
        _screens(spark, base).where(F.col("product_name").isNotNull()).select("screen_id", "product_name", "xml")
    )
    return L.match_search_hits(screens, _t(spark, base, "search_titles"))


# --------------------------------------------------------------------------
# App listings
# --------------------------------------------------------------------------


def extract_listing_descriptions(spark, base):
    """Listing-tile descriptions per screen."""
    return X.extract_listing_descriptions(_screens(spark, base))


def parse_listing_descriptions(spark, base):
    """Title, price and badge of each listing-tile description."""
    return L.parse_listing_descriptions(X.extract_listing_descriptions(_screens(spark, base))).select(
        "screen_id", "pos", "title", "price_text", "has_badge", "price_valid", "reject_reason"
    )


def dedupe_listings(spark, base):
    """First sighting of each listing per session."""
    plan = LI.plan_listing_inventory(_screens(spark, base), reliable_checkpoint)
    return plan.distinct.select("session_id", "title", "price_text", "has_badge", "screen_no", "pos")


def cap_to_declared_total(spark, base):
    """The first N distinct listings per session, N its declared total."""
    plan = LI.plan_listing_inventory(_screens(spark, base), reliable_checkpoint)
    return plan.inventory.select("session_id", "seq", "title", "price_text")


def collection_progress(spark, base):
    """Collected against declared listings per session."""
    return LI.plan_listing_inventory(_screens(spark, base), reliable_checkpoint).progress


def listing_inventory(spark, base):
    """Distinct listings per session; writes the report and the progress table."""
    folder = run_dir(spark, "listing_inventory")
    plan = LI.plan_listing_inventory(_screens(spark, base), reliable_checkpoint)
    inventory = reliable_checkpoint(plan.inventory)
    SH.export_listing_report(inventory, f"{folder}/report")
    plan.progress.write.mode("overwrite").parquet(f"{folder}/progress")
    return inventory


def listing_report_export(spark, base):
    """The listing report written with header and read back."""
    return LI.run_listing_inventory(_screens(spark, base), f"{run_dir(spark, 'listing_report_export')}/report")


def listing_price_spread(spark, base):
    """Listing price spread per category."""
    return L.listing_price_spread(LI.plan_listing_inventory(_screens(spark, base), reliable_checkpoint).inventory)


# --------------------------------------------------------------------------
# Search profiles and results QA
# --------------------------------------------------------------------------


def read_sheet_range(spark, base, first_row: int = 7, first_cell: int = 1, width: int = 13):
    """Profile rows cut to a run of cells."""
    return SH.read_sheet_range(_t(spark, base, "profile_sheet"), first_row, first_cell, width)


def parse_profiles(spark, base):
    """Typed search criteria of every profile row."""
    return Q.parse_profiles(_t(spark, base, "profile_sheet"))


def build_query_urls(spark, base, url_base: str = Q.RESULTS_BASE):
    """Results-page link of every accepted profile."""
    return Q.build_query_urls(Q.accepted_profiles(_t(spark, base, "profile_sheet")), url_base)


def match_profiles(spark, base):
    """The first twenty matching products per accepted profile."""
    return Q.match_profiles(Q.accepted_profiles(_t(spark, base, "profile_sheet")), _t(spark, base, "laptops"))


def extract_ranked_titles(spark, base):
    """Shown titles of each results page, in rank order."""
    return X.extract_ranked_titles(_t(spark, base, "web_pages")).select("page_id", "profile_id", "channel", "rank", "title")


def _qa(spark, base):
    return QA.plan_qa(_t(spark, base, "profile_sheet"), _t(spark, base, "laptops"), _t(spark, base, "web_pages"))


def compare_ranked_lists(spark, base):
    """Differing positions of expected and shown titles per case."""
    return _qa(spark, base).mismatches


def qa_verdicts(spark, base):
    """Lenient and strict verdict of every profile and channel."""
    plan = _qa(spark, base)
    return Q.qa_verdicts(plan.cases, plan.mismatches)


def cross_channel_qa(spark, base):
    """Expected against shown titles per profile and channel; records verdicts on the sheet."""
    folder = run_dir(spark, "cross_channel_qa")
    return QA.run_cross_channel_qa(
        _t(spark, base, "profile_sheet"), _t(spark, base, "laptops"), _t(spark, base, "web_pages"),
        sheet_out=f"{folder}/profile_sheet",
    )


def qa_mismatch_rate_by_channel(spark, base):
    """Share of mismatching profiles per channel."""
    plan = _qa(spark, base)
    return Q.mismatch_rate_by_channel(Q.qa_verdicts(plan.cases, plan.mismatches))


# --------------------------------------------------------------------------
# App test steps
# --------------------------------------------------------------------------


def step_status_matrix(spark, base):
    """Pass/fail of each app test step per run."""
    return Q.step_status_matrix(_t(spark, base, "step_log"))


def step_failure_rates(spark, base):
    """Failure rate of each app test step."""
    return Q.step_failure_rates(Q.step_status_matrix(_t(spark, base, "step_log")))


# --------------------------------------------------------------------------
# Work lists
# --------------------------------------------------------------------------


def option_lookup_worklist(spark, base, as_of=None):
    """Flagged product names of the day without a landed option-sheet screen.

    These are the products an outside collector still has to open on the
    app before the option catalog can price them.
    """
    return OC.lookup_worklist(_sheet(spark, base), _screens(spark, base), as_of)


def review_queue(spark, base, start_row: int = 2):
    """Price mismatches still waiting for a usable reviewer answer."""
    audit = PA.plan_price_audit(
        _t(spark, base, "price_sheet"), _t(spark, base, "web_pages"), _t(spark, base, "seller_rules"),
        _t(spark, base, "review_answers"), start_row,
    )
    return A.review_queue(audit)


def catalog_reject_log(spark, base):
    """Cards the sync rejects, with their reason (each landed page once)."""
    cards = X.extract_product_cards(_t(spark, base, "web_pages"), dedupe=False)
    return CS.rejected_cards(cards)
