"""Price audit: landed seller prices against the listed prices of a sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.prices import parse_won, shipping_fee
from shelfwise.functions.text import read_decimal, read_float, strip


def select_row_range(price_list: DataFrame, start_row: int = 2, count: int | None = None) -> DataFrame:
    """Rows from ``start_row`` on; with ``count``, the ``count`` lowest of them.

    A page is a top-k by row_no, which Spark keeps per task before merging.
    """
    if start_row < 2:
        raise ValueError("start_row must be at least 2 (row 1 is the header)")
    rows = price_list.where(F.col("row_no") >= start_row)
    if count is not None:
        if count <= 0:
            raise ValueError("count must be positive")
        rows = rows.orderBy("row_no").limit(count)
    return rows


def landed_prices(fields: DataFrame) -> DataFrame:
    """Adds price, shipping_fee and landed_price (NULL if either is NULL)."""
    return (
        fields.withColumn("price", parse_won(F.col("price_text")))
        .withColumn("shipping_fee", shipping_fee(F.col("shipping_text")))
        .withColumn("landed_price", F.col("price") + F.col("shipping_fee"))
    )


def latest_page_per_row(seller_pages: DataFrame) -> DataFrame:
    """row_no and page_id of each sheet row's latest seller page (latest
    fetched_at, ties: larger page_id).

    The latest page is chosen among all landed seller pages, so a latest
    page without readable HTML leaves the row without fields (unparsed)
    rather than falling back to an older page.
    """
    return seller_pages.groupBy("row_no").agg(
        F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id")
    )


def audit_prices(price_list: DataFrame, fields: DataFrame) -> DataFrame:
    """Status of each sheet row's listed price against its landed price.

    ``fields`` holds each row's chosen seller page (see
    :func:`latest_page_per_row`); rows without one are unparsed.  status:
    unsupported (no rule for the page), unparsed (no page, or price or listed
    unreadable), match (landed equals listed exactly), else mismatch.
    """
    priced = landed_prices(fields).select("row_no", "rule_kind", "price", "shipping_fee", "landed_price")
    joined = price_list.join(priced, "row_no", "left").withColumn("listed", parse_won(F.col("listed_price")))
    status = (
        F.when(F.col("rule_kind") == "unsupported", "unsupported")
        .when(F.col("rule_kind").isNull() | F.col("price").isNull() | F.col("listed").isNull(), "unparsed")
        .when(F.col("landed_price").eqNullSafe(F.col("listed")), "match")
        .otherwise("mismatch")
    )
    return joined.withColumn("status", status)


def latest_answers(reviews: DataFrame) -> DataFrame:
    """Per row_no the non-NULL answer with the latest answered_at (ties: the answer sorting last)."""
    answered = reviews.where(F.col("answer").isNotNull())
    return answered.groupBy("row_no").agg(
        F.max_by("answer", F.struct("answered_at", "answer")).alias("answer")
    )


def resolve_reviews(mismatches: DataFrame, reviews: DataFrame) -> DataFrame:
    """outcome per mismatch: pending, cleared (''), override (a number) or invalid."""
    answers = latest_answers(reviews)
    j = mismatches.select("row_no").join(answers, "row_no", "left")
    value = read_float(F.col("answer"))
    outcome = (
        F.when(F.col("answer").isNull(), "pending")
        .when(F.col("answer") == "", "cleared")
        .when(value.isNotNull(), "override")
        .otherwise("invalid")
    )
    return j.select("row_no", outcome.alias("outcome"), F.when(outcome == "override", value).alias("value"))


def apply_cell_updates(price_list: DataFrame, reviews: DataFrame) -> DataFrame:
    """verified_price after reviewer answers: the last answer per row wins.

    A decimal answer sets the value, a blank one clears it, anything else
    leaves the row as it was.  A left join keeps every sheet row; ``coalesce``
    would lose the clears, so the update is explicit.
    """
    answers = latest_answers(reviews)
    blank = strip(F.col("answer")) == ""
    number = read_decimal(F.col("answer"))
    j = price_list.select("row_no", "verified_price").join(answers, "row_no", "left")
    updated = (
        F.when(F.col("answer").isNull(), F.col("verified_price"))
        .when(blank, F.lit(None).cast("double"))
        .when(number.isNotNull(), number)
        .otherwise(F.col("verified_price"))
    )
    return j.select("row_no", updated.alias("verified_price"))


def price_audit(price_list: DataFrame, fields: DataFrame, reviews: DataFrame, start_row: int = 2) -> DataFrame:
    """Verified price and status per sheet row from ``start_row`` on.

    review holds the reviewer outcome for mismatches.  verified_price is the
    landed price for a match; for a mismatch the override value, NULL when
    cleared, otherwise the sheet's value; other statuses keep the sheet's.
    """
    rows = select_row_range(price_list, start_row)
    audited = audit_prices(rows, fields)
    resolved = resolve_reviews(audited.where(F.col("status") == "mismatch"), reviews)
    j = audited.join(resolved, "row_no", "left")
    verified = (
        F.when(F.col("status") == "match", F.col("landed_price").cast("double"))
        .when((F.col("status") == "mismatch") & (F.col("outcome") == "override"), F.col("value"))
        .when((F.col("status") == "mismatch") & (F.col("outcome") == "cleared"), F.lit(None).cast("double"))
        .otherwise(F.col("verified_price"))
    )
    return j.select(
        "row_no", "seller", "price", "shipping_fee", "landed_price", "listed", "status",
        F.col("outcome").alias("review"), verified.alias("verified_price"),
    )


def review_queue(audit: DataFrame) -> DataFrame:
    """Mismatches still waiting for a usable answer (pending or invalid)."""
    return audit.where((F.col("status") == "mismatch") & F.col("review").isin("pending", "invalid"))


def audit_status_by_seller(audit: DataFrame) -> DataFrame:
    return audit.groupBy("seller", "status").agg(F.count("*").alias("rows"))


def price_gap_vs_catalog(audit: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Landed price against the catalog price of the model with the sheet title."""
    titled = audit.where(F.col("landed_price").isNotNull()).select("row_no", "title", "landed_price")
    snap = snapshot.select(F.col("model_name"), parse_won(F.col("price_text")).alias("catalog_price"))
    j = titled.join(snap, titled["title"] == snap["model_name"])
    return j.select(
        "row_no", "model_name", "landed_price", "catalog_price",
        (F.col("landed_price") - F.col("catalog_price")).alias("gap"),
    )
