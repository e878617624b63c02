"""Price audit: every sheet row from a start row against its seller page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators import audit as A
from shelfwise.operators.extract import extract_seller_fields, pages_of_kind
from shelfwise.session import reliable_checkpoint


def latest_seller_fields(price_sheet: DataFrame, web_pages: DataFrame, seller_rules: DataFrame) -> DataFrame:
    """Extracted fields of each sheet row's latest seller page; superseded pages are not parsed."""
    latest = A.latest_page_per_row(pages_of_kind(web_pages, "seller").select("row_no", "page_id", "fetched_at"))
    fields = extract_seller_fields(web_pages, price_sheet, seller_rules, latest.select("page_id"))
    return latest.join(fields.drop("row_no", "fetched_at"), "page_id", "left")


def plan_price_audit(price_sheet: DataFrame, web_pages: DataFrame, seller_rules: DataFrame,
                     review_answers: DataFrame, start_row: int = 2) -> DataFrame:
    fields = latest_seller_fields(price_sheet, web_pages, seller_rules)
    return A.price_audit(price_sheet, fields, review_answers, start_row)


def audited_prices(price_sheet: DataFrame, web_pages: DataFrame, seller_rules: DataFrame) -> DataFrame:
    """Status of every sheet row: row_no, seller, landed_price, listed, status."""
    return A.audit_prices(price_sheet, latest_seller_fields(price_sheet, web_pages, seller_rules))


def run_price_audit(price_sheet: DataFrame, web_pages: DataFrame, seller_rules: DataFrame,
                    review_answers: DataFrame, start_row: int = 2, *, sheet_out: str | None = None,
                    queue_out: str | None = None) -> DataFrame:
    """Audit, then write verified prices back to the sheet and queue open mismatches.

    ``sheet_out`` receives the whole sheet with verified_price updated for
    the audited rows; ``queue_out`` the mismatches still awaiting a usable
    answer.  Both are new folders written whole.
    """
    audit = reliable_checkpoint(plan_price_audit(price_sheet, web_pages, seller_rules, review_answers, start_row))
    if sheet_out is not None:
        updates = audit.select("row_no", F.col("verified_price").alias("new_verified"))
        sheet = price_sheet.join(updates, "row_no", "left").withColumn(
            "verified_price",
            F.when(F.col("row_no") >= start_row, F.col("new_verified")).otherwise(F.col("verified_price")),
        ).drop("new_verified")
        sheet.write.mode("overwrite").parquet(sheet_out)
    if queue_out is not None:
        A.review_queue(audit).write.mode("overwrite").parquet(queue_out)
    return audit
