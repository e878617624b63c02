"""Row tests of unions, review queues and summaries, on rows made up for the tests."""

from shelfwise.operators.audit import audit_status_by_seller, price_gap_vs_catalog, review_queue
from shelfwise.operators.catalog import union_batches

SNAPSHOT = "model_name string, price_text string, image_url string, detail_url string, spec string"
PAGES = "page_id bigint, page_kind string, run_id bigint, fetched_at timestamp_ntz, html string"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_union_keeps_every_row_by_column_name(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "n int, t string")
    b = spark.createDataFrame([("x", 1), (None, 2)], "t string, n int")
    assert rows(union_batches(a, b)) == [(1, "x")] * 3 + [(2, None)]


def test_queue_and_counts_of_an_audit(spark):
    audit = spark.createDataFrame(
        [(1, "a", "mismatch", "pending"), (2, "a", "mismatch", "invalid"), (3, "a", "mismatch", "cleared"),
         (4, None, "match", None), (5, None, "match", None)], "row_no bigint, seller string, status string, review string")
    assert [r[0] for r in rows(review_queue(audit))] == [1, 2]
    assert set(rows(audit_status_by_seller(audit))) == {(None, "match", 2), ("a", "mismatch", 3)}


def test_price_gap_uses_the_audited_title(spark):
    audit = spark.createDataFrame([(1, "M", 90), (2, "M", None), (3, "other", 5)],
                                  "row_no bigint, title string, landed_price bigint")
    snapshot = spark.createDataFrame([("M", "100원", None, None, None)], SNAPSHOT)
    assert rows(price_gap_vs_catalog(audit, snapshot)) == [(1, "M", 90, 100, -10)]
