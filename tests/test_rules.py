"""Literal cases for the column rules and small operators (all rows are made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise.functions import prices as P
from shelfwise.functions import text as T
from shelfwise.operators import audit as A
from shelfwise.operators import catalog as C
from shelfwise.operators import options as O


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strip_covers_ideographic_space(spark):
    assert one_col(spark, ["　 a b\t", "  ", None], T.strip) == ["a b", "", None]


def test_parse_won(spark):
    got = one_col(spark, ["12,900원", "가격 문의", " 1,290,000원 ", "1290000", "", None, "-5"], P.parse_won)
    assert got == [12900, None, 1290000, 1290000, None, None, -5]


def test_shipping_fees(spark):
    texts = ["무료배송", "배송비 3,000원", "택배 2500", "", "3,000원 (50,000원 이상 무료)", "배송비3,000원",
             "2 일 이내 2,500원", None, "착불"]
    assert one_col(spark, texts, P.shipping_fee) == [0, 3000, 2500, 0, 0, 0, 2, None, 0]


def test_price_flags(spark):
    texts = ["9,900원", "할인 9,900원", "  ", "1,000원 (100g당 50원)", "원"]
    assert one_col(spark, texts, P.leads_with_price) == [True, False, False, True, False]
    assert one_col(spark, texts, P.has_price) == [True, True, False, True, False]


def test_sale_and_list(spark):
    df = spark.createDataFrame([("9,900원 12,000원",), ("1,000원 (100g당 50원)",), ("5,000원",), ("원",)], "p string")
    sale, lst = P.sale_and_list(F.col("p"))
    rows = [tuple(r) for r in df.select(sale, lst).collect()]
    assert rows == [("9,900", "12,000"), ("1,000", "(100g당 50"), (None, "5,000"), (None, None)]


def test_discount_rates_truncate(spark):
    df = spark.createDataFrame(
        [("10,000", "7,100"), ("10,000", "10,550"), ("0", "500"), ("12,000", "9,900"), ("(100g당 50", "1,000"),
         ("5,000", None)],
        "l string, s string",
    )
    got = [r[0] for r in df.select(P.discount_rate(F.col("l"), F.col("s"))).collect()]
    assert got == ["28%", "-5%", None, "17%", None, None]


def test_effective_price(spark):
    df = spark.createDataFrame([("9,900", "12,000"), (None, "5,000"), ("", "4,000")], "s string, l string")
    assert [r[0] for r in df.select(P.effective_price(F.col("s"), F.col("l"))).collect()] == ["9,900", "5,000", "4,000"]


def test_lookup_patterns(spark):
    names = ["과일 3종", "BEST 10", "1/2 수박", "best10", "우유 1L", "사과 택1", "BEST　10"]
    assert one_col(spark, names, O.needs_lookup) == [True, True, True, False, False, True, True]


def test_card_links(spark):
    cards = spark.createDataFrame(
        [("//i.example/a.jpg?s=1", "//i.example/blank.gif", "/p/1"),
         ("", "http://i.example/a//b.jpg", None),
         (None, None, "/p/3")],
        "data_original string, src string, href string",
    )
    rows = [tuple(r) for r in C.normalize_card_links(cards).select("image_url", "detail_url").collect()]
    assert rows == [("https://i.example/a.jpg", "/p/1"), ("https://i.example/a", "N/A"), ("N/A", "/p/3")]


def test_malformed_cards(spark):
    cards = spark.createDataFrame(
        [("n", "p", True, "s", None, "/a.jpg"), (None, "p", True, "s", None, None), ("n", None, True, "s", None, None),
         ("n", "p", False, "s", None, None), ("n", "p", True, None, None, None), ("n", "p", True, "s", "", None),
         ("n", "p", True, "s", "//x/y", "/a.jpg")],
        "name string, price_text string, has_img boolean, spec string, data_original string, src string",
    )
    got = [r[0] for r in C.flag_malformed_cards(cards).select("reject_reason").collect()]
    assert got == ["bad_image_link", "no_name", "no_price", "no_image", "no_spec", None, None]


def test_catalog_delta_and_merge(spark):
    snap = spark.createDataFrame([("A", "100", None, None, None), ("B", "200", None, None, None)],
                                 "model_name string, price_text string, image_url string, detail_url string, spec string")
    inc = spark.createDataFrame([("A", "100", None, None, None), ("B", "250", None, None, None),
                                 ("C", "300", None, None, None)], snap.schema)
    delta = {r["model_name"]: (r["price_text"], r["change"]) for r in C.catalog_delta(inc, snap).collect()}
    assert delta == {"B": ("250", "changed"), "C": ("300", "new")}
    merged = {r["model_name"]: r["price_text"] for r in C.merge_upsert(snap, C.catalog_delta(inc, snap).drop("change")).collect()}
    assert merged == {"A": "100", "B": "250", "C": "300"}
    synced = C.catalog_sync(inc, snap)
    assert sorted((r["model_name"], r["change"]) for r in synced.collect()) == [("A", None), ("B", "changed"), ("C", "new")]
    again = C.catalog_sync(inc, synced.drop("change"))
    assert all(r["change"] is None for r in again.collect())


def test_latest_sighting_wins_before_delta(spark):
    t = dt.datetime(2026, 7, 1)
    rows = spark.createDataFrame(
        [("A", "100", None, None, None, 1, 1, t, 1), ("A", "200", None, None, None, 2, 1, t, 1)],
        "model_name string, price_text string, image_url string, detail_url string, spec string, page_id long, "
        "card_pos int, fetched_at timestamp_ntz, run_id long",
    )
    snap = spark.createDataFrame([("A", "200", None, None, None)], rows.select(*C.CATALOG_COLUMNS).schema)
    assert C.catalog_delta(C.dedupe_by_key(rows), snap).count() == 0


def test_new_and_relisted(spark):
    d = [dt.date(2026, 6, 1), dt.date(2026, 6, 2), dt.date(2026, 6, 3)]
    sheet = spark.createDataFrame(
        [(1, d[0], "A"), (2, d[0], "B"), (3, d[1], "A"), (4, d[2], "A"), (5, d[2], "B"), (6, d[2], "C"), (7, d[2], "C")],
        "row_no long, obs_date date, product_name string",
    )
    assert sorted(r["row_no"] for r in O.new_since_yesterday(sheet).collect()) == [5, 6, 7]
    assert sorted(r["row_no"] for r in O.relisted_products(sheet).collect()) == [5]


def test_audit_and_reviews(spark):
    sheet = spark.createDataFrame(
        [(2, "13000", "s", 1.0), (3, "500", "s", 2.0), (4, "x", "s", 3.0), (5, "100", "s", 4.0), (6, "100", "s", 5.0),
         (7, "100", "s", 6.0), (8, "100", "s", 7.0)],
        "row_no long, listed_price string, seller string, verified_price double",
    )
    fields = spark.createDataFrame(
        [(2, 10, "seller", "10,000원", "배송비 3,000원"), (3, 11, "seller", "400원", "무료"),
         (4, 12, "seller", "1원", "무료"), (5, 13, "unsupported", None, None), (6, 14, "seller", "1원", "무료"),
         (7, 15, "seller", "1원", "무료"), (8, 16, "seller", "1원", "무료")],
        "row_no long, page_id long, rule_kind string, price_text string, shipping_text string",
    )
    reviews = spark.createDataFrame(
        [(3, dt.datetime(2026, 7, 2), "12500"), (6, dt.datetime(2026, 7, 2), ""), (7, dt.datetime(2026, 7, 2), "abc"),
         (8, dt.datetime(2026, 7, 2), " ")],
        "row_no long, answered_at timestamp, answer string",
    )
    out = {r["row_no"]: r for r in A.price_audit(sheet, fields, reviews).collect()}
    assert out[2]["status"] == "match" and out[2]["verified_price"] == 13000.0
    assert (out[3]["status"], out[3]["review"], out[3]["verified_price"]) == ("mismatch", "override", 12500.0)
    assert out[4]["status"] == "unparsed" and out[4]["verified_price"] == 3.0
    assert out[5]["status"] == "unsupported"
    assert (out[6]["review"], out[6]["verified_price"]) == ("cleared", None)
    assert (out[7]["review"], out[7]["verified_price"]) == ("invalid", 6.0)
    assert out[8]["review"] == "invalid"
    updates = {r["row_no"]: r["verified_price"] for r in A.apply_cell_updates(sheet, reviews).collect()}
    assert updates[3] == 12500.0 and updates[6] is None and updates[8] is None and updates[7] == 6.0


def test_select_row_range_pages(spark):
    sheet = spark.createDataFrame([(i,) for i in range(1, 30)], "row_no long")
    whole = [r[0] for r in A.select_row_range(sheet, 2).collect()]
    pages, start = [], 2
    while True:
        page = [r[0] for r in A.select_row_range(sheet, start, 10).collect()]
        if not page:
            break
        pages += page
        start = max(page) + 1
    assert sorted(pages) == sorted(whole)
    with pytest.raises(ValueError):
        A.select_row_range(sheet, 1)
