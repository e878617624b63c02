"""Price gaps against the catalog and listing price spread, in plain Python."""

from collections import defaultdict

import brute as B
import pytest
from conftest import data_dir
from test_audit_python import won

from shelfwise import jobs
from shelfwise.tables import load


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_price_gap_equals_python(spark, tables):
    base = data_dir(tables)
    audit = {r["row_no"]: r["landed_price"] for r in jobs.audit_prices(spark, base).collect()}
    sheet = {r["row_no"]: r["title"] for r in load(spark, base, "price_sheet").collect()}
    snap = {r["model_name"]: won(r["price_text"]) for r in load(spark, base, "catalog_snapshot").collect()}
    want = set()
    for row_no, landed in audit.items():
        title = sheet[row_no]
        if landed is not None and title in snap:
            cat = snap[title]
            want.add((row_no, title, landed, cat, None if cat is None else landed - cat))
    assert {tuple(r) for r in jobs.price_gap_vs_catalog(spark, base).collect()} == want


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_listing_price_spread_equals_python(spark, tables):
    base = data_dir(tables)
    screens = [r.asDict() for r in load(spark, base, "app_screens").collect()]
    prices = defaultdict(list)
    for _sid, _seq, _title, price, _badge, valid, category in B.listing_inventory(screens):
        if valid:
            v = price.replace(",", "").replace("원", "")
            prices[category].append(int(v) if v.isdigit() else None)
    want = set()
    for cat, vals in prices.items():
        nums = [v for v in vals if v is not None]
        want.add((cat, len(vals), min(nums) if nums else None, max(nums) if nums else None,
                  round(sum(nums) / len(nums), 6) if nums else None))
    got = {(r[0], r[1], r[2], r[3], None if r[4] is None else round(r[4], 6))
           for r in jobs.listing_price_spread(spark, base).collect()}
    assert got == want
