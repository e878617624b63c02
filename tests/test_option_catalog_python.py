"""Option catalog against a plain-Python composition of its rules."""

import re

import brute as B
import pytest
from conftest import data_dir

from shelfwise import jobs
from shelfwise.tables import load

LOOKUP = re.compile(r"옵션|택[0-9]+|[0-9]+종|[0-9]+송이|선택|골라담기|~|BEST\s*[0-9]+|/")
TEXT = ["option_name", "option_price", "kind", "list_price", "discount_rate", "sale_price"]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_option_catalog_equals_python(spark, tables):
    base = data_dir(tables)
    sheet = [r.asDict() for r in load(spark, base, "option_sheet").collect()]
    screens = [r.asDict() for r in load(spark, base, "app_screens").collect()]
    day = max(r["obs_date"] for r in sheet)
    rows = [r for r in sheet if r["obs_date"] == day and r["product_name"] is not None and r["product_name"].strip()]
    want = []
    plain = [r for r in rows if not LOOKUP.search(r["product_name"])]
    first = {}
    for r in sorted(plain, key=lambda r: r["row_no"]):
        first.setdefault(r["product_name"], r)
    for r in plain:
        f = first[r["product_name"]]
        vals = []
        for c in TEXT:
            v = f[c] or ""
            if c in ("option_name", "kind"):
                v = v.replace("빠른배달", "").replace("새벽도착", "")
            vals.append(v)
        want.append((day, r["product_name"], *vals))
    for name in {r["product_name"] for r in rows if LOOKUP.search(r["product_name"])}:
        for s in screens:
            if s["product_name"] == name and B.is_option_sheet(s["xml"]):
                for _no, option, price in B.pairs(s["xml"]):
                    sale, lst = B.split(price)
                    eff = lst if sale is None or sale == "" else sale
                    want.append((day, name, option, eff, "옵션", lst, B.rate(lst, sale), sale))
    got = [tuple(r) for r in jobs.option_catalog(spark, base).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, want))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_lookup_worklist_equals_python(spark, tables):
    base = data_dir(tables)
    sheet = [r.asDict() for r in load(spark, base, "option_sheet").collect()]
    screens = [r.asDict() for r in load(spark, base, "app_screens").collect()]
    day = max(r["obs_date"] for r in sheet)
    flagged = {r["product_name"] for r in sheet if r["obs_date"] == day and r["product_name"] is not None
               and r["product_name"].strip() and LOOKUP.search(r["product_name"])}
    covered = {s["product_name"] for s in screens if B.is_option_sheet(s["xml"])}
    want = {(day, n) for n in flagged - covered}
    assert {tuple(r) for r in jobs.option_lookup_worklist(spark, base).collect()} == want
