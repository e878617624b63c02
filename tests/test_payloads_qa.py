"""Payloads and QA verdicts against plain-Python versions of their rules."""

import json
from collections import defaultdict

import pytest
from conftest import data_dir

from shelfwise import jobs
from shelfwise.operators.extract import extract_ranked_titles, pages_of_kind
from shelfwise.tables import load

KEYS = [("날짜", "obs_date"), ("상품명", "product_name"), ("옵션 상품명", "option_name"), ("옵션별 가격", "option_price"),
        ("구분", "kind"), ("가격1", "list_price"), ("할인율", "discount_rate"), ("가격2", "sale_price")]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_payloads_equal_python_chunks(spark, tables):
    base = data_dir(tables)
    rows = [r.asDict() for r in load(spark, base, "option_sheet").collect()]
    by_day = defaultdict(list)
    for r in rows:
        by_day[r["obs_date"]].append(r)
    want = {}
    for day, day_rows in by_day.items():
        day_rows.sort(key=lambda r: r["row_no"])
        for start in range(0, len(day_rows), 50):
            chunk = day_rows[start:start + 50]
            items = [{k: (r[c].isoformat() if c == "obs_date" else r[c]) for k, c in KEYS} for r in chunk]
            want[(day, start // 50)] = (len(chunk), {"products": items})
    got = {(r["obs_date"], r["chunk"]): (r["row_count"], json.loads(r["payload"]))
           for r in jobs.option_payloads(spark, base).collect()}
    assert got == want
