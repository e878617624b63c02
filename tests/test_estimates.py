"""Estimating queries within their allowed error, and collection progress."""

import bisect
import re
from collections import defaultdict

import brute as B
import pytest
from conftest import data_dir

from shelfwise import jobs
from shelfwise.operators.extract import extract_product_cards
from shelfwise.tables import load


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_quantiles_within_one_percent_of_rank(spark, tables):
    base = data_dir(tables)
    prices = defaultdict(list)
    for r in load(spark, base, "option_sheet").collect():
        s = (r["option_price"] or "").replace(",", "").strip()
        if r["option_price"] is not None and re.fullmatch(r"[0-9]+", s):
            prices[r["obs_date"]].append(float(int(s)))
    got = {r["obs_date"]: r for r in jobs.option_price_quantiles_approx(spark, base).collect()}
    assert set(got) == set(prices)
    for day, values in prices.items():
        values.sort()
        n = len(values)
        assert got[day]["rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[day][col]
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v) - 1
            assert lo <= hi, (day, col, v)
            assert min(abs(i - q * n) for i in (lo, hi)) <= 0.01 * n + 1 or lo <= q * n <= hi


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_distinct_models_exact(spark, tables):
    base = data_dir(tables)
    pages = load(spark, base, "web_pages")
    names = defaultdict(set)
    for r in extract_product_cards(pages).collect():
        if r["name"] is not None and r["run_id"] is not None:
            names[r["run_id"]].add(r["name"])
    runs = {r[0] for r in pages.where("page_kind = 'listing' and run_id is not null").select("run_id").collect()}
    want = {run: len(names.get(run, ())) for run in runs}
    assert {r[0]: r[1] for r in jobs.distinct_models_per_run_approx(spark, base).collect()} == want


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_collection_progress_equals_python(spark, tables):
    base = data_dir(tables)
    screens = [r.asDict() for r in load(spark, base, "app_screens").collect()]
    listing = [s for s in screens if s["category"] is not None]
    sessions = defaultdict(list)
    for s in sorted(listing, key=lambda s: s["screen_no"]):
        sessions[s["session_id"]].append(s)
    want = set()
    for sid, scr in sessions.items():
        seen, declared = set(), None
        for s in scr:
            _has, value = B.total(s["xml"])
            if value is not None:
                declared = value
            for _pos, d in B.descriptions(s["xml"]):
                title, price, _badge, _valid, reason = B.parse_description(d)
                if reason is None:
                    seen.add((title, price))
        c = len(seen)
        pct = c / declared * 100.0 if declared else None
        want.add((sid, c, declared, None if pct is None else round(pct, 6), None if declared is None else c >= declared))
    got = {(r[0], r[1], r[2], None if r[3] is None else round(r[3], 6), r[4])
           for r in jobs.collection_progress(spark, base).collect()}
    assert got == want
