"""Catalog sync, delta, merge and stale models against plain Python over the cards."""

import datetime as dt

import pytest
from conftest import data_dir

from shelfwise import jobs
from shelfwise.operators.extract import extract_product_cards
from shelfwise.tables import load

TERMS = ("중고", "리퍼비시", "재고 없음")


def link_of(c):
    return c["src"] if c["data_original"] in (None, "") else c["data_original"]


def accepted(c):
    link = link_of(c)
    if c["name"] is None or c["price_text"] is None or not c["has_img"] or c["spec"] is None:
        return False
    return not (link not in (None, "") and "//" not in link)


def image_url(link):
    if link in (None, ""):
        return "N/A"
    parts = link.split("//")
    middle = parts[1] if len(parts) > 1 else ""
    return "https://" + middle.split("?")[0]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_catalog_jobs_equal_python(spark, tables):
    base = data_dir(tables)
    pages = load(spark, base, "web_pages")
    cards = [c.asDict() for c in extract_product_cards(pages).collect()]
    best = {}
    for c in cards:
        if not accepted(c) or any(t in c["name"] for t in TERMS):
            continue
        key = (c["fetched_at"], c["page_id"], c["card_pos"])
        row = (c["name"], c["price_text"], image_url(link_of(c)), c["href"] if c["href"] is not None else "N/A", c["spec"])
        if c["name"] not in best or key > best[c["name"]][0]:
            best[c["name"]] = (key, row)
    snap = {r["model_name"]: tuple(r) for r in load(spark, base, "catalog_snapshot").collect()}
    merged, delta = dict(snap), set()
    for name, (_k, row) in best.items():
        if snap.get(name) != row:
            delta.add((*row, "new" if name not in snap else "changed"))
        merged[name] = row
    sync = {}
    for name, row in merged.items():
        mark = None
        if name in best:
            mark = "new" if name not in snap else ("changed" if snap[name] != best[name][1] else None)
        sync[name] = (*row, mark)
    assert {tuple(r) for r in jobs.catalog_delta(spark, base).collect()} == delta
    assert {tuple(r) for r in jobs.merge_upsert(spark, base).collect()} == set(merged.values())
    assert {r[0]: tuple(r) for r in jobs.catalog_sync(spark, base).collect()} == sync
    listing = [r for r in pages.where("page_kind = 'listing'").select("fetched_at").collect()]
    cutoff = max(r[0] for r in listing) - dt.timedelta(days=14)
    last = {}
    for c in cards:
        if accepted(c) and not any(t in c["name"] for t in TERMS):
            last[c["name"]] = max(last.get(c["name"], c["fetched_at"]), c["fetched_at"])
    stale = {(n, last.get(n)) for n in snap if last.get(n) is None or last[n] < cutoff}
    assert {tuple(r) for r in jobs.stale_catalog_models(spark, base).collect()} == stale


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_reject_log_equals_python(spark, tables):
    base = data_dir(tables)
    cards = [c.asDict() for c in extract_product_cards(load(spark, base, "web_pages")).collect()]
    want = set()
    for c in cards:
        link = link_of(c)
        reason = ("no_name" if c["name"] is None else "no_price" if c["price_text"] is None
                  else "no_image" if not c["has_img"] else "no_spec" if c["spec"] is None
                  else "bad_image_link" if link not in (None, "") and "//" not in link else None)
        if reason:
            want.add((c["page_id"], c["card_pos"], c["name"], reason))
    assert {tuple(r) for r in jobs.catalog_reject_log(spark, base).collect()} == want
