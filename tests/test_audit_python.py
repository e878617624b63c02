"""Price audit against a plain-Python version of its rules."""

import re

import pytest
from conftest import data_dir

from shelfwise import jobs
from shelfwise.operators.extract import extract_seller_fields
from shelfwise.tables import load


def won(text):
    if text is None:
        return None
    s = text.replace(",", "").replace("원", "").strip()
    return int(s) if re.fullmatch(r"[+-]?[0-9]+", s) else None


def fee(text):
    if text is None:
        return None
    if "무료" in text:
        return 0
    for tok in text.split():
        if re.fullmatch(r"(?:[0-9]+|[0-9]{1,3}(?:,[0-9]{3})+)원?", tok):
            return int(tok.replace(",", "").replace("원", ""))
    return 0


def number(answer):
    s = answer.strip()
    if re.fullmatch(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?", s):
        return float(s)
    return None


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_price_audit_equals_python(spark, tables):
    base = data_dir(tables)
    sheet = {r["row_no"]: r.asDict() for r in load(spark, base, "price_sheet").collect()}
    pages = load(spark, base, "web_pages")
    latest = {}
    for r in pages.where("page_kind = 'seller'").select("row_no", "page_id", "fetched_at").collect():
        if r["row_no"] not in latest or (r["fetched_at"], r["page_id"]) > latest[r["row_no"]]:
            latest[r["row_no"]] = (r["fetched_at"], r["page_id"])
    fields = {r["page_id"]: r.asDict() for r in extract_seller_fields(
        pages, load(spark, base, "price_sheet"), load(spark, base, "seller_rules")).collect()}
    answers = {}
    for r in load(spark, base, "review_answers").collect():
        if r["answer"] is None:
            continue
        key = (r["answered_at"], r["answer"])
        if r["row_no"] not in answers or key > answers[r["row_no"]][0]:
            answers[r["row_no"]] = (key, r["answer"])
    want = set()
    for row_no, s in sheet.items():
        if row_no < 2:
            continue
        f = fields.get(latest[row_no][1]) if row_no in latest else None
        price = won(f["price_text"]) if f else None
        ship = fee(f["shipping_text"]) if f else None
        landed = price + ship if price is not None and ship is not None else None
        listed = won(s["listed_price"])
        if f and f["rule_kind"] == "unsupported":
            status = "unsupported"
        elif f is None or price is None or listed is None:
            status = "unparsed"
        else:
            status = "match" if landed == listed else "mismatch"
        review, verified = None, s["verified_price"]
        if status == "match":
            verified = float(landed)
        if status == "mismatch":
            ans = answers.get(row_no, (None, None))[1]
            if ans is None:
                review = "pending"
            elif ans == "":
                review, verified = "cleared", None
            elif number(ans) is not None:
                review, verified = "override", number(ans)
            else:
                review = "invalid"
        want.add((row_no, s["seller"], price, ship, landed, listed, status, review, verified))
    got = {tuple(r) for r in jobs.price_audit(spark, base).collect()}
    assert got == want
