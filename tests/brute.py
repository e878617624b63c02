"""Plain-Python versions of the screen-dump queries, written from their rules.

They loop over collected rows one screen at a time, which is only fit for
small test tables, and serve as an independent check of the Spark jobs.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET

OPTION_NOISE = ("수량내리기", "수량올리기", "재입고 알림", "담기", "빠른배달", "새벽도착")
SEARCH_NOISE = ("수량내리기", "수량올리기", "재입고 알림", "장바구니 담기", "(품절)")
LABELS = ("빠른배달", "새벽도착")
SOLD = "(품절)"


def nodes(xml):
    try:
        return list(ET.fromstring(xml).iter())
    except ET.ParseError:
        return None


def texts(xml):
    ns = nodes(xml)
    if ns is None:
        return []
    vals = [n.get("text") for n in ns if n.get("text")]
    return list(enumerate(vals))


def noise(text, mode):
    phrases = OPTION_NOISE if mode == "option" else SEARCH_NOISE
    return any(p in text for p in phrases) or re.fullmatch(r"[0-9]+", text) is not None


def explode_screen_texts(screens):
    return [(s["screen_id"], p, t) for s in screens for p, t in texts(s["xml"])]


def drop_ui_noise(screens, mode="option"):
    out = []
    for s in screens:
        for p, t in texts(s["xml"]):
            if not noise(t, mode):
                out.append((s["screen_id"], p, t.replace("*", "") if mode == "option" else t))
    return out


def carried(xml):
    out, pending = [], False
    for p, t in texts(xml):
        if t.strip() == SOLD:
            pending = True
            continue
        if noise(t, "option"):
            continue
        text = t.replace("*", "")
        out.append((p, (SOLD + " " if pending else "") + text))
        pending = False
    return out


def is_option_sheet(xml):
    return "장바구니 담기" in xml


def carry_sold_out(screens):
    return [(s["screen_id"], p, t) for s in screens if is_option_sheet(s["xml"]) for p, t in carried(s["xml"])]


def leads(text):
    toks = text.split()
    return bool(toks) and re.search(r"[0-9]+,?[0-9]*원", toks[0]) is not None


def pairs(xml):
    t = [x for _, x in carried(xml)]
    found = []
    i = len(t) - 1
    while i >= 1:
        if leads(t[i]):
            found.append((t[i - 1], t[i]))
        i -= 2
    found.reverse()
    return [(k + 1, a, b) for k, (a, b) in enumerate(found)]


def pair_names_with_prices(screens):
    return [(s["screen_id"], *p) for s in screens if is_option_sheet(s["xml"]) for p in pairs(s["xml"])]


def split(price_text):
    pieces = [p.strip() for p in price_text.split("원")]
    pieces = [p for p in pieces if p]
    if len(pieces) >= 2:
        return pieces[0], pieces[1]
    if len(pieces) == 1:
        return None, pieces[0]
    return None, None


def rate(lst, sale):
    try:
        lv = float(lst.replace(",", ""))
        sv = float(sale.replace(",", ""))
    except (AttributeError, ValueError):
        return None
    if lv == 0:
        return None
    r = (lv - sv) / lv * 100
    return f"{int(r)}%"


def priced_pairs(screens):
    out = []
    for sid, no, name, price in pair_names_with_prices(screens):
        sale, lst = split(price)
        eff = lst if sale is None or sale == "" else sale
        out.append((sid, no, lst, sale, rate(lst, sale), eff))
    return out


def buttons(xml):
    ns = nodes(xml)
    if ns is None:
        return []
    out = []
    for n in ns:
        nums = re.findall(r"[0-9]+", n.get("bounds") or "")
        if n.get("class") == "android.widget.Button" and n.get("text") in ("담기", "재입고 알림") and len(nums) == 4:
            x1, y1, x2, y2 = map(int, nums)
            out.append(((x1 + x2) // 2, (y1 + y2) // 2, n.get("text")))
    return [(k + 1, *b) for k, b in enumerate(out)]


def extract_action_buttons(screens):
    return [(s["screen_id"], *b) for s in screens for b in buttons(s["xml"])]


def total(xml):
    ns = nodes(xml)
    if ns is None:
        return False, None
    for n in ns:
        if n.get("class") == "android.widget.TextView" and "총" in (n.get("text") or ""):
            digits = "".join(re.findall(r"[0-9]", n.get("text")))
            return True, (int(digits) if digits else None)
    return False, None


def extract_declared_total(screens):
    out = []
    for s in screens:
        has, value = total(s["xml"])
        if has:
            out.append((s["screen_id"], s["session_id"], s["screen_no"], value))
    return out


def descriptions(xml):
    ns = nodes(xml)
    if ns is None:
        return []
    words = ("담기", *LABELS)
    vals = [n.get("content-desc") for n in ns
            if (n.tag == "android.view.View" or n.get("class") == "android.view.View")
            and any(w in (n.get("content-desc") or "") for w in words)]
    return list(enumerate(vals))


def extract_listing_descriptions(screens):
    return [(s["screen_id"], s["session_id"], s["screen_no"], p, d) for s in screens for p, d in descriptions(s["xml"])]


def parse_description(desc):
    text = desc
    for w in ("담기", *LABELS):
        text = text.replace(w, "")
    text = text.strip()
    token = next((t for t in text.split(" ") if "원" in t), None)
    badge = "store mark" in text
    if token is None:
        return None, None, badge, None, "no_price"
    if text == token:
        return None, None, badge, None, "price_only"
    title = text[: text.index(token)].strip()
    valid = re.fullmatch(r"[0-9]+,?[0-9]*원", token) is not None
    return title, token, badge, valid, None


def parse_listing_descriptions(screens):
    return [(sid, pos, *parse_description(d)) for sid, _s, _n, pos, d in extract_listing_descriptions(screens)]


def listing_inventory(screens):
    """session_id, seq, title, price_text, has_badge, price_valid, category."""
    listing = sorted([s for s in screens if s["category"] is not None], key=lambda s: (s["session_id"], s["screen_no"]))
    sessions = {}
    for s in listing:
        sessions.setdefault(s["session_id"], []).append(s)
    out = []
    for sid, scr in sessions.items():
        seen, kept = set(), []
        declared = None
        for s in scr:
            has, value = total(s["xml"])
            if value is not None:
                declared = value
            for _pos, d in descriptions(s["xml"]):
                title, price, badge, valid, reason = parse_description(d)
                if reason is None and (title, price) not in seen:
                    seen.add((title, price))
                    kept.append((title, price, badge, valid))
        if declared is None:
            continue
        category = scr[0]["category"]
        for k, (title, price, badge, valid) in enumerate(kept[:declared], start=1):
            out.append((sid, k, title, price, badge, valid, category))
    return out


def texts_after_anchor(screens, anchor="검색결과"):
    out = []
    for s in screens:
        kept = [(p, t) for p, t in texts(s["xml"]) if not noise(t, "search")]
        at = next((p for p, t in kept if t == anchor), None)
        out += [(s["screen_id"], p, t) for p, t in kept if at is None or p > at]
    return out


def match_search_hits(screens, titles):
    by_screen = {}
    for t in titles:
        by_screen.setdefault(t["screen_id"], {})[t["ordinal"]] = t["title"]
    out = []
    for s in screens:
        if s["product_name"] is None or s["screen_id"] not in by_screen:
            continue
        btn = {b[0]: b for b in buttons(s["xml"])}
        hit = None
        for ordinal in sorted(by_screen[s["screen_id"]]):
            title = by_screen[s["screen_id"]][ordinal]
            if s["product_name"] in title and ordinal in btn:
                hit = (ordinal, title, btn[ordinal][1], btn[ordinal][2], btn[ordinal][3])
                break
        out.append((s["screen_id"], s["product_name"], *(hit or (None,) * 5)))
    return out
