"""Offers, undelivered rows, restock alerts and sheet exports on small rows made up for the tests."""

import datetime as dt
import os
import random

import pytest

from shelfwise.operators.catalog import run_changes, undelivered_rows
from shelfwise.operators.offers import best_offers, cheaper_alternatives, link_titles_to_models
from shelfwise.operators.options import daily_price_index, discount_claims

SNAPSHOT = "model_name string, price_text string, image_url string, detail_url string, spec string"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_titles_name_the_longest_model_in_any_case_and_spacing(spark):
    names = ["Arvo Edu 16 AB12", "Arvo Edu 16 AB1", "Edu 16", "arvo  edu 16 ab12", " ", "X/1"]
    snapshot = spark.createDataFrame([(n, None, None, None, None) for n in names], SNAPSHOT)
    titles = ["ARVO  Edu 16 AB12 정품", "new arvo  edu 16 ab12", "Edu　16", "Arvo 16", "", None, "edux 16", "x/1"]
    sheet = spark.createDataFrame(list(enumerate(titles)), "row_no bigint, title string")
    got = {r["row_no"]: r["model_name"] for r in link_titles_to_models(sheet, snapshot).collect()}
    assert got == {0: "Arvo Edu 16 AB12", 1: "arvo  edu 16 ab12", 2: "Edu 16", 3: None, 4: None, 5: None, 6: None,
                   7: "X/1"}
    assert link_titles_to_models(sheet, snapshot.limit(0)).where("model_name IS NULL").count() == len(titles)


def test_best_offer_is_the_cheapest_landed_price(spark):
    snapshot = spark.createDataFrame([("A", "1,000원", None, None, None), ("B", "soon", None, None, None),
                                      ("C", "5원", None, None, None)], SNAPSHOT)
    audited = spark.createDataFrame([(1, " s", 900), (2, None, 800), (3, "t", 800), (4, "t", None), (5, "u", 70)],
                                    "row_no bigint, seller string, landed_price bigint")
    links = spark.createDataFrame([(1, "A"), (2, "A"), (3, "A"), (4, "C"), (5, "B"), (6, None)],
                                  "row_no bigint, model_name string")
    assert rows(best_offers(snapshot, audited, links)) == [
        ("A", 1000, 3, 800, 2, None, 200), ("B", None, 1, 70, 5, "u", None), ("C", 5, 0, None, None, None, None)]


def test_rows_of_undelivered_runs_are_returned_until_a_later_run_delivers(spark):
    snapshot = spark.createDataFrame([("A", "1", "i", "d", "s"), ("S", "1", "i", "d", "s")], SNAPSHOT)
    seen = dt.datetime(2026, 6, 1)
    cards = [("A", 1, "2"), ("B", 1, "3"), ("B", 2, "4"), ("A", 2, "2"), ("S", 1, "1")]
    incoming = spark.createDataFrame([(m, p, "i", "d", "s", 1, 1, seen, run) for m, run, p in cards],
                                     SNAPSHOT + ", page_id bigint, card_pos int, fetched_at timestamp, run_id bigint")
    changes = run_changes(incoming, snapshot)

    def lacking(*delivered):
        return rows(undelivered_rows(changes, spark.createDataFrame([(d,) for d in delivered], "run_id bigint")))

    assert lacking(2) == [("A", 1, "2", "i", "d", "s")]
    assert lacking(1) == [("B", 2, "4", "i", "d", "s")]
    assert lacking(1, 2) == []


@pytest.mark.parametrize("listed", [0, 2, 12])
def test_cheaper_alternatives_equal_a_search_of_all_pairs(spark, listed):
    pick = random.Random(5)
    models = {f"m{i}": (pick.randrange(1, 40), pick.sample("abcdefg", pick.randrange(1, 6))) for i in range(150)}
    models |= {"wide": (1, [f"f{i}" for i in range(40)]), "part": (2, ["f3", "f39"]), "lone": (9, ["f3", "a"])}
    snapshot = [(name, f"{price}원", None, None, " / ".join([*features, features[0], ""])) for name, (price, features) in models.items()]
    snapshot += [("no price", "soon", None, None, "a"), ("no spec", "5", None, None, None), ("blank", "5", None, None, " / ")]
    want = []
    for name, (price, features) in models.items():
        cheaper = [(p, other) for other, (p, held) in models.items() if p < price and set(features) <= set(held)]
        best = min(cheaper, default=(None, None))
        want.append((name, price, best[1], best[0]))
    got = rows(cheaper_alternatives(spark.createDataFrame(snapshot, SNAPSHOT), listed))
    assert got == sorted(want, key=repr)
    assert ("part", 2, "wide", 1) in got


SHEET = ("row_no bigint, obs_date date, product_name string, option_name string, option_price string, kind string, "
         "list_price string, discount_rate string, sale_price string")


def sheet_row(row_no, day, option, price, list_price=None):
    return row_no, dt.date(2026, 6, 1) + dt.timedelta(days=day), "p", option, price, None, list_price, None, None


def test_claims_look_back_over_sold_out_markers(spark):
    sheet = spark.createDataFrame([
        sheet_row(1, 0, "(품절) x", "7,500"), sheet_row(2, 20, "x", "8,000", "10,000"),
        sheet_row(3, 31, "x", "7,900", "10,000"), sheet_row(4, 31, "y", "5", "9"), sheet_row(5, 31, "x", "9", "9"),
    ], SHEET)
    assert [r[0::6] + r[7:] for r in rows(discount_claims(sheet))] == [
        (2, 7500, "not_lower"), (3, 8000, "real"), (4, None, "no_history")]


def test_index_moves_by_the_geometric_mean(spark):
    sheet = spark.createDataFrame([
        sheet_row(1, 0, "x", "100"), sheet_row(2, 0, "y", "100"), sheet_row(3, 5, "x", "200"), sheet_row(4, 5, "y", "50"),
        sheet_row(5, 6, "z", "1"), sheet_row(6, 7, "z", "2"), sheet_row(7, 7, "x", "9"),
    ], SHEET)
    got = [(r["matched"], r["relative"] and round(r["relative"], 9), round(r["price_index"], 9))
           for r in daily_price_index(sheet).orderBy("obs_date").collect()]
    assert got == [(0, None, 100.0), (2, 1.0, 100.0), (0, None, 100.0), (1, 2.0, 200.0)]


def write_export(folder, name, headers, data):
    quoted = ['"' + '","'.join(c.replace('"', '""') for c in ("", "note", *line)) + '"'
              for line in (["t"] * 8, ["t"] * 8, ["t"] * 8, headers, *data)]
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
        out.write("\n".join(quoted) + "\n")
