"""Screen-dump jobs against plain-Python versions of their rules."""

import brute as B
import pytest
from compare import bag, diff
from conftest import data_dir

from shelfwise import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark):
    base = data_dir(request.param)
    screens = [r.asDict() for r in spark.read.parquet(f"{base}/app_screens.parquet").collect()]
    titles = [r.asDict() for r in spark.read.parquet(f"{base}/search_titles.parquet").collect()]
    return base, screens, titles


def expected(name, screens, titles):
    priced = B.priced_pairs(screens)
    return {
        "explode_screen_texts": lambda: B.explode_screen_texts(screens),
        "drop_ui_noise": lambda: B.drop_ui_noise(screens),
        "carry_sold_out": lambda: B.carry_sold_out(screens),
        "pair_names_with_prices": lambda: B.pair_names_with_prices(screens),
        "split_price_pairs": lambda: [(a, b, c, d) for a, b, c, d, _e, _f in priced],
        "discount_rates": lambda: [(a, b, e) for a, b, _c, _d, e, _f in priced],
        "effective_prices": lambda: [(a, b, f) for a, b, _c, _d, _e, f in priced],
        "extract_action_buttons": lambda: B.extract_action_buttons(screens),
        "extract_declared_total": lambda: B.extract_declared_total(screens),
        "extract_listing_descriptions": lambda: B.extract_listing_descriptions(screens),
        "parse_listing_descriptions": lambda: B.parse_listing_descriptions(screens),
        "listing_inventory": lambda: B.listing_inventory(screens),
        "texts_after_anchor": lambda: B.texts_after_anchor(screens),
        "match_search_hits": lambda: B.match_search_hits(screens, titles),
    }[name]()


NAMES = [
    "explode_screen_texts", "drop_ui_noise", "carry_sold_out", "pair_names_with_prices", "split_price_pairs",
    "discount_rates", "effective_prices", "extract_action_buttons", "extract_declared_total",
    "extract_listing_descriptions", "parse_listing_descriptions", "listing_inventory", "texts_after_anchor",
    "match_search_hits",
]


@pytest.mark.parametrize("name", NAMES)
def test_screen_job_matches_plain_python(spark, tables, name):
    base, screens, titles = tables
    got = [tuple(r) for r in getattr(jobs, name)(spark, base).collect()]
    want = expected(name, screens, titles)
    assert bag(got) == bag(want), diff(got, want)
