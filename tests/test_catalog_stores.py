"""Lasting catalog stores: late pages, replays, versions kept, and only new pages parsed."""

import datetime as dt
import os
import random

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.operators.extract import pages_of_kind
from shelfwise.plans import run_history as RH
from shelfwise.streaming.catalog_stream import current_catalog, latest_cards, sync_batch
from shelfwise.tables import load

PAGES = ("page_id long, page_kind string, url string, run_id long, fetched_at timestamp_ntz, landed_at timestamp_ntz, "
         "row_no long, profile_id long, channel string, html string")
SNAPSHOT = "model_name string, price_text string, image_url string, detail_url string, spec string"
START = dt.datetime(2026, 7, 1)


def page(page_id, run_id, landed, cards):
    """A landed listing page made up for the test; ``cards`` maps names to prices."""
    items = "".join(
        f'<li class="prod_item prod_layer"><div class="thumb_image"><a href="/d"><img src="//i/x.jpg"></a></div>'
        f'<p class="prod_name"><a>{name}</a></p><p class="price_sect"><a>{price}</a></p><div class="info"><a>s</a></div></li>'
        for name, price in cards.items())
    return (page_id, "listing", "u", run_id, START + dt.timedelta(hours=page_id), START + dt.timedelta(days=landed),
            None, None, None, f"<ul>{items}</ul>")


@pytest.fixture()
def stored(spark, tmp_dir):
    """Writes the pages landed so far, and one snapshot row, as stored tables."""
    spark.createDataFrame([("A", "100", "https://i/x.jpg", "/d", "s")], SNAPSHOT).write.parquet(
        f"{tmp_dir}/catalog_snapshot.parquet")

    def write(pages):
        spark.createDataFrame(pages, PAGES).write.mode("overwrite").parquet(f"{tmp_dir}/web_pages.parquet")
        return tmp_dir

    return write


def prices(rows):
    return {r["model_name"]: (r["price_text"], r["change"]) for r in rows.collect()}


def test_a_batch_writes_its_own_cards_only(spark, stored, tmp_dir):
    snapshot = spark.createDataFrame([(f"m{i}", "1", None, None, None) for i in range(500)], SNAPSHOT)
    root = f"{tmp_dir}/stream"
    for n in range(6):
        batch = spark.createDataFrame([page(10 - n, 1, n, {"m1": str(n)})], PAGES)  # each was fetched before the last
        assert sync_batch(batch, n, root, snapshot, compact_after=4)
        assert not sync_batch(batch, n, root, snapshot, compact_after=4)
    assert spark.read.parquet(f"{root}/part=5").count() == 1
    got = {r["model_name"]: r["price_text"] for r in current_catalog(spark, root, snapshot).collect()}
    assert got == {f"m{i}": "1" for i in range(500)} | {"m1": "0"}
    assert sorted(os.listdir(root)) == ["part=-1", "part=0", "part=1", "part=2", "part=3", "part=4", "part=5", "whole=2"]
    for n in range(6, 11):
        sync_batch(spark.createDataFrame([page(0, 1, n, {"m1": "x"})], PAGES), n, root, snapshot, compact_after=4)
    assert sorted(os.listdir(root)) == ["part=10", "part=7", "part=8", "part=9", "whole=10", "whole=6"]
    assert latest_cards(spark, root).read().count() == 500


def plain_versions(pages, keep):
    """Runs applied one after the other."""
    catalog, versions = {"A": ("100",)}, {}
    for run in sorted({p[3] for p in pages if p[3] is not None}):
        shown = {}
        for p in sorted((p for p in pages if p[3] == run), key=lambda p: p[4]):
            names = p[9].split('<p class="prod_name"><a>')[1:]
            shown |= {n.split("<")[0]: (n.split('<p class="price_sect"><a>')[1].split("<")[0],) for n in names}
        marks = {n: "new" if n not in catalog else "changed" if catalog[n] != v else None for n, v in shown.items()}
        catalog = catalog | shown
        versions[run] = ({n: (v[0], marks.get(n)) for n, v in catalog.items()}, sum(m is not None for m in marks.values()))
    return dict(sorted(versions.items())[-keep:]), {run: n for run, (_, n) in versions.items()}


def test_versions_follow_the_runs_however_pages_land(spark, stored, tmp_dir):
    rng = random.Random(3)
    store = f"{tmp_dir}/store"
    pages, reported = [], {}
    for landed in range(1, 8):
        for _ in range(4):  # runs far back get late pages too
            cards = {rng.choice("ABCDE"): str(rng.randrange(3)) for _ in range(2)}
            pages.append(page(len(pages) + 1, rng.choice([None, max(1, landed - rng.randrange(3))]), landed, cards))
        base = stored(pages)
        got = RH.sync_versions(load(spark, base, "web_pages"), load(spark, base, "catalog_snapshot"), store, 3, compact_after=3)
        versions, counts = plain_versions(pages, 3)
        assert {run: prices(got.where(F.col("run_id") == run)) for run in versions} == {r: v for r, (v, _) in versions.items()}
        assert got.select("run_id").distinct().count() == len(versions)
        reported |= {run: n for run, n in counts.items() if run in versions or run not in reported}
        report = {r["run_id"]: r["rows_processed"] for r in RH.run_report(spark, store).read().collect()}
        assert {run: report[run] for run in versions} == {run: counts[run] for run in versions}
        assert report.keys() == counts.keys()
    files = sorted(os.listdir(f"{store}/cards"))
    again = jobs.catalog_versions(spark, base, store)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, got.collect()))
    assert sorted(os.listdir(f"{store}/cards")) == files


def test_histories_with_a_store_parse_new_pages_only(spark, tmp_dir):
    base = data_dir("sf0.001")
    pages = load(spark, base, "web_pages")
    half = pages.select(F.percentile_approx(F.unix_micros(F.col("landed_at").cast("timestamp")), 0.5)).first()[0]
    early = pages.where(F.unix_micros(F.col("landed_at").cast("timestamp")) <= half)
    store = f"{tmp_dir}/store"
    first = RH.add_landed_pages(early, store)
    assert 0 < first < pages_of_kind(pages, "listing").count()
    for job in (jobs.load_summary, jobs.catalog_price_history, jobs.undelivered_catalog_rows):
        assert sorted(map(repr, job(spark, base, store=store).collect())) == sorted(map(repr, job(spark, base).collect()))
    assert RH.add_landed_pages(pages, store) == 0
