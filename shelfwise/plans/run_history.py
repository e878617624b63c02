"""What every sync run showed, kept between calls so that a landed page is parsed once.

A store has the cards of all runs (one row per model and run), the runs
themselves and how far landed pages have been read.  Pages that land late
are added to their own run, so they count in that run and all later ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.operators import catalog as C
from shelfwise.operators.extract import extract_product_cards, pages_of_kind
from shelfwise.session import reliable_checkpoint
from shelfwise.sources.growing_table import GrowingTable

_CARDS = "".join(f"{c} string, " for c in C.CATALOG_COLUMNS) + (
    "run_id bigint, fetched_at timestamp_ntz, page_id bigint, card_pos int")
_RUNS = "run_id bigint, landed_at timestamp_ntz"
_REPORT = "run_id bigint, rows_processed bigint, nothing_new boolean, reported_at timestamp"


def _latest_per_run(cards: DataFrame) -> DataFrame:
    """One card per model and run (null: the catalog before all runs), the latest sighting."""
    others = [c for c in cards.columns if c not in ("model_name", "run_id")]
    best = F.max_by(F.struct(*others), C.sighting_order()).alias("best")
    return cards.groupBy("model_name", "run_id").agg(best).select("model_name", "run_id", "best.*")


def stored_cards(spark: SparkSession, store: str) -> GrowingTable:
    return GrowingTable(spark, f"{store}/cards", _CARDS, _latest_per_run)


def stored_runs(spark: SparkSession, store: str) -> GrowingTable:
    return GrowingTable(spark, f"{store}/runs", _RUNS, lambda r: r.groupBy("run_id").agg(F.max("landed_at").alias("landed_at")))


def run_report(spark: SparkSession, store: str) -> GrowingTable:
    """One row per synced run: rows_processed, nothing_new and when that was last found."""
    def latest(rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c != "run_id"]
        return rows.groupBy("run_id").agg(F.max_by(F.struct(*others), "reported_at").alias("r")).select("run_id", "r.*")

    return GrowingTable(spark, f"{store}/report", _REPORT, latest)


def add_landed_pages(web_pages: DataFrame, store: str, snapshot: DataFrame | None = None) -> int:
    """Parses the listing pages that landed since the last call into ``store``; returns how many there were.

    Pages are told apart by ``landed_at``, a filter that reaches the scan.
    The cards are written before the mark that says so: after a failure the
    same pages are parsed again, which changes nothing.  ``snapshot`` is what
    the first run starts from; only the first call stores it.
    """
    spark = web_pages.sparkSession
    cards, runs = stored_cards(spark, store), stored_runs(spark, store)
    if snapshot is not None and cards.last_step() is None:
        sightings = [F.lit(None).cast(kind).alias(name) for name, kind in map(str.split, _CARDS.split(", ")[5:])]
        cards.add(snapshot.select(*C.CATALOG_COLUMNS, *sightings))
    seen = runs.read().agg(F.max("landed_at")).first()[0]
    listing = pages_of_kind(web_pages, "listing")
    new = listing if seen is None else listing.where(F.col("landed_at") > F.lit(seen))
    found = reliable_checkpoint(new.groupBy("run_id").agg(F.max("landed_at").alias("landed_at"), F.count("*").alias("pages")))
    upto, pages = found.agg(F.max("landed_at"), F.sum("pages")).first()
    if not pages:
        return 0
    new = web_pages.where(F.col("landed_at") <= F.lit(upto))
    new = new if seen is None else new.where(F.col("landed_at") > F.lit(seen))
    rows = C.incoming_rows(extract_product_cards(new, dedupe=False)).where(F.col("run_id").isNotNull())
    cards.add(_latest_per_run(rows))
    runs.add(found.drop("pages"))
    return pages


def _steps(cards: DataFrame) -> DataFrame:
    """Every run's cards with ``change`` against what was known before, and the next run that shows the model."""
    by_run = Window.partitionBy("model_name").orderBy(F.asc_nulls_first("run_id"))
    values = F.struct(*C.VALUE_COLUMNS)
    steps = cards.withColumns({"before": F.lag(values).over(by_run), "next_run": F.lead("run_id").over(by_run)})
    change = F.when(F.col("run_id").isNull(), None).when(F.col("before").isNull(), "new").when(
        ~F.col("before").eqNullSafe(values), "changed")
    return steps.select("run_id", *C.CATALOG_COLUMNS, change.alias("change"), "next_run")


def sync_versions(web_pages: DataFrame, snapshot: DataFrame, store: str, keep: int = 3, compact_after: int = 16) -> DataFrame:
    """Syncs all runs that have landed and returns the catalog after each of the last ``keep`` runs.

    One row per run and model; change marks what that very run added or
    altered.  The store keeps what those versions need: when it is compacted,
    older runs shrink to the one row per model that still counts.  Runs that
    can have changed are reported again, the others keep their report.
    """
    spark = web_pages.sparkSession
    new_pages = add_landed_pages(web_pages, store, snapshot)
    cards, report = stored_cards(spark, store), run_report(spark, store)
    steps = reliable_checkpoint(_steps(cards.read()))
    runs = stored_runs(spark, store).read().where(F.col("run_id").isNotNull())
    if new_pages:
        reported = [r[0] for r in report.read().orderBy(F.desc("run_id")).limit(keep).select("run_id").collect()]
        counts = steps.where("change IS NOT NULL").groupBy("run_id").agg(F.count("*").alias("n"))
        n = F.coalesce(F.col("n"), F.lit(0))
        due = runs if not reported else runs.where(F.col("run_id") >= min(reported))
        report.add(due.join(counts, "run_id", "left").select(
            "run_id", n.alias("rows_processed"), (n == 0).alias("nothing_new"), F.current_timestamp().alias("reported_at")))
    kept = sorted(r[0] for r in runs.orderBy(F.desc("run_id")).limit(keep).select("run_id").collect())
    if not kept:
        return steps.select("run_id", *C.CATALOG_COLUMNS, "change").limit(0)

    def still_needed(rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c != "model_name"]
        run = F.when(F.col("run_id") >= kept[0], F.col("run_id"))
        best = F.max_by(F.struct(*others), F.struct("run_id", C.sighting_order())).alias("best")
        return rows.groupBy("model_name", run.alias("kept_run")).agg(best).select("model_name", "best.*")

    cards.compact(compact_after, still_needed)
    holds = F.filter(F.array(*map(F.lit, kept)), lambda run: (F.col("run_id").isNull() | (run >= F.col("run_id")))
                     & (F.col("next_run").isNull() | (run < F.col("next_run"))))
    versions = steps.withColumn("version", F.explode(holds))
    change = F.when(F.col("version") == F.col("run_id"), F.col("change"))
    return versions.select(F.col("version").alias("run_id"), *C.CATALOG_COLUMNS, change.alias("change"))
