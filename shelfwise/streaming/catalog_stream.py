"""Catalog sync as a stream of landed listing pages.

The catalog is kept as a whole copy and the cards that came after it.  Every
card has its sighting order (fetched_at, page_id, card_pos), and the latest
sighting of a model counts, so a page that lands late never overrides a card
fetched later.  A micro-batch writes only its own cards, one row per model;
reading merges them, and a whole copy is written from time to time.  Every
batch upserts its delta first and then publishes its cards as step
``batch_id``: a replayed batch finds its step complete and does nothing, and
a batch without listing pages writes nothing.  Progress over landed files
lives in the stream's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators import catalog as C
from shelfwise.operators.extract import extract_product_cards
from shelfwise.plans.catalog_sync import JdbcTarget
from shelfwise.session import reliable_checkpoint
from shelfwise.sources.growing_table import GrowingTable
from shelfwise.sources.jdbc import upsert_jdbc

_SIGHTING = "fetched_at timestamp_ntz, page_id bigint, card_pos int"
STATE_SCHEMA = "".join(f"{c} string, " for c in C.CATALOG_COLUMNS) + _SIGHTING


def latest_cards(spark: SparkSession, root: str) -> GrowingTable:
    """The stream's stored cards, merged to the latest sighting of every model."""
    return GrowingTable(spark, root, STATE_SCHEMA, C.dedupe_by_key)


def unseen(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows as cards that any sighting overrides."""
    empty = [F.lit(None).cast(kind).alias(name) for name, kind in map(str.split, _SIGHTING.split(", "))]
    return snapshot.select(*C.CATALOG_COLUMNS, *empty)


def batch_delta(state: DataFrame, incoming: DataFrame) -> DataFrame:
    """Incoming cards (one per model) that are new, or later than the state's card and different from it."""
    known = C.rows_named_in(state, incoming).alias("s")
    cards = incoming.alias("i")
    joined = cards.join(known, F.col("i.model_name") == F.col("s.model_name"), "left")
    later = F.struct("i.fetched_at", "i.page_id", "i.card_pos") > F.struct("s.fetched_at", "s.page_id", "s.card_pos")
    wins = F.col("s.model_name").isNull() | later & C.values_differ("i", "s")
    return joined.where(wins).select(*[F.col(f"i.{c}").alias(c) for c in C.CATALOG_COLUMNS])


def sync_batch(pages: DataFrame, batch_id: int, root: str, base_snapshot: DataFrame,
               jdbc: JdbcTarget | None = None, compact_after: int = 16) -> bool:
    """Apply one landed batch; returns whether it was published now."""
    spark = pages.sparkSession
    table = latest_cards(spark, root)
    last = table.last_step()
    if last is not None and batch_id <= last:
        return False
    listing = pages.where(F.col("page_kind") == "listing")
    if listing.isEmpty():
        return False
    if last is None:  # the base snapshot is step -1: state and stream then live in one place
        table.add(unseen(base_snapshot), -1)
    incoming = C.dedupe_by_key(C.incoming_rows(extract_product_cards(listing, dedupe=False)).drop("run_id"))
    incoming = reliable_checkpoint(incoming.select(*unseen(base_snapshot).columns))
    if jdbc is not None:
        upsert_jdbc(batch_delta(table.read(), incoming), jdbc.url, jdbc.table, "model_name", jdbc.driver,
                    column_types=jdbc.column_types)
    table.add(incoming, batch_id)
    table.compact(compact_after)
    return True


def start_catalog_stream(spark: SparkSession, landing: str, page_schema: T.StructType, root: str,
                         checkpoint: str, base_snapshot: DataFrame, jdbc: JdbcTarget | None = None,
                         files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream over Parquet files landing in ``landing``.

    ``root`` holds the stored cards and ``checkpoint`` the stream's progress;
    restarting with the same checkpoint resumes after the last committed batch.
    """
    reader = spark.readStream.schema(page_schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    pages = reader.parquet(landing)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        sync_batch(batch, batch_id, root, base_snapshot, jdbc)

    writer = pages.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_catalog(spark: SparkSession, root: str, base_snapshot: DataFrame) -> DataFrame:
    """The catalog after the last published batch (catalog columns only)."""
    table = latest_cards(spark, root)
    return (base_snapshot if table.last_step() is None else table.read()).select(*C.CATALOG_COLUMNS)
