"""Restock alerts from app screens as they land.

Each micro-batch matches its own search screens and stores the hits that have
a button, as that batch's folder: a replayed batch rewrites it, so no screen
is lost or counted twice.  Alerts are derived from all stored hits in the
order they were captured, so a late screen corrects an earlier alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators.extract import with_nodes
from shelfwise.operators.listings import match_search_hits, restock_alerts
from shelfwise.session import path_exists

_HITS = "screen_id bigint, product_name string, captured_at timestamp_ntz, button_text string"


def start_restock_alerts(spark: SparkSession, landing: str, screen_schema: T.StructType, titles: DataFrame, out: str,
                         checkpoint: str, files_per_batch: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start the stream over Parquet files of screens landing in ``landing``; ``out`` holds the hits."""
    reader = spark.readStream.schema(screen_schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    screens = reader.parquet(landing).where(F.col("product_name").isNotNull())

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        found = match_search_hits(with_nodes(batch.select("screen_id", "product_name", "xml")), titles)
        hits = found.where(F.col("button_text").isNotNull()).select("screen_id", "product_name", "button_text")
        times = batch.select("screen_id", F.col("captured_at").cast("timestamp_ntz").alias("captured_at"))
        hits.join(times, "screen_id").write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = screens.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_restock_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts after all screens stored so far."""
    hits = spark.read.schema(_HITS).parquet(out) if path_exists(spark, out) else spark.createDataFrame([], _HITS)
    return restock_alerts(hits)
