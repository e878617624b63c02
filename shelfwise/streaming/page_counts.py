"""Landed pages per hour of fetch time and page kind, as a stream.

Copies of a landed file are dropped by Spark's streaming de-duplication on
(page_id, fetch time) with a watermark on fetch time, so its state holds only
the last few days of pages and files landing up to ``lateness`` after their
fetch still count.  Each micro-batch's new pages are counted per hour and
kind and stored as that batch's increments (rewritten whole on replay), so
the counts add up exactly once; readers sum the increments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def start_page_counts(spark: SparkSession, landing: str, page_schema: T.StructType, out: str, checkpoint: str,
                      lateness: str = "4 days", files_per_batch: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    reader = spark.readStream.schema(page_schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    pages = (
        reader.parquet(landing)
        .select("page_id", "page_kind", "fetched_at", F.col("fetched_at").cast("timestamp").alias("event_time"))
        .withWatermark("event_time", lateness)
        .dropDuplicates(["page_id", "event_time"])
    )

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(F.date_trunc("hour", "fetched_at").alias("window_start"), "page_kind").agg(
            F.count("*").alias("pages")
        )
        counts.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = pages.writeStream.outputMode("append").foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_page_counts(spark: SparkSession, out: str) -> DataFrame:
    """Current pages per (window_start, page_kind): the sum of all batch increments."""
    inc = spark.read.parquet(out)
    return inc.groupBy("window_start", "page_kind").agg(F.sum("pages").alias("pages"))
