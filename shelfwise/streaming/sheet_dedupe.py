"""De-duplicate sheet rows arriving as a stream, keeping each content's first row.

The contents seen so far (all columns but row_no, NULL equal to NULL) and
their lowest row_no are the state of a streaming aggregate, kept in the
stream's checkpoint.  A micro-batch reads its own rows only and stores the
contents it touched; a replayed one rewrites its own folder.  Readers take
the lowest row_no of what is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators.options import CONTENT_COLUMNS, SHEET_COLUMNS
from shelfwise.session import path_exists


def start_sheet_dedupe(spark: SparkSession, landing: str, schema: T.StructType, out: str, checkpoint: str,
                       files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    firsts = reader.parquet(landing).groupBy(*CONTENT_COLUMNS).agg(
        F.min("row_no").alias("row_no"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select(*SHEET_COLUMNS).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = firsts.writeStream.outputMode("update").foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_kept_rows(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    if not path_exists(spark, out):
        return spark.createDataFrame([], schema)
    kept = spark.read.schema(schema).parquet(out)
    return kept.groupBy(*CONTENT_COLUMNS).agg(F.min("row_no").alias("row_no")).select(*SHEET_COLUMNS)
