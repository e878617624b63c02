"""Streaming jobs over a landing folder built by the test, against batch results."""

import os

from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.operators.options import first_rows_by_content
from shelfwise.streaming.catalog_stream import current_catalog, start_catalog_stream
from shelfwise.streaming.page_counts import read_page_counts, start_page_counts
from shelfwise.streaming.sheet_dedupe import read_kept_rows, start_sheet_dedupe
from shelfwise.tables import load
from conftest import data_dir


def land(df, folder, key, slots):
    """Write df as `slots` files in `key` order with increasing file times."""
    lo, hi = df.select(F.min(key), F.max(key)).collect()[0]
    span = max(hi - lo, 1)
    staged = f"{folder}/staged"
    df.withColumn("_slot", F.least(F.floor((F.col(key) - lo) * slots / span), F.lit(slots - 1))) \
        .repartition("_slot").write.partitionBy("_slot").parquet(staged)
    landing = f"{folder}/landing"
    os.makedirs(landing)
    for k in range(slots):
        for i, name in enumerate(sorted(f for f in os.listdir(f"{staged}/_slot={k}") if f.endswith(".parquet"))):
            target = f"{landing}/{k:04d}-{i}.parquet"
            os.rename(f"{staged}/_slot={k}/{name}", target)
            os.utime(target, (1_000_000 + k, 1_000_000 + k))
    return landing


def test_catalog_stream_equals_batch_and_resumes(spark, tmp_dir):
    base = data_dir("sf0.001")
    pages = load(spark, base, "web_pages")
    ordered = pages.withColumn("landed_us", F.unix_micros(F.col("landed_at").cast("timestamp")))
    landing = land(ordered, tmp_dir, "landed_us", 4)
    schema = ordered.schema
    snapshot = load(spark, base, "catalog_snapshot")
    root, ckpt = f"{tmp_dir}/snapshot", f"{tmp_dir}/ckpt"
    start_catalog_stream(spark, landing, schema, root, ckpt, snapshot, files_per_batch=1).awaitTermination()
    got = sorted(tuple(r) for r in current_catalog(spark, root, snapshot).collect())
    want = sorted(tuple(r)[:5] for r in jobs.catalog_sync(spark, base).collect())
    assert got == want
    versions = sorted(os.listdir(root))
    start_catalog_stream(spark, landing, schema, root, ckpt, snapshot, files_per_batch=1).awaitTermination()
    assert sorted(os.listdir(root)) == versions


def test_page_counts_stream_equals_batch(spark, tmp_dir):
    base = data_dir("sf0.001")
    pages = load(spark, base, "web_pages").withColumn("landed_us", F.unix_micros(F.col("landed_at").cast("timestamp")))
    landing = land(pages, tmp_dir, "landed_us", 4)
    start_page_counts(spark, landing, pages.schema, f"{tmp_dir}/counts", f"{tmp_dir}/ckpt",
                      files_per_batch=1).awaitTermination()
    got = sorted(tuple(r) for r in read_page_counts(spark, f"{tmp_dir}/counts").collect())
    want = sorted(tuple(r) for r in pages.groupBy(F.date_trunc("hour", "fetched_at").alias("w"), "page_kind")
                  .agg(F.countDistinct("page_id")).collect())
    assert got == want


def test_sheet_dedupe_stream_equals_batch(spark, tmp_dir):
    sheet = load(spark, data_dir("odd"), "option_sheet")
    landing = land(sheet, tmp_dir, "row_no", 5)
    start_sheet_dedupe(spark, landing, sheet.schema, f"{tmp_dir}/kept", f"{tmp_dir}/ckpt",
                       files_per_batch=1).awaitTermination()
    got = sorted(map(repr, (tuple(r) for r in read_kept_rows(spark, f"{tmp_dir}/kept", sheet.schema).collect())))
    want = sorted(map(repr, (tuple(r) for r in first_rows_by_content(sheet).collect())))
    assert got == want
