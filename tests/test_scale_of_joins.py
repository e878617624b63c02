"""Joins stay far below what a plain join of their inputs would make or move."""

import random
import uuid

from conftest import data_dir
from pyspark.sql import functions as F

from shelfwise.operators import catalog as C
from shelfwise.session import reliable_checkpoint
from shelfwise.tables import load


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_is_cut_down_before_its_shuffle(spark):
    snapshot = load(spark, data_dir("sf0.001"), "catalog_snapshot")
    incoming = reliable_checkpoint(snapshot.limit(5).withColumn("price_text", F.lit("1")))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        delta = C.catalog_delta(incoming, snapshot)
        lines = plan_text(delta).splitlines()
        scan = next(i for i, line in enumerate(lines) if "FileScan parquet" in line)
        above = [line for line in lines[:scan] if "Exchange hashpartitioning" in line or "LeftSemi" in line]
        assert "LeftSemi" in above[-1] and "BroadcastHashJoin" in above[-1]
        assert delta.count() == 5 and delta.where("change = 'changed'").count() == 5
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_conditions_on_card_fields_do_not_work_them_out_again(spark):
    from shelfwise.operators.extract import extract_product_cards

    pages = spark.createDataFrame([], "page_id long, page_kind string, run_id long, fetched_at timestamp_ntz, html string")

    def joined_texts(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("array_join(")

    cards = extract_product_cards(pages, dedupe=False)
    assert joined_texts(C.incoming_rows(cards)) == joined_texts(cards) == 3
