"""The corpus pipeline on a whole small table and on odd rows."""

from conftest import data_dir
from pyspark.sql import functions as F

import corpus_pipeline
from shelfwise.llm.samples import fold


def test_stages_take_effect(spark):
    base = data_dir("odd")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns = docs.columns
    clash = docs.selectExpr("*", "'x' AS size", "1 AS key", "2 AS n", "3 AS copies", "4 AS component_id")
    sizes = [clash.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        clash = stage(spark, clash, base)
        assert clash.columns[:len(columns)] == columns
        sizes.append(clash.count())
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] > 0


def test_toxic_documents_are_known_without_labelled_ones(spark):
    base = data_dir("sf0.01")
    toxic = spark.read.parquet(f"{base}/labels.parquet").where("toxic = 1")
    held_out = spark.read.parquet(f"{base}/documents.parquet").join(toxic, "doc_id", "left_semi").where(fold("doc_id", 4) == 2)
    assert corpus_pipeline.drop_toxic(spark, held_out, base).count() <= held_out.count() / 2


def test_every_class_keeps_one_document_whatever_its_ids(spark):
    """Texts and ids made up for the test: ids are missing or shared by different texts."""
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in "abcdef"]
    ids = [None, None, 1, 1, 1, 2]
    rows = [*zip(ids, texts), (None, texts[2]), (0, texts[3]), (2, texts[5]), (2, texts[5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit("kept"))
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["text"] for r in kept.collect()) == texts


def test_run_packs_and_empty_tables_pass(spark):
    base = data_dir("sf0.001")
    packed = corpus_pipeline.run(spark, base)
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0
    docs = spark.read.parquet(f"{base}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs_out = stage(spark, docs, base)
        assert docs_out.count() == 0
