"""From raw documents to packed training sequences, in five stages.

``run`` applies ``STAGES`` in order.  Every stage takes (spark, docs, tables
folder) and returns a DataFrame, which is written as Parquet and read again as
the next stage's docs; so a stage lost with its executors starts from a table.

Every row is a document of its own, repeated rows and ids too, until the
near-duplicates go.  Further columns are kept.  An empty table passes through
all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import jobs
from shelfwise.llm.mixing import copies, mixture, prose_weight, sampling_key, word_count
from shelfwise.llm.near_duplicates import near_duplicates
from shelfwise.llm.quality import quality
from shelfwise.llm.toxicity import toxicity
from shelfwise.session import reliable_checkpoint, run_dir, ship_package
from shelfwise.tables import load


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality classifier accepts.

    Null texts are scored like empty ones.
    """
    ship_package(spark)
    model = jobs.quality_model(docs, load(spark, base, "labels"))
    return docs.where(quality(model, F.col("text")) >= jobs.THRESHOLD)


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the toxicity classifier does not flag.

    It learns from the stored documents: many toxic ones are of low quality
    and no longer among ``docs``.  Null texts are scored like empty ones.
    """
    ship_package(spark)
    model = jobs.toxicity_model(load(spark, base, "documents"), load(spark, base, "labels"))
    return docs.where(toxicity(model, F.col("text")) < jobs.THRESHOLD)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The first document of every near-duplicate class.

    Rows are told apart by a number of their own, not by id, so ids may be
    missing or used again.  The numbered rows are written once, since a
    second reading of ``docs`` could number them differently.
    """
    ship_package(spark)
    path = run_dir(spark, "numbered")
    docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")).write.parquet(path)
    rows = spark.read.parquet(path)
    classes = near_duplicates(rows.select("row", F.col("doc.text").alias("text")), id_col="row")
    return rows.join(classes.where("row = component_id").select("row"), "row", "left_semi").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, or up to three times.

    Null and empty texts are taken by their keys like others, but add no
    words.  Rows of equal id are taken alike.
    """
    rows = docs.select(F.struct("*").alias("doc"), "source", word_count(F.col("text")).alias("size"))
    weight = prose_weight(F.col("doc.text"), F.col("size"))
    rows = rows.withColumn("key", sampling_key(F.col("doc.doc_id"), weight))
    sources = mixture(reliable_checkpoint(rows.select("source", "size", "key")), reliable_checkpoint)
    taken = copies(rows.select("doc", "source", "key"), sources).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Places of the documents' tokens in sequences of 2048; a null or empty text holds its separator only."""
    ship_package(spark)
    return jobs.packed_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", drop_toxic),
    ("near-duplicates", keep_one_of_each),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``; the last one's rows."""
    folder = run_dir(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for n, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{n}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
