"""Training-data operators applied to the stored tables.

Every function takes (spark, tables folder) and works on its whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import main_text, quality, toxicity, whitening
from shelfwise.llm.mixing import copies, mixture, prose_weight, sampling_key, word_count
from shelfwise.llm.near_duplicates import near_duplicates
from shelfwise.llm.packing import pack
from shelfwise.llm.samples import fold, labelled_sample
from shelfwise.llm.token_counts import context_totals, length_histogram
from shelfwise.llm.tokens import default_ranks, token_lengths, token_pieces
from shelfwise.llm.url_rules import Rule, canonical_host, canonical_path, judge
from shelfwise.llm.vector_search import exact_top, nearest, usable_vectors
from shelfwise.session import reliable_checkpoint, ship_package
from shelfwise.tables import load

URL_RULES = [Rule("net/", "block"), Rule("example.net/en/", "allow"),
             Rule("example.com/de/", "block"), Rule("org/fr/", "allow")]
#: Score from which a document counts as toxic, or as good.
THRESHOLD = 0.3


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    ship_package(spark)
    return load(spark, base, name)


def duplicate_classes(spark: SparkSession, base: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id of its near-duplicate class."""
    found = near_duplicates(_table(spark, base, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Toxicity classifier trained on labelled ``docs`` outside fold 2 of 4."""
    return toxicity.train(*labelled_sample(docs, labels, "toxic", toxicity.SAMPLE_PER_CLASS, 4, 2))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Quality classifier trained on labelled ``docs`` outside fold 0 of 5."""
    return quality.train(*labelled_sample(docs, labels, "quality", quality.SAMPLE_PER_CLASS, 5, 0))


def _judged(docs: DataFrame, score, folds: int, held_out: int) -> DataFrame:
    scored = docs.select("doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score and verdict of every document, and whether it was held out from training."""
    docs = _table(spark, base, "documents")
    model = toxicity_model(docs, load(spark, base, "labels"))
    return _judged(docs, toxicity.toxicity(model, F.col("text")), 4, 2)


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality score and verdict of every document, and whether it was held out from training."""
    docs = _table(spark, base, "documents")
    model = quality_model(docs, load(spark, base, "labels"))
    return _judged(docs, quality.quality(model, F.col("text")), 5, 0)


def token_counts(spark: SparkSession, base: str, ranks_file: str | None = None) -> DataFrame:
    """For every occurring document length, as a context limit: documents and tokens that fit or are cut."""
    lengths = token_lengths(_table(spark, base, "documents"), ranks_file or default_ranks())
    return context_totals(reliable_checkpoint(length_histogram(lengths)))


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix of all sources by weight takes of every document."""
    docs = _table(spark, base, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), "text")
    key = sampling_key(F.col("doc_id"), prose_weight(F.col("text"), F.col("size")))
    sized = reliable_checkpoint(docs.select("doc_id", "source", "size", key.alias("key")))
    taken = copies(sized, mixture(sized, reliable_checkpoint))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def packed_documents(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Places of all pieces of ``docs`` in sequences of 2048 tokens, with a checksum of their ids."""
    pieces = token_pieces(docs, ranks_file or default_ranks())
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(reliable_checkpoint(digests))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packed_documents(_table(spark, base, "documents"))


def _every_twentieth() -> Column:
    return F.col("id") % 20 == 0


def exact_matches(spark: SparkSession, base: str) -> DataFrame:
    """The 20 highest integer inner products of every twentieth embedding with all others."""
    vectors = usable_vectors(_table(spark, base, "embeddings"), "vec_id", "embedding")
    return exact_top(vectors, _every_twentieth())


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest neighbours, found by graph search, of every twentieth embedding."""
    vectors = usable_vectors(_table(spark, base, "embeddings"), "vec_id", "embedding", nonzero=True)
    return nearest(vectors, _every_twentieth())


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page."""
    pages = _table(spark, base, "pages").select("page_id", "url", main_text.extract(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def judged_urls(spark: SparkSession, base: str) -> DataFrame:
    """Host, path and verdict of every page's URL under ``URL_RULES``."""
    url = F.col("url")
    parts = _table(spark, base, "pages").select("page_id", canonical_host(url).alias("host"),
                                                canonical_path(url).alias("path"))
    return parts.withColumn("judged", judge(URL_RULES, F.col("host"), F.col("path"))).select(
        "page_id", "host", "path", "judged.rule", "judged.verdict")


def whitened_embeddings(spark: SparkSession, base: str, components: int = 8) -> DataFrame:
    """Every embedding's coordinates along the first principal directions, scaled to unit variance.

    One row per embedding and component, with how far the embedding lies from
    the mean, the share of all variance that the component explains, and how
    far the whitened vectors' covariance is from the identity.
    """
    vectors = whitening.whole_vectors(_table(spark, base, "embeddings").select("vec_id", "embedding"), "embedding")
    vectors = reliable_checkpoint(vectors.select("vec_id", "vector"))
    model = whitening.fit(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, "
                                         "explained double, identity_error double")
    rows = reliable_checkpoint(whitening.whiten(vectors, model, components))
    error = whitening.identity_error(rows, min(components, len(model.sums)))
    total = float(model.variances.sum())
    shares = F.array(*(F.lit(float(v) / total if total else None) for v in model.variances[:components]))
    return rows.select("vec_id", F.posexplode("whitened").alias("at", "whitened"), "deviation").select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened",
        F.get(shares, F.col("at")).cast("double").alias("explained"), F.lit(error).cast("double").alias("identity_error"))
