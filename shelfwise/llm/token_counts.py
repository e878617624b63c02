"""Token counts of a corpus for every context limit, from one exact length histogram."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Lengths summed in one group; the groups' totals are summed after that.
_SPAN = 4096


def length_histogram(lengths: DataFrame) -> DataFrame:
    """``tokens`` and ``documents``: how many rows of ``lengths`` have each length.

    Counts are combined before the shuffle, so a length that most documents
    share costs one row per task.
    """
    return lengths.groupBy("tokens").agg(F.count("*").alias("documents"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """One row per occurring length, taken as a context limit.

    - ``tokens``: the limit; ``documents``: documents of just that length
    - ``documents_over``, ``tokens_over``: documents beyond the limit and all their tokens
    - ``truncated_tokens``: what is left when every document is cut to the limit
    - ``quantile``: share of documents that fit, so a limit is its own quantile

    Everything follows from suffix sums over the histogram.  A limit between
    two rows has the same documents over it as the row below.  An empty table
    gives no rows.
    """
    rows = (histogram.withColumn("span", F.floor(F.col("tokens") / _SPAN))
            .withColumn("mass", F.col("tokens") * F.col("documents")))
    everything = Window.partitionBy()
    later = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    above = Window.partitionBy("span").orderBy(F.desc("tokens")).rowsBetween(Window.unboundedPreceding, -1)

    def before(column: str, window) -> Column:
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    spans = rows.groupBy("span").agg(F.sum("documents").alias("span_documents"), F.sum("mass").alias("span_mass"))
    spans = spans.select("span", before("span_documents", later).alias("later_documents"),
                         before("span_mass", later).alias("later_mass"),
                         F.sum("span_documents").over(everything).alias("all_documents"),
                         F.sum("span_mass").over(everything).alias("all_tokens"))
    summed = (rows.join(spans, "span")
              .withColumn("documents_over", before("documents", above) + F.col("later_documents"))
              .withColumn("tokens_over", before("mass", above) + F.col("later_mass")))
    return summed.select(
        "tokens", "documents", "documents_over", "tokens_over",
        (F.col("all_tokens") - F.col("tokens_over") + F.col("tokens") * F.col("documents_over"))
        .alias("truncated_tokens"),
        (1 - F.col("documents_over") / F.col("all_documents")).alias("quantile"))
