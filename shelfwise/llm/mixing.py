"""Mixing sources to target weights, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Times that a document may be taken, at most.
MAX_EPOCHS = 3
#: Sources up to which the table of sources is broadcast.
_BROADCAST_SOURCES = 100_000
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of ``text``, split at ASCII white space; null: 0."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def prose_weight(text: Column, size: Column) -> Column:
    """Quality weight in (0, 1]: how much a text looks like written prose.

    The product of three shares: how near the mean word length is to that of
    prose, words without a number or symbol, and distinct lines among the
    lines.  Null and empty texts have the lowest weight.
    """
    mean = F.length(text) / F.greatest(size, F.lit(1)) / 6.5
    symbols = F.regexp_count(text, F.lit(r"[^\s\p{L}]+"))
    letters = 1 - F.least(symbols / F.greatest(size, F.lit(1)), F.lit(1.0))
    lines = F.split(text, "\n")
    distinct = F.size(F.array_distinct(lines)) / F.size(lines)
    weight = F.when(size > 0, F.least(mean, 1 / mean) * letters * distinct)
    return F.greatest(F.coalesce(weight, F.lit(0.0)), F.lit(0.05))


def sampling_key(doc_id: Column, weight: Column) -> Column:
    """Exponential key of weighted sampling without replacement: the smallest are taken first.

    It is -ln(u) / weight, with u drawn by hashing the id, so reruns agree.
    """
    u = (F.shiftrightunsigned(F.xxhash64(doc_id), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(u) / weight


def _bucket(key: Column) -> Column:
    """Fine steps of equal ratio, none of which holds over a two-thousandth of the keys."""
    return F.floor(F.log(key) * 1024)


def _targets(documents: DataFrame, shares: tuple[int, ...]) -> DataFrame:
    """Per source: ``source_size`` and ``target``, all sizes shared by weight under the cap."""
    sources = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    share = F.element_at(F.array(*map(F.lit, shares)), F.pmod(rank, F.lit(len(shares))) + 1)
    sources = sources.select("source", "source_size", share.alias("share"),
                             (F.col("source_size") * float(MAX_EPOCHS)).alias("cap"))
    # Sources reach their caps in the order of cap / share.  The level (words per share) that
    # the others get is fixed by the first source that stays below its cap.
    order = Window.orderBy(F.col("cap") / F.col("share"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    capped = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_shares = F.sum("share").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - capped) / open_shares
    levels = sources.withColumn("level", level)
    settled = F.max(F.when(F.col("cap") / F.col("share") >= F.col("level"), F.col("level"))).over(everything)
    return levels.select("source", "source_size", F.least("cap", settled * F.col("share")).alias("target"))


def _beside(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` with the columns of their source; the sources are broadcast only if they are few."""
    few = sources.limit(_BROADCAST_SOURCES + 1).count() <= _BROADCAST_SOURCES
    named = sources.withColumnRenamed("source", "_source")
    joined = rows.join(F.broadcast(named) if few else named, rows["source"].eqNullSafe(named["_source"]))
    return joined.drop("_source")


def mixture(documents: DataFrame, checkpoint, shares: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """How often each source's documents are taken.

    ``documents`` has the columns source, size (words) and key (see
    :func:`sampling_key`) and is read several times.  Sources in code point
    order, null last, weigh ``shares`` in turn and share the sum of all sizes;
    no target passes ``MAX_EPOCHS`` times its source's size, and the excess is
    shared again.  ``checkpoint`` cuts the lineage of the table of sources.

    A source is taken whole as many times as fit in its target.  For the
    rest, its documents are taken once more in the order of their keys while
    their prefix sum fits, and then the largest document that fills the gap.
    Prefix sums come from totals of key buckets; only the bucket where the
    target falls is sorted, so a source with a third of all rows is no hot
    task.  Rows of equal id have equal keys and are taken together.

    Columns: source, source_size, target, epochs, and what
    :func:`copies` needs to judge a document by its own key.
    """
    targets = _targets(documents, shares)
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    targets = targets.withColumn("epochs", epochs).withColumn(
        "rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    targets = checkpoint(targets)

    buckets = documents.groupBy("source", _bucket(F.col("key")).alias("bucket")).agg(F.sum("size").alias("words"))
    upto = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    crossing = (_beside(buckets.withColumn("upto", F.sum("words").over(upto)), targets.select("source", "rest"))
                .where(F.col("upto") > F.col("rest"))
                .groupBy("source").agg(F.min(F.struct("bucket", (F.col("upto") - F.col("words")).alias("before")))
                                       .alias("edge"))
                .select("source", F.col("edge.bucket").alias("edge"), F.col("edge.before").alias("before")))
    cut = checkpoint(_beside(targets, crossing).unionByName(
        targets.where("source_size = 0").withColumns({"edge": F.lit(None).cast("long"),
                                                     "before": F.lit(0).cast("long")})))

    edge_rows = _beside(documents.select("source", "size", "key"), cut.select("source", "edge", "before", "rest"))
    running = Window.partitionBy("source").orderBy("key").rangeBetween(Window.unboundedPreceding, 0)
    last = (edge_rows.where(_bucket(F.col("key")) == F.col("edge"))
            .withColumn("upto", F.col("before") + F.sum("size").over(running))
            .where(F.col("upto") <= F.col("rest"))
            .groupBy("source").agg(F.max("key").alias("last_key"), F.max("upto").alias("reached")))
    last = checkpoint(last)
    found = cut.join(last.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")), "left")
    found = checkpoint(found.drop("_s").withColumn("gap", F.col("rest") - F.coalesce("reached", "before"))
                       .drop("reached", "before", "rest"))

    left = _beside(documents.select("source", "size", "key"), found.select("source", "edge", "last_key", "gap"))
    filler = (left.where(~_taken_once_more() & (F.col("size") > 0) & (F.col("size") <= F.col("gap")))
              .groupBy("source").agg(F.max(F.struct("size", "key")).alias("fill"))
              .select(F.col("source").alias("_s"), F.col("fill.key").alias("fill_key")))
    return checkpoint(found.join(filler, F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s", "gap"))


def _taken_once_more() -> Column:
    bucket = _bucket(F.col("key"))
    return F.coalesce((bucket < F.col("edge")) | ((bucket == F.col("edge")) & (F.col("key") <= F.col("last_key"))),
                      F.lit(False))


def copies(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` (columns source and key) with their source's columns and ``copies``, the times each is taken."""
    more = _taken_once_more() | F.coalesce(F.col("key") == F.col("fill_key"), F.lit(False))
    return (_beside(rows, sources).withColumn("copies", (F.col("epochs") + more.cast("int")).cast("int"))
            .drop("edge", "last_key", "fill_key", "epochs"))
