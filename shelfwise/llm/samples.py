"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """The fold (0 to ``folds`` - 1) of a row: CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int,
                    folds: int, held_out: int) -> tuple[list[str], list[int]]:
    """Texts and 0/1 labels of at most ``per_class`` documents of each label.

    Only ids outside the fold ``held_out`` that have a text are used.  Ids are taken in the
    order of a hash, so the sample is spread over the table and the same on
    every run.  An id labelled more than once has its largest label; rows
    without id, label or text are skipped.  At most 2 * ``per_class`` whole
    texts reach the driver, which trains on them.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
             .where(fold("doc_id", folds) != held_out)
             .groupBy("doc_id").agg(F.max(label).alias("label")))
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text")
    known = known.join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
    order = F.xxhash64("doc_id")
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).orderBy(order, "doc_id").limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    found = (texts.join(F.broadcast(chosen), "doc_id")  # at most 2 * per_class ids
             .groupBy("doc_id").agg(F.min("text").alias("text"), F.first("label").alias("label"))
             .collect())
    found.sort(key=lambda r: r["doc_id"])
    return [r["text"] for r in found], [int(r["label"]) for r in found]
