"""SimHash near-duplicate classes of documents."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.fingerprints import fingerprint_documents
from shelfwise.llm.vantage import close_classes
from shelfwise.operators.components import connected_components
from shelfwise.session import reliable_checkpoint

#: Fingerprints that one search task holds of a shard, twice at most.
SHARD_ROWS = 4096


def _shards(radius: int, bands: int) -> list[Column]:
    """Keys of the shards a fingerprint lies in.

    The 64 bits are cut into bands.  Two fingerprints within ``radius`` bits
    are at distance zero on ``bands - radius`` bands at least, so for every
    choice of that many bands those equal on all of them form one shard.
    """
    if bands <= radius:
        raise ValueError("there must be more bands than differing bits")
    edges = [round(64 * i / bands) for i in range(bands + 1)]
    keys = []
    for n, chosen in enumerate(combinations(range(bands), bands - radius)):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
        mask -= (1 << 64) if mask >= 1 << 63 else 0
        keys.append(F.struct(F.lit(n).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits")))
    return keys


def _search(radius: int):
    """Streams sorted shards and emits each linked fingerprint with its class's first."""
    def links(shard: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        points = np.unique(shard)
        root = close_classes(points, radius)
        linked = root != np.arange(len(points))
        return points[linked].view(np.int64), points[root[linked]].view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = None, np.empty(0, np.uint64)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            cols = [c.to_numpy() for c in batch.columns]
            key, value = np.stack(cols[:3], axis=1), cols[3].view(np.uint64)
            if keys is not None:
                key, value = np.concatenate([keys, key]), np.concatenate([prints, value])
            starts = np.flatnonzero(np.concatenate(([True], (key[1:] != key[:-1]).any(axis=1))))
            yield from emit(value, starts)
            keys, prints = key[starts[-1]:], value[starts[-1]:]  # this shard may go on
        if keys is not None:
            yield from emit(prints, np.array([0, len(prints)]))

    def emit(value: np.ndarray, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        found = [links(value[a:b]) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()) if b - a > 1]
        found = [x for x in found if len(x[0])]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)],
                                             ["fingerprint", "first"])

    return run


def link_fingerprints(prints: DataFrame, radius: int = 4, bands: int = 5) -> DataFrame:
    """Links that join all of ``prints`` (distinct, column ``fingerprint``) within ``radius`` bits.

    Every fingerprint goes to each shard it overlaps (see :func:`_shards`); in
    a shard a vantage-point search with triangle bounds finds the close pairs.
    A shard of m classes emits at most one link per fingerprint, never all
    pairs.  A shard above ``SHARD_ROWS`` is cut into blocks, and every pair of
    blocks is searched by a task of its own.

    With n distinct fingerprints a shard holds about n / 2^(64 (bands -
    radius) / bands) of them; use more bands (6, 7, 8) as n passes 10^7, 10^9
    and 10^10.
    """
    placed = prints.select("fingerprint", F.explode(F.array(*_shards(radius, bands))).alias("shard"))
    placed = placed.select("fingerprint", "shard.choice", "shard.bits")
    large = (placed.groupBy("choice", "bits").agg(F.count("*").alias("members"))
             .where(F.col("members") > SHARD_ROWS)
             .select("choice", "bits", F.ceil(F.col("members") / SHARD_ROWS).alias("blocks")))
    cut = placed.join(large, ["choice", "bits"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    blocks = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    cell = F.transform(blocks, lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other))
    cells = cut.select("choice", "bits", F.explode(cell).alias("cell"), "fingerprint")
    dealt = cells.repartition("choice", "bits", "cell").sortWithinPartitions("choice", "bits", "cell")
    return dealt.mapInArrow(_search(radius), "fingerprint bigint, first bigint").distinct()


def near_duplicates(docs: DataFrame, words: int = 4, radius: int = 4, bands: int = 5,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``id_col``, ``fingerprint`` (bigint) and ``component_id`` for every row of ``docs``.

    Documents whose SimHash fingerprints differ in at most ``radius`` bits are
    linked, and ``component_id`` is the smallest id reachable over links.
    Equal fingerprints are folded into one before the search, so copies are
    never compared with each other.  Null and blank texts share the
    fingerprint zero.  Rows with a null id take their class's smallest id;
    repeated rows give repeated results; an empty table gives none.

    Fingerprints are checkpointed once to the shared checkpoint folder.
    """
    marked = reliable_checkpoint(fingerprint_documents(docs, words, id_col, text_col))
    distinct = reliable_checkpoint(marked.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")))
    links = link_fingerprints(distinct.select("fingerprint"), radius, bands)
    classes = connected_components(links, "fingerprint", "first")
    classed = distinct.join(classes, distinct["fingerprint"] == classes["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("class"))
    smallest = classed.groupBy("class").agg(F.min("first_id").alias("component_id"))
    named = classed.join(smallest, "class").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")
