"""Top-k search of many query vectors over a table of vectors, shard by shard."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.llm import graph, sorted_lists
from shelfwise.session import reliable_checkpoint

#: Vectors that one shard holds, and queries that one search task answers, about.
SHARD_ROWS, BLOCK_ROWS = 16384, 1024

#: Finds, in an index, (query number, row number, score) of the best rows of some queries.
Found = tuple[np.ndarray, np.ndarray, np.ndarray]


def usable_vectors(table: DataFrame, id_col: str, vector_col: str, nonzero: bool = False) -> DataFrame:
    """Columns ``id`` and ``vector`` of the rows that can take part in a search.

    Null ids, null vectors and vectors with a null or non-finite component
    are left out, and with ``nonzero`` also empty and zero vectors.  Rows of
    equal id count once, with their smallest vector.
    """
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~bad)
    if nonzero:
        rows = rows.where(F.exists("vector", lambda x: x != 0))
    return rows.groupBy("id").agg(F.min("vector").alias("vector"))


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones end in zeros, which no inner product feels."""
    vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), sizes.max(initial=1)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _packed(vectors: DataFrame, name: str, parts: int, make: Callable) -> DataFrame:
    """One row per part of the table: its number and ``make(ids, matrix)``, pickled."""
    def run(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        packed = make(table["id"].to_numpy(), _matrix(table["vector"]))
        return pa.table({name: [key[0].as_py()], f"{name}_data": [pickle.dumps(packed, 5)]},
                        schema=pa.schema([(name, pa.int64()), (f"{name}_data", pa.binary())]))

    part = F.pmod(F.xxhash64("id"), F.lit(parts).cast("long")).alias(name)
    return vectors.groupBy(part).applyInArrow(run, f"{name} bigint, {name}_data binary")


def search(vectors: DataFrame, is_query: Column, k: int, build: Callable[[np.ndarray], object],
           find: Callable[[object, np.ndarray, int], Found], score_type: str) -> DataFrame:
    """The ``k`` best rows for every query row: query_id, rank (from 1), vec_id, score.

    ``vectors`` comes from :func:`usable_vectors`; a row is no candidate of
    its own, and ties go to the smaller id.  Rows are dealt by a hash of
    their id over shards of bounded size; ``build`` makes the index of a
    shard once.  Queries are packed into blocks and sent to every shard,
    where they follow the index and are answered block by block: an index is
    moved once, however many queries there are, and neither side has to fit
    in a task.  Only k rows per query and shard are shuffled to be merged.
    """
    vectors = reliable_checkpoint(vectors)
    queries = vectors.where(is_query)
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // BLOCK_ROWS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, index = None, None
        for batch in batches:
            for block, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                if block < 0:
                    ids, index = pickle.loads(data.as_py())
                    continue
                query_ids, rows = pickle.loads(data.as_py())
                query, row, score = find(index, rows, k + 1)
                other = query_ids[query] != ids[row]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[query][other]), pa.array(ids[row][other]), pa.array(score[other])],
                    ["query_id", "vec_id", "score"])

    indexed = _packed(vectors, "shard", shards, lambda ids, m: (ids, build(m)))
    indexed = indexed.select("shard", F.lit(-1).cast("long").alias("block"), F.col("shard_data").alias("data"))
    asked = _packed(queries, "block", blocks, lambda ids, m: (ids, m))
    asked = asked.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"), "block",
                         F.col("block_data").alias("data"))
    work = indexed.unionByName(asked).repartition(shards, "shard").sortWithinPartitions("shard", "block")
    found = work.select("block", "data").mapInArrow(run, f"query_id bigint, vec_id bigint, score {score_type}")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def _joined(found: list[tuple[np.ndarray, np.ndarray]], kind: type) -> Found:
    owner = np.repeat(np.arange(len(found)), [len(rows) for rows, _ in found])
    return (owner, np.concatenate([rows for rows, _ in found]).astype(np.int64),
            np.concatenate([scores for _, scores in found]).astype(kind))


def _aligned(rows: np.ndarray, width: int) -> np.ndarray:
    """``rows`` cut or filled with zeros to ``width``: components the other side lacks count nothing."""
    return np.pad(rows[:, :width], ((0, 0), (0, max(0, width - rows.shape[1]))))


def exact_top(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """Exact top-k by integer inner product of the vectors turned into floor(``scale`` * x)."""
    def whole(rows: np.ndarray) -> np.ndarray:
        return np.floor(scale * rows).astype(np.int64)

    def find(lists: sorted_lists.Lists, rows: np.ndarray, k: int) -> Found:
        return _joined(sorted_lists.top_rows(lists, _aligned(whole(rows), lists.rows.shape[1]), k), np.int64)

    return search(vectors, is_query, k, lambda rows: sorted_lists.build(whole(rows)), find, "bigint")


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, beam: int = graph.BEAM) -> DataFrame:
    """Approximate top-k by inner product, from one navigable small-world graph per shard.

    Equal vectors of a shard are one node of its graph, which stands for all
    their rows.  Scores are computed in double precision from the original
    vectors.
    """
    def build(rows: np.ndarray):
        distinct, node = np.unique(rows, axis=0, return_inverse=True)
        members = np.argsort(node, kind="stable")  # rows by node, smaller ids first
        ends = np.cumsum(np.bincount(node))
        return graph.build(distinct), distinct, members, ends

    def find(index, rows: np.ndarray, k: int) -> Found:
        links, distinct, members, ends = index
        rows = _aligned(rows, distinct.shape[1])
        found = []
        for query, nodes in zip(rows, graph.search(links, rows, beam)):
            nodes = nodes[nodes >= 0]
            scores = np.einsum("nd,d->n", distinct[nodes], query)
            # A node's k smallest ids are enough: its other rows rank after them.
            lists = [members[(ends[n - 1] if n else 0):ends[n]][:k] for n in nodes.tolist()]
            row = np.concatenate(lists)
            score = np.repeat(scores, [len(x) for x in lists])
            best = np.lexsort((row, -score))[:k]
            found.append((row[best], score[best]))
        return _joined(found, np.float64)

    return search(vectors, is_query, k, build, find, "double")
