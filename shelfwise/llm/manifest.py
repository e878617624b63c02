"""Merkle manifest of a table: one root digest, and a proof of membership for every row."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.session import reliable_checkpoint

#: Children of a node; leaves that always stay in one block (two levels of a tree); leaves of a block, about.
FANOUT, _FAMILY, _BLOCK = 16, 256, 2048
#: Number of the tree over the groups' own roots.
_TOP = -1


def digest(*fields: Column) -> Column:
    """Hex SHA-256 of the fields, each ``-`` if null, else its UTF-8 length in bytes, ``:`` and its text."""
    def written(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, fields)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(proof: Column) -> Column:
    """Hex SHA-256 of all siblings in a proof, level by level."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _positions(leaves: DataFrame, group: str, order: tuple[str, ...]) -> tuple[DataFrame, int]:
    """``leaves`` with tree (number of their group), size (its leaves), at (place there) and block; and the number of trees.

    Rows are sorted over all tasks.  A run is what one task has of one group,
    so running sums over runs number all rows, and a large group is spread
    over many tasks.
    """
    order = (group, *order)
    sorted_rows = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    number = F.monotonically_increasing_id()  # the task's number, and 33 bits for the row's in it
    rows = reliable_checkpoint(sorted_rows.withColumn("_number", number))
    rows = rows.withColumns({"_task": F.shiftright("_number", 33), "_row": F.col("_number").bitwiseAND((1 << 33) - 1)})

    def before(column: str, window) -> Column:
        return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    runs = rows.groupBy("_task", F.col(group).alias("_group")).agg(F.count("*").alias("n"), F.min("_row").alias("start"))
    tasks_of_group = Window.partitionBy("_group").orderBy("_task")
    runs = runs.select("*", before("n", tasks_of_group).alias("earlier"),
                       F.sum("n").over(Window.partitionBy("_group")).alias("size"),
                       (F.row_number().over(tasks_of_group) == 1).cast("long").alias("begins"))
    runs = reliable_checkpoint(runs)
    tasks = runs.groupBy("_task").agg(F.sum("n").alias("n"), F.sum("begins").alias("begins"))
    in_order = Window.orderBy("_task")  # one row per task of the sort
    tasks = tasks.select(F.col("_task").alias("_t"), before("n", in_order).alias("rows_before"),
                         before("begins", in_order).alias("groups_before"))
    begun = F.sum("begins").over(Window.partitionBy("_task").orderBy("start"))
    runs = runs.withColumn("begun", begun).join(tasks, F.col("_task") == F.col("_t")).select(
        F.col("_task").alias("_t"), "_group", "size", (F.col("groups_before") + F.col("begun") - 1).alias("tree"),
        (F.col("earlier") - F.col("start")).alias("shift"), "rows_before")
    placed = rows.join(runs, (rows["_task"] == runs["_t"]) & rows[group].eqNullSafe(runs["_group"]))
    at = F.col("_row") + F.col("shift")
    family_start = F.col("rows_before") + F.col("_row") - at % _FAMILY
    placed = placed.select(*leaves.columns, "tree", "size", at.alias("at"), F.floor(family_start / _BLOCK).alias("block"))
    return placed, runs.agg(F.max("tree")).first()[0]


def _grown(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Inner nodes (tree, level, at, node) and roots (tree, node) over ``leaves`` (tree, size, at, node).

    One round hashes every family of 256 nodes to 16 and then to one, so its
    tasks stay small however large a tree is.
    """
    def runs(nodes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int"))
        return F.transform(starts, lambda i: F.sha2(F.array_join(F.slice(nodes, i * FANOUT + 1, F.lit(FANOUT)), ""), 256))

    nodes, roots = None, leaves.where("size = 1").select("tree", "node")
    level, below = 1, leaves
    while True:
        families = below.where("size > 1").groupBy("tree", "size", F.floor(F.col("at") / _FAMILY).alias("family")).agg(
            F.array_sort(F.collect_list(F.struct("at", "node")))["node"].alias("nodes"))
        families = reliable_checkpoint(
            families.select("tree", "size", "family", runs(F.col("nodes")).alias("nodes"))
            .withColumn("above", F.when(F.col("size") > FANOUT, F.get(runs(F.col("nodes")), F.lit(0)))))
        first = families.select("tree", F.lit(level).alias("level"), "family", F.posexplode("nodes").alias("i", "node"))
        first = first.select("tree", "level", (F.col("family") * FANOUT + F.col("i")).alias("at"), "node")
        second = families.where("above IS NOT NULL").select(
            "tree", F.lit(level + 1).alias("level"), F.col("family").alias("at"), F.col("above").alias("node"))
        nodes = first.unionByName(second) if nodes is None else nodes.unionByName(first).unionByName(second)
        roots = roots.unionByName(families.where(F.col("size") <= _FAMILY).select(
            "tree", F.coalesce("above", F.get("nodes", F.lit(0))).alias("node")))
        below = families.where(F.col("size") > _FAMILY).select(
            "tree", F.ceil(F.col("size") / _FAMILY).alias("size"), F.col("family").alias("at"), F.col("above").alias("node"))
        level += 2
        if below.isEmpty():
            return nodes, roots


def _missing(level: int, size: int, low: int, high: int) -> Iterator[tuple[int, int]]:
    """Level and place of the nodes that lead from nodes ``low`` to ``high`` of a level to the root, and are not above them."""
    while size > 1:
        first, end = low - low % FANOUT, min(size, high - high % FANOUT + FANOUT)
        yield from ((level, at) for at in (*range(first, low), *range(high + 1, end)))
        level, size, low, high = level + 1, -(-size // FANOUT), low // FANOUT, high // FANOUT


def _wanted(spans: DataFrame) -> DataFrame:
    """The missing nodes (block, tree, level, at) of every span (block, tree, level, size, low, high)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(s["block"], s["tree"], *node) for s in batch.to_pylist()
                     for node in _missing(s["level"], s["size"], s["low"], s["high"])]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)],
                                                 ["block", "tree", "level", "at"])

    return spans.mapInArrow(run, "block bigint, tree bigint, level bigint, at bigint")


class _Paths:
    """Steps to the root for all nodes of a block; nodes below one parent share them."""

    def __init__(self, fetched: dict[tuple[int, int, int], str]):
        self.fetched, self.before, self.after = fetched, [], []

    def climb(self, tree: int, size: int, low: int, nodes: list[str]) -> tuple[str, np.ndarray]:
        """The root over ``nodes``, which begin at ``low``, and the numbers of each one's steps."""
        level, own, steps = 0, np.arange(len(nodes)) + low, []
        while size > 1:
            high = low + len(nodes)
            first, end = low - low % FANOUT, min(size, -(-high // FANOUT) * FANOUT)
            row = [self.fetched[tree, level, at] for at in range(first, low)] + nodes
            row += [self.fetched[tree, level, at] for at in range(high, end)]
            runs = ["".join(row[i:i + FANOUT]) for i in range(0, len(row), FANOUT)]
            steps.append(len(self.before) + own // FANOUT**level - first)
            for run in runs:
                self.before += [run[:i] for i in range(0, len(run), 64)]
                self.after += [run[i + 64:] for i in range(0, len(run), 64)]
            nodes = [hashlib.sha256(run.encode()).hexdigest() for run in runs]
            level, size, low = level + 1, -(-size // FANOUT), first // FANOUT
        return nodes[0], np.array(steps, np.int64).reshape(level, len(own)).T


def _expanded(trees: int, kept: list[str]):
    """Function of a block's leaves and fetched nodes that gives every leaf its proof."""
    def run(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
        leaves = leaves.sort_by([("tree", "ascending"), ("at", "ascending")])
        paths = _Paths({(n["tree"], n["level"], n["at"]): n["node"] for n in fetched.to_pylist()})
        tree, at, nodes = leaves["tree"].to_numpy(), leaves["at"].to_numpy(), leaves["leaf"].to_pylist()
        starts = np.flatnonzero(np.diff(tree, prepend=-1))
        ends = np.append(starts[1:], len(tree))
        grown = [paths.climb(int(tree[a]), leaves["size"][int(a)].as_py(), int(at[a]), nodes[a:b])
                 for a, b in zip(starts, ends)]
        root, upper = paths.climb(_TOP, trees, int(tree[0]), [subroot for subroot, _ in grown])
        steps = [np.column_stack([own, np.tile(top, (len(own), 1))]) for (_, own), top in zip(grown, upper)]
        lengths = np.repeat([s.shape[1] for s in steps], ends - starts)
        pool = pa.StructArray.from_arrays([pa.array(paths.before, pa.string()), pa.array(paths.after, pa.string())],
                                          ["before", "after"])
        proofs = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32),
                                          pool.take(pa.array(np.concatenate([s.ravel() for s in steps]))))
        subroots = pa.array([s for s, _ in grown]).take(pa.array(np.repeat(np.arange(len(grown)), ends - starts)))
        return pa.table([*(leaves[c] for c in kept), subroots, pa.array([root] * len(tree)), proofs],
                        [*kept, "subroot", "root", "proof"])

    return run


def prove(leaves: DataFrame, group: str, *order: str) -> DataFrame:
    """``leaves`` with the roots above them and their proofs of membership.

    ``leaves`` has a column ``leaf`` (hex digest).  Those of a group, in the
    order of the columns ``order`` and then by digest, are hashed 16 at a time,
    and so are the results, until one node remains: the group's ``subroot``.
    The subroots, in the order of the groups (null first), lead to ``root`` in
    the same way.  ``proof`` has a step per level: the siblings ``before`` and
    ``after``, each as one string, for :func:`folded`.

    Leaves next to each other are proven together: a block asks for the nodes
    that none of its leaves leads to, once for all, derives the rest and
    gives every leaf its own proof.  Repeated rows are leaves of their own; an
    empty table has no root.  Columns named like the new ones are replaced.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    leaves = reliable_checkpoint(leaves.select(*kept))
    inner = leaves.select(*(F.col(c).alias(f"_{i}") for i, c in enumerate(kept)), F.col("leaf").alias("leaf"))
    names = {c: f"_{i}" for i, c in enumerate(kept)}
    placed, last = _positions(inner, names[group], (*(names[c] for c in order), "leaf"))
    schema = ", ".join(f"`{names[c]}` {leaves.schema[c].dataType.simpleString()}" for c in kept)
    schema += ", subroot string, root string, proof array<struct<before:string,after:string>>"
    if last is None:
        return leaves.sparkSession.createDataFrame([], schema).toDF(*kept, "subroot", "root", "proof")
    trees = last + 1
    nodes, subroots = _grown(placed.select("tree", "size", "at", F.col("leaf").alias("node")))
    top = reliable_checkpoint(subroots.select(F.lit(_TOP).cast("long").alias("tree"), F.lit(trees).alias("size"),
                                              F.col("tree").alias("at"), "node"))
    nodes = nodes.where("level > 1").unionByName(top.select("tree", F.lit(0).alias("level"), "at", "node"))
    nodes = nodes.unionByName(_grown(top)[0])

    spans = placed.groupBy("block", "tree", "size").agg(F.min("at").alias("low"), F.max("at").alias("high"))
    families = F.ceil(F.col("size") / _FAMILY)
    own = spans.select("block", "tree", F.lit(2).alias("level"), families.alias("size"),
                       F.floor(F.col("low") / _FAMILY).alias("low"), F.floor(F.col("high") / _FAMILY).alias("high"))
    above = spans.groupBy("block").agg(F.min("tree").alias("low"), F.max("tree").alias("high")).select(
        "block", F.lit(_TOP).cast("long").alias("tree"), F.lit(0).alias("level"), F.lit(trees).alias("size"), "low", "high")
    fetched = _wanted(own.unionByName(above)).join(nodes, ["tree", "level", "at"])
    proven = placed.groupBy("block").cogroup(fetched.groupBy("block")).applyInArrow(
        _expanded(trees, list(names.values())), schema)
    return proven.toDF(*kept, "subroot", "root", "proof")
