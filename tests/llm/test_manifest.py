"""The manifest against plain trees, built level by level."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes):
    """Root of ``nodes``, and the siblings of each on its way up."""
    proofs, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for leaf in owners[i]:
                    proofs[leaf] += [nodes[j] for j in run if j != i]
        nodes, owners = ([sha("".join(nodes[i] for i in run)) for run in runs],
                         [[leaf for i in run for leaf in owners[i]] for run in runs])
    return nodes[0], proofs


def plain(rows):
    """(source, id, leaf) of every row to its subroot, root and siblings."""
    by_source = {}
    for source, doc_id, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        by_source.setdefault(source, []).append((doc_id, leaf))
    grown = {s: climb([leaf for _, leaf in found]) for s, found in by_source.items()}
    root, upper = climb([subroot for subroot, _ in grown.values()])
    return [(s, i, leaf, grown[s][0], root, sha("".join(own + top)))
            for (s, found), top in zip(by_source.items(), upper) for (i, leaf), own in zip(found, grown[s][1])]


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16}, {"a": 17, "b": 1}, {"a": 5200, "é": 300, "z": 257, "": 40, None: 3},
                                   {f"host{i}": 1 + i % 3 for i in range(700)}], ids=lambda s: str(len(s)))
def test_every_row_has_its_proof(spark, sizes):
    rng = random.Random(8)
    rows = [(s, i * 3 - 5, sha(f"{s} {i}")) for s, n in sizes.items() for i in range(n)]
    rows += [rows[0], (rows[0][0], None, sha("no id"))] if len(sizes) == 5 else []
    want = sorted(plain(rows), key=repr)
    rng.shuffle(rows)
    table = spark.createDataFrame([(*r, "kept", 1) for r in rows], "source string, doc_id long, leaf string, root string, tree int")
    proven = manifest.prove(table, "source", "doc_id")
    assert proven.columns == ["source", "doc_id", "leaf", "tree", "subroot", "root", "proof"]
    got = proven.select("source", "doc_id", "leaf", "subroot", "root", manifest.siblings(F.col("proof")).alias("digest"),
                        manifest.folded(F.col("leaf"), F.col("proof")).alias("folded"),
                        manifest.folded(F.sha2("leaf", 256), F.col("proof")).alias("altered")).collect()
    assert all(r["folded"] == r["root"] != r["altered"] for r in got)
    assert sorted((tuple(r)[:6] for r in got), key=repr) == want


def test_digests_tell_fields_apart(spark):
    rows = spark.createDataFrame([("é", None), ("", "-"), (None, None)], "a string, b string")
    got = [r[0] for r in rows.select(manifest.digest(F.col("a"), F.col("b"), F.lit(12))).collect()]
    assert got == [sha("2:é-2:12"), sha("0:1:-2:12"), sha("--2:12")]


def test_empty_table(spark):
    none = spark.createDataFrame([], "source string, doc_id long, leaf string")
    assert manifest.prove(none, "source", "doc_id").collect() == []
