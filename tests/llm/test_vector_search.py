"""Vector searches against all inner products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import graph, sorted_lists, vector_search


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(9)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(900, 12)))]
    rows[300:420] = [(i, rows[7][1]) for i in range(300, 420)]  # many copies of one vector
    odd = [(2000, None), (2001, []), (2002, [0.0] * 12), (2003, [float("nan")] * 12), (2004, [None] + [1.0] * 11),
           (2005, [float("inf")] * 12), (None, [1.0] * 12), (2006, [3.0, 1.0]), rows[5]]
    return spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, id string")


def plain(vectors, query, k):
    width = max(map(len, vectors.values()))
    full = {i: np.pad(v, (0, width - len(v))) for i, v in vectors.items()}
    scores = sorted((-float(full[query] @ v), i) for i, v in full.items() if i != query)
    return [(i, -s) for s, i in scores[:k]]


def test_exact_top_equals_all_products(table, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 250)
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 20)
    usable = vector_search.usable_vectors(table, "vec_id", "embedding")
    whole = {r["id"]: np.floor(64 * np.array(r["vector"])) for r in usable.collect()}
    assert len(whole) == 903 and {2001, 2002, 2006} <= whole.keys()
    found = {}
    for r in vector_search.exact_top(usable, F.col("id") % 20 == 0, 20).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert found == {q: plain(whole, q, 20) for q in whole if q % 20 == 0}


def test_graph_search_recall(table, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 500)
    usable = vector_search.usable_vectors(table, "vec_id", "embedding", nonzero=True)
    vectors = {r["id"]: np.array(r["vector"]) for r in usable.collect()}
    assert 2002 not in vectors
    found = {}
    for r in vector_search.nearest(usable, F.col("id") % 20 == 0, 20, beam=64).collect():
        found.setdefault(r["query_id"], {})[r["vec_id"]] = r["score"]
    hits = 0
    for q, got in found.items():
        want = dict(plain(vectors, q, 20))
        hits += len(want.keys() & got.keys())
        assert len(got) == 20 and all(abs(want.get(i, s) - s) < 1e-9 for i, s in got.items())
    assert len(found) == 45 and hits / (20 * len(found)) >= 0.9


def test_few_or_no_rows(spark):
    for n in (0, 1, 3):
        few = spark.createDataFrame([(20 * i, [1.0, float(i)]) for i in range(n)], "id long, vector array<double>")
        for search in (vector_search.exact_top, vector_search.nearest):
            assert search(few, F.col("id") % 20 == 0).count() == n * (n - 1)


def test_lists_stop_early_on_sparse_vectors():
    """Few large components: the bound falls below the kth score near the heads of the lists."""
    rng = np.random.default_rng(3)
    rows = rng.integers(-2, 3, (20_000, 8))
    rows[np.arange(400), rng.integers(0, 8, 400)] = 500
    queries = np.eye(8, dtype=np.int64)[:, ::-1] * 7
    for query, (best, scores) in zip(queries, sorted_lists.top_rows(sorted_lists.build(rows), queries, 10)):
        all_scores = rows @ query
        order = np.lexsort((np.arange(len(rows)), -all_scores))[:10]
        assert best.tolist() == order.tolist() and scores.tolist() == all_scores[order].tolist()


@pytest.mark.parametrize("groups, size, noise", [(320, 50, 0.08), (270, 59, 0.05), (40, 400, 0.05)])
def test_graph_finds_neighbours_in_groups(groups, size, noise):
    """Groups of close vectors have few links between them; made up for the test."""
    rng = np.random.default_rng(groups)

    def unit(rows):
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    rows = unit(np.repeat(unit(rng.normal(size=(groups, 64))), size, axis=0) + noise * rng.normal(size=(groups * size, 64)))
    asked = rng.choice(len(rows), 100, replace=False)
    scores = rows[asked] @ rows.T
    best = np.argsort(-scores, axis=1)[:, :20]
    found = graph.search(graph.build(rows), rows[asked])[:, :20]
    assert np.mean([len(np.intersect1d(a, b)) / 20 for a, b in zip(best, found)]) >= 0.95

