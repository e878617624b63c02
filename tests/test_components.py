"""Connected components: long chains, stars, and odd edges."""

import random

from shelfwise.operators.clusters import model_identity_clusters
from shelfwise.operators.components import connected_components


def test_components_equal_union_find(spark):
    rng = random.Random(7)
    pairs = [(rng.randrange(400), rng.randrange(400)) for _ in range(250)] + [(5, 5), (None, 3)]
    parent = {n: n for p in pairs if None not in p and p[0] != p[1] for n in p}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in pairs:
        if a is not None and b is not None and a != b:
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [tuple(r) for r in connected_components(df, "a", "b").collect()]
    assert sorted(got) == sorted((n, find(n)) for n in parent)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_long_chain_is_one_cluster(spark):
    """A model's image link is the next model's image link in a chain of 5,000 names."""
    rows = [(f"m{i:05d}", "1", f"//i/{i // 2}", f"//d/{(i + 1) // 2}", None) for i in range(5000)]
    snap = spark.createDataFrame(rows, "model_name string, price_text string, image_url string, "
                                       "detail_url string, spec string")
    got = model_identity_clusters(snap).select("cluster", "size").distinct().collect()
    assert [tuple(r) for r in got] == [("m00000", 5000)]
