"""Near-duplicate classes against all pairs of fingerprints."""

import random
import re

import numpy as np
import xxhash

from shelfwise.llm import near_duplicates as N
from shelfwise.llm.vantage import close_classes


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_classes(prints, radius):
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(prints))]


def made_up_texts(rng):
    """Texts made up for the test: families with a few changed words, copies, odd rows."""
    texts = [None, "", " \t\n", "One", "one", "É é x", "a\x1cb c\x0bd", "x " * 3000]
    for _ in range(25):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.choice((3, 40, 200)))]
        for _ in range(rng.randrange(1, 5)):
            copy = list(words)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    return texts


def test_classes_equal_all_pairs(spark):
    texts = made_up_texts(random.Random(3))
    rows = [(i, t, "extra") for i, t in enumerate(texts)] + [(4, "one", "again")]
    prints = [plain_simhash(t) for _, t, _ in rows]
    ids = [r[0] for r in rows]
    want = sorted((i, p, ids[c]) for i, p, c in zip(ids, prints, plain_classes(prints, 4)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = sorted((r[0], r[1] % 2**64, r[2]) for r in N.near_duplicates(docs).collect())
    assert got == want
    assert N.near_duplicates(docs.limit(0)).count() == 0


def test_large_shards_are_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(N, "SHARD_ROWS", 8)
    rng = random.Random(5)
    base = rng.getrandbits(64)
    prints = sorted({base ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(9))) & (2**64 - 1)
                     for _ in range(150)})
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    df = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    for bands in (5, 6):
        links = N.link_fingerprints(df, 4, bands).collect()
        root = {p: p for p in prints}

        def find(p):
            while root[p] != p:
                p = root[p]
            return p

        for a, b in links:
            assert ((a ^ b) % 2**64) != 0
            a, b = find(a % 2**64), find(b % 2**64)
            root[max(a, b)] = min(a, b)
        assert [find(p) for p in prints] == [prints[c] for c in plain_classes(prints, 4)]


def test_vantage_search_equals_all_pairs():
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (2500, 6), dtype=np.uint64), axis=1)
    points = np.unique(centres[rng.integers(0, 40, 2500)] ^ flips)
    for radius in (2, 4, 7):
        assert close_classes(points, radius).tolist() == plain_classes([int(p) for p in points], radius)
