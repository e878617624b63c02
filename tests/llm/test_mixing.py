"""Source mixing against a plain water-filling of targets."""

import random

from pyspark.sql import functions as F

from shelfwise.llm import mixing
from shelfwise.session import reliable_checkpoint


def plain_targets(sizes):
    """Shares 1, 2, 3 of all words, each at most three times the source; found by repeated resharing."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    share = {s: i % 3 + 1 for i, s in enumerate(order)}
    total, capped = sum(sizes.values()), {}
    while True:
        open_ = [s for s in order if s not in capped]
        left = total - sum(capped.values())
        target = {s: left * share[s] / sum(share[o] for o in open_) for s in open_}
        over = {s: 3.0 * sizes[s] for s in open_ if target[s] > 3 * sizes[s]}
        if not over:
            return target | capped
        capped |= over


def mixed(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    docs = docs.withColumn("size", mixing.word_count(F.col("text")))
    key = mixing.sampling_key(F.col("doc_id"), mixing.prose_weight(F.col("text"), F.col("size")))
    docs = docs.select("doc_id", "source", "size", key.alias("key"))
    return mixing.copies(docs, mixing.mixture(docs, reliable_checkpoint)).collect()


def test_sources_come_near_their_targets(spark):
    rng = random.Random(6)
    names = ["b", "a", "", None, "é", "tiny"] + ["a"] * 6  # one source holds most rows
    rows = [(i, rng.choice(names), " ".join(["word"] * rng.randrange(1, 60))) for i in range(3000)]
    rows = [r for r in rows if r[1] != "tiny" or r[0] % 9 == 0]
    rows += [(9000, "blank", None), (9001, "blank", " \t"), (9002, "a", ""), (None, "a", "no id")]
    got = mixed(spark, rows)
    assert len(got) == len(rows)
    sizes = {}
    for r in got:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
    want = plain_targets(sizes)
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        assert 0 <= r["copies"] and r["copies"] * r["size"] <= 3 * r["size"]
        assert r["source_size"] == sizes[r["source"]] and abs(r["target"] - want[r["source"]]) < 1e-6 * (1 + r["target"])
        taken[r["source"]] += r["copies"] * r["size"]
    assert abs(sum(want.values()) - sum(sizes.values())) < 1e-3
    for source, words in taken.items():
        assert want[source] - 60 <= words <= want[source] + 1e-6, source
    again = {(r["doc_id"], r["copies"]) for r in mixed(spark, rows[::-1])}
    assert again == {(r["doc_id"], r["copies"]) for r in got}


def test_empty_and_blank_tables(spark):
    assert mixed(spark, []) == []
    assert [r["copies"] * r["size"] for r in mixed(spark, [(1, "a", None), (2, None, "")])] == [0, 0]


def test_heavier_documents_come_first(spark):
    ids = spark.range(20_000)
    keys = ids.select(F.avg(mixing.sampling_key(F.col("id"), F.lit(1.0))), F.avg(mixing.sampling_key(F.col("id"), F.lit(0.25))))
    light, heavy = keys.first()
    assert abs(light - 1) < 0.05 and abs(heavy - 4) < 0.2  # exponential keys have mean 1 / weight


def test_selection_equals_a_plain_sort_and_prefix_sum(spark):
    """Whole epochs, then documents by key while they fit, then the largest one that fills the gap."""
    rng = random.Random(11)
    rows = [(i, rng.choice("abbbbc"), " ".join(["word"] * rng.randrange(0, 30))) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    docs = docs.withColumn("size", mixing.word_count(F.col("text")))
    weight = mixing.prose_weight(F.col("text"), F.col("size"))
    docs = docs.select("doc_id", "source", "size", mixing.sampling_key(F.col("doc_id"), weight).alias("key"))
    given = docs.collect()
    got = {r["doc_id"]: r["copies"] for r in mixing.copies(docs, mixing.mixture(docs, reliable_checkpoint)).collect()}
    sizes = {s: sum(r["size"] for r in given if r["source"] == s) for s in "abc"}
    for source, target in plain_targets(sizes).items():
        own = sorted((r for r in given if r["source"] == source), key=lambda r: r["key"])
        epochs = int(target // sizes[source])
        rest, more = target - epochs * sizes[source], set()
        for r in own:
            if r["size"] > rest:
                break
            more.add(r["doc_id"])
            rest -= r["size"]
        fill = max(((r["size"], r["key"], r["doc_id"]) for r in own if r["doc_id"] not in more and 0 < r["size"] <= rest),
                   default=None)
        more |= {fill[2]} if fill else set()
        assert {r["doc_id"]: got[r["doc_id"]] for r in own} == {r["doc_id"]: epochs + (r["doc_id"] in more) for r in own}


def test_prose_weighs_more_than_lists_and_repeats(spark):
    texts = ["The quick brown fox jumps over the lazy dog today.", "1 2 3 4 5 6 7 8 9 10 11 12 13 14", "same line here\n" * 20, "", None, " "]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    weights = [r[0] for r in rows.select(mixing.prose_weight(F.col("text"), mixing.word_count(F.col("text")))).collect()]
    assert 0.5 < weights[0] <= 1 and max(weights[1:3]) < 0.2 and weights[3:] == [0.05] * 3
