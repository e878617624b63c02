"""Held-out accuracy of the toxicity and quality classifiers, and odd input."""

import random

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import quality, toxicity
from shelfwise.llm.samples import fold, labelled_sample

WORDS = "the old mill by river turns slowly while farmers bring their grain each morning before noon".split()


def made_up_documents(rng, n):
    """Documents made up for the test: 'blorg' stems are the insults, shouting is the junk."""
    for i in range(n):
        words = [rng.choice(WORDS) for _ in range(rng.randrange(8, 120))]
        toxic, good = int(rng.random() < 0.3), int(rng.random() < 0.7)
        if toxic:
            words[rng.randrange(len(words))] = "blorg" + rng.choice(("ing", "est", "o"))
        text = " ".join(words)
        yield i, text if good else text.upper() + "!!", toxic, good


@pytest.fixture(scope="module")
def tables(spark):
    rows = list(made_up_documents(random.Random(4), 600))
    odd = [(None, "the old mill"), (9001, None), (9002, ""), (9003, "x" * 200_000), (3, "the river")]
    docs = spark.createDataFrame([r[:2] for r in rows] + odd, "doc_id long, text string")
    docs = docs.withColumn("score", F.lit("kept"))
    labels = spark.createDataFrame([(i, t, g) for i, _, t, g in rows] + [(None, 1, 1), (9002, None, None), (9001, 1, 0)],
                                   "doc_id long, toxic int, quality int")
    return docs, labels


@pytest.mark.parametrize("label, module, scorer", [("toxic", toxicity, toxicity.toxicity),
                                                   ("quality", quality, quality.quality)])
def test_held_out_accuracy(tables, label, module, scorer):
    docs, labels = tables
    model = module.train(*labelled_sample(docs, labels, label, 400, 4, 2))
    scored = docs.withColumn("result", scorer(model, F.col("text"))).join(labels, "doc_id", "left")
    rows = scored.select("text", "result", F.col(label).alias("truth"), fold("doc_id", 4).alias("fold")).collect()
    assert len(rows) == docs.count() and all(0 <= r["result"] <= 1 for r in rows)
    held = [r for r in rows if r["fold"] == 2 and r["truth"] is not None and r["text"]]
    assert len(held) > 80
    assert sum((r["result"] >= 0.5) == (r["truth"] == 1) for r in held) / len(held) >= 0.95


def test_sample_is_bounded_and_leaves_the_held_out_fold(spark, tables):
    docs, labels = tables
    texts, marks = labelled_sample(docs, labels, "toxic", 20, 4, 2)
    assert marks.count(0) <= 20 and marks.count(1) <= 20 and len(texts) > 30
    assert labelled_sample(docs, labels, "toxic", 20, 4, 2) == (texts, marks)
    held = {r["text"] for r in docs.where(fold("doc_id", 4) == 2).collect()}
    assert not held & set(texts)


def test_labels_without_documents_leave_no_gaps(tables):
    docs, labels = tables
    some = docs.where("doc_id % 3 = 0")
    texts, marks = labelled_sample(some, labels, "toxic", 20, 4, 2)
    assert marks.count(0) == marks.count(1) == 20


def test_one_known_label_or_none():
    assert toxicity.train([], []).score("anything") < 0.01 < 0.99 < quality.train([], []).score(None)
    assert toxicity.train(["a b"], [1]).score("") > 0.99 and quality.train(["a b"], [0]).score("") < 0.01
