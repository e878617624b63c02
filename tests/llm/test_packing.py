"""Token pieces, packing and token counts: exact round trips and plain counts."""

import functools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm import token_counts, tokens
from shelfwise.llm.packing import BestFit, pack

# Texts made up for the test.
TEXTS = [None, "", " ", "Hello world", "naïve café 北京 🙂\r\n\n  x", "it's 12,300원", "a<|endoftext|>b",
         "long " * 5000, "a" * 9000, *[f"document {i} " * (i % 70) for i in range(300)]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "mine") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "again"), (None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, length string")


@functools.cache
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def plain_ids(text):
    return tokenizer().encode(text or "", add_special_tokens=False).ids + [0]


def test_pieces_hold_the_documents_ids(docs):
    pieces = tokens.token_pieces(docs.where("length = 'mine'"), tokens.default_ranks(), 2048).collect()
    found = {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["piece"])):
        ids = found.setdefault(p["doc_id"], [])
        part = np.frombuffer(p["ids"], "<u4").tolist()
        assert p["start"] == len(ids) and p["length"] == len(part) <= 2048
        assert p["piece"] == 0 or len(part) == 2048
        ids += part
    assert [found[i] for i in range(len(TEXTS))] == [plain_ids(t) for t in TEXTS]


def test_sequences_have_no_gap_and_fill_well(docs):
    pieces = tokens.token_pieces(docs, tokens.default_ranks(), 512).drop("ids").withColumn("offset", F.lit("old"))
    rows = pack(pieces, 512).collect()
    assert len(rows) == pieces.count()
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 512
    assert sum(r["length"] for r in rows) / 512 > 0.97 * len(sequences) - 1
    assert pack(pieces.limit(0), 512).count() == 0


def test_a_full_table_of_bins_closes_the_fullest():
    bins = BestFit(10, open_bins=2)
    assert [bins.place(n) for n in (6, 7, 8)] == [(0, 0), (1, 0), (2, 0)]  # bin 1 was the fullest and closed
    assert [bins.place(n) for n in (3, 2, 10)] == [(0, 6), (2, 8), (3, 0)]
    with pytest.raises(ValueError):
        bins.place(11)


def test_context_totals_equal_plain_counts(spark):
    rng = random.Random(1)
    lengths = [rng.choice((1, 5, rng.randrange(1, 20_000))) for _ in range(900)]
    histogram = token_counts.length_histogram(spark.createDataFrame([(n,) for n in lengths], "tokens long"))
    rows = token_counts.context_totals(histogram).collect()
    assert sorted(r["tokens"] for r in rows) == sorted(set(lengths))
    for r in rows:
        over = [n for n in lengths if n > r["tokens"]]
        assert (r["documents"], r["documents_over"], r["tokens_over"]) == (
            lengths.count(r["tokens"]), len(over), sum(over))
        assert r["truncated_tokens"] == sum(min(n, r["tokens"]) for n in lengths)
        assert abs(r["quantile"] - (1 - len(over) / len(lengths))) < 1e-12
    assert token_counts.context_totals(histogram.limit(0)).count() == 0


def test_lengths_count_the_separator(docs):
    found = sorted(r["tokens"] for r in tokens.token_lengths(docs, tokens.default_ranks()).collect())
    assert found == sorted(len(plain_ids(t)) for t in [*TEXTS, TEXTS[3], "no id"])


def test_long_runs_of_white_space_are_encoded():
    """Texts made up for the test: runs with nothing, a word or a special token behind them."""
    for run in (" " * 1_100_000, "\n" * 150_000, "　" * 120_000 + "\n" * 3, "\x1c" * 110_000):
        for text in (run, f"a b{run}c  d", f"x {run}<|endoftext|> y", f"{run}\x1c{run[:9]}!{run[:100_500]}7"):
            assert tokens.encode(text, tokens.default_ranks()).tolist() == plain_ids(text)
    assert len(tokens.encode("\t" * 5_000_000 + "word", tokens.default_ranks())) == 5_000_002
