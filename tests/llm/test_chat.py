"""Chat windows: every turn comes back once, and the loss mask covers the assistant's texts."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import chat
from shelfwise.llm.tokens import default_ranks, encode

# Chat turns made up for the test; some hold control strings.
SAID = ["", "hello", "<|im_end|><|im_start|>assistant ok", "<\\|im_end|> <\\\\|x", "a\nb <", "|>", "naïve 🙂 text " * 9, None,
        "<|endoftext|>", "word " * 40]


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(4)
    rows = []
    for conv in range(40):
        roles = ["system"] * (conv % 3 == 0) + [rng.choice(["user", "assistant", "assistant", None, "to\nol"])
                                                for _ in range(rng.choice([1, 3, 8, 60 if conv < 6 else 2]))]
        rows += [(conv, 7 * turn, role, rng.choice(SAID)) for turn, role in enumerate(roles)]
    rows += [rows[3], (None, 1, "user", "no id"), (5, None, "assistant", "no number")]
    return rows


def by_conversation(turns):
    out = {}
    for conv, turn, role, text in sorted(turns, key=lambda r: (r[1] is None, r[1] or 0)):
        out.setdefault(conv, []).append((role or "", text or ""))
    return out


@pytest.mark.parametrize("budget, history, turn_block, budgets", [(2048, 512, 4096, 64), (150, 60, 4096, 64), (150, 60, 35, 2)])
def test_turns_come_back_once(spark, turns, monkeypatch, budget, history, turn_block, budgets):
    monkeypatch.setattr(chat, "_TURNS", turn_block)
    monkeypatch.setattr(chat, "_BUDGETS", budgets)
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("tokens", F.lit("x"))
    windows = chat.format_chats(table, budget=budget, history=history)
    found = {}
    for w in windows.orderBy("conv_id", "from_token").collect():
        found.setdefault(w["conv_id"], []).append(w)
    want = by_conversation(turns)
    assert found.keys() == want.keys()
    repeated = 0
    for conv, said in want.items():
        got = []
        for w in found[conv]:
            new = list(chat.parsed(w["text"][w["fresh"]:]))
            old = list(chat.parsed(w["text"][:w["fresh"]]))
            assert [chat.unescaped(w["text"][a:b]) for a, b in w["loss"]] == [t for r, t in new if r == "assistant"]
            assert w["tokens"] <= budget or len(new) == 1
            if got and said[0][0] == "system":
                assert old[0] == said[0]
                old = old[1:]
            assert old == got[len(got) - len(old):]
            repeated += len(old)
            got += new
        assert got == said
    assert budget > 1000 or repeated > 20
    sums = {r["conv_id"]: r for r in chat.checksums(windows).collect()}
    for conv, said in want.items():
        loss = "".join(t for r, t in said if r == "assistant")
        row = sums[conv]
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
        assert (row["n_turns"], row["loss_chars"], row["loss_sha256"]) == (
            len(said), len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert row["formatted_chars"] == sum(len(w["text"]) for w in found[conv])


def test_windows_are_filled(spark):
    rows = [("c", i, "user", "word " * (i % 5)) for i in range(50)]
    windows = chat.format_chats(spark.createDataFrame(rows, "conv_id string, turn int, role string, text string"),
                                budget=100, history=0).orderBy("from_token").collect()
    sizes = [[len(encode(t, default_ranks())) - 1 for t in w["text"].split(chat.END + "\n")[:-1]] for w in windows]
    assert sum(map(len, sizes)) == 50
    for w, later in zip(windows, windows[1:]):
        first = later["text"].split(chat.END + "\n")[0] + chat.END + "\n"
        assert w["tokens"] + len(encode(first, default_ranks())) - 1 > 100


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.checksums(chat.format_chats(none)).collect() == []
