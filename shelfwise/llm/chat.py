"""Conversations as training windows of a token budget, with a loss mask."""

from __future__ import annotations

import hashlib
import itertools
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.window import Window

from shelfwise.llm.tokens import default_ranks, token_counter
from shelfwise.session import reliable_checkpoint

START, END, BREAK = "<|im_start|>", "<|im_end|>", "<|br|>"
#: Tokens of a window; tokens of earlier turns that a window repeats, at most.
BUDGET, HISTORY = 2048, 512
#: Turn numbers, and tokens in budgets, that one task orders and cuts into windows.
_TURNS, _BUDGETS = 4096, 64
_WINDOW = "from_token bigint, text string, fresh int, loss array<struct<start:int,end:int>>, tokens bigint"


def escaped(text: Column) -> Column:
    """``text`` (null: empty) without control strings: ``<|`` gets a backslash inside, ``<\\|`` another one."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(?=\\*\|)", r"<\\")


def unescaped(text: str) -> str:
    """The original of an escaped text."""
    return re.sub(r"<\\(?=\\*\|)", "<", text)


def _turns(conversations: DataFrame, conv_col: str, ranks_file: str) -> DataFrame:
    """Formatted turns with the tokens before them and in the whole conversation.

    Turns are ordered in blocks of turn numbers, and blocks by a running sum
    of their totals, so a long conversation is spread over tasks.
    """
    head = F.concat(F.lit(START), F.replace(escaped(F.col("role")), F.lit("\n"), F.lit(BREAK)), F.lit("\n"))
    rows = conversations.select(
        F.col(conv_col).alias("conv"), F.col("turn").cast("long").alias("turn"), "role",
        head.alias("head"), escaped(F.col("text")).alias("body"))
    rows = rows.select(
        "conv", "turn", F.coalesce(F.col("role") == "system", F.lit(False)).alias("system"),
        F.when(F.col("role") == "assistant", F.length("head")).alias("loss_start"), F.length("body").alias("body_length"),
        F.concat("head", "body", F.lit(END + "\n")).alias("text"),
        F.coalesce(F.floor(F.col("turn") / _TURNS), F.lit((1 << 63) - 1)).alias("block"))
    rows = rows.withColumn("tokens", token_counter(rows, ranks_file)(F.col("text")))
    own = Window.partitionBy("conv", "block").orderBy(F.asc_nulls_last("turn"), "text")
    rows = reliable_checkpoint(rows.withColumn("upto", F.sum("tokens").over(own.rowsBetween(Window.unboundedPreceding, 0))))
    blocks = rows.groupBy("conv", "block").agg(F.max("upto").alias("sum"))
    earlier = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(F.col("conv").alias("_conv"), F.col("block").alias("_block"),
                           F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("offset"),
                           F.sum("sum").over(Window.partitionBy("conv")).alias("total"))
    beside = rows.join(blocks, rows["conv"].eqNullSafe(blocks["_conv"]) & (rows["block"] == blocks["_block"]))
    return beside.withColumn("before", F.col("offset") + F.col("upto") - F.col("tokens"))


def _windows(turns: list[dict], part: int, span: int, budget: int, history: int) -> Iterator[dict]:
    """Greedy windows over the turns that begin in this part; earlier ones are there to be repeated."""
    system = turns[0] if turns[0]["system"] and turns[0]["before"] == 0 else None
    kept = system["tokens"] if system else 0
    starts = [t["before"] for t in turns]
    ends = [t["before"] + t["tokens"] for t in turns]
    at = bisect_left(starts, part * span)
    while at < len(turns):
        repeats_system = system is not None and at > 0
        room = budget - (kept if repeats_system else 0)
        # Repeated turns leave room for the next new one.
        first = max(starts[at] - history, ends[at] - room, kept)
        back = min(at, bisect_left(starts, first, lo=int(repeats_system)))
        end = max(at + 1, bisect_right(ends, starts[back] + room, lo=at))
        shown = [turns[0]] * repeats_system + turns[back:end]
        text = "".join(t["text"] for t in shown)
        fresh = sum(len(t["text"]) for t in shown[:len(shown) - (end - at)])
        loss, place = [], fresh
        for turn in turns[at:end]:
            if turn["loss_start"] is not None:
                start = place + turn["loss_start"]
                loss.append({"start": start, "end": start + turn["body_length"]})
            place += len(turn["text"])
        yield {"from_token": starts[at], "text": text, "fresh": fresh, "loss": loss,
               "tokens": sum(t["tokens"] for t in shown)}
        at = end


def format_chats(conversations: DataFrame, conv_col: str = "conv_id", budget: int = BUDGET, history: int = HISTORY,
                 ranks_file: str | None = None) -> DataFrame:
    """Training windows of all conversations; columns turn, role and text hold their turns.

    Turns go by number (null last; ties by role and text), and a null role or
    text is empty.  A window holds whole turns: as many new ones as fit
    ``budget``, after the conversation's system turn, if it begins with one,
    and up to ``history`` tokens of the turns just before.  Every turn is new
    in one window.  Only a turn that is too long for the budget makes a
    longer window.  Columns besides the conversation's:

    - ``from_token``: the conversation's tokens before the first new turn, which orders its windows
    - ``text``: the formatted turns; ``fresh``: code points of repeated turns at its start
    - ``loss``: code point spans of the new assistant texts; repeated ones are masked
    - ``tokens``: tokens of the window
    """
    if history >= budget:
        raise ValueError("history must be smaller than the budget")
    span = budget * _BUDGETS
    turns = _turns(conversations, conv_col, ranks_file or default_ranks())
    part = F.floor(F.col("before") / span)
    near_end = F.col("before") >= (part + 1) * span - history
    parts = (F.when(F.col("system") & (F.col("before") == 0), F.sequence(F.lit(0), F.floor((F.col("total") - 1) / span)))
             .when(near_end, F.array(part, part + 1)).otherwise(F.array(part)))
    rows = turns.select("conv", F.explode(parts).alias("part"), "before", "tokens", "system", "loss_start",
                        "body_length", "text")
    kind = conversations.schema[conv_col].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = (row for batch in batches for row in batch.to_pylist())
        found = ({"conv": conv, **window} for (conv, n), group in itertools.groupby(given, lambda r: (r["conv"], r["part"]))
                 for window in _windows(list(group), n, span, budget, history))
        while some := list(itertools.islice(found, 256)):
            yield pa.RecordBatch.from_pylist(some, schema)

    schema = pa.schema([("conv", to_arrow_type(kind)), ("from_token", pa.int64()), ("text", pa.string()), ("fresh", pa.int32()),
                        ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("tokens", pa.int64())])
    dealt = rows.repartition("conv", "part").sortWithinPartitions("conv", "part", "before")
    return dealt.mapInArrow(run, f"conv {kind.simpleString()}, {_WINDOW}").withColumnRenamed("conv", conv_col)


def parsed(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of every turn of a formatted text."""
    for turn in text.split(START)[1:]:
        role, _, body = turn.removesuffix(END + "\n").partition("\n")
        yield unescaped(role.replace(BREAK, "\n")), unescaped(body)


def checksums(windows: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """What the windows of :func:`format_chats` hold, read back, per conversation.

    ``turns_sha256`` is the digest of role, line break, text, line break of
    every new turn, and ``loss_sha256`` that of all text under the loss mask,
    ``loss_chars`` code points long.  Windows are read in order and only
    digests are kept, so a conversation may be of any length.
    """
    kind = windows.schema[conv_col].dataType
    names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(rows: Iterator[dict]) -> list:
        turns, loss, n, under, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
        for row in rows:
            text = row["text"]
            chars += len(text)
            for role, said in parsed(text[row["fresh"]:]):
                turns.update(f"{role}\n{said}\n".encode())
                n += 1
            for span in row["loss"]:
                said = unescaped(text[span["start"]:span["end"]])
                loss.update(said.encode())
                under += len(said)
        return [n, turns.hexdigest(), under, loss.hexdigest(), chars]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = (row for batch in batches for row in batch.to_pylist())
        found = ([conv, *digest(rows)] for conv, rows in itertools.groupby(given, lambda r: r["conv"]))
        while some := list(itertools.islice(found, 4096)):
            columns = [pa.array(c, k) for c, k in zip(zip(*some), kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["conv", *names])

    kinds = [to_arrow_type(kind), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    rows = windows.select(F.col(conv_col).alias("conv"), "from_token", "text", "fresh", "loss")
    dealt = rows.repartition("conv").sortWithinPartitions("conv", "from_token")
    return dealt.mapInArrow(run, f"conv {kind.simpleString()}, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                 "loss_sha256 string, formatted_chars bigint").withColumnRenamed("conv", conv_col)
