"""Token ids of whole texts from a byte-level BPE rank file."""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Splits a text into the pieces that byte-pair merges stay within.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: White space of the pattern, in runs that its look-ahead can't handle (it gives up at a million characters).
_LONG_RUN = re.compile("[\t-\r\x85 \xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")
#: Id put after every document.
SEPARATOR = 0


def default_ranks() -> str:
    """The rank file of the 50k byte-level vocabulary in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@functools.cache
def encoder(ranks_file: str, pattern: str = PATTERN) -> tiktoken.Encoding:
    """Encoder for a rank file; the end-of-text string in a text is its special token."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks_file), pat_str=pattern, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


def _parts(text: str) -> Iterator[tuple[str, str]]:
    """``text`` in parts that can be encoded on their own, each with its pattern.

    A long run of white space is one piece but for its last character, which
    belongs to what follows.
    """
    at = 0
    for run in _LONG_RUN.finditer(text):
        start, end = run.span()
        end -= end < len(text) and not text.startswith(END_OF_TEXT, end)
        yield text[at:start], PATTERN
        yield text[start:end], r"[\s\S]+"
        at = end
    yield text[at:], PATTERN


def encode(text: str | None, ranks_file: str) -> np.ndarray:
    """uint32 ids of the whole text (null: none) and the separator."""
    found = [encoder(ranks_file, pattern).encode_to_numpy(part, allowed_special="all")
             for part, pattern in _parts(text or "") if part]
    return np.concatenate([*found, [SEPARATOR]]).astype("<u4")


def _shipped(docs: DataFrame, ranks_file: str) -> str:
    """Sends the rank file to all executors; returns its name there."""
    docs.sparkSession.sparkContext.addFile(ranks_file)
    return os.path.basename(ranks_file)


def token_counter(docs: DataFrame, ranks_file: str) -> Callable[[Column], Column]:
    """A function that gives the encoded length of a text column of ``docs``, separator excluded."""
    name = _shipped(docs, ranks_file)

    @F.pandas_udf("bigint")
    def count(texts: pd.Series) -> pd.Series:
        path = SparkFiles.get(name)
        return pd.Series([len(encode(t, path)) - 1 for t in texts], dtype="int64")

    return count


def token_lengths(docs: DataFrame, ranks_file: str, text_col: str = "text") -> DataFrame:
    """Column ``tokens``: the encoded length of each row's text, separator included."""
    name = _shipped(docs, ranks_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = SparkFiles.get(name)
        for batch in batches:
            lengths = [len(encode(t.as_py(), path)) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], ["tokens"])

    return docs.select(text_col).mapInArrow(run, "tokens bigint")


def token_pieces(docs: DataFrame, ranks_file: str, capacity: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encoded documents, cut only where they are longer than ``capacity``.

    Columns: ``id_col``, ``piece`` (from 0), ``start`` (ids of the document
    before the piece), ``length`` and ``ids`` (little-endian uint32).  All
    pieces of a long document are full but the first, which takes the rest.
    Null texts hold only the separator; every row of ``docs`` is encoded,
    repeated rows too.
    """
    name = _shipped(docs, ranks_file)

    def pieces(text: str | None, path: str) -> Iterator[tuple[int, int, int, bytes]]:
        ids = encode(text, path)
        first = len(ids) % capacity or capacity
        cuts = [0, *range(first, len(ids) + 1, capacity)]
        for n, (a, b) in enumerate(zip(cuts, cuts[1:])):
            yield n, a, b - a, ids[a:b].tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = SparkFiles.get(name)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):  # ids of a few hundred texts at a time
                part = batch.slice(at, 256)
                cut = [list(pieces(t.as_py(), path)) for t in part.column(1)]
                owner = np.repeat(np.arange(len(cut)), [len(c) for c in cut])
                columns = zip(*(p for c in cut for p in c))
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(owner)), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                    ["id", "piece", "start", "length", "ids"])

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    found = rows.mapInArrow(run, f"id {id_type}, piece int, start bigint, length bigint, ids binary")
    return found.withColumnRenamed("id", id_col)
