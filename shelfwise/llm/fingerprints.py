"""SimHash fingerprints of whole texts over word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

#: Row b holds the eight bits of byte value b, lowest bit first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_HASH_SEED = 42


def simhash(text: str | None, words: int = 4) -> int:
    """64-bit SimHash of the lower-cased ``words``-word shingles of ``text``.

    Words are runs of characters other than ASCII white space, letters A-Z are
    lower-cased, and repeated shingles count each time.  A text with fewer
    words is one shingle; a null or blank text gives zero.  A bit is set when
    it is set in more than half of the shingles' XXH64 hashes.
    """
    tokens = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    shingles = max(1, len(tokens) - words + 1)
    last = ends[words - 1:] if len(tokens) >= words else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], _HASH_SEED)
                          for a, b in zip(starts[:shingles].tolist(), last.tolist())),
                         np.uint64, shingles)
    octets = hashes.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(octets[:, i], minlength=256) @ _BITS for i in range(8)])
    return int.from_bytes(np.packbits(2 * counts > shingles, bitorder="little").tobytes(), "little")


def fingerprint_documents(docs: DataFrame, words: int = 4, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``id_col`` and the signed 64-bit ``fingerprint`` of each row's whole text.

    Every row of ``docs`` gives one row, repeated rows included; a null text
    has the fingerprint zero.  No other column is read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((simhash(t.as_py(), words) for t in batch.column(1)),
                                 np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             ["id", "fingerprint"])

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return rows.mapInArrow(run, f"id {id_type}, fingerprint bigint").withColumnRenamed("id", id_col)
