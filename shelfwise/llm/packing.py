"""Packing of document pieces into sequences of fixed length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bins a task keeps open, and pieces it looks ahead, which it places longest first.
OPEN_BINS, WINDOW = 1024, 2048
#: Pieces that one task packs, about.
PIECES_PER_TASK = 250_000


class BestFit:
    """Bounded-space online best fit.

    Open bins are kept by their free space; bit f of ``_free`` says that a bin
    with f free places is open.  A piece goes to the bin it fills best.  When
    none fits and all ``open_bins`` are in use, the fullest closes first.
    """

    def __init__(self, capacity: int, open_bins: int = OPEN_BINS):
        self.capacity, self.open_bins = capacity, open_bins
        self._free, self._bins, self._open, self._next = 0, {}, 0, 0

    def _take(self, free: int) -> int:
        number = self._bins[free].pop()
        if not self._bins[free]:
            self._free ^= 1 << free
        self._open -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """The bin that a piece goes to, and its offset there."""
        if length > self.capacity:
            raise ValueError(f"a piece of {length} is longer than a sequence of {self.capacity}")
        fitting = self._free >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = self._take(free)
        else:
            if self._open == self.open_bins:
                self._take((self._free & -self._free).bit_length() - 1)
            number, free = self._next, self.capacity
            self._next += 1
        left = free - length
        if left:
            self._bins.setdefault(left, []).append(number)
            self._free |= 1 << left
            self._open += 1
        return number, self.capacity - free


def pack(pieces: DataFrame, capacity: int = 2048, key: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their places in sequences of ``capacity``.

    ``pieces`` has a column ``length`` of at most ``capacity``; its other
    columns are carried along, and columns named like the two new ones are
    replaced.  Rows are dealt over tasks by a hash of ``key``, and each task
    packs its own, so no group is ever in one task; what bins are open at a
    task's end stay part full.  Offsets in a sequence run from 0 without gaps.
    The frame is read twice: checkpoint it if it is costly.
    """
    pieces = pieces.drop("sequence_id", "offset")
    tasks = max(1, -(-pieces.count() // PIECES_PER_TASK))
    at = pieces.columns.index("length")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, base = BestFit(capacity), TaskContext.get().partitionId() << 40
        for batch in batches:
            lengths = batch.column(at).to_numpy()
            places = np.empty((2, len(lengths)), np.int64)
            for i in range(0, len(lengths), WINDOW):
                for row in (i + np.argsort(-lengths[i:i + WINDOW], kind="stable")).tolist():
                    places[:, row] = bins.place(int(lengths[row]))
            places[0] += base
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, places)],
                                             [*batch.schema.names, "sequence_id", "offset"])

    mixed = F.xxhash64(*key)
    dealt = pieces.repartition(tasks, mixed).sortWithinPartitions(mixed, *key)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.mapInArrow(run, f"{schema}, sequence_id bigint, offset bigint")
