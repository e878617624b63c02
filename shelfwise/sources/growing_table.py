"""A stored table that grows by small parts and is written whole only from time to time."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources import folders


class GrowingTable:
    """Rows under ``root``: the latest whole copy and the parts added after it.

    ``merge`` reduces rows to those that count, for example to the latest of
    every key.  It must give the same result when rows come twice or were
    merged before; so a part that is also in a whole copy does no harm, and
    readers need no lock.  A step is written once: adding it again, as a
    replayed run does, changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.root, self.schema, self.merge = spark, root.rstrip("/"), schema, merge

    def _path(self, kind: str, step: int) -> str:
        return f"{self.root}/{kind}={step}"

    def _current(self) -> tuple[list[int], list[int]]:
        """Steps of the whole copies, and of the parts after the last one."""
        wholes = folders.numbered(self.spark, self.root, "whole")
        parts = folders.numbered(self.spark, self.root, "part")
        return wholes, [p for p in parts if not wholes or p > wholes[-1]]

    def last_step(self) -> int | None:
        wholes, parts = self._current()
        return max([*wholes[-1:], *parts[-1:]], default=None)

    def add(self, rows: DataFrame, step: int | None = None) -> bool:
        """Adds ``rows`` as ``step`` (default: the next); False if that step or a later one is there already."""
        last = self.last_step()
        if step is None:
            step = 0 if last is None else last + 1
        elif last is not None and step <= last:
            return False
        folders.write_folder(rows, self._path("part", step), mode="overwrite")  # what a failed attempt left
        return True

    def read(self) -> DataFrame:
        """All rows, merged; an empty table before the first step."""
        wholes, parts = self._current()
        paths = [self._path("whole", w) for w in wholes[-1:]] + [self._path("part", p) for p in parts]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.merge(reduce(DataFrame.unionByName, [self.spark.read.schema(self.schema).parquet(p) for p in paths]))

    def compact(self, parts: int = 16, merge: Callable[[DataFrame], DataFrame] | None = None) -> bool:
        """Writes a whole copy if at least ``parts`` parts came after the last one.

        ``merge`` may drop rows that no reader will ask for again.
        What it replaces is removed one compaction later, if this process
        wrote it and it is not in use (see :mod:`shelfwise.sources.folders`).
        """
        wholes, later = self._current()
        if len(later) < parts:
            return False
        rows = self.read()
        folders.write_folder(merge(rows) if merge else rows, self._path("whole", later[-1]), mode="overwrite")
        for kind, covered in (("whole", wholes[:-1]), ("part", folders.numbered(self.spark, self.root, "part"))):
            for step in covered:
                if wholes and step <= wholes[-1]:
                    folders.remove_own(self.spark, self._path(kind, step))
        return True
