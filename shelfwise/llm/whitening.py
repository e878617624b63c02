"""Whitening of embeddings: their principal directions, scaled to unit variance."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.spectra import Spectrum
from shelfwise.session import reliable_checkpoint

#: Spectra that one task merges.
_MERGED = 16
_SPECTRUM = "task bigint, n bigint, sums array<bigint>, mean array<double>, values array<double>, basis array<double>"


@dataclass
class Whitening:
    """Principal directions of ``count`` integer vectors with the given ``sums`` per dimension.

    ``directions`` has one unit eigenvector of their covariance (divisor
    ``count``) in each column, largest of the ``variances`` first.
    """

    count: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray


def whole_vectors(table: DataFrame, vector_col: str, scale: int = 1024, shift: int = 100_000) -> DataFrame:
    """``table`` with ``vector``: floor(``scale`` * component) + ``shift``, as long.

    Rows whose vector is null or holds a null or non-finite component are
    left out.  Other columns stay, but for an earlier ``vector``.
    """
    given = F.col(vector_col)
    bad = F.exists(given, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(given, lambda x: (F.floor(x.cast("double") * scale) + shift).cast("long"))
    return table.where(given.isNotNull() & ~bad).withColumn("vector", whole)


def _matrix(vectors: pa.ListArray, size: int) -> np.ndarray:
    lengths = np.diff(vectors.offsets.to_numpy())
    if (lengths != size).any():
        raise ValueError(f"all vectors must have {size} components")
    return vectors.flatten().to_numpy().reshape(-1, size)


def _record(task: int, sums: np.ndarray, found: Spectrum) -> pa.RecordBatch:
    row = {"task": task, "n": found.count, "sums": sums, "mean": found.mean, "values": found.values,
           "basis": found.basis.ravel()}
    kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()), *[pa.list_(pa.float64())] * 3)
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], list(row))


def _spectra(vectors: DataFrame, size: int) -> DataFrame:
    """One spectrum per partition of ``vectors``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        found, sums = Spectrum.empty(size), np.zeros(size, np.int64)
        for batch in batches:
            rows = _matrix(batch.column(0), size)
            sums += rows.sum(axis=0)
            for row in rows.astype(float):
                found.add(row)
        if found.count:
            yield _record(TaskContext.get().partitionId(), sums, found)

    return vectors.select("vector").mapInArrow(run, _SPECTRUM)


def _merged(key: tuple, table: pa.Table) -> pa.Table:
    """Merges the spectra of one group, the first of them with the others by turns."""
    found, sums = None, 0
    for row in table.sort_by("task").to_pylist():
        size = len(row["mean"])
        part = Spectrum(row["n"], np.array(row["mean"]), np.array(row["values"]),
                        np.array(row["basis"]).reshape(size, size))
        sums = sums + np.array(row["sums"], np.int64)
        if found is None:
            found = part
        else:
            found.merge(part)
    return pa.Table.from_batches([_record(key[0].as_py(), sums, found)])


def _projected_covariance(vectors: DataFrame, mean: np.ndarray, basis: np.ndarray, count: int) -> np.ndarray:
    """Covariance of the centred vectors' coordinates in ``basis``, summed over all partitions by Spark."""
    size = len(mean)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            own = (_matrix(batch.column(0), size) - mean) @ basis
            total += own.T @ own
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["at", "value"])

    parts = vectors.select("vector").mapInArrow(run, "at bigint, value double")
    cells = parts.groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    out = np.empty(size * size)
    out[cells["at"].to_numpy()] = cells["value"].to_numpy()
    return out.reshape(size, size) / count


def fit(vectors: DataFrame) -> Whitening | None:
    """Principal directions of the integer vectors in column ``vector``; None for an empty table.

    Every partition takes in its vectors one by one, by centred rank-one
    updates of an eigendecomposition.  The partitions' spectra are merged in
    groups by further updates until one is left.  Its basis is then refined:
    the exact covariance is projected on it in one more pass, and the small
    projected matrix is solved (Rayleigh-Ritz).  What reaches the driver is
    as large as one covariance matrix, however many rows there are.  All
    vectors must be of one length; ``vectors`` is read twice.
    """
    first = vectors.select(F.size("vector").alias("size")).first()
    if first is None:
        return None
    parts = reliable_checkpoint(_spectra(vectors, first["size"]))
    tasks = parts.rdd.getNumPartitions()
    while True:
        parts = parts.groupBy(F.floor(F.col("task") / _MERGED).alias("team")).applyInArrow(_merged, _SPECTRUM)
        tasks = math.ceil(tasks / _MERGED)
        if tasks == 1:
            break
        parts = reliable_checkpoint(parts)
    found = parts.first()
    size, count, sums = first["size"], found["n"], np.array(found["sums"], np.int64)
    basis = np.linalg.qr(np.array(found["basis"]).reshape(size, size))[0]
    variances, turn = np.linalg.eigh(_projected_covariance(vectors, sums / count, basis, count))
    return Whitening(count, sums, np.maximum(variances[::-1], 0), (basis @ turn)[:, ::-1])


def whiten(vectors: DataFrame, model: Whitening, components: int = 8) -> DataFrame:
    """``vectors`` with ``whitened`` and ``deviation`` in place of ``vector``.

    ``whitened`` holds the coordinates along the first ``components``
    directions, each divided by its standard deviation; null where there is
    no variance.  ``deviation`` is the exact sum over the dimensions of
    (count * x - sum of x) squared.
    """
    size, k = len(model.sums), min(components, len(model.sums))
    varied = model.variances[:k] > model.variances[0] * size * np.finfo(float).eps
    scaled = model.directions[:, :k] / np.where(varied, np.sqrt(model.variances[:k]), np.nan)
    count, sums, mean = model.count, model.sums, model.sums / model.count
    others = [c for c in vectors.columns if c not in ("vector", "whitened", "deviation")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(len(others)), size)
            found = ((rows - mean) @ scaled).ravel()
            off = count * rows - sums
            if float(np.abs(off).max(initial=0))**2 * size >= 2**63:
                off = off.astype(object)  # Python integers have no largest value
            squares = [int(s) for s in (off * off).sum(axis=1)]
            lists = pa.ListArray.from_arrays(np.arange(0, len(found) + 1, k, dtype=np.int32),
                                             pa.array(found, from_pandas=True))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], lists, pa.array(squares, pa.decimal128(38, 0))], [*others, "whitened", "deviation"])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in vectors.select(*others).schema)
    return vectors.select(*others, "vector").mapInArrow(run, f"{schema}whitened array<double>, deviation decimal(38,0)")


def identity_error(whitened: DataFrame, components: int) -> float | None:
    """Largest distance of an entry of the whitened vectors' covariance from the identity matrix."""
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    cells = whitened.agg(*(F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) for i, j in pairs)).first()
    return max((abs(c - (i == j)) for (i, j), c in zip(pairs, cells) if c is not None), default=None)
