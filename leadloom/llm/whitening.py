"""Whitening: embeddings turned onto their principal components, each with variance one.

The eigenvectors of the covariance are found in three steps. Every partition
keeps an eigendecomposition and adds its centred vectors one at a time, as
rank-one updates: the new eigenvalues are the roots of a secular equation
(after Bunch, Nielsen and Sorensen, "Rank-one modification of the symmetric
eigenproblem", 1978, and Gu and Eisenstat, 1994), and parts of the spectrum
that an update does not touch are deflated. The spectra of partitions are then
combined by further rank-one updates. A last pass over all vectors takes their
covariance in that basis and solves it (Rayleigh-Ritz), which removes what
rounding had gathered.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.llm.vectors import matrix

COMPONENTS = 32
# Spectra that one task combines.
FAN_IN = 16
_EPS = np.finfo(float).eps
_MAX_STEPS = 60
_SPECTRUM = "part bigint, eigenvalues array<double>, basis array<double>"
_SUMS = "at int, total double"


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(weights / (poles - root))``, one above each pole, and ``poles[i] - roots[j]``.

    ``poles`` ascend without repeats and ``weights`` are positive. All roots
    move together: each step replaces the terms below and above a root by one
    pole each, and bisects where that would leave the root's interval.
    """
    k = len(poles)
    ends = np.append(poles[1:], poles[-1] + weights.sum())
    gaps = ends - poles
    # Distances are kept from the nearer pole, so that close ones lose no digits.
    middle = 1 + (weights[:, None] / (poles[:, None] - (poles + gaps / 2))).sum(axis=0)
    right = (middle < 0) & (np.arange(k) < k - 1)
    delta = poles[:, None] - np.where(right, ends, poles)
    half = np.append(gaps[:-1] / 2, gaps[-1])
    low, high = np.where(right, -half, 0), np.where(right, 0, half)
    t = (low + high) / 2
    below = np.triu(np.ones((k, k)))
    left_pole, right_pole = np.diag(delta), np.append(np.diag(delta, -1), np.inf)
    for _ in range(_MAX_STEPS):
        inverse = 1 / (delta - t)
        squares = inverse * inverse
        value, slope, under = 1 + weights @ inverse, weights @ squares, weights @ (squares * below)
        found = np.abs(value) <= 8 * _EPS * (1 + weights @ np.abs(inverse)) + 4 * _EPS * np.abs(t) * slope
        if found.all():
            break
        low, high = np.where(value < 0, t, low), np.where(value < 0, high, t)
        from_left, from_right = left_pole - t, np.where(np.isinf(right_pole), 1, right_pole - t)
        over = slope - under
        q, s = under * from_left**2, over * from_right**2
        c = value - under * from_left - over * from_right
        last = np.where(np.isinf(right_pole), 0, right_pole)
        b, e = c * (left_pole + last) + q + s, c * left_pole * last + q * last + s * left_pole
        root = np.sqrt(np.maximum(b * b - 4 * c * e, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            moved = np.where(b > 0, 2 * e / (b + root), (b - root) / (2 * c))
            moved[-1] = left_pole[-1] + q[-1] / c[-1]
        inside = (moved > low) & (moved < high)
        before, t = t, np.where(found, t, np.where(inside, moved, (low + high) / 2))
        # Steps shrink quadratically: after one this small, the next would be lost in rounding.
        if np.all(np.abs(t - before) <= 1e-8 * np.abs(t)):
            break
    return np.where(right, ends, poles) + t, delta - t


def add_vector(values: np.ndarray, basis: np.ndarray, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors (columns) of ``basis diag(values) basis' + vector vector'``."""
    z = vector @ basis
    size = np.linalg.norm(z)
    small = 8 * _EPS * max(abs(values[-1]), size * size)
    if size * size <= small:
        return values, basis
    close = np.diff(values) <= small
    if close.any():
        # Among equal eigenvalues any basis will do: turn it so that only one of its vectors is touched.
        basis = basis.copy()
        edges = np.flatnonzero(np.diff(np.concatenate(([0], close, [0]))))
        for first, last in edges.reshape(-1, 2):
            run = slice(first, last + 1)
            length = np.linalg.norm(z[run])
            if length > 0:
                mirror = z[run].copy()
                mirror[-1] += np.copysign(length, mirror[-1])
                turned = basis[:, run] @ mirror
                basis[:, run] -= np.outer(turned, mirror) * (2 / (mirror @ mirror))
                z[run] = np.append(np.zeros(last - first), -np.copysign(length, z[last]))
    touched = np.abs(z) * size > small
    poles, weights = values[touched], z[touched] ** 2
    roots, distances = secular_roots(poles, weights)
    # Weights for which these roots are exact, so that the eigenvectors stay orthogonal.
    gaps = poles[:, None] - poles
    np.fill_diagonal(gaps, 1)
    exact = np.sqrt(np.abs(np.prod(distances / gaps, axis=1)))
    turn = np.copysign(exact, z[touched])[:, None] / distances
    turn /= np.linalg.norm(turn, axis=0)
    basis, values = basis.copy(), values.copy()
    basis[:, touched], values[touched] = basis[:, touched] @ turn, roots
    order = np.argsort(values, kind="stable")
    return values[order], basis[:, order]


def _centred(x: pa.Array, sums: np.ndarray, n: int) -> np.ndarray:
    """``x - sums / n``, with the difference taken in whole numbers."""
    return (n * matrix(x, len(sums)) - sums) / n


def _deviation(x: np.ndarray, sums: np.ndarray, n: int) -> list[int | None]:
    """Sum of ``(n * x - sums) ** 2`` per row, exact; null where it does not fit 64 bits."""
    off = n * x - sums
    if float(np.abs(off).max(initial=0)) ** 2 * max(len(sums), 1) < 2**63:
        return (off * off).sum(axis=1).tolist()
    exact = [sum(int(c) ** 2 for c in row) for row in off]
    return [v if v < 2**63 else None for v in exact]


def _spectra(vectors: DataFrame, sums: np.ndarray, n: int) -> DataFrame:
    """An eigendecomposition of each partition's centred scatter."""
    width = len(sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, basis = np.zeros(width), np.eye(width)
        for batch in batches:
            for vector in _centred(batch.column("x"), sums, n):
                values, basis = add_vector(values, basis, vector)
        yield pa.RecordBatch.from_pylist([{"eigenvalues": values.tolist(), "basis": basis.ravel().tolist()}])

    found = vectors.select("x").mapInArrow(run, "eigenvalues array<double>, basis array<double>")
    return found.select(F.spark_partition_id().cast("bigint").alias("part"), "eigenvalues", "basis")


def _combined(spectra: pd.DataFrame) -> pd.DataFrame:
    """One spectrum for several: each further eigenvector is added with its weight."""
    values = basis = None
    for row in spectra.sort_values("part").itertuples():
        others, vectors = np.array(row.eigenvalues), np.array(row.basis).reshape(len(row.eigenvalues), -1)
        if values is None:
            values, basis = others, vectors
            continue
        for weight, vector in zip(others, vectors.T, strict=True):
            if weight > 0:
                values, basis = add_vector(values, basis, np.sqrt(weight) * vector)
    return pd.DataFrame({"part": [spectra["part"].min() // FAN_IN], "eigenvalues": [values], "basis": [basis.ravel()]})


def _second_moments(vectors: DataFrame, turned: Callable[[pa.Array], np.ndarray], width: int) -> np.ndarray:
    """Sum over all vectors of the outer product of ``turned(x)`` with itself; tasks send one matrix each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = turned(batch.column("x"))
            total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"at": pa.array(range(width * width), pa.int32()), "total": total.ravel()})

    parts = vectors.select("x").mapInArrow(run, _SUMS).groupBy("at").agg(F.sum("total").alias("total"))
    return np.array([r["total"] for r in parts.orderBy("at").collect()]).reshape(width, width)


def principal_components(vectors: DataFrame, sums: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending) and unit eigenvectors (columns) of the covariance of ``x``."""
    parts = vectors.rdd.getNumPartitions()
    spectra = _spectra(vectors, sums, n)
    while parts > 1:
        spectra = spectra.groupBy(F.expr(f"part div {FAN_IN}")).applyInPandas(_combined, _SPECTRUM)
        parts = -(-parts // FAN_IN)
    found = spectra.first()
    basis = np.linalg.qr(np.array(found["basis"]).reshape(len(sums), -1))[0]
    inside = _second_moments(vectors, lambda x: _centred(x, sums, n) @ basis, len(sums)) / n
    values, turn = np.linalg.eigh(inside)
    return np.maximum(values[::-1], 0), (basis @ turn)[:, ::-1]


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """A row for each vector and component: ``(vec_id, component, n, deviation, whitened, explained, identity_error)``.

    ``vectors`` has ``vec_id`` and ``x``, an array of whole numbers; shorter
    arrays end in zeros. Components are numbered from 1 by falling variance.
    ``whitened`` is the centred vector's share of the component over its
    standard deviation, ``explained`` the component's share of all variance,
    and ``identity_error`` how far the covariance of all whitened values is
    from the identity at most. ``deviation`` is the sum of ``(n * x - sum)^2``
    over the dimensions, exact (null beyond 64 bits). Components without
    variance have a null ``whitened``. Repeated rows count each time; an empty
    table gives no rows.
    """
    totals = vectors.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("total"))
    sums = np.array([r["total"] for r in totals.orderBy("at").collect()], np.int64)
    n = vectors.count()
    schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if not len(sums):
        return vectors.sparkSession.createDataFrame([], schema)
    values, basis = principal_components(vectors, sums, n)
    trace, values, basis = values.sum(), values[:components], basis[:, :components]
    varied = values > len(sums) * _EPS * trace
    scaled = basis[:, varied] / np.sqrt(values[varied])
    error = 0.0
    if varied.any():
        covariance = _second_moments(vectors, lambda x: _centred(x, sums, n) @ scaled, int(varied.sum())) / n
        error = float(np.abs(covariance - np.eye(len(covariance))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), len(sums))
            rows = len(x)
            whitened = np.full((rows, len(values)), np.nan)
            whitened[:, varied] = (n * x - sums) / n @ scaled
            yield pa.RecordBatch.from_pydict(
                {
                    "vec_id": batch.column("vec_id").take(pa.array(np.repeat(np.arange(rows), len(values)))),
                    "component": pa.array(np.tile(np.arange(1, len(values) + 1), rows), pa.int32()),
                    "n": pa.array(np.full(whitened.size, n), pa.int64()),
                    "deviation": pa.array(_deviation(x, sums, n), pa.int64()).take(pa.array(np.repeat(np.arange(rows), len(values)))),
                    "whitened": pa.array(whitened.ravel(), pa.float64(), from_pandas=True),
                    "explained": pa.array(np.tile(values / trace if trace else values, rows), pa.float64()),
                    "identity_error": pa.array(np.full(whitened.size, error), pa.float64()),
                }
            )

    return vectors.select(F.col("vec_id").cast("bigint"), "x").mapInArrow(project, schema)
