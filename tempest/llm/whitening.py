"""Whitening of embeddings by their principal components.

Spark sums the covariance of the distinct vectors. Its eigenvectors are found in
single precision, which is fast, and then corrected in extended precision: each
correction is a few matrix products and about doubles the number of right digits
(Ogita and Aishima's iteration). Where eigenvalues lie too close to be told apart,
the small problem of their common space is solved by itself.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempest.llm.tables import stored
from tempest.llm.vectors import scaled

SCALE = 256
COMPONENTS = 4
MOST_CORRECTIONS = 12
RESULT = "n long, deviation decimal(38,0), whitened array<double>"


def corrected(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix,
    from approximate ones."""
    a, x = matrix.astype(np.longdouble), vectors.astype(np.longdouble)
    size, unit = np.abs(a).sum(axis=1).max(), np.eye(len(a), dtype=np.longdouble)
    for _ in range(MOST_CORRECTIONS):
        skew = unit - x.T @ x
        turned = x.T @ (a @ x)
        values = np.diag(turned) / (1 - np.diag(skew))
        apart = values[None, :] - values[:, None]
        off = turned - np.diag(values)
        close = np.abs(apart) <= 2 * (np.sqrt((off ** 2).sum()) + size * np.sqrt((skew ** 2).sum()))
        change = np.where(close, skew / 2, (turned + values[None, :] * skew) / np.where(close, 1, apart))
        x = x + x @ change
        order = np.argsort(-values, kind="stable")
        x, values = x[:, order], values[order]
        close = close[np.ix_(order, order)]
        # runs of eigenvalues that are not told apart yet
        starts = np.flatnonzero(np.r_[True, ~np.diag(close, 1)])
        for start, end in zip(starts, np.r_[starts[1:], len(a)]):
            if end - start > 1:
                part = x[:, start:end]
                middle = values[start:end].mean()
                inner = part.T @ (a @ part - middle * part)
                x[:, start:end] = part @ np.linalg.eigh(inner.astype(np.float64))[1][:, ::-1]
        if np.abs(change).max() < 1e-17:
            break
    x = x / np.sqrt((x ** 2).sum(axis=0))
    x = x @ (3 * unit - x.T @ x) / 2  # vectors of close eigenvalues can still lean towards each other
    values = (x * (a @ x)).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return values[order].astype(np.float64), x[:, order].astype(np.float64)


def eigenvectors(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and eigenvectors to double precision. The largest entry
    of each eigenvector is positive."""
    largest = np.abs(covariance).max() or 1.0
    values, x = corrected(covariance / largest, np.linalg.eigh((covariance / largest).astype(np.float32))[1])
    return values * largest, x * np.sign(x[np.abs(x).argmax(axis=0), np.arange(len(x))])


def distinct_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Every scaled vector once, as ``x``, the bytes of its components, with its ``length``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, matrix in scaled(batch, "vector", scale):
                yield pa.RecordBatch.from_pydict({"x": [row.tobytes() for row in matrix],
                                                  "length": np.full(len(matrix), matrix.shape[1], np.int32)})

    return vectors.select("vector").mapInArrow(pack, "x binary, length int").distinct()


def summed(fit: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all batches of ``fit`` of the square matrix that ``measure`` makes of
    each. Only one sum for each entry reaches the driver."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for rows in batches:
            if len(rows):
                total = total + measure(np.frombuffer(b"".join(rows.x), np.int64).reshape(len(rows), -1))
        if np.ndim(total):
            i, j = np.indices(total.shape).reshape(2, -1)
            yield pd.DataFrame({"i": i, "j": j, "value": total.ravel()})

    entries = fit.select("x").mapInPandas(run, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros((entries.i.max() + 1, entries.j.max() + 1))
    out[entries.i, entries.j] = entries.value
    return out


class Whitening(NamedTuple):
    """What was learnt from ``n`` distinct vectors with component sums ``sums``."""

    n: int
    sums: list[int]
    eigenvalues: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float


def centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``x - sums / n`` without first rounding the mean to a double."""
    whole = np.array([s // n for s in sums], np.int64)
    return (x - whole) - np.array([s % n / n for s in sums])


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> Whitening | None:
    """Learns the whitening of column ``vector`` from its distinct scaled vectors.
    Of vectors of different lengths, the most frequent length counts (of equally
    frequent ones, the greatest). ``None`` if no vector is usable."""
    fit = stored(distinct_vectors(vectors, scale), "distinct-vectors")
    lengths = fit.groupBy("length").count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        return None
    length, n = lengths
    fit = fit.where(F.col("length") == length)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                x = np.frombuffer(b"".join(rows.x), np.int64).reshape(len(rows), -1)
                yield pd.DataFrame({"i": np.arange(length), "value": x.sum(axis=0)})

    sums = fit.select("x").mapInPandas(add, "i int, value long").groupBy("i").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).orderBy("i").collect()
    sums = [int(r.value) for r in sums]

    def products(x: np.ndarray) -> np.ndarray:
        c = centred(x, n, sums)
        return c.T @ c

    covariance = summed(fit, products) / n
    values, axes = eigenvectors(covariance)
    # directions without variance, but for rounding, cannot be scaled to one
    used = int((values[:components] > max(values[0], 0) * length * np.finfo(float).eps).sum())
    axes, kept = axes[:, :used], values[:used]
    if not used:
        return Whitening(n, sums, kept, axes, kept, 0.0)

    def white_products(x: np.ndarray) -> np.ndarray:
        """Products of the whitened values and, in the last row and column, their sums."""
        w = np.c_[centred(x, n, sums) @ axes / np.sqrt(kept), np.ones(len(x))]
        return w.T @ w

    check = summed(fit, white_products) / n
    means = check[-1, :-1]
    error = np.abs(check[:-1, :-1] - np.outer(means, means) - np.eye(used)).max()
    return Whitening(n, sums, kept, axes, kept / np.trace(covariance), float(error))


def squared_deviation(x: np.ndarray, n: int, sums: list[int]) -> list[Decimal]:
    """Sum of ``(n * x - sums)`` squared for each row, exactly."""
    most = max(int(np.abs(x).max(initial=0)) * n + max(map(abs, sums)), 1)
    kind = np.int64 if most * most * x.shape[1] < 1 << 63 else object
    away = x.astype(kind) * n - np.array(sums, kind)
    return [Decimal(int(v)) for v in (away * away).sum(axis=1)]


def whitened(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """The usable rows of ``vectors`` (``id``, ``vector``) once for each of the first
    ``components`` principal components.

    ``component`` counts from 1 by falling variance. ``whitened`` is the centred
    vector's coordinate, scaled to variance one. ``n`` is the number of distinct
    vectors that the whitening was learnt from and ``deviation`` the exact squared
    distance of ``n`` times the vector from their sum. ``explained`` is the
    component's share of all variance; ``identity_error`` tells how far the covariance
    of the whitened values is from the identity.

    Components of vectors count as ``floor(scale * component)``. Left out are null and
    empty vectors, those with null or non-finite components and those of another
    length than most. Components without variance are left out too, so there are no
    rows if all vectors are equal. Repeated rows stay and do not change the fit.
    """
    kind = vectors.schema["id"].dataType.simpleString()
    schema = f"id {kind}, {RESULT}"
    fit = fit_whitening(vectors, components, scale)
    if fit is None or not len(fit.eigenvalues):
        found, used = vectors.sparkSession.createDataFrame([], schema), 0
    else:
        used = len(fit.eigenvalues)

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, x in scaled(batch, "vector", scale):
                    if x.shape[1] == len(fit.sums):
                        values = centred(x, fit.n, fit.sums) @ fit.axes / np.sqrt(fit.eigenvalues)
                        yield pa.RecordBatch.from_arrays(
                            [batch.column("id").take(pa.array(rows)), pa.array(np.full(len(rows), fit.n)),
                             pa.array(squared_deviation(x, fit.n, fit.sums), pa.decimal128(38, 0)),
                             pa.array(list(values), pa.list_(pa.float64()))], ["id", "n", "deviation", "whitened"])

        found = vectors.select("id", "vector").mapInArrow(project, schema)
    explained = F.array(*[F.lit(float(v)) for v in (fit.explained if used else [math.nan])])
    return (found.select("id", F.posexplode("whitened").alias("at", "whitened"), "n", "deviation")
            .select("id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened",
                    F.get(explained, F.col("at")).alias("explained"), F.lit(fit.identity_error if used else 0.0).alias("identity_error")))
