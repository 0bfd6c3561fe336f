"""Whitening vectors: coordinates along their main components, each with variance 1.

The components come from a QR factorisation of the centred rows by shifted CholeskyQR.
Each pass adds up the Gram matrix of the rows over all tasks, factors it (G = R'R) and
from then on solves every row against R, which brings the rows closer to orthogonal. The
product of the R factors has the same singular values and right vectors as the rows, but
is only as large as one vector is long. Squaring the rows once, as a plain covariance
matrix does, would lose half of the digits; the later passes bring them back.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

# Passes after the first; fewer where the rows are orthogonal sooner.
MORE_PASSES = 5
# Components whose deviation is this small beside the largest have no variance of their own.
NO_VARIANCE = 1e-12


@dataclass
class Whitening:
    """What a fit found: ``(vector - sums / n) @ projection`` are the whitened coordinates."""

    n: int
    sums: list[int] | list[float]  # per dimension, over all vectors; exact for whole numbers
    projection: np.ndarray  # a column per component, the one with most variance first
    explained: np.ndarray  # each component's share of the total variance
    identity_error: float  # largest difference of the result's covariance from the identity

    def centred(self, rows: np.ndarray) -> np.ndarray:
        return rows - np.array([s / self.n for s in self.sums])

    def transform(self, df: DataFrame, vector: str, out: str) -> DataFrame:
        """``df`` with the whitened coordinates as array ``out``; NULL vectors stay NULL.

        Coordinates along a component without variance are NULL.
        """

        @F.pandas_udf("array<double>")
        def project(vectors):
            known = vectors[vectors.notna()]
            if len(known):
                rows = self.centred(np.stack(known.to_list()).astype(float)) @ self.projection
                known = known.copy()
                known[:] = list(rows)
            return known.reindex(vectors.index)

        return df.withColumn(out, project(vector))


def usable_vectors(df: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector is neither NULL nor empty and holds finite numbers only.

    Vectors of another length than most (ties: the longest) cannot be compared and go too.
    """
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    good = df.where(F.coalesce(finite, F.lit(False)) & (F.size(vector) > 0))
    sizes = good.groupBy(F.size(vector).alias("size")).count()
    usual = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return good.where(F.size(vector) == (usual["size"] if usual else 0))


def _added_up(
    df: DataFrame, vector: str, work: Callable[[np.ndarray], np.ndarray], kind: str = "double"
) -> np.ndarray | None:
    """The sum over all tasks of ``work(rows)``, a matrix; None without rows.

    Each task adds up its own batches. Its matrix goes on row by row, and the rows of all
    tasks are added in Spark, so that the driver gets one matrix however many tasks there are.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in filter(len, batches):
            flat = batch.column(0).flatten().to_numpy(zero_copy_only=False)
            matrix = work(flat.reshape(batch.num_rows, -1))
            total = matrix if total is None else total + matrix
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(list(total))], ["i", "v"])

    rows = df.select(vector).mapInArrow(partial, f"i long, v array<{kind}>")
    entries = rows.select("i", F.posexplode("v").alias("j", "v")).groupBy("i", "j").agg(F.sum("v").alias("v"))
    matrix = entries.groupBy("i").agg(F.sort_array(F.collect_list(F.struct("j", "v"))).alias("v"))
    collected = matrix.select("i", "v.v").orderBy("i").collect()
    return np.array([r.v for r in collected]) if collected else None


def _column_sums(rows: np.ndarray) -> np.ndarray:
    """Sums per dimension and the number of rows, in whole numbers where the vectors are whole."""
    kind = np.int64 if rows.dtype.kind == "i" else np.float64
    return np.append(rows.sum(axis=0, dtype=kind), kind(len(rows)))[None]


def _upper_factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """R with R'R = ``gram``, with as small a shift of the diagonal as keeps it positive."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(shift * 10, len(gram) * np.finfo(float).eps * np.trace(gram))


def fit_whitening(df: DataFrame, vector: str, components: int | None = None) -> Whitening | None:
    """Fits a whitening to all vectors of ``df``, which :func:`usable_vectors` has sifted.

    Reads the vectors once for their mean, once for each pass (three as a rule) and once to
    measure the result. Only sums and matrices as wide as a vector reach the driver. Equal
    vectors count as often as they come. None for a table without rows.
    """
    whole = isinstance(df.schema[vector].dataType.elementType, IntegralType)
    totals = _added_up(df, vector, _column_sums, "bigint" if whole else "double")
    if totals is None:
        return None
    *sums, n = totals[0].tolist()
    n = int(n)
    mean = np.array([s / n for s in sums])

    def gram(matrix: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        def work(rows: np.ndarray) -> np.ndarray:
            solved = (rows - mean) @ matrix
            return solved.T @ solved

        return work

    size = len(sums)
    first = _added_up(df, vector, gram(np.eye(size)))
    variance = np.trace(first)
    if variance == 0:
        nothing = np.full((size, min(size, components or size)), np.nan)
        return Whitening(n, sums, nothing, np.zeros(nothing.shape[1]), math.nan)
    # The shift that keeps the first factor positive in spite of rounding.
    shift = 11 * (n * size + size * (size + 1)) * np.finfo(float).eps / 2 * variance
    r = _upper_factor(first, min(shift, 1e-6 * variance))
    for _ in range(MORE_PASSES):
        product = _added_up(df, vector, gram(np.linalg.inv(r)))
        r = _upper_factor(product, 0.0) @ r
        if np.abs(product - np.eye(size)).max() < 1e-12:
            break
    _, singular, right = np.linalg.svd(r)
    keep = min(size, components or size)
    singular, right = singular[:keep], right[:keep]
    has_variance = singular > NO_VARIANCE * singular[0]
    scale = np.where(has_variance, math.sqrt(n) / np.where(has_variance, singular, 1), np.nan)
    projection = right.T * scale
    fit = Whitening(n, sums, projection, singular**2 / variance, math.nan)
    known = projection[:, has_variance]
    covariance = _added_up(df, vector, gram(known)) / n
    fit.identity_error = float(np.abs(covariance - np.eye(known.shape[1])).max())
    return fit
