"""Whitening of embedding vectors by shifted Cholesky QR.

The centred vectors are factored into orthonormal columns and a small triangle R,
without being rewritten: each pass solves the triangles found so far against every
row, adds up the Gram matrix of the outcome over all tasks, and takes its Cholesky
factor as the next triangle. The first pass is shifted, so that it can't fail where
columns nearly depend on each other; two more passes restore full precision. The
singular values of R are those of the vectors, its right singular vectors their
principal components.

Vectors are of whole numbers, whose sums and distances are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicload.sources.publish import written

PASSES = 3
EPS = np.finfo("float64").eps


def _rows(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones are filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(vectors), width), "int64")
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``n`` times each vector less the sums, exactly: Python's integers where squares could pass 64 bits."""
    most = max(int(np.abs(x).max(initial=0)) * n, *map(abs, sums))
    if 4 * most * most * len(sums) >= 1 << 63:
        x = x.astype(object)
    return x * n - np.array(sums, x.dtype)


def _centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    return _deviations(x, n, sums).astype("float64") / n


def _total(vectors: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of a square matrix that ``part`` makes from some of them.

    Each task adds up its own. The rows of these matrices are then summed apart from
    each other, so that one matrix alone reaches the driver.
    """
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sum(part(_rows(batch.column("v"), width)) for batch in batches if batch.num_rows)
        if not np.isscalar(own):
            yield pa.record_batch({"row": pa.array(range(len(own)), "int32"), "cells": pa.array(list(own), pa.list_(pa.float64()))})

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": rows["row"].iloc[:1], "cells": [np.sum(np.stack(rows["cells"]), axis=0)]})

    schema = "row int, cells array<double>"
    found = vectors.select("v").mapInArrow(add, schema).groupBy("row").applyInPandas(join, schema).collect()
    return np.array([r["cells"] for r in sorted(found)])


def _triangle(gram: np.ndarray, shifted: bool) -> np.ndarray:
    """Upper Cholesky factor. The diagonal is shifted as asked, or as far as dependent columns make it necessary."""
    least = 10 * len(gram) * EPS * max(np.trace(gram), np.finfo("float64").tiny)
    shift = least if shifted else 0.0
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(least, 10 * shift)


@dataclass
class Whitening:
    """What a fit finds in ``n`` vectors: their sums, and components (columns) by falling variance."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def whitened(self, x: np.ndarray) -> np.ndarray:
        """Coordinates along the components, of unit variance; NaN along those without variance."""
        return _centred(x, self.n, self.sums) @ self.components / np.where(self.variances > 0, np.sqrt(self.variances), np.nan)


def fit_whitening(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """Principal components of the column ``v`` (array<long>), each row counted; None without vectors.

    Components are unit vectors. Where columns depend on each other, those beyond
    the rank have variance 0. Variances divide by the number of vectors.
    """
    about = vectors.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("width")).first()
    n, width = about["n"], about["width"] or 0
    if not width:
        return None
    value = F.col("value").cast("decimal(38,0)")
    summed = vectors.select(F.posexplode("v").alias("at", "value")).groupBy("at").agg(F.sum(value).alias("sum")).collect()
    sums = [int(r["sum"]) for r in sorted(summed)]  # one row per dimension

    triangles: list[np.ndarray] = []

    def gram(x: np.ndarray) -> np.ndarray:
        q = _centred(x, n, sums).T
        for r in triangles:
            q = np.linalg.solve(r.T, q)
        return q @ q.T

    for step in range(PASSES):
        triangles.append(_triangle(_total(vectors, width, gram), shifted=step == 0))
    whole = triangles[0]
    for r in triangles[1:]:
        whole = r @ whole
    _, singular, right = np.linalg.svd(whole)
    variances = np.where(singular > 10 * width * EPS * singular[0], singular, 0) ** 2 / n
    variances = np.where(variances > EPS * EPS, variances, 0)  # vectors that are all equal
    k = min(components, width)
    return Whitening(n, sums, right[:k].T, variances[:k], variances[:k] / (variances.sum() or 1))


def whiten_vectors(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Vectors (vec_id, ``v``: whole numbers) whitened by what a fit over the distinct ones finds.

    Returns per row and component, from 1: vec_id, component, n (distinct vectors),
    deviation (squared distance from the sums, of n times the vector), whitened,
    explained (share of all variance) and identity_error (how far the covariance of
    the whitened distinct vectors is from the identity, at most). Repeated rows are
    each returned. whitened is NULL along a component without variance, deviation
    where 64 bits can't hold it. NULL and empty vectors are left out.
    """
    vectors = vectors.select("vec_id", "v").where("size(v) > 0")
    distinct = written(vectors.select("v").distinct(), "whitening")
    fit = fit_whitening(distinct, components)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
    if fit is None:
        return vectors.sparkSession.createDataFrame([], schema)
    width, k, some = len(fit.sums), len(fit.variances), fit.variances > 0

    def covariance(x: np.ndarray) -> np.ndarray:
        w = fit.whitened(x)[:, some]
        return w.T @ w / fit.n

    error = float(np.abs(_total(distinct, width, covariance) - np.eye(some.sum())).max()) if some.any() else 0.0

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _rows(batch.column("v"), width)
            squares = (_deviations(x, fit.n, fit.sums) ** 2).sum(axis=1).tolist()
            far = pa.array([d if d < 1 << 63 else None for d in squares], "int64")
            each = pa.array(np.repeat(np.arange(len(x)), k))
            yield pa.record_batch({
                "vec_id": batch.column("vec_id").take(each), "component": pa.array(np.tile(np.arange(1, k + 1, dtype="int32"), len(x))),
                "n": pa.array(np.full(len(x) * k, fit.n)), "deviation": far.take(each),
                "whitened": pa.array(fit.whitened(x).ravel(), from_pandas=True),
                "explained": pa.array(np.tile(fit.explained, len(x))), "identity_error": pa.array(np.full(len(x) * k, error))})

    return vectors.mapInArrow(apply, schema)
