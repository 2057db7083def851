"""Whitening of embedding vectors by shifted Cholesky QR.

The vectors stay on the executors. Each pass over them returns one Gram matrix, whose
size depends on the number of dimensions only. The first pass shifts its matrix so that
the Cholesky factor exists however close to singular the data are; the following passes
orthogonalise what is left. The product of the triangular factors is the R of a QR
decomposition of the centred vectors, and its singular values and vectors are the
principal components. Working on R instead of the covariance keeps small components accurate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise.llm.common import stored

PASSES = 3
# Components weaker than this share of the strongest one are rounding noise of constant directions.
LEAST_SHARE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """Principal components of a set of whole-number vectors, each distinct vector counted once."""

    count: int
    sums: np.ndarray  # per dimension, exact
    components: np.ndarray  # one unit column per component, strongest first
    variances: np.ndarray  # along each component
    total_variance: float
    identity_error: float  # largest absolute entry of the whitened vectors' covariance minus the identity


def to_grid(vector: str | Column, scale: int, offset: int) -> Column:
    """Entries as whole numbers `floor(scale * entry) + offset`; null where a vector lacks a finite entry."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    whole = F.transform(vector, lambda v: F.floor(v.cast("double") * scale) + offset)
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(finite & (F.size(vector) > 0), whole)


def _rows(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _centred(rows: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    return (count * rows - sums) / count


def _gram(vectors: DataFrame, prepare: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Gram matrix of all vectors as `prepare` turns them out. Each task sends on one matrix, and they are summed."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                rows = prepare(_rows(batch.column(0)))
                total = rows.T @ rows if total is None else total + rows.T @ rows
        if total is not None:
            yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "value": total.ravel()})

    cells = vectors.mapInArrow(partial, "place long, value double").groupBy("place").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(cells)]).reshape(int(len(cells) ** 0.5), -1)


def _factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """Upper Cholesky factor of a shifted Gram matrix; the shift grows until it outweighs rounding."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, np.finfo(float).eps * np.trace(gram))


def fit_whitening(vectors: DataFrame, column: str = "vector", components: int = 16) -> Whitening | None:
    """The strongest components of the distinct vectors in an array<long> column.

    Null vectors are left out, and so are those whose length is not the most frequent
    one. A direction in which all vectors agree gives no component, so equal vectors give
    none at all. Returns None when there is no vector.
    """
    vectors = vectors.select(F.col(column).alias("vector")).where("vector is not null")
    length = vectors.agg(F.mode(F.size("vector"), True)).first()[0]
    if length is None:
        return None
    distinct = stored(vectors.where(F.size("vector") == length).distinct(), "vectors")
    places = distinct.select(F.posexplode("vector").alias("place", "value")).groupBy("place") \
        .agg(F.sum("value").alias("total"), F.count("*").alias("count")).orderBy("place").collect()
    count, sums = places[0]["count"], np.array([place["total"] for place in places])

    factors: list[np.ndarray] = []

    def orthogonalised(rows: np.ndarray) -> np.ndarray:
        rows = _centred(rows, count, sums)
        for factor in factors:
            rows = np.linalg.solve(factor.T, rows.T).T
        return rows

    rounding = 11 * (count * length + length * (length + 1)) * np.finfo(float).eps / 2
    for _ in range(PASSES):
        gram = _gram(distinct, orthogonalised)
        if not gram.any():
            return Whitening(count, sums, np.zeros((length, 0)), np.zeros(0), 0.0, 0.0)
        factors.append(_factor(gram, 0.0 if factors else rounding * np.trace(gram)))
    triangle = factors[2] @ factors[1] @ factors[0]
    _, singular, directions = np.linalg.svd(triangle)
    kept = min(components, int(np.sum(singular > LEAST_SHARE * singular[0])))
    variances, axes = singular[:kept] ** 2 / count, directions[:kept].T
    covariance = _gram(distinct, lambda rows: _centred(rows, count, sums) @ (axes / np.sqrt(variances))) / count
    return Whitening(count, sums, axes, variances, float(np.sum(singular ** 2)) / count,
                     float(np.abs(covariance - np.eye(kept)).max()))


def whiten(vectors: DataFrame, model: Whitening | None, id_column: str = "vec_id",
           column: str = "vector") -> DataFrame:
    """Every vector's value along each component, scaled to unit variance.

    One row per vector and component: the id, `component` from 1, `whitened`, the
    component's share of the total variance (`explained`), and `deviation`, the exact
    squared distance of the vector from the mean, times the square of the model's count.
    Null vectors and those of another length than the model's give no row; repeated rows
    and null ids stay. Other columns are not read.
    """
    id_type = vectors.schema[id_column].dataType.simpleString()
    schema = f"id {id_type}, component int, whitened double, explained double, deviation decimal(38,0)"
    if model is None or not len(model.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    scaled = model.components / np.sqrt(model.variances)
    kept, shares = len(model.variances), model.variances / model.total_variance

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _rows(batch.column(1))
            apart = (model.count * rows - model.sums).astype(object)  # Python numbers: squares can exceed 64 bits
            deviation = pa.array((apart ** 2).sum(axis=1).tolist(), pa.decimal128(38, 0))
            each = np.repeat(np.arange(batch.num_rows), kept)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(each)),
                pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), batch.num_rows)),
                pa.array((_centred(rows, model.count, model.sums) @ scaled).ravel()),
                pa.array(np.tile(shares, batch.num_rows)), deviation.take(pa.array(each)),
            ], ["id", "component", "whitened", "explained", "deviation"])

    return vectors.select(F.col(id_column).alias("id"), F.col(column).alias("vector")) \
        .where(F.size("vector") == len(model.sums)).mapInArrow(project, schema)
