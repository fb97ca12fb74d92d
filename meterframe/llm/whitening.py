"""Whitening of vectors: projections on the main components, each scaled to unit variance.

Components are weighed over the distinct vectors, counted in whole steps, so that their number
and sums are exact. The scatter around the mean is summed by Spark. Its pivoted Cholesky factor,
turned by one-sided Jacobi rotations until its columns are orthogonal, gives the eigenvalues
as squared column lengths and the components as columns of unit length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterframe.llm.vectors import usual_length
from meterframe.plans.catalog import read_table
from meterframe.session import checkpoint_root

# Steps that a component's unit is counted in.
STEPS = 256
WHITENED = (
    "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
    "identity_error double"
)
# Components beyond this many steps either way can't be summed exactly.
MOST_STEPS = 1 << 31
# Rounds of rotations over all pairs of columns; some ten are enough.
MOST_SWEEPS = 60


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``F`` with ``F @ F.T == matrix``, a positive semi-definite matrix, largest pivot first.

    With rows in the order of the pivots ``F`` is lower triangular. It has as many columns as
    the matrix has rank.
    """
    left = np.diag(matrix).copy()
    factor = np.zeros_like(matrix)
    least = left.max(initial=0) * len(matrix) * np.finfo(float).eps
    for rank in range(len(matrix)):
        pivot = int(left.argmax())
        if left[pivot] <= least:
            return factor[:, :rank]
        column = matrix[:, pivot] - factor[:, :rank] @ factor[pivot, :rank]
        column[left == 0] = 0  # rows that were pivots before
        factor[:, rank] = column / np.sqrt(left[pivot])
        left = np.maximum(left - factor[:, rank] ** 2, 0)
        left[pivot] = 0
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """The factor with its columns rotated, two by two, until all are orthogonal.

    Pairs are taken as in a round-robin tournament, so half the columns turn at once.
    """
    columns = factor.T.copy()
    count = len(columns)
    players = np.arange(count + count % 2)  # an odd one out sits a round out
    for _ in range(MOST_SWEEPS if count > 1 else 0):
        largest = 0.0
        for _ in range(len(players) - 1):
            a, b = players[: len(players) // 2], players[len(players) // 2 :][::-1]
            met = (a < count) & (b < count)
            a, b = a[met], b[met]
            x, y = columns[a], columns[b]
            xx, yy, xy = (x * x).sum(axis=1), (y * y).sum(axis=1), (x * y).sum(axis=1)
            lengths = np.sqrt(xx * yy)
            skew = np.divide(np.abs(xy), lengths, out=np.zeros_like(xy), where=lengths > 0)
            largest = max(largest, skew.max())
            turn = np.where(xx < yy, -xy, xy)
            angle = 0.5 * np.arctan2(2 * turn, np.abs(xx - yy)) * (skew > 0)
            cos, sin = np.cos(angle)[:, None], np.sin(angle)[:, None]
            columns[a], columns[b] = cos * x + sin * y, cos * y - sin * x
            players = np.concatenate([players[:1], np.roll(players[1:], 1)])
        if largest < 1e-15 * max(count, 8):
            break
    return columns.T


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors as columns; none for directions without variance."""
    turned = orthogonal_columns(pivoted_cholesky(covariance))
    lengths = np.sqrt((turned**2).sum(axis=0))
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] > 0]
    return lengths[order] ** 2, turned[:, order] / lengths[order]


@dataclass
class Whitening:
    """What whitening needs to know of the distinct vectors."""

    count: int
    sums: list[int]
    farthest: int
    eigenvalues: np.ndarray
    components: np.ndarray
    explained: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([total / self.count for total in self.sums])

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ self.components / np.sqrt(self.eigenvalues)

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """``sum((n * x - S) ** 2)`` of every row, exactly; None beyond 38 digits."""
        count, sums = self.count, self.sums
        fits = len(sums) * self.farthest**2 * count < 1 << 62
        exact = vectors.astype(np.int64 if fits else object)
        squares = (exact * exact).sum(axis=1).tolist()
        products = (exact @ np.array(sums, dtype=exact.dtype)).tolist()
        own = sum(total * total for total in sums)
        found = (count * count * a - 2 * count * b + own for a, b in zip(squares, products))
        return [value if value < 10**38 else None for value in found]


def to_rows(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def stepped_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(vec_id, x)`` of every sound vector, ``x`` being its components in whole steps, rounded down."""
    scaled = F.transform(vector_col, lambda c: c.cast("double") * STEPS)
    steps = F.when(F.forall(scaled, lambda s: F.abs(s) < MOST_STEPS), F.transform(scaled, lambda s: F.floor(s)))
    rows = table.select(F.col(id_col).cast("long").alias("vec_id"), steps.alias("x")).where("x IS NOT NULL")
    return rows.where(F.size("x") == usual_length(rows, "x"))


def scatter(vectors: DataFrame, centred, size: int) -> np.ndarray:
    """The sum of ``y y'`` over all rows ``x``, where ``centred`` turns rows ``x`` into rows ``y`` of ``size``.

    Each task sums its own rows; Spark adds up the tasks' matrices row by row.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = centred(to_rows(batch.column(0))) if batch.num_rows else np.zeros((0, size))
            total += rows.T @ rows
        yield matrix_rows(np.arange(size), total)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, met = np.zeros((size, size)), np.zeros(size, dtype=bool)
        for batch in batches:
            if batch.num_rows:
                np.add.at(total, batch.column(0).to_numpy(), to_rows(batch.column(1)))
                met[batch.column(0).to_numpy()] = True
        yield matrix_rows(np.flatnonzero(met), total[met])

    schema = "number int, line array<double>"
    summed = vectors.select("x").mapInArrow(partial, schema).repartition("number").mapInArrow(add, schema)
    result = np.zeros((size, size))
    for row in summed.collect():
        result[row.number] = row.line
    return result


def matrix_rows(numbers: np.ndarray, lines: np.ndarray) -> pa.RecordBatch:
    ends = np.arange(len(lines) + 1, dtype=np.int32) * lines.shape[1]
    column = pa.ListArray.from_arrays(ends, pa.array(lines.ravel()))
    return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), column], names=["number", "line"])


def fit_whitening(distinct: DataFrame, components: int) -> Whitening | None:
    """The main components of distinct vectors ``x``; None if they don't vary."""
    totals = (
        distinct.select(F.posexplode("x"))
        .groupBy("pos")
        .agg(
            F.count("*").alias("count"),
            F.sum(F.col("col").cast("decimal(28,0)")).alias("total"),
            F.max(F.abs("col")).alias("farthest"),
        )
        .orderBy("pos")
        .collect()
    )
    if not totals:
        return None
    count, sums = totals[0]["count"], [int(row.total) for row in totals]
    mean = np.array([total / count for total in sums])
    covariance = scatter(distinct, lambda x: x - mean, len(sums)) / count
    values, vectors = principal_components(covariance)
    if not len(values):
        return None
    explained = values / np.trace(covariance)
    farthest = max(row.farthest for row in totals)
    return Whitening(count, sums, farthest, values[:components], vectors[:, :components], explained[:components])


def whitened_vectors(
    table: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)``, one row per vector and component.

    Components are numbered from 1 by falling variance. ``whitened`` is the vector's place on the
    component in standard deviations from the mean, ``explained`` the component's share of all
    variance. ``n`` counts the distinct vectors, ``deviation`` is the exact squared distance from
    their mean times ``n`` squared, and ``identity_error`` tells how far the covariance
    of the whitened distinct vectors is from the identity.

    Vectors that are null, hold null or non-finite components or ones beyond eight million, or
    are of another length than most, give no rows. Neither do components without variance,
    so equal vectors or an empty table give none at all. Repeated rows and ids are
    whitened each; other columns are ignored.
    """
    spark = table.sparkSession
    checkpoint_root(spark)
    vectors = stepped_vectors(table, id_col, vector_col).checkpoint()
    distinct = vectors.select("x").distinct().checkpoint()
    fitted = fit_whitening(distinct, components)
    if fitted is None:
        return spark.createDataFrame([], WHITENED)
    kept = len(fitted.eigenvalues)
    covariance = scatter(distinct, fitted.project, kept) / fitted.count
    identity_error = float(np.abs(covariance - np.eye(kept)).max())

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = to_rows(batch.column(1))
            each = pa.array(np.repeat(np.arange(len(rows)), kept))
            deviations = pa.array(fitted.deviations(rows), pa.decimal128(38, 0))
            columns = {
                "vec_id": batch.column(0).take(each),
                "component": pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(rows))),
                "n": pa.array(np.full(len(each), fitted.count)),
                "deviation": deviations.take(each),
                "whitened": pa.array(fitted.project(rows).ravel()),
                "explained": pa.array(np.tile(fitted.explained, len(rows))),
                "identity_error": pa.array(np.full(len(each), identity_error)),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return vectors.mapInArrow(whiten, WHITENED)


def corpus_whitened(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings on their four main components; ``deviation`` is null where a long can't hold it."""
    whitened = whitened_vectors(read_table(spark, tables_dir, "embeddings"), components=4)
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))
