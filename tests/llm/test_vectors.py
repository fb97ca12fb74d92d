"""Near-duplicate vectors against all pairs, and whitening against exact sums and eigenvectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterframe.llm.vector_duplicates import near_duplicate_vectors
from meterframe.llm.whitening import principal_components, whitened_vectors

SCHEMA = "vec_id long, embedding array<double>"


@pytest.fixture(scope="module")
def clustered():
    """Unit vectors alone, in small groups, in one large group of near copies, and as exact copies."""
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((3000, 24))
    vectors[100:1300] = vectors[100] + 0.2 * rng.standard_normal((1200, 24))
    for first in range(1300, 1900, 3):
        vectors[first : first + 3] = vectors[first] + 0.3 * rng.standard_normal((3, 24))
    vectors[1900:2300] = vectors[1900]
    vectors[2300] = 7 * vectors[2301]  # the same direction
    return vectors


def brute_force(vectors, cosine):
    """Links of every row, and the first row that each hangs together with."""
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = units @ units.T >= cosine
    root = np.arange(len(units))
    while True:
        lower = np.where(near, root, len(root)).min(axis=1)
        if (lower == root).all():
            return near.sum(axis=1) - 1, root
        root = lower


def test_vector_links_against_all_pairs(spark, clustered):
    odd = [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [None] * 24)]
    odd += [(5004, []), (5005, [1e300] * 24), (5006, [2e300] * 24), (5007, [1e300] * 23)]
    rows = [(k, vector.tolist()) for k, vector in enumerate(clustered)]
    table = spark.createDataFrame(rows + odd, SCHEMA).withColumn("node", F.lit("clash"))
    found = near_duplicate_vectors(table).toPandas().set_index("vec_id").sort_index()
    links, root = brute_force(clustered, 0.9)
    assert links.max() > 1000
    own = found.loc[:2999]
    # Pairs near the limit may be missed, but rarely; none may be made up.
    assert (own.n_links <= links).all() and own.n_links.sum() >= 0.998 * links.sum()
    assert (own.component_id == root).mean() > 0.998
    assert (own.kept == (own.component_id == own.index)).all()
    assert found.loc[5000:, "n_links"].tolist() == [0, 0, 0, 0, 0, 1, 1, 0]
    assert found.loc[5006, "component_id"] == 5005


def test_vector_links_of_nothing_and_of_repeated_ids(spark):
    empty = near_duplicate_vectors(spark.createDataFrame([], SCHEMA))
    assert empty.columns == ["vec_id", "n_links", "component_id", "kept"] and empty.count() == 0
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [0.0, 1.0]), (None, [1.0, 0.1]), (None, [-1.0, 0.0])]
    found = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == [
        (1, 0, 1, True),
        (1, 2, 1, True),
        (1, 2, 1, True),
        (None, 0, None, True),
        (None, 2, 1, False),
    ]


@pytest.mark.parametrize("size, rank", [(12, 12), (15, 4), (1, 1)])
def test_principal_components_equal_eigenvectors(size, rank):
    factor = np.random.default_rng(size).standard_normal((size, rank)) * np.logspace(0, -3, rank)
    matrix = factor @ factor.T
    values, vectors = principal_components(matrix)
    assert len(values) == rank
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:rank], rtol=1e-7)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(rank), atol=1e-13)


def test_whitening_against_exact_sums(spark):
    rng = np.random.default_rng(9)
    vectors = rng.standard_normal((400, 6)) @ rng.standard_normal((6, 6))
    vectors[50:120] = vectors[50]  # copies count once
    odd = [(900, None), (901, [float("inf")] * 6), (902, [None] * 6), (903, [1.0] * 5), (904, [1e30] * 6)]
    rows = [(k, vector.tolist()) for k, vector in enumerate(vectors)]
    table = spark.createDataFrame(rows + rows[:1] + odd, SCHEMA).withColumn("x", F.lit("clash"))
    found = whitened_vectors(table, components=3).toPandas()
    assert len(found) == 401 * 3 and set(found.vec_id) == set(range(400))

    steps = np.floor(256 * vectors).astype(np.int64)
    distinct = np.unique(steps, axis=0)
    count, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / count
    values, axes = np.linalg.eigh(centred.T @ centred / count)
    values, axes = values[::-1], axes[:, ::-1]
    assert set(found.n) == {count} and (found.identity_error < 1e-9).all()
    for component, rows in found.drop_duplicates(["vec_id", "component"]).groupby("component"):
        rows = rows.sort_values("vec_id")
        expected = (steps - sums / count) @ axes[:, component - 1] / np.sqrt(values[component - 1])
        sign = np.sign(expected @ rows.whitened)
        assert np.allclose(rows.whitened, sign * expected, atol=1e-9)
        assert np.allclose(rows.explained, values[component - 1] / values.sum())
        assert [int(d) for d in rows.deviation] == ((count * steps - sums) ** 2).sum(axis=1).tolist()


def test_deviations_stay_exact_beyond_64_bits(spark):
    rows = [(k, [8e6 * (-1) ** k, float(k)]) for k in range(30)]
    found = whitened_vectors(spark.createDataFrame(rows, SCHEMA), components=1).orderBy("vec_id").collect()
    steps = [[256 * int(x) for x in vector] for _, vector in rows]
    sums = [sum(column) for column in zip(*steps)]
    expected = [sum((30 * x - s) ** 2 for x, s in zip(vector, sums)) for vector in steps]
    assert max(expected) > 1 << 63 and [int(row.deviation) for row in found] == expected


def test_whitening_of_vectors_without_variance(spark):
    assert whitened_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    equal = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5])], SCHEMA)
    assert whitened_vectors(equal).count() == 0
    line = spark.createDataFrame([(k, [float(k), 2.0 * k]) for k in range(5)], SCHEMA)
    assert {row.component for row in whitened_vectors(line).collect()} == {1}
