"""Wavelet matrices, nearest neighbours and the pipeline as a whole."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from meterframe.llm.nearest import nearest_neighbours
from meterframe.llm.wavelet import WaveletMatrix


def test_wavelet_matrix_answers_like_the_sequence():
    ids = np.random.default_rng(0).integers(0, 40, 3000).astype(np.uint32) * 1000
    built = WaveletMatrix.build(ids, 16)
    matrix = WaveletMatrix.from_bytes(len(ids), built.planes.tobytes(), built.ranks.tobytes())
    assert (matrix.decode() == ids).all()
    assert [matrix.access(k) for k in range(0, 3000, 97)] == ids[::97].tolist()
    for value in (0, 7000, 39000, 5):
        places = np.flatnonzero(ids == value)
        assert matrix.count(value, 500, 2500) == ((places >= 500) & (places < 2500)).sum()
        assert [matrix.find(value, k) for k in range(len(places))] == places.tolist()
        assert matrix.find(value, len(places)) == -1


def test_neighbours_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((1500, 16))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[200:500] = vectors[200]  # many equal vectors
    rows = [(k, vector.tolist()) for k, vector in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, F.col("vec_id") % 20 == 0).toPandas()
    hits = 0
    for query, rows in found.groupby("query_id"):
        scores = (vectors * vectors[query]).sum(axis=1)
        order = [k for k in np.lexsort((np.arange(1500), -scores)) if k != query][:20]
        rows = rows.sort_values("rank")
        assert list(rows["rank"]) == list(range(1, 21))
        assert np.array_equal(rows.score, scores[rows.vec_id])
        hits += len({*order} & {*rows.vec_id})
    assert found.query_id.nunique() == 75 and hits >= 0.9 * 75 * 20
    few = nearest_neighbours(table.where("vec_id < 5"), F.col("vec_id") == 0)
    assert few.count() == 4
    assert nearest_neighbours(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_pipeline_stages_keep_columns_and_clean_documents(spark, sf0001):
    docs = spark.read.parquet(sf0001 + "/documents.parquet")
    before = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, sf0001).checkpoint()
        assert after.columns == docs.columns
        assert 0.6 * before.count() < after.count() <= before.count()
        before = after
    packed = corpus_pipeline.pack(spark, before, sf0001)
    assert packed.select("doc_id").distinct().count() == before.count()


def test_one_of_each_text_stays_with_or_without_ids(spark, sf0001):
    texts = [" ".join(f"{name}{k}" for k in range(60)) for name in "abcd"]
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (5, texts[1]), (7, texts[2]), (7, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, sf0001).collect()
    assert sorted((row.text, row.doc_id) for row in kept) == list(zip(texts, (None, 5, 7, 7)))
