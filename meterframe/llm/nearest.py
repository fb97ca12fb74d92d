"""Approximate nearest neighbours by inner product with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed under one of its leaves. A
query walks the tree best bin first: a priority queue yields the node whose centre has the
largest inner product next. How many leaves it visits is calibrated against exact results
over all vectors, widening until the wanted recall is reached.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterframe.plans.catalog import read_table
from meterframe.session import checkpoint_root

# Vectors the tree is fitted on, drawn by a hash of their ids.
SAMPLE = 20_000
BRANCHES = 8
# A node of the sample with fewer vectors is a leaf.
LEAF = 150
# Queries with exact results that the number of visits is calibrated on.
CALIBRATION = 200
RECALL = 0.97
# Vectors and queries of a leaf that one task compares; larger leaves are split in blocks.
BLOCK = 4096


class Tree:
    """Centres of nodes, the children of each, and the leaf number of those without."""

    def __init__(self, vectors: np.ndarray, seed: int = 3):
        self.centres: list[np.ndarray] = []
        self.children: list[list[int]] = []
        self.leaf: list[int] = []
        self.leaves = 0
        self.rng = np.random.default_rng(seed)
        self._grow(vectors)

    def _grow(self, vectors: np.ndarray) -> int:
        node = len(self.centres)
        self.centres.append(vectors.mean(axis=0))
        self.children.append([])
        self.leaf.append(-1)
        groups = self._split(vectors) if len(vectors) > LEAF else []
        if len(groups) > 1:
            self.children[node] = [self._grow(group) for group in groups]
        else:
            self.leaf[node] = self.leaves
            self.leaves += 1
        return node

    def _split(self, vectors: np.ndarray) -> list[np.ndarray]:
        """K-means groups of the vectors; equal vectors give one group."""
        different = np.unique(vectors, axis=0)
        if len(different) < 2:
            return []
        count = min(BRANCHES, len(different))
        centres = self.rng.choice(different, count, replace=False)
        for _ in range(12):
            nearest = nearest_centre(vectors, centres)
            centres = np.stack(
                [
                    vectors[nearest == k].mean(axis=0) if (nearest == k).any() else centres[k]
                    for k in range(count)
                ]
            )
        nearest = nearest_centre(vectors, centres)
        return [vectors[nearest == k] for k in range(count) if (nearest == k).any()]

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector, going down to the nearest centre."""
        leaf = np.zeros(len(vectors), dtype=np.int32)
        waiting = [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            if not self.children[node]:
                leaf[rows] = self.leaf[node]
            elif len(rows):
                centres = np.stack([self.centres[child] for child in self.children[node]])
                nearest = nearest_centre(vectors[rows], centres)
                waiting += [(c, rows[nearest == k]) for k, c in enumerate(self.children[node])]
        return leaf

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """Leaves for a query, best bin first."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heappop(queue)
            if not self.children[node]:
                yield self.leaf[node]
            for child in self.children[node]:
                heappush(queue, (-float(query @ self.centres[child]), child))


def nearest_centre(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as rows of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def best_matches(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row of query, id, score)`` of the largest inner products, ties to smaller ids."""
    rows, found, scores = [], [], []
    lengths = np.sqrt((vectors**2).sum(axis=1)).max(initial=0)
    for first in range(0, len(queries), 256):
        block = queries[first : first + 256]
        products = block @ vectors.T
        products[query_ids[first : first + 256, None] == ids[None, :]] = -np.inf
        keep = min(count, len(ids))
        limit = np.partition(products, len(ids) - keep, axis=1)[:, len(ids) - keep]
        # Products of equal vectors may differ in the last bits here, so all near the limit stay.
        slack = 1e-12 * lengths * np.sqrt((block**2).sum(axis=1))
        for row, near in enumerate(products >= (limit - slack)[:, None]):
            near = np.flatnonzero(near & np.isfinite(products[row]))
            exact = (vectors[near] * block[row]).sum(axis=1)
            order = np.lexsort((ids[near], -exact))[:count]
            rows.append(np.full(len(order), first + row))
            found.append(ids[near][order])
            scores.append(exact[order])
    return np.concatenate(rows), np.concatenate(found), np.concatenate(scores)


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(vec_id, vector)``, without vectors that are null, zero or hold null or non-finite values.

    Rows without an id, and vectors of another length than most, take no part either. Of
    rows that share an id, the greatest vector counts.
    """
    vector = F.col(vector_col).cast("array<double>")
    sound = F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )
    rows = (
        table.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector"))
        .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
        .where(sound & F.exists("vector", lambda x: x != 0))
    )
    sound_rows = rows.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    usual = (
        sound_rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size")
    ).first()
    return sound_rows.where(F.size("vector") == (usual["size"] if usual else 0))


def _top(matches: DataFrame, count: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def calibrated_visits(filed: DataFrame, tree: Tree, is_query, count: int, recall: float) -> int:
    """Leaves to visit so that a sample of queries finds ``recall`` of its true neighbours."""
    sample = (
        filed.where(is_query).orderBy(F.xxhash64("vec_id"), "vec_id").limit(CALIBRATION).toArrow()
    )
    if not sample.num_rows:
        return 1
    query_ids, queries = sample["vec_id"].to_numpy(), to_matrix(sample["vector"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids = batch.column(0).to_numpy()
                rows, found, scores = best_matches(
                    queries, query_ids, to_matrix(batch.column(1)), ids, count
                )
                order = np.argsort(ids)
                leaf = batch.column(2).to_numpy()[order[np.searchsorted(ids, found, sorter=order)]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[rows]), pa.array(found), pa.array(scores), pa.array(leaf)],
                    names=["query_id", "vec_id", "score", "leaf"],
                )

    exact = filed.select("vec_id", "vector", "leaf").mapInArrow(
        match, "query_id long, vec_id long, score double, leaf int"
    )
    places = {
        int(query_id): {leaf: place for place, leaf in enumerate(tree.visits(query))}
        for query_id, query in zip(query_ids, queries)
    }
    needed = sorted(
        places[row.query_id][row.leaf]
        for row in _top(exact, count).select("query_id", "leaf").collect()
    )
    return needed[int(np.ceil(recall * len(needed))) - 1] + 1 if needed else 1


def nearest_neighbours(
    table: DataFrame,
    is_query,
    count: int = 20,
    recall: float = RECALL,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the nearest vectors found for every query.

    Queries are the rows for which ``is_query``, a condition on ``vec_id``, holds; they are
    matched against all rows but themselves. ``score`` is the inner product in double
    precision, ties go to the smaller id. See ``usable_vectors`` for rows left out.
    """
    checkpoint_root(table.sparkSession)
    schema = "query_id long, rank int, vec_id long, score double"
    vectors = usable_vectors(table, id_col, vector_col).checkpoint()
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toArrow()
    if not sample.num_rows:
        return table.sparkSession.createDataFrame([], schema)
    tree = Tree(to_matrix(sample["vector"]))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.file(to_matrix(batch.column(1))) if batch.num_rows else np.array([], np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(leaf)], names=["vec_id", "vector", "leaf"]
            )

    filed = vectors.mapInArrow(file, "vec_id long, vector array<double>, leaf int").checkpoint()
    sizes = np.zeros(tree.leaves, dtype=np.int64)
    for leaf, size in filed.groupBy("leaf").count().collect():
        sizes[leaf] = size
    enough = calibrated_visits(filed, tree, is_query, count, recall)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, leaves = [], []
            for row, query in enumerate(to_matrix(batch.column(1)) if batch.num_rows else []):
                met = 0
                for visit, leaf in enumerate(tree.visits(query)):
                    if visit >= enough and met > count:
                        break
                    met += sizes[leaf]
                    rows.append(row)
                    leaves.append(leaf)
            picked = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*picked.columns, pa.array(leaves, pa.int32())], names=["query_id", "query", "leaf"]
            )

    visits = (
        filed.where(is_query)
        .select("vec_id", "vector")
        .mapInArrow(walk, "query_id long, query array<double>, leaf int")
        .checkpoint()
    )
    asked = np.zeros(tree.leaves, dtype=np.int64)
    for leaf, size in visits.groupBy("leaf").count().collect():
        asked[leaf] = size

    def blocks(sizes: np.ndarray, code: str):
        """The number of blocks of a row's leaf, and the block of the row itself."""
        numbers = F.array(*(F.lit(int(-(-size // BLOCK) or 1)) for size in sizes))
        own = F.element_at(numbers, F.col("leaf") + 1)
        return F.sequence(F.lit(0), own - 1), F.pmod(F.xxhash64(code), own).cast("int")

    all_vector_blocks, vector_block = blocks(sizes, "vec_id")
    all_query_blocks, query_block = blocks(asked, "query_id")
    vector_side = filed.withColumn("vector_block", vector_block).withColumn(
        "query_block", F.explode(all_query_blocks)
    )
    query_side = visits.withColumn("query_block", query_block).withColumn(
        "vector_block", F.explode(all_vector_blocks)
    )

    result = [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
    nothing = pa.schema(result).empty_table()

    def compare(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        if not vectors.num_rows or not queries.num_rows:
            return nothing
        query_ids = queries["query_id"].to_numpy()
        rows, found, scores = best_matches(
            to_matrix(queries["query"]),
            query_ids,
            to_matrix(vectors["vector"]),
            vectors["vec_id"].to_numpy(),
            count,
        )
        return pa.table({"query_id": query_ids[rows], "vec_id": found, "score": scores})

    block = ["leaf", "vector_block", "query_block"]
    matches = (
        vector_side.groupBy(*block)
        .cogroup(query_side.groupBy(*block))
        .applyInArrow(compare, "query_id long, vec_id long, score double")
    )
    return _top(matches, count).select("query_id", "rank", "vec_id", "score")


def corpus_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth embedding."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
