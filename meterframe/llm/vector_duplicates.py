"""Near-duplicate vectors: links between all pairs found whose cosine reaches a limit.

Vectors that share an entry of a cross-polytope hash table are compared in full. A pair may
share many entries and is counted at the smallest of them. No pair leaves a task: vectors
take home how many others they are linked to, and one link each that holds them together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterframe.llm.components import components
from meterframe.llm.cross_polytope import CrossPolytopeTables, tables_for
from meterframe.llm.vectors import longest_vector, sound_vector
from meterframe.plans.catalog import read_table
from meterframe.session import checkpoint_root

# Share of the pairs just at the limit that the tables are built to find; closer ones more surely.
RECALL = 0.999
# Vectors of one entry are compared in blocks of about this many.
BLOCK = 512

GROUP = ["entry", "low", "high"]
_LINKED = "node long, root long, n_links long"


def unit_rows(column: pa.Array, size: int) -> np.ndarray:
    """Lists of different lengths as unit vectors, padded with zeros to ``size``."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(column), size))
    rows[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    rows /= np.abs(rows).max(axis=1, initial=0)[:, None]  # so that squares stay finite
    return rows / np.sqrt((rows**2).sum(axis=1))[:, None]


def with_entries(vectors: DataFrame, tables: CrossPolytopeTables, size: int) -> DataFrame:
    """Add ``entries``, an array of the vector's entries in all tables.

    Vectors of different lengths have no cosine, so their entries differ.
    """
    names = [*vectors.columns, "entries"]
    place = vectors.columns.index("vector")

    def hash_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(place)
            entries = tables.entries(unit_rows(column, size)).reshape(len(column), -1)
            entries ^= column.value_lengths().to_numpy(zero_copy_only=False)[:, None].astype(np.int64) << 40
            lists = pa.ListArray.from_arrays(
                np.arange(len(column) + 1, dtype=np.int32) * entries.shape[1], pa.array(entries.ravel())
            )
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=names)

    fields = ", ".join(f"{name} {kind}" for name, kind in vectors.dtypes)
    return vectors.mapInArrow(hash_rows, f"{fields}, entries array<long>")


def linked_pairs(units: np.ndarray, entries: np.ndarray, entry: int, cosine: float) -> np.ndarray | None:
    """Which rows are linked, without pairs that share a smaller entry, as a symmetric matrix.

    None if no two rows are close.
    """
    near = units @ units.T >= cosine - 1e-9
    if np.count_nonzero(near) == len(near):  # each with itself
        return None
    np.fill_diagonal(near, False)
    left, right = np.nonzero(np.triu(near))
    for k in range(0, len(left), 1 << 16):
        a, b = left[k : k + (1 << 16)], right[k : k + (1 << 16)]
        apart = (units[a] * units[b]).sum(axis=1) < cosine
        near[a[apart], b[apart]] = near[b[apart], a[apart]] = False
    if near.any():
        rows, places = np.nonzero(entries < entry)
        values, value, copies = np.unique(entries[rows, places], return_inverse=True, return_counts=True)
        several = copies > 1
        number = np.cumsum(several) - 1
        rows, value = rows[several[value]], value[several[value]]
        holds = np.zeros((len(units), several.sum()), dtype=np.float32)
        holds[rows, number[value]] = 1
        near &= holds @ holds.T == 0
    return near


def roots(near: np.ndarray) -> np.ndarray:
    """The first row that every row hangs together with."""
    root = np.arange(len(near))
    while True:
        lower = np.minimum(root, np.where(near, root, len(near)).min(axis=1))
        if (lower == root).all():
            return root
        root = lower


class Members:
    """The rows of some groups as arrays."""

    def __init__(self, rows: pa.RecordBatch, size: int):
        self.keys = np.stack([rows.column(name).to_numpy() for name in GROUP])
        self.block, self.node = (rows.column(name).to_numpy() for name in ("block", "node"))
        self.copies = rows.column("copies").to_numpy().astype(np.float64)
        self.units = unit_rows(rows.column("vector"), size)
        self.entries = rows.column("entries").flatten().to_numpy().reshape(rows.num_rows, -1)

    def links(self, start: int, end: int, cosine: float) -> tuple[np.ndarray, ...] | None:
        """Node, root and number of links of the linked rows of the group from ``start`` to ``end``."""
        group = slice(start, end)
        near = linked_pairs(self.units[group], self.entries[group], self.keys[0, start], cosine)
        if near is None:
            return None
        if self.keys[1, start] != self.keys[2, start]:  # pairs within a block are told in its own group
            near &= self.block[group, None] != self.block[None, group]
        linked = near.any(axis=1)
        node = self.node[group]
        counts = np.rint(near @ self.copies[group]).astype(np.int64)
        return node[linked], node[roots(near)][linked], counts[linked]


def group_links(groups: DataFrame, size: int, cosine: float) -> DataFrame:
    """``(node, root, n_links)`` of the vectors linked within each group.

    Rows ``(entry, low, high, block, node, copies, vector, entries)`` arrive sorted by group. A
    group's size is bounded, so the rows of an unfinished one wait for the next batch.
    """

    def link(rows: pa.RecordBatch, last: bool) -> tuple[list, int]:
        """What the finished groups give, and where the unfinished one starts."""
        members = Members(rows, size)
        changes = (members.keys[:, 1:] != members.keys[:, :-1]).any(axis=0)
        bounds = [0, *(np.flatnonzero(changes) + 1).tolist(), *([rows.num_rows] if last else [])]
        found = (members.links(start, end, cosine) for start, end in zip(bounds, bounds[1:]))
        return [part for part in found if part is not None], bounds[-1]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in chain(batches, [None]):
            parts = [part for part in (waiting, batch) if part is not None and part.num_rows]
            if not parts:
                continue
            rows = pa.concat_batches(parts)
            found, done = link(rows, last=batch is None)
            waiting = rows.slice(done)
            if found:
                columns = [pa.array(np.concatenate(column)) for column in zip(*found)]
                yield pa.RecordBatch.from_arrays(columns, names=["node", "root", "n_links"])

    return groups.mapInArrow(compare, _LINKED)


def vector_links(vectors: DataFrame, size: int, cosine: float) -> DataFrame:
    """``(node, root, n_links)``: parts of every node's links, and what ties it to the others.

    ``vectors`` holds different vectors ``(node, copies, vector, entries)``. An entry that very many
    share is cut into blocks, and every two blocks are compared in a task of their own.
    """
    named = vectors.select(F.explode(F.array_distinct("entries")).alias("entry"), "node")
    shared = named.groupBy("entry").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    members = named.join(shared, "entry").select(
        "entry", "node", F.pmod(F.xxhash64("node"), blocks).cast("int").alias("block"), blocks.alias("blocks")
    )
    groups = (
        members.join(vectors, "node")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "entry",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            *("block", "node", "copies", "vector", "entries"),
        )
        .repartition(*GROUP)
        .sortWithinPartitions(*GROUP)
    )
    return group_links(groups, size, cosine)


def near_duplicate_vectors(
    table: DataFrame, cosine: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` of every row.

    ``n_links`` counts the other rows found whose vector's cosine with the row's is at least
    ``cosine``; ``component_id`` is the smallest id reachable by such links, and ``kept`` marks the
    row with that id. Vectors that are null, zero or hold null or non-finite components
    are linked with nothing, nor are vectors of different lengths with one another. Equal
    vectors are compared once, for all their copies. Rows that share an id are told apart by
    their vectors; rows without an id take part, and name no component. Other columns are ignored.
    """
    checkpoint_root(table.sparkSession)
    vector = sound_vector(F.col(vector_col))
    rows = table.select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.when(F.exists(vector, lambda x: x != 0), vector).alias("vector"),
    )
    distinct = (
        rows.where(F.col("vector").isNotNull())
        .groupBy("vector")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .select(F.monotonically_increasing_id().alias("node"), "*")
        .checkpoint()
    )
    size = longest_vector(distinct, "vector")
    tables = tables_for(max(size, 1), distinct.count(), cosine, RECALL)
    compared = with_entries(distinct.select("node", "copies", "vector"), tables, size).checkpoint()
    found = vector_links(compared, size, cosine).checkpoint()

    joined = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    linked = found.groupBy("node").agg(F.sum("n_links").alias("others"))
    named = (
        distinct.join(joined, "node", "left")
        .join(linked, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
        .checkpoint()
    )
    ids = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = named.join(ids, "component").select(
        "vector", "component_id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links")
    )
    alone = rows.where(F.col("vector").isNull()).select(
        "vec_id", F.lit(0).alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return (
        rows.join(known, "vector")
        .select("vec_id", "n_links", "component_id")
        .union(alone)
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def corpus_vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate component of every embedding, whatever its label."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
