"""Token ids of a corpus as shards of wavelet matrices, in document order.

A shard is one row of a Parquet file: the documents it holds, their token counts, and
the bit planes and rank directory of all their tokens. Spark's committed writes make a
lost executor harmless, and any store Spark reads will do.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterframe.llm.pieces import library_encoder
from meterframe.llm.wavelet import WaveletMatrix
from meterframe.plans.catalog import read_table
from meterframe.session import work_dir

# A shard closes with the document that fills it.
SHARD_TOKENS = 2 << 20

SHARD_SCHEMA = (
    "part int, part_start long, length long, doc_ids array<long>, n_tokens array<long>, "
    "planes binary, ranks binary"
)


def token_shards(
    docs: DataFrame,
    tokenizer_json: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Shards of all documents' ids, each document followed by ``end_id``.

    Documents are in ascending order of id, nulls first, repeated ids by text. A null or
    empty text has the end id alone. ``part`` numbers the ranges of ids and
    ``part_start`` counts the tokens of the range before the shard.
    """
    bits = max(Tokenizer.from_str(tokenizer_json).get_vocab_size() - 1, end_id, 1).bit_length()

    def shard(part: int, start: int, ids: list, texts: list[bytes]) -> pa.RecordBatch:
        matrix = WaveletMatrix.build(np.frombuffer(b"".join(texts), "<u4"), bits)
        columns = {
            "part": pa.array([part], pa.int32()),
            "part_start": pa.array([start], pa.int64()),
            "length": pa.array([matrix.length], pa.int64()),
            "doc_ids": pa.array([ids], pa.list_(pa.int64())),
            "n_tokens": pa.array([[len(text) // 4 for text in texts]], pa.list_(pa.int64())),
            "planes": pa.array([matrix.planes.tobytes()], pa.binary()),
            "ranks": pa.array([matrix.ranks.astype("<u4").tobytes()], pa.binary()),
        }
        return pa.RecordBatch.from_pydict(columns)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = library_encoder(tokenizer_json), TaskContext.get().partitionId()
        end = int(end_id).to_bytes(4, "little")
        ids: list = []
        texts: list[bytes] = []
        start = held = 0
        for batch in batches:
            for doc_id, tokens in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1))):
                ids.append(doc_id)
                texts.append(tokens + end)
                held += len(texts[-1]) // 4
                if held >= shard_tokens:
                    yield shard(part, start, ids, texts)
                    start, held, ids, texts = start + held, 0, [], []
        if ids:
            yield shard(part, start, ids, texts)

    return (
        docs.select(
            F.col(id_col).cast("long").alias("doc_id"),
            F.col(text_col).cast("string").alias("text"),
        )
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(build, SHARD_SCHEMA)
    )


def write_token_files(shards: DataFrame, path: str) -> None:
    """Write shards to a new folder of compressed files."""
    shards.write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)`` of every document, ``start`` counting the tokens of all before it."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                matrix = WaveletMatrix.from_bytes(row["length"], row["planes"], row["ranks"])
                tokens = matrix.decode().astype("<u4")
                ends = np.cumsum(np.array(row["n_tokens"], dtype=np.int64))
                starts = ends - row["n_tokens"]
                columns = {
                    "part": pa.array(np.full(len(ends), row["part"], dtype=np.int32)),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array(starts + row["part_start"]),
                    "ids": pa.array(
                        [tokens[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()
                    ),
                }
                yield pa.RecordBatch.from_pydict(columns)

    # One row per range of ids, at most one per shuffle partition: small enough to sum in one
    # task and to send to all.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        shards.groupBy("part")
        .agg(F.sum("length").alias("tokens"))
        .select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("offset"))
    )
    return (
        shards.mapInArrow(unpack, "part int, doc_id long, start long, ids binary")
        .join(F.broadcast(offsets), "part")
        .select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "ids")
    )


def corpus_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files and report every document as read back from them."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        tokenizer_json = file.read()
    path = work_dir(spark, "token-files")
    write_token_files(
        token_shards(read_table(spark, tables_dir, "documents"), tokenizer_json, end_id=2), path
    )
    return read_token_files(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
