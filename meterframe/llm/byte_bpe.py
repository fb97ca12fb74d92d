"""Byte-level BPE from a rank file: a minimal perfect hash for whole pre-tokens, merges for the rest.

A pre-token that is itself in the vocabulary is resolved by one probe of a minimal
perfect hash table. Any other is merged from its bytes: neighbouring parts are linked,
and a heap yields the lowest-ranked pair next.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from meterframe.llm.pieces import PieceEncoder, bounded_slices, worker_encoder
from meterframe.plans.catalog import read_table

# Keys that share one displacement; fewer make the table faster to build and larger.
KEYS_PER_BUCKET = 2


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a ``.tiktoken`` file, by id."""
    with open(path, "rb") as file:
        pairs = [line.split() for line in file if line.strip()]
    tokens = [b""] * (1 + max(int(rank) for _, rank in pairs))
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class PerfectHash:
    """Minimal perfect hash of distinct byte strings: hash, displace, compare.

    Keys fall into buckets by their hash. From the fullest bucket down, a displacement is
    searched that sends all keys of the bucket to free slots. A bucket of one key needs no
    search: it stores its free slot itself, as a negative number.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        self.buckets = max(1, self.size // KEYS_PER_BUCKET)
        self.displacements = [0] * self.buckets
        self.slots: list[int] = [-1] * self.size
        members: list[list[tuple[int, int]]] = [[] for _ in range(self.buckets)]
        for number, key in enumerate(keys):
            code = xxh3_64_intdigest(key)
            members[code % self.buckets].append((code >> 20, number))
        alone = [bucket for bucket in range(self.buckets) if len(members[bucket]) == 1]
        shared = [bucket for bucket in range(self.buckets) if len(members[bucket]) > 1]
        for bucket in sorted(shared, key=lambda b: -len(members[b])):
            self._place(bucket, members[bucket])
        free = (slot for slot, number in enumerate(self.slots) if number < 0)
        for bucket, slot in zip(alone, free):
            self.slots[slot] = members[bucket][0][1]
            self.displacements[bucket] = -slot - 1

    def _place(self, bucket: int, members: list[tuple[int, int]]) -> None:
        shift = 0
        while True:
            targets = {self._slot(code, shift) for code, _ in members}
            if len(targets) == len(members) and all(self.slots[t] < 0 for t in targets):
                break
            shift += 1
        for code, number in members:
            self.slots[self._slot(code, shift)] = number
        self.displacements[bucket] = shift

    def _slot(self, code: int, shift: int) -> int:
        if shift < 0:
            return -shift - 1
        return ((code ^ shift * 0x9E3779B1) * 0x85EBCA77 >> 24) % self.size

    def candidate(self, key: bytes) -> int:
        """The number of the only key that may equal ``key``."""
        code = xxh3_64_intdigest(key)
        return self.slots[self._slot(code >> 20, self.displacements[code % self.buckets])]


class BytePairEncoder:
    """Encodes single pre-tokens with the ranks of a vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.known = [number for number, token in enumerate(tokens) if token]
        self.whole = PerfectHash([tokens[number] for number in self.known])
        self.ranks = {tokens[number]: number for number in self.known}

    def encode(self, word: str) -> list[int]:
        data = word.encode("utf-8")
        number = self.known[self.whole.candidate(data)]
        return [number] if self.tokens[number] == data else self.merge(data)

    def merge(self, data: bytes) -> list[int]:
        """Merge the lowest-ranked neighbouring parts, leftmost first, until none is a token."""
        ranks, size = self.ranks, len(data)
        part: list[bytes | None] = [data[i : i + 1] for i in range(size)]
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [
            (rank, i, data[i : i + 2])
            for i in range(size - 1)
            if (rank := ranks.get(data[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, left, pair = heappop(heap)
            right = after[left] if part[left] is not None else size
            # A pair is out of date if either part has been merged since.
            if right >= size or len(part[left]) + len(part[right]) != len(pair):
                continue
            part[left], part[right] = pair, None
            follower = after[left] = after[right]
            if follower < size:
                before[follower] = left
                longer = pair + part[follower]
                if (rank := ranks.get(longer)) is not None:
                    heappush(heap, (rank, left, longer))
            leader = before[left]
            if leader >= 0:
                longer = part[leader] + pair
                if (rank := ranks.get(longer)) is not None:
                    heappush(heap, (rank, leader, longer))
        return [ranks[x] for x in part if x is not None]


def decode(ids: bytes, tokens: list[bytes]) -> bytes:
    """The bytes that encoded ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(
    docs: DataFrame,
    tokens: list[bytes],
    id_col: str = "doc_id",
    text_col: str = "text",
    decoded: bool = False,
) -> DataFrame:
    """``(doc_id, ids)`` of every row: all tokens of the whole text, without special tokens.

    ``ids`` holds little-endian unsigned 32-bit integers. A null or empty text has none.
    Repeated rows are encoded each; other columns are ignored. With ``decoded``, a column of that
    name holds the bytes that the ids stand for, decoded by the same task.
    """

    words, name = BytePairEncoder(tokens), f"ranks {xxh3_64_intdigest(repr(tokens))}"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(name, lambda: PieceEncoder(words.encode))
        for batch in batches:
            for rows in bounded_slices(batch, 1):
                ids = list(encoder.encode_all(rows.column(1)))
                columns = {"doc_id": rows.column(0), "ids": pa.array(ids, pa.binary())}
                if decoded:
                    columns["decoded"] = pa.array([decode(x, tokens) for x in ids], pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")
    ).mapInArrow(encode, "doc_id long, ids binary" + ", decoded binary" * decoded)


def decode_documents(encoded: DataFrame, tokens: list[bytes]) -> DataFrame:
    """``(doc_id, ids, decoded)`` of stored ids, ``decoded`` being their texts' bytes."""

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [decode(ids.as_py() or b"", tokens) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.binary())], names=["doc_id", "ids", "decoded"]
            )

    return encoded.select("doc_id", "ids").mapInArrow(
        restore, "doc_id long, ids binary, decoded binary"
    )


def encoded_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text of every document."""
    tokens = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return encode_documents(read_table(spark, tables_dir, "documents"), tokens, decoded=True).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
