"""Packing documents into training sequences of a fixed length, keeping their order.

Dynamic programming chooses where the stream of tokens is cut into sequences. A cut costs
nothing between documents, a little between sentences and more within one; every token of
padding costs 1. The cheapest way to end a sequence at a cut depends only on the cheapest
start within reach, which a monotone queue yields in constant time.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterframe.llm.pieces import library_encoder
from meterframe.plans.catalog import read_table

# Costs of a cut, in tokens of padding.
SENTENCE_CUT = 4
WORD_CUT = 24
# Places for cuts within sentences lie this many tokens apart.
GRID = 32
# Tokens whose cuts are chosen together; a sequence does not reach beyond them.
STREAM_TOKENS = 1 << 20

PIECE_SCHEMA = (
    "doc_id long, start long, doc_tokens long, sequence_id long, offset long, ids binary"
)


def choose_cuts(places: np.ndarray, costs: np.ndarray, length: int) -> list[int]:
    """Ends of sequences of at most ``length`` tokens with the least padding and cut costs.

    ``places`` ascends from 0 to the end of the stream in steps of at most ``length``;
    ``costs`` has the cost of a cut at each.
    """
    at, cost = places.tolist(), costs.tolist()
    # total[i] is the least cost up to a cut at place i, plus that place.
    total, previous = [0] * len(at), [0] * len(at)
    queue = deque([0])
    for here in range(1, len(at)):
        reach = at[here] - length
        while at[queue[0]] < reach:
            queue.popleft()
        best = queue[0]
        previous[here] = best
        total[here] = now = total[best] + length + cost[here]
        while queue and total[queue[-1]] >= now:
            queue.pop()
        queue.append(here)
    cuts, here = [], len(at) - 1
    while here:
        cuts.append(at[here])
        here = previous[here]
    return cuts[::-1]


def sentence_ends(tokenizer_json: str) -> np.ndarray:
    """Whether each id's token closes a sentence or a line."""
    vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab()
    closing = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
    for token, number in vocabulary.items():
        closing[number] = token.endswith((".", "!", "?", "Ċ"))  # the last stands for a line feed
    return closing


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    length: int = 1024,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    stream_tokens: int = STREAM_TOKENS,
) -> DataFrame:
    """Pieces of documents and where they lie in sequences of at most ``length`` tokens.

    Every document is encoded whole and followed by ``end_id``; a null or empty text is
    that id alone. Each token lies in exactly one piece: ``start`` counts its document's
    tokens before the piece, ``offset`` its sequence's. Each partition packs its documents
    in the order it has them, so nothing is shuffled. Repeated rows are packed each.
    """
    closing = sentence_ends(tokenizer_json)

    def pieces(ids: list, texts: list[bytes], first_sequence: int) -> tuple[int, pa.RecordBatch]:
        tokens = np.frombuffer(b"".join(texts), "<u4")
        ends = np.cumsum([len(text) // 4 for text in texts])
        costs = np.full(len(tokens) + 1, -1, dtype=np.int32)
        costs[:: min(GRID, length)] = WORD_CUT
        costs[1:][closing[tokens]] = SENTENCE_CUT
        costs[0] = 0
        costs[ends] = 0
        places = np.flatnonzero(costs >= 0)
        cuts = np.array(choose_cuts(places, costs[places], length), dtype=np.int64)

        bounds = np.union1d(np.concatenate([[0], cuts]), ends)
        starts, stops = bounds[:-1], bounds[1:]
        doc = np.searchsorted(ends, starts, side="right")
        sequence = np.searchsorted(cuts, starts, side="right")
        sizes = np.diff(ends, prepend=0)
        columns = {
            "doc_id": pa.array(ids, pa.int64()).take(pa.array(doc)),
            "start": pa.array(starts - (ends - sizes)[doc]),
            "doc_tokens": pa.array(sizes[doc]),
            "sequence_id": pa.array(sequence + first_sequence),
            "offset": pa.array(starts - np.concatenate([[0], cuts])[sequence]),
            "ids": pa.array([tokens[a:b].tobytes() for a, b in zip(starts, stops)], pa.binary()),
        }
        return first_sequence + len(cuts), pa.RecordBatch.from_pydict(columns)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = library_encoder(tokenizer_json), int(end_id).to_bytes(4, "little")
        next_sequence = TaskContext.get().partitionId() << 33
        ids: list = []
        texts: list[bytes] = []
        held = 0
        for batch in batches:
            for doc_id, tokens in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1))):
                ids.append(doc_id)
                texts.append(tokens + end)
                held += len(texts[-1]) // 4
                if held >= stream_tokens:
                    next_sequence, packed = pieces(ids, texts, next_sequence)
                    yield packed
                    ids, texts, held = [], [], 0
        if ids:
            yield pieces(ids, texts, next_sequence)[1]

    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")
    ).mapInArrow(pack, PIECE_SCHEMA)


def packed_table(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Documents packed with the 50k vocabulary, every piece with a checksum of its ids."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        packed = pack_documents(docs, file.read())
    return packed.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def packed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table packed into sequences of at most 1024 tokens."""
    return packed_table(spark, read_table(spark, tables_dir, "documents"))
