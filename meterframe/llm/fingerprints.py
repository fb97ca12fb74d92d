"""SimHash fingerprints of texts."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Shingle hashes counted at a time, so a very long text needs no more memory than a short one.
HASHES_AT_ONCE = 1 << 16


def simhash(text: bytes | None, shingle_words: int) -> int:
    """64-bit SimHash of a UTF-8 text: a bit is 1 if it is set in over half the shingle hashes.

    Words are the runs between ASCII white space after lower-casing A-Z. A text of
    fewer words than a shingle is one shingle; a text without words (or null) gives 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = iter([b" ".join(words)])
        total = 1
    else:
        shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(shingle_words))))
        total = len(words) - shingle_words + 1
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(42))
    ones = np.zeros(64, dtype=np.int64)
    for done in range(0, total, HASHES_AT_ONCE):
        count = min(HASHES_AT_ONCE, total - done)
        block = np.fromiter(hashes, dtype=">u8", count=count)
        ones += np.unpackbits(block.view(np.uint8).reshape(count, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``(doc_id, text_hash, fp)`` of every row, ``fp`` being the fingerprint as a signed long."""

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter(
                (simhash(text.as_py(), shingle_words) for text in batch.column(2)),
                dtype=np.uint64,
                count=batch.num_rows,
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(values.view(np.int64))],
                names=["doc_id", "text_hash", "fp"],
            )

    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.xxhash64(text_col).alias("text_hash"),
        F.col(text_col).cast("binary").alias("text"),
    ).mapInArrow(fingerprints, "doc_id long, text_hash long, fp long")
