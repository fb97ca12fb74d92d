"""Fill-in-the-middle training texts: the middle of a text moves behind what follows it.

A text is cut at line ends into prefix, middle and suffix. Marks are set before the parts, and
the parts change places within the text's own bytes: to exchange two neighbours, each is
reversed, then both together. The same exchange the other way restores the text exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterframe.plans.catalog import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
# Bytes reversed at a time, so a long text needs no second copy of itself.
CHUNK = 1 << 16


@dataclass(frozen=True)
class Recipe:
    """How often texts are rearranged, and how often with the suffix first, in percent.

    ``seed`` and a document's id decide on its cuts and form.
    """

    seed: int = 7
    rate: int = 100
    suffix_first: int = 50

    def draws(self, doc_id: int | None) -> list[int]:
        """Four numbers below 2**32 for a document; those without an id share theirs."""
        digest = sha256(f"{self.seed}:{'' if doc_id is None else doc_id}".encode()).digest()
        return np.frombuffer(digest[:16], ">u4").tolist()


def reverse(data: np.ndarray, start: int, end: int) -> None:
    """Reverse the bytes from ``start`` to ``end`` in place."""
    while end - start > 1:
        step = min(CHUNK, (end - start) // 2)
        left = data[start : start + step].copy()
        data[start : start + step] = data[end - step : end][::-1]
        data[end - step : end] = left[::-1]
        start, end = start + step, end - step


def exchange(text: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange the bytes from ``start`` to ``middle`` with those from there to ``end``, in place."""
    data = np.frombuffer(text, np.uint8)
    reverse(data, start, middle)
    reverse(data, middle, end)
    reverse(data, start, end)


def line_end(text: bytes, lines: int) -> int:
    """Where the first ``lines`` lines end."""
    place = 0
    for _ in range(lines):
        place = text.find(b"\n", place) + 1 or len(text)
    return place


def count_lines(text: bytes) -> int:
    return text.count(b"\n") + (bool(text) and not text.endswith(b"\n"))


def rearrange(text: bytes, doc_id: int | None, recipe: Recipe) -> tuple[bytearray, str, int | None, int | None]:
    """The rearranged text, its form, and the code points of its prefix and middle.

    Forms are ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) and ``plain``: texts that
    are empty, hold a mark themselves or are left out by the recipe's rate stay as they are.
    """
    first, second, third, fourth = recipe.draws(doc_id)
    marked = any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE))
    if not text or marked or third % 100 >= recipe.rate:
        return bytearray(text), "plain", None, None
    choices = count_lines(text) + 1
    cuts = sorted((first % choices, second % choices))
    low = line_end(text, cuts[0])
    high = low + line_end(text[low:], cuts[1] - cuts[0])
    sizes = len(text[:low].decode()), len(text[low:high].decode())
    moved = bytearray(text)
    for place, mark in ((high, SUFFIX), (low, MIDDLE), (0, PREFIX)):
        moved[place:place] = mark
    middle = low + len(PREFIX)
    suffix = high + len(PREFIX) + len(MIDDLE)
    if fourth % 100 < recipe.suffix_first:
        exchange(moved, 0, suffix, len(moved))
        return moved, "spm", *sizes
    exchange(moved, middle, suffix, len(moved))
    return moved, "psm", *sizes


def restore(output: bytes, form: str) -> bytes:
    """The text that ``rearrange`` made ``output`` of."""
    text = bytearray(output)
    if form == "plain":
        return bytes(text)
    start = output.index(SUFFIX)
    exchange(text, start, output.index(PREFIX if form == "spm" else MIDDLE), len(text))
    for mark in (SUFFIX, MIDDLE, PREFIX):
        place = text.index(mark)
        del text[place : place + len(mark)]
    return bytes(text)


def fill_in_middle(
    docs: DataFrame, recipe: Recipe = Recipe(), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output)`` of every row.

    ``n`` counts the text's lines, and ``output`` is the rearranged text in UTF-8; see ``rearrange``.
    A null text counts as an empty one. Repeated rows are rearranged alike, since the id decides.
    Other columns are ignored.
    """
    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            ("n", pa.int64()),
            ("form", pa.string()),
            ("prefix_chars", pa.int64()),
            ("middle_chars", pa.int64()),
            ("output", pa.binary()),
        ]
    )

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or b""
                output, *parts = rearrange(text, doc_id, recipe)
                rows.append((doc_id, count_lines(text), *parts, bytes(output)))
            columns = zip(*rows) if rows else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, field.type) for values, field in zip(columns, schema)], schema=schema
            )

    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text")
    ).mapInArrow(
        transform,
        "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary",
    )


def restored_texts(arranged: DataFrame) -> DataFrame:
    """Add ``restored``, the original text in UTF-8, to the rows of ``fill_in_middle``."""

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            form, output = batch.column("form").to_pylist(), batch.column("output")
            texts = [restore(text.as_py(), kind) for text, kind in zip(output, form)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, "restored"]
            )

    fields = ", ".join(f"{name} {kind}" for name, kind in arranged.dtypes)
    return arranged.mapInArrow(rebuild, f"{fields}, restored binary")


def rearranged_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form, cuts and digests of every document's rearranged and restored text."""
    return restored_texts(fill_in_middle(read_table(spark, tables_dir, "documents"))).select(
        *("doc_id", "n", "form", "prefix_chars", "middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"),
    )
