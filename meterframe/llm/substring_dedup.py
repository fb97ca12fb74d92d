"""Removing passages that occur more than once in a corpus, in one document or several.

Texts are recompressed into symbols (see ``recompression``). Every window of words is filed
under a high-level symbol it contains, equal windows under the same one, so only windows
around a shared symbol have to meet. There they are compared by their own hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterframe.llm.recompression import anchors, mix, window_codes
from meterframe.plans.catalog import read_table
from meterframe.session import checkpoint_root

# Words recompressed at a time; a text is never cut, so a longer one is taken alone.
WORDS_AT_ONCE = 1 << 18
# Bytes kept of a window's hash, beside the 64 bits of its symbol's name.
CODE_BYTES = 6

# Symbols that name over one in so many stretches of a sample of texts are common.
COMMON = 1000
SAMPLE_TEXTS = 2000

STRETCHES = "symbol long, doc_id long, version long, start int, codes binary, windows long"
REPEATS = "doc_id long, version long, start int, windows long"


def common_symbols(texts: DataFrame, window: int) -> list[int]:
    """Symbols that would gather a large share of all stretches, told from a sample of texts.

    There are at most ``COMMON``. They only decide where windows meet, not which repeat.
    """
    share = min(1.0, 1.5 * SAMPLE_TEXTS / max(1, texts.count()))
    drawn = F.pmod(F.xxhash64("version", "doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = filed_windows(texts.where(drawn).limit(2 * SAMPLE_TEXTS), window, [])
    counts = sample.groupBy("symbol").count()
    top = counts.orderBy(F.desc("count"), "symbol").limit(COMMON + 1).collect()
    total = sum(row["count"] for row in top)
    return sorted(row.symbol for row in top[:COMMON] if row["count"] > max(20, total // COMMON))


def filed_windows(texts: DataFrame, window: int, common: list[int]) -> DataFrame:
    """Windows of all texts ``(doc_id, version, text)``, in stretches filed under one symbol.

    A stretch holds the hashes of consecutive windows, the first of which starts at word
    ``start``; they contain the same occurrence of the symbol, so there are at most ``window``.
    Windows with a symbol in ``common`` are each filed under their own hash instead. Of windows
    that repeat among the texts read together, one copy is filed; all are also told at once,
    as bits of ``windows`` in rows without hashes.
    """

    often = np.array(common, dtype=np.int64).view(np.uint64)

    def stretches(ids: list, versions: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        sizes = np.array([len(text) for text in texts])
        words = np.fromiter(
            (code for text in texts for code in map(xxhash.xxh64_intdigest, text, repeat(0))),
            dtype=np.uint64,
            count=sizes.sum(),
        )
        codes = window_codes(words, window)
        names, places = anchors(words, codes, window)
        alone = np.flatnonzero(np.isin(names, often))
        names[alone], places[alone] = codes[alone], -1 - alone
        owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        whole = owner[: len(codes)] == owner[window - 1 :]
        at = np.flatnonzero(whole)
        begins = np.cumsum(sizes) - sizes
        again, copies = _repeats(codes[at])
        told = at[again]
        filed = np.delete(at, copies)

        names, places, owners = names[filed], places[filed], owner[filed]
        new = np.ones(len(filed), dtype=bool)
        new[1:] = filed[1:] != filed[:-1] + 1
        for part in (names, places, owners):
            new[1:] |= part[1:] != part[:-1]
        first = np.flatnonzero(new)
        offsets = np.append(first, len(filed)) * CODE_BYTES
        data = np.ascontiguousarray(codes[filed].view(np.uint8).reshape(-1, 8)[:, :CODE_BYTES])

        # Told windows in blocks of 64, each with its document's first word as block 0.
        place = told - begins[owner[told]]
        block = place // 64
        fresh = np.ones(len(told), dtype=bool)
        fresh[1:] = (block[1:] != block[:-1]) | (owner[told][1:] != owner[told][:-1])
        lead = np.flatnonzero(fresh)
        bits = np.uint64(1) << (place % 64).astype(np.uint64)
        windows = np.bitwise_or.reduceat(bits, lead) if len(lead) else bits

        owners = np.concatenate([owners[first], owner[told][lead]])
        starts = np.concatenate([filed[first] - begins[owners[: len(first)]], block[lead] * 64])
        symbols = np.concatenate([names[first], mix(told[lead].astype(np.uint64))])
        offsets = np.concatenate([offsets, np.full(len(lead), offsets[-1])]).astype(np.int32)
        columns = {
            "symbol": pa.array(symbols.view(np.int64)),
            "doc_id": pa.array(ids, pa.int64()).take(pa.array(owners)),
            "version": pa.array(versions, pa.int64()).take(pa.array(owners)),
            "start": pa.array(starts.astype(np.int32)),
            "codes": pa.Array.from_buffers(
                pa.binary(), len(owners), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
            ),
            "windows": pa.array(np.concatenate([np.zeros(len(first), np.uint64), windows]).view(np.int64)),
        }
        return pa.RecordBatch.from_pydict(columns)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions, held, words = [], [], [], 0
            rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2))
            for doc_id, version, text in rows:
                split = (text.as_py() or b"").split()
                if len(split) < window:
                    continue
                ids.append(doc_id)
                versions.append(version)
                held.append(split)
                words += len(split)
                if words >= WORDS_AT_ONCE:
                    yield stretches(ids, versions, held)
                    ids, versions, held, words = [], [], [], 0
            if ids:
                yield stretches(ids, versions, held)

    return texts.select("doc_id", "version", "text").mapInArrow(file, STRETCHES)


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key occurs more than once, and the places of all but its first occurrence."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    copies = order[1:][same]
    again = np.zeros(len(keys), dtype=bool)
    again[copies] = True
    again[order[:-1][same]] = True
    return again, copies


def repeated_windows(filed: DataFrame) -> DataFrame:
    """``(doc_id, version, start, windows)``: bit ``k`` is set if the window at ``start + k`` repeats.

    Stretches meet by symbol, in sorted order, and are read as a stream. Of a symbol that goes
    on in the next batch only one copy of each different window is kept, so a passage with
    any number of copies needs little memory.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[str, np.ndarray] | None = None
        for batch in batches:
            known = pc.not_equal(batch["windows"], 0)
            yield batch.filter(known).select(["doc_id", "version", "start", "windows"])
            batch = batch.filter(pc.invert(known))
            if not batch.num_rows:
                continue
            rows = _read_stretches(batch)
            if kept is not None and len(kept["symbol"]) and kept["symbol"][0] == rows["symbol"][0]:
                rows = {name: np.concatenate([kept[name], rows[name]]) for name in rows}
            found, kept = _compare(rows)
            if len(found["start"]):
                yield pa.RecordBatch.from_pydict(found)

    return filed.repartition("symbol").sortWithinPartitions("symbol").mapInArrow(find, REPEATS)


def _read_stretches(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    """The windows of a batch, one row each; ``row`` numbers their stretches, from 0 up."""
    column = batch.column(4)
    bounds = np.frombuffer(column.buffers()[1], np.int32)
    bounds = bounds[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    sizes = np.diff(bounds) // CODE_BYTES
    codes = np.zeros((sizes.sum(), 8), dtype=np.uint8)
    codes[:, :CODE_BYTES] = data.reshape(-1, CODE_BYTES)
    row = np.repeat(np.arange(len(sizes)), sizes)
    symbol, version, start = (batch.column(k).to_numpy() for k in (0, 2, 3))
    missing = np.asarray(batch.column(1).is_null())
    doc_id = batch.column(1).fill_null(0).to_numpy()
    place = np.arange(len(row)) - (np.cumsum(sizes) - sizes)[row]
    return {
        "symbol": symbol[row],
        "code": codes.view(np.uint64)[:, 0],
        "doc_id": doc_id[row],
        "missing": missing[row],
        "version": version[row],
        "start": start[row],
        "place": place.astype(np.uint64),
        "told": np.zeros(len(row), dtype=bool),
    }


def _compare(windows: dict[str, np.ndarray]) -> tuple[dict[str, pa.Array], dict[str, np.ndarray]]:
    """Repeated windows that were not told yet, and one copy of each window of the last symbol."""
    key = mix(windows["symbol"].view(np.uint64)) ^ windows["code"]
    again, copies = _repeats(key)
    fresh = np.delete(np.arange(len(key)), copies)

    last = fresh[windows["symbol"][fresh] == windows["symbol"][-1]]
    kept = {name: values[last] for name, values in windows.items()}
    kept["told"] = kept["told"] | again[last]

    tell = np.flatnonzero(again & ~windows["told"])
    told = {name: windows[name][tell] for name in ("doc_id", "missing", "version", "start", "place")}
    new = np.ones(len(tell), dtype=bool)
    if len(tell):
        new[1:] = False
        for name in ("doc_id", "missing", "version", "start"):
            new[1:] |= told[name][1:] != told[name][:-1]
    first = np.flatnonzero(new)
    bits = np.uint64(1) << told["place"]
    found = {
        "doc_id": pa.array(told["doc_id"][first], mask=told["missing"][first]),
        "version": pa.array(told["version"][first]),
        "start": pa.array(told["start"][first]),
        "windows": pa.array(
            (np.bitwise_or.reduceat(bits, first) if len(first) else bits).view(np.int64)
        ),
    }
    return found, kept


def _cut(text: bytes | None, starts: np.ndarray, windows: np.ndarray, size: int) -> tuple:
    """Number of words, number removed, and the kept words joined by one space."""
    words = text.split() if text else []
    if not len(starts):
        return len(words), 0, b" ".join(words)
    bits = np.unpackbits(windows.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    row, place = np.nonzero(bits)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, starts[row] + place, 1)
    np.add.at(change, starts[row] + place + size, -1)
    keep = np.cumsum(change)[:-1] == 0
    return len(words), len(words) - int(keep.sum()), b" ".join(
        word for word, stays in zip(words, keep.tolist()) if stays
    )


def remove_repeats(
    docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """All rows with their repeated passages removed.

    Adds ``n_words``, ``n_removed`` and ``kept_text``, replacing columns of these names. A
    word goes if a window of ``window`` words (at most 64) covers it whose words also start
    anywhere else, in the same document too; every occurrence goes. ``kept_text`` joins the
    other words by one space. Repeated rows repeat each other's text. A null or empty text
    has no words.
    """
    checkpoint_root(docs.sparkSession)
    version = F.xxhash64(F.col(text_col).cast("string"))
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        version.alias("version"),
        F.col(text_col).cast("string").cast("binary").alias("text"),
    )
    filed = filed_windows(texts, window, common_symbols(texts, window))
    # Copies of a row tell the same windows, which are merged before they are gathered.
    repeats = (
        repeated_windows(filed)
        .groupBy("doc_id", "version", "start")
        .agg(F.bit_or("windows").alias("windows"))
        .groupBy(F.col("doc_id").alias("_repeats_id"), F.col("version").alias("_repeats_version"))
        .agg(F.collect_list("start").alias("_starts"), F.collect_list("windows").alias("_windows"))
    )

    @F.arrow_udf("n_words long, n_removed long, kept_text binary")
    def cut(text: pa.Array, starts: pa.Array, windows: pa.Array) -> pa.Array:
        results = [
            _cut(
                value.as_py(),
                np.array(at.values if at.is_valid else [], dtype=np.int64),
                np.array(found.values if found.is_valid else [], dtype=np.int64),
                window,
            )
            for value, at, found in zip(text, starts, windows)
        ]
        n_words, n_removed, kept = zip(*results) if results else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary())],
            names=["n_words", "n_removed", "kept_text"],
        )

    same = F.col(id_col).cast("long").eqNullSafe(F.col("_repeats_id")) & (
        version == F.col("_repeats_version")
    )
    binary = F.col(text_col).cast("string").cast("binary")
    own = [name for name in docs.columns if name not in ("n_words", "n_removed", "kept_text")]
    return (
        docs.join(repeats, same, "left")
        .withColumn("_cut", cut(binary, "_starts", "_windows"))
        .select(
            *own,
            "_cut.n_words",
            "_cut.n_removed",
            F.col("_cut.kept_text").cast("string").alias("kept_text"),
        )
    )


def corpus_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, with a digest of what is left."""
    return remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )
