"""Language identification with a byte convolutional network, trained and applied in numpy.

Bytes are embedded and convolved with filters of several widths; the strongest response of
each filter in a window feeds a softmax over the languages. A text is cut into windows of
fixed length, all of which are classified in batches, and the windows' log-probabilities
are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterframe.plans.catalog import read_table

WIDTHS = (2, 3, 4)
FILTERS = 8  # of each width
EMBEDDING = 6
WINDOW = 256
# Labelled texts learned from, per language; they are drawn by a hash of their ids.
SAMPLE_PER_LANG = 600
WINDOWS_AT_ONCE = 512
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    """``embedding`` (256, E), ``filters`` (widest, E, all filters), ``output`` and biases."""

    langs: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def spans(self, windows: np.ndarray) -> np.ndarray:
        """Embedded bytes of every position's widest span, one row a position."""
        embedded = self.embedding[windows]
        widest = len(self.filters)
        places = windows.shape[1] - widest + 1
        return np.concatenate([embedded[:, k : k + places] for k in range(widest)], axis=2)

    def responses(self, spans: np.ndarray) -> np.ndarray:
        flat = self.filters.reshape(-1, self.filters.shape[2])
        return spans.reshape(-1, len(flat)) @ flat

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        spans = self.spans(windows)
        pooled = self.responses(spans).reshape(len(windows), spans.shape[1], -1).max(axis=1)
        return log_softmax(np.maximum(pooled + self.filter_bias, 0) @ self.output + self.output_bias)


def log_softmax(scores: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def byte_windows(text: bytes) -> np.ndarray:
    """The whole text in windows; a last short one is padded with spaces."""
    count = -(-len(text) // WINDOW)
    return np.frombuffer(text.ljust(count * WINDOW), np.uint8).reshape(count, WINDOW)


def train(texts: list[bytes], labels: list[str], epochs: int = 12, seed: int = 7) -> ByteNetwork:
    """Fit the network to labelled texts with Adam, one random window of each text an epoch."""
    langs = sorted(set(labels))
    rng = np.random.default_rng(seed)
    target = np.searchsorted(langs, labels)
    total, widest = FILTERS * len(WIDTHS), max(WIDTHS)
    # Narrow filters have zero weights beyond their width.
    reach = np.repeat(WIDTHS, FILTERS)
    mask = (np.arange(widest)[:, None, None] < reach[None, None, :]).astype(np.float32)

    def start(*shape: int, scale: float) -> np.ndarray:
        return (rng.standard_normal(shape) * scale).astype(np.float32)

    net = ByteNetwork(
        langs,
        start(256, EMBEDDING, scale=0.5),
        start(widest, EMBEDDING, total, scale=0.3) * mask,
        np.zeros(total, np.float32),
        start(total, len(langs), scale=0.3),
        np.zeros(len(langs), np.float32),
    )
    names = ["embedding", "filters", "filter_bias", "output", "output_bias"]
    means = {name: np.zeros_like(getattr(net, name)) for name in names}
    squares = {name: np.zeros_like(getattr(net, name)) for name in names}
    windows = [byte_windows(text) for text in texts]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for first in range(0, len(order), 64):
            chosen = order[first : first + 64]
            batch = np.stack([windows[i][rng.integers(len(windows[i]))] for i in chosen])
            gradients = _gradients(net, batch, target[chosen])
            gradients["filters"] *= mask
            step += 1
            for name in names:
                means[name] += 0.1 * (gradients[name] - means[name])
                squares[name] += 0.01 * (gradients[name] ** 2 - squares[name])
                mean, square = means[name] / (1 - 0.9**step), squares[name] / (1 - 0.99**step)
                setattr(net, name, getattr(net, name) - 0.01 * mean / (np.sqrt(square) + 1e-8))
    return net


def _gradients(net: ByteNetwork, batch: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
    """Mean gradients of the cross-entropy over a batch of windows."""
    rows, spans = np.arange(len(batch)), net.spans(batch)
    responses = net.responses(spans).reshape(len(batch), spans.shape[1], -1)
    peak = responses.argmax(axis=1)
    pooled = np.take_along_axis(responses, peak[:, None], axis=1)[:, 0] + net.filter_bias
    hidden = np.maximum(pooled, 0)
    error = np.exp(log_softmax(hidden @ net.output + net.output_bias))
    error[rows, target] -= 1
    error /= len(batch)
    back = (error @ net.output.T) * (pooled > 0)
    at_peak = spans[rows[:, None], peak]
    flat = net.filters.reshape(-1, net.filters.shape[2])
    filters = np.einsum("bfs,bf->sf", at_peak, back).reshape(net.filters.shape)
    to_bytes = np.einsum("bf,sf->bfs", back, flat).reshape(*peak.shape, len(net.filters), -1)
    embedding = np.zeros_like(net.embedding)
    for k in range(len(net.filters)):
        np.add.at(embedding, batch[rows[:, None], peak + k], to_bytes[:, :, k])
    return {
        "embedding": embedding,
        "filters": filters,
        "filter_bias": back.sum(axis=0),
        "output": hidden.T @ error,
        "output_bias": error.sum(axis=0),
    }


def labelled_sample(
    docs: DataFrame, text_col: str, lang_col: str, id_col: str, per_lang: int = SAMPLE_PER_LANG
) -> tuple[list[bytes], list[str]]:
    """About ``per_lang`` texts of every language, chosen by a hash of their ids.

    Each text gives at most 16 windows from its middle, so the sample stays small. The sample's
    order doesn't depend on how the table is partitioned, so neither does what is learned.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0))
    sizes = dict(labelled.groupBy(lang_col).count().collect())
    if not sizes:
        return [], []
    shares = F.create_map(
        *(F.lit(x) for lang, size in sizes.items() for x in (lang, min(1.0, per_lang / size)))
    )
    draw = F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(1_000_000)) / 1_000_000
    length = 16 * WINDOW
    start = F.greatest(F.lit(1), (F.length(text_col) / 2).cast("int") - length // 2)
    rows = (
        labelled.where(draw < F.element_at(shares, F.col(lang_col)))
        .select(F.substring(text_col, start, F.lit(length)).cast("binary").alias("part"), lang_col, draw.alias("draw"))
        .orderBy("draw", lang_col, "part")
        .limit(2 * per_lang * len(sizes))
        .collect()
    )
    return [bytes(row[0]) for row in rows], [row[1] for row in rows]


def predict(
    docs: DataFrame, net: ByteNetwork, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every row from its whole text.

    ``und`` with score 0 stands for a null text or one without letters.
    """

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            means = np.zeros((batch.num_rows, len(net.langs)), dtype=np.float64)
            sizes = np.zeros(batch.num_rows, dtype=np.int64)
            held: list[np.ndarray] = []
            owners: list[int] = []

            def flush() -> None:
                scores = net.log_probabilities(np.concatenate(held))
                np.add.at(means, np.repeat(owners, [len(x) for x in held]), scores)
                held.clear()
                owners.clear()

            waiting = 0
            for row, text in enumerate(batch.column(1)):
                windows = byte_windows(text.as_py() or b"")
                sizes[row] = len(windows)
                for first in range(0, len(windows), WINDOWS_AT_ONCE):
                    held.append(windows[first : first + WINDOWS_AT_ONCE])
                    owners.append(row)
                    waiting += len(held[-1])
                    if waiting >= WINDOWS_AT_ONCE:
                        flush()
                        waiting = 0
            if held:
                flush()
            chances = np.exp(log_softmax(means / np.maximum(sizes, 1)[:, None]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([net.langs[k] for k in chances.argmax(axis=1)], pa.string()),
                    pa.array(chances.max(axis=1)),
                ],
                names=["doc_id", "lang_pred", "score"],
            )

    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")
    )
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    known = rows.where(has_letter).withColumn("text", F.col("text").cast("binary"))
    unknown = rows.where(~has_letter).select(
        "doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    if not net.langs:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return known.mapInArrow(classify, "doc_id long, lang_pred string, score double").union(unknown)


def corpus_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    texts, labels = labelled_sample(docs.where(~held_out), "text", "lang", "doc_id")
    return predict(docs, train(texts, labels)).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "lang_pred",
        "score",
    )
