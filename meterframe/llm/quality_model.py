"""A quality classifier trained by co-training on the text and on the page's metadata.

Two logistic models see different things: one the text's characters and repetition, the other
language, source, size and layout. Round by round each labels the pages it is surest about
for the other to learn from, so a few labels go a long way. Both are then calibrated together
on labels kept aside, and their combined score judges every document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterframe.plans.catalog import read_table

# Labelled and unlabelled documents learned from, drawn by a hash of their ids.
LABELLED_SAMPLE = 4000
UNLABELLED_SAMPLE = 4000
ROUNDS = 5
# Documents each model labels for the other in a round, as a share of the unlabelled sample.
CONFIDENT_SHARE = 0.05
# Every fourth labelled document is kept aside for calibration.
ASIDE = 4
# Buckets for language and source.
NAME_BUCKETS = 64
KEEP_FROM = 0.5

# Bytes counted as one kind each; other ASCII marks are kinds of their own.
_KINDS = np.zeros(256, dtype=np.int64)
_KINDS[128:] = 1
_KINDS[ord("a") : ord("z") + 1] = 2
_KINDS[ord("A") : ord("Z") + 1] = 3
_KINDS[ord("0") : ord("9") + 1] = 4
_MARKS = [code for code in range(32, 127) if not _KINDS[code]]
_KINDS[_MARKS] = np.arange(5, 5 + len(_MARKS))
_KINDS_TOTAL = 5 + len(_MARKS)


def text_view(text: bytes) -> np.ndarray:
    """Shares of kinds of characters, mean word length and how little words and lines repeat."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    kinds = np.bincount(_KINDS, weights=counts, minlength=_KINDS_TOTAL)
    words, lines = text.split(), text.split(b"\n")
    many = max(len(words), 1)
    pairs = zip(words, words[1:])
    figures = [
        (len(text) - counts[32] - counts[10]) / many / 10,
        len(set(zip(words, words[1:], words[2:]))) / max(len(words) - 2, 1) if len(words) > 2 else 1,
        sum(a == b for a, b in pairs) / many,
        len(set(lines)) / len(lines),
    ]
    return np.concatenate([np.sqrt(kinds / max(len(text), 1)), figures])


def page_view(size: int, lines: int, lang: str | None, source: str | None) -> np.ndarray:
    """Size, layout, language and source of a page."""
    names = np.zeros(2 * NAME_BUCKETS)
    names[zlib.crc32((lang or "").encode()) % NAME_BUCKETS] = 1
    names[NAME_BUCKETS + zlib.crc32((source or "").encode()) % NAME_BUCKETS] = 1
    layout = [np.log1p(size), np.log1p(lines), np.log1p(size / (lines + 1))]
    return np.concatenate([layout, names])


def views(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Both views of a batch of ``(text, lang, source)``."""
    rows = zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist())
    texts, pages = [], []
    for value, lang, source in rows:
        text = value.as_py() or b""
        texts.append(text_view(text))
        pages.append(page_view(len(text), text.count(b"\n"), lang, source))
    return np.array(texts), np.array(pages)


class Logistic:
    """Logistic regression on standardised figures, fitted by Newton's method."""

    def __init__(self, figures: np.ndarray, labels: np.ndarray, penalty: float = 1.0):
        self.mean, self.spread = figures.mean(axis=0), figures.std(axis=0) + 1e-3
        inputs = self._inputs(figures)
        self.weights = np.zeros(inputs.shape[1])
        ridge = np.eye(inputs.shape[1]) * penalty
        ridge[-1, -1] = 1e-6
        for _ in range(15):
            chance = sigmoid(inputs @ self.weights)
            slope = inputs.T @ (chance - labels) + ridge @ self.weights
            bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + ridge
            self.weights -= np.linalg.solve(bend, slope)

    def _inputs(self, figures: np.ndarray) -> np.ndarray:
        scaled = np.clip((figures - self.mean) / self.spread, -8, 8)
        return np.column_stack([scaled, np.ones(len(figures))])

    def logits(self, figures: np.ndarray) -> np.ndarray:
        return np.clip(self._inputs(figures) @ self.weights, -30, 30)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


class QualityModel:
    """Both views' models and the calibration that combines them."""

    def __init__(
        self, labelled: tuple[np.ndarray, ...], labels: np.ndarray, unlabelled: tuple[np.ndarray, ...]
    ):
        aside = np.arange(len(labels)) % ASIDE == 0
        known = [view[~aside] for view in labelled]
        answers = [labels[~aside], labels[~aside]]
        free = np.ones(len(unlabelled[0]), dtype=bool)
        for number in range(ROUNDS + 1):
            self.models = [Logistic(view, answer) for view, answer in zip(known, answers)]
            if number == ROUNDS or not free.any():
                break
            taught = [
                self._surest(model.logits(view), free, labels.mean())
                for model, view in zip(self.models, unlabelled)
            ]
            for learner, (rows, answer) in enumerate(reversed(taught)):
                known[learner] = np.concatenate([known[learner], unlabelled[learner][rows]])
                answers[learner] = np.concatenate([answers[learner], answer])
            for rows, _ in taught:
                free[rows] = False
        self.combined = Logistic(self._both([view[aside] for view in labelled]), labels[aside])

    @staticmethod
    def _surest(logits: np.ndarray, free: np.ndarray, good: float) -> tuple[np.ndarray, np.ndarray]:
        """Free documents a model is surest are good or bad, in the labels' proportion."""
        rows = np.flatnonzero(free)
        order = rows[np.argsort(logits[rows], kind="stable")]
        count = max(2, int(len(free) * CONFIDENT_SHARE))
        bad = order[: max(1, round(count * (1 - good)))]
        best = order[len(bad) :][-max(1, round(count * good)) :]
        sure = np.concatenate([bad[logits[bad] < -1], best[logits[best] > 1]])
        return sure, (logits[sure] > 0).astype(float)

    def _both(self, figures: list[np.ndarray]) -> np.ndarray:
        return np.column_stack([model.logits(view) for model, view in zip(self.models, figures)])

    def score(self, figures: tuple[np.ndarray, ...]) -> np.ndarray:
        return sigmoid(self.combined.logits(self._both(list(figures))))


def _drawn(name: str, size: int, wanted: int):
    """Whether an id's hash falls in the share that gives about ``wanted`` of ``size`` rows."""
    return F.pmod(F.xxhash64(F.col(name), F.lit(wanted)), F.lit(1 << 30)) < int(
        min(1.0, wanted / max(size, 1)) * (1 << 30)
    )


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "quality") -> QualityModel | None:
    """Train on bounded samples of ``docs`` and of ``labels (doc_id, <label_col>)``.

    None without at least ``2 * ASIDE`` labels of either kind.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col("doc_id").isNotNull())
    answers = (
        known.where(_drawn("doc_id", known.count(), LABELLED_SAMPLE))
        .select("doc_id", F.col(label_col).cast("int").alias("answer"))
        .limit(2 * LABELLED_SAMPLE)
    )
    pages = docs.select("doc_id", F.col("text").cast("binary").alias("text"), "lang", "source")
    pool = pages.where(_drawn("doc_id", docs.count(), UNLABELLED_SAMPLE)).withColumn(
        "answer", F.lit(None).cast("int")
    )
    drawn = pages.join(F.broadcast(answers), "doc_id").unionByName(pool.limit(2 * UNLABELLED_SAMPLE))
    width = len(text_view(b"")) + len(page_view(0, 0, None, None))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                both = np.column_stack(views(batch.select(["text", "lang", "source"])))
                figures = pa.FixedSizeListArray.from_arrays(pa.array(both.ravel()), width)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], batch["answer"], figures.cast(pa.list_(pa.float64()))],
                    names=["doc_id", "answer", "figures"],
                )

    rows = drawn.mapInArrow(measure, "doc_id long, answer int, figures array<double>").toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("answer", "ascending")])
    answer = rows["answer"].to_numpy()
    if min((answer == 0).sum(), (answer == 1).sum()) < 2 * ASIDE:
        return None
    figures = rows["figures"].combine_chunks().flatten().to_numpy().reshape(-1, width)
    split = len(text_view(b""))
    labelled = ~np.isnan(answer.astype(float))
    sides = [figures[:, :split], figures[:, split:]]
    return QualityModel(
        tuple(side[labelled] for side in sides),
        answer[labelled].astype(float),
        tuple(side[~labelled] for side in sides),
    )


def score_documents(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """All rows of ``docs`` with ``quality_score``, the chance from 0 to 1 that a text is good.

    Null texts count as empty, null languages and sources as names of their own. Without a
    model every score is 1, so nothing is rejected.
    """
    if model is None:
        return docs.withColumn("quality_score", F.lit(1.0))

    @F.arrow_udf("double")
    def score(text: pa.Array, lang: pa.Array, source: pa.Array) -> pa.Array:
        if not len(text):
            return pa.array([], pa.float64())
        return pa.array(model.score(views(pa.RecordBatch.from_arrays([text, lang, source], ["t", "l", "s"]))))

    return docs.withColumn("quality_score", score(F.col("text").cast("binary"), "lang", "source"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not judged to be of low quality."""
    scored = score_documents(docs, fit(docs, labels))
    return scored.where(F.col("quality_score") >= KEEP_FROM).select(*docs.columns)


def scored_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit(docs, read_table(spark, tables_dir, "labels"))
    return score_documents(docs, model).select(
        "doc_id",
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= KEEP_FROM).alias("kept"),
    )
