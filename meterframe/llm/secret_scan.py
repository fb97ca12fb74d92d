"""Finding credentials in texts, with a random forest that removes false positives.

Values assigned to a credential's name, passwords in URLs, and long unbroken strings with digits
or inner capitals are candidates. Many are words, numbers, names, paths or digests. A forest
trained on labelled findings tells them apart by length, character transitions, dictionary
coverage, the document's path and the words beside them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterframe.llm.forest import Forest
from meterframe.llm.secret_samples import labelled_texts
from meterframe.plans.catalog import read_table
from meterframe.session import checkpoint_root

CANDIDATE = re.compile(r"[A-Za-z0-9+/_\-=.]{16,}")
# A name and the value assigned to it are told apart; trailing signs only pad a value.
ASSIGNED_PART = re.compile(r"[^=]+(?:=+$)?")
UNLIKE_WORDS = re.compile(r"[0-9]|[a-z][A-Z]")
BEFORE, AFTER = 48, 16

# Whatever is assigned to a name like these is a candidate, however short.
ASSIGNMENT = (
    r"(?:token|secret|passwo?r?d|pwd|passphrase|credential|api[_-]?key|access[_-]?key|private[_-]?key)"
    r"\w{0,40}[\"']?\s*[:=]+\s*"
)
URL_USER = r"://[^\s:/@]*:"
# A quoted value goes on to its closing quote. Another one ends at a space, a quote that ends
# a word, a tag or the next assignment, and isn't an assignment to a credential's name itself.
CREDENTIAL_VALUE = re.compile(
    rf"(?i){ASSIGNMENT}(?:([\"'])(?P<quoted>(?:\\.|(?!\1)[^\\\n])+)\1"
    rf"|[\"']?(?!{ASSIGNMENT})(?P<plain>(?:(?![\"'`](?!\w)|</?\w|[&,;][\"']?\w{{1,40}}[\"']?[:=])\S)+))"
)
URL_PASSWORD = re.compile(rf"{URL_USER}([^\s/]+)@")
URL_QUERY = re.compile(r"[?&][\w.\-]*$")
CLOSING = ".,;:)]}>"
PLACEHOLDER = "[secret removed]"

# Different reviewed findings of either verdict that the forest learns from.
REVIEWED_SAMPLE = 3000
# The dictionary: words that are at least one in so many, and their greatest length.
RAREST_WORD = 100_000
LONGEST_WORD = 24
# Findings that a word must stand in before it says anything.
LEAST_SEEN = 5
SECRET_FROM = 0.5

FINDINGS = "doc_id long, path string, start long, value string, before string, after string"


def candidates(text: str | None) -> list[tuple[int, str, str, str]]:
    """``(start, value, before, after)`` of every string that may be a credential.

    Strings within a longer value are named too if that has spaces or is a URL with a password.
    """
    text = text or ""
    spans = {match.span(1) for match in URL_PASSWORD.finditer(text)}
    whole = []
    match = CREDENTIAL_VALUE.search(text)
    while match:
        start, end = match.span(match.lastgroup)
        value = match[match.lastgroup]
        if match.lastgroup == "plain":
            if URL_QUERY.search(text[max(0, match.start() - BEFORE) : match.start()]):
                value = value.split("&")[0]
                end = start + len(value)
            value = value.rstrip(CLOSING)
        if value.strip():
            spans.add((start, start + len(value)))
        spaced = any(map(str.isspace, value))
        if not spaced:
            whole.append((start, end))
        match = CREDENTIAL_VALUE.search(text, start if spaced else end)
    place = 0
    for match in CANDIDATE.finditer(text):
        for part in ASSIGNED_PART.finditer(match[0]):
            start, end = match.start() + part.start(), match.start() + part.end()
            while place < len(whole) and whole[place][1] <= start:
                place += 1
            within = place < len(whole) and whole[place][0] <= start and end <= whole[place][1]
            if not within and UNLIKE_WORDS.search(part[0]):
                spans.add((start, end))
    return [
        (start, text[start:end], text[max(0, start - BEFORE) : start], text[end : end + AFTER])
        for start, end in sorted(spans)
    ]


def find_candidates(docs: DataFrame, id_col: str, text_col: str, path_col: str) -> DataFrame:
    """All candidates of whole texts, with the text beside them."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "path", "start", "value", "before", "after"]
        types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
        for batch in batches:
            ids, paths = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            rows = [
                (doc_id, path, *found)
                for doc_id, path, text in zip(ids, paths, batch.column(2))
                for found in candidates(text.as_py())
            ]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, types)], names=names
            )

    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(path_col).cast("string").alias("path"),
        F.col(text_col).cast("string").alias("text"),
    ).mapInArrow(find, FINDINGS)


def pieces_of(text: str) -> list[str]:
    """The lower-case words of a text or of a name such as ``dbPassword`` or ``DB_PASSWORD``."""
    return [part.lower() for part in re.findall(r"[^\W\d_a-z]*[^\W\d_A-Z]+|[^\W\d_]+", text) if len(part) > 1]


def common_words(docs: DataFrame, text_col: str) -> list[str]:
    """Words that occur more than once in all whole texts and make up a fair share of them.

    At most ``RAREST_WORD`` words can have that share, whatever the size of the corpus.
    """
    checkpoint_root(docs.sparkSession)
    words = F.split(F.lower(F.col(text_col).cast("string")), r"[^\p{L}]+")
    counted = docs.select(F.explode(words).alias("word")).groupBy("word").count()
    repeated = counted.where((F.col("count") > 1) & F.length("word").between(2, LONGEST_WORD)).checkpoint()
    total = repeated.agg(F.sum("count")).first()[0] or 0
    return [row.word for row in repeated.where(F.col("count") >= total / RAREST_WORD).collect()]


class Language:
    """Common words, and the character transitions within them."""

    def __init__(self, words: list[str]):
        self.words = set(words)
        pairs = np.full((128, 128), 0.5)
        codes = self._codes(" ".join(sorted(self.words)))
        np.add.at(pairs, (codes[:-1], codes[1:]), 1)
        self.transitions = np.log(pairs / pairs.sum(axis=1, keepdims=True))

    @staticmethod
    def _codes(text: str) -> np.ndarray:
        return np.minimum(np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8), 127)

    def surprise(self, value: str) -> float:
        codes = self._codes(value)
        if len(codes) < 2:
            return 0.0
        return -float(self.transitions[codes[:-1], codes[1:]].mean())

    def coverage(self, value: str) -> float:
        return sum(len(part) for part in pieces_of(value) if part in self.words) / len(value)


class Evidence:
    """How much more often a word goes with credentials than with other findings."""

    def __init__(self, texts: list[str], labels: list[bool]):
        seen = {True: Counter(), False: Counter()}
        for text, label in zip(texts, labels):
            seen[label].update(set(pieces_of(text)))
        total = {label: labels.count(label) + 4 for label in seen}
        self.weights = {
            word: math.log((seen[True][word] + 2) / total[True]) - math.log((seen[False][word] + 2) / total[False])
            for word in seen[True] | seen[False]
            if seen[True][word] + seen[False][word] >= LEAST_SEEN
        }

    def of(self, text: str) -> tuple[float, float]:
        """The least and the greatest weight of a text's words; 0 for unknown ones."""
        weights = [self.weights.get(word, 0.0) for word in pieces_of(text)] or [0.0]
        return min(weights), max(weights)


def neighbours(before: str) -> tuple[str, str]:
    """The name or word next to a value, and the three before that."""
    near = re.findall(r"\w+", before)[-4:]
    return (near[-1] if near else "", " ".join(near[:-1]))


class SecretModel:
    """A forest, with the language and the words that it compares findings with."""

    def __init__(self, findings: list[tuple], labels: list[bool], words: list[str]):
        """``findings`` are ``(value, before, after, path)``; ``words`` are the common ones of texts."""
        ordinary = [word for _, before, _, _ in findings for word in pieces_of(before)]
        self.language = Language([*words, *(word for word, n in Counter(ordinary).items() if n >= LEAST_SEEN)])
        self.own = Evidence([value for value, *_ in findings], labels)
        self.next = Evidence([neighbours(before)[0] for _, before, _, _ in findings], labels)
        self.near = Evidence([neighbours(before)[1] for _, before, _, _ in findings], labels)
        self.places = Evidence([path or "" for *_, path in findings], labels)
        self.forest = Forest(np.array([self.figures(*f) for f in findings]), np.array(labels, dtype=float))

    def figures(self, value: str, before: str, after: str, path: str | None) -> list[float]:
        """What the forest sees of a finding."""
        size = len(value)
        shares = np.array(list(Counter(value).values())) / size
        name, others = neighbours(before)
        return [
            size,
            self.language.surprise(value),
            self.language.coverage(value),
            -float((shares * np.log2(shares)).sum()),
            sum(map(str.isdigit, value)) / size,
            float(any(map(str.isdigit, value))),
            sum(map(str.isupper, value)) / size,
            sum(c in "0123456789abcdefABCDEF-" for c in value) / size,
            sum(not c.isalnum() for c in value) / size,
            sum(c in "()[]{}<>$%*" for c in value) / size,
            float(before.rstrip("\"' ")[-1:] == "="),
            float(before.rstrip("\"' ")[-1:] == ":"),
            float(before[-1:].isspace()),
            float(before[-1:] in ("'", '"') and after[:1] == before[-1:]),
            *self.own.of(value),
            *self.next.of(name),
            *self.near.of(others),
            *self.places.of(path or ""),
            (path or "").count("/"),
        ]

    def score(self, findings: list[tuple]) -> np.ndarray:
        """The forest's share of votes for a credential."""
        if not findings:
            return np.zeros(0)
        return self.forest.predict(np.array([self.figures(*finding) for finding in findings]))


def sample_findings() -> list[tuple[tuple, bool]]:
    """Made-up findings as the scan would meet them, each with whether it is a credential."""
    found = []
    for before, value, after, path, secret in labelled_texts():
        span = range(len(before), len(before) + len(value))
        for start, seen, *beside in candidates(before + value + after):
            if start in span or span.start in range(start, start + len(seen)):
                found.append(((seen, *beside, path), secret))
    return found


def train(
    docs: DataFrame,
    reviewed: DataFrame | None = None,
    text_col: str = "text",
    most_reviewed: int = REVIEWED_SAMPLE,
) -> SecretModel:
    """Learn from made-up findings and from reviewed ones, if there are any.

    ``reviewed`` has ``value, before, after, path, is_secret``; of each verdict, at most
    ``most_reviewed`` different findings are drawn, by their hash. The dictionary is counted
    over all whole texts of ``docs``.
    """
    known = sample_findings()
    if reviewed is not None:
        columns = ["value", "before", "after", "path"]
        different = reviewed.where("length(value) > 0").select(*columns, "is_secret").distinct()
        for verdict in (True, False):
            drawn = different.where(F.col("is_secret") == verdict).orderBy(F.xxhash64(*columns), *columns)
            for row in drawn.limit(most_reviewed).collect():
                known.append(((row.value, row.before or "", row.after or "", row.path), verdict))
    findings, labels = zip(*known)
    return SecretModel(list(findings), list(labels), common_words(docs, text_col))


def scan(
    docs: DataFrame,
    reviewed: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str = "source",
) -> DataFrame:
    """``(doc_id, start, value, score, is_secret)`` of every candidate in whole texts.

    ``start`` counts characters. ``reviewed`` holds findings to learn from, as in ``train``.
    A null or empty text has no candidates; repeated rows are scanned each; other columns of
    ``docs`` are ignored.
    """
    model = train(docs, reviewed, text_col)

    @F.arrow_udf("double")
    def judge(value: pa.Array, before: pa.Array, after: pa.Array, path: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in (value, before, after, path)))
        return pa.array(model.score(list(rows)), pa.float64())

    found = find_candidates(docs, id_col, text_col, path_col)
    return found.withColumn("score", judge("value", "before", "after", "path")).select(
        "doc_id", "start", "value", "score", (F.col("score") >= SECRET_FROM).alias("is_secret")
    )


def redact(
    docs: DataFrame,
    reviewed: DataFrame | None = None,
    text_col: str = "text",
    path_col: str = "source",
) -> DataFrame:
    """All rows, with the credentials that ``scan`` finds in their texts replaced by a placeholder.

    Null and empty texts, and those without credentials, stay as they are; repeated rows are
    treated alike, and other columns are kept.
    """
    model = train(docs, reviewed, text_col)

    def clean(text: str | None, path: str | None) -> str | None:
        found = candidates(text)
        kept, done = [], 0
        for (start, value, *_), score in zip(found, model.score([(*f[1:], path) for f in found])):
            if score >= SECRET_FROM:
                if start >= done:
                    kept += [text[done:start], PLACEHOLDER]
                done = max(done, start + len(value))
        return "".join([*kept, text[done:]]) if kept else text

    @F.arrow_udf("string")
    def cleaned(texts: pa.Array, paths: pa.Array) -> pa.Array:
        rows = zip(texts, paths.to_pylist())
        return pa.array([clean(text.as_py(), path) for text, path in rows], pa.string())

    return docs.withColumn(text_col, cleaned(F.col(text_col), F.col(path_col).cast("string")))


def found_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The credentials in all documents: where they stand, and how sure the forest is.

    The values themselves are left out, so that the report can be passed on.
    """
    return corpus_secrets(spark, tables_dir).where("is_secret").drop("is_secret")


def corpus_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates for credentials in all documents, with their scores and verdicts."""
    return scan(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "start", F.length("value").alias("length"), "score", "is_secret"
    )
