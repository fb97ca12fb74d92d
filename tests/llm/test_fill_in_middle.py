"""Fill-in-the-middle texts against a plain restatement, and back to the exact text."""

import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from meterframe.llm import fill_in_middle
from meterframe.llm.fill_in_middle import Recipe

# Texts made up for these tests, odd ones among them.
TEXTS = [
    None,
    "",
    "\n",
    "one line",
    "two\nlines\n",
    "\n\n\nblank lines first\nand a last one",
    "holds <S> itself\nand more",
    "almost a mark <P\n>\n<M",
    "Größe 東京 🙂\r\nnaïve café\nend\n",
    "a long one " * 30_000 + "\n" + "line\n" * 70_000,
]


def restated(text, doc_id, rate=100):
    """Number of lines, form, characters before and in the middle, and the rearranged text."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    low, high = sorted(draw % (len(lines) + 1) for draw in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= rate:
        return len(lines), "plain", None, None, text
    if draws[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_and_back(spark):
    rows = [(k, text) for k in range(0, 60, 10) for k, text in enumerate(TEXTS, k)]
    rows += [(None, "no\nid\n"), (3, "one line")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("form", F.lit("clash"))
    found = fill_in_middle.restored_texts(fill_in_middle.fill_in_middle(docs)).collect()
    forms = set()
    for (doc_id, text), row in zip(rows, found):
        *expected, output = restated(text, doc_id)
        assert row.doc_id == doc_id
        assert [row.n, row.form, row.prefix_chars, row.middle_chars] == expected
        assert row.output.decode() == output and row.restored.decode() == (text or "")
        forms.add(row.form)
    assert forms == {"plain", "psm", "spm"}


def test_rate_leaves_texts_plain():
    found = [fill_in_middle.rearrange(b"a\nb\nc\n", k, Recipe(rate=30))[1] for k in range(500)]
    assert found == [restated("a\nb\nc\n", k, rate=30)[1] for k in range(500)]
    assert 0.6 < found.count("plain") / 500 < 0.8


@pytest.mark.parametrize("sizes", [(0, 5), (5, 0), (3, 4), (200_001, 70_000)])
def test_exchange_of_neighbours(sizes):
    left, right = bytes(k % 251 for k in range(sizes[0])), b"r" * sizes[1]
    text = bytearray(b"<" + left + right + b">")
    fill_in_middle.exchange(text, 1, 1 + len(left), len(text) - 1)
    assert text == b"<" + right + left + b">"


def test_digests_of_a_corpus(spark, sf0001):
    texts = {row.doc_id: row.text for row in spark.read.parquet(sf0001 + "/documents.parquet").collect()}
    found = fill_in_middle.rearranged_corpus(spark, sf0001).collect()
    assert len(found) == len(texts)
    for row in found:
        *expected, output = restated(texts[row.doc_id], row.doc_id)
        assert list(row)[1:5] == expected
        assert row.output_sha256 == sha256(output.encode()).hexdigest()
        assert row.restored_sha256 == sha256((texts[row.doc_id] or "").encode()).hexdigest()
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert fill_in_middle.restored_texts(fill_in_middle.fill_in_middle(empty)).count() == 0
