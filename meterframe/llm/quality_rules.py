"""Quality rules whose limits follow each language and source.

What is a normal word length or share of symbols differs between languages and sites, so
fixed limits drop good text of one and pass bad text of another. Here every group's limits
come from quantile sketches of its own documents. Sketches merge, so they are built next to
the data and groups with few documents share one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterframe.plans.catalog import read_table
from meterframe.session import checkpoint_root

SPACE = r"\x20\x09-\x0D"
SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 5

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Groups with fewer documents share the limits of their language's other small groups.
MIN_GROUP = 100
# Limits lie this many quartile ranges outside the quartiles.
FENCE = 3.0
# Least quartile range of each figure, for groups where nearly all documents are alike.
LEAST_RANGE = {"word_length": 0.15, "symbols": 0.01, "dup_lines": 0.04, "repeats": 0.03}
# What chance alone does to a short text is no defect: the spread of its mean word length, a
# symbol or two, one repeated line and the words in it.
WORD_LENGTH_SPREAD = 6.0
CHANCE_SYMBOLS, CHANCE_LINES, CHANCE_REPEATS = 2, 1, 20
# Share of quantile error of a sketch is about 1.7 / SKETCH_K.
SKETCH_K = 400


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Number of words in five-word windows that occur twice or more in the text."""
    size = REPEAT_WINDOW

    def covered(places: Column) -> Column:
        steps = F.transform(
            places, lambda at, k: F.least(F.coalesce(F.get(places, k + 1) - at, F.lit(size)), F.lit(size))
        )
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def twice(ordered: Column) -> Column:
        def same(at: Column, other: Column) -> Column:
            return F.coalesce(at["code"] == F.get(ordered, other)["code"], F.lit(False))

        found = F.filter(ordered, lambda at, k: same(at, k - 1) | same(at, k + 1))
        return let(F.sort_array(F.transform(found, lambda x: x["at"])), covered)

    def count(codes: Column) -> Column:
        placed = F.transform(codes, lambda code, at: F.struct(code.alias("code"), at.alias("at")))
        return F.when(F.size(F.array_distinct(codes)) == F.size(codes), 0).otherwise(
            let(F.sort_array(placed), twice)
        )

    def windows(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - size)
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(size))))

    return let(words, lambda w: F.when(F.size(w) <= size, 0).otherwise(let(windows(w), count)))


def text_figures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add word, symbol and repetition counts of whole texts; a null text has no words."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, f"[{SPACE}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    return docs.withColumns(
        {
            "n_words": F.regexp_count(text, F.lit(f"[^{SPACE}]+")).cast("long"),
            "word_chars": (F.length(text) - F.regexp_count(text, F.lit(f"[{SPACE}]"))).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
            "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
            "n_repeat_words": repeated_words(words).cast("long"),
        }
    )


def group_limits(figures: DataFrame) -> DataFrame:
    """``(lang, source, <figure>_low, <figure>_high)`` from sketches of the groups' documents."""
    sketches = figures.groupBy("lang", "source").agg(
        F.count("*").alias("docs"),
        *(F.kll_sketch_agg_double(name, SKETCH_K).alias(name) for name in LEAST_RANGE),
    )
    grouped = sketches.withColumn("pool", F.when(F.col("docs") >= MIN_GROUP, F.col("source")))
    pools = grouped.groupBy("lang", "pool").agg(
        F.collect_list("source").alias("sources"),
        *(F.kll_merge_agg_double(name).alias(name) for name in LEAST_RANGE),
    )
    limits = []
    for name, least in LEAST_RANGE.items():
        low, high = (F.kll_sketch_get_quantile_double(name, F.lit(rank)) for rank in (0.25, 0.75))
        margin = FENCE * F.greatest(high - low, F.lit(least))
        limits += [(low - margin).alias(f"{name}_low"), (high + margin).alias(f"{name}_high")]
    return pools.select("lang", F.explode("sources").alias("source"), *limits)


def judge(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """Figures and verdict of every row: ``base_failed`` by fixed rules, ``kept`` by group limits.

    A text fails outright with under 10 words or over a fifth of its words in repeated
    windows. The others are kept if word length, symbols per word, share of repeated lines
    and share of repeated words are within their group's limits, give or take what chance
    does to a text of that size. A null or empty text fails.
    Null languages and sources are groups of their own.
    """
    named = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(text_col).cast("string").alias("text"),
        F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
    )
    checkpoint_root(docs.sparkSession)
    counted = text_figures(named).withColumn("n_lines", F.regexp_count("text", F.lit("\n")) + 1)
    words = F.greatest(F.col("n_words"), F.lit(1))
    figures = (
        counted.drop("text")
        .withColumns(
            {
                "base_failed": (F.col("n_words") < MIN_WORDS)
                | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
                "word_length": F.col("word_chars") / words,
                "symbols": F.col("n_symbols") / words,
                "dup_lines": F.col("n_dup_lines") / F.coalesce(F.col("n_lines"), F.lit(1)),
                "repeats": F.col("n_repeat_words") / words,
            }
        )
        .checkpoint()
    )
    limits = group_limits(figures.where(~F.col("base_failed")))
    chance = {
        "word_length": WORD_LENGTH_SPREAD / F.sqrt(words),
        "symbols": CHANCE_SYMBOLS / words,
        "dup_lines": CHANCE_LINES / F.coalesce(F.col("n_lines"), F.lit(1)),
        "repeats": CHANCE_REPEATS / words,
    }
    within = F.lit(True)
    for name, slack in chance.items():
        low, high = F.col(f"{name}_low") - slack, F.col(f"{name}_high") + slack
        within = within & F.col(name).between(low, high)
    return figures.join(limits, ["lang", "source"], "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & F.coalesce(within, F.lit(True))).alias("kept"),
    )


def judged_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality figures and verdicts of the documents table."""
    return judge(read_table(spark, tables_dir, "documents"))
