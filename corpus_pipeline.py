"""From raw documents to packed training sequences, one stage after another.

Every stage takes ``(spark, docs, tables_dir)`` and works on what the stage before it kept,
written as Parquet in between. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterframe.llm import near_duplicates, packing, quality_model, secret_scan, substring_dedup
from meterframe.plans.catalog import read_table
from meterframe.session import work_dir


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the co-trained classifier judges to be of low quality."""
    return quality_model.good_documents(docs, read_table(spark, tables_dir, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates.

    Documents without an id come last; among them and among different texts under one id,
    fingerprint and text decide.
    """
    found = near_duplicates.near_duplicate_groups(docs, shingle_words=4, max_distance=4)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "fp", "text_hash")
    chosen = found.groupBy("component").agg(F.min(order).alias("first")).select(
        F.col("first.doc_id").alias("_chosen_id"), F.col("first.text_hash").alias("_chosen_hash")
    )
    hashed = docs.withColumn("_text_hash", F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("_chosen_id")) & (F.col("_text_hash") == F.col("_chosen_hash"))
    kept = hashed.join(chosen, same, "left_semi").dropDuplicates(["doc_id", "_text_hash"])
    return kept.select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that occur elsewhere too; texts without any stay as they are."""
    cut = substring_dedup.remove_repeats(docs)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return _measured(cut.withColumn("text", text)).select(*docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts by a placeholder."""
    return _measured(secret_scan.redact(docs)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.packed_table(spark, docs)


def _measured(docs: DataFrame) -> DataFrame:
    """Texts may have changed, so their lengths are counted anew."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("secret scan", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed sequences' pieces."""
    docs = read_table(spark, tables_dir, "documents")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
