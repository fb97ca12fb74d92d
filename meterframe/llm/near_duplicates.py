"""Near-duplicate texts by SimHash fingerprints, found with one-wildcard segments.

Fingerprints that differ in at most ``k`` bits, cut into ``k // 2 + 1`` segments, have a
segment that differs in at most one bit. So each fingerprint is indexed once for every bit:
by the segment holding that bit, with the bit deleted. Fingerprints that share an entry are
compared in full. Cutting into so few segments keeps entries long and rarely shared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterframe.llm.components import components, contracted, stored_links
from meterframe.llm.fingerprints import with_fingerprints
from meterframe.plans.catalog import read_table
from meterframe.session import checkpoint_root

BITS = 64


def segments(max_distance: int) -> list[tuple[int, int]]:
    """First bit and end of every segment."""
    count = max(2, max_distance // 2 + 1)
    bounds = [BITS * k // count for k in range(count + 1)]
    return list(zip(bounds, bounds[1:]))


def first_shared_bit(difference: Column, max_distance: int) -> Column:
    """The bit of the first entry that two fingerprints share, from the bits they differ in."""
    found = []
    for low, high in segments(max_distance):
        part = F.shiftrightunsigned(difference, low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        place = F.when(part == 0, 0).otherwise(F.bit_count(part - 1))
        found.append(F.when(F.bit_count(part) <= 1, place + low))
    return F.coalesce(*found)


def wildcard_entries(prints: DataFrame, max_distance: int) -> DataFrame:
    """One row ``(entry, ...)`` per bit of ``fp``: the bit's segment without the bit."""
    entries = []
    for low, high in segments(max_distance):
        mask = (1 << (high - low)) - 1
        segment = F.shiftrightunsigned("fp", low).bitwiseAND(F.lit(mask))
        entries += [
            segment.bitwiseAND(F.lit(mask & ~(1 << (bit - low)))) + F.lit(bit << 40)
            for bit in range(low, high)
        ]
    return prints.select(F.explode(F.array(*entries)).alias("entry"), "*")


def _close(a: str, b: str, max_distance: int):
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_distance


def fingerprint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``(node, fp)`` within reach.

    A large group of near copies would have links between all its pairs. So fingerprints
    are first linked only to the lowest and highest that share an entry, and these links
    are contracted. Then entries whose fingerprints don't hang together yet are joined in full.
    """
    entries = wildcard_entries(prints, max_distance)
    shared = Window.partitionBy("entry")
    ends = F.struct("fp", "node")
    stars = (
        entries.withColumns({"low": F.min(ends).over(shared), "high": F.max(ends).over(shared)})
        .where("low.fp != high.fp")
        .select("fp", "node", F.explode(F.array("low", "high")).alias("end"))
        .where((F.col("fp") != F.col("end.fp")) & _close("fp", "end.fp", max_distance))
        .select(F.col("node").alias("a"), F.col("end.node").alias("b"))
    )
    ties = contracted(stored_links(stars))
    hangs_on = ties.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("group"))
    grouped = prints.join(hangs_on, "node", "left").select(
        "node", "fp", F.coalesce("group", "node").alias("group")
    )
    apart = (
        wildcard_entries(grouped, max_distance)
        .withColumns({"low": F.min("group").over(shared), "high": F.max("group").over(shared)})
        .where("low != high")
        .select("entry", "node", "fp", "group")
    )
    other = apart.select("entry", *(F.col(c).alias(f"other_{c}") for c in ("node", "fp", "group")))
    # A close pair shares many entries, but is told at the first of them only.
    shared_bit = first_shared_bit(F.col("fp").bitwiseXOR(F.col("other_fp")), max_distance)
    bridges = (
        apart.join(other, "entry")
        .where((F.col("group") < F.col("other_group")) & _close("fp", "other_fp", max_distance))
        .where(F.shiftright("entry", 40) == shared_bit)
        .select(F.col("node").alias("a"), F.col("other_node").alias("b"))
    )
    return ties.union(bridges)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(doc_id, text_hash, fp, component, component_id)`` of every row.

    ``component`` is the smallest fingerprint of the row's component, ``component_id`` the
    smallest id. ``text_hash`` is the text's ``xxhash64``.
    """
    checkpoint_root(docs.sparkSession)
    marked = with_fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    # Exact copies are one fingerprint, which stands for them.
    prints = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    links = fingerprint_links(prints.select(F.col("fp").alias("node"), "fp"), max_distance)
    joined = components(links).withColumnRenamed("node", "fp")
    named = prints.join(joined, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    named = named.checkpoint()
    ids = named.groupBy("component").agg(F.min("first_id").alias("component_id")).checkpoint()
    return marked.join(named.join(ids, "component"), "fp").select(
        "doc_id", "text_hash", "fp", "component", "component_id"
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(doc_id, fp, component_id)`` of every row, components named by their smallest id.

    Texts are linked if their fingerprints differ in at most ``max_distance`` bits. Texts
    without words, null included, share the fingerprint 0 and are linked like any others.
    Different texts under one id are linked only if they are alike. The ``component_id`` is
    null if no row of the component has an id.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance, id_col, text_col)
    return groups.select("doc_id", "fp", "component_id")


def corpus_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
