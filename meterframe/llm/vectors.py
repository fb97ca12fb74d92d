"""Which vectors of a table can be computed with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sound_vector(vector: Column) -> Column:
    """The vector, or null if it is null or holds null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(finite, vector)


def longest_vector(table: DataFrame, vector_col: str) -> int:
    """The number of components of the longest vector; 0 without any."""
    return table.agg(F.max(F.size(vector_col))).first()[0] or 0


def usual_length(table: DataFrame, vector_col: str) -> int:
    """The number of components that most vectors have, the smaller of two as frequent; 0 without any."""
    sizes = table.where(F.col(vector_col).isNotNull()).groupBy(F.size(vector_col).alias("size")).count()
    most = sizes.orderBy(F.desc("count"), "size").first()
    return most["size"] if most else 0
