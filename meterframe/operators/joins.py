"""Materialising small intermediate results, and the bound on what may be broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterframe.session import checkpoint_root

# Default bound on the rows of a broadcast side.
MAX_BROADCAST_ROWS = 1_000_000


def materialize(df: DataFrame) -> DataFrame:
    """Write a small intermediate result to the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
