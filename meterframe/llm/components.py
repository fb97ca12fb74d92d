"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterframe.session import checkpoint_root


def stored_links(links: DataFrame) -> DataFrame:
    """Distinct ``links (a, b)``, larger node first, written to the shared checkpoint folder."""
    checkpoint_root(links.sparkSession)
    return _downwards(links).distinct().checkpoint()


def contracted(stored: DataFrame) -> DataFrame:
    """Stored links that join the same nodes by shorter ways to smaller ones.

    First each node ties its larger neighbours to its smallest one, then its smaller
    neighbours. Both results are stored, since each is read several times.
    """
    return stored_links(_turn(stored_links(_turn(stored, larger=True)), larger=False))


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` of every node of ``links (a, b)``, named by its smallest node.

    Links are contracted until every node hangs on the smallest of its component. The number
    of contractions grows with the logarithm of the graph's size.
    """
    edges, state = stored_links(links), None
    while (now := _state(edges)) != state:
        edges, state = contracted(edges), now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )


def _downwards(links: DataFrame) -> DataFrame:
    """Links with the larger node first, without those of a node to itself."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")


def _state(edges: DataFrame) -> tuple:
    """What changes when links do."""
    code = F.xxhash64("a", "b").cast("decimal(20,0)")
    return tuple(edges.agg(F.count("*"), F.sum(code)).first())


def _turn(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie every node's larger (or smaller) neighbours to the smallest of its neighbourhood."""
    around = edges.union(edges.select("b", "a")) if larger else edges
    smallest = around.groupBy("a").agg(F.min("b").alias("low"))
    if larger:
        smallest = smallest.select("a", F.least("a", "low").alias("low"))
    met = around.join(smallest, "a")
    tied = met.where("b > a") if larger else met
    moved = tied.select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not larger:
        moved = moved.union(smallest.select("a", "low"))
    return _downwards(moved)
