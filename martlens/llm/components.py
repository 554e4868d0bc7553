"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import materialize


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """The smallest node reachable from each linked node, as (node, component).

    Links are undirected; nodes without a link to another node are not listed, nor
    is a component's smallest node. Rounds of the large-star and small-star
    rearrangements run until every node points straight at the smallest: each round
    only aggregates minima and joins them back, so a node with very many links is
    reduced before it is shuffled and its join can be split. Each round is written.
    """
    edges = materialize(_directed(links.select(F.col(left).alias("a"), F.col(right).alias("b"))), "links")
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = materialize(
            _directed(small.unionByName(lowest.select("a", F.col("low").alias("b")))), "links")
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _directed(edges: DataFrame) -> DataFrame:
    """Each link once, from the larger node to the smaller."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
