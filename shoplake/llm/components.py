"""Connected components of a large graph, by stars that shrink towards the smallest id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.tables import written


def connected(edges: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id reachable, for all ids of ``edges`` (a, b).

    Each round links the larger neighbours of every id, and then its
    smaller ones, to the smallest id around.  Rounds go on until nothing
    changes; their number grows with the logarithm of the graph.  Ids and
    links stay distributed, and an id with very many links is reduced to
    one minimum per task before it moves.
    """
    links = written(_links(edges.select("a", "b")), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        low = low.select("a", F.least("a", "low").alias("low"))
        wide = _links(both.where(F.col("b") > F.col("a")).join(low, "a")
                      .select(F.col("b").alias("a"), F.col("low").alias("b")))
        wide = written(wide, "wide-links")
        low = wide.groupBy("a").agg(F.min("b").alias("low"))
        near = wide.join(low, "a")
        links = written(_links(near.select(F.col("b").alias("a"), F.col("low").alias("b"))
                               .unionByName(low.select("a", F.col("low").alias("b")))), "links")
        before, state = state, links.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("root"))


def _links(pairs: DataFrame) -> DataFrame:
    """Distinct pairs with the larger id first, without loops."""
    return (pairs.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
