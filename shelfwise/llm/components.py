"""Connected components of a graph kept as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shelfwise.llm.tables import store


def _lower(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller end."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _fingerprint(edges: DataFrame) -> Row:
    return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches, as ``node`` and ``component``.

    ``edges`` has the columns ``a`` and ``b``; nodes without an edge have no row.
    Each turn ties a node's larger neighbours to its smallest neighbour (large
    star) and then its smaller ones (small star), until only stars are left. The
    edge table never grows, and every turn ends as a written table.
    """
    edges = store(_lower(edges), "edges")
    state = _fingerprint(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        tied = large.join(least.hint("merge"), "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = store(_lower(tied), "edges")
        now = _fingerprint(edges)
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )
