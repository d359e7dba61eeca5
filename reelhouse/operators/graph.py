"""Connected components of very large graphs, as repeated joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import fresh_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a frame to the shared folder and read it back.

    This cuts the lineage with files that every executor sees, so a lost
    executor never forces earlier steps to run again.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _state(links: DataFrame) -> tuple:
    """A fingerprint of a set of links, to see whether a round changed it."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of an undirected graph reaches.

    ``edges`` has the columns ``a`` and ``b``; self-links are allowed and null
    ends are ignored.  Returns ``node`` and ``component``, one row for each node.

    Each round links every node's larger neighbours, then its smaller ones, to
    the smallest node around it.  Both steps keep the components and turn them
    into stars within a number of rounds that grows with the logarithm of the
    size, whatever the shape.  Neighbourhoods are only reduced to a minimum and
    joined back, never gathered, so a node with very many links is no
    bottleneck.
    """
    edges = edges.where("a is not null and b is not null")
    edges = stored(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "components")
    nodes = edges.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    links = edges.where("u <> v")
    state = _state(links)
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = (
            both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        )
        below = large.groupBy("u").agg(F.min("v").alias("m"))
        joined = large.join(below, "u")
        small = joined.select("u", F.col("m").alias("v")).union(joined.where("v <> m").select("v", "m")).distinct()
        links = stored(small, "components")
        before, state = state, _state(links)
        if state == before:
            break
    return nodes.join(links.withColumnRenamed("u", "node"), "node", "left").select(
        "node", F.coalesce("v", "node").alias("component")
    )
