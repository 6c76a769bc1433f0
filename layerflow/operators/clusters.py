"""Connected components of keys, from links or from shared attribute values.

Components are found by alternating two steps on the list of links until it no
longer changes.  *Large star*: every key links its larger neighbours to its
smallest neighbour.  *Small star*: every key links its smaller neighbours, and
itself, to the smallest of them.  The list never grows beyond its start, ends as
one star per component, and settles in a number of rounds that follows the
logarithm of the longest chain, so there is no cap on rounds.  Every round is
written to the shared folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerflow.workspace import SavedTable


def _to_smallest(links: DataFrame) -> DataFrame:
    """(u, v) links with the smallest v of each u beside them."""
    return links.join(links.groupBy("u").agg(F.min("v").alias("low")), "u")


def _round(links: DataFrame) -> DataFrame:
    """One large star and one small star over links with u > v."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    large = (
        _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct()
    )
    small = _to_smallest(large)
    return small.select(F.col("v").alias("u"), F.col("low").alias("v")).where("u > v").union(
        small.select("u", "low")
    ).distinct()


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of ``links``, where ``component`` is the
    smallest node that can be reached.  Links with a NULL end are ignored; a link of
    a node with itself gives a component of one."""
    pairs = links.select(F.col(a).alias("x"), F.col(b).alias("y")).where("x IS NOT NULL AND y IS NOT NULL")
    start = SavedTable(
        pairs.select(F.greatest("x", "y").alias("u"), F.least("x", "y").alias("v")).distinct(), "links"
    )
    current, seen = SavedTable(start.df.where("u > v"), "links"), None
    while True:
        digest = current.df.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))
        ).first()
        if digest == seen or not digest[0]:
            break
        seen, previous = digest, current
        current = SavedTable(_round(previous.df), "links")
        previous.discard()
    stars = current.df
    nodes = start.df.select("u").union(start.df.select("v")).distinct()
    return nodes.join(stars, "u", "left").select(
        F.col("u").alias("node"), F.coalesce("v", "u").alias("component")
    )


def connected_clusters(edges: DataFrame, key: str = "id", value: str = "value") -> DataFrame:
    """(key, cluster_id, cluster_size) for every key of ``edges`` (key, value) pairs:
    keys that share a value, directly or through others, form one cluster, named after
    its smallest key.  Each key is linked to the smallest key of its values, so a value
    shared by many keys costs one link per key, never one per pair."""
    pairs = edges.select(F.col(key).alias("k"), F.col(value).alias("v")).where("k IS NOT NULL AND v IS NOT NULL")
    pairs = SavedTable(pairs.distinct(), "pairs").df
    lowest = SavedTable(pairs.groupBy("v").agg(F.min("k").alias("low")), "lowest").df
    found = components(pairs.join(lowest, "v").select("k", "low"), "k", "low")
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return found.join(sizes, "component").select(
        F.col("node").alias(key), F.col("component").alias("cluster_id"), F.col("cluster_size").cast("bigint")
    )
