"""Connected components of a large graph of links.

Alternates two steps until nothing changes: every node passes its smallest
neighbour to its larger neighbours, then to its smaller ones. The edge list
never grows beyond its first size, the number of rounds is logarithmic, and
each round is grouped minima and equi-joins, so no component is ever gathered
in one task or on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicload.sources.publish import written


def _smallest_neighbour(pairs: DataFrame) -> DataFrame:
    """``pairs`` (u, v) with the smallest of u and all its v as m."""
    smallest = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return pairs.join(smallest, "u")


def _round(edges: DataFrame) -> DataFrame:
    """One pass of both steps over edges (u, v) with u > v."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    outward = _smallest_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    inward = _smallest_neighbour(outward.distinct())
    kept = inward.select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = inward.select("u", F.col("m").alias("v"))
    return kept.union(own).where("u <> v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked node.

    ``links`` holds pairs of ids in its first two columns, in any order, also
    repeated. Returns (id, component); pairs with a null and links of a node to
    itself say nothing, so nodes without another link are absent.
    """
    a, b = links.columns[:2]
    edges = written(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "components")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        edges = written(_round(edges), "components")
    roots = edges.select(F.col("v").alias("id")).distinct().select("id", F.col("id").alias("component"))
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(roots)
