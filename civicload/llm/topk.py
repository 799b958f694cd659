"""Exact top-k search by inner product: a k-nearest-neighbour join over Voronoi cells.

Data vectors are grouped by their nearest pivot. A summary of each cell (its
radius and the distances of the k members nearest to the pivot) bounds what any
query can score there: at least ``q·pivot - |q| d`` for a member at distance d,
at most ``q·pivot + |q| radius``. The k best lower bounds over all cells give a
score each query surely reaches, and only cells whose upper bound attains it matter.

Queries are grouped by their nearest pivot too, so that those of a group need much
the same cells. A cell is copied to a group only if one of its queries needs it.
Each group is solved against one block of a cell at a time, and the partial answers
are merged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicload.sources.publish import written
from civicload.llm.vectors import matrix, usable

# Vectors and queries that one task compares at a time.
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 2048


def _nearest(x: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    squares = (x ** 2).sum(1)[:, None] - 2 * x @ pivots.T + (pivots ** 2).sum(1)
    cell = squares.argmin(1)
    return cell, np.linalg.norm(x - pivots[cell], axis=1)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to smaller ids."""
    if len(scores) > k:
        among = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        among = np.arange(len(scores))
    return among[np.lexsort((ids[among], -scores[among]))][:k]


def _query_groups(counts: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each pivot the first group of its queries and how many they fill; small ones share a group with their neighbours."""
    first, number = np.zeros(len(counts), int), np.ones(len(counts), int)
    waiting, at, group, room = set(np.flatnonzero(counts).tolist()), 0, 0, BLOCK_QUERIES
    while waiting:
        at = min(waiting, key=lambda p: (np.linalg.norm(points[p] - points[at]), p))
        waiting.remove(at)
        if counts[at] > room:
            group, room = group + 1, BLOCK_QUERIES
        first[at], number[at] = group, -(-counts[at] // BLOCK_QUERIES)
        group, room = group + number[at] - 1, room - counts[at] if number[at] == 1 else 0
    return first, number


def route(vectors: DataFrame, queries: DataFrame, k: int, pivots: int, width: int) -> tuple[DataFrame, DataFrame]:
    """Queries and vectors (vec_id, v), each as often as needed, with the keys cell, block and part that bring them together."""
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).toPandas()
    points = matrix(chosen["v"], width)

    def assign(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rows["cell"], rows["distance"] = _nearest(matrix(rows["v"], width), points)
            yield rows

    placed = "vec_id long, v array<long>, cell int, distance double"
    cells = written(vectors.mapInPandas(assign, placed), "topk")
    asking = written(queries.mapInPandas(assign, placed), "topk")
    near = Window.partitionBy("cell").orderBy("distance")
    nearest = cells.select("cell", "distance").withColumn("n", F.row_number().over(near)).where(F.col("n") <= k + 1)
    # One row per cell and at most k + 1 distances each: bounded by the number of pivots.
    summary = cells.groupBy("cell").agg(F.count("*").alias("size"), F.max("distance").alias("radius")).toPandas()
    members = nearest.select("cell", "distance").toPandas()
    blocks = dict(zip(summary["cell"], -(-summary["size"] // BLOCK_VECTORS)))
    here, radius = summary["cell"].to_numpy(), summary["radius"].to_numpy()
    at, away = members["cell"].to_numpy(), members["distance"].to_numpy()
    counts = np.zeros(len(points), int)
    for row in asking.groupBy("cell").count().collect():
        counts[row["cell"]] = row["count"]
    first, number = _query_groups(counts, points)

    def needed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            q = matrix(rows["v"], width)
            dot, norm = q @ points.T, np.linalg.norm(q, axis=1)[:, None]
            slack = 1e-9 * (1 + np.abs(dot).max(1, initial=0) + norm[:, 0] * radius.max())[:, None]
            sure = dot[:, at] - norm * away
            # One of the k + 1 best lower bounds may be the query's own.
            reached = np.partition(sure, -k - 1)[:, -k - 1:].min(1)[:, None] if len(at) > k else -np.inf
            reach = dot[:, here] + norm * radius + slack >= reached - slack
            own = rows["cell"].to_numpy()
            part = first[own] + rows["hash"].to_numpy() % number[own]
            yield pd.DataFrame({"vec_id": rows["vec_id"], "v": rows["v"], "part": part, "cells": [here[r] for r in reach]})

    asked = written(asking.select("vec_id", "v", "cell", F.xxhash64("vec_id").alias("hash"))
                    .mapInPandas(needed, "vec_id long, v array<long>, part int, cells array<int>"), "topk")
    asked = asked.select("vec_id", "v", "part", F.explode("cells").alias("cell"))
    sizes = F.create_map(*[F.lit(int(x)) for pair in blocks.items() for x in pair])
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), sizes[F.col("cell")]).cast("int")
    reached = asked.select(F.col("cell").alias("reached"), F.col("part").alias("group")).distinct()
    data = cells.join(reached, F.col("cell") == F.col("reached")).select("vec_id", "v", "cell", block.alias("block"), F.col("group").alias("part"))
    return asked.withColumn("block", F.explode(F.sequence(F.lit(0), sizes[F.col("cell")] - 1))), data


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, pivots: int = 64) -> DataFrame:
    """The k vectors with the highest inner product for each query.

    ``vectors`` and ``queries`` have vec_id and ``v``, an array of whole numbers
    (bigint). A query never finds a vector with its own id. Returns query_id,
    rank (from 1), vec_id and score, ties to the smaller vec_id; fewer rows if
    there are fewer candidates. NULL vectors and ids take no part; where lengths
    differ, missing components count as 0. A query given twice is answered once,
    and rows that share a vec_id are candidates each. Scores must fit a bigint.

    ``pivots`` vectors with the smallest id hashes serve as pivots. They decide
    only how much is compared, never the result.
    """
    vectors = vectors.select("vec_id", "v").where("vec_id is not null and v is not null")
    queries = queries.select("vec_id", "v").where("vec_id is not null and v is not null").dropDuplicates(["vec_id"])
    width = vectors.select(F.size("v").alias("n")).union(queries.select(F.size("v"))).agg(F.max("n")).first()[0] or 0
    if vectors.isEmpty():
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    asked, data = route(vectors, queries, k, pivots, width)

    def solve(q: pd.DataFrame, d: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(q) and len(d):
            a, b, ids = matrix(q["v"], width, "int64"), matrix(d["v"], width, "int64"), d["vec_id"].to_numpy()
            if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width < 2 ** 53:
                a, b = a.astype("float64"), b.astype("float64")  # exact here, and much faster
            for query, scores in zip(q["vec_id"], (row @ b.T for row in a)):
                other = np.flatnonzero(ids != query)
                best = other[_best(scores[other], ids[other], k)]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": scores[best].astype("int64")}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")

    keys = ["cell", "block", "part"]
    partial = asked.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInPandas(solve, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def whole_numbers(vectors: DataFrame, scale: float = 1024) -> DataFrame:
    """vec_id and ``v``: each component times ``scale``, rounded down; only vectors of finite numbers."""
    return vectors.where(usable(F.col("embedding"))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * float(scale))).alias("v"))
