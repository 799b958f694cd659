"""Near-duplicate vectors found by iterative quantisation.

A rotation is learned that makes the signs of the rotated vectors as balanced
and as faithful as binary codes can be. Vectors whose codes agree on one of
several substrings meet in a hash table (multi-index hashing); original vectors
then decide. Exact copies are folded into one vector first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicload.operators.components import connected_components
from civicload.sources.publish import written
from civicload.llm.vectors import matrix, usable

# Vectors of one table entry that are compared in one task at most, and vectors packed into a task.
BLOCK, PACKED = 1024, 8192


def learn_rotation(sample: np.ndarray, bits: int, rounds: int = 50, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection whose signs are the code of a vector.

    Principal directions first, then a rotation fitted by turns: the best codes
    for the rotation, the best rotation for the codes. The mean of the unit
    vectors in ``sample`` is cut to half a unit: a vector close to the centre
    would get a code of its own noise, unlike those of its near copies.
    """
    mean = sample.mean(0)
    mean *= 0.5 / max(0.5, np.linalg.norm(mean))
    centred = sample - mean
    _, _, axes = np.linalg.svd(centred.T @ centred)
    axes = axes[:bits].T
    flat = centred @ axes
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[1],) * 2))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(flat @ rotation >= 0, 1.0, -1.0).T @ flat)
        rotation = (left @ right).T
    return mean, axes @ rotation


def _spanning_links(near: np.ndarray) -> tuple[list[int], list[int]]:
    """Pairs that connect what a symmetric matrix of links connects, one fewer than nodes per component."""
    left = near.any(1)
    a, b = [], []
    while left.any():
        first = int(left.argmax())
        left[first] = False
        waiting = [first]
        while waiting:
            node = waiting.pop()
            new = np.flatnonzero(near[node] & left).tolist()
            left[new] = False
            a += [node] * len(new)
            b += new
            waiting += new
    return a, b


def _compare(rows: pd.DataFrame, threshold: float, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids with their number of links, and linking pairs, for the vectors of one table entry."""
    x = matrix(rows["v"], width)
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = x @ x.T >= threshold
    np.fill_diagonal(near, False)
    codes, table = np.stack(rows["code"].map(lambda c: np.frombuffer(c, "uint8"))), int(rows["entry_table"].iloc[0])
    for earlier in range(table):  # pairs that met in an earlier table were counted there
        near &= codes[:, earlier][:, None] != codes[:, earlier]
    part = rows["part"].to_numpy()
    if rows["i"].iloc[0] != rows["j"].iloc[0]:
        near &= part[:, None] != part
    return near, near @ rows["copies"].to_numpy()


def near_duplicates(vectors: DataFrame, threshold: float = 0.98, tables: int = 8, sample: int = 10_000) -> DataFrame:
    """Links between vectors of one label whose cosine is at least ``threshold``.

    ``vectors`` has vec_id, embedding and label. Returns one row per input row:
    vec_id, n_links (other rows linked directly), component_id (smallest vec_id
    reachable, itself included) and kept (vec_id = component_id). Vectors with a
    NULL label, and those that are NULL, empty, zero or hold NULL or non-finite
    components, link with nothing; nor do vectors of different length.

    Every vector gets a code of ``tables`` bytes. Only the rotation is fitted on
    at most ``sample`` distinct vectors (those with the smallest id hashes). No
    pair below the threshold is linked; a pair above it is missed only if its
    codes differ in every byte. Entries of any size are compared in full, in
    blocks of vectors.
    """
    squares = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    able = usable(F.col("embedding")) & (squares > 0) & F.col("label").isNotNull()
    valid = vectors.where(able).select("vec_id", "label", "embedding")
    distinct = written(valid.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "near_vectors")

    learned = distinct.select("id", "embedding").orderBy(F.xxhash64("id"), "id").limit(sample).toPandas()
    width = distinct.agg(F.max(F.size("embedding"))).first()[0] or 1
    points = matrix(learned["embedding"], width)
    points /= np.linalg.norm(points, axis=1)[:, None]
    bits = 8 * tables
    mean, projection = learn_rotation(points, bits) if len(points) else (np.zeros(width), np.zeros((width, bits)))

    def encode(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            x = matrix(rows["v"], width)
            signs = (x / np.linalg.norm(x, axis=1)[:, None] - mean) @ projection >= 0
            signs = np.pad(signs, ((0, 0), (0, bits - signs.shape[1])))
            rows["code"] = [c.tobytes() for c in np.packbits(signs, axis=1)]
            yield rows

    kinds = dict(distinct.dtypes)
    coded = written(
        distinct.select("id", "copies", "label", F.size("embedding").alias("length"), F.col("embedding").alias("v"))
        .mapInPandas(encode, f"id long, copies long, label {kinds['label']}, length int, v {kinds['embedding']}, code binary"),
        "near_vectors")
    entry = ["label", "length", "entry_table", "entry_byte"]
    entries = coded.withColumn("entry_table", F.explode(F.sequence(F.lit(0), F.lit(tables - 1)))).withColumn(
        "entry_byte", F.substring("code", F.col("entry_table") + 1, F.lit(1)))
    large = entries.groupBy(*entry).agg(F.count("*").alias("n")).where(F.col("n") > BLOCK)
    parts = F.coalesce(F.ceil(F.col("n") / BLOCK), F.lit(1)).cast("int")
    # A large entry is cut into parts, and each pair of parts is compared in one task.
    placed = (
        entries.join(large, entry, "left").withColumn("parts", parts)
        .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("i", F.least("part", "other")).withColumn("j", F.greatest("part", "other"))
    )
    tasks = max(1, coded.count() * tables // PACKED)
    task = F.when(F.col("parts") > 1, F.xxhash64(*entry, "i", "j")).otherwise(F.pmod(F.xxhash64(*entry), F.lit(tasks)))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        ids, others, counts = [], [], []
        rows["entry_byte"] = rows["entry_byte"].map(lambda b: b[0])
        for _, met in rows.groupby([*entry, "i", "j"]):
            if len(met) > 1:
                near, links = _compare(met, threshold, width)
                if near.any():
                    names = met["id"].to_numpy()
                    a, b = _spanning_links(near)
                    some = np.flatnonzero(links)
                    ids += [names[some], names[a]]
                    others += [names[some], names[b]]
                    counts += [links[some], np.zeros(len(a), "int64")]
        if not ids:
            return pd.DataFrame({"id": [], "other": [], "n": []}).astype("int64")
        return pd.DataFrame({"id": np.concatenate(ids), "other": np.concatenate(others), "n": np.concatenate(counts)})

    found = written(
        placed.select(task.alias("task"), "id", "copies", *entry, "v", "code", "part", "i", "j")
        .groupBy("task").applyInPandas(link, "id long, other long, n long"), "near_vectors")
    links = found.groupBy("id").agg(F.sum("n").alias("near"))
    groups = connected_components(found.select("id", "other"))
    classes = (
        distinct.join(links, "id", "left").join(groups, "id", "left")
        .select("label", "embedding", (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "id").alias("component_id"))
    )
    linked = valid.join(classes, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = vectors.where(~able).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
