"""Near-duplicate texts by the Jaccard similarity of their word shingles, found exactly.

Two texts link if they share enough of their distinct shingles. Searching for
partners is a T-occurrence problem: of the inverted lists of a text's shingles, a
partner occurs in at least T. Only the short lists are merged; texts met often
enough there are then probed for in the long ones (DivideSkip).

Before that, the texts that can meet at all are brought together:

1. Shingles are counted over the whole corpus. A shingle of one text alone never
   makes a link, and a text with too many of those has no partner.
2. With shingles ordered from rare to frequent, partners always share one of
   their first few. Texts connected that way form a block.
3. Blocks are searched for links, many small ones in one task, and a large one
   in parts, each pair of which is a task.

Links then give connected components. Texts with equal sets are folded into one
first, and no step lists the pairs of a group.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from heapq import merge
from math import log2

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicload.llm.words import run_hashes, word_hashes
from civicload.operators.components import connected_components
from civicload.sources.publish import written

# Shingles counted in one task, gathered into one chunk, and searched in one task.
COUNTED, CHUNK, BLOCK = 1_000_000, 500_000, 500_000
# Shingles in this many texts are equally frequent for ordering.
FREQUENT = 32


def shingle_set(text: str | None, words: int = 4) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles of ``words`` words.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A
    shorter text is one shingle; one without words has none.
    """
    hashes = word_hashes((text or "").encode().lower().split())
    n = min(words, len(hashes))
    return np.unique(run_hashes(hashes, n)) if n else hashes


def _pack(ascending: np.ndarray) -> bytes:
    """Ascending integers as differences, equal bytes together, so that compression removes the upper ones."""
    return np.diff(ascending, prepend=np.uint64(0)).view("uint8").reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, "uint8").reshape(8, -1).T.copy().view("uint64").ravel(), dtype="uint64")


def _runs(ascending: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal values."""
    starts = np.flatnonzero(np.concatenate([[True], ascending[1:] != ascending[:-1]])) if len(ascending) else np.zeros(0, int)
    return starts, np.diff(np.append(starts, len(ascending)))


def _chunk_rows(chunk: int, ids: list, sets: list[np.ndarray], parts: int) -> pa.RecordBatch:
    """Shingles of a chunk of texts, by range of hash, and one row with all else about the texts.

    A shingle frequent within the chunk is sent as a count; which texts hold it
    stays with the chunk.
    """
    sizes = np.array([len(s) for s in sets])
    shingles, texts = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes).astype("uint16")
    order = np.argsort(shingles, kind="stable")
    shingles, texts = shingles[order], texts[order]
    starts, lengths = _runs(shingles)
    often = np.repeat(lengths >= FREQUENT, lengths)
    keys = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
    about = ("texts", ids, sizes, keys, shingles[often], texts[often])
    rows = [(chunk % parts, chunk, pickle.dumps(about))]
    common, counts = shingles[starts[lengths >= FREQUENT]], lengths[lengths >= FREQUENT]
    shingles, texts = shingles[~often], texts[~often]
    bounds = np.array([-(-(p << 64) // parts) for p in range(1, parts)], "uint64")
    cut, cut_common = (np.concatenate([[0], np.searchsorted(a, bounds), [len(a)]]) for a in (shingles, common))
    for p in range(parts):
        a, b, c, d = cut[p], cut[p + 1], cut_common[p], cut_common[p + 1]
        if b > a or d > c:
            rows.append((p, chunk, pickle.dumps(("shingles", _pack(shingles[a:b]), texts[a:b].tobytes(), common[c:d], counts[c:d]))))
    part, chunks, data = zip(*rows)
    return pa.record_batch({"part": pa.array(part, "int32"), "chunk": pa.array(chunks, "int64"), "data": pa.array(data, "binary")})


def _count(rows: pd.DataFrame) -> pd.DataFrame:
    """For one range of hashes: back to each chunk go its shingles that several texts hold, with their frequency."""
    out, chunks, hashes, counts, texts = [], [], [], [], []
    for chunk, data in zip(rows["chunk"], rows["data"]):
        kind, *rest = pickle.loads(data)
        if kind == "texts":
            out.append((chunk, data))
            continue
        own = _unpack(rest[0])
        hashes += [own, rest[2]]
        counts += [np.ones(len(own), "int64"), rest[3]]
        texts.append(np.frombuffer(rest[1], "uint16"))
        chunks.append((chunk, len(own), len(rest[2])))
    if chunks:
        every = np.concatenate(hashes)
        order = np.argsort(every, kind="stable")
        starts, lengths = _runs(every[order])
        total = np.empty(len(every), "int64")
        total[order] = np.repeat(np.add.reduceat(np.concatenate(counts)[order], starts), lengths)
        at = 0
        for (chunk, own, common), held in zip(chunks, texts):
            shared = np.flatnonzero(total[at:at + own] > 1)
            if len(shared):
                frequency = np.minimum(total[at:at + own][shared], FREQUENT).astype("uint8")
                out.append((chunk, pickle.dumps(("shared", _pack(every[at:at + own][shared]), held[shared].tobytes(), frequency.tobytes()))))
            at += own + common
    return pd.DataFrame(out, columns=["chunk", "data"])


def _first_shingles(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """For the texts of one chunk: their shared shingles, and those that a partner must share one of."""
    ids = sizes = keys = None
    hashes, texts, frequency = [], [], []
    for data in rows["data"]:
        kind, *rest = pickle.loads(data)
        if kind == "texts":
            ids, sizes, keys, often, holders = rest
            hashes.append(often)
            texts.append(holders)
            frequency.append(np.full(len(often), FREQUENT, "uint8"))
        else:
            hashes.append(_unpack(rest[0]))
            texts.append(np.frombuffer(rest[1], "uint16"))
            frequency.append(np.frombuffer(rest[2], "uint8"))
    hashes, texts, frequency = map(np.concatenate, (hashes, texts, frequency))
    order = np.lexsort((hashes, frequency, texts))
    hashes, ends = hashes[order], np.searchsorted(texts[order], np.arange(len(sizes) + 1))
    out = []
    for i, (name, size, key) in enumerate(zip(ids, sizes.tolist(), keys)):
        own = hashes[ends[i]:ends[i + 1]]
        first = size + percent * size // -100 + 1 - (size - len(own))
        some = size > 0 and first > 0
        out.append((name, size, key, np.sort(own).tobytes() if some else None, own[:first].view("int64") if some else None))
    return pd.DataFrame(out, columns=["doc_id", "n_shingles", "key", "shared", "first"]).astype({"doc_id": "Int64"})


class _Lists:
    """Inverted lists of the shingles of some texts, as places in one array."""

    def __init__(self, sets: list[np.ndarray], texts: np.ndarray, shingles: int):
        held = np.concatenate([sets[t] for t in texts]) if len(texts) else np.zeros(0, int)
        order = np.argsort(held, kind="stable")
        self.texts = np.repeat(texts, [len(sets[t]) for t in texts])[order]
        self.ends = np.concatenate([[0], np.cumsum(np.bincount(held, minlength=shingles))])
        self.size = len(texts)

    def __getitem__(self, shingle: int) -> np.ndarray:
        return self.texts[self.ends[shingle]:self.ends[shingle + 1]]


def find_links(sets: list[np.ndarray], sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all texts whose similarity is at least ``percent``, directly or through others.

    ``sets`` holds the sorted shared shingles of each text and ``sizes`` the size
    of its whole set. Texts are visited from partner to partner; each is searched
    for only among texts not yet reached, so a large group of copies costs little
    more than reading it.
    """
    known, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    sets = np.split(numbers, np.cumsum([len(s) for s in sets])[:-1])
    left = np.ones(len(sets), bool)
    lists = _Lists(sets, np.arange(len(sets)), len(known))
    links = []

    def partners(x: int) -> np.ndarray:
        own, needed = sets[x], -(-percent * int(sizes[x]) // 100)
        lengths = lists.ends[own + 1] - lists.ends[own]
        own = own[np.argsort(lengths, kind="stable")]
        own = own[np.count_nonzero(lengths == 0):]
        if len(own) < needed:
            return np.zeros(0, int)
        skipped = min(needed - 1, int(needed / (0.02 * log2(lengths.max() + 1) + 1)))
        short, long = own[:len(own) - skipped], own[len(own) - skipped:]
        fits = left & (100 * sizes >= percent * sizes[x]) & (percent * sizes <= 100 * sizes[x])
        met = np.fromiter(merge(*(members[fits[members]].tolist() for members in map(lists.__getitem__, short))), "int64")
        starts, shared = _runs(met)
        often = shared >= needed - skipped
        near, shared = met[starts][often], shared[often]
        if len(near) <= len(long):
            long = np.sort(long)
            for i, y in enumerate(near):
                at = np.searchsorted(sets[y], long)
                shared[i] += np.count_nonzero(sets[y][np.minimum(at, len(sets[y]) - 1)] == long)
        else:
            for s in long:
                members = lists[s]
                shared += members[np.minimum(np.searchsorted(members, near), len(members) - 1)] == near
        return near[100 * shared >= percent * (sizes[near] + sizes[x] - shared)]

    for first in range(len(sets)):
        waiting = [first] if left[first] else []
        left[first] = False
        while waiting:
            x = waiting.pop()
            new = partners(x)
            left[new] = False
            links += [(x, y) for y in new.tolist()]
            waiting += new.tolist()
            if np.count_nonzero(left) < lists.size // 2:
                lists = _Lists(sets, np.flatnonzero(left), len(known))
    return links


def similar_texts(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """Groups of texts linked by a shingle similarity of at least ``percent``.

    ``docs`` has doc_id and text. Returns doc_id, n_shingles and component_id (the
    smallest doc_id reachable by links, itself included) for every row. NULL texts
    and those without words have no shingles and link with nothing, not even each
    other. Rows without a doc_id are counted, but have no component of their own.
    Repeated rows are texts like others, with one component.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // 6 // COUNTED + 1  # a word and its space take about six bytes

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, sets, held = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for name, text in zip(batch.column("doc_id"), batch.column("text")):
                ids.append(name.as_py())
                sets.append(shingle_set(text.as_py(), words))
                held += len(sets[-1])
                if held >= CHUNK or len(ids) == 65_535:
                    yield _chunk_rows(number, ids, sets, parts)
                    number, ids, sets, held = number + 1, [], [], 0
        if ids:
            yield _chunk_rows(number, ids, sets, parts)

    counted = (
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(gather, "part int, chunk long, data binary")
        .groupBy("part").applyInPandas(_count, "chunk long, data binary")
    )
    texts = written(counted.groupBy("chunk").applyInPandas(
        lambda rows: _first_shingles(rows, percent),
        "doc_id long, n_shingles long, key binary, shared binary, first array<long>"), "shingles")

    able = texts.where("first is not null and doc_id is not null")
    classes = written(able.groupBy("key").agg(F.min("doc_id").alias("id")), "shingles")
    distinct = able.join(classes, (able["key"] == classes["key"]) & (able["doc_id"] == classes["id"])).select(
        "id", "n_shingles", "shared", "first").dropDuplicates(["id"])
    distinct = written(distinct, "shingles")

    firsts = distinct.select("id", F.explode("first").alias("shingle"))
    least = firsts.groupBy("shingle").agg(F.min("id").alias("least"), F.count("*").alias("n")).where("n > 1")
    blocks = connected_components(firsts.join(least, "shingle").where("id <> least").select("id", "least"))
    held = distinct.select("id", (F.octet_length("shared") / 8 + 1).alias("held"))
    sizes = written(blocks.join(held, "id").groupBy("component").agg(F.sum("held").alias("n")), "shingles")
    cut = F.ceil(F.col("n") / BLOCK).cast("int")
    placed = (
        blocks.join(sizes, "component").withColumn("parts", cut)
        .withColumn("own", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .where("parts = 1 or own <> other")
    )
    tasks = int((sizes.agg(F.sum("n")).first()[0] or 0) * 2 // BLOCK) + 1
    task = F.when(F.col("parts") > 1, F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other"))).otherwise(
        F.pmod(F.xxhash64("component"), F.lit(tasks)))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        names = rows["id"].to_numpy()
        found = find_links([np.frombuffer(s, "uint64") for s in rows["shared"]], rows["n_shingles"].to_numpy(), percent)
        return pd.DataFrame({"a": [names[x] for x, _ in found], "b": [names[y] for _, y in found]}).astype("int64")

    links = placed.select("id", task.alias("task")).join(distinct, "id").groupBy("task").applyInPandas(link, "a long, b long")
    groups = connected_components(links)
    named = classes.join(groups, "id", "left").select("key", F.coalesce("component", "id").alias("component_id"))
    together = able.select("doc_id", "n_shingles", "key").join(named, "key").select("doc_id", "n_shingles", "component_id")
    alone = texts.where("first is null or doc_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return together.union(alone)


def one_of_each(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """One row of each group of similar texts, that with the smallest doc_id; rows without links all stay.

    Rows are told apart by a number of their own, so those that share a doc_id, or
    have none, are texts like others.
    """
    rows = written(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    groups = similar_texts(rows.select(F.col("__row").alias("doc_id"), "text"), percent, words).where("doc_id <> component_id")
    linked = written(groups.select("component_id", F.explode(F.array("doc_id", "component_id")).alias("__row")).distinct(), "linked")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row"))
    kept = rows.select("__row", "doc_id").join(linked, "__row").groupBy("component_id").agg(first["__row"].alias("__row"))
    dropped = linked.join(kept, "__row", "left_anti").select("__row")
    return rows.join(dropped, "__row", "left_anti").select(*docs.columns)
