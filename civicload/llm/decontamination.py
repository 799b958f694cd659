"""Benchmark passages in training documents, found exactly by a prefix-filtered join.

A passage counts if a document holds a whole window of an item's words in a row.
Windows are seen as lists of short shingles. To hold a window a document must hold
each of its shingles, so it is enough to join on one, and the rarest joins with the
fewest places:

1. The shingles of all windows set bits in a bitmap of bounded size. Documents are
   read once; what stays of them are runs of shingles in the bitmap, and only runs
   as long as a window.
2. Shingles are counted over these runs, and every window names its rarest one.
3. Places join windows on it. A match must begin within the run and end within it,
   and then agree in every shingle.

Words are runs of a-z, digits and anything beyond ASCII, with A-Z in lower case.
Shingles are compared by 64-bit hashes; a full window holds six that overlap.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicload.llm.words import run_hashes, word_hashes
from civicload.sources.publish import written

# Words in a shingle.
SHINGLE = 5
# Bits per window shingle, and the largest bitmap (16 MiB); beyond it more runs pass, with the same results.
BITS_EACH, MOST_BITS = 64, 1 << 27

_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLD).split()


def _shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Shingles for windows of ``size`` words. Windows of other sizes have others."""
    return run_hashes(hashes, min(SHINGLE, size), size).view("int64")


def item_windows(items: DataFrame, window: int = 10) -> DataFrame:
    """Windows of each item: item_id, size, shingles; an item of fewer words, but not none, is one window."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of, sizes, found = [], [], []
            for i, text in enumerate(batch.column("text")):
                hashes = word_hashes(words_of(text.as_py()))
                if len(hashes):
                    size = min(window, len(hashes))
                    own = _shingles(hashes, size)
                    each = size - min(SHINGLE, size) + 1
                    found += list(np.lib.stride_tricks.sliding_window_view(own, each))
                    of += [i] * (len(own) - each + 1)
                    sizes += [size] * (len(own) - each + 1)
            yield pa.record_batch({
                "item_id": batch.column("item_id").take(pa.array(of, "int64")),
                "size": pa.array(sizes, "int32"), "shingles": pa.array(found, pa.list_(pa.int64()))})

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(cut, f"item_id {kind}, size int, shingles array<bigint>")


def _bitmap(shingles: DataFrame) -> np.ndarray:
    """Bits set at the place of each shingle; their number is a power of two."""
    bits = 1 << 15
    while bits < min(shingles.count() * BITS_EACH, MOST_BITS):
        bits *= 2
    place = F.pmod("shingle", F.lit(bits)) + 1
    pieces = shingles.groupBy(F.bitmap_bucket_number(place).alias("piece")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    out = np.zeros((bits >> 15, 4096), "uint8")
    for piece in pieces:
        out[piece["piece"] - 1] = np.frombuffer(piece["bits"], "uint8")
    return out.ravel()


def _runs(inside: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Start and end of each run of at least ``least`` true values."""
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False)).reshape(-1, 2)
    return edges[edges[:, 1] - edges[:, 0] >= least].tolist()


def _scan(docs: DataFrame, sizes: list[int], bitmap: np.ndarray) -> DataFrame:
    """One row per document (size NULL), and one per run of shingles that may hold a window of some size."""
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            counts, runs = [], []
            for text in batch.column("text"):
                hashes = word_hashes(words_of(text.as_py()))
                for size in sizes if len(hashes) else ():
                    own = _shingles(hashes, size)
                    place = own & (len(bitmap) * 8 - 1)
                    inside = (bitmap[place >> 3] >> (place & 7).astype("uint8") & 1).astype(bool)
                    runs += [(row + len(counts), size, a, own[a:b]) for a, b in _runs(inside, size - min(SHINGLE, size) + 1)]
                counts.append(len(hashes))
            n = len(counts)
            yield pa.record_batch({
                "row": pa.array(range(row, row + n), "int64"), "doc_id": batch.column("doc_id"), "n_words": pa.array(counts, "int64"),
                "size": pa.nulls(n, "int32"), "start": pa.nulls(n, "int32"), "shingles": pa.nulls(n, pa.list_(pa.int64()))})
            if runs:
                rows, size, start, found = zip(*runs)
                yield pa.record_batch({
                    "row": pa.array(rows, "int64"), "doc_id": pa.nulls(len(rows), batch.schema.field("doc_id").type),
                    "n_words": pa.nulls(len(rows), "int64"), "size": pa.array(size, "int32"), "start": pa.array(start, "int32"),
                    "shingles": pa.array(found, pa.list_(pa.int64()))})
            row += n

    kind = docs.schema["doc_id"].dataType.simpleString()
    return written(docs.select("doc_id", "text").mapInArrow(
        scan, f"row bigint, doc_id {kind}, n_words bigint, size int, start int, shingles array<bigint>"), "passages")


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Where documents (doc_id, text) hold windows of items (item_id, text).

    Returns three tables. ``documents`` has row (a number for each row of ``docs``),
    doc_id and n_words. ``passages`` has each place once: row, start (word, from 0),
    size and window. ``origins`` has the item_ids of each window.
    """
    windows = written(item_windows(items, window).withColumn("window", F.sha2(F.concat_ws(",", "size", F.col("shingles").cast("array<string>")), 256)), "windows")
    distinct = windows.groupBy("window").agg(F.first("size").alias("size"), F.first("shingles").alias("shingles"))
    sizes = [r["size"] for r in windows.select("size").distinct().collect()]  # at most ``window`` of them
    scanned = _scan(docs, sizes, _bitmap(windows.select(F.explode("shingles").alias("shingle"))))

    runs = scanned.where("size is not null")
    frequency = runs.select(F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n"))
    # A shingle that no run holds leaves its windows without a match.
    known = distinct.select("window", "size", "shingles", F.posexplode("shingles").alias("at", "shingle")).join(frequency, "shingle", "left")
    rarest = known.groupBy("window").agg(
        F.first("size").alias("size"), F.first("shingles").alias("wanted"), F.bool_and(F.col("n").isNotNull()).alias("possible"),
        F.min(F.struct("n", "shingle", "at")).alias("key")).where("possible")

    at = F.posexplode("shingles").alias("place", "shingle")
    around = F.slice("shingles", F.greatest(F.lit(1), F.col("place") + 2 - window), F.lit(2 * window))
    places = runs.select("row", "start", "shingles", at).select(
        "row", "shingle", "start", "place", F.size("shingles").alias("length"), around.alias("around"))
    wanted = rarest.select("window", "size", "wanted", F.col("key.shingle").alias("shingle"), F.col("key.at").alias("at"))
    begin = F.col("place") - F.col("at")
    first = begin - F.greatest(F.lit(0), F.col("place") + 1 - window)
    passages = (
        places.join(wanted, "shingle")
        .where((begin >= 0) & (begin + F.size("wanted") <= F.col("length")))
        .where(F.slice("around", first + 1, F.size("wanted")) == F.col("wanted"))
        .select("row", (F.col("start") + begin).alias("start"), "size", "window").distinct())
    origins = windows.where("item_id is not null").select("window", "item_id").distinct()
    return scanned.where("size is null").select("row", "doc_id", "n_words"), written(passages, "passages"), origins


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """How much of each document is benchmark text.

    Returns one row per row of ``docs``: doc_id, n_words, n_hit (words inside any
    window found), n_items, items_sha256 (of the sorted item_ids, joined by commas)
    and contaminated. NULL and empty texts have no words; an item without words has
    no window; items without an item_id mark words but aren't counted. Items that
    share an item_id count once.
    """
    documents, passages, origins = find_passages(docs, items, window)
    spans = F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("size")).alias("end"))))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda s, x: F.struct(F.greatest(s["end"], x["end"]).alias("end"),
                              (s["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(s["end"], x["start"]))).alias("n")),
        lambda s: s["n"])
    hit = passages.groupBy("row").agg(spans.alias("spans")).select("row", covered.alias("n_hit"))
    named = passages.select("row", "window").distinct().join(origins, "window").groupBy("row").agg(
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    items_of = F.coalesce("items", F.array().cast("array<string>"))
    return documents.join(hit, "row", "left").join(named, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.size(items_of).cast("long").alias("n_items"),
        F.sha2(F.array_join(items_of, ","), 256).alias("items_sha256"), F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"))
