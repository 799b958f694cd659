"""Mixing text sources to target weights by systematic sampling.

Each source gets a target number of words. All its documents expect the same
number of copies, target / source size; laid end to end in order of length,
these expected copies cross whole numbers, counted from one random offset, and
a document is taken once per crossing. Neighbours in that order are of like
length, so the words taken stay within about one document of the target.

A document's place in its source comes from counts: of shorter length classes,
of earlier hash buckets in its class, and of earlier documents in its bucket.
A source holding most of the corpus is therefore never sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicload.sources.publish import written

# Hash buckets per source and length class; each is numbered by itself.
BUCKETS = 128


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, cap: float) -> DataFrame:
    """Target words per source: (source, source_size, target).

    ``sizes`` has (source, size). Sources in code-point order, NULL last, take
    ``weights`` in turn and share ``total_share`` times all words. A target
    stops at ``cap`` times its source; the excess goes to the others by weight.
    Sources are met in order of cap / weight, the order in which they fill up,
    so one pass of running sums finds the share per weight of those that don't.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                           (F.col("place") % len(weights) + 1).cast("int")))
        .withColumn("most", F.col("source_size") * float(cap))
        .withColumn("fills_at", F.col("most") / F.col("weight"))
    )
    everything = Window.partitionBy()
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(0, Window.unboundedFollowing)
    level = (
        (F.sum("source_size").over(everything) * float(total_share) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        / F.sum("weight").over(onward)
    )
    open_level = F.when(F.col("fills_at") > F.col("level"), F.col("level"))
    whole = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        sources.withColumn("level", level)
        .withColumn("level", F.first(open_level, ignorenulls=True).over(whole))
        .select("source", "source_size",
                F.coalesce(F.least("most", F.col("level") * F.col("weight")), F.col("most")).alias("target"))
    )


def mixing_plan(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), total_share: float = 1.5,
                cap: float = 2.0, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has doc_id, text and source. Returns one row per input row:
    doc_id, source, size (words), source_size, target, copies. No document is
    taken more than ``cap`` times (rounded up), and the same input and seed give
    the same copies. NULL is a source of its own; NULL and blank texts have size
    0 and take part like others. Repeated rows count separately.
    """
    length_class = F.floor(F.log2(F.col("size") + 1) * 64).cast("int")
    sizes = written(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
        .withColumn("class", length_class)
        .withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS)).cast("int")), "mixing")
    targets = source_targets(sizes.select("source", "size"), weights, total_share, cap)

    counts = sizes.groupBy("source", "class", "bucket").agg(F.count("*").alias("n"))
    in_class = Window.partitionBy("source", "class").orderBy("bucket")
    counts = counts.withColumn("before_bucket", F.sum("n").over(in_class) - F.col("n"))
    classes = sizes.groupBy("source", "class").agg(F.count("*").alias("n"))
    in_source = Window.partitionBy("source").orderBy("class")
    classes = classes.withColumn("before_class", F.sum("n").over(in_source) - F.col("n"))

    def same(left: DataFrame, right: DataFrame, *keys: str) -> Column:
        on = left["source"].eqNullSafe(right["source"])
        for k in keys:
            on = on & (left[k] == right[k])
        return on

    offsets = classes.join(targets, same(classes, targets)).select(
        classes["source"], "class", "before_class", "source_size", "target")
    places = counts.join(offsets, same(counts, offsets, "class")).select(
        counts["source"], counts["class"], "bucket", "source_size", "target",
        (F.col("before_bucket") + F.col("before_class")).alias("before"))
    in_bucket = Window.partitionBy("source", "class", "bucket").orderBy("size", "doc_id")
    numbered = sizes.withColumn("nth", F.row_number().over(in_bucket) - 1)
    placed = numbered.join(places, same(numbered, places, "class", "bucket")).select(
        "doc_id", numbered["source"], "size", "source_size", "target",
        (F.col("nth") + F.col("before")).alias("place"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 30)) / float(1 << 30)
    copies = F.floor((F.col("place") + 1) * rate + offset) - F.floor(F.col("place") * rate + offset)
    return placed.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with every row repeated as often as ``mixing_plan`` takes it.

    Columns stay as they are. Rows that share a doc_id are taken equally often,
    as often as the most taken of them.
    """
    taken = mixing_plan(docs, **options).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    taken = taken.select(F.col("doc_id").alias("__taken_id"), F.col("copies").alias("__copies"))
    return (
        docs.join(taken, docs["doc_id"].eqNullSafe(taken["__taken_id"]))
        .withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__copies"))))
        .select(*[docs[c] for c in docs.columns])
    )
