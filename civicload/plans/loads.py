"""Table loads: strict and idempotent appends, upserts, backfills and run history.

Tables are published with ``civicload.sources.publish``: a commit is one new
folder plus one log row, written only after the data job succeeded, so a
failed load leaves the table exactly as it was. Validation runs as distributed
aggregates before anything is written; only counts and a bounded sample of
offending keys ever reach the driver.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from civicload.operators import check_primary_key
from civicload.operators.constraints import KeyViolation
from civicload.sources.publish import Conflict, is_published, last_commit, publish, read_published

log = logging.getLogger(__name__)

# Sample size of offending keys carried in an error message.
REPORT_SAMPLE = 20

RUN_SCHEMA = StructType([
    StructField("source_file", StringType(), False),
    StructField("target", StringType(), False),
    StructField("started_at", TimestampType(), False),
    StructField("finished_at", TimestampType(), True),
    StructField("status", StringType(), False),
    StructField("rows", LongType(), True),
])


def seed_table(df: DataFrame, root: str, name: str) -> None:
    """Publish ``df`` as the first contents of ``name`` unless it already exists."""
    if not is_published(df.sparkSession, root, name):
        publish(df, root, name)


def _aligned(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """The batch with the columns of the table; those it lacks are NULL."""
    return batch.select(*[F.col(f.name) if f.name in batch.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in stored.schema])


def append_strict(batch: DataFrame, root: str, name: str, key: str = "id") -> DataFrame:
    """Append ``batch`` in one commit if it keeps ``key`` unique and non-NULL, else refuse it all.

    Violations (NULL key, key repeated in the batch, key already stored) are
    found with one grouped count and one semi join. ``Conflict`` is raised if the
    table changes between that check and the append. When there are violations, they
    are published as ``<name>_key_violations`` and a ``KeyViolation`` naming a
    sample of the ids is raised before anything is appended.
    """
    spark = batch.sparkSession
    seen = last_commit(spark, root)
    stored = read_published(spark, root, name)
    violations = check_primary_key(batch, key, existing=stored)
    sample = violations.select(key).distinct().limit(REPORT_SAMPLE).collect()
    if sample:
        publish(violations, root, f"{name}_key_violations")
        ids = [r[key] for r in sample]
        raise KeyViolation(f"batch breaks the key {key!r} of {name!r}; for instance ids {ids}", ids)
    publish(_aligned(batch, stored), root, name, mode="append", read=seen)
    return read_published(spark, root, name)


def append_new(batch: DataFrame, root: str, name: str, key: str = "id") -> tuple[DataFrame, int]:
    """Append the rows of ``batch`` whose key is not stored yet; returns the table and the skipped count.

    ``batch`` must hold one row per key. Stored keys are removed with an
    anti join, so repeated loads of the same batch add nothing.
    """
    spark = batch.sparkSession
    seen = last_commit(spark, root)
    stored = read_published(spark, root, name)
    keys = stored.select(F.col(key).alias("__k"))
    fresh = _aligned(batch.join(keys, batch[key] == keys["__k"], "left_anti"), stored)
    path = publish(fresh, root, name, mode="append", read=seen)
    added = spark.read.parquet(path).count()
    skipped = batch.count() - added
    log.info("append_new %s: %d rows added, %d skipped", name, added, skipped)
    return read_published(spark, root, name), skipped


def upsert(changes: DataFrame, root: str, name: str, key: str = "id") -> DataFrame:
    """Replace stored rows by key with ``changes`` and add new keys, as one commit.

    The new snapshot is (stored rows whose key is not in ``changes``) plus
    ``changes``: one anti join, written in full before the switch. If another writer
    changes the table meanwhile, the work is done again on what it left. Columns that
    ``changes`` lacks keep their stored values.
    """
    spark = changes.sparkSession
    ck = changes.select(F.col(key).alias("__k"))
    while True:
        seen = last_commit(spark, root)
        stored = read_published(spark, root, name)
        kept = stored.join(ck, stored[key] == ck["__k"], "left_anti")
        try:
            new = changes
            if lacking := [c for c in stored.columns if c not in changes.columns]:
                new = changes.join(stored.select(F.col(key).alias("__s"), *lacking), changes[key] == F.col("__s"), "left")
            publish(kept.unionByName(new.select(*stored.columns)), root, name, read=seen)
            return read_published(spark, root, name)
        except Conflict:
            log.info("upsert into %s: the table changed meanwhile, trying again", name)


def record_runs(spark: SparkSession, root: str, runs: list[tuple]) -> None:
    """Append run records ``(source_file, target, started_at, finished_at, status, rows)``."""
    if runs:
        publish(spark.createDataFrame(runs, RUN_SCHEMA), root, "load_history", mode="append")


def record_file_runs(root: str, counts: DataFrame, target: str, started_at, finished_at,
                     status: str = "succeeded") -> None:
    """Append one run per file from ``counts`` (``source_file, count``),
    written by the executors without passing the counts through the driver."""
    runs = counts.select(
        F.col("source_file"),
        F.lit(target).alias("target"),
        F.lit(started_at).cast("timestamp").alias("started_at"),
        F.lit(finished_at).cast("timestamp").alias("finished_at"),
        F.lit(status).alias("status"),
        F.col("count").cast(RUN_SCHEMA["rows"].dataType).alias("rows"),
    )
    publish(runs, root, "load_history", mode="append")


def loaded_paths(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Paths with a succeeded run of ``target`` in this library's own run history."""
    if not is_published(spark, root, "load_history"):
        return spark.createDataFrame([], "path string")
    h = read_published(spark, root, "load_history")
    return h.filter((F.col("target") == target) & (F.col("status") == "succeeded")).select(
        F.col("source_file").alias("path")
    ).distinct()
