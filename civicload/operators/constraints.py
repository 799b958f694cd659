"""Row validation: reject splitting, primary keys and text-length limits."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class LengthViolation(ValueError):
    """Raised when text exceeds a column's declared maximum length."""


class KeyViolation(ValueError):
    """Raised when a batch breaks a primary key; ``ids`` holds a sample of offenders."""

    def __init__(self, message: str, ids: list):
        super().__init__(message)
        self.ids = ids


def split_rejects(df: DataFrame, reason: Column, reason_col: str = "reject_reason"):
    """Split ``df`` by a reason expression: rows where it is NULL are good.

    Returns ``(good, rejected)``; rejected rows keep all their raw columns
    plus ``reason_col``. Both sides come from one scan when cached upstream;
    nothing is shuffled.
    """
    tagged = df.withColumn(reason_col, reason)
    good = tagged.filter(F.col(reason_col).isNull()).drop(reason_col)
    rejected = tagged.filter(F.col(reason_col).isNotNull())
    return good, rejected


def check_primary_key(df: DataFrame, key: str, existing: DataFrame | None = None,
                      existing_key: str | None = None) -> DataFrame:
    """Primary-key violations of a batch as rows ``(key, problem, batch_rows)``.

    ``problem`` is ``'null'`` for rows without a key, ``'repeated'`` for a key on
    two or more batch rows and ``'stored'`` for a key already in ``existing``.
    The repeat check is a partial (map-side combined) count per key; the stored
    check is a semi join, so no side is collected. Of ``existing`` only keys between
    the least and the greatest of the batch are looked at, and the scan skips files
    and row groups that by their statistics have none of them.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("batch_rows"))
    nulls = counts.filter(F.col(key).isNull()).withColumn("problem", F.lit("null"))
    keyed = counts.filter(F.col(key).isNotNull())
    repeated = keyed.filter(F.col("batch_rows") > 1).withColumn("problem", F.lit("repeated"))
    out = nulls.unionByName(repeated)
    if existing is not None:
        ek = existing_key or key
        least, most = df.agg(F.min(key), F.max(key)).first()
        near = existing.filter(F.col(ek).between(F.lit(least), F.lit(most)))
        stored_keys = near.select(F.col(ek).alias("__stored_key"))
        stored = keyed.join(stored_keys, keyed[key] == stored_keys["__stored_key"], "left_semi")
        out = out.unionByName(stored.withColumn("problem", F.lit("stored")))
    return out.select(key, "problem", "batch_rows")


def length_report(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """One row per limited column: ``column_name, limit, max_length, violations``.

    Lengths are Unicode code points. All columns are measured in one pass
    (a single global aggregate with partial aggregation).
    """
    aggs = []
    for c, n in limits.items():
        ln = F.char_length(F.col(c))
        aggs.append(F.max(ln).alias(f"max__{c}"))
        aggs.append(F.count(F.when(ln > n, 1)).alias(f"viol__{c}"))
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(n).cast("int").alias("limit"),
            F.col(f"max__{c}").cast("int").alias("max_length"),
            F.col(f"viol__{c}").cast("bigint").alias("violations"),
        )
        for c, n in limits.items()
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def enforce_max_lengths(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Fail the job on any value longer than its limit; never cut text.

    The check is a filter that keeps every row or raises, so it costs no extra
    pass and holds whichever columns are read afterwards, even for a count.
    """
    too_long = [
        F.when(F.char_length(c) > n, F.raise_error(
            F.concat(F.lit(f"{c} longer than {n} characters: "), F.substring(c, 1, 60))).cast("boolean"))
        for c, n in limits.items()
    ]
    return df.filter(F.coalesce(*too_long, F.lit(True)))
