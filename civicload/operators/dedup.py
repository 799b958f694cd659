"""Row numbering and deterministic deduplication."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicload.sources.publish import written


def _order(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in cols]


def number_rows(
    df: DataFrame,
    partition_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    name: str = "row_number",
) -> DataFrame:
    """Number rows from 1 within each partition in the given order.

    String entries of ``order_by`` sort ascending with NULLs first; pass
    Columns (``F.col(c).desc_nulls_last()``) for other orders.
    """
    w = Window.partitionBy(*partition_by).orderBy(*_order(order_by))
    return df.withColumn(name, F.row_number().over(w))


def number_large_groups(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    name: str = "row_number",
    parts: int | None = None,
) -> DataFrame:
    """Like ``number_rows``, for groups too large to be sorted by one task.

    Rows are cut into ranges of about equal size in the order of group and columns,
    so a large group spans several. Each range numbers its own rows, and rows of the
    same group in earlier ranges are added: one small count per range and group.
    Rows that tie in all columns are numbered in any order. Takes a pass more than
    ``number_rows``, which is better where groups are small.
    """
    keys = [F.col(c).asc_nulls_first() for c in (*partition_by, *order_by)]
    tied = df.withColumn("__tie", F.monotonically_increasing_id())
    ranges = tied.repartitionByRange(parts, *keys, "__tie") if parts else tied.repartitionByRange(*keys, "__tie")
    placed = written(ranges.withColumn("__range", F.spark_partition_id()), "numbered")
    group = F.struct(*partition_by) if partition_by else F.lit(0)
    counts = placed.groupBy("__range", group.alias("__group")).agg(F.count("*").alias("__n"))
    before = Window.partitionBy("__group").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select(F.col("__range").alias("__r"), "__group", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    within = Window.partitionBy("__range", *partition_by).orderBy(*keys[len(partition_by):], "__tie")
    own = placed.withColumn("__own", F.row_number().over(within))
    joined = own.join(earlier, (F.col("__range") == F.col("__r")) & group.eqNullSafe(F.col("__group")))
    return joined.select(*df.columns, (F.col("__own") + F.col("__before")).alias(name))


def dedup_keep_first(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Keep the first row of each key group in the given order (NULL keys group together).

    ``row_number() = 1`` lets Catalyst insert a partial top-1 per group before
    the shuffle (WindowGroupLimit), so a hot key sends one row per map task,
    not all of its rows. ``dropDuplicates`` is not used: it keeps an arbitrary row.
    """
    rn = "__dedup_rank"
    return number_rows(df, keys, order_by, rn).filter(F.col(rn) == 1).drop(rn)


def delete_where_in(df: DataFrame, doomed: DataFrame, on: Iterable[str]) -> DataFrame:
    """Remove rows whose key appears in ``doomed``; rows with a NULL key survive."""
    on = list(on)
    renamed = [f"__doomed_{i}" for i in range(len(on))]
    keys = doomed.select(*[F.col(k).alias(r) for k, r in zip(on, renamed)]).distinct()
    cond = None
    for k, r in zip(on, renamed):
        term = F.col(k) == keys[r]
        cond = term if cond is None else cond & term
    return df.join(keys, cond, "left_anti")
