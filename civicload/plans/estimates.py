"""Approximate aggregates and repeatable sampling for very large inputs.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) and
quantiles Greenwald-Khanna summaries (``percentile_approx``): both are
mergeable partial aggregates, so each task sends one small sketch per group
to the shuffle instead of its rows or distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicload.functions import norm_state
from civicload.plans.reports import with_lag_days

# Relative standard error of the distinct-count sketches (1%, so a 5% bound is five sigmas).
DISTINCT_RSD = 0.01
# Greenwald-Khanna accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_companies_by_state(current: DataFrame) -> DataFrame:
    """Estimated distinct company spellings per normalised state, with exact complaint counts."""
    rows = current.filter(F.col("state").isNotNull() & F.col("company").isNotNull())
    return rows.groupBy(norm_state("state").alias("state")).agg(
        F.count(F.lit(1)).alias("complaints"),
        F.approx_count_distinct("company", DISTINCT_RSD).cast("double").alias("companies_est"),
    )


def approx_distinct_complaints_by_month(typed: DataFrame) -> DataFrame:
    """Typed rows per month received (exact) and an estimate of their distinct ids."""
    rows = typed.filter(F.col("date_received").isNotNull())
    return rows.groupBy(F.trunc("date_received", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("id", DISTINCT_RSD).cast("double").alias("ids_est"),
    )


def approx_lag_quantiles_by_product(current: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of the days-to-company lag per product.

    Each value is a lag that occurs in the data; its rank is within
    ``complaints / QUANTILE_ACCURACY`` of the target, so exact below that size.
    """
    lags = with_lag_days(current).filter(F.col("product").isNotNull())
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return lags.groupBy("product").agg(F.count(F.lit(1)).alias("complaints"), q.alias("__q")).select(
        "product", "complaints",
        F.col("__q")[0].cast("int").alias("p50"),
        F.col("__q")[1].cast("int").alias("p90"),
        F.col("__q")[2].cast("int").alias("p99"),
    )


def top_companies(current: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` companies with most complaints and their counts.

    Company counts are a grouped count with map-side partial aggregation, so
    the shuffle carries one row per company per task; the count is exact,
    which satisfies any error bound. ``orderBy().limit()`` runs as a
    per-task top-k and one merge of at most ``k`` rows per task.
    """
    counts = current.filter(F.col("company").isNotNull()).groupBy("company").agg(
        F.count(F.lit(1)).alias("complaints_est")
    )
    return counts.orderBy(F.col("complaints_est").desc(), F.col("company").asc()).limit(k)


def bernoulli_key(key: Column, seed: int) -> Column:
    """A uniform number in [0, 1) fixed by the key and the seed, independent of partitioning."""
    h = F.xxhash64(key, F.lit(seed))
    return F.pmod(h, F.lit(1 << 52)).cast("double") / F.lit(float(1 << 52))


def sample_by_state(current: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each id with probability ``fraction``, independently, for rows with a state.

    The draw is a hash of the id and the seed, so the same seed and input give
    the same sample on any cluster layout, and each state's sample size is
    binomial around ``fraction`` of its ids.
    """
    rows = current.filter(F.col("state").isNotNull())
    return rows.filter(bernoulli_key(F.col("id"), seed) < F.lit(fraction))


def forecast_monthly_complaints(monthly: DataFrame, first_month=None, months: int = 3, memory: int = 12,
                                keep: float = 0.8) -> DataFrame:
    """``product, month, complaints_est`` for ``months`` months from ``first_month`` on.

    Exponential smoothing: a weighted mean of the last ``memory`` months before
    ``first_month``, each month weighing ``keep`` times the one after it; months
    without complaints count as 0. ``first_month`` is by default two months before
    the latest month of ``monthly`` (month, product, complaints), so that the
    forecast can be scored.
    """
    start = F.lit(first_month).cast("date") if first_month is not None else F.add_months(monthly.select(F.max("month")).scalar(), -2)
    history = monthly.withColumn("start", start).filter(F.col("month") < F.col("start"))
    ago = F.months_between("start", "month").cast("int")
    weight = F.when(ago <= memory, F.pow(F.lit(keep), ago - 1)).otherwise(0.0)
    total = sum(keep ** i for i in range(memory))
    smoothed = history.groupBy("product", "start").agg((F.sum(weight * F.col("complaints")) / total).alias("complaints_est"))
    return smoothed.select("product", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(months - 1)), lambda i: F.add_months("start", i))).alias("month"), "complaints_est")
