"""Complaint pipeline: type raw CSV rows, pick the current delivery, clean, deduplicate.

Raw rows hold the CSV fields as text (snake-case header names) plus
``source_file`` and ``line_no``. Every step is a projection, filter, join to
the small landing manifest, or a top-1-per-key window; none collects data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicload.functions import id_reject_reason, parse_date, to_int, to_text
from civicload.operators import dedup_keep_first, enforce_max_lengths, filter_not_null, split_rejects
from civicload.plans.demographics import refused_profile_files
from civicload.plans.history import bad_archives

# The seven typed columns of the complaints table, in table order.
COMPLAINT_COLUMNS = ["id", "product", "issue", "company", "state", "submitted_via", "date_received"]
TEXT_COLUMNS = ["product", "issue", "company", "state", "submitted_via"]
TYPED_COLUMNS = ["source_file", "line_no"] + COMPLAINT_COLUMNS

# Length limits of the cleaned complaints table, in code points.
CLEAN_LENGTH_LIMITS = {"product": 255, "company": 255, "issue": 255, "state": 50, "submitted_via": 50}

DEDUP_KEYS = ["product", "issue", "company", "state"]


def typed_projection(raw: DataFrame, missing_text: str | None = None) -> list:
    """Column expressions turning raw text into the typed columns."""
    return [
        F.col("source_file"),
        F.col("line_no"),
        to_int("complaint_id").alias("id"),
        *[to_text(c, missing_text).alias(c) for c in TEXT_COLUMNS],
        parse_date("date_received").alias("date_received"),
    ]


def type_complaints(raw: DataFrame, missing_text: str | None = None):
    """Split raw rows into ``(typed, rejects)``.

    A row is rejected when its ``complaint_id`` is blank, not numeric or outside
    0..2147483647; rejects keep all raw fields plus ``reject_reason``. Typed rows
    have ``source_file, line_no`` and the seven complaint columns; repeats stay.
    """
    good, rejects = split_rejects(raw, id_reject_reason("complaint_id"))
    typed = good.select(*typed_projection(good, missing_text))
    return typed, rejects


def ingest_complaints(raw: DataFrame) -> DataFrame:
    """Typed complaint rows (rejected ids dropped), with their file and line."""
    return type_complaints(raw)[0]


def path_landings(landed_files: DataFrame) -> DataFrame:
    """One row per landed path: ``path, first_landed_at, last_landed_at``.

    The manifest has one row per landing, so this is tiny; joins against it are
    broadcast by Spark's size-based planning.
    """
    return landed_files.groupBy("path").agg(
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )


def with_landing(rows: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Attach each row's path landing times (NULL for a path not in the manifest)."""
    land = path_landings(landed_files)
    return rows.join(land, rows["source_file"] == land["path"], "left").drop("path")


def latest_first(*fields: str) -> list:
    """Delivery order within an id: last landed first, then the highest line.

    What ties after that goes to the greater path and the smaller values, so
    that a pick is repeatable.
    """
    return [F.col("last_landed_at").desc_nulls_last(), F.col("line_no").desc(), F.col("source_file").desc(),
            *[F.col(c).asc_nulls_first() for c in (*COMPLAINT_COLUMNS[1:], *fields)]]


def current_rows(raw: DataFrame, landed_files: DataFrame, *fields: str) -> DataFrame:
    """For each accepted id, the row of its most recent delivery.

    Output: the typed columns and each raw field named in ``fields`` as
    ``raw_<name>``. Other fields are neither read nor shuffled, so name only what
    is needed: narratives are most of the data. ``row_number() = 1`` is planned as
    a partial top-1 per id before the shuffle.
    """
    good = raw.filter(id_reject_reason("complaint_id").isNull())
    names = [f"raw_{c}" for c in fields]
    typed = good.select(*typed_projection(good), *[F.col(c).alias(n) for c, n in zip(fields, names)])
    w = Window.partitionBy("id").orderBy(*latest_first(*names))
    return (
        with_landing(typed, landed_files).withColumn("__rank", F.row_number().over(w))
        .filter("__rank = 1")
        .drop("__rank", "first_landed_at", "last_landed_at")
    )


def complaint_history(raw: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Every version of each complaint over its deliveries, with the time it was current.

    Per id and landing time one row counts, chosen like the current one.
    Neighbouring deliveries that agree in all values are one version; a value that
    returns later starts a new one.
    """
    values = [*COMPLAINT_COLUMNS[1:], "company_response"]
    good = raw.filter(id_reject_reason("complaint_id").isNull())
    typed = good.select(*typed_projection(good), to_text("company_response_to_consumer").alias("company_response"))
    landing = Window.partitionBy("id", "last_landed_at").orderBy(*latest_first("company_response"))
    rows = with_landing(typed, landed_files).withColumn("__rank", F.row_number().over(landing)).filter("__rank = 1")
    order = Window.partitionBy("id").orderBy(F.col("last_landed_at").asc_nulls_first())
    value = F.struct(*values)
    starts = F.lag("id").over(order).isNull() | ~value.eqNullSafe(F.lag(value).over(order))
    return rows.withColumn("__starts", starts).filter("__starts").select(
        "id", F.row_number().over(order).alias("version"), *values, F.col("last_landed_at").alias("valid_from"),
        F.lead("last_landed_at").over(order).alias("valid_to"))


def load_rejects(raw: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Everything the loads refuse: ``item, path, file_id, line_no, raw_id, reason``.

    Item 'row' is a complaint row with an unusable id, item 'file' a landed
    archive without exactly one member or a JSON file whose root is no array.
    """
    rows = type_complaints(raw)[1].select(
        F.lit("row").alias("item"), F.col("source_file").alias("path"), F.lit(None).cast("bigint").alias("file_id"),
        "line_no", F.col("complaint_id").alias("raw_id"), F.col("reject_reason").alias("reason"))
    files = refused_files(landed_files).drop("kind")
    return rows.unionByName(files.withColumn("item", F.lit("file")), allowMissingColumns=True)


def refused_files(landed_files: DataFrame) -> DataFrame:
    """Landed files that the loads refuse: ``kind, path, file_id, reason``."""
    members = F.when(F.col("member_count") == 0, "no_member").otherwise("several_members")
    return bad_archives(landed_files).select(F.lit("complaints").alias("kind"), "path", "file_id", members.alias("reason")).union(
        refused_profile_files(landed_files).select(F.lit("demographics"), "path", "file_id", F.lit("not_an_array")))


def current_complaints(raw: DataFrame, landed_files: DataFrame) -> DataFrame:
    """One typed row per complaint id: its most recent delivery."""
    return current_rows(raw, landed_files).select(*COMPLAINT_COLUMNS)


def clean_complaints(typed: DataFrame) -> DataFrame:
    """Typed complaints with a state and a product, checked against the cleaned lengths.

    Any over-long text fails the job; nothing is truncated.
    """
    kept = filter_not_null(typed.select(*COMPLAINT_COLUMNS), ["state", "product"])
    return enforce_max_lengths(kept, CLEAN_LENGTH_LIMITS)


def dedup_order() -> list:
    """Survivor order within a dedup group: lowest id, earliest date, smallest channel.

    The key columns close the order, so that when a case-insensitive key puts
    two spellings of one id in a group the survivor is still repeatable.
    """
    return [
        F.col("id").asc_nulls_last(),
        F.col("date_received").asc_nulls_last(),
        F.col("submitted_via").asc_nulls_last(),
        *[F.col(k).asc_nulls_last() for k in DEDUP_KEYS],
    ]


def dedup_complaints(clean: DataFrame, key_fn=None) -> DataFrame:
    """One row per (product, issue, company, state); the survivor keeps its own values.

    ``key_fn`` maps each key column to its comparison key (for instance a
    case- and trailing-space-insensitive form); the default compares exactly.
    """
    keys = [key_fn(F.col(k)) if key_fn else F.col(k) for k in DEDUP_KEYS]
    return dedup_keep_first(clean, keys, dedup_order()).select(*COMPLAINT_COLUMNS)


RAW_FIELDS = [
    "date_received", "product", "sub_product", "issue", "sub_issue", "consumer_complaint_narrative",
    "company_public_response", "company", "state", "zip_code", "tags", "consumer_consent_provided",
    "submitted_via", "date_sent_to_company", "company_response_to_consumer", "timely_response",
    "consumer_disputed", "complaint_id",
]


def reject_reason_counts(raw: DataFrame) -> DataFrame:
    """Rows set aside during typing, counted by the reason their id was refused."""
    _, rejects = type_complaints(raw)
    return rejects.groupBy(F.col("reject_reason").alias("reason")).agg(F.count(F.lit(1)).alias("rows"))


def column_missing_profile(raw: DataFrame, fields=RAW_FIELDS) -> DataFrame:
    """Per raw field: total rows, NULLs, missing-value tokens and white-space-only values.

    All fields are counted in one pass: a single global aggregate whose partial
    counts are combined on each task before one tiny exchange.
    """
    from civicload.functions.text import MISSING_TOKENS

    aggs = [F.count(F.lit(1)).alias("__total")]
    for c in fields:
        col = F.col(c)
        aggs += [
            F.count(F.when(col.isNull(), 1)).alias(f"__null_{c}"),
            F.count(F.when(col.isin(*MISSING_TOKENS), 1)).alias(f"__tok_{c}"),
            F.count(F.when(~col.isin(*MISSING_TOKENS) & col.rlike(r"(?U)^\s+\z"), 1)).alias(f"__blank_{c}"),
        ]
    wide = raw.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("__total").cast("bigint").alias("total_rows"),
            F.col(f"__null_{c}").cast("bigint").alias("null_rows"),
            F.col(f"__tok_{c}").cast("bigint").alias("token_rows"),
            F.col(f"__blank_{c}").cast("bigint").alias("blank_rows"),
        )
        for c in fields
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def fill_missing_issue(typed: DataFrame, value: str = "Unknown") -> DataFrame:
    """Typed rows with a NULL issue set to ``value``; everything else unchanged."""
    from civicload.operators import fill_default

    return fill_default(typed, {"issue": value})


def late_arriving_complaints(typed: DataFrame, landed_files: DataFrame, days: int = 30) -> DataFrame:
    """Typed rows whose file first landed more than ``days`` days after the date received."""
    rows = typed.filter(F.col("date_received").isNotNull()).dropDuplicates(["source_file", "line_no"])
    land = path_landings(landed_files).select(
        F.col("path").alias("__path"), F.to_date("first_landed_at").alias("landed_on")
    )
    j = rows.join(land, rows["source_file"] == land["__path"], "inner")
    lag = F.datediff("landed_on", "date_received")
    return j.select("source_file", "line_no", "id", "date_received", "landed_on", lag.alias("lag_days")).filter(
        F.col("lag_days") > days
    )


def redelivered_complaints(raw: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Ids delivered in two or more files, and whether the company response changed.

    Per id: the number of distinct files, the earliest-landed file, the file
    of the current delivery and the response of the first file's lowest line
    against that of the current row. All picks are grouped ``min_by``/``max_by``
    aggregates on id, partially combined before the shuffle.
    """
    good = raw.filter(id_reject_reason("complaint_id").isNull()).select(
        to_int("complaint_id").alias("id"), "source_file", "line_no",
        F.col("company_response_to_consumer").alias("resp"),
    )
    land = path_landings(landed_files)
    j = good.join(land, good["source_file"] == land["path"], "left")
    # Paths missing from the manifest sort after every landed path.
    first_key = F.struct(
        F.col("first_landed_at").isNull(), F.col("first_landed_at"), F.col("source_file"), F.col("line_no"),
    )
    last_key = F.struct(
        F.col("last_landed_at").isNotNull(), F.col("last_landed_at"), F.col("line_no"), F.col("source_file"),
    )
    per = j.groupBy("id").agg(
        F.count_distinct("source_file").alias("deliveries"),
        F.min_by(F.struct("source_file", "resp"), first_key).alias("__first"),
        F.max_by(F.struct("source_file", "resp"), last_key).alias("__last"),
    )
    return per.filter(F.col("deliveries") >= 2).select(
        "id", F.col("deliveries").cast("bigint"),
        F.col("__first.source_file").alias("first_file"),
        F.col("__last.source_file").alias("last_file"),
        (~F.col("__first.resp").eqNullSafe(F.col("__last.resp"))).alias("response_changed"),
    )
