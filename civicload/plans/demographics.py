"""Demographics pipeline: flatten nested zip-code records, clean, number and deduplicate.

Flattening is a single projection of nested field accesses (no explode, pivot
or shuffle). Cleaning numbers rows per zip code with one window; the dedup is a
top-1-per-group window, planned with a partial limit before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicload.functions import get_path, if_null
from civicload.operators import dedup_keep_first, delete_where_in, filter_not_null

# The 18 five-year age bands of the detailed records, youngest first.
AGE_BANDS = [
    "0_4", "5_9", "10_14", "15_19", "20_24", "25_29", "30_34", "35_39", "40_44",
    "45_49", "50_54", "55_59", "60_64", "65_69", "70_74", "75_79", "80_84", "85_Plus",
]
# Census vintages per band, in column order.
BAND_VINTAGES = ["2019", "2010_census"]
PLACE_COLUMNS = ["zipcode", "major_city", "state", "lat", "lng", "county"]
PLACE_KEY = ["zipcode", "major_city", "state", "county"]

# The 14 columns of the cleaned table, in order.
CLEAN_COLUMNS = [
    "zipcode", "major_city", "state", "lat", "lng", "county",
    "population_2010_census", "population_2019",
    *[f"population_{b}_2019" for b in AGE_BANDS[:5]],
    "RowID",
]


def _doubles(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.DoubleType()) for n in names])


# The keys a demographic JSON record is read with; other keys are ignored.
PROFILE_SCHEMA = T.StructType([
    *[T.StructField(c, T.DoubleType() if c in ("lat", "lng") else T.StringType()) for c in PLACE_COLUMNS],
    T.StructField("population_by_gender", T.StructType([
        T.StructField("summary", T.StructType([T.StructField("total", _doubles("2010_census", "2019"))]))])),
    T.StructField("median_age", T.StructType(
        [T.StructField(g, _doubles("2019")) for g in ("total", "male", "female")])),
    T.StructField("population_by_age", T.StructType([T.StructField("total", T.StructType(
        [T.StructField(b, _doubles(*BAND_VINTAGES)) for b in AGE_BANDS]))])),
])


def _count(c: Column) -> Column:
    # Counts arrive as whole numbers held in doubles.
    return c.cast("bigint")


def flat_columns(record: str | None = None) -> list[Column]:
    """The 47 flat columns, as expressions over a nested record (or top-level fields)."""
    def root(name):
        return F.col(f"{record}.{name}") if record else F.col(name)

    cols = [root(c).alias(c) for c in PLACE_COLUMNS]
    total = get_path(root("population_by_gender"), "summary", "total")
    cols.append(_count(get_path(total, "2010_census")).alias("population_2010_census"))
    cols.append(_count(get_path(total, "2019")).alias("population_2019"))
    for g in ("total", "male", "female"):
        cols.append(get_path(root("median_age"), g, "2019").alias(f"median_age_{g}_2019"))
    bands = get_path(root("population_by_age"), "total")
    for b in AGE_BANDS:
        for v in BAND_VINTAGES:
            cols.append(_count(get_path(bands, b, v)).alias(f"population_{b}_{v}"))
    return cols


FLAT_COLUMN_NAMES = (
    PLACE_COLUMNS
    + ["population_2010_census", "population_2019"]
    + [f"median_age_{g}_2019" for g in ("total", "male", "female")]
    + [f"population_{b}_{v}" for b in AGE_BANDS for v in BAND_VINTAGES]
)


def refused_profile_files(landed_files: DataFrame) -> DataFrame:
    """Landed demographics files whose JSON root is not an array.

    Output ``file_id, path, first_char``: the first byte after leading white
    space (space, tab, CR, LF) of ``first_bytes``; NULL if there is none.
    """
    text = F.decode(F.col("first_bytes"), "ISO-8859-1")
    first = F.regexp_extract(text, r"^[ \t\r\n]*([^ \t\r\n])", 1)
    return (
        landed_files.filter(F.col("kind") == "demographics")
        .select("file_id", "path", F.when(first != "", first).alias("first_char"))
        .filter(F.col("first_char").isNull() | (F.col("first_char") != "["))
    )


def ingest_demographics(profiles: DataFrame, landed_files: DataFrame, keep_position: bool = False) -> DataFrame:
    """Flatten demographic records to the 47-column table.

    Records of files refused for a non-array root are left out. With
    ``keep_position`` the ``source_file`` and ``record_no`` lead the columns.
    """
    refused = refused_profile_files(landed_files).select(F.col("path").alias("__refused"))
    kept = profiles.join(refused, profiles["source_file"] == refused["__refused"], "left_anti")
    lead = [F.col("source_file"), F.col("record_no")] if keep_position else []
    return kept.select(*lead, *flat_columns())


def clean_demographics(flat: DataFrame) -> DataFrame:
    """Places with a state and county, narrowed to 14 columns and numbered per zip code.

    ``zipcode`` becomes an integer, missing coordinates become 0.0, and
    ``RowID`` numbers rows within each zip code text by city (NULL first), ties
    broken by the remaining output columns.
    """
    kept = filter_not_null(flat, ["state", "county"])
    narrowed = kept.select(
        F.col("zipcode").alias("__zip_text"),
        F.col("zipcode").try_cast("int").alias("zipcode"),
        "major_city",
        "state",
        if_null("lat", 0.0).alias("lat"),
        if_null("lng", 0.0).alias("lng"),
        "county",
        *[F.col(c).cast("int").alias(c) for c in CLEAN_COLUMNS[6:13]],
    )
    order = [F.col(c).asc_nulls_first() for c in CLEAN_COLUMNS[1:13] if c != "zipcode"]
    w = Window.partitionBy("__zip_text").orderBy(*order)
    return narrowed.withColumn("RowID", F.row_number().over(w)).select(*CLEAN_COLUMNS)


def dedup_demographics(clean: DataFrame, literal: bool = False, key_fn=None) -> DataFrame:
    """One cleaned row per (zipcode, city, state, county): the lowest ``RowID``.

    ``literal=True`` reproduces the original statement instead: every row
    whose ``RowID`` equals that of any duplicate (rank 2 or later in its
    group) is removed, in every zip code.
    """
    keys = [key_fn(F.col(k)) if (key_fn and k != "zipcode") else F.col(k) for k in PLACE_KEY]
    if not literal:
        return dedup_keep_first(clean, keys, [F.col("RowID").asc()])
    w = Window.partitionBy(*keys).orderBy(F.col("RowID").asc())
    doomed = clean.withColumn("__rank", F.row_number().over(w)).filter("__rank > 1").select("RowID")
    return delete_where_in(clean, doomed, ["RowID"])


def flatten_profiles(profiles: DataFrame, keep_position: bool = False) -> DataFrame:
    """All records flattened to the 47 columns, without consulting the landing manifest."""
    lead = [F.col("source_file"), F.col("record_no")] if keep_position else []
    return profiles.select(*lead, *flat_columns())


def preview_profiles(profiles: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` flattened records in file order (path, then position).

    ``orderBy(...).limit(n)`` is planned as a per-task top-n followed by one
    final merge of at most ``n`` rows per task, so no full sort happens.
    """
    return flatten_profiles(profiles, keep_position=True).orderBy("source_file", "record_no").limit(n)


def zip_profile_duplicates(flat: DataFrame) -> DataFrame:
    """Records sharing zip code, city, state and county: group size and distinct records."""
    # Exact distinct rows: first collapse identical records, then count per place key.
    per_row = flat.groupBy(*FLAT_COLUMN_NAMES).agg(F.count(F.lit(1)).alias("__n"))
    return (
        per_row.groupBy(*PLACE_KEY)
        .agg(F.sum("__n").cast("bigint").alias("records"), F.count(F.lit(1)).alias("distinct_records"))
        .filter(F.col("records") >= 2)
    )


def places_with_default_coordinates(places: DataFrame) -> DataFrame:
    """Deduplicated places whose latitude or longitude was filled with zero."""
    return places.filter((F.col("lat") == 0.0) | (F.col("lng") == 0.0)).select(
        "zipcode", "major_city", "state", "county", "lat", "lng"
    )
