"""Jobs of the load, clean, deduplicate and merge pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicload.plans import complaints as cp
from civicload.plans import demographics as dp
from civicload.plans.merge import merge_by_state as _merge
from civicload.sources.files import archive_members, non_array_json_files, scan_json_array, scan_zipped_csv
from civicload.sources.tables import Tables


def ingest_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed complaint rows with their file and line; rows with unusable ids are set aside."""
    return cp.ingest_complaints(Tables(spark, data_dir).complaint_rows)


def complaint_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw complaint rows whose id could not be typed, with ``reject_reason``."""
    return cp.type_complaints(Tables(spark, data_dir).complaint_rows)[1]


def current_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per complaint id: its most recent delivery."""
    t = Tables(spark, data_dir)
    return cp.current_complaints(t.complaint_rows, t.landed_files)


def clean_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed complaints with state and product, failing on over-long text."""
    return cp.clean_complaints(ingest_complaints(spark, data_dir))


def dedup_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned complaint per product, issue, company and state: the lowest id."""
    return cp.dedup_complaints(clean_complaints(spark, data_dir))


def ingest_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 47-column flat demographics table; files with a non-array root are refused."""
    t = Tables(spark, data_dir)
    return dp.ingest_demographics(t.zip_profiles, t.landed_files)


def clean_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places with state and county in 14 columns, numbered per zip code."""
    return dp.clean_demographics(ingest_demographics(spark, data_dir))


def dedup_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned place per zip code, city, state and county: the lowest RowID."""
    return dp.dedup_demographics(clean_demographics(spark, data_dir))


def dedup_demographics_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The literal original dedup: every row sharing a RowID with any duplicate is removed."""
    return dp.dedup_demographics(clean_demographics(spark, data_dir), literal=True)


def merge_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every deduplicated place beside every deduplicated complaint of its state."""
    return _merge(clean_demographics(spark, data_dir), clean_complaints(spark, data_dir))


def merge_by_state_ignore_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state merge with case- and trailing-space-insensitive text comparison."""
    return _merge(clean_demographics(spark, data_dir), clean_complaints(spark, data_dir), ignore_case=True)


# Loads straight from landed files.

def refused_complaint_archives(spark: SparkSession, paths, recursive: bool = False) -> DataFrame:
    """The archives that ``ingest_complaint_archives`` leaves out: path and member_count, which is not 1."""
    members = archive_members(spark, paths, recursive)
    return members.select("path", F.size("member_names").alias("member_count")).filter("member_count <> 1")


def refused_demographic_files(spark: SparkSession, paths, landing_root: str | None = None,
                              recursive: bool = False) -> DataFrame:
    """The files that ``ingest_demographic_files`` leaves out: source_file and the first character of its root."""
    return non_array_json_files(spark, paths, recursive, relative_to=landing_root)


def ingest_complaint_archives(spark: SparkSession, paths, landing_root: str | None = None,
                              recursive: bool = False) -> DataFrame:
    """Typed complaint rows read from ZIP archives of one CSV each.

    Archives with zero or several members contribute no rows (they are the
    bad archives a load refuses, see ``refused_complaint_archives``); every other
    archive is read in full. With
    ``landing_root`` the ``source_file`` is the path below it; ``recursive``
    also reads the archives in folders below ``paths``.
    """
    raw = scan_zipped_csv(spark, paths, cp.RAW_FIELDS, strict=False, relative_to=landing_root,
                          recursive=recursive)
    return cp.ingest_complaints(raw)


def ingest_demographic_files(spark: SparkSession, paths, landing_root: str | None = None,
                             recursive: bool = False) -> DataFrame:
    """The 47-column flat demographics table read from JSON-array files, led by
    ``source_file`` and ``record_no``; files whose root is not an array are refused
    (see ``refused_demographic_files``).
    With ``landing_root`` the ``source_file`` is the path below it."""
    records = scan_json_array(spark, paths, dp.PROFILE_SCHEMA, strict=False,
                              recursive=recursive, relative_to=landing_root)
    return records.select("source_file", "record_no", *dp.flat_columns())
