"""Reading the landed and stored tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables a data folder holds, one Parquet dataset each.
SOURCE_TABLES = (
    "complaint_rows",
    "zip_profiles",
    "stored_complaints",
    "company_responses",
    "landed_files",
    "load_runs",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table of ``data_dir``; column pruning and filters reach the Parquet reader."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessors for the tables of one data folder: ``Tables(spark, d).complaint_rows``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
