"""ZIP archives as a data source with pushed filters, and as a stream that resumes."""

import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from civicload.sources import zipped_csv
from civicload.sources.files import scan_zipped_csv, stream_zipped_csv

SCHEMA = "issue string, source_file string, line_no int, product string"


def _archive(path, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(f"{path}.part", "w") as z:
        z.writestr("a.csv", "Product,Issue\n" + "".join(f"{p},{i}\n" for p, i in rows))
    os.rename(f"{path}.part", path)


@pytest.fixture()
def folder():
    root = tempfile.mkdtemp(prefix="zipped-", dir="/tmp")
    _archive(f"{root}/2023/a b.zip", [("loan", "fee"), ("card", "")])
    _archive(f"{root}/2024/c+d.zip", [("loan", "rate")])
    return root


def _load(spark, root, **options):
    zipped_csv.register(spark)
    return spark.read.format("zipped_csv").options(recursive=True, relativeTo=root, **options).schema(SCHEMA).load(root)


def test_rows_equal_those_of_the_scan(spark, folder):
    got = _load(spark, folder)
    expected = scan_zipped_csv(spark, folder, ["product", "issue"], recursive=True, relative_to=folder)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.select(*got.columns).collect()))
    assert got.count() == 3 and got.rdd.getNumPartitions() == 1
    assert _load(spark, folder, taskBytes=1).rdd.getNumPartitions() == 2
    with pytest.raises(Exception, match="change the types of"):
        spark.read.format("zipped_csv").schema("product int").load(folder).collect()


def test_filters_on_the_path_open_only_matching_archives(spark, folder):
    with open(f"{folder}/2024/broken.zip", "w") as f:
        f.write("no archive")
    table = _load(spark, folder)
    with pytest.raises(Exception, match="not a zip file"):
        table.collect()
    name = F.col("source_file")
    assert table.filter(name.startswith("2023/")).count() == 2
    assert table.filter((name == "2024/c+d.zip") & (F.col("issue") == "rate")).count() == 1
    assert table.filter(name.isin("2024/c+d.zip", "2023/a b.zip") & (F.col("line_no") == 1)).count() == 2
    assert table.filter(name == "2025/none.zip").count() == 0


def test_a_stream_of_archives_resumes_after_a_stop(spark, folder):
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")

    def run():
        rows = stream_zipped_csv(spark, folder, ["product", "issue"], archives_per_batch=1, relative_to=folder, recursive=True)
        query = (rows.writeStream.format("parquet").option("path", f"{work}/out").option("checkpointLocation", f"{work}/log")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        return sorted((r.source_file, r.line_no, r["product"]) for r in spark.read.parquet(f"{work}/out").collect())

    first = [("2023/a b.zip", 1, "loan"), ("2023/a b.zip", 2, "card"), ("2024/c+d.zip", 1, "loan")]
    assert run() == first
    # What has been read is not read again, even if it is gone by now.
    os.remove(f"{folder}/2023/a b.zip")
    _archive(f"{folder}/2025/e.zip", [("debt", "x")])
    assert run() == [*first, ("2025/e.zip", 1, "debt")]
