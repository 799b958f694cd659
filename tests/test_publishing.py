"""Published tables: refreshes, failures, several tables at once, and strict loads."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from civicload.jobs import loads, reports
from civicload.operators import enforce_max_lengths
from civicload.plans.loads import append_strict
from civicload.sources.publish import (
    Conflict, commit, expire_versions, is_published, last_commit, publish, publish_together, read_published, snapshot_paths, stage,
    stage_parts, versions,
)


@pytest.fixture()
def root():
    return os.path.join(tempfile.mkdtemp(prefix="publish-", dir="/tmp"), "tables")


def _failing(spark):
    return spark.range(3).select(F.when(F.col("id") == 2, F.raise_error("broken row").cast("long")).otherwise(F.col("id")).alias("id"))


def test_a_refresh_replaces_and_a_failed_one_keeps_the_table(spark, root):
    publish(spark.range(5), root, "t")
    publish(spark.range(2), root, "t")
    assert read_published(spark, root, "t").count() == 2
    with pytest.raises(Exception, match="broken row"):
        publish(_failing(spark), root, "t")
    assert read_published(spark, root, "t").count() == 2


def test_tables_switch_together_or_not_at_all(spark, root):
    publish_together(spark, root, {"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(Exception, match="broken row"):
        publish_together(spark, root, {"a": spark.range(7), "b": _failing(spark)})
    assert [read_published(spark, root, t).count() for t in "ab"] == [1, 1]
    publish_together(spark, root, {"a": spark.range(7), "b": spark.range(8)})
    assert [read_published(spark, root, t).count() for t in "ab"] == [7, 8]
    assert [f for f in sorted(os.listdir(f"{root}/log")) if f.endswith("json") and f[0] not in "._"] == ["000000000001.json", "000000000002.json"]
    assert len(os.listdir(f"{root}/b/data")) == 2  # the failed write has left nothing


def _files(spark, root, name):
    return {f: os.path.getmtime(f) for path in snapshot_paths(spark, root, name) for f in map(lambda n: os.path.join(path, n), os.listdir(path))}


def test_one_part_is_swapped_and_others_keep_their_files(spark, root):
    rows = [("a", 1), ("a", 2), ("b", 3), (None, 4), ("1", 5)]
    commit(spark, root, stage_parts(spark.createDataFrame(rows, "part string, n int"), root, "t", "part"))
    assert sorted(r.n for r in read_published(spark, root, "t").collect()) == [1, 2, 3, 4, 5]
    before = _files(spark, root, "t")
    commit(spark, root, [stage(spark.createDataFrame([("a", 9)], "part string, n int"), root, "t", part="a")], "swap")
    after = _files(spark, root, "t")
    assert sorted(r.n for r in read_published(spark, root, "t").collect()) == [3, 4, 5, 9]
    assert [r.n for r in read_published(spark, root, "t", parts=["a", "none"]).collect()] == [9]
    assert read_published(spark, root, "t", parts=["none"]).columns == ["part", "n"]
    assert 0 < len(before.keys() & after.keys()) and all(before[f] == after[f] for f in before.keys() & after.keys())
    commit(spark, root, stage_parts(spark.createDataFrame([], "part string, n int"), root, "t", "part"))
    assert read_published(spark, root, "t").count() == 0


def test_a_writer_notices_that_the_table_changed(spark, root):
    publish(spark.range(2), root, "t")
    seen = last_commit(spark, root)
    publish(spark.range(1), root, "other")
    publish(spark.range(3), root, "t", read=seen)
    with pytest.raises(Conflict):
        publish(spark.range(4), root, "t", read=seen)
    assert read_published(spark, root, "t").count() == 3


def test_expired_versions_go_and_others_stay(spark, root):
    reader = None
    for n in range(1, 31):
        publish(spark.range(n), root, "t")
        if n == 29:
            reader = read_published(spark, root, "t")
    numbers = [v for v, _ in versions(spark, root, "t")]
    assert expire_versions(spark, root, "t", numbers[:27] + numbers[-1:]) == []
    assert [v for v, _ in versions(spark, root, "t")] == numbers[27:]
    assert len(os.listdir(f"{root}/t/data")) == 3
    assert reader.count() == 29 and read_published(spark, root, "t", number=numbers[27]).count() == 28
    with pytest.raises(FileNotFoundError):
        read_published(spark, root, "t", number=numbers[0])


def test_refresh_job_run_twice_keeps_one_table(spark, root, tables_root):
    d = os.path.join(tables_root, "sf0.001")
    first = loads.refresh_complaint_responses(spark, d, root).count()
    assert loads.refresh_complaint_responses(spark, d, root).count() == first


def test_a_clean_strict_batch_is_appended(spark, root):
    publish(spark.range(3), root, "t")
    assert append_strict(spark.range(3, 6), root, "t").count() == 6
    with pytest.raises(ValueError):
        append_strict(spark.range(5, 9), root, "t")
    assert read_published(spark, root, "t").count() == 6


def test_ingest_stores_refused_rows_beside_typed_ones(spark, root, tables_root):
    d = os.path.join(tables_root, "odd")
    typed = loads.ingest_complaints(spark, d, root)
    rejects = read_published(spark, root, "complaint_rejects")
    assert rejects.count() > 0 and {"complaint_id", "reject_reason", "consumer_complaint_narrative"} <= set(rejects.columns)
    assert typed.count() + rejects.count() == spark.read.parquet(f"{d}/complaint_rows.parquet").count()
    loads.ingest_demographics(spark, d, root)
    assert is_published(spark, root, "refused_files")


def test_over_long_text_fails_even_a_count(spark):
    df = spark.createDataFrame([(1, "short"), (2, "much too long")], "id int, state string")
    with pytest.raises(Exception, match="longer than 5"):
        enforce_max_lengths(df, {"state": 5}).select("id").count()
    assert enforce_max_lengths(df, {"state": 50}).count() == 2


def test_counts_do_not_read_narratives(spark, tables_root):
    plan = reports.complaint_counts_by_state_product(spark, os.path.join(tables_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "complaint_id" in plan and "narrative" not in plan


@pytest.mark.parametrize("text,value,reason", [
    ("7", 7, None), ("7.9", 7, None), ("7\n", None, "not_numeric"), ("-5", None, "out_of_range"), ("-0", None, "not_numeric"),
    ("2147483648", None, "out_of_range"), ("", None, "blank"), ("x", None, "not_numeric"), ("9" * 60, None, "out_of_range")])
def test_ids(spark, text, value, reason):
    from civicload.functions import id_reject_reason, to_int
    assert tuple(spark.createDataFrame([(text,)], "t string").select(to_int("t"), id_reject_reason("t")).first()) == (value, reason)
