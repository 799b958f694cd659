"""Stored tables whose columns are renamed, added and dropped while their files stay as written."""

import os
import tempfile

import pytest

from civicload.jobs import stores
from civicload.sources.publish import (
    Conflict, change_columns, commit, last_commit, publish, read_published, snapshot_paths, stage, stage_parts, versions,
)
from civicload.sources.table_columns import TableColumn


@pytest.fixture()
def root():
    return os.path.join(tempfile.mkdtemp(prefix="columns-", dir="/tmp"), "tables")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_old_and_new_folders_read_as_one_table(spark, root):
    publish(spark.createDataFrame([(1, "a")], "id int, state string"), root, "t")
    first = last_commit(spark, root)
    old = snapshot_paths(spark, root, "t")
    change_columns(spark, root, "t", {"state": "region"}, [TableColumn("rank", "bigint", 7)])
    assert snapshot_paths(spark, root, "t") == old
    publish(spark.createDataFrame([(2, "b", 9)], "id int, region string, rank bigint"), root, "t", mode="append")
    table = read_published(spark, root, "t")
    assert table.dtypes == [("id", "int"), ("region", "string"), ("rank", "bigint")]
    assert _rows(table) == [(1, "a", 7), (2, "b", 9)]
    assert _rows(table.filter("region = 'a'").select("rank")) == [(7,)]
    # Earlier versions keep their columns, and a change of columns isn't a version of the data.
    assert read_published(spark, root, "t", number=first).columns == ["id", "state"]
    assert [n for n, _ in versions(spark, root, "t")] == [first, first + 2]


def test_filters_reach_the_files_under_their_old_names(spark, root):
    publish(spark.createDataFrame([(1, "a")], "id int, state string"), root, "t")
    change_columns(spark, root, "t", {"state": "region"})
    found = read_published(spark, root, "t").filter("region = 'a'").select("region")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(state,a)" in plan and "ReadSchema: struct<state:string>" in plan


def test_a_dropped_name_comes_back_without_its_old_values(spark, root):
    publish(spark.createDataFrame([(1, "a")], "id int, note string"), root, "t")
    change_columns(spark, root, "t", drop=["note"])
    assert read_published(spark, root, "t").columns == ["id"]
    change_columns(spark, root, "t", add=[TableColumn("note", "string")])
    assert _rows(read_published(spark, root, "t")) == [(1, None)]
    # Two names change places.
    publish(spark.createDataFrame([(1, 2)], "a int, b int"), root, "u")
    change_columns(spark, root, "u", {"a": "b", "b": "a"})
    assert read_published(spark, root, "u").first().asDict() == {"b": 1, "a": 2}


def test_replacing_a_table_starts_its_columns_anew(spark, root):
    publish(spark.range(1), root, "t")
    change_columns(spark, root, "t", {"id": "key"})
    publish(spark.range(2), root, "t")
    assert read_published(spark, root, "t").columns == ["id"]


def test_parts_can_be_swapped_after_a_change(spark, root):
    commit(spark, root, stage_parts(spark.createDataFrame([("x", 1), ("y", 2)], "part string, n int"), root, "t", "part"))
    change_columns(spark, root, "t", {"n": "m"})
    commit(spark, root, [stage(spark.createDataFrame([("x", 5)], "part string, m int"), root, "t", part="x")], "swap")
    assert _rows(read_published(spark, root, "t")) == [("x", 5), ("y", 2)]
    assert _rows(read_published(spark, root, "t", parts=["y"])) == [("y", 2)]
    assert read_published(spark, root, "t", parts=["z"]).columns == ["part", "m"]


def test_wrong_changes_and_late_writers_are_refused(spark, root):
    publish(spark.createDataFrame([(1, "a")], "id int, state string"), root, "t")
    late = stage(spark.createDataFrame([(2, "b")], "id int, state string"), root, "t")
    with pytest.raises(KeyError, match="colour"):
        change_columns(spark, root, "t", {"colour": "hue"})
    with pytest.raises(ValueError, match="several columns"):
        change_columns(spark, root, "t", {"state": "ID"})
    with pytest.raises(ValueError, match="no columns"):
        change_columns(spark, root, "t", drop=["id", "state"])
    change_columns(spark, root, "t", {"state": "region"})
    with pytest.raises(Conflict, match="state"):
        commit(spark, root, [late], "append")
    assert _rows(read_published(spark, root, "t")) == [(1, "a")]


def test_a_load_brings_a_new_column_and_keeps_stored_files(spark, tables_root, root):
    d = os.path.join(tables_root, "sf0.001")
    table = stores.load_complaints_with_responses(spark, d, root)
    assert table.columns[-3:] == ["channel", "date_received", "company_response"]
    files, n = snapshot_paths(spark, root, "complaints"), table.count()
    again = stores.load_complaints_with_responses(spark, d, root)
    assert again.count() == n and snapshot_paths(spark, root, "complaints")[:len(files)] == files
