"""Tables kept up to date archive by archive equal those built anew, and leave other files alone."""

import datetime as dt
import os
import tempfile

import oracle
import pytest

from civicload.jobs import core, loads
from civicload.sources.publish import Conflict, publish, read_published, snapshot_paths


@pytest.fixture()
def root():
    return os.path.join(tempfile.mkdtemp(prefix="changes-", dir="/tmp"), "tables")


def test_a_reload_leaves_the_files_of_other_archives(spark, root, tables_root):
    d = os.path.join(tables_root, "sf0.001")
    path = loads.backfill_path(spark, d)
    first = loads.reload_archive_into(spark, d, root, path)
    rows, whole = oracle.rows_of_spark(first), read_published(spark, root, "complaints_typed").count()
    stored = set(snapshot_paths(spark, root, "complaints_typed"))
    assert oracle.rows_of_spark(loads.reload_archive_into(spark, d, root, path)) == rows
    now = set(snapshot_paths(spark, root, "complaints_typed"))
    assert len(stored - now) == len(now - stored) == 1 and read_published(spark, root, "complaints_typed").count() == whole


def test_the_second_of_two_upserts_keeps_both_changes(spark, root, monkeypatch):
    publish(spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string"), root, "t")
    plans, original = [], loads.lp.publish

    def other_writer_first(*args, **kwargs):
        if not plans:
            plans.append("other")
            loads.lp.upsert(spark.createDataFrame([(2, "B"), (3, "c")], "id long, v string"), root, "t")
        return original(*args, **kwargs)

    monkeypatch.setattr(loads.lp, "publish", other_writer_first)
    got = loads.lp.upsert(spark.createDataFrame([(1, "A")], "id long, v string"), root, "t")
    assert {tuple(r) for r in got.collect()} == {(1, "A"), (2, "B"), (3, "c")}
    with pytest.raises(Conflict):
        publish(spark.range(1), root, "t", read=0)


def test_nightly_report(spark, root, tables_root):
    d = os.path.join(tables_root, "odd")
    got = {r.step: r for r in loads.nightly_refresh_report(spark, d, root).collect()}
    assert len(got) == 7 and got["merge_by_state"].rows_out == core.merge_by_state(spark, d).count()
    one = got["ingest_complaints"]
    assert one.rows_in - one.rows_out == read_published(spark, root, "complaint_rejects").count() > 0
    assert got["ingest_complaints"].refused_files == 2 and got["ingest_demographics"].refused_files >= 1
