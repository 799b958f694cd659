"""Typed tables: creation, insert by position with defaults, and insert conversions."""

import os
import tempfile
from datetime import date

import pytest

from civicload.sources.publish import read_published
from civicload.sources.typed_tables import ColumnSpec, TableExists, conform_schema, create_table, insert_select

SPEC = [
    ColumnSpec("id", "int"),
    ColumnSpec("issue", "varchar(10)", max_length=10, default="Unknown"),
    ColumnSpec("state", "string", max_length=2),
    ColumnSpec("date_received", "date"),
]


@pytest.fixture()
def root():
    return os.path.join(tempfile.mkdtemp(prefix="typed-", dir="/tmp"), "tables")


def test_create_refuses_existing(spark, root):
    t = create_table(spark, root, "complaints", SPEC)
    assert t.count() == 0
    assert [(f.name, f.dataType.simpleString()) for f in t.schema.fields] == [
        ("id", "int"), ("issue", "string"), ("state", "string"), ("date_received", "date")]
    with pytest.raises(TableExists):
        create_table(spark, root, "complaints", SPEC)


def test_insert_by_position_with_defaults(spark, root):
    create_table(spark, root, "complaints", SPEC)
    # Made-up rows; the source names differ from the targets, matching is by position.
    src = spark.createDataFrame(
        [("12.7", "NY", "2024-02-29"), (" 7 ", None, None), (None, "CA", "2023-01-05")],
        "a string, b string, c string")
    insert_select(src, root, "complaints", SPEC, ["id", "state", "date_received"])
    got = sorted(read_published(spark, root, "complaints").collect(), key=lambda r: (r["id"] is None, r["id"] or 0))
    assert [tuple(r) for r in got] == [
        (7, "Unknown", None, None),
        (12, "Unknown", "NY", date(2024, 2, 29)),
        (None, "Unknown", "CA", date(2023, 1, 5)),
    ]
    with pytest.raises(ValueError):
        insert_select(src, root, "complaints", SPEC, ["id", "state"])


@pytest.mark.parametrize("row,message", [
    (("x1", "ok", "NY", "2024-01-01"), "cannot convert"),
    (("3000000000", "ok", "NY", "2024-01-01"), "out of range"),
    (("1", "an issue that is far too long", "NY", "2024-01-01"), "longer than 10"),
    (("1", "ok", "NY", "2024-02-30"), "cannot convert to date"),
])
def test_insert_conversion_errors(spark, row, message):
    df = spark.createDataFrame([row], "id string, issue string, state string, date_received string")
    with pytest.raises(Exception, match=message):
        conform_schema(df, SPEC).collect()


def test_float_truncates(spark):
    df = spark.createDataFrame([(-3.9, "a", "NY", None), (2.5, "b", "CA", None)],
                               "id double, issue string, state string, date_received string")
    assert sorted(r["id"] for r in conform_schema(df, SPEC).collect()) == [-3, 2]
