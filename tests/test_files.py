"""File readers: exact round trips of the complaint rows through ZIP archives and
of the zip-code records through JSON-array files, plus the refusals."""

import csv
import io
import json
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicload.jobs import core
from civicload.plans.complaints import RAW_FIELDS
from civicload.sources.files import (
    _element_batches,
    archive_members,
    json_elements,
    non_array_json_files,
    scan_json_array,
    scan_zipped_csv,
)


@pytest.fixture(scope="module")
def d(tables_root):
    return os.path.join(tables_root, "sf0.01")


def _header_text(name):
    # Written as a person would title the column; the reader converts back.
    special = {"zip_code": "ZIP code", "sub_product": "Sub-product", "complaint_id": "Complaint ID",
               "timely_response": "Timely response?", "consumer_disputed": "Consumer disputed?"}
    return special.get(name, name.replace("_", " ").capitalize())


def _zip_csv(path, members):
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in members:
            z.writestr(name, text)


def _csv_text(header, rows):
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\r\n")
    w.writerow(header)
    w.writerows(rows)
    return buf.getvalue()


@pytest.fixture(scope="module")
def archives(spark, d):
    """The rows of each landed archive written back as a ZIP holding one CSV.

    Extra columns the load does not read are added to the header, and the
    header is in reverse order, to check matching by name.
    """
    root = tempfile.mkdtemp(prefix="archives-", dir="/tmp")
    table = spark.read.parquet(f"{d}/complaint_rows.parquet").dropDuplicates(["source_file", "line_no"])
    header = ["Unused column"] + [_header_text(c) for c in reversed(RAW_FIELDS)]
    by_file = {}
    for r in table.orderBy("source_file", "line_no").collect():
        by_file.setdefault(r["source_file"], []).append(
            ["x"] + ["" if r[c] is None else r[c] for c in reversed(RAW_FIELDS)])
    names = {}
    for i, (src, rows) in enumerate(sorted(by_file.items())):
        path = os.path.join(root, f"a{i:03d}.zip")
        _zip_csv(path, [("complaints.csv", _csv_text(header, rows))])
        names[src] = path
    return root, names, table


def _local(col):
    return F.regexp_replace(col, "^file:(//)?", "")


def test_zipped_csv_round_trip(spark, archives):
    root, names, table = archives
    got = scan_zipped_csv(spark, root, RAW_FIELDS, num_partitions=3)
    assert got.columns == ["source_file", "line_no", *RAW_FIELDS]
    mapping = spark.createDataFrame(list(names.items()), "src string, path string")
    expected = (
        table.join(mapping, table["source_file"] == mapping["src"])
        .select(F.col("path").alias("source_file"), "line_no",
                *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in RAW_FIELDS])
    )
    got = got.withColumn("source_file", _local(F.col("source_file")))
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0
    assert expected.exceptAll(got).count() == 0
    # Fields with quotes, commas and line breaks survive.
    narr = got.filter(F.col("consumer_complaint_narrative").rlike("[\\n\",]")).count()
    assert narr > 0


def test_zipped_csv_member_rules(spark):
    root = tempfile.mkdtemp(prefix="badzip-", dir="/tmp")
    text = _csv_text(["Product", "Complaint ID"], [["Mortgage", "1"], ['He said "no, twice"\nthen left', "2"]])
    _zip_csv(os.path.join(root, "good.zip"), [("one.csv", text)])
    _zip_csv(os.path.join(root, "empty.zip"), [])
    _zip_csv(os.path.join(root, "two.zip"), [("a.csv", text), ("b.csv", text)])
    cols = ["product", "complaint_id"]
    got = scan_zipped_csv(spark, root, cols, strict=False).orderBy("line_no").collect()
    assert [(r["line_no"], r["product"], r["complaint_id"]) for r in got] == [
        (1, "Mortgage", "1"), (2, 'He said "no, twice"\nthen left', "2")]
    with pytest.raises(Exception, match="exactly one member"):
        scan_zipped_csv(spark, root, cols).collect()
    with pytest.raises(Exception, match="lacks columns"):
        scan_zipped_csv(spark, os.path.join(root, "good.zip"), ["issue"]).collect()
    members = {os.path.basename(r["path"]): r["member_names"] for r in archive_members(spark, root).collect()}
    assert members == {"good.zip": ["one.csv"], "empty.zip": [], "two.zip": ["a.csv", "b.csv"]}


@pytest.fixture(scope="module")
def documents(spark, d):
    """Each source file's records written back as one JSON array, in record order,
    plus a document with an object root and one with leading white space."""
    root = tempfile.mkdtemp(prefix="profiles-", dir="/tmp")
    table = spark.read.parquet(f"{d}/zip_profiles.parquet")
    fields = [c for c in table.columns if c not in ("source_file", "record_no")]
    rows = table.select("source_file", "record_no", F.to_json(F.struct(*fields)).alias("j")).orderBy(
        "source_file", "record_no").collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["source_file"], []).append(r["j"])
    names = {}
    for i, (src, recs) in enumerate(sorted(by_file.items())):
        path = os.path.join(root, f"p{i:03d}.json")
        with open(path, "w") as f:
            f.write(("\n  " if i == 0 else "") + "[" + ",\n".join(recs) + "]")
        names[src] = path
    with open(os.path.join(root, "object.json"), "w") as f:
        f.write('{"zipcode": "00000"}')
    return root, names, table, fields


def test_json_array_round_trip(spark, documents):
    root, names, table, fields = documents
    schema = table.select(*fields).schema
    got = scan_json_array(spark, root, schema, strict=False)
    assert got.columns == ["source_file", "record_no", *fields]
    mapping = spark.createDataFrame(list(names.items()), "src string, path string")
    expected = table.join(mapping, table["source_file"] == mapping["src"]).select(
        F.col("path").alias("source_file"), "record_no", *fields)
    got = got.withColumn("source_file", _local(F.col("source_file")))
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0
    assert expected.exceptAll(got).count() == 0


def test_json_object_root_refused(spark, documents):
    root, names, table, fields = documents
    bad = [(os.path.basename(r["source_file"]), r["first_char"]) for r in non_array_json_files(spark, root).collect()]
    assert bad == [("object.json", "{")]
    schema = table.select(*fields).schema
    with pytest.raises(Exception, match="not an array"):
        scan_json_array(spark, root, schema).collect()


def test_complaint_load_from_archives_matches_table_load(spark, archives):
    from civicload.jobs.core import ingest_complaint_archives
    from civicload.plans import complaints as cp

    root, names, table = archives
    mapping = spark.createDataFrame(list(names.items()), "src string, path string")
    expected = cp.ingest_complaints(
        table.join(mapping, table["source_file"] == mapping["src"])
        .withColumn("source_file", F.col("path")).drop("src", "path"))
    got = ingest_complaint_archives(spark, root).withColumn("source_file", _local(F.col("source_file")))
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_demographics_load_from_files_matches_table_load(spark, documents):
    from civicload.jobs.core import ingest_demographic_files
    from civicload.plans import demographics as dp

    root, names, table, fields = documents
    mapping = spark.createDataFrame(list(names.items()), "src string, path string")
    expected = dp.flatten_profiles(
        table.join(mapping, table["source_file"] == mapping["src"])
        .withColumn("source_file", F.col("path")).drop("src", "path"), keep_position=True)
    got = ingest_demographic_files(spark, root).withColumn("source_file", _local(F.col("source_file")))
    assert got.columns == expected.columns
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_zipped_csv_listing_and_odd_text(spark):
    # Made-up rows: a byte-order mark, a CRLF inside a quoted field, an empty
    # field, a header-only archive, and a non-archive file beside them.
    root = tempfile.mkdtemp(prefix="nested-", dir="/tmp")
    os.makedirs(os.path.join(root, "complaints", "2024", "01"))
    text = "\ufeff" + _csv_text(["Product", "Complaint ID"], [["Loan\r\nsecond line", "7"], ["", "8"]])
    _zip_csv(os.path.join(root, "complaints", "2024", "01", "a.zip"), [("x.csv", text)])
    _zip_csv(os.path.join(root, "complaints", "b.zip"), [("y.csv", _csv_text(["Product", "Complaint ID"], []))])
    with open(os.path.join(root, "complaints", "notes.txt"), "w") as f:
        f.write("not an archive")
    got = scan_zipped_csv(spark, os.path.join(root, "complaints"), ["product", "complaint_id"],
                          recursive=True, relative_to=root).orderBy("line_no").collect()
    assert [tuple(r) for r in got] == [
        ("complaints/2024/01/a.zip", 1, "Loan\r\nsecond line", "7"),
        ("complaints/2024/01/a.zip", 2, "", "8"),
    ]


def test_json_names_below_a_root_with_spaces_and_plus(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="json-names-", dir="/tmp"), "land ing")
    os.makedirs(os.path.join(root, "a+b"))
    with open(os.path.join(root, "a+b", "x y.json"), "w") as f:
        f.write('[{"zipcode": "00501"}, {"zipcode": null}]')
    schema = T.StructType([T.StructField("zipcode", T.StringType())])
    got = scan_json_array(spark, root, schema, recursive=True, relative_to=root).orderBy("record_no").collect()
    assert [tuple(r) for r in got] == [("a+b/x y.json", 1, "00501"), ("a+b/x y.json", 2, None)]


def test_archive_names_below_a_root_with_spaces_and_plus(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="zip-names-", dir="/tmp"), "land ing")
    os.makedirs(os.path.join(root, "a+b"))
    _zip_csv(os.path.join(root, "a+b", "x y.zip"), [("c.csv", _csv_text(["Complaint ID"], [["5"]]))])
    got = scan_zipped_csv(spark, root, ["complaint_id"], recursive=True, relative_to=root).collect()
    assert [tuple(r) for r in got] == [("a+b/x y.zip", 1, "5")]


def test_refused_files_are_named(spark, tmp_path):
    for name, members in (("none", []), ("one", ["a.csv"]), ("two", ["a.csv", "b.csv"])):
        with zipfile.ZipFile(tmp_path / f"{name}.zip", "w") as archive:
            for m in members:
                archive.writestr(m, "id\n1\n")
    got = core.refused_complaint_archives(spark, str(tmp_path)).collect()
    assert {(os.path.basename(r.path), r.member_count) for r in got} == {("none.zip", 0), ("two.zip", 2)}
    for name, text in (("list", " \n[]"), ("object", "\n{}"), ("blank", " \n ")):
        (tmp_path / f"{name}.json").write_text(text)
    got = core.refused_demographic_files(spark, str(tmp_path), str(tmp_path)).collect()
    assert {(r.source_file, r.first_char) for r in got} == {("object.json", "{"), ("blank.json", None)}


@pytest.mark.parametrize("chunk", [1, 3, 1000])
def test_json_elements_are_found_however_the_text_is_cut(chunk):
    text = ' [ {"a": "]},[\\"é"} ,12.5e3, [1, [2]] ,"x, y", null,-7 ] \n'
    assert list(json_elements(io.StringIO(text), chunk)) == ['{"a": "]},[\\"é"}', "12.5e3", "[1, [2]]", '"x, y"', "null", "-7"]
    assert list(json_elements(io.StringIO("[ ]"), chunk)) == []
    for broken in ("", "{}", "[", "[1", "[1,]", "[1 2]", "[1]]", '["a', "[,1]"):
        with pytest.raises(ValueError):
            list(json_elements(io.StringIO(broken), chunk))


def test_json_documents_are_read_in_batches(spark, tmp_path):
    # Made-up records; together they are longer than a batch, and one alone is.
    texts = ["x" * n for n in (10, 5 << 20, 2 << 20, 3 << 20, 0)]
    (tmp_path / "a.json").write_text("﻿" + json.dumps([{"t": t} for t in texts] + [None]))
    sizes = [b.num_rows for b in _element_batches(str(tmp_path / "a.json"), "a", True)]
    assert sizes == [2, 2, 2]
    got = scan_json_array(spark, str(tmp_path), T.StructType([T.StructField("t", T.StringType())])).orderBy("record_no").collect()
    assert [(r.record_no, r.t) for r in got] == [*enumerate(texts, 1), (6, None)]
    (tmp_path / "b.json").write_text('[{"t": "cut')
    with pytest.raises(Exception, match="b.json"):
        scan_json_array(spark, str(tmp_path), T.StructType([T.StructField("t", T.StringType())]), strict=False).collect()
