"""Tables made for particular uses: what they keep from run to run, and what they give back."""

import os
import tempfile

import pytest

import oracle
from civicload.jobs import stores
from civicload.plans import loads as lp
from civicload.sources.publish import read_published, versions


@pytest.fixture()
def root():
    return os.path.join(tempfile.mkdtemp(prefix="stores-", dir="/tmp"), "tables")


def test_known_members_keep_their_keys(spark, root, tables_root):
    small, large = (os.path.join(tables_root, sf) for sf in ("odd", "sf0.001"))
    stores.complaint_star_schema(spark, small, root)
    names = {"company": ["company"], "issue": ["product", "issue"], "place": stores.PLACE_KEY}
    before = {n: {tuple(r[c] for c in cols): r[f"{n}_key"] for r in read_published(spark, root, n).collect()} for n, cols in names.items()}
    stores.complaint_star_schema(spark, large, root)
    for name, columns in names.items():
        rows = read_published(spark, root, name).collect()
        keys = {tuple(r[c] for c in columns): r[f"{name}_key"] for r in rows}
        assert len(set(keys.values())) == len(rows) > len(before[name]) and None not in keys.values()
        assert before[name].items() <= keys.items()


def test_words_are_found_in_any_order_and_case(spark, root):
    # Narratives made up for the test.
    texts = [(1, "Identity THEFT, again and again."), (2, "theft of an identity"), (3, "identity only"), (4, "..."), (5, "ÉTÉ théft")]
    stores.index_narratives(spark.createDataFrame(texts, "id int, narrative string"), root)
    found = {q: {r.id: round(r.score, 9) for r in stores.search_index(spark, root, q).collect()} for q in
             ("identity theft", "Theft! identity, THEFT", "été", "none", "", "identity none")}
    assert found["identity theft"] == found["Theft! identity, THEFT"] and found["identity theft"].keys() == {1, 2}
    assert found["été"].keys() == {5} and not found["none"] and not found[""] and not found["identity none"]


def test_withdrawn_narratives_leave_no_version(spark, root, tables_root):
    first = stores.publish_consented_narratives(spark, os.path.join(tables_root, "odd"), root).count()
    stores.publish_consented_narratives(spark, os.path.join(tables_root, "odd"), root)
    assert [n for n, _ in versions(spark, root, "consented_narratives")] == [1]
    second = stores.publish_consented_narratives(spark, os.path.join(tables_root, "sf0.001"), root)
    assert second.count() != first and len(versions(spark, root, "consented_narratives")) == 1
    assert len(os.listdir(f"{root}/consented_narratives/data")) == 1


def test_loads_go_on_with_and_without_added_fields(spark, root, tables_root):
    d = os.path.join(tables_root, "sf0.001")
    table = stores.add_complaint_fields(spark, d, root, ["tags"])
    some = table.filter("tags is not null").first()
    batch = "id long, product string, issue string, company string, state string, submitted_via string, date_received date"
    lp.append_strict(spark.createDataFrame([(-1, "p", None, None, "CA", None, None)], batch), root, "complaints")
    lp.append_strict(spark.createDataFrame([(-2, "p", None, None, "CA", None, None, "new")], batch + ", tags string"), root, "complaints")
    lp.upsert(spark.createDataFrame([(some.id, "changed", None, None, "CA", None, None)], batch), root, "complaints")
    got = {r.id: (r.product, r.tags) for r in read_published(spark, root, "complaints").collect()}
    assert got[-1] == ("p", None) and got[-2] == ("p", "new") and got[some.id] == ("changed", some.tags)
    with pytest.raises(ValueError, match="no fields"):
        stores.add_complaint_fields(spark, d, root, ["colour"])
    assert len(read_published(spark, root, "complaints").columns) == 8


def test_a_long_record_loads_with_a_larger_block(spark, root):
    import zipfile

    from civicload.sources.files import scan_zipped_csv
    os.makedirs(root)
    with zipfile.ZipFile(f"{root}/a.zip", "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("a.csv", 'Issue,Product\n"' + "x, " * 7_000_000 + '",loan\nfee,card\n')
    got = scan_zipped_csv(spark, root, ["issue", "product"], block_bytes=64 << 20)
    assert [(len(r.issue), r["product"]) for r in got.collect()] == [(21_000_000, "loan"), (3, "card")]


def test_words_are_counted_within_each_narrative(spark, tmp_path, monkeypatch):
    # Narratives made up for the test.
    held, original = [], stores.stage_parts
    monkeypatch.setattr(stores, "stage_parts", lambda df, *args: held.append(df) or original(df, *args))
    texts = spark.createDataFrame([(1, "Loan, fee; LOAN \u00e9t\u00e9 loan"), (2, "fee"), (3, "12 .")], "id int, narrative string")
    stores.index_narratives(texts, str(tmp_path))
    assert {(r.word, r.id, r.length, r.times) for r in held[0].collect()} == {
        ("loan", 1, 5, 3), ("fee", 1, 5, 1), ("\u00e9t\u00e9", 1, 5, 1), ("fee", 2, 1, 1)}
    assert "Aggregate" not in held[0]._jdf.queryExecution().executedPlan().toString()
