"""Learned and graph jobs: held-out accuracy and a brute-force check of the components."""

import math
import os
from statistics import median

import pytest

from civicload.jobs import reports
from civicload.jobs.core import current_complaints, ingest_complaints
from civicload.plans import complaints as cp
from civicload.plans import models
from civicload.plans.models import narrative_topics
from civicload.sources.tables import Tables


@pytest.fixture(scope="module")
def d(tables_root):
    return os.path.join(tables_root, "sf0.01")


def _current_raw(spark, d):
    t = Tables(spark, d)
    return cp.current_rows(t.complaint_rows, t.landed_files, "timely_response")


def test_product_classifier_accuracy(spark, d):
    truth = {r["id"]: r["product"] for r in current_complaints(spark, d).select("id", "product").collect()}
    got = reports.classify_complaint_product(spark, d).collect()
    assert got and all(r["id"] % 10 == 0 for r in got)
    acc = sum(truth[r["id"]] == r["predicted_product"] for r in got) / len(got)
    assert acc >= 0.65


def test_timely_probabilities_beat_constant(spark, d):
    from pyspark.sql import functions as F
    rows = _current_raw(spark, d).filter(F.col("raw_timely_response").isin("Yes", "No")).select(
        "id", (F.col("raw_timely_response") == "Yes").alias("y")).collect()
    train = [r["y"] for r in rows if r["id"] % 10 != 0]
    base = sum(train) / len(train)
    truth = {r["id"]: r["y"] for r in rows if r["id"] % 10 == 0}
    got = {r["id"]: r["p_timely"] for r in reports.predict_timely_response(spark, d).collect()}
    assert set(got) == set(truth)

    def loss(p, y):
        p = min(max(p, 1e-15), 1 - 1e-15)
        return -math.log(p if y else 1 - p)

    model = sum(loss(got[i], y) for i, y in truth.items()) / len(truth)
    const = sum(loss(base, y) for y in truth.values()) / len(truth)
    assert all(0.0 <= p <= 1.0 for p in got.values())
    assert model <= const + 0.01


def test_population_imputation_error(spark, d):
    from civicload.plans.demographics import flatten_profiles
    flat = flatten_profiles(Tables(spark, d).zip_profiles, keep_position=True)
    truth = {(r["source_file"], r["record_no"]): r["population_2019"] for r in flat.collect()}
    got = reports.impute_population_2019(spark, d).collect()
    errs = [abs(r["population_2019_est"] - truth[(r["source_file"], r["record_no"])]) / truth[(r["source_file"], r["record_no"])]
            for r in got if r["held_out"] and truth[(r["source_file"], r["record_no"])]]
    assert errs and median(errs) <= 0.10
    assert all(r["population_2019_est"] >= 0 for r in got)


def test_company_clusters_match_union_find(spark, d):
    import re
    rows = ingest_complaints(spark, d).filter("company IS NOT NULL").select("id", "company").distinct().collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        parent[find(a)] = find(b)

    def fold(s):
        return re.sub(r"\s+", " ", s.lower().strip())

    first_of_id = {}
    for r in rows:
        c = ("s", r["company"])
        union(c, ("f", fold(r["company"])))
        if r["id"] in first_of_id:
            union(c, first_of_id[r["id"]])
        else:
            first_of_id[r["id"]] = c
    comps = {}
    for r in rows:
        comps.setdefault(find(("s", r["company"])), set()).add(r["company"])
    want = {}
    for members in comps.values():
        label = min(fold(m) for m in members)
        for m in members:
            want[m] = (label, len(members))
    got = {r["company"]: (r["cluster"], r["cluster_size"]) for r in reports.cluster_company_names(spark, d).collect()}
    assert got == want


def test_topics_separate_narratives_about_different_things(spark):
    # Narratives made up for the test from two sets of words, with words that both use.
    words = {"loan": "mortgage payment escrow interest lender", "card": "card charge merchant refund statement"}
    rows = [(i, None) for i in (100, 101)] + [
        (i, "please help the company " + " ".join(w for j, w in enumerate(words[kind].split()) if j != i % 5))
        for i, kind in enumerate(["loan", "card"] * 30)]
    got = narrative_topics(spark.createDataFrame(rows, "id int, raw_consumer_complaint_narrative string"), topics=2, common=0.5).collect()
    assert len(got) == 60
    topics = [{r["topic"] for r in got if r["id"] % 2 == k} for k in (0, 1)]
    assert all(len(t) == 1 for t in topics) and topics[0] != topics[1]
    assert all(set(r["topic_words"]) == set(words[["loan", "card"][r["id"] % 2]].split()) for r in got)


def test_equal_narratives_share_a_topic(spark):
    rows = spark.createDataFrame([(i, "the same words each time") for i in range(6)], "id int, raw_consumer_complaint_narrative string")
    got = narrative_topics(rows, topics=2).collect()
    assert len(got) == 6 and len({r["topic"] for r in got}) == 1 and got[0]["topic"] is not None


def test_narratives_of_common_words_alone_have_a_topic(spark):
    # Narratives made up for the test; the last one holds only words that all of them share.
    texts = [f"please help {w}" for w in ["loan escrow", "loan lender", "loan escrow lender", "card refund"] * 5] + ["please help"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, raw_consumer_complaint_narrative string")
    got = {r["id"]: r for r in narrative_topics(rows, topics=2, common=0.8).collect()}
    topics = [got[i]["topic"] for i in range(20)]
    assert len(got) == 21 and got[20]["share"] == 0
    assert got[20]["topic"] == max(sorted(set(topics)), key=topics.count) and got[20]["topic_words"]


def test_training_reads_stored_features(spark, monkeypatch):
    # Narratives made up for the test.
    stored, original = [], models.written
    monkeypatch.setattr(models, "written", lambda df, name: stored.append(set(df.columns)) or original(df, name))
    rows = spark.createDataFrame([(i, ["loan", "card"][i % 2], ["escrow lender", "charge refund"][i % 2]) for i in range(20)],
                                 "id int, product string, raw_consumer_complaint_narrative string")
    got = models.classify_product(rows, rows["id"] % 10 == 0).collect()
    assert {(r["id"], r["predicted_product"]) for r in got} == {(0, "loan"), (10, "loan")}
    assert stored == [{"id", "product", "tf", "__held"}]
    narrative_topics(rows, topics=2)
    assert {"id", "features"} in stored
