"""The functions for whole tables, with their own weights and limits, on rows made up for the tests."""

import numpy as np
import pytest

from civicload.llm import queries


def _words(start, n):
    return " ".join(f"w{i}" for i in range(start, start + n))


def _save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_documents_are_similar_from_85_percent(spark, tmp_path):
    # 17 of 20 shingles in common are enough, 21 of 25 are not.
    texts = [_words(0, 20), _words(0, 23), _words(100, 24), _words(100, 28), None]
    _save(spark, tmp_path, "documents", list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in queries.similar_documents(spark, str(tmp_path)).collect()}
    assert got == {0: (17, 0), 1: (20, 0), 2: (21, 2), 3: (25, 3), 4: (0, 4)}


def test_sources_are_mixed_five_two_one(spark, tmp_path):
    # Three sources of 2,000 words share 9,000: the first stops at twice its size, and the rest is shared two to one.
    rows = [(i, _words(0, 10), "abc"[i % 3]) for i in range(600)]
    _save(spark, tmp_path, "documents", rows, "doc_id long, text string, source string")
    got = queries.source_mix(spark, str(tmp_path)).groupBy("source").agg({"target": "max", "taken": "sum", "source_size": "max"}).collect()
    targets = {"a": 4000.0, "b": 10000 / 3, "c": 5000 / 3}
    assert {r["source"]: r["max(target)"] for r in got} == {k: pytest.approx(v) for k, v in targets.items()}
    assert all(abs(r["sum(taken)"] - targets[r["source"]]) <= 10 and r["max(source_size)"] == 2000 for r in got)


def test_passages_of_ten_words_count(spark, tmp_path):
    _save(spark, tmp_path, "benchmark", [("q1", _words(0, 30)), ("q2", "two words")], "item_id string, text string")
    texts = ["x " + _words(5, 10) + " y", "x " + _words(5, 9) + " y", "Two words, and more", None]
    _save(spark, tmp_path, "documents", list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.contaminated) for r in queries.benchmark_passages(spark, str(tmp_path)).collect()}
    assert got == {0: (12, 10, 1, True), 1: (11, 0, 0, False), 2: (4, 2, 1, True), 3: (0, 0, 0, False)}


def test_nearest_vectors_equal_a_full_search(spark, tmp_path):
    x = np.random.default_rng(5).normal(size=(400, 16)).astype("float32")
    x[7] = x[100]  # a tie
    _save(spark, tmp_path, "embeddings", [(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    whole = np.floor(1024 * x.astype("float64")).astype("int64")
    expected = set()
    for q in range(0, 400, 100):
        scores = whole @ whole[q]
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-scores[i], i))[:10]
        expected |= {(q, rank, i, int(scores[i])) for rank, i in enumerate(best, 1)}
    got = queries.nearest_vectors(spark, str(tmp_path)).select("query_id", "rank", "vec_id", "score")
    assert {tuple(r) for r in got.collect()} == expected


def test_copies_just_above_the_cosine_limit_are_found(spark, tmp_path):
    random = np.random.default_rng(3)
    a = random.normal(size=(1000, 64))
    a /= np.linalg.norm(a, axis=1)[:, None]
    side = random.normal(size=a.shape)
    side -= (side * a).sum(1)[:, None] * a
    side /= np.linalg.norm(side, axis=1)[:, None]
    cosine = np.where(np.arange(1000) < 800, random.uniform(0.9801, 0.985, 1000), random.uniform(0.97, 0.9799, 1000))[:, None]
    b = cosine * a + np.sqrt(1 - cosine**2) * side
    rows = [(i, v.tolist(), 1) for i, v in enumerate(np.vstack([a, b]))]
    _save(spark, tmp_path, "embeddings", rows, "vec_id long, embedding array<double>, label int")
    linked = {r.vec_id: r.component_id for r in queries.near_duplicate_vectors(spark, str(tmp_path)).collect() if r.n_links}
    assert all(linked[i] == i % 1000 for i in linked) and all(i % 1000 < 800 for i in linked)
    assert len(linked) >= 0.98 * 1600
