"""The corpus pipeline on whole and on odd tables: each stage's decisions take effect."""

import os

import pytest

import corpus_pipeline


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_stages(spark, tables_root, data):
    folder = os.path.join(tables_root, data)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.dtypes == docs.dtypes, name
        path = corpus_pipeline.written(after, f"test_{name}")
        counts.append(path.count())
        docs = path
    assert counts[0] > counts[1] > counts[2] > 0
    name, encode = corpus_pipeline.STAGES[-1]
    assert encode(spark, docs, folder).count() == counts[-1]


def test_no_documents(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
