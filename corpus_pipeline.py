"""From raw documents to token ids for training.

Poor texts go, one text of each group of near duplicates stays, sources are
mixed to their target weights, and what the mix takes is encoded. Every stage
works on all that the one before it kept, written as Parquet in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicload.llm import bpe, mixing, quality, shingles
from civicload.llm.queries import SPLIT_PATTERN, tokenizer_path
from civicload.sources.publish import written


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    return quality.keep_good_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares 80% of its five-word shingles."""
    return shingles.one_of_each(docs, percent=80, words=5)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix_sources(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document the mix takes: doc_id and ids (little-endian 32-bit integers)."""
    return bpe.encode_documents(spark, docs, tokenizer_path("byte_bpe_50k.tiktoken"), SPLIT_PATTERN)


STAGES = [
    ("keep_good_texts", keep_good_texts),
    ("drop_near_duplicates", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("encode_texts", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages applied to the documents table of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
