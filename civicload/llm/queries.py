"""The package's operators applied to whole tables of a data folder.

Each function takes (spark, data_dir) and reads ``<data_dir>/<table>.parquet``.
Tokenizer files lie in the folder that the environment variable TOKENIZER_DIR
names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicload.llm import bpe, decontamination, mixing, near_vectors, quality, shingles, token_files, topk, url_filter, warc, whitening
from civicload.sources.publish import new_folder

#: Cuts a text into the pieces that the byte-level vocabularies encode one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The crawl's rules: verdict, host (with all subdomains) and start of the path.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of one label whose cosine is 0.98 or more: links, groups, and the vector kept of each group."""
    return near_vectors.near_duplicates(_table(spark, data_dir, "embeddings"), threshold=0.98)


def token_file_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents written to ORC as token ids, each with an end id, and where each lies in the token stream."""
    path = new_folder(spark, "tokens")
    token_files.write_token_files(_table(spark, data_dir, "documents"), path, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return token_files.token_spans(token_files.read_token_files(spark, path))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level token ids of every document and the text decoded from them, as digests."""
    return bpe.round_trip_digests(spark, _table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.tiktoken"), SPLIT_PATTERN)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix takes of each document when its sources are weighted 5, 2, 1 in turn."""
    plan = mixing.mixing_plan(_table(spark, data_dir, "documents"), weights=(5, 2, 1), total_share=1.5, cap=2.0)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                       "source", "copies")


def web_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to WARC archives, looked up by URL and read back: type, size and digest of each record."""
    return warc.archive_round_trip(_table(spark, data_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the crawl's rules allow or block each page's URL, and the rule that decides."""
    return url_filter.judge_urls(spark, _table(spark, data_dir, "pages"), URL_RULES)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document by a model learned from three quarters of the labels."""
    return quality.scored_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 or more over four-word shingles."""
    return shingles.similar_texts(_table(spark, data_dir, "documents"), percent=85, words=4)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten embeddings with the highest inner product for every hundredth embedding."""
    vectors = topk.whole_numbers(_table(spark, data_dir, "embeddings"))
    return topk.top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in windows of ten words that a benchmark item also has, and of which items."""
    return decontamination.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), window=10)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings, in 256ths, along their four main components at unit variance."""
    return whitening.whiten_vectors(topk.whole_numbers(_table(spark, data_dir, "embeddings"), 256), components=4)
