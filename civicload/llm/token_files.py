"""Token ids stored as ORC for training readers.

Documents are encoded in ascending id order and written as ORC: integer run
lengths keep the ids small, stripes are the unit of parallel reading, and row
indexes and Bloom filters on ``doc_id`` let a reader skip the stripes and row
groups that cannot hold a wanted document.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicload.sources.publish import written

# Distinct words whose ids a worker remembers; beyond it the memory starts afresh.
REMEMBERED_WORDS = 500_000
MARKS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"

# The characters that stand for bytes in byte-level vocabularies: visible ones for themselves, the others from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


class WordEncoder(dict):
    """Token ids of words by a ``tokenizers`` definition (JSON), each distinct word worked out once.

    Fits tokenizers that ignore case and white space and never join letters or
    digits to the marks after them: a text's ids are then those of its words in
    order, and a word's ids those of the word without its last marks and of these.
    Strings of special tokens in a text are ordinary text. Ids are kept as
    little-endian 32-bit integers.
    """

    _loaded: dict[str, WordEncoder] = {}

    def __init__(self, definition: str):
        import os

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self._parts: dict[bytes, bytes] = {b"": b""}

    @classmethod
    def load(cls, name: str, definition: str) -> WordEncoder:
        """The encoder of this Python worker, which keeps its words from task to task."""
        if name not in cls._loaded:
            cls._loaded[name] = cls(definition)
        return cls._loaded[name]

    def _part(self, part: bytes) -> bytes:
        if part not in self._parts:
            text = part.decode()
            if text.isalpha() and text.islower() and is_normalized("NFC", text):  # the vocabulary applies as it is
                ids = [token.id for token in self._model.tokenize(part.decode("latin-1").translate(_BYTE_CHARACTERS))]
            else:
                ids = self._tokenizer.encode(text, add_special_tokens=False).ids
            self._parts[part] = struct.pack(f"<{len(ids)}I", *ids)
        return self._parts[part]

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(MARKS)
        if not (stem[-1:].isalnum() or stem and stem.decode().lower()[-1].isalpha()):
            stem = word
        self[word] = ids = self._part(stem.lower() if stem.isascii() else stem) + self._part(word[len(stem):])
        return ids

    def encode(self, text: bytes) -> bytes:
        """Token ids of a UTF-8 text."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        if len(self._parts) > REMEMBERED_WORDS:
            self._parts = {b"": b""}
        return b"".join(map(self.__getitem__, text.split()))


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      stripe_bytes: int = 64 << 20, rows_per_index: int = 10_000) -> None:
    """Encode ``docs`` (doc_id, text) and write them to ``path`` as ORC in ascending doc_id order.

    Run lengths leave little for a compression codec, so none is used. Rows of the
    files: ``part`` (ascending with doc_id), ``doc_id`` and ``ids``, which end with
    ``end_id``. NULL and empty texts have that id alone. Rows
    without a doc_id come first; rows that share one stay beside each other. An
    empty table gives an ORC folder without rows.
    """
    end = np.array([end_id], "<u4").tobytes()
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.load(tokenizer_file, definition.value)
        for batch in batches:
            for part in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
                encoded = [encoder.encode(t or b"") + end for t in part.column(2).to_pylist()]
                ends = np.cumsum([0] + [len(e) // 4 for e in encoded]).astype("int32")
                ids = pa.array(np.frombuffer(b"".join(encoded), "<u4").astype("int32"))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.ListArray.from_arrays(pa.array(ends), ids)],
                    names=["part", "doc_id", "ids"])

    (
        docs.select("doc_id", F.col("text").cast("binary").alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
        .select(F.spark_partition_id().alias("part"), "doc_id", "text")
        .mapInArrow(encode, "part int, doc_id long, ids array<int>")
        .write.option("orc.stripe.size", stripe_bytes).option("orc.create.index", "true")
        .option("orc.row.index.stride", rows_per_index).option("orc.bloom.filter.columns", "doc_id")
        .option("compression", "none").orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows (part, doc_id, ids) of written files; a filter on doc_id prunes stripes and row groups."""
    return spark.read.schema("part int, doc_id long, ids array<int>").orc(path)


def token_spans(tokens: DataFrame) -> DataFrame:
    """Where each document lies in the token stream: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all earlier documents. It is summed within each
    part, then over the parts, of which there are as many as the files had
    writers.
    """
    @F.pandas_udf("long")
    def crc32(ids):
        return ids.map(lambda x: zlib.crc32(np.asarray(x, "<u4").tobytes()))

    rows = written(tokens.select(
        "part", "doc_id", F.size("ids").cast("long").alias("n_tokens"), crc32("ids").alias("ids_crc32")), "token_spans")
    by_part = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(by_part), F.lit(0)).alias("before"))
    in_part = Window.partitionBy("part").orderBy("doc_id", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(parts, "part").select(
        "doc_id", (F.col("before") + F.coalesce(F.sum("n_tokens").over(in_part), F.lit(0))).alias("start"),
        "n_tokens", "ids_crc32")
