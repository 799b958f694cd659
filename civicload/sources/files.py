"""Readers for landed files: ZIP archives holding one CSV, and JSON-array documents.

ZIP archives cannot be split, so each archive is one unit of work. The
listing of archive paths is spread over tasks with an explicit partition
count (adaptive execution never merges it back into one task), and every
task streams its archives from storage: the member is decompressed and
parsed block by block by Arrow's CSV reader, so memory per task stays at one
block however large the archive is. Quoted fields may hold commas, doubled
quotes and newlines.

JSON documents hold one array of records each. Python only finds where records end,
reading a document piece by piece, so memory is bounded by a batch of records; Spark
parses each record against the schema. Positions in the array are kept (``record_no``).
A document whose root is not an array is refused: Spark's JSON reader would take an
object root as one record.
"""

from __future__ import annotations

import csv
import io
import json
import re
import zipfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.csv as pacsv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicload.operators.relational import snake_case

# Bytes of decompressed CSV parsed per Arrow block, unless a scan sets another size; no record may be longer.
CSV_BLOCK_BYTES = 8 << 20


class _StorageFile(io.RawIOBase):
    """An Arrow input file seen as a Python raw file, as ``zipfile`` expects
    (seeking before the start raises OSError)."""

    def __init__(self, native):
        self._f = native

    def readable(self):
        return True

    def seekable(self):
        return True

    def readinto(self, b):
        data = self._f.read(len(b))
        b[:len(data)] = data
        return len(data)

    def seek(self, offset, whence=io.SEEK_SET):
        base = {io.SEEK_SET: 0, io.SEEK_CUR: self._f.tell(), io.SEEK_END: self._f.size()}[whence]
        if base + offset < 0:
            raise OSError("seek before the start of the file")
        return self._f.seek(base + offset)

    def tell(self):
        return self._f.tell()

    def close(self):
        self._f.close()
        super().close()


def _open(path: str):
    """A seekable binary file for a path or URI (local, HDFS, S3, GCS ...)."""
    from urllib.parse import unquote, urlparse

    from pyarrow import fs

    if path.startswith("file:") or "://" not in path:
        native = fs.LocalFileSystem().open_input_file(unquote(urlparse(path).path))
    else:
        filesystem, inner = fs.FileSystem.from_uri(path)
        native = filesystem.open_input_file(inner)
    return io.BufferedReader(_StorageFile(native), buffer_size=1 << 20)


def _csv_member(archive: zipfile.ZipFile, path: str) -> str | None:
    """The single file member of an archive; None if there are zero or several."""
    members = [i.filename for i in archive.infolist() if not i.is_dir()]
    return members[0] if len(members) == 1 else None


def _header(archive: zipfile.ZipFile, member: str) -> list[str]:
    with archive.open(member) as raw:
        text = io.TextIOWrapper(raw, encoding="utf-8-sig", newline="")
        return next(csv.reader(text), [])


def _relative(path: str, root: str | None) -> str:
    """``path`` below ``root`` (both paths or URIs); the path itself when it is not below it."""
    if root is None:
        return path
    from urllib.parse import unquote, urlparse

    base = unquote(urlparse(root).path).rstrip("/") + "/"
    inner = unquote(urlparse(path).path)
    return inner[len(base):] if inner.startswith(base) else path


def _archive_batches(path: str, columns: list[str], strict: bool,
                     relative_to: str | None = None, block_bytes: int = CSV_BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    out_schema = _arrow_schema(columns)
    name = _relative(path, relative_to)
    with _open(path) as f, zipfile.ZipFile(f) as archive:
        member = _csv_member(archive, path)
        if member is None:
            if strict:
                raise ValueError(f"{path}: expected exactly one member in the archive")
            return
        header = _header(archive, member)
        names = [snake_case(h) for h in header]
        missing = [c for c in columns if c not in names]
        if missing:
            raise ValueError(f"{path}: CSV header lacks columns {missing}")
        with archive.open(member) as raw:
            reader = pacsv.open_csv(
                raw,
                read_options=pacsv.ReadOptions(
                    use_threads=False, block_size=block_bytes, encoding="utf-8"),
                parse_options=pacsv.ParseOptions(newlines_in_values=True),
                convert_options=pacsv.ConvertOptions(
                    column_types={h: pa.string() for h in header},
                    include_columns=[header[names.index(c)] for c in columns],
                    strings_can_be_null=False,
                ),
            )
            line_no = 1
            for block in reader:
                n = block.num_rows
                if n == 0:
                    continue
                arrays = [
                    pa.array([name] * n, pa.string()),
                    pa.array(range(line_no, line_no + n), pa.int32()),
                    *[block.column(header[names.index(c)]) for c in columns],
                ]
                line_no += n
                yield pa.RecordBatch.from_arrays(arrays, schema=out_schema)


def _arrow_schema(columns: list[str]) -> pa.Schema:
    return pa.schema([("source_file", pa.string()), ("line_no", pa.int32())]
                     + [(c, pa.string()) for c in columns])


def _spark_schema(columns: list[str]) -> T.StructType:
    return T.StructType(
        [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType())]
        + [T.StructField(c, T.StringType()) for c in columns]
    )


def _listing(spark: SparkSession, paths: str | Iterable[str], recursive: bool, name_glob: str) -> DataFrame:
    """Archive paths only: the binary-file source prunes the unread content column."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", recursive)
        .option("pathGlobFilter", name_glob)
        .load(paths if isinstance(paths, str) else list(paths))
        .select("path")
    )


def scan_zipped_csv(spark: SparkSession, paths: str | Iterable[str], columns: Iterable[str],
                    num_partitions: int | None = None, strict: bool = True,
                    relative_to: str | None = None, recursive: bool = False,
                    name_glob: str = "*.zip", block_bytes: int = CSV_BLOCK_BYTES) -> DataFrame:
    """Rows of the single CSV inside each ZIP archive, as text.

    Output: ``source_file`` (archive path), ``line_no`` (data record within the
    file, from 1), then ``columns`` in the given order, matched to the CSV
    header after converting it to snake case ('Sub-product' -> sub_product).
    Fields are kept as written; an empty field is ''. A header lacking one of
    ``columns`` is an error; other header columns are dropped. An archive with
    zero or several members is an error, or is skipped when ``strict`` is off.

    With ``relative_to`` (a landing root) ``source_file`` is the archive's path
    below that root, as a landing manifest records it.

    ``paths`` are files, folders or globs, as for any Spark file source;
    ``recursive`` also lists the folders below, and only file names matching
    ``name_glob`` are read. Only the listing runs through Spark's binary-file
    source (the content is not read there); archives are then read where
    their task runs. A task holds ``block_bytes`` of text at a time; a longer record
    fails the scan, which then needs a larger value.
    """
    columns = list(columns)
    listing = _listing(spark, paths, recursive, name_glob)
    n = num_partitions or spark.sparkContext.defaultParallelism
    return _read_archives(listing.repartition(n, "path"), columns, strict, relative_to, block_bytes)


def _read_archives(listing: DataFrame, columns: list[str], strict: bool, relative_to: str | None, block_bytes: int) -> DataFrame:
    def read(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                yield from _archive_batches(path, columns, strict, relative_to, block_bytes)

    return listing.mapInArrow(read, _spark_schema(columns))


def stream_zipped_csv(spark: SparkSession, folder: str, columns: Iterable[str], archives_per_batch: int = 8,
                      strict: bool = True, relative_to: str | None = None, recursive: bool = False,
                      name_glob: str = "*.zip", block_bytes: int = CSV_BLOCK_BYTES) -> DataFrame:
    """The rows of ``scan_zipped_csv`` as a stream of the archives that arrive in ``folder``.

    Spark's file stream keeps the list of archives taken in the query's checkpoint, so
    a query that stopped goes on with those it has not read. Archives must arrive whole,
    for instance by being renamed into the folder.
    """
    arrivals = (
        spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("recursiveFileLookup", recursive).option("pathGlobFilter", name_glob)
        .option("maxFilesPerTrigger", archives_per_batch).load(folder).select("path")
    )
    return _read_archives(arrivals.repartition(archives_per_batch, "path"), list(columns), strict, relative_to, block_bytes)


def archive_members(spark: SparkSession, paths: str | Iterable[str], recursive: bool = False,
                    name_glob: str = "*.zip") -> DataFrame:
    """Per archive: ``path`` and its file ``member_names`` (the table of contents only)."""
    listing = _listing(spark, paths, recursive, name_glob)
    schema = T.StructType([T.StructField("path", T.StringType()),
                           T.StructField("member_names", T.ArrayType(T.StringType()))])

    def read(batches):
        for batch in batches:
            paths_ = batch.column("path").to_pylist()
            members = []
            for p in paths_:
                with _open(p) as f, zipfile.ZipFile(f) as archive:
                    members.append([i.filename for i in archive.infolist() if not i.is_dir()])
            yield pa.RecordBatch.from_arrays(
                [pa.array(paths_, pa.string()), pa.array(members, pa.list_(pa.string()))],
                names=["path", "member_names"])

    return listing.mapInArrow(read, schema)


# JSON documents.

# Characters read at a time, and characters of records handed to Spark at a time (a longer record goes alone).
JSON_CHUNK_CHARS = 1 << 20
JSON_BATCH_CHARS = 4 << 20

_SPACE = re.compile(r"[ \t\r\n]*")


class _Pieces:
    """Text of a document from the record at hand on; more is read when asked for."""

    def __init__(self, source: io.TextIOBase, chunk: int):
        self._source, self._chunk = source, chunk
        self.text, self.at, self.ended = "", 0, False

    def more(self) -> None:
        # At least doubles what is held, so that a long record is looked through few times.
        held = self.text[self.at:]
        new = self._source.read(max(self._chunk, len(held)))
        self.text, self.at, self.ended = held + new, 0, not new

    def peek(self) -> str:
        """The next character that isn't white space, or '' at the end; ``at`` moves to it."""
        while True:
            self.at = _SPACE.match(self.text, self.at).end()
            if self.at < len(self.text) or self.ended:
                return self.text[self.at:self.at + 1]
            self.more()


def json_elements(source: io.TextIOBase, chunk: int = JSON_CHUNK_CHARS) -> Iterator[str]:
    """The text of each element of the JSON array in ``source``; ValueError where it isn't one valid array."""
    doc, decoder = _Pieces(source, chunk), json.JSONDecoder()
    if doc.peek() != "[":
        raise ValueError("JSON root is not an array")
    doc.at += 1
    follows = doc.peek() != "]"
    while follows:
        doc.peek()
        while True:
            try:
                _, end = decoder.raw_decode(doc.text, doc.at)
                if end < len(doc.text) or doc.ended:  # a number may go on in the next piece
                    break
            except json.JSONDecodeError:
                if doc.ended:
                    raise
            doc.more()
        yield doc.text[doc.at:end]
        doc.at = end
        follows = doc.peek() == ","
        doc.at += follows
    if doc.peek() != "]":
        raise ValueError("JSON array is not closed")
    doc.at += 1
    if doc.peek():
        raise ValueError("text after the JSON array")


def _open_text(path: str) -> io.TextIOWrapper:
    return io.TextIOWrapper(_open(path), encoding="utf-8-sig", newline="")


def _first_char(path: str) -> str | None:
    with _open_text(path) as source:
        return _Pieces(source, 1 << 10).peek() or None


def non_array_json_files(spark: SparkSession, paths: str | Iterable[str], recursive: bool = False,
                         name_glob: str = "*.json", relative_to: str | None = None) -> DataFrame:
    """JSON files whose root is not an array: ``source_file`` and ``first_char``
    (the first character after leading white space; NULL for an empty file).
    Of each file only the start is read."""
    def read(batches):
        for batch in batches:
            files = batch.column("path").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [pa.array([_relative(p, relative_to) for p in files], pa.string()), pa.array([_first_char(p) for p in files], pa.string())],
                names=["source_file", "first_char"])

    heads = _listing(spark, paths, recursive, name_glob).mapInArrow(read, "source_file string, first_char string")
    return heads.filter(F.col("first_char").isNull() | (F.col("first_char") != "["))


def _element_batches(path: str, name: str, strict: bool) -> Iterator[pa.RecordBatch]:
    if not strict and _first_char(path) != "[":
        return
    held, chars, done = [], 0, 0

    def batch() -> pa.RecordBatch:
        numbers = range(done + 1, done + len(held) + 1)
        return pa.RecordBatch.from_arrays(
            [pa.array([name] * len(held), pa.string()), pa.array(numbers, pa.int32()), pa.array(held, pa.string())],
            names=["source_file", "record_no", "__text"])

    with _open_text(path) as source:
        try:
            for text in json_elements(source):
                held.append(text)
                chars += len(text)
                if chars >= JSON_BATCH_CHARS:
                    yield batch()
                    held, chars, done = [], 0, done + len(held)
        except ValueError as exc:
            raise ValueError(f"{path}: {exc}") from exc
    if held:
        yield batch()


def scan_json_array(spark: SparkSession, paths: str | Iterable[str], schema: T.StructType,
                    strict: bool = True, recursive: bool = False, name_glob: str = "*.json",
                    relative_to: str | None = None, num_partitions: int | None = None) -> DataFrame:
    """One row per element of the JSON array in each file.

    Output: ``source_file``, ``record_no`` (position in the array, from 1),
    then the fields of ``schema``; keys the schema does not name are dropped
    and a key missing at any depth is NULL, as are all fields of a ``null`` element. A file whose root is not an array
    is an error, or contributes no rows when ``strict`` is off; a broken array always is
    an error. One task reads a file, a batch of records at a time, however large it is;
    many files spread over ``num_partitions`` tasks. ``recursive``, ``name_glob`` and
    ``relative_to`` list and name files as in ``scan_zipped_csv``.
    """
    def read(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                yield from _element_batches(path, _relative(path, relative_to), strict)

    spread = _listing(spark, paths, recursive, name_glob).repartition(num_partitions or spark.sparkContext.defaultParallelism, "path")
    texts = spread.mapInArrow(read, "source_file string, record_no int, __text string")
    record = F.when(F.col("__text") != "null", F.from_json("__text", schema, {"mode": "FAILFAST"}))
    parsed = texts.withColumn("__rec", record)
    return parsed.select("source_file", "record_no", *[F.col("__rec").getField(f.name).alias(f.name) for f in schema.fields])
