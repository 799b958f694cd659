"""ZIP archives of one CSV each as a Spark data source: ``spark.read.format("zipped_csv")``.

After ``register(spark)``::

    rows = (spark.read.format("zipped_csv").option("recursive", True)
            .schema("source_file string, line_no int, product string, issue string")
            .load("s3://bucket/landing/complaints"))
    rows.filter("source_file LIKE 's3://bucket/landing/complaints/2024/%'")

Filters on ``source_file`` are applied to the list of archives, so others aren't opened.
Rows are those of ``scan_zipped_csv``, which also reads several folders at once.
"""

from __future__ import annotations

import fnmatch
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, StringStartsWith
from pyspark.sql.types import IntegerType, StringType, StructType

from civicload.sources.files import CSV_BLOCK_BYTES, _archive_batches, _relative


class Archive(NamedTuple):
    path: str
    size: int


def list_archives(folder: str, recursive: bool, name_glob: str) -> list[Archive]:
    """Files below ``folder``, or the file itself, by name."""
    from urllib.parse import unquote, urlparse

    from pyarrow import fs

    folder = folder.rstrip("/")
    if folder.startswith("file:") or "://" not in folder:
        storage, inner, prefix = fs.LocalFileSystem(), unquote(urlparse(folder).path), ""
    else:
        storage, inner = fs.FileSystem.from_uri(folder)
        prefix = folder.removesuffix(inner)
    start = storage.get_file_info(inner)
    if start.type == fs.FileType.NotFound:
        raise FileNotFoundError(folder)
    found = [start] if start.is_file else storage.get_file_info(fs.FileSelector(inner, recursive=recursive))
    return sorted(Archive(prefix + f.path, f.size) for f in found if f.is_file and fnmatch.fnmatchcase(f.base_name, name_glob))


class Archives(InputPartition):
    """The archives that one task reads."""

    def __init__(self, paths: list[str]):
        super().__init__(None)
        self.paths = paths


class ZippedCsvReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict[str, str]):
        self.columns = [f.name for f in schema if f.name not in ("source_file", "line_no")]
        self.order = schema.names
        self.folder = options["path"]
        self.root = options.get("relativeto")
        self.recursive = options.get("recursive", "false").lower() == "true"
        self.strict = options.get("strict", "true").lower() == "true"
        self.name_glob = options.get("nameglob", "*.zip")
        self.block_bytes = int(options.get("blockbytes", CSV_BLOCK_BYTES))
        self.task_bytes = int(options.get("taskbytes", 128 << 20))
        self.wanted: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In, StringStartsWith)) and f.attribute == ("source_file",):
                self.wanted.append(f)
            else:
                yield f

    def _is_wanted(self, name: str) -> bool:
        return all(
            name.startswith(f.value) if isinstance(f, StringStartsWith) else name in f.value if isinstance(f, In) else name == f.value
            for f in self.wanted)

    def partitions(self) -> list[Archives]:
        """Small archives share a task, up to ``taskBytes`` compressed; a larger one has its own."""
        tasks, size = [], 0
        for path, n in list_archives(self.folder, self.recursive, self.name_glob):
            if self._is_wanted(_relative(path, self.root)):
                if not tasks or size + n > self.task_bytes:
                    tasks.append(Archives([]))
                    size = 0
                tasks[-1].paths.append(path)
                size += n
        return tasks or [Archives([])]

    def read(self, partition: Archives) -> Iterator[pa.RecordBatch]:
        for path in partition.paths:
            for batch in _archive_batches(path, self.columns, self.strict, self.root, self.block_bytes):
                yield batch.select(self.order)


class ZippedCsvSource(DataSource):
    """Options: ``recursive``, ``relativeTo``, ``strict``, ``nameGlob`` and ``blockBytes`` as the arguments of ``scan_zipped_csv``, and ``taskBytes``."""

    @classmethod
    def name(cls) -> str:
        return "zipped_csv"

    def reader(self, schema: StructType) -> ZippedCsvReader:
        types = {"source_file": StringType(), "line_no": IntegerType()}
        if wrong := [f.name for f in schema if f.dataType != types.get(f.name, StringType())]:
            raise ValueError(f"fields are read as text, and line_no as int; change the types of {wrong}")
        return ZippedCsvReader(schema, {k.lower(): v for k, v in self.options.items()})


def register(spark: SparkSession) -> None:
    """Make the format known to a session, and let the session pass filters to Python sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ZippedCsvSource)
