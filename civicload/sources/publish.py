"""Atomic publishing of tables as Parquet folders named in a commit log.

Below a root folder lie

* ``<root>/<table>/data/<version>/`` - Parquet datasets, each written once, and
* ``<root>/log/<number>.json`` - small files of one or more commits, numbered without gaps.

A write first fills fresh folders; only after that job succeeds is a commit added to
the log. It may concern several tables, and readers switch to all of it or to none,
so they never see an empty or partial table, and a failed write changes nothing.

A table consists of parts, each a folder. ``replace`` starts a table anew, ``append``
adds a folder, ``swap`` exchanges single parts, for instance those of one archive
or one state, while the files of all others stay as they are, and ``remove`` leaves
parts out. Commits take the next
free number, which only one writer can get. A writer that built on what it read says
so, and is refused if the table has changed meanwhile (``Conflict``).

Columns can be renamed, added and dropped in the log alone (``change_columns``); files
written before are read under the new names.

Roots may lie on any Hadoop-compatible shared file system that can rename a file
atomically. (A transactional table format does the same job where one is installed.)
"""

from __future__ import annotations

import hashlib
import json
import threading
import time
import uuid
from collections.abc import Iterable, Mapping
from itertools import groupby
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from civicload.sources.table_columns import TableColumn, changed, column_lists, columns_of, read_folders, to_text

_LOG_SCHEMA = "number bigint, table string, op string, part string, path string, label string"
_COMMITTING = threading.Lock()
#: Folders that this process wrote; no others are ever deleted.
_MADE: set[str] = set()


class Conflict(RuntimeError):
    """A table changed between being read and being committed to."""


class Staged(NamedTuple):
    """A folder written for a table but not committed yet; readers don't see it."""

    table: str
    part: str | None
    path: str


def work_root(spark: SparkSession, sub: str = "civicload") -> str:
    """Shared folder for published tables and checkpoints.

    Taken from the session: ``spark.checkpoint.dir`` when set, else the SQL
    warehouse folder. Both name storage every executor can reach.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/{sub}"


def _new_version() -> str:
    # Sortable by time, unique across concurrent writers.
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def _on_storage(spark: SparkSession, path: str):
    """The Hadoop path and its file system."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def _remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that this process wrote; folders of others are left alone."""
    if path in _MADE:
        found, storage = _on_storage(spark, path)
        storage.delete(found, True)
        _MADE.discard(path)


def _write(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> None:
    """Write a new folder; what a failed job leaves of it is removed."""
    _MADE.add(path)
    try:
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    except Exception:
        _remove_own(df.sparkSession, path)
        raise


def stage(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None, part: str | None = None) -> Staged:
    """Write ``df`` as a future folder of ``name``, or of its part ``part``, without committing it."""
    path = f"{root.rstrip('/')}/{name}/data/{_new_version()}"
    _write(df, path, partition_by or ())
    return Staged(name, None if part is None else _key(part), path)


def _key(part: str | None) -> str:
    return "p" + hashlib.sha256((part or "").encode()).hexdigest()[:24]


def without(name: str, part: str | None) -> Staged:
    """Names a part for a commit with mode ``remove``."""
    return Staged(name, _key(part), "")


def stage_parts(df: DataFrame, root: str, name: str, part: str) -> list[Staged]:
    """Write ``df`` with a folder for each value of the column ``part``, NULL as an empty text.

    One job writes all of them; large parts are spread over tasks. An empty folder
    comes along, which keeps the columns of a table without rows.
    """
    path = f"{root.rstrip('/')}/{name}/data/{_new_version()}"
    key = F.concat(F.lit("p"), F.substring(F.sha2(F.coalesce(F.col(part).cast("string"), F.lit("")), 256), 1, 24))
    _write(df.withColumn("__part", key).hint("rebalance", F.col("__part")), path, ["__part"])
    columns = stage(df.limit(0), root, name)
    try:
        # One value per part, taken from folder names.
        found = df.sparkSession.read.parquet(path).select("__part").distinct().collect()
    except AnalysisException as exc:  # without rows there are no folders to tell columns from
        if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        found = []
    return [columns._replace(part="columns")] + [Staged(name, r[0], f"{path}/__part={r[0]}") for r in found]


def with_own_folders(spark: SparkSession, parts: list[Staged]) -> list[Staged]:
    """Move what ``stage_parts`` wrote out of the common folder, so that each part can be deleted when it expires.

    The empty folder that comes along is kept only if there are no parts.
    """
    columns, *parts = parts
    if not parts:
        return [columns]
    common, moved = parts[0].path.rsplit("/", 1)[0], []
    for part in parts:
        path = f"{common.rsplit('/', 1)[0]}/{_new_version()}"
        (old, storage), (new, _) = _on_storage(spark, part.path), _on_storage(spark, path)
        if not storage.rename(old, new):
            raise OSError(f"could not move {part.path} to {path}")
        _MADE.add(path)
        moved.append(part._replace(path=path))
    for folder in (common, columns.path):
        _remove_own(spark, folder)
    return moved


def _create(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file, whole or not at all; False if it exists already."""
    jvm, gateway = spark._jvm, spark.sparkContext._gateway
    folder, name = path.rsplit("/", 1)
    final, storage = _on_storage(spark, path)
    draft, _ = _on_storage(spark, f"{folder}/_{uuid.uuid4().hex}-{name}")
    out = storage.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(storage.getUri(), spark._jsc.hadoopConfiguration())
    try:
        files.rename(draft, final, gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0))
        return True
    except Py4JJavaError as exc:
        storage.delete(draft, False)
        if "FileAlreadyExistsException" in exc.java_exception.getClass().getName():
            return False
        raise


def _log(spark: SparkSession, root: str) -> list[Row]:
    """All log entries in order. Each is a small row per folder, so the driver can hold them."""
    try:
        rows = spark.read.schema(_LOG_SCHEMA).json(f"{root.rstrip('/')}/log").collect()
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
    return sorted(rows, key=lambda r: r["number"])


def _check_columns(spark: SparkSession, log: list[Row], staged: Iterable[Staged]) -> None:
    for s in staged:
        if lists := column_lists(log, s.table):
            names = {c.name for c in lists[max(lists)]}
            if unknown := set(spark.read.parquet(s.path).columns) - names:
                raise Conflict(f"table {s.table!r} has no columns {sorted(unknown)}")


def commit(spark: SparkSession, root: str, staged: Iterable[Staged], mode: str = "replace", read: int | None = None,
           label: str | None = None) -> int:
    """Switch readers of all staged tables in one step; returns the number of the commit.

    ``read`` is the number of the newest commit seen when the tables were read. If one
    of them has changed since, ``Conflict`` is raised and nothing changes. So it is for
    added folders with columns that the table, after a change of columns, doesn't have.
    """
    return commit_series(spark, root, [(staged, mode, label)], read)


def commit_series(spark: SparkSession, root: str, commits: Iterable[tuple[Iterable[Staged], str, str | None]], read: int | None = None) -> int:
    """Add several commits (folders, mode, label) in one step; returns the number of the last. See ``commit``."""
    commits = [(list(staged), mode, label) for staged, mode, label in commits]
    for _, mode, _ in commits:
        if mode not in ("replace", "append", "swap", "remove", "expire", "columns"):
            raise ValueError(f"mode must be 'replace', 'append', 'swap', 'remove', 'expire' or 'columns', not {mode!r}")
    tables = {s.table for staged, _, _ in commits for s in staged}
    while True:
        with _COMMITTING:
            log = _log(spark, root)
            if read is not None and (newer := {e["table"] for e in log if e["number"] > read} & tables):
                raise Conflict(f"changed since they were read: {sorted(newer)}")
            for staged, mode, _ in commits:
                if mode in ("append", "swap"):
                    _check_columns(spark, log, staged)
            first = max((e["number"] for e in log), default=0) + 1
            lines = [json.dumps({"number": number, "table": s.table, "op": mode, "part": s.part, "path": s.path, "label": label})
                     for number, (staged, mode, label) in enumerate(commits, first) for s in staged]
            if _create(spark, f"{root.rstrip('/')}/log/{first:012d}.json", "\n".join(lines)):
                return first + len(commits) - 1


def publish(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None, mode: str = "replace",
            read: int | None = None) -> str:
    """Write ``df`` as the new contents of table ``name`` (or add it, ``mode='append'``).

    Returns the new folder. Raises, leaving the table as it was, if computing or
    writing ``df`` fails, or if the table has changed since commit ``read``.
    """
    new = stage(df, root, name, partition_by)
    try:
        commit(df.sparkSession, root, [new], mode, read)
    except Conflict:
        _remove_own(df.sparkSession, new.path)
        raise
    return new.path


def publish_together(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> None:
    """Replace several tables at once; if any of them fails, all keep their contents."""
    commit(spark, root, [stage(df, root, name) for name, df in tables.items()])


def last_commit(spark: SparkSession, root: str) -> int:
    """Number of the newest commit, 0 before the first."""
    return max((e["number"] for e in _log(spark, root)), default=0)


def _folders(log: list[Row], name: str, number: int | None = None) -> dict[str, str] | None:
    """Folders of a table by part, as of a commit; None before its first."""
    found = None
    for at, entries in groupby((e for e in log if e["table"] == name), key=lambda e: e["number"]):
        entries = list(entries)
        if (number is None or at <= number) and entries[0]["op"] not in ("expire", "columns"):
            found = {} if found is None or entries[0]["op"] == "replace" else found
            if entries[0]["op"] == "remove":
                for e in entries:
                    found.pop(e["part"], None)
            else:
                found |= {e["part"] or e["path"]: e["path"] for e in entries}
    return found


def snapshot_paths(spark: SparkSession, root: str, name: str) -> list[str]:
    """Data folders of the current contents of ``name``; empty if never published."""
    return list((_folders(_log(spark, root), name) or {}).values())


def is_published(spark: SparkSession, root: str, name: str) -> bool:
    return bool(snapshot_paths(spark, root, name))


def read_published(spark: SparkSession, root: str, name: str, parts: Iterable[str | None] | None = None,
                   number: int | None = None) -> DataFrame:
    """The contents of a published table, now or as of a commit; raises if there are none.

    With ``parts`` only these are read; those the table lacks have no rows.
    """
    log = _log(spark, root)
    if number in {int(e["part"]) for e in log if e["table"] == name and e["op"] == "expire"}:
        raise FileNotFoundError(f"version {number} of {name!r} has expired")
    folders = _folders(log, name, number)
    if not folders:
        raise FileNotFoundError(f"table {name!r} has not been published under {root}")
    empty = False
    if parts is not None:
        wanted = {_key(p) for p in parts} & set(folders)
        empty = not wanted
        folders = {p: folders[p] for p in wanted or list(folders)[:1]}
    committed = {e["path"]: e["number"] for e in log if e["table"] == name and (number is None or e["number"] <= number)}
    found = read_folders(spark, {path: committed[path] for path in folders.values()}, column_lists(log, name, number))
    return found.limit(0) if empty else found


def change_columns(spark: SparkSession, root: str, name: str, rename: Mapping[str, str] | None = None,
                   add: Iterable[TableColumn] = (), drop: Iterable[str] = ()) -> int:
    """Rename, add or drop columns of a table in one commit that writes no data; returns its number.

    Stored rows have the default of an added column. Earlier versions keep their
    columns, and replacing the table starts its columns anew. Raises ``Conflict`` if
    the table changes meanwhile.
    """
    seen = last_commit(spark, root)
    table = read_published(spark, root, name, number=seen)
    lists = column_lists(_log(spark, root), name, seen)
    new = changed(lists[max(lists)] if lists else columns_of(table), rename or {}, add, drop)
    return commit(spark, root, [Staged(name, None, to_text(new))], "columns", read=seen)


def versions(spark: SparkSession, root: str, name: str) -> list[tuple[int, str | None]]:
    """Number and label of each commit to a table that hasn't expired, oldest first."""
    log = [e for e in _log(spark, root) if e["table"] == name]
    expired = {int(e["part"]) for e in log if e["op"] == "expire"}
    return sorted({(e["number"], e["label"]) for e in log if e["op"] not in ("expire", "columns") and e["number"] not in expired}, key=lambda v: v[0])


def expire_versions(spark: SparkSession, root: str, name: str, numbers: Iterable[int]) -> list[str]:
    """Let versions of a table go, and delete the folders that no remaining version uses.

    The current version always stays. Readers are told first: the log marks the
    versions before anything is deleted. Folders that another process wrote aren't
    deleted but returned, for whoever looks after the storage.
    """
    known = [n for n, _ in versions(spark, root, name)]
    gone = set(numbers) & set(known[:-1])
    if not gone:
        return []
    commit(spark, root, [Staged(name, str(n), "") for n in sorted(gone)], "expire")
    log = _log(spark, root)
    used = {path for n in known if n not in gone for path in _folders(log, name, n).values()}
    unused = {path for n in gone for path in _folders(log, name, n).values()} - used
    for path in sorted(unused & _MADE):
        _remove_own(spark, path)
        unused.discard(path)
    return sorted(unused)


def new_run_root(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work root for one run of a job's tables."""
    return f"{work_root(spark)}/{job}/{_new_version()}"


def lasting_root(spark: SparkSession, data_dir: str, job: str) -> str:
    """The folder in which a job keeps its tables from run to run, one per data folder."""
    return f"{work_root(spark)}/{job}/{hashlib.sha1(data_dir.encode()).hexdigest()}"


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder that does not exist yet, in storage all executors share."""
    return f"{work_root(spark)}/{name}/{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back: computed once, however often it is used.

    The folder is removed when the application ends, so results to keep must be saved elsewhere.
    """
    path = new_folder(df.sparkSession, name)
    found, storage = _on_storage(df.sparkSession, path)
    df.write.parquet(path)
    storage.deleteOnExit(found)
    return df.sparkSession.read.schema(df.schema).parquet(path)
