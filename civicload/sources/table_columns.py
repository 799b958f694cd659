"""Columns of stored tables, whose names and number may change while files stay as written.

A column keeps its id for life: the name it had in the first files, or a fresh id if it
was added later. Each change stores the full list of columns in the commit log. A folder
is read by the list that was in force when it was committed, so old and new folders line
up by id. A name that is dropped and added again is a new column and shows no old values.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


class TableColumn(NamedTuple):
    """A column: its name, Spark SQL type, the value of rows written before it was added, and its id."""

    name: str
    type: str
    default: Any = None
    id: str | None = None


def columns_of(df: DataFrame) -> list[TableColumn]:
    """The columns of a table that never changed."""
    return [TableColumn(f.name, f.dataType.simpleString(), None, f.name) for f in df.schema]


def changed(columns: Sequence[TableColumn], rename: Mapping[str, str], add: Iterable[TableColumn], drop: Iterable[str]) -> list[TableColumn]:
    """The list after a change; unknown and repeated names are errors."""
    drop = set(drop)
    if unknown := (set(rename) | drop) - {c.name for c in columns}:
        raise KeyError(f"the table has no columns {sorted(unknown)}")
    new = [c._replace(name=rename.get(c.name, c.name)) for c in columns if c.name not in drop]
    new += [c._replace(id=f"+{uuid.uuid4().hex}") for c in add]
    names = [c.name.lower() for c in new]
    if repeated := {n for n in names if names.count(n) > 1}:
        raise ValueError(f"the table would have several columns {sorted(repeated)}")
    if not new:
        raise ValueError("the table would have no columns")
    return new


def to_text(columns: Sequence[TableColumn]) -> str:
    return json.dumps(columns)


def column_lists(log: Iterable[Row], name: str, number: int | None = None) -> dict[int, list[TableColumn]]:
    """Lists of columns by the commit that set them, since the table was last replaced, as of a commit."""
    found: dict[int, list[TableColumn]] = {}
    for e in log:
        if e["table"] == name and (number is None or e["number"] <= number):
            if e["op"] == "replace":
                found = {}
            elif e["op"] == "columns":
                found[e["number"]] = [TableColumn(*c) for c in json.loads(e["path"])]
    return found


def read_folders(spark: SparkSession, folders: Mapping[str, int], lists: Mapping[int, list[TableColumn]]) -> DataFrame:
    """Folders, given with their commits, as one table with its newest columns.

    Folders of the same list are one scan. Renaming is a projection, so filters and the
    choice of columns still reach the files.
    """
    if not lists:
        return spark.read.parquet(*folders)
    newest = lists[max(lists)]
    by_list: dict[int, list[str]] = {}
    for path, number in folders.items():
        by_list.setdefault(max((n for n in lists if n < number), default=0), []).append(path)
    out = None
    for number, paths in sorted(by_list.items()):
        files = spark.read.parquet(*paths)
        known = {c.id: c.name for c in lists[number]} if number else {c: c for c in files.columns}
        rows = files.select(*[
            (F.col(f"`{known[c.id]}`") if known.get(c.id) in files.columns else F.lit(c.default)).cast(c.type).alias(c.name)
            for c in newest])
        out = rows if out is None else out.unionByName(rows)
    return out
