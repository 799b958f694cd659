"""Typed tables with declared column types, text lengths and defaults.

A table spec lists columns in table order. ``create_table`` publishes an
empty table of that shape and refuses an existing name. ``insert_select``
appends a query result by position into a listed subset of the columns; the
unlisted ones take their defaults, and every value goes through the same
conversion a relational insert applies (``conform_schema``): numbers and
numeric text to integers truncating any fraction, and an error instead of a
silent NULL or cut for text that does not convert, numbers out of range and
text longer than its column. The checks are inline ``raise_error``
expressions, so they cost no extra pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicload.sources.publish import is_published, publish, read_published

# Value ranges of the integer column types.
_INT_RANGES = {
    "tinyint": (-128, 127),
    "smallint": (-32768, 32767),
    "int": (-2147483648, 2147483647),
    "bigint": (-9223372036854775808, 9223372036854775807),
}


class TableExists(ValueError):
    """Raised when creating a table whose name is already published."""


@dataclass(frozen=True)
class ColumnSpec:
    """One table column: Spark SQL ``type`` ('int', 'date', 'string', ...),
    an optional ``max_length`` in characters for text, and a ``default``."""

    name: str
    type: str
    max_length: int | None = None
    default: object = None


def _storage_type(c: ColumnSpec) -> str:
    # Text of any declared length is stored as string; its limit is checked on insert.
    t = c.type.strip().lower()
    return "string" if t.startswith(("varchar", "char")) else c.type


def table_ddl(spec: Sequence[ColumnSpec]) -> str:
    """The table's columns as a Spark DDL schema string."""
    return ", ".join(f"`{c.name}` {_storage_type(c)}" for c in spec)


def create_table(spark: SparkSession, root: str, name: str, spec: Sequence[ColumnSpec]) -> DataFrame:
    """Publish an empty table with the spec's columns; an existing name is an error."""
    if is_published(spark, root, name):
        raise TableExists(f"table {name!r} already exists")
    publish(spark.createDataFrame([], table_ddl(spec)), root, name)
    return read_published(spark, root, name)


def _fail(message: str, value: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message), F.coalesce(F.substring(value.cast("string"), 1, 60), F.lit(""))))


def _dec(v: int) -> Column:
    return F.lit(str(v)).cast("decimal(38,9)")


def _conform(c: Column, source: T.DataType, col: ColumnSpec) -> Column:
    target = _storage_type(col).strip().lower()
    if target in ("integer", "long", "short", "byte"):
        target = {"integer": "int", "long": "bigint", "short": "smallint", "byte": "tinyint"}[target]
    if target in _INT_RANGES:
        lo, hi = _INT_RANGES[target]
        text = F.trim(c.cast("string")) if isinstance(source, T.StringType) else c
        d = text.try_cast("decimal(38,9)")
        return (
            F.when(c.isNull(), F.lit(None).cast(target))
            .when(d.isNull(), _fail(f"{col.name}: cannot convert to {target}: ", c))
            .when((d <= _dec(lo - 1)) | (d >= _dec(hi + 1)), _fail(f"{col.name}: out of range for {target}: ", c))
            .otherwise(d.cast(target))
        )
    if target == "string":
        s = c.cast("string")
        if col.max_length is None:
            return s
        return F.when(
            F.char_length(s) > col.max_length,
            _fail(f"{col.name}: longer than {col.max_length} characters: ", s),
        ).otherwise(s)
    converted = c.try_cast(target)
    return F.when(c.isNotNull() & converted.isNull(), _fail(f"{col.name}: cannot convert to {target}: ", c)).otherwise(
        converted)


def conform_schema(df: DataFrame, spec: Sequence[ColumnSpec]) -> DataFrame:
    """The spec's columns in table order, converted as an insert converts them.

    Integers take numbers or numeric text and truncate a fraction; other
    types use a checked cast. Text that does not convert, numbers out of the
    type's range and text over ``max_length`` fail the job.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    missing = [c.name for c in spec if c.name not in types]
    if missing:
        raise KeyError(f"columns missing for the table: {missing}")
    return df.select(*[_conform(F.col(c.name), types[c.name], c).alias(c.name) for c in spec])


def _positioned(df: DataFrame, spec: Sequence[ColumnSpec], columns: Sequence[str] | None) -> DataFrame:
    targets = list(columns) if columns is not None else [c.name for c in spec]
    if len(targets) != len(df.columns):
        raise ValueError(f"{len(df.columns)} values for {len(targets)} target columns")
    known = {c.name for c in spec}
    unknown = [t for t in targets if t not in known]
    if unknown:
        raise KeyError(f"unknown target columns {unknown}")
    positioned = df.select(*[F.col(f"`{src}`").alias(t) for src, t in zip(df.columns, targets)])
    full = positioned.select(
        *[F.col(c.name) if c.name in targets else F.lit(c.default).alias(c.name) for c in spec])
    return conform_schema(full, spec)


def create_table_as(df: DataFrame, root: str, name: str, spec: Sequence[ColumnSpec],
                    columns: Sequence[str] | None = None) -> DataFrame:
    """Create a table and fill it from ``df`` as ``insert_select`` does, in one commit.

    An existing name is an error, and a failed insert leaves no table.
    """
    if is_published(df.sparkSession, root, name):
        raise TableExists(f"table {name!r} already exists")
    publish(_positioned(df, spec, columns), root, name)
    return read_published(df.sparkSession, root, name)


def insert_select(df: DataFrame, root: str, name: str, spec: Sequence[ColumnSpec],
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Append ``df`` into table ``name``: its columns by position into ``columns``
    (all table columns when omitted); the other columns take their defaults."""
    publish(_positioned(df, spec, columns), root, name, mode="append")
    return read_published(df.sparkSession, root, name)
