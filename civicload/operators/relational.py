"""Projection, renaming, NULL filtering and default filling."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Keep the named columns in the given order; an unknown name raises."""
    names = list(names)
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise KeyError(f"unknown columns {missing}; have {df.columns}")
    return df.select(*[F.col(f"`{n}`") for n in names])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by mapping; unlike ``withColumnsRenamed`` an unknown name raises."""
    missing = [n for n in mapping if n not in df.columns]
    if missing:
        raise KeyError(f"cannot rename unknown columns {missing}")
    return df.withColumnsRenamed(dict(mapping))


def snake_case(name: str) -> str:
    """Header text to a column name: 'Sub-product' -> 'sub_product', 'ZIP code' -> 'zip_code'."""
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


def filter_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep rows where every listed column is non-NULL (empty strings pass)."""
    cond = None
    for c in columns:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df if cond is None else df.filter(cond)


def fill_default(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Set each column to its constant where it is NULL; NaN and other values stay."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})
