"""Nested-record access and NULL substitution."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def get_path(root: Column | str, *keys: str) -> Column:
    """Follow ``keys`` through nested structs; a NULL at any depth gives NULL."""
    c = F.col(root) if isinstance(root, str) else root
    for k in keys:
        c = c.getField(k)
    return c


def if_null(c: Column | str, value) -> Column:
    """Substitute ``value`` for NULL, keeping the column's type."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(value))
