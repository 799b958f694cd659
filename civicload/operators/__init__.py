"""Generic DataFrame operators. None of them knows a domain column name."""

from civicload.operators.relational import (
    fill_default,
    filter_not_null,
    rename_columns,
    select_columns,
    snake_case,
)
from civicload.operators.dedup import dedup_keep_first, delete_where_in, number_rows
from civicload.operators.constraints import (
    LengthViolation,
    check_primary_key,
    enforce_max_lengths,
    length_report,
    split_rejects,
)

__all__ = [
    "fill_default",
    "filter_not_null",
    "rename_columns",
    "select_columns",
    "snake_case",
    "dedup_keep_first",
    "delete_where_in",
    "number_rows",
    "LengthViolation",
    "check_primary_key",
    "enforce_max_lengths",
    "length_report",
    "split_rejects",
]
