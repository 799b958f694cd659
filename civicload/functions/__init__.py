"""Column expressions used by the pipelines; every function maps Columns to a Column."""

from civicload.functions.text import (
    MISSING_TOKENS,
    ci_key,
    fold_spelling,
    is_blank_or_token,
    norm_state,
    to_text,
    trim_space,
)
from civicload.functions.numbers import id_reject_reason, to_int
from civicload.functions.dates import micros_between, parse_date
from civicload.functions.nested import get_path, if_null

__all__ = [
    "MISSING_TOKENS",
    "ci_key",
    "fold_spelling",
    "is_blank_or_token",
    "to_text",
    "trim_space",
    "norm_state",
    "to_int",
    "id_reject_reason",
    "parse_date",
    "micros_between",
    "get_path",
    "if_null",
]
