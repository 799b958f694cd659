"""Integer typing of identifier text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicload.functions.text import MISSING_TOKENS, _col, is_blank_or_token

INT_MAX = 2147483647
_NUMERIC = r"^[0-9]+(\.[0-9]*)?\z"
_BELOW_ZERO = r"^-0*[1-9][0-9]*(\.[0-9]*)?\z"


def _truncated(c: Column) -> Column:
    # Integer part as an exact decimal; NULL when it has more than 38 digits.
    return F.regexp_extract(c, r"^([0-9]+)", 1).try_cast("decimal(38,0)")


def to_int(c: Column | str, max_value: int = INT_MAX) -> Column:
    """Digits with an optional fraction -> int, truncating the fraction.

    Anything else (blank, tokens, signs, letters) and values above
    ``max_value`` give NULL; ``0`` is kept.
    """
    c = _col(c)
    t = _truncated(c)
    ok = c.rlike(_NUMERIC) & t.isNotNull() & (t <= F.lit(max_value))
    return F.when(ok, t.cast("int"))


def id_reject_reason(c: Column | str, tokens=MISSING_TOKENS, max_value: int = INT_MAX) -> Column:
    """Why ``to_int`` refuses a value: 'blank', 'out_of_range', 'not_numeric'; NULL if accepted."""
    c = _col(c)
    t = _truncated(c)
    numeric = c.rlike(_NUMERIC)
    return (
        F.when(is_blank_or_token(c, tokens), F.lit("blank"))
        .when(c.rlike(_BELOW_ZERO) | (numeric & (t.isNull() | (t > F.lit(max_value)))), F.lit("out_of_range"))
        .when(~numeric, F.lit("not_numeric"))
    )
