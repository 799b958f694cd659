"""Text typing: missing-value tokens, case/space folding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values a CSV reader treats as missing by default; matched exactly (case and
# spacing count), the empty string included.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank_or_token(c: Column | str, tokens=MISSING_TOKENS) -> Column:
    """True when the value is NULL or exactly one of the missing-value tokens."""
    c = _col(c)
    return c.isNull() | c.isin(*tokens)


def to_text(c: Column | str, missing_text: str | None = None, tokens=MISSING_TOKENS) -> Column:
    """Pass text through unchanged; NULL and missing tokens become ``missing_text``.

    ``missing_text=None`` (the default) stores missing as NULL. Passing
    ``'nan'`` reproduces loaders that wrote the text ``nan`` for blanks.
    """
    c = _col(c)
    return F.when(is_blank_or_token(c, tokens), F.lit(missing_text).cast("string")).otherwise(c)


def ci_key(c: Column | str) -> Column:
    """Comparison key that ignores case and trailing spaces (leading spaces count)."""
    return F.lower(F.rtrim(_col(c)))


def fold_spelling(c: Column | str) -> Column:
    """Lower-case, trim white space, and collapse inner white-space runs to one space."""
    trimmed = F.regexp_replace(F.lower(_col(c)), r"(?U)^\s+|\s+$", "")
    return F.regexp_replace(trimmed, r"(?U)\s+", " ")


def trim_space(c: Column | str) -> Column:
    """Remove surrounding Unicode white space."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def norm_state(c: Column | str) -> Column:
    """State code for grouping: surrounding white space removed, upper-cased."""
    return F.upper(trim_space(c))
