"""Lenient date parsing: recognised formats give a date, anything else NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicload.functions.text import _col

# (shape the text must match, Spark datetime pattern used to parse it)
DEFAULT_FORMATS = (
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),
)


def parse_date(c: Column | str, formats=DEFAULT_FORMATS) -> Column:
    """Parse text to a date without raising; a time part is dropped.

    Each format is gated by a regular expression so that only the exact
    shape is accepted, then parsed strictly (``2024-02-30`` gives NULL).
    """
    c = _col(c)
    out = None
    for shape, pattern in formats:
        parsed = F.to_date(F.try_to_timestamp(c, F.lit(pattern)))
        branch = F.when(c.rlike(shape), parsed)
        out = branch if out is None else F.coalesce(out, branch)
    return out


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end``; works for zoned and zone-less timestamps."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))
