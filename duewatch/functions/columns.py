"""Column-level building blocks.

Every helper returns a ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation and never call Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_long(c: ColumnOrName) -> Column:
    """Text read as a 64-bit integer; outer white space is ignored and any other
    text, a decimal point or an overflow gives NULL."""
    return _col(c).cast("string").try_cast("bigint")


def strip_junk(c: ColumnOrName, junk: Iterable[str] = ("á",)) -> Column:
    """Removes every occurrence of each junk character from a text column."""
    out = _col(c).cast("string")
    for ch in junk:
        out = F.replace(out, F.lit(ch), F.lit(""))
    return out


def clean_long(c: ColumnOrName, junk: Iterable[str] = ("á",)) -> Column:
    """Junk characters removed, then read as a 64-bit integer."""
    return parse_long(strip_junk(c, junk))


def yyyymmdd_to_date(c: ColumnOrName) -> Column:
    """An integer written as yyyyMMdd read as a date; NULL when it is not a
    real calendar day (20240230) or not an eight-digit positive number."""
    v = _col(c).cast("bigint")
    parsed = F.try_to_date(v.cast("string"), "yyyyMMdd")
    return F.when(v.between(10000101, 99991231), parsed)


def normalised_text(c: ColumnOrName) -> Column:
    """Upper-cased, with leading and trailing space characters removed. Tabs
    and inner spaces are kept, so they must match exactly."""
    return F.upper(F.trim(_col(c)))


def same_month(a: ColumnOrName, b: ColumnOrName) -> Column:
    """True when both dates fall in the same calendar year and month."""
    return F.trunc(_col(a), "month") == F.trunc(_col(b), "month")


def attribution(c: ColumnOrName, prefix: str = "report") -> list[Column]:
    """Year and month a row is reported under."""
    return [
        F.year(_col(c)).alias(f"{prefix}_year"),
        F.month(_col(c)).alias(f"{prefix}_month"),
    ]
