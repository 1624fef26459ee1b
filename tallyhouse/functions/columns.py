"""Reusable column expressions.

All are built-in Spark expressions, so they stay inside whole-stage codegen
and never send rows to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_DATE = "1970-01-01"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs stay."""
    return F.trim(col(c), F.lit(" "))


def epoch_micros(c: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp, zone-free.

    Built from the date and the clock fields, which read ``timestamp_ntz``
    as written; converting to an instant would go through the session time
    zone and reorder times inside a daylight-saving gap.
    """
    ts = col(c)
    days = F.datediff(F.to_date(ts), F.lit(_EPOCH_DATE).cast("date")).cast("long")
    clock = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("long")
    seconds = F.date_part(F.lit("SECOND"), ts) * 1_000_000
    return days * 86_400_000_000 + clock * 1_000_000 + seconds.cast("long")


def nulls_last_key(columns: list[str]) -> list[Column]:
    """Struct fields that sort ascending with NULLs last inside a struct.

    Spark orders NULL struct fields first, so each value is preceded by its
    NULL flag (false sorts before true).
    """
    out: list[Column] = []
    for name in columns:
        out.append(F.col(name).isNull().alias(f"_n_{name}"))
        out.append(F.col(name).alias(f"_v_{name}"))
    return out


def mean(c: str | Column) -> Column:
    """Unrounded mean as a double: exact decimal sum over the non-NULL count."""
    return F.try_divide(F.sum(col(c)).cast("double"), F.count(col(c)))


def share_pct(part: Column, whole: Column) -> Column:
    """100 × part / whole as a double; NULL when whole is 0 or NULL."""
    return F.try_divide(part.cast("double") * 100.0, whole.cast("double"))


def date_key(c: str | Column) -> Column:
    """yyyyMMdd of a date or timestamp as an integer, e.g. 20240301."""
    d = F.to_date(col(c))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
