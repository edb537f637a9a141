"""Date expressions: day differences and calendar buckets."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """later - earlier in whole days (int); NULL if either is NULL."""
    return F.datediff(_col(later), _col(earlier))


def month_start(c: Column | str) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(_col(c), "month")


def quarter_start(c: Column | str) -> Column:
    """First day of the calendar quarter, as a date."""
    return F.trunc(_col(c), "quarter")


def as_date(value: str | _dt.date | None) -> _dt.date | None:
    """Normalise a parameter given as ISO text or a date."""
    if value is None or isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def date_lit(value: str | _dt.date) -> Column:
    return F.lit(as_date(value)).cast("date")
