"""Day parsing and day arithmetic as Column expressions.

Days in the usage log are text meant as ``yyyyMMdd``; anything else (dashes,
seven digits, impossible dates, empty text) is not a day.  Comparing parsed
dates, never strings, keeps a ``yyyy-MM-dd`` cutoff from silently admitting a
whole year of ``yyyyMMdd`` values.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FORMAT = "yyyyMMdd"


def _as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def date_lit(value) -> Column:
    """A date literal from ``datetime.date`` or ISO text."""
    return F.lit(_as_date(value))


def compact_day(text: Column | str, fmt: str = DAY_FORMAT) -> Column:
    """Parse ``text`` as a calendar day written exactly as ``fmt``; NULL otherwise.

    ``try_to_date`` alone would accept some near misses, so the digit count is
    checked first for the default compact format.
    """
    col = F.col(text) if isinstance(text, str) else text
    parsed = F.try_to_date(col, fmt)
    if fmt == DAY_FORMAT:
        return F.when(col.rlike("^[0-9]{8}$"), parsed)
    return parsed


def day_cutoff(as_of, days: int) -> Column:
    """The first day of a window of ``days`` days before ``as_of``."""
    return F.date_sub(date_lit(as_of), int(days))


def epoch_midnight(as_of) -> int:
    """Epoch seconds of midnight UTC at the start of ``as_of``."""
    d = _as_date(as_of)
    return int(_dt.datetime(d.year, d.month, d.day, tzinfo=_dt.timezone.utc).timestamp())


def ingest_deadline(day: Column | str, grace_days: int = 2) -> Column:
    """Midnight UTC ``grace_days`` after ``day``, as a timestamp.

    A row of ``day`` that lands at or after this instant is late.
    """
    col = F.col(day) if isinstance(day, str) else day
    return F.timestamp_seconds(F.unix_date(F.date_add(col, grace_days)).cast("long") * 86400)
