"""Time bounds of the incremental extracts.

Each extract has its own mix of open, closed and absent bounds; they are kept
exactly because moving a bound changes which late rows a run picks up. Bounds are
cast to the column's type, never the other way round, so Parquet min/max pushdown
still applies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_START = dt.datetime(2025, 2, 1, 0, 0, 0)
"""Start of the reporting window; the mark of an empty target."""
DEFAULT_UNTIL = dt.datetime(2025, 6, 30, 23, 59, 59)
"""Default upper bound of a run."""
LOOKBACK_DAYS = 5
"""Days the sale-order extract re-reads before the mark to catch late rows."""

Bound = dt.datetime | dt.date | str | None


def as_timestamp(value: Bound) -> dt.datetime | None:
    """Normalise a bound to a naive datetime (dates become midnight)."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def as_date(value: Bound) -> dt.date | None:
    """Normalise a bound to a date, cutting any time of day."""
    ts = as_timestamp(value)
    return None if ts is None else ts.date()


def _literal(value: Bound, kind: str) -> Column:
    if kind == "date":
        return F.lit(as_date(value))
    return F.lit(as_timestamp(value)).cast("timestamp_ntz")


def time_window(col: str, since: Bound = None, until: Bound = None, *, since_closed: bool = False,
                until_closed: bool = True, kind: str = "timestamp") -> Column:
    """Predicate ``since <(=) col <(=) until``; an absent bound is not applied.

    ``kind`` is the column's type, ``"timestamp"`` or ``"date"``; a bound is cast to
    it the way a quoted literal is cast to the column's type in SQL.
    """
    c = F.col(col)
    pred = c.isNotNull()
    if since is not None:
        lo = _literal(since, kind)
        pred = pred & ((c >= lo) if since_closed else (c > lo))
    if until is not None:
        hi = _literal(until, kind)
        pred = pred & ((c <= hi) if until_closed else (c < hi))
    return pred


def lookback_window(col: str, since: Bound, until: Bound, days: int = LOOKBACK_DAYS) -> Column:
    """``col > midnight(date(since) - days)`` and ``col < until``: re-reads late rows."""
    c = F.col(col)
    pred = c.isNotNull()
    if since is not None:
        start = dt.datetime.combine(as_date(since) - dt.timedelta(days=days), dt.time())
        pred = pred & (c > F.lit(start).cast("timestamp_ntz"))
    if until is not None:
        pred = pred & (c < F.lit(as_timestamp(until)).cast("timestamp_ntz"))
    return pred


def exclude_values(df: DataFrame, col: str, values) -> DataFrame:
    """``col NOT IN values``; like SQL it also drops rows where ``col`` is NULL."""
    return df.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))


def null_placeholders(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Add typed, empty columns to be back-filled later."""
    return df.select("*", *[F.lit(None).cast(t).alias(name) for name, t in types.items()])
