"""Days and N-day intervals as column expressions.

A dump instant is epoch seconds (a double).  Its day is the UTC calendar date,
computed arithmetically so that the session time zone never matters.
Intervals are consecutive N-day buckets anchored at a start date: interval
``g`` (1-based) runs from ``start + (g-1)*N`` to ``start + g*N - 1``, and the
last interval is cut at the end date.

Each formula is written once as SQL text (the ``*_sql`` builders, which take
SQL expressions for their inputs) and wrapped as a Column; building a plan
from SQL text needs far fewer round trips to the JVM than composing Columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# A date written YYYY-MM-DD anywhere in a directory or file name.
DATE_IN_NAME_PATTERN = r"(\d{4}-\d{2}-\d{2})"


def _date(day: dt.date) -> str:
    return f"DATE'{day.isoformat()}'"


def snapshot_day_sql(now_sec: str = "now_sec") -> str:
    return f"date_from_unix_date(CAST(floor({now_sec} / {SECONDS_PER_DAY}) AS INT))"


def interval_number_sql(day: str, start: dt.date, n_days: int) -> str:
    return f"CAST(floor(datediff({day}, {_date(start)}) / {int(n_days)}) + 1 AS INT)"


def interval_start_sql(g: str, start: dt.date, n_days: int) -> str:
    return f"date_add({_date(start)}, CAST(({g} - 1) * {int(n_days)} AS INT))"


def interval_end_sql(g: str, start: dt.date, end: dt.date, n_days: int) -> str:
    return f"least(date_add({_date(start)}, CAST({g} * {int(n_days)} - 1 AS INT)), {_date(end)})"


def snapshot_day(now_sec: str = "now_sec") -> Column:
    """UTC calendar date of epoch seconds, whatever the session time zone."""
    return F.expr(snapshot_day_sql(now_sec))


def epoch_day(day: dt.date) -> int:
    """Days since 1970-01-01 of a Python date."""
    return (day - dt.date(1970, 1, 1)).days


def day_bounds_sec(start: dt.date, end: dt.date) -> tuple[float, float]:
    """Half-open epoch-second range ``[lo, hi)`` covering the days start..end.

    A filter on ``now_sec`` with these literals reaches the file scan, which a
    filter on the derived day cannot.
    """
    return float(epoch_day(start) * SECONDS_PER_DAY), float((epoch_day(end) + 1) * SECONDS_PER_DAY)


def interval_number(day: str, start: dt.date, n_days: int) -> Column:
    """1-based number of the ``n_days``-day interval holding ``day`` (a SQL expression)."""
    return F.expr(interval_number_sql(day, start, n_days))


def interval_start(g: str, start: dt.date, n_days: int) -> Column:
    """First day of interval ``g`` (a SQL expression)."""
    return F.expr(interval_start_sql(g, start, n_days))


def interval_end(g: str, start: dt.date, end: dt.date, n_days: int) -> Column:
    """Last day of interval ``g`` (a SQL expression); the final interval is cut at ``end``."""
    return F.expr(interval_end_sql(g, start, end, n_days))


def dir_date(name: str) -> Column:
    """The first YYYY-MM-DD date written in a name column, or NULL if none is valid."""
    pattern = DATE_IN_NAME_PATTERN.replace("\\", "\\\\")  # backslashes escaped for a SQL string literal
    text = f"regexp_extract({name}, '{pattern}', 1)"
    return F.expr(f"CASE WHEN {text} <> '' THEN try_to_date({text}, 'yyyy-MM-dd') END")
