"""Date and month expressions in UTC, independent of the session time zone.

Arguments are column names or SQL expressions. Feed dates have four-digit years, so there are
fewer than 120,000 possible months. Tables with one row per month, and a single well's rows after
deduplication by date, therefore stay bounded in size regardless of feed volume.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
UNDATED_PERIOD = 0


def to_utc_date(ts_expr: str) -> Column:
    """Convert a timestamp to its UTC date."""
    return F.expr(_utc_date_sql(ts_expr))


def day_start(date_expr: str) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return F.expr(f"timestamp_seconds(unix_date({date_expr}) * {SECONDS_PER_DAY}L)")


def month_start(date_expr: str) -> Column:
    """Return the timestamp at the start of the date's month."""
    return day_start(f"trunc({date_expr}, 'month')")


def month_start_after(ts_expr: str, months: int | str) -> Column:
    """Return the start of the timestamp's month, offset by ``months`` months."""
    return month_start(f"add_months({_utc_date_sql(ts_expr)}, {months})")


def month_index(ts_expr: str) -> Column:
    """Return a sequential month number, so that consecutive months differ by one."""
    date_expr = _utc_date_sql(ts_expr)
    return F.expr(f"year({date_expr}) * 12 + month({date_expr})")


def period_from_date(date_expr: str) -> Column:
    """Return the date's month as a yyyymm integer. Null dates get a period that sorts first."""
    return F.expr(
        f"coalesce(year({date_expr}) * 100 + month({date_expr}), {UNDATED_PERIOD})"
    )


def period_from_timestamp(ts_expr: str) -> Column:
    """Return the timestamp's month as a yyyymm integer. See :func:`period_from_date`."""
    return period_from_date(_utc_date_sql(ts_expr))


def _utc_date_sql(ts_expr: str) -> str:
    return (
        f"date_from_unix_date(int(floor(unix_seconds({ts_expr}) / {SECONDS_PER_DAY})))"
    )
