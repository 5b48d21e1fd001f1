"""Month arithmetic and date predicates.

A *run date* is the first day of the month being processed. Facts use the first day of the month as
their reporting month, whereas features and scores use the last day. The predicates compare an
untransformed column with date literals, which allows predicate pushdown and partition pruning.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def require_month_start(run_date: date) -> date:
    """Validate that ``run_date`` is the first day of a month and return it.

    Any other day would match no reporting month and silently produce empty results.
    """
    if run_date.day != 1:
        raise ValueError(f"The run date must be the first of a month, not {run_date}.")
    return run_date


def shift_month(run_date: date, months: int) -> date:
    """Add ``months`` to the run date. Negative values shift it back."""
    year, month = divmod(
        require_month_start(run_date).year * 12 + run_date.month - 1 + months, 12
    )
    return date(year, month + 1, 1)


def month_end(run_date: date) -> date:
    """Return the last day of the run date's month."""
    return shift_month(run_date, 1) - timedelta(days=1)


def run_dates(first: date, last: date) -> list[date]:
    """Return all run dates from ``first`` to ``last``, inclusive."""
    if require_month_start(last) < require_month_start(first):
        raise ValueError(f"The last run date, {last}, lies before the first, {first}.")
    month_diff = (last.year - first.year) * 12 + last.month - first.month
    return [shift_month(first, offset) for offset in range(month_diff + 1)]


def month_of(date_col: Column | str) -> Column:
    """Truncate a date column to the first day of the month."""
    return F.trunc(date_col, "month")


def in_month(date_col: str, run_date: date) -> Column:
    """Match dates or timestamps in the run date's month, including all of its last day."""
    return (F.col(date_col) >= run_date) & (F.col(date_col) < shift_month(run_date, 1))


def is_report_month(month_col: str, run_date: date, offset: int = 0) -> Column:
    """Match rows whose reporting month is the run date shifted by ``offset`` months."""
    return F.col(month_col) == shift_month(run_date, offset)


def in_lookback(date_col: str, month_col: str, run_date: date, months: int) -> Column:
    """Match rows dated within the ``months`` before the run date.

    The reporting month must also precede the run date.
    """
    start = shift_month(run_date, -months)
    return (
        (F.col(date_col) >= start)
        & (F.col(date_col) < run_date)
        & (F.col(month_col) < run_date)
    )


def not_ended_before(end_date_col: str, run_date: date) -> Column:
    """Match rows whose end date is null, or on or after the run date."""
    return F.col(end_date_col).isNull() | (
        F.col(end_date_col) >= require_month_start(run_date)
    )
