from __future__ import annotations

from datetime import date, datetime

import pytest

from propensa.functions import months
from tests.builders import APRIL, MAY, create_dataframe


def test_month_arithmetic_handles_year_boundaries_and_leap_years():
    assert months.shift_month(MAY, -24) == date(2019, 5, 1)
    assert months.shift_month(date(2020, 12, 1), 1) == date(2021, 1, 1)
    assert months.month_end(date(2020, 2, 1)) == date(2020, 2, 29)
    assert months.run_dates(APRIL, MAY) == [APRIL, MAY]


def test_rejects_mid_month_run_date_and_reversed_range():
    with pytest.raises(ValueError, match="first of a month"):
        months.require_month_start(date(2021, 5, 2))
    with pytest.raises(ValueError, match="lies before"):
        months.run_dates(MAY, APRIL)


def test_in_month_includes_end_of_last_day(spark):
    timestamps = [
        datetime(2021, 4, 30, 23, 59),
        datetime(2021, 5, 31, 23, 59),
        datetime(2021, 6, 1),
    ]
    events_df = create_dataframe(
        spark, [(ts,) for ts in timestamps], "at timestamp_ntz"
    )
    assert [
        row.at for row in events_df.where(months.in_month("at", MAY)).collect()
    ] == [timestamps[1]]
