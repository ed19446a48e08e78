from datetime import date, datetime

import pytest

from blotter.arguments import (
    validate_days,
    validate_months,
    validate_positive,
    validate_year,
    list_days,
)


def test_validate_days_parses_sorts_and_deduplicates():
    raw_days = [
        "05/06",
        "5/6/2012",
        "2012-05-06",
        datetime(2012, 5, 6, 12),
        date(2011, 1, 1),
    ]
    assert validate_days(raw_days) == [date(2011, 1, 1), date(2012, 5, 6)]
    assert validate_days("2/28", 2013) == [date(2013, 2, 28)]


@pytest.mark.parametrize(
    "days",
    ["02/30", "2/29/2013", "13/01", "1/%", " 1/2", "1/2' OR '1", "", [], [None], [5]],
)
def test_rejects_invalid_days(days):
    with pytest.raises(ValueError):
        validate_days(days)


def test_accepts_zero_padded_months():
    assert validate_months(["01", "1", 12, "7"]) == [1, 7, 12]


@pytest.mark.parametrize("months", [0, 13, "001", "1 ", "%", [], [None], [1.5], True])
def test_rejects_invalid_months(months):
    with pytest.raises(ValueError):
        validate_months(months)


@pytest.mark.parametrize("value", [0, -1, "2012", None])
def test_rejects_non_positive_or_non_numeric_values(value):
    with pytest.raises(ValueError):
        validate_year(value)
    with pytest.raises(ValueError):
        validate_positive("k", value)


def test_list_days_handles_leap_years_and_month_filter():
    assert [
        len(list_days(2012)),
        len(list_days(2013)),
        len(list_days(2012, ["02", 3])),
    ] == [366, 365, 60]
