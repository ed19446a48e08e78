"""Job argument validators. Each returns typed values or raises ValueError before any work starts."""

import calendar
import re
from collections.abc import Iterable
from datetime import MAXYEAR, MINYEAR, date

from blotter.domain import DEFAULT_YEAR

Days = date | str | Iterable[date | str]
Months = int | str | Iterable[int | str]

ALL_MONTHS = tuple(range(1, 13))


def validate_year(year: int) -> int:
    if not isinstance(year, int) or not MINYEAR <= year <= MAXYEAR:
        raise ValueError(f"not a year: {year!r}")
    return year


def validate_positive(name: str, value: int) -> int:
    if not isinstance(value, int) or value < 1:
        raise ValueError(f"{name} must be a positive whole number, not {value!r}")
    return value


def validate_category(category: str) -> str:
    if not isinstance(category, str) or not category:
        raise ValueError(f"not a category: {category!r}")
    return category


def validate_months(months: Months) -> list[int]:
    """Parse one or more months (ints or strings, optionally zero-padded) into a sorted, deduplicated list."""
    values = [months] if isinstance(months, (int, str)) else list(months)
    if not values:
        raise ValueError("no month given")
    for month in values:
        if not re.fullmatch(r"0?[1-9]|1[0-2]", str(month)):
            raise ValueError(f"not a month: {month!r}")
    return sorted({int(month) for month in values})


def validate_day(day: date | str, year: int = DEFAULT_YEAR) -> date:
    """Return `day` as a date. Strings may be formatted as M/D (in `year`), M/D/YYYY or YYYY-MM-DD."""
    if isinstance(day, date):
        return date(day.year, day.month, day.day)
    try:
        if parts := re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})(?:/([0-9]{4}))?", day):
            return date(int(parts[3] or year), int(parts[1]), int(parts[2]))
        return date.fromisoformat(day)
    except (TypeError, ValueError):
        raise ValueError(f"not a day: {day!r}") from None


def validate_days(days: Days, year: int = DEFAULT_YEAR) -> list[date]:
    """Parse one or more days into a sorted, deduplicated list of dates."""
    values = [days] if isinstance(days, (date, str)) else list(days)
    if not values:
        raise ValueError("no day given")
    return sorted({validate_day(day, year) for day in values})


def list_days(year: int = DEFAULT_YEAR, months: Months = ALL_MONTHS) -> list[date]:
    """Return every date in `year`, optionally restricted to `months`."""
    validate_year(year)
    return [
        date(year, month, day)
        for month in validate_months(months)
        for day in range(1, calendar.monthrange(year, month)[1] + 1)
    ]
