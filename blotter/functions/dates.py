"""Date expressions. Parsing functions return null for invalid dates."""

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    lit,
    regexp_extract,
    replace,
    substring_index,
    trunc,
    weekday,
    when,
)

# M/D/YYYY in ASCII digits with no surrounding characters. Year 0 is invalid.
DAY_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"

# The daily file name, as a date format and as a regex that captures month, day and year.
FILE_NAME_FORMAT = "'NYP_'MM_dd_yyyy'.xml'"
FILE_NAME_PATTERN = r"\ANYP_([0-9]{2})_([0-9]{2})_([0-9]{4})\.xml\z"


def parse_day(text: Column) -> Column:
    """Parse an M/D/YYYY string as a date.

    The string is rearranged into ISO order and cast, which is faster than parsing with a date format and
    does not depend on the session's time parser policy.
    """
    month_and_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    iso = concat(substring_index(text, "/", -1), lit("-"), month_and_day)
    return when(text.rlike(DAY_PATTERN), iso.try_cast("date"))


def day_from_parts(month: Column, day: Column, year: Column | int) -> Column:
    """Build a date from a month and a day of one or two digits each, and a year."""
    year_text = lit(f"{year:04d}") if isinstance(year, int) else year
    return parse_day(concat(month, lit("/"), day, lit("/"), year_text))


def parse_month_day(text: Column, year: int) -> Column:
    """Parse an M/D string as a date in `year`."""
    return parse_day(concat(text, lit(f"/{year:04d}")))


def month_start(day: Column | str) -> Column:
    return trunc(day, "month")


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(day) + 1


def midnight(day: date) -> Column:
    """Return the start of `day` as a `timestamp_ntz`, independent of the session time zone."""
    return lit(datetime.combine(day, time()).isoformat()).cast("timestamp_ntz")


def format_file_name(day: Column | str) -> Column:
    return date_format(day, FILE_NAME_FORMAT)


def parse_file_name_date(name: Column) -> Column:
    return day_from_parts(
        *(regexp_extract(name, FILE_NAME_PATTERN, group) for group in (1, 2, 3))
    )
