"""Operators that filter rows. Date filters are written to allow predicate pushdown."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, lower

from blotter.arguments import Days, Months, validate_category, validate_days, list_days
from blotter.domain import GRAND_LARCENY_ID_LIMIT
from blotter.functions.places import (
    has_coordinates,
    has_placeholder_coordinates,
    is_borough,
)
from blotter.operators.projections import has_text_date, with_parsed_date
from blotter.runtime import broadcast_if_small


def _date_string_variants(day: date) -> set[str]:
    """Return every M/D/YYYY string for `day`, with and without zero-padding of the month and day."""
    return {
        f"{day.month:0{m}}/{day.day:0{d}}/{day.year:04}" for m in (1, 2) for d in (1, 2)
    }


def filter_day(incidents: DataFrame, days: Days) -> DataFrame:
    """Keep incidents on the given day or days.

    String dates are matched against each day's string variants to avoid parsing rows. In a store,
    partition pruning limits the scan to the relevant months.
    """
    days = validate_days(days)
    if has_text_date(incidents):
        string_literals = ", ".join(
            f"'{variant}'"
            for day in days
            for variant in sorted(_date_string_variants(day))
        )
        return incidents.filter(f"date IN ({string_literals})")
    if "month_start" in incidents.columns:
        incidents = incidents.filter(
            col("month_start").isin(sorted({day.replace(day=1) for day in days}))
        )
    if (days[-1] - days[0]).days + 1 == len(days):
        return incidents.filter(f"date BETWEEN DATE '{days[0]}' AND DATE '{days[-1]}'")
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return incidents.filter(f"date IN ({date_literals})")


def filter_month(incidents: DataFrame, year: int, months: Months) -> DataFrame:
    """Keep incidents in the given calendar month or months."""
    return filter_day(incidents, list_days(year, months))


def filter_year(incidents: DataFrame, year: int) -> DataFrame:
    return filter_day(incidents, list_days(year))


def filter_dated(incidents: DataFrame) -> DataFrame:
    """Parse `date` and keep incidents where it is valid."""
    return with_parsed_date(incidents).filter(col("date").isNotNull())


def filter_located(incidents: DataFrame) -> DataFrame:
    """Drop incidents with missing or placeholder coordinates."""
    return incidents.filter(has_coordinates() & ~has_placeholder_coordinates())


def filter_five_boroughs(incidents: DataFrame) -> DataFrame:
    """Keep incidents whose borough exactly matches one of the five borough names."""
    return incidents.filter(is_borough(col("borough")))


def filter_borough(incidents: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Keep incidents whose borough appears in `boroughs`."""
    return incidents.join(
        broadcast_if_small(boroughs.select("borough")), "borough", "left_semi"
    ).select(incidents.columns)


def filter_category(descriptions: DataFrame, category: str) -> DataFrame:
    """Keep offences in `category`. Matching ignores case but not whitespace."""
    return descriptions.filter(
        lower("description") == lower(lit(validate_category(category)))
    )


def filter_id_below(
    incidents: DataFrame, id_limit: int = GRAND_LARCENY_ID_LIMIT
) -> DataFrame:
    """Keep incidents whose offence id is below `id_limit`, whether or not the id is in the catalog."""
    return incidents.filter(col("crime_description_id") < id_limit)
