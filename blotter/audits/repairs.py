"""Repairs for date and borough strings that were stored without validation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    levenshtein,
    lit,
    regexp_replace,
    trim,
    upper,
    when,
)

from blotter.domain import BOROUGHS
from blotter.functions.dates import parse_day
from blotter.functions.places import is_borough
from blotter.operators.aggregates import count_by
from blotter.operators.projections import has_text_date
from blotter.runtime import broadcast_if_small
from blotter.sources.store import Store
from blotter.sources.tables import Source, scan_incidents

REPAIRS = "repairs"
REPAIRED_INCIDENTS = "repaired_incidents"

# Regex replacements that normalise M-D-YYYY, YYYY-M-D and M/D/YY to M/D/YYYY.
_DATE_FORMS = {
    r"\A([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})\z": "$1/$2/$3",
    r"\A([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z": "$2/$3/$1",
    r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z": "$1/$2/20$3",
}


def repair_date(text: Column) -> Column:
    """Trim `text` and normalise it to MM/DD/YYYY, or return null if it is not a date in a supported format."""
    text = trim(text)
    for pattern, replacement in _DATE_FORMS.items():
        text = regexp_replace(text, pattern, replacement)
    return date_format(parse_day(text), "MM/dd/yyyy")


def repair_borough(text: Column) -> Column:
    """Return the borough within edit distance 1 of `text` after normalising spaces and case, or null."""
    normalised = upper(regexp_replace(trim(text), " +", " "))
    return coalesce(
        *(when(levenshtein(normalised, lit(name), 1) >= 0, name) for name in BOROUGHS)
    )


def _text_fields(incidents: DataFrame) -> list[str]:
    return ["date", "borough"] if has_text_date(incidents) else ["borough"]


def find_repairs(incidents: DataFrame) -> DataFrame:
    """Return every invalid date and borough string with its repair, as `field, raw, repaired, n`.

    `repaired` is null where no repair is safe. Each distinct value is evaluated once.
    """
    fields = _text_fields(incidents)
    values = count_by(incidents, *fields).unpivot("n", fields, "field", "raw")
    raw = col("raw")
    is_date = col("field") == "date"
    is_invalid = raw.isNotNull() & when(is_date, parse_day(raw).isNull()).otherwise(
        ~is_borough(raw)
    )
    repaired = when(is_date, repair_date(raw)).otherwise(repair_borough(raw))
    return count_by(values.filter(is_invalid), "field", "raw").select(
        "field", "raw", repaired.alias("repaired"), "n"
    )


def apply_repairs(incidents: DataFrame, repairs: DataFrame) -> DataFrame:
    """Apply `repairs` to the incidents, leaving all other values unchanged."""
    columns = incidents.columns
    for field in _text_fields(incidents):
        lookup = repairs.filter((col("field") == field) & col("repaired").isNotNull())
        incidents = (
            incidents.join(
                broadcast_if_small(lookup.select(col("raw").alias(field), "repaired")),
                field,
                "left",
            )
            .withColumn(field, coalesce("repaired", field))
            .select(columns)
        )
    return incidents


def repair_dates_and_boroughs(incidents: DataFrame, store: Store) -> DataFrame:
    """Write the tables `repairs` and `repaired_incidents` (a full copy), and return `repairs`."""
    store.commit(store.replacement(REPAIRS, find_repairs(incidents)))
    repairs = store.read(REPAIRS)
    store.commit(
        store.replacement(REPAIRED_INCIDENTS, apply_repairs(incidents, repairs))
    )
    return repairs


def run_repair_dates_and_boroughs(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write a copy of the incidents with dates and boroughs repaired, and list the repairs."""
    return repair_dates_and_boroughs(
        scan_incidents(spark, source), Store(spark, output)
    )
