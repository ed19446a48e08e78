"""Intermediate steps of the jobs, each applied to a full source.

They expose a job's intermediate results, which helps trace an unexpected value back to its input rows.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from blotter.arguments import Days, Months, list_days
from blotter.domain import DEFAULT_YEAR, GRAND_LARCENY, TYPED_COORDINATES
from blotter.export.daily_xml import exported_counts
from blotter.ingest.entries import accepted_entries
from blotter.operators import (
    aggregates,
    documents,
    filters,
    joins,
    ordering,
    projections,
)
from blotter.operators.requests import Choice
from blotter.runtime import resolve_output_dir
from blotter.schemas import FACT_COLUMNS, RECORD_FIELDS
from blotter.sources.store import INCIDENTS_TABLE, Store, append_fact
from blotter.sources.tables import (
    Source,
    scan_catalogs,
    scan_deliveries,
    scan_descriptions,
    scan_entries,
    scan_incidents,
    scan_jurisdictions,
    scan_requests,
)
from blotter.sources.xml_files import read_document_slices
from blotter.sources.xml_parts import write_daily_xml


def offence_caseloads(spark: SparkSession, source: Source) -> DataFrame:
    """The offence catalog, with the number of incidents that use each row."""
    incident_counts = aggregates.count_by(
        scan_incidents(spark, source), col("crime_description_id").alias("id")
    )
    return (
        scan_descriptions(spark, source)
        .join(incident_counts, "id", "left")
        .fillna(0, "n")
    )


def jurisdiction_caseloads(spark: SparkSession, source: Source) -> DataFrame:
    """The jurisdiction catalog, with the number of incidents that use each row."""
    incident_counts = aggregates.count_by(
        scan_incidents(spark, source), col("jurisdiction_id").alias("id")
    )
    return (
        scan_jurisdictions(spark, source)
        .join(incident_counts, "id", "left")
        .fillna(0, "n")
    )


def appended_incidents(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Append incidents with valid dates, then accepted entries, and return the resulting incident table."""
    store = Store(spark, output)
    append_fact(filters.filter_dated(scan_incidents(spark, source)), store)
    append_fact(accepted_entries(scan_entries(spark, source)), store)
    return store.read(INCIDENTS_TABLE).select(*FACT_COLUMNS)


def nested_documents(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Build a year's documents as nested rows, before XML serialization."""
    days = list_days(year)
    counts = exported_counts(
        scan_incidents(spark, source), *scan_catalogs(spark, source), days
    )
    return documents.nest_documents(projections.project_report(counts), days)


def written_records(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write a year's documents as XML files and read them back as flattened records."""
    path = resolve_output_dir(spark, output)
    write_daily_xml(nested_documents(spark, source), path)
    return documents.flatten_documents(read_document_slices(spark, path)).select(
        "jour", "mois", *RECORD_FIELDS
    )


def delivered_records(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten well-formed deliveries into unvalidated records with their document header fields."""
    records = documents.flatten_documents(
        documents.parse_documents(scan_deliveries(spark, source))
    )
    return records.select("file_id", "position", "jour", "mois", *RECORD_FIELDS)


def delivery_dates(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Parse the incident date from each delivery's header."""
    headers = documents.parse_documents(scan_deliveries(spark, source)).select(
        "file_id", "jour", "mois"
    )
    return projections.with_incident_date(headers, year)


def delivered_offence_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the offence id for each delivered record."""
    resolved = joins.resolve_description_id(
        delivered_records(spark, source), scan_descriptions(spark, source)
    )
    return resolved.select(
        "file_id", "position", "desc_crime", "desc_specificity", "crime_description_id"
    )


def delivered_jurisdiction_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the jurisdiction id for each delivered record."""
    resolved = joins.resolve_jurisdiction_id(
        delivered_records(spark, source), scan_jurisdictions(spark, source)
    )
    return resolved.select("file_id", "position", "jurisdiction", "jurisdiction_id")


def typed_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Cast each entry's date and ids to their target types; invalid values become null."""
    return projections.cast_entries(scan_entries(spark, source)).drop(
        "entered_at", "borough_code"
    )


def entry_boroughs(spark: SparkSession, source: Source) -> DataFrame:
    """Map each entry's borough code to a borough name."""
    return projections.decode_borough(
        scan_entries(spark, source).select("entry_id", "borough_code")
    )


def entry_coordinates(spark: SparkSession, source: Source) -> DataFrame:
    """Add the placeholder coordinates that entries are stored with."""
    return projections.with_default_coordinates(
        scan_entries(spark, source), *TYPED_COORDINATES
    )


def requested_month_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Pad the argument of each monthly breakdown request to a two-digit month key."""
    requests = scan_requests(spark, source).filter(
        col("choice").startswith(str(Choice.MONTH_BREAKDOWN.value))
    )
    return projections.with_month_key(
        requests.select("request_id", "argument"), "argument"
    )


def incidents_of_day(
    spark: SparkSession, source: Source, days: Days = date(DEFAULT_YEAR, 1, 1)
) -> DataFrame:
    """Filter incidents to the given days (January 1 by default)."""
    return filters.filter_day(scan_incidents(spark, source), days)


def incidents_of_month(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR, months: Months = 1
) -> DataFrame:
    """Filter incidents to the given months (January by default)."""
    return filters.filter_month(scan_incidents(spark, source), year, months)


def larcenies_by_name(spark: SparkSession, source: Source) -> DataFrame:
    """The incidents whose category is called grand larceny, with their labels."""
    offences = filters.filter_category(scan_descriptions(spark, source), GRAND_LARCENY)
    return joins.join_descriptions(scan_incidents(spark, source), offences)


def larcenies_by_id(spark: SparkSession, source: Source) -> DataFrame:
    """The incidents whose offence id lies in the range meant for grand larceny."""
    return filters.filter_id_below(scan_incidents(spark, source))


def incidents_with_offences(spark: SparkSession, source: Source) -> DataFrame:
    """Inner join incidents to the offence catalog."""
    return joins.join_descriptions(
        scan_incidents(spark, source), scan_descriptions(spark, source)
    )


def incidents_with_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Inner join incidents to the offence and jurisdiction catalogs."""
    return joins.join_star(scan_incidents(spark, source), *scan_catalogs(spark, source))


def report_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Select the date and the four document fields from incidents that match both catalogs."""
    return projections.project_report(incidents_with_labels(spark, source))


def borough_category_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count incidents by borough and category."""
    return aggregates.count_by_borough_category(incidents_with_offences(spark, source))


def borough_offence_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count incidents by borough and offence id."""
    return aggregates.count_by_borough_offence(incidents_with_offences(spark, source))


def sorted_borough_category_counts(spark: SparkSession, source: Source) -> DataFrame:
    """The counts per borough and category, in borough order."""
    return ordering.sort_by_borough(borough_category_counts(spark, source))


def sorted_borough_offence_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return counts per borough and offence, sorted by borough and then offence id."""
    return ordering.sort_by_borough_offence(borough_offence_counts(spark, source))


def month_borough_counts(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Count a year's incidents by month and borough."""
    return aggregates.count_by_month_borough(scan_incidents(spark, source), year)


def month_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Add the monthly total to the counts per month and borough."""
    return aggregates.with_month_total(month_borough_counts(spark, source))


def month_percentages(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each borough's share of a month's incidents as an integer percentage."""
    return projections.with_percentage(month_totals(spark, source))


def borough_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count incidents by raw borough value, without normalizing the spelling."""
    return aggregates.count_by_borough(scan_incidents(spark, source))


def highest_borough_count(spark: SparkSession, source: Source) -> DataFrame:
    """The number of incidents in the borough that has the most."""
    return aggregates.max_borough_count(borough_counts(spark, source))


def hotspot_borough(spark: SparkSession, source: Source) -> DataFrame:
    """Return the borough with the most incidents and its count."""
    return ordering.busiest_borough(scan_incidents(spark, source))


def hotspot_incidents(spark: SparkSession, source: Source) -> DataFrame:
    """Filter incidents to the borough with the highest count."""
    return filters.filter_borough(
        scan_incidents(spark, source), hotspot_borough(spark, source)
    )


def specificity_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count incidents citywide by offence type."""
    offence_counts = aggregates.count_by(
        scan_incidents(spark, source), "crime_description_id"
    )
    return aggregates.count_by_specificity(
        joins.join_descriptions(offence_counts, scan_descriptions(spark, source))
    )


def citywide_top_offences(spark: SparkSession, source: Source, k: int = 3) -> DataFrame:
    """Return the `k` most frequent offence types citywide."""
    return ordering.top_offences(specificity_counts(spark, source), k)


def daily_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count incidents by day, omitting days with no incidents."""
    return aggregates.count_by_day(scan_incidents(spark, source))


def daily_headers(spark: SparkSession, source: Source) -> DataFrame:
    """Add the document header fields to each daily count."""
    return projections.with_date_parts(daily_counts(spark, source))


def daily_file_names(spark: SparkSession, source: Source) -> DataFrame:
    """Add the document file name to each daily count."""
    return projections.with_file_name(daily_counts(spark, source))


def busiest_and_quietest_day(spark: SparkSession, source: Source) -> DataFrame:
    """Return the days with the highest and lowest nonzero incident counts."""
    return ordering.extreme_days(daily_counts(spark, source))


def mean_daily_count(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the integer mean of the nonzero daily counts."""
    return aggregates.daily_mean(daily_counts(spark, source))


def daily_count_variance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the integer mean and variance of the nonzero daily counts."""
    return aggregates.daily_variance(daily_counts(spark, source))


def daily_count_stddev(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the integer mean, variance and standard deviation of the nonzero daily counts."""
    return projections.with_stddev(daily_count_variance(spark, source))
