"""Read-only audits of the stored incidents against the catalogs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    month,
    row_number,
    stack,
    try_divide,
    when,
)

from blotter.domain import (
    DEFAULT_YEAR,
    GRAND_LARCENY,
    GRAND_LARCENY_ID_LIMIT,
    IMPORTED_COORDINATES,
    TYPED_COORDINATES,
    UNKNOWN_ID,
)
from blotter.functions.numbers import sum_if
from blotter.functions.places import (
    has_coordinates,
    has_placeholder_coordinates,
    is_borough,
    matches_coordinates,
)
from blotter.operators.aggregates import (
    count_by,
    count_by_partitioned,
    incident_count,
    partial_count_by_date,
)
from blotter.operators.filters import filter_category, filter_dated, filter_year
from blotter.operators.joins import mark_known_jurisdiction, mark_known_offence
from blotter.operators.projections import with_parsed_date
from blotter.runtime import get_in_memory_partition_count
from blotter.schemas import FACT_COLUMNS
from blotter.sources.tables import (
    Source,
    scan_catalogs,
    scan_descriptions,
    scan_incidents,
)


def incident_quality_profile(
    incidents: DataFrame, descriptions: DataFrame, jurisdictions: DataFrame
) -> DataFrame:
    """Count, by origin, the data quality issues that make reports drop or misclassify incidents.

    The origin is 'imported', 'typed', 'located' or 'unlocated'. An incident can have several issues.
    Returns `origin, n, n_bad_date, n_bad_borough, n_bad_offence, n_bad_jurisdiction, n_clean`.
    """
    origin = (
        when(matches_coordinates(IMPORTED_COORDINATES), "imported")
        .when(matches_coordinates(TYPED_COORDINATES), "typed")
        .when(has_coordinates(), "located")
        .otherwise("unlocated")
    )
    flagged = mark_known_jurisdiction(
        mark_known_offence(incidents, descriptions), jurisdictions
    )
    flagged = flagged.withColumns(
        {"origin": origin, "known_borough": is_borough(col("borough"))}
    )
    valid_date = col("date").isNotNull()
    valid_borough = col("known_borough")
    valid_offence = col("known_offence")
    valid_jurisdiction = col("known_jurisdiction")
    return (
        partial_count_by_date(
            flagged, "origin", "known_borough", "known_offence", "known_jurisdiction"
        )
        .groupBy("origin")
        .agg(
            F.sum("n").alias("n"),
            sum_if(~valid_date).alias("n_bad_date"),
            sum_if(~valid_borough).alias("n_bad_borough"),
            sum_if(~valid_offence).alias("n_bad_offence"),
            sum_if(~valid_jurisdiction).alias("n_bad_jurisdiction"),
            sum_if(
                valid_date & valid_borough & valid_offence & valid_jurisdiction
            ).alias("n_clean"),
        )
    )


def orphan_ids(
    incidents: DataFrame, descriptions: DataFrame, jurisdictions: DataFrame
) -> DataFrame:
    """Find foreign keys, including nulls, that are missing from their catalog. Labelled reports drop these rows.

    Returns `kind` ('offence' or 'jurisdiction'), `id, n, first_day, last_day`.
    """
    flagged = mark_known_jurisdiction(
        mark_known_offence(incidents, descriptions), jurisdictions
    )
    unmatched = with_parsed_date(
        flagged.filter(~(col("known_offence") & col("known_jurisdiction")))
    )
    foreign_keys = stack(
        lit(2),
        *(lit("offence"), "crime_description_id", "known_offence"),
        *(lit("jurisdiction"), "jurisdiction_id", "known_jurisdiction"),
    )
    return (
        unmatched.select("*", foreign_keys.alias("kind", "id", "known"))
        .filter(~col("known"))
        .groupBy("kind", "id")
        .agg(
            incident_count(incidents).alias("n"),
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
        )
    )


def offence_catalog_usage(incidents: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Rank catalog offences by incident count, with the id that each one's labels resolve to on import.

    An offence whose `resolves_to` is not its own id can never be imported.
    Returns `id, n, rank, cumulative_share, resolves_to`.
    """
    usage_counts = count_by(incidents, col("crime_description_id").alias("id"))
    has_labels = col("description").isNotNull() & col("desc_specificity").isNotNull()
    min_id = F.min("id").over(Window.partitionBy("description", "desc_specificity"))
    # Unpartitioned windows are safe here: they cover only catalog rows, not incidents.
    rank_window = Window.orderBy(desc("n"), "id")
    total = F.sum("n").over(
        rank_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        descriptions.withColumn(
            "resolves_to", when(has_labels, min_id).otherwise(UNKNOWN_ID)
        )
        .join(usage_counts, "id", "left")
        .fillna(0, "n")
        .select(
            "id",
            "n",
            row_number().over(rank_window).alias("rank"),
            try_divide(F.sum("n").over(rank_window), total).alias("cumulative_share"),
            "resolves_to",
        )
    )


def larceny_rule_audit(
    incidents: DataFrame, descriptions: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Where the two definitions of grand larceny, by id range and by category name, disagree.

    Returns `month, borough, n_both, n_id_only, n_name_only`.
    """
    matches_id = col("by_id")
    matches_name = col("known_offence")
    larcenies = (
        mark_known_offence(
            filter_year(incidents, year), filter_category(descriptions, GRAND_LARCENY)
        )
        .withColumn("by_id", col("crime_description_id") < GRAND_LARCENY_ID_LIMIT)
        .filter(matches_id | matches_name)
    )
    return (
        partial_count_by_date(larcenies, "borough", "by_id", "known_offence")
        .groupBy(month("date").alias("month"), "borough")
        .agg(
            sum_if(matches_id & matches_name).alias("n_both"),
            sum_if(matches_id & ~matches_name).alias("n_id_only"),
            sum_if(~matches_id & matches_name).alias("n_name_only"),
        )
    )


def repeated_incidents(incidents: DataFrame) -> DataFrame:
    """Find groups of identical incidents, such as those created by a repeated import.

    Identical rows with `placeholder` coordinates are weaker evidence of a duplicate.
    Returns the six incident columns, `copies` and `placeholder`.
    """
    groups = count_by_partitioned(
        filter_dated(incidents), get_in_memory_partition_count(incidents), FACT_COLUMNS
    )
    return (
        groups.filter(col("n") > 1)
        .withColumnRenamed("n", "copies")
        .withColumn("placeholder", has_placeholder_coordinates())
    )


def run_incident_quality_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count invalid incidents by origin, to show which ingestion path needs fixing."""
    return incident_quality_profile(
        scan_incidents(spark, source), *scan_catalogs(spark, source)
    )


def run_orphan_ids(spark: SparkSession, source: Source) -> DataFrame:
    """List the ids missing from the catalogs, and how many incidents each excludes from reports."""
    return orphan_ids(scan_incidents(spark, source), *scan_catalogs(spark, source))


def run_offence_catalog_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Show which offences are most frequent, which are unused and which can never be imported."""
    return offence_catalog_usage(
        scan_incidents(spark, source), scan_descriptions(spark, source)
    )


def run_larceny_rule_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Explain why the reports that select grand larceny by id and by name give different totals."""
    return larceny_rule_audit(
        scan_incidents(spark, source), scan_descriptions(spark, source)
    )


def run_repeated_incidents(spark: SparkSession, source: Source) -> DataFrame:
    """List potential duplicate incidents for manual review, without removing them."""
    return repeated_incidents(scan_incidents(spark, source))
