"""Audits of labels in delivered files that are missing from the catalogs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, stack, when

from blotter.domain import DEFAULT_YEAR
from blotter.ingest.xml_import import accepted_records, validate_deliveries
from blotter.operators.aggregates import count_by
from blotter.operators.matching import with_nearest_offence
from blotter.runtime import broadcast_if_small
from blotter.sources.tables import (
    Source,
    scan_catalogs,
    scan_deliveries,
    scan_descriptions,
)

_OFFENCE_LABELS = ["desc_crime", "desc_specificity"]


def unresolved_labels(
    deliveries: DataFrame,
    descriptions: DataFrame,
    jurisdictions: DataFrame,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Find the labels that an import would store as -1, with their counts and date ranges.

    Returns `kind` ('offence' or 'jurisdiction'), `label, specificity, n, n_files, first_day, last_day`.
    """
    keys = ["kind", "label", "specificity"]
    offence = lit("offence")
    jurisdiction = lit("jurisdiction")
    # Null join keys never match, so jurisdictions use an empty specificity that is reset to null at the end.
    labels = stack(
        lit(2), offence, *_OFFENCE_LABELS, jurisdiction, "jurisdiction", lit("")
    )
    catalog_labels = descriptions.select(offence, "description", "desc_specificity")
    catalog_labels = catalog_labels.union(
        jurisdictions.select(jurisdiction, "name", lit(""))
    ).toDF(*keys)
    delivered = accepted_records(validate_deliveries(deliveries, year)).select(
        "file_id", "date", labels.alias(*keys)
    )
    return (
        delivered.join(broadcast_if_small(catalog_labels), keys, "left_anti")
        .groupBy(*keys)
        .agg(
            count("*").alias("n"),
            count_distinct("file_id").alias("n_files"),
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
        )
        .withColumn("specificity", when(col("kind") == offence, col("specificity")))
    )


def suggest_offence_matches(
    deliveries: DataFrame,
    descriptions: DataFrame,
    year: int = DEFAULT_YEAR,
    max_distance: int = 3,
) -> DataFrame:
    """Fuzzy-match each unknown pair of offence labels to the nearest offence within `max_distance` edits.

    Each distinct pair is matched only once.
    Returns `desc_crime, desc_specificity, n, suggested_id, distance`.
    """
    catalog_labels = broadcast_if_small(
        descriptions.withColumnRenamed("description", "desc_crime")
    )
    records = accepted_records(validate_deliveries(deliveries, year))
    unmatched = count_by(
        records.join(catalog_labels, _OFFENCE_LABELS, "left_anti"), *_OFFENCE_LABELS
    )
    return with_nearest_offence(unmatched, descriptions, max_distance).drop("tied")


def run_unresolved_labels(spark: SparkSession, source: Source) -> DataFrame:
    """List the delivered labels missing from the catalogs, for follow-up with their senders."""
    return unresolved_labels(
        scan_deliveries(spark, source), *scan_catalogs(spark, source)
    )


def run_suggest_offence_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest the most likely offence for each misspelt pair of delivered labels."""
    return suggest_offence_matches(
        scan_deliveries(spark, source), scan_descriptions(spark, source)
    )
