"""Round-trip validation of the exchange format: export, re-import and reconcile."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, month

from blotter.arguments import list_days
from blotter.domain import DEFAULT_YEAR
from blotter.export.daily_xml import export_daily_xml, exported_counts
from blotter.functions.documents import document_parser
from blotter.ingest.xml_import import (
    accepted_records,
    validate_deliveries,
    extract_rejections,
)
from blotter.operators.aggregates import count_by
from blotter.operators.joins import resolve_description_id, resolve_jurisdiction_id
from blotter.operators.projections import project_report
from blotter.runtime import materialize, resolve_output_dir, stage_as_parquet
from blotter.schemas import RECORD_FIELDS
from blotter.sources.tables import Source, scan_catalogs, scan_incidents
from blotter.sources.xml_files import scan_xml_files


def _compare_counts(exported: DataFrame, imported: DataFrame, *keys) -> DataFrame:
    """Return `n_exported` and `n_imported` for each combination of `keys` in either input."""
    zero = lit(0)
    exported_rows = exported.select(
        *keys, col("n").alias("n_exported"), zero.alias("n_imported")
    )
    combined = exported_rows.union(imported.select(*keys, zero, "n"))
    return combined.groupBy(combined.columns[: len(keys)]).agg(
        F.sum("n_exported").alias("n_exported"), F.sum("n_imported").alias("n_imported")
    )


def reconcile_export(
    exported: DataFrame,
    descriptions: DataFrame,
    jurisdictions: DataFrame,
    path: str,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Import the documents under `path` and reconcile them with their source `exported_counts`.

    Raises if anything is rejected or if a day's labels differ, e.g. because one contains an invalid XML character.
    IDs may differ: duplicate labels resolve to the lowest ID, and null labels are imported as empty strings.
    Returns `month, crime_description_id, jurisdiction_id, n_exported, n_imported`.
    """
    documents = stage_as_parquet(
        validate_deliveries(
            scan_xml_files(exported.sparkSession, path, parser=document_parser()), year
        )
    )
    if (
        rejection := extract_rejections(documents)
        .select("path", "position", "reason")
        .first()
    ):
        raise RuntimeError(f"the import refuses part of the export: {rejection}")
    records = materialize(count_by(accepted_records(documents), "date", *RECORD_FIELDS))
    labels = [coalesce(field, lit("")).alias(field) for field in RECORD_FIELDS]
    counts_by_label = _compare_counts(
        project_report(exported), records, "date", *labels
    )
    if mismatch := counts_by_label.filter(
        col("n_exported") != col("n_imported")
    ).first():
        raise RuntimeError(f"labels did not survive the round trip: {mismatch}")
    imported = resolve_jurisdiction_id(
        resolve_description_id(records, descriptions), jurisdictions
    )
    return _compare_counts(
        exported,
        imported,
        month("date").alias("month"),
        "crime_description_id",
        "jurisdiction_id",
    )


def xml_round_trip(
    incidents: DataFrame,
    descriptions: DataFrame,
    jurisdictions: DataFrame,
    path: str,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Export `year` to `path` and reconcile it with what an import of those files would store."""
    days = list_days(year)
    exported = materialize(
        exported_counts(incidents, descriptions, jurisdictions, days)
    )
    counts = exported.select(
        "date", "borough", "crime_description_id", "jurisdiction_id", "n"
    )
    export_daily_xml(counts, descriptions, jurisdictions, days, path)
    return reconcile_export(exported, descriptions, jurisdictions, path, year)


def run_xml_round_trip(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export and re-import a year to show which IDs the XML format does not preserve."""
    return xml_round_trip(
        scan_incidents(spark, source),
        *scan_catalogs(spark, source),
        resolve_output_dir(spark, output),
    )
