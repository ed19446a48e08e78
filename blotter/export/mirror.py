"""Replicate incidents to a second store using only the XML export."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from blotter.arguments import list_days
from blotter.domain import DEFAULT_YEAR
from blotter.export.daily_xml import (
    export_changed_days,
    export_daily_xml,
    load_incident_snapshots,
)
from blotter.functions.dates import parse_file_name_date, format_file_name
from blotter.functions.documents import document_parser
from blotter.ingest.deliveries import document_status, import_latest_deliveries
from blotter.runtime import resolve_output_dir
from blotter.sources.store import Store
from blotter.sources.tables import Source, scan_catalogs
from blotter.sources.xml_files import scan_xml_files
from blotter.sources.xml_parts import FOLDER_PREFIX


def reimport_exported_days(
    path: str,
    descriptions: DataFrame,
    jurisdictions: DataFrame,
    receiver: Store,
    year: int = DEFAULT_YEAR,
    file_names: list[str] | None = None,
) -> DataFrame:
    """Merge the export under `path` into `receiver`. If `file_names` is given, only those documents are read.

    Re-exported documents replace their earlier incidents, already imported ones are skipped, and incomplete ones
    are rejected entirely. Returns the status of every document in the receiver:
    `file_name, name_date, date, n_versions, n_stored, n_unresolved`.
    """
    paths = (
        path
        if file_names is None
        else [f"{path}/{FOLDER_PREFIX}{name}" for name in file_names]
    )
    deliveries = scan_xml_files(receiver.spark, paths, parser=document_parser())
    import_latest_deliveries(deliveries, descriptions, jurisdictions, receiver, year)
    name_date = parse_file_name_date(col("file_name")).alias("name_date")
    return document_status(receiver).select(
        "file_name", name_date, "date", "n_versions", "n_stored", "n_unresolved"
    )


def run_reimport_exported_days(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    published_on: date = date(DEFAULT_YEAR, 12, 1),
) -> DataFrame:
    """Replicate a year to a second store via XML, then resync the days changed by late-arriving entries."""
    year = published_on.year
    catalogs = scan_catalogs(spark, source)
    output = resolve_output_dir(spark, output)
    path = f"{output}/documents"
    receiver = Store(spark, f"{output}/receiver")
    published_snapshot, current_snapshot = load_incident_snapshots(
        spark, source, published_on
    )
    export_daily_xml(published_snapshot, *catalogs, list_days(year), path)
    initial_status = reimport_exported_days(path, *catalogs, receiver, year)
    rewritten = (
        export_changed_days(current_snapshot, *catalogs, list_days(year), path)
        .filter("rewritten")
        .select(format_file_name("date"))
    )
    final_status = reimport_exported_days(
        path, *catalogs, receiver, year, [name for (name,) in rewritten.collect()]
    )
    initial_counts = initial_status.select(
        "file_name", col("n_stored").alias("n_first")
    )
    return final_status.join(initial_counts, "file_name").select(
        *final_status.columns[:4], "n_first", *final_status.columns[4:]
    )
