"""Retention pipeline: archive old incidents, ingest late-arriving entries, archive again and write the reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from blotter.arguments import ALL_MONTHS, validate_day, list_days
from blotter.domain import DEFAULT_YEAR
from blotter.ingest.archive import archive_old_incidents, retention_summary
from blotter.ingest.entries import append_incidents
from blotter.ingest.load import load_incident_store
from blotter.plans.batch import REPORTS, Scope, publish
from blotter.sources.store import INCIDENTS_TABLE, Store
from blotter.sources.tables import Source, scan_catalogs, scan_entries, scan_history


def run_archive_old_incidents(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    keep_from: date | str = date(DEFAULT_YEAR, 3, 15),
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Roll up incidents before `keep_from`, including late-arriving entries, into counts and write the five reports.

    A new store is first loaded from `source`, and an interrupted run is safe to rerun. The reports cover both
    archived and live incidents. Returns `month_start, borough, n_live, n_groups, n_archived`.
    """
    store = Store(spark, output)
    keep_from = validate_day(keep_from)
    scope = Scope(year, list_days(year), list(ALL_MONTHS))
    if not store.has(INCIDENTS_TABLE):
        load_incident_store(source, store)
    archive_old_incidents(store, keep_from)
    append_incidents(scan_entries(spark, source), store, batch="entries")
    archive_old_incidents(store, keep_from)
    publish(
        dict.fromkeys(REPORTS, scope),
        scan_history(spark, store),
        *scan_catalogs(spark, store),
        store
    )
    return retention_summary(store)
