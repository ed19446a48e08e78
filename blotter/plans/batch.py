"""Batch pipeline: load the store, ingest both feeds, then export the documents and write the reports."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from blotter.arguments import (
    ALL_MONTHS,
    Days,
    Months,
    validate_category,
    validate_days,
    validate_months,
    validate_year,
    list_days,
)
from blotter.domain import DEFAULT_YEAR, GRAND_LARCENY
from blotter.export.daily_xml import export_daily_xml
from blotter.functions.documents import document_parser
from blotter.ingest.entries import append_incidents
from blotter.ingest.load import load_incident_store
from blotter.ingest.xml_import import import_deliveries
from blotter.operators.aggregates import count_by, incident_count
from blotter.reports import standard
from blotter.runtime import materialize, run_concurrently
from blotter.schemas import COUNTED_COLUMNS, DELIVERIES, ENTRIES
from blotter.sources.store import INCIDENTS_TABLE, Store
from blotter.sources.tables import (
    Source,
    require_columns,
    scan_catalogs,
    scan_deliveries,
    scan_entries,
    scan_history,
)
from blotter.sources.xml_files import scan_xml_files

IMPORT = "import_daily_xml"
APPEND = "append_incidents"
EXPORT = "export_daily_xml"

# Output directory for exported documents, relative to the store root.
DOCUMENTS = "documents"


@dataclass(frozen=True)
class Scope:
    """Filters for an export or report, plus an optional directory where the export writes one merged file per day."""

    year: int
    days: list[date]
    months: list[int]
    category: str = GRAND_LARCENY
    join_into: str | None = None


# Maps each report name to a function of the incidents, the offence catalog and the scope.
REPORTS: dict[str, Callable[[DataFrame, DataFrame, Scope], DataFrame]] = {
    "daily_category_counts": lambda df, offences, scope: standard.daily_category_counts(
        df, offences, scope.days
    ),
    "monthly_category_breakdown": lambda df, offences, scope: standard.monthly_category_breakdown(
        df, offences, scope.months, scope.year, scope.category
    ),
    "monthly_borough_share": lambda df, offences, scope: standard.monthly_borough_share(
        df, scope.year
    ),
    "hotspot_report": lambda df, offences, scope: standard.hotspot_report(df, offences),
    "daily_count_summary": lambda df, offences, scope: standard.daily_count_summary(df),
}

JOBS = (IMPORT, APPEND, EXPORT, *REPORTS)


def publish(
    jobs: dict[str, Scope],
    incidents: DataFrame,
    descriptions: DataFrame,
    jurisdictions: DataFrame,
    store: Store,
) -> dict[str, DataFrame]:
    """Run the export and report `jobs` concurrently and return each job's output.

    Each report is written to the store table of the same name; documents go to the store's `documents` directory.
    """
    if len(jobs) > 1:
        # Pre-aggregate so all jobs share one scan; none needs a finer grain than these counts.
        incidents = materialize(count_by(incidents, *COUNTED_COLUMNS))

    def run_job(job: str, scope: Scope) -> DataFrame:
        if job == EXPORT:
            path = f"{store.root}/{DOCUMENTS}"
            return export_daily_xml(
                incidents,
                descriptions,
                jurisdictions,
                scope.days,
                path,
                scope.join_into,
            )
        store.commit(
            store.replacement(job, REPORTS[job](incidents, descriptions, scope))
        )
        return store.read(job)

    return dict(
        zip(
            jobs,
            run_concurrently(
                store.spark, [partial(run_job, *job) for job in jobs.items()]
            ),
        )
    )


def _covered_incident_count(job: str, result: DataFrame, store: Store) -> Column:
    """Aggregate over a job's result: the number of incidents that it accounts for."""
    if job == EXPORT:
        return F.sum("n_incidents")
    if job == "daily_count_summary":
        incidents = scan_history(store.spark, store)
        return incidents.agg(incident_count(incidents)).scalar()
    return F.sum("n") if job in REPORTS else count("*")


def run_all_jobs(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    job: str | None = None,
    run_id: str = "first",
    year: int = DEFAULT_YEAR,
    days: Days | None = None,
    months: Months = ALL_MONTHS,
    category: str = GRAND_LARCENY,
    inbox: str | None = None,
    positional: bool = False,
    join_into: str | None = None,
) -> DataFrame:
    """Run all eight `JOBS`, or only `job`, against the store at `output`.

    A new store is first loaded from `source`. Appends are idempotent per `run_id`, so an interrupted run
    is safe to rerun, and new feeds need a new id. Documents are imported from the `inbox` directory
    if given, otherwise from the source's delivery table. If `join_into` is set, the export also writes
    one plain file per day to that directory. Arguments are validated before anything is written.
    Returns `job, n_rows, n_incidents` for each job.
    """
    if job not in (None, *JOBS):
        raise ValueError(f"unknown job {job!r}; choose from {', '.join(JOBS)}")
    jobs = [job] if job else list(JOBS)
    days = list_days(year) if days is None else validate_days(days, validate_year(year))
    scope = Scope(
        year, days, validate_months(months), validate_category(category), join_into
    )
    store, ingest_jobs = Store(spark, output), {}
    if IMPORT in jobs:
        if not inbox:
            require_columns(spark, source, DELIVERIES)
        parser = document_parser(positional)
        deliveries = (
            scan_xml_files(spark, inbox, parser=parser)
            if inbox
            else scan_deliveries(spark, source)
        )
        ingest_jobs[IMPORT] = lambda: import_deliveries(
            deliveries,
            *scan_catalogs(spark, store),
            store,
            year,
            positional,
            f"{run_id}/{IMPORT}",
        )
    if APPEND in jobs:
        require_columns(spark, source, ENTRIES)
        entries = scan_entries(spark, source)
        ingest_jobs[APPEND] = lambda: append_incidents(
            entries, store, f"{run_id}/{APPEND}"
        ).filter("reason IS NULL")

    if not store.has(INCIDENTS_TABLE):
        load_incident_store(source, store)
    results = dict(
        zip(ingest_jobs, run_concurrently(spark, list(ingest_jobs.values())))
    )
    publish_jobs = {name: scope for name in jobs if name not in ingest_jobs}
    results |= publish(
        publish_jobs, scan_history(spark, store), *scan_catalogs(spark, store), store
    )

    summaries = (
        result.agg(
            lit(name).alias("job"),
            count("*").alias("n_rows"),
            zeroifnull(_covered_incident_count(name, result, store)).alias(
                "n_incidents"
            ),
        )
        for name, result in results.items()
    )
    return reduce(DataFrame.union, summaries)
