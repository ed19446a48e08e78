"""Export incidents as one XML document per day.

An export directory has one subdirectory per document, plus `_index` with each document's size and fingerprint.
The index is written after the documents, so a day whose export was interrupted is treated as changed.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    try_element_at,
    xxhash64,
    zeroifnull,
)

from blotter.arguments import Days, validate_days, validate_positive, list_days
from blotter.domain import DEFAULT_YEAR
from blotter.functions.dates import midnight
from blotter.functions.numbers import widen_count
from blotter.ingest.entries import accepted_entries
from blotter.operators.aggregates import count_by
from blotter.operators.documents import (
    INCIDENTS_PER_PIECE,
    repartition_by_day,
    nest_documents,
    render_documents,
    with_empty_days,
)
from blotter.operators.filters import filter_day, filter_year
from blotter.operators.joins import join_star
from blotter.operators.projections import (
    project_report,
    with_file_name,
    with_parsed_date,
)
from blotter.runtime import cached, materialize, resolve_output_dir
from blotter.schemas import COUNTED_COLUMNS, FACT_COLUMNS, RECORD_FIELDS
from blotter.sources.store import Store, TableWrite, upsert_rows
from blotter.sources.tables import (
    Source,
    scan_catalogs,
    scan_entries,
    scan_history,
    scan_incidents,
)
from blotter.sources.xml_parts import (
    concatenate_parts,
    write_daily_xml,
    list_exported_days,
)

_INDEX = "documents"
SPLIT_DOCUMENTS = "split_documents"


def exported_counts(
    incidents: DataFrame, descriptions: DataFrame, jurisdictions: DataFrame, days: Days
) -> DataFrame:
    """Count the incidents on `days` that match both catalogs, by date, borough and ids."""
    counts = count_by(filter_day(incidents, days), *COUNTED_COLUMNS)
    return join_star(
        repartition_by_day(with_parsed_date(counts)), descriptions, jurisdictions
    )


def _build_report(
    incidents: DataFrame, descriptions: DataFrame, jurisdictions: DataFrame, days: Days
) -> DataFrame:
    return project_report(exported_counts(incidents, descriptions, jurisdictions, days))


def _index_rows(report: DataFrame, days: list[date]) -> DataFrame:
    """Compute each day's incident count and an order-independent fingerprint of its label frequencies."""
    label_hash = xxhash64(*(coalesce(field, lit("")) for field in RECORD_FIELDS))
    return (
        with_empty_days(report, days)
        .groupBy("date")
        .agg(
            F.sum("n").alias("n_incidents"),
            F.sum(widen_count("n") * label_hash).alias("fingerprint"),
        )
    )


def _index_store(spark: SparkSession, path: str) -> Store:
    return Store(spark, f"{path}/_index")


def _publish(
    report: DataFrame, days: list[date], path: str, part_size: int = INCIDENTS_PER_PIECE
) -> None:
    write_daily_xml(nest_documents(report, days, part_size, spread=False), path)
    index = _index_store(report.sparkSession, path)
    updates = _index_rows(filter_day(report, days), days)
    index.commit(
        index.replacement(_INDEX, upsert_rows(index, _INDEX, updates, ["date"]))
    )


def export_daily_xml(
    incidents: DataFrame,
    descriptions: DataFrame,
    jurisdictions: DataFrame,
    days: Days,
    path: str,
    join_into: str | None = None,
    part_size: int = INCIDENTS_PER_PIECE,
) -> DataFrame:
    """Write each of `days` under `path` as a document of its labelled incidents, in borough order.

    A day without incidents gets a header alone. Incidents with an id that its catalog lacks are left
    out. Documents of other days stay as they are. A document lies in parts of `part_size` incidents; with
    `join_into`, it is also put into that folder as one plain file. Returns `date, file_name, n_incidents`.
    """
    days = validate_days(days)
    part_size = validate_positive("part_size", part_size)
    with cached(_build_report(incidents, descriptions, jurisdictions, days)) as report:
        _publish(report, days, path, part_size)
    if join_into:
        concatenate_parts(incidents.sparkSession, path, join_into, days)
    index_rows = filter_day(
        _index_store(incidents.sparkSession, path).read(_INDEX), days
    )
    return with_file_name(index_rows).select("date", "file_name", "n_incidents")


def export_changed_days(
    incidents: DataFrame,
    descriptions: DataFrame,
    jurisdictions: DataFrame,
    days: Days,
    path: str,
) -> DataFrame:
    """Incrementally refresh the export under `path`, rewriting only changed or missing days.

    No XML is read back. Returns `date, n_before, n_incidents, rewritten`.
    """
    spark = incidents.sparkSession
    days = validate_days(days)
    with cached(_build_report(incidents, descriptions, jurisdictions, days)) as report:
        current = _index_rows(report, days)
        published = (
            _index_store(spark, path)
            .read_or_empty(_INDEX, current)
            .join(list_exported_days(spark, path), "date")
        )
        comparison = materialize(
            current.join(
                published.toDF("date", "n_before", "fingerprint_before"), "date", "left"
            ).select(
                "date",
                zeroifnull("n_before").alias("n_before"),
                "n_incidents",
                (~col("fingerprint").eqNullSafe(col("fingerprint_before"))).alias(
                    "rewritten"
                ),
            )
        )
        if changed_days := [
            row.date for row in comparison.filter("rewritten").collect()
        ]:
            _publish(report, changed_days, path)
    return comparison


def export_split_documents(
    incidents: DataFrame,
    descriptions: DataFrame,
    jurisdictions: DataFrame,
    days: Days,
    store: Store,
    limit: int = 100,
) -> DataFrame:
    """Export `days` as numbered, independently importable documents of at most `limit` incidents.

    The documents overwrite those days' rows in the `split_documents` table. Their XML is stored in `content`
    to avoid creating too many small files. Returns `date, piece, n_incidents, first_borough, last_borough`.
    """
    days = validate_days(days)
    chunks = nest_documents(
        _build_report(incidents, descriptions, jurisdictions, days), days, limit
    )
    documents = render_documents(chunks).select(
        "date",
        col("piece").cast("int"),
        "n_incidents",
        try_element_at("runs", lit(1))["borough"].alias("first_borough"),
        try_element_at("runs", lit(-1))["borough"].alias("last_borough"),
        "content",
    )
    writes = [TableWrite(SPLIT_DOCUMENTS, documents)]
    if stale_segments := store.segments_holding(
        SPLIT_DOCUMENTS, lambda df: filter_day(df, days)
    ):
        retained_rows = store.read(SPLIT_DOCUMENTS, stale_segments).filter(
            ~col("date").isin(days)
        )
        writes.append(
            TableWrite(SPLIT_DOCUMENTS, retained_rows, replaces=stale_segments)
        )
    store.commit(*writes)
    return filter_day(store.read(SPLIT_DOCUMENTS), days).drop("content")


def load_incident_snapshots(
    spark: SparkSession, source: Source, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Return two snapshots of the cutoff year's incidents: with entries made before `cutoff`, and with all entries."""
    stored = with_parsed_date(
        filter_year(scan_incidents(spark, source), cutoff.year)
    ).select(*FACT_COLUMNS)
    entries = accepted_entries(scan_entries(spark, source))
    entries_before_cutoff = entries.filter(col("entered_at") < midnight(cutoff))
    return stored.union(entries_before_cutoff.select(*FACT_COLUMNS)), stored.union(
        entries.select(*FACT_COLUMNS)
    )


def run_export_daily_xml(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    year: int = DEFAULT_YEAR,
    join_into: str | None = None,
) -> DataFrame:
    """Export one XML document for each day of a year."""
    incidents = scan_history(spark, source)
    catalogs = scan_catalogs(spark, source)
    return export_daily_xml(
        incidents,
        *catalogs,
        list_days(year),
        resolve_output_dir(spark, output),
        join_into,
    )


def run_export_changed_days(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    published_on: date = date(DEFAULT_YEAR, 12, 1),
) -> DataFrame:
    """Export a year with the manual entries made before `published_on`, then refresh it with the later ones."""
    year = published_on.year
    catalogs = scan_catalogs(spark, source)
    path = resolve_output_dir(spark, output)
    initial_snapshot, latest_snapshot = load_incident_snapshots(
        spark, source, published_on
    )
    export_daily_xml(initial_snapshot, *catalogs, list_days(year), path)
    return export_changed_days(latest_snapshot, *catalogs, list_days(year), path)


def run_export_split_documents(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    year: int = DEFAULT_YEAR,
    limit: int = 100,
) -> DataFrame:
    """Export a year as size-limited XML documents, for receivers that cannot ingest a whole day at once."""
    incidents = scan_history(spark, source)
    catalogs = scan_catalogs(spark, source)
    return export_split_documents(
        incidents, *catalogs, list_days(year), Store(spark, output), limit
    )
