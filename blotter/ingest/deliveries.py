"""Incremental delivery imports: resumable bulk loads and upserts.

Both check the ledger, where every import records its processed files. The ledger is committed atomically with the
files' incidents and rejected records, so an interrupted run never loses or duplicates a delivery.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    struct,
    when,
)

from blotter.arguments import validate_positive
from blotter.domain import DEFAULT_YEAR, UNKNOWN_ID
from blotter.ingest.archive import ensure_not_archived
from blotter.ingest.xml_import import (
    LEDGER,
    REJECTED_DOCUMENTS,
    validate_deliveries,
    imported_incidents,
    ledger_rows,
    quarantine_write,
)
from blotter.runtime import broadcast_if_small, stage_as_parquet
from blotter.sources.store import (
    INCIDENTS_TABLE,
    Store,
    TableWrite,
    build_incident_write,
)
from blotter.sources.tables import Source, scan_catalogs, scan_deliveries

# Files superseded by a later version of the same document.
SUPERSEDED = "superseded_deliveries"
# Files whose import has been rolled back.
WITHDRAWN = "withdrawn_deliveries"
FILES_PER_COMMIT = 50_000_000

_DOCUMENT_KEY = ["sender", "file_name"]


def _unprocessed_deliveries(deliveries: DataFrame, store: Store) -> DataFrame:
    if not store.has(LEDGER):
        return deliveries
    return deliveries.join(
        broadcast_if_small(store.read(LEDGER).select("file_id")), "file_id", "left_anti"
    )


def file_id_ranges(deliveries: DataFrame, n_ranges: int) -> list[Column]:
    """Return up to `n_ranges` predicates that split the deliveries into `file_id` ranges of roughly equal size."""
    quantiles = [i / n_ranges for i in range(1, n_ranges)]
    bounds = (
        deliveries.agg(percentile_approx("file_id", quantiles)).first()[0]
        if quantiles
        else None
    )
    if not bounds:
        return [lit(True)]
    file_id, bounds = col("file_id"), sorted(set(bounds))
    inner_ranges = [
        (file_id > low) & (file_id <= high) for low, high in zip(bounds, bounds[1:])
    ]
    return [file_id <= bounds[0], *inner_ranges, file_id > bounds[-1]]


def import_unprocessed_deliveries(
    deliveries: DataFrame,
    descriptions: DataFrame,
    jurisdictions: DataFrame,
    store: Store,
    year: int = DEFAULT_YEAR,
    files_per_commit: int = FILES_PER_COMMIT,
    max_commits: int | None = None,
) -> None:
    """Import the deliveries that are not yet in the ledger, in commits of about `files_per_commit` files.

    `max_commits` ends the run early, for instance to fit a maintenance window. The next run resumes from there.
    """
    validate_positive("files_per_commit", files_per_commit)
    pending = _unprocessed_deliveries(deliveries, store)
    n_commits = math.ceil(pending.count() / files_per_commit)
    if not n_commits and store.has(LEDGER):
        return
    for in_range in file_id_ranges(pending, n_commits)[:max_commits]:
        documents = stage_as_parquet(
            validate_deliveries(pending.filter(in_range), year)
        )
        store.commit(
            build_incident_write(
                imported_incidents(documents, descriptions, jurisdictions)
            ),
            quarantine_write(documents),
            TableWrite(LEDGER, ledger_rows(documents)),
        )


def _latest_versions(ledger: DataFrame) -> DataFrame:
    """Return each document's latest readable version by `received_at`, breaking ties by highest `file_id`."""
    return (
        ledger.filter(col("date").isNotNull())
        .distinct()
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            F.max(struct("received_at", "file_id", "date")).alias("latest"),
            count("*").alias("n_versions"),
        )
        .select(*_DOCUMENT_KEY, "latest.*", "n_versions")
    )


def _withdrawal_writes(store: Store, file_ids: DataFrame) -> list[TableWrite]:
    """Build the write that deletes these files' incidents, or return an empty list if none are stored."""
    ensure_not_archived(file_ids, store)
    has_file_id = col("file_id").isNotNull()
    files = broadcast_if_small(file_ids)
    segments = store.segments_holding(
        INCIDENTS_TABLE,
        lambda df: df.filter(has_file_id).join(files, "file_id", "left_semi"),
    )
    if not segments:
        return []
    stored = store.read(INCIDENTS_TABLE, segments)
    # Incidents from other sources bypass the join to avoid skew: their null ids would all be shuffled to one task.
    retained = (
        stored.filter(has_file_id)
        .join(files, "file_id", "left_anti")
        .unionByName(stored.filter(~has_file_id))
    )
    return [build_incident_write(retained, replaces=segments)]


def upsert_writes(
    documents: DataFrame,
    document_keys: DataFrame,
    descriptions: DataFrame,
    jurisdictions: DataFrame,
    store: Store,
) -> list[TableWrite]:
    """Build the writes that upsert validated documents.

    Only the latest version is kept for each `sender, file_name` in `document_keys`.
    """
    new_versions = ledger_rows(documents)
    # Stage the keys so they join as a plain table, which lets Spark split partitions skewed by many document versions.
    document_keys = stage_as_parquet(document_keys.select(_DOCUMENT_KEY).distinct())
    existing_versions = store.read_or_empty(LEDGER, new_versions).join(
        broadcast_if_small(document_keys), _DOCUMENT_KEY
    )
    if store.has(WITHDRAWN):
        existing_versions = existing_versions.join(
            store.read(WITHDRAWN), "file_id", "left_anti"
        )
    versions = existing_versions.unionByName(new_versions)
    latest_ids = broadcast_if_small(
        stage_as_parquet(_latest_versions(versions).select("file_id"))
    )
    superseded_ids = stage_as_parquet(
        versions.select("file_id").join(latest_ids, "file_id", "left_anti")
    )
    latest_documents = documents.join(latest_ids, "file_id", "left_semi")
    return [
        build_incident_write(
            imported_incidents(latest_documents, descriptions, jurisdictions)
        ),
        *_withdrawal_writes(store, superseded_ids),
        quarantine_write(documents),
        TableWrite(LEDGER, new_versions),
        TableWrite(SUPERSEDED, superseded_ids),
    ]


def import_latest_deliveries(
    deliveries: DataFrame,
    descriptions: DataFrame,
    jurisdictions: DataFrame,
    store: Store,
    year: int = DEFAULT_YEAR,
) -> None:
    """Upsert deliveries so that the store contains the incidents of each document's latest readable version.

    Files with the same sender and name are versions of one document. Batches may arrive out of order
    or more than once. Versions stored by other imports are also considered, unless they were withdrawn.
    Only segments containing superseded incidents are rewritten. Replacing an archived version raises ValueError.
    """
    documents = stage_as_parquet(
        validate_deliveries(_unprocessed_deliveries(deliveries, store), year)
    )
    store.commit(
        *upsert_writes(documents, deliveries, descriptions, jurisdictions, store)
    )


def with_stored_counts(files: DataFrame, store: Store) -> DataFrame:
    """Add per-`file_id` counts of stored incidents (`n_stored`) and of those with an unknown id (`n_unresolved`)."""
    is_unresolved = (col("crime_description_id") == UNKNOWN_ID) | (
        col("jurisdiction_id") == UNKNOWN_ID
    )
    stored_counts = (
        store.read(INCIDENTS_TABLE)
        .groupBy("file_id")
        .agg(
            count("*").alias("n_stored"), count_if(is_unresolved).alias("n_unresolved")
        )
    )
    return files.join(stored_counts, "file_id", "left").fillna(
        0, ["n_stored", "n_unresolved"]
    )


def delivery_status(store: Store) -> DataFrame:
    """Return the status of each processed file: `file_id, status, n_stored, n_unresolved, n_rejected`."""
    status = when(col("date").isNull(), "rejected").otherwise("imported")
    files = with_stored_counts(
        store.read(LEDGER).select("file_id", status.alias("status")).distinct(), store
    )
    rejected_records = store.read(REJECTED_DOCUMENTS).filter(col("position") > 0)
    rejected_counts = rejected_records.groupBy("file_id").agg(
        count("*").alias("n_rejected")
    )
    return files.join(rejected_counts, "file_id", "left").fillna(0, "n_rejected")


def document_status(store: Store) -> DataFrame:
    """Return each document's latest version: `sender, file_name, file_id, date, n_versions, n_stored, n_unresolved`."""
    documents = with_stored_counts(_latest_versions(store.read(LEDGER)), store)
    return documents.select(
        *_DOCUMENT_KEY, "file_id", "date", "n_versions", "n_stored", "n_unresolved"
    )


def run_import_resume_after_stop(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Simulate a restart: stop the import halfway, resume it, then rerun it as a no-op."""
    deliveries = scan_deliveries(spark, source)
    catalogs = scan_catalogs(spark, source)
    store = Store(spark, output)
    first_batch_size = min(FILES_PER_COMMIT, max(1, math.ceil(deliveries.count() / 2)))
    import_unprocessed_deliveries(
        deliveries, *catalogs, store, files_per_commit=first_batch_size, max_commits=1
    )
    import_unprocessed_deliveries(deliveries, *catalogs, store)
    import_unprocessed_deliveries(deliveries, *catalogs, store)
    return delivery_status(store)


def run_import_latest_deliveries(
    spark: SparkSession, source: Source, output: str | None = None, n_batches: int = 2
) -> DataFrame:
    """Upsert all deliveries in `n_batches` batches, in the order they were picked up (by `file_id`)."""
    deliveries = scan_deliveries(spark, source)
    catalogs = scan_catalogs(spark, source)
    store = Store(spark, output)
    for in_batch in file_id_ranges(deliveries, validate_positive("batches", n_batches)):
        import_latest_deliveries(deliveries.filter(in_batch), *catalogs, store)
    return document_status(store)
