"""Streaming ingestion of the delivery and entry feeds into the incident table."""

from collections.abc import Callable
from os import PathLike

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from blotter.arguments import validate_positive, validate_year
from blotter.domain import DEFAULT_YEAR
from blotter.functions.documents import document_parser
from blotter.ingest.deliveries import upsert_writes
from blotter.ingest.entries import (
    validate_entries,
    entry_writes,
    seen_ids_write,
    init_seen_ids,
    filter_unseen_entries,
)
from blotter.ingest.pending import receive_parts
from blotter.ingest.xml_import import (
    REJECTED_DOCUMENTS,
    validate_deliveries,
    import_writes,
)
from blotter.runtime import cached, materialize, stage_as_parquet
from blotter.schemas import DELIVERIES, ENTRIES, FACT_COLUMNS
from blotter.sources.listing import list_files, watch_files
from blotter.sources.store import INCIDENTS_TABLE, Batch, Store, TableWrite
from blotter.sources.tables import FolderSource, scan_catalogs
from blotter.sources.xml_files import hashed_file_id, read_slices, plan_slices
from blotter.sources.xml_parts import document_folder
from blotter.streaming.sink import write_to_store

FILES_PER_BATCH = 100_000


def stream_import_daily_xml(
    deliveries: DataFrame,
    descriptions: DataFrame,
    jurisdictions: DataFrame,
    store: Store,
    year: int = DEFAULT_YEAR,
    interval: str | None = None,
) -> StreamingQuery:
    """Import deliveries as they arrive, using the batch import's rules. An invalid file does not fail the query.

    `deliveries` is a stream of the delivery table. For a directory of files, use `stream_import_inbox`.
    """
    validate_year(year)

    def commit_batch(batch_df: DataFrame, batch: Batch) -> None:
        # Cache on disk, or a large batch would use up the memory that the write tasks need for sorting.
        with cached(
            validate_deliveries(batch_df, year), StorageLevel.DISK_ONLY
        ) as documents:
            store.commit(
                *import_writes(documents, descriptions, jurisdictions, batch),
                batch=batch,
            )

    return write_to_store(
        deliveries, store, "delivery_stream", commit_batch, interval=interval
    )


def _list_new_empty_files(inbox: str, store: Store) -> DataFrame:
    """List zero-byte files not yet rejected. The stream emits no rows for them, so they are listed on the executors."""
    empty_files = list_files(store.spark, [inbox]).filter("length = 0")
    if not store.has(REJECTED_DOCUMENTS) or empty_files.isEmpty():
        return empty_files
    rejected_ids = (
        store.read(REJECTED_DOCUMENTS).filter("position = 0").select("file_id")
    )
    return (
        empty_files.select("*", hashed_file_id("path"))
        .join(rejected_ids, "file_id", "left_anti")
        .drop("file_id")
    )


def _watch_inbox(
    inbox: str,
    store: Store,
    year: int,
    interval: str | None,
    files_per_batch: int,
    stream_name: str,
    build_writes: Callable[[DataFrame, Batch], list[TableWrite]],
) -> StreamingQuery:
    """Start a query that validates the documents each micro-batch completes and commits them using `build_writes`."""
    validate_year(year)
    file_stream = watch_files(
        store.spark, inbox, validate_positive("files_per_batch", files_per_batch)
    )

    def commit_batch(batch_df: DataFrame, batch: Batch) -> None:
        if store.has_applied(batch):
            return
        files = materialize(_list_new_empty_files(inbox, store).union(batch_df))
        is_part = document_folder().isNotNull()
        slices = plan_slices(files.filter(~is_part))
        pending_part_writes = []
        if not files.filter(is_part).isEmpty():
            completed_slices, pending_part_writes = receive_parts(files, store)
            slices = slices.union(completed_slices)
        documents = stage_as_parquet(
            validate_deliveries(read_slices(slices, parser=document_parser()), year)
        )
        store.commit(*build_writes(documents, batch), *pending_part_writes, batch=batch)

    return write_to_store(
        file_stream, store, stream_name, commit_batch, interval=interval
    )


def stream_import_inbox(
    inbox: str | PathLike,
    descriptions: DataFrame,
    jurisdictions: DataFrame,
    store: Store,
    year: int = DEFAULT_YEAR,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Import each document moved into the `inbox` directory exactly once, quarantining invalid and empty files.

    A single file of any size is imported on arrival. A multipart export is stored under its exported name only once
    its last part arrives; until then its parts remain pending in the store, across micro-batches and
    restarts. `ingest.pending` reports which parts have been received and which are missing.
    """

    def build_writes(documents: DataFrame, batch: Batch) -> list[TableWrite]:
        return import_writes(documents, descriptions, jurisdictions, batch)

    return _watch_inbox(
        str(inbox),
        store,
        year,
        interval,
        files_per_batch,
        "delivery_stream",
        build_writes,
    )


def stream_receive_exported_days(
    inbox: str | PathLike,
    descriptions: DataFrame,
    jurisdictions: DataFrame,
    store: Store,
    year: int = DEFAULT_YEAR,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Import like `stream_import_inbox`, but upsert so that a re-exported day is stored only once.

    A newer version replaces the previous one only in the commit that completes it.
    """

    def build_writes(documents: DataFrame, batch: Batch) -> list[TableWrite]:
        return upsert_writes(documents, documents, descriptions, jurisdictions, store)

    return _watch_inbox(
        str(inbox),
        store,
        year,
        interval,
        files_per_batch,
        "export_stream",
        build_writes,
    )


def stream_append_entries(
    entries: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Store or reject each submission exactly once, no matter how late it is redelivered.

    The store tracks seen ids by range, so there is no growing streaming state and a micro-batch reads only
    the ranges it touches. Duplicates within a micro-batch are combined before the shuffle, so a heavily
    duplicated submission does not cause skew.
    """

    def commit_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df.distinct()) as submissions, cached(
            validate_entries(filter_unseen_entries(submissions, store))
        ) as new_entries:
            store.commit(
                *entry_writes(new_entries, batch),
                seen_ids_write(new_entries),
                batch=batch,
            )

    init_seen_ids(store)
    return write_to_store(
        entries, store, "entry_stream", commit_batch, interval=interval
    )


def run_stream_import_daily_xml(
    spark: SparkSession, input_dir: str, output: str | None = None
) -> DataFrame:
    """Import the deliveries that have arrived since the last run, and return all imported rows."""
    store = Store(spark, output)
    deliveries = FolderSource(input_dir).stream(spark, DELIVERIES)
    stream_import_daily_xml(
        deliveries, *scan_catalogs(spark, input_dir), store
    ).awaitTermination()
    return (
        store.read(INCIDENTS_TABLE)
        .filter(col("file_id").isNotNull())
        .select("file_id", "position", *FACT_COLUMNS)
    )


def run_stream_append_entries(
    spark: SparkSession, input_dir: str, output: str | None = None
) -> DataFrame:
    """Store the submissions that have arrived since the last run, and return all manually entered rows."""
    store = Store(spark, output)
    stream_append_entries(
        FolderSource(input_dir).stream(spark, ENTRIES), store
    ).awaitTermination()
    return (
        store.read(INCIDENTS_TABLE)
        .filter(col("entry_id").isNotNull())
        .select("entry_id", *FACT_COLUMNS)
    )
