"""Reassemble multipart documents whose parts arrive at different times, and track those that are still incomplete.

`pending_parts` has one metadata row per pending part and is overwritten whenever parts arrive. `held_parts` buffers
their compressed bytes, so a file can be removed from the inbox as soon as its batch is committed; it always has fewer
than twice as many parts as are pending. Both are updated in the commit that stores a completed document, so an
interrupted run never loses or duplicates data. That commit also records the document's edition in
`received_editions`, for the sender's receipt.

The first copies of an edition's parts form one delivery, the second copies another, and so on. The stored result
is therefore independent of arrival order and batch boundaries.
"""

import zlib
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    max_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from blotter.functions.dates import parse_file_name_date
from blotter.ingest.deliveries import with_stored_counts
from blotter.ingest.xml_import import (
    LEDGER,
    validate_deliveries,
    ledger_rows,
    quarantine_write,
)
from blotter.runtime import broadcast_if_small, stage_as_parquet
from blotter.sources.listing import (
    repartition_for_reading,
    listing_size_aggregates,
    read_content_batches,
)
from blotter.sources.store import Store, TableWrite
from blotter.sources.xml_files import delivery_name_columns, hashed_file_id, read_slices
from blotter.sources.xml_parts import (
    with_delivery_status,
    read_part_metadata,
    parts_to_slices,
)
from blotter.sources.xml_slices import as_slices

PENDING_PARTS = "pending_parts"
HELD_PARTS = "held_parts"
RECEIVED_EDITIONS = "received_editions"

_EDITION_KEY = ["document", "edition", "n_parts"]
_STATUS_SCHEMA = "sender STRING, file_name STRING, date DATE, status STRING, n_stored BIGINT, n_unresolved BIGINT"
_RECEIPT_SCHEMA = "sender STRING, file_name STRING, edition STRING, part BIGINT"
_PENDING_SCHEMA = (
    "sender STRING, file_name STRING, edition STRING, n_parts BIGINT, n_arrived BIGINT, first_missing BIGINT, "
    "last_arrival TIMESTAMP"
)


def _group_into_deliveries(parts: DataFrame) -> DataFrame:
    copy_number = row_number().over(
        Window.partitionBy(*_EDITION_KEY, "part").orderBy("modified", "path")
    )
    return with_delivery_status(
        parts.withColumn("copy", copy_number), [*_EDITION_KEY, "copy"]
    ).drop("copy")


def _compress_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for files, contents in read_content_batches(batches):
        yield files.select(["path"]).append_column(
            "held", pa.array([zlib.compress(part, 1) for part in contents])
        )


def _segment_usage(store: Store, parts: DataFrame, is_pending: Column) -> list[Row]:
    """Count the total (`n_held`), pending (`n_waiting`) and released (`n_leaving`) parts per `held_parts` segment."""
    if not store.segments(HELD_PARTS):
        return []
    part_states = broadcast_if_small(parts.select("path", is_pending.alias("waits")))
    counts = {
        "n_held": F.count("*"),
        "n_waiting": count_if("waits"),
        "n_leaving": count_if(~col("waits")),
    }
    by_segment = (
        store.read_segmented(HELD_PARTS)
        .join(part_states, "path", "left")
        .groupBy("segment")
    )
    return by_segment.agg(
        *(count.alias(name) for name, count in counts.items())
    ).collect()


def _held_parts_write(
    store: Store, usage: list[Row], pending: DataFrame, payloads: DataFrame
) -> TableWrite:
    """Build the write that buffers `payloads` and replaces segments in which at most half the parts are `pending`.

    Pending parts in those segments are copied to the new one. This rewrites no more parts than it frees, and stops
    a document that never completes from pinning the bytes of all the documents that arrived with it.
    """
    retained_segments = {row.segment for row in usage if 2 * row.n_waiting > row.n_held}
    if sparse_segments := [
        row.segment
        for row in usage
        if row.n_waiting and row.segment not in retained_segments
    ]:
        pending_paths = broadcast_if_small(pending.select("path"))
        payloads = payloads.union(
            store.read(HELD_PARTS, sparse_segments).join(
                pending_paths, "path", "left_semi"
            )
        )
    return TableWrite(
        HELD_PARTS,
        payloads,
        replaces=set(store.segments(HELD_PARTS)) - retained_segments,
    )


def receive_parts(files: DataFrame, store: Store) -> tuple[DataFrame, list[TableWrite]]:
    """Combine newly listed parts with the pending parts in `store`.

    Returns the slices of the deliveries that are ready to import, and the writes that buffer all other parts; commit
    them together with the import of those slices. A corrupt part is emitted on its own so that the import rejects it
    under its document's name, while the document stays pending until a valid copy arrives.
    """
    incoming = read_part_metadata(files)
    pending_segments = store.segments(PENDING_PARTS)
    is_standalone = (col("n_parts") == 1) | ~col("sound")
    existing = (
        store.read(PENDING_PARTS, pending_segments)
        if pending_segments
        else incoming.limit(0)
    )
    combined = existing.withColumn("new", lit(False)).unionByName(
        incoming.filter(~is_standalone).withColumn("new", lit(True))
    )
    parts = stage_as_parquet(_group_into_deliveries(combined))
    completed = parts.filter("delivery.complete")
    pending = parts.filter("NOT delivery.complete")

    slices = as_slices(incoming.filter(is_standalone), document=col("document")).union(
        parts_to_slices(completed.filter("new"))
    )
    usage = _segment_usage(store, parts, ~col("delivery.complete"))
    if segments_to_read := [row.segment for row in usage if row.n_leaving]:
        buffered = store.read(HELD_PARTS, segments_to_read).join(
            broadcast_if_small(completed.filter("NOT new")), "path"
        )
        slices = slices.union(parts_to_slices(buffered, held=col("held")))

    size_stats = (
        parts.select("length")
        .union(incoming.filter(is_standalone).select("length"))
        .agg(*listing_size_aggregates())
        .first()
    )
    files_to_buffer = repartition_for_reading(
        pending.filter("new").select("path", "length"), *size_stats
    )
    payloads = files_to_buffer.mapInArrow(_compress_parts, "path STRING, held BINARY")
    standalone_editions = incoming.filter(is_standalone).select(
        "edition", col("path").alias("version"), "modified"
    )
    multipart_editions = completed.filter("part = 1").select(
        "edition", "delivery.version", "delivery.modified"
    )
    writes = [
        TableWrite(
            RECEIVED_EDITIONS,
            standalone_editions.union(multipart_editions)
            .select(hashed_file_id(), "edition")
            .hint("rebalance"),
        ),
        TableWrite(
            PENDING_PARTS,
            pending.select(incoming.columns).hint("rebalance"),
            replaces=pending_segments,
        ),
        _held_parts_write(store, usage, pending, payloads),
    ]
    return repartition_for_reading(slices, *size_stats), writes


def pending_documents(store: Store) -> DataFrame:
    """Return incomplete documents: `sender, file_name, edition, n_parts, n_arrived, first_missing, last_arrival`."""
    if not store.has(PENDING_PARTS):
        return store.spark.createDataFrame([], _PENDING_SCHEMA)
    parts = _group_into_deliveries(store.read(PENDING_PARTS)).withColumn(
        "version", col("delivery.version")
    )
    # The first missing part is either part 1 or the successor of a received part.
    candidates = parts.select(
        "version", explode(array(lit(1), col("part") + 1)).alias("part")
    ).distinct()
    first_missing = (
        candidates.join(parts, ["version", "part"], "left_anti")
        .groupBy("version")
        .agg(F.min("part").alias("part"))
    )
    return (
        parts.groupBy("version", *_EDITION_KEY)
        .agg(F.count("*").alias("n_arrived"), F.max("modified").alias("last_arrival"))
        .join(first_missing.withColumnRenamed("part", "first_missing"), "version")
        .select(
            *delivery_name_columns(),
            "edition",
            "n_parts",
            "n_arrived",
            "first_missing",
            "last_arrival",
        )
    )


def receipt(store: Store) -> DataFrame:
    """Return the editions and parts that senders do not need to resend: `sender, file_name, edition, part`.

    There is one row per pending part, and one with a null `part` for each document's latest stored edition.
    Rejected files are excluded. Withdrawn deliveries are included, so that they are not resent in the next shipment.
    """
    if not store.has(RECEIVED_EDITIONS):
        return store.spark.createDataFrame([], _RECEIPT_SCHEMA)
    stored = (
        store.read(LEDGER)
        .filter("date IS NOT NULL")
        .join(store.read(RECEIVED_EDITIONS), "file_id")
    )
    latest_edition = max_by("edition", struct("received_at", "file_id")).alias(
        "edition"
    )
    pending = (
        store.read(PENDING_PARTS)
        .select(*delivery_name_columns(), "edition", "part")
        .distinct()
    )
    return pending.unionByName(
        stored.groupBy("sender", "file_name").agg(latest_edition),
        allowMissingColumns=True,
    )


def abandon_pending(store: Store, quiet_since: datetime) -> None:
    """Expire pending documents that have received no parts since `quiet_since`, and reject them as 'incomplete'.

    Run this while the stream is stopped. An expired document must be resent in full.
    """
    if not (pending_segments := store.segments(PENDING_PARTS)):
        return
    parts = stage_as_parquet(
        _group_into_deliveries(store.read(PENDING_PARTS, pending_segments))
    )
    is_stale = col("delivery.modified") < quiet_since
    if parts.filter(is_stale).isEmpty():
        return
    rejected = validate_deliveries(
        read_slices(parts_to_slices(parts.filter(is_stale)))
    ).withColumn("reason", lit("incomplete"))
    pending = parts.filter(~is_stale).drop("delivery")
    store.commit(
        quarantine_write(rejected),
        TableWrite(LEDGER, ledger_rows(rejected)),
        TableWrite(PENDING_PARTS, pending.hint("rebalance"), replaces=pending_segments),
        _held_parts_write(
            store,
            _segment_usage(store, parts, ~is_stale),
            pending,
            store.read(HELD_PARTS, []),
        ),
    )


def reception_status(store: Store) -> DataFrame:
    """Return one row per sender and file name: `sender, file_name, date, status, n_stored, n_unresolved`.

    `date` is parsed from the file name. `status` is 'imported' once a delivery with that name has been stored,
    otherwise 'pending' if it has pending parts, otherwise 'rejected'. `n_unresolved` counts the stored incidents
    with an unknown id.
    """
    if not store.has(LEDGER):
        return store.spark.createDataFrame([], _STATUS_SCHEMA)
    status = (
        when(col("date").isNull(), "rejected").otherwise("imported").alias("status")
    )
    files = with_stored_counts(
        store.read(LEDGER).select("file_id", "sender", "file_name", status).distinct(),
        store,
    )
    if store.has(PENDING_PARTS):
        pending = store.read(PENDING_PARTS).select(
            *delivery_name_columns(), lit("pending").alias("status")
        )
        files = files.unionByName(pending, allowMissingColumns=True)
    overall_status = coalesce(
        *(
            when(bool_or(col("status") == name), name)
            for name in ("imported", "pending")
        )
    )
    return files.groupBy("sender", "file_name").agg(
        parse_file_name_date(col("file_name")).alias("date"),
        coalesce(overall_status, lit("rejected")).alias("status"),
        *(zeroifnull(F.sum(name)).alias(name) for name in ("n_stored", "n_unresolved")),
    )
