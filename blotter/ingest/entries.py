"""Validate manually entered incidents, store the valid ones and quarantine the rest."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, shiftright, struct, when, zeroifnull

from blotter.domain import TYPED_COORDINATES
from blotter.operators.projections import (
    cast_entries,
    decode_borough,
    with_default_coordinates,
)
from blotter.runtime import broadcast_if_small
from blotter.schemas import FACT_COLUMNS
from blotter.sources.layout import deal_by_month
from blotter.sources.store import (
    INCIDENTS_TABLE,
    SEEN_ENTRIES_TABLE,
    Batch,
    Store,
    TableWrite,
    build_incident_write,
)
from blotter.sources.tables import Source, scan_entries

REJECTED_ENTRIES = "rejected_entries"

# Bit range of `entry_id` used to partition seen ids: ranges of 16 million ids, in at most 65,536 partitions.
ID_RANGE_BITS = (24, 40)


def validate_entries(entries: DataFrame) -> DataFrame:
    """Cast entries to the incident schema, adding a rejection `reason` and the `raw` row for invalid ones.

    The reason names the first invalid field: 'date', 'borough' or 'id'. Ids are not checked against the catalogs.
    """
    parsed = decode_borough(
        cast_entries(entries.withColumn("raw", struct(*entries.columns)))
    )
    reason = (
        when(col("date").isNull(), "date")
        .when(col("borough").isNull(), "borough")
        .when(
            col("crime_description_id").isNull() | col("jurisdiction_id").isNull(), "id"
        )
    )
    return (
        with_default_coordinates(parsed, *TYPED_COORDINATES)
        .withColumn("reason", reason)
        .withColumn("raw", when(col("reason").isNotNull(), col("raw")))
    )


def accepted_entries(entries: DataFrame) -> DataFrame:
    """Return the valid entries as incidents, with their `entry_id` and `entered_at`."""
    return (
        validate_entries(entries)
        .filter(col("reason").isNull())
        .drop("reason", "raw", "borough_code")
    )


def entry_writes(validated: DataFrame, batch: Batch) -> list[TableWrite]:
    """Build the writes that store valid entries as incidents and quarantine rejected ones with their raw values."""
    is_rejected = col("reason").isNotNull()
    batch_name = lit(batch.name).alias("batch")
    return [
        build_incident_write(
            validated.filter(~is_rejected).select("*", batch_name), deal=deal_by_month
        ),
        TableWrite(
            REJECTED_ENTRIES,
            validated.filter(is_rejected)
            .select("raw.*", "reason", batch_name)
            .hint("rebalance"),
        ),
    ]


def _id_range() -> Column:
    low_bit, high_bit = ID_RANGE_BITS
    return (
        pmod(shiftright(zeroifnull("entry_id"), low_bit), lit(1 << high_bit - low_bit))
        .cast("int")
        .alias("id_range")
    )


def seen_ids_write(entries: DataFrame) -> TableWrite:
    """Build the write that appends these entries' ids to the narrow seen-ids table used for deduplication."""
    return TableWrite(
        SEEN_ENTRIES_TABLE,
        entries.select("entry_id", _id_range()).hint("rebalance", "id_range"),
    )


def init_seen_ids(store: Store) -> None:
    """Backfill the seen-ids table from the entries already stored, if the table does not exist yet."""
    if store.has(REJECTED_ENTRIES) and not store.has(SEEN_ENTRIES_TABLE):
        stored_ids = (
            store.read(INCIDENTS_TABLE)
            .select("entry_id")
            .union(store.read(REJECTED_ENTRIES).select("entry_id"))
        )
        store.commit(seen_ids_write(stored_ids.filter(col("entry_id").isNotNull())))


def filter_unseen_entries(entries: DataFrame, store: Store) -> DataFrame:
    """Return the entries whose ids are not in the seen-ids table, reading only the matching `id_range` partitions."""
    partitions = {
        f"id_range={row.id_range}"
        for row in entries.select(_id_range()).distinct().collect()
    }
    segments = [
        segment
        for segment in store.segments(SEEN_ENTRIES_TABLE)
        if segment.split("/")[-1] in partitions
    ]
    if not segments:
        return entries
    entry_ids = broadcast_if_small(entries.select("entry_id"))
    seen_ids = store.read(SEEN_ENTRIES_TABLE, segments).join(
        entry_ids, "entry_id", "left_semi"
    )
    return entries.join(seen_ids, "entry_id", "left_anti")


def append_incidents(
    entries: DataFrame, store: Store, batch: str | None = None
) -> DataFrame:
    """Append the valid entries to the store and quarantine the rest in `rejected_entries`.

    Entries are not deduplicated, but a named `batch` is stored only once. `entries` is read for each
    of the two tables, so stage a source that may change between reads. Returns one row per entry, as
    stored: `entry_id`, then the six incident columns or a `reason`.
    """
    named_batch = Batch(batch) if batch else None
    effective_batch = named_batch or Batch(f"entries-{uuid.uuid4().hex}")
    if not store.has_applied(named_batch):
        seen_writes = [seen_ids_write(entries)] if store.has(SEEN_ENTRIES_TABLE) else []
        store.commit(
            *entry_writes(validate_entries(entries), effective_batch),
            *seen_writes,
            batch=named_batch,
        )
    in_batch = col("batch") == effective_batch.name
    stored = (
        store.read(INCIDENTS_TABLE).filter(in_batch).select("entry_id", *FACT_COLUMNS)
    )
    rejected = (
        store.read(REJECTED_ENTRIES).filter(in_batch).select("entry_id", "reason")
    )
    return stored.unionByName(rejected, allowMissingColumns=True)


def run_append_incidents(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Store the valid manual entries and report the rejection reason for each invalid one."""
    return append_incidents(scan_entries(spark, source), Store(spark, output))
