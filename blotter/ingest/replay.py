"""Reprocess quarantined records and entries that can be repaired unambiguously."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, struct, trim, upper, when

from blotter.audits.repairs import repair_date
from blotter.domain import BOROUGHS
from blotter.ingest.deliveries import SUPERSEDED, WITHDRAWN
from blotter.ingest.entries import REJECTED_ENTRIES, append_incidents, validate_entries
from blotter.ingest.xml_import import (
    REJECTED_DOCUMENTS,
    import_deliveries,
    records_as_incidents,
)
from blotter.runtime import broadcast_if_small, run_concurrently, stage_as_parquet
from blotter.schemas import FACT_COLUMNS
from blotter.sources.store import Store, TableWrite, build_incident_write
from blotter.sources.tables import Source, scan_catalogs, scan_deliveries, scan_entries


def repair_borough_code(text: Column) -> Column:
    """Map a borough name to its code, ignoring case. Any other `text` is returned trimmed."""
    code = array_position(lit(list(BOROUGHS)), upper(trim(text)))
    return when(code > 0, code.cast("string")).otherwise(trim(text))


def _retry_entries(items: DataFrame) -> DataFrame:
    """Repair and revalidate quarantined entries. Returns the original `item`, a `recovered` flag and the incident."""
    repairs = {
        "date": repair_date(col("date")),
        "borough_code": repair_borough_code(col("borough_code")),
    }
    validated = validate_entries(
        items.withColumn("item", struct("*")).withColumns(repairs)
    )
    return validated.select(
        "item", col("reason").isNull().alias("recovered"), "entry_id", *FACT_COLUMNS
    )


def _retry_records(
    items: DataFrame, descriptions: DataFrame, jurisdictions: DataFrame, store: Store
) -> DataFrame:
    """Like `_retry_entries`, for files and records. Records of superseded or withdrawn deliveries stay quarantined."""
    excluded_id_dfs = (
        store.read_or_empty(table, items).select("file_id")
        for table in (SUPERSEDED, WITHDRAWN)
    )
    excluded_files = (
        DataFrame.union(*excluded_id_dfs).distinct().withColumn("replaced", lit(True))
    )
    flagged = items.withColumn("item", struct("*")).join(
        broadcast_if_small(excluded_files), "file_id", "left"
    )
    is_recovered = (col("untagged").isNotNull() & col("replaced").isNull()).alias(
        "recovered"
    )
    records = flagged.select(
        "item", is_recovered, "file_id", "position", "date", "untagged.*"
    )
    return records_as_incidents(
        records, descriptions, jurisdictions, "item", "recovered"
    )


def _outcomes(
    retried: DataFrame, feed: str, source_id_column: str, position: Column
) -> DataFrame:
    is_recovered = col("recovered")
    return retried.select(
        lit(feed).alias("feed"),
        col(source_id_column).alias("source_id"),
        position.alias("position"),
        *(when(is_recovered, col(name)).alias(name) for name in FACT_COLUMNS),
        when(~is_recovered, col("item.reason")).alias("reason"),
    )


def replay_quarantine(
    store: Store, descriptions: DataFrame, jurisdictions: DataFrame
) -> DataFrame:
    """Retry every item in the store's quarantine tables and move the recovered ones to the incident table.

    Entries are retried after normalizing known date formats and mapping borough names to codes. Records with four
    or more fields and no known tags are parsed by position. Files rejected as a whole stay rejected. The incident
    and quarantine tables are updated in one commit, so no item is appended twice. Returns one row per item:
    `feed, source_id, position`, then the six incident columns or the original `reason`.
    """
    retry_records = partial(
        _retry_records,
        descriptions=descriptions,
        jurisdictions=jurisdictions,
        store=store,
    )
    quarantines = {
        REJECTED_DOCUMENTS: (retry_records, "file", "file_id", col("position")),
        REJECTED_ENTRIES: (_retry_entries, "entry", "entry_id", lit(0)),
    }
    writes, outcomes = [], []
    for table in filter(store.has, quarantines):
        (retry, *outcome_args), segments = quarantines[table], store.segments(table)
        retried = stage_as_parquet(retry(store.read(table, segments)))
        outcomes.append(_outcomes(retried, *outcome_args))
        if not retried.filter("recovered").isEmpty():
            writes.append(build_incident_write(retried.filter("recovered")))
            writes.append(
                TableWrite(
                    table,
                    retried.filter("NOT recovered").select("item.*"),
                    replaces=segments,
                )
            )
    if not outcomes:
        raise LookupError(f"the store at {store.root} has no quarantine")
    store.commit(*writes)
    return reduce(DataFrame.union, outcomes)


def run_replay_quarantine(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load deliveries and entries, then recover the rejected rows that can be repaired safely."""
    store = Store(spark, output)
    catalogs = scan_catalogs(spark, source)
    load_tasks = [
        lambda: import_deliveries(
            scan_deliveries(spark, source), *catalogs, store, batch="deliveries"
        ),
        lambda: append_incidents(scan_entries(spark, source), store, batch="entries"),
    ]
    run_concurrently(spark, load_tasks)
    return replay_quarantine(store, *catalogs)
