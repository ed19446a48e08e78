"""Daily XML ingestion: validate documents, resolve labels to ids and write one row per record."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    posexplode_outer,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from blotter.domain import DEFAULT_YEAR, IMPORTED_COORDINATES, UNKNOWN_ID
from blotter.functions.documents import document_parser
from blotter.operators.documents import (
    flatten_documents,
    parse_documents,
    record_offset,
)
from blotter.operators.joins import resolve_description_id, resolve_jurisdiction_id
from blotter.operators.projections import with_default_coordinates, with_incident_date
from blotter.runtime import broadcast_if_small, stage_as_parquet
from blotter.schemas import FACT_COLUMNS, RECORD_FIELDS
from blotter.sources.store import (
    INCIDENTS_TABLE,
    Batch,
    Store,
    TableWrite,
    build_incident_write,
)
from blotter.sources.tables import Source, scan_deliveries
from blotter.sources.xml_files import Paths, scan_xml_files

REJECTED_DOCUMENTS = "rejected_documents"
# Audit table with one row for each time a delivery was imported or rejected.
LEDGER = "deliveries"

# Source metadata copied to each rejection; null when the delivery does not provide it.
_ORIGIN_COLUMNS = ("sender", "file_name", "path")
_LEDGER_COLUMNS = {
    "sender": "STRING",
    "file_name": "STRING",
    "received_at": "TIMESTAMP_NTZ",
    "encoding": "STRING",
}


def validate_deliveries(
    deliveries: DataFrame, year: int = DEFAULT_YEAR, positional: bool = False
) -> DataFrame:
    """Parse each delivery and add either its header `date` or a file-level rejection `reason`.

    The reason is 'malformed', 'no_header' or 'bad_date'. Only rejected files keep their `content`. If a rejected
    file was read in slices, only its first slice is kept.
    """
    documents = with_incident_date(parse_documents(deliveries, positional), year)
    documents = documents.filter(
        (record_offset(documents) == 0) | col("date").isNotNull()
    )
    reason = (
        when(~col("well_formed"), "malformed")
        .when(col("n_before_header").isNull(), "no_header")
        .when(col("date").isNull(), "bad_date")
    )
    return documents.withColumns(
        {
            "reason": reason,
            "content": when(col("date").isNull(), col("content")),
            # In positional mode, records that precede the header have no date.
            "first_dated": (
                record_offset(documents) + col("n_before_header") + 1
                if positional
                else lit(1)
            ),
        }
    ).drop("well_formed", "n_before_header", "jour", "mois")


def readable(documents: DataFrame) -> DataFrame:
    """Return the documents that passed file-level validation."""
    return documents.filter(col("date").isNotNull()).drop("content", "reason")


def missing_field(record: Column) -> Column:
    """Return the name of a record's first missing field, or null if the record is complete."""
    return coalesce(*(when(record[field].isNull(), field) for field in RECORD_FIELDS))


def _record_rejection_reason(position: Column, record: Column) -> Column:
    is_before_header = position < col("first_dated")
    return when(is_before_header, "before_header").when(
        missing_field(record).isNotNull(), "missing_field"
    )


def accepted_records(documents: DataFrame) -> DataFrame:
    """Return the valid records of validated documents, with their `position` and four labels."""
    records = flatten_documents(readable(documents))
    return records.filter(
        _record_rejection_reason(col("position"), struct(*RECORD_FIELDS)).isNull()
    ).drop("first_dated")


def extract_rejections(documents: DataFrame) -> DataFrame:
    """Return the rejections in validated documents, each with the file's `content` or the rejected `record`.

    File-level rejections have `position` 0. For an incomplete record, `field` names the first missing field, and
    `untagged` holds its fields in order if none of them is recognised.
    """
    null_defaults = {
        name: lit(None).cast("string")
        for name in _ORIGIN_COLUMNS
        if name not in documents.columns
    }
    is_file_rejected = col("reason").isNotNull()
    records = posexplode_outer(when(~is_file_rejected, col("crimes"))).alias(
        "index", "record"
    )
    position = zeroifnull(record_offset(documents) + col("index") + 1).cast("int")
    record = col("record")
    reason = when(
        record.isNotNull(), _record_rejection_reason(position, record)
    ).otherwise(col("reason"))
    field = when(record.isNotNull(), missing_field(record))
    return (
        documents.select("*", records)
        .withColumns(
            {**null_defaults, "position": position, "reason": reason, "field": field}
        )
        .filter(col("reason").isNotNull())
        .withColumn("untagged", try_element_at("untagged", "index"))
        .select(
            "file_id",
            "position",
            *_ORIGIN_COLUMNS,
            "reason",
            "field",
            "date",
            "record",
            "untagged",
            "content",
        )
    )


def records_as_incidents(
    records: DataFrame,
    descriptions: DataFrame,
    jurisdictions: DataFrame,
    *extra_columns: str,
) -> DataFrame:
    """Convert dated records to incidents, passing through `extra_columns`. Unknown labels resolve to id -1."""
    resolved = resolve_jurisdiction_id(
        resolve_description_id(records, descriptions), jurisdictions
    )
    is_unknown = col("crime_description_id") == UNKNOWN_ID
    return with_default_coordinates(resolved, *IMPORTED_COORDINATES).select(
        "file_id",
        "position",
        *FACT_COLUMNS,
        when(is_unknown, col("desc_crime")).alias("sent_description"),
        when(is_unknown, col("desc_specificity")).alias("sent_specificity"),
        *extra_columns,
    )


def imported_incidents(
    documents: DataFrame, descriptions: DataFrame, jurisdictions: DataFrame
) -> DataFrame:
    """Convert the accepted records of validated documents to incidents."""
    return records_as_incidents(
        accepted_records(documents), descriptions, jurisdictions
    )


def ledger_rows(documents: DataFrame) -> DataFrame:
    """Build ledger rows from validated documents. Missing metadata is null, as is `date` for a rejected file."""
    metadata_columns = (
        (col(name) if name in documents.columns else lit(None))
        .cast(data_type)
        .alias(name)
        for name, data_type in _LEDGER_COLUMNS.items()
    )
    return documents.filter(record_offset(documents) == 0).select(
        "file_id", *metadata_columns, "date"
    )


def quarantine_write(documents: DataFrame) -> TableWrite:
    return TableWrite(
        REJECTED_DOCUMENTS, extract_rejections(documents).hint("rebalance")
    )


def import_writes(
    documents: DataFrame,
    descriptions: DataFrame,
    jurisdictions: DataFrame,
    batch: Batch,
) -> list[TableWrite]:
    """Build the incident, quarantine and ledger writes for validated documents."""
    incidents = imported_incidents(documents, descriptions, jurisdictions).withColumn(
        "batch", lit(batch.name)
    )
    return [
        build_incident_write(incidents),
        quarantine_write(documents),
        TableWrite(LEDGER, ledger_rows(documents)),
    ]


def import_deliveries(
    deliveries: DataFrame,
    descriptions: DataFrame,
    jurisdictions: DataFrame,
    store: Store,
    year: int = DEFAULT_YEAR,
    positional: bool = False,
    batch: str | None = None,
) -> DataFrame:
    """Append incidents from deliveries (`file_id, content`) and quarantine rejections in `rejected_documents`.

    With `positional`, fields are read by position regardless of their tags, which older files require. Rows are
    not deduplicated, but importing a named `batch` is idempotent. Returns the appended rows, as stored:
    `file_id, position` and the six incident columns.
    """
    named_batch = Batch(batch) if batch else None
    effective_batch = named_batch or Batch(f"import-{uuid.uuid4().hex}")
    if not store.has_applied(named_batch):
        documents = stage_as_parquet(validate_deliveries(deliveries, year, positional))
        store.commit(
            *import_writes(documents, descriptions, jurisdictions, effective_batch),
            batch=named_batch,
        )
    return (
        store.read(INCIDENTS_TABLE)
        .filter(col("batch") == effective_batch.name)
        .select("file_id", "position", *FACT_COLUMNS)
    )


def import_daily_xml(
    spark: SparkSession,
    paths: Paths,
    descriptions: DataFrame,
    jurisdictions: DataFrame,
    store: Store,
    year: int = DEFAULT_YEAR,
    positional: bool = False,
    batch: str | None = None,
    ids_from_names: bool = False,
    encoding: str | None = None,
) -> DataFrame:
    """Run `import_deliveries` on the documents that `scan_xml_files` finds in or under `paths`."""
    deliveries = scan_xml_files(
        spark, paths, ids_from_names, encoding, parser=document_parser(positional)
    )
    return import_deliveries(
        deliveries, descriptions, jurisdictions, store, year, positional, batch
    )


def with_encoding(incidents: DataFrame, store: Store) -> DataFrame:
    """Join imported incidents to the ledger to add their source file's `encoding`."""
    encodings = broadcast_if_small(
        store.read(LEDGER).groupBy("file_id").agg(F.max("encoding").alias("encoding"))
    )
    return incidents.join(encodings, "file_id").select(
        "file_id", "position", "encoding", *FACT_COLUMNS
    )


def import_rejects(
    deliveries: DataFrame, store: Store, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Dry-run an import: overwrite the `import_rejects` table with its rejections, without importing anything.

    Returns `file_id, position, sender, reason, field`.
    """
    rejections = extract_rejections(validate_deliveries(deliveries, year)).select(
        "file_id", "position", "sender", "reason", "field"
    )
    store.commit(store.replacement("import_rejects", rejections.hint("rebalance")))
    return store.read("import_rejects")


def run_read_daily_xml(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each delivered document into one nested row: `file_id, well_formed, jour, mois, crimes`."""
    return parse_documents(scan_deliveries(spark, source)).select(
        "file_id", "well_formed", "jour", "mois", "crimes"
    )


def run_import_rejects(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """List every file and record that an import would reject, without importing anything."""
    return import_rejects(scan_deliveries(spark, source), Store(spark, output))
