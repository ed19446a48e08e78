"""Sender side of an incremental multipart transfer: send only the parts the receiver is missing.

The receiver's receipt (`ingest.pending.receipt`) lists its stored editions and pending parts. Everything else is
sent, so the same job handles the initial shipment, retransmission of lost or corrupt parts, and re-exported days.
If a day is missing a single part, only that part is resent.
"""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from blotter.operators.skew import lookup
from blotter.runtime import stage_as_parquet
from blotter.sources.files import Files
from blotter.sources.listing import (
    repartition_for_reading,
    list_files,
    listing_size_aggregates,
    new_file,
    read_file,
)
from blotter.sources.xml_parts import require_complete_parts, document_name


def send_parts(parts: DataFrame, inbox: str) -> DataFrame:
    """Copy exported parts to their document folders under `inbox` on the executors, and return `parts`.

    A watched folder ingests each file name only once, so names are unique per shipment but stable across task
    retries. A part gets its final name only after it is fully written.
    """
    inbox_uri = Files(parts.sparkSession, str(inbox)).uri
    shipment_id = uuid.uuid4().hex

    def copy_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                *_, document_dir, part_name = path.split("/")
                with new_file(
                    f"{inbox_uri}/{document_dir}", f"{shipment_id}-{part_name}"
                ) as stream:
                    stream.write(read_file(path))
            yield batch

    return stage_as_parquet(
        repartition_for_reading(
            parts, *parts.agg(*listing_size_aggregates()).first()
        ).mapInArrow(copy_parts, parts.schema)
    )


def find_unacknowledged_parts(parts: DataFrame, receipt: DataFrame) -> DataFrame:
    """Return the `parts` not acknowledged in one sender's `receipt`. Both have `file_name, edition, part`."""
    edition_keys = ["file_name", "edition"]
    stored_editions = stage_as_parquet(
        receipt.filter("part IS NULL").select(edition_keys)
    )
    return lookup(parts, stored_editions, edition_keys, "part", "left_anti").join(
        receipt, [*edition_keys, "part"], "left_anti"
    )


def ship_export(
    spark: SparkSession, export: str, inbox: str, receipt: DataFrame | None = None
) -> DataFrame:
    """Send the documents under `export` to this sender's `inbox` folder, skipping parts acknowledged in `receipt`.

    The folder name identifies the sender, and receipt rows for other senders are ignored. In-flight parts are
    resent, so fetch the receipt after the receiver has caught up. If any exported document is incomplete,
    ValueError is raised and nothing is sent. Returns `file_name, n_parts, n_sent, n_bytes_sent`.
    """
    exported = require_complete_parts(list_files(spark, [str(export)]))
    parts_to_send = parts = exported.select(
        document_name().alias("file_name"), "edition", "part", "path", "length"
    )
    if receipt is not None:
        sender = Files(spark, str(inbox)).uri.rpartition("/")[2]
        parts_to_send = stage_as_parquet(
            find_unacknowledged_parts(parts, receipt.filter(col("sender") == sender))
        )
    aggs = count("*").alias("n_sent"), F.sum("length").alias("n_bytes_sent")
    sent = send_parts(parts_to_send, inbox).groupBy("file_name").agg(*aggs)
    return (
        parts.groupBy("file_name")
        .agg(count("*").alias("n_parts"))
        .join(sent, "file_name", "left")
        .fillna(0)
    )
