"""Read and write exported documents. Regardless of size, each is a `file_name=NAME` directory of numbered part files.

Each part ends at a record boundary with a marker comment giving its part number and the total part count.
Concatenating the parts produces the document; a single-part export has the entire document in one file. This lets
any number of tasks write and read a day's export while readers can still check that it is complete. The marker also
records the export's version (`edition`), so parts from different exports of a day are never treated as one document.
"""

import hashlib
import re
from collections.abc import Iterator
from datetime import date
from xml.parsers.expat import ExpatError, ParserCreate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    every,
    least,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    split_part,
    struct,
    unix_date,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from blotter.functions.dates import parse_file_name_date
from blotter.functions.markup import EDITION_NOTE, PART_MARKER
from blotter.functions.numbers import quotient
from blotter.operators.documents import (
    INCIDENTS_PER_PIECE,
    pieces_per_block,
    render_parts,
)
from blotter.operators.projections import with_file_name
from blotter.operators.skew import lookup
from blotter.runtime import stage_as_parquet, get_compute_partition_count
from blotter.schemas import HEADER_TAG, ROOT_TAG
from blotter.sources.blocks import BLOCK_BYTES, assign_byte_offsets, write_in_blocks
from blotter.sources.files import Files
from blotter.sources.listing import (
    repartition_for_reading,
    list_files,
    listing_size_aggregates,
    open_file,
    read_content_batches,
)
from blotter.sources.xml_slices import as_slices

FOLDER_PREFIX = "file_name="

_EDITION_PATTERN = f"(?:{EDITION_NOTE}([0-9A-F]+))?"
_PART_MARKER_PATTERN = re.compile(
    re.escape(PART_MARKER)
    .replace("%d", "([0-9]{1,18})")
    .replace("%s", _EDITION_PATTERN)
    .encode()
    + rb"\s*\Z"
)
_PART_MARKER_BYTES = 200
_OPENING = f"<{ROOT_TAG}>".encode()
_CLOSING = f"</{ROOT_TAG}>".encode()
_PARTS_SCHEMA = pa.schema(
    {
        "document": pa.string(),
        "path": pa.string(),
        "length": pa.int64(),
        "modified": pa.timestamp("us", "UTC"),
        "part": pa.int64(),
        "n_parts": pa.int64(),
        "n_before": pa.int64(),
        "edition": pa.string(),
        "sound": pa.bool_(),
        "head": pa.binary(),
    }
)


def write_daily_xml(pieces: DataFrame, path: str) -> None:
    """Write nested pieces as the part files of each day's document, overwriting that day's previous export."""
    n_partitions = get_compute_partition_count(pieces.sparkSession)
    block_size = pieces_per_block(INCIDENTS_PER_PIECE)
    block_index = quotient(col("piece") - 1, block_size)
    n_blocks = quotient(col("n_pieces") - 1, block_size) + 1
    # Output files are named by partition id, so assign each day's blocks to consecutive partitions.
    n_day_partitions = least(n_blocks, lit(n_partitions))
    partition_id = pmod(
        unix_date("date"), n_partitions - n_day_partitions + 1
    ) + quotient(block_index * n_day_partitions, n_blocks)
    ordered = (
        with_file_name(pieces)
        .repartitionById(n_partitions, partition_id.cast("int"))
        .sortWithinPartitions("file_name", "piece")
    )
    (
        render_parts(ordered)
        .select("file_name", "content")
        .write.mode("overwrite")
        .options(partitionOverwriteMode="dynamic", maxRecordsPerFile=1)
        .partitionBy("file_name")
        .text(str(path))
    )


def list_exported_days(spark: SparkSession, path: str) -> DataFrame:
    """Return the `date` of each document under `path` without opening any files."""
    names = [
        folder.removeprefix(FOLDER_PREFIX)
        for folder in Files(spark, path).matching(f"{FOLDER_PREFIX}*")
    ]
    listing = spark.createDataFrame(pa.table({"name": pa.array(names, pa.string())}))
    return listing.select(parse_file_name_date(col("name")).alias("date"))


def document_folder() -> Column:
    """Return the document directory of the part file at `path`, or null if it is not a part file."""
    return nullif(
        regexp_extract("path", rf"(?s)\A(.*/{FOLDER_PREFIX}[^/]*)/[^/]*\z", 1), lit("")
    )


def document_name() -> Column:
    """Extract the file name or export name from the `document` path."""
    return regexp_replace(
        split_part("document", lit("/"), lit(-1)), f"^{FOLDER_PREFIX}", ""
    )


def _parse_part_metadata(content: bytes) -> dict:
    """Parse a part's marker and validate the part. A file without a marker is treated as a single-part document.

    The `edition` of a single-part document is a hash of its content.
    """
    marker = _PART_MARKER_PATTERN.search(content[-_PART_MARKER_BYTES:])
    *numbers, edition = marker.groups(b"") if marker else (1, 1, 0, b"")
    part, n_parts, n_before = map(int, numbers)
    marker_fields = {
        "part": part,
        "n_parts": n_parts,
        "n_before": n_before,
        "edition": edition,
    }
    metadata = marker_fields | {
        "sound": 1 <= part <= n_parts and (part == 1) == (n_before == 0)
    }
    if n_parts == 1:
        return metadata | {"edition": hashlib.sha256(content).hexdigest()}
    try:
        ParserCreate("UTF-8").Parse(
            _OPENING * (part > 1) + content + _CLOSING * (part < n_parts), True
        )
    except ExpatError:
        return metadata | {"sound": False}
    prefix, header_end_tag, _ = content.partition(f"</{HEADER_TAG}>".encode())
    return metadata | (
        {"head": prefix + header_end_tag, "sound": bool(header_end_tag)}
        if part == 1
        else {}
    )


def _read_metadata_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for files, contents in read_content_batches(batches):
        rows = [
            file | _parse_part_metadata(content)
            for file, content in zip(files.to_pylist(), contents)
        ]
        yield pa.RecordBatch.from_pylist(rows, _PARTS_SCHEMA)


def read_part_metadata(files: DataFrame) -> DataFrame:
    """Return the `document`, marker fields and validity flag (`sound`) of each part file in `files`."""
    files = files.withColumn("document", document_folder()).where(
        "document IS NOT NULL"
    )
    repartitioned = repartition_for_reading(
        files, *files.agg(*listing_size_aggregates()).first()
    )
    return stage_as_parquet(
        repartitioned.mapInArrow(
            _read_metadata_batches, from_arrow_schema(_PARTS_SCHEMA)
        )
    )


def with_delivery_status(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Add a `delivery` struct that summarizes all parts with the same `keys`.

    A delivery is `complete` if its parts share one `edition` and none are missing, duplicated or invalid.
    """
    part_count = count("*")
    has_all_parts = (
        (F.min("n_parts") == part_count)
        & (F.max("n_parts") == part_count)
        & (count_distinct("part") == part_count)
    )
    delivery = struct(
        (every("sound") & has_all_parts & (F.min("edition") == F.max("edition"))).alias(
            "complete"
        ),
        F.max("modified").alias("modified"),
        F.min("path").alias("version"),
        F.max("head").alias("head"),
    )
    return lookup(
        parts,
        stage_as_parquet(parts.groupBy(*keys).agg(delivery.alias("delivery"))),
        keys,
        "path",
    )


def require_complete_parts(files: DataFrame) -> DataFrame:
    """Return metadata for the part files in `files`. Raise ValueError if any of their documents is incomplete."""
    parts = with_delivery_status(read_part_metadata(files), ["document"])
    if incomplete := parts.where(~col("delivery.complete")).first():
        raise ValueError(f"{incomplete.document} is incomplete")
    return parts


def parts_to_slices(parts: DataFrame, **overrides: Column) -> DataFrame:
    """Convert parts with delivery status to slices. An incomplete delivery yields one zero-length slice."""
    is_complete = col("delivery.complete")
    part = col("part")
    version = col("delivery.version")
    return as_slices(
        parts.where(is_complete | (col("path") == version)),
        document=col("document"),
        version=version,
        modified=col("delivery.modified"),
        whole=~is_complete | (col("n_parts") == 1),
        n_before=when(is_complete, col("n_before")).otherwise(0),
        length=when(is_complete, col("length")).otherwise(0),
        prefix=when(is_complete & (part > 1), col("delivery.head")).otherwise(b""),
        suffix=when(is_complete & (part < col("n_parts")), _CLOSING).otherwise(b""),
        **overrides,
    )


def _read_part_span(span: dict) -> Iterator[bytes]:
    with open_file(span["path"]) as file:
        yield file.read_at(span["end"] - span["start"], span["start"] - span["origin"])


def concatenate_parts(
    spark: SparkSession,
    path: str,
    target: str,
    days: list[date] | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Concatenate each document under `path`, optionally filtered to `days`, into a single file `target`/NAME.

    Documents are written in parallel, as are each document's blocks on a shared mount. A task holds one part in memory
    at a time. If any document is incomplete, nothing is written. Returns `file_name, n_bytes`.
    """
    files = list_files(spark, [str(path)]).withColumn("document", document_folder())
    selected_files = (
        files
        if days is None
        else files.where(parse_file_name_date(document_name()).isin(days))
    )
    parts = require_complete_parts(selected_files).select(
        document_name().alias("file_name"), "path", "length", "n_before"
    )
    spans = assign_byte_offsets(
        parts.withColumn("n", lit(1)), col("length"), "n_before"
    )
    return write_in_blocks(spans, target, _read_part_span, block_bytes).select(
        "file_name", "n_bytes"
    )
