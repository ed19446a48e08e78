"""Read daily XML files as rows of the delivery table."""

from collections.abc import Iterator
from os import PathLike

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    regexp_extract,
    split_part,
    struct,
    unix_millis,
    xxhash64,
)
from pyspark.sql.types import StructType

from blotter.arguments import validate_positive
from blotter.functions.documents import Parser, document_parser
from blotter.operators.documents import merge_slices, parse_documents
from blotter.schemas import DOCUMENT, PARSED_COLUMN
from blotter.sources.encodings import decode_document
from blotter.sources.listing import (
    repartition_for_reading,
    list_files,
    listing_size_aggregates,
    read_content_batches,
)
from blotter.sources.xml_cuts import split_files
from blotter.sources.xml_parts import (
    with_delivery_status,
    read_part_metadata,
    document_folder,
    document_name,
    parts_to_slices,
)
from blotter.sources.xml_slices import SLICE_BYTES, as_slices, slice_content

Paths = str | PathLike | list[str]

# Maximum size of a document that is merged into a single row.
DOCUMENT_BYTES = 256 << 20

_SLICE_LOCATION_COLUMNS = ("path", "offset", "length", "prefix", "suffix", "held")


def delivery_name_columns() -> list[Column]:
    """Derive the `sender` and `file_name` columns from the `document` path."""
    return [
        split_part("document", lit("/"), lit(-2)).alias("sender"),
        document_name().alias("file_name"),
    ]


def hashed_file_id(version_column: str = "version") -> Column:
    return xxhash64(version_column, unix_millis("modified")).alias("file_id")


def _file_id_from_name() -> Column:
    return (
        regexp_extract("path", r"/(-?[0-9]+)\.xml\z", 1)
        .try_cast("bigint")
        .alias("file_id")
    )


def _list_input_files(spark: SparkSession, paths: Paths) -> DataFrame:
    return list_files(
        spark, [str(path) for path in (paths if isinstance(paths, list) else [paths])]
    )


def plan_slices(
    files: DataFrame, encoding: str | None = None, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Plan slices and repartition them for reading. Large files are split; small files and export parts get one each."""
    is_part = document_folder().isNotNull()
    is_large = col("length") > validate_positive("slice_bytes", slice_bytes)
    *listing_size, n_parts, n_large = files.agg(
        *listing_size_aggregates(), count_if(is_part), count_if(is_large & ~is_part)
    ).first()
    slices = as_slices(files.filter(~is_part & ~is_large))
    if n_large:
        slices = slices.union(
            split_files(files.filter(is_large & ~is_part), slice_bytes, encoding)
        )
    if n_parts:
        slices = slices.union(
            parts_to_slices(
                with_delivery_status(read_part_metadata(files), ["document"])
            )
        )
    return repartition_for_reading(slices, *listing_size)


def read_slices(
    slices: DataFrame,
    encoding: str | None = None,
    ids_from_names: bool = False,
    parser: Parser | None = None,
) -> DataFrame:
    """Read each slice as a row of the delivery table, with additional `n_before`, `path` and `encoding` columns.

    If a `document_parser` is given, the same UDF also parses each slice for `parse_documents`. Each task then needs
    one Python worker instead of two, and avoids buffering large batches of text between them.
    """
    schema = StructType().add("content", "string").add("encoding", "string")
    if parser:
        schema.add(PARSED_COLUMN, DOCUMENT)

    def decode_batch(contents: list[bytes]) -> pa.StructArray:
        texts, encodings = zip(
            *(decode_document(content, encoding) for content in contents)
        )
        parsed = [parser((text or "").encode() for text in texts)] if parser else []
        return pa.StructArray.from_arrays(
            [pa.array(texts, pa.string()), pa.array(encodings), *parsed], schema.names
        )

    @arrow_udf(schema)
    def read(locations: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for _, contents in read_content_batches(
            map(pa.RecordBatch.from_struct_array, locations),
            slice_content,
            _SLICE_LOCATION_COLUMNS,
        ):
            yield decode_batch(contents)

    file_id = _file_id_from_name() if ids_from_names else hashed_file_id()
    received_at = col("modified").cast("timestamp_ntz").alias("received_at")
    decoded = read(struct(*_SLICE_LOCATION_COLUMNS)).alias("found")
    deliveries = slices.select(
        file_id, *delivery_name_columns(), received_at, "n_before", "path", decoded
    )
    return deliveries.select("*", "found.*").drop("found")


def scan_xml_files(
    spark: SparkSession,
    paths: Paths,
    ids_from_names: bool = False,
    encoding: str | None = None,
    slice_bytes: int = SLICE_BYTES,
    parser: Parser | None = None,
) -> DataFrame:
    """Read all documents in or under `paths`, returning the delivery table columns plus `path` and `encoding`.

    A document's `sender` is its parent directory and `received_at` is its modification time. Its `file_id` is a hash
    of its full path and that time. With `ids_from_names`, every file must be named NUMBER.xml with a unique number,
    which becomes its id. Files are decoded using their declared encoding unless `encoding` is given.

    The key is `file_id, n_before`. A file larger than `slice_bytes` or a multipart export is a single delivery, but
    spans several independently parseable rows; `n_before` counts the records in the preceding rows. If any part of
    such a document is missing or malformed, it yields a single empty row. For `parser`, see `read_slices`.
    """
    files = _list_input_files(spark, paths)
    if (
        ids_from_names
        and files.agg(count_distinct(_file_id_from_name()) < count("*")).first()[0]
    ):
        raise ValueError(
            "to take ids from names, every file must be called NUMBER.xml with a number of its own"
        )
    return read_slices(
        plan_slices(files, encoding, slice_bytes), encoding, ids_from_names, parser
    )


def _parse_slices(slices: DataFrame, positional: bool) -> DataFrame:
    deliveries = read_slices(slices, parser=document_parser(positional))
    return parse_documents(deliveries, positional).drop("content", "untagged")


def read_document_slices(
    spark: SparkSession,
    paths: Paths,
    positional: bool = False,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Read documents of any size under `paths` as nested rows of bounded size, keyed by `file_id, n_before`.

    Each row contains its document's name and header, and `crimes` holds the slice's records, starting at index
    `n_before`. Raw values are preserved. A malformed or incomplete document yields one row with `well_formed` false.
    """
    return _parse_slices(
        plan_slices(_list_input_files(spark, paths), slice_bytes=slice_bytes),
        positional,
    )


def read_daily_xml(
    spark: SparkSession,
    paths: Paths,
    positional: bool = False,
    slice_bytes: int = SLICE_BYTES,
    max_bytes: int = DOCUMENT_BYTES,
) -> DataFrame:
    """Read each single-file or multipart document as one nested row, keyed by `file_id`.

    Only documents with multiple slices are shuffled. A row must fit in a task's memory, so a document larger than
    `max_bytes` raises ValueError before any slices are merged; `read_document_slices` has no such limit.
    """
    slices = plan_slices(_list_input_files(spark, paths), slice_bytes=slice_bytes)
    sizes = slices.groupBy("document").agg(F.sum("length").alias("n_bytes"))
    if oversized := sizes.filter(
        col("n_bytes") > validate_positive("max_bytes", max_bytes)
    ).first():
        raise ValueError(
            f"{oversized.document} has {oversized.n_bytes} bytes, too many for one row; read it in slices"
        )
    unsplit_documents = _parse_slices(slices.filter("whole"), positional).drop(
        "n_before"
    )
    return unsplit_documents.unionByName(
        merge_slices(_parse_slices(slices.filter("NOT whole"), positional))
    )
