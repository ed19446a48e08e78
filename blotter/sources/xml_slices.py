"""Slices: size-bounded byte ranges used to read documents of any size.

A slice is `length` bytes starting at `offset` in the file at `path`. Adding its `prefix` and `suffix` makes it a
standalone document with the original header. All slices of a delivery share the same `document`, `version` and
`modified` values, and `n_before` counts the records in the preceding slices. `whole` is true for a document's only
slice. If the source file may no longer exist at read time, `held` stores a compressed copy of the bytes.
"""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from blotter.sources.listing import open_file

SLICE_BYTES = 8 << 20

_SLICE_SCHEMA = pa.schema(
    {
        "document": pa.string(),
        "version": pa.string(),
        "modified": pa.timestamp("us", "UTC"),
        "whole": pa.bool_(),
        "n_before": pa.int64(),
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "prefix": pa.binary(),
        "suffix": pa.binary(),
        "held": pa.binary(),
    }
)
_WHOLE_FILE_DEFAULTS = {
    "whole": True,
    "n_before": 0,
    "offset": 0,
    "prefix": b"",
    "suffix": b"",
    "held": None,
}


def as_slices(files: DataFrame, **columns: Column) -> DataFrame:
    """Project a file listing onto the slice schema. Each slice covers a whole file unless overridden by `columns`."""
    listing_columns = {name: col(name) for name in ("path", "length", "modified")}
    values = (
        _WHOLE_FILE_DEFAULTS
        | listing_columns
        | {"document": col("path"), "version": col("path")}
        | columns
    )
    fields = from_arrow_schema(_SLICE_SCHEMA)
    return files.select(
        *(
            lit(values[field.name]).cast(field.dataType).alias(field.name)
            for field in fields
        )
    )


def slice_content(
    path: str,
    offset: int,
    length: int,
    prefix: bytes,
    suffix: bytes,
    held: bytes | None,
) -> bytes:
    """Read a slice as a standalone document. Runs on executors."""
    if held is not None:
        return prefix + zlib.decompress(held) + suffix
    with open_file(path) as file:
        return prefix + file.read_at(length, offset) + suffix
