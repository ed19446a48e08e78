"""Parallel file writes using precomputed byte offsets, with parallelism scaled to each file's size.

Files are split into blocks. On a shared mount, each block is written at its offset in a hidden temporary file, which
is renamed once all blocks are complete. Other file systems only support sequential writes, so each file is one block.
"""

import os
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from blotter.arguments import validate_positive
from blotter.operators.documents import split_spans
from blotter.runtime import stage_as_parquet, get_compute_partition_count
from blotter.sources.files import Files
from blotter.sources.listing import WRITE_BUFFER_BYTES, resolve_filesystem, new_file

# A multiple of any page size, so that no two machines write to the same page of a file.
BLOCK_BYTES = 256 << 20

# Returns the file's bytes from a row's `start` offset to its `end` offset, for a span that begins at `origin`.
ContentProvider = Callable[[dict], Iterable[bytes]]


def assign_byte_offsets(spans: DataFrame, n_bytes: Column, *order: str) -> DataFrame:
    """Add contiguous `start` and `end` byte offsets to the spans of each `file_name`, plus the total file `size`."""
    file_window = Window.partitionBy("file_name")
    end_offset = F.sum(n_bytes).over(
        file_window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = spans.withColumns(
        {"end": end_offset, "size": F.sum(n_bytes).over(file_window)}
    )
    return with_offsets.withColumn("start", col("end") - n_bytes)


def _takes_blocks(uri: str) -> bool:
    return uri.startswith("file:")


@contextmanager
def _open_at_offset(uri: str, offset: int) -> Iterator[BinaryIO]:
    """Open a file on a shared mount for writing at `offset`, without truncating it."""
    fs, path = resolve_filesystem(uri)
    fs.create_dir(os.path.dirname(path))
    with open(
        os.open(path, os.O_WRONLY | os.O_CREAT, 0o666), "wb", WRITE_BUFFER_BYTES
    ) as stream:
        stream.seek(offset)
        yield stream
        stream.flush()
        os.fsync(stream)


def _write_block(
    output_dir: str,
    name: str,
    spans: Iterable[dict],
    content: ContentProvider,
    temp_uri: str | None,
    offset: int,
) -> dict:
    """Write `spans` at `offset` in `temp_uri` if provided, otherwise as the complete file `name`."""
    n_items = n_bytes = 0
    with (
        _open_at_offset(temp_uri, offset) if temp_uri else new_file(output_dir, name)
    ) as stream:
        for span in spans:
            n_bytes += sum(map(stream.write, content(span)))
            n_items += span["n"] if span["start"] == span["origin"] else 0
    return {"file_name": name, "n": n_items, "n_bytes": n_bytes}


def write_in_blocks(
    spans: DataFrame,
    output_dir: str,
    content: ContentProvider,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Write spans from `assign_byte_offsets` to files in `output_dir`, overwriting files of the same name.

    Each span counts as `n` items. A file is renamed into place only when complete, and task retries are idempotent.
    `block_bytes` does not affect file contents. Temporary files are renamed sequentially, which is fine for one file
    per day but does not scale to millions.
    Returns `file_name, n, n_bytes, n_blocks`.
    """
    spark, block_bytes = spans.sparkSession, validate_positive(
        "block_bytes", block_bytes
    )
    target = Files(spark, str(output_dir)).uri
    temp_prefix, block_bytes = f"{target}/_{uuid.uuid4().hex}.", (
        block_bytes if _takes_blocks(target) else sys.maxsize
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (name, size, block), group in groupby(
            rows, itemgetter("file_name", "size", "block")
        ):
            temp_uri = temp_prefix + name if size > block_bytes else None
            yield pa.RecordBatch.from_pylist(
                [
                    _write_block(
                        target, name, group, content, temp_uri, block * block_bytes
                    )
                ]
            )

    block_stats = (
        split_spans(spans.withColumn("origin", col("start")), block_bytes, "block")
        .repartition(get_compute_partition_count(spark), "file_name", "block")
        .sortWithinPartitions("file_name", "start")
        .mapInArrow(write_partition, "file_name STRING, n BIGINT, n_bytes BIGINT")
    )
    totals = (F.sum(column).alias(column) for column in ("n", "n_bytes"))
    file_stats = stage_as_parquet(
        block_stats.groupBy("file_name").agg(*totals, count("*").alias("n_blocks"))
    )
    for (name,) in file_stats.filter("n_blocks > 1").select("file_name").collect():
        fs, temp_path = resolve_filesystem(temp_prefix + name)
        fs.move(temp_path, f"{os.path.dirname(temp_path)}/{name}")
    return file_stats
