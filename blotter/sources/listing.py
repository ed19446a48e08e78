"""Distributed listing and reading of large numbers of files, without collecting their paths in a single process.

Executors access the files through Arrow, which supports shared mounts, HDFS and the common object stores.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from blotter.runtime import materialize, get_compute_partition_count
from blotter.sources.files import Files
from blotter.sources.tables import stream_options

# After listing this many entries, a task defers its unvisited directories to the next round.
ENTRIES_PER_TASK = 50_000
FILES_PER_TASK = 2000
BYTES_PER_TASK = 64 << 20
BYTES_PER_BATCH = 1 << 20
WRITE_BUFFER_BYTES = 1 << 20
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "length": pa.int64(), "modified": pa.timestamp("us", "UTC")}
)
_filesystem_cache: dict[str, tuple[FileSystem, str]] = {}


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Spark URI to an Arrow file system and path."""
    base_uri, path = re.fullmatch(r"(\w+:(?://[^/]*)?)(/.*)", uri, re.DOTALL).groups()
    if base_uri not in _filesystem_cache:
        _filesystem_cache[base_uri] = FileSystem.from_uri(
            re.sub("^s3a:", "s3:", base_uri) + "/"
        )
    fs, root = _filesystem_cache[base_uri]
    return fs, root.rstrip("/") + path


def open_file(uri: str) -> pa.NativeFile:
    fs, path = resolve_filesystem(uri)
    return fs.open_input_file(path)


def read_file(uri: str) -> bytes:
    with open_file(uri) as file:
        return file.read()


@contextmanager
def new_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a stream to a temporary file and rename it on success, so that a task can be retried at any point."""
    fs, path = resolve_filesystem(folder)
    fs.create_dir(path)
    temp_path = f"{path}/_{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(temp_path, buffer_size=WRITE_BUFFER_BYTES) as stream:
        yield stream
    fs.move(temp_path, f"{path}/{name}")


def _make_listing_entry(uri: str, file_info: FileInfo) -> dict:
    return {
        "path": uri,
        "length": file_info.size,
        "modified": file_info.mtime_ns // 1000,
    }


def _walk(pending_uris: list[str], max_entries: int) -> Iterator[dict]:
    """Recursively yield files from `pending_uris`. After `max_entries`, yield the unvisited paths with no length."""
    n_entries = 0
    while pending_uris and n_entries < max_entries:
        fs, path = resolve_filesystem(uri := pending_uris.pop())
        if (file_info := fs.get_file_info(path)).is_file:
            yield _make_listing_entry(uri, file_info)
            continue
        for child in fs.get_file_info(FileSelector(path)):
            n_entries += 1
            if child.base_name.startswith(("_", ".")):
                continue
            if child.is_file:
                yield _make_listing_entry(f"{uri}/{child.base_name}", child)
            else:
                pending_uris.append(f"{uri}/{child.base_name}")
    yield from ({"path": uri} for uri in pending_uris)


def list_files(
    spark: SparkSession, paths: list[str], entries_per_task: int = ENTRIES_PER_TASK
) -> DataFrame:
    """Recursively list all files in `paths`, including empty files. Returns `path, length, modified`.

    As in Spark, names starting with an underscore or a dot are skipped. Each directory is listed by a single task.
    """

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entries in batched(
                _walk(batch["path"].to_pylist(), entries_per_task), FILES_PER_TASK
            ):
                yield pa.RecordBatch.from_pylist(list(entries), _LISTING_SCHEMA)

    roots = [Files(spark, path) for path in paths]
    if missing := [root.uri for root in roots if not root.exists()]:
        raise ValueError(f"{missing[0]} does not exist")
    uris = pa.array(sorted({root.uri for root in roots}), pa.string())
    pending_dirs = spark.createDataFrame(pa.table({"path": uris}))
    listings = []
    while not listings or not pending_dirs.isEmpty():
        partitioned = (
            pending_dirs.repartition(get_compute_partition_count(spark), "path")
            if listings
            else pending_dirs
        )
        entries = materialize(
            partitioned.mapInArrow(list_partition, from_arrow_schema(_LISTING_SCHEMA))
        )
        listings.append(entries.where("length IS NOT NULL"))
        pending_dirs = entries.where("length IS NULL").select("path")
    return reduce(DataFrame.union, listings)


def watch_files(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream metadata for new files under `folder`, with the same schema as `list_files`. Files are not opened.

    Each path is emitted once, so a file must be renamed into place only when complete. Spark's file source triggers
    a micro-batch for an empty file but emits no row for it.

    By default, Spark launches one task per directory on every poll and one per file in a batch. To limit this,
    `LISTING_TASKS` is set to the compute partition count unless already configured, and stays set on the session.
    """
    if spark.conf.get(LISTING_TASKS, None) is None:
        spark.conf.set(LISTING_TASKS, get_compute_partition_count(spark))
    schema = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
    options = {"recursiveFileLookup": True, **stream_options(files_per_batch)}
    files = spark.readStream.load(folder, "binaryFile", schema, **options)
    return files.select("path", "length", col("modificationTime").alias("modified"))


def listing_size_aggregates() -> tuple[Column, Column]:
    """Return aggregate expressions for a listing's row count and total size in bytes."""
    return count("*"), zeroifnull(F.sum("length"))


def repartition_for_reading(files: DataFrame, n_files: int, n_bytes: int) -> DataFrame:
    """Repartition files, or file splits starting at an `offset`, so that each task reads a bounded number of bytes."""
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    partition_keys = (
        column for column in ("path", "offset") if column in files.columns
    )
    return files.repartition(
        max(parallelism, n_files // FILES_PER_TASK, n_bytes // BYTES_PER_TASK),
        *partition_keys,
    )


def read_content_batches(
    batches: Iterator[pa.RecordBatch],
    read_fn: Callable[..., bytes] = read_file,
    arg_columns: Sequence[str] = ("path",),
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield listing rows with their contents, in batches of about 1 MiB. Runs inside a task.

    Contents are loaded by calling `read_fn` with each row's `arg_columns` values.
    """
    for batch in batches:
        contents, buffered_bytes = [], 0
        rows = zip(*(batch[column].to_pylist() for column in ("length", *arg_columns)))
        for end, (length, *args) in enumerate(rows, 1):
            contents.append(read_fn(*args) if length else b"")
            buffered_bytes += length
            if buffered_bytes >= BYTES_PER_BATCH or end == len(batch):
                yield batch[end - len(contents) : end], contents
                contents, buffered_bytes = [], 0
