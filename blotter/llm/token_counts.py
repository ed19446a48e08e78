"""Count tokens per document in flat token files, which have no index and are delimited only by an end-of-document id.

Files are split into blocks that are scanned independently, so many tasks can read one large file. A prefix scan
over the block summaries then gives each block its first document's start offset and the number of earlier documents.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    posexplode,
    sequence,
    size,
    zeroifnull,
)

from blotter.llm.frames import materialize
from blotter.runtime import get_compute_partition_count
from blotter.sources.listing import list_files, open_file

BLOCK_TOKENS = 1 << 22


def _find_separators(
    separator: int,
    dtype: np.dtype,
    block_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each block with its document end offsets, in tokens from the start of the file."""
    for batch in batches:
        for row_index, block in enumerate(batch.to_pylist()):
            offset = block["first"]
            length = min(block_tokens, block["file_tokens"] - block["first"])
            with open_file(block["file"]) as file:
                tokens = np.frombuffer(
                    file.read_at(length * dtype.itemsize, offset * dtype.itemsize),
                    dtype,
                    length,
                )
            ends = offset + np.flatnonzero(tokens == separator)
            if offset + length == block["file_tokens"] and tokens[-1] != separator:
                ends = np.append(ends, block["file_tokens"])
            yield batch.slice(row_index, 1).append_column(
                "ends", pa.array([ends], pa.list_(pa.int64()))
            )


def count_tokens(
    spark: SparkSession,
    folder: str,
    separator: int,
    dtype: str = "<u2",
    suffix: str = ".bin",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return `file`, `position`, `start`, `n_tokens`, `terminated` for each document in the token files under `folder`.

    Files ending in `suffix` are listed on the executors. `position` is the document's 0-based index in its file, and
    `start` is its token offset. `n_tokens` excludes the separator, so consecutive separators produce an empty
    document. Documents can span blocks but not files: tokens after a file's last separator form a document with
    `terminated` set to false. Trailing bytes that do not form a complete token are ignored. Empty files and empty
    folders produce no rows.
    """
    token_dtype = np.dtype(dtype)
    if (
        block_tokens < 1
        or not np.iinfo(token_dtype).min <= separator <= np.iinfo(token_dtype).max
    ):
        raise ValueError(
            f"block_tokens must be positive, and the separator must fit the type {token_dtype}"
        )
    files_df = list_files(spark, [str(folder)]).filter(col("path").endswith(suffix))
    blocks_df = materialize(
        files_df.select(
            col("path").alias("file"),
            expr(f"length div {token_dtype.itemsize}").alias("file_tokens"),
        )
        .filter("file_tokens > 0")
        .withColumn(
            "first",
            explode(sequence(lit(0), col("file_tokens") - 1, lit(block_tokens))),
        )
        .repartition(get_compute_partition_count(spark), "file", "first")
        .mapInArrow(
            partial(_find_separators, separator, token_dtype, block_tokens),
            "file string, file_tokens long, first long, ends array<long>",
        )
    )
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries_df = blocks_df.select(
        "file",
        "first",
        size("ends").alias("n_ends"),
        array_max("ends").alias("last_end"),
    )
    prefix_scan_df = summaries_df.select(
        "file",
        "first",
        zeroifnull(F.sum("n_ends").over(preceding_window)).alias("n_before"),
        coalesce(F.max("last_end").over(preceding_window), lit(-1)).alias("end_before"),
    )
    start = coalesce(get("ends", col("index") - 1), "end_before") + 1
    return (
        blocks_df.join(prefix_scan_df, ["file", "first"])
        .select("*", posexplode("ends").alias("index", "end"))
        .select(
            "file",
            (col("n_before") + col("index")).alias("position"),
            start.alias("start"),
            (col("end") - start).alias("n_tokens"),
            (col("end") < col("file_tokens")).alias("terminated"),
        )
    )
