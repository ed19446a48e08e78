"""Write each day as a single XML file, for consumers that do not support multipart documents.

Each day is run-length encoded, so a cumulative sum determines all byte offsets before writing, and the task for each
block only has to repeat bytes. Filtering, labelling, counting, sorting and escaping happen upstream, and neither
shuffle size nor task memory grows with the day's incident count.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, greatest, length, lit, when

from blotter.arguments import Days
from blotter.operators.documents import CLOSING, render_runs
from blotter.operators.projections import with_file_name
from blotter.schemas import RECORD_FIELDS
from blotter.sources.blocks import BLOCK_BYTES, assign_byte_offsets, write_in_blocks
from blotter.sources.listing import WRITE_BUFFER_BYTES


def _iter_repeated_bytes(run: dict) -> Iterator[bytes]:
    text = run["text"]
    size = run["end"] - run["start"]
    text_offset = (run["start"] - run["origin"]) % len(text)
    buffer = (text[text_offset:] + text[:text_offset]) * (
        min(size, WRITE_BUFFER_BYTES) // len(text) + 1
    )
    return (buffer[: size - offset] for offset in range(0, size, len(buffer)))


def write_whole_documents(
    report: DataFrame, days: Days, output_dir: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Write the labelled incidents for each of `days` to `output_dir`/NAME, overwriting any existing file.

    A file gets its final name only once it is complete. Returns `file_name, n_incidents, n_bytes, n_blocks`.
    """
    is_header = col("borough").isNull()
    runs = (
        with_file_name(render_runs(report, days))
        .filter(is_header | (col("n") > 0))
        .withColumn(
            "closes",
            explode(when(is_header, lit([False, True])).otherwise(lit([False]))),
        )
        .withColumn(
            "text",
            when(col("closes"), f"{CLOSING}\n").otherwise(col("text")).cast("binary"),
        )
    )
    n_bytes = length("text") * greatest("n", lit(1)).cast("long")
    byte_ranges = assign_byte_offsets(
        runs, n_bytes, "closes", *RECORD_FIELDS, "n"
    ).drop("date", "closes", *RECORD_FIELDS)
    return write_in_blocks(
        byte_ranges, output_dir, _iter_repeated_bytes, block_bytes
    ).withColumnRenamed("n", "n_incidents")
