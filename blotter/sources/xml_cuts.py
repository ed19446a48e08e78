"""Split large XML files into slices, parallelizing the work on each file across tasks.

Only parsing from the first byte can distinguish a record's start tag from matching text in, for example, a comment.
Files are therefore split into speculative blocks, each running from its first candidate tag to the first one past its
limit. A task parses that range, prefixed with the file's opening bytes, and checks that it ends at a record boundary.
The first block's start is known, so each valid block confirms the next one's start, and together they prove the file
well-formed. A block with an unconfirmed end is merged with the following blocks and reparsed. A running sum of the
blocks' record counts numbers the records.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import partial
from itertools import batched, pairwise
from xml.parsers.expat import ExpatError, ParserCreate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    min_by,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from blotter.runtime import stage_as_parquet, get_compute_partition_count
from blotter.schemas import HEADER_TAG, RECORD_TAG
from blotter.sources.encodings import HEAD_BYTES, detect_encoding
from blotter.sources.listing import (
    FILES_PER_TASK,
    repartition_for_reading,
    listing_size_aggregates,
    open_file,
)
from blotter.sources.xml_slices import SLICE_BYTES, as_slices

SLICES_PER_BLOCK = 4
SOUND = "sound"
UNSURE = "unsure"
BROKEN = "broken"

_SEARCH_BYTES = 16 << 10
_STREAM_BYTES = 1 << 20
# Expat's names for its built-in encodings. It falls back to Python codecs for single-byte encodings.
_PARSER_ENCODINGS = {"utf-8": "UTF-8", "utf-16-le": "UTF-16LE", "utf-16-be": "UTF-16BE"}
# A block contains the records that start in the byte range [`offset`, `limit`).
_BLOCK_FIELDS = {
    "path": pa.string(),
    "length": pa.int64(),
    "modified": pa.timestamp("us", "UTC"),
    "codec": pa.string(),
    "opening": pa.binary(),
    "offset": pa.int64(),
    "limit": pa.int64(),
}
_PARSE_RESULT_FIELDS = {
    "state": pa.string(),
    "n_records": pa.int64(),
    "header_at": pa.int64(),
    "header": pa.binary(),
    "closing": pa.binary(),
    "slices": pa.list_(
        pa.struct(dict.fromkeys(("start", "end", "n_earlier"), pa.int64()))
    ),
}


class _BoundaryTracker:
    """Tracks header offsets and split points while incrementally parsing a byte range of a document."""

    def __init__(
        self, codec: str, slice_bytes: int, start: int = 0, opening: bytes = b""
    ):
        # The start offset of each slice and the number of records before it.
        self.cuts = [(start, 0)]
        self.first_child = self.first_record = self.last_record = None
        self.header_start = self.header_end = self.root_end = None
        self.n_records = 0
        self.entities_hold_markup = False
        self._codec = codec
        self._slice_bytes = slice_bytes
        self._shift = start - len(opening)
        self._depth = 0
        self.parser = parser = ParserCreate(_PARSER_ENCODINGS.get(codec, codec))
        parser.StartElementHandler, parser.EndElementHandler = self._open, self._close
        parser.EntityDeclHandler = self._declare
        parser.Parse(opening)

    def awaits_record(self, offset: int) -> bool:
        """Return whether a record can start at `offset`. The document must have been parsed up to that offset."""
        with suppress(ExpatError):
            self.parser.Parse(f"<{RECORD_TAG}/>".encode(self._codec))
        return self.last_record == offset

    def _declare(
        self, name: str, is_parameter: bool, value: str | None, *external: str | None
    ) -> None:
        self.entities_hold_markup |= "<" in (value or "")

    def _open(self, tag: str, attributes: dict) -> None:
        self._depth += 1
        if self._depth != 2:
            return
        offset = self.parser.CurrentByteIndex + self._shift
        self.first_child = self.first_child or offset
        if self.header_start is not None:
            self.header_end = self.header_end or offset
        elif tag == HEADER_TAG:
            self.header_start = offset
        if tag == RECORD_TAG:
            start, n_before = self.cuts[-1]
            if (
                offset - start >= self._slice_bytes
                and self.n_records > n_before
                and not self.entities_hold_markup
            ):
                self.cuts.append((offset, self.n_records))
            self.first_record, self.last_record = self.first_record or offset, offset
            self.n_records += 1

    def _close(self, tag: str) -> None:
        self._depth -= 1
        if self._depth == 0:
            self.root_end = self.parser.CurrentByteIndex + self._shift
            self.header_end = self.header_end or self.root_end


def _read_chunks(
    file: pa.NativeFile, start: int, end: int, chunk_bytes: int
) -> Iterator[bytes]:
    return (
        file.read_at(min(chunk_bytes, end - offset), offset)
        for offset in range(start, end, chunk_bytes)
    )


def _guess_record_start(file: pa.NativeFile, codec: str, start: int, limit: int) -> int:
    """Return the offset of the first candidate record tag in [`start`, `limit`), or `limit` if there is none."""
    tags = [f"<{RECORD_TAG}{delimiter}".encode(codec) for delimiter in ">/ \t\r\n"]
    tag_pattern = re.compile(b"|".join(map(re.escape, tags)))
    for offset in range(start, limit, _SEARCH_BYTES):
        if match := tag_pattern.search(
            file.read_at(_SEARCH_BYTES + len(tags[0]), offset)
        ):
            return min(offset + match.start(), limit)
    return limit


def _split_into_blocks(
    slice_bytes: int, encoding: str | None, file: pa.NativeFile, listed: dict
) -> Iterator[dict]:
    """Yield a file's blocks, parsing only as far as its first record. An unsplittable file yields a single block."""
    size = file.size()
    block_bytes = slice_bytes * SLICES_PER_BLOCK
    (codec, _), opening, boundaries = (
        detect_encoding(file.read_at(HEAD_BYTES, 0), encoding),
        b"",
        [],
    )
    with suppress(ExpatError, ValueError):
        tracker = _BoundaryTracker(codec or "utf-8", size)
        chunks = _read_chunks(file, 0, size, _SEARCH_BYTES)
        while codec and not tracker.n_records and (chunk := next(chunks, b"")):
            tracker.parser.Parse(chunk)
        if tracker.n_records and not tracker.entities_hold_markup:
            opening, boundaries = file.read_at(tracker.first_child, 0), range(
                tracker.first_record + block_bytes, size, block_bytes
            )
    for offset, limit in pairwise([0, *boundaries, size]):
        yield {
            "length": size,
            "codec": codec,
            "opening": opening,
            "offset": offset,
            "limit": limit,
        }


def _parse_byte_range(
    file: pa.NativeFile, block: dict, start: int, end: int, slice_bytes: int
) -> dict:
    tracker = _BoundaryTracker(
        block["codec"], slice_bytes, start, block["opening"] if start else b""
    )
    for chunk in _read_chunks(file, start, end, _STREAM_BYTES):
        tracker.parser.Parse(chunk)
    if end == block["length"]:
        tracker.parser.Parse(b"", True)
        result = {
            "n_records": tracker.n_records,
            "closing": file.read_at(end - tracker.root_end, tracker.root_end),
        }
    elif tracker.awaits_record(end):
        result = {"n_records": tracker.n_records - 1}
    else:
        return {"state": UNSURE}
    if header_start := tracker.header_start:
        result |= {
            "header_at": header_start,
            "header": file.read_at(tracker.header_end - header_start, header_start),
        }
    slice_bounds = pairwise(
        [*(split for split in tracker.cuts if split[0] < end), (end, None)]
    )
    return result | {
        "state": SOUND,
        "slices": [
            (lower, upper, n_earlier) for (lower, n_earlier), (upper, _) in slice_bounds
        ],
    }


def _parse_block(slice_bytes: int, file: pa.NativeFile, block: dict) -> list[dict]:
    """Parse a block, assuming its speculative start is correct. Return an empty list if it has no candidate start."""
    codec, offset, limit, size = (
        block[name] for name in ("codec", "offset", "limit", "length")
    )
    if codec is None:
        return [{"state": BROKEN}]
    start = _guess_record_start(file, codec, offset, limit) if offset else 0
    if offset and start == limit:
        return []
    try:
        return [
            _parse_byte_range(
                file,
                block,
                start,
                _guess_record_start(file, codec, limit, size),
                slice_bytes,
            )
        ]
    except ExpatError:
        return [{"state": BROKEN}]
    except ValueError:
        # The parser cannot stream this encoding, so validation is deferred until the whole file is decoded.
        return [{"state": SOUND, "n_records": 0, "slices": [(0, size, 0)]}]


def _flat_map_files(
    rows: DataFrame,
    reader: Callable[[pa.NativeFile, dict], Iterable[dict]],
    fields: dict,
) -> DataFrame:
    """Apply `reader` to the file at each row's `path` and emit one row per result, merged with the input row."""
    schema = pa.schema(fields)

    def process_row(row: dict) -> Iterator[dict]:
        with open_file(row["path"]) as file:
            yield from (row | result for result in reader(file, row))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for batch in batches
            for row in batch.to_pylist()
            for result in process_row(row)
        )
        return (
            pa.RecordBatch.from_pylist(list(chunk), schema)
            for chunk in batched(results, FILES_PER_TASK)
        )

    return rows.mapInArrow(process_batches, from_arrow_schema(schema))


def _validate_and_extend_blocks(blocks: DataFrame, lookahead: int) -> DataFrame:
    """Add each file's `verdict`. If it is UNSURE, merge each invalid block with the next `lookahead` blocks.

    Merged blocks are flagged as `grown`. The verdict is the state of the first block that is not SOUND, since that
    is the last block with a confirmed start.
    """
    file_window = Window.partitionBy("path")
    is_invalid = col("state") != SOUND
    ordered_window = file_window.orderBy("offset")
    block_window = Window.partitionBy("path", "offset")
    first_invalid_state = min_by("state", when(is_invalid, col("offset"))).over(
        file_window
    )
    n_unresolved = count_if(is_invalid & (col("verdict") == UNSURE)).over(
        ordered_window.rowsBetween(-lookahead, -1)
    )
    return (
        blocks.withColumn("verdict", coalesce(first_invalid_state, lit(SOUND)))
        .withColumn("stays", zeroifnull(n_unresolved) == 0)
        .withColumn(
            "offset", F.max(when(col("stays"), col("offset"))).over(ordered_window)
        )
        .withColumns(
            {
                "limit": F.max("limit").over(block_window),
                "grown": count("*").over(block_window) > 1,
            }
        )
        .where("stays")
        .drop("stays")
    )


def parse_file_blocks(
    files: DataFrame, slice_bytes: int = SLICE_BYTES, encoding: str | None = None
) -> DataFrame:
    """Return one metadata row per block of the listed files, with its parse result and its file's `verdict`.

    If the speculative boundaries are correct, a file takes one pass, even if malformed. Otherwise only the blocks around
    a wrong boundary are reparsed. The lookahead doubles each pass, so even a comment spanning many blocks needs few passes.
    """
    listing_size = files.agg(*listing_size_aggregates()).first()
    lookahead = 1

    def parse_blocks(blocks: DataFrame) -> DataFrame:
        repartitioned = repartition_for_reading(
            blocks.select(*_BLOCK_FIELDS), *listing_size
        )
        return _flat_map_files(
            repartitioned,
            partial(_parse_block, slice_bytes),
            _BLOCK_FIELDS | _PARSE_RESULT_FIELDS,
        )

    listing = files.select("path", "modified").repartition(
        get_compute_partition_count(files.sparkSession), "path"
    )
    blocks = stage_as_parquet(
        _validate_and_extend_blocks(
            parse_blocks(
                _flat_map_files(
                    listing,
                    partial(_split_into_blocks, slice_bytes, encoding),
                    _BLOCK_FIELDS,
                )
            ),
            lookahead,
        )
    )
    while not blocks.where("grown").isEmpty():
        unchanged = blocks.where("NOT grown").select(
            *_BLOCK_FIELDS, *_PARSE_RESULT_FIELDS
        )
        lookahead = 2 * lookahead
        blocks = stage_as_parquet(
            _validate_and_extend_blocks(
                unchanged.union(parse_blocks(blocks.where("grown"))), lookahead
            )
        )
    return blocks.drop("grown")


def split_files(
    files: DataFrame, slice_bytes: int = SLICE_BYTES, encoding: str | None = None
) -> DataFrame:
    """Split the listed files at record boundaries into slices of at most `slice_bytes` plus one record.

    A malformed file yields one zero-length slice, so none of its records are used. A file is not split if its
    entities contain markup, or if it uses a multi-byte encoding other than UTF-8 or UTF-16.
    """

    def bytes_or_empty(condition: Column, name: str) -> Column:
        return when(condition, col(name)).otherwise(b"")

    blocks = parse_file_blocks(files, slice_bytes, encoding)
    file_window = Window.partitionBy("path")
    window_columns = {
        "n_before": F.sum("n_records").over(file_window.orderBy("offset"))
        - col("n_records"),
        "header": min_by("header", "header_at").over(file_window),
        "first_header_at": F.min("header_at").over(file_window),
        "closing": F.max("closing").over(file_window),
    }
    start, end, header_offset, size = map(
        col, ("start", "end", "first_header_at", "length")
    )
    valid_slices = as_slices(
        blocks.where(col("verdict") == SOUND)
        .withColumns(window_columns)
        .select("*", inline("slices")),
        whole=end - start == size,
        n_before=col("n_before") + col("n_earlier"),
        offset=start,
        length=end - start,
        # Preserve the header's position relative to the records, since positional parsing depends on it.
        prefix=concat(
            bytes_or_empty(start > 0, "opening"),
            bytes_or_empty(header_offset < start, "header"),
        ),
        suffix=concat(
            bytes_or_empty(header_offset >= end, "header"),
            bytes_or_empty(end < size, "closing"),
        ),
    )
    return valid_slices.union(
        as_slices(
            blocks.where((col("verdict") != SOUND) & (col("offset") == 0)),
            length=lit(0),
        )
    )
