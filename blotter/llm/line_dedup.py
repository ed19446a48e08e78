"""Deduplicate runs of lines by winnowing (Schleimer, Wilkerson and Aiken, 2003), keeping the first occurrence.

A run of lines qualifies if it has `min_words` words, or `min_lines` lines totaling `word_floor` words. A *window*
is a minimal qualifying run, scanning forward from its first line or backward from its last. Every repeated run is a
union of repeated windows, and identical windows have the same minimum line hash. These minima are the
fingerprints: joining on them alone cannot miss a duplicate.

Each occurrence of a fingerprint is joined to its earliest occurrence, and the match is extended line by line in both
directions. Windows inside the match are duplicates. A window that extends past the match cannot equal a window of the
earliest occurrence, so these windows are then deduplicated among themselves. No step compares all pairs.

The remaining case is a single line in a repeated *passage* that starts and ends partway through other lines. At least
half of the context it needs to reach `min_words` lies on one side, so the line is hashed with that many words on each
side in turn. Passages are compared only where such an *anchor* recurs at a line that no repeated window covers.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import astuple, dataclass
from itertools import accumulate, batched, chain, starmap

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    inline,
    length,
    lit,
    octet_length,
    replace,
    sequence,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from blotter.llm.batches import text_slices
from blotter.llm.corpus import (
    document_key,
    wrap_with_key,
    nulls_last,
    rewritten,
    scan,
    utf8,
)
from blotter.llm.frames import merge_spans, never_broadcast, materialize, total_length
from blotter.operators.skew import salted_join
from blotter.runtime import repartition_if_small, get_compute_partition_count

MIN_WORDS = 50
MIN_LINES = 2
# Runs with fewer words in total, such as two closing brackets, repeat by chance.
WORD_FLOOR = 5
HASH_BYTES = 16
WINNOW_BYTES = 1 << 20
MARKS_PER_BATCH = 1 << 13
# A window covers lines [start, end) of the text, with `left` lines before its fingerprint and `right` after it.
WINDOW = pa.struct({name: pa.int32() for name in ("left", "right", "start", "end")})
# A marker covers lines [line, end). Markers for window minima carry their windows and the other line hashes in
# them, concatenated nearest first. These fields are null for anchors.
MARKS = pa.schema(
    {
        "doc_id": pa.int64(),
        "document_key": pa.binary(),
        "line": pa.int32(),
        "end": pa.int32(),
        "fingerprint": pa.binary(),
        "before": pa.binary(),
        "after": pa.binary(),
        "windows": pa.list_(WINDOW),
    }
)
# One row for each of the `n_passages` passages that contain a line.
PASSAGES = pa.schema([*list(MARKS)[:5], pa.field("n_passages", pa.int32())])


@dataclass(frozen=True)
class RepeatThresholds:
    """Minimum sizes at which repeated text is removed as a duplicate."""

    min_words: int = MIN_WORDS
    min_lines: int = MIN_LINES
    word_floor: int = WORD_FLOOR

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("min_lines, word_floor and min_words must be positive")

    def windows(self, word_offsets: list[int]) -> Iterator[tuple[int, int]]:
        """Return the minimal runs [start, end) that meet the thresholds, given the word offset of each line."""
        windows = {}
        for boundary, offset in enumerate(word_offsets):
            line_bound = max(
                bisect_left(word_offsets, offset + self.word_floor),
                boundary + self.min_lines,
            )
            windows[
                boundary,
                min(bisect_left(word_offsets, offset + self.min_words), line_bound),
            ] = None
            line_bound = min(
                bisect_right(word_offsets, offset - self.word_floor) - 1,
                boundary - self.min_lines,
            )
            windows[
                max(
                    bisect_right(word_offsets, offset - self.min_words) - 1, line_bound
                ),
                boundary,
            ] = None
        return (
            (start, end)
            for start, end in windows
            if start >= 0 and end < len(word_offsets)
        )


class Lines:
    """The stripped, non-blank lines of a text. Marker and passage tuples hold the columns from `line` onward."""

    def __init__(self, text: bytes, thresholds: RepeatThresholds):
        lines = [line.strip() for line in text.split(b"\n")]
        self.numbers = [
            *(number for number, line in enumerate(lines) if line),
            len(lines),
        ]
        self.lines = list(filter(None, lines))
        self.rule = thresholds
        tokens = [line.split() for line in self.lines]
        self.words = list(chain.from_iterable(tokens))
        self.reached = list(accumulate(map(len, tokens), initial=0))
        self.lacking = [thresholds.min_words - len(words) for words in tokens]

    def winnow(self) -> Iterator[tuple]:
        """Yield a marker for each line that has the minimum hash in at least one window."""
        hashes = list(map(xxh3_128_digest, self.lines))
        numbers = self.numbers
        windows_by_line = defaultdict(list)
        for start, end in self.rule.windows(self.reached):
            line = hashes.index(min(hashes[start:end]), start)
            windows_by_line[line].append(
                (line - start, end - 1 - line, numbers[start], numbers[end])
            )
        for line, windows in windows_by_line.items():
            left_sizes, right_sizes, *_ = zip(*windows)
            before = hashes[line - max(left_sizes) : line][::-1]
            after = hashes[line + 1 : line + 1 + max(right_sizes)]
            yield numbers[line], numbers[line + 1], hashes[line], b"".join(
                before
            ), b"".join(after), windows

    def _in_context(
        self, line: int, n_words: int, left_sizes: Iterable[int]
    ) -> Iterator[tuple]:
        """Hash a line with `n_words` words of context, once for each count of preceding words in `left_sizes`."""
        line_start, line_end = self.reached[line : line + 2]
        for left in left_sizes:
            if left <= line_start and (end := line_end + n_words - left) <= len(
                self.words
            ):
                parts = (
                    b" ".join(self.words[line_start - left : line_start]),
                    self.lines[line],
                    b" ".join(self.words[line_end:end]),
                )
                yield self.numbers[line], self.numbers[line + 1], xxh3_128_digest(
                    b"\n".join(parts)
                )

    def anchors(self) -> Iterator[tuple]:
        for line, words_needed in enumerate(self.lacking):
            if words_needed > 0 and len(self.words) >= self.rule.min_words:
                n_context = (words_needed + 1) // 2
                yield from (
                    (*anchor, None, None, None)
                    for anchor in self._in_context(line, n_context, (0, n_context))
                )

    def passages(self, numbers: list[int]) -> Iterator[tuple]:
        for line in (bisect_left(self.numbers, number) for number in numbers):
            line_passages = list(
                self._in_context(
                    line, self.lacking[line], range(self.lacking[line] + 1)
                )
            )
            yield from ((*passage, len(line_passages)) for passage in line_passages)


def _extract_markers(
    texts: DataFrame,
    extract_fn: Callable[[dict], Iterable[tuple]],
    schema: pa.Schema = MARKS,
) -> DataFrame:
    """Flat-map `extract_fn` over the rows of `texts`, prefixing each result with `doc_id` and `document_key`."""

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        docs = (
            doc
            for batch in text_slices(batches, WINNOW_BYTES)
            for doc in batch.to_pylist()
        )
        markers = (
            (doc["doc_id"], doc["document_key"], *marker)
            for doc in docs
            for marker in extract_fn(doc)
        )
        for rows in batched(markers, MARKS_PER_BATCH):
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    return texts.mapInArrow(extract_partition, from_arrow_schema(schema))


def _position_key() -> Column:
    return nulls_last("doc_id", "document_key", "line").alias("place")


def _with_earliest(df: DataFrame, key: str, *value_cols: str) -> DataFrame:
    """Keep rows with a duplicate `key`, attach the `earliest` row's `value_cols`, and flag the others as `later`."""
    earliest = materialize(
        df.groupBy(key)
        .agg(
            F.min(struct(_position_key(), *value_cols)).alias("earliest"),
            count("*").alias("count"),
        )
        .where("count > 1")
    )
    joined = salted_join(df, earliest, [key], _position_key(), counts=earliest)
    return joined.withColumn("later", _position_key() != col("earliest.place"))


def _nearest_line_hashes(side: str, n_lines: Column) -> Column:
    return substring(side, 1, n_lines * HASH_BYTES)


def _match_extension(side: str) -> Column:
    """Count the consecutive lines on one side that match the earliest occurrence."""
    lengths = sequence(lit(0), (length(side) / HASH_BYTES).cast("int"))
    return array_max(
        F.filter(
            lengths,
            lambda n: _nearest_line_hashes(side, n)
            == _nearest_line_hashes(f"earliest.{side}", n),
        )
    )


def _prepare_texts(docs: DataFrame) -> DataFrame:
    repartitioned = repartition_if_small(docs.select("doc_id", "text"))
    return repartitioned.select(
        col("doc_id").cast("long"), document_key(), utf8().alias("text")
    )


def _repeated_markers(markers: DataFrame) -> DataFrame:
    """Return the markers with a duplicate fingerprint, adding the match lengths `matched_left` and `matched_right`."""
    match_lengths = {
        "matched_left": _match_extension("before"),
        "matched_right": _match_extension("after"),
    }
    joined = _with_earliest(materialize(markers), "fingerprint", "before", "after")
    return materialize(joined.withColumns(match_lengths).drop("earliest"))


def _repeated_windows(recurring: DataFrame) -> DataFrame:
    """Return the document and line span [`start`, `end`) of each window that duplicates an earlier one."""
    left = col("left")
    right = col("right")
    span_cols = ["doc_id", "document_key", "start", "end"]
    is_matched = (left <= col("matched_left")) & (right <= col("matched_right"))
    # No line before a window's minimum has the same hash, so this concatenation uniquely identifies its content.
    content = concat(
        _nearest_line_hashes("before", left),
        "fingerprint",
        _nearest_line_hashes("after", right),
    )
    windows = recurring.where("later").drop("end").select("*", inline("windows"))
    unmatched = _with_earliest(
        windows.where(~is_matched).select(*span_cols, "line", content.alias("content")),
        "content",
    )
    return (
        windows.where(is_matched)
        .select(span_cols)
        .union(unmatched.where("later").select(span_cols))
    )


def _lines_in_passages(
    partitioned_docs: DataFrame,
    anchors: DataFrame,
    runs: DataFrame,
    thresholds: RepeatThresholds,
) -> DataFrame:
    """Return the lines outside `runs` for which an anchor and at least one enclosing passage also occur earlier.

    Lines are joined individually, so the cost of a lookup does not grow with document length.
    """
    line_keys = ["document_key", "line"]
    covered = runs.select(
        "document_key", explode(sequence("start", col("end") - 1)).alias("line")
    )
    duplicate_anchors = anchors.where("later").select(
        *line_keys, "end", "fingerprint", "count"
    )
    candidates = materialize(
        duplicate_anchors.join(covered.hint("merge"), line_keys, "left_anti")
    )
    key_counts = candidates.select("fingerprint", "count").distinct()
    matches = salted_join(
        anchors,
        key_counts.drop("count"),
        ["fingerprint"],
        _position_key(),
        counts=key_counts,
    )
    lines = never_broadcast(
        matches.groupBy("document_key").agg(collect_set("line").alias("lines"))
    )

    def extract_passages(doc: dict) -> Iterator[tuple]:
        return Lines(doc["text"], thresholds).passages(doc["lines"])

    # Spark reuses an exchange only if its consumers read the same columns, and the line removal step reads whole rows.
    row_length = length(col("row").cast("string"))
    doc_id = col("row.doc_id").cast("long").alias("doc_id")
    text = utf8("row.text").alias("text")
    texts = partitioned_docs.join(lines, "document_key").select(
        doc_id, "document_key", text, "lines", row_length
    )
    first_occurrences = (
        _extract_markers(texts, extract_passages, PASSAGES)
        .groupBy("fingerprint")
        .agg(F.min(struct(_position_key(), "n_passages")).alias("first"))
        .groupBy("first.place.document_key", "first.place.line", "first.n_passages")
        .count()
        .where("count = n_passages")
    )
    return candidates.join(
        first_occurrences.hint("merge"), line_keys, "left_anti"
    ).select(*line_keys, "end")


def _partition_by_document(docs: DataFrame) -> DataFrame:
    """Wrap each document in a `row` struct and repartition by `document_key`. This is the only shuffle of the texts."""
    # A non-nullable key prevents joins from pushing their inferred null filters below the shuffle.
    key = coalesce(document_key(), lit(b"")).alias("document_key")
    return wrap_with_key(docs, key).repartition(
        get_compute_partition_count(docs.sparkSession), "document_key"
    )


def repeated_runs(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    min_lines: int = MIN_LINES,
    word_floor: int = WORD_FLOOR,
) -> DataFrame:
    """Return the zero-based line `spans` that duplicate an earlier run or passage, per affected `document_key`."""
    thresholds = RepeatThresholds(min_words, min_lines, word_floor)

    def extract_minima_and_anchors(doc: dict) -> Iterator[tuple]:
        lines = Lines(doc["text"], thresholds)
        return chain(lines.winnow(), lines.anchors())

    recurring = _repeated_markers(
        _extract_markers(_prepare_texts(docs), extract_minima_and_anchors)
    )
    runs = materialize(_repeated_windows(recurring).drop("doc_id").distinct())
    passage_lines = _lines_in_passages(
        _partition_by_document(docs),
        recurring.where("windows IS NULL"),
        runs,
        thresholds,
    )
    return merge_spans(runs.union(passage_lines.distinct()), "document_key")


def _remove_lines(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    def remove_spans(
        text: bytes | None, starts: list[int], ends: list[int]
    ) -> bytes | None:
        if text is None:
            return None
        lines = text.split(b"\n")
        return b"\n".join(
            line
            for start, end in zip([0, *ends], [*starts, len(lines)])
            for line in lines[start:end]
        )

    rows = zip((text.as_py() for text in texts), starts.to_pylist(), ends.to_pylist())
    return pa.array(starmap(remove_spans, rows), pa.binary(), size=len(texts))


def _deduplicate_rows(
    docs: DataFrame, min_words: int, min_lines: int, word_floor: int
) -> DataFrame:
    """Return each input `row` with its removed `spans` (null if there are none) and its deduplicated `text`."""
    has_duplicates = col("spans").isNotNull()
    original_text = when(has_duplicates, col("row.text").cast("binary"))
    deduped_text = arrow_udf(_remove_lines, "binary")(
        original_text, "spans.start", "spans.end"
    ).cast("string")
    return (
        _partition_by_document(docs)
        .join(
            repeated_runs(docs, min_words, min_lines, word_floor).hint("merge"),
            "document_key",
            "left",
        )
        .select(
            "row",
            "spans",
            when(has_duplicates, deduped_text).otherwise(col("row.text")).alias("text"),
        )
    )


def delete_repeated_runs(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    min_lines: int = MIN_LINES,
    word_floor: int = WORD_FLOOR,
) -> DataFrame:
    """Remove every complete line of a passage or run of lines that also occurs at an earlier position.

    A passage needs at least `min_words` words. It may start and end mid-line; words in those partial lines count
    but are not removed. A run needs at least `min_lines` complete lines totaling at least `word_floor` words.

    Returns one row per input row: `doc_id`, `n_lines`, `n_removed` lines, the removed `runs` of line numbers and the
    remaining `text`. Occurrences are ordered by ID and line, and evaluated against the original input. Lines are
    stripped of surrounding whitespace and compared by 128-bit hash. Blank lines are grouped with the preceding line
    and are not compared.

    Null and empty texts have no lines and are left unchanged; long texts are not truncated. Null IDs sort last, and
    different texts with the same ID are ordered by digest. Rows with the same ID and text count as one occurrence,
    so each gets the same result. Other columns are ignored, and empty input yields empty output.
    """
    n_newlines = octet_length("row.text") - octet_length(replace("row.text", lit("\n")))
    n_lines = when(col("row.text") != "", n_newlines + 1).otherwise(0)
    return _deduplicate_rows(
        docs.select("doc_id", "text"), min_words, min_lines, word_floor
    ).select(
        "row.doc_id",
        n_lines.cast("long").alias("n_lines"),
        total_length("spans").alias("n_removed"),
        coalesce("spans", array()).alias("runs"),
        "text",
    )


def without_repeated_runs(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    min_lines: int = MIN_LINES,
    word_floor: int = WORD_FLOOR,
) -> DataFrame:
    """Deduplicate the text of `docs`, preserving all columns. Drop documents whose words were all removed."""
    deduped = _deduplicate_rows(docs, min_words, min_lines, word_floor).where(
        col("spans").isNull() | col("text").rlike(r"\S")
    )
    return deduped.withColumn(
        "row", rewritten(docs, col("spans").isNotNull(), col("text"))
    ).select("row.*")


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate runs of lines, and lines in duplicate 50-word passages, keeping the first occurrence."""
    return delete_repeated_runs(scan(spark, folder, "documents"))
