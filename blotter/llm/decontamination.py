"""Benchmark decontamination with a positional inverted index of the training text.

The index is partitioned by document. A *segment* covers a few megabytes of whole documents and stores their terms,
each term's word positions, and the document offsets. Frequent terms are therefore spread across all segments
without skew, and postings are never shuffled. The index is built once and reused for any number of benchmarks.

Benchmark windows (word n-grams) are deduplicated within and across items before they are searched.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    monotonically_increasing_id,
    posexplode,
    sha2,
    sort_array,
)

from blotter.llm.batches import (
    expand,
    vocabulary_indices,
    slices_by_size,
    row_keys,
    run_starts,
    split_words,
    text_slices,
)
from blotter.llm.corpus import wrap_with_key, scan, text_key, utf8
from blotter.llm.frames import STAGING_OPTIONS, merge_spans, materialize, total_length
from blotter.operators.skew import lookup
from blotter.runtime import resolve_output_dir, repartition_if_small

WINDOW_WORDS = 13
# A document is contaminated if at least one in this many words is covered by a match.
WORDS_PER_HIT = 20
SEGMENT_BYTES = 2 << 20
BENCHMARK_BLOCK_BYTES = 4 << 20
WINDOWS_PER_LOOKUP = 1 << 15
CANDIDATES_PER_STEP = 1 << 19
# A posting is packed into one integer: the term ID in the high bits and the word position in this many low bits.
POSITION_BITS = 32
POSITION_MASK = (1 << POSITION_BITS) - 1
SEGMENT_SCHEMA = "documents array<struct<doc_id long, text_key binary, n_words long>>, terms binary, counts binary, gaps binary"
MATCH_SCHEMA = (
    "segment long, document long, doc_id long, item_id string, start long, end long"
)


def _byte_shuffle(values: np.ndarray) -> bytes:
    """Encode 32-bit integers with their bytes grouped by significance, which compresses well when most are small."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _byte_unshuffle(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def _index_segments(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, segment_bytes):
        terms, term_ids, offsets = split_words(batch["text"])
        positions = (
            np.sort(
                term_ids.astype(np.int64) << POSITION_BITS | np.arange(len(term_ids))
            )
            & POSITION_MASK
        )
        documents = batch.drop_columns("text").append_column(
            "n_words", pa.array(np.diff(offsets))
        )
        columns = {
            "documents": pa.ListArray.from_arrays(
                [0, len(batch)], documents.to_struct_array()
            ),
            "terms": [b" ".join(terms.to_pylist())],
            "counts": [_byte_shuffle(np.bincount(term_ids))],
            "gaps": [_byte_shuffle(np.diff(positions, prepend=0))],
        }
        yield pa.record_batch(columns)


def build_index(
    docs: DataFrame, output_dir: str | None = None, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Write the inverted index of `docs` as Parquet to the new directory `output_dir`, and return it as a DataFrame.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    """
    output_dir = resolve_output_dir(docs.sparkSession, output_dir)
    segments = (
        repartition_if_small(docs.select("doc_id", "text"))
        .select(col("doc_id").cast("long"), text_key(), utf8().alias("text"))
        .mapInArrow(partial(_index_segments, segment_bytes), SEGMENT_SCHEMA)
        .withColumn("segment", monotonically_increasing_id())
    )
    # Rows are large, so the Parquet writer must check its buffer size after every row.
    segments.write.options(**STAGING_OPTIONS).option(
        "parquet.page.size.row.check.min", 1
    ).parquet(output_dir)
    return docs.sparkSession.read.schema(segments.schema).parquet(output_dir)


class _Postings:
    """The posting lists of one segment, decoded lazily only if the segment contains all the terms of some window."""

    def __init__(self, segment: pa.RecordBatch):
        self.terms = pa.array(segment["terms"][0].as_py().split(), pa.large_binary())
        self.counts = _byte_unshuffle(segment["counts"][0].as_py()).astype(np.int64)
        self._list_starts = np.cumsum(self.counts) - self.counts
        self._gaps = segment["gaps"][0]

    @cached_property
    def _postings(self) -> np.ndarray:
        positions = np.cumsum(_byte_unshuffle(self._gaps.as_py()), dtype=np.uint32)
        postings = (
            np.repeat(np.arange(len(self.counts)), self.counts) << POSITION_BITS
            | positions
        )
        return np.append(postings, len(self.counts) << POSITION_BITS)

    def positions(self, term_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into `term_ids` and the word position of every occurrence of those terms."""
        term_idx, posting_idx = expand(
            self._list_starts[term_ids], self.counts[term_ids]
        )
        return term_idx, self._postings[posting_idx] & POSITION_MASK

    def next_position(
        self, term_ids: np.ndarray, min_positions: np.ndarray
    ) -> np.ndarray:
        """Return each term's first position at or after `min_positions`, or an out-of-range value if there is none."""
        next_postings = self._postings[
            np.searchsorted(self._postings, (term_ids << POSITION_BITS) + min_positions)
        ]
        return next_postings - (term_ids << POSITION_BITS)


def _intersect(
    postings: _Postings, phrases: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the phrase index, start and end of each in-order phrase match with at most `slop` intervening words."""
    rarest_first = np.argsort(postings.counts[phrases], axis=1)
    phrase_idx, position = postings.positions(
        phrases[np.arange(len(phrases)), rarest_first[:, 0]]
    )
    max_start = position - rarest_first[phrase_idx, 0]
    seed_idx, start = expand(
        np.maximum(max_start - slop, 0), np.clip(max_start + 1, 0, slop + 1)
    )
    phrase_idx = phrase_idx[seed_idx]
    for offsets in rarest_first.T[1:]:
        expected = start + offsets[phrase_idx]
        within_slop = (
            postings.next_position(phrases[phrase_idx, offsets[phrase_idx]], expected)
            <= expected + slop
        )
        phrase_idx = phrase_idx[within_slop]
        start = start[within_slop]
    if not slop:
        return phrase_idx, start, start + phrases.shape[1]
    phrase_idx, start = np.unique(np.stack([phrase_idx, start]), axis=1)
    end = start
    for offset, term_ids in enumerate(phrases.T):
        position = postings.next_position(term_ids[phrase_idx], end)
        in_order = position <= start + (offset and offset + slop)
        phrase_idx = phrase_idx[in_order]
        start = start[in_order]
        end = position[in_order] + 1
    return phrase_idx, start, end


def _window_item_lists(
    window_idx: np.ndarray, item_idx: np.ndarray, n_items: int
) -> tuple[np.ndarray, pa.Array]:
    """Group items by window and dictionary-encode the lists. Return each window's list ID and the distinct lists."""
    pairs = np.unique(window_idx << 32 | item_idx)
    starts = run_starts(pairs >> 32)
    item_idx = pairs & 0xFFFFFFFF
    ends = np.append(starts, len(pairs))[1:]
    list_ids = item_idx[starts]
    lists = {(i,): i for i in range(n_items)}
    for window in np.flatnonzero(ends - starts > 1):
        list_ids[window] = lists.setdefault(
            tuple(item_idx[starts[window] : ends[window]].tolist()), len(lists)
        )
    return list_ids, pa.array(list(lists), pa.list_(pa.int64()))


@dataclass(frozen=True)
class _Windows:
    """The distinct windows of a block of benchmark items, each a slice of `words` given by `start` and `length`.

    `owner_lists[owners]` lists the items that contain each window, as indices into `item_ids`.
    """

    item_ids: pa.Array
    terms: pa.Array
    words: np.ndarray
    start: np.ndarray
    length: np.ndarray
    owners: np.ndarray
    owner_lists: pa.Array

    @classmethod
    def of(cls, items: list[tuple[str, bytes]], window_words: int) -> "_Windows":
        terms, term_ids, offsets = split_words(
            pa.array([text for _, text in items], pa.binary())
        )
        word_counts = np.diff(offsets)
        lengths = np.minimum(word_counts, window_words)
        item_idx, start = expand(
            offsets[:-1], np.minimum(word_counts, word_counts - lengths + 1)
        )
        length = lengths[item_idx]
        item_ids = pa.array([item_id for item_id, _ in items], pa.string())
        keys = row_keys(
            (term_ids.take(start + i, mode="clip") + 1) * (i < length)
            for i in range(window_words)
        )
        _, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
        return cls(
            item_ids,
            terms,
            term_ids,
            start[first],
            length[first],
            *_window_item_lists(inverse, item_idx, len(items))
        )

    def phrases(
        self, postings: _Postings, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield item list IDs and term IDs for the windows whose terms all occur in a segment, in bounded chunks."""
        term_ids = vocabulary_indices(postings.terms, self.terms)[self.words]
        n_missing = np.concatenate([[0], np.cumsum(term_ids < 0)])
        has_all_terms = n_missing[self.start + self.length] == n_missing[self.start]
        for length in np.unique(self.length[has_all_terms]):
            candidates = np.flatnonzero(has_all_terms & (self.length == length))
            for windows in np.array_split(
                candidates, len(candidates) // WINDOWS_PER_LOOKUP + 1
            ):
                phrases = term_ids[self.start[windows, None] + np.arange(length)]
                for chunk in slices_by_size(
                    postings.counts[phrases].min(axis=1) * (slop + 1),
                    CANDIDATES_PER_STEP,
                ):
                    yield self.owners[windows[chunk]], phrases[chunk]

    def items(self, list_ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Explode item lists into (index into `list_ids`, item index) arrays, in bounded chunks."""
        offsets = self.owner_lists.offsets.to_numpy()
        values = self.owner_lists.values.to_numpy()
        sizes = offsets[list_ids + 1] - offsets[list_ids]
        for chunk in slices_by_size(sizes, CANDIDATES_PER_STEP):
            parent_idx, value_idx = expand(offsets[list_ids[chunk]], sizes[chunk])
            yield chunk.start + parent_idx, values[value_idx]


class _SegmentSearch:
    """A search of one segment for the windows of one block. Positions are relative to the start of the segment."""

    def __init__(self, segment: pa.RecordBatch, windows: _Windows, slop: int):
        self._segment = segment
        self._windows = windows
        self._slop = slop
        self._documents = segment["documents"].flatten()
        self._bounds = np.append(
            0, np.cumsum(self._documents.field("n_words").to_numpy())
        )

    def _document(self, position: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._bounds, position, "right") - 1

    def _occurrences(self) -> Iterator[np.ndarray]:
        """Yield the document index, item list ID, start and end of each occurrence, in chunks."""
        postings = _Postings(self._segment)
        for list_ids, phrases in self._windows.phrases(postings, self._slop):
            phrase_idx, start, end = _intersect(postings, phrases, self._slop)
            doc_idx = self._document(start)
            yield np.stack([doc_idx, list_ids[phrase_idx], start, end])[
                :, end <= self._bounds[doc_idx + 1]
            ]

    def _rows(
        self, doc_idx: np.ndarray, item_idx: np.ndarray | None, *span: np.ndarray
    ) -> pa.RecordBatch:
        null_positions = pa.nulls(len(doc_idx), pa.int64())
        start, end = (
            (bound - self._bounds[doc_idx] for bound in span)
            if span
            else (null_positions, null_positions)
        )
        columns = {
            "segment": np.repeat(self._segment["segment"].to_numpy(), len(doc_idx)),
            "document": doc_idx,
            "doc_id": self._documents.field("doc_id").take(doc_idx),
            "item_id": (
                pa.nulls(len(doc_idx), pa.string())
                if item_idx is None
                else self._windows.item_ids.take(item_idx)
            ),
        }
        return pa.record_batch(columns | {"start": start, "end": end})

    def matches(self) -> Iterator[pa.RecordBatch]:
        for doc_idx, list_ids, start, end in self._occurrences():
            for match_idx, item_idx in self._windows.items(list_ids):
                yield self._rows(
                    doc_idx[match_idx], item_idx, start[match_idx], end[match_idx]
                )

    def hits(self) -> Iterator[pa.RecordBatch]:
        max_end_by_start = np.zeros(self._bounds[-1], np.int64)
        doc_list_pairs = np.zeros(0, np.int64)
        for doc_idx, list_ids, start, end in self._occurrences():
            np.maximum.at(max_end_by_start, start, end)
            doc_list_pairs = np.union1d(doc_list_pairs, doc_idx << 32 | list_ids)
        if not len(doc_list_pairs):
            return
        starts = np.flatnonzero(max_end_by_start)
        ends = np.maximum.accumulate(max_end_by_start[starts])
        is_new_span = np.append(True, starts[1:] >= ends[:-1])
        yield self._rows(
            self._document(starts[is_new_span]),
            None,
            starts[is_new_span],
            ends[np.roll(is_new_span, -1)],
        )
        for pair_idx, item_idx in self._windows.items(doc_list_pairs & 0xFFFFFFFF):
            doc_item_pairs = np.unique(doc_list_pairs[pair_idx] >> 32 << 32 | item_idx)
            yield self._rows(doc_item_pairs >> 32, doc_item_pairs & 0xFFFFFFFF)


def _search_segments(
    block: Broadcast, slop: int, report: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    windows = _Windows(**block.value)
    for segment in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        yield from report(_SegmentSearch(segment, windows, slop))


def _item_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str, bytes]]]:
    """Yield blocks of at most `block_bytes`, or of one oversized item. An empty benchmark yields one empty block."""
    block, size = [], 0
    for item_id, text in benchmark.select(
        col("item_id").cast("string"), utf8()
    ).toLocalIterator():
        if block and size + len(text) > block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, bytes(text)))
        size += len(text) + 1
    yield block


def _search(
    index: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    slop: int,
    block_bytes: int,
    report: Callable,
) -> DataFrame:
    if window_words < 1 or slop < 0:
        raise ValueError("window_words must be positive and slop must not be negative")
    results = []
    for items in _item_blocks(benchmark, block_bytes):
        # Broadcasts pickle classes by reference rather than by value, so send only the arrays.
        block = index.sparkSession.sparkContext.broadcast(
            vars(_Windows.of(items, window_words))
        )
        results.append(
            materialize(
                index.mapInArrow(
                    partial(_search_segments, block, slop, report), MATCH_SCHEMA
                )
            )
        )
        block.unpersist()
    return reduce(DataFrame.unionByName, results)


def find_matches(
    index: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return each distinct benchmark window match: `doc_id`, `item_id` as a string, and word span [`start`, `end`).

    A window is `window_words` consecutive words of an item, or all the words of a shorter item. Up to `slop`
    intervening words are allowed; the shortest match from each start is returned. `segment` and `document`
    identify the indexed row. The benchmark is broadcast in blocks of `block_bytes`, with one index scan per block.
    """
    return _search(
        index, benchmark, window_words, slop, block_bytes, _SegmentSearch.matches
    ).distinct()


def find_hits(
    index: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return the matches of `find_matches`, pre-aggregated within each task for `measure_contamination`.

    Each document gets one row with a null item per merged span of overlapping matches, and one row with a null span
    per matched item. The row count therefore grows with the sum of items and occurrences rather than their product.
    """
    return _search(
        index, benchmark, window_words, slop, block_bytes, _SegmentSearch.hits
    )


def measure_contamination(
    index: DataFrame, matches: DataFrame, words_per_hit: int = WORDS_PER_HIT
) -> DataFrame:
    """Return `doc_id`, `text_key`, `n_words`, `n_hit`, sorted `item_ids` and `contaminated` for each indexed row.

    `n_hit` counts the words covered by any match. A document is contaminated if at least one in `words_per_hit`
    words is covered. Null and empty texts have no words, and long texts are not truncated. Rows with null or
    duplicate IDs are evaluated independently. Items with the same ID count once; items with a null ID contribute to
    `n_hit` but are not listed. Other columns are ignored. An empty corpus yields no rows, and an empty benchmark
    yields no hits.
    """
    join_keys = ["segment", "document"]
    hits = merge_spans(matches.select(*join_keys, "start", "end").dropna(), *join_keys)
    items = matches.groupBy(*join_keys).agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    n_hit, n_words = col("n_hit"), col("n_words")
    return (
        index.select("segment", posexplode("documents").alias("document", "entry"))
        .join(materialize(hits.join(items, join_keys)), join_keys, "left")
        .select(
            "entry.*",
            total_length("spans").alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
        .withColumn("contaminated", (n_hit > 0) & (words_per_hit * n_hit >= n_words))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows of `docs` that are contaminated by exact 13-word matches, preserving all columns."""
    index = build_index(docs)
    contaminated_keys = (
        measure_contamination(index, find_hits(index, benchmark))
        .filter("contaminated")
        .select("text_key")
        .distinct()
    )
    return lookup(
        wrap_with_key(docs, text_key()),
        materialize(contaminated_keys),
        ["text_key"],
        "row.doc_id",
        "left_anti",
    ).select("row.*")


def run_contamination_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many words of each document are covered by 13-word benchmark matches, and which items matched."""
    index = build_index(scan(spark, input_dir, "documents"))
    return measure_contamination(
        index, find_hits(index, scan(spark, input_dir, "benchmark"))
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
