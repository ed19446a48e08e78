"""Exact substring deduplication with a distributed enhanced suffix array.

The suffix array is sharded by minimizer. Each window of `min_length` bytes is keyed by the smallest hash of its
shorter substrings, so suffixes that share a window land in the same shard. Adjacent windows with the same minimizer
are shuffled together as a *segment*, and segments whose minimizer occurs only once are pruned before that shuffle.
Each shard sorts its suffixes, computes their longest common prefixes (LCP) and scans the LCP interval tree for maximal
repeats (Abouelhoda, Kurtz and Ohlebusch, 2004). Hashes are only used for partitioning and pruning; matches are
verified by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    least,
    lit,
    sequence,
    sha2,
    size,
    struct,
    substring,
    xxhash64,
)

from blotter.llm.batches import (
    expand,
    flatten_bytes,
    run_starts,
    text_slices,
    rebatch_by_key,
)
from blotter.llm.corpus import digest, scan, text_key, utf8
from blotter.llm.frames import (
    first_n_per_key,
    merge_spans,
    never_broadcast,
    materialize,
    total_length,
)
from blotter.operators.skew import lookup, salted_join
from blotter.runtime import repartition_if_small, get_compute_partition_count

MIN_LENGTH = 200
SEGMENTS_PER_SHARD = 2048
CHUNK_BYTES = 1 << 17
HASH_BASE = 0x9E3779B97F4A7C15
POSITION_MASK = np.uint64((1 << 24) - 1)
# Sentinel left context for a suffix at the start of its segment, or an interval with differing preceding bytes.
DIVERSE = -1


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial rolling hash of every substring of `length` bytes."""
    bases = HASH_BASE, pow(HASH_BASE, -1, 1 << 64)
    powers, inverse_powers = (
        np.cumprod(np.full(len(data) + 1, base, np.uint64)) for base in bases
    )
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * inverse_powers[:-1], out=prefix_sums[1:])
    return (prefix_sums[length:] - prefix_sums[:-length]) * powers[length:]


def _window_minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the leftmost minimum in every sliding window of `width` hashes."""
    minima = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima & POSITION_MASK


def _mark_segments(
    min_length: int, anchor_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each segment's location, its minimizer and the number of times that minimizer occurs in it."""
    width = min_length - anchor_length + 1
    for batch in text_slices(batches, CHUNK_BYTES):
        data, offsets = flatten_bytes(batch["text"])
        hashes = _rolling_hashes(data, anchor_length)
        anchors = _window_minimizers(hashes, width)
        window_ends = offsets[1:] - min_length + 1
        bounds = np.sort(
            np.concatenate([run_starts(anchors), offsets[:-1], window_ends])
        )
        row = np.searchsorted(offsets, bounds[:-1], "right") - 1
        is_valid = (bounds[:-1] < bounds[1:]) & (
            bounds[1:] <= window_ends[np.minimum(row, len(batch) - 1)]
        )
        row = row[is_valid]
        first = bounds[:-1][is_valid]
        last = bounds[1:][is_valid] - 1
        minimizers = hashes[anchors[first]].view(np.int64)
        starts = first - offsets[row]
        # Periodic text repeats the same minimizer once per period, so merge these adjacent runs into one segment.
        first_runs = run_starts(row, minimizers, starts // width)
        n_anchors = np.diff(first_runs, append=len(row))
        columns = {
            "draw": batch["draw"].take(row[first_runs]),
            "text_key": batch["text_key"].take(row[first_runs]),
            "start": starts[first_runs] + batch["offset"].to_numpy()[row[first_runs]],
            "length": last[first_runs + n_anchors - 1] - first[first_runs] + min_length,
            "minimizer": minimizers[first_runs],
            "n_anchors": n_anchors,
        }
        yield pa.record_batch(columns)


def _shared_segments(
    texts: DataFrame, min_length: int, anchor_length: int
) -> DataFrame:
    """Return the segments whose minimizer occurs more than once, with their locations."""
    texts = texts.filter(F.length("text") >= min_length)
    offsets = sequence(lit(0), F.length("text") - min_length, lit(CHUNK_BYTES))
    locations = (
        texts.withColumn("offset", explode(offsets))
        .withColumn(
            "text", substring("text", col("offset") + 1, CHUNK_BYTES + min_length - 1)
        )
        .mapInArrow(
            partial(_mark_segments, min_length, anchor_length),
            "draw long, text_key binary, start long, length long, minimizer long, n_anchors long",
        )
    )
    repeated = materialize(
        locations.groupBy("minimizer")
        .agg(F.sum("n_anchors").alias("count"))
        .filter("count > 1")
    )
    candidates = (
        salted_join(
            locations,
            repeated,
            ["minimizer"],
            struct("draw", "start"),
            "left_semi",
            counts=repeated,
        )
        .groupBy("text_key")
        .agg(collect_set(struct("minimizer", "start", "length")).alias("marks"))
    )
    segment = substring("text", col("start") + 1, col("length"))
    # Results are joined back to documents on `text_key`, so two copies of each text are enough.
    return (
        first_n_per_key(texts.drop("draw"), "text_key", 2)
        .join(never_broadcast(candidates), "text_key")
        .select("text_key", "text", inline("marks"))
        .select("text_key", "start", "minimizer", segment.alias("segment"))
    )


def common_prefix(first: bytes, second: bytes) -> int:
    length = min(len(first), len(second))
    difference = int.from_bytes(first[:length]) ^ int.from_bytes(second[:length])
    return length - (difference.bit_length() + 7) // 8


def maximal_intervals(
    suffixes: list[bytes], left_bytes: list[int], min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the maximal repeats in sorted `suffixes`, innermost first, as (length, first rank, last rank + 1).

    A single stack-based pass over the LCP array traverses the interval tree bottom-up. Every interval is
    right-maximal; it is also left-maximal if the bytes preceding its suffixes (`left_bytes`) differ.
    """
    stack = [[0, 0, DIVERSE]]
    lcp_lengths = chain(starmap(common_prefix, pairwise(suffixes)), [0])
    for rank, (left_byte, lcp) in enumerate(zip(left_bytes, lcp_lengths)):
        first = rank
        while lcp < stack[-1][0]:
            length, first, interval_left_byte = stack.pop()
            left_byte = left_byte if left_byte == interval_left_byte else DIVERSE
            if left_byte == DIVERSE and length >= min_length:
                yield length, first, rank + 1
        if lcp > stack[-1][0]:
            stack.append([lcp, first, left_byte])
        elif stack[-1][2] != left_byte:
            stack[-1][2] = DIVERSE


def _find_candidate_suffixes(
    data: np.ndarray, offsets: np.ndarray, is_duplicate: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment, position and left context of suffixes whose first window is a left-diverse repeat.

    Only these can start a maximal repeat. Segments flagged by `is_duplicate` contribute their first suffix twice.
    """
    row, position = expand(offsets[:-1], np.diff(offsets) - min_length + 1)
    row = np.append(row, np.flatnonzero(is_duplicate))
    position = np.append(position, offsets[:-1][is_duplicate])
    window_hashes = _rolling_hashes(data, min_length)[position]
    order = np.argsort(window_hashes)
    row = row[order]
    position = position[order]
    group_starts = run_starts(window_hashes[order])
    left_bytes = np.where(
        position == offsets[row], DIVERSE, data[position - 1].astype(np.int16)
    )
    min_left = np.minimum.reduceat(left_bytes, group_starts)
    max_left = np.maximum.reduceat(left_bytes, group_starts)
    group_sizes = np.diff(group_starts, append=len(row))
    is_candidate = np.repeat(
        (group_sizes > 1) & ((min_left == DIVERSE) | (min_left != max_left)),
        group_sizes,
    )
    return row[is_candidate], position[is_candidate], left_bytes[is_candidate]


def _scan_shards(
    min_length: int, nested: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the longest maximal repeat at each segment position, omitting those contained in others unless `nested`."""
    for batch in rebatch_by_key(batches, "minimizer", SEGMENTS_PER_SHARD // 2):
        data, offsets = flatten_bytes(batch["segment"])
        row, position, left_bytes = _find_candidate_suffixes(
            data, offsets, batch["count"].to_numpy() > 1, min_length
        )
        content = data.tobytes()
        suffixes = [
            content[start:end]
            for start, end in zip(position.tolist(), offsets[row + 1].tolist())
        ]
        order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
        intervals = list(
            maximal_intervals(
                [suffixes[idx] for idx in order], left_bytes[order].tolist(), min_length
            )
        )
        row, position, max_lengths = (
            row[order],
            position[order],
            np.zeros(len(order), np.int64),
        )
        for length, first, end in reversed(intervals):
            max_lengths[first:end] = length
        rank = np.flatnonzero(max_lengths)
        if not nested:
            rank = rank[np.argsort(position[rank])]
            rank = rank[
                run_starts(np.maximum.accumulate(position[rank] + max_lengths[rank]))
            ]
        start, length = position[rank] - offsets[row[rank]], max_lengths[rank]
        yield pa.record_batch(
            {
                "text_key": batch["text_key"].take(row[rank]),
                "start": start,
                "end": start + length,
            }
        )


def _occurrences(
    texts: DataFrame, min_length: int, anchor_length: int, shard_size: int, nested: bool
) -> DataFrame:
    """Return the (`text_key`, `start`, `end`) spans of the maximal repeats in `texts`.

    Segments are deduplicated before being shuffled to shards. A shard that still exceeds `shard_size` segments is
    resharded, using its segments as the texts and whole windows as the minimizers, which leaves one string per shard.
    The `draw` column is a salt that spreads copies of a text across tasks.
    """
    locations = materialize(_shared_segments(texts, min_length, anchor_length))
    segments = materialize(
        locations.groupBy("minimizer", "segment").count()
    ).withColumn("text_key", digest("segment"))
    hot_shards = materialize(
        segments.groupBy("minimizer").count().filter(col("count") > shard_size)
    )
    join_hot_shards = partial(
        lookup, segments, hot_shards, ["minimizer"], "text_key", counts=hot_shards
    )
    needs_reshard = anchor_length < min_length and not hot_shards.isEmpty()
    repeats = (
        (join_hot_shards("left_anti") if needs_reshard else segments)
        .repartition(get_compute_partition_count(texts.sparkSession), "minimizer")
        .sortWithinPartitions("minimizer")
        .mapInArrow(
            partial(_scan_shards, min_length, nested),
            "text_key binary, start long, end long",
        )
    )
    if needs_reshard:
        copies = array_repeat("segment", least("count", lit(2)).cast("int"))
        salt = xxhash64("text_key").alias("draw")
        hot_texts = join_hot_shards("left_semi").select(
            salt, "text_key", explode(copies).alias("text")
        )
        windows = _occurrences(
            repartition_if_small(materialize(hot_texts)),
            min_length,
            min_length,
            shard_size,
            nested,
        )
        if not nested:
            windows = merge_spans(windows, "text_key").select(
                "text_key", inline("spans")
            )
        repeats = repeats.unionByName(windows)
    offsets = locations.select(
        "text_key", col("start").alias("offset"), digest("segment").alias("segment_key")
    )
    repeats, counts = (
        df.withColumnRenamed("text_key", "segment_key") for df in (repeats, segments)
    )
    return lookup(
        offsets,
        materialize(repeats),
        ["segment_key"],
        struct("text_key", "offset"),
        counts=counts,
    ).select(
        "text_key",
        *((col("offset") + col(bound)).alias(bound) for bound in ("start", "end")),
    )


def repeat_occurrences(
    docs: DataFrame, min_length: int, shard_size: int, nested: bool
) -> DataFrame:
    """Return each shard's maximal repeats as (`text_key`, `start`, `end`). Long repeats appear as overlapping spans."""
    if not 1 <= min_length <= CHUNK_BYTES:
        raise ValueError(f"min_length must lie between 1 and {CHUNK_BYTES}")
    salt = xxhash64("doc_id").alias("draw")
    texts = repartition_if_small(docs.select("doc_id", "text")).select(
        salt, text_key(), utf8().alias("text")
    )
    return _occurrences(texts, min_length, (min_length + 1) // 2, shard_size, nested)


def _remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, starts: list[int], ends: list[int]) -> bytes:
        return b"".join(
            text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
        )

    rows = zip((text.as_py() for text in texts), starts.to_pylist(), ends.to_pylist())
    return pa.array(starmap(remove_from_text, rows), pa.binary(), size=len(texts))


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, shard_size: int = SEGMENTS_PER_SHARD
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that occurs more than once in the corpus.

    Returns one row per input row: `doc_id`, `n_bytes`, the merged removed `spans` as UTF-8 byte offsets, and the
    remaining bytes as `kept`, which is binary because a span boundary may split a character. All occurrences are
    removed, including the first. They may overlap or be in the same document, but never cross document boundaries.

    Null text is treated as empty, and long texts are hashed in chunks. Ids are passed through and may be null or
    duplicated; a duplicate row counts as another occurrence. Other columns are ignored, and empty input produces
    empty output.
    """
    removed_spans = merge_spans(
        repeat_occurrences(docs, min_length, shard_size, nested=False), "text_key"
    )
    deduped_text = arrow_udf(_remove_spans, "binary")(
        "text", "spans.start", "spans.end"
    )
    texts = docs.select("doc_id", text_key(), utf8().alias("text"))
    return (
        salted_join(texts, materialize(removed_spans), ["text_key"], "doc_id", "left")
        .withColumn("spans", coalesce("spans", array()))
        .select(
            "doc_id",
            F.length("text").cast("long").alias("n_bytes"),
            "spans",
            deduped_text.alias("kept"),
        )
    )


def run_repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document removal counts and a hash of the remaining bytes."""
    return remove_repeats(scan(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        total_length("spans").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
