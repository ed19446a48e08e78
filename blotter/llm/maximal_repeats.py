"""Find the full-length maximal repeats in a corpus, with all their occurrences.

The sharded suffix array only detects a repeat up to the end of its segment. That is enough to determine which bytes
repeat and the few positions where a maximal repeat can start. This module sorts and scans the suffixes at those
positions again, this time up to the end of their repeated span.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrow_udf,
    col,
    collect_set,
    conv,
    count,
    explode,
    least,
    lit,
    lower,
    struct,
    substring,
    when,
    xxhash64,
)

from blotter.llm.batches import expand
from blotter.llm.corpus import digest, text_key, utf8
from blotter.llm.frames import merge_spans, materialize
from blotter.llm.suffix_array import (
    DIVERSE,
    MIN_LENGTH,
    SEGMENTS_PER_SHARD,
    common_prefix,
    maximal_intervals,
    repeat_occurrences,
)
from blotter.operators.skew import lookup
from blotter.runtime import get_compute_partition_count


def _left_context() -> Column:
    """Aggregate to the byte that precedes every suffix in the group, or `DIVERSE` if the preceding bytes differ."""
    return (
        when(F.min("left") == F.max("left"), F.min("left"))
        .otherwise(DIVERSE)
        .alias("left")
    )


def _candidate_suffixes(docs: DataFrame, min_length: int, shard_size: int) -> DataFrame:
    """Return the suffixes whose first window is left-diverse. Suffixes in a `shard` share a `depth`-byte prefix."""
    occurrences = materialize(
        repeat_occurrences(docs, min_length, shard_size, nested=True)
    )
    texts = docs.select("doc_id", text_key(), utf8().alias("text"))
    start = col("start")
    left_byte = when(
        start > 0, conv(F.hex(substring("text", start, 1)), 16, 10).cast("int")
    ).otherwise(DIVERSE)
    end = array_min(F.filter("spans.end", lambda span_end: span_end > start))

    def extract_suffixes(positions: DataFrame) -> DataFrame:
        starts = positions.groupBy("text_key").agg(collect_set("start").alias("starts"))
        return (
            lookup(
                texts,
                materialize(
                    starts.join(merge_spans(occurrences, "text_key"), "text_key")
                ),
                ["text_key"],
                "doc_id",
            )
            .withColumn("start", explode("starts"))
            .withColumns(
                {
                    "shard": digest(substring("text", start + 1, min_length)),
                    "depth": lit(min_length),
                }
            )
            .withColumns(
                {"left": left_byte, "suffix": substring("text", start + 1, end - start)}
            )
        )

    contexts = materialize(
        extract_suffixes(occurrences)
        .select("text_key", "start", "shard", "left")
        .distinct()
    )
    diverse_shards = (
        contexts.groupBy("shard").agg(_left_context()).filter(col("left") == DIVERSE)
    )
    candidates = lookup(
        contexts,
        materialize(diverse_shards),
        ["shard"],
        struct("text_key", "start"),
        "left_semi",
    )
    return extract_suffixes(candidates).select(
        "doc_id", "start", "left", "shard", "depth", "suffix"
    )


def _common_prefix_lengths(firsts: pa.Array, seconds: pa.Array) -> pa.Array:
    return pa.array(
        map(common_prefix, firsts.to_pylist(), seconds.to_pylist()),
        pa.int32(),
        size=len(firsts),
    )


def _split_oversized_shards(suffixes: DataFrame, shard_size: int) -> DataFrame:
    """Split the LCP interval tree of each shard with more than `shard_size` suffixes along a pivot suffix's path.

    The original shard keeps each suffix truncated to its longest common prefix (LCP) with the pivot, so the pivot's
    length bounds its number of distinct strings. Each subtree branching off the path becomes a new shard, which is
    split again if it is still too large.
    """
    finalized, lcp_length = [], col("shared")
    while True:
        suffixes = materialize(suffixes)
        pivot = F.min(struct(xxhash64("suffix"), "suffix"))["suffix"].alias("pivot")
        shards = suffixes.groupBy("shard").agg(pivot, count("*").alias("count"))
        pivots = materialize(shards.filter(col("count") > shard_size))
        if pivots.isEmpty():
            return reduce(DataFrame.unionByName, [*finalized, suffixes])
        lengths = arrow_udf(_common_prefix_lengths, "int")("suffix", "pivot")
        join_pivots = partial(
            lookup,
            suffixes,
            pivots,
            ["shard"],
            struct("doc_id", "start"),
            counts=pivots,
        )
        oversized = materialize(
            join_pivots("inner").select(*suffixes.columns, lengths.alias("shared"))
        )
        finalized.append(join_pivots("left_anti"))
        finalized.append(
            oversized.withColumn("suffix", substring("suffix", 1, lcp_length)).drop(
                "shared"
            )
        )
        subtree_cols = {
            "shard": digest(substring("suffix", 1, lcp_length + 1)),
            "depth": lcp_length + 1,
        }
        suffixes = (
            oversized.filter(F.length("suffix") > lcp_length)
            .withColumns(subtree_cols)
            .drop("shared")
        )


def _scan_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the `length` of every maximal repeat that prefixes each suffix. Suffixes must be sorted and distinct."""
    for shard, rows in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("shard")
    ):
        entries = (
            itemgetter("suffix", "left", "suffix_key", "depth")(row)
            for row in rows
            for _ in range(row["n"])
        )
        suffixes, left_bytes, keys, depths = zip(*entries)
        if intervals := list(maximal_intervals(suffixes, left_bytes, depths[0])):
            length, start, end = np.array(intervals).T
            interval_idx, rank = expand(start, end - start)
            columns = {
                "shard": pa.repeat(shard, len(rank)),
                "suffix_key": pa.array(keys).take(rank),
            }
            yield pa.record_batch(columns | {"length": length[interval_idx]})


def repeat_groups(
    docs: DataFrame, min_length: int = MIN_LENGTH, shard_size: int = SEGMENTS_PER_SHARD
) -> DataFrame:
    """Return one row per occurrence of each maximal repeat: `repeat_id`, `length`, `doc_id` and `start`.

    A maximal repeat is at least `min_length` bytes long, occurs at least twice, and cannot be extended by a byte on
    either side without losing an occurrence. `repeat_id` is a digest of its content; `length` and `start` are in
    bytes. Edge-case rows are handled as in `remove_repeats`.
    """
    suffixes = _split_oversized_shards(
        _candidate_suffixes(docs, min_length, shard_size), shard_size
    )
    suffixes = suffixes.withColumn("suffix_key", digest("suffix"))
    lengths = (
        suffixes.groupBy("shard", "depth", "suffix", "suffix_key")
        .agg(_left_context(), least(count("*"), lit(2)).alias("n"))
        .repartition(get_compute_partition_count(docs.sparkSession), "shard")
        .sortWithinPartitions("shard", "suffix")
        .mapInArrow(_scan_suffixes, "shard binary, suffix_key binary, length long")
        .distinct()
    )
    repeat_id = lower(F.hex(digest(substring("suffix", 1, col("length"))))).alias(
        "repeat_id"
    )
    occurrences = lookup(
        suffixes,
        materialize(lengths),
        ["shard", "suffix_key"],
        struct("doc_id", "start"),
    )
    return occurrences.select(repeat_id, "length", "doc_id", "start")
