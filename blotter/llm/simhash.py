"""Near-duplicate detection with SimHash and pigeonhole blocking (Manku, Jain and Das Sarma, 2007).

Split the 64 bits into m blocks: two fingerprints within Hamming distance d match in at least m - d blocks.
Each distinct fingerprint gets a bucket for every combination of m - d blocks and is only compared within its buckets.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from blotter.llm.batches import rebatch_by_key
from blotter.llm.corpus import document_key, wrap_with_key, nulls_last, scan, utf8
from blotter.llm.frames import first_n_per_key, materialize, with_components
from blotter.operators.components import find_component_roots
from blotter.operators.skew import lookup
from blotter.runtime import repartition_if_small, get_compute_partition_count

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
CHUNK_SIZE = 512
# Blocks are sized so that at most roughly this many unrelated fingerprints share a bucket.
EXPECTED_BUCKET_SIZE = 4
HASHES_PER_BATCH = 1 << 16
ROWS_PER_COMPARISON = 4096


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed integer. A bit is set if it is set in more than half of the shingle hashes."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks such that any two fingerprints within `max_distance` match under at least one.

    The number and width of the masks grow with `n_fingerprints`.
    """
    required_bits = math.log2(max(n_fingerprints, 1) / EXPECTED_BUCKET_SIZE)
    n_blocks = max_distance + 1
    while 64 * (n_blocks - max_distance) / n_blocks < required_bits:
        n_blocks += 1
    boundaries = [64 * block // n_blocks for block in range(n_blocks + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
    masks = [sum(subset) for subset in combinations(blocks, n_blocks - max_distance)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_buckets(nodes: DataFrame, masks: list[int]) -> DataFrame:
    """Explode each fingerprint `node` into one row per mask, with the corresponding `bucket`."""
    blocks = (col("node").bitwiseAND(lit(mask).cast("long")) for mask in masks)
    buckets = (
        xxhash64(lit(mask_index), block) for mask_index, block in enumerate(blocks)
    )
    return nodes.withColumn("bucket", explode(array(*buckets)))


def _chunk_id(n_chunks: Column) -> Column:
    return pmod(xxhash64("bucket", "node"), n_chunks)


def _build_cross_chunk_tiles(members: DataFrame, chunk_size: int) -> DataFrame:
    """Build tiles (chunk pairs) that cover every pair in a bucket, except pairs within its largest component.

    After the first pass, a hot bucket of near-duplicates is mostly one component, so only the few remaining
    fingerprints need to be compared against it.
    """
    component_sizes = members.groupBy("bucket", "root").count()
    chunk_counts = component_sizes.groupBy("bucket").agg(
        F.max(struct("count", "root"))["root"].alias("largest"),
        ceil(F.max("count") / chunk_size).alias("n_inside"),
        ceil((F.sum("count") - F.max("count")) / chunk_size).alias("n_outside"),
    )
    in_largest = col("root") == col("largest")
    n_inside = col("n_inside")
    n_outside = col("n_outside")
    chunk_id = when(in_largest, n_outside + _chunk_id(n_inside)).otherwise(
        _chunk_id(n_outside)
    )
    n_paired_chunks = when(in_largest, n_outside).otherwise(n_outside + n_inside)
    return (
        lookup(
            members, materialize(chunk_counts.filter(n_outside > 0)), ["bucket"], "node"
        )
        .withColumn("other", explode(sequence(lit(0), n_paired_chunks - 1)))
        .select(
            xxhash64(
                "bucket", least(chunk_id, "other"), greatest(chunk_id, "other")
            ).alias("tile"),
            "node",
        )
    )


def _link_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Check Hamming distances within each tile and emit fingerprint-to-root edges instead of all matching pairs."""
    for batch in rebatch_by_key(batches, "tile", ROWS_PER_COMPARISON):
        tiles = batch["tile"].to_numpy()
        fingerprints = batch["node"].to_numpy().view(np.uint64)
        nodes, node_ids = np.unique(fingerprints.view(np.int64), return_inverse=True)
        tile_ends = np.searchsorted(tiles, tiles, "right")
        roots = np.arange(len(nodes))
        rows, offset = np.arange(len(tiles)), 1
        while len(rows := rows[rows + offset < tile_ends[rows]]):
            matches = rows[
                np.bitwise_count(fingerprints[rows] ^ fingerprints[rows + offset])
                <= max_distance
            ]
            roots = find_component_roots(
                len(nodes), roots[node_ids[matches]], roots[node_ids[matches + offset]]
            )[roots]
            offset += 1
        is_non_root = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"first": nodes[is_non_root], "second": nodes[roots[is_non_root]]}
        )


def _find_links(tiles: DataFrame, max_distance: int) -> DataFrame:
    sorted_df = tiles.repartition(
        get_compute_partition_count(tiles.sparkSession), "tile"
    ).sortWithinPartitions("tile")
    return sorted_df.mapInArrow(
        partial(_link_tiles, max_distance), "first long, second long"
    )


def fingerprint_components(
    nodes: DataFrame, max_distance: int, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Find connected components of distinct fingerprints (`node`, `first_id`), linking those within `max_distance`.

    Buckets with more than `chunk_size` fingerprints are split into chunks. The first pass compares within each chunk.
    The second pass runs the cross-chunk comparisons that could still merge two components.
    """
    masks = block_masks(nodes.count(), max_distance)
    bucketed = _assign_buckets(repartition_if_small(nodes.select("node")), masks)
    hot_buckets = materialize(
        bucketed.groupBy("bucket").count().filter(col("count") > chunk_size)
    )
    with_counts = lookup(
        bucketed, hot_buckets, ["bucket"], "node", "left", counts=hot_buckets
    )
    tile = xxhash64("bucket", _chunk_id(ceil(col("count") / chunk_size))).alias("tile")
    components = with_components(
        nodes, _find_links(with_counts.select(tile, "node"), max_distance)
    )
    if hot_buckets.isEmpty():
        return components
    roots = components.select("node", "root")
    members = lookup(
        _assign_buckets(roots, masks),
        hot_buckets,
        ["bucket"],
        "node",
        "left_semi",
        counts=hot_buckets,
    )
    tiles = _build_cross_chunk_tiles(materialize(members), chunk_size)
    return with_components(
        nodes, _find_links(tiles, max_distance).union(roots.filter("node != root"))
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `doc_id`, `document_key`, fingerprint `node`, component `root` and `component_id`."""
    if shingle_words < 1 or not 0 <= max_distance <= 16:
        raise ValueError(
            "shingle_words must be positive, and max_distance must lie between 0 and 16"
        )

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    texts = repartition_if_small(docs.select("doc_id", "text"))
    hashes = materialize(
        texts.select("doc_id", document_key(), simhash_udf(utf8()).alias("node"))
    )
    nodes = materialize(hashes.groupBy("node").agg(F.min("doc_id").alias("first_id")))
    return lookup(
        hashes,
        materialize(fingerprint_components(nodes, max_distance).drop("first_id")),
        ["node"],
        "doc_id",
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each input row's `doc_id`, hex `fingerprint` and `component_id` (the smallest id in its component).

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than `shingle_words` forms a single
    shingle. Null or blank text has fingerprint zero and is matched normally. Each row is fingerprinted from its own
    full text, even if its id is null or duplicated. A component with only null ids has a null `component_id`.
    Other columns are ignored, and empty input produces empty output.
    """
    fingerprint = lower(lpad(F.hex("node"), 16, "0")).alias("fingerprint")
    return _assign_components(docs, shingle_words, max_distance).select(
        "doc_id", fingerprint, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate group, preserving all columns."""
    canonical_keys = (
        _assign_components(docs, shingle_words, max_distance)
        .groupBy("root")
        .agg(
            F.min(nulls_last("doc_id", "document_key"))["document_key"].alias(
                "document_key"
            )
        )
    )
    deduped = first_n_per_key(
        wrap_with_key(docs, document_key()),
        "document_key",
        order=xxhash64(col("row").cast("string")),
    )
    return deduped.join(
        materialize(canonical_keys), "document_key", "left_semi"
    ).select("row.*")


def run_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group all documents, using 4-word shingles and a maximum Hamming distance of 4."""
    return near_duplicate_groups(scan(spark, data_dir, "documents"))
