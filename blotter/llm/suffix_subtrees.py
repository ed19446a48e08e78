"""Count all frequent phrases using a word-level suffix tree built as memory-bounded subtrees.

The tree is truncated at depth `max_words` and partitioned vertically, as in ERA (Mansour, Allam, Skiadopoulos and
Kalnis, 2011). Each scan counts suffixes by prefix, and any prefix whose suffixes exceed the memory budget is
*extended* by one word for the next scan. The remaining prefixes are bin-packed into *groups* that fit the budget. A
final scan routes each suffix to its prefix's group, and each group builds its subtrees independently. A phrase's
count is the total weight of the leaves under its node.

Extended prefixes form the trunk above the subtrees. Each gets its own leaf, weighted by its occurrence count, so
every node is counted in exactly one group. Hashes are only used to assign groups; words are compared in full.
"""

import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, zeroifnull

from blotter.arguments import validate_positive
from blotter.llm.batches import (
    flatten_bytes,
    hash_bytes,
    mix_hashes,
    slices_by_size,
    row_keys,
    run_starts,
    split_words,
    text_slices,
)
from blotter.llm.frames import materialize
from blotter.runtime import get_compute_partition_count

MEMORY_BYTES = 128 << 20
# Estimated memory per leaf during subtree construction, assuming typical word lengths.
LEAF_BYTES = 256
# Prefixes larger than 1/LISTED_PER_GROUP of the budget are assigned to groups explicitly. The rest are hash-partitioned.
LISTED_PER_GROUP = 64
# Target fraction of the budget for hash-partitioned groups, leaving headroom for random skew.
HASHED_LOAD_FACTOR = 0.75
MAX_LISTED = 1 << 20
TEXT_BYTES = 2 << 20
GROUPS_PER_TASK = 16
PHRASES_PER_BATCH = 1 << 16

# BLANKS delimit words and STOPS delimit segments. Phrases never cross a segment boundary.
BLANKS, STOPS = b" \t", b".,;:!?\n\v\f\r"
_NORMALIZE_TABLE = bytes.maketrans(
    BLANKS + STOPS, b" " * len(BLANKS) + b"." * len(STOPS)
).lower()
_IDENTITY_TABLE = bytes(range(256))
_LEAF_SCHEMA = "group int, lang binary, n_leaves int, words binary, numbers binary"
_PHRASE_SCHEMA = "lang binary, n_words int, phrase binary, count long"
# A leaf represents `weight` suffixes of `length` words and contributes to its ancestors at depth `top` or deeper.
# Leaves are front-coded: the first `shared` words match the previous leaf in the block and are not shuffled again.
_LEAF_DTYPE = np.dtype(
    [("length", "u1"), ("shared", "u1"), ("top", "u1"), ("weight", "<u4")]
)


class _Suffixes:
    """The suffixes starting at each word in a batch of texts, truncated at the segment end or `max_words` words."""

    def __init__(self, batch: pa.RecordBatch, max_words: int):
        data, offsets = flatten_bytes(batch["text"])
        normalized = data.tobytes().translate(_NORMALIZE_TABLE)
        bounds = np.sort(
            np.concatenate(
                [
                    offsets,
                    np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(".")),
                ]
            )
        )
        buffers = [
            None,
            pa.py_buffer(bounds),
            pa.py_buffer(normalized.replace(b".", b" ")),
        ]
        segments = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
        self.terms, self.words, word_offsets = split_words(
            segments, _IDENTITY_TABLE, b" "
        )
        langs = batch["lang"].dictionary_encode()
        sizes = np.diff(word_offsets)
        text_indices = np.searchsorted(offsets[:-1], bounds[:-1], "right") - 1
        self.langs = langs.dictionary
        self.lang = langs.indices.to_numpy()[text_indices].repeat(sizes)
        self.length = np.minimum(
            word_offsets[1:].repeat(sizes) - np.arange(len(self.words)), max_words
        )

    def descend(
        self, extended: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (start indices, prefix hashes, extended-prefix mask) for the suffixes reaching each depth from 1."""
        starts, depth = np.arange(len(self.words)), 0
        hashes = hash_bytes(self.langs)[self.lang]
        term_hashes = hash_bytes(self.terms)
        while len(starts):
            hashes = mix_hashes(hashes) ^ term_hashes[self.words[starts + depth]]
            depth = depth + 1
            is_extended = _lookup_indices(extended, hashes) >= 0
            yield starts, hashes, is_extended
            should_descend = is_extended & (self.length[starts] > depth)
            starts = starts[should_descend]
            hashes = hashes[should_descend]


def _lookup_indices(sorted_hashes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash in `sorted_hashes`, or -1 if it is missing."""
    if not len(sorted_hashes):
        return np.full(len(hashes), -1)
    indices = np.minimum(np.searchsorted(sorted_hashes, hashes), len(sorted_hashes) - 1)
    return np.where(sorted_hashes[indices] == hashes, indices, -1)


@dataclass(frozen=True)
class Partition:
    """Prefix-to-group mapping: sorted `extended` and `listed` prefix hashes, and the `groups` assigned to `listed`.

    All unlisted prefixes are hash-partitioned across the last `n_hashed` of the `n_groups` groups.
    """

    extended: np.ndarray
    listed: np.ndarray
    groups: np.ndarray
    n_groups: int
    n_hashed: int

    def group_of(self, hashes: np.ndarray) -> np.ndarray:
        groups = self.n_groups - 1 - mix_hashes(hashes) % self.n_hashed
        indices = _lookup_indices(self.listed, hashes)
        groups[indices >= 0] = self.groups[indices[indices >= 0]]
        return groups


def bin_pack(sizes: np.ndarray, budget: int) -> np.ndarray:
    """Assign items, largest first, to the least-loaded group, opening a new group if that would exceed `budget`."""
    groups, loads = np.zeros(len(sizes), np.int64), []
    for item in np.argsort(-sizes, kind="stable"):
        load, group = (
            heapq.heappop(loads)
            if loads and loads[0][0] + sizes[item] <= budget
            else (0, len(loads))
        )
        heapq.heappush(loads, (load + sizes[item], group))
        groups[item] = group
    return groups


def _count_prefixes(
    extended: np.ndarray, depth: int, max_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, TEXT_BYTES):
        for current_depth, (_, hashes, _) in enumerate(
            _Suffixes(batch, max_words).descend(extended), 1
        ):
            if current_depth == depth:
                yield pa.record_batch(
                    list(np.unique(hashes, return_counts=True)), ["hash", "count"]
                )


def partition_prefixes(
    texts_df: DataFrame, max_words: int, budget: int, max_listed: int = MAX_LISTED
) -> Partition:
    """Extend and group the prefixes of `texts_df` (`lang`, `text`), limiting each group to about `budget` suffixes.

    Only the `max_listed` most frequent prefixes of each length are collected to the driver. Any other frequent
    prefixes are hash-partitioned like rare ones, which skews group sizes but does not affect the counts.
    """
    extended = np.zeros(0, np.int64)
    listed = []
    sizes = []
    n_unlisted = 0
    for depth in range(1, max_words + 1):
        prefixes_df = texts_df.mapInArrow(
            partial(_count_prefixes, extended, depth, max_words),
            "hash long, count long",
        )
        counts_df = materialize(
            prefixes_df.groupBy("hash").agg(F.sum("count").alias("count"))
        )
        frequent_df = counts_df.filter(
            col("count") > budget // LISTED_PER_GROUP
        ).orderBy(desc("count"), "hash")
        hashes, counts = (
            column.to_numpy()
            for column in frequent_df.limit(max_listed).toArrow().columns
        )
        n_unlisted += counts_df.agg(zeroifnull(F.sum("count"))).first()[0] - int(
            counts.sum()
        )
        # Duplicate leaves are merged, so extended prefixes use negligible memory regardless of their frequency.
        listed.append(hashes[counts <= budget])
        sizes.append(counts[counts <= budget])
        if len(listed[-1]) == len(hashes):
            break
        extended = np.union1d(extended, hashes[counts > budget])
    listed = np.concatenate(listed)
    groups = bin_pack(np.concatenate(sizes), budget)
    order = np.argsort(listed)
    n_packed = int(groups.max(initial=-1)) + 1
    n_hashed = max(math.ceil(n_unlisted / (HASHED_LOAD_FACTOR * budget)), 1)
    return Partition(
        extended, listed[order], groups[order], n_packed + n_hashed, n_hashed
    )


def _decode_words(terms: pa.Array, word_ids: np.ndarray) -> pa.Array:
    """Decode `word_ids` into space-terminated words in row-major order. Ids are 1-based, and 0 is padding."""
    space, empty = (pa.scalar(text, terms.type) for text in (b" ", b""))
    return pc.binary_join_element_wise(terms, space, empty).take(
        word_ids[word_ids > 0] - 1
    )


def _encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode space-terminated words, returning the distinct terms and each word's index into them."""
    data, _ = flatten_bytes(texts)
    encoded = _to_binary_array(
        data, np.append(0, np.flatnonzero(data == ord(" ")) + 1)
    ).dictionary_encode()
    return pc.binary_slice(encoded.dictionary, 0, -1), encoded.indices.to_numpy()


def _common_prefix_lengths(
    words: list[np.ndarray], block_starts: np.ndarray
) -> np.ndarray:
    """Return the number of leading columns each row shares with the previous row, or 0 at `block_starts`."""
    matches = np.ones(len(words[0]), bool)
    prefix_lengths = np.zeros(len(words[0]), np.uint8)
    matches[block_starts] = False
    for column in words:
        matches[1:] &= column[1:] == column[:-1]
        prefix_lengths += matches
    return prefix_lengths


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _merge_duplicates(
    columns: Iterable[np.ndarray], weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate rows on `columns`, returning one row index and the summed weight for each key, in sorted order."""
    keys = row_keys(columns)
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    return order[starts], np.add.reduceat(weights[order], starts)


def _route_batch(
    suffixes: _Suffixes, partition: Partition, max_words: int
) -> pa.RecordBatch:
    """Serialize a batch's sorted, deduplicated leaves into blocks, one row per group and language."""
    levels = [
        (
            starts,
            hashes,
            np.where(is_extended, depth, suffixes.length[starts]),
            np.full(len(starts), depth),
        )
        for depth, (starts, hashes, is_extended) in enumerate(
            suffixes.descend(partition.extended), 1
        )
    ]
    starts, hashes, length, min_depth = map(np.concatenate, zip(*levels))
    group = partition.group_of(hashes)
    lang = suffixes.lang[starts]
    words = [
        (suffixes.words.take(starts + pos, mode="clip") + 1) * (pos < length)
        for pos in range(max_words)
    ]
    unique_rows, weight = _merge_duplicates(
        [group, lang, *words], np.ones(len(starts), np.int64)
    )
    words, block_starts = [column[unique_rows] for column in words], run_starts(
        group[unique_rows], lang[unique_rows]
    )
    length, n_shared, bounds = (
        length[unique_rows],
        _common_prefix_lengths(words, block_starts),
        np.append(block_starts, len(unique_rows)),
    )
    metadata = np.rec.fromarrays(
        [length, n_shared, min_depth[unique_rows], weight], _LEAF_DTYPE
    )
    unshared_words = np.column_stack(
        [column * (n_shared <= pos) for pos, column in enumerate(words)]
    )
    text, word_offsets = flatten_bytes(_decode_words(suffixes.terms, unshared_words))
    columns = {
        "group": group[unique_rows[block_starts]].astype(np.int32),
        "lang": suffixes.langs.take(lang[unique_rows[block_starts]]),
        "n_leaves": np.diff(bounds).astype(np.int32),
        "words": _to_binary_array(
            text, word_offsets[np.append(0, np.cumsum(length - n_shared))[bounds]]
        ).cast(pa.binary()),
        "numbers": _to_binary_array(
            metadata.view(np.uint8), bounds * _LEAF_DTYPE.itemsize
        ).cast(pa.binary()),
    }
    return pa.record_batch(columns)


def _route_batches(
    partition: Broadcast, max_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, TEXT_BYTES):
        if len((suffixes := _Suffixes(batch, max_words)).words):
            yield _route_batch(suffixes, Partition(**partition.value), max_words)


class _Subtrees:
    """The subtrees of one group, stored as sorted, deduplicated leaves.

    Each row of `paths` is a language id followed by 1-based word ids, padded with 0. Adjacent leaves share all
    nodes above the first column where they differ, so the leaves under any node form a contiguous range of rows.
    """

    def __init__(self, max_words: int):
        self.langs = pa.array([], pa.binary())
        self.terms = pa.array([], pa.large_binary())
        self.paths = np.zeros((0, 1 + max_words), np.int32)
        self.top = np.zeros(0, np.uint8)
        self.weight = np.zeros(0, np.int64)

    def add(self, blocks: pa.RecordBatch) -> None:
        metadata = flatten_bytes(blocks["numbers"])[0].view(_LEAF_DTYPE)
        terms, word_ids = _encode_words(blocks["words"])
        self.terms, term_ids = _extend_dictionary(self.terms, terms)
        self.langs, lang_ids = _extend_dictionary(self.langs, blocks["lang"])
        paths = np.zeros((len(metadata), self.paths.shape[1]), np.int32)
        paths[:, 0] = lang_ids.repeat(blocks["n_leaves"].to_numpy())
        positions = np.arange(paths.shape[1] - 1)
        unshared_mask = metadata["shared"][:, None] <= positions
        paths[:, 1:][unshared_mask & (positions < metadata["length"][:, None])] = (
            term_ids[word_ids] + 1
        )
        for column, is_unshared in zip(paths.T[1:-1], unshared_mask.T):
            column[:] = column[is_unshared][np.cumsum(is_unshared) - 1]
        paths = np.concatenate([self.paths, paths])
        min_depth = np.concatenate([self.top, metadata["top"]])
        unique_rows, self.weight = _merge_duplicates(
            paths.T, np.concatenate([self.weight, metadata["weight"]])
        )
        self.paths, self.top = paths[unique_rows], min_depth[unique_rows]

    def nodes(self, min_count: int) -> Iterator[pa.RecordBatch]:
        """Yield nodes with a count of at least `min_count`, plus this group's word count per language at depth 0."""
        is_node_start = np.arange(len(self.paths)) == 0
        for depth, column in enumerate(self.paths.T):
            is_node_start[1:] |= column[1:] != column[:-1]
            node_starts = np.flatnonzero(is_node_start)
            totals = np.add.reduceat(
                self.weight * (self.top <= max(depth, 1)), node_starts
            )
            selected = np.flatnonzero(
                (totals >= min_count) & (column[node_starts] > 0) if depth else totals
            )
            for chunk in (
                selected[i : i + PHRASES_PER_BATCH]
                for i in range(0, len(selected), PHRASES_PER_BATCH)
            ):
                yield self._phrases(
                    self.paths[node_starts[chunk], : 1 + depth], totals[chunk]
                )

    def _phrases(self, paths: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        words = [
            self.terms.take(column - 1).cast(pa.binary()) for column in paths.T[1:]
        ]
        phrase = (
            pc.binary_join_element_wise(*words, b" ")
            if words
            else pa.repeat(b"", len(paths))
        )
        columns = [
            self.langs.take(paths[:, 0]),
            np.full(len(paths), len(words), np.int32),
            phrase,
            counts,
        ]
        return pa.record_batch(columns, ["lang", "n_words", "phrase", "count"])


def _extend_dictionary(
    dictionary: pa.Array, values: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Return `dictionary` with unseen `values` appended, and the index of each value in the result."""
    encoded = pa.concat_arrays(
        [dictionary, values.cast(dictionary.type)]
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()[len(dictionary) :]


def _iter_group_chunks(
    batches: Iterator[pa.RecordBatch], budget: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (group, leaf blocks) pairs, splitting oversized groups into chunks of about `budget` leaves."""
    group, buffer, n_buffered = None, [], 0
    for batch in batches:
        groups = batch["group"].to_numpy()
        sizes = batch["n_leaves"].to_numpy().astype(np.int64)
        for start, end in pairwise([*run_starts(groups), len(batch)]):
            for rows in slices_by_size(sizes[start:end], budget):
                n_leaves = sizes[start:end][rows].sum()
                if buffer and (
                    groups[start] != group or n_buffered + n_leaves > budget
                ):
                    yield group, pa.concat_batches(buffer)
                    buffer, n_buffered = [], 0
                group = groups[start]
                n_buffered = n_buffered + n_leaves
                buffer.append(batch[start:end][rows])
    if buffer:
        yield group, pa.concat_batches(buffer)


def _count_group_phrases(
    max_words: int, min_count: int, budget: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, chunks in groupby(_iter_group_chunks(batches, budget), itemgetter(0)):
        subtrees = _Subtrees(max_words)
        for _, blocks in chunks:
            subtrees.add(blocks)
        yield from subtrees.nodes(min_count)


def phrase_counts(
    texts_df: DataFrame,
    max_words: int,
    min_count: int,
    memory_bytes: int = MEMORY_BYTES,
    max_listed: int = MAX_LISTED,
) -> DataFrame:
    """Count phrases of up to `max_words` words that occur at least `min_count` times within a language.

    `texts_df` must have non-null binary columns `lang` and `text`. A-Z are lowercased, and overlapping occurrences
    are all counted. Returns `lang, n_words, phrase, count`. Rows with `n_words` = 0 are partial counts that sum to
    the language's total word count. `memory_bytes` is the per-group memory budget and does not affect the result.
    """
    if not 1 <= max_words <= np.iinfo(_LEAF_DTYPE["length"]).max:
        raise ValueError(f"not a usable phrase length: {max_words}")
    spark = texts_df.sparkSession
    budget = math.ceil(validate_positive("memory_bytes", memory_bytes) / LEAF_BYTES)
    count_phrases = partial(
        _count_group_phrases,
        max_words,
        validate_positive("min_count", min_count),
        budget,
    )
    partition = partition_prefixes(texts_df, max_words, budget, max_listed)
    # Holds at most `max_listed` hashes per depth. A broadcast cannot serialize the class, so only its fields are sent.
    partition_broadcast = spark.sparkContext.broadcast(vars(partition))
    n_tasks = max(
        min(partition.n_groups, get_compute_partition_count(spark)),
        partition.n_groups // GROUPS_PER_TASK,
    )
    counts_df = materialize(
        texts_df.mapInArrow(
            partial(_route_batches, partition_broadcast, max_words), _LEAF_SCHEMA
        )
        .repartitionById(n_tasks, "group")
        .sortWithinPartitions("group")
        .mapInArrow(count_phrases, _PHRASE_SCHEMA)
    )
    partition_broadcast.unpersist()
    return counts_df
