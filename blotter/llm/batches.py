"""Utilities for processing a task's Arrow batches as NumPy arrays, in chunks of bounded size."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Translation table that lowercases A-Z and maps non-alphanumeric ASCII bytes to 0.
WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def expand(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges [start, start + count) into parallel arrays of range indices and values."""
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - np.cumsum(counts) + counts)[range_indices],
    )


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Group consecutive items into slices whose total size exceeds `limit` by less than one item."""
    boundaries = run_starts((np.cumsum(sizes) - sizes) // limit).tolist()
    return (slice(start, end) for start, end in pairwise([*boundaries, len(sizes)]))


def text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `max_bytes` in the `text` column, which must be non-null."""
    for batch in batches:
        for row_slice in slices_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by `key` into batches of about `min_rows`, never splitting a key across batches."""
    remainder = []
    for batch in batches:
        combined = pa.concat_batches([*remainder, batch])
        starts = run_starts(combined[key].to_numpy())
        boundaries = starts[run_starts(starts // min_rows)].tolist()
        yield from (combined[start:end] for start, end in pairwise(boundaries))
        remainder = [combined[start:] for start in boundaries[-1:]]
    yield from remainder


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts, and their start offsets followed by the total length."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(
    texts: pa.Array, translation_table: bytes = WORD_BYTES, delimiter: bytes = b"\0"
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize `texts` and return the vocabulary, each word's vocabulary index and each text's offset in words.

    Bytes are mapped through `translation_table` and then split on `delimiter`. By default a word is a run of
    ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    """
    data, offsets = flatten_bytes(texts)
    normalized = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    in_word = normalized != ord(delimiter)
    after_delimiter = np.concatenate([[True], ~in_word])
    after_delimiter[offsets] = True
    is_word_start = in_word & after_delimiter[:-1]
    word_bytes = normalized[in_word]
    bounds = np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, *map(pa.py_buffer, (bounds, word_bytes))],
    )
    encoded = words.dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(np.flatnonzero(is_word_start), offsets),
    )


def vocabulary_indices(vocabulary: pa.Array, terms: pa.Array) -> np.ndarray:
    """Return the index of each term in `vocabulary`, or -1 for out-of-vocabulary terms."""
    return (
        pc.index_in(terms.cast(vocabulary.type), vocabulary)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def hash_bytes(values: pa.Array) -> np.ndarray:
    """Return a signed 64-bit hash of each byte string. Values must be non-null."""
    hashes = map(xxh3_64_intdigest, values.to_numpy(zero_copy_only=False))
    return np.fromiter(hashes, np.uint64, len(values)).view(np.int64)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to signed 64-bit hashes."""
    bits = hashes.view(np.uint64)
    return ((bits ^ bits >> 29) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)


def row_keys(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Pack columns of integers from 0 to 2 ** 31 into one order-preserving integer key per row."""
    first, *rest = columns
    keys = first.astype(np.int64)
    for column in rest:
        n_bits = int(column.max(initial=0)).bit_length()
        if int(keys.max(initial=0)).bit_length() + n_bits > 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys << n_bits | column
    return keys
