"""Test substring deduplication against sliding-window counts, and the interval scan against brute-force maximal repeats."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm import suffix_array
from blotter.llm.maximal_repeats import repeat_groups
from tests.helpers import assert_rows, rows
from tests.llm.texts import documents, random_text


def expected_dedup_rows(docs: list[tuple], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in docs]
    window_counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    expected = []
    for (doc_id, _), text in zip(docs, texts):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"x" * length
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", duplicate_mask)
        ]
        expected.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(text, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return expected


def find_maximal_repeats(
    texts: list[bytes], min_length: int
) -> dict[bytes, set[tuple[int, int]]]:
    """Map each maximal repeat of at least `min_length` bytes to its (text index, offset) occurrences.

    A repeat is maximal if it cannot be extended left or right without losing an occurrence.
    """
    substring_index = defaultdict(set)
    for text_idx, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                substring_index[text[start:end]].add((text_idx, start))

    def has_diverse_context(occurrences: set[tuple[int, int]], shift: int) -> bool:
        adjacent_bytes = {
            texts[text_idx][start + shift : start + shift + 1]
            for text_idx, start in occurrences
        }
        return len(adjacent_bytes) > 1 or b"" in adjacent_bytes

    repeats = {
        substring: occurrences
        for substring, occurrences in substring_index.items()
        if len(occurrences) > 1
    }
    return {
        substring: occurrences
        for substring, occurrences in repeats.items()
        if has_diverse_context(occurrences, -1)
        and has_diverse_context(occurrences, len(substring))
    }


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ab\0", max_size=12).map(str.encode), max_size=4),
    st.integers(1, 3),
)
def test_interval_scan_finds_all_maximal_repeat_occurrences(texts, min_length):
    suffixes = sorted(
        (text[offset:], text_idx, offset)
        for text_idx, text in enumerate(texts)
        for offset in range(len(text))
    )
    preceding_bytes = [
        texts[text_idx][offset - 1] if offset else suffix_array.DIVERSE
        for _, text_idx, offset in suffixes
    ]
    intervals = list(
        suffix_array.maximal_intervals(
            [suffix for suffix, _, _ in suffixes], preceding_bytes, min_length
        )
    )
    actual = {
        suffixes[start][0][:length]: {entry[1:] for entry in suffixes[start:end]}
        for length, start, end in intervals
    }
    assert actual == find_maximal_repeats(texts, min_length) and len(actual) == len(
        intervals
    )


def test_removes_repeats_from_edge_case_rows(spark):
    passage = random_text(0, 80).replace("é", "e")
    long_text = random_text(1, 60_000)
    chunk_boundary_text = long_text.encode()[suffix_array.CHUNK_BYTES - 150 :][
        :400
    ].decode(errors="ignore")
    docs = [
        *enumerate(
            [
                None,
                "",
                "short",
                "short",
                "a" * 200,
                "b" * 201,
                "é\0" * 70_000,
                long_text,
                f"<{chunk_boundary_text}>",
            ]
        ),
        *[
            (10, f"1{passage[:200]}2"),
            (11, f"3{passage[:200]}4"),
            (12, passage[:199]),
            (13, passage[199:]),
        ],
        *[
            (None, random_text(2, 50) * 2),
            (20, random_text(3, 50)),
            (20, random_text(3, 50)),
            (20, random_text(4, 50)),
        ],
        *((doc_id, random_text(5, 50)) for doc_id in range(30, 60)),
    ]
    assert_rows(
        suffix_array.remove_repeats(documents(spark, docs)),
        expected_dedup_rows(docs, 200),
    )


@pytest.mark.parametrize(("length", "shard_size"), [(1, 1), (12, 2048), (13, 3)])
def test_removes_dense_repeats_including_in_oversized_shards(spark, length, shard_size):
    rng = random.Random(length)
    docs = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(80))) + chr(doc_id))
        for doc_id in range(60)
    ]
    assert_rows(
        suffix_array.remove_repeats(documents(spark, docs), length, shard_size),
        expected_dedup_rows(docs, length),
    )


@pytest.mark.parametrize("shard_size", [12, 2048])
def test_repeat_groups_list_all_maximal_repeat_occurrences(spark, shard_size):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["ab", "é", "abba"], k=rng.randrange(14)))
        for _ in range(16)
    ]
    texts += [texts[0], texts[0], f"x{texts[1]}y"]
    expected = [
        (hashlib.sha256(repeat).hexdigest()[:32], len(repeat), *occurrence)
        for repeat, occurrences in find_maximal_repeats(
            [text.encode() for text in texts], 6
        ).items()
        for occurrence in occurrences
    ]
    assert_rows(
        repeat_groups(
            documents(spark, [*enumerate(texts), (None, None)]), 6, shard_size
        ),
        expected,
    )


def test_empty_input(spark):
    assert rows(suffix_array.remove_repeats(documents(spark, []))) == []


def test_corpus_report_matches_reference(spark, table_set):
    corpus = table_set("sf0.001")
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped_text),
            len(spans),
            hashlib.sha256(deduped_text).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped_text in expected_dedup_rows(
            [(doc.doc_id, doc.text) for doc in corpus.rows("documents")], 200
        )
    ]
    assert_rows(suffix_array.run_repeat_removal(spark, corpus.folder), expected)
