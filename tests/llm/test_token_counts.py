"""Test that document lengths are recovered from packed token files regardless of block boundaries."""

from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import substring_index

from blotter.llm.token_counts import count_tokens
from tests.helpers import assert_rows, rows

# Two consecutive filler tokens contain the separator's bytes at an unaligned offset.
SEPARATOR, FILLER = 0x0100, 0x0001


def make_token_bytes(lengths: list[int], dtype: str = "<u2") -> bytes:
    return np.array(
        [token for length in lengths for token in (*[FILLER] * length, SEPARATOR)],
        dtype,
    ).tobytes()


def by_name(counts):
    return counts.withColumn("file", substring_index("file", "/", -1))


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 8), ("<u2", 10**6)]
)
def test_document_lengths_are_independent_of_block_size(
    spark, tmp_path, dtype, block_tokens
):
    lengths = [0, 0, 6, 7, 8, 0, 500, 3, 3, 1, 0]
    (tmp_path / "a.bin").write_bytes(make_token_bytes(lengths, dtype))
    offsets = accumulate((length + 1 for length in lengths), initial=0)
    expected = [
        ("a.bin", position, *span, True)
        for position, span in enumerate(zip(offsets, lengths))
    ]
    assert_rows(
        by_name(
            count_tokens(spark, tmp_path, SEPARATOR, dtype, block_tokens=block_tokens)
        ),
        expected,
    )


def test_counts_tokens_in_edge_case_files(spark, tmp_path):
    # Synthetic files; two are intentionally truncated.
    contents = {
        "cut 100%.bin": make_token_bytes([2, 9])[:-3],
        "copy.bin": make_token_bytes([2]),
        "deeper/same.bin": make_token_bytes([2]),
        "empty.bin": b"",
        "half.bin": b"\0",
        "notes.txt": make_token_bytes([5]),
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    first_doc_rows = [
        (name, 0, 0, 2, True) for name in ("cut 100%.bin", "copy.bin", "same.bin")
    ]
    expected = [*first_doc_rows, ("cut 100%.bin", 1, 3, 8, False)]
    assert_rows(
        by_name(count_tokens(spark, tmp_path, SEPARATOR, block_tokens=4)), expected
    )


def test_empty_directory(spark, tmp_path):
    assert rows(count_tokens(spark, tmp_path, SEPARATOR)) == []


def test_rejects_separator_outside_dtype_range(spark, tmp_path):
    with pytest.raises(ValueError, match="separator"):
        count_tokens(spark, tmp_path, 100_000)
