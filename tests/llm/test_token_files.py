"""Test token counts from packed files against per-document tokenization."""

import base64

import numpy as np
import pytest

from blotter.llm.token_files import Vocabulary, run_token_counts, write_token_files
from tests.helpers import assert_rows, make_df, rows
from tests.llm.texts import documents

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (None, "<|endoftext|>"),
    (3, "same"),
    (3, "same"),
    (4, "é word " * 200_000),
]


def expected_token_counts(docs: list[tuple]) -> list[tuple]:
    encoding = Vocabulary.read().encoding()
    return [
        (doc_id, len(encoding.encode_ordinary(text or "")), True)
        for doc_id, text, *_ in docs
    ]


def test_corpus_token_counts_match_reference(spark, table_set):
    corpus = table_set("sf0.001")
    assert_rows(
        run_token_counts(spark, corpus.folder),
        expected_token_counts(corpus.tuples("documents")),
    )


@pytest.mark.parametrize("docs", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_counts_tokens_in_edge_case_and_empty_tables(spark, tmp_path, docs):
    make_df(spark, "doc_id long, text string, task int, name int", docs).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rows(run_token_counts(spark, str(tmp_path)), expected_token_counts(docs))


def test_large_token_ids_are_written_as_uint32(spark, tmp_path):
    # Synthetic vocabulary of single-byte tokens.
    lines = (
        b"%s %d" % (base64.b64encode(bytes([byte])), 70_000 + byte)
        for byte in range(256)
    )
    (tmp_path / "ranks").write_bytes(b"\n".join(lines))
    doc_index_df = write_token_files(
        documents(spark, [(1, "ab")]),
        tmp_path / "tokens",
        Vocabulary.read(tmp_path / "ranks"),
    )
    [(_, file_name, _)] = rows(doc_index_df)
    assert np.fromfile(tmp_path / "tokens" / file_name, "<u4").tolist() == [
        70_097,
        70_098,
        70_256,
    ]
