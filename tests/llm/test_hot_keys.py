"""Test the operators on skewed synthetic corpora (one key has a third of the rows) with auto-broadcast disabled."""

import pytest
from pyspark.sql.functions import col

from blotter.llm import (
    decontamination,
    line_dedup,
    maximal_repeats,
    multi_index,
    simhash,
    suffix_array,
    warc,
)
from blotter.operators import skew
from tests.helpers import assert_rows, configured, make_df
from tests.llm.texts import documents, random_text

COPIED = random_text(-1000, 60)
PASSAGE = random_text(-2000, 60)
COPIES = range(30)
SHARING = range(30, 60)
CLEAN = range(60, 90)
# Each document containing the shared passage surrounds it with a character unique to that document.
TEXTS = (
    dict.fromkeys(COPIES, COPIED)
    | {
        doc_id: f"{chr(35 + doc_id)}\n{PASSAGE}\n{chr(35 + doc_id)}"
        for doc_id in SHARING
    }
    | {doc_id: random_text(doc_id, 60) for doc_id in CLEAN}
)


@pytest.fixture(autouse=True)
def salting(spark, monkeypatch):
    """Lower the hot-key threshold, disable auto-broadcast, and fail the test if no join was salted."""
    original_hot_keys = skew._hot_keys
    detected_keys = []

    def spy_hot_keys(*args):
        detected_keys.append(original_hot_keys(*args))
        return detected_keys[-1]

    monkeypatch.setattr(skew, "MIN_ROWS_PER_SALT", 4)
    monkeypatch.setattr(skew, "_hot_keys", spy_hot_keys)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
    assert any(map(len, detected_keys))


@pytest.fixture
def docs(spark):
    return documents(spark, TEXTS.items())


def test_repeat_removal(docs):
    expected = (
        TEXTS
        | dict.fromkeys(COPIES, "")
        | {doc_id: 2 * chr(35 + doc_id) for doc_id in SHARING}
    )
    result_df = suffix_array.remove_repeats(docs, shard_size=8)
    assert_rows(
        result_df.select("doc_id", col("kept").cast("string")), expected.items()
    )


def test_repeat_groups(docs):
    document_repeats = [(len(COPIED.encode()), doc_id, 0) for doc_id in COPIES]
    passage_repeats = [(len(PASSAGE.encode()) + 2, doc_id, 1) for doc_id in SHARING]
    assert_rows(
        maximal_repeats.repeat_groups(docs).drop("repeat_id"),
        document_repeats + passage_repeats,
    )


def test_line_dedup(docs):
    deduped_texts = {
        doc_id: TEXTS[doc_id].replace(f"{PASSAGE}\n", "") for doc_id in SHARING[1:]
    }
    expected = TEXTS | dict.fromkeys(COPIES[1:], "") | deduped_texts
    assert_rows(
        line_dedup.delete_repeated_runs(docs).select("doc_id", "text"), expected.items()
    )


def test_duplicate_fingerprints(docs):
    groups_df = simhash.near_duplicate_groups(
        docs.filter(~col("doc_id").isin(*SHARING))
    )
    expected = [(doc_id, 0) for doc_id in COPIES] + [
        (doc_id, doc_id) for doc_id in CLEAN
    ]
    assert_rows(groups_df.select("doc_id", "component_id"), expected)


def test_skewed_fingerprint_bucket(spark):
    near_duplicates = [(1 << bit, bit) for bit in range(30)]
    outlier = (0xFFF << 40, 30)
    nodes_df = make_df(spark, "node long, first_id long", [*near_duplicates, outlier])
    groups_df = simhash.fingerprint_components(nodes_df, 4, chunk_size=8).select(
        "node", "component_id"
    )
    assert_rows(groups_df, [*((node, 0) for node, _ in near_duplicates), outlier])


def test_decontamination(spark, docs):
    clean_df = decontamination.drop_contaminated(
        docs, make_df(spark, "item_id long, text string", [(1, COPIED)])
    )
    assert clean_df.columns == docs.columns
    assert_rows(clean_df.select("doc_id"), [(doc_id,) for doc_id in (*SHARING, *CLEAN)])


def test_warc_revisit_records(spark, docs, tmp_path):
    pages_df = docs.selectExpr(
        "doc_id AS page_id",
        "concat('https://example.org/', doc_id) AS url",
        "text AS html",
    )
    warc.write_warc(pages_df, tmp_path / "archive")
    expected = dict.fromkeys(TEXTS) | dict.fromkeys(COPIES[1:], 0)
    assert_rows(
        warc.read_warc(spark, tmp_path / "archive").select("page_id", "refers_to"),
        expected.items(),
    )


def test_duplicate_and_null_vectors(spark):
    basis_vectors = {
        vec_id: [float(axis == vec_id) for axis in CLEAN] for vec_id in CLEAN
    }
    vectors = (
        dict.fromkeys(COPIES, [1.0] * len(CLEAN))
        | dict.fromkeys(SHARING)
        | basis_vectors
    )
    index = multi_index.VectorIndex(
        make_df(spark, "vec_id long, embedding array<float>", list(vectors.items()))
    )
    expected = [
        (vec_id, len(COPIES) - 1, 0) if vec_id in COPIES else (vec_id, 0, vec_id)
        for vec_id in vectors
    ]
    assert_rows(index.duplicates().drop("kept"), expected)
