"""Test that each pipeline stage catches the records injected for it and leaves the others unchanged."""

import pytest

import corpus_pipeline
from blotter.llm.frames import materialize
from tests.helpers import assert_rows, make_df, rows
from tests.llm.texts import random_text, with_conflicting_columns

QUESTION = random_text(-1, 30)
PASSAGE = random_text(1001, 60)
ARTICLE = random_text(1002, 20_000)
CLEAN_TEXTS = {doc_id: random_text(doc_id, 60) for doc_id in range(2, 200)}
# Synthetic texts with a nonsense phrase standing in for toxic content.
TOXIC_TEXTS = {
    doc_id: f"{random_text(doc_id, 60)} blorp grumbl" for doc_id in range(200, 250)
}
INJECTED_TEXTS = {
    300: f"{random_text(300, 60)}\n{PASSAGE}",
    301: f"{PASSAGE}\n{random_text(301, 60)}",
    302: CLEAN_TEXTS[2],
    303: ARTICLE,
    304: f"{ARTICLE} edited",
    305: f"{random_text(305, 60)} {QUESTION}",
    306: None,
    307: "",
    None: random_text(308, 60),
}


def write_corpus(
    spark, data_dir, texts: list[tuple], benchmark_items: list[tuple]
) -> str:
    docs = [
        (doc_id, text, None, "abc"[doc_id % 3] if doc_id else None, len(text or ""))
        for doc_id, text in texts
    ]
    labels = [(doc_id, int(doc_id in TOXIC_TEXTS)) for doc_id, _ in texts[::2]]
    tables = {
        "documents": make_df(
            spark,
            "doc_id long, text string, lang string, source string, n_chars long",
            docs,
        ),
        "labels": make_df(
            spark, "doc_id long, toxic int", labels + [(3, None)] * bool(texts)
        ),
        "benchmark": make_df(spark, "item_id long, text string", benchmark_items),
    }
    for name, df in tables.items():
        with_conflicting_columns(df).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    texts = [*(CLEAN_TEXTS | TOXIC_TEXTS | INJECTED_TEXTS).items(), (5, CLEAN_TEXTS[5])]
    data_dir = write_corpus(spark, tmp_path, texts, [(1, QUESTION)])
    docs_df, dropped = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs_df, data_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        dropped.append(
            {
                doc_id
                for (doc_id,) in rows(
                    docs_df.select("doc_id").exceptAll(filtered_df.select("doc_id"))
                )
            }
        )
        docs_df = filtered_df
    assert dropped == [set(TOXIC_TEXTS), {302}, {5, 304, 307}, {305}]
    remaining_texts = dict(rows(docs_df.select("doc_id", "text")))
    assert dict(remaining_texts.items() - set(texts)) == {301: random_text(301, 60)}
    mixed_rows = rows(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).select("doc_id", "text")
    )
    n_words = sum(len((text or "").split()) for text in remaining_texts.values())
    assert abs(sum(len(text.split()) for _, text in mixed_rows) - 1.5 * n_words) <= 2
    assert all(remaining_texts[doc_id].startswith(text) for doc_id, text in mixed_rows)


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("toxicity", []),
        ("line_dedup", [0]),
        ("simhash_near_dedup", [0, 2, 4]),
        ("decontamination", [5]),
    ],
)
def test_each_filter_handles_edge_case_rows_in_isolation(
    spark, tmp_path, stage, dropped
):
    texts = [
        (None, PASSAGE),
        (1, None),
        (2, ""),
        (3, PASSAGE),
        (3, PASSAGE),
        (4, QUESTION),
        (4, ARTICLE),
    ]
    data_dir = write_corpus(
        spark, tmp_path, texts, [(None, QUESTION), (1, None), (1, "")]
    )
    docs_df = with_conflicting_columns(
        make_df(spark, "doc_id long, text string, source string, n_chars long", texts)
    )
    expected = [row for index, row in enumerate(rows(docs_df)) if index not in dropped]
    assert_rows(dict(corpus_pipeline.STAGES)[stage](spark, docs_df, data_dir), expected)


def test_line_dedup_reduces_near_duplicate_to_edited_lines_before_simhash(spark):
    lines = [random_text(seed, 200) for seed in range(100)]
    edited_line = f"{lines[7]} edited"
    texts = [
        (1, "\n".join(lines)),
        (2, "\n".join([*lines[:7], edited_line, *lines[8:]])),
    ]
    docs_df = make_df(spark, "doc_id long, text string", texts)
    stages = dict(corpus_pipeline.STAGES)
    assert_rows(stages["simhash_near_dedup"](spark, docs_df, ""), texts[:1])
    deduped_df = materialize(stages["line_dedup"](spark, docs_df, ""))
    assert_rows(
        stages["simhash_near_dedup"](spark, deduped_df, ""),
        [texts[0], (2, edited_line)],
    )


def test_toxicity_filter_rejects_score_of_exactly_one_half(spark, tmp_path):
    make_df(spark, "doc_id long, toxic int", [(1, 0), (2, 1)]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = make_df(spark, "doc_id long, text string", [(1, "a")])
    assert corpus_pipeline.filter_toxicity(spark, docs_df, str(tmp_path)).isEmpty()


def test_mix_sources_overwrites_conflicting_input_columns(spark):
    docs_df = make_df(
        spark,
        "doc_id long, text string, source string",
        [(1, "a b c d", "web"), (2, "e f", None)],
    )
    conflicting_df = docs_df.selectExpr(
        "*", "'old' AS epoch", "array(1) AS slot", "-1 AS taken"
    )
    expected_df, actual_df = (
        corpus_pipeline.mix_sources(spark, df, "") for df in (docs_df, conflicting_df)
    )
    assert actual_df.dtypes == expected_df.dtypes and not expected_df.isEmpty()
    assert_rows(actual_df, rows(expected_df))


def test_empty_input(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))) == []
