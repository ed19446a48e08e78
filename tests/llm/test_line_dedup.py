"""Test winnowing-based line deduplication against brute-force enumeration of all line runs."""

import random
import re
import time
from collections import defaultdict
from os.path import commonprefix

import pytest
from pyspark.sql.functions import col, explode, lit, sequence, size

from blotter.llm import line_dedup
from blotter.llm.line_dedup import Lines, RepeatThresholds
from tests.helpers import assert_rows, rows
from tests.llm.texts import CONFLICTING_COLUMNS, documents, random_text


def non_blank_lines(text: str | None) -> list[tuple[int, int, str]]:
    """Return (line number, next non-blank line number, stripped text) for each non-blank line."""
    lines = (text or "").split("\n")
    line_nos = [line_no for line_no, line in enumerate(lines) if line.strip()]
    return [
        (line_no, end, lines[line_no].strip())
        for line_no, end in zip(line_nos, [*line_nos[1:], len(lines)])
    ]


def find_duplicate_run_lines(
    docs: list[tuple], min_words: int, min_lines: int = 1
) -> set[tuple]:
    seen, duplicates = set(), set()
    for doc_id, text in docs:
        lines = non_blank_lines(text)
        for start in range(len(lines)):
            run, n_words = (), 0
            for _, end, line in lines[start:]:
                run = (*run, line)
                n_words = n_words + len(line.split())
                if n_words >= min_words and len(run) >= min_lines and run in seen:
                    duplicates.update(
                        (doc_id, line_no) for line_no in range(lines[start][0], end)
                    )
                seen.add(run)
    return duplicates


def find_duplicate_passage_lines(docs: list[tuple], min_words: int) -> set[tuple]:
    seen_contexts = defaultdict(list)
    duplicates = set()
    for doc_id, text in docs:
        words, word_end = (text or "").split(), 0
        for start, end, line in non_blank_lines(text):
            word_start, word_end = word_end, word_end + len(line.split())
            context = (
                words[max(word_start - min_words, 0) : word_start][::-1],
                words[word_end : word_end + min_words],
            )
            overlaps = (
                sum(len(commonprefix(pair)) for pair in zip(context, prior))
                for prior in seen_contexts[line]
            )
            if any(
                word_end - word_start + n_words >= min_words for n_words in overlaps
            ):
                duplicates.update((doc_id, line_no) for line_no in range(start, end))
            seen_contexts[line].append(context)
    return duplicates


def expected_dedup_rows(
    docs: list[tuple], min_words: int, min_lines: int = 2, word_floor: int = 5
) -> list[tuple]:
    """Return the expected (`doc_id`, `n_lines`, `n_removed`, `text`) rows. `docs` must already be sorted."""
    run_duplicates = find_duplicate_run_lines(
        docs, min_words
    ) | find_duplicate_run_lines(docs, word_floor, min_lines)
    expected = []
    duplicates = run_duplicates | find_duplicate_passage_lines(docs, min_words)
    for doc_id, text in docs:
        lines = text.split("\n") if text else []
        retained_lines = [
            line
            for line_no, line in enumerate(lines)
            if (doc_id, line_no) not in duplicates
        ]
        expected.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                text and "\n".join(retained_lines),
            )
        )
    return expected


@pytest.mark.parametrize("min_words", [1, 7, 12])
def test_finds_all_repeated_runs_regardless_of_context(spark, min_words):
    rng = random.Random(min_words)
    lines = [
        "",
        " ",
        *(random_text(seed, 1 + seed % 4) for seed in range(7)),
        f" {random_text(0, 1)}\r",
    ]
    docs = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(40))))
        for doc_id in range(80)
    ]
    result_df = line_dedup.delete_repeated_runs(documents(spark, docs[::-1]), min_words)
    assert_rows(result_df.drop("runs"), expected_dedup_rows(docs, min_words))
    texts_df = line_dedup._prepare_texts(documents(spark, docs[::-1]))
    thresholds = RepeatThresholds(min_words)
    markers_df = line_dedup._extract_markers(
        texts_df, lambda doc: Lines(doc["text"], thresholds).winnow()
    )
    winnowed_df = line_dedup._repeated_windows(line_dedup._repeated_markers(markers_df))
    winnowed_df = winnowed_df.select(
        "doc_id", explode(sequence("start", col("end") - 1))
    )
    assert set(rows(winnowed_df)) == find_duplicate_run_lines(
        docs, min_words
    ) | find_duplicate_run_lines(docs, 5, 2)


def test_finds_all_repeated_passage_lines_regardless_of_boundaries(spark):
    rng = random.Random(0)
    lines = [" ".join(rng.choices("ab", k=rng.randrange(7))) for _ in range(1200)]
    docs = [(doc_id, "\n".join(lines[doc_id::100])) for doc_id in range(100)]
    passage_lines = find_duplicate_passage_lines(docs, 12)
    short_run_lines = find_duplicate_run_lines(docs, 5, 3)
    assert (
        passage_lines - short_run_lines - find_duplicate_run_lines(docs, 12)
        and short_run_lines - passage_lines
    )
    result_df = line_dedup.delete_repeated_runs(
        documents(spark, docs[::-1]), 12, min_lines=3
    )
    assert_rows(result_df.drop("runs"), expected_dedup_rows(docs, 12, min_lines=3))


def test_deduplicates_short_runs_and_passages_with_mid_line_boundaries(spark):
    footer = f"{random_text(1, 3)}\n{random_text(2, 2)}"
    line = random_text(3, 10)
    prefix = random_text(4, 35)
    suffix = random_text(5, 5)
    below_threshold = f"three {prefix}\n{line}\n{random_text(5, 4)} three"
    unchanged = [
        footer,
        f"one {prefix}\n{line}\n{suffix} one",
        below_threshold,
        "a b\nc d",
        "a b\nc d",
        line,
    ]
    changed = {
        f"own\n{footer}": "own",
        f"two {prefix}\n{line}\n{suffix} two": f"two {prefix}\n{suffix} two",
    }
    result_df = line_dedup.delete_repeated_runs(
        documents(spark, enumerate([*unchanged, *changed]))
    )
    assert_rows(
        result_df.select("doc_id", "text"),
        list(enumerate([*unchanged, *changed.values()])),
    )


def test_winnowing_density_is_bounded_for_short_lines():
    text = "\n".join(random_text(seed, 2) for seed in range(2000))
    assert (
        len(list(Lines(text.encode(), RepeatThresholds(word_floor=50)).winnow()))
        < 2000 / 10
    )
    assert len(list(Lines(text.encode(), RepeatThresholds()).winnow())) < 2000 * 0.55


def test_two_line_footer_is_removed_only_by_winnowing(spark, monkeypatch):
    footer = f"{random_text(1, 3)}\n{random_text(2, 2)}"
    original_repeated_windows = line_dedup._repeated_windows
    docs_df = documents(
        spark,
        [(doc_id, f"{random_text(10 + doc_id, 60)}\n{footer}") for doc_id in range(2)],
    )
    assert_rows(
        line_dedup.delete_repeated_runs(docs_df).select("n_removed"), [(0,), (2,)]
    )
    monkeypatch.setattr(
        line_dedup,
        "_repeated_windows",
        lambda df: original_repeated_windows(df.limit(0)),
    )
    assert_rows(
        line_dedup.delete_repeated_runs(docs_df).select("n_removed"), [(0,), (0,)]
    )


def test_runtime_scales_linearly_with_repeated_blocks(spark):
    block = "\n".join(random_text(seed, 4) for seed in range(4))

    def time_dedup(n_blocks: int) -> float:
        docs_df = documents(
            spark, [(1, "\n".join(f"{block}\nown{i}" for i in range(n_blocks)))]
        )
        start_time = time.perf_counter()
        actual = rows(
            line_dedup.delete_repeated_runs(docs_df).select("n_removed", size("runs"))
        )
        assert actual == [(4 * (n_blocks - 1), n_blocks - 1)]
        return time.perf_counter() - start_time

    # The larger input is 10 MB. A quadratic algorithm would take 100x as long on it.
    assert time_dedup(90_000) < 20 * time_dedup(9000)


@pytest.mark.parametrize(
    "edit", [line_dedup.delete_repeated_runs, line_dedup.without_repeated_runs]
)
def test_texts_are_shuffled_once(spark, tmp_path, edit):
    line = random_text(3, 10)
    prefix = random_text(4, 45)
    documents(
        spark, [(1, f"one {prefix}\n{line}"), (2, f"two {prefix}\n{line}")]
    ).write.parquet(f"{tmp_path}/docs")
    deduped_df = edit(spark.read.parquet(f"{tmp_path}/docs"))
    assert f"two {prefix}" in [row.text for row in deduped_df.collect()]
    plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert len(re.findall(r"FileScan parquet \[doc_id#\w+,text#", plan)) == 1


def test_edge_case_rows(spark):
    passage = f"{random_text(1, 30)}\n{random_text(2, 20)}"
    short = random_text(3, 49)
    long_text = "\n".join(random_text(seed, 6) for seed in range(10, 20_000))
    unchanged = [
        (0, None),
        (1, ""),
        (2, f"{passage}\nend"),
        (3, short),
        (4, short),
        (5, long_text),
        (5, long_text),
    ]
    changed = [
        (6, f"head\n{passage}\ntail"),
        (6, f"own\n\n{long_text}"),
        (None, f"{passage}\nend\nlast"),
        (7, passage),
    ]
    docs_df = documents(spark, unchanged + changed).withColumn("n_chars", lit(-1))
    deduped = [(6, "head\ntail"), (6, "own\n"), (None, "last")]
    expected = [
        *((*doc, *CONFLICTING_COLUMNS, -1) for doc in unchanged),
        *((*doc, *CONFLICTING_COLUMNS, len(doc[1])) for doc in deduped),
    ]
    assert_rows(line_dedup.without_repeated_runs(docs_df), expected)
    assert_rows(
        line_dedup.delete_repeated_runs(docs_df).select("doc_id", "text"),
        [*unchanged, *deduped, (7, "")],
    )


def test_empty_input(spark):
    assert rows(line_dedup.delete_repeated_runs(documents(spark, []))) == []


def test_line_dedup_matches_reference_on_corpus(spark, table_set):
    corpus = table_set("sf0.01")
    expected = expected_dedup_rows(
        sorted((doc.doc_id, doc.text) for doc in corpus.rows("documents")), 50
    )
    assert_rows(line_dedup.run_line_dedup(spark, corpus.folder).drop("runs"), expected)
