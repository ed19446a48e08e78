"""Tests for publishing each day as a single file that a standard XML parser can read."""

from datetime import date
from math import ceil
from xml.etree import ElementTree

import pytest

from blotter.__main__ import main
from blotter.export.daily_xml import export_daily_xml, exported_counts
from blotter.export.hand_over import (
    HANDED_OVER_FILES,
    hand_over_daily_files,
    verify_daily_files,
)
from blotter.operators.projections import project_report
from blotter.sources import blocks, xml_whole
from blotter.sources.tables import scan_catalogs, scan_incidents
from blotter.sources.xml_parts import concatenate_parts
from tests.helpers import (
    assert_rows,
    make_day_counts,
    document_files,
    extract_records,
    rows,
)

JANUARY_15 = "NYP_01_15_2012.xml"
MAY_6 = "NYP_05_06_2012.xml"
JULY_4 = "NYP_07_04_2012.xml"
DAYS = ["1/15", "5/6", "7/4"]


@pytest.fixture
def catalogs(spark, small_city):
    return scan_catalogs(spark, small_city)


@pytest.fixture
def outbox(spark, small_city, catalogs, store, tmp_path):
    hand_over_daily_files(
        scan_incidents(spark, small_city), *catalogs, DAYS, tmp_path / "out box", store
    )
    return tmp_path / "out box"


def read_boroughs(file) -> list[str]:
    return [labels[0] for labels in extract_records(ElementTree.parse(file).getroot())]


def test_outbox_contains_exactly_the_exported_documents(
    spark, small_city, catalogs, outbox, store, tmp_path
):
    export_daily_xml(
        scan_incidents(spark, small_city), *catalogs, DAYS, str(tmp_path / "export")
    )
    assert sorted(file.name for file in outbox.iterdir()) == [JANUARY_15, MAY_6, JULY_4]
    for file in outbox.iterdir():
        [part] = document_files(tmp_path / "export", file.name)
        assert file.read_text() == part.read_text().partition("<!--")[0]
    sizes = [(file.name, file.stat().st_size) for file in outbox.iterdir()]
    assert_rows(store.read(HANDED_OVER_FILES).select("file_name", "n_bytes"), sizes)


def test_large_day_overwrites_only_its_own_file(spark, catalogs, outbox, store):
    # Synthetic borough names that cover XML escaping and encoding edge cases, in a file spanning several chunks.
    counts_df = make_day_counts(
        spark,
        {"QUEENS": 70_001, None: 1, "": 2, "a\r\n<b>&": 1, "\U0001f6b2": 1, "Ａ": 1},
    )
    mtimes_before = {
        name: (outbox / name).stat().st_mtime_ns for name in (JANUARY_15, JULY_4)
    }
    manifest_rows = rows(
        hand_over_daily_files(counts_df, *catalogs, "5/6", outbox, store)
    )
    assert manifest_rows == [
        (MAY_6, date(2012, 5, 6), 70_007, 5, (outbox / MAY_6).stat().st_size)
    ]
    assert read_boroughs(outbox / MAY_6) == [""] * 3 + ["QUEENS"] * 70_001 + [
        "a\r\n<b>&",
        "Ａ",
        "\U0001f6b2",
    ]
    assert mtimes_before == {
        name: (outbox / name).stat().st_mtime_ns for name in mtimes_before
    }
    manifest_df = store.read(HANDED_OVER_FILES).select("file_name", "n_incidents")
    assert_rows(manifest_df, [(JANUARY_15, 7), (MAY_6, 70_007), (JULY_4, 0)])


def test_verification_detects_corruption(outbox, store):
    manifest_df = store.read(HANDED_OVER_FILES)
    valid_xml = (outbox / JANUARY_15).read_text()
    # Intentionally corrupt the file and check detection both within one chunk and across single-record chunks.
    for replacement, chunk_bytes, expected_error in [
        (("</resultats>", ""), 1, "no document of its day"),
        (
            ("</resultats>", "<crime><borough>Z</borough></crime></resultats>"),
            1,
            "wrong number",
        ),
        (("BRONX", "CRONX"), 1, "borough order"),
        (("BRONX", "CRONX"), 1 << 20, "borough order"),
    ]:
        (outbox / JANUARY_15).write_text(valid_xml.replace(*replacement))
        with pytest.raises(RuntimeError, match=f"{JANUARY_15}.*{expected_error}"):
            verify_daily_files(manifest_df, outbox, chunk_bytes)


@pytest.mark.parametrize(
    ("block_bytes", "on_a_mount"), [(7, True), (1000, True), (7, False)]
)
def test_block_writes_produce_identical_bytes(
    spark, catalogs, tmp_path, monkeypatch, block_bytes, on_a_mount
):
    # Synthetic borough names chosen so block boundaries fall inside multibyte characters and XML escapes.
    counts_df = make_day_counts(
        spark, {"QUEENS": 17, None: 1, "a\r\n<b>&": 2, "\U0001f6b2\U0001f6b2": 3}
    )
    report_df = project_report(exported_counts(counts_df, *catalogs, DAYS))
    baseline_rows = rows(
        xml_whole.write_whole_documents(report_df, DAYS, tmp_path / "whole")
    )
    monkeypatch.setattr(blocks, "_takes_blocks", lambda folder: on_a_mount)
    files_df = xml_whole.write_whole_documents(
        report_df, DAYS, tmp_path / "in blocks", block_bytes
    )
    assert_rows(
        files_df,
        [
            (name, n, size, ceil(size / block_bytes) if on_a_mount else 1)
            for name, n, size, _ in baseline_rows
        ],
    )
    first_output, second_output = (
        {file.name: file.read_bytes() for file in folder.iterdir()}
        for folder in tmp_path.iterdir()
    )
    assert (
        first_output == second_output
        and len(read_boroughs(tmp_path / "in blocks" / MAY_6)) == 23
    )


def test_block_writes_are_order_independent_and_idempotent(tmp_path):
    folder_uri = f"file:{tmp_path}"
    for start, end in [(8, 12), (0, 4), (4, 8), (0, 4)]:
        run = {"text": b"abc", "n": 4, "origin": 0, "start": start, "end": end}
        blocks._write_block(
            folder_uri,
            MAY_6,
            [run],
            xml_whole._iter_repeated_bytes,
            f"{folder_uri}/_draft",
            start,
        )
    assert (tmp_path / "_draft").read_bytes() == b"abc" * 4


@pytest.mark.parametrize("in_blocks", [False, True])
def test_failed_write_preserves_existing_file(tmp_path, in_blocks):
    def yield_run_then_fail():
        yield {"text": b"<unfinished>", "n": 1, "origin": 0, "start": 0, "end": 12}
        raise OSError("executor lost")

    (tmp_path / MAY_6).write_text("earlier")
    staging_uri = f"file:{tmp_path}/_draft" if in_blocks else None
    with pytest.raises(OSError, match="executor lost"):
        blocks._write_block(
            f"file:{tmp_path}",
            MAY_6,
            yield_run_then_fail(),
            xml_whole._iter_repeated_bytes,
            staging_uri,
            0,
        )
    assert {file.name: file.read_text() for file in tmp_path.glob("NYP*")} == {
        MAY_6: "earlier"
    }


def test_export_concatenates_only_requested_days(spark, catalogs, tmp_path):
    counts_df = make_day_counts(spark, {"QUEENS": 20_000, "BRONX": 1})
    export_dir = str(tmp_path / "export")
    export_daily_xml(counts_df, *catalogs, "7/4", export_dir)
    export_daily_xml(
        counts_df, *catalogs, "5/6", export_dir, join_into=str(tmp_path / "joined")
    )
    [file] = (tmp_path / "joined").iterdir()
    assert file.name == MAY_6 and read_boroughs(file) == ["BRONX"] + ["QUEENS"] * 20_000
    files_df = concatenate_parts(
        spark,
        export_dir,
        tmp_path / "in blocks",
        [date(2012, 5, 6)],
        block_bytes=100_003,
    )
    [multi_block_file] = (tmp_path / "in blocks").iterdir()
    assert multi_block_file.read_bytes() == file.read_bytes() and rows(files_df) == [
        (MAY_6, file.stat().st_size)
    ]


def test_batch_cli_supports_single_file_output(spark, small_city, store, tmp_path):
    options = [
        "--job",
        "export_daily_xml",
        "--days",
        "1/15",
        "--join-into",
        str(tmp_path / "joined"),
    ]
    main(["batch", small_city, store.root, *options])
    assert (
        read_boroughs(tmp_path / "joined" / JANUARY_15) == ["BRONX"] + ["BROOKLYN"] * 6
    )
