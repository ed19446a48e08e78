"""Tests for the batch run, its CLI and report request handling."""

from datetime import date, datetime
from pathlib import Path

import pytest

from blotter.__main__ import main
from blotter.plans import batch
from blotter.plans.requests import answer_report_requests
from blotter.schemas import REQUESTS
from blotter.sources.store import INCIDENTS_TABLE
from blotter.sources.tables import scan_catalogs, scan_incidents
from tests.helpers import (
    assert_rows,
    read_exported_document,
    make_df,
    extract_records,
    rows,
    stopping,
)
from tests.samples import BURGLARY, document


def test_restarted_run_does_not_append_duplicates(spark, small_city, store):
    with stopping(after_commits=2):
        batch.run_all_jobs(spark, small_city, store.root, days="1/15")
    assert store.read(INCIDENTS_TABLE).count() == 17
    summary_df = batch.run_all_jobs(spark, small_city, store.root, days="1/15")
    assert_rows(
        summary_df,
        zip(batch.JOBS, [1, 1, 1, 4, 8, 8, 3, 1], [1, 1, 8, 8, 11, 12, 9, 18]),
    )
    assert (
        store.read("rejected_documents").count() == 2
        and store.read("rejected_entries").count() == 1
    )
    assert (
        len(
            extract_records(
                read_exported_document(
                    Path(store.root, batch.DOCUMENTS), "NYP_01_15_2012.xml"
                )
            )
        )
        == 8
    )


@pytest.mark.parametrize(
    "bad",
    [
        {"job": "quit"},
        {"days": "2/30"},
        {"months": 13},
        {"year": 0},
        {"category": None},
    ],
)
def test_rejects_invalid_arguments_before_writing(spark, small_city, store, bad):
    with pytest.raises(ValueError):
        batch.run_all_jobs(spark, small_city, store.root, **bad)
    assert not Path(store.root).exists()


def test_cli_runs_individual_jobs_on_shared_store(small_city, store, tmp_path, capsys):
    base_args = ["batch", small_city, store.root]
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "old.xml").write_text(
        document("<date><mois>06</mois><jour>07</jour></date>", BURGLARY)
    )
    main(
        [
            *base_args,
            "--job",
            "import_daily_xml",
            "--inbox",
            str(tmp_path / "inbox"),
            "--positional",
        ]
    )
    main(
        [
            *base_args,
            "--job",
            "monthly_category_breakdown",
            "--months",
            "07",
            "--category",
            "burglary",
        ]
    )
    assert rows(store.read("monthly_category_breakdown")) == [
        (7, "BRONX", 50, "HOUSE & YARD", 1)
    ]
    assert "monthly_category_breakdown" in capsys.readouterr().out and not store.has(
        "hotspot_report"
    )
    with pytest.raises(SystemExit):
        main([*base_args, "--days", "2/30"])


def test_request_outcomes_record_status_and_output_location(spark, small_city, store):
    raw_requests = [
        ("4", "5/6"),
        ("4.", "05/06"),
        ("4", "7/4"),
        ("2", "1/15"),
        ("5", "%"),
        ("9", None),
        ("x", None),
    ]
    requests_df = make_df(
        spark,
        REQUESTS,
        [
            (index, datetime(2013, 1, 1), *fields)
            for index, fields in enumerate(raw_requests)
        ],
    )
    incidents_df = scan_incidents(spark, small_city)
    catalogs = scan_catalogs(spark, small_city)
    outcomes_df = answer_report_requests(requests_df, incidents_df, *catalogs, store)
    assert sorted(rows(outcomes_df.drop("month"))) == [
        (0, 4, "done", 2, "daily_category_counts", date(2012, 5, 6)),
        (1, 4, "done", 2, "daily_category_counts", date(2012, 5, 6)),
        (2, 4, "done", 0, "daily_category_counts", date(2012, 7, 4)),
        (3, 2, "done", 7, "documents/file_name=NYP_01_15_2012.xml", date(2012, 1, 15)),
        (4, 5, "bad_argument", None, None, None),
        (5, 9, "skipped", None, None, None),
        (6, None, "bad_choice", None, None, None),
    ]
    assert (
        rows(store.read("daily_category_counts").select("date"))
        == [(date(2012, 5, 6),)] * 2
    )
    assert (
        len(
            extract_records(
                read_exported_document(
                    Path(store.root, batch.DOCUMENTS), "NYP_01_15_2012.xml"
                )
            )
        )
        == 7
    )
    assert not store.has("monthly_category_breakdown")
