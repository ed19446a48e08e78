"""Tests for streaming ingestion of multipart documents from a watched inbox."""

import os
from datetime import date, datetime
from pathlib import Path

import pytest

from blotter.__main__ import main
from blotter.export.daily_xml import export_daily_xml
from blotter.ingest import pending
from blotter.ingest.deliveries import import_unprocessed_deliveries
from blotter.ingest.xml_import import LEDGER, REJECTED_DOCUMENTS
from blotter.runtime import get_compute_partition_count
from blotter.sources.listing import LISTING_TASKS, watch_files
from blotter.sources.store import INCIDENTS_TABLE
from blotter.sources.tables import scan_catalogs
from blotter.sources.xml_files import read_daily_xml, scan_xml_files
from blotter.streaming.feeds import stream_import_inbox, stream_receive_exported_days
from tests.helpers import (
    assert_rows,
    configured,
    make_day_counts,
    document_files,
    rows,
    stopping,
)

MAY_6 = "NYP_05_06_2012.xml"


class ExportStreamHarness:
    """Simulate a sender that exports 6 May and a streaming receiver that ingests the parts."""

    def __init__(self, catalogs, store, root: Path):
        self.catalogs = catalogs
        self.store = store
        self.root = root
        self.n_sent = 0
        self.inbox = root / "inbox"
        self.folder = self.inbox / "north" / f"file_name={MAY_6}"
        self.folder.mkdir(parents=True)

    def export(self, borough_counts: dict[str, int], **options) -> list[str]:
        counts_df = make_day_counts(self.store.spark, borough_counts)
        export_daily_xml(
            counts_df, *self.catalogs, "5/6", str(self.root / "export"), **options
        )
        return [
            file.read_text() for file in document_files(self.root / "export", MAY_6)
        ]

    def send(self, *parts: str) -> None:
        """Write parts to the inbox with modification times one day apart, starting on 1 June."""
        for text in parts:
            self.n_sent += 1
            (file := self.folder / f"part-{self.n_sent}.txt").write_text(text)
            os.utime(file, (datetime(2012, 6, self.n_sent).timestamp(),) * 2)

    def receive(self, *parts: str, job=stream_import_inbox, **options) -> list[tuple]:
        self.send(*parts)
        job(self.inbox, *self.catalogs, self.store, **options).awaitTermination()
        return rows(pending.reception_status(self.store).select("status", "n_stored"))

    def stored(self) -> list[tuple]:
        return sorted(
            rows(self.store.read(INCIDENTS_TABLE).select("position", "borough"))
        )


@pytest.fixture
def link(spark, small_city, store, tmp_path):
    return ExportStreamHarness(scan_catalogs(spark, small_city), store, tmp_path)


@pytest.mark.parametrize("n", [20_000, 20_001])
def test_day_is_imported_under_its_file_name_at_part_size_boundary(
    spark, link, store, n
):
    link.receive(*link.export({"QUEENS": n}), files_per_batch=1)
    assert rows(pending.reception_status(store)) == [
        ("north", MAY_6, date(2012, 5, 6), "imported", n, 0)
    ]
    assert link.stored() == [(position + 1, "QUEENS") for position in range(n)]
    assert store.read(REJECTED_DOCUMENTS).isEmpty()
    ledger_segments = store.segments(LEDGER)
    import_unprocessed_deliveries(
        scan_xml_files(spark, link.inbox), *link.catalogs, store
    )
    assert store.segments(LEDGER) == ledger_segments


def test_pending_parts_persist_across_batches_and_restarts(link, store):
    part1, part2, part3 = link.export({"BRONX": 3, "QUEENS": 2}, part_size=2)
    link.send(part3)
    with stopping(once_published=True):
        link.receive()
    assert link.receive(part1) == [("pending", 0)] and link.stored() == []
    pending_df = pending.pending_documents(store).select(
        "file_name", "n_parts", "n_arrived", "first_missing"
    )
    assert rows(pending_df) == [(MAY_6, 3, 2, 2)]
    for file in link.folder.iterdir():
        file.write_text("the inbox need not keep what has been received")
    with stopping():
        link.receive(part2)
    assert link.receive() == [("imported", 5)]
    assert link.stored() == list(enumerate(["BRONX"] * 3 + ["QUEENS"] * 2, 1))
    assert all(
        store.read(table).isEmpty()
        for table in (pending.PENDING_PARTS, pending.HELD_PARTS, REJECTED_DOCUMENTS)
    )


def test_malformed_part_is_rejected_and_document_stays_pending_until_resent(
    link, store
):
    part1, part2 = link.export({"BRONX": 4}, part_size=2)
    # Send intentionally corrupted copies of the second part.
    assert link.receive(part1, part2[:-90], part2.replace("BRONX", "&", 1), "") == [
        ("pending", 0)
    ]
    assert link.receive(part2) == [("imported", 4)]
    assert_rows(
        store.read(REJECTED_DOCUMENTS).select("file_name", "reason"),
        [(MAY_6, "malformed")] * 3,
    )


def test_document_versions_are_not_mixed_and_stale_version_can_be_abandoned(
    spark, link, store
):
    old, new = (
        link.export({"BRONX": 2, borough: 2}, part_size=2)
        for borough in ("QUEENS", "MANHATTAN")
    )
    assert link.receive(old[1], new[0]) == [("pending", 0)]
    assert rows(read_daily_xml(spark, link.inbox).select("well_formed")) == [(False,)]
    pending.abandon_pending(store, quiet_since=datetime(2012, 6, 2))
    assert rows(store.read(REJECTED_DOCUMENTS).select("file_name", "reason")) == [
        (MAY_6, "incomplete")
    ]
    assert link.receive(new[1]) == [("imported", 4)] and link.stored()[-1] == (
        4,
        "MANHATTAN",
    )
    assert pending.pending_documents(store).isEmpty()


def test_pending_document_does_not_block_cleanup_of_completed_documents(link, store):
    slow_parts = link.export({"BRONX": 3}, part_size=2)
    fast_parts = link.export({"QUEENS": 8}, part_size=2)
    link.receive(slow_parts[0], *fast_parts[:3])
    assert store.read(pending.HELD_PARTS).count() == 4
    for file in link.folder.iterdir():
        file.write_text("the inbox need not keep what has been received")
    assert link.receive(fast_parts[3]) == [("imported", 8)]
    assert store.read(pending.HELD_PARTS).count() == 1
    assert (
        link.receive(slow_parts[1]) == [("imported", 11)]
        and store.read(pending.HELD_PARTS).isEmpty()
    )


def test_cli_reports_empty_inbox_and_pending_day(link, small_city, store, capsys):
    command = ["receive", small_city, store.root, str(link.inbox)]
    main(command)
    initial_reports = [
        pending.reception_status(store),
        pending.pending_documents(store),
    ]
    assert all(report.isEmpty() for report in initial_reports)
    link.send(link.export({"BRONX": 3}, part_size=2)[0])
    main(command)
    assert f"{MAY_6}|2012-05-06|pending" in capsys.readouterr().out
    updated_reports = [
        pending.reception_status(store),
        pending.pending_documents(store),
    ]
    assert [report.dtypes for report in initial_reports] == [
        report.dtypes for report in updated_reports
    ]


def test_watch_files_limits_listing_parallelism_unless_configured(spark, tmp_path):
    with configured(spark, {LISTING_TASKS: "3"}):
        watch_files(spark, str(tmp_path), 1)
        assert spark.conf.get(LISTING_TASKS) == "3"
        spark.conf.unset(LISTING_TASKS)
        watch_files(spark, str(tmp_path), 1)
        assert spark.conf.get(LISTING_TASKS) == str(get_compute_partition_count(spark))


def test_duplicate_part_adds_no_rows_but_complete_copy_is_new_delivery(link, store):
    part1, part2 = link.export({"BRONX": 3}, part_size=2)
    assert link.receive(part1, part1, part2) == [("imported", 3)]
    assert (
        link.receive(part2) == [("imported", 6)]
        and store.read(LEDGER).select("file_id").distinct().count() == 2
    )


def test_reexported_day_replaces_previous_version_once_complete(link, store):
    old = link.export({"BRONX": 3}, part_size=2)
    new = link.export({"QUEENS": 4}, part_size=2)
    assert link.receive(*old, new[1], job=stream_receive_exported_days) == [
        ("imported", 3)
    ]
    with stopping():
        link.receive(new[0], job=stream_receive_exported_days)
    assert link.receive(job=stream_receive_exported_days) == [("imported", 4)]
    assert link.stored() == list(enumerate(["QUEENS"] * 4, 1))
