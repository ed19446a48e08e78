"""Streams fed incrementally and interrupted between batches must produce the same results as an uninterrupted run."""

import random
from collections import Counter
from datetime import datetime
from unittest.mock import patch

import pytest

from blotter.ingest.deliveries import import_unprocessed_deliveries
from blotter.ingest.entries import ID_RANGE_BITS, REJECTED_ENTRIES, append_incidents
from blotter.ingest.sql import APPENDED_ENTRIES_SQL
from blotter.ingest.xml_import import LEDGER, REJECTED_DOCUMENTS
from blotter.reports.sql import HOTSPOT_REPORT_SQL, MONTHLY_BOROUGH_SHARE_SQL
from blotter.schemas import CRIME, DELIVERIES, ENTRIES, FACT_COLUMNS, Table
from blotter.sources.store import INCIDENTS_TABLE, SEEN_ENTRIES_TABLE
from blotter.sources.tables import (
    FolderSource,
    scan_catalogs,
    scan_descriptions,
    scan_incidents,
)
from blotter.sources.xml_files import scan_xml_files
from blotter.streaming import feeds, monitors, reports, sql
from tests.helpers import assert_matches_sql, assert_rows, make_df, rows, stopping
from tests.samples import BURGLARY, document, header, write_table


@pytest.fixture
def awkward(table_set):
    return table_set("awkward")


@pytest.fixture
def in_two_parts(spark, awkward, tmp_path):
    """Feed tables to a job in two shuffled halves, interrupting the second just before and just after its commit."""

    def run(start_query, *input_tables: Table, sort_key=None) -> None:
        def process_available() -> None:
            start_query(
                *(
                    FolderSource(str(tmp_path)).stream(spark, table)
                    for table in input_tables
                )
            ).awaitTermination()

        def write_batch(batch_index: int) -> None:
            for table in input_tables:
                all_rows = awkward.tuples(table.name)
                random.Random(0).shuffle(all_rows)
                all_rows.sort(key=sort_key or (lambda row: 0))
                midpoint = len(all_rows) // 2
                batch_rows = all_rows[midpoint:] if batch_index else all_rows[:midpoint]
                write_table(
                    tmp_path / f"{table.name}.parquet" / f"{batch_index}.parquet",
                    table,
                    batch_rows,
                )

        write_batch(0)
        process_available()
        write_batch(1)
        for after_commit in (False, True):
            with stopping(once_published=after_commit):
                process_available()
        process_available()

    return run


def test_inbox_is_imported_exactly_once(spark, small_city, store, tmp_path):
    inbox = tmp_path / "in box"
    inbox.mkdir()

    def process_available() -> None:
        feeds.stream_import_inbox(
            inbox, *scan_catalogs(spark, small_city), store
        ).awaitTermination()

    (inbox / "1.xml").write_text(document(header(1, 1), BURGLARY))
    process_available()
    (inbox / "2.xml").write_text(document(header(1, 1), BURGLARY, "<crime/>"))
    # Simulate a file truncated by an interrupted transfer.
    (inbox / "3.xml").write_text("<cut")
    (inbox / "4.xml").touch()
    with stopping(once_published=True):
        process_available()
    process_available()
    (inbox / "5.xml").touch()
    process_available()
    streamed_segments = store.segments(LEDGER)
    import_unprocessed_deliveries(
        scan_xml_files(spark, inbox), *scan_catalogs(spark, small_city), store
    )
    assert store.segments(LEDGER) == streamed_segments
    stored_df = store.read(INCIDENTS_TABLE).join(store.read(LEDGER), "file_id")
    assert_rows(stored_df.select("file_name", "position"), [("1.xml", 1), ("2.xml", 1)])
    expected_rejects = [
        ("2.xml", "missing_field"),
        ("3.xml", "malformed"),
        ("4.xml", "malformed"),
        ("5.xml", "malformed"),
    ]
    assert_rows(
        store.read(REJECTED_DOCUMENTS).select("file_name", "reason"), expected_rejects
    )


def test_each_entry_is_stored_or_rejected_exactly_once(in_two_parts, awkward, store):
    in_two_parts(
        lambda entries_stream: feeds.stream_append_entries(entries_stream, store),
        ENTRIES,
    )
    assert_matches_sql(
        store.read(INCIDENTS_TABLE).select("entry_id", *FACT_COLUMNS),
        awkward,
        sql.STORED_SUBMISSIONS_SQL,
    )
    expected_rejects = {
        (row[0], row[-1]) for row in rows(awkward.sql(APPENDED_ENTRIES_SQL)) if row[-1]
    }
    assert_rows(
        store.read(REJECTED_ENTRIES).select("entry_id", "reason"), expected_rejects
    )


def test_micro_batch_reads_only_matching_id_ranges(spark, store, tmp_path):
    def make_entries(*range_ids: int) -> list[tuple]:
        return [
            (
                range_id << ID_RANGE_BITS[0],
                datetime(2012, 3, 1),
                "2/29/2012",
                "3",
                "1",
                "1",
            )
            for range_id in range_ids
        ]

    def ingest_batch(*range_ids: int) -> None:
        write_table(
            tmp_path / "entries.parquet" / f"{range_ids[0]}.parquet",
            ENTRIES,
            make_entries(*range_ids),
        )
        feeds.stream_append_entries(
            FolderSource(str(tmp_path)).stream(spark, ENTRIES), store
        ).awaitTermination()

    append_incidents(make_df(spark, ENTRIES, make_entries(0, 1)), store)
    ingest_batch(1, 2, 3)
    append_incidents(make_df(spark, ENTRIES, make_entries(4)), store)
    with patch.object(store, "read", wraps=store.read) as read_spy:
        ingest_batch(0, 4, 5)
    [((table, segments), _)] = read_spy.call_args_list
    assert table == SEEN_ENTRIES_TABLE and sorted(
        segment.split("=")[-1] for segment in segments
    ) == ["0", "4"]
    assert_rows(
        store.read(INCIDENTS_TABLE).select("entry_id"),
        [row[:1] for row in make_entries(*range(6))],
    )


def test_both_feeds_write_to_same_store_with_interval_trigger(spark, small_city, store):
    deliveries_stream, entries_stream = (
        FolderSource(small_city).stream(spark, table) for table in (DELIVERIES, ENTRIES)
    )
    queries = [
        feeds.stream_import_daily_xml(
            deliveries_stream,
            *scan_catalogs(spark, small_city),
            store,
            interval="1 second",
        ),
        feeds.stream_append_entries(entries_stream, store, interval="1 second"),
    ]
    for query in queries:
        query.processAllAvailable()
        assert query.isActive
        query.stop()
    assert_rows(
        store.read(INCIDENTS_TABLE).select("file_id", "entry_id"),
        [(1, None), (None, 1)],
    )


def test_live_category_counts(spark, in_two_parts, awkward, store):
    offences_df = scan_descriptions(spark, awkward.folder)
    in_two_parts(
        lambda *streams: reports.stream_daily_category_counts(
            *streams, offences_df, store
        ),
        DELIVERIES,
        ENTRIES,
    )
    uninterrupted_df = reports.run_stream_daily_category_counts(spark, awkward.folder)
    assert_rows(store.read(reports.LIVE_CATEGORY_COUNTS), rows(uninterrupted_df))


def test_live_borough_share(in_two_parts, awkward, store):
    in_two_parts(
        lambda incidents_stream: reports.stream_monthly_borough_share(
            incidents_stream, store
        ),
        CRIME,
    )
    assert_matches_sql(
        store.read(reports.LIVE_BOROUGH_SHARE), awkward, MONTHLY_BOROUGH_SHARE_SQL
    )


def test_live_hotspot_updates_when_top_borough_changes(
    spark, in_two_parts, awkward, store
):
    def start_query(incidents_stream):
        return reports.stream_hotspot_report(
            incidents_stream, scan_descriptions(spark, awkward.folder), store
        )

    in_two_parts(start_query, CRIME, sort_key=lambda incident: incident[1] == "QUEENS")
    assert_matches_sql(store.read(reports.LIVE_HOTSPOT), awkward, HOTSPOT_REPORT_SQL)


def test_alerts_once_per_day_in_batch_that_exceeds_threshold(
    spark, in_two_parts, awkward, store
):
    history_df = scan_incidents(spark, awkward.folder)
    in_two_parts(
        lambda incidents_stream: monitors.stream_volume_alerts(
            incidents_stream, history_df, store
        ),
        CRIME,
    )
    over_threshold_df = store.read(monitors.DAYS_OVER_THRESHOLD)
    assert_matches_sql(over_threshold_df, awkward, sql.DAYS_OVER_THRESHOLD_SQL)
    alerts = store.read(monitors.VOLUME_ALERTS).collect()
    assert Counter(alert[:3] for alert in alerts) == Counter(
        row[:3] for row in rows(over_threshold_df)
    )
    assert max(alerts, key=lambda alert: alert.n).batch == 0 and {
        alert.batch for alert in alerts
    } == {0, 1}


def test_reject_rates(in_two_parts, awkward, store):
    in_two_parts(
        lambda entries_stream: monitors.stream_entry_reject_rates(
            entries_stream, store
        ),
        ENTRIES,
    )
    assert_matches_sql(
        store.read(monitors.ENTRY_REJECT_RATES), awkward, sql.ENTRY_REJECT_RATES_SQL
    )
