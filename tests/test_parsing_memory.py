"""Tests for a task's Python memory usage while parsing documents. All documents are synthetic."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from blotter.audits import delays
from blotter.export import daily_xml, mirror, round_trip
from blotter.functions import documents
from blotter.ingest import deliveries, xml_import
from blotter.plans import batch, steps
from blotter.schemas import DELIVERIES, DESCRIPTIONS
from blotter.sources.store import INCIDENTS_TABLE
from blotter.sources.tables import scan_catalogs
from blotter.streaming import feeds, reports
from tests import samples
from tests.helpers import make_day_counts

N_FILES, N_RECORDS, MOST_HELD = 40, 500, 8000
RECORD = (
    "<crime><borough>QUEENS</borough><desc_crime>{1}</desc_crime><desc_specificity>{2}</desc_specificity>"
    "<jurisdiction>HARBOUR AND RIVER WATCH</jurisdiction></crime>"
)


def total(df, column: str) -> int:
    return df.agg(F.sum(column)).first()[0]


@pytest.fixture
def python_steps(monkeypatch):
    """Record the number of Python workers a task needs for each `parse_documents` call."""
    worker_counts = []
    original_parse = xml_import.parse_documents

    def parse_spy(*args):
        parsed_df = original_parse(*args)
        plan = parsed_df._jdf.queryExecution().executedPlan().toString()
        # Count distinct plan depths: union branches share a depth, and each row passes through only one branch.
        worker_counts.append(
            len(
                {
                    len(indent)
                    for indent in re.findall("(.*)(?:MapInArrow|ArrowEvalPython)", plan)
                }
            )
        )
        return parsed_df

    monkeypatch.setattr(xml_import, "parse_documents", parse_spy)
    return worker_counts


@pytest.fixture
def exported_day(spark, small_city, tmp_path):
    path = str(tmp_path / "export")
    day_counts = make_day_counts(spark, {"QUEENS": 5})
    daily_xml.export_daily_xml(
        day_counts, *scan_catalogs(spark, small_city), "5/6", path, part_size=2
    )
    return path


def test_received_parts_are_read_and_parsed_in_one_worker(
    spark, small_city, store, exported_day, python_steps
):
    feeds.stream_receive_exported_days(
        exported_day, *scan_catalogs(spark, small_city), store
    ).awaitTermination()
    assert store.read(INCIDENTS_TABLE).count() == 5 and python_steps == [1]


def test_encoded_files_are_read_and_parsed_in_one_worker(
    spark, small_city, store, tmp_path, python_steps
):
    text = f"<day><date><jour>6</jour><mois>5</mois></date>{RECORD.replace('QUEENS', 'QUÉENS')}</day>"
    (file := tmp_path / "1.xml").write_text(text, "UTF-16")
    imported_df = xml_import.import_daily_xml(
        spark, file, *scan_catalogs(spark, small_city), store
    )
    assert [row.borough for row in imported_df.collect()] == [
        "QUÉENS"
    ] and python_steps == [1]


def test_round_trip_reads_and_parses_in_one_worker(
    spark, small_city, exported_day, python_steps
):
    catalogs = scan_catalogs(spark, small_city)
    exported_df = daily_xml.exported_counts(
        make_day_counts(spark, {"QUEENS": 5}), *catalogs, "5/6"
    )
    assert (
        total(
            round_trip.reconcile_export(exported_df, *catalogs, exported_day),
            "n_imported",
        )
        == 5
    )
    assert python_steps == [1]


def test_mirror_reads_and_parses_in_one_worker(
    spark, small_city, store, exported_day, python_steps
):
    reimported_df = mirror.reimport_exported_days(
        exported_day, *scan_catalogs(spark, small_city), store
    )
    assert total(reimported_df, "n_stored") == 5 and python_steps == [1]


@pytest.fixture
def many_records(tmp_path, monkeypatch):
    """Write tables whose deliveries are parsed by one task, which fails with over `MOST_HELD` records in memory."""
    original_by_tag = documents._by_tag

    class TrackedRecord(tuple):
        held = 0

        def __del__(self):
            type(self).held -= 1

    def tracked_by_tag(*args):
        TrackedRecord.held += 1
        if TrackedRecord.held > MOST_HELD:
            raise MemoryError("too many parsed records are held")
        return TrackedRecord(original_by_tag(*args))

    monkeypatch.setattr(documents, "_by_tag", tracked_by_tag)
    monkeypatch.setattr("blotter.runtime.SPREAD_LIMIT_BYTES", 0)
    record = RECORD.format(*samples.SMALL_CITY[DESCRIPTIONS.name][0])
    text = f"<day><date><jour>6</jour><mois>5</mois></date>{record * N_RECORDS}</day>"
    files = [
        (i, f"desk {i}", "NYP_05_06_2012.xml", datetime(2012, 5, 7), text)
        for i in range(N_FILES)
    ]
    return str(
        samples.write_tables(tmp_path, samples.SMALL_CITY | {DELIVERIES.name: files})
    )


def test_batch_run_limits_records_in_memory(spark, many_records):
    jobs = batch.run_all_jobs(spark, many_records, job=batch.IMPORT)
    assert total(jobs, "n_incidents") == N_FILES * N_RECORDS


def test_batch_run_parses_inbox_by_position_in_one_worker(
    spark, small_city, tmp_path, python_steps
):
    text = (
        f"<day><date><d>6</d><m>5</m></date>{RECORD.replace('borough', 'area')}</day>"
    )
    (tmp_path / "1.xml").write_text(text)
    jobs = batch.run_all_jobs(
        spark, small_city, job=batch.IMPORT, inbox=str(tmp_path), positional=True
    )
    assert total(jobs, "n_incidents") == 1 and python_steps == [1]


def test_streaming_counts_limit_records_in_memory(spark, many_records):
    assert (
        total(
            reports.run_stream_daily_category_counts(spark, many_records), "n_imported"
        )
        == N_FILES * N_RECORDS
    )


def test_resumed_import_limits_records_in_memory(spark, many_records):
    assert (
        total(deliveries.run_import_resume_after_stop(spark, many_records), "n_stored")
        == N_FILES * N_RECORDS
    )


def test_streaming_import_limits_records_in_memory(spark, many_records):
    assert (
        feeds.run_stream_import_daily_xml(spark, many_records).count()
        == N_FILES * N_RECORDS
    )


def test_offence_lookup_limits_records_in_memory(spark, many_records):
    assert (
        steps.delivered_offence_ids(spark, many_records).distinct().count()
        == N_FILES * N_RECORDS
    )


def test_delay_report_limits_records_in_memory(spark, many_records):
    assert (
        total(
            delays.run_reporting_delay(spark, many_records).filter("feed = 'file'"), "n"
        )
        == N_FILES * N_RECORDS
    )


def test_upsert_limits_records_in_memory(spark, many_records):
    assert (
        total(deliveries.run_import_latest_deliveries(spark, many_records), "n_stored")
        == N_FILES * N_RECORDS
    )
