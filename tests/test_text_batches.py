"""Test Arrow batch size limits for delivery text sent to Python workers, using synthetic documents."""

from datetime import datetime

import pytest
from pyspark.sql.functions import size

from blotter.audits.delays import run_reporting_delay
from blotter.audits.deliveries import run_file_date_audit
from blotter.functions import documents
from blotter.ingest import deliveries
from blotter.operators.documents import parse_documents
from blotter.plans import steps
from blotter.schemas import DELIVERIES, DESCRIPTIONS
from blotter.streaming.feeds import run_stream_import_daily_xml
from blotter.streaming.reports import run_stream_daily_category_counts
from tests import samples
from tests.helpers import assert_rows, make_df
from tests.test_parsing_memory import RECORD, total

N_FILES = 64
FILE_BYTES = 1 << 18
MOST_SENT = 5 << 20
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def make_padded_document(padding_bytes: int) -> str:
    record = RECORD.format(*samples.SMALL_CITY[DESCRIPTIONS.name][0])
    return f"<day><date><jour>6</jour><mois>5</mois></date>{' ' * padding_bytes}{record}</day>"


@pytest.fixture
def session(spark):
    """Return a new Spark session that has not parsed any documents."""
    return spark.newSession()


@pytest.fixture
def long_texts(tmp_path, monkeypatch):
    """Write tables whose deliveries are parsed by a single task, which fails if a batch exceeds `MOST_SENT` bytes."""
    original_portions = documents._portions

    def portions_with_size_check(contents):
        if contents.nbytes > MOST_SENT:
            raise MemoryError("too much text was sent at once")
        return original_portions(contents)

    monkeypatch.setattr(documents, "_portions", portions_with_size_check)
    monkeypatch.setattr("blotter.runtime.SPREAD_LIMIT_BYTES", 0)
    xml_text = make_padded_document(FILE_BYTES)
    delivery_rows = [
        (
            file_id,
            f"desk {file_id}",
            "NYP_05_07_2012.xml",
            datetime(2012, 5, 8),
            xml_text,
        )
        for file_id in range(N_FILES)
    ]
    return str(
        samples.write_tables(
            tmp_path, samples.SMALL_CITY | {DELIVERIES.name: delivery_rows}
        )
    )


def test_document_exceeding_batch_size_is_fully_parsed(session):
    documents_df = make_df(
        session,
        "content STRING",
        [(make_padded_document(MOST_SENT),), (None,), (make_padded_document(0),)],
    )
    assert_rows(
        parse_documents(documents_df).select("well_formed", size("crimes")),
        [(True, 1), (False, None), (True, 1)],
    )


def test_parsing_preserves_configured_batch_size(session):
    session.conf.set(ARROW_BATCH_BYTES_KEY, "32m")
    parse_documents(make_df(session, "content STRING", []))
    assert session.conf.get(ARROW_BATCH_BYTES_KEY) == "32m"


def test_date_audit_limits_batch_size(session, long_texts):
    assert run_file_date_audit(session, long_texts).count() == N_FILES


def test_live_category_counts_limit_batch_size(session, long_texts):
    assert (
        total(run_stream_daily_category_counts(session, long_texts), "n_imported")
        == N_FILES
    )


def test_resumed_import_limits_batch_size(session, long_texts):
    assert (
        total(deliveries.run_import_resume_after_stop(session, long_texts), "n_stored")
        == N_FILES
    )


def test_streaming_import_limits_batch_size(session, long_texts):
    assert run_stream_import_daily_xml(session, long_texts).count() == N_FILES


def test_offence_lookup_limits_batch_size(session, long_texts):
    assert (
        steps.delivered_offence_ids(session, long_texts).distinct().count() == N_FILES
    )


def test_delay_report_limits_batch_size(session, long_texts):
    assert (
        total(run_reporting_delay(session, long_texts).filter("feed = 'file'"), "n")
        == N_FILES
    )


def test_latest_deliveries_import_limits_batch_size(session, long_texts):
    assert (
        total(deliveries.run_import_latest_deliveries(session, long_texts), "n_stored")
        == N_FILES
    )
