"""Tests for a task's Python memory usage while parsing one large delivery. All documents are synthetic."""

import tracemalloc
from datetime import datetime

import pyarrow as pa
import pytest

from blotter.audits.delays import run_reporting_delay
from blotter.functions import documents
from blotter.ingest import deliveries
from blotter.operators.documents import parse_documents
from blotter.plans import steps
from blotter.schemas import DELIVERIES, DESCRIPTIONS
from blotter.streaming.feeds import run_stream_import_daily_xml
from tests import samples
from tests.helpers import make_df
from tests.test_parsing_memory import RECORD, total

N_RECORDS, MOST_BYTES = 30_000, 4 << 20
HEADER = "<date><jour>6</jour><mois>5</mois></date>"
TAGGED_RECORD = RECORD.format(*samples.SMALL_CITY[DESCRIPTIONS.name][0])
UNTAGGED_RECORD = (
    "<crime><a>QUEENS</a><b>TRESPASS</b><c>IN SHED</c><d>CITY WATCH</d></crime>"
)


def make_long_document(record: str) -> str:
    return f"<day>{HEADER}{record * N_RECORDS}</day>"


@pytest.fixture
def long_delivery(tmp_path, monkeypatch):
    """Write tables with one large delivery and fail its parsing task if peak Python memory exceeds `MOST_BYTES`."""
    original_portions = documents._portions

    def traced_portions(contents):
        # A new worker imports modules when it builds its first array. Warm it up so they are not measured.
        pa.array([b""]).is_valid()
        tracemalloc.start()
        try:
            yield from original_portions(contents)
            if tracemalloc.get_traced_memory()[1] > MOST_BYTES:
                raise MemoryError("too much of the document is held as Python objects")
        finally:
            tracemalloc.stop()

    monkeypatch.setattr(documents, "_portions", traced_portions)
    files = [
        (
            1,
            "desk 1",
            "NYP_05_06_2012.xml",
            datetime(2012, 5, 7),
            make_long_document(TAGGED_RECORD),
        )
    ]
    return str(
        samples.write_tables(tmp_path, samples.SMALL_CITY | {DELIVERIES.name: files})
    )


@pytest.mark.parametrize(
    "record", [TAGGED_RECORD, UNTAGGED_RECORD], ids=["tagged", "untagged"]
)
def test_parser_does_not_accumulate_text_or_records_as_python_objects(record):
    contents = pa.array([make_long_document(record).encode()])
    parser = documents.document_parser()
    tracemalloc.start()
    (parsed,) = map(parser, documents._portions(contents))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(parsed.field("crimes")[0]) == N_RECORDS and peak_bytes < MOST_BYTES


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()], ids=str)
@pytest.mark.parametrize(
    "texts", [[], [None], [b"", b""], [b"<a/>", None, b"", b"<b/>"]]
)
def test_chunking_respects_batch_slice_bounds(kind, texts):
    contents = pa.array([b"before", *texts, b"after"], kind)[1:-1]
    actual = [bytes(text) for chunk in documents._portions(contents) for text in chunk]
    assert actual == [text or b"" for text in texts]


@pytest.mark.parametrize("n_held", [1, 2, 100])
def test_malformed_document_does_not_leak_records_into_other_documents(
    spark, monkeypatch, n_held
):
    monkeypatch.setattr(documents, "RECORDS_HELD", n_held)
    monkeypatch.setattr("blotter.runtime.SPREAD_LIMIT_BYTES", 0)
    xml = f"<day><crime><borough>BRONX</borough></crime>{UNTAGGED_RECORD}{HEADER}{UNTAGGED_RECORD}</day>"
    # The second document is intentionally truncated.
    input_df = make_df(
        spark, "content STRING", [(xml,), (xml[:-1],), ("<day/>",), (None,), (xml,)]
    ).coalesce(1)
    positional = ("QUEENS", "TRESPASS", "IN SHED", "CITY WATCH")
    nulls = (None,) * 4
    valid = (
        True,
        2,
        "6",
        "5",
        [("BRONX", None, None, None), nulls, nulls],
        {1: positional, 2: positional},
    )
    malformed = (False, *[None] * 5)
    empty = (True, None, None, None, [], {})
    assert parse_documents(input_df).drop("content").collect() == [
        valid,
        malformed,
        empty,
        malformed,
        valid,
    ]


def test_resumed_import_limits_memory_for_large_delivery(spark, long_delivery):
    assert (
        total(deliveries.run_import_resume_after_stop(spark, long_delivery), "n_stored")
        == N_RECORDS
    )


def test_streaming_import_limits_memory_for_large_delivery(spark, long_delivery):
    assert (
        run_stream_import_daily_xml(spark, long_delivery).distinct().count()
        == N_RECORDS
    )


def test_offence_lookup_limits_memory_for_large_delivery(spark, long_delivery):
    assert (
        steps.delivered_offence_ids(spark, long_delivery).distinct().count()
        == N_RECORDS
    )


def test_delay_report_limits_memory_for_large_delivery(spark, long_delivery):
    assert (
        total(run_reporting_delay(spark, long_delivery).filter("feed = 'file'"), "n")
        == N_RECORDS
    )


def test_upsert_limits_memory_for_large_delivery(spark, long_delivery):
    assert (
        total(deliveries.run_import_latest_deliveries(spark, long_delivery), "n_stored")
        == N_RECORDS
    )
