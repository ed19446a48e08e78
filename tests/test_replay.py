"""Tests for quarantine replay against a pure-Python reference implementation of the repairs."""

import re
from xml.etree import ElementTree

from blotter.domain import BOROUGHS
from blotter.ingest.deliveries import import_latest_deliveries
from blotter.ingest.replay import replay_quarantine, run_replay_quarantine
from blotter.schemas import DELIVERIES, FACT_COLUMNS
from blotter.sources.store import INCIDENTS_TABLE
from blotter.sources.tables import scan_catalogs
from tests import by_hand
from tests.helpers import TableSet, assert_rows, make_df
from tests.samples import TAGS, delivery, document, header, record

NULL_FACT = (None,) * 6
CODES = dict(zip(BOROUGHS, "12345"))
DATE_FORMS = {
    r"(\d\d?)-(\d+)-(\d{4})": r"\1/\2/\3",
    r"(\d{4})-(\d+)-(\d+)": r"\2/\3/\1",
    r"(.*)/(\d\d)": r"\1/20\2",
}


def expected_file_replay_rows(tables: TableSet):
    for file in by_hand.files(tables):
        if file.reason:
            yield "file", file.file_id, 0, *NULL_FACT, file.reason
            continue
        for position, element in enumerate(
            ElementTree.fromstring(file.content).findall("crime"), 1
        ):
            known_tags = {field.tag for field in element} & set(TAGS)
            labels = ["".join(f.itertext()) for f in element]
            if not known_tags and len(labels) >= 4:
                ids = by_hand.offence_id(tables, *labels[1:3]), by_hand.jurisdiction_id(
                    tables, labels[3]
                )
                yield "file", file.file_id, position, file.date, labels[
                    0
                ], 980061, 200006, *ids, None
            elif len(known_tags) < 4:
                yield "file", file.file_id, position, *NULL_FACT, "missing_field"


def expected_entry_replay_rows(tables: TableSet):
    for entry_id, _, day, code, *ids in tables.tuples("entries"):
        if None in (fact := by_hand.entry_fact(day, code, *ids)):
            reason = "date" if not fact[0] else "borough" if not fact[1] else "id"
            day = (day or "").strip(" ")
            code = (code or "").strip(" ")
            for pattern, replacement in DATE_FORMS.items():
                day = (
                    match.expand(replacement)
                    if (match := re.fullmatch(pattern, day))
                    else day
                )
            fact = by_hand.entry_fact(day, CODES.get(code.upper(), code), *ids)
            yield "entry", entry_id, 0, *(
                (*NULL_FACT, reason) if None in fact else (*fact, None)
            )


def test_replay_appends_recovered_rows_once_and_keeps_others_quarantined(
    spark, tables, store
):
    expected = [*expected_file_replay_rows(tables), *expected_entry_replay_rows(tables)]
    assert_rows(run_replay_quarantine(spark, tables.folder, store.root), expected)
    rerun_df = replay_quarantine(store, *scan_catalogs(spark, tables.folder))
    assert_rows(rerun_df, [row for row in expected if row[-1]])
    recovered = [row[3:-1] for row in expected if not row[-1]]
    assert_rows(
        store.read(INCIDENTS_TABLE).select(*FACT_COLUMNS),
        by_hand.ingested_facts(tables) + recovered,
    )


def test_record_from_superseded_version_is_not_recovered(spark, small_city, store):
    content = document(header(1, 1), record(*"abcd", tags=tuple("wxyz")))
    catalogs = scan_catalogs(spark, small_city)
    import_latest_deliveries(
        make_df(spark, DELIVERIES, [delivery(1, content), delivery(2, content)]),
        *catalogs,
        store,
    )
    assert_rows(
        replay_quarantine(store, *catalogs).select("source_id", "reason"),
        [(1, "missing_field"), (2, None)],
    )
