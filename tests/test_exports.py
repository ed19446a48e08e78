"""Tests for the files written by the daily XML export."""

import shutil
from collections import Counter
from datetime import date
from itertools import product
from xml.etree import ElementTree

import pytest
from pyspark.sql.functions import month

from blotter.audits.deliveries import (
    duplicate_deliveries,
    file_date_audit,
    sender_scorecard,
)
from blotter.export import daily_xml
from blotter.export.round_trip import reconcile_export, xml_round_trip
from blotter.ingest.xml_import import LEDGER, REJECTED_DOCUMENTS, import_daily_xml
from blotter.operators import documents
from blotter.schemas import CRIME
from blotter.sources.tables import scan_catalogs, scan_incidents
from blotter.sources.xml_files import scan_xml_files
from blotter.sources.xml_parts import concatenate_parts
from tests.helpers import (
    assert_rows,
    document_files,
    read_exported_document,
    make_df,
    extract_records,
    rows,
    stopping,
    as_weighted_incidents,
)

JANUARY_15 = "NYP_01_15_2012.xml"
MAY_6 = "NYP_05_06_2012.xml"
JULY_4 = "NYP_07_04_2012.xml"
DAYS = ["1/15", "5/6", "7/4"]
LARGE_DAY = Counter({"QUEENS": 50_001, "BRONX": 19_999, "BROOKLYN": 1, "MANHATTAN": 7})


@pytest.fixture
def incidents(spark, small_city):
    return scan_incidents(spark, small_city)


@pytest.fixture
def catalogs(spark, small_city):
    return scan_catalogs(spark, small_city)


@pytest.fixture
def export(incidents, catalogs, tmp_path):
    """Export three days of the `small_city` dataset and return the output directory."""
    daily_xml.export_daily_xml(incidents, *catalogs, DAYS, str(tmp_path))
    return str(tmp_path)


def test_exported_documents_have_expected_format(export):
    [file] = document_files(export, MAY_6)
    assert file.read_text() == (
        '<?xml version="1.0" encoding="UTF-8" standalone="no"?>\n'
        "<resultats>\n"
        "  <date><jour>06</jour><mois>05</mois></date>\n"
        "  <crime><borough>MANHATTAN</borough><desc_crime>BURGLARY</desc_crime>"
        "<desc_specificity>HOUSE &amp; YARD</desc_specificity><jurisdiction>CITY POLICE</jurisdiction></crime>\n"
        "</resultats>\n"
        "<!-- part 1 of 1, after 0 records -->\n"
    )
    assert [
        labels[0]
        for labels in extract_records(read_exported_document(export, JANUARY_15))
    ] == ["BRONX"] + ["BROOKLYN"] * 6
    assert [child.tag for child in read_exported_document(export, JULY_4)] == ["date"]


def test_reexport_overwrites_only_requested_day(spark, catalogs, export):
    # Synthetic borough names that cover XML escaping and encoding edge cases.
    boroughs = ["\U0001f6b2", "Ａ", "a\r\n<b>&]]>", " ", None, "bell\x07"]
    unchanged_files = document_files(export, JANUARY_15)
    updated_df = make_df(
        spark, CRIME, [("5/6/2012", borough, 0, 0, 1, 1) for borough in boroughs]
    )
    assert rows(daily_xml.export_daily_xml(updated_df, *catalogs, "05/06", export)) == [
        (date(2012, 5, 6), MAY_6, 6)
    ]
    exported_boroughs = [
        labels[0] for labels in extract_records(read_exported_document(export, MAY_6))
    ]
    assert exported_boroughs == [
        "",
        " ",
        "a\r\n<b>&]]>",
        "bell\N{REPLACEMENT CHARACTER}",
        "Ａ",
        "\U0001f6b2",
    ]
    assert document_files(export, JANUARY_15) == unchanged_files


def test_rejects_invalid_day_before_writing(incidents, catalogs, tmp_path):
    with pytest.raises(ValueError, match="not a day"):
        daily_xml.export_daily_xml(
            incidents, *catalogs, ["1/15", "2/30"], str(tmp_path)
        )
    assert not list(tmp_path.iterdir())


def test_incremental_export_detects_changed_label_and_recovers_from_interruption(
    incidents, catalogs, export
):
    unchanged_files = document_files(export, JANUARY_15) + document_files(
        export, JULY_4
    )
    updated_df = incidents.replace("MANHATTAN", "QUEENS")
    with stopping():
        daily_xml.export_changed_days(updated_df, *catalogs, DAYS, export)
    summary_df = daily_xml.export_changed_days(
        updated_df, *catalogs, [*DAYS, "11/3"], export
    )
    assert [row[1:] for row in sorted(rows(summary_df))] == [
        (7, 7, False),
        (1, 1, True),
        (0, 0, False),
        (0, 2, True),
    ]
    assert extract_records(read_exported_document(export, MAY_6))[0][0] == "QUEENS"
    assert (
        document_files(export, JANUARY_15) + document_files(export, JULY_4)
        == unchanged_files
    )


def test_incremental_export_restores_missing_document(
    incidents, catalogs, export, tmp_path_factory
):
    export_copy = tmp_path_factory.mktemp("copy") / "export"
    shutil.copytree(export, export_copy, ignore=shutil.ignore_patterns(f"*{MAY_6}"))
    summary_df = daily_xml.export_changed_days(incidents, *catalogs, DAYS, export_copy)
    assert [row[1:] for row in sorted(rows(summary_df))] == [
        (7, 7, False),
        (0, 1, True),
        (0, 0, False),
    ]
    assert len(extract_records(read_exported_document(export_copy, MAY_6))) == 1


@pytest.fixture
def large_day(spark, catalogs, tmp_path, monkeypatch):
    """Write an export in which one day spans four part files and return the output directory."""
    monkeypatch.setattr(documents, "INCIDENTS_PER_BLOCK", documents.INCIDENTS_PER_PIECE)
    counts = [("5/6/2012", borough, 0, 0, 1, 1, n) for borough, n in LARGE_DAY.items()]
    path = tmp_path / "export"
    daily_xml.export_daily_xml(
        as_weighted_incidents(make_df(spark, f"{CRIME.ddl}, n BIGINT", counts)),
        *catalogs,
        DAYS,
        str(path),
    )
    assert len(document_files(path, MAY_6)) == 4
    return path


def test_multipart_document_is_imported_as_one_delivery(
    spark, catalogs, large_day, store
):
    imported_rows = sorted(
        rows(
            import_daily_xml(spark, large_day, *catalogs, store).select(
                "position", "borough", "date"
            )
        )
    )
    assert imported_rows == [
        (*indexed_borough, date(2012, 5, 6))
        for indexed_borough in enumerate(sorted(LARGE_DAY.elements()), 1)
    ]
    assert store.read(REJECTED_DOCUMENTS).isEmpty()
    assert_rows(
        store.read(LEDGER).select("sender", "file_name"),
        product(["export"], [JANUARY_15, MAY_6, JULY_4]),
    )
    deliveries_df = scan_xml_files(spark, large_day)
    assert (
        file_date_audit(deliveries_df).isEmpty()
        and duplicate_deliveries(deliveries_df).isEmpty()
    )
    assert rows(sender_scorecard(deliveries_df).select("n_files", "n_records")) == [
        (3, LARGE_DAY.total())
    ]


def test_multipart_document_is_concatenated_into_one_file(spark, large_day, tmp_path):
    files_df = concatenate_parts(spark, large_day, tmp_path / "joined")
    assert_rows(
        files_df,
        [(file.name, file.stat().st_size) for file in (tmp_path / "joined").iterdir()],
    )
    root = ElementTree.parse(tmp_path / "joined" / MAY_6).getroot()
    assert files_df.count() == 3 and [
        labels[0] for labels in extract_records(root)
    ] == sorted(LARGE_DAY.elements())


def test_rejects_entire_document_with_missing_or_corrupt_part(
    spark, catalogs, large_day, store, tmp_path
):
    # Intentionally incomplete or corrupted copies of the part files.
    part1, part2, part3, part4 = (
        file.read_text() for file in document_files(large_day, MAY_6)
    )
    parts_by_sender = {
        "no first": [part2, part3, part4],
        "no last": [part1, part2, part3],
        "doubled": [part1, part2, part2, part4],
        "cut": [part1, part2[: part2.rindex("<crime>")], part3, part4],
        "broken": [part1, part2, part3.replace("QUEENS", "&", 1), part4],
    }
    for sender, parts in parts_by_sender.items():
        (folder := tmp_path / "inbox" / sender / f"file_name={MAY_6}").mkdir(
            parents=True
        )
        for index, text in enumerate(parts):
            (folder / f"part-{index}.txt").write_text(text)
    assert import_daily_xml(spark, tmp_path / "inbox", *catalogs, store).isEmpty()
    rejected_df = store.read(REJECTED_DOCUMENTS).select("sender", "file_name", "reason")
    assert_rows(rejected_df, product(parts_by_sender, [MAY_6], ["malformed"]))
    with pytest.raises(ValueError, match="incomplete"):
        concatenate_parts(spark, tmp_path / "inbox" / "cut", tmp_path / "joined")


def test_split_export_overwrites_only_requested_days(incidents, catalogs, store):
    daily_xml.export_split_documents(
        incidents, *catalogs, ["1/15", "5/6"], store, limit=3
    )
    assert (
        daily_xml.export_split_documents(
            incidents, *catalogs, ["1/15", "11/3"], store
        ).count()
        == 2
    )
    expected = [(date(2012, 1, 15), 7), (date(2012, 5, 6), 1), (date(2012, 11, 3), 2)]
    assert_rows(
        store.read(daily_xml.SPLIT_DOCUMENTS).select("date", "n_incidents"), expected
    )


def test_split_documents_are_well_formed_and_preserve_all_records(
    incidents, catalogs, export, store
):
    splits_df = daily_xml.export_split_documents(
        incidents, *catalogs, ["1/15", "7/4"], store, limit=3
    )
    expected = [
        (1, 3, "BRONX", "BROOKLYN"),
        (2, 3, "BROOKLYN", "BROOKLYN"),
        (3, 1, "BROOKLYN", "BROOKLYN"),
    ]
    assert_rows(splits_df.drop("date"), [*expected, (1, 0, None, None)])
    xml_df = (
        store.read(daily_xml.SPLIT_DOCUMENTS)
        .filter(month("date") == 1)
        .orderBy("piece")
        .select("content")
    )
    roots = [ElementTree.fromstring(text) for (text,) in rows(xml_df)]
    assert [root.findtext("date/jour") for root in roots] == ["15"] * 3
    expected_records = extract_records(read_exported_document(export, JANUARY_15))
    assert [
        labels for root in roots for labels in extract_records(root)
    ] == expected_records


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [(("</resultats>", ""), "refuses"), (("MANHATTAN", "QUEENS"), "did not survive")],
)
def test_reconciliation_detects_corruption(
    incidents, catalogs, export, damage, complaint
):
    [file] = document_files(export, MAY_6)
    # Intentionally corrupt the exported file.
    file.write_text(file.read_text().replace(*damage))
    with pytest.raises(RuntimeError, match=complaint):
        reconcile_export(
            daily_xml.exported_counts(incidents, *catalogs, DAYS), *catalogs, export
        )


def test_round_trip_detects_invalid_xml_character(spark, catalogs, tmp_path):
    with pytest.raises(RuntimeError, match="did not survive"):
        xml_round_trip(
            make_df(spark, CRIME, [("5/6/2012", "bell\x07", 0, 0, 1, 1)]),
            *catalogs,
            str(tmp_path),
        )
