"""Tests for the store contents after imports, including repeated, out-of-order and interrupted runs."""

import os
from datetime import date

import pytest
from pyspark.sql.functions import concat_ws

from blotter.ingest import deliveries as ledgered
from blotter.ingest.xml_import import (
    REJECTED_DOCUMENTS,
    import_daily_xml,
    import_deliveries,
    import_rejects,
)
from blotter.schemas import DELIVERIES
from blotter.sources.encodings import decode_document
from blotter.sources.listing import list_files
from blotter.sources.store import INCIDENTS_TABLE
from blotter.sources.tables import scan_catalogs, scan_deliveries, scan_descriptions
from blotter.sources.xml_files import scan_xml_files
from tests.helpers import assert_rows, make_df, rows, stopping
from tests.samples import (
    BURGLARY,
    PICKPOCKET,
    SMALL_CITY,
    delivery,
    document,
    header,
    record,
)


@pytest.fixture
def catalogs(spark, small_city):
    return scan_catalogs(spark, small_city)


def test_import_handles_arbitrary_file_names_and_bytes(
    spark, catalogs, store, tmp_path
):
    # Synthetic files. Only the first is valid; the last is dated February 29, which does not exist in 2013.
    contents = {
        "north desk/journée (1)%.xml": document(header(28, 2), PICKPOCKET).encode(
            "utf-8-sig"
        ),
        "north desk/NYP_02_28_2013.xml": b"",
        "south/NYP_02_28_2013.xml": document(
            header(28, 2), record("É", "", "", "")
        ).encode("latin-1"),
        "south/leap+1 100%.xml": document(header(29, 2), PICKPOCKET).encode(),
    }
    for name, content in contents.items():
        (tmp_path / "inbox" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "inbox" / name).write_bytes(content)
    stored_df = import_daily_xml(spark, tmp_path / "inbox", *catalogs, store, year=2013)
    assert rows(stored_df.drop("file_id")) == [
        (1, date(2013, 2, 28), "QUEENS", 980061, 200006, 2, 1)
    ]
    rejected_df = store.read(REJECTED_DOCUMENTS).select(
        concat_ws("/", "sender", "file_name"), "reason"
    )
    assert_rows(
        rejected_df, zip(list(contents)[1:], ["malformed", "malformed", "bad_date"])
    )


def test_same_named_files_in_different_folders_are_each_imported_once(
    spark, catalogs, store, tmp_path
):
    for sender, records in [("a", BURGLARY), ("b", PICKPOCKET * 2)]:
        (tmp_path / "inbox" / sender).mkdir(parents=True)
        (tmp_path / "inbox" / sender / "1.xml").write_text(
            document(header(1, 1), records)
        )
        ledgered.import_unprocessed_deliveries(
            scan_xml_files(spark, tmp_path / "inbox"), *catalogs, store
        )
    assert_rows(
        store.read(INCIDENTS_TABLE).select("borough"),
        [("BRONX",), ("QUEENS",), ("QUEENS",)],
    )
    with pytest.raises(ValueError, match="a number of its own"):
        scan_xml_files(spark, tmp_path / "inbox", ids_from_names=True)


def test_list_files_traverses_large_tree_in_multiple_passes(spark, tmp_path):
    names = [
        "top",
        *(f"{folder}/{subfolder}/file" for folder in "abc" for subfolder in "xy"),
    ]
    for length, name in enumerate([*names, "_hidden/file", "a/.hidden"]):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"x" * length)
    files_df = list_files(spark, [str(tmp_path)], entries_per_task=2).select(
        "path", "length"
    )
    assert_rows(
        files_df,
        [(f"file:{tmp_path}/{name}", length) for length, name in enumerate(names)],
    )
    assert (
        list_files(spark, [f"{tmp_path}/top"]).count() == 1
        and list_files(spark, []).isEmpty()
    )
    with pytest.raises(ValueError, match="does not exist"):
        list_files(spark, [f"{tmp_path}/absent"])


@pytest.mark.parametrize(
    ("declared", "used", "readable"),
    [
        *(
            (name, name, True)
            for name in (
                "UTF-8",
                "UTF-16",
                "UTF-16BE",
                "UTF-32",
                "ISO-8859-1",
                "windows-1252",
            )
        ),
        *(
            ("UTF-8", used, used == "utf-8-sig")
            for used in ("utf-8-sig", "latin-1", "utf-16")
        ),
        *(
            (declared, "utf-8", False)
            for declared in ("US-ASCII", "UTF-16", "UTF-16LE", "unheard-of", "hex")
        ),
        ("ISO-8859-1", "utf-8-sig", False),
    ],
)
def test_decoding_requires_bytes_to_match_declared_encoding(declared, used, readable):
    text = f"<?xml version='1.0' encoding = '{declared}'?><r>é</r>"
    decoded, name = decode_document(text.encode(used))
    assert name == declared and (decoded and decoded.lstrip("\N{BYTE ORDER MARK}")) == (
        text if readable else None
    )


def test_import_uses_declared_encoding(spark, catalogs, store, tmp_path):
    text = document(header(1, 1), record("é", "", "", "")).replace(
        "UTF-8", "ISO-8859-1"
    )
    (tmp_path / "day.xml").write_bytes(text.encode("latin-1"))
    assert rows(
        import_daily_xml(spark, tmp_path / "day.xml", *catalogs, store).select(
            "borough"
        )
    ) == [("é",)]


def test_import_blocks_xxe_and_entity_expansion_attacks(
    spark, catalogs, store, tmp_path
):
    # Synthetic malicious documents: an external entity (XXE) and a billion laughs payload.
    (tmp_path / "private.txt").write_text("private")
    external = f'<!ENTITY e9 SYSTEM "{(tmp_path / "private.txt").as_uri()}">'
    nested = '<!ENTITY e0 "ha">' + "".join(
        f'<!ENTITY e{n + 1} "{f"&e{n};" * 10}">' for n in range(9)
    )
    body = f"<r>{header(1, 1)}{BURGLARY.replace('BRONX', '&e9;')}</r>"
    files = [
        delivery(i, f"<!DOCTYPE r [{entities}]>{body}")
        for i, entities in enumerate([external, nested])
    ]
    stored_df = import_deliveries(make_df(spark, DELIVERIES, files), *catalogs, store)
    assert rows(stored_df.select("file_id", "borough")) == [(0, "")]


def test_dry_run_imports_nothing(spark, small_city, store):
    assert import_rejects(
        scan_deliveries(spark, small_city), store
    ).count() == 2 and not store.has(INCIDENTS_TABLE)


def test_import_is_idempotent_after_failure_between_write_and_commit(
    spark, catalogs, store
):
    contents = [
        document(header(1, 1), BURGLARY, "<crime/>", record("", "", "", "")),
        None,
    ] * 3
    files_df = make_df(
        spark,
        DELIVERIES,
        [delivery(*id_and_content) for id_and_content in enumerate(contents)],
    )
    with stopping(after_commits=1):
        ledgered.import_unprocessed_deliveries(
            files_df, *catalogs, store, files_per_commit=2
        )
    assert ledgered.delivery_status(store).count() == 2
    ledgered.import_unprocessed_deliveries(files_df, *catalogs, store)
    committed_segments = store.segments(INCIDENTS_TABLE)
    ledgered.import_unprocessed_deliveries(files_df, *catalogs, store)
    assert (
        store.segments(INCIDENTS_TABLE) == committed_segments
        and store.read(REJECTED_DOCUMENTS).count() == 6
    )
    expected = [
        (i, "rejected", 0, 0, 0) if i % 2 else (i, "imported", 2, 1, 1)
        for i in range(6)
    ]
    assert_rows(ledgered.delivery_status(store), expected)


# Synthetic versions of one document; "broken" is intentionally truncated.
VERSIONS = {
    "old": delivery(9, document(header(1, 1), BURGLARY, BURGLARY), day=1),
    "new": delivery(2, document(header(1, 2), PICKPOCKET), day=2),
    "broken": delivery(3, "<cut", day=3),
    "emptied": delivery(4, document(header(1, 1)), day=2),
}


@pytest.mark.parametrize("imported", [["old"], ["old", "new"]])
def test_upsert_removes_superseded_rows_from_plain_import(
    spark, catalogs, store, imported
):
    import_deliveries(
        make_df(spark, DELIVERIES, [VERSIONS[name] for name in imported]),
        *catalogs,
        store,
    )
    ledgered.import_latest_deliveries(
        make_df(spark, DELIVERIES, [VERSIONS["old"], VERSIONS["new"]]), *catalogs, store
    )
    assert rows(store.read(INCIDENTS_TABLE).select("file_id")) == [(2,)]


def test_redelivered_file_replaces_its_incidents(spark, catalogs, store, tmp_path):
    file = tmp_path / "north" / "NYP_01_01_2012.xml"
    file.parent.mkdir()
    for mtime, records in [(1000, BURGLARY * 2), (2000, PICKPOCKET)]:
        file.write_text(document(header(1, 1), records))
        os.utime(file, (mtime, mtime))
        ledgered.import_latest_deliveries(
            scan_xml_files(spark, file.parent), *catalogs, store
        )
    assert rows(ledgered.document_status(store).drop("file_id")) == [
        ("north", file.name, date(2012, 1, 1), 2, 1, 0)
    ]
