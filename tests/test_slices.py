"""Tests that documents of any size keep a single ID and all their records when split into slices or parts."""

from datetime import date
from operator import attrgetter
from random import Random
from xml.etree import ElementTree

import pytest

from blotter.audits.deliveries import duplicate_deliveries
from blotter.export.daily_xml import export_daily_xml
from blotter.ingest.xml_import import LEDGER, REJECTED_DOCUMENTS, import_deliveries
from blotter.sources.encodings import decode_document
from blotter.sources.listing import list_files
from blotter.sources.tables import scan_catalogs
from blotter.sources.xml_cuts import SLICES_PER_BLOCK, split_files, parse_file_blocks
from blotter.sources.xml_files import (
    read_daily_xml,
    read_document_slices,
    scan_xml_files,
)
from blotter.sources.xml_slices import slice_content
from tests import by_hand
from tests.helpers import assert_rows, make_day_counts, rows
from tests.samples import BURGLARY, PICKPOCKET, document, header, record

# Synthetic child nodes of the root element, including text that only looks like a record.
CHILDREN = [
    *(
        BURGLARY,
        PICKPOCKET,
        record("é", "", None, "x"),
        "<crime/>",
        header(6, 5),
        header(7, 8),
    ),
    *(
        "<!-- <crime> -->",
        "<![CDATA[<crime>]]>",
        f"<other>{BURGLARY}{header(1, 1)}</other>",
        "\r\n &amp; ",
    ),
]
ENCODINGS = ["UTF-8", "utf8", "UTF-16", "UTF-16BE", "ISO-8859-1", "windows-1252"]


@pytest.fixture
def listed(spark, tmp_path_factory):
    """Return a factory that writes contents to a new folder as files named by index and returns the file listing."""

    def write_and_list_files(contents: list[bytes]):
        folder = tmp_path_factory.mktemp("files")
        for index, content in enumerate(contents):
            (folder / str(index)).write_bytes(content)
        return list_files(spark, [str(folder)])

    return write_and_list_files


def collect_slices(files, slice_bytes: int) -> list[list[tuple[int, bytes]]]:
    by_file = by_hand.group_by(
        split_files(files, slice_bytes).collect(),
        lambda row: int(row.path.rpartition("/")[2]),
    )
    location = attrgetter("path", "offset", "length", "prefix", "suffix", "held")
    assert all(
        row.whole == (len(slices) == 1) for slices in by_file.values() for row in slices
    )
    return [
        sorted((row.n_before, slice_content(*location(row))) for row in by_file[file])
        for file in sorted(by_file)
    ]


def read(content: bytes):
    return by_hand.read_text(
        decode_document(content)[0].partition("?>")[2], positional=True
    )


def assert_slices_match_document(
    slices: list[tuple[int, bytes]], content: bytes
) -> None:
    expected = read(content)
    records = []
    valid_records = []
    for n_before, slice_xml in slices:
        parsed_slice = read(slice_xml)
        assert n_before == len(records) and parsed_slice.header == expected.header
        records += parsed_slice.records
        valid_records += [
            (n_before + position, labels) for position, labels in parsed_slice.kept
        ]
    assert (records, valid_records) == (expected.records, expected.kept) and len(
        dict(slices)
    ) == len(slices)


def draw_document(rng: Random, encoding: str = "UTF-8") -> bytes:
    children = rng.choices(CHILDREN, k=rng.randrange(25))
    return f"{document(*children, root='any')}<!-- <crime> -->".replace(
        "UTF-8", encoding
    ).encode(encoding)


@pytest.mark.parametrize("slice_bytes", [1, 23, 150, 600])
def test_parsed_slices_match_whole_file(listed, slice_bytes):
    rng = Random(slice_bytes)
    contents = [draw_document(rng, encoding) for encoding in ENCODINGS * 25]
    for content, slices in zip(
        contents, collect_slices(listed(contents), slice_bytes), strict=True
    ):
        assert_slices_match_document(slices, content)


def test_block_parsing_rejects_same_files_as_whole_file_parsing(listed):
    rng, contents = Random(7), []
    for _ in range(300):
        # Intentionally corrupt the content after the XML declaration; some insertions leave it well-formed.
        pos = rng.randrange(60, len(content := draw_document(rng)))
        contents.append(
            content[:pos]
            + rng.choice([b"&", b"<", b" ", b"<!--", b"-->", b"</any>"])
            + content[pos:]
        )
    n_well_formed = 0
    for content, slices in zip(
        contents, collect_slices(listed(contents), 30), strict=True
    ):
        try:
            ElementTree.fromstring(content)
        except ElementTree.ParseError:
            assert slices == [(0, b"")]
        else:
            assert_slices_match_document(slices, content)
            n_well_formed += 1
    assert 20 < n_well_formed < 280


def test_slice_size_is_bounded_and_malformed_files_yield_no_content(listed):
    content = document(header(1, 1), BURGLARY * 20_000).encode()
    # Intentionally corrupted copies of the document.
    malformed = [
        content[:-1],
        content + b"x",
        content[:-200] + b"&" + content[-200:],
        b"\xff" + content,
    ]
    slices, *malformed_slices = collect_slices(listed([content, *malformed]), 10_000)
    assert len(slices) > 300 and max(len(slice_xml) for _, slice_xml in slices) < 10_500
    assert malformed_slices == [[(0, b"")]] * len(malformed)


def test_only_blocks_around_false_record_boundary_are_merged(listed):
    half = BURGLARY * 2000
    block_bytes = 1000 * SLICES_PER_BLOCK
    plain, commented = (
        document(header(1, 1), half, gap, half).encode()
        for gap in ("", f"<!--{BURGLARY * 100}-->")
    )
    files = listed([plain, plain[:-1], commented])
    by_file = by_hand.group_by(
        parse_file_blocks(files, 1000).filter("offset > 0").collect(),
        attrgetter("path"),
    )
    results = [
        [(block.verdict, block.limit - block.offset) for block in by_file[path]]
        for path in sorted(by_file)
    ]
    assert [max(blocks) for blocks in results[:2]] == [
        ("sound", block_bytes),
        ("broken", block_bytes),
    ]
    (merged_size,) = (size for _, size in results[2] if size > block_bytes)
    assert merged_size < 10 * block_bytes and min(map(len, results)) > 100
    assert_slices_match_document(collect_slices(files, 1000)[2], commented)


def test_unsplittable_file_yields_single_slice(listed):
    with_entity = f'<!DOCTYPE r [<!ENTITY two "<crime/><crime/>">]><r>{header(1, 1)}&two;&two;</r>'.encode()
    multibyte_docs = (
        document(BURGLARY * 3).replace("UTF-8", name).encode(name)
        for name in ("UTF-32", "Shift_JIS")
    )
    contents = [with_entity, *multibyte_docs]
    assert collect_slices(listed(contents), 1) == [
        [(0, content)] for content in contents
    ]


@pytest.fixture(scope="module")
def inbox(table_set, tmp_path_factory):
    folder = tmp_path_factory.mktemp("inbox")
    for file in by_hand.files(table_set("awkward")):
        (folder / f"{file.file_id}.xml").write_bytes((file.content or "").encode())
    return folder


@pytest.mark.parametrize("positional", [False, True])
def test_slicing_does_not_change_imported_or_rejected_rows(
    spark, table_set, inbox, store, positional
):
    dataset = table_set("awkward")
    files = scan_xml_files(spark, inbox, True, "UTF-8", slice_bytes=200)
    assert (
        files.select("file_id", "n_before").distinct().count()
        == files.count()
        > len(by_hand.files(dataset))
    )
    imported_df = import_deliveries(
        files, *scan_catalogs(spark, dataset.folder), store, positional=positional
    )
    assert_rows(imported_df, by_hand.imported_rows(dataset, positional))
    expected = by_hand.files(dataset, positional)
    assert_rows(
        store.read(LEDGER).select("file_id", "date"),
        [(file.file_id, file.date) for file in expected],
    )
    rejected_df = (
        store.read(REJECTED_DOCUMENTS)
        .filter("position = 0")
        .select("file_id", "reason")
    )
    assert_rows(
        rejected_df, [(file.file_id, file.reason) for file in expected if file.reason]
    )


def test_reassembled_slices_equal_whole_files(spark, inbox):
    assert_rows(
        read_daily_xml(spark, inbox, slice_bytes=200),
        rows(read_daily_xml(spark, inbox)),
    )


@pytest.mark.parametrize("n", [20_000, 20_001])
def test_exported_day_is_read_as_one_document_at_part_size_boundary(
    spark, small_city, tmp_path, n
):
    counts_df = make_day_counts(
        spark, {"BRONX": 5, "QUEENS": n - 6, "STATEN ISLAND": 1}
    )
    sender = tmp_path / "north"
    export_daily_xml(
        counts_df,
        *scan_catalogs(spark, small_city),
        "5/6",
        str(sender),
        join_into=sender,
    )
    boroughs = ["BRONX"] * 5 + ["QUEENS"] * (n - 6) + ["STATEN ISLAND"]
    documents = read_daily_xml(spark, sender).select(
        "file_name", "well_formed", "jour", "mois", "crimes.borough"
    )
    assert rows(documents) == [("NYP_05_06_2012.xml", True, "06", "05", boroughs)] * 2
    keys = rows(read_document_slices(spark, sender).select("file_id", "n_before"))
    assert len(set(keys)) == len(keys) == 2 + (n > 20_000) and len(dict(keys)) == 2
    duplicates = duplicate_deliveries(
        scan_xml_files(spark, sender, slice_bytes=1 << 20)
    ).select("date", "n_incidents")
    assert rows(duplicates) == [(date(2012, 5, 6), n)]
    with pytest.raises(ValueError, match="read it in slices"):
        read_daily_xml(spark, sender, max_bytes=1 << 20)
