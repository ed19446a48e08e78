"""Tests for incremental parsing of XML documents larger than one chunk."""

import tracemalloc
from xml.etree import ElementTree

import pytest
from pyspark.sql.functions import col, size

from blotter.functions import documents
from tests.helpers import assert_rows, make_df

RECORD = "<crime><borough>BRONX</borough><desc_crime>CAFÉ &amp; <b>BAR</b></desc_crime></crime>"
HEADER = "<date><jour>23</jour><mois>09</mois></date>"


@pytest.mark.parametrize("slice_bytes", [1, 7, 1000])
def test_parsing_handles_arbitrary_chunk_boundaries(monkeypatch, slice_bytes):
    monkeypatch.setattr(documents, "PARSE_BYTES", slice_bytes)
    content = f"<!-- note --><day>{RECORD}{HEADER}<crime><![CDATA[<é>]]></crime>{RECORD}</day>\n".encode()
    actual = documents._children(content)
    expected = ElementTree.fromstring(content)
    assert [*map(ElementTree.tostring, actual)] == [
        *map(ElementTree.tostring, expected)
    ]


def test_large_document_is_parsed_with_bounded_memory():
    content = f"<day>{RECORD * 50_000}</day>".encode()
    tracemalloc.start()
    n_children = sum(1 for _ in documents._children(content))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_children == 50_000 and peak_bytes < len(content) / 4


def test_parse_error_after_valid_records_marks_document_malformed(spark):
    valid_xml = f"<day>{RECORD * 2000}{HEADER}{RECORD * 2000}</day>"
    # The last two documents are intentionally malformed.
    xml_df = make_df(
        spark,
        "content string",
        [(valid_xml,), (valid_xml[:-1],), (f"{valid_xml}<day/>",)],
    )
    document = documents.read_document(col("content"))
    header = documents.read_header(col("content"))
    parsed_df = xml_df.select(
        document.well_formed, header.well_formed, document.jour, size(document.crimes)
    )
    assert_rows(
        parsed_df, [(True, True, "23", 4000), *[(False, False, None, None)] * 2]
    )
