"""Expressions that parse a daily XML document into its declared schema.

This is the only place where delivered text is processed in Python. Spark's `from_xml` stops at the root's
end tag, so it accepts trailing garbage and silently drops the second of two concatenated documents. It
cannot read fields by position either, and the `xpath` functions fail the job on a malformed file. The standard
library's strict parser, run on Arrow batches, handles all three cases at about the same speed.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers.expat import ExpatError, ParserCreate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from blotter.schemas import (
    DOCUMENT,
    HEADER_FIELDS,
    PARSED_HEADER_SCHEMA,
    HEADER_TAG,
    RECORD_FIELDS,
    RECORD_TAG,
)

PARSE_BYTES = 1 << 16
# Parsed records use several times the memory of the raw XML, so emit a batch after this many input bytes.
TEXT_PER_BATCH = 1 << 20
# A larger document is still one output row, so flush its records to compact Arrow arrays in chunks of this size.
RECORDS_HELD = 2048

# A parser runs inside a task and returns one struct per UTF-8 document.
Text = bytes | memoryview
Parser = Callable[[Iterable[Text | None]], pa.StructArray]


def _children(content: Text) -> Iterator[Element]:
    """Yield the root's children in order, detaching completed ones to avoid holding the full tree in memory.

    Raises `ExpatError` if `content` is not well-formed UTF-8 XML, possibly after yielding children.
    """
    builder = TreeBuilder()
    wrapper = builder.start("holder", {})
    parser = ParserCreate("UTF-8")
    parser.buffer_text = True
    (
        parser.StartElementHandler,
        parser.EndElementHandler,
        parser.CharacterDataHandler,
    ) = (builder.start, builder.end, builder.data)
    for start in range(0, len(content), PARSE_BYTES):
        for root in wrapper:
            yield from root[:-1]
            del root[:-1]
        parser.Parse(content[start : start + PARSE_BYTES])
    parser.Parse(b"", True)
    yield from wrapper[0]


def _element_text(field: Element | None) -> str | None:
    if field is None:
        return None
    return "".join(field.itertext()) if len(field) else field.text or ""


def _by_tag(parent: Element | None, tags: tuple[str, ...]) -> tuple:
    return (
        (None,) * len(tags)
        if parent is None
        else tuple([_element_text(parent.find(tag)) for tag in tags])
    )


def _fields_by_position(parent: Element | None, tags: tuple[str, ...]) -> tuple:
    texts = (
        ()
        if parent is None
        else tuple([_element_text(field) for field in parent[: len(tags)]])
    )
    return texts + (None,) * (len(tags) - len(texts))


class _ListColumnBuilder:
    """Builds an Arrow list or map column row by row, buffering at most `RECORDS_HELD` items as Python objects."""

    def __init__(self, arrow_type: pa.DataType):
        self.arrow_type = arrow_type
        self.packed = []
        self.held = []
        self.offsets = [0]
        self.n_in_row = 0

    def append(self, item: tuple) -> None:
        self.held.append(item)
        self.n_in_row += 1
        if len(self.held) == RECORDS_HELD:
            self._pack()

    def end_row(self) -> None:
        self.offsets.append(self.offsets[-1] + self.n_in_row)
        self.n_in_row = 0

    def finish(self, validity_mask: pa.BooleanArray) -> pa.Array:
        """Return all rows as one array. Rows where `validity_mask` is false are null, even if items were appended."""
        self._pack()
        buffers = [
            validity_mask.buffers()[1],
            pa.array(self.offsets, pa.int32()).buffers()[1],
        ]
        return pa.Array.from_buffers(
            self.arrow_type,
            len(validity_mask),
            buffers,
            children=[pa.concat_arrays(self.packed)],
        )

    def _pack(self) -> None:
        self.packed.append(pa.array(self.held, self.arrow_type.field(0).type))
        self.held = []


def _make_parser(schema: StructType, extract: Callable[..., tuple]) -> Parser:
    """Build a parser that returns `well_formed` and the fields `extract` reads from the root's children.

    `extract` returns the scalar fields and fills a `_ListColumnBuilder` for each list or map that follows them in
    `schema`. All extracted fields are null for a malformed file.
    """
    fields = list(to_arrow_type(schema))
    scalar_fields = [field for field in fields if not pa.types.is_nested(field.type)]
    malformed_row = (False,) + (None,) * (len(scalar_fields) - 1)

    def parse(texts: Iterable[Text | None]) -> pa.StructArray:
        rows = []
        builders = [
            _ListColumnBuilder(field.type) for field in fields[len(scalar_fields) :]
        ]
        for text in texts:
            try:
                rows.append((True, *extract(_children(text or b""), *builders)))
            except ExpatError:
                rows.append(malformed_row)
            for builder in builders:
                builder.end_row()
        well_formed, *values = pa.array(rows, pa.struct(scalar_fields)).flatten()
        values += [builder.finish(well_formed) for builder in builders]
        return pa.StructArray.from_arrays([well_formed, *values], fields=fields)

    return parse


def _portions(contents: pa.Array) -> Iterator[list[Text]]:
    """Yield zero-copy views of the documents in order, ending each batch once it reaches `TEXT_PER_BATCH` bytes.

    Nulls are treated as empty documents.
    """
    contents = contents.cast(pa.large_binary())
    _, offsets, data = contents.buffers()
    bounds = pairwise(memoryview(offsets).cast("q")[contents.offset :])
    data = memoryview(data or b"")
    batch, batch_bytes = [], 0
    for is_valid, (start, end) in zip(contents.is_valid().to_pylist(), bounds):
        batch.append(data[start:end] if is_valid else b"")
        batch_bytes += len(batch[-1])
        if batch_bytes >= TEXT_PER_BATCH:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _parse_xml_column(content: Column, schema: StructType, parser: Parser) -> Column:
    @arrow_udf(schema)
    def read_xml(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for sub_batches in map(_portions, batches):
            yield from map(parser, sub_batches)

    return read_xml(content.cast("binary"))


def document_parser(positional: bool = False) -> Parser:
    """Build a parser for a document's header and records, matching fields by tag or, if `positional`, by position.

    Values are decoded but not trimmed. Missing fields are null and empty fields are empty strings.
    """
    read_fields = _fields_by_position if positional else _by_tag
    null_record = (None,) * len(RECORD_FIELDS)

    def extract(
        children: Iterator[Element],
        records: _ListColumnBuilder,
        untagged: _ListColumnBuilder,
    ) -> tuple:
        header, n_before_header = None, None
        for child in children:
            if child.tag == RECORD_TAG:
                record = read_fields(child, RECORD_FIELDS)
                if record == null_record and None not in (
                    positional_record := _fields_by_position(child, RECORD_FIELDS)
                ):
                    untagged.append((records.n_in_row, positional_record))
                records.append(record)
            elif child.tag == HEADER_TAG and header is None:
                header, n_before_header = child, records.n_in_row
        return n_before_header, *read_fields(header, HEADER_FIELDS)

    return _make_parser(DOCUMENT, extract)


def read_document(content: Column, positional: bool = False) -> Column:
    """Parse a document's header and records with `document_parser`."""
    return _parse_xml_column(content, DOCUMENT, document_parser(positional))


def read_header(content: Column) -> Column:
    """Parse a document's header both by tag and by position."""

    def extract(children: Iterator[Element]) -> tuple:
        header, *_ = [child for child in children if child.tag == HEADER_TAG] or [None]
        return _by_tag(header, HEADER_FIELDS) + _fields_by_position(
            header, HEADER_FIELDS
        )

    return _parse_xml_column(
        content, PARSED_HEADER_SCHEMA, _make_parser(PARSED_HEADER_SCHEMA, extract)
    )
