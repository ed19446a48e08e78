"""The two feeds worked through in plain Python, one row at a time, to compare the jobs with."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import date
from functools import cache
from types import SimpleNamespace
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from blotter.domain import BOROUGHS
from tests.helpers import TableSet
from tests.samples import TAGS


def group_by(items: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def day(text: str | None) -> date | None:
    parts = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", text or "")
    try:
        return parts and date(int(parts[3]), int(parts[1]), int(parts[2]))
    except ValueError:
        return None


def _elements(node, tag: str | None = None) -> list:
    return [
        child
        for child in node.childNodes
        if child.nodeType == child.ELEMENT_NODE and tag in (None, child.tagName)
    ]


def _text(node) -> str:
    if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE):
        return node.data
    return "".join(map(_text, node.childNodes))


def _fields(node, tags: tuple[str, ...], positional: bool) -> tuple:
    found = [
        _elements(node)[place:] if positional else _elements(node, tag)
        for place, tag in enumerate(tags)
    ]
    return tuple(_text(matches[0]) if matches else None for matches in found)


def _parse_delivery(delivery: SimpleNamespace, positional: bool) -> SimpleNamespace:
    file = SimpleNamespace(
        **vars(delivery),
        header=(None, None),
        records=None,
        date=None,
        kept=[],
        reason="malformed",
    )
    try:
        root = minidom.parseString(delivery.content or "").documentElement
    except ExpatError:
        return file
    children = _elements(root)
    headers = _elements(root, "date")
    file.records = [
        _fields(node, TAGS, positional) for node in _elements(root, "crime")
    ]
    if headers:
        file.header = _fields(headers[0], ("jour", "mois"), positional)
        file.date = day(f"{file.header[1]}/{file.header[0]}/2012")
    file.reason = None if file.date else "bad_date" if headers else "no_header"
    if file.date:
        early = (
            sum(
                node.tagName == "crime"
                for node in children[: children.index(headers[0])]
            )
            if positional
            else 0
        )
        in_time = list(enumerate(file.records, 1))[early:]
        file.kept = [(place, labels) for place, labels in in_time if None not in labels]
    return file


def read_text(content: str, positional: bool = False) -> SimpleNamespace:
    return _parse_delivery(SimpleNamespace(content=content), positional)


@cache
def files(tables: TableSet, positional: bool = False) -> list[SimpleNamespace]:
    """Each delivery with its `header`, `records`, `date` or `reason`, and the records `kept` with their places."""
    return [
        _parse_delivery(delivery, positional) for delivery in tables.rows("daily_files")
    ]


@cache
def offence_id(tables: TableSet, *labels: str | None) -> int:
    ids = [
        row.id
        for row in tables.rows("crime_description")
        if (row.description, row.desc_specificity) == labels
    ]
    return min(ids) if ids and None not in labels else -1


@cache
def jurisdiction_id(tables: TableSet, name: str | None) -> int:
    return min(
        (
            row.id
            for row in tables.rows("jurisdiction")
            if row.name == name and name is not None
        ),
        default=-1,
    )


def _lookup_ids(tables: TableSet, labels: tuple) -> tuple[int, int]:
    return offence_id(tables, *labels[1:3]), jurisdiction_id(tables, labels[3])


@cache
def imported(tables: TableSet, positional: bool = False) -> list[SimpleNamespace]:
    """Each imported record with its `file`, `position` and `labels`, and the six columns of its `fact`."""
    return [
        SimpleNamespace(
            file=file,
            position=position,
            labels=labels,
            fact=(file.date, labels[0], 980061, 200006, *_lookup_ids(tables, labels)),
        )
        for file in files(tables, positional)
        for position, labels in file.kept
    ]


def imported_rows(tables: TableSet, positional: bool = False) -> list[tuple]:
    return [
        (record.file.file_id, record.position, *record.fact)
        for record in imported(tables, positional)
    ]


def _parse_int32(text: str | None) -> int | None:
    return (
        int(text)
        if re.fullmatch(" *[+-]?[0-9]+ *", text or "") and -(2**31) <= int(text) < 2**31
        else None
    )


def entry_fact(day_text: str | None, code: str | None, *ids: str | None) -> tuple:
    """The six columns that an entry's answers give, with None for each unusable one."""
    return (
        day(day_text),
        dict(zip("12345", BOROUGHS)).get((code or "")[:1]),
        123,
        456,
        *map(_parse_int32, ids),
    )


@cache
def typed(tables: TableSet) -> list[SimpleNamespace]:
    """Each accepted entry's `entered_at` and the six columns of its `fact`."""
    accepted = []
    for row in tables.rows("entries"):
        fact = entry_fact(
            row.date, row.borough_code, row.crime_description_id, row.jurisdiction_id
        )
        if None not in fact:
            accepted.append(SimpleNamespace(entered_at=row.entered_at, fact=fact))
    return accepted


def ingested_facts(tables: TableSet) -> list[tuple]:
    return [incident.fact for incident in imported(tables) + typed(tables)]


def stored_facts(tables: TableSet) -> list[tuple]:
    return [
        (day(row.date), *list(vars(row).values())[1:])
        for row in tables.rows("crime")
        if day(row.date)
    ]


@cache
def located(tables: TableSet) -> list[SimpleNamespace]:
    """The incidents with a true `place`, and with their valid `day` or None."""
    incidents = tables.rows("crime")
    placed = (
        SimpleNamespace(
            **vars(row), day=day(row.date), place=(row.coord_x, row.coord_y)
        )
        for row in incidents
    )
    return [
        row
        for row in placed
        if None not in row.place and row.place not in ((123, 456), (980061, 200006))
    ]
