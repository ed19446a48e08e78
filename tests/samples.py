"""Small synthetic test tables and XML documents. Many rows and documents are intentionally invalid."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from blotter.domain import BOROUGHS
from blotter.schemas import (
    CRIME,
    DELIVERIES,
    DESCRIPTIONS,
    ENTRIES,
    JURISDICTIONS,
    REQUESTS,
    Table,
)

INPUT_TABLES = (CRIME, DESCRIPTIONS, JURISDICTIONS, DELIVERIES, ENTRIES, REQUESTS)
ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}
TAGS = ("borough", "desc_crime", "desc_specificity", "jurisdiction")


def write_table(file: Path, table: Table, rows: list[tuple]) -> None:
    schema = pa.schema(
        [(name, ARROW_TYPES[sql_type]) for name, sql_type in table.columns.items()]
    )
    file.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        file,
    )


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> Path:
    for table in INPUT_TABLES:
        write_table(folder / f"{table.name}.parquet", table, tables.get(table.name, []))
    return folder


def record(*labels: str | None, tags: tuple[str, ...] = TAGS) -> str:
    """Build a <crime> XML record from the given labels, omitting fields whose label is None."""
    fields = {
        tag: escape(label, {"\r": "&#13;"})
        for tag, label in zip(tags, labels)
        if label is not None
    }
    return (
        "<crime>"
        + "".join(f"<{tag}>{text}</{tag}>" for tag, text in fields.items())
        + "</crime>"
    )


def header(day: object, month: object) -> str:
    return f"<date><jour>{day}</jour><mois>{month}</mois></date>"


def document(*children: str, root: str = "resultats") -> str:
    return f'<?xml version="1.0" encoding="UTF-8" standalone="no"?>\n<{root}>{"".join(children)}</{root}>'


def delivery(
    file_id: int,
    content: str | None,
    day: int = 1,
    sender: str = "north",
    name: str = "a.xml",
) -> tuple:
    """Build a delivery row received on the given `day` of June 2012."""
    return file_id, sender, name, datetime(2012, 6, day), content


BURGLARY = record("BRONX", "BURGLARY", "HOUSE & YARD", "HOUSING POLICE")
PICKPOCKET = record("QUEENS", "GRAND LARCENY", "PICKPOCKET", "CITY POLICE")

SMALL_CITY = {
    "crime_description": [
        (1, "GRAND LARCENY", "FROM VEHICLE"),
        (2, "GRAND LARCENY", "PICKPOCKET"),
        (3, "GRAND LARCENY", "PICKPOCKET"),
        (43, "GRAND LARCENY", "UNCLASSIFIED"),
        (44, "ROBBERY", "UNCLASSIFIED"),
        (50, "BURGLARY", "HOUSE & YARD"),
    ],
    "jurisdiction": [(1, "CITY POLICE"), (2, "TRANSIT POLICE"), (5, "HOUSING POLICE")],
    "crime": [
        (day, borough, 123, 456, offence, jurisdiction)
        for day, borough, offence, jurisdiction, n_copies in [
            ("01/15/2012", "BRONX", 1, 1, 1),
            ("1/15/2012", "BROOKLYN", 2, 1, 2),
            ("01/15/2012", "BROOKLYN", 3, 2, 1),
            ("01/15/2012", "BROOKLYN", 44, 1, 3),
            ("02/29/2012", "QUEENS", 43, 5, 1),
            ("02/29/2012", "BROOKLYN", 43, 1, 2),
            ("05/06/2012", "MANHATTAN", 50, 1, 1),
            ("5/6/2012", "MANHATTAN", -1, 1, 1),
            ("05/6/2012", "STATEN ISLAND", 1, -1, 1),
            ("11/03/2012", "BRONX", 1, 1, 2),
            ("01/15/2013", "BROOKLYN", 50, 2, 1),
        ]
        for _ in range(n_copies)
    ],
    "daily_files": [
        delivery(1, document(header(15, "01"), BURGLARY, record("BRONX"))),
        delivery(2, "<cut"),
    ],
    "entries": [
        (1, datetime(2012, 3, 1), "02/29/2012", "3", "1", "1"),
        (2, datetime(2012, 3, 1), "02/30/2012", "1", "1", "1"),
    ],
}

_OFFENCES = [
    (0, "GRAND LARCENY", "ZERO"),
    (1, "GRAND LARCENY", "SHARED"),
    (7, "GRAND LARCENY", "SHARED"),
    (43, "Grand Larceny", "A <b> & \"c\" 'd' ]]>"),
    (44, "grand larceny", None),
    (20, "GRAND LARCENY ", "PADDED"),
    (45, "ROBBERY", "SHARED"),
    (46, None, "SHARED"),
    (47, None, None),
    (48, "", ""),
    (49, "ROBBERY", "TWO\r\nLINES\tAND A TAB"),
    (50, "ÉMEUTE", "\U0001f6b2"),
    (51, "ÉMEUTE", "Ａ"),
    (52, "ROBBERY", " "),
    (2**40, "BURGLARY", "HOUSE & YARD"),
]
_JURISDICTION_ROWS = [
    (9, "CITY POLICE"),
    (1, "CITY POLICE"),
    (2, None),
    (3, "HOUSING POLICE"),
    (4, "DÉPÔT & YARD"),
]

_EDGE_CASE_DATES = [
    *(
        None,
        "",
        "02/30/2012",
        "2/29/2011",
        "13/01/2012",
        "0/1/2012",
        "1/0/2012",
        "01/01/0000",
        "001/01/2012",
    ),
    *(
        "01/15/2012\n",
        " 01/15/2012",
        "01/15/2012 ",
        "+1/15/2012",
        "１/15/2012",
        "1/15/20120",
        "1/15",
        "%",
    ),
    *(
        "2012-01-15",
        "2012-1-5",
        "1-15-2012",
        "1/15/12",
        "1-15-12",
        "2012/01/15",
        " 2012-02-30 ",
        "\t1/15/2012",
    ),
    *("1/1/1900", "02/29/2000", "10/10/1582", "3/4/0012", "12/31/9998", "6/1/2102"),
]
_EDGE_CASE_BOROUGHS = [
    None,
    "",
    " ",
    "Bronx",
    "BRONX ",
    "BROX",
    "BRÖNX",
    "staten   island",
    "QUEENSS",
    "QUEEZZ",
    "A&B",
]
_EDGE_CASE_COORDINATES = [
    *(
        (None, None),
        (None, 456),
        (123, None),
        (123, 456),
        (980061, 200006),
        (123, 200006),
    ),
    *(
        (2**31 - 1, 2**31 - 1),
        (-(2**31), -(2**31)),
        (2**31 - 100, 2**31 - 1),
        (-(2**31), 2**31 - 1),
    ),
]
_INVALID_IDS = [
    None,
    "",
    " ",
    "x",
    "1.0",
    "1e2",
    "1 7",
    "١",
    "\t7",
    "7\n",
    "--1",
    "+",
    "2147483648",
    "-2147483649",
]
_VALID_IDS = [
    "1",
    "7",
    "45",
    "46",
    " 43 ",
    "+1",
    "-1",
    "0000000000000000000003",
    "2147483647",
    "-2147483648",
]

EDGE_CASE_DOCUMENTS = [
    None,
    "",
    "\N{BYTE ORDER MARK}",
    "not a document",
    document(header(15, 1), BURGLARY)[:-5],
    document(header(15, 1), BURGLARY) + "trailing words",
    document(header(15, 1), BURGLARY) + f"<resultats>{BURGLARY}</resultats>",
    " " + document(header(15, 1), BURGLARY),
    document(header(15, 1), "<note>read & signed</note>", BURGLARY),
    document(header(15, 1), "<note>&nbsp;</note>", BURGLARY),
    document(header(15, 1), "<note></other>", BURGLARY),
    document(BURGLARY),
    document(f"<wrapped>{header(15, 1)}</wrapped>", BURGLARY),
    document("<date/>", BURGLARY),
    document("<date>15/01</date>", BURGLARY),
    *(
        document(header(*day), BURGLARY)
        for day in [(30, 2), ("", 1), (" 5", 1), ("005", 1), ("５", 1), ("1/2", "")]
    ),
    "\N{BYTE ORDER MARK}" + document(header("05", "06")).replace("\n", "\r\n"),
    document("<date><mois>06</mois><jour>05</jour></date>", BURGLARY),
    document("<date><mois>25</mois><jour>05</jour></date>", BURGLARY),
    document("<date><day>7</day><month>8</month><jour>9</jour></date>", BURGLARY),
    document(BURGLARY, header(29, 2), PICKPOCKET, header(1, 3), BURGLARY, root="crime"),
    document(header(31, 12), "<crime/>", "<crime>words</crime>", BURGLARY),
    document(header(30, 12), f"<old>{BURGLARY}</old>", f"<!--{BURGLARY}-->", BURGLARY),
    document(
        header(1, 1),
        record("BRONX", "ROBBERY", "SHARED", "CITY POLICE", tags=("a", "b", "c", "d")),
    ),
    document(
        header(1, 1),
        record("CITY POLICE", "SHARED", "ROBBERY", "BRONX", tags=TAGS[::-1]),
    ),
    document(
        header(2, 1),
        BURGLARY.replace("</crime>", "<borough>SECOND</borough><note/></crime>"),
    ),
    document(
        header(3, 1),
        BURGLARY.replace(
            "<borough>BRONX", '<borough n="1">B<!-- - -->R<![CDATA[O]]>&#78;<i>X</i>'
        ),
    ),
    document(header(4, 1), record("É", "", "", "")).replace("UTF-8", "ISO-8859-1")
    + "<!-- end -->\n",
    document(header(5, 1), BURGLARY).replace(
        "<resultats>", '<resultats xmlns="urn:made-up">'
    ),
]


def _format_with_random_padding(rng: random.Random, day: date) -> str:
    return (
        f"{day.month:0{rng.choice((1, 2))}}/{day.day:0{rng.choice((1, 2))}}/{day.year}"
    )


def _random_winter_day(rng: random.Random) -> date:
    """Return a date near one of two year boundaries, so short time series have few gaps and span a year end."""
    return date(rng.choice((2011, 2012)), 12, 1) + timedelta(
        rng.choice([*range(20), *range(21, 65), 90])
    )


def _maybe_edge_case(
    rng: random.Random, default: object, edge_cases: list, probability: float = 0.1
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _make_edge_case_incidents(rng: random.Random) -> list[tuple]:
    incidents = [
        (
            _maybe_edge_case(
                rng,
                _format_with_random_padding(rng, _random_winter_day(rng)),
                _EDGE_CASE_DATES,
            ),
            _maybe_edge_case(rng, rng.choice(BOROUGHS[:4]), _EDGE_CASE_BOROUGHS),
            *_maybe_edge_case(
                rng,
                (40 * round(rng.gauss(0, 35)), 40 * round(rng.gauss(0, 20))),
                _EDGE_CASE_COORDINATES,
            ),
            _maybe_edge_case(
                rng, rng.choice(_OFFENCES[:-1])[0], [None, -1, 30, 999, 2**40]
            ),
            _maybe_edge_case(
                rng, rng.choice(_JURISDICTION_ROWS[:-1])[0], [None, -1, 77]
            ),
        )
        for _ in range(3000)
    ]
    return incidents + [("01/10/2012", "QUEENS", -500, 1000, 7, 1)] * 1500


def _make_edge_case_deliveries(rng: random.Random) -> list[tuple]:
    def make_random_record() -> str:
        _, *labels = rng.choice(
            [
                *_OFFENCES,
                (0, "robbery ", "SHARD"),
                (0, "ROBERY", "SHAREDDDD"),
                (0, "Émeute", "x"),
            ]
        )
        return record(
            _maybe_edge_case(rng, "BRONX", _EDGE_CASE_BOROUGHS),
            *labels,
            _maybe_edge_case(rng, "CITY POLICE", [None, "", "ELVES"]),
        )

    files = [
        ("desk", f"NYP_01_{index % 9:02}_2012.xml", content)
        for index, content in enumerate(EDGE_CASE_DOCUMENTS)
    ]
    files += [("mute", name, None) for name in ("", "NYP_01_01_2012.xml")]
    for name in (
        "nyp_05_06_2012.xml",
        "NYP_5_6_2012.xml",
        "NYP_05_06_2013.xml",
        "NYP_05_06_2012.xml\n",
    ):
        files.append(("Desk", name, document(header(6, 5))))
    for _ in range(25):
        day = date(2012, 1, rng.randint(8, 14))
        records = [make_random_record() for _ in range(rng.randint(0, 9))]
        sender, name, date_header = (
            rng.choice(("desk", "desk ")),
            f"NYP_{day:%m_%d_%Y}.xml",
            header(day.day, day.month),
        )
        xml = document(date_header, *records)
        versions = [
            xml,
            xml,
            document(*records[::-1], date_header),
            document(date_header, *records, *records[:1]),
            xml[:-1],
        ]
        files += [
            (sender, name, content)
            for content in rng.sample(versions, rng.randint(1, 4))
        ]
    rng.shuffle(files)
    return [
        (
            10 * index - 50,
            sender,
            name,
            datetime(2012, 1, rng.randint(10, 22), rng.choice((0, 9))),
            content,
        )
        for index, (sender, name, content) in enumerate(files)
    ]


def _make_edge_case_entries(rng: random.Random) -> list[tuple]:
    entries = []
    for entry_id in range(500):
        day = _random_winter_day(rng)
        delay = timedelta(
            rng.choice((-2, 0, 1, 7, 8, 100)),
            minutes=rng.choice((0, 10, 20, 150, 1439)),
        )
        borough_code = _maybe_edge_case(
            rng,
            rng.choice("12345"),
            [None, "", "0", "6", "12", "3 : BRONX", " 3", "-1", "３", " Bronx"],
        )
        ids = [
            _maybe_edge_case(rng, rng.choice(_VALID_IDS), _INVALID_IDS)
            for _ in range(2)
        ]
        entered_at = datetime(day.year, day.month, day.day) + delay
        entries.append(
            (
                entry_id,
                entered_at,
                _maybe_edge_case(
                    rng, _format_with_random_padding(rng, day), _EDGE_CASE_DATES, 0.2
                ),
                borough_code,
                *ids,
            )
        )
    return entries + entries[:30] + entries[:1] * 200


def _make_edge_case_requests(rng: random.Random) -> list[tuple]:
    choices = [*"1222344455567890", None, "", " 4", "4.", "27", "４"]
    arguments = [
        *(
            "1/10",
            "01/10",
            "01/11",
            "1/12",
            "2/29",
            "7/4",
            "2/30",
            "1/10/2012",
            "1/10 ",
            "1/%",
            "' OR '1'='1",
        ),
        *("1", "01", "12", "7", "0", "00", "13", "001", "1\n", "", None),
    ]
    timestamps = [
        datetime(2012, 1, day, hour, minute)
        for day in range(9, 20)
        for hour in (0, 9)
        for minute in (0, 10, 15)
    ]
    return [
        (request_id, rng.choice(timestamps), rng.choice(choices), rng.choice(arguments))
        for request_id in range(900)
    ]


def awkward_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls, ties, extreme values, unusual text and skew (a third of the incidents are identical)."""
    rng = random.Random(5)
    return {
        "crime": _make_edge_case_incidents(rng),
        "crime_description": _OFFENCES,
        "jurisdiction": _JURISDICTION_ROWS,
        "daily_files": _make_edge_case_deliveries(rng),
        "entries": _make_edge_case_entries(rng),
        "report_requests": _make_edge_case_requests(rng),
    }
