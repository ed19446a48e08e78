"""Schema definitions for the input tables and the daily XML document."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
)


@dataclass(frozen=True)
class Table:
    """A table name and a mapping of its column names to SQL types."""

    name: str
    columns: dict[str, str]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )


CRIME = Table(
    "crime",
    {
        "date": "STRING",
        "borough": "STRING",
        "coord_x": "INT",
        "coord_y": "INT",
        "crime_description_id": "BIGINT",
        "jurisdiction_id": "BIGINT",
    },
)
DESCRIPTIONS = Table(
    "crime_description",
    {"id": "BIGINT", "description": "STRING", "desc_specificity": "STRING"},
)
JURISDICTIONS = Table("jurisdiction", {"id": "BIGINT", "name": "STRING"})
DELIVERIES = Table(
    "daily_files",
    {
        "file_id": "BIGINT",
        "sender": "STRING",
        "file_name": "STRING",
        "received_at": "TIMESTAMP_NTZ",
        "content": "STRING",
    },
)
ENTRIES = Table(
    "entries",
    {
        "entry_id": "BIGINT",
        "entered_at": "TIMESTAMP_NTZ",
        "date": "STRING",
        "borough_code": "STRING",
        "crime_description_id": "STRING",
        "jurisdiction_id": "STRING",
    },
)
REQUESTS = Table(
    "report_requests",
    {
        "request_id": "BIGINT",
        "requested_at": "TIMESTAMP_NTZ",
        "choice": "STRING",
        "argument": "STRING",
    },
)

FACT_COLUMNS = tuple(CRIME.columns)

# The only incident columns read by the standard reports and the export.
COUNTED_COLUMNS = ("date", "borough", "crime_description_id", "jurisdiction_id")

# Stored incidents have a typed date and lineage columns. The two sent_ columns are populated only
# while the offence is unmatched, so that it can be resolved once it is added to the catalog.
STORED_CRIME = Table(
    CRIME.name,
    {
        **CRIME.columns,
        "date": "DATE",
        "batch": "STRING",
        "file_id": "BIGINT",
        "position": "INT",
        "entry_id": "BIGINT",
        "sent_description": "STRING",
        "sent_specificity": "STRING",
    },
)

# XML tags of the daily document. The header holds the day, then the month; each record has four fields.
ROOT_TAG = "resultats"
HEADER_TAG = "date"
HEADER_FIELDS = ("jour", "mois")
RECORD_TAG = "crime"
RECORD_FIELDS = ("borough", "desc_crime", "desc_specificity", "jurisdiction")

RECORD = StructType([StructField(field, StringType()) for field in RECORD_FIELDS])

# n_before_header counts the records that precede the header; it is null if there is no header.
# untagged maps record index to positionally parsed fields, for records with enough fields but no recognized tags.
DOCUMENT = StructType(
    [
        StructField("well_formed", BooleanType()),
        StructField("n_before_header", IntegerType()),
        *(StructField(field, StringType()) for field in HEADER_FIELDS),
        StructField("crimes", ArrayType(RECORD)),
        StructField("untagged", MapType(IntegerType(), RECORD)),
    ]
)

# Column holding the DOCUMENT struct for files parsed at read time.
PARSED_COLUMN = "parsed_document"

# Header fields parsed both by tag name and by element position.
PARSED_HEADER_SCHEMA = StructType(
    [
        StructField("well_formed", BooleanType()),
        *(
            StructField(field, StringType())
            for field in (*HEADER_FIELDS, "first", "second")
        ),
    ]
)
