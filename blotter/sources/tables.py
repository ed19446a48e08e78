"""Read the input tables from a directory, a store or a database."""

from dataclasses import dataclass, field
from os import PathLike
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from blotter.functions.numbers import as_weight
from blotter.schemas import (
    COUNTED_COLUMNS,
    CRIME,
    DELIVERIES,
    DESCRIPTIONS,
    ENTRIES,
    JURISDICTIONS,
    REQUESTS,
    Table,
)
from blotter.sources.store import ARCHIVE_TABLE, Store


class TableSource(Protocol):
    """Interface for a data source that provides the input tables."""

    def scan(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read the table using its declared schema."""

    def columns(self, spark: SparkSession, table: Table) -> list[str]:
        """Return the column names actually present in the source table."""


Source = str | PathLike | TableSource


def stream_options(files_per_batch: int) -> dict[str, str]:
    """Return file stream options that limit the micro-batch size and include files of any age."""
    return {"maxFilesPerTrigger": str(files_per_batch), "maxFileAge": "36500d"}


@dataclass(frozen=True)
class FolderSource:
    """A directory with one `NAME.FORMAT` file or subdirectory per table, such as `crime.parquet`."""

    path: str
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    def scan(self, spark: SparkSession, table: Table) -> DataFrame:
        return spark.read.load(
            self._location(table), self.format, table.ddl, **self.options
        )

    def columns(self, spark: SparkSession, table: Table) -> list[str]:
        return spark.read.load(
            self._location(table), self.format, **self.options
        ).columns

    def stream(
        self, spark: SparkSession, table: Table, files_per_batch: int = 1000
    ) -> DataFrame:
        """Read the table's existing and newly arriving files as a stream."""
        # File streams require a directory or a glob; using a glob also supports single-file tables.
        pattern = f"{self.path}/{{{table.name}.{self.format}}}"
        options = stream_options(files_per_batch) | self.options
        return spark.readStream.load(pattern, self.format, table.ddl, **options)

    def _location(self, table: Table) -> str:
        return f"{self.path}/{table.name}.{self.format}"


def as_source(spark: SparkSession, source: Source) -> TableSource:
    """Resolve a path to the store at that location, falling back to a directory of Parquet tables."""
    if not isinstance(source, (str, PathLike)):
        return source
    store = Store(spark, str(source))
    return store if store.exists() else FolderSource(str(source))


def require_columns(spark: SparkSession, source: Source, *tables: Table) -> None:
    """Raise ValueError if the source is missing columns, which a declared schema would silently read as null."""
    for table in tables:
        actual_columns = {
            column.lower() for column in as_source(spark, source).columns(spark, table)
        }
        if missing := [
            column for column in table.columns if column not in actual_columns
        ]:
            raise ValueError(
                f"table {table.name} lacks the columns {', '.join(missing)}"
            )


def scan_incidents(spark: SparkSession, source: Source) -> DataFrame:
    """Read the incident table. It has no primary key: identical rows are separate incidents."""
    return as_source(spark, source).scan(spark, CRIME)


def scan_history(spark: SparkSession, source: Source) -> DataFrame:
    """Read current and archived incidents, for jobs that do not need coordinates.

    If the source has an archive, each row represents `n` incidents.
    """
    source = as_source(spark, source)
    incidents = source.scan(spark, CRIME)
    columns = ("month_start", *COUNTED_COLUMNS)
    if not (isinstance(source, Store) and source.has(ARCHIVE_TABLE)):
        return incidents
    history = (
        source.read(ARCHIVE_TABLE)
        .select(*columns, "n")
        .union(incidents.select(*columns, lit(1)))
    )
    return history.select(*columns, as_weight(col("n")))


def scan_descriptions(spark: SparkSession, source: Source) -> DataFrame:
    """Read the offence lookup table, which maps each id to a category and a specificity."""
    return as_source(spark, source).scan(spark, DESCRIPTIONS)


def scan_jurisdictions(spark: SparkSession, source: Source) -> DataFrame:
    """Read the lookup table of police forces that handle incidents."""
    return as_source(spark, source).scan(spark, JURISDICTIONS)


def scan_catalogs(spark: SparkSession, source: Source) -> tuple[DataFrame, DataFrame]:
    """Return the offence and jurisdiction lookup tables, in the order jobs expect them."""
    return scan_descriptions(spark, source), scan_jurisdictions(spark, source)


def scan_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """Read the delivered daily documents, with one row per delivery containing its full text."""
    return as_source(spark, source).scan(spark, DELIVERIES)


def scan_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Read manually entered incidents, with all input values as raw strings."""
    return as_source(spark, source).scan(spark, ENTRIES)


def scan_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Read the report requests submitted by users."""
    return as_source(spark, source).scan(spark, REQUESTS)
