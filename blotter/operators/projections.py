"""Row-level operators that derive columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    date_format,
    explode,
    floor,
    length,
    lit,
    lpad,
    sqrt,
    when,
)
from pyspark.sql.types import StringType

from blotter.arguments import validate_positive, validate_year
from blotter.domain import DEFAULT_YEAR
from blotter.functions.dates import day_from_parts, format_file_name, parse_day
from blotter.functions.numbers import is_weighted, parse_int32, quotient, widen_count
from blotter.functions.places import borough_from_code, grid_cell_index


def has_text_date(df: DataFrame) -> bool:
    return isinstance(df.schema["date"].dataType, StringType)


def with_parsed_date(df: DataFrame) -> DataFrame:
    """Parse a string `date` column as M/D/YYYY; invalid values become null."""
    if not has_text_date(df):
        return df
    # The single-element explode stops the optimizer from inlining the parse into every downstream filter.
    return df.withColumn("date", explode(array(parse_day(col("date")))))


def with_incident_date(df: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Add `date`, built from `year` and the header fields `jour` (day) and `mois` (month)."""
    return df.withColumn(
        "date", day_from_parts(col("mois"), col("jour"), validate_year(year))
    )


def with_date_parts(df: DataFrame) -> DataFrame:
    """Add the header fields `jour` and `mois` from `date`, zero-padded to two digits."""
    return with_parsed_date(df).withColumns(
        {"jour": date_format("date", "dd"), "mois": date_format("date", "MM")}
    )


def with_file_name(df: DataFrame) -> DataFrame:
    """Add the `file_name` of the daily document for `date`."""
    return with_parsed_date(df).withColumn("file_name", format_file_name("date"))


def with_month_key(df: DataFrame, column: str = "month") -> DataFrame:
    """Add `month_key`, zero-padding single-character months and leaving other values unchanged."""
    month = col(column).cast("string")
    return df.withColumn(
        "month_key", when(length(month) == 1, lpad(month, 2, "0")).otherwise(month)
    )


def with_default_coordinates(df: DataFrame, x: int, y: int) -> DataFrame:
    """Set constant coordinates on every row, for incidents that arrive without a location."""
    return df.withColumns({"coord_x": lit(x), "coord_y": lit(y)})


def with_cell(df: DataFrame, size: int) -> DataFrame:
    """Add each incident's grid indices, `cell_x` and `cell_y`, for square cells `size` feet wide."""
    validate_positive("cell size", size)
    return df.withColumns(
        {
            "cell_x": grid_cell_index("coord_x", size),
            "cell_y": grid_cell_index("coord_y", size),
        }
    )


def decode_borough(entries: DataFrame) -> DataFrame:
    """Add `borough`, decoded from `borough_code`; unknown codes map to null."""
    return entries.withColumn("borough", borough_from_code(col("borough_code")))


def cast_entries(entries: DataFrame) -> DataFrame:
    """Cast the date and both id columns of manual entries; invalid values become null."""
    ids = ("crime_description_id", "jurisdiction_id")
    return with_parsed_date(entries).withColumns(
        {name: parse_int32(col(name)).cast("bigint") for name in ids}
    )


def project_report(joined: DataFrame) -> DataFrame:
    """Select the date, the four document labels and any weight `n` from incidents joined to both catalogs."""
    return joined.select(
        "date",
        "borough",
        col("description").alias("desc_crime"),
        "desc_specificity",
        col("name").alias("jurisdiction"),
        *(["n"] if is_weighted(joined) else []),
    )


def with_percentage(counts: DataFrame) -> DataFrame:
    """Add `pct`, `n` as a percentage of `total`, rounded down using exact integer division."""
    return counts.withColumn("pct", quotient(col("n") * 100, col("total")))


def with_stddev(stats: DataFrame) -> DataFrame:
    """Add `stddev`, the exact integer square root of `variance`."""
    root = floor(sqrt("variance"))
    # Above 2**53, the floating-point root of a value just below a perfect square can be too large by one.
    return stats.withColumn(
        "stddev",
        when(widen_count(root) * root > col("variance"), root - 1).otherwise(root),
    )
