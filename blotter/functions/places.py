"""Column expressions for boroughs and coordinates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, get, lit, shiftleft, shiftright

from blotter.domain import BOROUGHS, IMPORTED_COORDINATES, TYPED_COORDINATES


def is_borough(name: Column) -> Column:
    """Return whether `name` exactly matches one of the five boroughs. False for null."""
    return name.isNotNull() & name.isin(*BOROUGHS)


def borough_from_code(code: Column) -> Column:
    """Map the first character of `code` to a borough name, or to null if it is not 1 to 5."""
    return get(lit(list(BOROUGHS)), F.ascii(code) - ord("1"))


def matches_coordinates(coordinates: tuple[int, int]) -> Column:
    """Return whether the incident has exactly these coordinates. False if its coordinates are null."""
    x, y = coordinates
    return col("coord_x").eqNullSafe(x) & col("coord_y").eqNullSafe(y)


def has_coordinates() -> Column:
    return col("coord_x").isNotNull() & col("coord_y").isNotNull()


def has_placeholder_coordinates() -> Column:
    """Return whether the coordinates are sentinel values marking the ingestion source rather than a real location."""
    return matches_coordinates(IMPORTED_COORDINATES) | matches_coordinates(
        TYPED_COORDINATES
    )


def packed(x: Column, y: Column) -> Column:
    """Pack two 32-bit integers into one 64-bit integer for faster sorting and sketching."""
    return shiftleft(x.cast("bigint"), 32).bitwiseOR(
        y.cast("bigint").bitwiseAND(0xFFFFFFFF)
    )


def unpack_coordinates(pair: Column) -> tuple[Column, Column]:
    return shiftright(pair, 32).cast("int"), shiftright(shiftleft(pair, 32), 32).cast(
        "int"
    )


def grid_cell_index(coordinate: Column | str, size: int) -> Column:
    """Return the index of the grid cell of width `size` containing `coordinate`, which may be negative."""
    return floor(
        (col(coordinate) if isinstance(coordinate, str) else coordinate) / size
    ).cast("int")
