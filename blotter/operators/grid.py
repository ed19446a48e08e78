"""Operators on counts per grid cell."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline

CELL = ["cell_x", "cell_y"]


def square(radius: int) -> list[tuple[int, int]]:
    """Return the (dx, dy) offsets of all cells within `radius` on both axes, including (0, 0)."""
    offsets = range(-radius, radius + 1)
    return [(dx, dy) for dx in offsets for dy in offsets]


def explode_to_neighbours(
    cells: DataFrame, offsets: Sequence[tuple[int, int]]
) -> DataFrame:
    """Replicate each row to the cells at `offsets`. `own` flags the copy in the original cell."""
    offsets_sql = ", ".join(f"struct({dx} AS dx, {dy} AS dy)" for dx, dy in offsets)
    dx, dy = col("dx"), col("dy")
    return (
        cells.select("*", inline(expr(f"array({offsets_sql})")))
        .withColumns(
            {
                "cell_x": col("cell_x") + dx,
                "cell_y": col("cell_y") + dy,
                "own": (dx == 0) & (dy == 0),
            }
        )
        .drop("dx", "dy")
    )
