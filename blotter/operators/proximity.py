"""Exact spatiotemporal neighbour search that avoids comparing all pairs of incidents.

A patch groups incidents by day, key and grid cell. Cells are small enough that any two points in one are within
the radius, so patches in the same cell need no distance check. Across cells, each patch is compared with a bounded
number of neighbours regardless of incident density, and bounding box checks resolve most cases.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    get,
    greatest,
    inline,
    lag,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
)

from blotter.arguments import validate_positive
from blotter.functions.places import grid_cell_index, packed
from blotter.operators.aggregates import count_by

# Block size for the neighbour join, in grid cells per side and in days.
BLOCK_SQUARES = 6
BLOCK_DAYS = 24

# Below this many points, computing a patch's boundary costs more than it saves.
MIN_POINTS_TO_OUTLINE = 256


def _line_endpoints(points: Column, axis: str, sort_axis: str) -> Column:
    """Return the points with the lowest and highest `sort_axis` coordinate for each value of `axis`."""

    def filter_endpoints(ordered: Column) -> Column:
        def is_endpoint(point: Column, index: Column) -> Column:
            previous_coord = get(ordered, index - 1)[axis]
            next_coord = get(ordered, index + 1)[axis]
            return ~(
                previous_coord.eqNullSafe(point[axis])
                & next_coord.eqNullSafe(point[axis])
            )

        return F.filter(ordered, is_endpoint).point

    ordered = sort_array(
        arrays_zip(
            points[axis].alias(axis),
            points[sort_axis].alias(sort_axis),
            points.alias("point"),
        )
    )
    # Bind the sorted array to a lambda argument so the sort is evaluated once rather than once per point.
    return transform(array(ordered), filter_endpoints)[0]


@dataclass(frozen=True)
class Neighbourhood:
    """Neighbour search over incidents that share `key` and are within `radius` feet and `days` days of each other."""

    key: str
    radius: int
    days: int

    def __post_init__(self):
        validate_positive("radius", self.radius)
        validate_positive("days", self.days)

    @property
    def side(self) -> int:
        """The side length of the largest cell of integer coordinates whose diagonal is within the radius."""
        return math.isqrt(self.radius**2 // 2) + 1

    def square_history(self) -> WindowSpec:
        """Return a window partitioned by cell and key and ordered by day, with at most one patch per day."""
        return Window.partitionBy("square", self.key).orderBy("day")

    def patches(self, incidents: DataFrame) -> DataFrame:
        """Aggregate incidents that have coordinates and a date into patches.

        `points` holds the distinct locations with their counts, so it has at most `side**2` elements. `follows` is
        true if the same cell and key have an earlier patch within `days` days. Returns `square`, the key,
        `day, n, points`, `follows` and the bounding box `min_x, max_x, min_y, max_y`.
        """
        point_counts = count_by(
            incidents, self.key, "coord_x", "coord_y", unix_date("date").alias("day")
        )
        x = col("coord_x").alias("x")
        y = col("coord_y").alias("y")
        previous_day = lag("day").over(self.square_history())
        return (
            point_counts.groupBy(
                packed(
                    grid_cell_index(x, self.side), grid_cell_index(y, self.side)
                ).alias("square"),
                self.key,
                "day",
            )
            .agg(
                F.sum("n").alias("n"),
                sort_array(collect_list(struct(x, y, "n"))).alias("points"),
            )
            .withColumn(
                "follows", coalesce(col("day") - previous_day <= self.days, lit(False))
            )
            .withColumns(
                {
                    f"min_{axis}": array_min(f"points.{axis}").cast("bigint")
                    for axis in "xy"
                }
            )
            .withColumns(
                {
                    f"max_{axis}": array_max(f"points.{axis}").cast("bigint")
                    for axis in "xy"
                }
            )
        )

    def points_with_neighbours(
        self, later: DataFrame, earlier: DataFrame, min_gap: int
    ) -> DataFrame:
        """Return the key and `day, x, y, n` of points in `later` patches with a neighbour in an `earlier` patch."""
        matched_points = inline(F.filter("later.points", self._near_earlier))
        return (
            self._candidates(later, earlier, min_gap)
            .select(self.key, "later.day", matched_points)
            .distinct()
        )

    def _candidates(
        self, later: DataFrame, earlier: DataFrame, min_gap: int
    ) -> DataFrame:
        """Return pairs of patches in different cells whose bounding boxes are within the radius.

        The sides are aliased `later` and `earlier`, with `later` dated `min_gap` to `days` days after `earlier`. Dense
        `earlier` patches keep only their boundary, which contains the nearest point to any location outside the cell.
        """
        block_size = self.side * BLOCK_SQUARES
        points = col("points")

        def explode_blocks(low: Column, high: Column, size: int) -> Column:
            return explode(
                sequence(grid_cell_index(low, size), grid_cell_index(high, size))
            )

        boundary = concat(
            _line_endpoints(points, "x", "y"), _line_endpoints(points, "y", "x")
        )
        earlier_by_block = (
            earlier.withColumn(
                "points",
                when(F.size(points) >= MIN_POINTS_TO_OUTLINE, boundary).otherwise(
                    points
                ),
            )
            .withColumn(
                "block_x",
                explode_blocks(
                    col("min_x") - self.radius, col("max_x") + self.radius, block_size
                ),
            )
            .withColumn(
                "block_y",
                explode_blocks(
                    col("min_y") - self.radius, col("max_y") + self.radius, block_size
                ),
            )
            .withColumn(
                "period",
                explode_blocks(
                    col("day") + min_gap, col("day") + self.days, BLOCK_DAYS
                ),
            )
            .withColumn("block", packed(col("block_x"), col("block_y")))
        )
        later_by_block = later.withColumns(
            {
                "block": packed(
                    grid_cell_index("min_x", block_size),
                    grid_cell_index("min_y", block_size),
                ),
                "period": grid_cell_index("day", BLOCK_DAYS),
            }
        )
        return (
            later_by_block.alias("later")
            .join(earlier_by_block.alias("earlier"), ["block", "period", self.key])
            .filter((col("later.day") - col("earlier.day")).between(min_gap, self.days))
            .filter(col("later.square") != col("earlier.square"))
            .filter(
                self._reaches_earlier(
                    *(
                        col(f"later.{edge}")
                        for edge in ("min_x", "max_x", "min_y", "max_y")
                    )
                )
            )
        )

    def _near_earlier(self, point: Column) -> Column:
        """Check whether a `later` point is within the radius of any `earlier` point in a candidate pair."""
        any_match = exists(
            "earlier.points",
            lambda other: self._within_radius(point.x - other.x, point.y - other.y),
        )
        return self._reaches_earlier(point.x, point.x, point.y, point.y) & any_match

    def _reaches_earlier(
        self, min_x: Column, max_x: Column, min_y: Column, max_y: Column
    ) -> Column:
        """Check whether a box is within the radius of the `earlier` patch's bounding box."""
        return self._within_radius(
            greatest(
                min_x - col("earlier.max_x"), col("earlier.min_x") - max_x, lit(0)
            ),
            greatest(
                min_y - col("earlier.max_y"), col("earlier.min_y") - max_y, lit(0)
            ),
        )

    def _within_radius(self, dx: Column, dy: Column) -> Column:
        dx, dy = dx.cast("bigint"), dy.cast("bigint")
        return dx * dx + dy * dy <= self.radius**2
