"""Monthly counts for public release, anonymized by generalizing locations and suppressing small groups."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from blotter.arguments import validate_positive
from blotter.functions.numbers import sum_if
from blotter.functions.places import (
    grid_cell_index,
    has_coordinates,
    has_placeholder_coordinates,
    is_borough,
)
from blotter.operators.aggregates import count_by, count_by_month
from blotter.operators.grid import CELL
from blotter.operators.joins import join_categories
from blotter.sources.store import Store
from blotter.sources.tables import Source, scan_descriptions, scan_incidents

OPEN_DATA = "open_data"

_SERIES_KEYS = ["month_start", "description"]


def _coarsen_cell(doublings: int | str) -> list[Column]:
    return [expr(f"shiftright({axis}, {doublings})") for axis in CELL]


def _with_generalization_level(
    cells: DataFrame, min_incidents: int, levels: int
) -> DataFrame:
    """Add `doublings`, the number of times each cell must double in size to reach `min_incidents`.

    Incidents already assigned to a smaller cell are not counted again. Cells are nested, so a single shuffle on the
    coarsest cell serves every level, and the number of rows per coarsest cell is bounded.
    """
    cells = cells.withColumns(
        {
            "widest": struct(*_coarsen_cell(levels - 1)),
            "doublings": lit(None).cast("int"),
        }
    )
    cells = cells.repartition(*_SERIES_KEYS, "widest")
    is_unassigned = col("doublings").isNull() & col("cell_x").isNotNull()
    for level in range(levels):
        meets_threshold = (
            sum_if(is_unassigned).over(
                Window.partitionBy(*_SERIES_KEYS, "widest", *_coarsen_cell(level))
            )
            >= min_incidents
        )
        cells = cells.withColumn(
            "doublings", coalesce("doublings", when(meets_threshold, level))
        )
    return cells


def anonymized_counts(
    incidents: DataFrame,
    descriptions: DataFrame,
    min_incidents: int = 5,
    cell_size: int = 500,
    levels: int = 6,
) -> DataFrame:
    """Count incidents by month and category in the smallest areas that contain at least `min_incidents`.

    Areas are tried in order: grid cells of `levels` sizes, each twice the previous size, then boroughs, then the
    city. An incident is counted in the first area that meets the threshold, and suppressed if none does.
    Returns `month_start, description, level, cell_size, cell_x, cell_y, borough, n`.
    """
    for name, value in {
        "min_incidents": min_incidents,
        "cell_size": cell_size,
        "levels": levels,
    }.items():
        validate_positive(name, value)
    has_location = has_coordinates() & ~has_placeholder_coordinates()
    borough = col("borough")
    location_cols = {
        f"cell_{axis}": when(has_location, grid_cell_index(f"coord_{axis}", cell_size))
        for axis in "xy"
    }
    location_cols["borough"] = when(is_borough(borough), borough)
    enriched = join_categories(incidents, descriptions).withColumns(location_cols)
    cells = _with_generalization_level(
        count_by_month(enriched, "description", *CELL, "borough"), min_incidents, levels
    )
    size = expr(f"shiftleft({cell_size}, doublings)").alias("cell_size")
    cell_cols = (
        index.alias(axis) for index, axis in zip(_coarsen_cell("doublings"), CELL)
    )
    groups = count_by(
        cells,
        *_SERIES_KEYS,
        size,
        *cell_cols,
        when(size.isNull(), borough).alias("borough"),
    )
    published_borough = when(col("n") >= min_incidents, borough).alias("borough")
    level = (
        when(col("cell_size").isNotNull(), "cell")
        .when(published_borough.isNotNull(), "borough")
        .otherwise("city")
    )
    generalized_counts = count_by(
        groups,
        *_SERIES_KEYS,
        level.alias("level"),
        "cell_size",
        *CELL,
        published_borough,
    )
    return generalized_counts.filter(col("n") >= min_incidents)


def publish_open_data(
    incidents: DataFrame, descriptions: DataFrame, store: Store, min_incidents: int = 5
) -> DataFrame:
    """Overwrite the `open_data` table with `anonymized_counts`, verifying the written group sizes before commit."""

    def verify_min_group_size(release: DataFrame) -> None:
        if small_group := release.filter(col("n") < min_incidents).first():
            raise RuntimeError(
                f"the release is withheld because a group is too small: {small_group}"
            )

    release = anonymized_counts(incidents, descriptions, min_incidents)
    store.commit(store.replacement(OPEN_DATA, release), verify=verify_min_group_size)
    return store.read(OPEN_DATA)


def run_publish_open_data(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish monthly counts with a minimum group size of five incidents."""
    return publish_open_data(
        scan_incidents(spark, source),
        scan_descriptions(spark, source),
        Store(spark, output),
    )
