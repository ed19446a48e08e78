"""K-means clustering of locations, to place patrols and group areas with similar offence profiles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    get,
    lit,
    map_from_entries,
    sort_array,
    struct,
    transform,
    when,
)

from blotter.operators.aggregates import count_by
from blotter.operators.filters import filter_five_boroughs, filter_located
from blotter.operators.grid import CELL
from blotter.operators.joins import join_categories
from blotter.operators.kmeans import assign, fit_centres
from blotter.operators.projections import with_cell
from blotter.runtime import materialize
from blotter.sources.tables import Source, scan_descriptions, scan_incidents


def patrol_centres(incidents: DataFrame, k: int = 8) -> DataFrame:
    """Fit `k` cluster centres to each borough's incident locations, numbered in (x, y) order.

    `n` is the number of incidents assigned to a centre, and `cost` is the sum of their squared distances to it.
    Returns `borough, centre, x, y, n, cost`.
    """
    location_counts = count_by(
        filter_five_boroughs(filter_located(incidents)), "borough", "coord_x", "coord_y"
    )
    coordinates = array("coord_x", "coord_y").cast("array<double>")
    points = materialize(
        location_counts.select("borough", coordinates, "n").toDF(
            "group", "vector", "weight"
        )
    )
    position = col("position")
    return (
        assign(points, fit_centres(points, 2, k))
        .groupBy(
            col("group").alias("borough"),
            "centre",
            position[0].alias("x"),
            position[1].alias("y"),
        )
        .agg(
            F.sum("weight").alias("n"),
            F.sum(col("weight") * col("distance")).alias("cost"),
        )
    )


def _build_cell_profiles(counts: DataFrame, categories: list[str]) -> DataFrame:
    """Return each cell's incident count `n` and its feature `vector` of category shares."""
    cells = counts.groupBy(*CELL).agg(
        F.sum("n").alias("n"),
        map_from_entries(collect_list(struct("description", "n"))).alias("mix"),
    )
    shares = transform(
        lit(categories), lambda name: coalesce(col("mix")[name], lit(0)) / col("n")
    )
    return cells.select(*CELL, "n", shares.alias("vector"))


def _cluster_number(cells: DataFrame, n_clusters: int) -> Column:
    """Number the clusters in order of their smallest cell coordinates.

    If there are too few distinct profiles for `n_clusters` centres, additional cells become singleton clusters.
    """
    first_cells = [
        tuple(cell)
        for _, cell in sorted(
            cells.groupBy("centre").agg(F.min(struct(*CELL))).collect()
        )
    ]
    fallback_cells = (
        map(tuple, cells.select(*CELL).orderBy(*CELL).take(n_clusters))
        if len(first_cells) < n_clusters
        else []
    )
    representatives = sorted(
        (first_cells + [cell for cell in fallback_cells if cell not in first_cells])[
            :n_clusters
        ]
    )
    cluster_id = get(
        lit([representatives.index(cell) + 1 for cell in first_cells]).cast(
            "array<int>"
        ),
        col("centre") - 1,
    )
    for label, (x, y) in enumerate(representatives, 1):
        cluster_id = when((col("cell_x") == x) & (col("cell_y") == y), label).otherwise(
            cluster_id
        )
    return cluster_id


def area_offence_profiles(
    incidents: DataFrame,
    descriptions: DataFrame,
    n_clusters: int = 6,
    cell_size: int = 2000,
    min_incidents: int = 30,
) -> DataFrame:
    """Group cells with at least `min_incidents` into `n_clusters` clusters by offence category distribution.

    Clusters are numbered in order of their smallest cell coordinates. Returns `cell_x, cell_y, n, kind`.
    """
    categories = descriptions.agg(sort_array(collect_set("description"))).first()[
        0
    ] or [""]
    located = with_cell(
        join_categories(filter_located(incidents), descriptions), cell_size
    )
    profiles = _build_cell_profiles(
        count_by(located, *CELL, "description"), categories
    ).filter(col("n") >= min_incidents)
    points = materialize(profiles.withColumns({"group": lit("city"), "weight": lit(1)}))
    cells = assign(points, fit_centres(points, len(categories), n_clusters))
    return cells.select(*CELL, "n", _cluster_number(cells, n_clusters).alias("kind"))


def run_patrol_centres(spark: SparkSession, source: Source) -> DataFrame:
    """Find eight patrol centres per borough by clustering incident locations."""
    return patrol_centres(scan_incidents(spark, source))


def run_area_offence_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster grid cells into six area types by offence profile."""
    return area_offence_profiles(
        scan_incidents(spark, source), scan_descriptions(spark, source)
    )
