"""Detect grid hotspots, hotspot zones and emerging hotspots."""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_sub,
    desc,
    inline,
    lit,
    log,
    percentile,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from blotter.arguments import validate_day
from blotter.functions.numbers import sum_if, widen_count
from blotter.operators.aggregates import count_by, count_by_day, count_by_month
from blotter.operators.components import connected_components
from blotter.operators.filters import filter_dated, filter_located
from blotter.operators.grid import CELL, square, explode_to_neighbours
from blotter.operators.joins import join_categories
from blotter.operators.ordering import top_rows
from blotter.operators.projections import with_cell
from blotter.runtime import broadcast_if_small, materialize, stage_as_parquet
from blotter.sources.tables import Source, scan_descriptions, scan_incidents


def grid_hotspots(
    incidents: DataFrame, cell_size: int = 1000, k: int = 20
) -> DataFrame:
    """Return the top `k` cells per month by `score`, the sum of `n` over a cell and its eight neighbours.

    Only non-empty cells are ranked. Returns `month_start, rank, cell_x, cell_y, n, score`.
    """
    cell_counts = count_by_month(
        with_cell(filter_dated(filter_located(incidents)), cell_size), *CELL
    )
    scored_cells = (
        explode_to_neighbours(cell_counts, square(1))
        .groupBy("month_start", *CELL)
        .agg(sum_if(col("own")).alias("n"), F.sum("n").alias("score"))
        .filter(col("n") > 0)
    )
    top_cells = top_rows(scored_cells, k, [desc("score"), *CELL], "month_start")
    return top_cells.select("month_start", "rank", *CELL, "n", "score")


def hotspot_zones(
    incidents: DataFrame, cell_size: int = 500, density_factor: int = 2
) -> DataFrame:
    """Group dense cells into zones: connected components of cells that share a side or a corner.

    A cell is dense if its count is at least `density_factor` times the mean of the non-empty cells. A zone is
    identified by its first cell. Returns `cell_x, cell_y, n, zone_x, zone_y, zone_cells, zone_n` per dense cell.
    """
    cell_counts = materialize(
        count_by(with_cell(filter_located(incidents), cell_size), *CELL)
    )
    n_cells = cell_counts.agg(count("n")).scalar()
    total = cell_counts.agg(F.sum("n")).scalar()
    dense_cells = cell_counts.filter(
        widen_count("n") * n_cells >= density_factor * total
    ).withColumn("node", struct(*CELL))
    forward_neighbours = explode_to_neighbours(
        dense_cells, [offset for offset in square(1) if offset > (0, 0)]
    )
    edges = forward_neighbours.join(dense_cells.select(*CELL), CELL).select(
        "node", struct(*CELL).alias("next")
    )
    zone_id = coalesce("root", "node")
    zoned_cells = materialize(
        dense_cells.join(connected_components(edges), "node", "left").select(
            *CELL, "n", zone_id.cell_x.alias("zone_x"), zone_id.cell_y.alias("zone_y")
        )
    )
    zone_totals = zoned_cells.groupBy("zone_x", "zone_y").agg(
        count("n").alias("zone_cells"), F.sum("n").alias("zone_n")
    )
    cells_with_totals = zoned_cells.join(
        broadcast_if_small(stage_as_parquet(zone_totals)), ["zone_x", "zone_y"]
    )
    return cells_with_totals.select(*zoned_cells.columns, "zone_cells", "zone_n")


def find_recording_end(
    incidents: DataFrame, min_share: float = 0.1, window_days: int = 28
) -> tuple[date | None, int]:
    """The last day on which recording was under way, and the number of incidents that are dated later.

    The latest date will not do, since mistyped years put stray incidents far into the future. Those are told by
    their thin volume, so an outage of any length ends nothing: a day counts if the `span_days` up to it hold at
    least `min_share` of what such a span holds for the median incident.
    """
    daily_counts = count_by_day(incidents).withColumn("number", unix_date("date"))
    trailing_window = Window.orderBy("number").rangeBetween(1 - window_days, 0)
    rolling_counts = materialize(
        daily_counts.withColumn("volume", F.sum("n").over(trailing_window))
    )
    median_volume = rolling_counts.agg(percentile("volume", 0.5, col("n"))).scalar()
    last_day = (
        rolling_counts.filter(col("volume") >= min_share * median_volume)
        .agg(F.max("date"))
        .first()[0]
    )
    return (
        last_day,
        rolling_counts.agg(zeroifnull(sum_if(col("date") > lit(last_day)))).first()[0],
    )


def _log_likelihood_ratio(n: Column, expected: Column, total: Column) -> Column:
    """Return the log-likelihood ratio of observing `n` of `total` incidents when the null model predicts `expected`."""
    complement_term = when(
        total > n, (total - n) * log((total - n) / (total - expected))
    ).otherwise(0.0)
    return n * log(n / expected) + complement_term


def emerging_hotspots(
    incidents: DataFrame,
    descriptions: DataFrame,
    as_of: date | str | None = None,
    spans: tuple[int, ...] = (7, 14, 28, 56, 91),
    cell_size: int = 1000,
    min_incidents: int = 3,
    max_p_value: float = 0.001,
) -> DataFrame:
    """Find areas where a category's recent count exceeds what its local history and the citywide trend predict.

    This is a space-time permutation scan. An area is a cell and its eight neighbours; `spans` are the lengths in
    days of trailing windows ending at `as_of`, by default the end of recording. `expected` is the count under the
    null hypothesis that a window holds the same share of the area's incidents as of the whole city's.
    A cluster is reported if its p-value is below `max_p_value` and no overlapping area scores higher. It is
    `significant` if its p-value stays below 5% after Bonferroni correction for the areas and windows tested.

    Returns `description, cell_x, cell_y, first_day, last_day, n, n_history, expected, relative_risk`,
    `score` (the log-likelihood ratio), `significant` and `n_left_out`, ordered by descending score. `n_left_out` is
    the number of incidents in the whole table dated after `last_day`.
    """
    if as_of:
        last_day = validate_day(as_of)
        n_after_cutoff = (
            count_by_day(incidents)
            .agg(zeroifnull(sum_if(col("date") > last_day)))
            .first()[0]
        )
    else:
        recording_end, n_after_cutoff = find_recording_end(incidents)
        last_day = recording_end or date.today()
    valid_incidents = filter_dated(
        join_categories(filter_located(incidents), descriptions)
    ).filter(col("date") <= last_day)
    shortest_span = coalesce(
        *(
            when(col("date") > last_day - timedelta(span), span)
            for span in sorted(spans)
        )
    )
    cell_counts = materialize(
        count_by(
            with_cell(valid_incidents, cell_size),
            "description",
            *CELL,
            shortest_span.alias("within"),
        )
    )

    def count_by_span(df: DataFrame, *keys: str) -> DataFrame:
        counts = (
            struct(lit(span).alias("span"), sum_if(col("within") <= span).alias("n"))
            for span in spans
        )
        totals = df.groupBy(*keys).agg(
            F.sum("n").alias("total"), array(*counts).alias("spans")
        )
        return totals.select(*keys, "total", inline("spans"))

    n = col("n")
    total = col("total")
    expected = col("expected")
    city_shares = count_by_span(cell_counts, "description").select(
        "description", "span", (n / total).alias("city_share")
    )
    area_counts = count_by_span(
        explode_to_neighbours(cell_counts, square(1)), "description", *CELL
    ).filter(total >= min_incidents)
    candidate_clusters = (
        area_counts.filter(n >= min_incidents)
        .join(
            broadcast_if_small(stage_as_parquet(city_shares)), ["description", "span"]
        )
        .withColumn("expected", total * col("city_share"))
        .withColumn(
            "score", when(n > expected, _log_likelihood_ratio(n, expected, total))
        )
        # By the Chernoff bound, the p-value is at most exp(-score).
        .filter(col("score") >= -math.log(max_p_value))
        .select(
            "description",
            *CELL,
            struct("score", *CELL, "span", "n", "total", "expected").alias("excess"),
        )
    )
    local_maxima = (
        explode_to_neighbours(candidate_clusters, square(2))
        .groupBy("description", *CELL)
        .agg(F.max("excess").alias("excess"))
        .filter(
            (col("excess.cell_x") == col("cell_x"))
            & (col("excess.cell_y") == col("cell_y"))
        )
        .select("description", "excess.*")
    )
    n_tests = area_counts.agg(count("*")).scalar()
    return local_maxima.select(
        "description",
        *CELL,
        date_sub(lit(last_day), col("span") - 1).alias("first_day"),
        lit(last_day).alias("last_day"),
        "n",
        (total - n).alias("n_history"),
        "expected",
        (n / expected).alias("relative_risk"),
        "score",
        (col("score") >= log(n_tests / 0.05)).alias("significant"),
        lit(n_after_cutoff).cast("bigint").alias("n_left_out"),
    ).orderBy(desc("score"))


def run_grid_hotspots(spark: SparkSession, source: Source) -> DataFrame:
    """Find the top 20 hotspot grid cells for each month."""
    return grid_hotspots(scan_incidents(spark, source))


def run_hotspot_zones(spark: SparkSession, source: Source) -> DataFrame:
    """Find contiguous high-density zones of any shape, including across borough boundaries."""
    return hotspot_zones(scan_incidents(spark, source))


def run_emerging_hotspots(spark: SparkSession, source: Source) -> DataFrame:
    """Find areas where a category is increasing as of the end of recording."""
    return emerging_hotspots(
        scan_incidents(spark, source), scan_descriptions(spark, source)
    )
