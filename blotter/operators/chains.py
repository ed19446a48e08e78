"""Find exact chains of incidents linked by proximity in space and time, without materializing neighbour pairs.

Space and time are partitioned into tiles. Each tile also gets halo points, copies of the points within range of its
lower edges, so every pair of neighbours shares a tile. Connected components are first computed per tile. A local
component that shares no point with another tile is a complete chain; the rest are merged by a global connected
components pass with one node per local component.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    posexplode,
    sequence,
    struct,
    unix_date,
    when,
    xxhash64,
)

from blotter.functions.places import grid_cell_index
from blotter.operators.aggregates import count_by_partitioned
from blotter.operators.components import connected_components, find_component_roots
from blotter.operators.grid import square
from blotter.operators.proximity import MIN_POINTS_TO_OUTLINE, Neighbourhood
from blotter.runtime import ROWS_PER_TASK, stage_as_parquet

# Candidate tile sizes, in multiples of the grid cell side and of the time window. Smaller tiles need more halo points.
TILE_SIZES = (32, 16, 8, 4)
POINTS_AT_ONCE = 1 << 16
PAIRS_AT_ONCE = 1 << 18

_POINT = ["day", "x", "y"]
_TILE = ["tile_day", "tile_x", "tile_y"]
_POINT_TYPE = "STRUCT<day: INT, x: INT, y: INT>"


def _axes(nearby: Neighbourhood, size: int) -> list[tuple[str, int, int]]:
    """Return (name, tile length, maximum neighbour distance) for each axis."""
    return [
        ("day", nearby.days * size, nearby.days),
        *((axis, nearby.side * size, nearby.radius) for axis in "xy"),
    ]


def _choose_tile_size(points: DataFrame, nearby: Neighbourhood) -> int:
    """Return the largest size at which no tile exceeds `ROWS_PER_TASK` distinct points, or else the smallest size."""
    for size in TILE_SIZES[:-1]:
        tile_hash = xxhash64(
            nearby.key,
            *(grid_cell_index(axis, length) for axis, length, _ in _axes(nearby, size)),
        )
        tiled = points.withColumn("tile", tile_hash)
        hot_tiles = stage_as_parquet(
            tiled.groupBy("tile").count().where(col("count") > ROWS_PER_TASK)
        )
        if hot_tiles.isEmpty():
            return size
        hot_tile_points = tiled.join(broadcast(hot_tiles), "tile", "left_semi")
        distinct_counts = hot_tile_points.groupBy("tile").agg(
            approx_count_distinct(struct(*_POINT)).alias("n")
        )
        if distinct_counts.where(col("n") > ROWS_PER_TASK).isEmpty():
            return size
    return TILE_SIZES[-1]


def _is_boundary_point(patch: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return a mask that excludes the interior points of dense patches. A patch is one grid cell on one day.

    Interior points are not at either end of their row or column, so they are never the nearest to an outside point.
    """
    sizes = np.unique(patch, return_counts=True)[1]
    keep_mask = np.repeat(sizes < MIN_POINTS_TO_OUTLINE, sizes)
    dense_points = pd.DataFrame({"patch": patch, "x": x, "y": y})[~keep_mask]
    for group_axis, value_axis in ("xy", "yx"):
        grouped = dense_points.groupby(["patch", group_axis])[value_axis]
        keep_mask[grouped.idxmin()] = keep_mask[grouped.idxmax()] = True
    return keep_mask


def _label_tile_components(
    nearby: Neighbourhood,
    tile_ids: np.ndarray,
    day: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
) -> np.ndarray:
    """Label each point with its connected component within its tile. Coordinates are relative to the tile.

    Each grid cell's points are sessionized by day, and a session is connected without any distance checks. A point is
    compared with a nearby session only while their components differ, and only if its bounding box is within range.
    """
    cell_x = x // nearby.side
    cell_y = y // nearby.side
    cell_radius = -(-nearby.radius // nearby.side)
    max_gap = min(nearby.days, np.ptp(day))
    # Pad the patch ids so that a neighbour offset cannot wrap into another row of cells or another tile.
    width = max(np.ptp(cell_x), np.ptp(cell_y)) + cell_radius + 1
    length = np.ptp(day) + max_gap + 1
    patch = ((tile_ids * width + cell_x) * width + cell_y) * length + day
    order = np.argsort(patch)
    patch, x, y = patch[order], x[order], y[order]
    is_session_start = np.r_[True, np.diff(patch) > max_gap]
    all_sessions = np.cumsum(is_session_start) - 1
    starts = np.flatnonzero(is_session_start)
    min_x, max_x, min_y, max_y = (
        ufunc.reduceat(axis, starts)
        for axis in (x, y)
        for ufunc in (np.minimum, np.maximum)
    )
    mask = _is_boundary_point(patch, x, y)
    patch, x, y, sessions, roots = (
        patch[mask],
        x[mask],
        y[mask],
        all_sessions[mask],
        np.arange(len(starts)),
    )

    def is_within_radius(dx: np.ndarray, dy: np.ndarray) -> np.ndarray:
        return dx * dx + dy * dy <= nearby.radius**2

    for dx, dy in sorted(
        (offset for offset in square(cell_radius) if offset > (0, 0)),
        key=lambda offset: np.hypot(*offset),
    ):
        target_patch = patch + (dx * width + dy) * length
        # Each half of the time window (before the point's day, and from that day on) overlaps at most one session.
        bounds = np.stack(
            [
                np.searchsorted(patch, target_patch + gap)
                for gap in (-max_gap, 0, max_gap + 1)
            ]
        )
        half_idx, point_idx = np.nonzero(bounds[:-1] < bounds[1:])
        cursor = bounds[half_idx, point_idx]
        end = bounds[half_idx + 1, point_idx]
        target = sessions[cursor]
        point_x = x[point_idx]
        point_y = y[point_idx]
        box_x = point_x.clip(min_x[target], max_x[target])
        box_y = point_y.clip(min_y[target], max_y[target])
        pending = is_within_radius(point_x - box_x, point_y - box_y)
        while (
            pending := pending & (roots[sessions[point_idx]] != roots[target])
        ).any():
            point_idx = point_idx[pending]
            target = target[pending]
            cursor = cursor[pending]
            end = end[pending]
            batch_size = np.clip(
                PAIRS_AT_ONCE // len(point_idx), 1, (end - cursor).max()
            )
            candidates = np.minimum(
                cursor[:, None] + np.arange(batch_size), end[:, None] - 1
            )
            matched = is_within_radius(
                x[point_idx, None] - x[candidates], y[point_idx, None] - y[candidates]
            ).any(axis=1)
            roots = find_component_roots(
                len(roots), roots[sessions[point_idx[matched]]], roots[target[matched]]
            )[roots]
            cursor += batch_size
            pending = cursor < end
    labels = np.empty_like(all_sessions)
    labels[order] = roots[all_sessions]
    return labels


def _pieces(
    nearby: Neighbourhood,
    size: int,
    min_days: int,
    table: pa.Table,
    tile_ids: np.ndarray,
) -> list[pa.RecordBatch]:
    """Summarise the local components that may cover `min_days` or extend to another tile. `n` excludes halo points."""
    points, local_coords = table.to_pandas().assign(shared=False), {}
    for axis, length, max_distance in _axes(nearby, size):
        local_coords[axis] = (
            points[axis].to_numpy() - points[f"tile_{axis}"].to_numpy(np.int64) * length
        )
        points["shared"] |= local_coords[axis] % length + max_distance >= length
        points["n"] *= local_coords[axis] >= 0
    points["piece"] = labels = _label_tile_components(
        nearby, tile_ids, points["day"].to_numpy(), local_coords["x"], local_coords["y"]
    )
    n_points, n_shared, n = (
        np.bincount(labels, weights)
        for weights in (None, points["shared"], points["n"])
    )
    # A component with only a single halo point links nothing, so it can be dropped.
    keep_mask = np.where(n_shared > 0, (n_points > 1) | (n > 0), n_points >= min_days)
    points = points[keep_mask[labels]].sort_values(["piece", *_POINT])
    first_points = points.drop_duplicates("piece")
    distinct_days = points.drop_duplicates(["piece", "day"])
    shared_points = points[points["shared"]]

    def to_point_structs(pdf: pd.DataFrame) -> pa.Array:
        return pa.StructArray.from_arrays(
            [pdf[axis].to_numpy(np.int32) for axis in _POINT], _POINT
        )

    def group_by_component(pdf: pd.DataFrame, values: pa.Array) -> pa.Array:
        offsets = np.append(pdf["piece"].searchsorted(first_points["piece"]), len(pdf))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), values)

    component_tiles = table.select([nearby.key, *_TILE]).take(
        first_points.index.to_numpy()
    )
    nodes = component_tiles.append_column("piece", pa.array(first_points["piece"]))
    summary = {
        "first": to_point_structs(first_points),
        "days": group_by_component(
            distinct_days, pa.array(distinct_days["day"], pa.int32())
        ),
        "n": pa.array(points.groupby("piece")["n"].sum()),
        "shared": group_by_component(shared_points, to_point_structs(shared_points)),
    }
    return (
        pa.table({"node": nodes.to_struct_array(), **summary}).to_batches()
        if len(nodes)
        else []
    )


def _find_partition_components(
    nearby: Neighbourhood, size: int, min_days: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's local components, processing its tiles in chunks of about `POINTS_AT_ONCE` points."""
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    tile_keys = [nearby.key, *_TILE]
    tile_ids = (
        table.select(tile_keys)
        .to_pandas()
        .groupby(tile_keys, sort=False, dropna=False)
        .ngroup()
        .to_numpy()
    )
    chunk_ids = (np.cumsum(np.bincount(tile_ids)) // POINTS_AT_ONCE)[tile_ids]
    for chunk_id in np.unique(chunk_ids):
        yield from _pieces(
            nearby,
            size,
            min_days,
            table.filter(chunk_ids == chunk_id),
            tile_ids[chunk_ids == chunk_id],
        )


def find_chains(
    incidents: DataFrame, nearby: Neighbourhood, num_partitions: int, min_days: int = 1
) -> DataFrame:
    """Find chains of neighbouring incidents that cover at least `min_days` distinct days.

    Incidents must have valid coordinates and dates.
    Returns the key, the `first` point ordered by `day, x, y`, the distinct `days` and the incident count `n`.
    """
    coords = {"day": unix_date("date"), "x": col("coord_x"), "y": col("coord_y")}
    points = incidents.withColumns(
        {axis: value.cast("bigint") for axis, value in coords.items()}
    )
    size = _choose_tile_size(points, nearby)
    tile_keys = [nearby.key, *_TILE]
    for axis, length, max_distance in _axes(nearby, size):
        tile_indices = sequence(
            grid_cell_index(axis, length),
            grid_cell_index(col(axis) + max_distance, length),
        )
        points = points.withColumn(f"tile_{axis}", explode(tile_indices))
    node_fields = ", ".join(
        field.simpleString() for field in points.select(tile_keys).schema
    )
    schema = f"node STRUCT<{node_fields}, piece: BIGINT>, first {_POINT_TYPE}, days ARRAY<INT>, n BIGINT"
    schema += f", shared ARRAY<{_POINT_TYPE}>"
    counts = count_by_partitioned(points, num_partitions, tile_keys, *_POINT)
    components = stage_as_parquet(
        counts.mapInArrow(
            partial(_find_partition_components, nearby, size, min_days), schema
        )
    )
    components = components.withColumn(nearby.key, col("node")[nearby.key])
    is_complete = F.size("shared") == 0

    min_node = (
        F.min("node").over(Window.partitionBy(*_POINT, nearby.key)).alias("lowest")
    )
    edges = (
        components.select(nearby.key, "node", inline("shared"))
        .select("node", min_node)
        .where("node != lowest")
    )
    # Partial aggregation and deduplicating days with collect_set keep this small even for very large chains.
    merged = (
        components.where(~is_complete)
        .join(connected_components(edges), "node", "left")
        .select("*", posexplode("days").alias("index", "day"))
        .groupBy(nearby.key, coalesce("root", "node"))
        .agg(
            F.min("first").alias("first"),
            collect_set("day").alias("days"),
            F.sum(when(col("index") == 0, col("n"))).alias("n"),
        )
    )
    columns = [nearby.key, "first", "days", "n"]
    return (
        components.where(is_complete)
        .select(columns)
        .union(merged.select(columns))
        .where(F.size("days") >= min_days)
    )
