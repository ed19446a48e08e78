"""Blocked similarity join over grid cells, designed to minimise shuffle volume.

Each cell's *members* (the vectors assigned to it) are compared with its *probes* (the vectors that search it). A
vector probes nearby cells, so neighbouring cells are grouped into a *block*. The vector is shuffled once to each
block it probes, with the list of its cells there, and is compared only with the members of those cells. A block too
large for one task is split into *tiles*. Tasks return link counts and spanning links rather than all matching pairs.
The partitioning into blocks and tiles does not affect which links are found.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from blotter.llm.batches import run_starts
from blotter.llm.crowds import NO_CORE
from blotter.llm.frames import materialize
from blotter.operators.components import find_component_roots
from blotter.operators.skew import lookup
from blotter.runtime import get_compute_partition_count

# Approximate number of member vector elements per tile of a shared block. Probes take a few times as many.
BLOCK_NUMBERS = 1 << 20
PROBES_PER_MEMBER = 4
# Maximum number of hot cells given a dedicated block. The rest are tiled with their shared block.
MAX_HOT_CELLS = 4096
ROWS_PER_STEP = 1024
COSINES_PER_STEP = 1 << 21


def normalize_vectors(vectors: pa.Array, n_dims: int) -> np.ndarray:
    """L2-normalize vectors in double precision, then truncate or zero-pad them to `n_dims`."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=n_dims)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1], out=matrix
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix[:, :n_dims]


def find_similar_pairs(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right row indices of unit vector pairs with cosine similarity >= `threshold`."""
    return np.divmod(np.flatnonzero(left @ right.T >= threshold), len(right))


@dataclass(frozen=True)
class BlockLayout:
    """Blocks of `size` consecutive cells within a grid row of `row_length`, each identified by its first cell.

    Each hot cell in `crowded` gets a dedicated block with a negative id, so that its many links are spread across
    small tiles of `chunk_size` members. Tiles of the other blocks have `shared_hosts` members.
    """

    row_length: int
    size: int
    crowded: np.ndarray
    chunk_size: int
    shared_hosts: int

    def of(self, cells: np.ndarray) -> np.ndarray:
        return np.where(
            np.isin(cells, self.crowded),
            ~cells,
            cells - cells % self.row_length % self.size,
        )

    def stays(self, cells: np.ndarray) -> pa.ListArray:
        """Return the block assignments for each row of probed `cells`.

        The first is the vector's own block with all its cells, followed by each probed block with the cells in it.
        """
        blocks = self.of(cells)
        order = np.argsort(blocks, axis=1)
        primary_blocks = blocks[:, :1].repeat(cells.shape[1], axis=1)
        flat_blocks = np.hstack(
            [primary_blocks, np.take_along_axis(blocks, order, axis=1)]
        ).ravel()
        flat_cells = np.hstack(
            [cells, np.take_along_axis(cells, order, axis=1)]
        ).ravel()
        starts = run_starts(np.arange(len(flat_blocks)) // cells.shape[1], flat_blocks)
        cell_lists = pa.ListArray.from_arrays(
            np.append(starts, len(flat_blocks)), flat_cells
        )
        assignments = pa.StructArray.from_arrays(
            [flat_blocks[starts], cell_lists], ["block", "cells"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, 2 * cells.shape[1] * np.arange(len(cells) + 1)),
            assignments,
        )


def plan_blocks(
    indexed: DataFrame, row_length: int, n_dims: int, cell_size: int, chunk_size: int
) -> BlockLayout:
    """Size blocks so that their members fill half a tile on average. Cells with over `chunk_size` members are hot."""
    sizes = (
        indexed.groupBy(col("cells")[0].alias("cell"))
        .count()
        .filter(col("count") > chunk_size)
    )
    hot_cells = (
        sizes.orderBy(desc("count"), "cell")
        .limit(MAX_HOT_CELLS)
        .toArrow()["cell"]
        .to_numpy()
    )
    members_per_tile = max(BLOCK_NUMBERS // n_dims, chunk_size)
    blocks_per_row = math.ceil(2 * cell_size * row_length / members_per_tile)
    return BlockLayout(
        row_length,
        math.ceil(row_length / blocks_per_row),
        hot_cells,
        chunk_size,
        members_per_tile,
    )


def _chunk_counts(assignments: DataFrame, layout: BlockLayout) -> DataFrame:
    """Return each block's `main_core` and its chunk counts for members (`hosts`) and probes (`guests`).

    Chunks `inside` and `outside` the main core are counted separately.
    """

    def count_chunks(side: str, shared_size: int) -> Column:
        chunk_size = when(col("block") < 0, layout.chunk_size).otherwise(shared_size)
        n_in_core = zeroifnull(f"main.{side}")
        sizes = {"inside": n_in_core, "outside": col(side) - n_in_core}
        return struct(
            *(ceil(size / chunk_size).alias(name) for name, size in sizes.items())
        ).alias(side)

    # Isolating a core replicates the rest of the block to one more tile, which is only worthwhile for a large core.
    is_large = (col("core") != NO_CORE) & (
        col("hosts") / layout.chunk_size * col("guests") > layout.chunk_size
    )
    main_core = F.max(when(is_large, struct("hosts", "guests", "core"))).alias("main")
    chunk_counts = count_chunks("hosts", layout.shared_hosts), count_chunks(
        "guests", PROBES_PER_MEMBER * layout.shared_hosts
    )
    return (
        assignments.groupBy("block", "core")
        .agg(
            count_if("resident").alias("hosts"),
            count_if(~col("resident")).alias("guests"),
        )
        .groupBy("block")
        .agg(main_core, F.sum("hosts").alias("hosts"), F.sum("guests").alias("guests"))
        .select("block", col("main.core").alias("main_core"), *chunk_counts)
    )


def tiles(indexed: DataFrame, layout: BlockLayout) -> DataFrame:
    """Assign each vector to bounded-size tiles, as a member of its own block and a probe of each block it searches.

    A large block hash-partitions its members and its probes into chunks. Each pair of a member chunk and a probe
    chunk forms a tile, unless both belong to the block's main core, so the row count of a dense cluster grows
    linearly rather than quadratically.
    """

    @arrow_udf("array<struct<block int, cells array<int>>>")
    def assign_blocks(cells: pa.Array) -> pa.Array:
        return layout.stays(pc.list_flatten(cells).to_numpy().reshape(len(cells), -1))

    vector_columns = "node", "n_copies", "embedding", "core"
    assignments = indexed.select(
        *vector_columns,
        col("cells")[0].alias("home"),
        posexplode(assign_blocks("cells")),
    )
    assignments = assignments.select(
        *vector_columns, "home", (col("pos") == 0).alias("resident"), "col.*"
    )
    is_member = col("resident")
    in_core = col("core") == col("main_core")
    node_hash = xxhash64("node")
    own_side = when(is_member, col("hosts")).otherwise(col("guests"))
    other_side = when(is_member, col("guests")).otherwise(col("hosts"))
    n_replicas = other_side.outside + when(in_core, 0).otherwise(other_side.inside)
    chunk_id = when(
        in_core, own_side.outside + pmod(node_hash, own_side.inside)
    ).otherwise(pmod(node_hash, own_side.outside))
    tile_id = when(is_member, shiftleft(chunk_id, 32) + col("other")).otherwise(
        shiftleft("other", 32) + chunk_id
    )
    return (
        lookup(
            assignments,
            materialize(_chunk_counts(assignments, layout)),
            ["block"],
            "node",
        )
        .withColumn(
            "other", explode(when(n_replicas > 0, sequence(lit(0), n_replicas - 1)))
        )
        .select(
            "block",
            F.size("embedding").alias("width"),
            tile_id.alias("tile"),
            "resident",
            "home",
            "cells",
            *vector_columns,
        )
    )


def _iter_cell_candidates(
    tile: pa.Table,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (cell, member row indices, probe row indices) for each cell in a tile, with probes in bounded batches."""
    is_member = tile["resident"].to_numpy()
    primary_cells = tile["home"].to_numpy()
    rows = pc.list_parent_indices(tile["cells"]).to_numpy()
    cells = pc.list_flatten(tile["cells"]).to_numpy()
    indices = np.flatnonzero(~is_member[rows] | (cells == primary_cells[rows]))
    indices = indices[np.argsort(cells[indices])]
    starts = run_starts(cells[indices])
    for cell, cell_rows in zip(
        cells[indices[starts]], np.split(rows[indices], starts[1:])
    ):
        members, probes = (
            cell_rows[is_member[cell_rows]],
            cell_rows[~is_member[cell_rows]],
        )
        if n_batches := math.ceil(len(members) * len(probes) / COSINES_PER_STEP):
            yield from (
                (cell, members, batch)
                for batch in np.array_split(probes, min(n_batches, len(probes)))
            )


def _link_tile(threshold: float, tile: pa.Table) -> pa.Table:
    """Return the link count and connected component root of each linked vector in a tile.

    When two vectors probe each other's cells, the pair is counted only in the lower-numbered cell. Pairs within
    the same core are not counted here.
    """
    nodes, n_copies, cores, primary_cells = (
        tile[name].to_numpy() for name in ("node", "n_copies", "core", "home")
    )
    vectors = normalize_vectors(tile["embedding"], tile["width"][0].as_py())
    cell_lists = tile["cells"].combine_chunks()
    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for cell, members, probes in _iter_cell_candidates(tile):
        member_pos, probe_idx = find_similar_pairs(
            vectors[members], vectors[probes], threshold
        )
        if not len(member_pos):
            continue
        member_idx = members[member_pos]
        probe_idx = probes[probe_idx]
        source_cells = primary_cells[probe_idx]
        is_mutual = np.zeros(len(member_idx), bool)
        for probed_cells in (
            pc.list_flatten(cell_lists.take(members))
            .to_numpy()
            .reshape(len(members), -1)
            .T
        ):
            is_mutual |= probed_cells[member_pos] == source_cells
        should_count = np.where(
            source_cells == cell,
            nodes[member_idx] < nodes[probe_idx],
            ~is_mutual | (cell < source_cells),
        )
        should_count &= (cores[member_idx] != cores[probe_idx]) | (
            cores[probe_idx] == NO_CORE
        )
        member_idx = member_idx[should_count]
        probe_idx = probe_idx[should_count]
        np.add.at(n_links, member_idx, n_copies[probe_idx])
        np.add.at(n_links, probe_idx, n_copies[member_idx])
        roots = find_component_roots(len(tile), roots[member_idx], roots[probe_idx])[
            roots
        ]
    has_links = n_links > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "root": nodes[roots[has_links]],
            "n_links": n_links[has_links],
        }
    )


def block_links(indexed: DataFrame, layout: BlockLayout, threshold: float) -> DataFrame:
    """Return `node, root, n_links` for each vector and tile where it has links (cosine similarity >= `threshold`)."""

    def link_tile(tile: pa.Table) -> pa.Table:
        return _link_tile(threshold, tile)

    tile_keys = ["block", "width", "tile"]
    partitioned = tiles(indexed, layout).repartition(
        get_compute_partition_count(indexed.sparkSession), *tile_keys
    )
    return partitioned.groupBy(*tile_keys).applyInArrow(
        link_tile, "node long, root long, n_links long"
    )
