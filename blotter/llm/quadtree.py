"""K-squared trees (Brisaboa, Ladra and Navarro, 2009) for k = 2, and pairwise row cost sums between two trees.

A sparse matrix is split into four quadrants, and each nonzero quadrant is split recursively down to single cells.
The tree stores four bits per split in level order, plus the cell values. The n-th set bit of a level corresponds
to the n-th group of four bits in the next level, so no pointers are stored.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from blotter.llm.batches import run_starts

PAIRS_PER_STEP = 1 << 15

# Element-wise cost of the cell values in the first array against those in the second.
CostFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


def tree_height(*dims: int) -> int:
    """Return the number of tree levels needed to cover the given matrix dimensions."""
    return (max(2, *dims) - 1).bit_length()


def encode(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, height: int
) -> tuple[bytes, np.ndarray]:
    """Encode distinct cells as a tree, returning its packed bits and the values in leaf (Morton) order."""
    codes = np.zeros(len(rows), np.int64)
    for bit in range(height):
        codes |= ((rows >> bit & 1) << 1 | columns >> bit & 1).astype(
            np.int64
        ) << 2 * bit
    order, levels = np.argsort(codes), []
    codes = codes[order]
    for _ in range(height):
        parent_codes, parent_idx = np.unique(codes >> 2, return_inverse=True)
        level = np.zeros((len(parent_codes), 4), bool)
        level[parent_idx, codes & 3] = True
        levels, codes = [level, *levels], parent_codes
    return np.packbits(np.concatenate(levels)).tobytes(), values[order]


@dataclass(frozen=True)
class _Level:
    """The nonzero quadrants at one depth, with their `row` and `column` in quadrant units and their `parent` index.
    Non-leaf levels also have `children[node, lower, right]`, where -1 marks an all-zero child.
    """

    row: np.ndarray
    column: np.ndarray
    parent: np.ndarray
    children: np.ndarray | None


class Quadtree:
    """A tree decoded for traversal. Zero cells in row i represent the fill value `floors[i]`."""

    def __init__(
        self, bits: bytes, values: np.ndarray, floors: np.ndarray, height: int
    ):
        self.values = values
        self.floors = floors
        self.levels = []
        remaining_bits = np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool)
        row = column = parent = np.zeros(min(len(values), 1), np.int64)
        for _ in range(height):
            level, remaining_bits = np.split(remaining_bits, [4 * len(row)])
            children = (
                np.where(level, np.cumsum(level) - 1, -1)
                .astype(np.int32)
                .reshape(-1, 2, 2)
            )
            self.levels.append(_Level(row, column, parent, children))
            parent, row_bit, column_bit = np.nonzero(children >= 0)
            row = 2 * row[parent] + row_bit
            column = 2 * column[parent] + column_bit
        self.levels.append(_Level(row, column, parent, None))

    def blocks(self, shift: int) -> np.ndarray:
        """Return each row's block index, for blocks of 2 ** `shift` rows."""
        return np.arange(len(self.floors)) >> shift

    def gains_against_zeros(
        self, zero_masks: list[np.ndarray], other: "Quadtree", cost_fn: CostFunction
    ) -> np.ndarray:
        """Return, per row pair, the cost above the all-zero baseline from cells paired with an all-zero quadrant.

        `zero_masks[depth][node, block]` is true if that row block of `other` is all zero in the node's columns. The
        masks propagate down to the leaves, and the cost is evaluated once per distinct (row, value).
        """
        mask = zero_masks[0]
        for level, level_mask in zip(self.levels[1:], zero_masks[1:]):
            mask = (
                level_mask
                | mask[level.parent].repeat(2, axis=1)[:, : level_mask.shape[1]]
            )
        rows = self.levels[-1].row
        deltas = np.zeros((len(self.floors), len(other.floors)), np.int64)
        order = np.lexsort((self.values, rows))
        group_starts = run_starts(rows[order], self.values[order])
        n_cells = np.add.reduceat(
            mask[order, : len(other.floors)], group_starts, dtype=np.int64
        )
        row = rows[order[group_starts]]
        value = self.values[order[group_starts], None]
        np.add.at(
            deltas,
            row,
            n_cells
            * (
                cost_fn(value, other.floors)
                - cost_fn(self.floors[row, None], other.floors)
            ),
        )
        return deltas


class _JointTraversal:
    """A simultaneous traversal of two trees over the node pairs that cover the same columns.

    A pair is expanded only if both nodes are nonzero. If one is all zero, the other is flagged in the `facing` masks.
    """

    def __init__(self, left: Quadtree, right: Quadtree):
        self.one = left
        self.other = right
        self.height = len(left.levels) - 1
        self.facing = [self._no_marks(left, right), self._no_marks(right, left)]

    def _no_marks(self, tree: Quadtree, other: Quadtree) -> list[np.ndarray]:
        n_blocks = (
            other.blocks(self.height - depth)[-1] // 2 * 2 + 2
            for depth in range(self.height + 1)
        )
        masks = [
            np.zeros((len(level.row), width), bool)
            for level, width in zip(tree.levels, n_blocks)
        ]
        masks[0][:] = len(other.values) == 0
        return masks

    def cell_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the pairs of leaves from the two trees that share a column, in batches of bounded size."""
        root = np.zeros(min(len(self.one.values), len(self.other.values), 1), np.int32)
        stack = [(0, root, root)]
        while stack:
            depth, *nodes = stack.pop()
            if depth == self.height:
                yield nodes
                continue
            child_pairs = self._children(depth, *nodes)
            for start in range(0, len(child_pairs[0]), PAIRS_PER_STEP):
                stack.append(
                    (
                        depth + 1,
                        *(side[start : start + PAIRS_PER_STEP] for side in child_pairs),
                    )
                )

    def _children(
        self, depth: int, left_nodes: np.ndarray, right_nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        levels = self.one.levels[depth], self.other.levels[depth]
        left_children = levels[0].children[left_nodes]
        right_children = levels[1].children[right_nodes]
        left_block = 2 * levels[0].row[left_nodes]
        right_block = 2 * levels[1].row[right_nodes]
        pairs = []
        for left_row_bit, right_row_bit, column_bit in np.ndindex(2, 2, 2):
            left = left_children[:, left_row_bit, column_bit]
            right = right_children[:, right_row_bit, column_bit]
            has_left, has_right = left >= 0, right >= 0
            unmatched = np.flatnonzero(has_left & ~has_right)
            self.facing[0][depth + 1][
                left[unmatched], right_block[unmatched] + right_row_bit
            ] = True
            unmatched = np.flatnonzero(has_right & ~has_left)
            self.facing[1][depth + 1][
                right[unmatched], left_block[unmatched] + left_row_bit
            ] = True
            matched = np.flatnonzero(has_left & has_right)
            pairs.append((left[matched], right[matched]))
        return tuple(map(np.concatenate, zip(*pairs)))


def pairwise_row_sums(
    left: Quadtree, right: Quadtree, n_columns: int, cost_fn: CostFunction
) -> np.ndarray:
    """Sum `cost_fn` over all `n_columns` for each pair of rows from `left` and `right`, which must have equal height.

    The baseline assumes all-zero matrices and takes one multiplication per row pair. It is exact for quadrants that
    are zero in both trees, so the traversal skips those and adds the difference from the baseline for the rest.
    """
    baseline = cost_fn(left.floors[:, None], right.floors)
    traversal = _JointTraversal(left, right)
    sums = n_columns * baseline
    for i, j in traversal.cell_pairs():
        pair_idx = left.levels[-1].row[i] * len(right.floors) + right.levels[-1].row[j]
        np.add.at(
            sums.reshape(-1),
            pair_idx,
            cost_fn(left.values[i], right.values[j]) - baseline.reshape(-1)[pair_idx],
        )
    sums += left.gains_against_zeros(traversal.facing[0], right, cost_fn)
    return (
        sums
        + right.gains_against_zeros(
            traversal.facing[1], left, lambda x, y: cost_fn(y, x)
        ).T
    )
