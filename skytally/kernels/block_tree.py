"""Partition points into compact, equal-sized blocks and find the blocks that overlap a point's search range."""

from collections.abc import Iterator

import numpy as np

from skytally.kernels.range_tree import Boxes, Reach

_PAIRS_PER_BATCH = 2**16


class KDTreePartitioner:
    """A k-d tree of ``depth`` levels, split at sample medians. It affects load balancing, never the result.

    Points are the columns of an array, scaled by the neighbour thresholds. Each node splits on its widest axis and
    breaks ties on the next widest, so many points in the same minute are still partitioned by location.
    """

    def __init__(self, sample: np.ndarray, depth: int):
        self._levels, cells = [], [sample]
        for _ in range(depth):
            axes = [
                np.argsort(
                    -np.ptp(np.quantile(cell, [0.1, 0.9], axis=1), axis=0),
                    kind="stable",
                )
                for cell in cells
            ]
            cells = [
                cell[:, np.lexsort(cell[order[::-1]])]
                for cell, order in zip(cells, axes, strict=True)
            ]
            pivots = [cell[:, cell.shape[1] // 2] for cell in cells]
            self._levels.append((np.transpose(axes), np.transpose(pivots)))
            cells = [
                half for cell in cells for half in np.hsplit(cell, [cell.shape[1] // 2])
            ]

    def blocks(self, points: np.ndarray) -> np.ndarray:
        nodes = np.zeros(points.shape[1], np.int32)
        for axes, pivots in self._levels:
            signs = np.take_along_axis(
                np.sign(points - pivots[:, nodes]), axes[:, nodes], axis=0
            )
            nodes = 2 * nodes + (
                signs[(signs != 0).argmax(axis=0), np.arange(len(nodes))] >= 0
            )
        return nodes


class BlockBoundsTree:
    """A binary tree of bounding boxes and total weights, with one leaf per block."""

    def __init__(self, block_ids: np.ndarray, boxes: Boxes, depth: int):
        # An empty block has zero weight and reuses the bounds of a neighbouring block.
        leaf_ids = np.arange(2**depth)
        box_indices = np.minimum(
            np.searchsorted(block_ids, leaf_ids), len(block_ids) - 1
        )
        leaves = boxes.take(box_indices)
        self._levels = [
            leaves._replace(weight=leaves.weight * (block_ids[box_indices] == leaf_ids))
        ]
        for _ in range(depth):
            self._levels.insert(0, self._levels[0].parents())

    def visits(
        self,
        queries: Boxes,
        own_blocks: np.ndarray,
        thresholds: Reach,
        counts: np.ndarray,
    ) -> Iterator[tuple]:
        """Yield batches of (query indices, block ids) for blocks that are partially in range.

        The weights of blocks entirely in range are added to ``counts`` in place. Each query's own block is excluded.
        """
        depth = len(self._levels) - 1
        stack = [(0, np.arange(len(own_blocks)), np.zeros(len(own_blocks), np.int32))]
        while stack:
            level, query_ids, nodes = stack.pop()
            boxes = self._levels[level].take(nodes)
            has_own_block = own_blocks[query_ids] >> (depth - level) == nodes
            contained, overlaps = queries.take(query_ids).overlap(boxes, thresholds)
            other_weight = (
                boxes.weight
                - has_own_block * self._levels[-1].weight[own_blocks[query_ids]]
            )
            np.add.at(counts, query_ids[contained], other_weight[contained])
            is_partial = overlaps & ~contained & (other_weight > 0)
            if level == depth:
                yield query_ids[is_partial], nodes[is_partial]
                continue
            query_ids, nodes = (
                np.repeat(query_ids[is_partial], 2),
                (2 * nodes[is_partial, None] + np.int32([0, 1])).ravel(),
            )
            batches = (
                slice(start, start + _PAIRS_PER_BATCH)
                for start in range(0, len(nodes), _PAIRS_PER_BATCH)
            )
            stack += [(level + 1, query_ids[batch], nodes[batch]) for batch in batches]
