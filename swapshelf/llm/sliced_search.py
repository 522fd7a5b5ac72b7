"""Exact nearest-neighbour search in a codebook by slicing (Nene and Nayar, 1997).

Each dimension stores the entries' sorted coordinates and, for each position, a prefix bitmask of
all preceding entries. A range query on one dimension is then the XOR of two prefix masks. A point's
distance to an initial guess is an upper bound on its distance to the nearest entry in every
dimension. The AND of the range masks therefore contains the nearest entry and all ties, and
distances are computed only for those candidates.
"""

import math

import numpy as np


class SlicedCodebook:
    """Search index over integer `entries`, one per row. Object arrays allow arbitrary precision."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        size, dimensions = entries.shape
        self._order = np.argsort(entries.T, axis=1, kind="stable")
        self._coordinates = np.take_along_axis(entries.T, self._order, axis=1)
        bits = np.packbits(
            np.eye(size, -(-size // 64) * 64, dtype=bool), 1, "little"
        ).view("<u8")
        self._before = np.zeros((dimensions, size + 1, bits.shape[1]), "<u8")
        np.bitwise_or.accumulate(bits[self._order], axis=1, out=self._before[:, 1:])

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest entry (lowest index on ties) and its squared distance."""
        masks = self.candidates(points, self._initial_radii(points))
        point_idx, entry_idx = np.nonzero(
            np.unpackbits(masks.view(np.uint8), 1, bitorder="little")
        )
        distances = self._distances(points[point_idx], entry_idx)
        offsets = np.searchsorted(point_idx, np.arange(len(points)))
        min_distances = np.minimum.reduceat(distances, offsets)
        nearest_idx = np.where(
            distances == min_distances[point_idx], entry_idx, len(self.entries)
        )
        return np.minimum.reduceat(nearest_idx, offsets), min_distances

    def candidates(self, points: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return a bitmask per point of the entries within its radius in every dimension."""
        masks = np.tile(self._before[0, -1], (len(points), 1))
        for values, coordinates, prefix_masks in zip(
            points.T, self._coordinates, self._before
        ):
            low = np.searchsorted(coordinates, values - radii, "left")
            high = np.searchsorted(coordinates, values + radii, "right")
            masks &= prefix_masks[high] ^ prefix_masks[low]
        return masks

    def _initial_radii(self, points: np.ndarray) -> np.ndarray:
        """Return each point's minimum distance over one adjacent entry per dimension."""
        neighbours = (
            order.take(np.searchsorted(coordinates, values), mode="clip")
            for values, coordinates, order in zip(
                points.T, self._coordinates, self._order
            )
        )
        min_distances = np.min(
            [self._distances(points, idx) for idx in neighbours], axis=0
        )
        if min_distances.dtype == object:
            return np.frompyfunc(math.isqrt, 1, 1)(min_distances)
        # Scale up slightly so that floating-point rounding never underestimates a radius.
        return (np.sqrt(min_distances) * (1 + 2.0**-48)).astype(np.int64)

    def _distances(self, points: np.ndarray, entry_idx: np.ndarray) -> np.ndarray:
        diffs = points - self.entries[entry_idx]
        return np.einsum("ij,ij->i", diffs, diffs)
