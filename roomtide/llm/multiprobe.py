"""2-stable LSH for unit vectors (Datar et al., 2004), with multiprobing (Lv et al., 2007)."""

from __future__ import annotations

import math

import numpy as np

_STEPS = np.array([-1, 0, 1])
_GRID = np.linspace(-8, 8, 1601)
_NORMAL_CDF = np.array([math.erfc(-x / math.sqrt(2)) / 2 for x in _GRID])


class HashTables:
    """LSH tables that each quantise ``hashes`` Gaussian projections into slots to get a bucket id."""

    def __init__(
        self, dimension: int, tables: int, hashes: int, width: float, seed: int
    ):
        rng = np.random.default_rng(seed)
        self._width = width
        self._directions = rng.standard_normal((dimension, tables, hashes)) / width
        self._offsets = rng.random((tables, hashes))
        # A bucket id is linear in the slot indices, so moving to the next slot adds one weight.
        self._weights = rng.integers(1 << 40, size=(tables, hashes))

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each table."""
        return (
            np.floor(self._positions(unit_vectors)).astype(np.int64) * self._weights
        ).sum(axis=-1)

    def probes(
        self, unit: np.ndarray, radius: float, recall: float, max_probes: int
    ) -> list[np.ndarray] | None:
        """Return a query's probe sequence for each table: its own bucket, then the next likeliest.

        Together, the buckets contain a point at distance ``radius`` from the query with probability
        ``recall``. Return None if that requires more than ``max_probes`` buckets per table.
        """
        num_probes = min(32, max_probes)
        while True:
            buckets, probs = self._likeliest(unit, radius, num_probes)
            miss_probs = np.maximum(1 - np.cumsum(probs, axis=1), 1e-12)
            gains = -np.diff(np.log(miss_probs), axis=1, prepend=0)
            order = np.argsort(-probs, axis=None, kind="stable")
            cutoff = np.searchsorted(
                np.cumsum(gains.ravel()[order]), -math.log1p(-recall)
            )
            if cutoff < len(order):
                probe_counts = np.bincount(
                    order[: cutoff + 1] // probs.shape[1], minlength=len(buckets)
                )
                if probe_counts.max() < num_probes or num_probes == max_probes:
                    return [
                        table_buckets[:n]
                        for table_buckets, n in zip(buckets, probe_counts)
                    ]
            if num_probes == max_probes:
                return None
            num_probes = min(4 * num_probes, max_probes)

    def _positions(self, unit_vectors: np.ndarray) -> np.ndarray:
        return np.tensordot(unit_vectors, self._directions, 1) + self._offsets

    def _likeliest(
        self, unit: np.ndarray, radius: float, num_probes: int
    ) -> tuple[np.ndarray, ...]:
        """Return each table's top ``num_probes`` buckets and their probabilities.

        Buckets are ranked by the probability of containing a point at distance ``radius``. That
        point's projections are independent and normally distributed around the query's, so only the
        top partial buckets need to be extended at each hash.
        """
        positions = self._positions(unit)
        slots = np.floor(positions)
        edges = (slots - positions)[..., None] + np.arange(-1, 3)
        cdf = np.interp(edges * self._width / max(radius, 1e-9), _GRID, _NORMAL_CDF)
        slot_probs = np.diff(cdf)
        weighted_slots = (slots.astype(np.int64)[..., None] + _STEPS) * self._weights[
            ..., None
        ]

        table_indices = np.arange(len(slots))[:, None]
        buckets = np.zeros_like(table_indices)
        probs = np.ones(table_indices.shape)
        for n in range(slots.shape[1]):
            buckets = (weighted_slots[:, n, :, None] + buckets[:, None, :]).reshape(
                len(table_indices), -1
            )
            probs = (slot_probs[:, n, :, None] * probs[:, None, :]).reshape(
                len(table_indices), -1
            )
            top_indices = np.argsort(-probs, axis=1, kind="stable")[:, :num_probes]
            buckets = buckets[table_indices, top_indices]
            probs = probs[table_indices, top_indices]
        return buckets, probs
