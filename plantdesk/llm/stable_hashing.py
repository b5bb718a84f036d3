"""LSH tables using p-stable projections (Datar et al., 2004) and multi-probe (Lv et al., 2007).

Each hash function projects a vector onto a Gaussian direction and quantises the result into slots.
A bucket combines the slots of all hash functions in a table. A neighbour outside the query's bucket
is most likely just across the boundaries closest to the query, so those buckets are probed next.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np

from plantdesk.llm.arrays import concat_ranges

_NARROWEST, _WIDENING = 0.05, 1.08
# Each table generates this many times its even share of probes; the best overall are selected.
_CANDIDATE_PROBES = 4


@dataclass(frozen=True)
class HashFamily:
    """LSH hash functions, indexed by table and position, and the total probe count per query."""

    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    perturbations: np.ndarray
    probes: int
    width: float = 1.0

    @classmethod
    def draw(
        cls, dimensions: int, tables: int, hashes: int, probes: int, seed: int
    ) -> Self:
        rng = np.random.default_rng(seed)
        return cls(
            rng.standard_normal((tables, hashes, dimensions)),
            # The integer offset keeps bucket keys distinct across tables.
            rng.random((tables, hashes)) + np.arange(1, tables + 1)[:, None],
            rng.integers(-(2**63), 2**63, (tables, hashes)),
            likely_perturbations(hashes, -(-probes // tables) * _CANDIDATE_PROBES),
            probes,
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key per table. Keys are linear in the slots, mod 2 ** 64."""
        return (
            np.floor(self._positions(vectors)).astype(np.int64) * self.multipliers
        ).sum(axis=-1)

    def probe_keys(self, query: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe across all tables, nearest first by squared distance."""
        fraction = self._positions(query) % 1
        closest_first = np.argsort(np.minimum(fraction, 1 - fraction), axis=1)
        fraction = np.take_along_axis(fraction, closest_first, 1)
        boundary_dist = np.minimum(fraction, 1 - fraction)
        key_steps = np.take_along_axis(self.multipliers, closest_first, 1)
        key_steps = np.where(fraction < 0.5, -key_steps, key_steps)
        deltas = self.perturbations.T
        costs = boundary_dist**2 @ (deltas > 0) + (1 - boundary_dist) ** 2 @ (
            deltas < 0
        )
        keys = self.keys(query)[:, None] + key_steps @ deltas
        return keys.ravel()[np.argsort(costs.ravel())[: self.probes]]

    def candidates(
        self, queries: np.ndarray, vectors: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Index ``vectors`` and yield, for each query, the row indices in its probed buckets."""
        keys = self.keys(vectors).ravel()
        order = np.argsort(keys)
        keys = keys[order]
        rows = order // len(self.shifts)
        for query in queries:
            probed = np.sort(self.probe_keys(query))
            starts = np.searchsorted(keys, probed)
            is_candidate = np.zeros(len(vectors), bool)
            is_candidate[
                rows[
                    concat_ranges(
                        starts, np.searchsorted(keys, probed, side="right") - starts
                    )
                ]
            ] = True
            yield np.flatnonzero(is_candidate)

    def widened_for(
        self, queries: np.ndarray, neighbours: np.ndarray, recall: float
    ) -> Self:
        """Return the family with the smallest slot width that reaches ``recall`` on these pairs."""
        distances = np.linalg.norm(queries - neighbours, axis=1)
        family = replace(
            self, width=max(float(np.quantile(distances, recall)), _NARROWEST)
        )
        unique_queries, query_indices = np.unique(queries, axis=0, return_inverse=True)
        while True:
            probed = [
                set(family.probe_keys(query).tolist()) for query in unique_queries
            ]
            pairs = zip(query_indices, family.keys(neighbours).tolist())
            if (
                np.mean([not probed[index].isdisjoint(keys) for index, keys in pairs])
                >= recall
            ):
                return family
            family = family.widened(_WIDENING)

    def widened(self, factor: float) -> Self:
        return replace(self, width=self.width * factor)

    def _positions(self, vectors: np.ndarray) -> np.ndarray:
        return (
            np.tensordot(vectors, self.directions, (-1, -1)) / self.width + self.shifts
        )


def likely_perturbations(hashes: int, count: int) -> np.ndarray:
    """Return the ``count`` perturbation vectors with the lowest expected squared distance.

    Columns are hash functions, ordered by the query's distance to the nearest slot boundary.
    1 crosses that boundary, -1 the opposite one, and 0 neither.
    """
    deltas = np.zeros((1, 0), np.int64)
    costs = np.zeros(1)
    for rank in range(1, hashes + 1):
        near_cost = rank * (rank + 1) / (4 * (hashes + 1) * (hashes + 2))
        far_cost = 1 - rank / (hashes + 1) + near_cost
        deltas = np.column_stack(
            [np.tile(deltas, (3, 1)), np.repeat([0, 1, -1], len(deltas))]
        )
        costs = np.concatenate([costs, costs + near_cost, costs + far_cost])
        best = np.argsort(costs, kind="stable")[:count]
        deltas, costs = deltas[best], costs[best]
    return deltas
