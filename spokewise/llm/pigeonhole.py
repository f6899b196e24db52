"""Hamming distance similarity join for 64-bit fingerprints, based on the generalised pigeonhole principle.

The bits are grouped into ``m`` partitions, each with a threshold of at least -1. If the thresholds sum to
``max_distance - m + 1``, any fingerprint within ``max_distance`` is within the threshold in at least one partition.
Thresholds are chosen per fingerprint, to probe widely in sparse partitions and skip those with many candidates.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spokewise.llm.batches import build_tile_edges, sum_over_batches
from spokewise.llm.tiles import with_probe_tiles
from spokewise.operators.components import lowest_reachable

HISTOGRAM_BITS = 16
# Shuffling one probe takes about as long as verifying this many candidates.
PROBE_COST = 50
TILE_FINGERPRINTS = 1024
MAX_PENDING_EDGES = 1 << 20


@dataclass(frozen=True)
class BitPartition:
    """A group of bit positions, with a distance histogram for each chunk of up to ``HISTOGRAM_BITS`` bits.

    ``shares[chunk][d, value]`` is the fraction of all fingerprints at Hamming distance ``d`` from ``value`` in a chunk.
    """

    bits: np.ndarray
    shares: list[np.ndarray]

    def estimated_shares(self, bit_matrix: np.ndarray) -> np.ndarray:
        """Estimate candidate selectivity per threshold and fingerprint, assuming the chunks are independent."""
        distance_pmf = np.eye(len(self.shares[0]), 1)
        for chunk, table in zip(_split_bits(self.bits), self.shares):
            chunk_pmf = table[:, _project_bits(bit_matrix, chunk)]
            distance_pmf = np.array(
                [
                    (distance_pmf[: d + 1] * chunk_pmf[d::-1]).sum(axis=0)
                    for d in range(len(chunk_pmf))
                ]
            )
        return distance_pmf.cumsum(axis=0)

    def flips(self, distance: int) -> np.ndarray:
        """Return every XOR mask that flips exactly ``distance`` bits of this partition."""
        return np.array(
            [
                sum(1 << bit for bit in bits)
                for bits in combinations(range(len(self.bits)), distance)
            ],
            int,
        )


@dataclass(frozen=True)
class ProbePlan:
    """Bit partitions fitted to ``n_fingerprints`` fingerprints, used to generate the probes for each one."""

    partitions: list[BitPartition]
    n_fingerprints: int
    max_distance: int

    @classmethod
    def fit(cls, fingerprints: DataFrame, max_distance: int) -> "ProbePlan":
        """Partition the bits and build a histogram per chunk, in two passes that return fixed-size aggregates."""

        def count_co_occurrences(batch: pa.RecordBatch) -> np.ndarray:
            augmented = np.pad(
                unpack_fingerprint_bits(batch), ((0, 0), (0, 1)), constant_values=1
            ).astype(float)
            return augmented.T @ augmented

        moments = sum_over_batches(fingerprints, count_co_occurrences, (65, 65))
        n = max(1, int(moments[-1, -1]))
        # Partitions of about log2(n) bits keep buckets small regardless of the number of fingerprints.
        n_partitions = max(2, min(max_distance, round(64 / math.log2(n + 1))))
        bit_groups = group_correlated_bits(moments[:-1, :-1] / n, n_partitions)
        chunks = [chunk for bits in bit_groups for chunk in _split_bits(bits)]

        def count_values(batch: pa.RecordBatch) -> np.ndarray:
            bit_matrix = unpack_fingerprint_bits(batch)
            return np.array(
                [
                    np.bincount(
                        _project_bits(bit_matrix, chunk), minlength=1 << HISTOGRAM_BITS
                    )
                    for chunk in chunks
                ]
            )

        histograms = (
            sum_over_batches(
                fingerprints, count_values, (len(chunks), 1 << HISTOGRAM_BITS)
            )
            / n
        )
        tables = (
            _shares_by_distance(histogram, len(chunk), max_distance)
            for histogram, chunk in zip(histograms, chunks)
        )
        return cls(
            [
                BitPartition(bits, [next(tables) for _ in _split_bits(bits)])
                for bits in bit_groups
            ],
            n,
            max_distance,
        )

    def thresholds(self, bit_matrix: np.ndarray) -> np.ndarray:
        """Return the thresholds, per partition and fingerprint, that minimise total probe and verification cost."""
        costs = []
        for partition in self.partitions:
            n_probes = np.cumsum(
                [
                    math.comb(len(partition.bits), d)
                    for d in range(self.max_distance + 1)
                ]
            )
            costs.append(
                self.n_fingerprints * partition.estimated_shares(bit_matrix)
                + PROBE_COST * n_probes[:, None]
            )
        return allocate_thresholds(np.array(costs))

    def entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each fingerprint, yield an index row per partition and a probe row per bucket within its thresholds."""

        def build_batch(
            buckets: np.ndarray, fingerprints: np.ndarray, is_probe: bool
        ) -> pa.RecordBatch:
            columns = [
                buckets.ravel(),
                np.repeat(fingerprints, buckets.shape[1]),
                np.full(buckets.size, is_probe),
            ]
            return pa.record_batch(columns, ["bucket", "fingerprint", "is_probe"])

        for batch in batches:
            fingerprints, bit_matrix = batch[
                "fingerprint"
            ].to_numpy(), unpack_fingerprint_bits(batch)
            for partition_idx, (partition, thresholds) in enumerate(
                zip(self.partitions, self.thresholds(bit_matrix))
            ):
                buckets = (
                    _project_bits(bit_matrix, partition.bits) | partition_idx << 32
                )[:, None]
                yield build_batch(buckets, fingerprints, is_probe=False)
                for distance in range(thresholds.max(initial=-1) + 1):
                    in_range = thresholds >= distance
                    yield build_batch(
                        buckets[in_range] ^ partition.flips(distance),
                        fingerprints[in_range],
                        is_probe=True,
                    )


def find_hamming_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the graph of all pairs within ``max_distance``.

    ``fingerprints`` must hold distinct ``fingerprint`` values and is scanned several times. The search is exact; the
    estimates affect only its cost. Matching pairs are reduced to star graphs within each task and never shuffled.
    """
    plan = ProbePlan.fit(fingerprints, max_distance)
    entries = fingerprints.mapInArrow(
        plan.entries, "bucket long, fingerprint long, is_probe boolean"
    )
    tiled = with_probe_tiles(entries, TILE_FINGERPRINTS).drop("bucket")
    return build_tile_edges(tiled, partial(_verify_candidates, max_distance))


def group_correlated_bits(
    co_occurrence: np.ndarray, n_partitions: int
) -> list[np.ndarray]:
    """Split the bits into evenly sized groups, greedily adding the unassigned bit most correlated with each group.

    ``co_occurrence[i, j]`` is the fraction of fingerprints in which bits ``i`` and ``j`` are both set.
    """
    means = co_occurrence.diagonal()
    stddevs = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    correlation = np.abs(co_occurrence - np.outer(means, means)) / np.outer(
        stddevs, stddevs
    )
    unassigned, groups = list(range(len(means))), []
    for n_remaining in range(n_partitions, 0, -1):
        group = []
        for _ in range(len(unassigned) // n_remaining):
            group.append(
                unassigned.pop(
                    correlation[np.ix_(group or unassigned, unassigned)]
                    .sum(axis=0)
                    .argmax()
                )
            )
        groups.append(np.array(group))
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost valid thresholds for ``costs[partition, threshold, fingerprint]`` by dynamic programming.

    A threshold ``t`` uses ``t + 1`` units of a total budget of ``max_distance + 1``. A threshold of -1 has zero cost.
    """
    costs = np.pad(costs, ((0, 0), (1, 0), (0, 0)))
    _, n_budgets, n_fingerprints = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: budget + 1] + min_costs[budget::-1] for budget in range(n_budgets)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])

    budget, allocations = np.full(n_fingerprints, n_budgets - 1), []
    for choice in reversed(choices):
        allocations.append(choice[budget, np.arange(n_fingerprints)])
        budget = budget - allocations[-1]
    return np.array([budget, *reversed(allocations)]) - 1


def unpack_fingerprint_bits(batch: pa.RecordBatch) -> np.ndarray:
    """Unpack each ``fingerprint`` into a row of 64 bits, least significant first."""
    return (batch["fingerprint"].to_numpy()[:, None] >> np.arange(64) & 1).astype(
        np.uint8
    )


def _verify_candidates(
    max_distance: int, tiles: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Compare each probe with its tile's indexed fingerprints and yield edges for matches. Vectorised across probes."""
    tile, fingerprint, is_probe = (
        np.asarray(tiles[name]) for name in ("tile", "fingerprint", "is_probe")
    )
    probes = fingerprint[is_probe]
    indexed = fingerprint[~is_probe]
    cursors, stops = (
        np.searchsorted(tile[~is_probe], tile[is_probe], side)
        for side in ("left", "right")
    )
    pending_edges, n_pending = [], 0
    while len(probes):
        is_active = cursors < stops
        probes = probes[is_active]
        cursors = cursors[is_active]
        stops = stops[is_active]
        candidates = indexed[cursors]
        is_match = (
            np.bitwise_count((probes ^ candidates).view(np.uint64)) <= max_distance
        ) & (candidates < probes)
        pending_edges.append(np.column_stack([probes[is_match], candidates[is_match]]))
        n_pending += len(pending_edges[-1])
        cursors += 1
        if n_pending >= (MAX_PENDING_EDGES if len(probes) else 1):
            yield lowest_reachable(np.concatenate(pending_edges)).select(
                ["root", "node"]
            ).rename_columns(["a", "b"])
            pending_edges, n_pending = [], 0


def _shares_by_distance(
    histogram: np.ndarray, width: int, max_distance: int
) -> np.ndarray:
    values = np.arange(1 << width)
    shares = np.zeros((max_distance + 1, len(values)), np.float32)
    shares[0] = histogram[values]
    for bit in range(width):
        shares[1:] += shares[:-1, values ^ 1 << bit]
    return shares


def _split_bits(bits: np.ndarray) -> list[np.ndarray]:
    return np.array_split(bits, math.ceil(len(bits) / HISTOGRAM_BITS))


def _project_bits(bit_matrix: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Pack the selected bits of each fingerprint into an integer."""
    return bit_matrix[:, bits] @ (1 << np.arange(len(bits)))
