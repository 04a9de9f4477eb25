"""Hamming-distance search planning using the generalised pigeonhole principle (Qin et al., "GPH", ICDE 2018).

Split 64 bits into m partitions and assign thresholds of at least -1 that sum to d - m + 1. Any two values within
distance d then differ by at most the threshold in some partition. Every such allocation finds all neighbours, so each
value uses the one with the fewest expected candidates. The estimates affect only the cost, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from twinsite.llm.batches import slices_by_size, sum_batches

FINGERPRINT_BITS = 64
BUCKET_SCHEMA = (
    "mask bigint, key bigint, fingerprint bigint, member boolean, probe boolean"
)

# Exact histograms are built on sections of at most this many bits. Sections are assumed to be independent.
_SECTION_BITS = 11
# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 100
_ROWS_PER_CHUNK = 1 << 18

BitPositions = tuple[int, ...]


@dataclass(frozen=True)
class BitPartition:
    """A subset of the fingerprint bits.

    ``shares[section][key, d]`` is the fraction of values at Hamming distance exactly d from ``key`` in that section.
    """

    bits: BitPositions
    shares: dict[BitPositions, np.ndarray]

    @property
    def mask(self) -> np.uint64:
        return np.uint64(sum(1 << bit for bit in self.bits))

    def shares_within(self, bits: np.ndarray, max_distance: int) -> np.ndarray:
        """Estimate the fraction of values within each distance of each row of ``bits``, on this partition."""
        pmf = np.zeros((len(bits), max_distance + 1))
        pmf[:, 0] = 1
        for section, table in self.shares.items():
            section_pmf = table[_keys(bits, section)]
            pmf = np.stack(
                [
                    (pmf[:, : d + 1] * section_pmf[:, d::-1]).sum(1)
                    for d in range(max_distance + 1)
                ],
                axis=1,
            )
        return pmf.cumsum(1)


@dataclass(frozen=True)
class SearchPlan:
    """Bit partitions and statistics for a table of distinct fingerprints. Its size is a few hundred kilobytes."""

    partitions: list[BitPartition]
    count: int
    max_distance: int

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the per-partition thresholds that minimise each fingerprint's estimated search cost."""
        bits, costs = _unpack_bits(fingerprints), []
        for partition in self.partitions:
            probe_counts = np.cumsum(
                [
                    math.comb(len(partition.bits), d)
                    for d in range(self.max_distance + 1)
                ]
            )
            cost = self.count * partition.shares_within(
                bits, self.max_distance
            ) + _PROBE_COST * (probe_counts - 1)
            costs.append(np.pad(cost, ((0, 0), (1, 0))))
        return allocate_budget(costs) - 1

    def cell_rows(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield rows that assign each fingerprint to its bucket per partition and probe buckets within its threshold."""
        fingerprints = _fingerprint_array(batch)
        for partition, thresholds in zip(
            self.partitions, self.thresholds(fingerprints).T, strict=True
        ):
            for threshold in np.unique(thresholds):
                queries = fingerprints[thresholds == threshold]
                flip_masks = _bit_flip_masks(partition.bits, max(threshold, 0))
                for chunk in slices_by_size(
                    np.full(len(queries), len(flip_masks)), _ROWS_PER_CHUNK
                ):
                    values = np.repeat(queries[chunk], len(flip_masks))
                    row_flips = np.tile(flip_masks, len(queries[chunk]))
                    yield pa.record_batch(
                        {
                            "mask": np.full(len(values), partition.mask).view(np.int64),
                            "key": ((values & partition.mask) ^ row_flips).view(
                                np.int64
                            ),
                            "fingerprint": values.view(np.int64),
                            "member": row_flips == 0,
                            "probe": np.full(len(values), threshold >= 0),
                        }
                    )


def plan_search(
    fingerprints: DataFrame, max_distance: int, partition_count: int | None = None
) -> SearchPlan:
    """Build a search plan in two passes over the ``fingerprint`` column: one to group bits and one to count keys.

    By default, each partition is about log2(row count) bits wide, which keeps its buckets small.
    """

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        signs = np.pad(
            2.0 * _unpack_bits(_fingerprint_array(batch)) - 1,
            ((0, 0), (0, 1)),
            constant_values=1,
        )
        return signs.T @ signs

    moments = sum_batches(
        fingerprints.select("fingerprint"),
        compute_moments,
        (FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1),
    )
    count = int(moments[-1, -1])
    means = moments[-1, :-1] / max(count, 1)
    covariances = moments[:-1, :-1] / max(count, 1) - np.outer(means, means)
    partition_count = partition_count or min(
        max_distance + 1, round(FINGERPRINT_BITS / math.log2(count + 2))
    )
    groups = group_bits(np.abs(covariances), partition_count)
    sections = [section for group in groups for section in _split_sections(group)]

    def count_keys(batch: pa.RecordBatch) -> np.ndarray:
        bits = _unpack_bits(_fingerprint_array(batch))
        return np.stack(
            [
                np.bincount(_keys(bits, section), minlength=1 << _SECTION_BITS)
                for section in sections
            ]
        )

    key_counts = sum_batches(
        fingerprints.select("fingerprint"),
        count_keys,
        (len(sections), 1 << _SECTION_BITS),
    )
    frequencies = {
        section: _frequencies_by_distance(row / max(count, 1), max_distance)
        for section, row in zip(sections, key_counts)
    }
    partitions = [
        BitPartition(
            group, {section: frequencies[section] for section in _split_sections(group)}
        )
        for group in groups
    ]
    return SearchPlan(partitions, count, max_distance)


def group_bits(affinities: np.ndarray, group_count: int) -> list[BitPositions]:
    """Greedily build equal-sized groups, always adding the bit with the highest affinity to the current group.

    This concentrates skew in a few partitions, where a low threshold avoids it, and keeps the others selective.
    """
    affinities = affinities - np.diag(np.diag(affinities))
    unassigned = list(range(len(affinities)))
    groups = []
    for remaining_groups in range(group_count, 0, -1):
        group: list[int] = []
        for _ in range(len(unassigned) // remaining_groups):
            group.append(
                unassigned.pop(
                    int(
                        affinities[np.ix_(unassigned, group or unassigned)]
                        .sum(1)
                        .argmax()
                    )
                )
            )
        groups.append(tuple(group))
    return groups


def allocate_budget(costs: list[np.ndarray]) -> np.ndarray:
    """Find each row's minimum-cost allocation of a budget across partitions, using dynamic programming.

    ``costs[partition][row, units]`` is the cost of allocating that many units to the partition. The total budget is
    the maximum that a single partition can take.
    """
    rows = np.arange(len(costs[0]))
    budget = costs[0].shape[1] - 1
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[:, : units + 1] + min_costs[:, units::-1]
            for units in range(budget + 1)
        ]
        choices.append(np.stack([option.argmin(1) for option in options], axis=1))
        min_costs = np.stack([option.min(1) for option in options], axis=1)
    remaining = np.full(len(rows), budget)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[rows, remaining])
        remaining = remaining - allocations[-1]
    return np.stack([remaining, *reversed(allocations)], axis=1)


def _fingerprint_array(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)


def _keys(bits: np.ndarray, section: BitPositions) -> np.ndarray:
    return bits[:, section] @ (1 << np.arange(len(section)))


def _split_sections(group: BitPositions) -> list[BitPositions]:
    return [
        group[start : start + _SECTION_BITS]
        for start in range(0, len(group), _SECTION_BITS)
    ]


def _frequencies_by_distance(frequencies: np.ndarray, max_distance: int) -> np.ndarray:
    """Sum the key frequencies at each Hamming distance from each key, processing one bit at a time."""
    table = np.pad(frequencies[:, None], ((0, 0), (0, max_distance)))
    for bit in range(_SECTION_BITS):
        table[:, 1:] += table[np.arange(len(frequencies)) ^ (1 << bit), :-1]
    return table


@cache
def _bit_flip_masks(bits: BitPositions, radius: int) -> np.ndarray:
    subsets = (
        subset for size in range(radius + 1) for subset in combinations(bits, size)
    )
    return np.array([sum(1 << bit for bit in subset) for subset in subsets], np.uint64)
