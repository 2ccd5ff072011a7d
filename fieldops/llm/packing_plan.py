"""Bin packing on a length histogram, using the linear grouping scheme of Fernandez de la Vega and Lueker (1981).

Large lengths are rounded up within groups of equal cardinality, and a linear program chooses how often to
use each configuration of those few sizes. The actual lengths then replace the rounded ones, and the
remaining pieces are packed best-fit decreasing. Sequences with identical contents are handled as one run,
so time and memory depend on the capacity rather than the number of pieces.
"""

import bisect
from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-7
# The linear program is considered solved once it is provably within this relative gap of the optimum.
_OPTIMALITY_GAP = 1e-4
# About 100 iterations suffice. Every basis is a valid packing, so this only guards against cycling from rounding errors.
_MAX_PRICING_ITERATIONS = 1000


class Placement(NamedTuple):
    """Assignment of ``count`` length-ranked pieces, from ``first_rank``, to consecutive sequences, ``per_sequence`` in each."""

    length: int
    first_rank: int
    count: int
    per_sequence: int
    first_sequence: int
    offset: int


class _SequenceRun(NamedTuple):
    """A run of ``sequences`` identical sequences, each holding the (length, piece count) pairs in ``contents``."""

    sequences: int
    contents: tuple[tuple[int, int], ...] = ()


def _build_linear_groups(
    large_counts: Mapping[int, int], num_groups: int
) -> dict[int, deque[list[int]]]:
    """Map each rounded size to the [length, count] pairs it represents, longest first."""
    cardinality = -(-sum(large_counts.values()) // num_groups)
    groups_by_size: dict[int, deque[list[int]]] = defaultdict(deque)
    size = free_slots = 0
    for length, count in sorted(large_counts.items(), reverse=True):
        while count:
            if free_slots == 0:
                size, free_slots = length, cardinality
            num_assigned = min(count, free_slots)
            groups_by_size[size].append([length, num_assigned])
            count = count - num_assigned
            free_slots = free_slots - num_assigned
    return groups_by_size


def _solve_pricing_problem(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return one column per size: the highest-value configuration containing it, found by knapsack dynamic programming."""
    best_value = np.zeros(capacity + 1)
    best_choice = np.full(capacity + 1, -1)
    step = sizes.min()
    for start in range(step, capacity - step + 1, step):
        capacities = np.arange(start, min(start + step, capacity + 1))
        residuals = capacities[:, None] - sizes
        candidate_values = np.where(
            residuals >= 0, best_value[np.maximum(residuals, 0)] + dual_prices, 0
        )
        best_value[capacities] = np.maximum(candidate_values.max(axis=1), 0)
        best_choice[capacities] = np.where(
            best_value[capacities] > 0, candidate_values.argmax(axis=1), -1
        )
    columns = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(active_columns := np.flatnonzero(best_choice[capacities] >= 0)):
        size_indices = best_choice[capacities[active_columns]]
        columns[size_indices, active_columns] += 1
        capacities[active_columns] -= sizes[size_indices]
    return columns


def find_optimal_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the configurations (as columns) and usage counts that meet the demands with the fewest sequences.

    Uses the simplex method with column generation, so usage counts are fractional. Sums avoid BLAS
    because its rounding is machine-dependent and would affect pivot selection.
    """
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demands slightly, since equal demands can make the simplex method cycle.
    usage_counts = (
        demands + _OPTIMALITY_GAP * np.random.default_rng(0).random(len(sizes))
    ) * inverse.diagonal()
    for _ in range(_MAX_PRICING_ITERATIONS):
        candidates = _solve_pricing_problem(sizes, inverse.sum(axis=0), capacity)
        for num_pivots in range(2 * len(sizes)):
            candidate_values = np.einsum("i,ij->j", inverse.sum(axis=0), candidates)
            if candidate_values.max() <= 1 + _OPTIMALITY_GAP:
                break
            entering = candidates[:, candidate_values.argmax()]
            direction = np.einsum("ij,j->i", inverse, entering)
            ratios = np.where(
                direction > _TOLERANCE,
                usage_counts / np.maximum(direction, _TOLERANCE),
                np.inf,
            )
            leaving = ratios.argmin()
            pivot_row = inverse[leaving] / direction[leaving]
            usage_counts -= ratios[leaving] * direction
            inverse -= np.outer(direction, pivot_row)
            basis[:, leaving], usage_counts[leaving], inverse[leaving] = (
                entering,
                ratios[leaving],
                pivot_row,
            )
        if num_pivots == 0:
            break
    return basis, np.maximum(usage_counts, 0)


def _fill_configuration_slots(
    num_sequences: int, slot_queues: list[deque[list[int]]]
) -> list[_SequenceRun]:
    """Fill each slot of a configuration, in every sequence, with the next actual pieces from its group's queue."""
    runs = [_SequenceRun(num_sequences)]
    for queue in slot_queues:
        next_runs = []
        for count, contents in runs:
            while count and queue:
                length, num_available = queue[0]
                num_assigned = min(count, num_available)
                next_runs.append(_SequenceRun(num_assigned, (*contents, (length, 1))))
                count -= num_assigned
                queue[0][1] -= num_assigned
                if num_assigned == num_available:
                    queue.popleft()
            if count:
                next_runs.append(_SequenceRun(count, contents))
        runs = next_runs
    return [run for run in runs if run.contents]


def _pack_best_fit_decreasing(
    runs: list[_SequenceRun], piece_counts: Mapping[int, int], capacity: int
) -> list[_SequenceRun]:
    """Put each piece, longest first, into the fullest sequence that has room for it."""
    runs_by_free_space = sorted(
        (capacity - sum(length * copies for length, copies in run.contents), run)
        for run in runs
    )
    for length, count in sorted(piece_counts.items(), reverse=True):
        while count:
            index = bisect.bisect_left(runs_by_free_space, (length,))
            free_space, run = (
                runs_by_free_space.pop(index)
                if index < len(runs_by_free_space)
                else (capacity, _SequenceRun(count))
            )
            copies = min(free_space // length, count)
            sequences_used = min(run.sequences, count // copies)
            bisect.insort(
                runs_by_free_space,
                (
                    free_space - copies * length,
                    _SequenceRun(sequences_used, (*run.contents, (length, copies))),
                ),
            )
            if run.contents and sequences_used < run.sequences:
                bisect.insort(
                    runs_by_free_space,
                    (
                        free_space,
                        _SequenceRun(run.sequences - sequences_used, run.contents),
                    ),
                )
            count -= sequences_used * copies
    return [run for _, run in runs_by_free_space]


def plan_packing(
    histogram: Mapping[int, int], capacity: int, large_share: float, num_groups: int
) -> list[Placement]:
    """Return placements for all pieces in a length histogram. Pieces above ``large_share`` of the capacity count as large."""
    large_counts = {
        length: count
        for length, count in histogram.items()
        if large_share * capacity < length < capacity
    }
    groups_by_size = _build_linear_groups(large_counts, num_groups)
    runs = []
    if groups_by_size:
        sizes = np.array(list(groups_by_size))
        demands = np.array(
            [sum(count for _, count in queue) for queue in groups_by_size.values()]
        )
        configurations, usage_counts = find_optimal_configurations(
            sizes, demands, capacity
        )
        for configuration, usage_count in zip(
            configurations.T, usage_counts, strict=True
        ):
            runs += _fill_configuration_slots(
                int(usage_count + _OPTIMALITY_GAP),
                [groups_by_size[size] for size in np.repeat(sizes, configuration)],
            )

    # Rounding the usage counts down leaves a few large pieces unassigned; pack them with the small ones.
    remaining_counts = Counter(
        {
            length: count
            for length, count in histogram.items()
            if length not in large_counts
        }
    )
    for queue in groups_by_size.values():
        for length, count in queue:
            remaining_counts[length] += count

    lengths = sorted(histogram)
    next_rank = dict(
        zip(
            lengths, np.cumsum([0, *map(histogram.get, lengths)]).tolist(), strict=False
        )
    )
    placements, sequence_id = [], 0
    for num_sequences, contents in _pack_best_fit_decreasing(
        runs, remaining_counts, capacity
    ):
        offset = 0
        for length, copies in contents:
            placements.append(
                Placement(
                    length,
                    next_rank[length],
                    num_sequences * copies,
                    copies,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += num_sequences * copies
            offset += length * copies
        sequence_id += num_sequences
    return placements
