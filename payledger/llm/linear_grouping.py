"""Plan sequence packing from a histogram of piece lengths using linear grouping.

The algorithm follows Fernandez de la Vega and Lueker ("Bin packing can be solved within 1 + epsilon
in linear time", 1981):

1. Sort large pieces into groups of equal cardinality and round up to each group's maximum length.
2. Solve a linear program over the rounded sizes to find how often to use each bin configuration.
3. Replace the rounded pieces with the actual ones.
4. Pack small pieces, and large ones left over from rounding the LP, with best-fit decreasing.

The plan stores runs of identically packed sequences instead of individual sequences or pieces. A
run is split only when a length is exhausted, so runtime and plan size depend on the sequence
capacity, not the corpus size.
"""

import bisect
import math
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from operator import attrgetter

import numpy as np

_PIVOTS_PER_SIZE = 40
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Run:
    """A count of `sequences` with the same piece counts by length and remaining capacity (`room`)."""

    sequences: int
    contents: Counter[int]
    room: int

    def adding(self, num_sequences: int, length: int, copies: int) -> "Run":
        """Return a run of `num_sequences` sequences, each with `copies` more pieces of `length`."""
        contents = self.contents + Counter({length: copies})
        return Run(num_sequences, contents, self.room - length * copies)


def plan_runs(
    histogram: Mapping[int, int], capacity: int, groups: int, large_fraction: float
) -> list[Run]:
    """Return runs that pack exactly the pieces in `histogram`, a mapping of length to count."""
    large_counts = {
        size: count
        for size, count in histogram.items()
        if size > large_fraction * capacity
    }
    pieces_by_size = round_up_lengths(large_counts, groups)
    demand = {
        size: sum(count for _, count in queue) for size, queue in pieces_by_size.items()
    }
    runs = []
    for sizes, num_sequences in solve_configurations(demand, capacity):
        runs += _restore_actual_lengths(
            sizes, math.floor(num_sequences + 1e-6), pieces_by_size, capacity
        )
    remaining = Counter(
        {size: count for size, count in histogram.items() if size not in large_counts}
    )
    for queue in pieces_by_size.values():
        for length, count in queue:
            remaining[length] += count
    return _best_fit(runs, remaining, capacity)


def round_up_lengths(
    histogram: Mapping[int, int], groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Map each rounded size to its original (length, count) pairs, longest first."""
    pieces = deque(sorted(histogram.items(), reverse=True))
    cardinality = math.ceil(sum(histogram.values()) / groups)
    pieces_by_size = {}
    while pieces:
        pieces_by_size.setdefault(pieces[0][0], deque()).extend(
            _pop_pieces(pieces, cardinality)
        )
    return pieces_by_size


def solve_configurations(
    demand: Mapping[int, int], capacity: int
) -> list[tuple[list[int], float]]:
    """Return (configuration, fractional count) pairs that meet `demand` with the fewest sequences.

    Uses the simplex method with knapsack-based column generation (Gilmore and Gomory, 1961). Every
    basis meets the demand exactly, so the anti-cycling pivot limit may waste space but never drops
    a piece.
    """
    if not demand:
        return []
    sizes = np.array(sorted(demand))
    demand_vector = np.array([demand[size] for size in sizes], float)
    basis, inverse = np.diag(capacity // sizes), np.diag(1 / (capacity // sizes))

    def solve(vector: np.ndarray) -> np.ndarray:
        # Avoid multithreaded BLAS, which can deadlock after a fork.
        return np.einsum("ij,j", inverse, vector)

    # Equal group cardinalities cause many ties; perturb the demand slightly to break them.
    perturbed_demand = demand_vector * (
        1 + 1e-9 * np.random.default_rng(0).random(len(sizes))
    )
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        best_value, column = _solve_knapsack(sizes, inverse.sum(axis=0), capacity)
        if best_value <= 1 + _TOLERANCE:
            break
        direction = solve(column)
        eligible = np.flatnonzero(direction > _TOLERANCE)
        leaving = eligible[
            np.argmin(solve(perturbed_demand)[eligible] / direction[eligible])
        ]
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        inverse[leaving], basis[:, leaving] = pivot_row, column
    counts = solve(demand_vector)
    return [
        (np.repeat(sizes, column).tolist(), count)
        for column, count in zip(basis.T, counts)
    ]


def _solve_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[float, np.ndarray]:
    """Solve an unbounded knapsack, returning the optimal value and the item count for each size."""
    candidates = _find_non_dominated(prices)
    loads = np.zeros(1, int)
    values = np.zeros(1)
    counts = np.zeros((1, len(sizes)), int)
    for _ in range(capacity // sizes[0]):
        parents, items = np.nonzero(loads[:, None] + sizes[candidates] <= capacity)
        parents = np.append(np.arange(len(loads)), parents)
        items = candidates[items]
        next_loads = loads[parents] + np.append(np.zeros_like(loads), sizes[items])
        next_values = values[parents] + np.append(np.zeros_like(values), prices[items])
        order = np.argsort(next_loads, kind="stable")
        frontier = order[_find_non_dominated(next_values[order])]
        extended = np.flatnonzero(frontier >= len(loads))
        counts = counts[parents[frontier]]
        counts[extended, items[frontier[extended] - len(loads)]] += 1
        loads = next_loads[frontier]
        values = next_values[frontier]
    return values[-1], counts[-1]


def _find_non_dominated(values: np.ndarray) -> np.ndarray:
    """Return the indices of values that exceed all earlier ones. Expects options sorted by size."""
    prefix_max = np.maximum.accumulate(np.append(-np.inf, values[:-1]))
    return np.flatnonzero(values > prefix_max + _TOLERANCE)


def _pop_pieces(queue: deque[tuple[int, int]], limit: int) -> deque[tuple[int, int]]:
    """Pop up to `limit` pieces from the front of a queue of (length, count) pairs."""
    popped = deque()
    while limit > 0 and queue:
        length, count = queue.popleft()
        if count > limit:
            queue.appendleft((length, count - limit))
        popped.append((length, min(count, limit)))
        limit -= count
    return popped


def _restore_actual_lengths(
    sizes: list[int],
    num_sequences: int,
    pieces_by_size: Mapping[int, deque],
    capacity: int,
) -> Iterator[Run]:
    slots = [_pop_pieces(pieces_by_size[size], num_sequences) for size in sizes]
    while slots := [slot for slot in slots if slot]:
        run_size = min(slot[0][1] for slot in slots)
        lengths = [_pop_pieces(slot, run_size)[0][0] for slot in slots]
        yield Run(run_size, Counter(lengths), capacity - sum(lengths))


def _best_fit(
    runs: list[Run], histogram: Mapping[int, int], capacity: int
) -> list[Run]:
    """Pack pieces in bulk using best-fit decreasing.

    The best-fitting sequence for a length remains the best until no more pieces of that length fit.
    """
    sort_key = attrgetter("room")
    runs = sorted(runs, key=sort_key)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            best_index = bisect.bisect_left(runs, length, key=sort_key)
            run = (
                runs.pop(best_index)
                if best_index < len(runs)
                else Run(count, Counter(), capacity)
            )
            copies = min(run.room // length, count)
            num_filled = min(run.sequences, count // copies)
            count -= num_filled * copies
            bisect.insort(runs, run.adding(num_filled, length, copies), key=sort_key)
            if run.contents and run.sequences > num_filled:
                bisect.insort(
                    runs,
                    Run(run.sequences - num_filled, run.contents, run.room),
                    key=sort_key,
                )
    return runs
