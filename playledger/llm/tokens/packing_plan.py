"""Compute a sequence packing plan from a length histogram (Krell et al., 2021).

Lengths are whole units, and ``histogram[n]`` is the number of pieces of n units. Runtime depends
only on the number of units in a sequence, not on the number of pieces.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np

# Piece lengths in one sequence, in descending order.
Combination = tuple[int, ...]


def plan_sequences(histogram: np.ndarray, max_depth: int) -> Counter[Combination]:
    """Return a repeat count per combination such that every piece gets exactly one slot."""
    capacity = len(histogram) - 1
    combinations = list(
        exact_fits(capacity, max_depth, frozenset(np.flatnonzero(histogram).tolist()))
    )
    repeats = least_squares_repeats(combinations, histogram)
    plan, remaining = Counter(), histogram.copy()
    for idx in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        demand = Counter(combinations[idx])
        count = int(
            min(
                round(repeats[idx]),
                *(remaining[n] // freq for n, freq in demand.items()),
            )
        )
        plan[combinations[idx]] += count
        remaining[list(demand)] -= count * np.array(list(demand.values()))
    return plan + best_fit(remaining)


def exact_fits(
    capacity: int, max_depth: int, lengths: frozenset[int]
) -> Iterator[Combination]:
    """Enumerate all combinations of at most ``max_depth`` lengths that sum to ``capacity``."""

    def search(remaining: int, slots: int, max_length: int) -> Iterator[Combination]:
        for head in range(min(remaining, max_length), (remaining - 1) // slots, -1):
            if head in lengths:
                tails = (
                    search(remaining - head, slots - 1, head)
                    if head < remaining
                    else [()]
                )
                yield from ((head, *tail) for tail in tails)

    return search(capacity, max_depth, capacity)


def least_squares_repeats(
    combinations: list[Combination], histogram: np.ndarray
) -> np.ndarray:
    """Fit repeat counts to the length histogram by non-negative least squares (NNLS).

    Uses the Lawson-Hanson active-set method, which selects no more combinations than there are
    distinct lengths, so rounding the counts introduces little error.
    """
    repeats = np.zeros(len(combinations))
    if not combinations:
        return repeats
    max_depth = max(map(len, combinations))
    slots = np.array(
        [(*lengths, *[0] * (max_depth - len(lengths))) for lengths in combinations]
    ).T
    target = histogram / histogram.sum()
    # Length 0 marks an unused slot, which contributes no demand.
    one_hot = np.diag(np.arange(len(histogram)) > 0).astype(float)

    active, coeffs, residual = np.empty(0, int), np.empty(0), target
    while (gain := residual[slots].sum(axis=0)).max() > 1e-9:
        active, coeffs = np.append(active, gain.argmax()), np.append(coeffs, 0)
        while True:
            demand = one_hot[slots[:, active]].sum(axis=0)
            solution = np.linalg.solve(demand @ demand.T, demand @ target)
            if (solution >= 0).all():
                break
            # Step towards the unconstrained solution until a coefficient reaches 0, then drop it.
            negative = np.flatnonzero(solution < 0)
            steps = coeffs[negative] / (coeffs[negative] - solution[negative])
            coeffs = coeffs + steps.min() * (solution - coeffs)
            active, coeffs = (
                np.delete(a, negative[steps.argmin()]) for a in (active, coeffs)
            )
        coeffs, prev_residual, residual = solution, residual, target - solution @ demand
        if residual @ residual >= prev_residual @ prev_residual:
            break
    repeats[active] = coeffs * histogram.sum()
    return repeats


def best_fit(histogram: np.ndarray) -> Counter[Combination]:
    """Run best-fit decreasing bin packing, updating identical bins (sequences) in batches."""
    capacity = len(histogram) - 1
    bins_by_space = defaultdict(list)
    for length in reversed(np.flatnonzero(histogram).tolist()):
        remaining = int(histogram[length])
        while remaining:
            space = next(
                (space for space in range(length, capacity) if bins_by_space[space]),
                capacity,
            )
            lengths, num_bins = (
                bins_by_space[space].pop() if space < capacity else ((), remaining)
            )
            per_bin = min(space // length, remaining)
            num_filled = min(num_bins, remaining // per_bin)
            bins_by_space[space - per_bin * length].append(
                (lengths + (length,) * per_bin, num_filled)
            )
            if lengths and num_filled < num_bins:
                bins_by_space[space].append((lengths, num_bins - num_filled))
            remaining -= num_filled * per_bin
    plan = Counter()
    for lengths, num_bins in (
        group for groups in bins_by_space.values() for group in groups
    ):
        plan[lengths] += num_bins
    return plan
