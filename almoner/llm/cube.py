"""The two phases of the cube method of balanced sampling (Deville and Tillé, 2004).

Each unit has a size and an inclusion probability. The sample is balanced on two totals: the
expected total size and the expected number of sampled units.
"""

from collections.abc import Sequence
from random import Random

import numpy as np

# Probabilities this close to 0 or 1 are rounded to absorb floating-point error.
TOLERANCE = 1e-12


def run_flight_phase(
    sizes: Sequence[int], probs: Sequence[float], max_undecided: int, rng: Random
) -> list[float]:
    """Move probabilities to 0 or 1, preserving both totals.

    Stops when at most ``max(max_undecided, 2)`` units are undecided. Any three undecided units have
    a direction in the null space of the two constraints. A random step along or against it decides
    one of them while preserving every unit's inclusion probability in expectation.
    """
    probs = list(probs)
    undecided = [unit for unit, prob in enumerate(probs) if 0 < prob < 1]
    while len(undecided) > max(max_undecided, 2):
        active_units = undecided[-3:]
        a, b, c = (sizes[unit] for unit in active_units)
        direction = (1, -1, 0) if a == b == c else (b - c, c - a, a - b)
        unit_slopes = [
            (unit, slope) for unit, slope in zip(active_units, direction) if slope
        ]
        forward = min(
            ((slope > 0) - probs[unit]) / slope for unit, slope in unit_slopes
        )
        backward = min(
            (probs[unit] - (slope < 0)) / slope for unit, slope in unit_slopes
        )
        step = forward if rng.random() * (forward + backward) < backward else -backward
        for unit, slope in unit_slopes:
            updated = probs[unit] + step * slope
            probs[unit] = (
                updated
                if TOLERANCE < updated < 1 - TOLERANCE
                else float(round(updated))
            )
        undecided[-3:] = [unit for unit in active_units if 0 < probs[unit] < 1]
    return probs


def run_landing_phase(sizes: Sequence[int], probs: Sequence[float]) -> list[float]:
    """Resolve the few remaining undecided units by exhaustive search.

    Among assignments with a count error below one, choose the closest to the expected total size.
    """
    inclusion = np.array(probs)
    undecided = np.flatnonzero((inclusion > 0) & (inclusion < 1))
    assignments = (
        np.arange(2 ** len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    )
    errors = assignments - inclusion[undecided]
    size_errors = np.abs(errors @ np.array(sizes)[undecided])
    size_errors[np.abs(errors.sum(axis=1)) >= 1] = np.inf
    inclusion[undecided] = assignments[size_errors.argmin()]
    return inclusion.tolist()
