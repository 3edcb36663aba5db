"""The E8 lattice: nearest points and neighbouring cells, for many vectors at once.

E8 is the densest packing in eight dimensions: all integer vectors with an even sum, and the same shifted by one half
in every coordinate.  Its cells are rounder than those of a cubic grid, so two near vectors fall into one cell more
often at the same cell size.
"""

from __future__ import annotations

from itertools import combinations, product

import numpy as np


def _shortest_vectors() -> np.ndarray:
    """The 240 steps from a lattice point to its nearest neighbours."""
    steps = []
    for i, j in combinations(range(8), 2):
        for a, b in product((-1.0, 1.0), repeat=2):
            step = np.zeros(8)
            step[i], step[j] = a, b
            steps.append(step)
    halves = [np.array(v) for v in product((-0.5, 0.5), repeat=8) if sum(v) % 2 == 0]
    return np.array(steps + halves)


STEPS = _shortest_vectors()


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest integer vector with an even sum."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    off = x[odd] - near[odd]
    worst = np.abs(off).argmax(axis=1)
    near[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1.0, -1.0)
    return near


def nearest(x: np.ndarray) -> np.ndarray:
    """The lattice point nearest to each row of eight numbers."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    closer = ((x - half) ** 2).sum(axis=1) < ((x - whole) ** 2).sum(axis=1)
    return np.where(closer[:, None], half, whole)


def neighbours(x: np.ndarray, points: np.ndarray, n: int) -> np.ndarray:
    """For each row, the ``n`` neighbouring lattice points to which it is nearest; shape (rows, n, 8)."""
    gain = (x - points) @ STEPS.T
    best = np.argpartition(-gain, n - 1, axis=1)[:, :n]
    return points[:, None, :] + STEPS[best]
