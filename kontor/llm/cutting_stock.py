"""How to fill sequences of a fixed size with pieces of given lengths: cutting stock by column generation.

The linear program chooses how often to use each pattern (a multiset of lengths that fits a sequence) so that all
pieces are placed in as few sequences as possible.  It starts with patterns of one length and prices new ones by a
knapsack over the lengths' dual values, until no pattern can shorten the result by more than a small share.  Its size
depends on the number of distinct lengths, at most the sequence size, and never on the number of pieces.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

GAP = 0.002


class Slots(NamedTuple):
    """Where pieces go: of ``length``, the ranks from ``rank`` on go to the sequences from ``sequence`` on."""

    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    place: np.ndarray  # among the pieces of a sequence


def _best_pattern(lengths: np.ndarray, values: np.ndarray, size: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of lengths of at most ``size`` together: an unbounded knapsack."""
    best = np.zeros(size + 1)
    choice = np.full(size + 1, -1)
    for room in range(int(lengths[0]), size + 1):
        n = np.searchsorted(lengths, room, side="right")
        worth = values[:n] + best[room - lengths[:n]]
        i = int(worth.argmax())
        if worth[i] > best[room - 1]:
            best[room], choice[room] = worth[i], i
        else:
            best[room] = best[room - 1]
    pattern, room = np.zeros(len(lengths)), size
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= int(lengths[choice[room]])
    return best[size], pattern


def solve(lengths: np.ndarray, counts: np.ndarray, size: int, gap: float = GAP) -> tuple[np.ndarray, np.ndarray]:
    """Patterns, one in each column, and how often the linear program uses each."""
    basis = np.diag((size // lengths).astype(float))
    inverse = np.diag(1 / np.diag(basis))
    used = inverse @ counts
    for _ in range(20 * len(lengths) + 100):
        value, pattern = _best_pattern(lengths, np.maximum(inverse.sum(axis=0), 0), size)
        if value <= 1 + gap:  # the optimum is at least the present total divided by this value
            break
        direction = inverse @ pattern
        up = direction > 1e-9
        ratio = np.where(up, used / np.where(up, direction, 1), np.inf)
        out = int(ratio.argmin())
        basis[:, out] = pattern
        row = inverse[out] / direction[out]
        inverse -= np.outer(direction, row)
        inverse[out] = row
        used = np.maximum(used - ratio[out] * direction, 0)
        used[out] = ratio[out]
    return basis, used


def _fill_rest(left: np.ndarray, size: int) -> list[list[int]]:
    """Sequences for the pieces that rounding left over: the longest piece, then what fills the room best."""
    sequences = []
    lengths = np.arange(size + 1)
    while left.any():
        room, items = size, []
        while room and left[: room + 1].any():
            a = lengths[1: room + 1]
            pair = (left[a] > 0) & (left[room - a] > (a == room - a))
            if items and left[room]:
                take = [room]
            elif items and pair.any():
                take = [int(a[pair].max()), room - int(a[pair].max())]
            else:
                take = [int(np.flatnonzero(left[: room + 1])[-1])]
            for length in take:
                left[length] -= 1
            items += take
            room -= sum(take)
        sequences.append(items)
    return sequences


def plan(counts: dict[int, int], size: int) -> Slots:
    """A slot for every piece, given how many pieces there are of each length from 1 to ``size``."""
    left = np.zeros(size + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    runs: list[tuple[int, list[int]]] = [(int(left[size]), [size])]
    left[size] = 0
    lengths = np.flatnonzero(left)
    if len(lengths):
        patterns, used = solve(lengths, left[lengths].astype(float), size)
        for i in np.argsort(-used, kind="stable"):
            pattern = patterns[:, i].astype(np.int64)
            inside = pattern > 0
            times = int(min(used[i], (left[lengths[inside]] // pattern[inside]).min()))
            if times:
                left[lengths] -= times * pattern
                runs.append((times, np.repeat(lengths, pattern).tolist()))
        runs += [(1, items) for items in _fill_rest(left, size)]
    placed, rows, sequence = np.zeros(size + 1, dtype=np.int64), [], 0
    for times, items in runs:
        for place, length in enumerate(items if times else []):
            rows.append((length, placed[length], sequence, place))
            placed[length] += times
        sequence += times
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)
    return Slots(*table.T)


def locate(slots: Slots, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and place in it of the pieces with the given lengths and zero-based ranks among their length."""
    first = np.searchsorted(slots.length, length, side="left")
    last = np.searchsorted(slots.length, length, side="right")
    while (first + 1 < last).any():  # halve each piece's run of slots until one is left
        middle = (first + last) // 2
        right = (first + 1 < last) & (slots.rank[np.minimum(middle, len(slots.rank) - 1)] <= rank)
        first, last = np.where(right, middle, first), np.where(right | (first + 1 >= last), last, middle)
    return slots.sequence[first] + rank - slots.rank[first], slots.place[first]
