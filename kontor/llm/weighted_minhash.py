"""ProbMinHash signatures of weighted sets.

Every element lets points arrive as a Poisson process whose rate is its weight; each point falls on a random component
of the signature, and a component keeps the element whose point came first.  Two sets agree in a component with a
probability equal to their probability Jaccard similarity, which is the plain Jaccard similarity for equal weights.
Once every component has a point, elements whose next point comes later than all of them are done (early termination).
Points depend on the element and their number alone, so equal elements behave alike in all documents.
"""

from __future__ import annotations

import numpy as np

from kontor.llm.words import mix


def signature(elements: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """The winning elements (64-bit hashes) of ``size`` components; ``elements`` are distinct and not empty."""
    first = np.full(size, np.inf)
    winner = np.zeros(size, dtype=np.uint64)
    clock = np.zeros(len(elements))
    done = 0
    while len(elements):
        # As many points at once as fill a signature on average, or one for each element.
        n = max(1, int(size * (np.log(size) + 1)) // len(elements) if not done else 2)
        number = np.arange(done + 1, done + n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        bits = mix(elements[:, None] ^ number)
        gaps = -np.log(((bits >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53) / weights[:, None]
        times = clock[:, None] + np.cumsum(gaps, axis=1)
        component = (mix(bits) % np.uint64(size)).astype(np.int64).ravel()
        flat = times.ravel()
        better = np.flatnonzero(flat < first[component])
        better = better[np.argsort(-flat[better], kind="stable")]  # of repeated places, the last assignment holds
        first[component[better]] = flat[better]
        winner[component[better]] = elements[better // n]
        clock = times[:, -1]
        going = clock < first.max()
        elements, weights, clock = elements[going], weights[going], clock[going]
        done += n
    return winner
