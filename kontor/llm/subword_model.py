"""A small text classifier: averaged subword embeddings under a linear softmax, trained together in numpy.

A word is the average of the embeddings of its character runs (three to six bytes, word edges included), so a
misspelling that was never seen shares most of its embedding with the word it comes from.  A few bad words make a long
document bad, so a document counts by its highest word and not by the mean of all.  Training looks at distinct words and
at how many documents of either label hold them; words that only one or two documents of the second label hold say
little and are left out.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np

BUCKETS = 2**18
RUNS = (3, 4, 5, 6)
DIMENSIONS = 8
MIN_DOCUMENTS = 3
#: Words that only documents of the first label hold, at most so many of those seen once or twice.
RARE_WORDS = 50_000
SLICE_BYTES = 1_000_000

#: ASCII letters and digits and all other bytes stay; what remains of ASCII separates words.
_TABLE = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


class Model(NamedTuple):
    weight: np.ndarray  # of each bucket for the second class: embedding times softmax weights
    bias: float
    slope: float
    offset: float


def _plain(text: str | None) -> bytes:
    return (text or "").lower().encode("utf-8", "replace").translate(_TABLE)


def _run_buckets(data: np.ndarray):
    """For each run length, the bucket of the run that starts at each byte."""
    spread, power = data.astype(np.uint64) + np.uint64(1), 1
    rolled = spread
    for n in range(2, max(RUNS) + 1):
        power = power * 0x100000001B3 % 2**64
        rolled = rolled[:-1] + np.uint64(power) * spread[n - 1:]
        if n in RUNS:
            yield n, ((rolled * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46)).astype(np.int32)


def _words(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Joined bytes, first byte and end of each word, and the first word of each text."""
    data = np.frombuffer(b" " + b" ".join(parts) + b" " * max(RUNS), dtype=np.uint8)
    space = data == 32
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return data, starts, ends, np.searchsorted(starts, np.cumsum([1, *(len(p) + 1 for p in parts)]))


def _word_scores(weight: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mean weight of each word's runs; the runs of a word, edges included, start at consecutive bytes."""
    total, count = np.zeros(len(starts)), np.zeros(len(starts))
    for n, buckets in _run_buckets(data):
        sums = np.concatenate([[0.0], np.cumsum(weight[buckets], dtype=np.float64)])
        runs = np.maximum(ends - starts + 3 - n, 0)
        total += sums[starts - 1 + runs] - sums[starts - 1]
        count += runs
    return total / count


def _highest(weight: np.ndarray, texts: list[str | None]) -> np.ndarray:
    """The highest word of each text; a text without words counts as zero weight."""
    parts, out, a, size = [], np.zeros(len(texts)), 0, 0
    for b, text in enumerate(texts, 1):
        parts.append(_plain(text))
        size += len(parts[-1])
        if b == len(texts) or size > SLICE_BYTES:
            data, starts, ends, bounds = _words(parts)
            if len(starts):
                scores = _word_scores(weight, data, starts, ends)
                filled = np.flatnonzero(np.diff(bounds))
                out[a + filled] = np.maximum.reduceat(scores, bounds[:-1][filled])
            parts, a, size = [], b, 0
    return out


def score(model: Model, texts: list[str | None]) -> np.ndarray:
    """Probability of the second class for each whole text."""
    z = model.slope * (_highest(model.weight, texts) + model.bias) + model.offset
    return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def _fit(words: list[bytes], second: np.ndarray, first: np.ndarray, rng: np.random.Generator, epochs: int = 10,
         size: int = 4096, rate: float = 0.2) -> tuple[np.ndarray, float]:
    """Weights of the buckets, from words held by so many documents of the second and of the first label."""
    data, starts, ends, _ = _words(words)
    buckets, owner = [], []
    for n, found in _run_buckets(data):
        runs = np.maximum(ends - starts + 3 - n, 0)
        word = np.repeat(np.arange(len(starts)), runs)
        at = np.arange(len(word)) - np.repeat(np.cumsum(runs) - runs, runs) + (starts - 1)[word]
        buckets.append(found[at])
        owner.append(word)
    owner = np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    buckets = np.concatenate(buckets)[order]
    edges = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(starts)))])
    embedding = rng.uniform(-0.5, 0.5, (BUCKETS, DIMENSIONS)) / DIMENSIONS
    softmax, bias = rng.normal(0, 0.3, (DIMENSIONS, 2)), np.zeros(2)
    values = (embedding, softmax, bias)
    seen = [np.full_like(v, 1e-8) for v in values]
    target = np.stack([first, second], axis=1).astype(np.float64)
    target = np.sqrt(target.sum(axis=1, keepdims=True)) * target / target.sum(axis=1, keepdims=True)
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(len(starts)), len(starts) // size + 1):
            sizes = edges[part + 1] - edges[part]
            begin = np.cumsum(sizes) - sizes
            runs = buckets[np.arange(sizes.sum()) + np.repeat(edges[part] - begin, sizes)]
            mean = np.add.reduceat(embedding[runs], begin, axis=0) / sizes[:, None]
            logits = mean @ softmax + bias
            share = np.exp(logits - logits.max(axis=1, keepdims=True))
            share /= share.sum(axis=1, keepdims=True)
            wanted = target[part]
            error = (share * wanted.sum(axis=1, keepdims=True) - wanted) / len(part)
            each = np.repeat(error @ softmax.T / sizes[:, None], sizes, axis=0)
            slope = np.stack([np.bincount(runs, each[:, d], BUCKETS) for d in range(DIMENSIONS)], axis=1)
            for value, gradient, past in zip(values, (slope, mean.T @ error, error.sum(axis=0)), seen):
                past += gradient**2
                value -= rate * gradient / np.sqrt(past)
    return (embedding @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0])


def _calibrate(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the documents' scores, by damped Newton steps with a weak prior."""
    x, w = np.stack([scores, np.ones_like(scores)], axis=1), np.array([1.0, 0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        pull = 0.05 * (w - [1.0, 0.0])
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(2), x.T @ (p - labels) + pull)
        w -= step / max(1.0, float(np.abs(step).max()))
    return max(float(w[0]), 1e-3), float(w[1])


def train(texts: list[str | None], labels: np.ndarray, seed: int = 0) -> Model:
    """Fit the classifier; where there is nothing to learn, as without both labels, every text scores 0.

    A quarter of the texts is kept from the words' counts and serves to turn scores into probabilities.
    """
    labels, rng = np.asarray(labels, dtype=np.int64), np.random.default_rng(seed)
    aside = np.zeros(len(labels), dtype=bool)
    for label in (0, 1):
        aside[rng.permutation(np.flatnonzero(labels == label))[::4]] = True
    held: tuple[Counter, Counter] = (Counter(), Counter())
    for text, label in zip((t for t, a in zip(texts, aside) if not a), labels[~aside]):
        held[label].update(set(_plain(text).split()))
    common = [w for w in held[0].keys() | held[1].keys() if held[0][w] + held[1][w] >= MIN_DOCUMENTS]
    rare = [w for w, n in held[0].items() if n < MIN_DOCUMENTS and w not in held[1]]
    if not held[0] or not held[1] or not common:
        return Model(np.zeros(BUCKETS, np.float32), 0.0, 1.0, -500.0)
    rare.sort()
    words = sorted(common) + [rare[i] for i in rng.permutation(len(rare))[:RARE_WORDS]]
    # Both labels weigh alike, however many documents have them.
    balance = (labels[~aside] == 0).sum() / max(1, (labels[~aside] == 1).sum())
    weight, bias = _fit(words, np.array([held[1][w] * balance for w in words]), np.array([held[0][w] for w in words]), rng)
    slope, offset = _calibrate(_highest(weight, [t for t, a in zip(texts, aside) if a]) + bias, labels[aside])
    return Model(weight, bias, slope, offset)
