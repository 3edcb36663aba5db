"""Words of many texts at once, as numpy arrays over the UTF-8 bytes that Arrow delivers.

A word is a longest run of bytes other than space, tab, line feed, vertical tab, form feed and carriage return, or other
than the bytes that a caller names.  Word and window hashes are polynomial (Rabin-Karp) hashes modulo 2**64, so the hash of a run is the difference of
two prefix sums, and no Python object is made per word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Each byte, with A to Z as a to z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Texts are taken in slices of about so many bytes, which bounds the size of the arrays over them.
SLICE_BYTES = 2_000_000

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
#: From this many bytes on, words can be built that share their polynomial hash for every base modulo 2**64 (the shortest
#: known take 1,024), so they get a digest instead.
_LONG_WORD = 512


class Words(NamedTuple):
    """Words of the texts ``first_row`` to ``first_row + len(bounds) - 1`` of a batch."""

    first_row: int
    data: np.ndarray    # the texts' bytes
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray    # the byte after each word
    bounds: np.ndarray  # words bounds[i]:bounds[i + 1] belong to text i


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finalizer of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and the offset of each text in them; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def words_of(texts: pa.Array, gaps: np.ndarray = IS_SPACE, slice_bytes: int = SLICE_BYTES) -> Iterator[Words]:
    """Find the words of every text, slice by slice; a text is never divided.

    ``gaps`` holds for each byte value whether it stands between words.
    """
    data, offsets = text_bytes(texts)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1)
        part, edges = data[offsets[row]: offsets[last]], offsets[row: last + 1] - offsets[row]
        inside = np.zeros(len(part) + 1, dtype=bool)
        inside[:-1] = ~gaps[part]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[edges] = inside[edges]
        starts = np.flatnonzero(begins)
        stops = np.zeros(len(part) + 1, dtype=bool)
        stops[1:] = inside[:-1]
        stops &= ~inside | begins
        yield Words(row, part, starts, np.flatnonzero(stops), np.searchsorted(starts, edges))
        row = last


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(words: Words, seed: int = 0) -> np.ndarray:
    """A 64-bit hash for each word; another seed gives independent hashes."""
    base = (_BYTE_BASE + 2 * seed * 0x2545F4914F6CDD1D) % 2**64
    n = len(words.data)
    terms = words.data.astype(np.uint64)
    terms += np.uint64(1)
    terms *= _powers(base, n)[:n]
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(terms, out=sums[1:])
    del terms
    back = _powers(pow(base, -1, 2**64), n)
    hashes = mix((sums[words.ends] - sums[words.starts]) * back[words.starts])
    for i in np.flatnonzero(words.ends - words.starts >= _LONG_WORD):
        digest = hashlib.blake2b(words.data[words.starts[i]: words.ends[i]], digest_size=8, salt=seed.to_bytes(8, "little"))
        hashes[i] = int.from_bytes(digest.digest(), "little")
    return hashes


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes, by doubling the run's length."""
    out, length, power = None, 0, np.uint64(1)
    run, run_length, run_power = hashes, 1, np.uint64(_WORD_BASE)
    left = size
    with np.errstate(over="ignore"):
        while left:
            if left & 1:
                n = len(hashes) - (length + run_length) + 1
                if n <= 0:
                    return np.empty(0, np.uint64)
                out = run[:n].copy() if out is None else out[:n] + power * run[length: length + n]
                length, power = length + run_length, power * run_power
            left >>= 1
            if left:
                if len(run) <= run_length:
                    return np.empty(0, np.uint64)
                run = run[:-run_length] + run_power * run[run_length:]
                run_length, run_power = 2 * run_length, run_power * run_power
    return mix(out)
