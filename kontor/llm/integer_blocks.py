"""Patched frame-of-reference coding of token ids in numpy.

Ids are cut into blocks of 256.  From each block its minimum is subtracted, and the differences are packed at the
smallest bit width that holds 95% of them.  The rest are exceptions: their high bits are listed after the blocks.
The start of each block in the payload is indexed, so any block can be read alone.

Payload layout, little-endian: per block ``32 * width`` bytes of packed differences, then its exceptions' places
(one byte each), then their high bits (four bytes each).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BLOCK = 256
LANES = BLOCK // 64
PERCENTILE = 0.95


class Packed(NamedTuple):
    n: int
    minimum: np.ndarray     # u4, per block
    width: np.ndarray       # u1, per block
    exceptions: np.ndarray  # u1, per block; at most 5% of a block
    starts: np.ndarray      # i8, first byte of each block
    payload: bytes


def _pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 256 numbers below ``2**width`` as rows of ``32 * width`` bytes."""
    lanes = values.reshape(-1, 64).T.astype(np.uint64)
    out = np.zeros((width, lanes.shape[1]), dtype=np.uint64)
    for i in range(64):
        word, shift = divmod(i * width, 64)
        out[word] |= lanes[i] << np.uint64(shift)
        if shift + width > 64:
            out[word + 1] |= lanes[i] >> np.uint64(64 - shift)
    return np.ascontiguousarray(out.T).astype("<u8").view(np.uint8).reshape(len(values), 32 * width)


def _unpack_bits(rows: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(rows).view("<u8").reshape(-1, width).T
    out = np.empty((64, words.shape[1]), dtype=np.uint64)
    mask = np.uint64(2**width - 1)
    for i in range(64):
        word, shift = divmod(i * width, 64)
        value = words[word] >> np.uint64(shift)
        if shift + width > 64:
            value = value | (words[word + 1] << np.uint64(64 - shift))
        out[i] = value & mask
    return out.T.reshape(len(rows), BLOCK)


def pack(ids: np.ndarray) -> Packed:
    """Code unsigned 32-bit integers; the last block is filled up with its last value."""
    n = len(ids)
    if not n:
        none = np.empty(0, np.uint8)
        return Packed(0, np.empty(0, np.uint32), none, none, np.empty(0, np.int64), b"")
    blocks = np.pad(ids, (0, -n % BLOCK), mode="edge").reshape(-1, BLOCK)
    minimum = blocks.min(axis=1)
    rest = blocks - minimum[:, None]
    needed = np.partition(rest, int(PERCENTILE * BLOCK) - 1, axis=1)[:, int(PERCENTILE * BLOCK) - 1]
    width = np.frexp(needed.astype(np.float64))[1].astype(np.uint8)  # bits of the number
    over = (rest.astype(np.uint64) >> width[:, None].astype(np.uint64)).astype("<u4")
    exceptions = np.count_nonzero(over, axis=1)
    sizes = 32 * width.astype(np.int64) + 5 * exceptions
    starts = np.cumsum(sizes) - sizes
    payload = np.zeros(int(sizes.sum()), dtype=np.uint8)
    for w in np.unique(width[width > 0]).tolist():
        of = np.flatnonzero(width == w)
        payload[starts[of][:, None] + np.arange(32 * w)] = _pack_bits(rest[of] & np.uint32(2**w - 1), w)
    block, place = np.nonzero(over)
    order = np.arange(len(block)) - np.repeat(np.cumsum(exceptions) - exceptions, exceptions)
    tail = starts[block] + 32 * width[block].astype(np.int64)
    payload[tail + order] = place
    high = tail + exceptions[block] + 4 * order
    payload[high[:, None] + np.arange(4)] = over[block, place].view(np.uint8).reshape(-1, 4)
    return Packed(n, minimum, width, exceptions.astype(np.uint8), starts, payload.tobytes())


def unpack(packed: Packed) -> np.ndarray:
    """The integers that ``pack`` was given."""
    data = np.frombuffer(packed.payload, np.uint8)
    width, exceptions = packed.width.astype(np.int64), packed.exceptions.astype(np.int64)
    rest = np.zeros((len(width), BLOCK), dtype=np.uint64)
    for w in np.unique(width[width > 0]).tolist():
        of = np.flatnonzero(width == w)
        rest[of] = _unpack_bits(data[packed.starts[of][:, None] + np.arange(32 * w)], w)
    block = np.repeat(np.arange(len(width)), exceptions)
    order = np.arange(len(block)) - np.repeat(np.cumsum(exceptions) - exceptions, exceptions)
    tail = packed.starts[block] + 32 * width[block]
    high = tail + exceptions[block] + 4 * order
    over = np.ascontiguousarray(data[high[:, None] + np.arange(4)]).view("<u4").reshape(-1).astype(np.uint64)
    rest[block, data[tail + order]] |= over << width[block].astype(np.uint64)
    return (rest + packed.minimum[:, None].astype(np.uint64)).astype("<u4").reshape(-1)[: packed.n]
