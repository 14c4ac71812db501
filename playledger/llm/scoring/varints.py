"""LEB128 varints: seven bits per byte, least significant first, plus a continuation bit."""

import numpy as np


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode 64-bit integers as unsigned varints; return the bytes and their boundary offsets."""
    values = values.view(np.uint64)
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    offsets = np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        data[positions] = values.astype(np.uint8) | 0x80
        pending = np.flatnonzero(values > 0x7F)
        values = values[pending] >> 7
        positions = positions[pending] + 1
    data[offsets[1:] - 1] &= 0x7F
    return data, offsets


def decode(data: np.ndarray) -> np.ndarray:
    """Decode a buffer of concatenated varints."""
    positions = np.flatnonzero(data < 0x80)
    values = data[positions].astype(np.int64)
    pending = np.flatnonzero(data[positions - 1] > 0x7F)
    positions = positions[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[positions] & 0x7F
        remaining = np.flatnonzero(data[positions - 1] > 0x7F)
        pending = pending[remaining]
        positions = positions[remaining] - 1
    return values
