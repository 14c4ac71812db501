"""Utilities for ragged arrays stored as flat NumPy arrays, and conversion to and from Arrow."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Any odd multiplier with well-mixed bits spreads 64-bit keys over their top bits.
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values in a non-negative array."""
    return np.flatnonzero(np.diff(values, prepend=-1, append=-2))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + lengths[i])``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    totals = np.zeros(len(lengths), np.result_type(values, np.int64))
    non_empty = lengths > 0
    totals[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def pad_lists(
    values: np.ndarray,
    lengths: np.ndarray,
    prefix: Sequence[int],
    suffix: Sequence[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each list with a prefix and a suffix; return the padded values and new start offsets."""
    offsets = lengths_to_offsets(lengths + len(prefix) + len(suffix))
    result = np.empty(offsets[-1], values.dtype)
    is_value = np.ones(offsets[-1], bool)
    for starts, padding in (
        (offsets[:-1], prefix),
        (offsets[1:] - len(suffix), suffix),
    ):
        indices = starts[:, None] + np.arange(len(padding))
        result[indices], is_value[indices] = padding, False
    result[is_value] = values
    return result, offsets[:-1]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode 64-bit values as integer codes in order of appearance, by hashing rather than sorting.

    Returns each value's code and the index of each code's first occurrence.
    """
    first_indices = np.empty(len(values), np.int32)
    pending = np.arange(len(values))
    keys = values
    while len(pending):
        # Each slot stores the lowest index that hashes to it. Colliding values are rehashed.
        keys, bits = keys * _HASH_MULTIPLIER, (2 * len(keys)).bit_length()
        slots = keys >> 64 - bits & (1 << bits) - 1
        hash_table = np.full(1 << bits, len(values), np.int32)
        np.minimum.at(hash_table, slots, pending.astype(np.int32))
        first_indices[pending] = candidates = hash_table[slots]
        collisions = np.flatnonzero(values[candidates] != values[pending])
        pending = pending[collisions]
        keys = keys[collisions]
    is_first = first_indices == np.arange(len(values))
    return (np.cumsum(is_first) - 1)[first_indices], np.flatnonzero(is_first)


def argsort_rows(columns: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows lexicographically by the given columns.

    Values must be non-negative. They are packed into 63-bit keys with the row index, because
    sorting those keys is several times faster than an indirect sort.
    """
    order = indices = np.arange(columns.shape[1])
    index_bits = len(indices).bit_length()
    value_bits = int(columns.max(initial=1)).bit_length()
    columns_per_key = (63 - index_bits) // value_bits
    for end in range(len(columns), 0, -columns_per_key):
        key_columns = columns[max(end - columns_per_key, 0) : end]
        keys = reduce(lambda acc, column: acc << value_bits | column, key_columns)[
            order
        ]
        keys <<= index_bits
        keys |= indices
        keys.sort()
        keys &= (1 << index_bits) - 1
        order = order[keys]
    return order


def take_rows(rows: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Select rows by index, preserving column-major layout if the input has it."""
    return (
        rows.T.take(indices, 1).T if rows.flags.f_contiguous else rows.take(indices, 0)
    )


def read_64bit_at(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Read little-endian 64-bit integers at the given byte offsets."""
    return np.ndarray(max(data.nbytes - 7, 0), "<i8", data, strides=1)[offsets]


def first_occurrence_indices(codes: np.ndarray) -> np.ndarray:
    """Return the index of each code's first occurrence. Codes must first appear in ascending order."""
    return np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1) > 0)


def lookup_indices(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the distinct ``keys``, or -1 if it is missing."""
    return pc.index_in(pa.array(values), pa.array(keys)).fill_null(-1).to_numpy()


def downcast(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that holds them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap each ``data[offsets[i]:offsets[i + 1]]`` as an Arrow binary value, without copying."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of non-null string or binary values."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[values.offset :][
        : len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), values)
