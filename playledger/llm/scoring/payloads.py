"""Two codecs that serialise integer rows as binary payloads, trading off size against speed."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from playledger.llm.common.arrays import from_binary, to_binary
from playledger.llm.scoring import varints

Payloads = pa.Array | pa.ChunkedArray


@dataclass(frozen=True)
class Varints:
    """Variable-length codec for rows of ``width`` integers of any magnitude."""

    width: int

    def payloads(self, rows: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
        """Encode the rows between each pair of consecutive offsets as one payload."""
        data, byte_offsets = varints.encode(rows.ravel())
        return to_binary(data, byte_offsets[row_offsets * self.width])

    def rows(self, payloads: Payloads) -> np.ndarray:
        """Decode all payloads into a single array of rows, preserving order."""
        return varints.decode(from_binary(payloads)[0]).reshape(-1, self.width)

    def row_edges(self, payloads: Payloads) -> np.ndarray:
        """Return the row offsets that delimit the payloads."""
        data, byte_offsets = from_binary(payloads)
        return np.searchsorted(np.flatnonzero(data < 0x80), byte_offsets) // self.width


class BitFields:
    """Bit-packing codec for rows of non-negative integers that usually fit the given bit widths.

    Fields are packed into 64-bit cells with the sign bit clear. On overflow, the field is set to
    all ones and the value's bitwise complement is stored in its own cell after the payload's rows.
    """

    def __init__(self, bit_widths: list[int]):
        self._limits = np.array([(1 << width) - 1 for width in bit_widths])
        self._places, cell, shift = [], 0, 0
        for width in bit_widths:
            if shift + width > 63:
                cell, shift = cell + 1, 0
            self._places.append((cell, shift))
            shift += width
        self._row_cells = cell + 1

    def payloads(self, rows: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
        """Encode the rows between each pair of consecutive offsets as one payload."""
        cells = np.zeros((len(rows), self._row_cells), "<i8")
        for column, limit, (cell, shift) in zip(
            rows.T, self._limits, self._places, strict=True
        ):
            cells[:, cell] |= np.minimum(column, limit) << shift
        overflow = self._too_large(rows)
        overflow_offsets = np.searchsorted(overflow[0], row_offsets)
        cell_offsets = row_offsets * self._row_cells
        ends = np.repeat(cell_offsets[1:], np.diff(overflow_offsets))
        return to_binary(
            np.insert(cells.ravel(), ends, ~rows[overflow]),
            cell_offsets + overflow_offsets,
        )

    def rows(self, payloads: Payloads) -> np.ndarray:
        """Decode all payloads into a single array of rows, preserving order."""
        data = from_binary(payloads)[0].view("<i8")
        is_overflow = data < 0
        cells = data[~is_overflow].reshape(-1, self._row_cells)
        rows = np.empty((len(cells), len(self._limits)), np.int64, order="F")
        for column, limit, (cell, shift) in zip(rows.T, self._limits, self._places):
            np.right_shift(cells[:, cell], shift, out=column)
            column &= limit
        if is_overflow.any():
            rows[self._too_large(rows)] = ~data[is_overflow]
        return rows

    def row_edges(self, payloads: Payloads) -> np.ndarray:
        """Return the row offsets that delimit the payloads."""
        data, byte_offsets = from_binary(payloads)
        overflow = np.flatnonzero(data.view("<i8") < 0)
        cell_offsets = byte_offsets // 8
        return (
            cell_offsets - np.searchsorted(overflow, cell_offsets)
        ) // self._row_cells

    def _too_large(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of overflowing values, in row-major order."""
        return np.divmod(np.flatnonzero(rows >= self._limits), len(self._limits))


Codec = Varints | BitFields
