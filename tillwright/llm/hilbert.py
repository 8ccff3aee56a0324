"""Hilbert curve indexing, following Skilling, "Programming the Hilbert curve" (2004)."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates in ``[0, 2 ** bits)``.

    Cells with consecutive keys are always adjacent. A key uses ``bits`` bits per dimension, up to 63 in total.
    """
    if bits * cells.shape[1] > 63:
        raise ValueError("The keys would not fit a long.")
    axes = cells.T.astype(np.int64)
    # From the most significant bit down, rotate and reflect the lower bits into their sub-cube's frame.
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
    # The interleaved bits now form the Gray code of the key.
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ (axis >> level)) & 1
    return keys
