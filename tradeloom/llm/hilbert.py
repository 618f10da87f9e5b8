"""Hilbert curve indexing using Skilling's algorithm ("Programming the Hilbert curve", 2004)."""

import numpy as np


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of `coords`: integers of `bits` bits each, at most 63 bits per row."""
    axes = np.array(coords.T, np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(coords), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | ((axis >> level) & 1)
    # Decode the interleaved bits, which are the Gray code of the index.
    for shift in (1, 2, 4, 8, 16, 32):
        keys ^= keys >> shift
    return keys
