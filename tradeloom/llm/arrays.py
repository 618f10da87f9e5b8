"""NumPy helpers for 64-bit hashes and ragged arrays (many short sequences concatenated into one flat array).

A ragged array of n sequences has n + 1 `offsets`: sequence i spans `offsets[i]:offsets[i + 1]`.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def random_table(size: int) -> np.ndarray:
    """Return pseudorandom unsigned 64-bit values that are identical in every process."""
    return mix64(np.arange(1, size + 1, dtype=np.uint64) * GOLDEN_GAMMA)


def window_hashes(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the values at the relative `offsets` of each sliding window that fits within the array."""
    n_windows = max(len(hashes) - max(offsets), 0)
    multipliers = random_table(max(offsets) + 1) | 1
    total = np.zeros(n_windows, np.uint64)
    for offset in offsets:
        total += hashes[offset : offset + n_windows] * multipliers[offset]
    return mix64(total)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + length - 1` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def pad_sequences(
    values: np.ndarray, lengths: np.ndarray, pad_width: int, pad_value: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Pad by `pad_width` before, between and after the sequences. Return the padded array and new start offsets."""
    offsets = lengths_to_offsets(lengths + pad_width) + pad_width
    padded = np.full(offsets[-1], pad_value, values.dtype)
    padded[concat_ranges(offsets[:-1], lengths)] = values
    return padded, offsets[:-1]


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first entry is always true."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


class HashGroups(NamedTuple):
    """Hashes grouped by value: `keys` holds the sorted distinct hashes, and `order` their positions, grouped by key."""

    keys: np.ndarray
    order: np.ndarray
    starts: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.starts, append=len(self.order))

    def firsts_by(self, sequence_ids: np.ndarray) -> np.ndarray:
        """Return a mask, aligned with `order`, of each key's first occurrence in each sequence. See `segment_ids`."""
        is_first = changes(sequence_ids[self.order])
        is_first[self.starts] = True
        return is_first

    def unsort(self, values: np.ndarray) -> np.ndarray:
        """Scatter values aligned with `order` back to their original positions."""
        unsorted = np.empty_like(values)
        unsorted[self.order] = values
        return unsorted

    def share_out(self, values_per_key: np.ndarray) -> np.ndarray:
        """Map each key's value to every original position with that key."""
        return self.unsort(np.repeat(values_per_key, self.sizes))


def group_hashes(hashes: np.ndarray) -> HashGroups:
    """Group unsigned hashes by value. Positions within each group stay in ascending order."""
    # A direct sort is several times faster than argsort, so pack the positions into the low bits.
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_hashes = hashes.take(order)
    # Hashes can be out of order only if they differ solely in those low bits.
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order[np.argsort(sorted_hashes, kind="stable")]
        sorted_hashes = hashes[order]
    starts = np.flatnonzero(changes(sorted_hashes))
    return HashGroups(sorted_hashes.take(starts), order, starts)
