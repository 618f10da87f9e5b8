"""Find similar pairs within one tile of the Jaccard join: a bounded number of token sets that share prefix tokens.

Uses the PPJoin+ filters (Xiao, Wang, Lin and Yu, WWW 2008), vectorised over arrays of pairs.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tradeloom.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges

# Number of parts per suffix in the suffix filter, and number of 64-bit words per verification batch.
_SUFFIX_PARTS = 4
_WORDS_PER_BATCH = 2**20

Pairs = tuple[np.ndarray, np.ndarray]


def min_overlap(sizes: np.ndarray, ratio: Fraction) -> np.ndarray:
    """Return `ceil(sizes * ratio)` using exact integer arithmetic."""
    return -(-sizes * ratio.numerator // ratio.denominator)


def _build_bitsets(
    num_sets: int, set_ids: np.ndarray, token_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one bitset per set over the tokens that occur in multiple sets, and the ids of those tokens."""
    is_shared = np.bincount(token_ids) > 1
    mask = is_shared[token_ids]
    bit_idx = (np.cumsum(is_shared) - 1)[token_ids[mask]]
    num_words = np.count_nonzero(is_shared) // 64 + 1
    bitsets = np.zeros(num_sets * num_words, np.uint64)
    np.add.at(
        bitsets,
        set_ids[mask] * num_words + bit_idx // 64,
        np.uint64(1) << (bit_idx % 64).view(np.uint64),
    )
    return bitsets.reshape(num_sets, num_words), np.flatnonzero(is_shared)


class Tile:
    """The token sets in a block's `low` and `high` stripes. If both are the same stripe, it is self-joined.

    Each row holds the set's `size`, its `shared` tokens in ascending order, its `stripe`, and the prefix `tokens`
    that belong to this block. Tokens unique to one set are not stored, but count towards `size`.
    """

    def __init__(self, rows: pa.Table, threshold: Fraction) -> None:
        self.threshold = threshold
        self.sizes = rows["size"].to_numpy()
        self.sides = [
            np.flatnonzero(rows["stripe"].to_numpy() == rows[side].to_numpy())
            for side in ("low", "high")
        ]
        self.lengths = pc.list_value_length(rows["shared"]).to_numpy()
        self.bounds, self.member = lengths_to_offsets(self.lengths), segment_ids(
            self.lengths
        )
        vocabulary, self.token = np.unique(
            pc.list_flatten(rows["shared"]).to_numpy(), return_inverse=True
        )
        self.in_block = np.zeros(len(vocabulary), bool)
        self.in_block[
            np.searchsorted(vocabulary, pc.list_flatten(rows["tokens"]).to_numpy())
        ] = True
        self.entries = self.member * len(vocabulary) + self.token

    def _place(self, set_ids: np.ndarray, token_ids: np.ndarray) -> np.ndarray:
        """Return the index or insertion point of each (set, token) pair in `entries`."""
        return np.searchsorted(self.entries, set_ids * len(self.in_block) + token_ids)

    def _prefix_matches(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield pairs whose rarest shared prefix token is in this block, with that token. No other tile yields them."""
        prefixes = concat_ranges(
            self.bounds[:-1], self.lengths - min_overlap(self.sizes, self.threshold) + 1
        )
        bitsets, shared_tokens = _build_bitsets(
            len(self.sizes), self.member[prefixes], self.token[prefixes]
        )
        left, right = self.sides
        seen = (
            np.tri(len(left), dtype=bool)
            if np.array_equal(left, right)
            else np.zeros((len(left), len(right)), bool)
        )
        for word_idx, word in enumerate(bitsets.T):
            rows = np.flatnonzero(word[left])
            columns = np.flatnonzero(word[right])
            common = word[left[rows], None] & word[right[columns]]
            row, column = np.nonzero((common != 0) & ~seen[rows[:, None], columns])
            if len(row):
                common = common[row, column]
                row = rows[row]
                column = columns[column]
                seen[row, column] = True
                token_ids = shared_tokens[
                    64 * word_idx
                    + np.bitwise_count(~common & (common - 1)).astype(np.int64)
                ]
                in_block = self.in_block[token_ids]
                yield left[row[in_block]], right[column[in_block]], token_ids[in_block]

    def _suffix_bound(
        self, a: np.ndarray, b: np.ndarray, start_a: np.ndarray, start_b: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on suffix overlap: split both at pivot tokens from `b` and sum the shorter lengths."""
        end_a = self.bounds[a + 1]
        end_b = self.bounds[b + 1]
        pivots_b = [
            start_b + (end_b - start_b) * part // _SUFFIX_PARTS
            for part in range(1, _SUFFIX_PARTS)
        ]
        pivots_a = [self._place(a, self.token[pivot]) for pivot in pivots_b]
        parts_a = np.diff([start_a, *pivots_a, end_a], axis=0)
        parts_b = np.diff([start_b, *pivots_b, end_b], axis=0)
        return np.minimum(parts_a, parts_b).sum(axis=0)

    def _needed(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return min_overlap(
            self.sizes[a] + self.sizes[b], self.threshold / (1 + self.threshold)
        )

    def _candidates(self) -> Iterator[Pairs]:
        """Yield the prefix matches that pass the length, positional and suffix filters."""
        for a, b, token_ids in self._prefix_matches():
            required_overlap = self._needed(a, b)
            mask = np.minimum(self.sizes[a], self.sizes[b]) >= required_overlap
            a = a[mask]
            b = b[mask]
            token_ids = token_ids[mask]
            required_overlap = required_overlap[mask]
            start_a = self._place(a, token_ids)
            start_b = self._place(b, token_ids)
            mask = (
                np.minimum(self.bounds[a + 1] - start_a, self.bounds[b + 1] - start_b)
                >= required_overlap
            )
            a, b = a[mask], b[mask]
            mask = (
                self._suffix_bound(a, b, start_a[mask], start_b[mask])
                >= required_overlap[mask]
            )
            yield a[mask], b[mask]

    def links(self) -> Pairs:
        """Return the row indices of the pairs whose Jaccard similarity meets the threshold."""
        bitsets, _ = _build_bitsets(len(self.sizes), self.member, self.token)
        batch_size = _WORDS_PER_BATCH // bitsets.shape[1] + 1
        matches = [np.empty((2, 0), np.int64)]
        for candidates_a, candidates_b in self._candidates():
            for start in range(0, len(candidates_a), batch_size):
                a = candidates_a[start : start + batch_size]
                b = candidates_b[start : start + batch_size]
                is_match = np.bitwise_count(bitsets[a] & bitsets[b]).sum(
                    axis=1, dtype=np.int64
                ) >= self._needed(a, b)
                matches.append(np.stack([a[is_match], b[is_match]]))
        return tuple(np.concatenate(matches, axis=1))


def label_components(num_rows: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each row with the lowest row index in its connected component, given edges between `a` and `b`."""
    root = np.arange(num_rows)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
        unmerged = root[a] != root[b]
        a, b = root[a[unmerged]], root[b[unmerged]]
    return root
