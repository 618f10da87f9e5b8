"""Deduplicate passages using content-defined chunking.

A rolling gear hash is computed over the bytes of a text, and a chunk starts at each word whose hash is the minimum
of some eight-word window. Boundaries therefore depend only on nearby bytes: an insertion moves only the closest
ones, and a passage is chunked the same way wherever it occurs. Unlike a fixed threshold, this also bounds the
chunk length.

Short chunks recur by chance, so the digests of consecutive chunks are chained until they span a whole passage.
Chunks are deduplicated across the corpus by these 64-bit digests.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tradeloom.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    changes,
    group_hashes,
    mix64,
    segment_ids,
    random_table,
    concat_ranges,
    pad_sequences,
)
from tradeloom.llm.corpus import select_texts
from tradeloom.llm.shards import SHARD_BYTES, Shards
from tradeloom.llm.tasks import Columns, list_column
from tradeloom.llm.words import WHITE_SPACE, hash_spans, join_texts

GEAR_BYTES = 8
LONGEST_CHUNK = 8

# Maximum number of words at a passage's edges whose chunking depends on the surrounding text.
EDGE_WORDS = GEAR_BYTES // 2 + 2 * LONGEST_CHUNK - 1

# The output includes the texts, so use half the default shard size.
_SHARD_BYTES = SHARD_BYTES // 2

_GEAR_TABLE = (random_table(256) >> 32).astype(np.uint32)
_WHITESPACE_TO_SPACE = bytes.maketrans(WHITE_SPACE, b" " * len(WHITE_SPACE))
_OUTPUT_SCHEMA = (
    "doc_id bigint, n_chunks bigint, removed_chunks bigint, removed_bytes bigint, repeated_bytes bigint, "
    "removed_spans array<struct<start: bigint, end: bigint>>, text string"
)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the 32-bit rolling `hash = (hash << 4) + GEAR[byte]` at each byte, doubling the window on each pass."""
    hashes = _GEAR_TABLE[data]
    for lag in (1, 2, 4):
        hashes[lag:] += hashes[:-lag] << (lag * 32 // GEAR_BYTES)
    return hashes


def _is_window_minimum(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return whether each hash is the minimum of some window of `LONGEST_CHUNK` hashes within its text."""
    padded, starts = pad_sequences(hashes | 1, counts, LONGEST_CHUNK - 1)
    for reducer in (np.minimum, np.maximum):
        for lag in (1, 2, 4):
            padded = reducer(padded[:-lag], padded[lag:])
    return padded[concat_ranges(starts - LONGEST_CHUNK + 1, counts)] == hashes | 1


class Chunks:
    """Chunks of a batch of texts, with their `text` index, `starts` and `ends` offsets in `raw`, and `words` count."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        self.raw, self.text_bounds = join_texts(texts, b" " * GEAR_BYTES)
        normalized = self.raw.lower().translate(_WHITESPACE_TO_SPACE)
        data = np.frombuffer(b" " * GEAR_BYTES + normalized, np.uint8)
        prev_byte = data[GEAR_BYTES - 1 : -1]
        byte = data[GEAR_BYTES:]
        # Chinese and Japanese are written without spaces, so each of their characters counts as a word.
        word_starts = np.flatnonzero(
            (prev_byte == 32) & (byte != 32) | (byte >= 0xE3) & (byte <= 0xE9)
        )
        counts = np.diff(np.searchsorted(word_starts, self.text_bounds))
        doc_idx = segment_ids(counts)
        is_boundary = _is_window_minimum(
            gear_hashes(data)[word_starts + GEAR_BYTES - 1], counts
        ) | changes(doc_idx)
        bounds = np.flatnonzero(is_boundary)
        self.text = doc_idx[bounds]
        self.starts = word_starts[bounds]
        self.words = np.diff(bounds, append=len(doc_idx))
        next_starts = np.append(self.starts, len(normalized))[1:]
        self.ends = np.minimum(
            next_starts, self.text_bounds[self.text + 1] - GEAR_BYTES
        )
        self.digests = hash_spans(normalized, self.starts, self.ends)

    def passages(self, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the shortest chunk ranges of at least `min_words` words that start or end at each chunk.

        Return their start indices, exclusive end indices and digests, ordered by position.
        """
        word_offsets = lengths_to_offsets(self.words)
        forward_ends = np.searchsorted(word_offsets, word_offsets[:-1] + min_words)
        backward_ends = np.flatnonzero(
            np.bincount(forward_ends, minlength=len(word_offsets)) == 0
        )
        backward_starts = (
            np.searchsorted(
                word_offsets, word_offsets[backward_ends] - min_words, "right"
            )
            - 1
        )
        starts = np.sort(np.append(np.arange(len(self.text)), backward_starts))
        ends = np.sort(np.append(forward_ends, backward_ends))
        doc_idx = np.append(self.text, -1)
        in_same_doc = (starts >= 0) & (doc_idx[starts] == doc_idx[ends - 1])
        starts = starts[in_same_doc]
        ends = ends[in_same_doc]
        digests = np.zeros(len(starts), np.uint64)
        active_idx = np.arange(len(starts))
        for step in range(min_words):
            active_idx = active_idx[starts[active_idx] + step < ends[active_idx]]
            digests[active_idx] = (
                digests[active_idx] * GOLDEN_GAMMA
                + self.digests[starts[active_idx] + step]
            )
        return starts, ends, mix64(digests)

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a mask of the chunks covered by any of the given ranges."""
        size = len(self.text) + 1
        return (
            np.cumsum(
                np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
            )[:-1]
            > 0
        )

    def per_text(self, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(self.text, weights, len(self.text_bounds) - 1).astype(
            np.int64
        )

    def without(self, removed: np.ndarray) -> tuple[list[bytes], pa.Array]:
        """Return the texts without the `removed` chunks, and the removed byte spans of each text."""
        is_continuation = removed & np.roll(removed, 1) & ~changes(self.text)
        is_span_start = removed & ~is_continuation
        is_span_end = removed & ~np.roll(is_continuation, -1)
        starts = self.starts[is_span_start]
        ends = self.ends[is_span_end]
        counts = self.per_text(is_span_start)
        cleaned_texts = []
        span_offsets = lengths_to_offsets(counts)
        for i, (start, end) in enumerate(
            zip(self.text_bounds, self.text_bounds[1:] - GEAR_BYTES)
        ):
            spans = slice(span_offsets[i], span_offsets[i + 1])
            cleaned_texts.append(
                b"".join(
                    self.raw[a:b]
                    for a, b in zip([start, *ends[spans]], [*starts[spans], end])
                )
            )
        doc_starts = self.text_bounds[self.text[is_span_start]]
        return cleaned_texts, list_column(
            pa.StructArray.from_arrays(
                [starts - doc_starts, ends - doc_starts], ["start", "end"]
            ),
            counts,
        )


def _get_doc_ranks(shard: pa.Table) -> np.ndarray:
    return shard["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()


def _compute_id_ranges(
    min_words: int, shard: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return each digest's min doc id and the bitwise complement of its max, so both aggregate with `np.minimum`."""
    chunks = Chunks(shard["text"])
    starts, _, digests = chunks.passages(min_words)
    groups = group_hashes(digests)
    ranks = _get_doc_ranks(shard)[chunks.text[starts[groups.order]]]
    return groups.keys, np.minimum.reduceat(
        np.column_stack([ranks, ~ranks]), groups.starts
    )


def _remove_duplicate_chunks(
    min_words: int, shard: pa.Table, id_ranges: np.ndarray
) -> Columns:
    chunks = Chunks(shard["text"])
    starts, ends, digests = chunks.passages(min_words)
    groups = group_hashes(digests)
    min_ids = groups.share_out(id_ranges[::2])
    max_ids = ~groups.share_out(id_ranges[1::2])
    doc_idx = chunks.text[starts]
    is_later_occurrence = (_get_doc_ranks(shard)[doc_idx] > min_ids) | ~groups.unsort(
        groups.firsts_by(doc_idx)
    )
    is_repeated = is_later_occurrence | (min_ids < max_ids)
    removed = chunks.covered(starts[is_later_occurrence], ends[is_later_occurrence])
    repeated = chunks.covered(starts[is_repeated], ends[is_repeated])
    cleaned_texts, spans = chunks.without(removed)
    return {
        "doc_id": shard["doc_id"],
        "n_chunks": chunks.per_text(),
        "removed_chunks": chunks.per_text(removed),
        "removed_bytes": chunks.per_text(removed * (chunks.ends - chunks.starts)),
        "repeated_bytes": chunks.per_text(repeated * (chunks.ends - chunks.starts)),
        "removed_spans": spans,
        "text": cleaned_texts,
    }


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 32, shard_bytes: int = _SHARD_BYTES
) -> DataFrame:
    """Remove passages that also occur in a document with a lower id, or earlier in the same text.

    Matching ignores ASCII case and the type of whitespace. Passages shorter than `min_words` are never removed.
    A duplicate of `min_words + EDGE_WORDS` words (51 by default) is always detected, but some words at its edges
    may remain.

    For each row, return `doc_id`, the remaining `text`, `n_chunks`, `removed_chunks`, `removed_bytes`,
    `removed_spans` (UTF-8 offsets in the original), and `repeated_bytes`, which also counts the retained first
    occurrences of passages found in other documents. A null text becomes an empty string. Null ids rank last,
    and rows with the same id are not deduplicated against each other.
    Texts are searched in full regardless of length. Other columns are ignored, and empty input gives an empty result.
    """
    if min_words < 1:
        raise ValueError("a passage has a word or more")
    shards = Shards(select_texts(docs), shard_bytes)
    id_ranges = shards.tally(partial(_compute_id_ranges, min_words), np.minimum)
    return shards.apply(
        partial(_remove_duplicate_chunks, min_words), _OUTPUT_SCHEMA, [id_ranges]
    )
