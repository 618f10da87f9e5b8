"""Vectorised word splitting and hashing for batches of texts, without creating a Python object per word."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tradeloom.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    find_true_runs,
)

WHITE_SPACE = string.whitespace.encode()
NON_ASCII = bytes(range(128, 256))

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def byte_class(members: bytes) -> bytes:
    """Build a lookup table for `byte_mask` that matches the given bytes."""
    return bytes(value in members for value in range(256))


def byte_mask(raw: bytes, table: bytes) -> np.ndarray:
    return np.frombuffer(raw.translate(table), bool)


_NOT_SPACE = byte_class(bytes(range(256)).translate(None, WHITE_SPACE))
_ALPHANUMERIC = byte_class((string.ascii_letters + string.digits).encode() + NON_ASCII)


class JoinedTexts(NamedTuple):
    """Texts concatenated into one UTF-8 buffer. Each text's `bounds` include its terminator."""

    raw: bytes
    bounds: np.ndarray


def join_texts(
    texts: pa.Array | pa.ChunkedArray, terminator: bytes = b"\n"
) -> JoinedTexts:
    """Concatenate the texts, appending `terminator` to each. Null texts are treated as empty."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
    return JoinedTexts(
        terminator.join([*encoded, b""]), lengths_to_offsets(lengths + len(terminator))
    )


def hash_spans(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each `raw[start:end]`, reading eight bytes at a time."""
    blocks = np.ndarray(len(raw) + 1, "<u8", raw + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, tail_counts)
    offsets = 8 * concat_ranges(1, tail_counts)
    tail_blocks = (
        blocks[starts[span_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(mix64(tail_blocks) + offsets.view(np.uint64) * GOLDEN_GAMMA),
        lengths_to_offsets(tail_counts)[:-1],
    )
    return hashes


class Words(NamedTuple):
    """The words in a batch of texts, stored as spans of `raw`, with the word `counts` per text."""

    raw: bytes
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.raw, self.starts, self.ends)


def _split_words(joined: JoinedTexts, word_bytes: bytes) -> Words:
    starts, ends = find_true_runs(byte_mask(joined.raw, word_bytes))
    return Words(
        joined.raw.lower(),
        starts,
        ends,
        np.diff(np.searchsorted(starts, joined.bounds)),
    )


def split_on_whitespace(joined: JoinedTexts) -> Words:
    """Split texts on ASCII whitespace and lowercase ASCII letters."""
    return _split_words(joined, _NOT_SPACE)


def extract_alphanumeric_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Extract lowercased runs of letters and digits in any script. Punctuation and symbols act as delimiters."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    return _split_words(join_texts(normalised), _ALPHANUMERIC)
