"""Encode texts as token ids using a tokenizer file from the `tokenizers` library."""

import json
import string
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tradeloom.llm.arrays import lengths_to_offsets, group_hashes, concat_ranges
from tradeloom.llm.words import (
    WHITE_SPACE,
    byte_class,
    byte_mask,
    hash_spans,
    join_texts,
)

# Per-process cache limits for words and total token ids. Together they use at most about 100 MB.
MAX_CACHED_WORDS = 2**22
MAX_CACHED_IDS = 2**23

_PUNCTUATION_CHARS = "!#$%&*,.:;?"
_SPACE = byte_class(WHITE_SPACE)
_LETTER = byte_class(string.ascii_letters.encode())
_PUNCTUATION = byte_class(_PUNCTUATION_CHARS.encode())
# Control characters, space, and the UTF-8 lead bytes of non-ASCII whitespace.
_MAY_START_SPACE = byte_class(bytes(range(33)) + b"\xc2\xe1\xe2\xe3")

# A byte-level vocabulary maps printable bytes to themselves and the rest, in order, to code points starting at 256.
_UNPRINTABLE = [
    value for value in range(256) if value == 32 or not chr(value).isprintable()
]
_BYTE_TO_UNICODE = {value: 256 + index for index, value in enumerate(_UNPRINTABLE)}
# Up to this code point, all Unicode versions in use agree on which characters are letters.
_LAST_CYRILLIC = "\u04ff"


def id_type(tokenizer: Tokenizer, eos_id: int) -> str:
    """Return the smallest unsigned little-endian NumPy dtype that holds the tokenizer's ids and `eos_id`."""
    return "<u2" if max(eos_id, *tokenizer.get_vocab().values()) < 2**16 else "<u4"


def _flatten_token_ids(encoded: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(encoded), np.uint32), np.fromiter(
        map(len, encoded), np.int64
    )


class Encoder:
    """Encodes whole texts without adding special tokens. Null texts are treated as empty."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        tokenizer.no_truncation()
        tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        encoded = self.tokenizer.encode_batch_fast(
            texts.fill_null("").to_pylist(), add_special_tokens=False
        )
        return _flatten_token_ids([encoding.ids for encoding in encoded])


class WordEncoder(Encoder):
    """Caches token ids per word to match `Encoder`'s output several times faster on byte-level tokenizers.

    These tokenizers never merge across the start of the last whitespace character before a word, or between a letter
    and a punctuation mark. Texts are split there, and each word is looked up by 64-bit hash in a fixed-size cache.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        words: int = MAX_CACHED_WORDS,
        ids: int = MAX_CACHED_IDS,
    ) -> None:
        super().__init__(tokenizer)
        # Each slot holds a word's hash and its packed span in `_ids`: offset (high 32 bits) and count (low 32 bits).
        self._slots = np.zeros((words, 2), np.uint64)
        self._ids = np.zeros(ids, np.uint32)
        self._used = 0
        self._merge = tokenizer.model.tokenize

    def _encode_word(self, raw: bytes) -> list[int]:
        word = raw.decode()
        # Purely alphabetic words can skip pre-tokenization, which is slower than the merge step.
        if word.removeprefix(" ").isalpha() and (
            word.isascii() or max(word) <= _LAST_CYRILLIC
        ):
            return [
                token.id
                for token in self._merge(
                    raw.decode("latin-1").translate(_BYTE_TO_UNICODE)
                )
            ]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _make_room(self, max_new_ids: int) -> None:
        if self._used + max_new_ids > len(self._ids):
            self._slots[:], self._used = 0, 0
            self._ids = np.zeros(max(len(self._ids), max_new_ids), np.uint32)

    def _learn(self, raw: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        spans = zip(starts.tolist(), ends.tolist())
        ids, counts = _flatten_token_ids(
            [self._encode_word(raw[start:end]) for start, end in spans]
        )
        offsets = lengths_to_offsets(counts) + self._used
        self._ids[self._used : offsets[-1]], self._used = ids, offsets[-1]
        return ((offsets[:-1] << 32) | counts).view(np.uint64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        raw, text_bounds = join_texts(texts, b"")
        is_boundary = np.zeros(len(raw) + 1, bool)
        is_boundary[:-2] = (
            byte_mask(raw, _SPACE)[:-1] & ~byte_mask(raw, _MAY_START_SPACE)[1:]
        )
        is_boundary[1:-1] |= (
            byte_mask(raw, _LETTER)[:-1] & byte_mask(raw, _PUNCTUATION)[1:]
        )
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        hashes = hash_spans(raw, word_bounds[:-1], word_bounds[1:])
        self._make_room(len(raw))
        slot_idx = (hashes % np.uint64(len(self._slots))).view(np.int64)
        cached_hashes, packed_spans = self._slots.take(slot_idx, axis=0).T
        cache_misses = np.flatnonzero(cached_hashes != hashes)
        miss_groups = group_hashes(hashes[cache_misses])
        unique_misses = cache_misses[miss_groups.order[miss_groups.starts]]
        new_spans = self._learn(
            raw, word_bounds[unique_misses], word_bounds[unique_misses + 1]
        )
        packed_spans[cache_misses] = miss_groups.share_out(new_spans)
        self._slots[slot_idx[unique_misses]] = np.column_stack(
            [miss_groups.keys, new_spans]
        )
        counts = (packed_spans & 0xFFFFFFFF).view(np.int64)
        ids = self._ids[concat_ranges((packed_spans >> 32).view(np.int64), counts)]
        return ids, np.diff(
            lengths_to_offsets(counts)[np.searchsorted(word_bounds, text_bounds)]
        )


def _is_word_split_safe(token: dict) -> bool:
    """Return whether an added token still matches when a text is encoded word by word."""
    needs_context = token["lstrip"] or token["rstrip"] or token["single_word"]
    return not (
        needs_context
        or token["content"].isalpha()
        or set(token["content"]) & set(_PUNCTUATION_CHARS + string.whitespace)
    )


def _supports_word_encoding(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    return (
        is_supported
        and not definition["normalizer"]
        and all(map(_is_word_split_safe, definition["added_tokens"]))
    )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return an encoder for the JSON content of a tokenizer file, cached per process."""
    encoder_cls = (
        WordEncoder if _supports_word_encoding(json.loads(definition)) else Encoder
    )
    return encoder_cls(Tokenizer.from_str(definition))
