"""Text deobfuscation with a noisy-channel model, for words such as `h3ll0`, `h e l l o` and `helllloooo`.

Each character of an obfuscated word has a few candidate replacements, each with a channel cost. The Viterbi
algorithm finds the best path through this lattice, combining those costs with a character 4-gram model trained on
the corpus's words. Unambiguous text and non-Latin scripts are left unchanged.
"""

import string
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.arrays import lengths_to_offsets, changes, find_true_runs
from tradeloom.llm.corpus import select_texts
from tradeloom.llm.tasks import part_slices, ship_package
from tradeloom.llm.words import byte_class, byte_mask

# Leetspeak substitutions (character -> candidate letters), and the separators inserted between letters.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
}
SEPARATORS = "*-._~"

# Candidate costs, in natural-log units.
_LOOKALIKE_COST = 1.0
_EDGE_PUNCTUATION_COST = 4.0
_DOUBLING_COST = 9.0
_STRETCHING_COST = 2.0
_BREAK_COST = 2.0

# Model alphabet: 0 is the word boundary, followed by a-z and five classes for accented Latin-1 letters.
_NUM_SYMBOLS = 32
_NGRAM_ORDER = 4
_ACCENTED = bytes(value for value in range(0xDF, 0x100) if chr(value).isalpha())
_BYTE_TO_SYMBOL = bytes(
    (
        27 + value % 5
        if value in _ACCENTED
        else string.ascii_lowercase.find(chr(value)) + 1
    )
    for value in range(256)
)
_LETTER = byte_class(string.ascii_lowercase.encode() + _ACCENTED)
_LOOKALIKE = byte_class("".join(LOOKALIKES).encode())
_SPACER = byte_class(SEPARATORS.encode())

_MAX_CACHED_SPANS = 100_000
_MAX_CACHED_SPAN_LENGTH = 64


def _encode_latin1(text: str) -> bytes:
    return text.encode("latin-1", "replace")


def _lower_case(column: pa.Array) -> list[str]:
    return pc.utf8_lower(column.fill_null("")).to_pylist()


def count_ngrams(column: pa.Array) -> np.ndarray:
    """Count character n-grams, using up to three preceding symbols from the same word as context."""
    joined = "\n".join([""] * _NGRAM_ORDER + _lower_case(column) + [""])
    symbols = np.frombuffer(_encode_latin1(joined).translate(_BYTE_TO_SYMBOL), np.uint8)
    ngrams = symbols[: 1 - _NGRAM_ORDER].astype(np.int32)
    for offset in range(1, _NGRAM_ORDER):
        ngrams *= (symbols[offset - 1 : offset - _NGRAM_ORDER] > 0) * np.uint8(
            _NUM_SYMBOLS
        )
        ngrams += symbols[offset : offset + len(ngrams)]
    counts = np.bincount(ngrams, minlength=_NUM_SYMBOLS**_NGRAM_ORDER)
    counts[0] = 0
    return counts


def _count_partition_ngrams(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_NUM_SYMBOLS**_NGRAM_ORDER, np.int64)
    for batch in batches:
        for chunk in part_slices(batch["text"]):
            counts += count_ngrams(batch["text"][chunk])
    ngrams = np.flatnonzero(counts)
    yield pa.record_batch({"gram": ngrams, "count": counts[ngrams]})


def _witten_bell(counts: np.ndarray) -> np.ndarray:
    """Return the probability of the last axis given the others, interpolated with the lower-order model."""
    lower_order = (
        _witten_bell(counts.sum(axis=0)) if counts.ndim > 1 else 1 / _NUM_SYMBOLS
    )
    num_types = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
    return (counts + num_types * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + num_types
    )


def _find_ambiguous_spans(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, first ambiguous position and end of each potentially obfuscated word.

    The text must end with a newline, so that neighbour checks that wrap around its ends do not match.
    """
    raw = _encode_latin1(text)
    data = np.frombuffer(raw, np.uint8)
    is_letter = byte_mask(raw, _LETTER)
    is_lookalike = byte_mask(raw, _LOOKALIKE)
    is_symbol = is_letter | is_lookalike
    is_separator = byte_mask(raw, _SPACER)
    is_isolated = is_symbol & ~np.roll(is_symbol, 1) & ~np.roll(is_symbol, -1)
    is_gap = (
        (is_separator | (data == ord(" ")))
        & np.roll(is_isolated, 1)
        & np.roll(is_isolated, -1)
    )
    is_infix = is_gap & (
        np.roll(is_gap, 2) | np.roll(is_gap, -2)
    ) | is_separator & np.roll(is_symbol, 1) & np.roll(is_symbol, -1)
    is_tripled = is_letter & (data == np.roll(data, -1)) & (data == np.roll(data, -2))
    starts, ends = find_true_runs(is_symbol | is_infix)
    ambiguous_positions = np.flatnonzero(is_lookalike | is_infix | is_tripled)
    word_ids = np.searchsorted(starts, ambiguous_positions, "right") - 1
    first_indices = np.flatnonzero(changes(word_ids))
    non_letter_counts = np.add.reduceat(
        ~is_letter[ambiguous_positions], first_indices, dtype=np.int64
    )
    first_indices = first_indices[
        non_letter_counts < (ends - starts)[word_ids[first_indices]]
    ]
    return (
        starts[word_ids[first_indices]],
        ambiguous_positions[first_indices],
        ends[word_ids[first_indices]],
    )


def build_lattice(noisy: str, starts_word: bool) -> Iterator[list[tuple[str, float]]]:
    """Yield the candidate replacements and their costs for each run of identical characters."""
    position = 0
    for character, repeats in groupby(noisy):
        run = "".join(repeats)
        at_boundary = (starts_word and position == 0) or position + len(run) == len(
            noisy
        )
        position += len(run)
        collapse_cost = _DOUBLING_COST if len(run) == 2 else _STRETCHING_COST
        length_costs = {
            length: collapse_cost * (length < len(run))
            for length in (1, 2, len(run))
            if length <= len(run)
        }
        if character.isalpha():
            yield [(character * length, cost) for length, cost in length_costs.items()]
        elif character in LOOKALIKES:
            # At a word boundary, a non-digit lookalike is much more likely to be ordinary punctuation.
            penalty = (
                _EDGE_PUNCTUATION_COST
                if at_boundary and not character.isdigit()
                else _LOOKALIKE_COST
            )
            letters = [
                (x * length, cost + penalty)
                for x in LOOKALIKES[character]
                for length, cost in length_costs.items()
            ]
            yield [(run, 0.0 if at_boundary else _BREAK_COST), *letters]
        else:
            masked_vowels = [
                (vowel, _LOOKALIKE_COST) for vowel in "aeiou" if character == "*"
            ]
            yield [(run, _BREAK_COST), ("", 0.0), *masked_vowels]


class Deobfuscator:
    """A fixed-size (4 MB) character n-gram model with a Viterbi decoder."""

    def __init__(self, counts: np.ndarray) -> None:
        self._log_probability = (
            np.log(_witten_bell(counts.reshape([_NUM_SYMBOLS] * _NGRAM_ORDER)))
            .astype(np.float32)
            .ravel()
        )
        self._decoded: dict[tuple[str, str], str] = {}

    @classmethod
    def fit(cls, docs: DataFrame) -> "Deobfuscator":
        """Fit the model on the character n-gram counts of all documents, pre-aggregated per partition."""
        ship_package(docs.sparkSession)
        partial_counts = (
            select_texts(docs)
            .select("text")
            .mapInArrow(_count_partition_ngrams, "gram bigint, count bigint")
        )
        table = (
            partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
        )
        counts = np.zeros(_NUM_SYMBOLS**_NGRAM_ORDER, np.int64)
        counts[table["gram"].to_numpy()] = table["count"].to_numpy()
        return cls(counts)

    def advance(self, state: int, text: str) -> tuple[int, float]:
        """Return the model state after consuming `text`, and the text's log probability. State 0 is a word boundary."""
        log_prob = 0.0
        for symbol in _encode_latin1(text).translate(_BYTE_TO_SYMBOL):
            ngram = state * _NUM_SYMBOLS + symbol
            log_prob += self._log_probability.item(ngram) if ngram else 0.0
            state = ngram % _NUM_SYMBOLS ** (_NGRAM_ORDER - 1) if symbol else 0
        return state, log_prob

    def decode(self, context: str, noisy: str) -> str:
        """Return the most likely decoding of the word suffix `noisy`, given the preceding letters in `context`."""
        best = {self.advance(0, context)[0]: (0.0, None)}
        for candidates in [*build_lattice(noisy, not context), [(" ", 0.0)]]:
            previous, best = best, {}
            for state, (score, path) in previous.items():
                for candidate, cost in candidates:
                    next_state, log_prob = self.advance(state, candidate)
                    if (
                        next_state not in best
                        or score + log_prob - cost > best[next_state][0]
                    ):
                        best[next_state] = (score + log_prob - cost, (path, candidate))
        path, pieces = best[0][1][0], []
        while path:
            path, candidate = path
            pieces.append(candidate)
        return "".join(reversed(pieces))

    def _recall(self, context: str, noisy: str) -> str:
        decoded = self._decoded.get((context, noisy))
        if decoded is None:
            decoded = self.decode(context, noisy)
            if len(self._decoded) >= _MAX_CACHED_SPANS:
                self._decoded.clear()
            if len(noisy) <= _MAX_CACHED_SPAN_LENGTH:
                self._decoded[context, noisy] = decoded
        return decoded

    def restore(self, column: pa.Array) -> pa.Array:
        """Lowercase and deobfuscate each text. Nulls become empty strings."""
        texts = _lower_case(column)
        joined = "\n".join([*texts, ""])
        offsets = lengths_to_offsets([len(text) + 1 for text in texts]).tolist()
        starts, noisy_starts, ends = _find_ambiguous_spans(joined)
        spans = list(
            zip(
                np.maximum(starts, noisy_starts - _NGRAM_ORDER + 1).tolist(),
                noisy_starts.tolist(),
                ends.tolist(),
            )
        )
        span_offsets = np.searchsorted(starts, offsets).tolist()
        restored = []
        for i, cursor in enumerate(offsets[:-1]):
            pieces = []
            for context_start, start, end in spans[
                span_offsets[i] : span_offsets[i + 1]
            ]:
                pieces += joined[cursor:start], self._recall(
                    joined[context_start:start], joined[start:end]
                )
                cursor = end
            restored.append("".join([*pieces, joined[cursor : offsets[i + 1] - 1]]))
        return pa.array(restored, pa.large_string())
