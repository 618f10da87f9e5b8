"""Score document quality from line-level predictions.

A conditional random field labels each line good or bad from its surface features and those of neighboring lines.
A document's score is the length-weighted mean of its lines' probabilities of being good.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tradeloom.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, changes, segment_ids
from tradeloom.llm.corpus import sample_labelled_docs, select_texts
from tradeloom.llm.crf import ChainModel, Chains, fit_chain_model
from tradeloom.llm.tasks import Columns, list_column, map_parts
from tradeloom.llm.words import (
    NON_ASCII,
    byte_class,
    byte_mask,
    join_texts,
    split_on_whitespace,
)

# Character classes whose relative frequency in a line is used as a feature.
_CHAR_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "pauses": ".,:;",
    "outcries": "!?",
    "symbols": "#$%&*+=@^_~",
    "dividers": "/<>[\\]{|}",
}
FEATURES = (
    *_CHAR_CLASSES,
    "constant",
    "shortness",
    "word_length",
    "words_without_letters",
    "words_ending_in_marks",
    "stutters",
    "repeated_words",
    "ends_a_sentence",
    "repeats_last_line",
)

_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES.values(), 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
_LETTER = byte_class(string.ascii_letters.encode() + NON_ASCII)
_SENTENCE_END = byte_class(b'."?')


class Lines(NamedTuple):
    """The `features` and byte `sizes` of non-blank lines, with the line `counts` per text."""

    features: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray


def extract_line_features(texts: pa.Array) -> Lines:
    joined = join_texts(texts)
    words = split_on_whitespace(joined)
    newline_offsets = np.flatnonzero(np.frombuffer(joined.raw, np.uint8) == ord("\n"))
    word_counts = np.diff(np.searchsorted(words.starts, newline_offsets), prepend=0)
    word_counts = word_counts[word_counts > 0]
    line_idx = segment_ids(word_counts)
    bounds = lengths_to_offsets(word_counts)
    hashes = words.hashes()
    starts = words.starts[bounds[:-1]]
    ends = words.ends[bounds[1:] - 1]
    line_counts = np.diff(np.searchsorted(starts, joined.bounds))
    sizes = ends - starts

    def compute_word_fraction(mask: np.ndarray) -> np.ndarray:
        return np.bincount(line_idx[mask], minlength=len(sizes)) / word_counts

    class_ids = np.frombuffer(joined.raw.translate(_BYTE_TO_CHAR_CLASS), np.uint8)
    match_offsets = np.flatnonzero(class_ids != 0)
    match_line_idx = segment_ids(
        np.diff(np.searchsorted(match_offsets, starts), append=len(match_offsets))
    )
    class_counts = np.bincount(
        match_line_idx * len(_CHAR_CLASSES) + class_ids[match_offsets] - 1,
        minlength=len(sizes) * len(_CHAR_CLASSES),
    )
    is_letter = byte_mask(joined.raw, _LETTER)
    line_word_keys = np.sort((line_idx.view(np.uint64) << 32) | (hashes >> 32))
    line_hashes = (
        np.add.reduceat(hashes, bounds[:-1]) + sizes.view(np.uint64) * GOLDEN_GAMMA
    )
    features = [
        np.sqrt(class_counts.reshape(-1, len(_CHAR_CLASSES)) / sizes[:, None]),
        np.ones(len(sizes)),
        1 / np.sqrt(word_counts),
        np.log10(sizes / word_counts),
        compute_word_fraction(~is_letter[words.starts] & ~is_letter[words.ends - 1]),
        compute_word_fraction(~is_letter[words.ends - 1] & ~is_letter[words.ends - 2]),
        compute_word_fraction(~changes(hashes) & ~changes(line_idx)),
        compute_word_fraction(~changes(line_word_keys)),
        byte_mask(joined.raw, _SENTENCE_END)[ends - 1],
        ~changes(line_hashes) & ~changes(segment_ids(line_counts)),
    ]
    return Lines(np.column_stack(features), sizes, line_counts)


def _build_line_feature_table(docs: pa.RecordBatch) -> Columns:
    lines = extract_line_features(docs["text"])
    features = list_column(lines.features.ravel(), lines.counts * len(FEATURES))
    return {"doc_id": docs["doc_id"], "label": docs["label"], "features": features}


def _infer_line_labels(
    features: np.ndarray, line_counts: np.ndarray, doc_labels: np.ndarray
) -> np.ndarray:
    """Infer line labels from document labels.

    A bad document may contain good lines. A model scores each line independently, and a line is relabelled good if
    it is at least half as likely as the average line to come from a good document. The lowest-scoring line of a bad
    document keeps its bad label.
    """
    inherited_labels = np.repeat(doc_labels, line_counts)
    single_line_chains = Chains(features, np.ones(len(features), np.int64))
    probs = fit_chain_model(single_line_chains, inherited_labels).marginals(
        single_line_chains
    )
    line_counts = line_counts[line_counts > 0]
    min_probs = np.repeat(
        np.minimum.reduceat(probs, lengths_to_offsets(line_counts)[:-1]), line_counts
    )
    return (
        inherited_labels
        | (probs > min_probs)
        & (2 * probs * len(probs) >= probs.sum())
        & inherited_labels.any()
    )


class QualityModel(NamedTuple):
    lines: ChainModel

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, sample_size: int = 5000
    ) -> "QualityModel":
        """Train on at most `sample_size` documents with a `label`: 1 for good and 0 for bad.

        The sample's line features are collected to the driver. If there are no labelled lines, every line scores 0.5.
        """
        schema = "doc_id bigint, label boolean, features array<double>"
        sample = (
            map_parts(
                sample_labelled_docs(docs, labels, sample_size),
                _build_line_feature_table,
                schema,
            )
            .toArrow()
            .sort_by("doc_id")
        )
        features = (
            pc.list_flatten(sample["features"]).to_numpy().reshape(-1, len(FEATURES))
        )
        line_counts = pc.list_value_length(sample["features"]).to_numpy() // len(
            FEATURES
        )
        line_labels = _infer_line_labels(
            features, line_counts, sample["label"].to_numpy()
        )
        return cls(fit_chain_model(Chains(features, line_counts), line_labels))

    def _scores(self, docs: pa.RecordBatch) -> Columns:
        lines = extract_line_features(docs["text"])
        line_scores = self.lines.marginals(Chains(lines.features, lines.counts))
        doc_idx = segment_ids(lines.counts)
        doc_sizes = np.maximum(np.bincount(doc_idx, lines.sizes, len(docs)), 1)
        doc_scores = (
            np.bincount(doc_idx, line_scores * lines.sizes, len(docs)) / doc_sizes
        )
        return {
            "doc_id": docs["doc_id"],
            "score": doc_scores,
            "line_scores": list_column(line_scores, lines.counts),
        }

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, its `score` from 0 to 1, and the `line_scores` of its non-blank lines.

        The score depends only on the text, and is 0 for a null, empty or blank text. Texts are never truncated,
        and duplicate rows are scored separately. Other columns are ignored, and empty input gives an empty result.
        """
        return map_parts(
            select_texts(docs),
            self._scores,
            "doc_id bigint, score double, line_scores array<double>",
        )
