"""Text scoring with a word trigram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of a uniform distribution and its unigram, bigram and trigram relative frequencies.
The weights depend on the count of the longest observed context. They are fitted by expectation-maximisation on
leave-one-out counts: each training document is subtracted from the counts in turn and predicted from the rest.

The counts cover the whole corpus and are never pruned. They stay distributed, and only the weights are collected.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.arrays import (
    HashGroups,
    lengths_to_offsets,
    group_hashes,
    segment_ids,
    pad_sequences,
    window_hashes,
)
from tradeloom.llm.corpus import select_texts
from tradeloom.llm.shards import SHARD_BYTES, Shards
from tradeloom.llm.tasks import Columns, materialize_large
from tradeloom.llm.words import join_texts, split_on_whitespace
from tradeloom.sources.scratch import release

NGRAM_ORDER = 3
PSEUDOCOUNT = 0.1

_START, _END = 1, 2
_NUM_LOG2_BINS = 48
_NUM_BUCKETS = (NGRAM_ORDER + 1) * _NUM_LOG2_BINS
_ESTIMATE_COLUMNS = [f"estimate_{order}" for order in range(NGRAM_ORDER + 1)]
_SCORE_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)


class CorpusSize(NamedTuple):
    """The training token count (`tokens`) and vocabulary size (`distinct`)."""

    tokens: int
    distinct: int


class _Tokens:
    """A tokenized shard: the words of each text, followed by an end-of-text token."""

    def __init__(self, shard: pa.Table) -> None:
        words = split_on_whitespace(join_texts(shard["text"]))
        self._padded, starts = pad_sequences(
            words.hashes(), words.counts, NGRAM_ORDER, _START
        )
        self._padded[starts + words.counts] = _END
        self.lengths = words.counts + 1
        self._is_token = self._padded != _START
        self.bounds = lengths_to_offsets(self.lengths)
        self.training = np.repeat(~shard["held_out"].to_numpy(), self.lengths)

    def grams(self, order: int) -> HashGroups:
        """Return the n-grams ending at each token, grouped by hash."""
        hashes = (
            window_hashes(self._padded, range(order)) if order > 1 else self._padded
        )
        return group_hashes(hashes[self._is_token[order - 1 :]])

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.bounds[:-1])

    def estimates(
        self,
        counts: Sequence[np.ndarray],
        num_tokens: np.ndarray | int,
        vocab_size: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute each token's bucket and its probability under each mixture component from the n-gram `counts`."""
        estimates = np.empty((NGRAM_ORDER + 1, len(self.training)))
        estimates[0], estimates[1] = 1 / (vocab_size + 1), counts[0] / np.maximum(
            num_tokens, 1
        )
        buckets = np.where(num_tokens > 0, _NUM_LOG2_BINS, 0)
        for order in range(2, NGRAM_ORDER + 1):
            # The context is the (n-1)-gram ending at the previous token. The start count equals the end-token count.
            context_counts = np.roll(counts[order - 2], 1)
            context_counts[self.bounds[:-1]] = counts[0][self.bounds[1:] - 1]
            estimates[order] = counts[order - 1] / np.maximum(context_counts, 1)
            buckets = np.where(
                context_counts > 0,
                order * _NUM_LOG2_BINS
                + np.minimum(np.frexp(context_counts)[1], _NUM_LOG2_BINS)
                - 1,
                buckets,
            )
        return buckets, estimates


def _count_training_ngrams(
    order: int, shard: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    tokens = _Tokens(shard)
    ngrams = tokens.grams(order)
    return ngrams.keys, np.add.reduceat(
        tokens.training[ngrams.order], ngrams.starts, dtype=np.int64
    )


def _leave_one_out_counts(
    ngrams: HashGroups, totals: np.ndarray, row_ids: np.ndarray
) -> np.ndarray:
    in_doc_counts = np.diff(
        np.flatnonzero(ngrams.firsts_by(row_ids)), append=len(row_ids)
    )
    return ngrams.unsort(
        np.repeat(totals, ngrams.sizes) - np.repeat(in_doc_counts, in_doc_counts)
    )


def _aggregate_leave_one_out_events(
    size: CorpusSize, shard: pa.Table, *totals: np.ndarray
) -> Columns:
    """Compute leave-one-document-out estimates for the training tokens, and aggregate similar events into cells.

    The weights depend only on the ratios between a token's estimates. A cell holds the events of one bucket whose
    ratios fall in the same log2 bins, so there are fewer than two million cells regardless of corpus size.
    """
    tokens = _Tokens(shard)
    row_ids = segment_ids(tokens.lengths)
    counts = [
        _leave_one_out_counts(tokens.grams(order), total, row_ids)
        for order, total in enumerate(totals, 1)
    ]
    buckets, ratios = tokens.estimates(
        counts, size.tokens - tokens.lengths[row_ids], size.distinct
    )
    ratios /= ratios.max(axis=0)
    cell_ids = buckets.astype(np.int32)
    for ratio in ratios:
        cell_ids *= 16
        cell_ids += 1 - np.frexp(np.maximum(ratio, 2.0**-15))[1]
    encoded = pa.array(cell_ids).dictionary_encode()
    indices = encoded.indices.to_numpy().astype(np.int64)
    cell_ids = encoded.dictionary.to_numpy()
    sums = {
        name: np.bincount(indices, ratio * tokens.training)
        for name, ratio in zip(_ESTIMATE_COLUMNS, ratios)
    }
    event_counts = np.bincount(indices[tokens.training], minlength=len(cell_ids))
    return {
        "cell": cell_ids,
        "bucket": cell_ids // 16 ** len(ratios),
        "events": event_counts,
        **sums,
    }


def fit_weights(
    buckets: np.ndarray,
    event_counts: np.ndarray,
    estimates: np.ndarray,
    max_iter: int = 300,
) -> np.ndarray:
    """Fit mixture weights (component x bucket) by EM from `estimates` (component x cell) and per-cell `event_counts`.

    Each component available to a bucket gets a pseudocount of one, so no text has zero probability.
    """
    is_available = (
        np.arange(NGRAM_ORDER + 1)[:, None] <= np.arange(_NUM_BUCKETS) // _NUM_LOG2_BINS
    )
    weights = is_available / is_available.sum(axis=0)
    for _ in range(max_iter):
        responsibilities = weights[:, buckets] * estimates
        responsibilities *= event_counts / responsibilities.sum(axis=0)
        expected_counts = is_available + np.array(
            [np.bincount(buckets, row, _NUM_BUCKETS) for row in responsibilities]
        )
        previous_weights = weights
        weights = expected_counts / expected_counts.sum(axis=0)
        if np.abs(weights - previous_weights).max() < 1e-6:
            break
    return weights


def _scores(
    size: CorpusSize, weights: np.ndarray, shard: pa.Table, *totals: np.ndarray
) -> Columns:
    tokens = _Tokens(shard)
    counts = [
        tokens.grams(order).share_out(total) for order, total in enumerate(totals, 1)
    ]
    buckets, estimates = tokens.estimates(counts, *size)
    interpolated_probs = sum(
        weight[buckets] * estimate for weight, estimate in zip(weights, estimates)
    )
    unigram_probs = (counts[0] + PSEUDOCOUNT) / (
        size.tokens + PSEUDOCOUNT * (size.distinct + 1)
    )
    return {
        "doc_id": shard["doc_id"],
        "held_out": shard["held_out"],
        "n_tokens": tokens.lengths,
        "n_known": tokens.per_text(np.sign(counts[0])),
        "train_tokens": np.full(len(shard), size.tokens),
        "base_score": tokens.per_text(np.log10(unigram_probs)),
        "score": tokens.per_text(np.log10(interpolated_probs)),
    }


def _learn_weights(
    shards: Shards, counts: Sequence[DataFrame], size: CorpusSize
) -> np.ndarray:
    schema = ", ".join(
        [
            "cell bigint, bucket bigint, events bigint",
            *(f"{name} double" for name in _ESTIMATE_COLUMNS),
        ]
    )
    events = shards.apply(
        partial(_aggregate_leave_one_out_events, size), schema, counts
    )
    aggregated = events.groupBy("cell", "bucket").agg(
        *(F.sum(name).alias(name) for name in ["events", *_ESTIMATE_COLUMNS])
    )
    materialized = materialize_large(aggregated.filter("events > 0"), "events")
    cells = materialized.toArrow().sort_by("cell")
    release(materialized)
    estimates = np.array([cells[name].to_numpy() for name in _ESTIMATE_COLUMNS])
    return fit_weights(
        cells["bucket"].to_numpy(), cells["events"].to_numpy(), estimates
    )


def score_texts(
    docs: DataFrame, held_out: Column, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Train on the rows where `held_out` is false or null, and score every row.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token. A null or empty
    text has only that token, and duplicate rows are each counted. All out-of-vocabulary words map to one unknown token.
    Returns, per row, `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens` (the
    training token count), `score` (the text's log10 probability), `perplexity` and `base_score`, the log10 probability
    under a unigram baseline with add-0.1 smoothing. Both scores are 0 if there are no training rows.
    Texts are counted and scored without truncation. Other columns are ignored, and empty input returns no rows.
    """
    shards = Shards(select_texts(docs, held_out=held_out.eqNullSafe(True)), shard_bytes)
    counts = [
        shards.tally(partial(_count_training_ngrams, order))
        for order in range(1, NGRAM_ORDER + 1)
    ]
    size = CorpusSize(
        *(
            total or 0
            for total in counts[0]
            .agg(F.sum("grand_total"), F.sum("keys_in_use"))
            .first()
        )
    )
    weights = _learn_weights(shards, counts, size)
    scores = materialize_large(
        shards.apply(partial(_scores, size, weights), _SCORE_SCHEMA, counts), "scores"
    )
    release(shards.table, *counts)
    return scores.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))
