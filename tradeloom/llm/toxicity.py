"""Score documents for toxicity after deobfuscating their text.

The score is a noisy-OR: each occurrence of a learnt term (a word or word prefix) independently makes a text toxic with
that term's probability. One insult therefore weighs the same in a long text as in a short one, and benign words do not
affect the score. A term is counted once for each distinct word in the text that matches it.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm.arrays import (
    lengths_to_offsets,
    group_hashes,
    segment_ids,
    concat_ranges,
    pad_sequences,
    window_hashes,
)
from tradeloom.llm.corpus import sample_labelled_docs, sanitize_text
from tradeloom.llm.deobfuscation import Deobfuscator
from tradeloom.llm.tasks import (
    Columns,
    list_column,
    map_parts,
    part_slices,
    ship_package,
    materialize_large,
)
from tradeloom.llm.words import Words, extract_alphanumeric_words, hash_spans
from tradeloom.sources.scratch import release

# Byte lengths of the word prefixes also used as terms, so the model generalises to other word endings.
STEM_BYTES = range(4, 9)

# A term is significant if the probability of it occurring so often in toxic texts by chance is below exp(-threshold).
_ESTABLISHED_LLR_THRESHOLD = 11.0
# Minimum gain to select any other term: occurrences in toxic texts not yet covered, minus occurrences in clean texts.
_MIN_GAIN = 3
_EM_ITERATIONS = 50

# The score of a text without any learnt term.
LEAK_PROBABILITY = 0.01


def _term_hashes(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (hashes, word indices) for the whole words, then for the stems of each length."""
    yield words.hashes(), np.arange(len(words.starts))
    for length in STEM_BYTES:
        word_idx = np.flatnonzero(words.ends - words.starts > length)
        yield ~hash_spans(
            words.raw, words.starts[word_idx], words.starts[word_idx] + length
        ), word_idx


def _term_occurrences(
    words: Words, selection: np.ndarray | slice
) -> tuple[np.ndarray, np.ndarray]:
    """Return the term hashes and row indices of the selected words, deduplicating words within each text."""
    starts = words.starts[selection]
    ends = words.ends[selection]
    row_idx = segment_ids(words.counts)[selection]
    word_groups = group_hashes(hash_spans(words.raw, starts, ends))
    distinct = word_groups.unsort(word_groups.firsts_by(row_idx))
    terms, word_idx = map(
        np.concatenate,
        zip(
            *_term_hashes(words._replace(starts=starts[distinct], ends=ends[distinct]))
        ),
    )
    return terms, row_idx[distinct][word_idx]


def _find_terms(texts: pa.Array, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and term index of each occurrence of a `known` term. `known` must be sorted ascending."""
    words = extract_alphanumeric_words(texts)
    may_be_known = np.zeros(2**18, bool)
    may_be_known[known >> 46] = True
    candidates = [
        word_idx[may_be_known[(terms >> 46).view(np.int64)]]
        for terms, word_idx in _term_hashes(words)
    ]
    terms, row_idx = _term_occurrences(words, np.unique(np.concatenate(candidates)))
    is_known = np.isin(terms, known)
    return row_idx[is_known], np.searchsorted(known, terms[is_known])


def _deobfuscate_examples(deobfuscator: Broadcast, docs: pa.RecordBatch) -> Columns:
    """Return each deobfuscated text with the MinHash of its shingles, which near-duplicates usually share."""
    deobfuscated = deobfuscator.value.restore(docs["text"])
    words = extract_alphanumeric_words(deobfuscated)
    padded, starts = pad_sequences(words.hashes(), words.counts, 4)
    counts = np.maximum(words.counts - 3, 1)
    minhash = np.minimum.reduceat(
        window_hashes(padded, range(4))[concat_ranges(starts, counts)],
        lengths_to_offsets(counts)[:-1],
    )
    return {
        "label": docs["label"],
        "sketch": minhash.view(np.int64),
        "text": deobfuscated,
    }


def _term_counts(examples: pa.RecordBatch) -> Columns:
    """Count each term's total occurrences, its occurrences in toxic texts, and the toxic texts that contain it."""
    terms, row_idx = _term_occurrences(
        extract_alphanumeric_words(examples["text"]), slice(None)
    )
    groups = group_hashes(terms)
    is_toxic = examples["label"].to_numpy(zero_copy_only=False)[row_idx[groups.order]]
    masks = {
        "toxic_uses": is_toxic,
        "toxic_texts": is_toxic & groups.firsts_by(row_idx),
    }
    sums = {
        name: np.add.reduceat(mask, groups.starts, dtype=np.int64)
        for name, mask in masks.items()
    }
    return {"term": groups.keys.view(np.int64), "uses": groups.sizes, **sums}


def _candidate_terms(examples: DataFrame, max_terms: int) -> pa.Table:
    """Return the terms that occur mostly in toxic texts, with their log-likelihood ratio in column `surprise`."""
    count_cols = ("uses", "toxic_uses", "toxic_texts")
    counts = map_parts(
        examples,
        _term_counts,
        ", ".join(f"{name} bigint" for name in ("term", *count_cols)),
    )
    counts = materialize_large(
        counts.groupBy("term").agg(*(F.sum(name).alias(name) for name in count_cols)),
        "terms",
    )
    base_rate = counts.selectExpr(
        "(nvl(sum(toxic_uses), 0) + 1) / (nvl(sum(uses), 0) + 2)"
    ).first()[0]
    n_toxic = F.col("toxic_uses")
    n_clean = F.col("uses") - n_toxic
    rate = n_toxic / F.col("uses")
    llr = n_toxic * F.log(rate / base_rate) + F.coalesce(
        n_clean * F.log((1 - rate) / (1 - base_rate)), F.lit(0)
    )
    candidates = counts.filter(
        (F.col("toxic_texts") > 1) & (rate > (1 + base_rate) / 2)
    ).withColumn("surprise", llr)
    top_terms = (
        candidates.orderBy(F.desc("surprise"), "term").limit(max_terms).toArrow()
    )
    release(counts)
    return top_terms.take(np.argsort(top_terms["term"].to_numpy().view(np.uint64)))


def _terms_per_text(known: np.ndarray, examples: pa.RecordBatch) -> Columns:
    row_idx, term_idx = _find_terms(examples["text"], known)
    return {
        "sketch": examples["sketch"],
        "terms": list_column(term_idx, np.bincount(row_idx, minlength=len(examples))),
    }


def _select_terms(
    candidates: pa.Table, row_idx: np.ndarray, term_idx: np.ndarray
) -> np.ndarray:
    """Return a mask of the terms that are significant or greedily selected to cover the remaining toxic texts."""
    llr = candidates["surprise"].to_numpy()
    # The log-likelihood ratio only breaks ties here.
    base_gain = llr / (10 * _ESTABLISHED_LLR_THRESHOLD) - (
        candidates["uses"].to_numpy() - candidates["toxic_uses"].to_numpy()
    )
    selected = llr >= _ESTABLISHED_LLR_THRESHOLD
    while (uncovered := ~np.isin(row_idx, row_idx[selected[term_idx]])).any():
        row_idx = row_idx[uncovered]
        term_idx = term_idx[uncovered]
        gain = np.where(
            selected, 0, np.bincount(term_idx, minlength=len(base_gain)) + base_gain
        )
        if gain.max() < _MIN_GAIN:
            break
        selected[gain.argmax()] = True
    return selected


def _fit_term_probabilities(
    candidates: pa.Table, toxic_texts: pa.ChunkedArray
) -> np.ndarray:
    """Estimate each term's probability of making a text toxic, by expectation-maximisation over the toxic texts.

    The probability of a benign word that often co-occurs with insults decays, since the insults explain those texts.
    """
    term_idx = pc.list_flatten(toxic_texts).to_numpy()
    row_idx = segment_ids(pc.list_value_length(toxic_texts).to_numpy())
    occurrences = candidates["uses"].to_numpy()
    max_probs = candidates["toxic_uses"].to_numpy() / (occurrences + 0.5)
    probs = max_probs * _select_terms(candidates, row_idx, term_idx)
    for _ in range(_EM_ITERATIONS):
        expected_counts = probs * np.bincount(
            term_idx,
            1 / _noisy_or(probs[term_idx], row_idx, len(toxic_texts))[row_idx],
            len(probs),
        )
        probs = np.minimum(expected_counts / occurrences, max_probs)
    return probs


def _noisy_or(probs: np.ndarray, row_idx: np.ndarray, num_rows: int) -> np.ndarray:
    return 1 - (1 - LEAK_PROBABILITY) * np.exp(
        np.bincount(row_idx, np.log1p(-probs), num_rows)
    )


class ToxicityModel(NamedTuple):
    """Sorted term hashes (`terms`), their probabilities (`chances`), and the deobfuscator applied before scoring."""

    deobfuscator: Deobfuscator
    terms: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_size: int = 20_000,
        max_terms: int = 20_000,
    ) -> "ToxicityModel":
        """Learn up to `max_terms` terms from up to `sample_size` labelled documents, where `label` 1 means toxic.

        The character model is fitted on all `docs`. Near-duplicates in the sample count once, so their benign
        words are not learnt as toxic. Without toxic examples, every text scores `LEAK_PROBABILITY`.
        """
        deobfuscator = Deobfuscator.fit(docs)
        deobfuscate = partial(
            _deobfuscate_examples,
            docs.sparkSession.sparkContext.broadcast(deobfuscator),
        )
        sample = sample_labelled_docs(docs, labels, sample_size)
        deobfuscated = map_parts(
            sample, deobfuscate, "label boolean, sketch bigint, text string"
        )
        examples = materialize_large(
            deobfuscated.groupBy("label", "sketch").agg(F.max("text").alias("text")),
            "examples",
        )
        candidates = _candidate_terms(examples, max_terms)
        terms = candidates["term"].to_numpy().view(np.uint64)
        find_terms = partial(_terms_per_text, terms)
        toxic_texts = map_parts(
            examples.filter("label"), find_terms, "sketch bigint, terms array<bigint>"
        )
        probs = _fit_term_probabilities(
            candidates, toxic_texts.toArrow().sort_by("sketch")["terms"]
        )
        release(examples)
        return cls(deobfuscator, terms[probs > 0], probs[probs > 0])

    def score_batch(self, texts: pa.Array) -> np.ndarray:
        row_idx, term_idx = _find_terms(self.deobfuscator.restore(texts), self.terms)
        return _noisy_or(self.chances[term_idx], row_idx, len(texts))

    def score_of(self, spark: SparkSession, text: Column) -> Column:
        """Return a column with the probability that `text` is toxic. Null or empty texts score `LEAK_PROBABILITY`."""
        ship_package(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            scores = [
                broadcast_model.value.score_batch(texts[chunk])
                for chunk in part_slices(texts)
            ]
            return pa.array(np.concatenate([[], *scores]))

        return toxicity(sanitize_text(text))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and a toxicity `score` from 0 to 1, computed on the untruncated text.

        Null or empty texts score `LEAK_PROBABILITY`, and duplicate rows get the same score. Other columns are
        ignored, and empty input gives an empty result.
        """
        return docs.select(
            "doc_id", self.score_of(docs.sparkSession, F.col("text")).alias("score")
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter `docs` to the rows that score below `threshold`, keeping all columns. Does not shuffle."""
        return docs.filter(self.score_of(docs.sparkSession, F.col("text")) < threshold)
