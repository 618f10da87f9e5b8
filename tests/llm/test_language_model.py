import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_ROWS, corpus, split_words
from tests.support import assert_same_rows, collect_tuples
from tradeloom.llm.language_model import score_texts
from tradeloom.llm.queries import language_model_scores


def trigrams(text):
    tokens = [" start", " start", *split_words(text), " end"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def count_ngrams(texts):
    ngrams = [
        ngram[start:]
        for text in texts
        for ngram in trigrams(text)
        for start in range(3)
    ]
    return Counter(ngrams) + Counter((*ngram[:-1], None) for ngram in ngrams)


def reference_log_probs(train_texts, texts):
    """Return each text's log10 probability under a dictionary-based reference model with one event per token."""
    counts = count_ngrams(train_texts)
    vocab_size = sum(len(ngram) == 1 for ngram in counts) - 1

    def estimate_probs(ngram, held_out_counts):
        estimates, bucket = [1 / (vocab_size + 1)], (0, 0)
        for order in (1, 2, 3):
            context = (*ngram[3 - order : 2], None)
            if context_count := counts[context] - held_out_counts[context]:
                estimates.append(
                    (counts[ngram[-order:]] - held_out_counts[ngram[-order:]])
                    / context_count
                )
                bucket = (order, context_count.bit_length() if order > 1 else 0)
        return bucket, estimates

    estimates_by_bucket = defaultdict(list)
    weights = {}
    for text in train_texts:
        doc_counts = count_ngrams([text])
        for bucket, estimates in (
            estimate_probs(ngram, doc_counts) for ngram in trigrams(text)
        ):
            estimates_by_bucket[bucket].append(estimates)
    for bucket, estimates in estimates_by_bucket.items():
        estimates, mixture = np.array(estimates), np.ones(bucket[0] + 1)
        for _ in range(300):
            soft_counts = 1 + (
                mixture * estimates / (estimates @ mixture)[:, None]
            ).sum(axis=0)
            weights[bucket] = mixture = soft_counts / soft_counts.sum()
    doc_estimates = [
        [estimate_probs(ngram, Counter()) for ngram in trigrams(text)] for text in texts
    ]
    return [
        sum(
            math.log10(np.average(probs, weights=weights.get(bucket)))
            for bucket, probs in row
        )
        for row in doc_estimates
    ]


def generate_markov_text(rng, length):
    """Generate synthetic text in which each word is usually determined by the previous two."""
    words = [0, 0]
    for _ in range(length):
        likely_word = (3 * words[-1] + 5 * words[-2] + 1) % 23
        words.append(likely_word if rng.random() < 0.7 else int(rng.paretovariate(0.6)))
    return " ".join(f"W{word}" for word in words[2:])


def test_scores_match_reference_model(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, generate_markov_text(rng, rng.randint(0, 80))) for doc_id in range(200)
    ] + EDGE_CASE_ROWS
    held_out_mask = [doc_id is not None and doc_id % 5 == 0 for doc_id, _ in rows]
    train_texts = [
        text for (_, text), is_held_out in zip(rows, held_out_mask) if not is_held_out
    ]
    counts = Counter(ngram[2] for text in train_texts for ngram in trigrams(text))
    expected = []
    for (doc_id, text), is_held_out in zip(rows, held_out_mask):
        token_counts = [counts[ngram[2]] for ngram in trigrams(text)]
        base_score = sum(
            math.log10((count + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        expected.append(
            (
                doc_id,
                is_held_out,
                len(token_counts),
                sum(map(bool, token_counts)),
                counts.total(),
                base_score,
            )
        )

    scores = score_texts(
        corpus(spark, rows), F.col("doc_id") % 5 == 0, shard_bytes=5000
    )
    assert_same_rows(scores.drop("score", "perplexity"), expected)
    expected_scores = sorted(
        reference_log_probs(train_texts, [text for _, text in rows])
    )
    assert sorted(
        score for (score,) in collect_tuples(scores.select("score"))
    ) == pytest.approx(expected_scores, rel=0.01)
    model_score, base_score = (
        scores.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert model_score > 0.75 * base_score
    assert_same_rows(
        score_texts(corpus(spark, rows, 1), F.col("doc_id") % 5 == 0), scores
    )


def test_text_probabilities_sum_to_one(spark):
    texts = [""]
    for text in texts:
        texts += [
            f"{text} {word}" for word in ("a", "unknown") if len(text.split()) < 13
        ]
    rows = [*enumerate(texts), *((-1, text) for text in ["a", "", "a a", "a", ""] * 4)]
    scores = score_texts(corpus(spark, rows), F.col("doc_id") >= 0).filter("held_out")
    assert 0.999 < scores.agg(F.sum(F.pow(10, "score"))).first()[0] < 1 + 1e-9


def test_handles_empty_training_set_and_empty_input(spark):
    long_text = generate_markov_text(random.Random(1), 300_000)
    scores = score_texts(corpus(spark, [(1, long_text), (2, None)]), F.lit(True))
    assert_same_rows(
        scores,
        [(1, True, 300_001, 0, 0, 0.0, 0.0, 1.0), (2, True, 1, 0, 0, 0.0, 0.0, 1.0)],
    )
    assert score_texts(corpus(spark, []), F.lit(False)).count() == 0


def test_query_holds_out_ten_percent_and_beats_unigram_baseline(spark, sample_book):
    scores = language_model_scores(spark, sample_book).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 10 == 0)
        for row in scores
    )
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0
