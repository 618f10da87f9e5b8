"""Tests for toxicity scoring. The insults and their obfuscated forms are synthetic test data."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    create_labels_df,
    random_words,
    random_text,
)
from tests.support import assert_same_rows, collect_tuples
from tradeloom.llm.deobfuscation import Deobfuscator, count_ngrams, build_lattice
from tradeloom.llm.queries import read_table, toxicity_scores
from tradeloom.llm.toxicity import LEAK_PROBABILITY, ToxicityModel

INSULTS = ["nitwit", "oaf", "buffoon", "dullard"]
OBFUSCATION_CASES = {
    "n1tw1t": "nitwit",
    "n!tw!7": "nitwit",
    "du11@rd": "dullard",
    "BUFF00N": "buffoon",
    "n i t w i t": "nitwit",
    "d.u.l.l.a.r.d": "dullard",
    "0-a-f": "oaf",
    "niiiiitwit": "nitwit",
    "buffffooooon": "buffoon",
    "dull*rd": "dullard",
    "o a f n 1 t w 1 t": "oaf nitwit",
    "oaf!!!": "oaf!!!",
}


def example(rng, is_toxic):
    words = random_words(rng, 30) + rng.sample(INSULTS, 2 * is_toxic)
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    # One toxic text is heavily duplicated; the model must not learn its benign words as toxic.
    rows = [(n, example(rng, n % 5 == 0)) for n in range(400)]
    rows += [(n, "that oaf from uxbridge") for n in range(400, 450)]
    labels = [(n, int(n % 5 == 0 or n >= 400)) for n in range(450)] + [
        (None, 1),
        (9001, 1),
        (9002, None),
        (9004, 0),
    ]
    return ToxicityModel.fit(
        corpus(spark, rows + EDGE_CASE_ROWS), create_labels_df(spark, labels)
    )


def test_character_ngrams_do_not_cross_word_boundaries():
    expected = Counter()
    for word in ["abcde", "ab", "z", "ab"]:
        symbols = [0, 0, 0, *(ord(letter) - 96 for letter in word), 0]
        expected.update(zip(symbols, symbols[1:], symbols[2:], symbols[3:]))
    counts = count_ngrams(pa.array(["ABcde, ab", None, "z1ab"])).reshape([32] * 4)
    assert {
        tuple(ngram): counts[tuple(ngram)] for ngram in np.argwhere(counts).tolist()
    } == expected


def test_restores_obfuscated_text_and_preserves_plain_text(model):
    plain_texts = ["pay $15.50 in 2024 - a b", "日本語 привет", ""]
    restored = model.deobfuscator.restore(
        pa.array(
            [*(f"(é) {text}, so" for text in OBFUSCATION_CASES), *plain_texts, None]
        )
    )
    assert restored.to_pylist() == [
        *(f"(é) {text}, so" for text in OBFUSCATION_CASES.values()),
        *plain_texts,
        "",
    ]


def test_decode_finds_highest_scoring_lattice_path():
    rng = random.Random(1)
    decoder = Deobfuscator(count_ngrams(pa.array([random_text(rng, 3000)])))
    for _ in range(100):
        noisy_text = "".join(rng.choices("abbt10!$. *", k=7))
        best_scores = {}
        for path in product(*build_lattice(noisy_text, True)):
            text = "".join(candidate for candidate, _ in path)
            score = decoder.advance(0, f"{text} ")[1] - sum(cost for _, cost in path)
            best_scores[text] = max(score, best_scores.get(text, score))
        assert best_scores[decoder.decode("", noisy_text)] == pytest.approx(
            max(best_scores.values())
        )


def test_drop_toxic_detects_obfuscated_insults_at_any_position_and_keeps_clean_rows(
    spark, model
):
    rng = random.Random(2)
    toxic_rows = [
        (1, f"{random_text(rng, 20)} {text} {random_text(rng, 5)}")
        for text in OBFUSCATION_CASES
    ]
    toxic_rows += [(2, f"{random_text(rng, 200_000)} nitwit"), (None, "oaf")]
    clean_rows = [(3, random_text(rng, 500)) for _ in range(50)]
    clean_rows += [(4, "that man from uxbridge"), (5, "a " * 20_000), *EDGE_CASE_ROWS]
    assert_same_rows(
        model.drop_toxic(corpus(spark, toxic_rows + clean_rows)),
        corpus(spark, clean_rows),
    )
    assert_same_rows(
        model.score(corpus(spark, EDGE_CASE_ROWS)),
        [(doc_id, LEAK_PROBABILITY) for doc_id, _ in EDGE_CASE_ROWS],
    )


def test_fit_and_score_handle_empty_input(spark):
    untrained_model = ToxicityModel.fit(corpus(spark, []), create_labels_df(spark, []))
    assert collect_tuples(untrained_model.score(corpus(spark, [(1, "n1twit")]))) == [
        (1, pytest.approx(LEAK_PROBABILITY))
    ]
    assert untrained_model.score(corpus(spark, [])).collect() == []


def test_toxicity_scores_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions_df = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    rows = predictions_df.collect()
    assert np.mean([row.predicted for row in rows if not row.toxic]) < 0.01
    # Some low-quality documents are labelled toxic even though their text no longer contains an insult.
    assert np.mean([row.predicted for row in rows if row.toxic and row.quality]) > 0.95
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.85
