import random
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
from tests.support import collect_tuples
from tradeloom.llm.crf import ChainModel, Chains, fit_chain_model
from tradeloom.llm.quality import FEATURES, QualityModel, extract_line_features
from tradeloom.llm.queries import quality_scores, read_labels

LENGTHS = np.array([4, 0, 1, 3])


def build_model(parameters):
    return ChainModel(parameters[:6].reshape(3, 2), parameters[6:].reshape(2, 2))


def test_marginals_likelihood_and_gradient_match_brute_force():
    rng = np.random.default_rng(0)
    chains = Chains(rng.normal(size=(8, 2)), LENGTHS)
    parameters = rng.normal(size=10)
    model = build_model(parameters)
    labellings = np.array(list(product([0, 1], repeat=8)))
    scores = labellings @ chains.features @ model.weights[0]
    for row in (1, 2, 3, 6, 7):
        scores += model.transitions[labellings[:, row - 1], labellings[:, row]]
        scores += labellings[:, row] * (chains.features[row - 1] @ model.weights[1])
        scores += labellings[:, row - 1] * (chains.features[row] @ model.weights[2])
    probabilities = np.exp(scores) / np.exp(scores).sum()
    assert model.marginals(chains) == pytest.approx(probabilities @ labellings)
    loss, gradient = model.loss(chains, labellings[150])
    assert loss == pytest.approx(-np.log(probabilities[150]))
    perturbed_losses = [
        build_model(parameters + 1e-7 * step).loss(chains, labellings[150])[0]
        for step in np.eye(10)
    ]
    numerical_gradient = (np.array(perturbed_losses) - loss) / 1e-7
    assert gradient == pytest.approx(numerical_gradient, abs=1e-4)


def test_sequence_context_improves_accuracy_on_noisy_features():
    rng = np.random.default_rng(1)
    labels = np.cumsum(rng.random(8000) < 0.05) % 2 == 1
    features = np.column_stack([labels + rng.normal(size=8000), np.ones(8000)])

    def held_out_accuracy(chain_length):
        lengths = np.full(4000 // chain_length, chain_length)
        model = fit_chain_model(Chains(features[:4000], lengths), labels[:4000])
        return np.mean(
            (model.marginals(Chains(features[4000:], lengths)) > 0.5) == labels[4000:]
        )

    assert held_out_accuracy(40) > held_out_accuracy(1) + 0.12


def test_line_features():
    lines = extract_line_features(pa.array(["  AB ab 1 |.\n\n ab ab 1 |.", None, "x"]))
    assert lines.counts.tolist() == [2, 0, 1] and lines.sizes.tolist() == [10, 10, 1]
    first, second, _ = (dict(zip(FEATURES, row)) for row in lines.features)
    assert first["capitals"] ** 2 == pytest.approx(0.2) and first[
        "dividers"
    ] ** 2 == pytest.approx(0.1)
    assert (
        first["stutters"],
        first["repeated_words"],
        first["words_without_letters"],
    ) == (0.25, 0.25, 0.5)
    assert (
        first["ends_a_sentence"],
        first["repeats_last_line"],
        second["repeats_last_line"],
    ) == (1, 0, 1)


def test_classifies_lines_and_weights_scores_by_length(spark):
    rng = random.Random(0)

    def make_good_line(num_words=20):
        return random_text(rng, num_words).capitalize() + "."

    def make_bad_line(num_words=20):
        return " | ".join(random_words(rng, num_words))

    lines = [
        (
            [make_good_line(), make_good_line(), make_good_line()]
            if n % 3
            else rng.sample([make_good_line(), make_bad_line(), make_bad_line()], 3)
        )
        for n in range(300)
    ]
    rows = list(enumerate(map("\n".join, lines)))
    labels = create_labels_df(
        spark,
        [(n, min(n % 3, 1)) for n in range(300)] + [(None, 1), (9001, 0), (9002, None)],
    )
    model = QualityModel.fit(corpus(spark, rows + EDGE_CASE_ROWS), labels)
    mixed_lines = [make_good_line(60), make_bad_line(10), make_good_line(30)]
    long_text = "\n".join(
        [
            *(make_good_line() for _ in range(3000)),
            *(make_bad_line() for _ in range(9000)),
        ]
    )
    docs = corpus(spark, [(1, "\n".join(mixed_lines)), (2, long_text), *EDGE_CASE_ROWS])
    results = {row.doc_id: row for row in model.score(docs).collect()}
    assert [score > 0.5 for score in results[1].line_scores] == [True, False, True]
    assert results[1].score == pytest.approx(
        np.average(results[1].line_scores, weights=list(map(len, mixed_lines)))
    )
    assert 0.1 < results[2].score < 0.3
    assert results[9001].score == results[9002].score == results[9003].score == 0
    assert all(0 <= row.score <= 1 for row in results.values())


def test_handles_empty_training_set_and_empty_input(spark):
    model = QualityModel.fit(corpus(spark, []), create_labels_df(spark, []))
    assert (
        collect_tuples(model.score(corpus(spark, [(1, "a line")] * 2)))
        == [(1, 0.5, [0.5])] * 2
    )
    assert model.score(corpus(spark, [])).count() == 0


def test_query_held_out_accuracy(spark, sample_book):
    labels = read_labels(spark, sample_book, "quality")
    predictions_df = (
        quality_scores(spark, sample_book).filter("held_out").join(labels, "doc_id")
    )
    positive_rate_by_label = dict(
        predictions_df.groupBy("label").avg("predicted").collect()
    )
    assert positive_rate_by_label[0] < 0.1 and positive_rate_by_label[1] > 0.97
