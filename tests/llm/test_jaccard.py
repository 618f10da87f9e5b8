import random
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    corpus,
    random_words,
    random_text,
    split_words,
)
from tests.support import assert_same_rows
from tradeloom.llm.jaccard import JaccardJoin
from tradeloom.llm.queries import similar_documents


def brute_force_jaccard(rows, join):
    size = join.shingle_words
    threshold = Fraction(str(join.threshold))
    doc_words = [split_words(text) for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + size])
            for i in range(max(len(words) - size + 1, bool(words)))
        }
        for words in doc_words
    ]
    components = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if shingle_sets[a] and len(
            shingle_sets[a] & shingle_sets[b]
        ) >= threshold * len(shingle_sets[a] | shingle_sets[b]):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            if components[a] is not components[b]:
                for member in (merged := components[a] | components[b]):
                    components[member] = merged
    min_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return [
        (row[0], len(shingles), min_id, degree)
        for row, shingles, min_id, degree in zip(rows, shingle_sets, min_ids, degrees)
    ]


def generate_near_duplicates(rng):
    """Generate texts by repeatedly applying small edits, so many pairs fall near any similarity threshold."""
    texts = []
    for length in (3, 8, 25, 60, 60, 150):
        variants = [random_words(rng, length)]
        for _ in range(45):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 2)):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randint(0, 2)] = random_words(
                    rng, rng.randint(0, 2)
                )
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(4, 0.85),
        JaccardJoin(5, 0.8, stripe_sets=6, shard_bytes=8000),
        JaccardJoin(1, 0.5, stripe_shingles=500),
    ],
    ids=["one tile per block", "small tiles and shards", "low threshold"],
)
def test_components_and_link_counts_match_brute_force(spark, join):
    rows = generate_near_duplicates(random.Random(join.shingle_words)) + EDGE_CASE_ROWS
    docs = corpus(spark, rows)
    expected = brute_force_jaccard(rows, join)
    assert_same_rows(join.components(docs, count_links=True), expected)
    assert_same_rows(join.components(docs), [row[:3] for row in expected])


def test_threshold_is_inclusive_and_links_are_not_transitive(spark):
    common = [f"w{i}" for i in range(17)]
    rows = [
        (1, " ".join([*common, "a", "b", "c"])),
        (2, " ".join([*common, "d", "e", "f"])),
        (3, " ".join(common)),
        (4, " ".join([*common, "g", "h", "i", "j"])),
        (5, " ".join([*common, "k", "l", "m", "n"])),
    ]
    expected = [
        (1, 20, 1, 1),
        (2, 20, 1, 1),
        (3, 17, 1, 2),
        (4, 21, 4, 0),
        (5, 21, 5, 0),
    ]
    assert_same_rows(
        JaccardJoin(1, 0.85).components(corpus(spark, rows), count_links=True), expected
    )


def test_counts_links_in_large_component_without_pairwise_comparison(
    spark, like_a_cluster
):
    text = random_text(random.Random(2), 30)
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", f"concat('{text} ', id) AS text"
    )
    summary = (
        JaccardJoin()
        .components(docs, count_links=True)
        .groupBy("component_id", "n_links")
        .count()
    )
    assert_same_rows(summary, [(0, 39_999, 40_000)])


def test_connects_many_randomly_edited_copies_with_linear_work(spark):
    rng = random.Random(4)
    sets_in_tiles = spark.sparkContext.accumulator(0)

    class CountingJoin(JaccardJoin):
        def _tile_summary(self, rows):
            sets_in_tiles.add(len(rows))
            return super()._tile_summary(rows)

    original, rows = random_words(rng, 300), []
    for doc_id in range(4000):
        edit_positions = set(rng.sample(range(300), 2))
        rows.append(
            (
                doc_id,
                " ".join(
                    str(doc_id) if i in edit_positions else word
                    for i, word in enumerate(original)
                ),
            )
        )
    components = CountingJoin(stripe_sets=50).components(corpus(spark, rows))
    assert_same_rows(components.groupBy("component_id").count(), [(0, 4000)])
    # An all-pairs stripe comparison would replicate each set to about 75 tiles per block.
    assert sets_in_tiles.value < 8 * 4000


def test_keeps_one_full_row_per_component(spark):
    long_text = random_text(random.Random(3), 200_000)
    docs = corpus(
        spark,
        [
            (2, long_text),
            (1, f"changed {long_text}"),
            (None, long_text),
            *EDGE_CASE_ROWS,
        ],
    )
    deduped_df = JaccardJoin().drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = {(1, f"changed {long_text}"), *EDGE_CASE_ROWS} - {
        (9005, "a REPEATED row, word for word")
    }
    assert_same_rows(deduped_df.select("doc_id", "text"), list(expected))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_corpus_without_words(spark, rows):
    assert_same_rows(
        JaccardJoin().components(corpus(spark, rows)),
        [(doc_id, 0, doc_id) for doc_id, _ in rows],
    )


def test_query_matches_reference_sql(spark, sample_book):
    assert_matches_sql(
        similar_documents(spark, sample_book), sample_book, "similar_documents"
    )
