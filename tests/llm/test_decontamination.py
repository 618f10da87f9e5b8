import random
import re
from itertools import combinations

import pyarrow.parquet as pq

from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    random_words,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_tuples
from tradeloom.llm import decontamination
from tradeloom.llm.decontamination import (
    SEED_MASKS,
    MIN_MATCHES,
    WINDOW_WORDS,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tradeloom.llm.queries import contaminated_documents


def create_benchmark_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "item_id bigint, text string", rows)
    )


def max_window_matches(doc, item):
    max_matches = 0
    for shift in range(-len(item), len(doc)):
        matches = [
            0 <= shift + i < len(doc) and doc[shift + i] == word
            for i, word in enumerate(item)
        ]
        if sum(matches) > max_matches:
            max_matches = max(
                max_matches,
                *(sum(matches[i : i + WINDOW_WORDS]) for i in range(len(item))),
            )
    return max_matches


def test_seed_masks_cover_all_allowed_mismatch_patterns():
    placements = [
        {shift + i for i, char in enumerate(mask) if char == "#"}
        for mask in SEED_MASKS
        for shift in range(WINDOW_WORDS - len(mask) + 1)
    ]
    for mismatches in combinations(range(WINDOW_WORDS), WINDOW_WORDS - MIN_MATCHES):
        assert any(placement.isdisjoint(mismatches) for placement in placements)


def test_overlaps_match_brute_force(spark, like_a_cluster, monkeypatch):
    rng = random.Random(0)
    items = [random_words(rng, length) for length in (5, 7, 12, 13, 14, 16, 16, 20, 40)]
    docs = []
    for _ in range(400):
        mutation_rate, item = (
            rng.choice([0, 0.1, 0.2, 0.3]),
            rng.choice(items)[rng.choice([0, 0, 2]) :],
        )
        mutated_item = [
            "other" if rng.random() < mutation_rate else word for word in item
        ]
        prefix, suffix = (random_words(rng, rng.choice([0, 9])) for _ in range(2))
        docs.append(prefix + mutated_item + suffix)
    scored_pairs = [
        (i, j, max_window_matches(doc, item))
        for i, doc in enumerate(docs)
        for j, item in enumerate(items)
    ]
    expected = [
        (i, j, matches)
        for i, j, matches in scored_pairs
        if matches >= min(MIN_MATCHES, len(items[j])) >= 7
    ]
    assert 100 < len(expected) < 300
    docs_df = corpus(spark, enumerate(",\n".join(doc).upper() for doc in docs))
    benchmark = create_benchmark_df(spark, enumerate(map(" ".join, items)))
    for filter_bits in (2**28, 64):
        monkeypatch.setattr(decontamination, "_MOST_FILTER_BITS", filter_bits)
        assert_same_rows(
            find_overlaps(docs_df, benchmark).select(
                "doc_id", "item_id", "matched_words"
            ),
            expected,
        )


def test_handles_edge_case_rows_and_passage_at_end_of_long_text(spark, like_a_cluster):
    rng = random.Random(1)
    item = random_text(rng, 20)
    contaminated_rows = [
        (1, f"{random_text(rng, 200_000)} {item}"),
        (None, item),
        (9004, item),
        (9004, item),
    ]
    docs = corpus(spark, contaminated_rows + EDGE_CASE_ROWS)
    benchmark = create_benchmark_df(
        spark, [(4, item), (3, item), (3, item), (5, None), (None, "")]
    )
    expected = [(doc_id, True, 2, 3, 16) for doc_id, _ in contaminated_rows] + [
        (row[0], False, 0, None, 0) for row in EDGE_CASE_ROWS
    ]
    assert_same_rows(flag_contaminated(docs, benchmark), expected)
    assert_same_rows(drop_contaminated(docs, benchmark), corpus(spark, EDGE_CASE_ROWS))


def test_empty_tables(spark):
    assert drop_contaminated(
        corpus(spark, EDGE_CASE_ROWS), create_benchmark_df(spark, [])
    ).count() == len(EDGE_CASE_ROWS)
    assert (
        flag_contaminated(
            corpus(spark, []), create_benchmark_df(spark, [(1, "a b c d e f g h")])
        ).count()
        == 0
    )


def test_query_flags_all_verbatim_matches_with_high_precision(spark, sample_book):
    def read_normalized_texts(table):
        columns = pq.read_table(f"{sample_book}/{table}.parquet").to_pydict().values()
        return {
            key: " ".join(re.findall(r"\w+", text.lower()))
            for key, text, *_ in zip(*columns)
        }

    items = read_normalized_texts("benchmark").values()
    verbatim_ids = {
        doc_id
        for doc_id, text in read_normalized_texts("documents").items()
        if any(item in text for item in items)
    }
    flagged_ids = {
        row[0]
        for row in collect_tuples(
            contaminated_documents(spark, sample_book).filter("contaminated")
        )
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.3 * len(verbatim_ids)
    )
