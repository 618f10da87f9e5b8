from collections import Counter
from datetime import date

import pytest

from tests.support import (
    DuckDBRunner,
    assert_counts_within_tolerance,
    assert_same_rows,
    assert_uniform,
    create_df,
    collect_tuples,
)
from tradeloom import Book, Settings
from tradeloom.functions.draws import Draws
from tradeloom.operators import sampling
from tradeloom.operators.frequencies import Frequencies
from tradeloom.operators.ordering import number_in_groups, number_rows
from tradeloom.settings import DaySpan
from tradeloom.synthetic import queries

DRAWS = Draws(1, "test", "id")


@pytest.mark.parametrize(
    ("count", "fraction", "chosen"),
    [
        (0, 0.5, 0),
        (9, 0.05, 0),
        (10, 0.05, 1),
        (30, 0.05, 2),
        (5, 0.5, 3),
        (1000, 1.0, 1000),
        (1000, 0.0, 0),
    ],
)
def test_exact_sample_size_rounds_half_up(spark, count, fraction, chosen):
    df = spark.range(count)
    assert (
        df.filter(sampling.exact_sample_condition(df, fraction, DRAWS)).count()
        == chosen
    )


def test_range_narrowing_finds_same_cutoff_as_direct_sort(spark, monkeypatch):
    df = spark.range(200_001)
    expected_df = df.filter(sampling.exact_sample_condition(df, 0.01, DRAWS))
    monkeypatch.setattr(sampling, "_SORTABLE_TICKETS", 2)
    assert_same_rows(
        df.filter(sampling.exact_sample_condition(df, 0.01, DRAWS)), expected_df
    )
    assert_uniform(
        [row_id // 20_001 for (row_id,) in collect_tuples(expected_df)], range(10)
    )


def test_exact_sample_rejects_duplicate_keys(spark):
    with pytest.raises(ValueError, match="unique key"):
        sampling.exact_sample_condition(
            spark.range(10).selectExpr("0L AS id"), 0.5, DRAWS
        )


def test_duplicate_rows_are_sampled_individually(spark):
    df = spark.range(6000).selectExpr("if(id % 3 = 0, NULL, id) AS n")
    sample = [
        n for (n,) in collect_tuples(sampling.sample_exact_fraction(df, 0.5, seed=1))
    ]
    assert len(sample) == 3000
    assert_counts_within_tolerance(
        [n is None for n in sample], {True: 1000, False: 2000}
    )


def test_allocation_sample_is_exact_and_reproducible(spark, odd_book):
    allocations_df = Book(spark, odd_book).allocations
    sample = Counter(collect_tuples(queries.sample_exact_fraction(spark, odd_book)))
    assert sample.total() == (allocations_df.count() + 10) // 20
    assert sample <= Counter(collect_tuples(allocations_df))
    assert sample == Counter(
        collect_tuples(
            sampling.sample_exact_fraction(allocations_df.repartition(3), 0.05, seed=42)
        )
    )
    assert sample != Counter(
        collect_tuples(queries.sample_exact_fraction(spark, odd_book, Settings(seed=1)))
    )


def test_daily_pools_sample_ten_percent_of_small_master(spark, odd_book):
    db = DuckDBRunner(odd_book, pools=queries.sample_daily_pool(spark, odd_book))
    candidate_count = db.value("SELECT count(lei) FROM entity_master")
    days = db.column("SELECT DATE '2024-06-12' + unnest(range(61))::INT")
    assert_counts_within_tolerance(
        db.column("SELECT pool_date FROM pools"),
        dict.fromkeys(days, candidate_count / 10),
    )
    db.assert_same(
        "FROM pools",
        """SELECT DISTINCT pool_date, uid, m.lei, m.legalname, m.bank_entered_datetime
           FROM pools JOIN entity_master m USING (uid) WHERE m.lei IS NOT NULL""",
    )


def test_daily_samples_of_large_table_reach_cap_and_are_uniform(spark):
    date_range = DaySpan(date(2024, 1, 1), date(2024, 1, 10))
    sample = collect_tuples(
        sampling.sample_each_day(
            spark.range(100_000), "id", date_range, "day", 0.1, 500, seed=1
        )
    )
    assert list(Counter(row[1] for row in sample).values()) == [500] * 10
    assert_uniform([row[0] // 10_000 for row in sample], range(10))
    assert len({row[0] for row in sample}) > 4700


def test_pairs_are_sampled_uniformly_from_both_tables(spark, odd_book):
    db = DuckDBRunner(
        odd_book, pairs=queries.sample_pairs_with_replacement(spark, odd_book)
    )
    assert db.column("SELECT draw_no FROM pairs ORDER BY ALL") == list(range(1, 32_401))
    block_columns = "block_trade_id, tradedatetime, block_lei"
    assert_uniform(
        db.rows(f"SELECT {block_columns} FROM pairs"),
        db.rows(f"SELECT {block_columns} FROM block_trades"),
    )
    assert_uniform(
        db.rows("SELECT uid, lei FROM pairs"),
        db.rows("SELECT uid, lei FROM entity_master WHERE lei <> ''"),
    )


def test_sampling_from_empty_table_returns_nulls_and_no_pairs(spark):
    empty_candidates = number_rows(create_df(spark, "value string", []))
    assert collect_tuples(
        sampling.pick(spark.range(1), empty_candidates, DRAWS.bits("pick"))
    ) == [(0, None)]
    assert (
        sampling.sample_with_replacement(
            10, 1, number_rows(spark.range(3)), empty_candidates
        ).count()
        == 0
    )


def test_pick_in_group_samples_only_from_matching_group(spark, like_a_cluster):
    candidates_df = create_df(
        spark,
        "g string, value int",
        [("a", 1), ("a", 2), ("a", None), ("b", 3), (None, 4)],
    )
    df = spark.range(6000).selectExpr("id", "array('a', 'b', NULL)[id % 3] AS g")
    sampled_df = sampling.pick_in_group(
        df, number_in_groups(candidates_df, ["g"], ["value"]), ["g"], DRAWS.bits("pick")
    )
    expected = {
        ("a", 1): 667,
        ("a", 2): 667,
        ("a", None): 667,
        ("b", 3): 2000,
        (None, None): 2000,
    }
    assert_counts_within_tolerance(
        collect_tuples(sampled_df.select("g", "value")), expected
    )


def test_sampled_values_follow_observed_frequencies(spark):
    observed_df = create_df(
        spark,
        "g int, value string",
        [(1, "x")] * 70 + [(1, "y")] + [(1, None)] * 9 + [(None, "z")] * 20,
    )
    df = spark.range(10_000).selectExpr("id", "if(id % 2 = 0, 1, NULL) AS g")
    sampled_df = Frequencies(observed_df, ["value"], ["g"]).draw(df, DRAWS.bits("draw"))
    assert sampled_df.columns == ["id", "g", "value"] and sampled_df.count() == 10_000
    assert_counts_within_tolerance(
        [value for *_, value in collect_tuples(sampled_df)],
        {"x": 4375, "y": 62.5, None: 562.5, "z": 5000},
    )
