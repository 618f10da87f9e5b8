from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, executed_plan, create_df
from tradeloom import Book
from tradeloom.functions.draws import ROW_KEY
from tradeloom.operators.joins import (
    attach_summary,
    common_keys,
    flag_matches,
    flag_possible_matches,
    null_where_key_in,
    salted_join,
    skew_join,
)
from tradeloom.quality import rules
from tradeloom.sources.scratch import materialize
from tradeloom.trades.links import attach_block, attach_block_time


@pytest.fixture
def rows(spark):
    return create_df(
        spark, "key string, n int", [("a", 1), ("", 2), (None, 3), ("b", 4)]
    )


@pytest.fixture
def other(spark):
    return create_df(
        spark, "key string, m int", [("a", 10), ("a", 11), ("", 20), (None, 30)]
    )


def test_skew_join_matches_null_keys_only_when_enabled(rows, other):
    matches = [("a", 1, 10), ("a", 1, 11), ("", 2, 20)]
    assert_same_rows(skew_join(rows, other, "key"), matches)
    assert_same_rows(
        skew_join(rows, other, "key", nulls_match=True), [*matches, (None, 3, 30)]
    )
    assert_same_rows(skew_join(rows, other, "key", "left_anti"), [(None, 3), ("b", 4)])


def test_flag_matches_does_not_fan_out_on_duplicate_keys(rows, other):
    flagged_df = flag_matches(rows, other, "key", "found").select("n", "found")
    assert_same_rows(flagged_df, [(1, True), (2, True), (3, False), (4, False)])


def test_null_where_key_in_nulls_columns_for_matching_keys(rows, other):
    result_df = null_where_key_in(
        rows, other.filter("m > 11"), "key", ["n"], also="key = 'b'"
    )
    assert_same_rows(result_df, [("a", 1), ("", None), (None, 3), ("b", None)])


def test_attach_summary_avoids_join(rows):
    result_df = attach_summary(rows.select("n"), rows.agg(F.sum("n").alias("total")))
    assert_same_rows(result_df, [(n, 10) for n in (1, 2, 3, 4)])
    assert "Join" not in executed_plan(result_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_skew_join_splits_skewed_partition_when_plain_join_does_not(
    spark, splits_small_partitions, how
):
    fact_df = spark.range(0, 90_000, numPartitions=16).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS key", "rand(1) AS x"
    )
    fact_df = fact_df.withColumn("key", F.nullif("key", F.lit("1")))
    lookup_df = fact_df.filter("x < 0.5").groupBy("key").agg(F.min("x").alias("lowest"))

    def get_aggregation_plan(joined_df):
        return executed_plan(joined_df.groupBy("key").agg(F.max(F.struct("*"))))

    assert "skew=true" in get_aggregation_plan(
        skew_join(fact_df, lookup_df, "key", how)
    )
    assert "skew=true" not in get_aggregation_plan(fact_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_hot_keys_and_matches_plain_join(
    spark, like_a_cluster, how
):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    fact_df = spark.range(0, 150_000, numPartitions=24).selectExpr(key_expr, "id")
    lookup_df = spark.range(150_000).selectExpr("id div 2 AS key", "id AS partner")

    def get_count_and_checksum(joined_df):
        return joined_df.agg(
            F.count("*"), F.bit_xor(F.xxhash64(*joined_df.columns))
        ).first()

    salted_df = salted_join(fact_df, lookup_df, "key", how)
    assert get_count_and_checksum(salted_df) == get_count_and_checksum(
        fact_df.join(lookup_df, "key", how)
    )
    partition_counts_df = (
        salted_df.select("key", F.spark_partition_id())
        .distinct()
        .groupBy("key")
        .count()
        .filter("nvl(key, 0) = 0")
    )
    assert min(count for _, count in partition_counts_df.collect()) >= 4


def test_salted_join_matches_keys_of_different_types(spark, like_a_cluster):
    fact_df = spark.range(0, 50_000, numPartitions=8).selectExpr("int(id % 2) AS key")
    assert salted_join(fact_df, spark.range(2).toDF("key"), "key").count() == 50_000


@pytest.mark.parametrize(
    "allocation_id", ["string(id)", "'same'"], ids=["different rows", "identical rows"]
)
@pytest.mark.parametrize("pair", [partial(attach_block, columns=[]), attach_block_time])
def test_joining_duplicate_blocks_to_contiguous_allocations_avoids_skew(
    spark, like_a_cluster, pair, allocation_id
):
    allocations_df = spark.range(0, 66_000, numPartitions=8).selectExpr(
        "if(id < 6000, 'hot', string(id)) AS block_trade_id",
        f"{allocation_id} AS allocation_id",
    )
    blocks_df = spark.range(5900, 66_000).selectExpr(
        "if(id < 6000, 'hot', string(id)) AS block_trade_id",
        "TIMESTAMP_NTZ '2024-01-01' AS tradedatetime",
    )
    joined_df = pair(allocations_df, blocks_df)
    partition_sizes = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 660_000 and max(partition_sizes) < 3 * 660_000 / 8
    if ROW_KEY in joined_df.columns:
        assert joined_df.select(ROW_KEY).distinct().count() == 660_000


def test_salted_join_preserves_predicate_pushdown_and_column_pruning(
    spark, like_a_cluster
):
    fact_df = materialize(
        spark.range(60_000).selectExpr(
            "id % 2 AS key", "id", "id AS kept", "id AS unused"
        ),
        "facts",
    )
    joined_df = salted_join(
        fact_df, spark.range(2).toDF("key"), "key", spread_by=["id"]
    )
    plan = executed_plan(joined_df.filter("kept < 5").select("key"))
    assert "_salt" in plan and "LessThan(kept,5)" in plan and "unused" not in plan


def test_row_keying_and_block_join_shuffle_allocations_once(
    spark, sample_book, like_a_cluster
):
    book = Book(spark, sample_book)
    plan = executed_plan(attach_block_time(book.allocations, book.blocks)).partition(
        "== Initial Plan =="
    )[0]
    plan_above_scan = plan.partition("FileScan parquet [allocation_tradedatetime")[0]
    assert "SortMergeJoin" in plan_above_scan and plan_above_scan.count("Exchange") == 1


def test_duplicate_detection_avoids_skew_on_identical_booking_terms(spark):
    blocks_df = spark.range(1500).selectExpr(
        "string(id) AS block_trade_id",
        "TIMESTAMP_NTZ '2024-01-01 09:08:00' + INTERVAL '0.25' SECOND * id AS tradedatetime",
        *(
            f"{'1' if term in ('amount', 'price') else repr('same')} AS {term}"
            for term in rules.BOOKING_TERMS
        ),
    )
    assert rules.find_suspected_duplicates(blocks_df).selectExpr(
        "count(*)", "max(gap_seconds)"
    ).first() == (1_124_250, 374.75)
    pairs_df = rules.find_candidate_booking_pairs(blocks_df, 600)
    assert (
        max(
            count
            for _, count in pairs_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 3 * 1_124_250 / 8
    )


def test_common_keys_are_distinct_and_non_null(spark):
    left_df, right_df = (
        create_df(spark, "key int", zip(keys))
        for keys in ([1, 1, 2, None], [1, 1, 3, None])
    )
    assert_same_rows(common_keys(left_df, right_df, "key"), [(1,)])


@pytest.mark.parametrize(
    ("words", "most_flagged"), [(1, 5000), (64, 500), (2**19, 202)]
)
def test_flag_possible_matches_has_no_false_negatives_at_any_filter_size(
    spark, monkeypatch, words, most_flagged
):
    monkeypatch.setattr("tradeloom.operators.joins.FILTER_WORDS", words)
    df = spark.range(5000).selectExpr(
        "id", "nullif(id, 0) AS key", "if(id % 2 = 0, NULL, 'odd') AS kind"
    )
    flagged_df = flag_possible_matches(
        df, df.filter("id < 200").select("key", "kind"), "found"
    )
    assert (
        flagged_df.columns == [*df.columns, "found"]
        and flagged_df.filter("found IS NOT NULL").count() == 5000
    )
    flagged_ids = {row.id for row in flagged_df.filter("found").collect()}
    assert flagged_ids >= set(range(200)) and len(flagged_ids) <= most_flagged
    assert (
        flag_possible_matches(df, df.select("key").limit(0), "found")
        .filter("NOT found")
        .count()
        == 5000
    )
