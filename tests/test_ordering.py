import math
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, collect_tuples
from tradeloom.functions.draws import ROW_KEY
from tradeloom.operators import copies, ordering
from tradeloom.operators.ordering import GROUP_SIZE, NUMBER

EDGE_CASE_ROWS = [
    *[("hot", "", -0.0)] * 900,
    *[(None, "x", 0.0), ("x", None, 0.0), ("x", None, -0.0), (None, None, None)] * 2,
    *((f"row {number}", None, number / 2) for number in range(1800)),
]


@pytest.fixture
def rows(spark):
    return create_df(spark, "a string, b string, x double", EDGE_CASE_ROWS)


def count_rows_with_sign(records):
    return Counter(
        (a, b, x, x is not None and math.copysign(1, x)) for a, b, x, *_ in records
    )


@pytest.mark.parametrize(
    "identify", [copies.with_row_key, lambda df: ordering.number_rows(df).rows]
)
def test_row_ids_are_unique_and_depend_only_on_values(
    rows, identify, configure, monkeypatch
):
    baseline_rows = collect_tuples(identify(rows))
    assert count_rows_with_sign(baseline_rows) == count_rows_with_sign(EDGE_CASE_ROWS)
    assert len({row[-1] for row in baseline_rows}) == len(EDGE_CASE_ROWS)

    configure({"spark.sql.shuffle.partitions": "37"})
    monkeypatch.setattr(copies, "RUN_LENGTH", 100)
    assert copies.split_hot_slices(rows).hot is not None
    skew_path_rows = collect_tuples(identify(rows.orderBy(F.desc("x")).repartition(5)))
    assert sorted(map(repr, skew_path_rows)) == sorted(map(repr, baseline_rows))


def test_skew_handling_preserves_row_keys_on_hash_collision(rows, monkeypatch):
    monkeypatch.setattr(
        copies,
        "fingerprint",
        lambda *_: F.xxhash64(F.length("a") <= 3, F.nullif("x", F.lit(0.0))),
    )
    baseline_df = copies.with_row_key(rows)
    monkeypatch.setattr(copies, "RUN_LENGTH", 100)
    assert_same_rows(copies.with_row_key(rows), baseline_df)
    assert baseline_df.select(ROW_KEY).distinct().count() == len(EDGE_CASE_ROWS)


@pytest.mark.parametrize(
    "identify", [copies.with_row_key, lambda df: ordering.number_rows(df).rows]
)
def test_heavily_duplicated_row_is_distributed_across_partitions(
    spark, identify, like_a_cluster
):
    df = spark.range(600_000).selectExpr("if(id % 3 = 0, 0, id) AS n")
    partition_sizes = [
        size
        for _, size in identify(df).groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 600_000 and max(partition_sizes) < 100_000


def test_row_numbers_have_no_gaps(rows):
    numbered_df, row_count = ordering.number_rows(rows)
    assert sorted(row[-1] for row in collect_tuples(numbered_df)) == list(
        range(1, row_count + 1)
    )
    assert ordering.number_rows(rows.limit(0)).size == 0


def test_repeat_rows_handles_counts_above_run_length(spark, monkeypatch):
    monkeypatch.setattr(copies, "RUN_LENGTH", 3)
    repeated_df = copies.repeat_rows(spark.range(9), "id", "copy")
    assert_same_rows(
        repeated_df,
        [(count, index + 1) for count in range(9) for index in range(count)],
    )


def test_running_totals_accumulate_across_partitions(spark, like_a_cluster):
    df = spark.range(500).selectExpr("id", "id * 7 % 13 AS amount")
    order_by = [F.desc("amount"), "id"]
    result_df, totals = ordering.running_totals(
        df, order_by, position=F.lit(1), so_far=F.col("amount")
    )
    sorted_rows = sorted(collect_tuples(df), key=lambda row: (-row[1], row[0]))
    cumulative_sums = list(accumulate(amount for _, amount in sorted_rows))
    assert_same_rows(
        result_df,
        [
            (*row, position + 1, cumulative_sums[position])
            for position, row in enumerate(sorted_rows)
        ],
    )
    assert totals == {"position": 500, "so_far": cumulative_sums[-1]}


def test_each_group_is_numbered_from_one(spark, like_a_cluster):
    df = spark.range(600).selectExpr(
        "id", "CASE WHEN id < 400 THEN 'hot' WHEN id < 599 THEN NULL ELSE '' END AS g"
    )
    numbered_df = ordering.number_in_groups(df, ["g"], ["id"]).select(
        "g", NUMBER, GROUP_SIZE
    )
    group_sizes = {"hot": 400, None: 199, "": 1}
    assert_same_rows(
        numbered_df,
        [
            (group, n + 1, size)
            for group, size in group_sizes.items()
            for n in range(size)
        ],
    )


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_rows_per_group(spark, limit):
    df = spark.range(0, 4002, numPartitions=4).selectExpr("id", "id < 2 AS small")
    top_df = ordering.top_per_group(df, ["small"], [F.desc("id")], limit)
    assert_same_rows(
        top_df,
        [(1, True, 1), (0, True, 2), *((4001 - n, False, n + 1) for n in range(limit))],
    )


def test_last_per_key_takes_all_values_from_latest_row(spark):
    df = create_df(
        spark,
        "k int, time int, line int, text string",
        [(1, None, 9, "a"), (1, 5, 1, "b"), (1, 5, 2, None)],
    )
    assert collect_tuples(
        ordering.last_per_key(df, ["k"], ["time", "line"], n=F.count("*"))
    ) == [(1, 5, 2, None, 3)]


def test_last_per_key_preserves_value_column_order_when_sorting_by_all_columns(spark):
    df = create_df(
        spark,
        "a int, k int, b int",
        [(9, 1, None), (1, 1, 2), (None, 1, 2), (1, 1, 2), (None, None, None)],
    )
    result_df = ordering.last_per_key(df, ["k"], ["b", "k", "a"], n=F.count("*"))
    assert result_df.columns == ["k", "a", "b", "n"]
    assert_same_rows(result_df, [(1, 1, 2, 4), (None, None, None, 1)])
