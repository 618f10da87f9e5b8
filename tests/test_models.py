import math
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.checks import in_working_hours
from tests.support import (
    DuckDBRunner,
    assert_same_rows,
    create_df,
    get_shuffle_stats,
    collect_tuples,
    write_book,
)
from tradeloom import Book, Settings, Warehouse
from tradeloom.models import queries
from tradeloom.models.additive import fit_additive_model
from tradeloom.models.confirmations import (
    predict_days_to_confirmation,
    predict_unconfirmed_probability,
)
from tradeloom.models.counterparties import cluster_managers
from tradeloom.models.lookalike import LookalikeModel
from tradeloom.models.queries import TRAINING_CUTOFF
from tradeloom.sources.scratch import materialize


def test_additive_model_recovers_known_effects(spark):
    train_df = spark.range(60_000).selectExpr(
        "if(id % 2 = 0, 'x', NULL) AS a", "id % 3 AS b", "4 * (id % 2) + id % 3 AS y"
    )
    model = fit_additive_model(train_df, ["a", "b"], "y", logistic=False)
    test_df = create_df(
        spark,
        "a string, b long, expected double",
        [("x", 0, 0), (None, 2, 6), ("unseen", None, 3)],
    )
    for *_, expected, predicted in collect_tuples(model.predict(test_df, "predicted")):
        assert predicted == pytest.approx(expected, abs=0.01)


def test_additive_model_predicts_with_empty_training_set(spark):
    model = fit_additive_model(
        create_df(spark, "id long, y boolean", []), ["id"], "y", logistic=True
    )
    assert collect_tuples(model.predict(spark.range(1), "probability")) == [(0, 0.5)]


def test_predicts_missing_confirmations_on_holdout_set(spark, sample_book):
    predictions_df = queries.predict_missing_confirmation(spark, sample_book)
    sql = DuckDBRunner(sample_book, predicted=predictions_df)
    sql.assert_same(
        "SELECT * EXCLUDE (probability) FROM predicted",
        """SELECT allocation_id, allocation_tradedatetime, settlement_confirm_date IS NULL FROM trade_allocations
           WHERE (allocation_tradedatetime < '2024-05-01') IS NOT TRUE""",
    )
    sql.assert_all("predicted", "probability BETWEEN 0 AND 1")
    pdf = predictions_df.select("unconfirmed", "probability").toArrow().to_pandas()
    positive_count = pdf.unconfirmed.sum()
    auc = (
        pdf.probability.rank()[pdf.unconfirmed].mean() - (positive_count + 1) / 2
    ) / (len(pdf) - positive_count)
    assert auc > 0.72
    assert pdf.probability.mean() == pytest.approx(pdf.unconfirmed.mean(), abs=0.03)

    book = Book(spark, sample_book)
    masked_confirm_date = F.expr(
        "if(allocation_tradedatetime < '2024-05-01', settlement_confirm_date, NULL)"
    )
    masked_predictions_df = predict_unconfirmed_probability(
        book.allocations.withColumn("settlement_confirm_date", masked_confirm_date),
        book.blocks,
        TRAINING_CUTOFF,
    )
    assert_same_rows(
        masked_predictions_df.drop("unconfirmed"), predictions_df.drop("unconfirmed")
    )


def test_confirmation_delay_model_beats_mean_baseline_on_holdout_set(spark, odd_book):
    predictions_df = queries.predict_confirmation_delay(spark, odd_book)
    sql = DuckDBRunner(odd_book, predicted=predictions_df)
    delays_sql = """(SELECT allocation_id, trade_date, settlement_confirm_date::DATE - trade_date AS delay
                 FROM trade_allocations JOIN (SELECT block_trade_id, min(tradedatetime)::DATE AS trade_date
                                              FROM block_trades GROUP BY ALL) USING (block_trade_id)
                 WHERE delay IS NOT NULL)"""
    sql.assert_same(
        "SELECT * EXCLUDE (predicted_days) FROM predicted",
        f"FROM {delays_sql} WHERE trade_date >= '2024-05-01'",
    )
    sql.assert_all("predicted", "isfinite(predicted_days)")
    train_mean = sql.value(
        f"SELECT avg(delay) FROM {delays_sql} WHERE trade_date < '2024-05-01'"
    )
    mae = sql.value("SELECT avg(abs(delay_days - predicted_days)) FROM predicted")
    assert mae < 0.75 * sql.value(
        f"SELECT avg(abs(delay_days - {train_mean})) FROM predicted"
    )

    book = Book(spark, odd_book)
    holdout_ids = sql.column(
        "SELECT block_trade_id FROM block_trades GROUP BY ALL HAVING min(tradedatetime) >= '2024-05-01'"
    )
    confirm_date = F.col("settlement_confirm_date")
    shifted_confirm_date = F.when(
        F.col("block_trade_id").isin(holdout_ids),
        confirm_date + F.expr("INTERVAL 9 DAY"),
    ).otherwise(confirm_date)
    shifted_predictions_df = predict_days_to_confirmation(
        book.allocations.withColumn("settlement_confirm_date", shifted_confirm_date),
        book.blocks,
        TRAINING_CUTOFF,
    )
    assert_same_rows(
        shifted_predictions_df.drop("delay_days"), predictions_df.drop("delay_days")
    )


def test_fund_suggestions_beat_random_baseline_on_holdout_set(spark, sample_book):
    sql = DuckDBRunner(
        sample_book, suggested=queries.suggest_missing_lei(spark, sample_book)
    )
    hit_rate = sql.value(
        """SELECT count(position) / count(*) FROM trade_allocations a
           LEFT JOIN suggested s ON s.block_lei = a.block_lei AND suggested_lei = allocation_lei
           WHERE allocation_tradedatetime >= '2024-05-01' AND allocation_lei <> '' AND NOT manual_lei"""
    )
    assert hit_rate > 50 * 3 / sql.value(
        "SELECT count(DISTINCT lei) FROM entity_master"
    )


def assert_segments_beat_main_classes(blocks_df, segments_df):
    counts = Counter(
        collect_tuples(
            blocks_df.where("block_lei <> ''")
            .select("block_lei", "asset_class")
            .dropna()
        )
    )
    leis, classes = (sorted(set(values)) for values in zip(*counts))
    count_matrix = np.array([[counts[lei, name] for name in classes] for lei in leis])
    profiles = count_matrix / count_matrix.sum(axis=1, keepdims=True)
    dominant_class = count_matrix.argmax(axis=1)

    def compute_centroid_distances(labels):
        return np.array(
            [
                math.dist(row, profiles[labels == label].mean(axis=0))
                for row, label in zip(profiles, labels)
            ]
        )

    segment_rows = sorted(collect_tuples(segments_df))
    labels = np.array([row[3] for row in segment_rows])
    assert [row[:3] for row in segment_rows] == [
        (lei, n, classes[c])
        for lei, n, c in zip(leis, count_matrix.sum(axis=1), dominant_class)
    ]
    assert set(labels) <= set(range(5))
    assert len({(tuple(row), label) for row, label in zip(profiles, labels)}) == len(
        set(map(tuple, profiles))
    )
    assert [row[4] for row in segment_rows] == pytest.approx(
        compute_centroid_distances(labels), abs=1e-9
    )
    top_classes = sorted(
        set(dominant_class), key=lambda c: (-(dominant_class == c).sum(), c)
    )[:4]
    assert (compute_centroid_distances(labels) ** 2).sum() <= (
        compute_centroid_distances(
            np.where(np.isin(dominant_class, top_classes), dominant_class, -1)
        )
        ** 2
    ).sum() + 1e-9


def test_manager_segmentation_on_book_data(spark, odd_book):
    assert_segments_beat_main_classes(
        Book(spark, odd_book).blocks, queries.segment_counterparties(spark, odd_book)
    )


@pytest.mark.parametrize("classes", [2, 9])
def test_manager_segmentation_with_few_and_many_asset_classes(spark, classes):
    blocks_df = spark.range(400).selectExpr(
        "string(id % 80) AS block_lei",
        f"string(pmod(hash(id), {classes})) AS asset_class",
    )
    assert_segments_beat_main_classes(blocks_df, cluster_managers(blocks_df))


def test_synthetic_book_is_scaled_consistent_and_matches_source_distributions(
    spark, odd_book, tmp_path
):
    synthetic_df = queries.synthesize_lookalike_trades(
        spark, odd_book, output=str(tmp_path), growth=4
    )
    sql = DuckDBRunner(
        odd_book,
        made=synthetic_df,
        stored=Warehouse(spark, str(tmp_path)).read("trade_allocations"),
    )
    lei_rates_sql = "SELECT count_if(allocation_lei = '') / count(*), count_if(manual_lei) / count(*) FROM"
    assert sql.rows(f"{lei_rates_sql} stored")[0] == pytest.approx(
        sql.rows(f"{lei_rates_sql} trade_allocations")[0], abs=0.01
    )
    blocks_sql = "(SELECT DISTINCT ON (block_trade_id) * FROM made)"
    source_block_count = sql.value(
        "SELECT count(DISTINCT block_trade_id) FROM block_trades"
    )
    assert sql.value(f"SELECT count(*) FROM {blocks_sql}") == 4 * source_block_count
    assert (
        sql.value(
            "SELECT count(allocation_id) - count(DISTINCT allocation_id) FROM made"
        )
        == 0
    )
    sql.assert_all(
        """(SELECT min(amount) AS whole, sum(allocation_amount) AS parts, min(allocation_amount) AS smallest
            FROM made WHERE allocation_amount IS NOT NULL GROUP BY block_trade_id)""",
        "abs(whole - parts) < 0.005 AND smallest >= 0",
    )
    sql.assert_all(
        "made", in_working_hours("tradedatetime"), "isodow(tradedatetime) < 6"
    )

    def compute_total_variation_distance(source_sql, synthetic_sql):
        left = Counter(sql.rows(source_sql))
        right = Counter(sql.rows(synthetic_sql))
        return (
            sum(
                abs(left[key] / left.total() - right[key] / right.total())
                for key in left | right
            )
            / 2
        )

    for columns in (
        "trading_desk, base_product",
        "asset_class, tier",
        "base_product, length(amount::VARCHAR)",
    ):
        assert (
            compute_total_variation_distance(
                f"SELECT {columns} FROM block_trades",
                f"SELECT {columns} FROM {blocks_sql}",
            )
            < 0.1
        )
    confirmation_sql = (
        "SELECT settlement_depository, settlement_confirm_date IS NULL FROM"
    )
    assert (
        compute_total_variation_distance(
            f"{confirmation_sql} trade_allocations",
            f"{confirmation_sql} made WHERE allocation_id IS NOT NULL",
        )
        < 0.1
    )
    copied_count_sql = f"SELECT count(*) FROM {blocks_sql} SEMI JOIN block_trades USING (block_lei, base_product, amount, price)"
    assert sql.value(copied_count_sql) == 0


def test_synthetic_trades_get_funds_and_entry_times_without_shuffling_full_rows(
    spark, tmp_path, like_a_cluster
):
    entry_times = {"manager": datetime(2020, 1, 2), "fund": datetime(2021, 3, 4)}
    funds_by_manager = {
        "manager": ["fund", "stranger"],
        "unlisted": ["", None, "fund"],
        None: ["manager"],
    }
    book_dir = write_book(
        tmp_path,
        entity_master=[
            {"lei": lei, "bank_entered_datetime": entered_at}
            for lei, entered_at in [
                *entry_times.items(),
                ("fund", datetime(2022, 1, 1)),
                (None, datetime(2019, 1, 1)),
            ]
        ],
        block_trades=[
            {"block_trade_id": str(lei), "block_lei": lei, "amount": 100}
            for lei in funds_by_manager
        ],
        trade_allocations=[
            {"block_trade_id": str(lei), "allocation_lei": fund}
            for lei in funds_by_manager
            for fund in funds_by_manager[lei]
        ],
    )
    book = Book(spark, book_dir)
    model = LookalikeModel(book.blocks, book.allocations)
    sampled_blocks_df = model.blocks(200, book.master, Settings())
    blocks_df = materialize(sampled_blocks_df, "blocks")
    allocations_df = model.allocations(blocks_df, book.master, Settings())

    assert set(collect_tuples(blocks_df.select("block_lei", "gmei_entered"))) == {
        (lei, entry_times.get(lei)) for lei in funds_by_manager
    }
    allocation_rows = allocations_df.collect()
    assert {
        (row.block_lei, row.allocation_lei, row.gmei_entered) for row in allocation_rows
    } == {
        (lei, fund, entry_times.get(fund))
        for lei in funds_by_manager
        for fund in funds_by_manager[lei]
    }
    assert Counter(row.block_trade_id for row in allocation_rows) == dict(
        collect_tuples(blocks_df.select("block_trade_id", "n_allocations"))
    )
    assert not any(
        "block_trade_id" in columns
        for columns, _ in get_shuffle_stats(sampled_blocks_df)
    )
    allocation_shuffles = [
        columns
        for columns, count in get_shuffle_stats(allocations_df)
        if count == len(allocation_rows)
    ]
    assert not any("allocation_id" in columns for columns in allocation_shuffles)
    assert [
        columns for columns in allocation_shuffles if "allocation_lei" not in columns
    ] == [{"block_lei", "block_no", "part", "_drawn", "_cell"}]
