"""Tests for the SQL views that expose the future tables and their risk scores."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import DuckDBRunner, SimulatedJobFailure, assert_same_rows, stop
from tradeloom import Book, Settings, Warehouse
from tradeloom.plans import future_tables, queries
from tradeloom.plans.publishing import publish_folders, published_risk
from tradeloom.risk import views
from tradeloom.risk.views import RiskViews
from tradeloom.statements import load_statement

SMALL_SETTINGS = Settings(days_ahead=4, allocations_per_day=300)
TODAY = date(2024, 6, 14)


def test_views_over_external_directories_parse_strictly_and_reflect_file_changes(
    spark, odd_book, tmp_path
):
    book = Book(spark, odd_book)
    source_dirs = [str(tmp_path / name) for name in ("allocations", "blocks")]
    lines_df = book.read("future_allocation_lines")
    lines_df.write.text(source_dirs[0])
    book.read("future_block_lines").write.text(source_dirs[1])
    publish_folders(spark, *source_dirs, TODAY)
    DuckDBRunner(odd_book).assert_returns(
        published_risk(spark), load_statement("plans/publish_risk_views")
    )
    row_counts = [
        spark.sql(f"SELECT count(*) FROM {view}").first()[0] for view in RiskViews()
    ]
    assert row_counts == [row_counts[0], row_counts[0], 1, row_counts[0]]

    lines_df.union(lines_df).write.mode("overwrite").text(source_dirs[0])
    assert (
        spark.sql("SELECT count(min_max_dk_risk) FROM future_allocation_risk").first()[
            0
        ]
        == 2 * row_counts[0]
    )


def test_views_reflect_regenerated_book_without_republishing(
    spark, odd_book, tmp_path, monkeypatch
):
    initial_risk_sql = f"({load_statement('plans/publish_risk_views')})"
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(future_tables, "export_future", stop)
        queries.republish_future(spark, odd_book, SMALL_SETTINGS, str(tmp_path))
    assert published_risk(spark).count() == DuckDBRunner(odd_book).value(
        f"SELECT count(*) FROM {initial_risk_sql}"
    )

    sql = DuckDBRunner(
        odd_book,
        readings=queries.republish_future(
            spark, odd_book, SMALL_SETTINGS, str(tmp_path)
        ),
    )
    sql.assert_same(
        "SELECT product_risk, n_before, overdue_risk_before FROM readings WHERE n_before > 0",
        f"SELECT product_risk, count(*), sum(if(due_date_risk = 6, dk_risk, 0)) FROM {initial_risk_sql} GROUP BY ALL",
    )
    shifted_count = sql.value(
        """SELECT sum(k * k) FROM trade_allocations
           JOIN (SELECT block_trade_id, count(*) AS k FROM block_trades GROUP BY ALL) USING (block_trade_id)"""
    )
    assert sql.value("SELECT sum(n_after) FROM readings") == shifted_count + 1500
    warehouse = Warehouse(spark, str(tmp_path))
    for table in future_tables.FUTURE_TABLES:
        assert_same_rows(spark.table(table), warehouse.read(table).drop("origin"))


def test_views_distribute_skewed_block_across_partitions(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(views, "PAIRS_PER_SALT", 1000)
    spark.sql("CREATE DATABASE crowded")
    spark.sql(
        """CREATE VIEW crowded.allocations AS SELECT 'hot' AS block_trade_id, string(id) AS allocation_id, 1D AS price,
           1D AS amount, timestamp(NULL) AS gmei_entered, timestamp(NULL) AS settlement_date FROM range(5000)"""
    )
    spark.range(20).selectExpr(
        "'hot' AS block_trade_id", "'Spot' AS base_product"
    ).write.saveAsTable("crowded.blocks")
    risk_views = views.publish_views(
        spark, "crowded.allocations", "crowded.blocks", TODAY, "crowded"
    )
    partition_sizes = [
        row[1]
        for row in spark.table(risk_views.factors)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 100_000 and max(partition_sizes) < 30_000
    assert_same_rows(spark.table(risk_views.statistics), [(2.0, 2.0, 2.0, 0.0)])
