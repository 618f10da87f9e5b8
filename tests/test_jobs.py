"""End-to-end tests for the three main jobs, including failure recovery and reruns."""

from dataclasses import replace
from datetime import date

import pytest

from tests.support import (
    DuckDBRunner,
    SimulatedJobFailure,
    assert_counts_within_tolerance,
    assert_same_rows,
    exported,
    create_df,
    stop,
    collect_tuples,
)
from tradeloom import Book, Settings, Warehouse, schemas
from tradeloom.plans import base_tables, future_tables, maintenance, queries
from tradeloom.plans.future_tables import FUTURE_TABLES
from tradeloom.risk.model import PRODUCT_WEIGHTS
from tradeloom.statements import load_statement

SMALL_SETTINGS = Settings(days_ahead=4, allocations_per_day=300)

VALID_BLOCKS = f"({load_statement('trades/valid_blocks')})"
VALID_ALLOCATIONS = (
    f"(FROM ({load_statement('trades/parsed_allocations')}) WHERE is_valid)"
)


@pytest.fixture(scope="module")
def unbroken(spark, odd_book, tmp_path_factory):
    """Return the warehouse and risk summary from an uninterrupted end-to-end run."""
    output_dir = str(tmp_path_factory.mktemp("unbroken"))
    summary_df = queries.extracts_to_risk(spark, odd_book, SMALL_SETTINGS, output_dir)
    return Warehouse(spark, output_dir), create_df(
        spark, summary_df.schema, collect_tuples(summary_df)
    )


def test_final_view_includes_all_shifted_and_generated_allocations(odd_book, unbroken):
    sql = DuckDBRunner(odd_book, grid=unbroken[1])
    assert sql.rows("SELECT count(*), sum(n_generated) FROM grid") == [(150, 1500)]
    sql.assert_all(
        "grid",
        "if(n_shifted + n_generated = 0, avg_min_max IS NULL, avg_min_max BETWEEN 0 AND 20)",
    )
    sql.assert_same(
        "SELECT product_risk, due_date_risk, n_shifted, shifted_value_risk FROM grid WHERE n_shifted > 0",
        f"""WITH block_trades AS {VALID_BLOCKS}, trade_allocations AS (
                SELECT allocation_id, block_trade_id, a.parsed_amount AS amount, abs(a.parsed_price) AS price,
                       NULL AS gmei_entered, dating.trade_date + INTERVAL 11 MONTH + INTERVAL 3 DAY AS settlement_date
                FROM {VALID_ALLOCATIONS} a JOIN block_trades USING (block_trade_id)
                JOIN block_trades dating USING (block_trade_id))
            SELECT product_risk, due_date_risk, count(*), sum(value_risk)
            FROM ({load_statement("risk/score_dk_risk")}) GROUP BY ALL""",
    )


def test_exports_match_tables_and_pre_revision_master(unbroken):
    warehouse = unbroken[0]
    table_schemas = {
        "block_trades": schemas.BLOCKS,
        "trade_allocations": schemas.ALLOCATIONS,
        **FUTURE_TABLES,
    }
    for table, schema in table_schemas.items():
        assert_same_rows(
            exported(warehouse, table, schema), warehouse.read(table).drop("origin")
        )
    assert_same_rows(
        exported(warehouse, "entity_master", schemas.MASTER).select("uid", "lei"),
        warehouse.snapshot()
        .read("entity_master", audit=True)
        .filter("NOT reconstructed")
        .select("uid", "original_lei"),
    )


def test_run_resumed_after_repeated_failures_matches_uninterrupted_run(
    spark, odd_book, unbroken, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    for module, step in [
        (base_tables, "build_blocks"),
        (future_tables, "synthetic_allocations"),
    ]:
        with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
            patch.setattr(module, step, stop)
            queries.extracts_to_risk(spark, odd_book, SMALL_SETTINGS, str(tmp_path))
        monkeypatch.setattr(base_tables, "build_master", stop)
    assert (
        "trade_allocations" in warehouse.snapshot().tables
        and "future_blocks" not in warehouse.snapshot().tables
    )

    assert_same_rows(
        queries.extracts_to_risk(spark, odd_book, SMALL_SETTINGS, str(tmp_path)),
        unbroken[1],
    )
    for table in unbroken[0].snapshot().tables:
        assert_same_rows(warehouse.read(table), unbroken[0].read(table))


def test_base_job_row_counts_reconcile_with_raw_input(spark, odd_book, tmp_path):
    counts_df = queries.build_base_tables(spark, odd_book, output=str(tmp_path))
    read_table = Warehouse(spark, str(tmp_path)).read
    sql = DuckDBRunner(
        odd_book,
        revised=read_table("entity_master"),
        blocks=read_table("block_trades"),
        allocations=read_table("trade_allocations"),
    )
    sql.assert_returns(
        counts_df,
        f"""WITH e AS ({load_statement("entities/typed_registry_records")}), b AS {VALID_BLOCKS}, a AS {VALID_ALLOCATIONS},
            known AS (SELECT count(DISTINCT lei) + count(*) - count(lei) AS kept, count(*) AS valid FROM e),
            stubs AS (SELECT count(*) AS added FROM (SELECT DISTINCT block_lei FROM b ANTI JOIN e ON lei = block_lei))
            SELECT kept AS master_rows, added AS reconstructed_rows, (kept + added + 10) // 20 AS dropped_leis,
                (SELECT count(*) FROM b) AS block_rows,
                (SELECT count(*) FROM a JOIN b USING (block_trade_id)) AS allocation_rows,
                (SELECT count(*) FROM raw_entities) - valid AS invalid_entities,
                (SELECT count(*) FROM raw_blocks) - (SELECT count(*) FROM b) AS invalid_blocks,
                (SELECT count(*) FROM raw_allocations) - (SELECT count(*) FROM a) AS invalid_allocations,
                valid - kept AS superseded_entities,
                (SELECT count(*) FROM a ANTI JOIN b USING (block_trade_id)) AS orphan_allocations,
                (SELECT count(*) FROM blocks ANTI JOIN revised ON lei = block_lei) AS blocks_missing_master,
                (SELECT count(*) FROM allocations ANTI JOIN revised ON lei = allocation_lei)
                    AS allocations_missing_master
            FROM known POSITIONAL JOIN stubs""",
    )


def test_regenerate_future_overwrites_instead_of_appending(spark, odd_book, tmp_path):
    queries.regenerate_future(
        spark,
        odd_book,
        Settings(seed=1, days_ahead=9, allocations_per_day=50),
        str(tmp_path),
    )
    sql = DuckDBRunner(
        odd_book,
        counts=queries.regenerate_future(
            spark, odd_book, SMALL_SETTINGS, str(tmp_path)
        ),
    )
    sql.assert_same(
        "SELECT trade_date, shifted_blocks, shifted_allocations FROM counts WHERE shifted_blocks > 0",
        """SELECT (tradedatetime + INTERVAL 11 MONTH)::DATE, count(*), coalesce(sum(n), 0) FROM block_trades
           LEFT JOIN (SELECT block_trade_id, count(*) AS n FROM trade_allocations GROUP BY ALL) USING (block_trade_id)
           GROUP BY ALL""",
    )
    pair_count = len(
        sql.rows(
            "SELECT DISTINCT trading_desk, base_product FROM block_trades WHERE trading_desk IS NOT NULL"
        )
    )
    daily_counts = sql.rows(
        "SELECT trade_date, generated_blocks FROM counts WHERE generated_blocks > 0 ORDER BY ALL"
    )
    assert daily_counts == [(date(2024, 6, day), pair_count) for day in range(12, 17)]
    assert sql.value("SELECT sum(generated_allocations) FROM counts") == 1500
    export_df = exported(
        Warehouse(spark, str(tmp_path)),
        "future_allocations",
        schemas.FUTURE_ALLOCATIONS,
    )
    assert (
        export_df.count()
        == sql.value("SELECT sum(shifted_allocations) FROM counts") + 1500
    )


def test_generating_blocks_then_allocations_writes_unique_ids(
    spark, sample_book, tmp_path
):
    block_count = queries.generate_blocks(
        spark, sample_book, SMALL_SETTINGS, str(tmp_path)
    ).count()
    queries.generate_allocations(spark, sample_book, SMALL_SETTINGS, str(tmp_path))
    later_df = queries.generate_allocations(
        spark,
        sample_book,
        replace(SMALL_SETTINGS, first_day=date(2024, 6, 16)),
        str(tmp_path),
    )
    read_table = Warehouse(spark, str(tmp_path)).read
    sql = DuckDBRunner(
        sample_book,
        blocks=read_table("future_blocks"),
        allocations=read_table("future_allocations"),
        later=later_df,
    )
    assert sql.rows("SELECT count(*), count(DISTINCT block_trade_id) FROM blocks") == [
        (block_count // 5 * 9,) * 2
    ]
    join_counts_sql = "SELECT count(*), count(DISTINCT allocation_id) FROM allocations JOIN blocks USING (block_trade_id)"
    assert sql.rows(join_counts_sql) == [(3000, 3000)]
    sql.assert_all("later", "block_time::DATE <= run_date")
    assert sql.value("SELECT min(block_time)::DATE FROM later") == date(2024, 6, 12)


def test_extend_future_preserves_rows_samples_existing_blocks_and_keeps_ids_unique(
    spark, odd_book, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(future_tables, "export_future", stop)
        queries.extend_future(spark, odd_book, SMALL_SETTINGS, str(tmp_path))
    assert warehouse.snapshot().tables == {}

    first_df, second_df = (
        queries.extend_future(spark, odd_book, SMALL_SETTINGS, str(tmp_path))
        for _ in range(2)
    )
    sql = DuckDBRunner(
        odd_book, once=first_df, twice=second_df, blocks=warehouse.read("future_blocks")
    )
    sql.assert_same(
        "SELECT * EXCLUDE (run_date, block_time, stored_block) FROM once WHERE run_date IS NULL",
        load_statement("plans/publish_future_allocations"),
    )
    appended_sql = "(FROM once WHERE run_date IS NOT NULL UNION ALL FROM twice WHERE run_date IS NOT NULL)"
    assert sql.rows(
        f"SELECT count(*), count(DISTINCT allocation_id) FROM {appended_sql}"
    ) == [(3000, 3000)]
    generated_sql = "blocks WHERE origin = 'generated'"
    [(new_block_count, distinct_id_count)] = sql.rows(
        f"SELECT count(*), count(DISTINCT block_trade_id) FROM {generated_sql}"
    )
    existing_count = (
        sql.value("SELECT count(*) FROM blocks WHERE transaction_location = 'custom'")
        - new_block_count / 2
    )
    expected = {
        date(2024, 6, 11 + day): 300
        * existing_count
        / (existing_count + day * new_block_count / 10)
        for day in range(1, 6)
    }
    assert new_block_count == distinct_id_count
    assert_counts_within_tolerance(
        sql.column("SELECT run_date FROM twice WHERE stored_block"), expected
    )
    assert (
        exported(warehouse, "future_allocations", schemas.FUTURE_ALLOCATIONS).count()
        == first_df.count() + 1500
    )


def test_run_scenario_applies_all_settings(spark, odd_book):
    settings = replace(queries.EXAMPLE_SCENARIO, days_ahead=4, allocations_per_day=300)
    [summary] = queries.run_scenario(spark, odd_book, settings).collect()
    sql = DuckDBRunner(odd_book)
    deduped_count = sql.value(
        f"SELECT count(*) FROM ({load_statement('entities/dedupe_entities_keep_last')})"
    )
    assert (summary.deduped_entities, summary.kept_entities) == (
        deduped_count,
        (9 * deduped_count + 5) // 10,
    )
    assert summary.master_rows <= summary.kept_entities
    assert (
        summary.dropped_leis
        == (summary.master_rows + summary.reconstructed_rows + 5) // 10
    )
    base_sql = f"{VALID_ALLOCATIONS} JOIN {VALID_BLOCKS} USING (block_trade_id)"
    shifted_sql = f"{base_sql} JOIN {VALID_BLOCKS} dating USING (block_trade_id)"
    shifted_count = sql.value(f"SELECT count(*) FROM {shifted_sql}")
    assert summary[5:8] == (shifted_count, (shifted_count + 2) // 4, 1500)
    scored_rows = sql.rows(
        f"""SELECT b.base_product, dating.trade_date + INTERVAL 6 MONTH + INTERVAL 3 DAY < DATE '2024-06-14'
            FROM {shifted_sql} JOIN {VALID_BLOCKS} b USING (block_trade_id)"""
    )
    weights = {**PRODUCT_WEIGHTS, "Swap": 3.0, "Basket Note": 4.0}
    assert summary.shifted_overdue == sum(overdue for _, overdue in scored_rows)
    assert summary.shifted_product_risk == pytest.approx(
        sum(weights.get(product, 0) for product, _ in scored_rows)
    )
    assert summary.mean_square == pytest.approx(
        summary.avg_dk_risk**2 + summary.stddev_risk**2, rel=1e-9
    )


def test_merge_delivery_is_atomic_and_idempotent(
    spark, odd_book, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path)).start_from(
        Book(spark, odd_book), *future_tables.BASE_TABLES
    )
    initial_state = warehouse.snapshot().state()
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(maintenance, "pair_with_blocks", stop)
        queries.merge_delivery(spark, odd_book, output=str(tmp_path))
    assert warehouse.snapshot().state() == initial_state

    merged_df = queries.merge_delivery(spark, odd_book, output=str(tmp_path))
    merged_snapshot = warehouse.snapshot()
    sql = DuckDBRunner(
        odd_book, merged=merged_df, master=merged_snapshot.read("entity_master")
    )
    sql.assert_same(
        "SELECT action, allocation_id, block_trade_id, amount, price, given_lei, settlement_day FROM merged",
        f"""WITH incoming AS (
                SELECT allocation_id, block_trade_id, parsed_amount, parsed_price, allocation_lei, trade_date::DATE + 3
                FROM {VALID_ALLOCATIONS} JOIN ({load_statement("plans/merge_block_amendments")}) USING (block_trade_id))
            SELECT if(block_trade_id IN (SELECT block_trade_id FROM trade_allocations), 'replaced', 'inserted'), *
            FROM incoming UNION ALL
            SELECT 'kept', allocation_id, block_trade_id, amount, price, allocation_lei, settlement_date::DATE
            FROM trade_allocations ANTI JOIN incoming USING (block_trade_id)""",
    )
    sql.assert_all(
        """merged JOIN (SELECT lei, min(bank_entered_datetime) AS entered FROM master GROUP BY lei)
           ON lei = allocation_lei""",
        "gmei_entered IS NOT DISTINCT FROM entered",
    )
    assert merged_snapshot.notes["counts"]["allocation_rows"] == merged_df.count()
    queries.merge_delivery(spark, odd_book, output=str(tmp_path))
    for table in future_tables.BASE_TABLES:
        assert_same_rows(warehouse.read(table), merged_snapshot.read(table))
