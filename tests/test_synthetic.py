from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest

from tests.checks import COMPACT_UUID_PATTERN, block_date_checks, in_working_hours, ramp
from tests.support import (
    DuckDBRunner,
    assert_counts_within_tolerance,
    assert_same_rows,
    assert_uniform,
    create_df,
    collect_tuples,
)
from tradeloom import Book, Settings, Warehouse, schemas
from tradeloom.plans import queries as jobs
from tradeloom.synthetic import queries
from tradeloom.synthetic.domains import INDEPENDENT_CATEGORY_COLUMNS
from tradeloom.synthetic.generation import (
    candidate_funds,
    synthetic_allocations,
    synthetic_blocks,
)

SMALL_SETTINGS = Settings(allocations_per_day=1000)

PRODUCT_CONSISTENCY_CHECK = """if(base_product IS NULL, coalesce(asset_class, sub_product) IS NULL, EXISTS (
    FROM block_trades b WHERE b.base_product = made.base_product
    AND b.asset_class IS NOT DISTINCT FROM made.asset_class AND b.sub_product IS NOT DISTINCT FROM made.sub_product))"""


@pytest.fixture(scope="module")
def new_blocks(spark, odd_book):
    return jobs.generate_blocks(spark, odd_book)


def assert_drawn_from_observed(db, columns):
    for column in columns:
        assert_uniform(
            db.column(f"SELECT {column} FROM made"),
            db.column(f"SELECT DISTINCT {column} FROM block_trades"),
        )


def test_generates_one_block_per_day_desk_and_product(spark, odd_book, new_blocks):
    db = DuckDBRunner(
        odd_book, made=new_blocks, pools=queries.sample_daily_pool(spark, odd_book)
    )
    db.assert_same(
        "SELECT trading_desk, base_product, trade_date FROM made",
        """SELECT *, DATE '2024-06-12' + unnest(range(61))::INT
           FROM (SELECT DISTINCT trading_desk, base_product FROM block_trades WHERE trading_desk IS NOT NULL)""",
    )
    db.assert_all(
        "made",
        PRODUCT_CONSISTENCY_CHECK,
        in_working_hours("tradedatetime"),
        f"tradedatetime::DATE = trade_date AND regexp_full_match(block_trade_id, '{COMPACT_UUID_PATTERN}')",
        "amount BETWEEN 0 AND 1000 AND price BETWEEN 0 AND 1000 AND price = round(price, 4) AND value = amount * price",
        "upi IS NOT DISTINCT FROM (asset_class || base_product || sub_product)",
        "trade_type = 'Block' AND transaction_location = 'custom'",
        """EXISTS (FROM pools WHERE pool_date = trade_date AND lei = block_lei
                   AND legalname IS NOT DISTINCT FROM legal_name
                   AND bank_entered_datetime IS NOT DISTINCT FROM gmei_entered)""",
    )
    assert_drawn_from_observed(db, INDEPENDENT_CATEGORY_COLUMNS)
    assert_uniform(
        db.column("SELECT underlying_asset FROM made"),
        [f"Asset {i}" for i in range(101)],
    )
    assert_uniform(db.column("SELECT buy_or_sell FROM made"), "B" * 99 + "S" * 101)
    trader_assignments = db.rows(
        "SELECT DISTINCT trade_date, trading_desk, trader_name FROM made"
    )
    assert len(trader_assignments) == len({row[:2] for row in trader_assignments})
    assert_uniform(
        [row[2] for row in trader_assignments],
        db.column("SELECT DISTINCT trader_name FROM block_trades"),
    )


def test_daily_blocks_are_independent_of_date_range_and_partitioning(
    spark, odd_book, new_blocks, like_a_cluster
):
    book = Book(spark, odd_book)
    settings = Settings(first_day=date(2024, 7, 1), days_ahead=0)
    single_day_df = synthetic_blocks(
        book.blocks.repartition(3), book.master.repartition(5), settings
    )
    assert_same_rows(single_day_df, new_blocks.filter("trade_date = '2024-07-01'"))


def test_allocations_are_sampled_from_blocks_up_to_run_date(
    spark, odd_book, new_blocks
):
    db = DuckDBRunner(
        odd_book,
        made=jobs.generate_allocations(spark, odd_book, SMALL_SETTINGS),
        blocks=new_blocks,
    )
    days = [date(2024, 6, 12) + timedelta(offset) for offset in range(61)]
    assert sorted(db.rows("SELECT run_date, draw_no FROM made")) == [
        (day, n + 1) for day in days for n in range(1000)
    ]
    assert db.value("SELECT count(DISTINCT allocation_id) FROM made") == 61_000
    db.assert_all(
        "made a LEFT JOIN blocks b USING (block_trade_id)",
        *block_date_checks(1),
        "block_time = tradedatetime AND trade_date <= run_date AND a.trade_type = 'Block'",
        "[a.block_lei, a.settlement_depository] IS NOT DISTINCT FROM [b.block_lei, b.settlement_depository]",
        f"regexp_full_match(allocation_id, '{COMPACT_UUID_PATTERN}') AND settlement_confirm_date IS NOT NULL",
        "a.amount = round(a.amount, 2) AND a.price = round(a.price, 4)",
        """EXISTS (FROM entity_master WHERE lei = allocation_lei AND lei <> ''
                   AND (a.gmei_entered IS NULL OR a.gmei_entered = bank_entered_datetime))""",
    )
    for column, max_value in {
        "amount": 1000,
        "price": 100_000,
        "settlement_confirm_number": 10_000_000,
    }.items():
        assert_uniform(
            db.column(
                f"SELECT greatest(1, ceil({column} / {max_value} * 10)) FROM made"
            ),
            range(1, 11),
        )
    expected_counts = {
        day: sum(1000 / n for n in range(offset + 1, 62))
        for offset, day in enumerate(days)
    }
    assert_counts_within_tolerance(
        db.column("SELECT block_time::DATE FROM made"), expected_counts
    )
    assert_uniform(
        db.column("SELECT allocation_lei FROM made"),
        db.column("SELECT lei FROM entity_master WHERE lei <> ''"),
    )

    maskable_relation = "made ANTI JOIN entity_master ON lei = allocation_lei AND bank_entered_datetime IS NULL"
    expected_masked = dict(
        db.rows(
            f"SELECT day(block_time), sum(1 - {ramp('day(block_time)')}) FROM {maskable_relation} GROUP BY ALL"
        )
    )
    assert_counts_within_tolerance(
        db.column(
            f"SELECT day(block_time) FROM {maskable_relation} WHERE gmei_entered IS NULL"
        ),
        expected_masked,
    )


def test_no_valid_entities_yields_null_block_lei_and_no_allocations(spark):
    settings = replace(SMALL_SETTINGS, days_ahead=0)
    blocks_df = create_df(
        spark,
        schemas.BLOCKS,
        [{"trading_desk": "Desk", "asset_class": "FX"}, {"base_product": "Spot"}],
    )
    master_df = create_df(spark, schemas.MASTER, [{"uid": "a"}])
    generated_df = synthetic_blocks(blocks_df, master_df, settings)
    generated_df = create_df(spark, generated_df.schema, collect_tuples(generated_df))
    assert collect_tuples(
        generated_df.select("trading_desk", "asset_class", "upi", "block_lei")
    ) == [("Desk", None, None, None)]
    assert (
        synthetic_allocations(
            generated_df, candidate_funds(master_df), settings
        ).count()
        == 0
    )


def test_days_before_first_block_have_no_allocations(spark):
    blocks_df = create_df(
        spark,
        schemas.BLOCKS,
        [{"block_trade_id": "B", "tradedatetime": datetime(2024, 6, 13, 10)}],
    )
    master_df = create_df(spark, schemas.MASTER, [{"uid": "a", "lei": "A"}])
    generated_df = synthetic_allocations(
        blocks_df,
        candidate_funds(master_df),
        Settings(days_ahead=2, allocations_per_day=1),
    )
    assert_same_rows(
        generated_df.select("run_date", "block_trade_id"),
        [(date(2024, 6, 13), "B"), (date(2024, 6, 14), "B")],
    )


def test_resampled_categories_are_uniform_and_consistent_with_product(spark, odd_book):
    db = DuckDBRunner(odd_book, made=queries.resample_block_categories(spark, odd_book))
    select_unchanged = "SELECT block_trade_id, tradedatetime, base_product FROM"
    db.assert_same(f"{select_unchanged} made", f"{select_unchanged} block_trades")
    db.assert_all("made", PRODUCT_CONSISTENCY_CHECK)
    assert_drawn_from_observed(db, ["trader_name", *INDEPENDENT_CATEGORY_COLUMNS])


def test_nulls_lei_for_exactly_five_percent_of_master_rows(spark, odd_book, tmp_path):
    db = DuckDBRunner(
        odd_book, damaged=jobs.null_master_keys(spark, odd_book, output=str(tmp_path))
    )
    db.assert_same(
        "SELECT uid, old_lei FROM damaged", "SELECT uid, lei FROM entity_master"
    )
    db.assert_all("damaged", "lei IS NOT DISTINCT FROM if(sampled, NULL, old_lei)")
    assert db.value("SELECT count_if(sampled) = (count(*) + 10) // 20 FROM damaged")
    stored_df = Warehouse(spark, str(tmp_path)).read("entity_master")
    assert_same_rows(stored_df.drop("lei"), Book(spark, odd_book).master.drop("lei"))


def test_nulls_confirmation_for_all_rows_with_sampled_id(spark, odd_book, tmp_path):
    db = DuckDBRunner(
        odd_book, damaged=jobs.drop_confirmations(spark, odd_book, output=str(tmp_path))
    )
    confirm_columns = ["settlement_confirm_number", "settlement_confirm_date"]
    db.assert_same(
        "SELECT allocation_id, old_number, old_date FROM damaged",
        f"SELECT allocation_id, {', '.join(confirm_columns)} FROM trade_allocations",
    )
    db.assert_all(
        "(SELECT *, allocation_id IN (SELECT allocation_id FROM damaged WHERE sampled) AS lost FROM damaged)",
        "settlement_confirm_number IS NOT DISTINCT FROM if(lost, NULL, old_number)",
        "settlement_confirm_date IS NOT DISTINCT FROM if(lost, NULL, old_date)",
    )
    assert db.value("SELECT count_if(sampled) = (count(*) + 1) // 2 FROM damaged")
    assert_uniform(
        db.column("SELECT month(old_date) FROM damaged WHERE sampled"),
        db.column("SELECT month(old_date) FROM damaged"),
    )
    stored_df = Warehouse(spark, str(tmp_path)).read("trade_allocations")
    assert_same_rows(
        stored_df.drop(*confirm_columns),
        Book(spark, odd_book).allocations.drop(*confirm_columns),
    )


def test_counterparties_are_masked_less_often_late_in_the_month(spark, odd_book):
    db = DuckDBRunner(odd_book, masked=queries.mask_by_day_of_month(spark, odd_book))
    db.assert_same(
        "SELECT allocation_id, block_trade_id, day_of_month, old_entered FROM masked",
        """SELECT allocation_id, block_trade_id, day(tradedatetime), a.gmei_entered
           FROM trade_allocations a JOIN block_trades USING (block_trade_id)""",
    )
    db.assert_all(
        "masked", "gmei_entered IS NOT DISTINCT FROM if(kept, old_entered, NULL)"
    )
    expected = dict(
        db.rows(
            f"SELECT day_of_month, sum(1 - {ramp('day_of_month')}) FROM masked GROUP BY ALL"
        )
    )
    assert_counts_within_tolerance(
        db.column("SELECT day_of_month FROM masked WHERE NOT kept"), expected
    )
