from datetime import datetime

import pytest

from tests.checks import block_date_checks, in_working_hours, ramp
from tests.support import (
    DuckDBRunner,
    assert_counts_within_tolerance,
    assert_same_rows,
    assert_uniform,
    exported,
    create_df,
    get_shuffle_stats,
    collect_tuples,
)
from tradeloom import Book, Warehouse, schemas
from tradeloom.plans import queries as jobs
from tradeloom.statements import load_statement
from tradeloom.trades import queries
from tradeloom.trades.allocations import impute_blank_leis, restate_allocations

VALID_BLOCKS = f"({load_statement('trades/valid_blocks')})"
ENTRY_TIMES = f"({load_statement('trades/entry_times')})"


@pytest.fixture(scope="module")
def block_load(spark, odd_book, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("blocks"))
    return jobs.build_block_trades(spark, odd_book, output=output_dir), Warehouse(
        spark, output_dir
    )


def test_blocks_are_parsed_and_joined_to_original_and_revised_master(
    spark, odd_book, block_load
):
    blocks_df, warehouse = block_load
    sql = DuckDBRunner(
        odd_book,
        built=blocks_df,
        revised=warehouse.read("entity_master"),
        out=warehouse.read("quarantined_blocks"),
    )
    text_columns = ", ".join(field.name for field in schemas.BLOCK_CELLS if field.limit)
    sql.assert_same(
        f"SELECT {text_columns}, amount, price, value, trade_date, entered_at_load, gmei_entered FROM built",
        f"""SELECT {text_columns}, parsed_amount, parsed_price, parsed_value, trade_date, entered_at,
                   if(later.lei IS NULL, entered_at, later.entered)
            FROM {VALID_BLOCKS} LEFT JOIN {ENTRY_TIMES} loaded ON loaded.lei = block_lei
            LEFT JOIN (SELECT lei, min(bank_entered_datetime) AS entered FROM revised GROUP BY lei) later
                   ON later.lei = block_lei""",
    )
    sql.assert_all(
        "built",
        in_working_hours("tradedatetime"),
        "tradedatetime::DATE = trade_date",
        "transaction_location = ''",
    )
    assert sql.value("SELECT count(*) - count(DISTINCT tradedatetime) FROM built") == 0
    assert sql.value(
        "SELECT count(*) FROM raw_blocks"
    ) == blocks_df.count() + sql.value("SELECT count(*) FROM out")
    assert (
        "amount: malformed"
        in sql.column("SELECT detail FROM out WHERE amount = '2147483648'")[0]
    )
    assert_same_rows(
        exported(warehouse, "block_trades", schemas.BLOCKS),
        warehouse.read("block_trades"),
    )


def test_allocation_dates_are_derived_from_blocks(spark, odd_book, block_load):
    sql = DuckDBRunner(
        odd_book, built=jobs.build_allocations(spark, odd_book), blocks=block_load[0]
    )
    sql.assert_same(
        """SELECT allocation_id, block_trade_id, amount, price, trade_type, settlement_depository, block_lei, raw_lei,
                  block_time, trade_date FROM built""",
        f"""SELECT allocation_id, block_trade_id, parsed_amount, parsed_price, a.trade_type, a.settlement_depository,
                   a.block_lei, allocation_lei, tradedatetime, trade_date
            FROM ({load_statement("trades/parsed_allocations")}) a JOIN blocks USING (block_trade_id) WHERE is_valid""",
    )
    sql.assert_all(
        f"built LEFT JOIN {ENTRY_TIMES} ON lei = allocation_lei",
        *block_date_checks(30),
        "settlement_confirm_date IS NOT NULL AND settlement_confirm_number BETWEEN 0 AND 10000000",
        "gmei_entered IS NOT DISTINCT FROM entered_at",
        "manual_lei OR allocation_lei IS NOT DISTINCT FROM raw_lei",
        "NOT manual_lei OR raw_lei = '' AND if(block_lei IS NULL, allocation_lei IS NULL, lei <> block_lei)",
    )
    imputed_count, expected_count = sql.rows(
        f"SELECT count_if(manual_lei), sum({ramp('day(allocation_tradedatetime)')}) FROM built WHERE raw_lei = ''"
    )[0]
    assert_counts_within_tolerance(
        {"filled": imputed_count}, {"filled": expected_count}
    )


def test_only_blank_leis_are_imputed(spark, odd_book):
    sql = DuckDBRunner(odd_book, filled=queries.impute_missing_lei(spark, odd_book))
    sql.assert_same(
        "SELECT allocation_id, allocation_tradedatetime, block_lei, old_lei FROM filled",
        "SELECT allocation_id, allocation_tradedatetime, block_lei, allocation_lei FROM trade_allocations",
    )
    sql.assert_all(
        "(FROM filled WHERE imputed)",
        "old_lei = '' AND manual_lei AND allocation_tradedatetime IS NOT NULL",
    )
    sql.assert_all(
        "(FROM filled WHERE NOT imputed)", "allocation_lei IS NOT DISTINCT FROM old_lei"
    )


def create_missing_lei_df(spark, cases, num_copies):
    rows = [
        (block_lei, "", datetime(2024, 1, day, 10), False) for block_lei, day in cases
    ] * num_copies
    return create_df(
        spark,
        "block_lei string, allocation_lei string, allocation_tradedatetime timestamp_ntz, manual_lei boolean",
        rows,
    )


def test_imputation_excludes_block_lei(spark):
    master = create_df(spark, "lei string", zip(["A", "B", "B", "", None]))
    imputed_df = impute_blank_leis(
        create_missing_lei_df(
            spark, [("A", 31), ("B", 31), ("", 31), ("Z", 1), (None, 31)], 3000
        ),
        master,
        seed=1,
    )
    expected = {
        **{
            (block_lei, imputed_lei, True): 1500
            for block_lei in ("A", "B", "")
            for imputed_lei in ("A", "B", "")
            if imputed_lei != block_lei
        },
        **{("Z", imputed_lei, True): 705 for imputed_lei in ("A", "B", "")},
        ("Z", "", False): 885,
        (None, None, True): 3000,
    }
    assert_counts_within_tolerance(
        collect_tuples(imputed_df.select("block_lei", "allocation_lei", "manual_lei")),
        expected,
    )


@pytest.mark.parametrize("leis", [["A"], []])
def test_imputation_returns_null_without_candidate_leis(spark, leis):
    imputed_df = impute_blank_leis(
        create_missing_lei_df(spark, [("A", 31)], 1),
        create_df(spark, "lei string", zip(leis)),
        seed=1,
    )
    assert collect_tuples(imputed_df.select("allocation_lei", "manual_lei")) == [
        (None, True)
    ]


def test_shifting_allocations_preserves_terms_and_nulls_half_of_confirmations(
    spark, odd_book
):
    sql = DuckDBRunner(
        odd_book, shifted=jobs.project_future_allocations(spark, odd_book)
    )
    is_withdrawn = "coalesce(a.allocation_id IN (SELECT allocation_id FROM shifted WHERE sampled), false)"
    preserved_columns = "allocation_id, block_trade_id, a.amount, a.trade_type, a.settlement_depository, a.block_lei, allocation_lei"
    sql.assert_same(
        f"SELECT {preserved_columns}, gmei_entered, price, block_time, settlement_confirm_number FROM shifted a",
        f"""SELECT {preserved_columns}, a.gmei_entered, abs(a.price), tradedatetime + INTERVAL 11 MONTH,
                   if({is_withdrawn}, NULL, settlement_confirm_number)
            FROM trade_allocations a JOIN block_trades USING (block_trade_id)""",
    )
    sql.assert_all(
        "shifted a",
        *block_date_checks(2),
        f"(settlement_confirm_date IS NULL) = {is_withdrawn}",
    )
    assert sql.value("SELECT count_if(sampled) = (count(*) + 1) // 2 FROM shifted")


def test_blocks_are_uniformly_distributed_over_future_business_days(spark, odd_book):
    sql = DuckDBRunner(
        odd_book, spread=queries.assign_future_business_day(spark, odd_book)
    )
    sql.assert_same(
        "SELECT * EXCLUDE (business_day) FROM spread",
        "SELECT block_trade_id, tradedatetime FROM block_trades",
    )
    business_days = sql.column(
        "FROM (SELECT DATE '2024-06-14' + unnest(range(366))::INT AS d) WHERE isodow(d) < 6"
    )
    assert_uniform(sql.column("SELECT business_day FROM spread"), business_days)


def test_dense_index_is_unique_and_contiguous(spark, odd_book):
    indexed_rows = collect_tuples(queries.dense_index(spark, odd_book))
    assert sorted(row[0] for row in indexed_rows) == list(
        range(1, len(indexed_rows) + 1)
    )
    assert_same_rows(
        [row[1:] for row in indexed_rows], Book(spark, odd_book).allocations
    )


def test_merge_block_amendments_is_idempotent(spark, odd_book, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path)).start_from(
        Book(spark, odd_book), "entity_master"
    )
    jobs.merge_block_amendments(spark, odd_book, output=str(tmp_path))
    first_run_df = warehouse.snapshot().read("block_trades", audit=True)
    jobs.merge_block_amendments(spark, odd_book, output=str(tmp_path))
    assert_same_rows(
        warehouse.read("block_trades"), first_run_df.select(schemas.BLOCKS.names)
    )
    DuckDBRunner(odd_book, added=first_run_df.filter("action <> 'kept'")).assert_all(
        f"added LEFT JOIN {ENTRY_TIMES} ON lei = block_lei",
        "gmei_entered IS NOT DISTINCT FROM entered_at",
    )


def test_refresh_updates_only_entry_time_and_is_idempotent(spark, odd_book, tmp_path):
    jobs.refresh_from_master(spark, odd_book, output=str(tmp_path))
    second_run_df = jobs.refresh_from_master(spark, odd_book, output=str(tmp_path))
    assert second_run_df.filter("NOT old_entered <=> gmei_entered").count() == 0
    for table in ("block_trades", "trade_allocations"):
        stored_df = Warehouse(spark, str(tmp_path)).read(table)
        assert_same_rows(
            stored_df.drop("gmei_entered"),
            Book(spark, odd_book).read(table).drop("gmei_entered"),
        )


def test_restate_allocations_shuffles_only_rows_that_may_change(spark, like_a_cluster):
    old_time = datetime(2020, 1, 1)
    new_time = datetime(2021, 1, 1)
    master_rows = [("fund", new_time), ("undated", None), (None, new_time)]
    master = create_df(
        spark, "lei string, bank_entered_datetime timestamp_ntz", master_rows
    )
    columns = ("allocation_id", "block_trade_id", "allocation_lei", "gmei_entered")
    unchanged_rows = [(f"a{i}", f"b{i % 10}", "fund", new_time) for i in range(1000)]
    unchanged_rows += [
        ("unknown", "b0", "stranger", old_time),
        ("unnamed", None, None, old_time),
    ]
    stale_rows = [("stale", "b0", "fund", old_time)] * 2 + [
        ("blank", None, "fund", None),
        ("lost", "b1", "undated", old_time),
    ]
    stored_rows = [
        *unchanged_rows,
        *stale_rows,
        ("gone", "restated", "fund", new_time),
        ("gone", "restated", "fund", old_time),
    ]
    stored_df = create_df(
        spark, schemas.ALLOCATIONS, [dict(zip(columns, row)) for row in stored_rows]
    )
    incoming_rows = [
        ("again", "restated", "fund", new_time),
        ("first", "new", "fund", new_time),
    ]
    incoming_df = create_df(
        spark, schemas.ALLOCATIONS, [dict(zip(columns, row)) for row in incoming_rows]
    )

    merged_df = restate_allocations(
        stored_df, incoming_df.selectExpr("*", "allocation_lei AS raw_lei"), master
    )
    retained_rows = [
        *unchanged_rows,
        *((*row[:3], dict(master_rows)[row[2]]) for row in stale_rows),
    ]
    assert_same_rows(
        merged_df.select("action", *columns),
        [
            ("replaced", *incoming_rows[0]),
            ("inserted", *incoming_rows[1]),
            *(("kept", *row) for row in retained_rows),
        ],
    )
    assert max(count for _, count in get_shuffle_stats(merged_df)) < 100
