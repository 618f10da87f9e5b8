"""Tests for data quality reports, using small inputs with hand-computed expected results."""

from datetime import date, datetime

from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df
from tradeloom import schemas
from tradeloom.operators.validation import missing_key_rule, rows_to_quarantine
from tradeloom.quality import constraints, exports, links, rules, settlement

TRADE_TIME = datetime(2024, 3, 8, 10)


def day(number, hour=10):
    return None if number is None else datetime(2024, 3, number, hour)


def test_quarantine_preserves_raw_values_and_records_reason(spark):
    # The malformed values are synthetic test data.
    rows = [
        {"allocation_id": "fine", "amount": " 1 ", "price": ""},
        {"allocation_id": "", "amount": "1"},
        {"allocation_id": None, "amount": "NaN", "block_lei": "x" * 51},
    ]
    raw_df = create_df(spark, schemas.RAW_ALLOCATIONS, rows)
    quarantined_df = rows_to_quarantine(
        raw_df, schemas.ALLOCATION_CELLS, missing_key_rule("allocation_id")
    )
    assert_same_rows(
        quarantined_df.select("amount", "reason", "detail"),
        [
            ("1", "no_key", "allocation_id: missing"),
            ("NaN", "invalid", "amount: malformed; block_lei: too_long"),
        ],
    )


def test_reconcile_amounts_assigns_each_status(spark):
    block_amounts = {
        "twice": [1, 2],
        "alone": [1],
        "open": [5],
        "even": [5, 5],
        "over": [5],
        "under": [5],
    }
    allocation_amounts = {
        "lost": [1],
        "twice": [1],
        "open": [5, None],
        "even": [2, 2, 3.004],
        "over": [5.01],
        "under": [4],
    }
    input_dfs = (
        create_df(
            spark,
            schema,
            [
                {"block_trade_id": block_id, "amount": amount}
                for block_id in amounts
                for amount in amounts[block_id]
            ],
        )
        for schema, amounts in (
            (schemas.ALLOCATIONS, allocation_amounts),
            (schemas.BLOCKS, block_amounts),
        )
    )
    assert dict(
        links.reconcile_amounts(*input_dfs).select("block_trade_id", "status").collect()
    ) == {
        "lost": "orphan",
        "twice": "ambiguous",
        "alone": "unallocated",
        "open": "unknown",
        "even": "balanced",
        "over": "over",
        "under": "under",
    }


def test_rule_violations_at_boundary_values(spark):
    valid_row = {
        "block_trade_id": "B",
        "allocation_tradedatetime": datetime(2024, 4, 7, 17, 59, 59, 999_999),
        "settlement_date": day(11),
        "settlement_confirm_date": day(13, hour=9),
        "settlement_confirm_number": 1,
        "price": -0.0,
    }
    overrides = {
        "none": {},
        "orphan": {"block_trade_id": None, "settlement_date": day(1)},
        "allocation_hours": {"allocation_tradedatetime": day(9, hour=18)},
        "allocation_days": {"allocation_tradedatetime": day(8, hour=17)},
        "confirm_hours": {"settlement_confirm_date": day(9, hour=8)},
        "confirm_days": {"settlement_confirm_date": day(14, hour=9)},
        "settlement": {"settlement_date": day(11, hour=11)},
        "negative_price": {"price": -0.01},
        "half_confirmed": {"settlement_confirm_date": None},
    }
    allocations_df = create_df(
        spark,
        schemas.ALLOCATIONS,
        [{**valid_row, **overrides[name], "allocation_id": name} for name in overrides],
    )
    blocks_df = create_df(
        spark, schemas.BLOCKS, [{"block_trade_id": "B", "tradedatetime": TRADE_TIME}]
    )
    violations_df = rules.find_rule_violations(allocations_df, blocks_df).select(
        "allocation_id", "rule"
    )
    assert_same_rows(violations_df, [(name, name) for name in list(overrides)[2:]])


def test_suspected_duplicates_are_reported_once_per_id_pair(spark):
    terms = {
        "block_lei": "L",
        "base_product": "Spot",
        "buy_or_sell": "B",
        "currency": "EUR",
        "amount": 1,
        "price": 1.0,
    }
    blocks_df = spark.range(100_000).select(
        F.expr("if(id % 2 = 0, 'A', 'B') AS block_trade_id"),
        F.expr(
            "TIMESTAMP_NTZ '2024-03-08 10:00:00' + INTERVAL '0.001' SECOND * id AS tradedatetime"
        ),
        *(F.lit(value).alias(name) for name, value in terms.items()),
    )
    assert_same_rows(rules.find_suspected_duplicates(blocks_df), [("A", "B", 0.001)])


def test_confirmation_backlog_daily_counts(spark):
    # (depository, allocation day, settlement day, confirmation day)
    rows = [
        ("X", 1, 2, 4),
        ("X", 3, 1, None),
        ("X", 5, None, None),
        ("X", 2, 1, 2),
        (None, None, 1, None),
    ]
    schema = """settlement_depository string, allocation_tradedatetime timestamp_ntz, settlement_date timestamp_ntz,
                settlement_confirm_date timestamp_ntz"""
    backlog_df = settlement.confirmation_backlog(
        create_df(
            spark, schema, [(depository, *map(day, days)) for depository, *days in rows]
        )
    )
    daily_counts = {1: (1, 0), 2: (1, 0), 3: (2, 2), 4: (1, 1), 5: (2, 1)}
    expected = [("X", date(2024, 3, n), *daily_counts[n]) for n in daily_counts] + [
        (None, date(2024, 3, n), 0, 0) for n in daily_counts
    ]
    assert_same_rows(backlog_df, expected)


def test_column_profile_reports_length_and_not_null_violations(spark):
    df = create_df(
        spark, "name string, needed int", [("éé", 1), ("abc", None), (None, 2)]
    )
    profile_df = constraints.profile_column_constraints(
        df, {"name": 2}, required=["needed"]
    )
    assert_same_rows(profile_df, [("name", 1, 3, 2, 1), ("needed", 1, None, None, 1)])


def test_count_row_differences_detects_missing_and_changed_rows(spark):
    source_df = create_df(spark, "text string", zip(["a", "a", "", None]))
    target_df = create_df(spark, "text string", zip(["a", None, None]))
    assert_same_rows(exports.count_row_differences(source_df, target_df), [(4, 2, 1)])


def test_category_fidelity_distance_is_null_without_synthetic_blocks(spark):
    for count in (0, 1):
        fidelity_df = exports.category_fidelity(
            create_df(spark, schemas.BLOCKS, [{}] * count)
        )
        assert_same_rows(
            fidelity_df,
            [(column, count, 0, 0, None) for column in exports.COMPARED_CATEGORIES],
        )
