import math
from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta

import pytest

from tests.support import DuckDBRunner, assert_same_rows, create_df, collect_tuples
from tradeloom import schemas
from tradeloom.risk import concentration, queries, reports
from tradeloom.risk.model import PRODUCT_WEIGHTS, STANDARD_MODEL, RiskModel
from tradeloom.risk.scoring import Scoring, book_statistics, normalized_scores

TODAY = date(2024, 6, 14)
KNOWN_ENTRY_TIME = datetime(2020, 1, 1)

# ID, amount, price, entry time, product, and days until settlement.
WORKED_EXAMPLE = [
    ("a1", 10, 10, KNOWN_ENTRY_TIME, "Spot", 4),
    ("a2", 10, 100, None, "Swap", 2),
    ("a3", 1000, 2_000_000, None, "Other", -1),
    ("a4", 10, None, KNOWN_ENTRY_TIME, "Spot", 0),
    ("a5", 5, -100, KNOWN_ENTRY_TIME, "Unlisted", 1),
    ("a6", 100, 1000, KNOWN_ENTRY_TIME, "FRA", None),
]


def build_scoring(spark, trades, model=STANDARD_MODEL):
    allocations = [
        {
            "allocation_id": trade_id,
            "block_trade_id": trade_id,
            "amount": amount,
            "price": price,
            "gmei_entered": entry_time,
            "settlement_date": (
                None
                if due_in_days is None
                else datetime(2024, 6, 14, 23, 59) + timedelta(due_in_days)
            ),
        }
        for trade_id, amount, price, entry_time, _, due_in_days in trades
    ]
    blocks = [
        {"block_trade_id": trade[0], "base_product": trade[4]} for trade in trades
    ]
    return Scoring(
        create_df(spark, schemas.ALLOCATIONS, allocations),
        create_df(spark, schemas.BLOCKS, blocks),
        TODAY,
        model,
    )


def test_scores_match_hand_calculated_values(spark):
    scoring = build_scoring(spark, WORKED_EXAMPLE)
    scores = sorted(collect_tuples(normalized_scores(scoring)))
    assert [score[:6] for score in scores] == [
        ("a1", 1.0, 1, 1.0, 1, 1.0),
        ("a2", 1.2, 2, 3.6, 3, 25.92),
        ("a3", 7.0, 2, 3.9, 6, 327.6),
        ("a4", 0.0, 1, 1.0, 5, 0.0),
        ("a5", 1.0, 1, 0.0, 4, 0.0),
        ("a6", 2.0, 1, 1.9, 1, 3.8),
    ]
    assert [score[8] for score in scores] == pytest.approx(
        [0.061050, 1.582418, 20, 0, 0, 0.231990], abs=1e-6
    )
    assert scores[0][6:8] == pytest.approx((59.72, 131.613203))
    population_scoring = build_scoring(
        spark, WORKED_EXAMPLE, RiskModel(population=True)
    )
    assert book_statistics(population_scoring).first().stddev_risk == pytest.approx(
        120.145867
    )


def test_each_value_band_includes_its_upper_bound(spark):
    values = [
        value
        for power in range(2, 10)
        for value in (10.0**power, math.nextafter(10.0**power, math.inf))
    ]
    scored_df = (
        build_scoring(
            spark,
            [(str(value), 1, value, KNOWN_ENTRY_TIME, "Spot", 9) for value in values],
        )
        .rows()
        .orderBy("price")
    )
    assert [risk for (risk,) in collect_tuples(scored_df.select("value_risk"))] == [
        1,
        1.2,
        1.2,
        1.5,
        1.5,
        2,
        2,
        3,
        3,
        4,
        4,
        5,
        5,
        6,
        6,
        7,
    ]


def test_product_weight_lookup_requires_exact_match(spark):
    products = [*PRODUCT_WEIGHTS, "spot", "Spot ", "", None]
    scored_df = build_scoring(
        spark,
        [
            (f"{i:02d}", 1, 1, KNOWN_ENTRY_TIME, product, 9)
            for i, product in enumerate(products)
        ],
    ).rows()
    expected = [tenths / 10 for tenths in range(10, 40) if tenths != 30] + [0.0] * 4
    assert [
        risk
        for (risk,) in collect_tuples(
            scored_df.orderBy("allocation_id").select("dk_risk")
        )
    ] == expected


def test_risk_weights_are_configurable(spark):
    model = RiskModel(
        value_bands=[(50, 1.5)], top_value_risk=2.5, product_weights={"It's new": 0.3}
    )
    assert (
        build_scoring(spark, [("a", 1, 60, KNOWN_ENTRY_TIME, "It's new", 9)], model)
        .rows()
        .first()
        .dk_risk
        == 0.75
    )
    with pytest.raises(ValueError, match="one decimal"):
        RiskModel(product_weights={"Spot": 1.25})
    strict_model = STANDARD_MODEL.changed(
        due_soon_risk={"9": 2}, unknown_counterparty_risk=5, product_weights={"New": 1}
    )
    assert (
        build_scoring(spark, [("a", 1, 60, None, "FRA", 9)], strict_model)
        .rows()
        .first()
        .dk_risk
        == 19
    )


def test_undefined_statistics_are_null_for_single_row_or_empty_input(spark):
    scoring = build_scoring(spark, WORKED_EXAMPLE[:1])
    assert collect_tuples(
        normalized_scores(scoring).select("stddev_risk", "min_max_dk_risk")
    ) == [(None, None)]
    assert collect_tuples(reports.weekly_bands(scoring)) == [
        (date(2024, 6, 17), None, 1, 1.0)
    ]
    assert collect_tuples(book_statistics(build_scoring(spark, []))) == [
        (0, None, None, None, None)
    ]
    assert collect_tuples(
        reports.desk_and_product_totals(build_scoring(spark, [])).select(
            "level", "n_rows"
        )
    ) == [("total", 0)]


def test_outlier_threshold_is_exclusive(spark):
    trades = [
        (str(i), 1, 1, None if i == 0 else KNOWN_ENTRY_TIME, "Single Name", 9)
        for i in range(25)
    ]
    assert (
        reports.product_outliers(build_scoring(spark, trades), threshold=4.8).count()
        == 0
    )
    assert (
        reports.product_outliers(build_scoring(spark, trades), threshold=4.79).count()
        == 1
    )


def test_many_to_many_hot_key_is_aggregated_without_join_explosion(spark):
    scoring = build_scoring(spark, WORKED_EXAMPLE[1:2])
    allocations_df, blocks_df = (
        df.selectExpr("*", "explode(sequence(1, 1000000))")
        for df in (scoring.allocations, scoring.blocks)
    )
    assert_same_rows(
        book_statistics(Scoring(allocations_df, blocks_df, TODAY)),
        [(10**12, 25.92, 25.92, 25.92, 0.0)],
    )
    assert collect_tuples(
        concentration.value_quantiles(allocations_df, blocks_df, [50])
    ) == [("Swap", 50, 10**12, 1000.0)]
    assert (
        reports.riskiest_unconfirmed(Scoring(allocations_df, blocks_df, TODAY)).count()
        == 100
    )


def test_approx_distinct_counterparties_are_within_tolerance(spark, data_root):
    book_path = str(data_root / "sf0.1")
    exact_counts = DuckDBRunner(book_path).rows(
        """SELECT ['month', 'desk', '', 'total'][1 + grouping(trading_desk, m)], trading_desk, m,
                  count(*), count(DISTINCT allocation_lei)
           FROM trade_allocations JOIN (SELECT *, date_trunc('month', tradedatetime)::DATE AS m FROM block_trades)
           USING (block_trade_id) WHERE allocation_lei <> '' GROUP BY ROLLUP (trading_desk, m)"""
    )
    estimates = {
        row[:4]: row[4]
        for row in collect_tuples(
            queries.approx_distinct_counterparties(spark, book_path)
        )
    }
    assert estimates == pytest.approx(
        {row[:4]: row[4] for row in exact_counts}, rel=0.02
    )


def test_approx_value_quantiles_are_within_rank_tolerance(spark, data_root):
    book_path = str(data_root / "sf0.1")
    values = dict(
        DuckDBRunner(book_path).rows(
            """SELECT base_product, list_sort(list(a.price * a.amount)) FROM trade_allocations a
               JOIN block_trades USING (block_trade_id) WHERE a.price * a.amount IS NOT NULL GROUP BY ALL"""
        )
    )
    quantiles = collect_tuples(queries.approx_value_quantiles(spark, book_path))
    assert len(quantiles) == 6 * len(values)
    for product, percentile, count, value in quantiles:
        min_rank = bisect_left(values[product], value) + 1
        max_rank = bisect_right(values[product], value)
        tolerance = 0.001 * count + 1
        assert count == len(values[product]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
