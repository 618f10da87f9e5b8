"""Test the reports on a small synthetic trade book against hand-calculated results."""

from datetime import date, datetime

import pytest

from tests.support import assert_same_rows, collect_tuples, write_book
from tradeloom import Warehouse
from tradeloom.cli import named_queries

QUERIES = named_queries()
ENTRY_TIME = datetime(2024, 3, 10, 9)
PUBLICATION_TIME = "2024-01-01T00:00:00Z"


def rows(columns, *values):
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def make_timestamp(month, day):
    return datetime(2024, month, day, 10)


def block_line(trade_time, block_id, location):
    return "\t".join([trade_time, block_id, *[""] * 19, location, ""])


MASTER = rows(
    "uid lei legalname bank_entered_datetime backofficesystemid",
    ("u1", "F1", "Fund One", datetime(2024, 4, 1), "S"),
    ("u2", "F1", "Fund 1", ENTRY_TIME, "S"),
    ("u3", "F2", None, None, None),
    ("u4", None, "Lost & Found Ltd.", ENTRY_TIME, None),
    ("u5", "", "TWIN", None, "s"),
)
REGISTRY = rows(
    "line_no ns1_lei ns1_legalname lastupdatedate publicationdatetime",
    (1, "F1", "Fund One", "2024-02-01T00:00:00Z", PUBLICATION_TIME),
    (2, "F1", "Fund One", "2024-01-01T00:00:00Z", PUBLICATION_TIME),
    (3, "F2", "Old name", None, PUBLICATION_TIME),
    (4, "F2", "", "", PUBLICATION_TIME),
    (5, "L", "lost found ltd", "soon", PUBLICATION_TIME),
    (6, "T1", "Twin", "2024-02-01T00:00:00Z", ""),
    (7, "T2", "twin", "2024-02-30T00:00:00Z", None),
    (8, None, "Twin", None, PUBLICATION_TIME),
    (9, None, "Twin", "", PUBLICATION_TIME),
)
BLOCKS = rows(
    "block_trade_id tradedatetime block_lei legal_name base_product trading_desk currency settlement_depository",
    ("B1", make_timestamp(3, 1), "M", "Manager", "Spot", "FX", "EUR", "DTC"),
    ("B2", make_timestamp(3, 2), "M", "manager", "CapFloor", None, None, None),
    ("B2", make_timestamp(3, 2), "M", "manager", "CapFloor", None, None, None),
    (None, make_timestamp(3, 4), "F1", "", "spot", "FX", "", None),
)
# Risk scores on 14 June, in row order: 1 x 1 x 1 x 6 = 6, 1.2 x 2 x 1 x 4 = 9.6, 1 x 1 x 2 x 1 = 2 (twice), 0 (twice).
ALLOCATIONS = rows(
    "allocation_id block_trade_id allocation_tradedatetime amount price block_lei allocation_lei gmei_entered "
    "settlement_date settlement_confirm_date manual_lei",
    (
        "a1",
        "B1",
        make_timestamp(3, 5),
        10,
        -10,
        "M",
        "F2",
        ENTRY_TIME,
        make_timestamp(6, 13),
        None,
        False,
    ),
    (
        "a2",
        "B1",
        make_timestamp(3, 5),
        10,
        100,
        "X",
        "F1",
        None,
        make_timestamp(6, 15),
        make_timestamp(6, 1),
        True,
    ),
    (
        "a2",
        "B2",
        make_timestamp(4, 5),
        1,
        50,
        "M",
        "F1",
        ENTRY_TIME,
        make_timestamp(6, 20),
        None,
        False,
    ),
    (None, "B2", None, None, 1, None, "", None, None, None, False),
    ("", "", make_timestamp(4, 5), 1, 1, "", "", ENTRY_TIME, None, None, False),
    (None, None, None, 1, 1, None, None, None, None, None, False),
)

EXPECTED = {
    "missing_from_master": [
        ("block", "M", 3, 0),
        ("allocation", "F2", 1, 1),
        ("allocation", "", 2, 1),
        ("allocation", None, 1, 0),
    ],
    "unique_violations": [
        ("raw_entities", "ns1_lei", "F1", 2),
        ("raw_entities", "ns1_lei", "F2", 2),
        ("entity_master", "lei", "F1", 2),
        ("entity_master", "backofficesystemid", "S", 2),
        ("block_trades", "block_trade_id", "B2", 2),
        ("trade_allocations", "allocation_id", "a2", 2),
    ],
    "column_violations": [
        ("raw_entities", "publicationdatetime", "missing", 2, None),
        ("raw_entities", "lastupdatedate", "malformed", 2, "2024-02-30T00:00:00Z"),
        ("raw_blocks", "currency", "too_long", 1, "é" * 11),
        ("raw_allocations", "price", "malformed", 2, " "),
    ],
    "table_row_counts": [
        ("raw_entities", 9),
        ("raw_blocks", 2),
        ("raw_allocations", 3),
        ("extract_records", 0),
        ("entity_master", 5),
        ("block_trades", 4),
        ("trade_allocations", 6),
        ("future_block_lines", 5),
        ("future_allocation_lines", 5),
    ],
    "generated_counts": [(date(2024, 7, 1), 3, 6, 1), (None, 1, 0, 1)],
    "link_integrity_report": [
        (date(2024, 3, 1), 2, 0, 0, 0, 1, 2, 0),
        (date(2024, 4, 1), 2, 0, 1, 1, 0, 0, 1),
        (None, 2, 1, 0, 1, 1, 0, 1),
    ],
    "late_onboarding": [("F1", ENTRY_TIME, make_timestamp(3, 5), 2, 1, 5)],
    "settlement_ladder": [
        ("EUR", date(2024, 6, 13), 1, 100.0, 100.0, 1100.0),
        ("EUR", date(2024, 6, 15), 1, 1000.0, 0.0, 1000.0),
        (None, date(2024, 6, 20), 2, 100.0, 100.0, 100.0),
    ],
    "day_of_month_defects": [
        (5, 4, 1, 0, 1, 1, 3, 0.25, 0.5),
        (None, 2, 1, 1, 0, 2, 2, 1.0, 0.0),
    ],
    "top_risk_per_desk": [
        ("FX", 1, "a1", "B1", -100.0, 6.0),
        (None, 1, "a2", "B2", 50.0, 2.0),
        (None, 2, "a2", "B2", 50.0, 2.0),
        (None, 3, None, "B2", None, 0.0),
        (None, 4, None, "B2", None, 0.0),
    ],
    "counterparty_risk": [
        ("F1", "Fund 1", 3, 13.6, 9.6, 1, 13.6 / 19.6),
        ("F2", None, 1, 6.0, 6.0, 2, 1.0),
        ("", "TWIN", 2, 0.0, 0.0, 3, 1.0),
    ],
    "risk_after_master_refresh": [
        ("FX", 2, 1, 1, 15.6, 16.8),
        (None, 4, 0, 0, 4.0, 4.0),
    ],
    "heavy_counterparties": [
        ("block_lei", "M", 2, 3),
        ("block_lei", "X", 1, 3),
        ("allocation_lei", "F1", 2, 3),
        ("allocation_lei", "F2", 1, 3),
    ],
    "legal_name_conflicts": [("M", 3, 2, "Manager", "manager", 2 / 3)],
    "recover_master_leis": [
        ("u4", "Lost & Found Ltd.", 1, "L"),
        ("u5", "TWIN", 2, None),
    ],
    "registry_master_diff": [
        ("u2", "F1", "legalname", "Fund 1", "Fund One"),
        ("u3", "F2", "legalname", None, ""),
    ],
}


@pytest.fixture(scope="module")
def book(tmp_path_factory):
    return write_book(
        tmp_path_factory.mktemp("worked"),
        entity_master=MASTER,
        raw_entities=REGISTRY,
        block_trades=BLOCKS,
        trade_allocations=ALLOCATIONS,
        raw_blocks=rows(
            "tradedatetime currency", ("2-29-24", "é" * 10), ("12-1-99", "é" * 11)
        ),
        raw_allocations=rows("price", ("NaN",), (" ",), (" 2.5E-03 ",)),
        future_block_lines=[
            *[(block_line("2024-07-01 10:00:00", "G1", "custom"),)] * 2,
            (block_line("2024-07-01 23:59:59.5", "", "custom"),),
            (block_line("never", "G2", "custom"),),
            (block_line("2024-07-01 10:00:00", "G3", "Custom"),),
        ],
        future_allocation_lines=zip(["\tG1", "\tG1", "\tG1", "\t", "\tG3"]),
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, book, name):
    assert_same_rows(QUERIES[name](spark, book), EXPECTED[name])


def test_registry_deduplication_and_recency_filter(spark, book):
    assert sorted(
        row.line_no
        for row in QUERIES["dedupe_entities_keep_last"](spark, book).collect()
    ) == [*range(2, 10)]
    recent_df = QUERIES["most_recent_entities"](spark, book).select(
        "position", "line_no"
    )
    assert sorted(collect_tuples(recent_df)) == list(
        enumerate([3, 8, 5, 7, 1, 6, 2, 4], 1)
    )


def test_risk_outlook_increases_as_settlement_approaches(spark, book):
    outlook_df = QUERIES["risk_outlook"](spark, book)
    assert outlook_df.count() == 2 * 61
    assert_same_rows(
        outlook_df.filter("scoring_date IN ('2024-06-12', '2024-06-17', '2024-08-11')"),
        [
            (date(2024, 6, 12), "FX", 2, 0, 2, 5.6, 7.2),
            (date(2024, 6, 17), "FX", 2, 2, 0, 10.2, 14.4),
            (date(2024, 8, 11), "FX", 2, 2, 0, 10.2, 14.4),
            (date(2024, 6, 12), None, 4, 0, 0, 1.0, 2.0),
            (date(2024, 6, 17), None, 4, 0, 2, 3.0, 6.0),
            (date(2024, 8, 11), None, 4, 2, 0, 6.0, 12.0),
        ],
    )


def test_distinct_domains_is_case_sensitive_and_distinguishes_null_from_empty(
    spark, book
):
    null_columns = ("trader_name", "tier", "execution_type", "salesperson_name")
    assert_same_rows(
        QUERIES["distinct_domains"](spark, book).drop("value_3"),
        [
            *((name, None, None, 4) for name in null_columns),
            *(("trading_desk", value, None, 2) for value in ("FX", None)),
            *(
                ("settlement_depository", value, None, count)
                for value, count in [("DTC", 1), (None, 3)]
            ),
            *(
                ("currency", value, None, count)
                for value, count in [("EUR", 1), ("", 1), (None, 2)]
            ),
            *(
                ("desk_product", *row)
                for row in [("FX", "Spot", 1), ("FX", "spot", 1), (None, "CapFloor", 2)]
            ),
            *(
                ("product_tree", None, *row)
                for row in [("Spot", 1), ("spot", 1), ("CapFloor", 2)]
            ),
        ],
    )


def test_calendar_coverage_flags_weekend_trades_and_business_days_without_trades(
    spark, book
):
    assert_same_rows(
        QUERIES["business_calendar_coverage"](spark, book).filter(
            "trade_date BETWEEN '2024-03-01' AND '2024-03-05'"
        ),
        [
            (date(2024, 3, 1), True, 1, None),
            (date(2024, 3, 2), False, 2, "weekend_trading"),
            (date(2024, 3, 3), False, 0, None),
            (date(2024, 3, 4), True, 1, None),
            (date(2024, 3, 5), True, 0, "silent_business_day"),
        ],
    )


def test_clean_trade_book_removes_duplicates_and_orphans(spark, tmp_path):
    blocks = [
        ("B", make_timestamp(1, 1), 1, "superseded"),
        ("B", make_timestamp(1, 1), 1, "repeat"),
        ("B", make_timestamp(1, 2), 2, "kept"),
        ("B", make_timestamp(1, 2), 2, "repeat"),
        ("C", make_timestamp(1, 1), 1, "conflict"),
        ("C", make_timestamp(1, 1), None, "conflict"),
        *[("", make_timestamp(1, 1), 1, "no_id")] * 2,
    ]
    allocations = [
        ("a", None, "B", "superseded"),
        ("a", make_timestamp(1, 3), "B", "kept"),
        ("b", None, "B", "kept"),
        ("c", None, "B", "conflict"),
        ("c", None, "C", "conflict"),
        ("d", None, "C", "orphan"),
        ("d", None, "C", "repeat"),
        ("e", None, None, "orphan"),
        (None, None, "B", "no_id"),
    ]
    book = write_book(
        tmp_path / "book",
        block_trades=rows(
            "block_trade_id tradedatetime amount", *(row[:3] for row in blocks)
        ),
        trade_allocations=rows(
            "allocation_id allocation_tradedatetime block_trade_id",
            *(row[:3] for row in allocations)
        ),
    )
    classified_df = QUERIES["clean_trade_book"](spark, book, str(tmp_path / "out"))
    assert_same_rows(
        classified_df.select("source", "trade_id", "trade_time", "status"),
        [("block", *row[:2], row[3]) for row in blocks]
        + [("allocation", *row[:2], row[3]) for row in allocations],
    )
    read_table = Warehouse(spark, str(tmp_path / "out")).read
    assert collect_tuples(
        read_table("clean_blocks").select("block_trade_id", "amount")
    ) == [("B", 2)]
    assert (
        read_table("clean_allocations").count(),
        read_table("set_aside_allocations").count(),
    ) == (2, 7)
