"""Entry points for data-quality reports on the book in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom import schemas
from tradeloom.functions.dates import months_around
from tradeloom.operators.validation import cell_violations
from tradeloom.quality import exports, links, rules, settlement
from tradeloom.quality.constraints import (
    profile_column_constraints,
    labelled,
    find_duplicate_values,
    row_counts,
)
from tradeloom.settings import DEFAULTS, Settings
from tradeloom.sources.book import TABLES, Book
from tradeloom.sources.tsv import parse_lines


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the book's tables."""
    book = Book(spark, data_dir)
    return row_counts({table: book.read(table) for table in TABLES})


def column_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw extract values that would violate the typed tables' not-null, type or length constraints."""
    book = Book(spark, data_dir)
    specs = {
        "raw_entities": schemas.ENTITY_CELLS,
        "raw_blocks": schemas.BLOCK_CELLS,
        "raw_allocations": schemas.ALLOCATION_CELLS,
    }
    return labelled(
        "table_name",
        {table: cell_violations(book.read(table), specs[table]) for table in specs},
    )


def stored_column_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each stored column's null count and maximum length against its not-null and length constraints."""
    book = Book(spark, data_dir)
    profiles = {
        table: profile_column_constraints(
            book.read(table), schemas.TEXT_LIMITS, required
        )
        for table, required in schemas.NOT_NULL.items()
    }
    return labelled("table_name", profiles)


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate values in columns that should uniquely identify an entity or a trade."""
    book = Book(spark, data_dir)
    keys = {
        "raw_entities": ["ns1_lei"],
        "entity_master": ["lei", *schemas.SYSTEM_IDS],
        "block_trades": ["block_trade_id"],
        "trade_allocations": ["allocation_id"],
    }
    return labelled(
        "table_name",
        {table: find_duplicate_values(book.read(table), keys[table]) for table in keys},
    )


def missing_from_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find block and allocation LEIs that are missing from the entity master, with affected row counts."""
    book = Book(spark, data_dir)
    return labelled(
        "source",
        {
            "block": links.find_unknown_leis(book.blocks, book.master, "block_lei"),
            "allocation": links.find_unknown_leis(
                book.allocations, book.master, "allocation_lei"
            ),
        },
    )


def reconcile_block_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each block's amount with the sum of its allocations."""
    book = Book(spark, data_dir)
    return links.reconcile_amounts(book.allocations, book.blocks)


def link_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count allocations per month whose block is missing, ambiguous or mismatched."""
    book = Book(spark, data_dir)
    return links.link_integrity(book.allocations, book.blocks)


def late_onboarding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find funds that received allocations before the bank added them to the entity master."""
    book = Book(spark, data_dir)
    return links.allocated_before_entry(book.allocations, book.master)


def business_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find allocations that violate the rules on working hours, date ranges, settlement, confirmation or price."""
    book = Book(spark, data_dir)
    return rules.find_rule_violations(book.allocations, book.blocks)


def day_of_month_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counterparty and confirmation defects by day of month to reveal intra-month quality trends."""
    return rules.defects_by_day_of_month(Book(spark, data_dir).allocations)


def business_calendar_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the last 12 months by day, flagging weekend trades and business days with no blocks (possible load gaps)."""
    return rules.trading_calendar(
        Book(spark, data_dir).blocks, months_around(settings.today, back=12)
    )


def duplicate_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected duplicate blocks: the same terms booked under different IDs within ten minutes."""
    return rules.find_suspected_duplicates(Book(spark, data_dir).blocks)


def unconfirmed_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unconfirmed and overdue allocations per depository and day."""
    return settlement.confirmation_backlog(Book(spark, data_dir).allocations)


def settlement_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the settlement value per currency and day, its unconfirmed portion and the value due within three days."""
    book = Book(spark, data_dir)
    return settlement.value_due_per_day(book.allocations, book.blocks)


def generated_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count an export's synthetic blocks and their allocations per trade date."""
    book = Book(spark, data_dir)
    return exports.synthetic_counts(
        parse_lines(book.read("future_block_lines"), schemas.BLOCKS),
        parse_lines(book.read("future_allocation_lines"), schemas.FUTURE_ALLOCATIONS),
    )


def generated_data_fidelity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the categorical distributions of an export's synthetic and real blocks."""
    return exports.category_fidelity(
        parse_lines(Book(spark, data_dir).read("future_block_lines"), schemas.BLOCKS)
    )
