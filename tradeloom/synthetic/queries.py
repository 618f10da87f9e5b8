"""Entry points for sampling and data masking. Each reads the book in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators import sampling
from tradeloom.operators.ordering import number_rows
from tradeloom.session import run_concurrently
from tradeloom.settings import DEFAULTS, Settings
from tradeloom.sources.book import Book
from tradeloom.synthetic.defects import mask_counterparties
from tradeloom.synthetic.domains import (
    Domains,
    count_domain_values,
    resample_categories,
)
from tradeloom.synthetic.generation import candidate_funds, build_daily_pools
from tradeloom.trades.links import attach_block_time


def distinct_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category values and combinations observed in real blocks, used to generate synthetic blocks."""
    return count_domain_values(Book(spark, data_dir).blocks)


def resample_block_categories(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Mask blocks for testing by resampling their staff and categories from the observed values."""
    blocks = Book(spark, data_dir).blocks
    base_blocks = blocks.select("block_trade_id", "tradedatetime", "base_product")
    return resample_categories(base_blocks, Domains(blocks), settings.seed).select(
        *base_blocks.columns,
        "asset_class",
        "sub_product",
        "trader_name",
        "salesperson_name",
        "tier",
        "execution_type",
        "settlement_depository",
        "currency",
    )


def sample_exact_fraction(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a uniform sample of exactly 5% of the allocations."""
    return sampling.sample_exact_fraction(
        Book(spark, data_dir).allocations, 0.05, settings.seed
    )


def sample_daily_pool(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sample a pool of up to 500 candidate counterparties for each day."""
    pools = build_daily_pools(Book(spark, data_dir).master, settings)
    return pools.select("pool_date", "uid", "lei", "legalname", "bank_entered_datetime")


def sample_pairs_with_replacement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sample one day's worth of block-entity pairs, with replacement."""
    book = Book(spark, data_dir)
    blocks = book.blocks.select("block_trade_id", "tradedatetime", "block_lei")
    tables = run_concurrently(
        spark, lambda: number_rows(blocks), lambda: candidate_funds(book.master)
    )
    pairs = sampling.sample_with_replacement(
        settings.allocations_per_day, settings.seed, *tables
    )
    return pairs.selectExpr("int(draw_no) AS draw_no", *blocks.columns, "uid", "lei")


def mask_by_day_of_month(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Mask allocation counterparties at a rate that decreases with the trade's day of month."""
    book = Book(spark, data_dir)
    allocations = book.allocations.select(
        "allocation_id", "block_trade_id", "gmei_entered"
    )
    masked = mask_counterparties(
        attach_block_time(allocations, book.blocks), settings.seed
    )
    return masked.selectExpr(
        "allocation_id",
        "block_trade_id",
        "day(block_time) AS day_of_month",
        "old_entered",
        "gmei_entered",
        "kept",
    )
