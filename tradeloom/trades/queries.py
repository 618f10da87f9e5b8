"""Predefined queries on stored trades. Each query reads from the trade book in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators.ordering import NUMBER, number_rows
from tradeloom.settings import DEFAULTS, Settings
from tradeloom.sources.book import Book
from tradeloom.trades.allocations import impute_blank_leis
from tradeloom.trades.projection import assign_random_business_days


def impute_missing_lei(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Randomly impute blank allocation LEIs from master data, with higher probability late in the month."""
    book = Book(spark, data_dir)
    passthrough_cols = ["allocation_id", "allocation_tradedatetime", "block_lei"]
    imputed_df = impute_blank_leis(
        book.allocations.select(*passthrough_cols, "allocation_lei", "manual_lei"),
        book.master,
        settings.seed,
    )
    return imputed_df.select(
        *passthrough_cols, "old_lei", "allocation_lei", "manual_lei", "imputed"
    )


def assign_future_business_day(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each stored block trade a random business day in the coming year."""
    return assign_random_business_days(
        Book(spark, data_dir).blocks.select("block_trade_id", "tradedatetime"), settings
    )


def dense_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a consecutive 1-based index to all allocations so rows without a unique ID can be referenced."""
    allocations_df = Book(spark, data_dir).allocations
    return number_rows(allocations_df).rows.selectExpr(
        f"{NUMBER} AS row_index", *allocations_df.columns
    )
