"""Model entry points. Each reads the book in `data_dir`; predictive models train only on data before `cutoff`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tradeloom.models.confirmations import (
    predict_days_to_confirmation,
    predict_unconfirmed_probability,
)
from tradeloom.models.counterparties import rank_likely_funds, cluster_managers
from tradeloom.models.lookalike import WRITE_OPTIONS, LookalikeModel
from tradeloom.operators.joins import skew_join
from tradeloom.schemas import BLOCKS
from tradeloom.settings import DEFAULTS, Settings
from tradeloom.sources.book import Book
from tradeloom.sources.scratch import scratch_scope
from tradeloom.sources.warehouse import Warehouse

TRAINING_CUTOFF = date(2024, 5, 1)


def predict_missing_confirmation(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each recent allocation's probability of never being confirmed, as an alternative to the rule-based score."""
    book = Book(spark, data_dir)
    return predict_unconfirmed_probability(book.allocations, book.blocks, cutoff)


def predict_confirmation_delay(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the days from trade to confirmation, to identify confirmations likely to arrive after settlement."""
    book = Book(spark, data_dir)
    return predict_days_to_confirmation(book.allocations, book.blocks, cutoff)


def suggest_missing_lei(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return each manager's three most likely funds, to impute missing LEIs instead of choosing at random."""
    return rank_likely_funds(
        Book(spark, data_dir).allocations.filter(
            f"allocation_tradedatetime < TIMESTAMP_NTZ '{cutoff}'"
        )
    )


def segment_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster managers into five segments by the asset classes they trade."""
    return cluster_managers(Book(spark, data_dir).blocks)


def synthesize_lookalike_trades(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    growth: float = 2.0,
) -> DataFrame:
    """Generate a synthetic book `growth` times the size of the real one and write its blocks and allocations.

    Tables are written to the `output` warehouse, or by default to a temporary one that lasts until the application ends.
    Returns the blocks left-joined to their allocations; a block without allocations appears once, with nulls.
    """
    book = Book(spark, data_dir)
    with scratch_scope(), Warehouse(spark, output).change() as transaction:
        model = LookalikeModel(book.blocks, book.allocations)
        generated_blocks = model.blocks(
            round(model.real_blocks * growth), book.master, settings
        )
        blocks = transaction.replace(
            "block_trades", generated_blocks, BLOCKS.names, **WRITE_OPTIONS
        )
        generated_allocations = model.allocations(blocks, book.master, settings)
        allocations = transaction.replace(
            "trade_allocations", generated_allocations, **WRITE_OPTIONS
        )
    allocation_details = allocations.drop(
        "price", "trade_type", "settlement_depository", "block_lei"
    )
    renamed = allocation_details.withColumnsRenamed(
        {"amount": "allocation_amount", "gmei_entered": "allocation_entered"}
    )
    return skew_join(blocks.select(BLOCKS.names), renamed, "block_trade_id", "left")
