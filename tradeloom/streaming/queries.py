"""Streaming job entry points. Each processes all available data in `data_dir` and returns its result table.

With an `output` directory, subsequent calls process only new files. Without one, the job uses a temporary
warehouse that lasts until the application ends.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.schemas import RAW_ALLOCATIONS
from tradeloom.settings import DEFAULTS, Settings
from tradeloom.sources.book import Book
from tradeloom.sources.warehouse import Warehouse
from tradeloom.streaming import allocations, matching, registry
from tradeloom.streaming.batches import run_available_now


def stream_ingest_allocations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse incoming raw allocations, look up their counterparty, and quarantine invalid rows."""
    book = Book(spark, data_dir)
    warehouse = Warehouse(spark, output)
    run_available_now(
        allocations.ingest(book.feed("raw_allocations"), book.master, warehouse)
    )
    accepted = warehouse.read("accepted_allocations").withColumn(
        "status", F.lit("accepted")
    )
    rejected = (
        warehouse.read("refused_allocations")
        .drop("amount", "price")
        .withColumn("status", F.lit("quarantined"))
    )
    return accepted.unionByName(rejected, allowMissingColumns=True).select(
        "status", *RAW_ALLOCATIONS.names, "gmei_entered"
    )


def stream_dedupe_allocations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate redelivered allocations so that each is emitted exactly once."""
    warehouse = Warehouse(spark, output)
    run_available_now(
        allocations.drop_redeliveries(
            Book(spark, data_dir).feed("trade_allocations"), warehouse
        )
    )
    return warehouse.read("distinct_allocations")


def stream_daily_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain daily data-quality counts per depository, including late-arriving allocations."""
    warehouse = Warehouse(spark, output)
    run_available_now(
        allocations.count_daily_defects(
            Book(spark, data_dir).feed("trade_allocations"), warehouse
        )
    )
    return warehouse.read("daily_quality")


def stream_risk_scores(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Score incoming allocations and update the book's statistics, so the 0-20 score is always available."""
    book = Book(spark, data_dir)
    warehouse = Warehouse(spark, output)
    feed = book.feed("trade_allocations")
    run_available_now(
        allocations.score_arrivals(
            feed, book.blocks, settings.today, warehouse, settings.risk
        )
    )
    return allocations.current_scores(warehouse.snapshot())


def stream_registry_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest registry record for each LEI from an out-of-order stream."""
    warehouse = Warehouse(spark, output)
    run_available_now(
        registry.upsert_registry(Book(spark, data_dir).feed("raw_entities"), warehouse)
    )
    return warehouse.read(registry.TABLE)


def stream_match_blocks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match allocations to blocks regardless of arrival order, and report unmatched allocations."""
    book = Book(spark, data_dir)
    warehouse = Warehouse(spark, output)
    run_available_now(
        matching.match_feeds(
            book.feed("trade_allocations"), book.feed("block_trades"), warehouse
        )
    )
    return warehouse.read(matching.TABLE)
