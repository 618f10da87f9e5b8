"""Entry points that run the jobs on the book in `data_dir` without modifying it.

Each writes its tables to a warehouse and returns the written data or a summary of it. If no `output` folder is
given, it uses a temporary warehouse that lasts until the application ends.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tradeloom.plans import base_tables, future_tables, maintenance
from tradeloom.plans.end_to_end import (
    run_end_to_end,
    run_republishing,
    run_with_settings_report,
)
from tradeloom.plans.loading import run_loading
from tradeloom.plans.publishing import export_delivered_lines, publish_exports
from tradeloom.quality.constraints import labelled
from tradeloom.risk.model import STANDARD_MODEL
from tradeloom.schemas import MASTER
from tradeloom.settings import DEFAULTS, Settings
from tradeloom.sources.book import Book
from tradeloom.sources.extracts import unpack_delivery
from tradeloom.sources.scratch import materialize, scratch_folder
from tradeloom.sources.tsv import record_text
from tradeloom.sources.warehouse import Warehouse
from tradeloom.trades.blocks import conform_blocks

# Default settings for `extend_future` and `run_scenario`.
NEXT_WINDOW = Settings(first_day=date(2024, 8, 10))
EXAMPLE_SCENARIO = Settings(
    dedupe_registry=True,
    recent_registry_share=0.9,
    dropped_lei_share=0.1,
    shift_months=6,
    withdrawn_share=0.25,
    risk=STANDARD_MODEL.changed(
        product_weights={"Swap": 3.0, "Basket Note": 4.0}, population=True
    ),
)


def load_raw_extracts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the three CSV extracts into all-string tables, matching columns by header, and profile the loaded data."""
    files = unpack_delivery(
        Book(spark, data_dir).read("extract_records"), scratch_folder(spark, "delivery")
    )
    return run_loading(files, Warehouse(spark, output))


def build_entity_master(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Build the typed entity master from the registry extract, with bank dates, system IDs and one row per LEI."""
    with Warehouse(spark, output).change() as change:
        return base_tables.store_master(
            change, Book(spark, data_dir).read("raw_entities"), settings
        )


def build_block_trades(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Build the typed block table from the block extract, linking it to the master before and after its revision."""
    book = Book(spark, data_dir)
    with Warehouse(spark, output).change() as change:
        change.adopt(book, "entity_master")
        return base_tables.store_blocks(change, book.read("raw_blocks"), settings)


def build_allocations(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Build the typed allocation table from its extract: join blocks, add dates and confirmations, fill blank LEIs."""
    book = Book(spark, data_dir)
    blocks = conform_blocks(book.read("raw_blocks"), settings.seed).select(
        "block_trade_id", "tradedatetime"
    )
    with Warehouse(spark, output).change() as change:
        change.adopt(book, "entity_master")
        return base_tables.store_allocations(
            change,
            book.read("raw_allocations"),
            materialize(blocks, "blocks"),
            settings,
        )


def build_base_tables(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Run the first job: build, store and export the master, blocks and allocations, and reconcile with the input."""
    return base_tables.run_base_tables(
        Book(spark, data_dir), Warehouse(spark, output), settings
    )


def export_entity_master(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the entity master losslessly as TSV files and return each row's serialized record."""
    records = Book(spark, data_dir).master.select(
        "uid", record_text(MASTER).alias("record_text")
    )
    with Warehouse(spark, output).change() as change:
        change.export_records("entity_master", records.select("record_text"))
    return records


def export_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the master, blocks and allocations, and count the rows that differ when read back."""
    warehouse = Warehouse(spark, output).start_from(
        Book(spark, data_dir), *future_tables.BASE_TABLES
    )
    return maintenance.export_and_verify(warehouse, *future_tables.BASE_TABLES)


def project_future_blocks(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Initialize the future block table by shifting every stored block forward (eleven months by default)."""
    with Warehouse(spark, output).change() as change:
        change.drop("future_blocks")
        return future_tables.append_shifted_blocks(
            change, Book(spark, data_dir), settings
        )


def project_future_allocations(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Initialize future allocations: shift them with their blocks and nullify confirmations (half by default)."""
    with Warehouse(spark, output).change() as change:
        change.drop("future_allocations")
        return future_tables.append_shifted_allocations(
            change, Book(spark, data_dir), settings
        )


def generate_blocks(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Append synthetic blocks, one per day, desk and product, to the future block table."""
    with Warehouse(spark, output).change() as change:
        return future_tables.append_generated_blocks(
            change, Book(spark, data_dir), settings
        )


def generate_allocations(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Append daily synthetic allocations to the future tables, generating blocks for days that have none."""
    with Warehouse(spark, output).change() as change:
        return future_tables.append_generated_allocations(
            change, Book(spark, data_dir), settings
        ).drop("stored_block")


def regenerate_future(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Run the second job: rebuild and export both future tables, and count their rows per trade date."""
    return future_tables.run_future_tables(
        Book(spark, data_dir), Warehouse(spark, output), settings
    )


def extend_future(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = NEXT_WINDOW,
    output: str | None = None,
) -> DataFrame:
    """Append generated days to a stored or delivered future book. New allocations may also use its synthetic blocks."""
    return future_tables.run_extension(
        Book(spark, data_dir), Warehouse(spark, output), settings
    )


def _with_delivered_exports(
    spark: SparkSession, data_dir: str, output: str | None, *tables: str
) -> Warehouse:
    warehouse = Warehouse(spark, output)
    with warehouse.change() as change:
        export_delivered_lines(change, Book(spark, data_dir), *tables)
    return warehouse


def _publish_delivered(
    spark: SparkSession, data_dir: str, output: str | None, table: str
) -> DataFrame:
    with _with_delivered_exports(spark, data_dir, output, table).change() as change:
        return spark.table(change.publish(table, future_tables.FUTURE_TABLES[table]))


def publish_future_blocks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the delivered future block lines as a typed table that can be queried in place with SQL."""
    return _publish_delivered(spark, data_dir, output, "future_blocks")


def publish_future_allocations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the delivered future allocation lines as a typed table that can be queried in place with SQL."""
    return _publish_delivered(spark, data_dir, output, "future_allocations")


def publish_risk_views(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Run the third job: publish both delivered tables and the risk views, and return the 0-20 scores."""
    with _with_delivered_exports(
        spark, data_dir, output, *future_tables.FUTURE_TABLES
    ).change() as change:
        return spark.table(
            publish_exports(change, settings.today, model=settings.risk).rescaled
        )


def republish_future(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Replace a published future book with a regenerated one and compare the query results before and after."""
    return run_republishing(Book(spark, data_dir), Warehouse(spark, output), settings)


def extracts_to_risk(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Run all three jobs, from raw extracts to published views, and return a summary of the final view."""
    return run_end_to_end(Book(spark, data_dir), Warehouse(spark, output), settings)


def run_scenario(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EXAMPLE_SCENARIO,
    output: str | None = None,
) -> DataFrame:
    """Run all three jobs with custom settings and return a one-row summary of each setting's effect."""
    return run_with_settings_report(
        Book(spark, data_dir), Warehouse(spark, output), settings
    )


def revise_entity_master(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Add entities found only in the block extract to the master, fill their dates and nullify LEIs (5% by default)."""
    book = Book(spark, data_dir)
    return maintenance.apply_revision(
        Warehouse(spark, output).start_from(book, "entity_master"), book, settings
    )


def merge_registry_into_master(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Upsert the registry extract into the entity master, preserving the bank's IDs and entry times."""
    book = Book(spark, data_dir)
    warehouse = Warehouse(spark, output).start_from(book, "entity_master")
    merged = maintenance.apply_registry(warehouse, book.read("raw_entities"), settings)
    return merged.selectExpr(
        "action", "if(action = 'inserted', NULL, uid) AS old_uid", *MASTER.names
    )


def merge_block_amendments(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Upsert the block extract: amended trades replace their stored rows and new trades are inserted."""
    book = Book(spark, data_dir)
    warehouse = Warehouse(spark, output).start_from(
        book, "block_trades", "entity_master"
    )
    return maintenance.apply_amendments(
        warehouse, book.read("raw_blocks"), settings
    ).selectExpr(
        "action",
        "block_trade_id",
        "date(tradedatetime) AS trade_date",
        "block_lei",
        "trade_type",
        "base_product",
        "trading_desk",
        "amount",
        "price",
        "value",
        "gmei_entered",
    )


def merge_delivery(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Atomically merge all three extracts into the stored book and return the merged allocations."""
    book = Book(spark, data_dir)
    warehouse = Warehouse(spark, output).start_from(book, *future_tables.BASE_TABLES)
    return maintenance.apply_delivery(warehouse, book, settings).selectExpr(
        "action",
        "allocation_id",
        "block_trade_id",
        "amount",
        "price",
        "trade_type",
        "settlement_depository",
        "block_lei",
        "given_lei",
        "date(settlement_date) AS settlement_day",
        "allocation_lei",
        "manual_lei",
        "gmei_entered",
    )


def clean_trade_book(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the book deduplicated by trade ID and without orphans, and report why each row was kept or rejected."""
    blocks, allocations = maintenance.store_clean_book(
        Warehouse(spark, output), Book(spark, data_dir)
    )
    common_columns = ["block_trade_id", "double(amount) AS amount", "price", "status"]
    return labelled(
        "source",
        {
            "block": blocks.selectExpr(
                "block_trade_id AS trade_id",
                "tradedatetime AS trade_time",
                *common_columns
            ),
            "allocation": allocations.selectExpr(
                "allocation_id", "allocation_tradedatetime", *common_columns
            ),
        },
    )


def refresh_from_master(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the entry times on stored blocks and allocations from the master, leaving unmatched trades unchanged."""
    warehouse = Warehouse(spark, output).start_from(
        Book(spark, data_dir), *future_tables.BASE_TABLES
    )
    blocks, allocations = maintenance.apply_refresh(warehouse)
    audit_columns = ["matched", "old_entered", "gmei_entered"]
    return labelled(
        "source",
        {
            "block": blocks.selectExpr(
                "block_trade_id AS trade_id", "block_lei AS lei", *audit_columns
            ),
            "allocation": allocations.selectExpr(
                "allocation_id AS trade_id", "allocation_lei AS lei", *audit_columns
            ),
        },
    )


def null_master_keys(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Inject a test defect: nullify the LEI in an exact fraction of the master's rows (5% by default)."""
    warehouse = Warehouse(spark, output).start_from(
        Book(spark, data_dir), "entity_master"
    )
    nullified = maintenance.apply_lei_loss(warehouse, settings)
    return nullified.selectExpr(
        "uid", "original_lei AS old_lei", "lei", "lei_dropped AS sampled"
    )


def drop_confirmations(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Inject a test defect: sample allocations (half by default) and nullify all confirmations for the sampled IDs."""
    warehouse = Warehouse(spark, output).start_from(
        Book(spark, data_dir), "trade_allocations"
    )
    return maintenance.apply_confirmation_loss(warehouse, settings).select(
        "allocation_id",
        "old_number",
        "old_date",
        "settlement_confirm_number",
        "settlement_confirm_date",
        "sampled",
    )
