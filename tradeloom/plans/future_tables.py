"""Second pipeline job: rebuild and export the future tables from date-shifted history followed by synthetic trades.

Both tables have the exported columns plus `origin`: 'shifted', 'generated' or 'delivered' (from an external source).
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.dates import SETTLEMENT_DAYS
from tradeloom.functions.draws import salt
from tradeloom.operators.sampling import fraction_to_count
from tradeloom.plans.stages import Stages, run_stages
from tradeloom.quality.exports import synthetic_counts
from tradeloom.schemas import BLOCKS, FUTURE_ALLOCATIONS, SYNTHETIC_LOCATION
from tradeloom.session import run_concurrently
from tradeloom.settings import Settings
from tradeloom.sources.book import Source
from tradeloom.sources.scratch import scratch_scope
from tradeloom.sources.tsv import parse_lines
from tradeloom.sources.warehouse import Transaction, Snapshot, Warehouse
from tradeloom.synthetic.generation import (
    candidate_funds,
    synthetic_allocations,
    synthetic_blocks,
)
from tradeloom.trades.projection import shift_allocations, shift_blocks

BASE_TABLES = ("entity_master", "block_trades", "trade_allocations")
FUTURE_TABLES = {"future_blocks": BLOCKS, "future_allocations": FUTURE_ALLOCATIONS}
DELIVERED_LINES = {
    "future_allocations": "future_allocation_lines",
    "future_blocks": "future_block_lines",
}


def delivered_rows(source: Source, table: str) -> DataFrame:
    """Parse a future table from another book's export lines. Fields that fail type conversion become null."""
    return parse_lines(source.read(DELIVERED_LINES[table]), FUTURE_TABLES[table])


def _append_and_report(
    change: Transaction, table: str, rows: DataFrame, origin: str
) -> DataFrame:
    """Append rows to a future table, report the row count, and return the rows as written."""
    appended = change.append(
        table,
        rows.withColumn("origin", F.lit(origin)),
        [*FUTURE_TABLES[table].names, "origin"],
    )
    change.report(**{table.replace("future", origin): appended.count()})
    return appended.drop("origin")


def append_shifted_blocks(
    change: Transaction, source: Source, settings: Settings
) -> DataFrame:
    return _append_and_report(
        change,
        "future_blocks",
        shift_blocks(source.read("block_trades"), settings.shift_months),
        "shifted",
    )


def append_shifted_allocations(
    change: Transaction, source: Source, settings: Settings
) -> DataFrame:
    with scratch_scope():
        shifted = shift_allocations(
            source.read("trade_allocations"), source.read("block_trades"), settings
        )
        appended = _append_and_report(change, "future_allocations", shifted, "shifted")
    change.report(
        sampled_allocations=fraction_to_count(
            change.notes["counts"]["shifted_allocations"], settings.withdrawn_share
        )
    )
    return appended


def _with_unused_seed(snapshot: Snapshot, table: str, settings: Settings) -> Settings:
    """Return settings with the seed salted by the table's non-shifted row count, so later runs generate new IDs."""
    row_count = (
        snapshot.read(table).filter("origin <> 'shifted'").count()
        if table in snapshot.tables
        else 0
    )
    return (
        replace(settings, seed=salt(settings.seed, table, row_count))
        if row_count
        else settings
    )


def _generate_new_blocks(source: Source, settings: Settings) -> DataFrame:
    return synthetic_blocks(
        source.read("block_trades"), source.read("entity_master"), settings
    )


def append_generated_blocks(
    change: Transaction, source: Source, settings: Settings
) -> DataFrame:
    """Append one block per day, desk and product, with new IDs even on days that already have blocks."""
    blocks = _generate_new_blocks(
        source, _with_unused_seed(change, "future_blocks", settings)
    )
    return _append_and_report(change, "future_blocks", blocks, "generated")


def append_generated_allocations(
    change: Transaction, source: Source, settings: Settings
) -> DataFrame:
    """Append allocations sampled from all generated blocks up to each day, backfilling blocks for days with none."""
    span, existing_days = settings.horizon, set()

    def read_generated_blocks() -> DataFrame:
        return (
            change.read("future_blocks")
            .filter("origin = 'generated'")
            .withColumn("day", F.to_date("tradedatetime"))
        )

    if "future_blocks" in change.tables:
        days = (
            read_generated_blocks()
            .filter(F.col("day").between(span.first, span.last))
            .select("day")
            .distinct()
        )
        existing_days = {day for (day,) in days.collect()}
    if len(existing_days) < len(span):
        blocks = _generate_new_blocks(
            source, _with_unused_seed(change, "future_blocks", settings)
        )
        _append_and_report(
            change,
            "future_blocks",
            blocks.filter(~F.col("trade_date").isin(existing_days)),
            "generated",
        )
    allocations = synthetic_allocations(
        read_generated_blocks(),
        candidate_funds(source.read("entity_master")),
        _with_unused_seed(change, "future_allocations", settings),
        read_generated_blocks().filter(F.col("day") < span.first),
    )
    return _append_and_report(change, "future_allocations", allocations, "generated")


def _append_generated_trades(
    change: Transaction,
    source: Source,
    settings: Settings,
    earlier_blocks: DataFrame | None = None,
) -> DataFrame:
    """Append new blocks, then allocations sampled from those and any `earlier_blocks`. Return the allocations."""
    blocks, funds = run_concurrently(
        change.spark,
        lambda: _append_and_report(
            change, "future_blocks", _generate_new_blocks(source, settings), "generated"
        ),
        partial(candidate_funds, source.read("entity_master")),
    )
    allocations = synthetic_allocations(blocks, funds, settings, earlier_blocks)
    return _append_and_report(change, "future_allocations", allocations, "generated")


def store_future(change: Transaction, source: Source, settings: Settings) -> None:
    """Replace both future tables. Readers see the old tables until all shifted and generated rows are committed."""
    for table in FUTURE_TABLES:
        change.drop(table)
    run_concurrently(
        change.spark,
        partial(append_shifted_blocks, change, source, settings),
        partial(append_shifted_allocations, change, source, settings),
        partial(_append_generated_trades, change, source, settings),
    )


def export_future(change: Transaction) -> None:
    exports = (
        partial(change.export, table, change.read(table).drop("origin"))
        for table in FUTURE_TABLES
    )
    run_concurrently(change.spark, *exports)


def future_stages(source: Source, settings: Settings) -> Stages:
    return {
        "future tables": lambda change: store_future(change, source, settings),
        "future exports": export_future,
    }


def future_counts(snapshot: Snapshot) -> DataFrame:
    """Count the shifted and generated future blocks and allocations per trade date."""
    blocks = snapshot.read("future_blocks").selectExpr(
        "date(tradedatetime) AS trade_date", "origin", "'blocks' AS kind"
    )
    allocations = snapshot.read("future_allocations").selectExpr(
        f"date_sub(date(settlement_date), {SETTLEMENT_DAYS})", "origin", "'allocations'"
    )
    count_cols = [
        F.expr(f"count_if(origin = '{origin}' AND kind = '{kind}') AS {origin}_{kind}")
        for kind in ("blocks", "allocations")
        for origin in ("shifted", "generated")
    ]
    return blocks.union(allocations).groupBy("trade_date").agg(*count_cols)


def run_future_tables(
    source: Source, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Rebuild the future tables from the base tables in `source`, or resume a previous run. Return `future_counts`."""
    run_stages(
        warehouse,
        future_stages(source, settings),
        settings,
        *map(source.signature, BASE_TABLES),
    )
    return future_counts(warehouse.snapshot())


def run_extension(
    source: Source, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Atomically append generated trades for the horizon to the future tables and export them.

    Missing future tables are initialized from the delivered lines in `source`. New allocations are also sampled from
    all existing synthetic blocks. Returns the full allocation table, with `run_date`, `block_time` and the
    `stored_block` flag populated only for the new rows.
    """
    with scratch_scope(), warehouse.change() as change:
        missing_tables = FUTURE_TABLES.keys() - change.tables.keys()
        run_concurrently(
            change.spark,
            *(
                partial(
                    _append_and_report,
                    change,
                    t,
                    delivered_rows(source, t),
                    "delivered",
                )
                for t in missing_tables
            ),
        )
        existing_allocations = change.read("future_allocations").drop("origin")
        earlier_blocks = change.read("future_blocks").filter(
            F.col("transaction_location") == SYNTHETIC_LOCATION
        )
        for table in FUTURE_TABLES:
            settings = _with_unused_seed(change, table, settings)
        new_allocations = _append_generated_trades(
            change, source, settings, earlier_blocks
        )
        counts = synthetic_counts(*map(change.read, FUTURE_TABLES)).selectExpr(
            "nvl(sum(n_blocks), 0) AS synthetic_blocks",
            "nvl(sum(n_allocations), 0) AS synthetic_allocations",
        )
        _, counts_row = run_concurrently(
            change.spark, partial(export_future, change), counts.first
        )
        change.report(**counts_row.asDict())
    return new_allocations.drop("draw_no").unionByName(
        existing_allocations, allowMissingColumns=True
    )
