"""Jobs that update stored tables incrementally instead of rebuilding them.

Each job is a single atomic commit: an interrupted job leaves the tables unchanged and can be rerun. The `apply_`
jobs return the updated table with its audit columns.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tradeloom.entities.master import merge_registry
from tradeloom.operators.validation import missing_key_rule, rows_to_quarantine
from tradeloom.plans.base_tables import store_revision
from tradeloom.quality.constraints import labelled
from tradeloom.quality.exports import count_row_differences
from tradeloom.quality.links import find_unknown_leis
from tradeloom.schemas import ALLOCATIONS, BLOCK_CELLS, ENTITY_CELLS, MASTER
from tradeloom.session import run_concurrently
from tradeloom.settings import Settings
from tradeloom.sources.book import TABLES, Source
from tradeloom.sources.scratch import scratch_scope
from tradeloom.sources.tsv import read_tsv
from tradeloom.sources.warehouse import Transaction, Warehouse
from tradeloom.synthetic.defects import nullify_leis, nullify_confirmations
from tradeloom.trades.allocations import (
    get_rejected_allocations,
    pair_with_blocks,
    prepare_allocations,
    restate_allocations,
    filter_valid_pairs,
)
from tradeloom.trades.blocks import merge_amendments
from tradeloom.trades.cleaning import (
    classify_allocations,
    classify_blocks,
    get_accepted_rows,
    get_rejected_rows,
)
from tradeloom.trades.links import refresh_entry_times


def apply_revision(
    warehouse: Warehouse, source: Source, settings: Settings
) -> DataFrame:
    """Revise the entity master from the `raw_blocks` of `source`, unless that extract was the last one applied.

    Repeating a revision would nullify more LEIs, so the extract's signature is committed with it for idempotency.
    """
    extract_signature = source.signature("raw_blocks")
    with warehouse.change() as change:
        if change.notes.get("revised_for") != extract_signature:
            store_revision(change, source.read("raw_blocks"), settings)
            change.notes["revised_for"] = extract_signature
        return change.read("entity_master", audit=True)


def _store_merge(
    change: Transaction,
    table: str,
    merge: Callable[[], DataFrame],
    quarantine_table: str,
    invalid_df: DataFrame,
) -> DataFrame:
    merged, _ = run_concurrently(
        change.spark,
        lambda: change.replace(table, merge(), TABLES[table].names),
        lambda: change.replace(quarantine_table, invalid_df),
    )
    return merged


def _merge_registry(
    change: Transaction, raw_df: DataFrame, settings: Settings
) -> DataFrame:
    merge = partial(merge_registry, change.read("entity_master"), raw_df, settings)
    invalid_df = rows_to_quarantine(raw_df, ENTITY_CELLS, missing_key_rule("ns1_lei"))
    return _store_merge(
        change, "entity_master", merge, "quarantined_entities", invalid_df
    )


def _merge_blocks(
    change: Transaction, raw_df: DataFrame, settings: Settings
) -> DataFrame:
    merge = partial(
        merge_amendments,
        change.read("block_trades"),
        raw_df,
        change.read("entity_master"),
        settings.seed,
    )
    invalid_df = rows_to_quarantine(
        raw_df, BLOCK_CELLS, missing_key_rule("block_trade_id")
    )
    return _store_merge(change, "block_trades", merge, "quarantined_blocks", invalid_df)


def _merge_allocations(
    change: Transaction, raw_df: DataFrame, settings: Settings
) -> DataFrame:
    master = change.read("entity_master")
    joined = pair_with_blocks(raw_df, change.read("block_trades"))
    incoming = prepare_allocations(joined, master, settings.seed)
    merge = partial(
        restate_allocations,
        change.read("trade_allocations"),
        incoming,
        master,
        filter_valid_pairs(joined),
    )
    return _store_merge(
        change,
        "trade_allocations",
        merge,
        "quarantined_allocations",
        get_rejected_allocations(joined),
    )


def _report_link_counts(change: Transaction, table: str, noun: str) -> None:
    trades = change.read(table)
    unknown = find_unknown_leis(
        trades, change.read("entity_master"), f"{noun}_lei"
    ).selectExpr("nvl(sum(n_rows), 0)")
    change.report(
        **{
            f"{noun}_rows": trades.count(),
            f"{noun}s_missing_master": unknown.first()[0],
        }
    )


def apply_registry(
    warehouse: Warehouse, raw_df: DataFrame, settings: Settings
) -> DataFrame:
    """Upsert a registry extract into the entity master."""
    with scratch_scope(), warehouse.change() as change:
        return _merge_registry(change, raw_df, settings)


def apply_amendments(
    warehouse: Warehouse, raw_df: DataFrame, settings: Settings
) -> DataFrame:
    """Upsert a block extract into the stored blocks, linking its rows to the stored entity master."""
    with scratch_scope(), warehouse.change() as change:
        return _merge_blocks(change, raw_df, settings)


def apply_delivery(
    warehouse: Warehouse, source: Source, settings: Settings
) -> DataFrame:
    """Atomically merge the entity, block and allocation extracts of `source` and return the merged allocations."""
    with scratch_scope(), warehouse.change() as change:
        master = _merge_registry(change, source.read("raw_entities"), settings)
        _merge_blocks(change, source.read("raw_blocks"), settings)
        allocations = _merge_allocations(
            change, source.read("raw_allocations"), settings
        )
        run_concurrently(
            change.spark,
            lambda: change.report(master_rows=master.count()),
            partial(_report_link_counts, change, "block_trades", "block"),
            partial(_report_link_counts, change, "trade_allocations", "allocation"),
        )
    return allocations


def store_clean_book(
    warehouse: Warehouse, source: Source
) -> tuple[DataFrame, DataFrame]:
    """Write accepted trades to `clean_blocks` and `clean_allocations`, and rejected trades to `set_aside_` tables.

    Returns all blocks and all allocations of `source` with their `status`. See `trades.cleaning`.
    """

    def write_by_status(
        change: Transaction, noun: str, classified_df: DataFrame
    ) -> DataFrame:
        accepted_df, rejected_df = run_concurrently(
            change.spark,
            partial(change.replace, f"clean_{noun}", get_accepted_rows(classified_df)),
            partial(
                change.replace, f"set_aside_{noun}", get_rejected_rows(classified_df)
            ),
        )
        return accepted_df.selectExpr("*", "'kept' AS status").unionByName(rejected_df)

    with scratch_scope(), warehouse.change() as change:
        blocks = write_by_status(
            change, "blocks", classify_blocks(source.read("block_trades"))
        )
        classified_df = classify_allocations(
            source.read("trade_allocations"), change.read("clean_blocks")
        )
        return blocks, write_by_status(change, "allocations", classified_df)


def _refresh_trade_table(change: Transaction, table: str, lei: str) -> DataFrame:
    trades = change.read(table)
    return change.replace(
        table,
        refresh_entry_times(trades, change.read("entity_master"), lei),
        trades.columns,
    )


def apply_refresh(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Refresh the entry times on the stored blocks and allocations from the entity master."""
    with warehouse.change() as change:
        blocks, allocations = run_concurrently(
            change.spark,
            partial(_refresh_trade_table, change, "block_trades", "block_lei"),
            partial(
                _refresh_trade_table, change, "trade_allocations", "allocation_lei"
            ),
        )
    return blocks, allocations


def apply_lei_loss(warehouse: Warehouse, settings: Settings) -> DataFrame:
    """Inject null LEIs into the stored entity master for testing. See `nullify_leis`."""
    with warehouse.change() as change:
        nullified = nullify_leis(
            change.read("entity_master"), settings.seed, settings.dropped_lei_share
        )
        return change.replace("entity_master", nullified, MASTER.names)


def apply_confirmation_loss(warehouse: Warehouse, settings: Settings) -> DataFrame:
    """Inject null confirmations into the stored allocations for testing. See `nullify_confirmations`."""
    with warehouse.change() as change:
        nullified = nullify_confirmations(
            change.read("trade_allocations"), settings.seed, settings.withdrawn_share
        )
        return change.replace("trade_allocations", nullified, ALLOCATIONS.names)


def export_and_verify(warehouse: Warehouse, *tables: str) -> DataFrame:
    """Re-export stored tables, as required after an update, then read each export back and compare it to its table."""
    with warehouse.change() as change:
        stored = {table: change.read(table) for table in tables}
        run_concurrently(
            change.spark,
            *(partial(change.export, table, df) for table, df in stored.items()),
        )
    comparisons = {
        table: count_row_differences(
            df, read_tsv(change.spark, change.exports[table], df.schema)
        )
        for table, df in stored.items()
    }
    return labelled("table_name", comparisons)
