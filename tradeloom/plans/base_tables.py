"""First pipeline job: build and export the entity master, blocks and allocations from the three raw extracts.

Rows rejected by a stage are written unchanged to a `quarantined_*` table, along with the rejection reason.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.entities.identity import ID_COLUMNS
from tradeloom.entities.master import build_master, get_excluded_records, revise_master
from tradeloom.entities.registry import deduplicate_by_key, get_most_recently_updated
from tradeloom.operators.validation import rows_to_quarantine, filter_valid_rows
from tradeloom.plans.stages import Stages, run_stages
from tradeloom.quality.constraints import require_unique
from tradeloom.schemas import ALLOCATIONS, BLOCK_CELLS, BLOCKS, MASTER
from tradeloom.session import run_concurrently
from tradeloom.settings import Settings
from tradeloom.sources.book import Source
from tradeloom.sources.scratch import materialize, release
from tradeloom.sources.warehouse import Transaction, Snapshot, Warehouse
from tradeloom.trades.allocations import (
    get_rejected_allocations,
    pair_with_blocks,
    prepare_allocations,
)
from tradeloom.trades.blocks import build_blocks

RAW_TABLES = ("raw_entities", "raw_blocks", "raw_allocations")


def _report_trade_counts(
    change: Transaction, trades: DataFrame, noun: str, is_known: str
) -> None:
    """Report a trade table's row count and the number of rows that had no entity master match at join time."""
    counts = trades.selectExpr(
        f"count(*) AS {noun}_rows",
        f"count_if(NOT ({is_known})) AS {noun}s_missing_master",
    )
    change.report(**counts.first().asDict())


def _filter_registry(
    change: Transaction, raw_df: DataFrame, settings: Settings
) -> DataFrame:
    """Apply optional deduplication and recency filtering to the registry, reporting the row count after each."""
    if settings.dedupe_registry:
        raw_df = materialize(
            deduplicate_by_key(raw_df, "ns1_lei", "ns1_legalname"), "deduplicated"
        )
        change.report(deduped_entities=raw_df.count())
    if settings.recent_registry_share is not None:
        raw_df = materialize(
            get_most_recently_updated(raw_df, settings.recent_registry_share).drop(
                "position"
            ),
            "recent",
        )
        change.report(kept_entities=raw_df.count())
    return raw_df


def store_master(
    change: Transaction, raw_df: DataFrame, settings: Settings
) -> DataFrame:
    """Build `entity_master` and export it with its extract. Nothing is committed unless LEIs and IDs are unique."""
    raw_df = _filter_registry(change, raw_df, settings)
    master, _ = run_concurrently(
        change.spark,
        lambda: change.replace("entity_master", build_master(raw_df, settings)),
        lambda: change.replace("quarantined_entities", get_excluded_records(raw_df)),
    )
    require_unique(master, ["lei", *ID_COLUMNS])
    row_count, *_ = run_concurrently(
        change.spark,
        master.count,
        lambda: change.export("entity_master", master),
        lambda: change.export("raw_entities", raw_df),
    )
    change.report(master_rows=row_count)
    return master


def store_revision(
    change: Transaction, raw_blocks: DataFrame, settings: Settings
) -> DataFrame:
    """Update `entity_master` from a block extract. Nothing is committed if a new ID is a duplicate."""
    revised = revise_master(
        change.read("entity_master"),
        filter_valid_rows(raw_blocks, BLOCK_CELLS),
        settings,
    )
    stored = change.replace("entity_master", revised, MASTER.names)
    require_unique(stored, ID_COLUMNS, new="reconstructed")
    return stored


def store_blocks(
    change: Transaction, raw_df: DataFrame, settings: Settings
) -> DataFrame:
    """Revise the master, then build and export `block_trades`."""
    master = change.read("entity_master")
    revised, _ = run_concurrently(
        change.spark,
        lambda: store_revision(change, raw_df, settings),
        lambda: change.replace(
            "quarantined_blocks", rows_to_quarantine(raw_df, BLOCK_CELLS)
        ),
    )
    blocks = change.replace(
        "block_trades",
        build_blocks(raw_df, master, revised, settings.seed),
        BLOCKS.names,
    )
    export = partial(change.export, "block_trades", change.read("block_trades"))
    run_concurrently(
        change.spark,
        export,
        partial(_report_trade_counts, change, blocks, "block", "known"),
    )
    return blocks.drop("known")


def store_allocations(
    change: Transaction, raw_df: DataFrame, blocks: DataFrame, settings: Settings
) -> DataFrame:
    """Build and export `trade_allocations`."""
    master = change.read("entity_master")
    joined = pair_with_blocks(raw_df, blocks)
    allocations, _ = run_concurrently(
        change.spark,
        lambda: change.replace(
            "trade_allocations",
            prepare_allocations(joined, master, settings.seed),
            ALLOCATIONS.names,
        ),
        lambda: change.replace(
            "quarantined_allocations", get_rejected_allocations(joined)
        ),
    )
    release(joined)
    export = partial(
        change.export, "trade_allocations", change.read("trade_allocations")
    )
    report = partial(
        _report_trade_counts,
        change,
        allocations,
        "allocation",
        "gmei_entered IS NOT NULL",
    )
    run_concurrently(change.spark, export, report)
    return allocations


def base_stages(source: Source, settings: Settings) -> Stages:
    entities, blocks, allocations = (source.read(table) for table in RAW_TABLES)
    return {
        "master": lambda change: store_master(change, entities, settings),
        "blocks": lambda change: store_blocks(change, blocks, settings),
        "allocations": lambda change: store_allocations(
            change, allocations, change.read("block_trades"), settings
        ),
    }


def base_counts(snapshot: Snapshot) -> DataFrame:
    """Return a single row of counts reconciling the job's input, based on its output tables and reported metrics."""
    counts = [
        snapshot.read("entity_master", audit=True).selectExpr(
            "count_if(NOT reconstructed) AS master_rows",
            "count_if(reconstructed) AS reconstructed_rows",
            "count_if(lei_dropped) AS dropped_leis",
        ),
        *(
            snapshot.read(f"quarantined_{dataset}").selectExpr(
                f"count_if(reason = '{reason}') AS {reason}_{dataset}"
            )
            for reason, dataset in (
                ("invalid", "entities"),
                ("invalid", "blocks"),
                ("invalid", "allocations"),
                ("superseded", "entities"),
                ("orphan", "allocations"),
            )
        ),
    ]
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), counts)
    count_cols = [F.max(column).alias(column) for column in unioned.columns]

    def get_metrics(*names: str) -> list[Column]:
        return [
            F.lit(snapshot.notes["counts"][name]).cast("bigint").alias(name)
            for name in names
        ]

    unmatched_cols = get_metrics("blocks_missing_master", "allocations_missing_master")
    return unioned.agg(
        *count_cols[:3],
        *get_metrics("block_rows", "allocation_rows"),
        *count_cols[3:],
        *unmatched_cols,
    )


def run_base_tables(
    source: Source, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Build the base tables from the raw tables in `source`, or resume an interrupted run. Return `base_counts`."""
    run_stages(
        warehouse,
        base_stages(source, settings),
        settings,
        *map(source.signature, RAW_TABLES),
    )
    return base_counts(warehouse.snapshot())
