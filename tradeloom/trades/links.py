"""Joins from trades to the master and from allocations to blocks. Join keys must match exactly; nulls never match."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.draws import ROW_KEY
from tradeloom.functions.text import is_non_empty
from tradeloom.operators.copies import (
    COPY,
    FINGERPRINT,
    fingerprint,
    copy_row_key,
    with_row_key,
)
from tradeloom.operators.joins import (
    SALT,
    HotKeys,
    find_hot_keys,
    hot_join_keys,
    salted_join,
    skew_join,
)
from tradeloom.session import run_concurrently


def _get_salt_columns(trades: DataFrame) -> list[str] | None:
    """Choose a high-cardinality column for salting hot keys, to avoid reading every column."""
    if "allocation_id" in trades.columns:
        return ["allocation_id"]
    return ["block_trade_id"] if "tradedatetime" in trades.columns else None


def entry_times(master: DataFrame, lei: str, time_column: str) -> DataFrame:
    """Return one row per master LEI, in column `lei`, with its earliest entry time (or null) in `time_column`."""
    return master.groupBy(F.col("lei").alias(lei)).agg(
        F.min("bank_entered_datetime").alias(time_column)
    )


def enrich_with_master(
    trades: DataFrame, master: DataFrame, lei: str, made_from: DataFrame | None = None
) -> DataFrame:
    """Set `gmei_entered` to the master's entry time for the LEI in column `lei`; null means an unknown entity.

    If `trades` is not materialized, pass the materialized table to scan for hot LEIs as `made_from`.
    """
    lookup = entry_times(master, lei, "gmei_entered")
    return salted_join(
        trades.drop("gmei_entered"),
        lookup,
        lei,
        "left",
        keys_from=made_from,
        spread_by=_get_salt_columns(trades),
    )


def refresh_entry_times(
    trades: DataFrame, master: DataFrame, lei: str, made_from: DataFrame | None = None
) -> DataFrame:
    """Like `enrich_with_master`, but a trade whose LEI is not in the master keeps its existing entry time.

    Adds the audit columns `matched` and `old_entered`.
    """
    lookup = entry_times(master, lei, "_current").withColumn("matched", F.lit(True))
    updates = {
        "matched": F.isnotnull("matched"),
        "old_entered": F.col("gmei_entered"),
        "gmei_entered": F.expr("if(matched, _current, gmei_entered)"),
    }
    joined = salted_join(
        trades,
        lookup,
        lei,
        "left",
        keys_from=made_from,
        spread_by=_get_salt_columns(trades),
    )
    return joined.withColumns(updates).drop("_current")


def find_stale_entry_times(trades: DataFrame, master: DataFrame, lei: str) -> DataFrame:
    """Return the distinct (`lei`, `gmei_entered`) pairs that `refresh_entry_times` would update."""
    existing = trades.select(lei, "gmei_entered").distinct()
    is_stale = F.expr("NOT (gmei_entered <=> _current)")
    return skew_join(
        existing, entry_times(master, lei, "_current"), lei, "left_semi", is_stale
    )


def find_unmatched_trades(trades: DataFrame, master: DataFrame, lei: str) -> DataFrame:
    """Return the trades whose LEI, in column `lei`, matches no master row with an entry time."""
    known_leis = (
        master.filter("bank_entered_datetime IS NOT NULL")
        .select(F.col("lei").alias(lei))
        .distinct()
    )
    return skew_join(trades, known_leis, lei, "left_anti")


def find_hot_block_keys(allocations: DataFrame, blocks: DataFrame) -> HotKeys:
    """Find the block ids whose join output (allocations times blocks) is too large for one task."""
    salt_columns = _get_salt_columns(allocations) or allocations.columns
    return hot_join_keys(
        allocations, blocks, ["block_trade_id"], salt_columns, other_repeats=True
    )


def attach_block(
    allocations: DataFrame,
    blocks: DataFrame,
    columns: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join allocations to their blocks' `columns` (SQL expressions). Duplicate block ids fan out their allocations."""
    block_attrs = blocks.selectExpr("block_trade_id", *columns)
    hot = find_hot_block_keys(allocations, block_attrs) if hot is None else hot
    return salted_join(allocations, block_attrs, "block_trade_id", how, hot=hot)


def attach_block_time(
    allocations: DataFrame, blocks: DataFrame, only: Column | None = None
) -> DataFrame:
    """Join allocations to their blocks' `block_time`, and give each pair a unique `ROW_KEY` for random draws.

    If `only` restricts which allocations are joined, excluded and unmatched rows are kept once, with a null time.

    Allocations are shuffled once, by block id and salt. This co-locates duplicate rows, which are numbered before the
    join. Only heavily duplicated rows are numbered before the shuffle, so that they can be spread across partitions.
    """
    times = blocks.selectExpr("block_trade_id", "tradedatetime AS block_time").filter(
        "block_trade_id IS NOT NULL"
    )
    hot, keyed_times = run_concurrently(
        blocks.sparkSession,
        lambda: find_hot_keys(
            allocations, ["block_trade_id"], ["allocation_id"], times
        ),
        lambda: with_row_key(times).withColumnRenamed(ROW_KEY, "_block_key"),
    )
    partition_keys = ["block_trade_id", SALT]
    regular, skewed = hot.salt_apart(
        allocations.withColumn(FINGERPRINT, fingerprint(allocations))
    )
    copy_number = F.row_number().over(
        Window.partitionBy(*partition_keys, FINGERPRINT).orderBy(allocations.columns)
    )
    numbered = [
        regular.repartition(*partition_keys).withColumn(COPY, copy_number),
        *([] if skewed is None else [skewed]),
    ]
    salted_blocks = hot.for_each_salt(keyed_times).withColumnsRenamed(
        {"block_trade_id": "_block", SALT: "_block_salt"}
    )
    keys_match = F.expr(f"block_trade_id = _block AND {SALT} = _block_salt")
    on, how = (keys_match, "inner") if only is None else (keys_match & only, "left")
    pairs = reduce(
        DataFrame.unionByName, (df.join(salted_blocks, on, how) for df in numbered)
    )
    keyed = pairs.withColumn(ROW_KEY, F.xxhash64(copy_row_key(), "_block_key"))
    return keyed.select(*allocations.columns, "block_time", ROW_KEY)


def attach_counted_blocks(
    allocations: DataFrame,
    blocks: DataFrame,
    columns: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Like `attach_block`, for reports that only aggregate: each row represents `n_pairs` identical pairs.

    Pre-aggregating the blocks avoids a join explosion when an id is heavily duplicated on both sides.
    """
    block_attrs = blocks.selectExpr("block_trade_id", *columns)
    block_counts = block_attrs.groupBy(block_attrs.columns).agg(
        F.count("*").alias("n_pairs")
    )
    return salted_join(
        allocations,
        block_counts,
        "block_trade_id",
        spread_by=_get_salt_columns(allocations),
        hot=hot,
    )


def filter_manager_fund_allocations(allocations: DataFrame) -> DataFrame:
    """Return the allocations whose manager and fund LEIs are present and differ, excluding imputed fund LEIs."""
    has_both_leis = is_non_empty("block_lei") & is_non_empty("allocation_lei")
    return allocations.filter(
        has_both_leis & F.expr("block_lei <> allocation_lei AND NOT manual_lei")
    )
