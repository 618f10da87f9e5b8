"""Referential integrity and reconciliation checks between allocations, blocks and the entity master."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.dates import month_start
from tradeloom.operators.joins import salted_join, skew_join
from tradeloom.trades.links import entry_times, find_unmatched_trades

# Amounts that differ by less than this are treated as equal.
AMOUNT_TOLERANCE = 0.005


def find_unknown_leis(trades: DataFrame, master: DataFrame, lei: str) -> DataFrame:
    """Return each LEI in column `lei` that is missing from the master, with counts of rows and stale entry times."""
    lei_counts = trades.groupBy(F.col(lei).alias("lei")).agg(
        F.count("*").alias("n_rows"), F.count("gmei_entered").alias("n_stale")
    )
    return find_unmatched_trades(lei_counts, master, "lei")


def reconcile_amounts(allocations: DataFrame, blocks: DataFrame) -> DataFrame:
    """Reconcile allocation totals with block amounts for each block ID in either table. Exact duplicates count once."""
    block_amounts = (
        blocks.filter("block_trade_id IS NOT NULL")
        .distinct()
        .groupBy("block_trade_id")
        .agg(F.count("*").alias("n_blocks"), F.max("amount").alias("block_amount"))
    )
    allocation_totals = (
        allocations.filter("block_trade_id IS NOT NULL")
        .distinct()
        .groupBy("block_trade_id")
        .agg(
            F.count("*").alias("n_allocations"),
            F.sum("amount").alias("allocated_amount"),
            F.bool_or(F.isnull("amount")).alias("incomplete"),
        )
    )
    return block_amounts.join(allocation_totals, "block_trade_id", "full").selectExpr(
        "block_trade_id",
        "nvl(n_blocks, 0) AS n_blocks",
        "nvl(n_allocations, 0) AS n_allocations",
        "block_amount",
        "allocated_amount",
        f"""CASE WHEN n_blocks IS NULL THEN 'orphan'
                 WHEN n_blocks > 1 THEN 'ambiguous'
                 WHEN n_allocations IS NULL THEN 'unallocated'
                 WHEN block_amount IS NULL OR incomplete THEN 'unknown'
                 WHEN abs(allocated_amount - block_amount) < {AMOUNT_TOLERANCE}D THEN 'balanced'
                 WHEN allocated_amount > block_amount THEN 'over'
                 ELSE 'under' END AS status""",
    )


def link_integrity(allocations: DataFrame, blocks: DataFrame) -> DataFrame:
    """Count allocations per month whose block is missing, ambiguous or mismatched, without join fan-out."""
    month = month_start("allocation_tradedatetime").alias("allocation_month")
    compared_columns = ["block_lei", "settlement_depository"]
    link_counts = allocations.groupBy(month, "block_trade_id", *compared_columns).agg(
        F.count("*").alias("n")
    )
    blocks_with_id = blocks.filter("block_trade_id IS NOT NULL")
    block_counts = blocks_with_id.groupBy("block_trade_id").agg(
        F.count("*").alias("n_blocks")
    )
    joined = skew_join(link_counts, block_counts, "block_trade_id", "left")
    for column in compared_columns:
        lookup = (
            blocks_with_id.select("block_trade_id", column)
            .distinct()
            .withColumn(f"same_{column}", F.lit(True))
        )
        joined = skew_join(
            joined, lookup, ["block_trade_id", column], "left", nulls_match=True
        )
    metric_conditions = {
        "n_rows": "true",
        "n_no_id": "block_trade_id IS NULL",
        "n_orphan": "block_trade_id IS NOT NULL AND n_blocks IS NULL",
        "n_ambiguous": "n_blocks > 1",
        "n_lei_mismatch": "n_blocks > 0 AND same_block_lei IS NULL",
        "n_depository_mismatch": "n_blocks > 0 AND same_settlement_depository IS NULL",
    }
    return joined.groupBy("allocation_month").agg(
        *(
            F.expr(f"sum(if({condition}, n, 0)) AS {name}")
            for name, condition in metric_conditions.items()
        ),
        F.expr("sum(n * nvl(n_blocks - 1, 0)) AS n_extra_pairs"),
    )


def allocated_before_entry(allocations: DataFrame, master: DataFrame) -> DataFrame:
    """Return funds that received allocations before the bank added them to the master, with the delay in days."""
    allocation_times = allocations.select("allocation_lei", "allocation_tradedatetime")
    return (
        salted_join(
            allocation_times,
            entry_times(master, "allocation_lei", "entered_at"),
            "allocation_lei",
        )
        .groupBy("allocation_lei", "entered_at")
        .agg(
            F.min("allocation_tradedatetime").alias("first_allocation"),
            F.count("*").alias("n_rows"),
            F.expr("count_if(allocation_tradedatetime < entered_at) AS n_early"),
        )
        .filter("n_early > 0")
        .withColumn(
            "days_late", F.expr("datediff(date(entered_at), date(first_allocation))")
        )
    )
