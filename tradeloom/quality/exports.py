"""Export checks: reconcile exports with their source tables and profile their synthetic data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.operators.joins import skew_join
from tradeloom.schemas import SYNTHETIC_LOCATION
from tradeloom.sources.scratch import materialize
from tradeloom.sources.serials import generate_sequential_ids

COMPARED_CATEGORIES = (
    "trading_desk",
    "asset_class",
    "base_product",
    "sub_product",
    "tier",
    "buy_or_sell",
    "execution_type",
    "trader_name",
    "salesperson_name",
    "settlement_depository",
    "currency",
)

_IS_SYNTHETIC = f"transaction_location <=> '{SYNTHETIC_LOCATION}'"


def count_row_differences(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return one row with the source row count and the number of missing and extra rows in the target."""
    combined_df = source_df.withColumn("_side", F.lit(1)).unionByName(
        target_df.withColumn("_side", F.lit(-1))
    )
    return (
        combined_df.groupBy(source_df.columns)
        .agg(F.expr("count_if(_side > 0) AS _rows"), F.sum("_side").alias("_surplus"))
        .selectExpr(
            "nvl(sum(_rows), 0) AS n_rows",
            "nvl(sum(greatest(_surplus, 0)), 0) AS n_lost",
            "nvl(sum(greatest(-_surplus, 0)), 0) AS n_added",
        )
    )


def synthetic_counts(blocks: DataFrame, allocations: DataFrame) -> DataFrame:
    """Count synthetic blocks, their allocations and unallocated synthetic blocks per trade date."""
    block_counts = (
        blocks.filter(_IS_SYNTHETIC)
        .groupBy("block_trade_id", F.to_date("tradedatetime").alias("trade_date"))
        .agg(F.count("*").alias("copies"))
    )
    allocation_counts = allocations.groupBy("block_trade_id").agg(
        F.count("*").alias("allocations")
    )
    return (
        skew_join(block_counts, allocation_counts, "block_trade_id", "left")
        .groupBy("trade_date")
        .agg(
            F.expr("sum(copies) AS n_blocks"),
            F.expr("sum(copies * nvl(allocations, 0)) AS n_allocations"),
            F.expr("sum(if(allocations IS NULL, copies, 0)) AS n_unallocated"),
        )
    )


def category_fidelity(blocks: DataFrame) -> DataFrame:
    """Compute the total variation `distance` between real and synthetic block distributions per categorical column."""
    counts = (
        blocks.selectExpr(f"{_IS_SYNTHETIC} AS is_synthetic", *COMPARED_CATEGORIES)
        .unpivot("is_synthetic", list(COMPARED_CATEGORIES), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(
            F.expr("count_if(NOT is_synthetic) AS real"),
            F.expr("count_if(is_synthetic) AS synthetic"),
        )
    )
    # Add a zero-count placeholder so that every column appears in the report even if there are no blocks.
    column_names = F.explode(F.lit(list(COMPARED_CATEGORIES)))
    placeholders = generate_sequential_ids(blocks.sparkSession, 1).select(
        column_names, F.lit(0), F.lit(0)
    )
    counts = materialize(counts.drop("value").union(placeholders), "categories")
    totals = counts.groupBy("column_name").agg(
        F.sum("real").alias("all_real"), F.sum("synthetic").alias("all_synthetic")
    )
    # Safe to broadcast: `totals` has only one row per compared column.
    return (
        counts.join(F.broadcast(totals), "column_name")
        .groupBy("column_name")
        .agg(
            F.expr("count_if(real > 0) AS n_real_values"),
            F.expr("count_if(synthetic > 0) AS n_synthetic_values"),
            F.expr("count_if(synthetic > 0 AND real = 0) AS n_unseen"),
            F.expr(
                "sum(abs(try_divide(real, all_real) - try_divide(synthetic, all_synthetic))) / 2 AS distance"
            ),
        )
    )
