"""Concentration metrics for the book. Distinct counts and quantiles use mergeable sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.arrays import double_array
from tradeloom.functions.dates import month_start
from tradeloom.functions.text import is_non_empty
from tradeloom.operators.subtotals import with_subtotals
from tradeloom.trades.links import attach_counted_blocks

# 2^15 HyperLogLog registers give distinct counts a standard error of 0.6%.
DISTINCT_SKETCH_BITS = 15

# Each sketch has a relative rank error of at most 1 / accuracy and is sampled at accuracy / 2 evenly spaced ranks.
# The total rank error of a quantile is therefore at most 3 / accuracy.
QUANTILE_ACCURACY = 4000

PERCENTILES = (1, 25, 50, 75, 90, 99)


def counterparties_per_desk(allocations: DataFrame, blocks: DataFrame) -> DataFrame:
    """Estimate distinct fund counts per desk and month, per desk and overall; `level` is the rollup level."""
    blocks_with_month = blocks.withColumn("trade_month", month_start("tradedatetime"))
    pairs = attach_counted_blocks(
        allocations.filter(is_non_empty("allocation_lei")),
        blocks_with_month,
        ["trading_desk", "trade_month"],
    )
    monthly_sketches = pairs.groupBy("trading_desk", "trade_month").agg(
        F.sum("n_pairs").alias("n_rows"),
        F.hll_sketch_agg("allocation_lei", DISTINCT_SKETCH_BITS).alias("funds"),
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("funds")).alias("n_counterparties")
    return with_subtotals(
        monthly_sketches, {"trading_desk": "desk", "trade_month": "month"}, estimate
    )


def value_quantiles(
    allocations: DataFrame, blocks: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return approximate percentiles of signed allocation value for each product.

    Each value is weighted by its number of matching block rows. Sketches do not support weights, so that count is
    decomposed into powers of two, with one sketch per power. The sketch points are then ranked with their weights.
    """
    values = allocations.selectExpr("block_trade_id", "price * amount AS value").filter(
        "value IS NOT NULL"
    )
    points = QUANTILE_ACCURACY // 2
    sketch = F.percentile_approx(
        "value",
        double_array((n + 0.5) / points for n in range(points)),
        QUANTILE_ACCURACY,
    )
    product_window = Window.partitionBy("base_product")
    ranked = (
        attach_counted_blocks(values, blocks, ["base_product"])
        .withColumn("power", F.expr("explode(sequence(0, length(bin(n_pairs)) - 1))"))
        .filter("bit_get(n_pairs, power) = 1")
        .groupBy("base_product", "power")
        .agg(F.expr("shiftleft(count(*), power) AS weight"), sketch.alias("points"))
        .select("base_product", "weight", F.explode("points").alias("value"))
        .withColumn("total", F.sum("weight").over(product_window))
        .withColumn(
            "share",
            F.sum("weight").over(product_window.orderBy("value")) / F.col("total"),
        )
    )
    return (
        ranked.withColumn("percentile", F.explode(F.lit(list(percentiles))))
        .filter("share >= percentile / 100")
        .groupBy("base_product", "percentile", F.expr(f"total div {points} AS n_rows"))
        .agg(F.min("value").alias("trade_value"))
    )


def heavy_hitters(allocations: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return managers and funds with at least `min_share` of the allocations that have an LEI for that `role`.

    Map-side aggregation keeps hot LEIs from skewing the shuffle, and the counts are exact.
    """
    leis = allocations.unpivot(
        [], ["block_lei", "allocation_lei"], "role", "lei"
    ).filter(is_non_empty("lei"))
    counts = leis.groupBy("role", "lei").agg(F.count("*").alias("est_rows"))
    totals = counts.groupBy("role").agg(F.sum("est_rows").alias("total_rows"))
    # Safe to broadcast: there are only two totals, one per role.
    return counts.join(F.broadcast(totals), "role").filter(
        F.col("est_rows") >= F.col("total_rows") * min_share
    )
