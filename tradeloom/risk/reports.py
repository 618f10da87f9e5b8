"""Risk reports by desk, product, week and day."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.dates import calendar_days
from tradeloom.operators.joins import attach_summary, skew_join
from tradeloom.operators.ordering import top_per_group
from tradeloom.operators.subtotals import with_subtotals
from tradeloom.risk.model import SCALE
from tradeloom.risk.scoring import Scoring, score_counts, score_statistics
from tradeloom.settings import DaySpan
from tradeloom.trades.links import entry_times


def _count_pairs_where(condition: str) -> Column:
    return F.expr(f"sum(if({condition}, n_pairs, 0))")


def desk_and_product_totals(scoring: Scoring) -> DataFrame:
    """Aggregate counts and risk per desk and product, per desk and overall; `level` is the rollup level."""
    product_totals = (
        scoring.counted("trading_desk", "base_product")
        .groupBy("trading_desk", "base_product")
        .agg(
            F.sum("n_pairs").alias("n_rows"),
            _count_pairs_where("ctpty_risk > 1").alias("n_unknown"),
            _count_pairs_where("points = 0").alias("n_zero"),
            F.expr("sum(n_pairs * points) AS points"),
            F.max("dk_risk").alias("max_dk_risk"),
        )
    )
    return with_subtotals(
        product_totals,
        {"trading_desk": "desk", "base_product": "product"},
        F.expr("nvl(sum(n_unknown), 0) AS n_unknown"),
        F.expr("nvl(sum(n_zero), 0) AS n_zero"),
        F.expr("sum(points) / 100D AS sum_dk_risk"),
        F.expr("sum(points) / sum(n_rows) / 100D AS avg_dk_risk"),
        F.expr("max(max_dk_risk) AS max_dk_risk"),
    )


def riskiest_unconfirmed(scoring: Scoring, top_n: int = 100) -> DataFrame:
    """Return each desk's `top_n` unconfirmed allocations, ranked by descending score and then value."""
    unconfirmed = replace(
        scoring,
        allocations=scoring.allocations.filter("settlement_confirm_date IS NULL"),
    )
    weighted_scores = unconfirmed.counted("trading_desk").selectExpr(
        "trading_desk",
        "allocation_id",
        "block_trade_id",
        "price * amount AS trade_value",
        "dk_risk",
        "n_pairs",
    )
    sort_order = [
        F.desc("dk_risk"),
        F.desc_nulls_last("trade_value"),
        F.asc_nulls_last("allocation_id"),
        F.asc_nulls_last("block_trade_id"),
    ]
    # Explode only the top rows into one row per duplicate block, capped at `top_n` copies each.
    top_rows = top_per_group(weighted_scores, ["trading_desk"], sort_order, top_n)
    exploded = top_rows.selectExpr(
        "*", f"explode(sequence(1, least(n_pairs, {top_n:d})))"
    )
    ranked = top_per_group(exploded, ["trading_desk"], sort_order, top_n)
    return ranked.select(
        "trading_desk",
        "position",
        "allocation_id",
        "block_trade_id",
        "trade_value",
        "dk_risk",
    )


def forecast_desk_risk(scoring: Scoring, span: DaySpan) -> DataFrame:
    """Forecast each desk's risk for every `scoring_date` in the span, as settlement dates approach and pass.

    Only the due-date factor depends on the date, so rows are pre-aggregated by settlement day and only those
    aggregates are exploded across the scoring dates.
    """
    # Clamp settlement dates: all dates beyond either bound score the same as that bound throughout the span.
    lower_bound = f"date_sub(DATE '{span.first}', 1)"
    upper_bound = (
        f"date_add(DATE '{span.last}', {max(scoring.model.due_soon_risk) + 1})"
    )
    clamped_date = F.expr(
        f"greatest({lower_bound}, least({upper_bound}, date(settlement_date))) AS settles"
    )
    daily_totals = (
        scoring.counted("trading_desk")
        .withColumn("points", F.expr("points div due_date_risk"))
        .groupBy("trading_desk", clamped_date)
        .agg(
            F.expr("sum(n_pairs) AS n_pairs"),
            F.expr("sum(n_pairs * points) AS total"),
            F.expr("max(points) AS highest"),
        )
    )
    due_soon_days = ", ".join(map(str, scoring.model.due_soon_risk))
    return (
        daily_totals.withColumn("scoring_date", F.explode(calendar_days(span)))
        .withColumn(
            "due", F.expr(scoring.model.due_date_risk("scoring_date", "settles"))
        )
        .groupBy("scoring_date", "trading_desk")
        .agg(
            F.sum("n_pairs").alias("n_rows"),
            _count_pairs_where("settles < scoring_date").alias("n_overdue"),
            _count_pairs_where(
                f"datediff(settles, scoring_date) IN ({due_soon_days})"
            ).alias("n_due_soon"),
            F.expr("sum(total * due) / sum(n_pairs) / 100D AS avg_dk_risk"),
            F.expr("max(highest * due) / 100D AS max_dk_risk"),
        )
    )


def product_outliers(scoring: Scoring, threshold: float = 3.0) -> DataFrame:
    """Return rows whose score is more than `threshold` standard deviations above their product's mean."""
    filtered_scoring = replace(
        scoring, blocks=scoring.blocks.filter(f"{scoring.model.product_risk()} > 0")
    )
    counts = score_counts(filtered_scoring.counted("base_product"), "base_product")
    statistics = score_statistics(
        counts, "base_product", population=scoring.model.population
    )
    baselines = statistics.selectExpr(
        "base_product", "avg_dk_risk AS product_avg", "stddev_risk AS product_stddev"
    )
    # Safe to broadcast: there is at most one row per product in the model.
    joined = filtered_scoring.rows("base_product").join(
        F.broadcast(baselines), "base_product"
    )
    # The epsilon prevents floating-point error from flagging a score that is exactly on the threshold.
    return joined.selectExpr(
        "allocation_id",
        "block_trade_id",
        "base_product",
        "dk_risk",
        "product_avg",
        "product_stddev",
        "try_divide(dk_risk - product_avg, product_stddev) AS z_score",
    ).filter(F.col("z_score") > threshold + 1e-12)


def weekly_bands(scoring: Scoring) -> DataFrame:
    """Count rows per settlement week and unit-width band of the 0-20 score, with each band's share of the week."""
    scores = scoring.counted().selectExpr(
        "*", "trunc(date(settlement_date), 'week') AS settlement_week"
    )
    counts = score_counts(scores, "settlement_week").filter("n_pairs > 0")
    bounds = counts.agg(
        F.min("points").alias("lowest"), F.max("points").alias("highest")
    )
    band_expr = (
        f"least({SCALE} * (points - lowest) div (highest - lowest), {SCALE - 1})"
    )
    return (
        attach_summary(counts, bounds)
        .withColumn("band", F.expr(f"if(highest > lowest, int({band_expr}), NULL)"))
        .groupBy("settlement_week", "band")
        .agg(F.sum("n_pairs").alias("n_rows"))
        .withColumn(
            "week_share",
            F.col("n_rows")
            / F.sum("n_rows").over(Window.partitionBy("settlement_week")),
        )
    )


def effect_of_refresh(scoring: Scoring, master: DataFrame) -> DataFrame:
    """Compare each desk's current risk with its risk if the allocations were refreshed from the entity master."""
    current_totals = (
        scoring.counted("trading_desk")
        .groupBy("trading_desk", "allocation_lei", "ctpty_risk")
        .agg(
            F.sum("n_pairs").alias("n_rows"),
            _count_pairs_where("points > 0").alias("n_scored"),
            F.expr("sum(n_pairs * points) AS before"),
        )
    )
    refreshed_factors = entry_times(
        master, "allocation_lei", "gmei_entered"
    ).selectExpr(
        "allocation_lei", f"{scoring.model.counterparty_risk()} AS refreshed_risk"
    )
    return (
        skew_join(current_totals, refreshed_factors, "allocation_lei", "left")
        .withColumn(
            "after", F.expr("before div ctpty_risk * nvl(refreshed_risk, ctpty_risk)")
        )
        .groupBy("trading_desk")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(if(after < before, n_scored, 0)) AS n_lowered"),
            F.expr("sum(if(after > before, n_scored, 0)) AS n_raised"),
            F.expr("sum(before) / 100D AS sum_before"),
            F.expr("sum(after) / 100D AS sum_after"),
        )
    )
