"""Predict whether and when an allocation will be confirmed, based on historical allocations."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.models.additive import fit_additive_model
from tradeloom.operators.joins import salted_join

# Coarse-grained features come first, so that the per-fund effect is fitted only on their residuals.
FEATURES = (
    "settlement_depository",
    "execution_type",
    "base_product",
    "fund_status",
    "allocation_lei",
)


def _with_features(allocations: DataFrame, blocks: DataFrame, how: str) -> DataFrame:
    """Add each allocation's fund status and the attributes of the earliest block with the same `block_trade_id`."""
    earliest = F.min(F.struct("tradedatetime", "execution_type", "base_product")).alias(
        "first"
    )
    earliest_blocks = (
        blocks.groupBy("block_trade_id")
        .agg(earliest)
        .select("block_trade_id", "first.*")
    )
    fund_status = F.expr(
        "if(gmei_entered IS NULL, 'unknown', 'known') || if(manual_lei, ', filled in', '')"
    )
    joined = salted_join(
        allocations,
        earliest_blocks,
        "block_trade_id",
        how,
        spread_by=["allocation_tradedatetime"],
    )
    return joined.withColumn("fund_status", fund_status)


def predict_unconfirmed_probability(
    allocations: DataFrame, blocks: DataFrame, cutoff: date
) -> DataFrame:
    """Train on allocations before `cutoff` and predict the `probability` that each of the rest stays unconfirmed."""
    df = _with_features(allocations, blocks, "left").withColumn(
        "unconfirmed", F.isnull("settlement_confirm_date")
    )
    is_train = F.expr(f"allocation_tradedatetime < TIMESTAMP_NTZ '{cutoff}'")
    model = fit_additive_model(
        df.filter(is_train), FEATURES, "unconfirmed", logistic=True
    )
    holdout = df.filter(~is_train | F.isnull("allocation_tradedatetime"))
    return model.predict(holdout, "probability").select(
        "allocation_id", "allocation_tradedatetime", "unconfirmed", "probability"
    )


def predict_days_to_confirmation(
    allocations: DataFrame, blocks: DataFrame, cutoff: date
) -> DataFrame:
    """Train on trades before `cutoff` and predict the confirmation delays of later trades in whole days."""
    df = (
        _with_features(
            allocations.filter("settlement_confirm_date IS NOT NULL"), blocks, "inner"
        )
        .withColumn("trade_date", F.to_date("tradedatetime"))
        .withColumn(
            "delay_days", F.expr("datediff(date(settlement_confirm_date), trade_date)")
        )
    )
    is_train = F.col("trade_date") < cutoff
    model = fit_additive_model(
        df.filter(is_train), FEATURES, "delay_days", logistic=False
    )
    predictions = model.predict(df.filter(~is_train), "days")
    return predictions.selectExpr(
        "allocation_id", "trade_date", "delay_days", "rint(days) AS predicted_days"
    )
