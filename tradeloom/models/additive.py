"""A generalised additive model over categorical features, fitted with aggregations.

Each feature's effects are a DataFrame with one row per value and are never collected into a coefficient vector, so
high-cardinality features such as the fund are supported. Values unseen in training have zero effect.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.operators.joins import skew_join
from tradeloom.sources.scratch import materialize

# Regularisation: effects are shrunk towards zero as if each value had this many extra rows with no effect.
PRIOR_ROWS = 20

# Fraction of a numeric target clipped at each tail, so that a few outliers do not distort the effects.
OUTLIER_SHARE = 0.01

# Cap on the step in log-odds. A full Newton step can overshoot when nearly all rows for a value share a label.
_MAX_LOGIT_STEP = 3


def _add_effect(df: DataFrame, effects: DataFrame) -> DataFrame:
    feature = effects.columns[0]
    joined = skew_join(df, effects, feature, "left", nulls_match=True)
    return joined.withColumn("_score", F.expr("_score + nvl(effect, 0)")).drop("effect")


def _prediction(logistic: bool) -> str:
    return "(1 / (1 + exp(-_score)))" if logistic else "_score"


@dataclass(frozen=True)
class AdditiveModel:
    """Scores a row as `intercept` plus its `effect` from each table: log-odds if `logistic`, else the target value."""

    intercept: float
    effects: Sequence[DataFrame]
    logistic: bool

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction, which is never null, as column `output_col`."""
        scored = df.withColumn("_score", F.lit(self.intercept))
        for effects in self.effects:
            scored = _add_effect(scored, effects)
        return scored.withColumn(output_col, F.expr(_prediction(self.logistic))).drop(
            "_score"
        )


def fit_additive_model(
    df: DataFrame, features: Sequence[str], target: str, logistic: bool
) -> AdditiveModel:
    """Fit the features sequentially, each with one Newton step on the residuals of the previous ones.

    `target` is a boolean column if `logistic`, otherwise an integer column such as a count of days. The input is
    scanned once, to count the rows per combination of values.
    """
    counts = materialize(
        df.groupBy(*features, F.col(target).cast("long").alias("_target")).count(),
        "cells",
    )
    predicted = _prediction(logistic)
    if logistic:
        base_rate = counts.selectExpr(
            "(nvl(sum(count * _target), 0) + 1) / (nvl(sum(count), 0) + 2)"
        ).first()[0]
        intercept = math.log(base_rate / (1 - base_rate))
        hessian = f"sum(count * {predicted} * (1 - {predicted})) + {PRIOR_ROWS * base_rate * (1 - base_rate)}D"
        newton_step = f"sum(count * (_target - {predicted})) / ({hessian})"
        step = f"greatest(-{_MAX_LOGIT_STEP}, least({_MAX_LOGIT_STEP}, {newton_step}))"
    else:
        quantiles = F.percentile(
            "_target", [OUTLIER_SHARE, 0.5, 1 - OUTLIER_SHARE], F.col("count")
        )
        low, intercept, high = counts.agg(quantiles).first()[0] or (0.0, 0.0, 0.0)
        step = f"sum(count * (greatest({low}D, least({high}D, _target)) - {predicted})) / (sum(count) + {PRIOR_ROWS})"

    counts = counts.withColumn("_score", F.lit(intercept))
    effects = []
    for feature in features:
        effects.append(
            materialize(
                counts.groupBy(feature).agg(F.expr(step).alias("effect")), "effects"
            )
        )
        counts = _add_effect(counts, effects[-1])
    if logistic:
        # Recalibrate the intercept: effects that cancel out in log-odds still shift the mean probability.
        intercept += counts.selectExpr(f"nvl({newton_step}, 0)").first()[0]
    return AdditiveModel(intercept, effects, logistic)
