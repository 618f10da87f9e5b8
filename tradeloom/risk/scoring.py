"""Allocation risk scoring and score normalization across the book."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.operators.joins import HotKeys, attach_summary
from tradeloom.risk.model import FACTORS, POINTS, RESCALED, STANDARD_MODEL, RiskModel
from tradeloom.trades.links import (
    attach_block,
    attach_counted_blocks,
    find_hot_block_keys,
)

SCORE_COLUMNS = ("allocation_id", *FACTORS, "dk_risk")

# Exact aggregates of `points`, with each row weighted by `n_pairs`.
SCORE_SUMS = (
    "nvl(sum(n_pairs), 0) AS n_rows",
    "min(points) / 100D AS min_dk_risk",
    "max(points) / 100D AS max_dk_risk",
    "sum(cast(n_pairs AS DECIMAL(19)) * points) AS total",
    "sum(cast(n_pairs AS DECIMAL(19)) * (points * points)) AS squares",
)


@dataclass(frozen=True)
class Scoring:
    """Scores allocations joined to their blocks as of a given date. Allocations with no matching block are excluded."""

    allocations: DataFrame
    blocks: DataFrame
    today: date
    model: RiskModel = STANDARD_MODEL

    def rows(self, *block_columns: str) -> DataFrame:
        """Return one row per allocation-block pair, with its columns, the four factors, `dk_risk` and `points`."""
        return self._score(attach_block, block_columns)

    def counted(self, *block_columns: str) -> DataFrame:
        """Return a weighted form of `rows` for aggregation, where each row represents `n_pairs` identical rows."""
        return self._score(attach_counted_blocks, block_columns)

    @cached_property
    def _hot_blocks(self) -> HotKeys:
        return find_hot_block_keys(self.allocations, self.blocks)

    def _score(self, join_fn, block_columns: Sequence[str]) -> DataFrame:
        # Compute each side's factors before the join, so only a few numeric columns are shuffled.
        allocations = self.allocations.selectExpr(
            "*", *self.model.allocation_factors(f"DATE '{self.today}'")
        )
        columns = [f"{self.model.product_risk()} AS product_risk", *block_columns]
        pairs = join_fn(allocations, self.blocks, columns, hot=self._hot_blocks)
        return pairs.withColumn("points", F.expr(POINTS)).withColumn(
            "dk_risk", F.expr("points / 100D")
        )


def score_counts(weighted_scores: DataFrame, *group_cols: str) -> DataFrame:
    """Count the rows (`n_pairs`) for each score. The factors allow only a few thousand distinct scores."""
    return weighted_scores.groupBy(*group_cols, "points").agg(
        F.sum("n_pairs").alias("n_pairs")
    )


def mean_and_deviation(population: bool) -> tuple[str, str]:
    """Return SQL expressions that derive `avg_dk_risk` and `stddev_risk` from the `SCORE_SUMS` aggregates."""
    divisor = "n_rows" if population else "(n_rows - 1)"
    return (
        "try_divide(double(total), n_rows) / 100 AS avg_dk_risk",
        f"sqrt(try_divide(double(n_rows * squares - total * total), double(n_rows) * {divisor})) / 100 AS stddev_risk",
    )


def score_statistics(
    counts: DataFrame, *group_cols: str, population: bool = False
) -> DataFrame:
    """Compute the count, min, max, mean and standard deviation of scores from the output of `score_counts`.

    The underlying sums are exact, so the result does not depend on partitioning.
    """
    sums = counts.groupBy(*group_cols).agg(*map(F.expr, SCORE_SUMS))
    return sums.selectExpr("* EXCEPT (total, squares)", *mean_and_deviation(population))


def book_statistics(scoring: Scoring) -> DataFrame:
    """Return `score_statistics` for the whole book as a single row."""
    return score_statistics(
        score_counts(scoring.counted()), population=scoring.model.population
    )


def rescale(scores: DataFrame, statistics: DataFrame) -> DataFrame:
    """Add the book's statistics and `min_max_dk_risk`, the score min-max scaled to 0-20."""
    return attach_summary(scores, statistics).withColumn(
        "min_max_dk_risk", F.expr(RESCALED)
    )


def normalized_scores(scoring: Scoring) -> DataFrame:
    """Return each score with its 0-20 rescaled value and the book's mean and standard deviation."""
    rescaled = rescale(scoring.rows(), book_statistics(scoring))
    return rescaled.select(
        *SCORE_COLUMNS, "avg_dk_risk", "stddev_risk", "min_max_dk_risk"
    )
