"""Entry points for the risk reports. Each reads the book in `data_dir`; scores are as of `settings.today`."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.risk import concentration, counterparties, reports
from tradeloom.risk.scoring import (
    SCORE_COLUMNS,
    Scoring,
    book_statistics,
    normalized_scores,
)
from tradeloom.settings import DEFAULTS, Settings
from tradeloom.sources.book import Book


def _scoring(spark: SparkSession, data_dir: str, settings: Settings) -> Scoring:
    book = Book(spark, data_dir)
    return Scoring(book.allocations, book.blocks, settings.today, settings.risk)


def score_dk_risk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each allocation's don't-know risk from its value, counterparty, product and days to settlement."""
    return _scoring(spark, data_dir, settings).rows().select(*SCORE_COLUMNS)


def risk_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the min, max, mean and standard deviation of scores across the book."""
    return book_statistics(_scoring(spark, data_dir, settings))


def normalize_risk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each allocation's risk score, min-max scaled to 0-20 across the book."""
    return normalized_scores(_scoring(spark, data_dir, settings))


def risk_by_desk_product(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate risk by trading desk and product, with desk subtotals and a grand total."""
    return reports.desk_and_product_totals(_scoring(spark, data_dir, settings))


def top_risk_per_desk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the 100 riskiest unconfirmed allocations for each desk."""
    return reports.riskiest_unconfirmed(_scoring(spark, data_dir, settings))


def risk_outlook(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast each desk's risk over the horizon, assuming the trades do not change."""
    return reports.forecast_desk_risk(
        _scoring(spark, data_dir, settings), settings.horizon
    )


def risk_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return allocations whose risk score is a high outlier for their product."""
    return reports.product_outliers(_scoring(spark, data_dir, settings))


def risk_histogram(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count allocations by settlement week and band of the 0-20 score, for a heat map."""
    return reports.weekly_bands(_scoring(spark, data_dir, settings))


def risk_after_master_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how much of each desk's risk is due only to stale entity master data on its allocations."""
    return reports.effect_of_refresh(
        _scoring(spark, data_dir, settings), Book(spark, data_dir).master
    )


def counterparty_risk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank counterparties by total risk, with their cumulative share of the book's risk."""
    return counterparties.rank_counterparties(
        _scoring(spark, data_dir, settings), Book(spark, data_dir).master
    )


def group_risk_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll risk up the ownership hierarchy, so each entity's total includes all its subsidiaries."""
    return counterparties.roll_up_ownership(
        _scoring(spark, data_dir, settings), Book(spark, data_dir).master
    )


def approx_distinct_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct counterparties for each desk, per month and overall."""
    book = Book(spark, data_dir)
    return concentration.counterparties_per_desk(book.allocations, book.blocks)


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of allocation value per product, to check the calibration of the model's value bands."""
    book = Book(spark, data_dir)
    return concentration.value_quantiles(book.allocations, book.blocks)


def heavy_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the managers and funds that account for a large share of all allocations."""
    return concentration.heavy_hitters(Book(spark, data_dir).allocations)
