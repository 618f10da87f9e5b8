"""Shift historical trades forward in time to form the first part of the future tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.dates import months_around, random_business_day, shift_months
from tradeloom.functions.draws import ROW_KEY, Draws
from tradeloom.operators.copies import with_row_key
from tradeloom.schemas import FUTURE_ALLOCATIONS
from tradeloom.settings import Settings
from tradeloom.sources.scratch import materialize
from tradeloom.synthetic.defects import nullify_confirmations
from tradeloom.trades.allocations import generate_lifecycle_times
from tradeloom.trades.links import attach_block_time

# The (min, max) days from a shifted trade to its allocation.
SHIFTED_ALLOCATION_DAYS = (1, 2)


def shift_blocks(blocks: DataFrame, months: int) -> DataFrame:
    """Shift each block's trade time forward by `months` calendar months."""
    return blocks.withColumn(
        "tradedatetime", shift_months(F.col("tradedatetime"), months)
    )


def fix_negative_prices(trades: DataFrame) -> DataFrame:
    return trades.withColumn("price", F.abs("price"))


def shift_allocations(
    allocations: DataFrame, blocks: DataFrame, settings: Settings
) -> DataFrame:
    """Regenerate allocation timestamps from the shifted blocks, fix negative prices and null out some confirmations.

    Adds the audit columns `block_time` and `sampled`.
    """
    time_columns = generate_lifecycle_times(
        Draws(settings.seed, "shifted allocation"), SHIFTED_ALLOCATION_DAYS
    )
    without_times = fix_negative_prices(
        allocations.select(FUTURE_ALLOCATIONS.names).drop(*time_columns)
    )
    pairs = materialize(
        attach_block_time(without_times, shift_blocks(blocks, settings.shift_months)),
        "pairs",
    )
    return nullify_confirmations(
        pairs.withColumns(time_columns), settings.seed, settings.withdrawn_share
    ).select(*FUTURE_ALLOCATIONS.names, "block_time", "sampled")


def assign_random_business_days(
    df: DataFrame, settings: Settings, months: int = 12
) -> DataFrame:
    """Assign each row a `business_day` sampled uniformly between today and `months` months ahead."""
    span = months_around(settings.today, ahead=months)
    business_day = random_business_day(
        Draws(settings.seed, "spread"), "business day", span
    )
    return with_row_key(df).withColumn("business_day", business_day).drop(ROW_KEY)
