"""Business rule validation for trades, and reports on data quality patterns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.dates import calendar_days, in_working_hours, settlement_time
from tradeloom.operators.joins import salted_join, skew_join
from tradeloom.session import shuffle_partitions
from tradeloom.settings import DaySpan
from tradeloom.sources.scratch import materialize
from tradeloom.sources.serials import generate_sequential_ids
from tradeloom.trades.allocations import ALLOCATION_DAYS, CONFIRMATION_DAYS
from tradeloom.trades.links import attach_block

# Columns that must match for two bookings to be considered duplicates.
BOOKING_TERMS = (
    "block_lei",
    "base_product",
    "buy_or_sell",
    "currency",
    "amount",
    "price",
)

# Target number of bookings per salt value (stripe) in a skewed time bucket. Does not affect results.
BOOKINGS_PER_STRIPE = 50


def _days_after_trade(timestamp_col: str) -> Column:
    return F.datediff(F.to_date(timestamp_col), F.to_date("tradedatetime"))


def find_rule_violations(allocations: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return one row per allocation, matching block (if any) and violated `rule`. Rules that evaluate to null pass."""
    violations = {
        "allocation_hours": ~in_working_hours("allocation_tradedatetime"),
        "confirm_hours": ~in_working_hours("settlement_confirm_date"),
        "allocation_days": ~_days_after_trade("allocation_tradedatetime").between(
            *ALLOCATION_DAYS
        ),
        "confirm_days": ~_days_after_trade("settlement_confirm_date").between(
            *CONFIRMATION_DAYS
        ),
        "settlement": F.col("settlement_date")
        != settlement_time(F.col("tradedatetime")),
        "negative_price": F.col("price") < 0,
        "half_confirmed": F.isnull("settlement_confirm_number")
        != F.isnull("settlement_confirm_date"),
    }
    rule = F.explode(
        F.array(*(F.when(condition, name) for name, condition in violations.items()))
    )
    return (
        attach_block(allocations, blocks, ["tradedatetime"], "left")
        .select("allocation_id", "block_trade_id", "tradedatetime", rule.alias("rule"))
        .filter("rule IS NOT NULL")
    )


def defects_by_day_of_month(allocations: DataFrame) -> DataFrame:
    """Count counterparty and confirmation defects by day of month, across all months."""
    return (
        allocations.groupBy(
            F.dayofmonth("allocation_tradedatetime").alias("day_of_month")
        )
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count_if(allocation_lei = '') AS n_blank_lei"),
            F.expr("count_if(allocation_lei IS NULL) AS n_null_lei"),
            F.expr("count_if(manual_lei) AS n_manual"),
            F.expr("count_if(gmei_entered IS NULL) AS n_unknown"),
            F.expr("count_if(settlement_confirm_date IS NULL) AS n_unconfirmed"),
        )
        .selectExpr(
            "*",
            "n_unknown / n_rows AS unknown_share",
            "try_divide(n_manual, n_manual + n_blank_lei) AS filled_share",
        )
    )


def trading_calendar(blocks: DataFrame, span: DaySpan) -> DataFrame:
    """Count blocks for every day in the span. `finding` flags 'silent_business_day' and 'weekend_trading'."""
    trades = blocks.selectExpr("date(tradedatetime) AS trade_date", "1 AS blocks")
    calendar = generate_sequential_ids(blocks.sparkSession, 1).select(
        F.explode(calendar_days(span)), F.lit(0)
    )
    return (
        trades.filter(F.col("trade_date").between(span.first, span.last))
        .union(calendar)
        .groupBy("trade_date")
        .agg(
            F.expr("weekday(trade_date) < 5 AS business_day"),
            F.sum("blocks").alias("n_blocks"),
        )
        .selectExpr(
            "*",
            """CASE WHEN business_day AND n_blocks = 0 THEN 'silent_business_day'
                    WHEN NOT business_day AND n_blocks > 0 THEN 'weekend_trading' END AS finding""",
        )
    )


def _smallest_gap(left: str, right: str) -> str:
    """Build SQL for the minimum gap between two timestamp arrays. The closest pair is adjacent after a sorted merge."""
    merged = f"array_sort(concat(transform({left}, t -> 2 * t), transform({right}, t -> 2 * t + 1)))"
    gaps = "zip_with(m, slice(m, 2, size(m)), (a, b) -> if(a % 2 <> b % 2, b div 2 - a div 2, NULL))"
    min_gap = f"transform(array({merged}), m -> array_min({gaps}))[0]"
    return (
        f"if(size({left}) + size({right}) = 2, abs({left}[0] - {right}[0]), {min_gap})"
    )


def find_candidate_booking_pairs(blocks: DataFrame, within_seconds: int) -> DataFrame:
    """Pair each `id` and its `times` once with every matching `other` that may follow within `within_seconds`.

    Bookings are grouped by id and second, then self-joined on their terms within the same and the previous time
    bucket of `within_seconds`. Skewed buckets are salted to distribute pair generation across tasks.
    """
    not_null = " AND ".join(
        f"{column} IS NOT NULL" for column in ("block_trade_id", *BOOKING_TERMS)
    )
    micros = "bigint(cast(tradedatetime - TIMESTAMP_NTZ '0001-01-01 00:00:00' AS DECIMAL(18, 6)) * 1000000)"
    # Nearly all terms are unique. Filter those blocks out by hash count before shuffling wide rows.
    hashed = blocks.filter(f"{not_null} AND block_lei <> ''").withColumn(
        "terms", F.xxhash64(*BOOKING_TERMS)
    )
    duplicate_hashes = materialize(
        hashed.groupBy("terms").count().filter("count > 1"), "terms"
    )
    bookings = materialize(
        salted_join(
            hashed, duplicate_hashes, "terms", "left_semi", spread_by=["block_trade_id"]
        )
        .selectExpr(
            f"struct({', '.join(BOOKING_TERMS)}) AS terms",
            "block_trade_id AS id",
            f"{micros} AS micros",
        )
        .groupBy("terms", "id", F.expr("micros div 1000000 AS second"))
        .agg(F.collect_set("micros").alias("times"))
        .withColumn("period", F.expr(f"second div {max(within_seconds, 1)}")),
        "bookings",
    )
    keys = ["terms", "period"]
    salted_keys = ["terms", "period", "stripe"]
    salts = bookings.groupBy(keys).agg(
        F.ceil(F.count("*") / BOOKINGS_PER_STRIPE).alias("stripes")
    )
    earlier = skew_join(bookings, salts, keys).withColumn(
        "stripe", F.pmod(F.xxhash64("id", "second"), "stripes")
    )
    later = skew_join(
        bookings.withColumn("period", F.expr("explode(array(period, period - 1))")),
        salts,
        keys,
    )
    explode_salts = "explode(sequence(0L, stripes - 1)) AS stripe"
    later = later.selectExpr(*keys, explode_salts, "struct(second, id, times) AS other")
    # The join can have a very high fan-out, so Spark must not coalesce these partitions.
    num_partitions = shuffle_partitions(blocks.sparkSession)
    return (
        later.repartition(num_partitions, *salted_keys)
        .join(
            earlier.repartition(num_partitions, *salted_keys).hint("merge"), salted_keys
        )
        .filter(
            "id <> other.id AND (second < other.second OR second = other.second AND id < other.id)"
        )
    )


def find_suspected_duplicates(
    blocks: DataFrame, within_seconds: int = 600
) -> DataFrame:
    """Return pairs of block ids booked with the same terms at most `within_seconds` apart, with their minimum gap."""
    return (
        find_candidate_booking_pairs(blocks, within_seconds)
        .groupBy(
            F.least("id", "other.id").alias("first_id"),
            F.greatest("id", "other.id").alias("second_id"),
        )
        .agg(F.expr(f"min({_smallest_gap('times', 'other.times')}) AS gap"))
        .filter(F.col("gap") <= within_seconds * 1_000_000)
        .selectExpr("first_id", "second_id", "gap / 1000000D AS gap_seconds")
    )
