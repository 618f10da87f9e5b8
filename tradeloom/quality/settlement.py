"""Daily reports on the confirmation backlog and the value due for settlement."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.operators.joins import attach_summary
from tradeloom.sources.scratch import materialize
from tradeloom.trades.links import attach_counted_blocks


def confirmation_backlog(allocations: DataFrame) -> DataFrame:
    """Count unconfirmed allocations per depository at the end of each day, and how many are past settlement.

    Each allocation contributes a delta only on the days it opens, becomes overdue and closes. Cumulative sums of
    those deltas give the daily counts, regardless of how long an allocation stays open.
    """
    intervals = allocations.groupBy(
        "settlement_depository",
        F.to_date("allocation_tradedatetime").alias("opened"),
        F.to_date("settlement_confirm_date").alias("closed"),
        F.to_date("settlement_date").alias("due"),
    ).agg(F.count("*").alias("n"))
    intervals = materialize(intervals, "spells")
    deltas = (
        intervals.filter("opened IS NOT NULL AND nvl(opened < closed, true)")
        .selectExpr("*", "greatest(opened, date_add(due, 1)) AS overdue_from")
        .selectExpr(
            "*",
            "if(due IS NOT NULL AND nvl(overdue_from < closed, true), n, 0) AS n_late",
        )
        .selectExpr(
            "settlement_depository",
            "stack(3, opened, n, 0L, overdue_from, 0L, n_late, closed, -n, -n_late) AS (report_date, open, overdue)",
            "false AS reported",
        )
        .filter("report_date IS NOT NULL")
    )
    date_range = intervals.selectExpr(
        "min(opened) AS first_day", "max(opened) AS last_day"
    )
    calendar = attach_summary(
        intervals.select("settlement_depository").distinct(), date_range
    ).selectExpr(
        "settlement_depository",
        "explode(sequence(first_day, last_day))",
        "0L",
        "0L",
        "true",
    )
    # Window partitions stay small: one row per day for each depository.
    window = Window.partitionBy("settlement_depository").orderBy("report_date")
    return (
        deltas.union(calendar)
        .groupBy("settlement_depository", "report_date")
        .agg(
            F.sum("open").alias("open"),
            F.sum("overdue").alias("overdue"),
            F.bool_or("reported").alias("reported"),
        )
        .withColumns(
            {
                "n_open": F.sum("open").over(window),
                "n_overdue": F.sum("overdue").over(window),
            }
        )
        .filter("reported")
        .select("settlement_depository", "report_date", "n_open", "n_overdue")
    )


def value_due_per_day(allocations: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return gross value, unconfirmed value and the total due within three days, per currency and settlement day."""
    settlements = allocations.filter("settlement_date IS NOT NULL").selectExpr(
        "block_trade_id",
        "date(settlement_date) AS settlement_day",
        "nvl(abs(price * amount), 0) AS value",
        "settlement_confirm_date IS NULL AS unconfirmed",
    )
    # Window partitions stay small: one row per day for each currency.
    lookahead_window = (
        Window.partitionBy("currency")
        .orderBy(F.unix_date("settlement_day"))
        .rangeBetween(0, 3)
    )
    return (
        attach_counted_blocks(settlements, blocks, ["currency"])
        .groupBy("currency", "settlement_day")
        .agg(
            F.expr("sum(n_pairs) AS n_rows"),
            F.expr("sum(n_pairs * value) AS gross_value"),
            F.expr("sum(if(unconfirmed, n_pairs * value, 0)) AS unconfirmed_value"),
        )
        .withColumn("due_within_3_days", F.sum("gross_value").over(lookahead_window))
    )
