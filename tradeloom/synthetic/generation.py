"""Synthetic future trades. All days are generated at once; a row's values depend only on its date and row number."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.arrays import long_array
from tradeloom.functions.dates import calendar_days, random_working_time
from tradeloom.functions.draws import ROW_KEY, Draws
from tradeloom.functions.identifiers import compact_uuid
from tradeloom.functions.text import is_non_empty
from tradeloom.operators.joins import skew_join
from tradeloom.operators.ordering import (
    NUMBER,
    NumberedRows,
    number_by_key,
    number_rows,
)
from tradeloom.operators.sampling import pick, pick_in_group, sample_each_day
from tradeloom.schemas import BLOCKS, FUTURE_ALLOCATIONS, SYNTHETIC_LOCATION
from tradeloom.session import run_concurrently
from tradeloom.settings import DaySpan, Settings
from tradeloom.sources.scratch import materialize
from tradeloom.sources.serials import generate_sequential_ids
from tradeloom.synthetic.defects import mask_counterparties
from tradeloom.synthetic.domains import INDEPENDENT_CATEGORY_COLUMNS, Domains
from tradeloom.trades.allocations import (
    generate_confirm_number,
    generate_lifecycle_times,
)

# Probability that an entity is a candidate manager on a given day, and the maximum daily pool size.
POOL_PROBABILITY = 0.1
POOL_LIMIT = 500

BUY_PROBABILITY = 0.495


def _pack_day_key(date_column: str, number_column: str) -> Column:
    """Pack a date and a number below 2^32 into a unique bigint key."""
    return F.expr(f"shiftleft(bigint(unix_date({date_column})), 32) + {number_column}")


def build_daily_pools(master: DataFrame, settings: Settings) -> DataFrame:
    """Sample the candidate managers for synthetic blocks on each `pool_date` in the horizon."""
    candidates = master.filter("lei IS NOT NULL").select(
        "uid", "lei", "legalname", "bank_entered_datetime"
    )
    return sample_each_day(
        candidates,
        "uid",
        settings.horizon,
        "pool_date",
        POOL_PROBABILITY,
        POOL_LIMIT,
        settings.seed,
    )


def candidate_funds(master: DataFrame) -> NumberedRows:
    """Return the `uid`, `lei` and `bank_entered_datetime` of master rows eligible to receive an allocation."""
    funds, count = number_by_key(
        master.filter(is_non_empty("lei")).select(
            "uid", "lei", "bank_entered_datetime"
        ),
        ["uid"],
    )
    return NumberedRows(materialize(funds, "funds"), count)


def synthetic_blocks(
    blocks: DataFrame, master: DataFrame, settings: Settings
) -> DataFrame:
    """Generate one block per observed desk-product pair for each `trade_date` in the horizon."""
    domains, pools = run_concurrently(
        blocks.sparkSession,
        lambda: Domains(blocks),
        lambda: materialize(build_daily_pools(master, settings), "pools"),
    )
    managers = pools.drop("uid").withColumnsRenamed(
        {
            "pool_date": "trade_date",
            "lei": "block_lei",
            "legalname": "legal_name",
            "bank_entered_datetime": "gmei_entered",
        }
    )
    spine = (
        domains.numbered("desk_product")
        .rows.filter("trading_desk IS NOT NULL")
        .withColumn("trade_date", F.explode(calendar_days(settings.horizon)))
        .withColumn(ROW_KEY, _pack_day_key("trade_date", NUMBER))
        .drop(NUMBER)
    )

    draws = Draws(settings.seed, "synthetic block")
    with_traders = domains.draw(
        spine, Draws(settings.seed, "desk", "trade_date", "trading_desk"), "trader_name"
    )
    with_categories = domains.draw(
        domains.draw_for_product(with_traders, draws),
        draws,
        *INDEPENDENT_CATEGORY_COLUMNS,
    )
    generated = pick_in_group(
        with_categories, managers, ["trade_date"], draws.bits("manager")
    ).withColumns(
        {
            "tradedatetime": random_working_time(draws, "traded", F.col("trade_date")),
            "block_trade_id": compact_uuid(draws, "id"),
            "trade_type": F.lit("Block"),
            "underlying_asset": F.concat(
                F.lit("Asset "), draws.whole_number("asset", 100).cast("string")
            ),
            "upi": F.concat("asset_class", "base_product", "sub_product"),
            "buy_or_sell": F.when(draws.chance("buy", BUY_PROBABILITY), "B").otherwise(
                "S"
            ),
            "amount": draws.whole_number("amount", 1000),
            "price": draws.decimal("price", 1000, places=4),
            "transaction_location": F.lit(SYNTHETIC_LOCATION),
        }
    )
    return generated.withColumn("value", F.expr("amount * price")).select(
        "trade_date", *BLOCKS.names
    )


def _index_blocks_by_day(
    blocks: DataFrame, span: DaySpan, start_offset: int
) -> tuple[DataFrame, list[int]]:
    """Return the blocks in `span`, numbered in date order after `start_offset`, and the cumulative count per day."""
    day_index = F.datediff(F.to_date("block_time"), F.lit(span.first))
    in_span = blocks.withColumn("_day", day_index).filter(
        day_index.between(0, len(span) - 1)
    )
    daily_counts = dict(in_span.groupBy("_day").count().collect())
    offsets = list(
        accumulate(
            (daily_counts.get(day, 0) for day in range(len(span))), initial=start_offset
        )
    )
    # Each window partition holds one block per desk, product and run, regardless of the size of the book.
    row_number = F.row_number().over(
        Window.partitionBy("_day").orderBy("block_trade_id")
    )
    return (
        in_span.withColumn(
            NUMBER, F.get(long_array(offsets), "_day") + row_number
        ).drop("_day"),
        offsets[1:],
    )


def synthetic_allocations(
    new_blocks: DataFrame,
    funds: NumberedRows,
    settings: Settings,
    existing_blocks: DataFrame | None = None,
) -> DataFrame:
    """Sample one of `candidate_funds` and an already traded block for each `run_date` in the horizon and `draw_no`.

    All `existing_blocks` are eligible from the first day, regardless of date; `stored_block` flags their allocations.
    Blocks stay eligible on later days, so allocations are heavily skewed toward early blocks. Days with no eligible
    block produce no rows, nor does a master with no LEIs. The blocks are read twice, so pass materialized tables.
    """
    horizon = settings.horizon
    per_day = settings.allocations_per_day
    columns = [
        "tradedatetime AS block_time",
        "block_trade_id",
        "trade_type",
        "settlement_depository",
        "block_lei",
    ]
    stored, stored_count = (
        (None, 0)
        if existing_blocks is None
        else number_rows(existing_blocks.selectExpr(*columns))
    )
    blocks, cumulative_counts = _index_blocks_by_day(
        new_blocks.selectExpr(*columns), horizon, stored_count
    )
    if stored_count:
        blocks = blocks.unionByName(stored)
    spine = (
        generate_sequential_ids(
            new_blocks.sparkSession, len(horizon) * per_day if funds.size else 0
        )
        .selectExpr(
            f"int(id div {per_day}) AS day", f"int(id % {per_day} + 1) AS draw_no"
        )
        .withColumn("eligible", F.get(long_array(cumulative_counts), "day"))
        .filter("eligible > 0")
        .withColumn("run_date", F.date_add(F.lit(horizon.first), "day"))
        .withColumn(ROW_KEY, _pack_day_key("run_date", "draw_no"))
    )

    draws = Draws(settings.seed, "synthetic allocation")
    sampled = spine.withColumn(NUMBER, draws.below("block", F.col("eligible")) + 1)
    sampled = sampled.withColumn("stored_block", F.col(NUMBER) <= stored_count)
    allocations = pick(
        skew_join(sampled, blocks, NUMBER, "left"), funds, draws.bits("fund")
    ).withColumns(
        {
            "allocation_id": compact_uuid(draws, "id"),
            "allocation_lei": F.col("lei"),
            "gmei_entered": F.col("bank_entered_datetime"),
            "amount": draws.decimal("amount", 1000, places=2),
            "price": draws.decimal("price", 100_000, places=4),
            "settlement_confirm_number": generate_confirm_number(draws),
            **generate_lifecycle_times(draws, allocation_days=(1, 1)),
        }
    )
    masked = mask_counterparties(allocations, settings.seed)
    return masked.select(
        "run_date", "draw_no", "block_time", "stored_block", *FUTURE_ALLOCATIONS.names
    )
