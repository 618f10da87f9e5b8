"""Generate a larger synthetic book by sampling a Bayesian network fitted to the real one.

Uniform sampling makes all categories equally likely and independent. Here each group of columns is sampled from
its empirical distribution conditional on earlier columns. This produces new combinations while preserving the
distributions of products by desk, trade sizes by product, funds by manager and confirmation delays by depository.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.dates import (
    random_business_day,
    random_working_time,
    settlement_time,
)
from tradeloom.functions.draws import ROW_KEY, Draws
from tradeloom.functions.identifiers import compact_uuid
from tradeloom.operators.copies import repeat_rows
from tradeloom.operators.frequencies import Frequencies
from tradeloom.operators.joins import skew_join
from tradeloom.operators.ordering import last_per_key
from tradeloom.schemas import ALLOCATIONS, BLOCKS, SYNTHETIC_LOCATION
from tradeloom.session import run_concurrently
from tradeloom.settings import Settings
from tradeloom.sources.scratch import materialize
from tradeloom.sources.serials import generate_sequential_ids
from tradeloom.trades.allocations import generate_confirm_number
from tradeloom.trades.links import attach_block, enrich_with_master

Network = Sequence[tuple[Sequence[str], Sequence[str]]]

# Each entry lists the jointly sampled columns and the earlier columns they are conditioned on.
BLOCK_NETWORK: Network = (
    (("trading_desk", "asset_class", "base_product", "sub_product", "upi"), ()),
    (("block_lei", "legal_name", "tier"), ("asset_class",)),
    (("trader_name", "salesperson_name"), ("trading_desk",)),
    (
        ("execution_type", "settlement_depository", "currency", "buy_or_sell"),
        ("base_product",),
    ),
    (("underlying_asset", "price_step"), ("base_product",)),
    (("amount_step", "n_allocations"), ("base_product",)),
)
ALLOCATION_NETWORK: Network = (
    (("allocation_lei", "manual_lei"), ("block_lei",)),
    (("allocation_days", "confirm_days"), ("settlement_depository", "execution_type")),
)

# Number of log-scale bins per factor of ten for amounts and prices. Values are sampled log-uniformly within a bin.
STEPS_PER_DECADE = 8

# These tables consist largely of random hex IDs, which Spark's default codec cannot compress.
WRITE_OPTIONS = {"compression": "zstd"}


def _step(column: str) -> Column:
    return F.floor(
        F.log10(F.nullif(F.abs(F.col(column).cast("double")), F.lit(0.0)))
        * STEPS_PER_DECADE
    )


def _sample_within_log_bin(draws: Draws, bin_col: str) -> Column:
    return F.pow(
        10.0, (F.col(bin_col) + draws.uniform(f"within {bin_col}")) / STEPS_PER_DECADE
    )


def _learn(df: DataFrame, network: Network) -> list[Frequencies]:
    return run_concurrently(
        df.sparkSession,
        *(partial(Frequencies, df, columns, given) for columns, given in network),
    )


def _bits(draws: Draws, distribution: Frequencies) -> Column:
    return draws.bits(" ".join(distribution.columns))


def _sample_columns(
    df: DataFrame, distributions: Sequence[Frequencies], draws: Draws
) -> DataFrame:
    for dist in distributions:
        df = dist.draw(df, _bits(draws, dist))
    return df


def _with_entry_times(
    distributions: Sequence[Frequencies], master: DataFrame, lei: str
) -> list[Frequencies]:
    """Return the distributions, enriching the one that samples `lei` with `gmei_entered` from `master`."""
    enrich = partial(enrich_with_master, master=master, lei=lei)
    return [
        dist.with_details(enrich) if lei in dist.columns else dist
        for dist in distributions
    ]


def _with_part_row_key(parts: DataFrame) -> DataFrame:
    return parts.withColumn(ROW_KEY, F.xxhash64("block_no", "part"))


def _parts_with_funds(
    blocks: DataFrame, fund_dist: Frequencies, draws: Draws
) -> DataFrame:
    """Explode each block into one row per `part` and sample a fund for each row.

    The manager-to-fund table grows with the book, so only the keys are shuffled for the fund lookup. The result
    is then joined back to the blocks.
    """
    join_keys = ["block_lei", "block_no"]
    sampled = fund_dist.draw(
        blocks.select(*join_keys, "n_allocations"),
        _bits(draws, fund_dist),
        expand=lambda df: _with_part_row_key(repeat_rows(df, "n_allocations", "part")),
    )
    # A sort-merge join leaves the rows sorted by manager and block, so repeated values compress well.
    return _with_part_row_key(
        skew_join(
            sampled.drop(ROW_KEY, "n_allocations"),
            blocks.hint("merge"),
            join_keys,
            nulls_match=True,
        )
    )


class LookalikeModel:
    """Generative model fitted to the real blocks, deduplicated by block ID, and their allocations."""

    def __init__(self, blocks: DataFrame, allocations: DataFrame) -> None:
        deduplicated = last_per_key(
            blocks.filter("block_trade_id IS NOT NULL"),
            ["block_trade_id"],
            BLOCKS.names,
        )
        allocation_counts = allocations.groupBy("block_trade_id").agg(
            F.count("*").alias("n_allocations")
        )
        enriched = deduplicated.join(
            allocation_counts, "block_trade_id", "left"
        ).fillna({"n_allocations": 0})
        bins = {"amount_step": _step("amount"), "price_step": _step("price")}
        features = [column for columns, _ in BLOCK_NETWORK for column in columns]
        real_blocks = enriched.withColumns(bins).selectExpr(
            "block_trade_id", "date(tradedatetime) AS trade_date", *features
        )
        real_blocks = materialize(real_blocks, "real", WRITE_OPTIONS)
        date_cols = {
            name: F.to_date(name)
            for name in ("allocation_tradedatetime", "settlement_confirm_date")
        }
        real_allocations = attach_block(
            allocations.drop("block_lei", "settlement_depository").withColumns(
                date_cols
            ),
            real_blocks,
            ["block_lei", "settlement_depository", "execution_type", "trade_date"],
        ).selectExpr(
            "block_lei",
            "settlement_depository",
            "execution_type",
            "allocation_lei",
            "manual_lei",
            "datediff(allocation_tradedatetime, trade_date) AS allocation_days",
            "datediff(settlement_confirm_date, trade_date) AS confirm_days",
        )
        real_allocations = materialize(
            real_allocations, "real-allocations", WRITE_OPTIONS
        )
        self.real_blocks, self._block_steps, self._allocation_steps = run_concurrently(
            blocks.sparkSession,
            real_blocks.count,
            lambda: _learn(real_blocks, BLOCK_NETWORK),
            lambda: _learn(real_allocations, ALLOCATION_NETWORK),
        )

    def blocks(
        self, num_blocks: int, master: DataFrame, settings: Settings
    ) -> DataFrame:
        """Generate `num_blocks` blocks on business days in the horizon, including `block_no` and `n_allocations`."""
        draws = Draws(settings.seed, "lookalike block", "block_no")
        distributions = _with_entry_times(self._block_steps, master, "block_lei")
        sampled = _sample_columns(
            generate_sequential_ids(master.sparkSession, num_blocks).toDF("block_no"),
            distributions,
            draws,
        )
        trade_date = random_business_day(draws, "traded", settings.horizon)
        generated = sampled.withColumns(
            {
                "tradedatetime": random_working_time(draws, "traded", trade_date),
                "block_trade_id": compact_uuid(draws, "id"),
                "trade_type": F.lit("Block"),
                "amount": F.rint(_sample_within_log_bin(draws, "amount_step")).try_cast(
                    "int"
                ),
                "price": F.rint(_sample_within_log_bin(draws, "price_step") * 10_000)
                / 10_000,
                "transaction_location": F.lit(SYNTHETIC_LOCATION),
            }
        )
        return generated.withColumn("value", F.expr("amount * price")).select(
            *BLOCKS.names, "block_no", "n_allocations"
        )

    def allocations(
        self, blocks: DataFrame, master: DataFrame, settings: Settings
    ) -> DataFrame:
        """Generate allocations for `blocks` produced by this model. Allocation amounts sum to the block amount."""
        draws = Draws(settings.seed, "lookalike allocation")
        fund_dist, *remaining_dists = _with_entry_times(
            self._allocation_steps, master, "allocation_lei"
        )
        parts = _parts_with_funds(blocks.drop("gmei_entered"), fund_dist, draws)
        parts = parts.withColumn("previous_part", F.col("part") - 1)

        def cumulative_cents(part_col: str) -> Column:
            """Return the cumulative cents through a part: an even split, jittered by up to half a part either way."""
            jitter = (
                Draws(settings.seed, "lookalike split", "block_no", part_col).uniform(
                    "cut"
                )
                - 0.5
            )
            position = F.col(part_col) + F.when(
                F.expr(f"{part_col} NOT IN (0, n_allocations)"), jitter
            ).otherwise(0.0)
            return F.rint(position / F.col("n_allocations") * F.col("amount") * 100)

        def sample_time_after_trade(days_col: str) -> Column:
            return random_working_time(
                draws, days_col, F.date_add(F.to_date("tradedatetime"), days_col)
            )

        generated = _sample_columns(parts, remaining_dists, draws).withColumns(
            {
                "allocation_id": F.concat_ws("-", "block_trade_id", "part"),
                "allocation_tradedatetime": sample_time_after_trade("allocation_days"),
                "amount": (cumulative_cents("part") - cumulative_cents("previous_part"))
                / 100,
                "trade_type": F.lit("Allocation"),
                "settlement_date": settlement_time(F.col("tradedatetime")),
                "settlement_confirm_number": F.when(
                    F.isnotnull("confirm_days"), generate_confirm_number(draws)
                ),
                "settlement_confirm_date": sample_time_after_trade("confirm_days"),
            }
        )
        return generated.select(ALLOCATIONS.names)
