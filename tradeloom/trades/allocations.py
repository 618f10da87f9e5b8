"""Transform the raw allocation extract into typed allocations with lifecycle timestamps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.dates import (
    passes_monthly_ramp,
    random_time_after,
    settlement_time,
)
from tradeloom.functions.draws import Draws
from tradeloom.operators.copies import with_row_key
from tradeloom.operators.joins import (
    common_keys,
    flag_matches,
    flag_possible_matches,
    salted_join,
    skew_join,
)
from tradeloom.operators.ordering import NUMBER, number_by_key
from tradeloom.operators.validation import (
    RejectionRule,
    is_invalid,
    parse_cells,
    rows_to_quarantine,
    filter_valid_rows,
)
from tradeloom.schemas import ALLOCATION_CELLS, ALLOCATIONS, RAW_ALLOCATIONS
from tradeloom.sources.scratch import materialize
from tradeloom.trades.links import (
    attach_block_time,
    enrich_with_master,
    find_stale_entry_times,
    refresh_entry_times,
)

# The (min, max) days from a trade to its allocation and to its confirmation, and the maximum confirmation number.
ALLOCATION_DAYS = (1, 30)
CONFIRMATION_DAYS = (1, 5)
MAX_CONFIRM_NUMBER = 10_000_000


def conform_allocations(raw: DataFrame) -> DataFrame:
    """Return the valid raw allocations with parsed amounts and prices."""
    return parse_cells(filter_valid_rows(raw, ALLOCATION_CELLS), ALLOCATION_CELLS)


def generate_lifecycle_times(
    draws: Draws, allocation_days: tuple[int, int]
) -> dict[str, Column]:
    """Build the allocation, settlement and confirmation timestamp columns from `block_time`."""
    trade_time = F.col("block_time")
    return {
        "allocation_tradedatetime": random_time_after(
            draws, "allocated", trade_time, *allocation_days
        ),
        "settlement_date": settlement_time(trade_time),
        "settlement_confirm_date": random_time_after(
            draws, "confirmed", trade_time, *CONFIRMATION_DAYS
        ),
    }


def generate_confirm_number(draws: Draws) -> Column:
    return draws.whole_number("confirm number", MAX_CONFIRM_NUMBER)


def impute_blank_leis(
    allocations: DataFrame,
    master: DataFrame,
    seed: int,
    blank_predicate: str = "allocation_lei <=> ''",
) -> DataFrame:
    """Impute blank ('') LEIs by sampling uniformly from the master LEIs, excluding the block's own.

    The imputation rate rises over the month. Imputed rows have `manual_lei` set, and get a null LEI if the block has
    none or no other LEI qualifies. Adds the audit columns `old_lei` and `imputed`. Only the blank rows are shuffled.
    If they are stored in their own partition, pass its filter as `blank_predicate`.
    """
    draws = Draws(seed, "fill blank LEI")
    leis, lei_count = number_by_key(
        master.select("lei").filter("lei IS NOT NULL").distinct(), ["lei"]
    )
    leis = materialize(leis, "leis")

    blank = allocations.filter(blank_predicate)
    block_lei_index = leis.toDF("block_lei", "_own")
    sampled = salted_join(
        with_row_key(blank), block_lei_index, "block_lei", "left", keys_from=blank
    ).withColumns(
        {
            "imputed": passes_monthly_ramp(draws, "ramp", "allocation_tradedatetime"),
            "_drawn": draws.below(
                "lei", F.expr(f"nullif({lei_count}L - nvl2(_own, 1, 0), 0)")
            )
            + 1,
        }
    )
    # Sampling from n - 1 indices and skipping the block's own keeps the distribution uniform. Rows that need no LEI
    # get a negative join key, which distributes them evenly; a null key would send them all to one task.
    join_key = F.expr(
        "if(imputed AND block_lei IS NOT NULL, if(_drawn >= _own, _drawn + 1, _drawn), -_drawn)"
    )
    imputed = skew_join(
        sampled.withColumn(NUMBER, join_key), leis, NUMBER, "left"
    ).withColumns(
        {
            "old_lei": F.col("allocation_lei"),
            "allocation_lei": F.expr("if(imputed, lei, allocation_lei)"),
            "manual_lei": F.expr("imputed OR manual_lei"),
        }
    )
    non_blank = allocations.filter(f"NOT ({blank_predicate})")
    unchanged = non_blank.selectExpr(
        "*", "allocation_lei AS old_lei", "false AS imputed"
    )
    return unchanged.union(imputed.select(unchanged.columns))


def pair_with_blocks(raw: DataFrame, blocks: DataFrame) -> DataFrame:
    """Validate raw allocations, join them to their blocks, and materialize the result for downstream steps.

    The result is partitioned by `kind`: 'unusable' if invalid or unmatched, otherwise 'blank' or 'given' by fund LEI.
    """
    paired = attach_block_time(
        raw.withColumn("valid", ~is_invalid(ALLOCATION_CELLS)),
        blocks,
        only=F.col("valid"),
    )
    kind = "CASE WHEN block_time IS NULL THEN 'unusable' WHEN allocation_lei = '' THEN 'blank' ELSE 'given' END"
    return materialize(
        paired.withColumn("kind", F.expr(kind)).drop("valid"),
        "pairs",
        partition_by="kind",
    )


def filter_valid_pairs(paired: DataFrame) -> DataFrame:
    """Return the rows from `pair_with_blocks` that are valid and have a matching block."""
    return paired.filter("kind <> 'unusable'")


def prepare_allocations(paired: DataFrame, master: DataFrame, seed: int) -> DataFrame:
    """Parse the valid rows from `pair_with_blocks`, generate dates and confirmations, and impute blank LEIs.

    Adds the lineage columns `raw_lei`, `block_time` and `trade_date`.
    """
    draws = Draws(seed, "allocation")
    parsed = parse_cells(filter_valid_pairs(paired), ALLOCATION_CELLS)
    with_lifecycle = parsed.withColumns(
        {
            **generate_lifecycle_times(draws, ALLOCATION_DAYS),
            "settlement_confirm_number": generate_confirm_number(draws),
            "manual_lei": F.lit(False),
        }
    )
    imputed = impute_blank_leis(with_lifecycle, master, seed, "kind = 'blank'")
    enriched = enrich_with_master(imputed, master, "allocation_lei", made_from=parsed)
    return enriched.selectExpr(
        *ALLOCATIONS.names,
        "old_lei AS raw_lei",
        "block_time",
        "date(block_time) AS trade_date",
    )


def get_rejected_allocations(paired: DataFrame) -> DataFrame:
    """Return the raw rows that `prepare_allocations` excludes: invalid rows and 'orphan' rows with no block."""
    orphan_rule = RejectionRule("true", "orphan", "'block_trade_id: no such block'")
    return rows_to_quarantine(
        paired.filter("kind = 'unusable'").select(RAW_ALLOCATIONS.names),
        ALLOCATION_CELLS,
        orphan_rule,
    )


def restate_allocations(
    stored: DataFrame,
    incoming: DataFrame,
    master: DataFrame,
    made_from: DataFrame | None = None,
) -> DataFrame:
    """Upsert the output of `prepare_allocations` into the stored allocations, by block id.

    Incoming allocations replace all stored allocations of the same block. The remaining rows are 'kept' and
    refreshed from the master. `action` records the outcome, and `given_lei` is the fund LEI before imputation.
    Stored rows that are guaranteed not to change bypass the shuffle.

    If `incoming` is not materialized, pass a materialized table with exactly the same block ids as `made_from`.
    """
    replaced_ids = common_keys(
        incoming if made_from is None else made_from, stored, "block_trade_id"
    )
    flagged = flag_possible_matches(stored, replaced_ids, "_replaced")
    flagged = flag_possible_matches(
        flagged, find_stale_entry_times(stored, master, "allocation_lei"), "_outdated"
    )
    may_change = F.expr("_replaced OR _outdated")
    candidates, unchanged = (
        flagged.filter(cond).select(ALLOCATIONS.names)
        for cond in (may_change, ~may_change)
    )
    not_replaced = salted_join(
        candidates,
        replaced_ids,
        "block_trade_id",
        "left_anti",
        keys_from=stored,
        spread_by=["allocation_id"],
    )
    refreshed = refresh_entry_times(
        not_replaced, master, "allocation_lei", made_from=stored
    )
    retained = unchanged.union(refreshed.select(ALLOCATIONS.names))
    upserts = flag_matches(
        incoming, replaced_ids, "block_trade_id", "_stored", keys_from=made_from
    ).selectExpr(
        "if(_stored, 'replaced', 'inserted') AS action",
        "raw_lei AS given_lei",
        *ALLOCATIONS.names,
    )
    return upserts.union(
        retained.selectExpr("'kept'", "allocation_lei", *ALLOCATIONS.names)
    )
