"""Transform the raw block extract into typed blocks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.dates import random_working_time
from tradeloom.functions.draws import ROW_KEY, Draws
from tradeloom.operators.copies import fingerprint, with_row_key
from tradeloom.operators.joins import common_keys, flag_matches, salted_join
from tradeloom.operators.validation import parse_cells, filter_valid_rows
from tradeloom.schemas import BLOCK_CELLS, BLOCKS
from tradeloom.sources.scratch import materialize
from tradeloom.trades.links import enrich_with_master


def conform_blocks(raw: DataFrame, seed: int) -> DataFrame:
    """Parse the valid raw blocks. The extract only has a `trade_date`, so the time of day is randomly generated."""
    parsed = parse_cells(filter_valid_rows(with_row_key(raw), BLOCK_CELLS), BLOCK_CELLS)
    new_columns = {
        "tradedatetime": random_working_time(
            Draws(seed, "block"), "traded", F.col("trade_date")
        ),
        "transaction_location": F.lit(""),
        "gmei_entered": F.lit(None).cast("timestamp_ntz"),
    }
    return (
        parsed.withColumnRenamed("tradedatetime", "trade_date")
        .withColumns(new_columns)
        .drop(ROW_KEY)
    )


def build_blocks(
    raw: DataFrame, master: DataFrame, revised_master: DataFrame, seed: int
) -> DataFrame:
    """Build typed blocks, enriched from the master as of load time (`entered_at_load`) and then the revised master.

    If an entity's LEI was removed in the revision, its blocks keep the entry time from the load, but `known` is false.
    """
    entry_columns = ["lei AS block_lei", "bank_entered_datetime AS entered"]
    entry_times = (
        master.selectExpr(*entry_columns, "false AS revised")
        .union(revised_master.selectExpr(*entry_columns, "true"))
        .groupBy("block_lei")
        .agg(
            F.expr("min(entered) FILTER (WHERE NOT revised) AS entered_at_load"),
            F.expr(
                "if(bool_or(revised), min(entered) FILTER (WHERE revised), min(entered)) AS gmei_entered"
            ),
            F.expr("bool_or(revised AND entered IS NOT NULL) AS known"),
        )
    )
    parsed = conform_blocks(raw, seed).drop("gmei_entered")
    enriched = salted_join(
        parsed,
        entry_times,
        "block_lei",
        "left",
        keys_from=raw,
        spread_by=["block_trade_id"],
    )
    return enriched.selectExpr(
        *BLOCKS.names, "trade_date", "entered_at_load", "nvl(known, false) AS known"
    )


def merge_amendments(
    blocks: DataFrame, raw: DataFrame, master: DataFrame, seed: int
) -> DataFrame:
    """Upsert an extract into the stored blocks. `action` marks each row as 'kept', 'replaced' or 'inserted'.

    The extract's distinct valid rows replace all stored rows with the same id. Their entry times come from `master`.
    The merge is idempotent.
    """
    amendments = (
        raw.filter("block_trade_id <> ''")
        .distinct()
        .withColumn(ROW_KEY, fingerprint(raw))
    )
    incoming = materialize(conform_blocks(amendments, seed), "incoming")
    replaced_ids = common_keys(incoming, blocks, "block_trade_id")
    retained = salted_join(blocks, replaced_ids, "block_trade_id", "left_anti")
    flagged = flag_matches(incoming, replaced_ids, "block_trade_id", "_stored")
    upserts = enrich_with_master(
        flagged, master, "block_lei", made_from=incoming
    ).selectExpr("if(_stored, 'replaced', 'inserted') AS action", *BLOCKS.names)
    return retained.selectExpr("'kept' AS action", *BLOCKS.names).union(upserts)
