"""Defect injection at known rates, for exercising data-quality checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.dates import passes_monthly_ramp
from tradeloom.functions.draws import ROW_KEY, Draws
from tradeloom.operators.copies import with_row_key
from tradeloom.operators.joins import null_where_key_in
from tradeloom.operators.sampling import exact_sample_condition
from tradeloom.sources.scratch import materialize


def nullify_leis(master: DataFrame, seed: int, fraction: float = 0.05) -> DataFrame:
    """Null out the LEI in exactly `fraction` of the master rows, recording `original_lei` and `lei_dropped`."""
    flagged = master.withColumn(
        "lei_dropped",
        exact_sample_condition(master, fraction, Draws(seed, "drop LEI", "uid")),
    )
    return flagged.withColumns(
        {"original_lei": F.col("lei"), "lei": F.expr("if(lei_dropped, NULL, lei)")}
    )


def nullify_confirmations(
    allocations: DataFrame, seed: int, fraction: float = 0.5
) -> DataFrame:
    """Sample exactly `fraction` of the rows, and null out the confirmation of every row with a sampled id.

    Null ids never match, so those rows keep their confirmation. Adds the audit columns `sampled`, `old_number`
    and `old_date`. Input that already has a `ROW_KEY` should be materialized.
    """
    keyed = (
        allocations
        if ROW_KEY in allocations.columns
        else materialize(with_row_key(allocations), "keyed")
    )
    flagged = keyed.withColumn(
        "sampled",
        exact_sample_condition(keyed, fraction, Draws(seed, "withdraw confirmation")),
    )
    # Sampled rows are already flagged, so only the few ids with both sampled and unsampled rows need a lookup.
    mixed_ids = (
        flagged.groupBy("allocation_id")
        .agg(F.expr("min(sampled) <> max(sampled) AS mixed"))
        .filter("mixed")
    )
    return null_where_key_in(
        flagged.selectExpr(
            "*",
            "settlement_confirm_number AS old_number",
            "settlement_confirm_date AS old_date",
        ),
        materialize(mixed_ids, "mixed"),
        "allocation_id",
        ["settlement_confirm_number", "settlement_confirm_date"],
        also="sampled AND allocation_id IS NOT NULL",
    ).drop(ROW_KEY)


def mask_counterparties(
    allocations: DataFrame, seed: int, time_column: str = "block_time"
) -> DataFrame:
    """Null out `gmei_entered` at a rate that falls from 29.5% to zero over the month of `time_column`.

    A null marks the counterparty as unknown. Adds the audit columns `kept` and `old_entered`.
    """
    is_kept = passes_monthly_ramp(Draws(seed, "mask counterparty"), "ramp", time_column)
    updates = {
        "old_entered": F.col("gmei_entered"),
        "gmei_entered": F.expr("if(kept, gmei_entered, NULL)"),
    }
    return (
        with_row_key(allocations)
        .withColumn("kept", is_kept)
        .withColumns(updates)
        .drop(ROW_KEY)
    )
