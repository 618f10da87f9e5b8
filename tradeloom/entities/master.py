"""Build the bank's entity master and update it from incoming trades and registry extracts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.entities.identity import assign_ids
from tradeloom.entities.registry import (
    conform_entities,
    deduplicate_by_key,
    get_latest_records,
)
from tradeloom.functions.dates import (
    months_around,
    random_business_day,
    random_update_time,
    random_working_time,
    timestamp_ntz_literal,
)
from tradeloom.functions.draws import Draws
from tradeloom.operators.joins import salted_join, skew_join
from tradeloom.operators.validation import (
    RejectionRule,
    rows_to_quarantine,
    filter_valid_rows,
)
from tradeloom.schemas import ENTITY_CELLS, MASTER, REGISTRY_FIELDS
from tradeloom.settings import Settings
from tradeloom.sources.scratch import materialize
from tradeloom.synthetic.defects import nullify_leis

# Lookback window for synthetic entry and publication dates.
HISTORY_MONTHS = 60

_REGISTRY_COLUMNS = (
    "gmei_publicationdatetime",
    "gmei_lastupdatedate",
    *REGISTRY_FIELDS,
)


def _random_past_working_time(rng: Draws, name: str, settings: Settings) -> Column:
    day = random_business_day(
        rng, name, months_around(settings.today, back=HISTORY_MONTHS)
    )
    return random_working_time(rng, name, day)


def build_master(raw: DataFrame, settings: Settings) -> DataFrame:
    """Build the master from each LEI's last valid record in extract order, adding synthetic bank dates and new IDs."""
    rng = Draws(settings.seed, "master", "line_no")
    deduplicated_df = materialize(
        deduplicate_by_key(conform_entities(raw), "lei"), "entities"
    )
    entities = assign_ids(deduplicated_df, ["line_no"], settings.seed).withColumn(
        "bank_entered_datetime", _random_past_working_time(rng, "entered", settings)
    )
    update_time = random_update_time(
        rng, "updated", F.col("bank_entered_datetime"), settings.as_of
    )
    return entities.withColumn("bank_last_update_datetime", update_time).select(
        MASTER.names
    )


def get_excluded_records(raw: DataFrame) -> DataFrame:
    """Return the records that `build_master` excludes: invalid records and those 'superseded' by a later line."""
    duplicate_leis = (
        filter_valid_rows(raw, ENTITY_CELLS)
        .groupBy("ns1_lei")
        .agg(F.min("line_no").alias("_first"), F.max("line_no").alias("_last"))
        .filter("_first < _last")
    )
    superseded_rule = RejectionRule(
        "line_no < _last", "superseded", "'ns1_lei: repeated on line ' || string(_last)"
    )
    joined_df = salted_join(
        raw, duplicate_leis.drop("_first"), "ns1_lei", "left", spread_by=["line_no"]
    )
    return rows_to_quarantine(joined_df, ENTITY_CELLS, superseded_rule).drop("_last")


def build_stubs_for_unknown_leis(
    blocks: DataFrame, master: DataFrame, settings: Settings
) -> DataFrame:
    """Build a stub row for each `block_lei` missing from the master, including null, using a name from its blocks."""
    managers = blocks.groupBy(F.col("block_lei").alias("lei")).agg(
        F.min("legal_name").alias("legalname"),
        F.expr("'!min-out-of-' || string(count(legal_name)) || '-lei-names!'").alias(
            "othername"
        ),
    )
    unmatched_managers = materialize(
        skew_join(managers, master.select("lei"), "lei", "left_anti"), "unknown"
    )
    default_values = {
        "gmei_publicationdatetime": _random_past_working_time(
            Draws(settings.seed, "stub", "uid"), "published", settings
        ),
        **dict.fromkeys(
            REGISTRY_FIELDS.keys() - {"legalname", "othername", "parent_lei"}, F.lit("")
        ),
    }
    return (
        assign_ids(unmatched_managers, ["lei"], settings.seed, master)
        .withColumns(default_values)
        .to(MASTER)
    )


def backfill_dates(master: DataFrame, settings: Settings) -> DataFrame:
    """Backfill the registry update time and entry time with random times after publication where both are null."""
    rng = Draws(settings.seed, "backfill", "uid")
    both_dates_null = F.expr(
        "gmei_lastupdatedate IS NULL AND bank_entered_datetime IS NULL"
    )

    def backfill_column(column: str) -> Column:
        random_time = random_update_time(
            rng, column, F.col("gmei_publicationdatetime"), settings.as_of
        )
        return F.when(both_dates_null, random_time).otherwise(F.col(column))

    return master.withColumns(
        {
            column: backfill_column(column)
            for column in ("gmei_lastupdatedate", "bank_entered_datetime")
        }
    )


def revise_master(
    master: DataFrame, blocks: DataFrame, settings: Settings
) -> DataFrame:
    """Update the master after a block load: add stubs, backfill dates and set some LEIs to null as test defects.

    The audit columns `original_lei`, `reconstructed` and `lei_dropped` record the changes to each row.
    """
    stubs = build_stubs_for_unknown_leis(blocks, master, settings).withColumn(
        "reconstructed", F.lit(True)
    )
    master_with_stubs = master.select(
        *MASTER.names, F.lit(False).alias("reconstructed")
    ).union(stubs)
    backfilled_master = backfill_dates(
        materialize(master_with_stubs, "extended"), settings
    )
    master_with_defects = nullify_leis(
        backfilled_master, settings.seed, settings.dropped_lei_share
    )
    return master_with_defects.select(
        *MASTER.names, "original_lei", "reconstructed", "lei_dropped"
    )


def merge_registry(master: DataFrame, raw: DataFrame, settings: Settings) -> DataFrame:
    """Upsert a registry extract into the master. `action` marks each row as 'kept', 'updated' or 'inserted'.

    The merge is idempotent: a row is updated only by a strictly newer record and retains its IDs and entry time.
    """
    as_of = timestamp_ntz_literal(settings.as_of)
    latest_records = materialize(
        get_latest_records(raw).select("lei", *_REGISTRY_COLUMNS), "newest"
    )

    joined_df = skew_join(
        master,
        latest_records.select("lei", F.struct(*_REGISTRY_COLUMNS).alias("new")),
        "lei",
        "left",
    )
    is_newer = F.expr(
        "nvl(new.gmei_lastupdatedate > gmei_lastupdatedate, new.gmei_lastupdatedate IS NOT NULL)"
    )
    update_exprs = {column: F.col(f"new.{column}") for column in _REGISTRY_COLUMNS} | {
        "bank_last_update_datetime": as_of
    }
    existing_df = joined_df.withColumns(
        {
            "action": F.when(is_newer, "updated").otherwise("kept"),
            **{
                column: F.when(is_newer, value).otherwise(F.col(column))
                for column, value in update_exprs.items()
            },
        }
    )

    new_records = skew_join(latest_records, master.select("lei"), "lei", "left_anti")
    inserted_df = assign_ids(new_records, ["lei"], settings.seed, master).withColumns(
        {
            "action": F.lit("inserted"),
            "bank_entered_datetime": as_of,
            "bank_last_update_datetime": as_of,
        }
    )
    return existing_df.select("action", *MASTER.names).unionByName(inserted_df)
