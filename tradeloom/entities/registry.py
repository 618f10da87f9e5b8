"""The public LEI registry: typed records, version history and reconciliation against the master."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.text import is_non_empty
from tradeloom.operators.joins import skew_join
from tradeloom.operators.ordering import last_per_key, running_totals
from tradeloom.operators.sampling import fraction_to_count
from tradeloom.operators.timelines import as_of_join, versions
from tradeloom.operators.validation import parse_cells, filter_valid_rows
from tradeloom.schemas import ENTITY_CELLS, REGISTRY_FIELDS

# Sorting by these columns puts each LEI's latest record last.
RECENCY_COLUMNS = ("gmei_lastupdatedate", "line_no")

# A change in one of these fields starts a new version of an entity.
TRACKED_FIELDS = (
    "legalname",
    "addresslineone",
    "city",
    "country",
    "entitystatus",
    "parent_lei",
)


def conform_entities(raw_entities: DataFrame) -> DataFrame:
    """Return valid registry records with parsed timestamps, the master's column names and `line_no`."""
    return parse_cells(
        filter_valid_rows(raw_entities, ENTITY_CELLS), ENTITY_CELLS
    ).selectExpr(
        "ns1_lei AS lei",
        *(f"{source} AS {field}" for field, source in REGISTRY_FIELDS.items()),
        "publicationdatetime AS gmei_publicationdatetime",
        "lastupdatedate AS gmei_lastupdatedate",
        "line_no",
    )


def deduplicate_by_key(records: DataFrame, *key_columns: str) -> DataFrame:
    """Keep the record with the highest `line_no` per key. Records with a null in any key column are always kept."""
    null_key_id = F.when(
        F.expr(" OR ".join(f"{column} IS NULL" for column in key_columns)),
        F.col("line_no"),
    )
    return last_per_key(
        records.withColumn("_alone", null_key_id), [*key_columns, "_alone"], ["line_no"]
    ).select(records.columns)


def get_most_recently_updated(
    raw_entities: DataFrame, fraction: float = 0.9
) -> DataFrame:
    """Return the top `fraction` of raw records, ranked in `position` by descending `lastupdatedate` text, nulls first."""
    ranked, totals = running_totals(
        raw_entities,
        [F.desc_nulls_first("lastupdatedate"), "line_no"],
        position=F.lit(1),
    )
    return ranked.filter(
        F.col("position") <= fraction_to_count(totals["position"], fraction)
    )


def get_latest_records(raw_entities: DataFrame) -> DataFrame:
    """Return each LEI's latest valid record, with its record count in `n_records`. Null update times sort oldest."""
    return last_per_key(
        conform_entities(raw_entities).filter(is_non_empty("lei")),
        ["lei"],
        RECENCY_COLUMNS,
        n_records=F.count("*"),
    )


def get_effective_records(raw_entities: DataFrame, *fields: str) -> DataFrame:
    """Return `line_no` and `fields` of the last stored record for each `lei` and `effective_at` timestamp."""
    effective_at = F.coalesce("gmei_lastupdatedate", "gmei_publicationdatetime").alias(
        "effective_at"
    )
    records = (
        conform_entities(raw_entities)
        .filter(is_non_empty("lei"))
        .select("lei", effective_at, "line_no", *fields)
    )
    return last_per_key(records, ["lei", "effective_at"], ["line_no"])


def build_entity_versions(raw_entities: DataFrame) -> DataFrame:
    """Build each LEI's SCD Type 2 history. Validity periods have no gaps or overlaps; `valid_to` is exclusive."""
    history = versions(
        get_effective_records(raw_entities, *TRACKED_FIELDS).drop("line_no"),
        "lei",
        "effective_at",
        TRACKED_FIELDS,
    )
    return history.selectExpr(
        "lei",
        "int(version_no) AS version_no",
        "effective_at AS valid_from",
        "valid_to",
        *TRACKED_FIELDS,
    )


def attach_registry_status(
    allocations: DataFrame, raw_entities: DataFrame
) -> DataFrame:
    """Add `line_no`, `effective_at` and `entitystatus` from the fund's registry record as of the allocation time."""
    records = get_effective_records(raw_entities, "entitystatus").withColumnRenamed(
        "lei", "allocation_lei"
    )
    return as_of_join(
        allocations,
        records,
        "allocation_lei",
        "allocation_tradedatetime",
        "effective_at",
    )


def find_registry_mismatches(master: DataFrame, raw_entities: DataFrame) -> DataFrame:
    """Return one row per master row and field whose value differs from the LEI's latest registry record."""
    latest_records = get_latest_records(raw_entities).select(
        "lei", F.struct(*REGISTRY_FIELDS).alias("registry")
    )
    stack_args = ", ".join(
        f"'{field}', {field}, registry.{field}" for field in REGISTRY_FIELDS
    )
    return (
        skew_join(master, latest_records, "lei")
        .selectExpr(
            "uid",
            "lei",
            f"stack({len(REGISTRY_FIELDS)}, {stack_args}) AS (column_name, master_value, registry_value)",
        )
        .filter("master_value IS DISTINCT FROM registry_value")
    )
