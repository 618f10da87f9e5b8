"""Deduplicate a book by trade id and remove orphans, so that every allocation is scored exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.text import is_non_empty
from tradeloom.operators.copies import COPIES, count_duplicates, repeat_rows
from tradeloom.operators.joins import salted_join
from tradeloom.sources.scratch import materialize


def _deduplicate_with_counts(trades: DataFrame) -> DataFrame:
    return materialize(
        count_duplicates(trades).withColumnRenamed(COPIES, "n_copies"), "distinct"
    )


def _classify_versions(
    deduped: DataFrame, id_column: str, time_column: str
) -> DataFrame:
    """Assign each deduplicated row a `status` by comparing it with the other versions of its id."""
    latest = (
        deduped.filter(is_non_empty(id_column))
        .groupBy(id_column, F.col(time_column).alias("time"))
        .agg(F.count("*").alias("versions"))
        .groupBy(id_column)
        .agg(
            F.max(F.struct("time", "versions")).alias("latest"),
            F.sum("versions").alias("versions"),
        )
        .filter("versions > 1")
    )
    status = (
        F.when(~is_non_empty(id_column), "no_id")
        .when(F.isnull("latest"), "kept")
        .when(~F.col(time_column).eqNullSafe(F.col("latest.time")), "superseded")
        .when(F.col("latest.versions") > 1, "conflict")
        .otherwise("kept")
    )
    joined = salted_join(deduped, latest.drop("versions"), id_column, "left")
    return joined.withColumn("status", status).drop("latest")


def classify_blocks(blocks: DataFrame) -> DataFrame:
    """Return each distinct block with its `n_copies` and a `status`.

    The status is 'no_id' if the id is missing, 'superseded' if the id has a later row, 'conflict' if a different row
    has the same id and timestamp, and 'kept' otherwise. Null timestamps sort earliest.
    """
    return materialize(
        _classify_versions(
            _deduplicate_with_counts(blocks), "block_trade_id", "tradedatetime"
        ),
        "judged",
    )


def classify_allocations(
    allocations: DataFrame, accepted_blocks: DataFrame
) -> DataFrame:
    """Like `classify_blocks`, but a 'kept' allocation becomes an 'orphan' if its block is not in `accepted_blocks`."""
    deduped = _deduplicate_with_counts(allocations)
    classified = _classify_versions(
        deduped, "allocation_id", "allocation_tradedatetime"
    )
    parents = accepted_blocks.selectExpr("block_trade_id", "true AS has_block")
    joined = salted_join(
        classified,
        parents,
        "block_trade_id",
        "left",
        keys_from=deduped,
        spread_by=["allocation_id"],
    )
    status = F.expr("if(status = 'kept' AND has_block IS NULL, 'orphan', status)")
    return materialize(joined.withColumn("status", status).drop("has_block"), "judged")


def get_accepted_rows(classified: DataFrame) -> DataFrame:
    return classified.filter("status = 'kept'").drop("status", "n_copies")


def get_rejected_rows(classified: DataFrame) -> DataFrame:
    """Return every rejected row with its `status`. Duplicates after the first are 'repeat', unless they have no id."""
    exploded = repeat_rows(
        classified.filter("status <> 'kept' OR n_copies > 1"), "n_copies", "copy"
    )
    labelled = exploded.withColumn(
        "status", F.expr("if(copy > 1 AND status <> 'no_id', 'repeat', status)")
    )
    return labelled.filter("status <> 'kept'").drop("n_copies", "copy")
