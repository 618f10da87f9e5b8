"""Assign uids and system IDs to entities and check for ID collisions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.draws import Draws
from tradeloom.functions.identifiers import dashed_uuid, generate_system_id
from tradeloom.operators.joins import flag_matches, skew_join
from tradeloom.operators.ordering import NUMBER, number_by_key
from tradeloom.schemas import SYSTEM_IDS
from tradeloom.sources.scratch import materialize

ID_COLUMNS = (*SYSTEM_IDS, "uid")


def assign_ids(
    entities: DataFrame,
    key_columns: Sequence[str],
    seed: int,
    master: DataFrame | None = None,
) -> DataFrame:
    """Add a `uid` and the five system IDs to each entity. `key_columns` must uniquely identify a row.

    IDs encode a sequence number and are unique at any row count. The sequence continues from the row count of
    `master`. Its IDs may have been generated elsewhere, so sequence numbers that would collide with them are skipped.
    """
    id_exprs = {
        column: generate_system_id(NUMBER, prefix, seed)
        for column, prefix in SYSTEM_IDS.items()
    }
    id_exprs["uid"] = dashed_uuid(Draws(seed, "entity", NUMBER), "uid")
    numbered_df, entity_count = number_by_key(entities, key_columns)
    if master is not None and entity_count:
        offset = master.count()
        numbered_df = numbered_df.withColumn(NUMBER, F.col(NUMBER) + offset)
        existing_ids = master.select(F.explode(F.array(*ID_COLUMNS)).alias("id"))
        candidate_numbers = entities.sparkSession.range(
            offset + 1, offset + entity_count + 1
        ).toDF(NUMBER)
        while True:
            candidate_ids = candidate_numbers.withColumn(
                "id", F.explode(F.array(*id_exprs.values()))
            )
            collisions = (
                skew_join(existing_ids, candidate_ids, "id").select(NUMBER).distinct()
            )
            if collisions.isEmpty():
                break
            collisions = materialize(collisions, "clashing")
            next_number = F.when(
                F.col("_clash"), F.col(NUMBER) + entity_count
            ).otherwise(F.col(NUMBER))
            numbered_df = (
                flag_matches(numbered_df, collisions, NUMBER, "_clash")
                .withColumn(NUMBER, next_number)
                .drop("_clash")
            )
            candidate_numbers = collisions.withColumn(
                NUMBER, F.col(NUMBER) + entity_count
            )
    return numbered_df.withColumns(id_exprs).drop(NUMBER)
