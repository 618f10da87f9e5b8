"""Subtotals and a grand total for reports."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.sources.serials import generate_sequential_ids


def with_subtotals(
    aggregated_df: DataFrame, levels: Mapping[str, str], *aggregates: Column
) -> DataFrame:
    """Add subtotals and a grand total to pre-aggregated data that has an `n_rows` column.

    Rolling up pre-aggregated data avoids duplicating every source row per level. `levels` maps each grouping
    column, coarsest first, to its `level` label. The 'total' row is returned even for empty input.
    """
    placeholder_df = generate_sequential_ids(aggregated_df.sparkSession, 1).select()
    level_labels = (
        F.when(F.grouping(column) == 0, levels[column])
        for column in reversed(list(levels))
    )
    level = F.coalesce(*level_labels, F.lit("total")).alias("level")
    return (
        aggregated_df.unionByName(placeholder_df, allowMissingColumns=True)
        .rollup(*levels)
        .agg(level, F.expr("nvl(sum(n_rows), 0) AS n_rows"), *aggregates)
        .filter("n_rows > 0 OR level = 'total'")
        .selectExpr("level", "* EXCEPT (level)")
    )
