"""Resolve the entity ownership hierarchy from the master's `parent_lei` column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.text import is_non_empty
from tradeloom.operators.graphs import resolve_roots


def build_ownership_edges(master: DataFrame) -> DataFrame:
    """Return one (`node`, `parent`) edge per LEI in the master.

    `parent` is the smallest non-empty `parent_lei`, excluding self-references, or null if there is none.
    """
    valid_parent = F.when(
        F.expr("parent_lei <> '' AND parent_lei <> lei"), F.col("parent_lei")
    )
    return (
        master.filter(is_non_empty("lei"))
        .groupBy(F.col("lei").alias("node"))
        .agg(F.min(valid_parent).alias("parent"))
    )


def find_ultimate_parents(master: DataFrame) -> DataFrame:
    """Return each LEI's ultimate parent and its depth below that parent.

    `status` is 'root' for an ultimate parent in the master, 'outside' for one missing from it, or 'loop' for a cycle.
    """
    return resolve_roots(build_ownership_edges(master)).selectExpr(
        "node AS lei", "top AS ultimate_lei", "int(depth) AS depth", "status"
    )
