"""Risk aggregated by counterparty and by ownership group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.entities.ownership import build_ownership_edges
from tradeloom.operators.graphs import sum_over_descendants
from tradeloom.operators.ordering import running_totals
from tradeloom.risk.scoring import Scoring
from tradeloom.sources.scratch import materialize


def _totals_per_lei(scoring: Scoring) -> DataFrame:
    return (
        scoring.counted()
        .groupBy("allocation_lei")
        .agg(
            F.expr("sum(n_pairs) AS n_rows"),
            F.expr("sum(n_pairs * points) AS points"),
            F.expr("max(dk_risk) AS max_dk_risk"),
        )
    )


def rank_counterparties(scoring: Scoring, master: DataFrame) -> DataFrame:
    """Rank each `allocation_lei` by total risk and add the cumulative share of the book's risk."""
    names = master.groupBy(F.col("lei").alias("allocation_lei")).agg(
        F.min("legalname").alias("legalname")
    )
    lei_totals = _totals_per_lei(scoring).join(names, "allocation_lei", "left")
    sort_order = [F.desc("points"), F.asc_nulls_last("allocation_lei")]
    ranked, totals = running_totals(
        lei_totals, sort_order, position=F.lit(1), points_so_far=F.col("points")
    )
    return ranked.selectExpr(
        "allocation_lei",
        "legalname",
        "n_rows",
        "points / 100D AS sum_dk_risk",
        "max_dk_risk",
        "position",
        f"try_divide(points_so_far, {totals['points_so_far']}D) AS cumulative_share",
    )


def roll_up_ownership(scoring: Scoring, master: DataFrame) -> DataFrame:
    """Return each master LEI's own risk and its group risk, including direct and indirect subsidiaries."""
    node_totals = _totals_per_lei(scoring).withColumnRenamed("allocation_lei", "node")
    entities = (
        build_ownership_edges(master)
        .join(node_totals, "node", "left")
        .selectExpr(
            "node",
            "parent",
            "1L AS members",
            "nvl(n_rows, 0) AS rows",
            "nvl(points, 0) AS points",
        )
    )
    return sum_over_descendants(
        materialize(entities, "entities"), ["members", "rows", "points"]
    ).selectExpr(
        "node AS lei",
        "group_members AS n_members",
        "points / 100D AS own_dk_risk",
        "group_rows",
        "group_points / 100D AS group_dk_risk",
    )
