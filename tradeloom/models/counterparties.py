"""Profile managers by the funds they allocate to and the asset classes they trade."""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tradeloom.operators.joins import skew_join
from tradeloom.operators.ordering import top_per_group
from tradeloom.sources.scratch import materialize
from tradeloom.trades.links import filter_manager_fund_allocations


def rank_likely_funds(allocations: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each manager's `top_n` funds by `score`, the fund's share of the manager's valid allocations."""
    counts = (
        filter_manager_fund_allocations(allocations)
        .groupBy("block_lei", "allocation_lei")
        .count()
    )
    totals = counts.groupBy("block_lei").agg(F.sum("count").alias("total"))
    top_funds = top_per_group(
        counts, ["block_lei"], [F.desc("count"), "allocation_lei"], top_n
    )
    return top_funds.join(totals, "block_lei").selectExpr(
        "block_lei",
        "position",
        "allocation_lei AS suggested_lei",
        "count / total AS score",
    )


def _aggregate_over_profile(agg_sql: str) -> Column:
    """Aggregate over a manager's asset class rows, in a fixed order so equal profiles give identical doubles."""
    frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return F.expr(agg_sql).over(
        Window.partitionBy("block_lei").orderBy("asset_class").rowsBetween(*frame)
    )


def _build_manager_profiles(blocks: DataFrame) -> DataFrame:
    counts = (
        blocks.filter("block_lei <> '' AND asset_class IS NOT NULL")
        .groupBy("block_lei", "asset_class")
        .count()
    )
    main_class = _aggregate_over_profile(
        "min_by(asset_class, struct(-count, asset_class))"
    )
    profiles = counts.withColumns(
        {"n_blocks": _aggregate_over_profile("sum(count)"), "main_class": main_class}
    )
    return profiles.withColumn("share", F.expr("count / n_blocks")).drop("count")


def _asset_class_sums(assignments: DataFrame) -> DataFrame:
    return assignments.groupBy("segment", "asset_class").agg(
        F.expr("sum(share) AS shares"),
        F.expr("sum(share * share) AS squares"),
        F.expr("count_if(asset_class = main_class) AS managers"),
    )


def _compute_segment_stats(assignments: DataFrame) -> list[Row]:
    """Collect each segment's manager count, squared centroid norm and sum of squared distances to the centroid."""
    stats = (
        _asset_class_sums(assignments)
        .groupBy("segment")
        .agg(
            F.expr("sum(managers) AS managers"),
            F.expr("sum(shares * shares) / pow(sum(managers), 2) AS squared_length"),
            F.expr("sum(squares) - sum(shares * shares) / sum(managers) AS error"),
        )
    )
    return sorted(stats.collect())


def _with_squared_distances(assignments: DataFrame, segments: list[Row]) -> DataFrame:
    """Add `distances`, a map from each segment to the manager's squared distance from its centroid."""
    centroids = (
        _asset_class_sums(assignments)
        .groupBy("asset_class")
        .agg(
            *(
                F.expr(
                    f"sum(if(segment = {s.segment}, shares, 0)) / {s.managers} AS mean{s.segment}"
                )
                for s in segments
            )
        )
    )
    distances = F.map_from_arrays(
        F.lit([s.segment for s in segments]),
        F.array(
            *(
                _aggregate_over_profile(f"sum(share * (share - 2 * mean{s.segment}))")
                + s.squared_length
                for s in segments
            )
        ),
    )
    return skew_join(assignments, centroids, "asset_class").select(
        *assignments.columns, distances.alias("distances")
    )


def cluster_managers(
    blocks: DataFrame, k: int = 5, tolerance: float = 0.01
) -> DataFrame:
    """Cluster managers into `k` segments using k-means on their share of blocks in each asset class.

    Segments are initialised from the most frequent main classes, and the error never increases from there. Iteration
    stops when the relative improvement is at most `tolerance`. Profiles stay in long format, one row per manager and
    class, so any number of classes is supported.
    """
    profiles = materialize(_build_manager_profiles(blocks), "profiles")
    class_counts = (
        profiles.filter("asset_class = main_class").groupBy("main_class").count()
    )
    top_classes = [
        row.main_class
        for row in class_counts.orderBy(F.desc("count"), "main_class").take(k - 1)
    ]
    initial_segment = F.array_position(
        F.lit(top_classes).cast("array<string>"), F.col("main_class")
    ).cast("int")
    assignments = profiles.withColumn("segment", initial_segment)
    nearest_segment = F.expr(
        "array_min(transform(map_entries(distances), entry -> (entry.value, entry.key))).key"
    )

    error = float("inf")
    while True:
        segments = _compute_segment_stats(assignments) or [
            Row(segment=0, managers=1, squared_length=0.0, error=0.0)
        ]
        with_distances = _with_squared_distances(assignments, segments)
        prev_error = error
        error = sum(segment.error for segment in segments)
        if error >= prev_error * (1 - tolerance) or error < 1e-12:
            break
        assignments = materialize(
            with_distances.withColumn("segment", nearest_segment).drop("distances"),
            "segments",
        )
    return with_distances.filter("asset_class = main_class").selectExpr(
        "block_lei",
        "n_blocks",
        "main_class",
        "segment",
        "sqrt(greatest(distances[segment], 0)) AS distance",
    )
