"""Entity resolution by name or trading relationship when the LEI is missing, incorrect or ambiguous."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.text import is_non_empty, name_key
from tradeloom.operators.graphs import (
    symmetrize_edges,
    connected_components,
    simplify_edges,
)
from tradeloom.operators.joins import skew_join
from tradeloom.operators.similarity import match_within_two_edits
from tradeloom.sources.scratch import materialize
from tradeloom.trades.links import filter_manager_fund_allocations


def find_conflicting_names(blocks: DataFrame) -> DataFrame:
    """Return LEIs that trade under multiple names, with the first name in code-point order and the most frequent."""
    return (
        blocks.filter("block_lei <> '' AND legal_name IS NOT NULL")
        .groupBy("block_lei", "legal_name")
        .count()
        .groupBy("block_lei")
        .agg(
            F.expr("sum(count) AS n_blocks"),
            F.expr("count(*) AS n_names"),
            F.expr("min(legal_name) AS min_name"),
            F.expr("min_by(legal_name, struct(-count, legal_name)) AS usual_name"),
            F.expr("max(count) / sum(count) AS usual_share"),
        )
        .filter("n_names > 1")
    )


def recover_leis(master: DataFrame, raw: DataFrame) -> DataFrame:
    """Match master rows without an LEI to unused registry LEIs by normalized name.

    Return the candidate count for each row, and the recovered LEI if there is exactly one candidate.
    """
    registry_names = raw.select(
        name_key("ns1_legalname").alias("key"), F.col("ns1_lei").alias("lei")
    )
    valid_names = (
        registry_names.filter(is_non_empty("lei"))
        .distinct()
        .filter(is_non_empty("key"))
    )
    candidates = (
        skew_join(valid_names, master.select("lei"), "lei", "left_anti")
        .groupBy("key")
        .agg(F.count("*").alias("n_candidates"), F.min("lei").alias("lei"))
    )
    missing_lei_df = master.filter(~is_non_empty("lei")).select(
        "uid", "legalname", name_key("legalname").alias("key")
    )
    return skew_join(missing_lei_df, candidates, "key", "left").selectExpr(
        "uid",
        "legalname",
        "nvl(n_candidates, 0) AS n_candidates",
        "if(n_candidates = 1, lei, NULL) AS recovered_lei",
    )


def find_similar_master_names(blocks: DataFrame, master: DataFrame) -> DataFrame:
    """Match names on blocks with an unknown LEI to every master row whose normalized name is within edit distance 2."""
    managers = blocks.selectExpr("block_lei AS lei", "legal_name").distinct()
    unmatched_names = (
        skew_join(managers, master.select("lei"), "lei", "left_anti")
        .select("legal_name")
        .distinct()
    )
    probe_names = materialize(
        unmatched_names.withColumn("probe", name_key("legal_name")), "unknown"
    ).filter(is_non_empty("probe"))
    master_names = master.select(
        "uid", "lei", name_key("legalname").alias("known")
    ).filter(is_non_empty("known"))
    fuzzy_matches = match_within_two_edits(
        probe_names.select("probe").distinct(), master_names.select("known").distinct()
    )
    return skew_join(
        master_names, skew_join(probe_names, fuzzy_matches, "probe"), "known"
    ).select("legal_name", "uid", "lei", "distance")


def find_duplicate_clusters(master: DataFrame) -> DataFrame:
    """Cluster master rows transitively linked by LEI or normalized name. The earliest entered row is the survivor."""
    other_name = F.when(
        ~F.col("othername").startswith("!min-out-of-"), F.col("othername")
    )
    match_keys = F.array(
        F.concat(F.lit("lei "), "lei"),
        F.concat(F.lit("name "), name_key("legalname")),
        F.concat(F.lit("name "), name_key(other_name)),
    )
    keyed_df = master.select("uid", F.explode(match_keys).alias("mark")).filter(
        "mark NOT IN ('lei ', 'name ')"
    )
    # Link rows that share a match key to a single hub row to avoid generating all pairwise edges.
    hubs = keyed_df.groupBy("mark").agg(F.min("uid").alias("hub"))
    edges = simplify_edges(
        skew_join(keyed_df, hubs, "mark").selectExpr("uid AS a", "hub AS b")
    )
    components = connected_components(materialize(edges, "links")).toDF(
        "uid", "cluster"
    )

    members = materialize(
        master.select("uid", "bank_entered_datetime").join(components, "uid"), "linked"
    )
    survivor_sort_key = F.struct(
        F.isnull("bank_entered_datetime"), "bank_entered_datetime", "uid"
    )
    clusters = members.groupBy("cluster").agg(
        F.min(survivor_sort_key)["uid"].alias("survivor"), F.count("*").alias("size")
    )
    survivor_lookup = skew_join(members, clusters, "cluster")
    return (
        master.select("uid")
        .join(survivor_lookup, "uid", "left")
        .selectExpr(
            "uid", "nvl(survivor, uid) AS survivor_uid", "nvl(size, 1) AS cluster_size"
        )
    )


def find_trading_clusters(allocations: DataFrame) -> DataFrame:
    """Find the connected components of the manager-fund allocation graph, each identified by its smallest LEI."""
    manager_fund_pairs = filter_manager_fund_allocations(allocations).selectExpr(
        "block_lei AS a", "allocation_lei AS b"
    )
    edges = materialize(simplify_edges(manager_fund_pairs), "links")
    degrees = (
        symmetrize_edges(edges).groupBy("node").agg(F.count("*").alias("n_neighbours"))
    )
    members = materialize(connected_components(edges).join(degrees, "node"), "members")
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_lei"), F.count("*").alias("cluster_size")
    )
    return skew_join(members, clusters, "component").selectExpr(
        "node AS lei", "cluster_lei", "cluster_size", "n_neighbours"
    )
