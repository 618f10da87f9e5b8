"""Connected components and hierarchy traversal, with an iteration count logarithmic in the longest path.

No step enumerates all pairs in a component or all ancestors of a node, and each iteration is materialized.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.operators.joins import skew_join
from tradeloom.sources.scratch import materialize

# Maximum number of edges that a task processes at a time.
EDGES_IN_MEMORY = 1_000_000


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge (`a`, `b`) in both directions, as (`node`, `neighbour`) rows."""
    return edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")


def simplify_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges (`a`, `b`), excluding self-loops."""
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its `label`, leaving unlabelled nodes unchanged."""
    joined = skew_join(df, labels.toDF(column, "_new_label"), column, "left")
    return joined.withColumn(column, F.coalesce("_new_label", column)).drop(
        "_new_label"
    )


def _local_component_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each `node` with the node of lowest random `rank` that is reachable within one task's edges."""
    max_edges = EDGES_IN_MEMORY

    # Both functions are nested so they are pickled by value and executors do not need this package installed.
    def label_components(table: pa.Table) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            [*table["a"].chunks, *table["b"].chunks]
        ).dictionary_encode()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[endpoints.indices.to_numpy()] = np.concatenate(
            [table["rank_a"].to_numpy(), table["rank_b"].to_numpy()]
        )
        rank_order = np.argsort(ranks)
        local_edges = np.argsort(rank_order)[endpoints.indices.to_numpy()].reshape(
            2, -1
        )
        roots = np.arange(len(ranks))
        while (local_edges[0] != local_edges[1]).any():
            np.minimum.at(roots, local_edges.max(axis=0), local_edges.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            local_edges = roots[local_edges]
        nodes = endpoints.dictionary.take(rank_order)
        return pa.record_batch(
            {
                "node": nodes,
                "label": nodes.take(roots),
                "rank": ranks[rank_order][roots],
            }
        )

    def label_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_edges = [], 0
        for batch in batches:
            buffer = [*buffer, batch]
            num_edges = num_edges + batch.num_rows
            if num_edges >= max_edges:
                yield label_components(pa.Table.from_batches(buffer))
                buffer, num_edges = [], 0
        if num_edges:
            yield label_components(pa.Table.from_batches(buffer))

    node_type = edges.schema["a"].dataType.simpleString()
    ranked = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS rank_a", f"xxhash64({seed}, b) AS rank_b"
    )
    return ranked.mapInArrow(
        label_in_chunks, f"node {node_type}, label {node_type}, rank bigint"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per `node` in the edges (`a`, `b`), with a representative node as its `component` label.

    Each iteration merges every node into a nearby node of low random rank, then continues on the contracted graph
    (randomised contraction: Bögeholz, Brand and Todor, ICDE 2020). Each task follows its local edges transitively
    rather than stopping at direct neighbours, which eliminates most iterations.
    """
    label_maps = []
    while not label_maps or not edges.isEmpty():
        labels = (
            _local_component_labels(edges, len(label_maps))
            .groupBy("node")
            .agg(F.min_by("label", "rank").alias("label"))
        )
        label_maps.append(materialize(labels, "labels"))
        edges = materialize(
            simplify_edges(
                _relabel(_relabel(edges, "a", label_maps[-1]), "b", label_maps[-1])
            ),
            "edges",
        )
    components = label_maps.pop()
    while label_maps:
        components = _relabel(label_maps.pop(), "label", components)
    return components.toDF("node", "component")


def resolve_roots(nodes: DataFrame) -> DataFrame:
    """Follow `parent` links to find each `node`'s topmost ancestor (`top`) and the distance to it (`depth`).

    `status` is 'root' if `top` is a node without a parent, 'outside' if `top` is missing from `nodes`, and 'loop',
    with null `top` and `depth`, if the path enters a cycle. Each iteration quadruples the number of hops followed.
    """
    paths = nodes.selectExpr(
        "node",
        "nvl(parent, node) AS top",
        "if(parent IS NULL, 0L, 1L) AS depth",
        "if(parent IS NULL, 'root', NULL) AS status",
    )
    unresolved_count = None
    while True:
        paths = materialize(paths, "walks")
        # Each iteration resolves the topmost remaining nodes of any acyclic path, so no progress means only cycles remain.
        previous_count = unresolved_count
        unresolved_count = paths.filter("status IS NULL").count()
        if unresolved_count in (0, previous_count):
            break
        next_hop = paths.toDF("top", "_top", "_depth", "_status")
        for _ in range(3):
            paths = skew_join(paths, next_hop, "top", "left").selectExpr(
                "node",
                "nvl(_top, top) AS top",
                "depth + nvl(_depth, 0) AS depth",
                "if(_top IS NULL, 'outside', _status) AS status",
            )
    return paths.selectExpr(
        "node",
        "nvl2(status, top, NULL) AS top",
        "nvl2(status, depth, NULL) AS depth",
        "nvl(status, 'loop') AS status",
    )


def _propagate_sums_to_ancestors(
    state: DataFrame, amount_cols: Sequence[str]
) -> DataFrame:
    """Run one pointer-jumping iteration of `sum_over_descendants`, quadrupling the jump distance.

    At distance r, each node holds the `group_` sums over nodes fewer than r hops below it, its `ancestor` r hops
    above it, and the minimum node ID on that path (`lowest`). `reached` is true if it is itself such an ancestor.
    """
    sum_cols = [f"group_{column}" for column in amount_cols]
    paths = state.selectExpr(
        "node AS up0", "ancestor AS up1", "lowest AS low0", *amount_cols, *sum_cols
    )
    for hop in (1, 2, 3):
        next_hop = state.selectExpr(
            f"node AS up{hop}", f"ancestor AS up{hop + 1}", f"lowest AS low{hop}"
        )
        paths = skew_join(paths, next_hop, f"up{hop}", "left")
    node_exprs = {
        "ancestor": "up4",
        "lowest": "least(low0, low1, low2, low3)",
        "still_falling": "up4 IS NOT NULL AND low3 < least(low0, low1, low2)",
        **{column: column for column in amount_cols},
    }
    return (
        paths.selectExpr(
            "*", "posexplode(array(up0, up1, up2, up3, up4)) AS (hop, node)"
        )
        .filter("node IS NOT NULL")
        .groupBy("node")
        .agg(
            *(
                F.expr(f"max(if(hop = 0, {expr}, NULL)) AS {name}")
                for name, expr in node_exprs.items()
            ),
            # Sums on a cycle grow with every iteration. Overflow is harmless because those sums are not used.
            *(
                F.expr(f"try_sum(if(hop < 4, {name}, 0)) AS {name}")
                for name in sum_cols
            ),
            F.expr("bool_or(hop = 4) AS reached"),
            F.expr("max(hop) = 3 AS just_left"),
        )
    )


def sum_over_descendants(nodes: DataFrame, amount_cols: Sequence[str]) -> DataFrame:
    """Add `group_<amount>` for each bigint amount column: its sum over the `node` and its descendants via `parent`.

    Each node is counted once, so all nodes on a cycle get the same sums.
    """
    sum_cols = {f"group_{column}": column for column in amount_cols}
    state = nodes.selectExpr(
        "*",
        "parent AS ancestor",
        "node AS lowest",
        *(f"{column} AS {name}" for name, column in sum_cols.items()),
    )
    while True:
        state = materialize(_propagate_sums_to_ancestors(state, amount_cols), "sums")
        # At convergence, the `reached` nodes are exactly those on cycles, and `lowest` identifies each cycle.
        if state.filter("just_left OR still_falling").isEmpty():
            break
    cycle_nodes = state.filter("reached").selectExpr("node AS ancestor", "lowest")
    by_cycle = skew_join(state.drop("lowest"), cycle_nodes, "ancestor").groupBy(
        "lowest"
    )
    cycle_sums = by_cycle.agg(
        *(F.sum(column).alias(f"loop_{column}") for column in amount_cols)
    )
    # Parents missing from `nodes` also accumulate sums. They are filtered out by their null `lowest`.
    return skew_join(
        state.filter("lowest IS NOT NULL"), cycle_sums, "lowest", "left"
    ).selectExpr(
        "node",
        *amount_cols,
        *(
            f"if(reached, loop_{column}, {name}) AS {name}"
            for name, column in sum_cols.items()
        ),
    )
