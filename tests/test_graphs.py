import random

import pytest

from tests.support import assert_same_rows, create_df, collect_tuples
from tradeloom.operators import graphs

RNG = random.Random(5)

# Covers a deep chain, a hub with a third of all nodes, long and short cycles with branches, and a missing parent.
PARENTS = {
    0: None,
    **{node: node - 1 for node in range(1, 70)},
    **dict.fromkeys(range(100, 180), 30),
    **{200 + offset: 200 + (offset + 7) % 53 for offset in range(53)},
    **{node: RNG.randrange(200, node) for node in range(253, 280)},
    **{300: 301, 301: 300, 302: 301, 310: 999, 311: 310, 320: None},
}


def get_ancestor_path(node):
    visited = [node]
    while (parent := PARENTS.get(visited[-1])) is not None and parent not in visited:
        visited.append(parent)
    return visited


def test_resolve_roots_detects_roots_missing_parents_and_cycles(spark):
    def get_expected_row(node):
        *path, terminal_node = get_ancestor_path(node)
        if PARENTS.get(terminal_node) is not None:
            return node, None, None, "loop"
        return (
            node,
            terminal_node,
            len(path),
            "root" if terminal_node in PARENTS else "outside",
        )

    nodes_df = create_df(spark, "node int, parent int", PARENTS.items())
    assert_same_rows(
        graphs.resolve_roots(nodes_df), [get_expected_row(node) for node in PARENTS]
    )


def test_every_descendant_is_summed_once(spark):
    amounts = {node: RNG.randrange(10**16) for node in PARENTS}
    nodes_df = create_df(
        spark,
        "node int, parent int, x long",
        [(*edge, amounts[edge[0]]) for edge in PARENTS.items()],
    )
    paths = {node: get_ancestor_path(node) for node in PARENTS}
    expected = [
        (
            ancestor,
            amounts[ancestor],
            sum(amounts[node] for node in PARENTS if ancestor in paths[node]),
        )
        for ancestor in PARENTS
    ]
    assert_same_rows(graphs.sum_over_descendants(nodes_df, ["x"]), expected)


@pytest.mark.parametrize("edges_in_memory", [7, 10_000])
def test_connected_components_match_reference_implementation(
    spark, configure, monkeypatch, edges_in_memory
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    monkeypatch.setattr(graphs, "EDGES_IN_MEMORY", edges_in_memory)
    edges = [
        *((node, node + 1) for node in range(300)),
        *((400, node) for node in range(401, 700)),
        *((RNG.randrange(700, 1000), RNG.randrange(700, 1000)) for _ in range(200)),
        *[(1000, 1000), (1001, 1002), (1002, 1001)],
    ]
    RNG.shuffle(edges)
    expected = []
    for edge in edges:
        overlapping = [component for component in expected if component & set(edge)]
        expected = [
            component for component in expected if component not in overlapping
        ] + [set(edge).union(*overlapping)]

    nodes_by_component = {}
    for node, component in collect_tuples(
        graphs.connected_components(create_df(spark, "a int, b int", edges))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def test_empty_graph_has_no_components(spark):
    assert (
        graphs.connected_components(create_df(spark, "a int, b int", [])).count() == 0
    )
