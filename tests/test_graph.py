import random

from faultwatch.primitives.graph import connected_components, find_roots
from faultwatch.schemas import LONG, struct
from tests.support import create_df, sort_rows, collect_sorted_rows

EDGE_SCHEMA = struct(node=LONG, parent=LONG)


def test_find_roots_handles_deep_chains_stars_and_cycles(spark):
    chain = [(n, n - 1) for n in range(1, 700)]
    star = [(n, 1000) for n in range(1001, 1400)]
    cycles = [
        (2000, 2000),
        (2001, 2002),
        (2002, 2003),
        (2003, 2001),
        (2004, 2003),
        (2005, 2004),
    ]
    assert collect_sorted_rows(
        find_roots(create_df(spark, EDGE_SCHEMA, chain + star + cycles))
    ) == [
        *((node, 0, node) for node, _ in chain),
        *((node, 1000, 1) for node, _ in star),
        *((node, None, None) for node, _ in cycles),
    ]


def test_connected_components_match_reference_implementation(spark):
    rng = random.Random(0)
    path = rng.sample(range(1000, 1060), 60)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    edges += [*zip(path, path[1:]), (500, 500), (501, 502), (502, 501)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    ]
    assert collect_sorted_rows(
        connected_components(create_df(spark, EDGE_SCHEMA, edges))
    ) == sort_rows(expected)
