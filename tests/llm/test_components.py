import random

from faultwatch.llm.components import connected_components


def reference_component_ids(edges) -> dict[int, int]:
    parents = {}

    def find_root(node):
        while parents.setdefault(node, node) != node:
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def test_components_match_union_find_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(2)
    chain = rng.sample(range(-200, 200), 400)
    edges = [*zip(chain, chain[1:]), *((999, n) for n in range(500, 900)), (7000, 7000)]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(300)
    ]
    rng.shuffle(edges)
    adjacency_df = spark.createDataFrame(
        [(a, [b]) for a, b in edges], "node long, neighbours array<long>"
    )
    expected = {
        node: root
        for node, root in reference_component_ids(edges).items()
        if node != root
    }
    assert sorted(connected_components(adjacency_df).collect()) == sorted(
        expected.items()
    )
