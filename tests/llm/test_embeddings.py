import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from faultwatch.llm import embeddings
from faultwatch.llm.embeddings import CollisionSearch, cluster_embeddings
from tests.llm.test_components import reference_component_ids
from tests.support import collect_sorted_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def create_embeddings_df(spark, vectors, labels):
    columns = {
        "vec_id": np.arange(len(vectors)),
        "embedding": list(vectors),
        "label": labels,
    }
    return spark.createDataFrame(pa.table(columns))


@pytest.mark.parametrize(
    "shape", [{}, {"block_rows": 64}, {"block_rows": 64, "cell_bits": 3}]
)
def test_degrees_and_components_match_brute_force(spark, shape):
    rng = np.random.default_rng(6)
    centres = l2_normalize(rng.normal(size=(60, 32)))[
        np.r_[rng.integers(60, size=400), [0] * 400]
    ]
    noise_scale = np.r_[[0.05] * 600, [0.01] * 200][:, None]
    vectors = (centres + noise_scale * rng.normal(size=centres.shape)) * rng.uniform(
        1, 9
    )
    vectors = np.vstack([vectors, vectors[:40]])
    labels = np.arange(len(vectors)) % 2
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    edges = np.argwhere(np.triu(adjacency, 1)).tolist()
    degrees = Counter(np.ravel(edges))
    roots = reference_component_ids(edges)

    search = CollisionSearch(recall=1 - 1e-7, **shape)
    assert collect_sorted_rows(
        cluster_embeddings(create_embeddings_df(spark, vectors, labels), search)
    ) == [
        (i, degrees[i], roots.get(i, i), roots.get(i, i) == i)
        for i in range(len(vectors))
    ]


@pytest.mark.parametrize("cell_bits", [None, 4])
def test_high_recall_and_no_false_positives_at_threshold(spark, cell_bits):
    rng = np.random.default_rng(7)
    base = l2_normalize(rng.normal(size=(2000, 64)))
    orthogonal = rng.normal(size=(2000, 64))
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * base).sum(axis=1, keepdims=True) * base
    )
    cosines = np.repeat([0.930001, 0.929999], 1000)[:, None]
    vectors = np.vstack([base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal])

    search = CollisionSearch(cell_bits=cell_bits)
    result_df = cluster_embeddings(
        create_embeddings_df(spark, vectors, np.zeros(4000, int)), search
    )
    degrees = np.array(collect_sorted_rows(result_df, "vec_id", "n_links"))[:, 1]
    assert degrees[:1000].mean() >= 0.99
    assert not degrees[1000:2000].any()


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    def fail_if_called(tile, search):
        raise AssertionError("pairs were compared")

    monkeypatch.setattr(embeddings, "_search_tile", fail_if_called)
    vectors = 1 + np.random.default_rng(9).normal(scale=0.02, size=(50_000, 16))
    result_df = cluster_embeddings(
        create_embeddings_df(spark, vectors, np.zeros(len(vectors), int))
    )
    assert set(collect_sorted_rows(result_df, "n_links", "component_id")) == {
        (len(vectors) - 1, 0)
    }


def test_collision_counting_prunes_most_unrelated_pairs():
    vectors = l2_normalize(np.random.default_rng(8).normal(size=(1000, 64)))
    batches = CollisionSearch().candidates(vectors[:500], vectors[500:])
    assert np.vstack([candidate_mask for _, candidate_mask in batches]).mean() < 0.002


def test_comparisons_per_vector_grow_sublinearly_with_group_size():
    def pairs_per_vector(num_rows):
        bits, splits = CollisionSearch().splitting(num_rows)
        return splits * num_rows / 2**bits

    assert pairs_per_vector(10**9) < 5 * pairs_per_vector(10**6)


def test_invalid_vectors_have_no_neighbours(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(vector, 1) for vector in invalid_vectors * 2] + [([1.0, 1.0], None)] * 2
    rows += [([1.0, 1.0], 2), ([1.0, 1.0, 0.0], 1)]
    num_isolated = len(rows)
    rows += [
        ([1.0, 1.0], 1),
        ([1e300, 1e300], 1),
        ([1e-300, 1e-300], 1),
        ([1.0, 1.0], 1),
    ]
    rows_with_ids = [(None, [1.0, 1.0], 1), *((i, *row) for i, row in enumerate(rows))]
    assert collect_sorted_rows(
        cluster_embeddings(spark.createDataFrame(rows_with_ids, EMBEDDING_SCHEMA))
    ) == [
        (None, 0, None, True),
        *((i, 0, i, True) for i in range(num_isolated)),
        *(
            (i, 3, num_isolated, i == num_isolated)
            for i in range(num_isolated, len(rows))
        ),
    ]


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    rows = [(1, [1.0], 1, "x", "y")] * 2
    vectors_df = spark.createDataFrame(
        rows, f"{EMBEDDING_SCHEMA}, id string, kept string"
    )
    assert collect_sorted_rows(cluster_embeddings(vectors_df)) == [(1, 1, 1, True)] * 2
    assert cluster_embeddings(vectors_df.limit(0)).count() == 0
