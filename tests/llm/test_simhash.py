import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from faultwatch.llm import queries
from faultwatch.llm.pigeonhole import (
    allocate_thresholds,
    group_correlated_bits,
    hamming_neighbours,
    choose_partition_count,
)
from faultwatch.llm.simhash import drop_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    build_corpus,
    create_docs_from_rows,
    write_documents,
)
from tests.llm.test_components import reference_component_ids
from tests.support import collect_sorted_rows


def reference_fingerprint(text) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def test_simhash_classes_match_brute_force(spark, tmp_path, documents):
    long_text = max((row["text"] for row in documents[:50]), key=len)
    near_duplicates = [
        f"{long_text} {' '.join(map(str, range(n, 4 * n)))}" for n in range(30)
    ]
    very_long_text = " ".join(map(str, range(70_000)))
    texts = [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        very_long_text,
        *(row["text"] for row in documents[:200]),
    ]
    fingerprints = [reference_fingerprint(text) for text in texts]
    pairs = itertools.combinations(range(len(texts)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)

    roots = reference_component_ids(edges)
    result_df = queries.simhash_duplicates(
        spark, write_documents(tmp_path, build_corpus(texts))
    )
    assert collect_sorted_rows(result_df) == [
        (i, f"{bits:016x}", roots.get(i, i), roots.get(i, i) == i)
        for i, bits in enumerate(fingerprints)
    ]


@pytest.mark.parametrize(
    "max_distance, partitions", [(0, None), (2, 2), (2, 3), (3, None), (2, 5)]
)
def test_hamming_neighbours_finds_all_pairs_with_skewed_keys(
    spark, max_distance, partitions
):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(3)]
    skewed_values = {centres[0] ^ rng.getrandbits(11) << 53 for _ in range(500)}
    perturbed_values = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for centre in centres * 100
    }
    values = list(
        skewed_values | perturbed_values | {rng.getrandbits(64) for _ in range(200)}
    )
    signed_values = np.array(values, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        list(enumerate(signed_values)), "node long, fingerprint long"
    )

    neighbours_df = hamming_neighbours(
        fingerprints_df, max_distance, partitions=partitions, list_rows=16
    )
    assert {
        (neighbour, row.node)
        for row in neighbours_df.collect()
        for neighbour in row.neighbours
    } == {
        (a, b)
        for a, b in itertools.combinations(range(len(values)), 2)
        if (values[a] ^ values[b]).bit_count() <= max_distance
    }


def test_threshold_allocation_minimizes_cost_with_full_recall():
    costs = np.random.default_rng(0).exponential(size=(3, 4, 50)).cumsum(axis=1)
    costs -= costs[:, :1]
    valid_allocations = [
        t for t in itertools.product(range(-1, 3), repeat=3) if sum(t) == 0
    ]
    actual = [tuple(thresholds) for thresholds in allocate_thresholds(list(costs)).T]
    assert len(set(actual)) > 3
    assert actual == [
        min(
            valid_allocations,
            key=lambda t: sum(costs[p, t[p] + 1, query] for p in range(3)),
        )
        for query in range(50)
    ]


def test_correlated_bits_share_a_partition():
    correlation = np.eye(64)
    correlated_bits = list(range(0, 64, 4))
    correlation[np.ix_(correlated_bits, correlated_bits)] = -0.9
    groups = group_correlated_bits(correlation, 3)
    assert sorted(np.concatenate(groups)) == list(range(64))
    assert set(correlated_bits) <= set(groups[0])


def test_larger_corpus_uses_fewer_bit_partitions():
    assert (
        choose_partition_count(10**6, 2),
        choose_partition_count(10**10, 2),
    ) == (3, 2)


def test_drop_near_duplicates_keeps_one_document_per_group(spark):
    pairs = [
        (5, "A b c d"),
        (2, "a  B c\nd"),
        (2, "a  B c\nd"),
        (None, "x y"),
        (7, None),
        (8, " "),
    ]
    docs = create_docs_from_rows(
        spark, [dict(doc_id=doc_id, text=text) for doc_id, text in pairs]
    )
    assert collect_sorted_rows(drop_near_duplicates(docs), "doc_id") == [(2,), (7,)]
