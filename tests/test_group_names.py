import random

import pytest

from faultwatch import schemas
from faultwatch.operators.group_names import group_name_clusters, group_name_suggestions
from faultwatch.primitives import spelling
from faultwatch.primitives.spelling import (
    generate_candidate_pairs,
    find_nearest_within_two_edits,
    find_one_edit_edges,
)
from faultwatch.schemas import STRING, struct
from tests.support import create_df, sort_rows, collect_sorted_rows

TEXT_SCHEMA = struct(text=STRING)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def generate_misspellings(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    texts = set()
    while len(texts) < count:
        text = rng.choice(["", "AB", "AABBA🌄", "ABÉ🌄BBAAB", "BABAÉÉ ABBA🌄AABAB"])
        for _ in range(rng.randrange(4)):
            position = rng.randint(0, len(text))
            delete_count = rng.randrange(2)
            text = (
                text[:position]
                + rng.choice(["", *"ABÉ🌄"])
                + text[position + delete_count :]
            )
        texts.add(text)
    return sorted(texts)


def reference_components(edges) -> dict:
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return components


@pytest.mark.parametrize(("long_text", "partners"), [(100, 16), (8, 16), (8, 1)])
def test_find_nearest_matches_brute_force(spark, monkeypatch, long_text, partners):
    monkeypatch.setattr(spelling, "MAX_PARTNERS", partners)
    queries = generate_misspellings(1, 250)
    candidates = generate_misspellings(2, 40)
    nearest = {
        query: min((edit_distance(query, c), c) for c in candidates)
        for query in queries
    }
    matches_df = find_nearest_within_two_edits(
        create_df(spark, TEXT_SCHEMA, [(query,) for query in queries]),
        create_df(
            spark,
            struct(*TEXT_SCHEMA, label=STRING),
            [(text, text) for text in candidates],
        ),
        long_text,
    )
    assert collect_sorted_rows(matches_df) == sort_rows(
        (q, label, d) for q, (d, label) in nearest.items() if d <= 2
    )


def test_candidate_pairs_are_bounded_for_long_names_with_shared_prefix(spark):
    rng = random.Random(4)
    lengths = [32] + [10] * 300
    prefix, *suffixes = ("".join(rng.choices("ABCDEFGHIJKLMNOP", k=n)) for n in lengths)
    candidates_df = create_df(
        spark,
        struct(*TEXT_SCHEMA, label=STRING),
        [(prefix + suffix,) * 2 for suffix in suffixes],
    )
    queries_df = create_df(
        spark, TEXT_SCHEMA, [(prefix + suffix[:4] + suffix[5:],) for suffix in suffixes]
    )
    assert (
        300
        <= generate_candidate_pairs(queries_df, candidates_df, long_text=20)
        .distinct()
        .count()
        < 2 * 300
    )


def test_one_edit_edges_yield_same_components_as_brute_force(spark):
    texts = generate_misspellings(3, 150)
    edges = collect_sorted_rows(
        find_one_edit_edges(create_df(spark, TEXT_SCHEMA, [(text,) for text in texts]))
    )
    assert reference_components(edges) == reference_components(
        (a, b) for a in texts for b in texts if edit_distance(a, b) == 1
    )


@pytest.fixture
def names(spark):
    observed_names = [
        "SÃO JOÃO",
        "SAO JOAO",
        "SAO JOAO",
        "SAO JOA",
        "SA JOA",
        "VALA",
        "OUTRO LUGAR",
        None,
    ]
    criticality_rows = [
        ("são joão", "NÃO"),
        ("VILA", "SIM"),
        ("VELA", None),
        (None, "SIM"),
    ]
    occurrences = create_df(
        spark, struct(asset_group=STRING), [(name,) for name in observed_names]
    )
    return occurrences, create_df(spark, schemas.CRITICALITY, criticality_rows)


def test_suggestions_ignore_accents_and_flags(names):
    assert collect_sorted_rows(group_name_suggestions(*names)) == [
        ("SA JOA", "SÃO JOÃO", 2, 1),
        ("SAO JOA", "SÃO JOÃO", 1, 1),
        ("SAO JOAO", "SÃO JOÃO", 0, 2),
        ("VALA", "VELA", 1, 1),
    ]


def test_clusters_are_transitive_and_use_most_frequent_name(names):
    assert collect_sorted_rows(group_name_clusters(*names)) == [
        ("OUTRO LUGAR", "OUTRO LUGAR", 1),
        *(
            (name, "SAO JOAO", 4)
            for name in ("SA JOA", "SAO JOA", "SAO JOAO", "SÃO JOÃO")
        ),
        *((name, "VALA", 3) for name in ("VALA", "VELA", "VILA")),
    ]
