import random
from collections import Counter, defaultdict

import pytest

from faultwatch.primitives import ordered as scans
from faultwatch.schemas import LONG, STRING, struct
from tests.support import create_df, sort_rows, collect_sorted_rows

SCHEMA = struct(key=STRING, position=LONG, value=LONG)


@pytest.fixture(scope="module")
def rows():
    choice = random.Random(0).choice
    keys = ["heavy"] * 40 + [None] * 20 + [f"light {n}" for n in range(60)]
    # Positions are highly skewed, so fixed-width slices would be unbalanced.
    return [(choice(keys), n**7, choice([None, None, -3, 1, n])) for n in range(400)]


def group_sequences_by_key(rows, keyed=True):
    by_key = defaultdict(list)
    for row in rows:
        by_key[row[0] if keyed else None].append(row)
    return by_key.values()


@pytest.mark.parametrize(
    ("keys", "limit"), [(["key"], 1000), (["key"], 10), (["key"], 2), ([], 1000)]
)
def test_scans_match_reference_implementation(spark, configure, rows, keys, limit):
    configure({scans.SKEW_THRESHOLD_CONF: limit})
    expected = []
    for sequence in group_sequences_by_key(rows, keyed=bool(keys)):
        for index, row in enumerate(sequence):
            preceding, cumulative, following = (
                [value for _, _, value in frame if value is not None]
                for frame in (
                    sequence[:index],
                    sequence[: index + 1],
                    sequence[index + 1 :],
                )
            )
            sums = [sum(frame) if frame else None for frame in (cumulative, following)]
            nearest = [
                next(iter(frame), None)
                for frame in (cumulative[::-1], preceding[::-1], following)
            ]
            expected.append((*row, *sums, max(preceding, default=None), *nearest))

    scanned = scans.prepare_ordered(
        create_df(spark, SCHEMA, rows), keys, ["position"]
    ).scan(
        total=scans.running_sum("value"),
        rest=scans.remaining_sum("value"),
        highest=scans.previous_max("value"),
        latest=scans.latest_value("value"),
        previous=scans.previous_value("value"),
        following=scans.next_value("value"),
    )
    assert collect_sorted_rows(scanned.rows()) == sort_rows(expected)


def test_skewed_keys_are_split_into_small_slices(spark, configure, rows):
    configure({scans.SKEW_THRESHOLD_CONF: 20})
    sliced_df = scans.prepare_ordered(
        create_df(spark, SCHEMA, rows), ["key"], ["position"]
    ).sliced
    slice_sizes = Counter(collect_sorted_rows(sliced_df, "key", "_slice"))
    assert {key for key, _ in slice_sizes} == {"heavy", None}
    assert max(slice_sizes.values()) <= len(rows) / 16


def test_trailing_values_span_block_boundaries(spark, rows):
    filled_rows = [(key, position, value or 0) for key, position, value in rows]
    expected = [
        (*row, [value for _, _, value in sequence[max(index - 3, 0) : index]])
        for sequence in group_sequences_by_key(filled_rows)
        for index, row in enumerate(sequence)
    ]
    ordered = scans.prepare_ordered(
        create_df(spark, SCHEMA, filled_rows), ["key"], ["position"]
    )
    trailing_df = scans.with_trailing_values(
        ordered, "value", 3, "earlier", block_rows=4
    )
    assert collect_sorted_rows(trailing_df) == sort_rows(expected)


def test_all_keys_above_threshold_are_treated_as_skewed(spark, configure, rows):
    configure({scans.SKEW_THRESHOLD_CONF: 2})
    non_skewed_df, skewed_df = scans.split_skewed_keys(
        create_df(spark, SCHEMA, rows), ["key"]
    )
    key_counts = Counter(key for key, _, _ in rows)
    assert collect_sorted_rows(skewed_df) == sort_rows(
        row for row in rows if key_counts[row[0]] > 2
    )
    assert collect_sorted_rows(non_skewed_df) == sort_rows(
        row for row in rows if key_counts[row[0]] <= 2
    )
