import pytest
from pyspark.sql.functions import col, lit, when

from faultwatch.operators.occurrences import get_critical_occurrences
from faultwatch.primitives.joins import RangeJoinGrid, as_of_join, lookup_join
from faultwatch.schemas import LONG, STRING, struct
from tests.support import get_executed_plan, create_df, collect_sorted_rows


@pytest.fixture
def skewed_rows(spark, configure):
    """Lower the AQE skew thresholds and return a DataFrame with a third of its rows on one key."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    row_id = col("id")
    group = when(row_id % 3 == 0, 0).otherwise(row_id % 1000).cast("string")
    return spark.range(60_000).select(
        row_id.alias("occurrence_id"), group.alias("asset_group")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_between_aggregations_uses_skew_join(skewed_rows, how):
    counts_df = skewed_rows.groupBy("asset_group").count()
    joined_df = lookup_join(skewed_rows, counts_df, ["asset_group"], how)
    assert "skew=true" in get_executed_plan(joined_df.groupBy("asset_group").max())


def test_sheet_too_large_to_broadcast_uses_skew_join(skewed_rows):
    groups = skewed_rows.select("asset_group").distinct()
    plan = get_executed_plan(
        get_critical_occurrences(skewed_rows, groups).groupBy().count()
    )
    assert "skew=true" in plan
    assert "Broadcast" not in plan


def test_lookup_matches_null_keys(spark):
    df = create_df(spark, struct(key=STRING, row=LONG), [(None, 1), ("", 2), ("a", 3)])
    lookup_df = create_df(
        spark, struct(key=STRING, value=LONG), [(None, 10), ("a", 30)]
    )
    assert collect_sorted_rows(lookup_join(df, lookup_df, ["key"], "left")) == [
        (None, 1, 10),
        ("", 2, None),
        ("a", 3, 30),
    ]


def test_as_of_join_is_inclusive_and_breaks_ties_by_highest_id(spark):
    rows = [("a", 4, 1), ("a", 5, 2), ("a", 8, 3), ("b", 9, 4)]
    events = [("a", 5, 70), ("a", 5, 71), ("a", 9, 10)]
    joined_df = as_of_join(
        create_df(spark, struct(key=STRING, time=LONG, row=LONG), rows),
        create_df(spark, struct(key=STRING, since=LONG, event=LONG), events),
        ["key"],
        ("time", "row"),
        ("since", "event"),
    )
    assert collect_sorted_rows(joined_df, "row", "event") == [
        (1, None),
        (2, 71),
        (3, 71),
        (4, None),
    ]


def test_interval_cell_count_is_bounded_by_grid_size(spark):
    cells = RangeJoinGrid(range(-50, 10**15, 10**14)[:10]).cells(
        lit(-(2**62)), lit(None)
    )
    assert spark.range(1).select(cells).count() <= 11


def test_outliers_do_not_inflate_grid_cells(spark):
    values = [-(10**15), *range(350), *range(10**15, 10**15 + 350)]
    points = create_df(spark, struct(point=LONG), [(value,) for value in values])
    cell = RangeJoinGrid.spanning(points, col("point")).cell(col("point"))
    assert collect_sorted_rows(points.select("point", cell)) == list(
        zip(values, range(len(values)))
    )
