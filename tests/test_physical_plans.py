"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from faultwatch.jobs.landing import deduplicate_and_partition_by_date
from faultwatch.operators.occurrences import normalize_keys
from faultwatch.plans.catalog import QUERIES
from faultwatch.sources import extracts
from faultwatch.sources.tables import read_table
from tests.support import get_executed_plan


@pytest.fixture
def plan(spark, data_root, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    return lambda name: get_executed_plan(
        QUERIES[name](spark, str(data_root / "sf0.001"))
    )


def test_snapshot_scan_uses_predicate_pushdown_and_column_pruning(plan):
    [scan] = [
        line
        for line in plan("build_snapshot").splitlines()
        if "occurrences.parquet" in line
    ]
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(opened_at.*GreaterThan\(closed_at", scan
    )
    columns = re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])
    assert set(columns) == {
        "occurrence_id",
        "asset_group",
        "regional",
        "impact",
        "opened_at",
        "closed_at",
    }


@pytest.mark.parametrize("name", ["snapshot_delta", "format_alerts"])
def test_snapshot_comparison_uses_single_scan(plan, name):
    assert sum("occurrences.parquet" in line for line in plan(name).splitlines()) == 1


def test_landing_uses_single_shuffle(spark, data_root):
    df = read_table(spark, str(data_root / "sf0.001"), "occurrences")
    assert (
        get_executed_plan(deduplicate_and_partition_by_date(df)).count("Exchange") == 1
    )


def test_top_ten_limit_is_applied_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .*, 10, Partial", plan("dispatch_priority"))


@pytest.mark.parametrize(
    "name",
    [
        "detection_delay",
        "late_row_restatement",
        "silent_runs",
        "group_name_suggestions",
    ],
)
def test_range_and_similarity_matches_are_equi_joins(plan, name):
    assert not re.search("CartesianProduct|NestedLoopJoin", plan(name))


def test_filter_on_normalized_key_does_not_repeat_normalization(spark, data_root):
    raw_df = read_table(spark, str(data_root / "sf0.001"), "occurrences", "asset_group")
    assert (
        get_executed_plan(normalize_keys(raw_df).dropna()).count("regexp_replace(") == 1
    )


def test_filter_on_parsed_lines_does_not_repeat_parsing(spark, data_root):
    lines = read_table(spark, str(data_root / "sf0.001"), "extract_lines")
    valid_df = extracts.get_valid_records(extracts.parse_extract_lines(lines))
    assert get_executed_plan(valid_df).count("regexp_extract_all(") == 1
