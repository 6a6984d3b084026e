"""Boundary condition tests with hand-calculated expected results."""

from datetime import date, timedelta

import pytest

from faultwatch.plans.catalog import QUERIES
from faultwatch.primitives.graph import find_ancestor_edges
from faultwatch.schemas import LONG, struct
from tests.support import utc_time, create_df, collect_sorted_rows, write_tables

ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def query(spark, tmp_path):
    """Return a function that runs a query over the given tables with group A marked critical."""

    def run_query(name, *columns, **tables):
        data_dir = write_tables(tmp_path, criticality=[("A", "SIM")], **tables)
        return collect_sorted_rows(QUERIES[name](spark, data_dir), *columns)

    return run_query


def make_outages(*intervals):
    """Build group A occurrences from (opened_at, closed_at, impact[, loaded_at]) tuples."""
    return [
        (
            occurrence_id,
            "A",
            "N",
            "local",
            impact,
            opened_at,
            closed_at,
            *(loaded_at or [opened_at]),
        )
        for occurrence_id, (opened_at, closed_at, impact, *loaded_at) in enumerate(
            intervals, start=1
        )
    ]


def runs(*times):
    return [
        (run_id, utc_time(time), True) for run_id, time in enumerate(times, start=1)
    ]


def test_cooldown_expires_at_six_hours_and_is_not_extended_by_suppressed_alerts(query):
    timestamps = [
        utc_time("00:00"),
        utc_time("00:00"),
        utc_time("06:00") - ONE_MICROSECOND,
        utc_time("06:00"),
        utc_time("12:00") - ONE_MICROSECOND,
    ]
    outbox = [
        (alert_id, 1, "change", "N", "A", "", time)
        for alert_id, time in zip("abcde", timestamps)
    ]
    assert query("alert_cooldown", outbox=outbox) == [
        ("a", True, None),
        ("b", False, "a"),
        ("c", False, "a"),
        ("d", True, None),
        ("e", False, "d"),
    ]


def test_episodes_merge_adjacent_intervals_and_split_on_microsecond_gap(query):
    outages = make_outages(
        (utc_time("01:00"), utc_time("02:00"), 1),
        (utc_time("02:00"), utc_time("03:00"), 2),
        (utc_time("03:00") + ONE_MICROSECOND, None, None),
        (utc_time("00:30"), utc_time("00:30"), 9),
    )
    assert query("outage_episodes", occurrences=outages) == [
        ("A", utc_time("01:00"), utc_time("03:00"), 2, 3),
        ("A", utc_time("03:00") + ONE_MICROSECOND, None, 1, None),
    ]


def test_simultaneous_close_and_open_does_not_increase_peak(query):
    outages = make_outages(
        (utc_time("01:00"), utc_time("03:00"), 1),
        (utc_time("02:00"), utc_time("04:00"), 2),
        (utc_time("03:00"), utc_time("05:00"), 4),
    )
    assert query("peak_open_occurrences", occurrences=outages) == [
        ("N", 2, utc_time("02:00"), 3)
    ]


def test_run_includes_row_loaded_exactly_at_run_time(query):
    outages = make_outages(
        (utc_time("01:00"), None, 7, utc_time("04:00")),
        (utc_time("02:00"), utc_time("04:00"), 1),
    )
    restatements = query(
        "late_row_restatement", occurrences=outages, monitor_runs=runs("02:00", "04:00")
    )
    assert restatements == [(1, "N", "A", 1, 2, 7)]


def test_flapping_counts_reversals_across_unchanged_runs(query):
    outages = make_outages(
        (utc_time("01:00"), utc_time("03:00"), 1),
        (utc_time("05:00"), None, 1),
        (utc_time("06:00"), utc_time("06:30"), 1),
    )
    calendar = runs("01:00", "02:00", "03:00", "04:00", "05:00", "06:00")
    # Open occurrence counts per run: 1, 1, 0, 0, 1, 2.
    flapping_stats = query(
        "flapping_groups", occurrences=outages, monitor_runs=calendar
    )
    assert flapping_stats == [("N", "A", 4, 2, 1)]


def test_customer_hours_split_at_midnight_with_exclusive_end(query):
    outages = make_outages(
        (utc_time("23:00", 14), utc_time("00:30"), 10),
        (utc_time("22:00"), utc_time("00:00", 16), 3),
    )
    assert query("customer_hours_daily", occurrences=outages) == [
        ("A", date(2024, 1, 14), 1, 10.0),
        ("A", date(2024, 1, 15), 2, 11.0),
    ]


def test_group_is_not_major_when_preceding_impact_share_is_exactly_eighty_percent(
    query,
):
    impacts = {"X": 50, "Y": 30, "A": 15, "Z": 5}
    rows = [
        (n, name, "N", "local", impact)
        for n, (name, impact) in enumerate(impacts.items())
    ]
    review = query(
        "criticality_review", "impact_rank", "asset_group", "advice", occurrences=rows
    )
    assert review == [
        (1, "X", "add"),
        (2, "Y", "add"),
        (3, "A", "review"),
        (4, "Z", "keep"),
    ]


def test_source_outage_spans_missing_runs_and_ends_on_successful_retry(query):
    attempts = [
        (1, "01:00", "failed"),
        (4, "02:00", "failed"),
        (5, "03:00:59", "failed"),
    ]
    attempts += [(5, "03:05", "ok"), (6, "04:00", "failed")]
    audit = [
        (run_id, utc_time(time), "east", "extract", status)
        for run_id, time, status in attempts
    ]
    assert query("source_outages", run_audit=audit) == [
        ("east", 1, 2, utc_time("01:00"), utc_time("03:00:59"), 120),
        ("east", 6, 1, utc_time("04:00"), None, None),
    ]


def test_sla_stages_begin_at_361_and_481_whole_minutes_and_alert_once(query):
    outages = make_outages(
        (utc_time("00:00"), None, 1),
        (utc_time("00:00"), utc_time("08:01"), 2),
        (utc_time("00:00"), None, 4, utc_time("09:00")),
    )
    calendar = runs("06:00:59", "06:01", "08:00:59", "08:01", "09:00")
    columns = ("run_id", "stage", "occurrence_count", "impact", "first_deadline")
    assert query(
        "sla_alerts", *columns, occurrences=outages, monitor_runs=calendar
    ) == [
        (2, "due_soon", 2, 3, utc_time("08:00")),
        (4, "breached", 1, 1, utc_time("08:00")),
        (5, "breached", 1, 4, utc_time("08:00")),
    ]


def test_continuity_splits_hours_by_month_and_uses_customer_count_effective_on_boundary(
    query,
):
    new_year = utc_time("00:00", day=1)
    outages = make_outages(
        (new_year - timedelta(hours=2), utc_time("03:00", day=1), 10),
        (utc_time("23:00", day=31), None, 5),
    )
    customer_counts = [
        (1, "a", new_year, 7),
        (2, "a", new_year, 50),
        (3, "a", utc_time("00:00"), 0),
    ]
    assert query(
        "continuity_indices", occurrences=outages, group_customers=customer_counts
    ) == [
        ("A", date(2023, 12, 1), None, 10, 20.0, None, None),
        ("A", date(2024, 1, 1), 50, 5, 35.0, 0.7, 0.1),
    ]


def test_traverses_only_ancestors_of_start_nodes(spark):
    edges = [(1, 2), (10, 11), (11, 12), (12, 13), (13, 14), (20, 11)]
    edges_df = create_df(spark, struct(node=LONG, parent=LONG), edges)

    def collect_ancestor_edges(node):
        return collect_sorted_rows(
            find_ancestor_edges(
                create_df(spark, struct(node=LONG), [(node,)]), edges_df
            )
        )

    assert collect_ancestor_edges(1) == [(1, 2)]
    assert collect_ancestor_edges(10) == edges[1:5]
