"""Validate sketches against exact results and models against held-out data."""

import itertools
import math
import random
from bisect import bisect_left, bisect_right
from datetime import timedelta

import numpy as np
import pytest

from faultwatch.plans import estimates
from faultwatch.plans import sql_parts as sql
from faultwatch.plans.inputs import FORECAST_START, TRAINING_END
from tests.support import utc_time, run_sql, collect_sorted_rows, write_tables

CUTOFF = sql.instant(TRAINING_END)


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


def run_reference_query(data_dir, statement):
    return collect_sorted_rows(run_sql(data_dir, f"WITH {sql.CLEANED} {statement}"))


def test_percentile_rank_error_is_within_half_a_percent(spark, folder):
    groups = run_reference_query(
        folder,
        f"SELECT regional, scope, list_sort(list({sql.SERVICE_MINUTES})) FROM cleaned "
        "WHERE closed_at >= opened_at GROUP BY ALL",
    )
    estimated = collect_sorted_rows(estimates.approx_service_percentiles(spark, folder))
    assert [row[:3] for row in estimated] == [
        (*key, len(durations)) for *key, durations in groups
    ]
    for (*_, durations), row in zip(groups, estimated):
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:]):
            assert bisect_right(durations, value) >= math.floor(
                (quantile - 0.005) * len(durations)
            )
            assert bisect_left(durations, value) < math.ceil(
                (quantile + 0.005) * len(durations)
            )


def test_approx_distinct_group_counts_are_within_five_percent(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    exact_counts = run_reference_query(
        data_dir,
        f""", seen AS (SELECT DISTINCT regional, asset_group, {sql.day("opened_at")} AS day
                       FROM cleaned WHERE asset_group IS NOT NULL)
        SELECT d.regional, d.day, count(*) FILTER (s.day = d.day), count(DISTINCT asset_group)
        FROM (SELECT DISTINCT regional, day FROM seen) d JOIN seen s
            ON s.regional IS NOT DISTINCT FROM d.regional AND s.day BETWEEN d.day - 6 AND d.day
        GROUP BY ALL""",
    )
    estimated = collect_sorted_rows(estimates.approx_affected_groups(spark, data_dir))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact_counts]
    for row, exact_row in zip(estimated, exact_counts):
        assert row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_finds_frequent_groups_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    sizes = {"HEAVY": 15_000, "JUST IN": 500, "JUST OUT": 249} | {
        f"G{n}": 1 for n in range(34_251)
    }
    names = [name.lower() for name, size in sizes.items() for _ in range(size)] + [
        None,
        " ",
    ] * 900
    rows = list(enumerate(names))
    rows += [row for row in rows if row[1] == "just out"] * 3
    random.Random(0).shuffle(rows)
    frequent_groups = collect_sorted_rows(
        estimates.approx_frequent_groups(
            spark, write_tables(tmp_path, occurrences=rows)
        )
    )
    assert frequent_groups == [
        (name, pytest.approx(sizes[name], abs=125), 50_000)
        for name in ("HEAVY", "JUST IN")
    ]


def test_breach_model_meets_auc_threshold_and_is_calibrated(spark, folder):
    scored = estimates.sla_breach_model(spark, folder).toPandas()
    assert scored.breach_probability.between(0, 1).all()
    labelled = scored.dropna()
    breached = labelled.breached.astype(bool)
    mean_rank = labelled.breach_probability.rank()[breached].mean()
    assert (mean_rank - (breached.sum() + 1) / 2) / (~breached).sum() > 0.8
    assert labelled.breach_probability.mean() == pytest.approx(
        breached.mean(), abs=0.03
    )


def test_restoration_model_beats_median_baseline_and_upper_bound_is_calibrated(
    spark, folder
):
    [(median,)] = run_reference_query(
        folder,
        f"SELECT median({sql.SERVICE_MINUTES}) FROM cleaned "
        f"WHERE closed_at >= opened_at AND closed_at < {CUTOFF}",
    )
    scored = estimates.restoration_time_model(spark, folder).toPandas()
    assert scored.predicted_minutes.between(0, scored.upper_minutes).all()
    closed = scored.dropna()
    actual = closed.actual_minutes
    assert (actual - closed.predicted_minutes).abs().mean() < 0.85 * (
        actual - median
    ).abs().mean()
    assert 0.87 < (actual <= closed.upper_minutes).mean() < 0.93


def test_imputation_beats_median_baseline_and_preserves_observed_impacts(spark, folder):
    rows = run_sql(
        folder,
        f"WITH {sql.CLEANED} SELECT *, opened_at >= {CUTOFF} AS later "
        "FROM cleaned LEFT JOIN scored USING (occurrence_id)",
        scored=estimates.impact_imputation(spark, folder),
    ).to_pandas()
    is_observed = rows.impact >= 0
    assert (rows.imputed == ~is_observed).all()
    assert (
        rows.filled_impact == rows.impact.where(is_observed, rows.estimated_impact)
    ).all()
    held_out = rows[is_observed & rows.later]
    actual = np.log1p(held_out.impact)
    median = np.log1p(rows.impact[is_observed & ~rows.later].median())
    mae = (actual - np.log1p(held_out.estimated_impact)).abs().mean()
    assert mae < 0.35 * (actual - median).abs().mean()


def test_forecast_beats_constant_rate_baseline(spark, folder):
    start = sql.instant(FORECAST_START)
    totals = run_reference_query(
        folder,
        f"""SELECT regional, count(*) FILTER (opened_at < {start})
                   / (SELECT epoch({start} - min(opened_at)) / 3600 FROM cleaned),
                   count(*) FILTER (opened_at >= {start} AND opened_at < {start} + INTERVAL 7 DAY)
            FROM cleaned WHERE regional IS NOT NULL GROUP BY regional""",
    )
    forecast = estimates.occurrence_forecast(spark, folder).toPandas()
    assert len(forecast) == 168 * len(totals)
    assert dict(forecast.groupby("regional").actual_count.sum()) == {
        r: n for r, _, n in totals
    }
    baseline = forecast.regional.map({regional: rate for regional, rate, _ in totals})
    mae = (forecast.actual_count - forecast.forecast_count).abs().mean(skipna=False)
    assert mae < 0.9 * (forecast.actual_count - baseline).abs().mean()


def test_forecast_uses_full_history_and_is_robust_to_old_outlier(spark, tmp_path):
    def make_hourly_events(regional, start_weeks_ago, end_weeks_ago):
        hour_offsets = range(168 * end_weeks_ago + 1, 168 * start_weeks_ago + 1)
        return [
            (regional, FORECAST_START - timedelta(hours=offset))
            for offset in hour_offsets
        ]

    def forecast_weekly_totals(name, events):
        rows = [
            (n, "A", regional, None, 1, opened_at)
            for n, (regional, opened_at) in enumerate(events)
        ]
        data_dir = write_tables(tmp_path / name, occurrences=rows)
        forecast = estimates.occurrence_forecast(spark, data_dir)
        return dict(
            collect_sorted_rows(forecast.groupBy("regional").sum("forecast_count"))
        )

    history = make_hourly_events("STEADY", 20, 0) + make_hourly_events(
        "LONG AGO", 20, 12
    )
    expected = {"STEADY": 168, "LONG AGO": 168 * 8 / 20}
    baseline = forecast_weekly_totals("plain", history)
    assert baseline == pytest.approx(expected, rel=0.1)
    outlier = ("STEADY", FORECAST_START.replace(year=2020))
    assert forecast_weekly_totals("stray", [*history, outlier]) == pytest.approx(
        baseline, rel=0.02
    )


def test_rare_scope_retains_effect_among_ten_thousand_more_frequent_tokens(
    spark, tmp_path
):
    rng = random.Random(0)
    vocabulary = [
        "".join(letters) for letters in itertools.product("abcdefghij", repeat=4)
    ]

    def make_occurrence(occurrence_id, scope, impact):
        note = " ".join(rng.sample(vocabulary, 30)) if occurrence_id >= 0 else None
        return (
            occurrence_id,
            None,
            None,
            scope,
            impact,
            utc_time("08:00"),
            None,
            None,
            None,
            note,
        )

    rows = [make_occurrence(n, "local", 5) for n in range(40, 20_000)]
    rows += [make_occurrence(n, "substation", 5000) for n in range(40)]
    rows += [
        make_occurrence(-2, "local", None),
        make_occurrence(-1, "substation", None),
    ]
    imputed = estimates.impact_imputation(
        spark, write_tables(tmp_path, occurrences=rows)
    )
    (_, local_impact), (_, substation_impact) = collect_sorted_rows(
        imputed.where("imputed"), "occurrence_id", "filled_impact"
    )
    assert local_impact < 10 and substation_impact > 1000


def test_risk_clusters_are_compact_and_ordered_by_severity(spark, folder):
    groups = (
        estimates.group_risk_clusters(spark, folder)
        .toPandas()
        .sort_values("asset_group")
    )
    features = groups[["occurrence_count", "mean_impact", "mean_minutes"]].to_numpy()
    expected = run_reference_query(
        folder,
        f"""SELECT asset_group, count(*), coalesce(avg(impact) FILTER (impact > 0), 0),
                   coalesce(avg({sql.SERVICE_MINUTES}) FILTER (closed_at >= opened_at), 0)
            FROM cleaned WHERE asset_group IS NOT NULL GROUP BY ALL""",
    )
    np.testing.assert_allclose(features, [row[1:] for row in expected])

    log_features = np.log1p(features)
    cluster_ids = groups.cluster_id.to_numpy()
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    centroids = np.array(
        [points[cluster_ids == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert ((points - centroids[cluster_ids]) ** 2).sum() < 0.45 * (points**2).sum()
    assert (distances.argmin(axis=1) == cluster_ids).mean() > 0.95
    assert centroids[0].sum() < centroids[2].sum() < centroids[4].sum()


def test_predictions_have_no_target_leakage(spark, tmp_path):
    def generate_history(held_out_minutes):
        for i in range(200):
            opened_at = utc_time("00:00", day=18) + timedelta(hours=i)
            minutes = (
                10 + 50 * (i % 2) if opened_at < TRAINING_END else held_out_minutes
            )
            closed_at = opened_at + timedelta(minutes=minutes)
            yield i, "A", "N", ("local", "feeder")[i % 2], 1, opened_at, closed_at

    predictions = []
    for minutes in (900, -90_000):
        data_dir = write_tables(
            tmp_path / str(minutes), occurrences=generate_history(minutes)
        )
        scored = estimates.restoration_time_model(spark, data_dir)
        predictions.append(
            dict(collect_sorted_rows(scored, "occurrence_id", "predicted_minutes"))
        )
    assert predictions[0] == pytest.approx(predictions[1])
    assert predictions[0][198] < 20 < 40 < predictions[0][199]


@pytest.mark.parametrize("past_rows", [0, 2, 30])
def test_models_handle_sparse_or_constant_history_and_unseen_inputs(
    spark, tmp_path, past_rows
):
    rows = [
        (n, "A", "N", "local", 3, utc_time("08:00"), utc_time("09:00"))
        for n in range(past_rows)
    ]
    rows += [
        (98, None, None, None, None, utc_time("08:00", 26)),
        (99, "Z", "?", "?", -1, utc_time("08:00", 26)),
    ]
    data_dir = write_tables(tmp_path, occurrences=rows)
    risks = collect_sorted_rows(estimates.sla_breach_model(spark, data_dir))
    assert [(n, label, 0 <= risk <= 1) for n, label, risk in risks] == [
        (98, None, True),
        (99, None, True),
    ]
    forecast = collect_sorted_rows(
        estimates.occurrence_forecast(spark, data_dir), "forecast_count"
    )
    assert len(forecast) == (168 if past_rows else 0)
    assert all(0 <= count < math.inf for (count,) in forecast)
    clusters = collect_sorted_rows(
        estimates.group_risk_clusters(spark, data_dir), "cluster_id"
    )
    assert clusters == ([(0,), (1,)] if past_rows else [(0,)])
