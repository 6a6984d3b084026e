"""Reconstruct the observed or expected snapshots, alerts and metrics for each run in a calendar."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from faultwatch.functions.instants import elapsed_minutes
from faultwatch.functions.lifecycle import (
    BREACHED,
    DUE_SOON,
    SLA_MINUTES,
    WARNING_MINUTES,
    breach_timestamp,
    sla_deadline,
    is_unclosed_at,
)
from faultwatch.operators.alerts import format_alerts, format_breakdown
from faultwatch.operators.calendar import Contribution, RunCalendar
from faultwatch.operators.snapshots import (
    MEASURES,
    SNAPSHOT_KEYS,
    compute_delta_history,
    roll_up,
)
from faultwatch.primitives.joins import lookup_join
from faultwatch.session import checkpoint

_SCOPE_KEYS = (*SNAPSHOT_KEYS, "scope")


class RunAlerts(NamedTuple):
    """The formatted change ``messages`` for all runs, and the ``snapshot`` of the last run."""

    messages: DataFrame
    snapshot: DataFrame


def build_snapshots_per_run(
    occurrences: DataFrame,
    calendar: RunCalendar,
    keys: Sequence[str] = SNAPSHOT_KEYS,
    sla_minutes: int = SLA_MINUTES,
) -> DataFrame:
    """Build a snapshot for every reachable run, labelled with its ``run_id``."""
    overlapping = occurrences.where(calendar.overlaps_occurrence())
    totals = calendar.levels(
        overlapping, keys, _build_snapshot_contributions(sla_minutes)
    )
    snapshots = calendar.at_every_run(totals.where(col("open_count") > 0))
    return snapshots.withColumn("impact", _impact_or_null()).select(
        "run_id", *keys, *MEASURES
    )


def build_alerts_per_run(
    occurrences: DataFrame,
    calendar: RunCalendar,
    baseline: DataFrame,
    sla_minutes: int = SLA_MINUTES,
) -> RunAlerts:
    """Build alerts for every reachable run, comparing the first with the ``baseline`` snapshot.

    The occurrences are read eagerly. For a chronological calendar, cost scales with the number of
    changes rather than open keys times runs. That optimization does not apply to out-of-order
    runs, which fall back to building a snapshot per run.
    """
    if calendar.is_chronological():
        return _build_alerts_from_totals(
            _compute_scope_totals(occurrences, calendar, baseline, sla_minutes)
        )
    baseline = baseline.withColumn("run_id", lit(calendar.first_run_id))
    breakdowns = checkpoint(
        build_snapshots_per_run(occurrences, calendar, _SCOPE_KEYS, sla_minutes)
    )
    deltas = compute_delta_history(breakdowns, calendar.runs, baseline=baseline)
    messages = format_alerts(deltas, breakdowns, ["run_id", *SNAPSHOT_KEYS])
    return RunAlerts(
        lookup_join(messages, calendar.runs.select("run_id", "as_of"), ["run_id"]),
        roll_up(breakdowns.where(col("run_id") == calendar.last_run_id)),
    )


def find_sla_alert_runs(
    occurrences: DataFrame,
    calendar: RunCalendar,
    sla_minutes: int = SLA_MINUTES,
    warning_minutes: int = WARNING_MINUTES,
) -> DataFrame:
    """Find the first run that detects each occurrence in each SLA ``stage`` (due soon, breached).

    A run only detects occurrences that are loaded and still open at its timestamp, so either stage
    can be missed.
    """
    warning_at = breach_timestamp(sla_minutes - warning_minutes)
    breach_at = breach_timestamp(sla_minutes)

    def build_stage_interval(name: str, start: Column, end: Column) -> Column:
        since = greatest(start, "loaded_at").alias("since")
        return struct(lit(name).alias("stage"), since, end.alias("until"))

    stages = array(
        build_stage_interval(DUE_SOON, warning_at, least(breach_at, "closed_at")),
        build_stage_interval(BREACHED, breach_at, col("closed_at")),
    )
    intervals = occurrences.select(
        *_SCOPE_KEYS,
        "impact",
        sla_deadline(sla_minutes).alias("deadline"),
        inline(stages),
    )
    non_empty_intervals = intervals.where(
        col("until").isNull() | (col("since") < col("until"))
    )
    return calendar.with_first_run_during(non_empty_intervals).drop("since", "until")


def compute_count_deltas(occurrences: DataFrame, calendar: RunCalendar) -> DataFrame:
    """Return ``current_count`` and ``delta`` wherever a key's count differs from the prior run."""
    if calendar.is_chronological():
        # In chronological order, counts change exactly when the running totals do, so no
        # snapshots are needed.
        open_contribution = Contribution(
            col("opened_at"), col("closed_at"), {"current_count": lit(1)}
        )
        totals = calendar.levels(
            occurrences.where(calendar.overlaps_occurrence()),
            SNAPSHOT_KEYS,
            [open_contribution],
        )
        key_window = Window.partitionBy(*SNAPSHOT_KEYS).orderBy("as_of")
        previous_count = lag("current_count", default=0).over(key_window)
        changes = totals.withColumn("delta", col("current_count") - previous_count)
    else:
        deltas = compute_delta_history(
            build_snapshots_per_run(occurrences, calendar), calendar.runs
        )
        changes = deltas.where(col("delta") != 0)
    return changes.select("run_id", *SNAPSHOT_KEYS, "current_count", "delta")


def flapping_groups(occurrences: DataFrame, calendar: RunCalendar) -> DataFrame:
    """Count how often each key's count changed, reversed direction or fell to zero between runs."""
    # Each key changes at most once per run, so the number of runs bounds the window partition size.
    key_window = Window.partitionBy(*SNAPSHOT_KEYS).orderBy("run_id")
    is_increase = col("delta") > 0
    return (
        compute_count_deltas(occurrences, calendar)
        .withColumn("reversed", is_increase != lag(is_increase).over(key_window))
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            count("*").alias("change_count"),
            count_if("reversed").alias("reversals"),
            count_if(col("current_count") == 0).alias("clearings"),
        )
    )


def detection_delay(occurrences: DataFrame, calendar: RunCalendar) -> DataFrame:
    """Return the first run at which each occurrence was open and loaded, and the detection delay.

    Both are null if no run detected the occurrence.
    """
    candidates = calendar.with_next_run(
        occurrences, greatest("opened_at", "loaded_at"), "left"
    )
    is_detected = is_unclosed_at(col("as_of"))
    return candidates.select(
        "occurrence_id",
        "asset_group",
        when(is_detected, col("run_id")).alias("first_run_id"),
        when(is_detected, elapsed_minutes("opened_at", "as_of")).alias("delay_minutes"),
    )


def late_row_restatement(occurrences: DataFrame, calendar: RunCalendar) -> DataFrame:
    """Return the runs and keys that were undercounted because of late-arriving occurrences."""
    opened_at = col("opened_at")
    closed_at = col("closed_at")
    impact = col("impact")
    missed_measures = {
        "missed": lit(1),
        "impact": impact,
        "known_impacts": impact.isNotNull(),
    }
    totals = calendar.levels(
        occurrences.where(calendar.overlaps_occurrence()),
        SNAPSHOT_KEYS,
        [
            Contribution(opened_at, closed_at, {"true_count": lit(1)}),
            Contribution(opened_at, least(closed_at, "loaded_at"), missed_measures),
        ],
    )
    return calendar.at_every_run(totals.where(col("missed") > 0)).select(
        "run_id",
        *SNAPSHOT_KEYS,
        (col("true_count") - col("missed")).alias("seen_count"),
        "true_count",
        when(col("known_impacts") > 0, impact).alias("missed_impact"),
    )


def _build_snapshot_contributions(sla_minutes: int) -> list[Contribution]:
    opened_at = col("opened_at")
    closed_at = col("closed_at")
    impact = col("impact")
    open_measures = {
        "open_count": lit(1),
        "impact": impact,
        "known_impacts": impact.isNotNull(),
    }
    return [
        Contribution(opened_at, closed_at, open_measures),
        Contribution(breach_timestamp(sla_minutes), closed_at, {"breached": lit(1)}),
    ]


def _impact_or_null() -> Column:
    return when(col("known_impacts") > 0, col("impact"))


def _compute_scope_totals(
    occurrences: DataFrame, calendar: RunCalendar, baseline: DataFrame, sla_minutes: int
) -> DataFrame:
    """Compute running totals per scope, with baseline counts in ``carried`` from the first run."""
    baseline_count = col("carried")
    combined = occurrences.where(calendar.overlaps_occurrence()).unionByName(
        baseline.select(*SNAPSHOT_KEYS, col("open_count").alias("carried")),
        allowMissingColumns=True,
    )
    baseline_start = when(baseline_count.isNotNull(), calendar.earliest)
    baseline_contribution = Contribution(
        baseline_start, lit(None).cast("timestamp"), {"carried": baseline_count}
    )
    contributions = [*_build_snapshot_contributions(sla_minutes), baseline_contribution]
    totals = calendar.levels(
        combined, _SCOPE_KEYS, contributions, partition_by=SNAPSHOT_KEYS
    )
    return totals.withColumn("impact", _impact_or_null())


def _build_alerts_from_totals(totals: DataFrame) -> RunAlerts:
    """Build alerts by numbering each key's changes and forward-filling scope totals across them.

    A scope's totals are repeated only for the alerts that include them. The number after a key's
    last change represents the final snapshot. Each window partition has at most one row per scope
    and run, and no step requires an additional shuffle.
    """
    key_window = Window.partitionBy(*SNAPSHOT_KEYS).orderBy("as_of")
    scope_window = Window.partitionBy(*_SCOPE_KEYS).orderBy("as_of")
    current_run_window = key_window.rangeBetween(Window.currentRow, Window.currentRow)
    all_runs_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    delta = col("delta")
    change_no = col("change_no")
    report_no = col("shown_at")
    net_count = col("open_count") - col("carried")
    is_change = (delta != 0) & ~col("as_of").eqNullSafe(col("row_before"))
    first_report_no = when(delta != 0, change_no).otherwise(change_no + 1)
    numbered = (
        totals.withColumn(
            "step", net_count - lag(net_count, default=0).over(scope_window)
        )
        .select(
            "*",
            F.sum("step").over(current_run_window).alias("delta"),
            lag("as_of").over(key_window).alias("row_before"),
        )
        .select(
            "*",
            count_if(is_change).over(key_window).alias("change_no"),
            count_if(is_change).over(all_runs_window).alias("changes"),
        )
        .withColumn(
            "last",
            coalesce(lead(first_report_no).over(scope_window) - 1, col("changes") + 1),
        )
    )
    last_report_no = when(col("open_count") > 0, col("last")).otherwise(change_no)
    exploded = numbered.where(first_report_no <= last_report_no).withColumn(
        "shown_at", explode(sequence(first_report_no, last_report_no))
    )
    run_aggregates = (
        F.max(when(report_no == change_no, col(name))).alias(name)
        for name in ("run_id", "as_of", "delta")
    )
    reports = checkpoint(
        format_breakdown(exploded, [*SNAPSHOT_KEYS, "shown_at"], *run_aggregates)
    )
    final_snapshot = reports.where(delta.isNull()).withColumnRenamed(
        "current_count", "open_count"
    )
    return RunAlerts(
        reports.dropna(subset="delta").drop("shown_at"),
        final_snapshot.select(*SNAPSHOT_KEYS, *MEASURES),
    )
