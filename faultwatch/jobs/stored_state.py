"""Read the fleet's state files, auditing each corrupt file encountered as a failure."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from faultwatch.operators.snapshots import SNAPSHOT_KEYS, compute_delta_history
from faultwatch.primitives.joins import lookup_join
from faultwatch.primitives.ordered import prepare_ordered, next_value, previous_value
from faultwatch.session import materialize
from faultwatch.sources import state_files
from faultwatch.storage.audit import AuditLog


def load_states(files: DataFrame, before: datetime, audit: AuditLog) -> DataFrame:
    """Return each source's last committed snapshot entries, or a status row if there are none."""
    states = materialize(state_files.get_latest_state(files, before))
    audit.append(state_files.build_corruption_audit_rows(states))
    return state_files.explode_state_entries(states)


def compare_states(files: DataFrame, audit: AuditLog) -> DataFrame:
    """Return the deltas between each source's consecutive snapshots, skipping corrupt ones."""
    states = materialize(state_files.get_state_per_run(files))
    audit.append(state_files.build_corruption_audit_rows(states))
    valid_df = states.where(col("status") != state_files.CORRUPT)
    keys = ["source", "run_id"]
    runs = (
        prepare_ordered(valid_df.select(*keys), ["source"], ["run_id"])
        .scan(
            previous_run_id=previous_value("run_id"), next_run_id=next_value("run_id")
        )
        .rows()
    )
    snapshots = valid_df.select(*keys, inline("entries")).select(
        *keys, *SNAPSHOT_KEYS, "open_count"
    )
    return lookup_join(
        compute_delta_history(snapshots, runs, series=["source"]), runs, keys
    ).select(
        *keys,
        *SNAPSHOT_KEYS,
        "previous_run_id",
        "previous_count",
        "current_count",
        "delta",
        "trend",
    )
