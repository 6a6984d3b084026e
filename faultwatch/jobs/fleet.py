"""File-based monitoring cycle that processes a whole fleet of sources in one batch."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    inline,
    lit,
    when,
)

from faultwatch import schemas
from faultwatch.functions.lifecycle import SLA_MINUTES
from faultwatch.functions.text import CRITICAL_FLAGS
from faultwatch.jobs.delivery import Delivery, DeliverySummary, Sender
from faultwatch.jobs.monitor import RunResult, deliver
from faultwatch.operators.alerts import change_alerts, contingency_alerts, format_alerts
from faultwatch.operators.criticality import parse_flags
from faultwatch.operators.messaging import MESSAGE_LIMIT
from faultwatch.operators.occurrences import filter_active_occurrences, normalize_keys
from faultwatch.operators.snapshots import (
    SNAPSHOT_KEYS,
    build_snapshot,
    roll_up,
    snapshot_delta,
)
from faultwatch.primitives.joins import get_latest_per_key, lookup_join
from faultwatch.session import checkpoint, create_local_df
from faultwatch.sources import extracts, state_files, workbooks
from faultwatch.storage.audit import FAILED, OK, AuditLog
from faultwatch.storage.outbox import Outbox
from faultwatch.storage.parts import PartTable
from faultwatch.storage.snapshots import FleetSnapshots

_KEYS = ("source", *SNAPSHOT_KEYS)


class FleetMonitor:
    """Monitors each source using its text extract, workbook and previous snapshot.

    Sources are processed as rows rather than in a loop, and a bad file fails only its own source.
    The baseline is the source's latest state file until this job has stored a newer snapshot.
    The remaining settings are the same as for `Monitor`.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        output_dir: str,
        send: Sender | None = None,
        max_senders: int | None = None,
        sla_minutes: int = SLA_MINUTES,
        critical_flags: Sequence[str] = CRITICAL_FLAGS,
    ):
        self._spark = spark
        self._sla_minutes = sla_minutes
        self._critical_flags = tuple(critical_flags)
        self.snapshots = FleetSnapshots(spark, f"{state_dir}/snapshots")
        self.outbox = Outbox(spark, f"{output_dir}/outbox")
        self.audit = AuditLog(spark, f"{output_dir}/audit")
        self.quarantine = PartTable(
            spark, f"{output_dir}/quarantine", extracts.QUARANTINE, "run_id"
        )
        self.delivery = None
        if send is not None:
            self.delivery = Delivery(
                spark, f"{output_dir}/attempts", send, max_senders, MESSAGE_LIMIT
            )

    def run(
        self,
        run_id: int,
        as_of: datetime,
        lines: DataFrame,
        saves: DataFrame,
        files: DataFrame | None = None,
    ) -> RunResult:
        """Run one cycle from extract ``lines``, workbook ``saves`` and optional state ``files``.

        The result holds the snapshot comparison for successful sources. A source fails if its
        extract is missing or incomplete, its workbook is missing or invalid, or its state is
        corrupt. It gets a failed audit row and a contingency alert, and its snapshot is unchanged.
        """
        if files is None:
            files = create_local_df(self._spark, [], schemas.STATE_FILES)
        run_cols = {"run_id": lit(run_id), "as_of": lit(as_of)}
        sources = (
            lines.select("source")
            .union(saves.select("source"))
            .union(files.select("source"))
        )
        lines = lines.where(col("as_of") == as_of)
        parsed = extracts.parse_extract_lines(lines)
        saves = saves.where(col("saved_at") <= as_of)
        sheets = checkpoint(workbooks.parse_latest_workbooks(saves))
        states = checkpoint(self._states_in_force(files, run_id, as_of))
        audit_rows = checkpoint(
            _build_audit_rows(sources.distinct(), lines, sheets, states).withColumns(
                run_cols
            )
        )
        healthy_sources = audit_rows.where(col("status") == OK).select(
            "source", "as_of"
        )

        def filter_healthy(df: DataFrame) -> DataFrame:
            return lookup_join(df, healthy_sources, ["source"], "left_semi")

        occurrences = filter_healthy(extracts.get_valid_records(parsed))
        breakdown = checkpoint(self._summarise(occurrences, sheets, as_of))
        comparison = snapshot_delta(
            breakdown, filter_healthy(self._baselines(states, run_id)), _KEYS
        )
        changes = change_alerts(
            format_alerts(comparison, breakdown, _KEYS).withColumns(run_cols)
        )
        failures = contingency_alerts(audit_rows.where(col("status") == FAILED))

        self.quarantine.write(extracts.get_malformed_lines(parsed), run_id)
        self.outbox.enqueue(
            changes.unionByName(failures, allowMissingColumns=True),
            span=(run_id, run_id),
        )
        self.snapshots.save(healthy_sources, roll_up(breakdown, _KEYS), run_id)
        self.audit.append(audit_rows)
        return RunResult(OK, comparison, drained=self._deliver(run_id, as_of))

    def _deliver(self, run_id: int, as_of: datetime) -> DeliverySummary:
        if self.delivery is None:
            return DeliverySummary()
        with self.audit.run(run_id, as_of, "fleet") as run:
            return deliver(self.delivery, self.outbox, run)

    def _summarise(
        self, occurrences: DataFrame, sheets: DataFrame, as_of: datetime
    ) -> DataFrame:
        """Build each source's snapshot by scope, deduplicating occurrences to their last line."""
        latest = get_latest_per_key(
            occurrences, ["source", "occurrence_id"], ["line_id"]
        )
        flags = parse_flags(
            workbooks.explode_sheet_rows(sheets, "source"), self._critical_flags
        )
        critical_groups = (
            flags.where("is_critical").select("source", "asset_group").distinct()
        )
        active = normalize_keys(filter_active_occurrences(latest, as_of))
        critical = lookup_join(
            active, critical_groups, ["source", "asset_group"], "left_semi"
        )
        return build_snapshot(critical, as_of, [*_KEYS, "scope"], self._sla_minutes)

    def _states_in_force(
        self, files: DataFrame, run_id: int, as_of: datetime
    ) -> DataFrame:
        """Return each source's parsed state file, or a stored snapshot reference if no older."""
        stored_states = self.snapshots.last_runs(before=run_id).withColumn(
            "is_own", lit(True)
        )
        file_states = state_files.get_latest_state(files, before=as_of)
        candidates = file_states.unionByName(stored_states, allowMissingColumns=True)
        return get_latest_per_key(candidates, ["source"], ["as_of", "is_own"])

    def _baselines(self, states: DataFrame, run_id: int) -> DataFrame:
        file_baselines = normalize_keys(states.select("source", inline("entries")))
        stored_baselines = self.snapshots.load(before=run_id).drop("run_id")
        return file_baselines.unionByName(
            lookup_join(
                stored_baselines, states.where("is_own"), ["source"], "left_semi"
            )
        )


def _build_audit_rows(
    sources: DataFrame, lines: DataFrame, sheets: DataFrame, states: DataFrame
) -> DataFrame:
    """Build one audit row per source for its first failed stage, or for extract if none failed."""
    extract_checks = extracts.check_extract_completeness(lines).withColumnRenamed(
        "status", "extract"
    )
    is_corrupt = col("status").eqNullSafe(state_files.CORRUPT)
    state_checks = states.select(
        "source",
        when(is_corrupt, state_files.format_corruption_error()).alias("state_error"),
        when(~is_corrupt, col("run_id")).alias("last_good_run_id"),
        when(~is_corrupt, col("as_of")).alias("last_good_at"),
    )
    status = coalesce("extract", lit("missing"))
    extract_error = when(
        status != extracts.COMPLETE, concat(lit("bad extract: "), status)
    )
    parse_error = concat(format_string("workbook %d: ", "workbook_id"), "error")
    sheet_error = when(col("workbook_id").isNull(), "no workbook").otherwise(
        parse_error
    )
    error = coalesce(extract_error, sheet_error, "state_error")
    stage = (
        when(error.isNull() | extract_error.isNotNull(), "extract")
        .when(sheet_error.isNotNull(), "matrix")
        .otherwise("snapshot")
    )
    return (
        sources.join(extract_checks, "source", "left")
        .join(sheets.select("source", "workbook_id", "error"), "source", "left")
        .join(state_checks, "source", "left")
        .select(
            "source",
            stage.alias("stage"),
            when(error.isNull(), OK).otherwise(FAILED).alias("status"),
            col("data_lines").alias("row_count"),
            error.alias("error"),
            "last_good_run_id",
            "last_good_at",
        )
    )
