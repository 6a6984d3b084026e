"""Audit a run's row counts at each stage, from the full warehouse table to the snapshot.

The monitoring cycle reads only open occurrences. This job also counts the upstream stages, which
requires a full scan, to help diagnose an unexpectedly small or large snapshot. Each source is read
once, so the counts stay consistent even while the warehouse is being updated.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct, when, zeroifnull

from faultwatch import schemas
from faultwatch.functions.lifecycle import is_open_at
from faultwatch.operators.criticality import critical_names
from faultwatch.operators.occurrences import filter_by_groups
from faultwatch.operators.snapshots import build_snapshot
from faultwatch.session import materialize, materialize_with_counts
from faultwatch.sources.tables import Source
from faultwatch.storage.audit import OK, AuditLog


def audit_funnel(
    spark: SparkSession,
    occurrences: Source,
    sheet: Source,
    audit: AuditLog,
    run_id: int,
    as_of: datetime,
    source_name: str = "warehouse",
) -> None:
    """Append one audit row per stage. If a stage fails, record the failure and re-raise."""
    with audit.run(run_id, as_of, source_name) as run:
        with run.stage("extract") as stage:
            observation = Observation()
            open_values = when(
                is_open_at(as_of), struct(*schemas.OCCURRENCE_VALUES.names)
            )
            active = materialize(
                occurrences.read(spark, schemas.OCCURRENCE)
                .groupBy("occurrence_id", open_values.alias("open"))
                .count()
                .observe(
                    observation,
                    zeroifnull(F.sum("count")).alias("extract"),
                    count("*").alias("clean"),
                    count("open").alias("active"),
                )
                .dropna(subset="open")
                .select("open.*")
            )
            stage.row_count = observation.get["extract"]
        for stage_name in ("clean", "active"):
            run.record(stage_name, OK, observation.get[stage_name])
        with run.stage("matrix") as stage:
            group_names = critical_names(sheet.read(spark, schemas.CRITICALITY))
            critical_groups, counts = materialize_with_counts(
                group_names, groups=lit(True)
            )
            stage.row_count = counts["groups"]
        with run.stage("join") as stage:
            snapshot = build_snapshot(filter_by_groups(active, critical_groups), as_of)
            stage.row_count, key_count = snapshot.agg(
                zeroifnull(F.sum("open_count")), count("*")
            ).first()
        run.record("snapshot", OK, key_count)
