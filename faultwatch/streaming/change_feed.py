"""Streaming jobs on the warehouse's change feed. Each monitors only the given critical ``groups``.

Each change holds the full occurrence record, and changes are ordered by ``change_id`` alone. Changes
outside the critical groups are still processed, since they may supersede a change in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit, struct, when
from pyspark.sql.types import StructType

from faultwatch import schemas
from faultwatch.functions.instants import HOUR, period_index, to_micros
from faultwatch.functions.lifecycle import (
    SLA_MINUTES,
    breach_timestamp,
    sla_deadline,
    is_unclosed_at,
    service_minutes_at,
)
from faultwatch.operators.occurrences import get_critical_occurrences, mark_critical
from faultwatch.operators.snapshots import SNAPSHOT_KEYS
from faultwatch.primitives.joins import get_latest_per_key
from faultwatch.primitives.ordered import checkpoint_ordered, previous_value
from faultwatch.session import checkpoint
from faultwatch.storage.marks import WatermarkStore
from faultwatch.storage.merged import MergeTable, by_id_range
from faultwatch.storage.parts import PartTable
from faultwatch.streaming.job import StreamJob

_OCCURRENCE_KEYS = ("occurrence_id",)
_CHANGE_KEYS = (*_OCCURRENCE_KEYS, "change_id")
_COUNT_STATE_SCHEMA = schemas.pick(
    schemas.OCCURRENCE_CHANGES, *_CHANGE_KEYS, *SNAPSHOT_KEYS, "impact"
)
_SLA_STATE_SCHEMA = schemas.pick(
    schemas.OCCURRENCE_CHANGES, *_CHANGE_KEYS, "asset_group", "opened_at", "closed_at"
)
_DEADLINE_SCHEMA = schemas.struct(occurrence_id=schemas.LONG, due_at=schemas.TIMESTAMP)
_IMPACT_STATE_SCHEMA = schemas.pick(
    schemas.OCCURRENCE_CHANGES, *_CHANGE_KEYS, "asset_group", "impact"
)
_ESCALATION_SCHEMA = schemas.struct(*_IMPACT_STATE_SCHEMA, previous_impact=schemas.LONG)
_TOTAL_COLUMNS = ("open_count", "impact", "known_impacts")
_COUNTS_SCHEMA = schemas.struct(
    *schemas.pick(schemas.SNAPSHOT, *SNAPSHOT_KEYS),
    **dict.fromkeys(_TOTAL_COLUMNS, schemas.LONG),
)


class OpenCounts(StreamJob):
    """Incrementally maintains the snapshot of open critical occurrences.

    Each batch subtracts the previous contribution of its occurrences and adds the current one, so
    unchanged occurrences are never re-aggregated.
    """

    def __init__(self, spark: SparkSession, path: str, groups: DataFrame):
        super().__init__(spark, path)
        self._groups = groups
        self._latest = _open_latest_changes_table(spark, path, _COUNT_STATE_SCHEMA)
        self._snapshots = PartTable(spark, f"{path}/snapshots", _COUNTS_SCHEMA, "batch")

    def seed(self, occurrences: DataFrame) -> None:
        """Initialise state from the warehouse table as of the feed's start. Later calls are no-ops."""
        open_occurrences = occurrences.where(col("closed_at").isNull()).select(
            *_OCCURRENCE_KEYS, *SNAPSHOT_KEYS, "impact"
        )
        self._latest.seed(get_critical_occurrences(open_occurrences, self._groups))
        self._snapshots.write_once(
            lambda: _sum_counts(_compute_signed_counts(self._latest.read(before=0), 1)),
            -1,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        changes = self._latest.merge(
            _nullify_unmonitored_groups(batch, self._groups, only_open=True), batch_id
        )
        previous = checkpoint(
            self._latest.read(only=changes.select(*_OCCURRENCE_KEYS), before=batch_id)
        )
        current = get_latest_per_key(
            previous.unionByName(changes), _OCCURRENCE_KEYS, ["change_id"]
        )
        snapshot = self._snapshots.read([self._snapshots.latest(before=batch_id)])
        counts = snapshot.unionByName(_compute_signed_counts(previous, -1)).unionByName(
            _compute_signed_counts(current, 1)
        )
        self._snapshots.write(_sum_counts(counts), batch_id)

    def read(self) -> DataFrame:
        """Return the open count and impact for each regional and group with open occurrences."""
        impact = when(col("known_impacts") > 0, col("impact")).alias("impact")
        snapshot = self._snapshots.read([self._snapshots.latest()])
        return snapshot.select(*SNAPSHOT_KEYS, "open_count", impact)


class SlaBreaches(StreamJob):
    """Maintains the table of critical occurrences that have breached their SLA.

    The watermark is the latest ``changed_at`` seen. Each batch re-evaluates the occurrences it
    changes, as well as unchanged ones whose deadline expires as the watermark advances. The latter
    are looked up in a deadlines table clustered by deadline hour.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        groups: DataFrame,
        sla_minutes: int = SLA_MINUTES,
    ):
        super().__init__(spark, path)
        self._groups = groups
        self._sla_minutes = sla_minutes
        self._latest = _open_latest_changes_table(spark, path, _SLA_STATE_SCHEMA)
        self._deadlines = MergeTable(
            spark,
            f"{path}/deadlines",
            _DEADLINE_SCHEMA,
            keys=(),
            cell=period_index("due_at", HOUR),
        )
        self._breaches = MergeTable(
            spark,
            f"{path}/breaches",
            _SLA_STATE_SCHEMA,
            _OCCURRENCE_KEYS,
            cell=by_id_range("occurrence_id"),
        )
        self._clock = WatermarkStore(spark, f"{path}/clock")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._clock.advance(batch, "changed_at", batch_id)
        prev_watermark = self._clock.read(before=batch_id)
        watermark = self._clock.read(before=batch_id + 1)
        changes = self._latest.merge(
            _nullify_unmonitored_groups(batch, self._groups), batch_id
        )
        due_at = col("due_at")
        deadlines = changes.withColumn("due_at", breach_timestamp(self._sla_minutes))
        self._deadlines.merge(
            deadlines.dropna(subset="asset_group").where(due_at > watermark), batch_id
        )

        candidate_keys = changes.select(*_OCCURRENCE_KEYS)
        if prev_watermark is not None:
            due = self._deadlines.read_cells(
                to_micros(prev_watermark) // HOUR, to_micros(watermark) // HOUR
            )
            candidate_keys = candidate_keys.union(
                due.where(due_at.between(prev_watermark, watermark)).select(
                    *_OCCURRENCE_KEYS
                )
            )
        candidates = checkpoint(self._latest.read(only=candidate_keys))
        is_breached = col("asset_group").isNotNull() & (
            service_minutes_at(watermark) > self._sla_minutes
        )
        non_breached_keys = candidates.where(~is_breached.eqNullSafe(True)).select(
            "occurrence_id"
        )
        stale_breaches = self._breaches.read(only=non_breached_keys, before=batch_id)
        self._breaches.merge(
            candidates.where(is_breached), batch_id, removed=stale_breaches
        )

    def read(self) -> DataFrame:
        """Return the breaches as of the watermark of the last batch that updated the table."""
        watermark = self._clock.read(before=self._breaches.next_batch())
        return self._breaches.read().select(
            "occurrence_id",
            "asset_group",
            sla_deadline(self._sla_minutes).alias("deadline"),
            service_minutes_at(watermark).alias("service_minutes"),
            is_unclosed_at(watermark).alias("still_open"),
        )


class ImpactEscalations(StreamJob):
    """Detects changes that increase the impact of an open critical occurrence.

    An out-of-order change may fall between two stored changes. Its successor is then re-evaluated,
    and may be added to or removed from the result.
    """

    def __init__(self, spark: SparkSession, path: str, groups: DataFrame):
        super().__init__(spark, path)
        self._groups = groups
        self._seen = MergeTable(
            spark,
            f"{path}/seen",
            _IMPACT_STATE_SCHEMA,
            keys=(),
            cell=by_id_range("occurrence_id"),
        )
        self._escalations = MergeTable(
            spark,
            f"{path}/escalations",
            _ESCALATION_SCHEMA,
            ["change_id"],
            cell=by_id_range("change_id"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        impact = col("impact")
        changes = _nullify_unmonitored_groups(batch, self._groups, only_open=True)
        impacts = changes.withColumn("impact", when(~col("is_deleted"), impact))
        incoming = self._seen.merge(
            impacts.select(*_IMPACT_STATE_SCHEMA.names).distinct(), batch_id
        )
        existing = self._seen.read(
            only=incoming.select(*_OCCURRENCE_KEYS).distinct(), before=batch_id
        )
        history = (
            existing.withColumn("is_new", lit(False))
            .unionByName(incoming.withColumn("is_new", lit(True)))
            .groupBy(*_IMPACT_STATE_SCHEMA.names)
            .agg(bool_and("is_new").alias("is_new"))
        )
        candidates = (
            checkpoint_ordered(history, _OCCURRENCE_KEYS, ["change_id"])
            .scan(before=previous_value(struct("impact", "is_new")))
            .where(col("is_new") | col("before.is_new"))
            .rows()
            .withColumn("previous_impact", col("before.impact"))
        )
        is_escalation = (impact > col("previous_impact")).eqNullSafe(True)
        monitored = candidates.dropna(subset="asset_group")
        retracted = monitored.where(~is_escalation & ~col("is_new"))
        self._escalations.merge(
            monitored.where(is_escalation), batch_id, removed=retracted
        )

    def read(self) -> DataFrame:
        """Return one row per escalating change."""
        return self._escalations.read().select(
            "change_id", "occurrence_id", "asset_group", "previous_impact", "impact"
        )


def _open_latest_changes_table(
    spark: SparkSession, path: str, schema: StructType
) -> MergeTable:
    cell = by_id_range("occurrence_id")
    return MergeTable(
        spark, f"{path}/latest", schema, _OCCURRENCE_KEYS, ["change_id"], cell=cell
    )


def _nullify_unmonitored_groups(
    changes: DataFrame, groups: DataFrame, only_open: bool = False
) -> DataFrame:
    """Return all changes, cleaned, with ``asset_group`` set to null on unmonitored rows."""
    is_monitored = col("is_critical") & ~col("is_deleted")
    if only_open:
        is_monitored &= col("closed_at").isNull()
    flagged = mark_critical(changes.drop("scope"), groups)
    return flagged.withColumn("asset_group", when(is_monitored, col("asset_group")))


def _compute_signed_counts(occurrences: DataFrame, sign: int) -> DataFrame:
    """Return each monitored occurrence's signed contribution to its key's totals."""
    return occurrences.dropna(subset="asset_group").select(
        *SNAPSHOT_KEYS,
        lit(sign).alias("open_count"),
        (col("impact") * sign).alias("impact"),
        when(col("impact").isNotNull(), sign).alias("known_impacts"),
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy(*SNAPSHOT_KEYS).agg(
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
    )
    return totals.where(col("open_count") > 0)
