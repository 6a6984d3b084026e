"""Streaming jobs on newly opened occurrences. Each filters to the given critical ``groups``."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_seconds, window

from faultwatch import schemas
from faultwatch.functions.instants import HOUR, period_index
from faultwatch.operators.alerts import high_impact_alerts
from faultwatch.operators.occurrences import get_critical_occurrences
from faultwatch.session import checkpoint
from faultwatch.storage.merged import MergeTable, by_id_range
from faultwatch.storage.outbox import Outbox
from faultwatch.streaming.chains import SessionTable
from faultwatch.streaming.job import StreamJob

_WINDOW_KEYS = ("regional", "window_start")
_WINDOW_SCHEMA = schemas.struct(
    regional=schemas.STRING,
    window_start=schemas.TIMESTAMP,
    opened_count=schemas.LONG,
    impact=schemas.LONG,
)


class HighImpactAlerts(StreamJob):
    """Enqueues one alert for each occurrence that affects at least ``min_impact`` customers.

    The outbox already deduplicates alerts, so the query itself is stateless.
    """

    def __init__(
        self, spark: SparkSession, path: str, groups: DataFrame, min_impact: int = 1000
    ):
        super().__init__(spark, path)
        self._groups = groups
        self._min_impact = min_impact
        self.outbox = Outbox(spark, f"{path}/outbox")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(col("impact") >= self._min_impact)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        epoch_seconds = unix_seconds("opened_at")
        earliest, latest = batch.agg(F.min(epoch_seconds), F.max(epoch_seconds)).first()
        if earliest is not None:
            alerts = high_impact_alerts(get_critical_occurrences(batch, self._groups))
            self.outbox.enqueue(alerts, span=(earliest, latest))

    def read(self) -> DataFrame:
        """Return the occurrence that triggered each alert."""
        opened_at = col("created_at").alias("opened_at")
        return self.outbox.read().select(
            "occurrence_id", "asset_group", "regional", "scope", "impact", opened_at
        )


class _OccurrenceDeduplicator:
    """Retains every critical occurrence ID indefinitely, since duplicates can arrive at any time."""

    def __init__(self, spark: SparkSession, path: str, groups: DataFrame):
        self._groups = groups
        id_schema = schemas.pick(schemas.OCCURRENCE, "occurrence_id")
        self._seen = MergeTable(
            spark, path, id_schema, keys=(), cell=by_id_range("occurrence_id")
        )

    def first_seen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's distinct critical occurrences not seen in an earlier batch."""
        critical = checkpoint(get_critical_occurrences(batch, self._groups))
        seen_ids = self._seen.read(
            only=critical.select("occurrence_id"), before=batch_id
        )
        new_ids = self._seen.merge(
            critical.join(seen_ids, "occurrence_id", "left_anti"), batch_id
        )
        return critical.join(new_ids, "occurrence_id", "left_semi")


class SurgeWindows(StreamJob):
    """Counts new occurrences per regional in sliding windows. Late rows update their windows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        groups: DataFrame,
        length: str = "60 minutes",
        slide: str = "15 minutes",
        min_count: int = 3,
    ):
        super().__init__(spark, path)
        self._sightings = _OccurrenceDeduplicator(spark, f"{path}/seen", groups)
        self._window = window("opened_at", length, slide)
        self._min_count = min_count
        hour_index = period_index("window_start", HOUR)
        self._windows = MergeTable(
            spark, f"{path}/windows", _WINDOW_SCHEMA, _WINDOW_KEYS, cell=hour_index
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        deltas = checkpoint(
            self._sightings.first_seen(batch, batch_id)
            .groupBy("regional", self._window)
            .agg(count("*").alias("opened_count"), F.sum("impact").alias("impact"))
            .withColumn("window_start", col("window.start"))
            .drop("window")
        )
        existing = self._windows.read(
            only=deltas.select(*_WINDOW_KEYS), before=batch_id
        )
        totals = (F.sum(name).alias(name) for name in ("opened_count", "impact"))
        self._windows.merge(
            existing.unionByName(deltas).groupBy(*_WINDOW_KEYS).agg(*totals), batch_id
        )

    def read(self) -> DataFrame:
        """Return the windows with at least ``min_count`` new occurrences."""
        return self._windows.read().where(col("opened_count") >= self._min_count)


class Bursts(StreamJob):
    """Sessionises each group's occurrences, allowing at most ``gap`` between consecutive openings."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        groups: DataFrame,
        gap: timedelta = timedelta(minutes=30),
    ):
        super().__init__(spark, path)
        self._sightings = _OccurrenceDeduplicator(spark, f"{path}/seen", groups)
        self._bursts = SessionTable(
            spark, f"{path}/bursts", "asset_group", gap, ["occurrence_count", "impact"]
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        events = self._sightings.first_seen(batch, batch_id).select(
            "asset_group",
            col("opened_at").alias("instant"),
            lit(1).alias("occurrence_count"),
            "impact",
        )
        self._bursts.add(events, batch_id)

    def read(self) -> DataFrame:
        """Return the bursts with two or more occurrences."""
        bursts = self._bursts.read().where(col("occurrence_count") > 1)
        return bursts.withColumnsRenamed(
            {"started_at": "first_opened_at", "ended_at": "last_opened_at"}
        )
