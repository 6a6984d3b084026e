"""Health checks on the monitoring pipeline: undelivered alerts and inactive sources."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from faultwatch import schemas
from faultwatch.functions.instants import shift_timestamp, elapsed_minutes
from faultwatch.operators.messaging import is_receipt
from faultwatch.primitives.joins import lookup_join
from faultwatch.primitives.ordered import checkpoint_ordered, next_value
from faultwatch.session import checkpoint
from faultwatch.storage.merged import MergeTable, by_hash
from faultwatch.streaming.chains import SessionTable
from faultwatch.streaming.job import StreamJob

_RECEIPT_SCHEMA = schemas.pick(schemas.SEND_ATTEMPTS, "alert_id", "attempted_at")
_MATCH_SCHEMA = schemas.struct(
    *schemas.pick(schemas.OUTBOX, "alert_id", "created_at"),
    delivered_at=schemas.TIMESTAMP,
)


class DeliveryMatcher(StreamJob):
    """Joins the alert stream to the send attempt stream, regardless of which side arrives first.

    An alert is recorded as soon as it is queued, and updated when an on-time receipt arrives. A
    stream-stream outer join would emit unmatched alerts only after the watermark, and drop late rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_delay: timedelta = timedelta(minutes=15),
    ):
        super().__init__(spark, path)
        self._within = max_delay
        cell = by_hash("alert_id")
        self._matches = MergeTable(
            spark, f"{path}/matches", _MATCH_SCHEMA, ["alert_id"], cell=cell
        )
        self._waiting = MergeTable(
            spark, f"{path}/waiting", _RECEIPT_SCHEMA, _RECEIPT_SCHEMA.names, cell=cell
        )

    def prepare(self, alerts: DataFrame, attempts: DataFrame) -> DataFrame:
        receipts = attempts.where(is_receipt()).select(*_RECEIPT_SCHEMA.names)
        queued_alerts = alerts.select("alert_id", "created_at")
        return queued_alerts.unionByName(receipts, allowMissingColumns=True)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        join_keys = ["alert_id"]
        batch = checkpoint(batch.distinct())
        existing_alerts = self._matches.read(
            only=batch.select(*join_keys).distinct(), before=batch_id
        )
        queued_alerts = batch.select(*join_keys, "created_at").dropna()
        alerts = checkpoint(_get_earliest_delivery(existing_alerts, queued_alerts))
        buffered_receipts = self._waiting.read(
            only=queued_alerts.select(*join_keys), before=batch_id
        )
        new_receipts = batch.select(*_RECEIPT_SCHEMA.names).dropna()
        deadline = shift_timestamp("created_at", self._within)
        on_time_receipts = (
            lookup_join(buffered_receipts.unionByName(new_receipts), alerts, join_keys)
            .where(col("attempted_at").between(col("created_at"), deadline))
            .withColumn("delivered_at", col("attempted_at"))
        )
        self._matches.merge(_get_earliest_delivery(alerts, on_time_receipts), batch_id)
        self._waiting.merge(
            lookup_join(new_receipts, alerts, join_keys, "left_anti"),
            batch_id,
            removed=buffered_receipts,
        )

    def read(self) -> DataFrame:
        """Return every alert with its earliest on-time receipt, if any, and an ``on_time`` flag."""
        return self._matches.read().withColumn(
            "on_time", col("delivered_at").isNotNull()
        )


class SourceInactivityDetector(StreamJob):
    """Detects periods longer than ``timeout`` in which a source produced no audit rows.

    Only each source's activity sessions are stored; inactive periods are the gaps between them.
    """

    def __init__(
        self, spark: SparkSession, path: str, timeout: timedelta = timedelta(hours=3)
    ):
        super().__init__(spark, path)
        self._patience = timeout
        self._spells = SessionTable(spark, f"{path}/spells", "source", timeout)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("source", col("as_of").alias("instant"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._spells.add(batch, batch_id)

    def read(self) -> DataFrame:
        """Return inactive periods, measuring ongoing ones up to the latest audit row of any source."""
        sessions = checkpoint_ordered(self._spells.read(), ["source"], ["started_at"])
        max_event_time = sessions.rows().agg(F.max("ended_at")).scalar()
        return (
            sessions.scan(resumed_at=next_value("started_at"))
            .rows()
            .withColumn("until", coalesce("resumed_at", max_event_time))
            .where(col("until") > shift_timestamp("ended_at", self._patience))
            .select(
                "source",
                col("ended_at").alias("last_seen_at"),
                "resumed_at",
                elapsed_minutes("ended_at", "until").alias("silent_minutes"),
            )
        )


def _get_earliest_delivery(left: DataFrame, right: DataFrame) -> DataFrame:
    combined = left.unionByName(right, allowMissingColumns=True)
    return combined.groupBy("alert_id", "created_at").agg(
        F.min("delivered_at").alias("delivered_at")
    )
