"""Retry undelivered alerts within the channel's rate limit."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from http import HTTPStatus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from faultwatch.functions.instants import to_micros
from faultwatch.jobs.delivery import (
    ATTEMPT_SCHEMA,
    DEAD_LETTER_SCHEMA,
    SENT,
    is_final_receipt,
    send_pieces,
    unsent_pieces,
)
from faultwatch.operators.messaging import (
    MESSAGE_LIMIT,
    SCHEDULED,
    RetryPolicy,
    redelivery_schedule,
)
from faultwatch.primitives.joins import lookup_join
from faultwatch.session import materialize
from faultwatch.storage.parts import PartTable

TimedSender = Callable[[str, str, datetime], object]


class Redelivery:
    """Calls ``send(alert_id, text, send_at)`` for each message piece scheduled for retry.

    The job itself never sleeps. Each task processes a contiguous range of the schedule in order,
    so a sender that waits until ``send_at``, such as `ScheduledSender`, enforces the rate limit
    across tasks. Accepted pieces get a receipt and are never resent. Unsuccessful attempts count
    as failures in the next run.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        send: TimedSender,
        policy: RetryPolicy = RetryPolicy(),
    ):
        self._send = send
        self._policy = policy
        self.attempts = PartTable(spark, f"{path}/attempts", ATTEMPT_SCHEMA)
        self.dead_letters = PartTable(spark, f"{path}/dead_letters", DEAD_LETTER_SCHEMA)

    def run(
        self,
        outbox: DataFrame,
        send_attempts: DataFrame,
        not_before: datetime | None = None,
    ) -> DataFrame:
        """Dead-letter non-retryable alerts, send the rest, and return the `redelivery_schedule`."""
        retries = self.attempts.read()
        history = send_attempts.distinct().unionByName(
            _to_alert_attempts(retries), allowMissingColumns=True
        )
        schedule = materialize(
            redelivery_schedule(outbox, history, self._policy, not_before)
        )
        messages = lookup_join(
            outbox.select("alert_id", "text"), schedule, ["alert_id"]
        )
        alerts = materialize(messages.distinct())

        is_scheduled = col("status") == SCHEDULED
        pending_df = alerts.join(self.dead_letters.read(), "alert_id", "left_anti")
        self.dead_letters.append(pending_df.where(~is_scheduled))

        start = unix_micros("send_at")
        step = lit(to_micros(self._policy.piece_time)).cast("long")
        send_times = transform(
            "pieces", lambda _, index: timestamp_micros(start + index * step)
        )
        queue = (
            unsent_pieces(pending_df.where(is_scheduled), retries, MESSAGE_LIMIT)
            .repartitionByRange("send_at")
            .sortWithinPartitions("send_at")
            .withColumn("instants", send_times)
        )
        self.attempts.append(send_pieces(queue, self._send, timed=True))
        return schedule


def _to_alert_attempts(attempts: DataFrame) -> DataFrame:
    """Convert piece-level attempts to alert level, keeping only failures and final receipts."""
    status = when(is_final_receipt(), HTTPStatus.OK.value).otherwise(col("http_status"))
    alert_attempts = attempts.where(is_final_receipt() | (col("outcome") != SENT))
    return alert_attempts.select(
        "alert_id", "attempted_at", status.alias("http_status")
    )
