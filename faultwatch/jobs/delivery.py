"""At-least-once delivery of queued alerts, one message chunk at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count_if, regexp_replace, when
from pyspark.sql.pandas.types import to_arrow_schema

from faultwatch import schemas
from faultwatch.functions.text import split_message
from faultwatch.jobs import senders
from faultwatch.operators.messaging import REJECTED, is_rejection
from faultwatch.primitives.joins import lookup_join
from faultwatch.storage.audit import MASK, SECRET_PATTERN
from faultwatch.storage.marks import MarkerStore
from faultwatch.storage.outbox import Outbox
from faultwatch.storage.parts import Part, PartTable

# Pickle the senders by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(senders)

Sender = Callable[[str, str], object]

SENT, FAILED = "sent", "failed"
_SEND_RESULT_SCHEMA = schemas.struct(
    alert_id=schemas.STRING,
    piece_no=schemas.INT,
    piece_count=schemas.INT,
    error=schemas.STRING,
    http_status=schemas.INT,
    attempted_at=schemas.TIMESTAMP,
)
ATTEMPT_SCHEMA = schemas.struct(*_SEND_RESULT_SCHEMA, outcome=schemas.STRING)
_MESSAGE_SCHEMA = schemas.pick(schemas.OUTBOX, "alert_id", "text")
DEAD_LETTER_SCHEMA = schemas.struct(
    *_MESSAGE_SCHEMA, status=schemas.STRING, reason=schemas.STRING
)


class DeliverySummary(NamedTuple):
    """Counts of alerts sent, pending retry and permanently rejected."""

    sent: int = 0
    waiting: int = 0
    rejected: int = 0

    @property
    def refused(self) -> int:
        """Number of undelivered alerts, whether pending retry or rejected."""
        return self.waiting + self.rejected

    def then(self, later: DeliverySummary) -> DeliverySummary:
        """Return cumulative totals after a later pass that retried the pending alerts."""
        return DeliverySummary(
            self.sent + later.sent, later.waiting, self.rejected + later.rejected
        )


class Delivery:
    """Sends alerts via ``send(alert_id, text)`` on the executors and records every attempt.

    A sender signals failure by raising. A successful attempt serves as a delivery receipt, and
    alerts without one are retried on the next pass. Receipts are written after sending, so a task
    retry may send duplicates, but no alert is ever lost. If the exception has a ``code`` (as
    urllib's errors do) that matches `is_rejection`, the alert is not retried.

    ``max_senders`` limits how many tasks send concurrently. Text longer than ``split_at``, if set,
    is sent as ordered chunks, and a retry resumes from the first chunk without a receipt.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        send: Sender,
        max_senders: int | None = None,
        split_at: int | None = None,
    ):
        self._attempts = PartTable(spark, path, ATTEMPT_SCHEMA, key="delivery")
        self._backlog = PartTable(
            spark, f"{path}/backlog", _MESSAGE_SCHEMA, key="delivery"
        )
        self._dead_letters = PartTable(
            spark, f"{path}/dead_letters", DEAD_LETTER_SCHEMA, key="delivery"
        )
        self._progress = PartTable(
            spark, f"{path}/progress", ATTEMPT_SCHEMA, key="delivery"
        )
        self._settled = MarkerStore(spark, f"{path}/_settled")
        self._send = send
        self._max_senders = max_senders
        self._split_at = split_at

    def deliver(
        self, alerts: DataFrame, other_receipts: DataFrame | None = None
    ) -> DataFrame:
        """Run one delivery pass over alerts with no receipt stored here or in ``other_receipts``.

        Returns the attempts made in this pass.
        """
        if other_receipts is not None:
            delivered_ids = other_receipts.select("alert_id").distinct()
            alerts = lookup_join(alerts, delivered_ids, ["alert_id"], "left_anti")
        alerts = alerts.select(*_MESSAGE_SCHEMA.names).distinct()
        return self._attempts.read([self._pass(alerts, self.attempts())])

    def drain(self, outbox: Outbox) -> DeliverySummary:
        """Run one incremental pass over an outbox, at a cost that does not grow with its history.

        Each pass writes undelivered alerts to the backlog or dead-letter table, then commits a
        marker. Later passes read only the backlog and data added after that marker.
        """
        last_pass, last_part = max(self._settled.read().items(), default=(0, 0))
        parts = outbox.parts(after=last_part)
        backlog = self._backlog.part(last_pass)
        if not parts and not backlog:
            return DeliverySummary()
        alerts = self._backlog.read([backlog]).union(
            outbox.read(parts).select(*_MESSAGE_SCHEMA.names)
        )
        prior_attempts = self._progress.read([self._progress.part(last_pass)])
        if interrupted := self._attempts.parts(after=last_pass):
            recovered = self._attempts.read(interrupted).join(
                alerts, "alert_id", "left_semi"
            )
            prior_attempts = prior_attempts.union(recovered)
        current_pass = self._pass(alerts, prior_attempts)

        attempts = prior_attempts.union(self._attempts.read([current_pass]))
        is_sent = is_final_receipt()
        is_rejected = col("outcome") == REJECTED
        sent, rejected = attempts.agg(count_if(is_sent), count_if(is_rejected)).first()
        pending = (
            sum(part.row_count for part in (backlog, *parts) if part) - sent - rejected
        )
        if rejected:
            rejections = attempts.where(is_rejected).withColumnsRenamed(
                {"outcome": "status", "error": "reason"}
            )
            self._dead_letters.write(
                alerts.join(rejections, "alert_id"), current_pass.number
            )
        if pending:
            finished_ids = attempts.where(is_sent | is_rejected).select("alert_id")
            receipts = attempts.where(col("outcome") == SENT)
            for table, df in ((self._backlog, alerts), (self._progress, receipts)):
                table.write(
                    df.join(finished_ids, "alert_id", "left_anti"), current_pass.number
                )
        self._settled.put(current_pass.number, parts[-1].number if parts else last_part)
        return DeliverySummary(sent, pending, rejected)

    def attempts(self) -> DataFrame:
        """Return the recorded attempts from all passes, one row per attempt to send a chunk."""
        return self._attempts.read()

    def dead_letters(self) -> DataFrame:
        """Return the alerts dead-lettered by `drain`, with their text and rejection ``reason``."""
        return self._dead_letters.read().distinct()

    def _pass(self, alerts: DataFrame, prior_attempts: DataFrame) -> Part:
        messages = unsent_pieces(alerts, prior_attempts, self._split_at)
        if self._max_senders:
            messages = messages.repartition(self._max_senders, "alert_id")
        return self._attempts.append(send_pieces(messages, self._send))


def is_final_receipt() -> Column:
    """Return whether an attempt delivered the last chunk of its alert."""
    return (col("outcome") == SENT) & (col("piece_no") == col("piece_count"))


def unsent_pieces(
    alerts: DataFrame, attempts: DataFrame, split_at: int | None
) -> DataFrame:
    """Return alerts not yet delivered or rejected, with ``pieces`` and ``pieces_sent`` columns."""
    progress = attempts.groupBy("alert_id").agg(
        F.max(when(col("outcome") == SENT, col("piece_no"))).alias("pieces_sent"),
        bool_or(is_final_receipt() | (col("outcome") == REJECTED)).alias("is_finished"),
    )
    text = col("text")
    return (
        lookup_join(alerts, progress, ["alert_id"], "left")
        .where(~col("is_finished").eqNullSafe(True))
        .fillna({"pieces_sent": 0})
        .withColumn(
            "pieces", split_message(text, split_at) if split_at else array(text)
        )
    )


def send_pieces(messages: DataFrame, send: Callable, timed: bool = False) -> DataFrame:
    """Send `unsent_pieces` until each alert's first failure, returning one row per attempt.

    If ``timed``, the sender also receives each chunk's UTC timestamp from the ``instants`` array.
    Sending is a side effect, so the result must be evaluated exactly once, by writing it out.
    """
    arrow_schema = to_arrow_schema(_SEND_RESULT_SCHEMA)

    def send_alert(message: dict) -> Iterator[tuple]:
        alert_id = message["alert_id"]
        chunks = message["pieces"]
        for index in range(message["pieces_sent"], len(chunks)):
            chunk_info = (alert_id, index + 1, len(chunks))
            now = datetime.now(timezone.utc)
            time_args = (
                [message["instants"][index].astimezone(timezone.utc)] if timed else []
            )
            try:
                send(alert_id, chunks[index], *time_args)
            except Exception as exc:
                code = getattr(exc, "code", None)
                error = f"{type(exc).__name__}: {exc}"
                yield *chunk_info, error, code if isinstance(code, int) else None, now
                return
            yield *chunk_info, None, None, now

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if attempts := [
                row for message in batch.to_pylist() for row in send_alert(message)
            ]:
                yield pa.record_batch(list(zip(*attempts)), schema=arrow_schema)

    outcome = (
        when(col("error").isNull(), SENT)
        .when(is_rejection(), REJECTED)
        .otherwise(FAILED)
    )
    return (
        messages.select(
            "alert_id", "pieces", "pieces_sent", *(["instants"] if timed else [])
        )
        .mapInArrow(send_partition, _SEND_RESULT_SCHEMA)
        .withColumns(
            {"outcome": outcome, "error": regexp_replace("error", SECRET_PATTERN, MASK)}
        )
    )
