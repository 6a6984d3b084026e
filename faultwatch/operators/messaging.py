"""Alert delivery: batching, splitting, throttling and reconciliation of queued alerts.

These operators tolerate duplicate alerts left in the outbox by a retried run.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    format_string,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from faultwatch.functions.instants import (
    SECOND,
    elapsed_micros,
    integer_divide,
    to_micros,
)
from faultwatch.functions.text import split_message
from faultwatch.operators.alerts import CHANGE
from faultwatch.operators.snapshots import SNAPSHOT_KEYS
from faultwatch.primitives.joins import lookup_join
from faultwatch.primitives.ordered import (
    checkpoint_ordered,
    prepare_ordered,
    latest_value,
    previous_max,
    previous_value,
    running_sum,
)
from faultwatch.primitives.spacing import throttle_timestamps
from faultwatch.session import checkpoint

# Maximum message length, in code points, that the chat channel accepts.
MESSAGE_LIMIT = 4096

REJECTED = "rejected"
EXHAUSTED = "exhausted"
SCHEDULED = "scheduled"


@dataclass(frozen=True)
class RetryPolicy:
    """Exponential backoff: delay by ``2 ** n * wait`` after n failures, until ``max_failures``."""

    max_failures: int = 5
    wait: timedelta = timedelta(minutes=1)
    piece_time: timedelta = timedelta(seconds=3)
    """How long each message chunk occupies the channel."""


def is_receipt() -> Column:
    """Return whether a send attempt succeeded, or null if it timed out."""
    return col("http_status") == HTTPStatus.OK.value


def is_rejection() -> Column:
    """Return whether a send attempt failed with a non-retryable error (any 4xx except 429)."""
    status = col("http_status")
    return status.between(400, 499) & (status != HTTPStatus.TOO_MANY_REQUESTS.value)


def redelivery_schedule(
    outbox: DataFrame,
    attempts: DataFrame,
    policy: RetryPolicy = RetryPolicy(),
    not_before: datetime | None = None,
) -> DataFrame:
    """Return the retry ``status`` of each undelivered alert. ``attempts`` must be deduplicated.

    Rejected and exhausted alerts have a ``reason``. For the rest, ``due_at`` is the later of the
    end of the backoff and ``not_before``, and ``send_at`` adds the queueing delay on one channel.
    """
    history = attempts.groupBy("alert_id").agg(
        count("*").alias("failures"),
        bool_or(is_receipt()).alias("is_delivered"),
        F.min(when(is_rejection(), col("http_status"))).alias("rejection"),
        F.max("attempted_at").alias("last_tried_at"),
    )
    failures = zeroifnull("failures")
    is_rejected = col("rejection").isNotNull()
    is_exhausted = failures >= policy.max_failures
    status = (
        when(is_rejected, REJECTED).when(is_exhausted, EXHAUSTED).otherwise(SCHEDULED)
    )
    backoff_micros = (F.pow(2, failures) * to_micros(policy.wait)).cast("long")
    retry_at = timestamp_micros(unix_micros("last_tried_at") + backoff_micros)
    retry_columns = {
        "piece_count": size(split_message(col("text"), MESSAGE_LIMIT)),
        "due_at": greatest("created_at", retry_at, lit(not_before)),
    }
    undelivered = checkpoint(
        lookup_join(outbox, history, ["alert_id"], "left")
        .where(~col("is_delivered").eqNullSafe(True))
        .select(
            "alert_id",
            failures.alias("failures"),
            status.alias("status"),
            when(is_rejected, format_string("refused with status %d", "rejection"))
            .when(is_exhausted, format_string("failed %d times", failures))
            .alias("reason"),
            *(
                when(~is_rejected & ~is_exhausted, value).alias(name)
                for name, value in retry_columns.items()
            ),
        )
        .distinct()
    )
    is_scheduled = col("status") == SCHEDULED
    queued = _apply_rate_limit(undelivered.where(is_scheduled), policy.piece_time)
    return queued.unionByName(
        undelivered.where(~is_scheduled), allowMissingColumns=True
    )


def _apply_rate_limit(alerts: DataFrame, time_per_chunk: timedelta) -> DataFrame:
    """Compute ``send_at`` as the total send time of prior alerts plus the maximum idle offset.

    This rewrites the recurrence ``send_at = max(due_at, end of previous send)`` as a running sum
    and a running maximum, neither of which requires the whole queue in a single task.
    """
    send_duration = col("piece_count").cast("long") * to_micros(time_per_chunk)
    prior_duration = col("work_so_far") - send_duration
    idle_offset = unix_micros("due_at") - prior_duration
    ordered = prepare_ordered(alerts, [], ["due_at", "alert_id"])
    scanned = ordered.scan(work_so_far=running_sum(send_duration)).scan(
        idle_before=previous_max(idle_offset)
    )
    send_at = timestamp_micros(prior_duration + greatest(idle_offset, "idle_before"))
    return scanned.rows().select(*alerts.columns, send_at.alias("send_at"))


def split_messages(outbox: DataFrame, limit: int = MESSAGE_LIMIT) -> DataFrame:
    """Split each alert into numbered chunks that fit ``limit`` and concatenate to its full text."""
    alerts = outbox.select("alert_id", "text").distinct()
    chunked = alerts.select(
        "alert_id", split_message(col("text"), limit).alias("pieces")
    )
    chunks = chunked.withColumn("piece_count", size("pieces")).select(
        "alert_id", "piece_count", posexplode("pieces").alias("position", "text")
    )
    return chunks.select(
        "alert_id", (col("position") + 1).alias("piece_no"), "piece_count", "text"
    )


def build_alert_digests(outbox: DataFrame, page_size: int = 20) -> DataFrame:
    """Batch change alerts into digest pages per run and regional, ordered by group.

    Pagination uses only the key columns. Alert text is collected one page at a time.
    """
    changes = outbox.where(col("kind") == CHANGE)
    alert_keys = changes.select("run_id", *SNAPSHOT_KEYS, "alert_id").distinct()
    numbered = checkpoint_ordered(
        alert_keys.withColumn("unnamed", col("asset_group").isNull()).fillna(
            {"asset_group": ""}
        ),
        ["run_id", "regional"],
        ["unnamed", "asset_group", "alert_id"],
    ).scan(position=running_sum(lit(1)))
    page_no = (integer_divide(col("position") - 1, page_size) + 1).cast("int")
    texts = sort_array(collect_list(struct("position", "text")))["text"]
    return (
        numbered.rows()
        .join(changes.select("alert_id", "text").distinct(), "alert_id")
        .groupBy("run_id", "regional", page_no.alias("page_no"))
        .agg(count("*").alias("alerts"), array_join(texts, "\n\n").alias("text"))
    )


def alert_cooldown(
    outbox: DataFrame, cooldown: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Throttle change alerts so that at most one per key is ``released`` within ``cooldown``.

    A suppressed alert is ``covered_by`` the last released alert and does not extend the cooldown.
    """
    alerts = checkpoint(
        outbox.where(col("kind") == CHANGE)
        .select(*SNAPSHOT_KEYS, col("created_at").alias("instant"), "alert_id")
        .distinct()
    )
    release_times = throttle_timestamps(alerts, SNAPSHOT_KEYS, cooldown).withColumn(
        "is_due", lit(True)
    )
    flagged = lookup_join(alerts, release_times, [*SNAPSHOT_KEYS, "instant"], "left")
    is_first_at_timestamp = ~col("instant").eqNullSafe(col("instant_before"))
    is_released = col("is_due").isNotNull() & is_first_at_timestamp
    return (
        checkpoint_ordered(flagged, SNAPSHOT_KEYS, ["instant", "alert_id"])
        .scan(instant_before=previous_value("instant"))
        .scan(last_released=latest_value(when(is_released, col("alert_id"))))
        .rows()
        .select(
            "alert_id",
            is_released.alias("released"),
            when(~is_released, col("last_released")).alias("covered_by"),
        )
    )


def build_delivery_report(outbox: DataFrame, attempts: DataFrame) -> DataFrame:
    """Count delivered, duplicated, undelivered and unattempted alerts per run and kind."""
    is_rate_limited = col("http_status") == HTTPStatus.TOO_MANY_REQUESTS.value
    outcomes = (
        attempts.distinct()
        .groupBy("alert_id")
        .agg(
            count_if(is_receipt()).alias("receipts"),
            count_if(is_rate_limited).alias("rate_limited"),
            F.min(when(is_receipt(), col("attempted_at"))).alias("delivered_at"),
        )
    )
    delivery_count = col("receipts")
    latency = avg(elapsed_micros("created_at", "delivered_at")) / SECOND
    return (
        outbox.select("alert_id", "run_id", "kind", "created_at")
        .distinct()
        .join(outcomes, "alert_id", "left")
        .groupBy("run_id", "kind")
        .agg(
            count("*").alias("alerts"),
            count_if(delivery_count > 0).alias("delivered"),
            count_if(delivery_count > 1).alias("duplicated"),
            count_if(delivery_count == 0).alias("undelivered"),
            count_if(delivery_count.isNull()).alias("untried"),
            zeroifnull(F.sum("rate_limited")).alias("rate_limited"),
            latency.alias("mean_latency_seconds"),
        )
    )
