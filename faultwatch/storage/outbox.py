"""The outbox table of alerts queued for delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultwatch import schemas
from faultwatch.storage.parts import Part, PartTable

# Outbox columns plus the values used in the alert text, null where not applicable to its kind.
ALERT_SCHEMA = schemas.struct(
    *schemas.OUTBOX,
    source=schemas.STRING,
    occurrence_id=schemas.LONG,
    scope=schemas.STRING,
    current_count=schemas.LONG,
    delta=schemas.LONG,
    impact=schemas.LONG,
    breached=schemas.LONG,
    stage=schemas.STRING,
    deadline=schemas.TIMESTAMP,
    last_good_run_id=schemas.LONG,
    last_good_at=schemas.TIMESTAMP,
    error=schemas.STRING,
)


class Outbox:
    """An append-only table with one row per ``alert_id``."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartTable(spark, path, ALERT_SCHEMA)

    def enqueue(self, alerts_df: DataFrame, span: tuple[int, int] = (0, 0)) -> int:
        """Append the alerts that are not already queued, and return the number added.

        ``span`` is the alerts' minimum and maximum run id, or the bounds of another increasing
        sequence number that is stable across retries. A part is never numbered below its span,
        so deduplication can skip all older parts. All writers to an outbox must use the same
        sequence, or all omit ``span``.
        """
        span_min, span_max = span
        if recent_parts := self.parts(after=span_min - 1):
            alerts_df = alerts_df.join(
                self.read(recent_parts).select("alert_id"), "alert_id", "left_anti"
            )
        return self._table.write(
            alerts_df, max(self._table.next_number(), span_max)
        ).row_count

    def parts(self, after: int | None = None) -> list[Part]:
        """Return the parts, one per `enqueue` call, in write order."""
        return self._table.parts(after)

    def read(self, parts: list[Part] | None = None) -> DataFrame:
        """Read all alerts ever queued, or only those in the given parts."""
        return self._table.read(parts)
