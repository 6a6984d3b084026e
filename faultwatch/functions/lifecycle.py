"""Column expressions for an occurrence's open status, service time and SLA deadlines.

The expressions read ``opened_at`` and ``closed_at``; a null ``closed_at`` means still open.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, least, lit, timestamp_micros, unix_micros, when

from faultwatch.functions.instants import MINUTE, elapsed_minutes

# An occurrence breaches its SLA when its service time, in whole minutes, exceeds this threshold.
SLA_MINUTES = 480
# An occurrence is due soon when fewer than this many SLA minutes remain.
WARNING_MINUTES = 120

DUE_SOON, BREACHED = "due_soon", "breached"


def is_open_at(as_of: datetime | Column) -> Column:
    """Return whether ``as_of`` falls in the half-open interval ``[opened_at, closed_at)``."""
    return (col("opened_at") <= lit(as_of)) & is_unclosed_at(as_of)


def is_unclosed_at(as_of: datetime | Column) -> Column:
    """Return whether ``closed_at`` is null or later than ``as_of``."""
    return col("closed_at").isNull() | (col("closed_at") > lit(as_of))


def is_ever_open() -> Column:
    """Return whether the occurrence was ever open; false if ``closed_at <= opened_at``."""
    return is_unclosed_at(col("opened_at"))


def is_properly_closed() -> Column:
    """Return whether ``closed_at`` is at or after ``opened_at``; null if still open."""
    return col("closed_at") >= col("opened_at")


def minutes_to_close() -> Column:
    """Return the final service time in minutes; null unless the occurrence is properly closed."""
    return when(is_properly_closed(), elapsed_minutes("opened_at", "closed_at"))


def service_minutes_at(as_of: datetime | Column) -> Column:
    """Return the service time in minutes at ``as_of``; null if the occurrence opened later."""
    now = lit(as_of)
    return when(
        col("opened_at") <= now, elapsed_minutes("opened_at", least("closed_at", now))
    )


def sla_deadline(sla_minutes: int | Column = SLA_MINUTES) -> Column:
    """Return the timestamp by which the occurrence should be closed."""
    sla_micros = lit(sla_minutes).cast("long") * MINUTE
    return timestamp_micros(unix_micros("opened_at") + sla_micros)


def breach_timestamp(sla_minutes: int = SLA_MINUTES) -> Column:
    """Return the earliest timestamp that counts as a breach: one full minute past the deadline."""
    return sla_deadline(sla_minutes + 1)
