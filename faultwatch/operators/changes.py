"""Process the warehouse change feed in commit order (``change_id``), ignoring arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from faultwatch import schemas
from faultwatch.primitives.ordered import (
    checkpoint_ordered,
    next_value,
    previous_value,
    running_sum,
)


def occurrence_versions(changes: DataFrame) -> DataFrame:
    """Build each occurrence's SCD Type 2 version history, skipping no-op changes."""
    tracked_columns = ["is_deleted", *schemas.OCCURRENCE_VALUES.names]
    versions = (
        checkpoint_ordered(changes.distinct(), ["occurrence_id"], ["change_id"])
        .scan(before=previous_value(struct(*tracked_columns)))
        .where(~struct(*tracked_columns).eqNullSafe(col("before")))
        .scan(version_no=running_sum(lit(1)), valid_to=next_value("changed_at"))
    )
    return versions.rows().select(
        "occurrence_id",
        col("version_no").cast("int"),
        "change_id",
        *tracked_columns,
        col("changed_at").alias("valid_from"),
        "valid_to",
    )
