"""Streaming upsert of text extracts into a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from faultwatch import schemas
from faultwatch.primitives.joins import lookup_join
from faultwatch.session import checkpoint
from faultwatch.sources import extracts
from faultwatch.storage.merged import MergeTable
from faultwatch.storage.parts import PartTable
from faultwatch.streaming.job import StreamJob

_EXTRACT_RECORD_SCHEMA = schemas.struct(
    *schemas.pick(schemas.EXTRACT_LINES, "source", "as_of", "line_id"),
    *schemas.OCCURRENCE,
)


class ExtractMerge(StreamJob):
    """Keeps the latest record per source and occurrence. An extract must arrive in one batch.

    Incomplete extracts are quarantined in full; for complete ones, only the malformed lines are.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._latest = MergeTable(
            spark,
            f"{path}/latest",
            _EXTRACT_RECORD_SCHEMA,
            ["source", "occurrence_id"],
            ["as_of", "line_id"],
        )
        self.quarantine = PartTable(
            spark, f"{path}/quarantine", extracts.QUARANTINE, "batch"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        join_keys = extracts.EXTRACT_KEYS
        incomplete = checkpoint(
            extracts.check_extract_completeness(batch)
            .where(col("status") != extracts.COMPLETE)
            .select(*join_keys, col("status").alias("problem"))
        )
        complete = lookup_join(batch, incomplete, join_keys, "left_anti")
        parsed = checkpoint(extracts.parse_extract_lines(complete))
        rejected = lookup_join(batch, incomplete, join_keys).unionByName(
            extracts.get_malformed_lines(parsed)
        )
        self.quarantine.write(rejected, batch_id)
        self._latest.merge(extracts.get_valid_records(parsed), batch_id)

    def read(self) -> DataFrame:
        """Return one row per source and occurrence, with the ``as_of`` of its extract."""
        value_columns = schemas.OCCURRENCE_VALUES.names
        return self._latest.read().select(
            "source", "occurrence_id", "as_of", *value_columns
        )
