"""Spark session settings and helpers for truncating lineage via shared storage."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default timestamp encoding has no statistics, which prevents row group pruning by time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Starting a streaming query clones the session. An isolated clone has its own class loader,
    # so it would recompile all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; ``settings`` adds to or overrides them."""
    builder = SparkSession.builder.appName("faultwatch")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of partitions needed to use the whole cluster."""
    shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def create_local_df(
    spark: SparkSession, records: Sequence[Mapping], schema: StructType
) -> DataFrame:
    """Create a small or empty DataFrame from local records, using Arrow to avoid Python tasks."""
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory shared by all executors."""
    return f"{_get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to reliable storage so that it survives executor loss."""
    _get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` as Parquet, which enables pruning and accurate size estimates."""
    spark = df.sparkSession
    path = new_temp_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_counts(
    df: DataFrame, **conditions: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize ``df`` and count the rows that match each condition in the same pass."""
    observation = Observation()
    metrics = (
        count_if(condition).alias(name) for name, condition in conditions.items()
    )
    return materialize(df.observe(observation, *metrics)), observation.get


def _get_checkpoint_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None:
            if context.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="faultwatch-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        context.setCheckpointDir(checkpoint_dir)
    return context.getCheckpointDir()
