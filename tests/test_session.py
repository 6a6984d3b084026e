from unittest.mock import MagicMock

import pytest

from faultwatch.session import materialize, new_temp_path
from faultwatch.streaming.job import read_parquet_stream


def create_unconfigured_session(master, settings):
    spark = MagicMock(conf=settings)
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    [file] = materialize(spark.range(3).coalesce(1)).inputFiles()
    assert spark.sparkContext.getCheckpointDir().removeprefix("file:") in file


def test_cluster_uses_configured_checkpoint_dir():
    spark = create_unconfigured_session(
        "yarn", {"spark.checkpoint.dir": "/shared/checkpoints"}
    )
    new_temp_path(spark, "test")
    spark.sparkContext.setCheckpointDir.assert_called_once_with("/shared/checkpoints")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_temp_path(create_unconfigured_session(master, {}), "test")


@pytest.mark.parametrize(
    "settings", [{}, {"spark.sql.artifact.isolation.enabled": "true"}]
)
def test_restarted_stream_reuses_codegen_cache_unless_isolated(
    spark, tmp_path, configure, settings
):
    configure(settings)
    df = spark.range(10).coalesce(1)
    df.write.parquet(f"{tmp_path}/in")
    metrics = getattr(spark._jvm, "org.apache.spark.metrics.source.CodegenMetrics")
    compilation_counts = []
    for run_index in range(2):
        writer = read_parquet_stream(spark, f"{tmp_path}/in", df.schema).writeStream
        writer = writer.foreachBatch(
            lambda batch_df, _: batch_df.selectExpr("id * 3").collect()
        )
        writer = writer.option("checkpointLocation", f"{tmp_path}/{run_index}")
        writer.trigger(availableNow=True).start().awaitTermination()
        compilation_counts.append(metrics.METRIC_COMPILATION_TIME().getCount())
    assert (compilation_counts[1] > compilation_counts[0]) == bool(settings)
