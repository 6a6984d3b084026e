from datetime import timedelta

import pytest
from pyspark.sql.functions import lit, timestamp_seconds, unix_seconds

from faultwatch.primitives.spacing import throttle_timestamps


@pytest.mark.parametrize("gap", [1, 7, 256, 1000])
def test_throttle_covers_full_time_range_of_large_key_group(spark, gap):
    timestamps_df = spark.range(90_000).select(lit("a"), timestamp_seconds("id"))
    throttled_df = throttle_timestamps(
        timestamps_df.toDF("key", "instant"), ["key"], timedelta(seconds=gap)
    )
    seconds = throttled_df.select(unix_seconds("instant")).toArrow()[0].to_pylist()
    assert sorted(seconds) == list(range(0, 90_000, gap))
