"""Health checks for the monitoring pipeline, computed from each source's audit log.

A source is one installation of the monitor; a run is identified by ``source`` and ``run_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    min_by,
    size,
    sort_array,
    when,
    zeroifnull,
)

from faultwatch.functions.instants import elapsed_minutes
from faultwatch.primitives.joins import RangeJoinGrid
from faultwatch.primitives.ordered import (
    checkpoint_ordered,
    prepare_ordered,
    previous_value,
    with_trailing_values,
)


def with_last_successful_run(
    runs: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Add the ID and timestamp of the source's last ``reachable`` run before each run.

    Pass ``row_count`` if ``runs`` is already materialized, to skip the checkpoint and count.
    """
    reachable = col("reachable")
    ordering_args = (runs, ["source"], ["run_id"])
    ordered = (
        prepare_ordered(*ordering_args, row_count)
        if row_count
        else checkpoint_ordered(*ordering_args)
    )
    scanned = ordered.scan(
        last_good_run_id=previous_value(when(reachable, col("run_id"))),
        last_good_at=previous_value(when(reachable, col("as_of"))),
    )
    return scanned.rows()


def find_unreachable_runs(audit: DataFrame) -> DataFrame:
    """Return runs in which no extract succeeded, with their error and the last successful run."""
    return (
        with_last_successful_run(_aggregate_extract_outcomes(audit))
        .where(~col("reachable"))
        .drop("reachable")
    )


def source_outages(audit: DataFrame) -> DataFrame:
    """Group each source's consecutive unreachable runs into outages, with their recovery times."""
    failed = ~col("reachable")
    # Grouping by the last successful run yields exactly one outage plus its recovery run.
    return (
        with_last_successful_run(_aggregate_extract_outcomes(audit).drop("error"))
        .groupBy("source", "last_good_run_id")
        .agg(
            F.min("run_id").alias("first_run_id"),
            count_if(failed).alias("failed_runs"),
            min_by("as_of", "run_id").alias("started_at"),
            F.max(when(~failed, col("as_of"))).alias("recovered_at"),
        )
        .where(col("failed_runs") > 0)
        .withColumn("outage_minutes", elapsed_minutes("started_at", "recovered_at"))
        .drop("last_good_run_id")
    )


def silent_runs(audit: DataFrame, runs: DataFrame) -> DataFrame:
    """Return scheduled runs with no audit rows (``missing``) or no final status (``unfinished``).

    A source is expected in every run between its first and last audited runs.
    """
    is_ok = col("status") == "ok"
    is_terminal = (col("status") == "failed") | (is_ok & (col("stage") == "deliver"))
    audited_runs = audit.groupBy("source", "run_id").agg(
        bool_or(is_terminal).alias("concluded"),
        count_distinct(when(is_ok, col("stage"))).alias("stages_ok"),
    )
    grid = RangeJoinGrid.spanning(runs, col("run_id"))
    first_run_id = col("first")
    last_run_id = col("last")
    expected_runs = (
        audit.groupBy("source")
        .agg(F.min("run_id").alias("first"), F.max("run_id").alias("last"))
        .withColumn("cell", grid.cells(first_run_id, last_run_id))
        .join(runs.withColumn("cell", grid.cell(col("run_id"))), "cell")
        .where(col("run_id").between(first_run_id, last_run_id))
    )
    concluded = col("concluded")
    problem = when(concluded.isNull(), "missing").when(~concluded, "unfinished")
    return (
        expected_runs.join(audited_runs, ["source", "run_id"], "left")
        .withColumns({"problem": problem, "stages_ok": zeroifnull("stages_ok")})
        .select("source", "run_id", "as_of", "problem", "stages_ok")
        .dropna(subset="problem")
    )


def detect_extract_volume_drops(audit: DataFrame, lookback: int = 5) -> DataFrame:
    """Return successful extracts below half the median row count of the previous ``lookback``."""
    volumes = (
        audit.where((col("stage") == "extract") & (col("status") == "ok"))
        .where(col("row_count").isNotNull())
        .groupBy("source", "run_id")
        .agg(F.max("row_count").alias("row_count"))
    )
    ordered = checkpoint_ordered(volumes, ["source"], ["run_id"])
    return (
        with_trailing_values(ordered, "row_count", lookback, "earlier")
        .where(size("earlier") == lookback)
        .withColumn("usual_count", sort_array("earlier")[lookback // 2])
        .where(col("row_count").cast("decimal(19,0)") * 2 < col("usual_count"))
        .select("source", "run_id", "row_count", "usual_count")
    )


def _aggregate_extract_outcomes(audit: DataFrame) -> DataFrame:
    return (
        audit.where(col("stage") == "extract")
        .groupBy("source", "run_id")
        .agg(
            F.min("as_of").alias("as_of"),
            bool_or(col("status") == "ok").alias("reachable"),
            F.min("error").alias("error"),
        )
    )
