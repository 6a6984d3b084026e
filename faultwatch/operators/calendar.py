"""Run calendar for evaluating the open occurrences at many runs in a single pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lead,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from faultwatch.functions.instants import from_micros
from faultwatch.functions.lifecycle import is_unclosed_at
from faultwatch.primitives.columns import computed_once
from faultwatch.primitives.joins import RangeJoinGrid, lookup_join
from faultwatch.primitives.ordered import prepare_ordered, next_value, previous_value
from faultwatch.session import get_parallelism


@dataclass(frozen=True)
class Contribution:
    """Amounts that a row adds to its key's totals during the interval ``[start, end)``."""

    start: Column
    end: Column
    amounts: Mapping[str, Column]


class RunCalendar:
    """Calendar of the reachable runs in a table with ``run_id``, ``as_of`` and ``reachable``.

    Runs are ordered by ``run_id``. ``as_of`` usually increases with it, but this is not required.
    """

    def __init__(self, runs: DataFrame):
        reachable_runs = runs.where("reachable").select("run_id", "as_of", "reachable")
        as_of_micros = unix_micros("as_of")
        stats = reachable_runs.agg(
            count("*").alias("runs"),
            F.min("run_id").alias("first_run_id"),
            F.max("run_id").alias("last_run_id"),
            max_by(as_of_micros, "run_id").alias("last_instant"),
            zeroifnull(F.min(as_of_micros)).alias("earliest"),
            zeroifnull(F.max(as_of_micros)).alias("latest"),
            RangeJoinGrid.bounds_of(as_of_micros).alias("bounds"),
        ).first()
        self.first_run_id: int | None = stats.first_run_id
        self.last_run_id: int | None = stats.last_run_id
        self.last_as_of = from_micros(stats.last_instant) if stats.runs else None
        self.earliest = from_micros(stats.earliest)
        self.latest = from_micros(stats.latest)
        self._grid = RangeJoinGrid(stats.bounds)
        self.runs = (
            prepare_ordered(reachable_runs, ["reachable"], ["run_id"], stats.runs)
            .scan(next_run_id=next_value("run_id"), next_as_of=next_value("as_of"))
            .rows()
        )
        self._by_instant = (
            prepare_ordered(
                reachable_runs, ["reachable"], ["as_of", "run_id"], stats.runs
            )
            .scan(_after=previous_value("as_of"))
            .rows()
        )

    def is_chronological(self) -> bool:
        """Return whether ``as_of`` is non-decreasing in run order."""
        return self.runs.where(col("next_as_of") < col("as_of")).isEmpty()

    def overlaps_occurrence(self) -> Column:
        """Return a pushdown-friendly predicate for occurrences overlapping the calendar's range."""
        return (col("opened_at") <= self.latest) & is_unclosed_at(self.earliest)

    def with_next_run(
        self, df: DataFrame, timestamp: Column, how: str = "inner"
    ) -> DataFrame:
        """Add ``run_id`` and ``as_of`` of the earliest run at or after each row's ``timestamp``."""
        cells = self._grid.cells(unix_micros("_after") + 1, unix_micros("as_of"))
        run_intervals = self._by_instant.select(
            "run_id", "as_of", "_after", cells.alias("_cell")
        )
        binned_df = computed_once(df, _own_cell=self._grid.cell(unix_micros(timestamp)))
        is_next_run = (
            (col("_own_cell") == col("_cell"))
            & (timestamp <= col("as_of"))
            & (col("_after").isNull() | (timestamp > col("_after")))
        )
        return binned_df.join(run_intervals, is_next_run, how).drop(
            "_own_cell", "_cell", "_after"
        )

    def with_first_run_during(self, df: DataFrame) -> DataFrame:
        """Add the lowest ``run_id`` in each row's ``[since, until)`` interval, and its ``as_of``.

        A null ``until`` means the interval is unbounded. Rows with no matching run are dropped.
        """
        is_before_end = col("until").isNull() | (col("as_of") < col("until"))
        if self.is_chronological():
            return self.with_next_run(df, col("since")).where(is_before_end)
        interval_columns = ["since", "until"]
        intervals = df.select(
            struct(*interval_columns).alias("span"),
            col("since").alias("as_of"),
            "until",
        )
        first_runs = (
            self.at_every_run(intervals.where(is_before_end).distinct())
            .groupBy("span")
            .agg(F.min(struct("run_id", "as_of")).alias("run"))
        )
        return lookup_join(df, first_runs.select("span.*", "run.*"), interval_columns)

    def levels(
        self,
        df: DataFrame,
        keys: Sequence[str],
        contributions: Sequence[Contribution],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Return each key's running totals at every run where they change, valid up to ``until``.

        Each contribution becomes a start event that adds its amounts and an end event that
        subtracts them, each applied at the next run. Events are pre-aggregated per key and run
        before the shuffle, so even a skewed key has at most one row per run in its window. Callers
        that later group by a subset of the keys can pass it as ``partition_by`` to avoid a shuffle.
        """
        amount_names = [
            name for contribution in contributions for name in contribution.amounts
        ]
        event_array = array(
            *(
                _event_struct(contribution, timestamp, sign, amount_names)
                for contribution in contributions
                for timestamp, sign in ((contribution.start, 1), (contribution.end, -1))
            )
        )
        events = df.select(*keys, inline(event_array)).dropna(subset="_instant")
        net_changes = (
            self.with_next_run(events, col("_instant"))
            .groupBy(*keys, "run_id", "as_of")
            .agg(*(F.sum(name).alias(name) for name in amount_names))
            .where(" OR ".join(f"{name} != 0" for name in amount_names))
        )
        if partition_by:
            net_changes = net_changes.repartition(
                get_parallelism(df.sparkSession), *partition_by
            )
        key_window = Window.partitionBy(*keys).orderBy("as_of")
        cumulative_window = key_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_totals = {
            name: F.sum(name).over(cumulative_window) for name in amount_names
        }
        return net_changes.withColumns(
            {**running_totals, "until": lead("as_of").over(key_window)}
        )

    def at_every_run(self, levels: DataFrame) -> DataFrame:
        """Expand each row of `levels` to one row per run in its validity interval."""
        cells = self._grid.cells(unix_micros("as_of"), unix_micros("until"))
        intervals = levels.withColumn("_cell", cells).withColumnRenamed(
            "as_of", "_since"
        )
        is_in_interval = (
            (col("_cell") == self._grid.cell(unix_micros("as_of")))
            & (col("_since") <= col("as_of"))
            & (col("until").isNull() | (col("as_of") < col("until")))
        )
        runs = self.runs.select("run_id", "as_of")
        return (
            intervals.drop("run_id")
            .join(runs, is_in_interval)
            .drop("_cell", "_since", "until")
        )


def _event_struct(
    contribution: Contribution,
    timestamp: Column,
    sign: int,
    amount_names: Sequence[str],
) -> Column:
    has_duration = contribution.end.isNull() | (contribution.start < contribution.end)
    amounts = (
        contribution.amounts.get(name, lit(0)).cast("long") for name in amount_names
    )
    return struct(
        when(has_duration, timestamp).alias("_instant"),
        *(
            (zeroifnull(amount) * sign).alias(name)
            for name, amount in zip(amount_names, amounts)
        ),
    )
