"""The audit table: a permanent record of the outcome of each stage of each run."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, lit, when

from faultwatch import schemas
from faultwatch.functions.instants import utc_date
from faultwatch.primitives.joins import lookup_join
from faultwatch.session import create_local_df, materialize
from faultwatch.storage.parts import PartTable

OK, FAILED, SKIPPED = "ok", "failed", "skipped"

# Matches secrets in connection strings and URLs: ``password=secret``, ``PWD={secret}``,
# ``token=secret``, ``user/secret@host`` or ``/bot123:secret``. Used by both Python and Spark.
SECRET_PATTERN = (
    r"(?i)(?:(?<=password=)|(?<=pwd=)|(?<=token=))(?:\{[^}]*\}|[^;&\s]+)"
    r"|(?<=\w[/:])[^/:@\s]+(?=@)"
    r"|(?<=/bot)\d+:[\w-]+"
)
MASK = "***"

_ARCHIVE_SCHEMA = schemas.struct(*schemas.RUN_AUDIT, audit_date=schemas.DATE)

_log = logging.getLogger(__name__)


def format_redacted_error(error: BaseException) -> str:
    """Format an exception as a one-line chat message, with secrets redacted and no stack trace."""
    if isinstance(error, Py4JJavaError):
        message = error.java_exception.toString()
    else:
        message = f"{type(error).__name__}: {str(error).strip()}"
    return re.sub(SECRET_PATTERN, MASK, message.splitlines()[0])


@dataclass
class StageOutcome:
    """The result of a stage. Setting ``error`` marks it as failed without stopping the run."""

    row_count: int | None = None
    error: str | None = None


@dataclass
class RunRecorder:
    """Collects the audit rows of one run."""

    run_id: int
    as_of: datetime
    source: str
    records: list[dict] = field(default_factory=list)

    @contextmanager
    def stage(self, name: str) -> Iterator[StageOutcome]:
        """Record the enclosed block as a stage, marking it as failed if it raises."""
        outcome = StageOutcome()
        try:
            yield outcome
        except BaseException as error:
            outcome.error = format_redacted_error(error)
            raise
        finally:
            self.record(
                name, FAILED if outcome.error else OK, outcome.row_count, outcome.error
            )

    def record(
        self,
        stage: str,
        status: str,
        row_count: int | None = None,
        error: str | None = None,
    ) -> None:
        """Buffer an audit row and log it immediately, in case the process is killed."""
        outcome = {
            "stage": stage,
            "status": status,
            "row_count": row_count,
            "error": error,
        }
        self.records.append(self._identity() | outcome)
        level = logging.ERROR if status == FAILED else logging.INFO
        _log.log(
            level, "run %d: %s %s: %s", self.run_id, stage, status, error or row_count
        )

    def columns(self) -> dict[str, Column]:
        """Return the literal columns that identify this run."""
        return {name: lit(value) for name, value in self._identity().items()}

    def _identity(self) -> dict:
        return {"run_id": self.run_id, "as_of": self.as_of, "source": self.source}


class AuditLog:
    """A live audit table that runs append to, plus an archive of older runs.

    Archiving rewrites the retained rows as one tagged part, which supersedes all earlier parts.
    The archive part with the same number becomes visible only after that commit, so each row is
    always in exactly one of the two tables.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartTable(spark, path, schemas.RUN_AUDIT)
        self._archive = PartTable(
            spark, f"{path}/archive", _ARCHIVE_SCHEMA, partition_by=["audit_date"]
        )

    @contextmanager
    def run(self, run_id: int, as_of: datetime, source: str) -> Iterator[RunRecorder]:
        """Record a run's stages and save them in a single write on exit, even if the run fails."""
        if as_of.tzinfo is None:
            raise ValueError("as_of needs a time zone")
        recorder = RunRecorder(run_id, as_of, source)
        try:
            yield recorder
        finally:
            audit_df = create_local_df(
                self._table.spark, recorder.records, schemas.RUN_AUDIT
            )
            self.append(audit_df.coalesce(1))

    def append(self, audit_df: DataFrame) -> None:
        """Append a DataFrame of audit rows."""
        self._table.append(audit_df)

    def read(self) -> DataFrame:
        """Read the live audit rows."""
        live_parts = []
        for part in self._table.newest_first():
            live_parts.append(part)
            if part.tag is not None:
                break
        return self._table.read(live_parts)

    def read_archive(self) -> DataFrame:
        """Read the archived rows, including the UTC ``audit_date`` partition column."""
        part_pairs = (
            (part, self._table.part(part.number)) for part in self._archive.parts()
        )
        return self._archive.read(
            part
            for part, live_part in part_pairs
            if live_part and live_part.tag is not None
        )

    def archive(self, cutoff: datetime) -> int:
        """Archive runs whose rows all predate ``cutoff``, and return the number of rows archived.

        Each source's last run with a successful extract is retained, since contingency alerts refer
        to it. Rows are deduplicated. The operation is idempotent and safe to interrupt.
        """
        run_keys = ["source", "run_id"]
        live_df = self.read()
        flagged_df = lookup_join(
            live_df.distinct(), _mark_runs_to_archive(live_df, cutoff), run_keys
        )
        dated_df = materialize(flagged_df.withColumn("audit_date", utc_date("as_of")))
        to_archive_df = dated_df.where("moves")
        min_date, max_date = to_archive_df.agg(
            F.min("audit_date"), F.max("audit_date")
        ).first()
        archived_df = self.read_archive().where(
            col("audit_date").between(min_date, max_date)
        )
        new_df = lookup_join(
            to_archive_df, archived_df, schemas.RUN_AUDIT.names, "left_anti"
        )

        part_number = self._table.next_number()
        archived_count = self._archive.write(
            new_df.hint("rebalance", "audit_date"), part_number
        ).row_count
        self._table.write(
            dated_df.where(~col("moves")), part_number, tag=archived_count
        )
        return archived_count


def _mark_runs_to_archive(audit_df: DataFrame, cutoff: datetime) -> DataFrame:
    is_extract_ok = col("stage").eqNullSafe("extract") & col("status").eqNullSafe(OK)
    runs_df = audit_df.groupBy("source", "run_id").agg(
        bool_and((col("as_of") < cutoff).eqNullSafe(True)).alias("is_old"),
        bool_or(is_extract_ok).alias("is_good"),
    )
    last_good_df = runs_df.groupBy("source").agg(
        F.max(when(col("is_good"), col("run_id"))).alias("last_good")
    )
    should_archive = col("is_old") & ~col("run_id").eqNullSafe(col("last_good"))
    return lookup_join(runs_df, last_good_df, ["source"]).select(
        "source", "run_id", should_archive.alias("moves")
    )
