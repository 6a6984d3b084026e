"""Parse text logs stored as rows of ``line_id``, ``source`` and ``line``.

An entry starts with a header line such as ``2024-01-15 08:00:06,716 - ERROR - link dropped``. Any
other line, such as part of a traceback, continues the source's previous entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    left,
    length,
    lit,
    regexp_extract,
    replace,
    sort_array,
    struct,
    substr,
    when,
)

from faultwatch.functions.instants import parse_utc
from faultwatch.primitives.columns import computed_once
from faultwatch.primitives.ordered import prepare_ordered, latest_value

LOG_FORMAT = "%(asctime)s - %(levelname)s - %(message)s"

# Messages logged at the start and end of a monitor run.
RUN_STARTED = "run started"
RUN_FINISHED = "run finished"

_TIMESTAMP_LENGTH = len("yyyy-mm-dd hh:mm:ss,mmm")
_SEPARATOR = " - "
_HEADER_PATTERN = (
    r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} - (DEBUG|INFO|WARNING|ERROR|CRITICAL) - "
)


def parse_log_headers(lines: DataFrame) -> DataFrame:
    """Parse each entry's header line into ``logged_at``, ``level`` and ``message``."""
    return _parse_lines(lines).dropna(subset="logged_at").drop("line")


def parse_log_entries(lines: DataFrame) -> DataFrame:
    """Return one row per entry, keyed by its first ``line_id``, with all its lines in ``message``.

    Each line before a source's first header becomes its own row, with a null timestamp and level.
    """
    header_id = when(col("logged_at").isNotNull(), col("line_id"))
    entry_lines = (
        prepare_ordered(lines, ["source"], ["line_id"])
        .map(_parse_lines)
        .scan(entry=latest_value(header_id))
    )
    message_lines = sort_array(collect_list(struct("line_id", "message")))["message"]
    return (
        entry_lines.rows()
        .groupBy(coalesce("entry", "line_id").alias("line_id"), "source")
        .agg(
            F.max("logged_at").alias("logged_at"),
            F.max("level").alias("level"),
            array_join(message_lines, "\n").alias("message"),
            count("*").alias("line_count"),
        )
    )


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into ``logged_at``, ``level`` and ``message``.

    Continuation lines get a null timestamp and level, and keep their full text as the message.
    """
    level, line = col("level"), col("line")
    timestamp_text = replace(left(line, lit(_TIMESTAMP_LENGTH)), lit(","), lit("."))
    is_header = col("logged_at").isNotNull()
    header_message = substr(
        line, length(level) + _TIMESTAMP_LENGTH + 2 * len(_SEPARATOR) + 1
    )
    return (
        computed_once(lines, level=regexp_extract(line, _HEADER_PATTERN, 1))
        .transform(
            computed_once, logged_at=when(level != "", parse_utc(timestamp_text))
        )
        .withColumn("message", when(is_header, header_message).otherwise(line))
        .withColumn("level", when(is_header, level))
    )
