"""The command line: monitor a warehouse or a fleet, or run one of the ready-made queries."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
import pkgutil
import re
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from faultwatch import schemas
from faultwatch.functions.lifecycle import SLA_MINUTES
from faultwatch.functions.text import CRITICAL_FLAGS
from faultwatch.jobs.delivery import Delivery, DeliverySummary, Sender
from faultwatch.jobs.monitor import Monitor
from faultwatch.jobs.senders import ChatSender
from faultwatch.operators.messaging import MESSAGE_LIMIT
from faultwatch.plans.catalog import QUERIES
from faultwatch.session import build_session
from faultwatch.sources.files import read_workbook_files, stream_extract_files
from faultwatch.sources.logs import LOG_FORMAT, RUN_FINISHED, RUN_STARTED
from faultwatch.sources.tables import Source, TableSource
from faultwatch.sources.workbooks import WorkbookSource
from faultwatch.storage.audit import AuditLog
from faultwatch.streaming.fleet import FleetWatch
from faultwatch.streaming.job import read_parquet_stream
from faultwatch.streaming.monitor import MonitorStream

_log = logging.getLogger("faultwatch")


class UsageError(ValueError):
    """Raised when a command's options or configuration are invalid."""


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    try:
        return options.run(spark or build_session(), options)
    except UsageError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="faultwatch", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name the ready-made queries")

    cycle = subparsers.add_parser("cycle", help="do one monitoring cycle")
    cycle.set_defaults(run=_run_cycle)
    cycle.add_argument(
        "config", type=Path, help="JSON file of sources, folders and chat"
    )
    cycle.add_argument(
        "--as-of", type=_parse_timestamp, help="instant to look at (default: now)"
    )
    cycle.add_argument(
        "--run-id", type=int, help="default: the instant in epoch seconds"
    )

    watch = subparsers.add_parser(
        "watch", help="do a cycle for every run announced in a folder"
    )
    watch.set_defaults(run=_run_watch)
    watch.add_argument("config", type=Path, help="the same file as for cycle")
    watch.add_argument(
        "--runs", required=True, help="folder where monitor_runs Parquet files land"
    )

    fleet = subparsers.add_parser(
        "fleet", help="monitor many sources from the files that they land"
    )
    fleet.set_defaults(run=_run_fleet)
    fleet.add_argument(
        "--extracts", required=True, help="folder of source=S/as_of=T/*.txt"
    )
    fleet.add_argument("--workbooks", required=True, help="folder of source=S/*.xlsx")
    fleet.add_argument(
        "--state", required=True, help="folder for snapshots, outbox and audit"
    )
    fleet.add_argument(
        "--critical-flags", nargs="+", default=CRITICAL_FLAGS, metavar="FLAG"
    )
    fleet.add_argument("--sla-minutes", type=int, default=SLA_MINUTES)
    fleet.add_argument("--max-senders", type=int, help="most tasks that send at once")
    channel = fleet.add_mutually_exclusive_group(required=True)
    channel.add_argument(
        "--chat", nargs=2, metavar=("URL", "ID"), help="both may hold ${NAME}"
    )
    channel.add_argument(
        "--sender", help="module:name of a function send(alert_id, text)"
    )

    for subparser in (watch, fleet):
        subparser.add_argument(
            "--interval", help="such as '1 minute' (default: catch up, stop)"
        )
    for monitor in (cycle, watch, fleet):
        monitor.add_argument(
            "--log-file", help="append the log here instead of to standard error"
        )

    archive = subparsers.add_parser(
        "archive", help="move old runs from the audit to its archive"
    )
    archive.set_defaults(run=_archive)
    archive.add_argument("audit", help="the audit's folder")
    archive.add_argument(
        "--before", type=_parse_timestamp, required=True, help="runs before this move"
    )

    query = subparsers.add_parser("query", help="run a ready-made query")
    query.set_defaults(run=_run_query)
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("--data", required=True, help="folder of <table>.parquet")
    query.add_argument("--as-of", type=_parse_timestamp, help="instant to look at")
    query.add_argument(
        "--since", type=_parse_timestamp, help="earlier instant to compare with"
    )
    query.add_argument(
        "--output", help="new Parquet folder (default: print the first rows)"
    )
    return parser


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> int:
    query = QUERIES[options.name]
    time_args = {
        name: value for name in ("since", "as_of") if (value := getattr(options, name))
    }
    for name in time_args.keys() - inspect.signature(query).parameters:
        raise UsageError(f"{options.name} does not take --{name.replace('_', '-')}")
    result = query(spark, options.data, **time_args)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)
    return 0


def _run_cycle(spark: SparkSession, options: argparse.Namespace) -> int:
    monitor = Monitor(spark, **_read_config(options.config))
    as_of = options.as_of or datetime.now(timezone.utc).replace(microsecond=0)
    run_id = int(as_of.timestamp()) if options.run_id is None else options.run_id
    with _logged_execution(options.log_file):
        result = monitor.run(run_id, as_of)
    _print_delivery_summary(result.drained)
    return int(result.needs_attention)


def _run_watch(spark: SparkSession, options: argparse.Namespace) -> int:
    config = _read_config(options.config)
    state_dir, output_dir = (
        f"{config.pop(name)}/watch" for name in ("state_dir", "output_dir")
    )
    send = config.pop("send")
    max_senders = config.pop("max_senders", None)
    delivery = send and Delivery(
        spark, f"{output_dir}/attempts", send, max_senders, MESSAGE_LIMIT
    )
    job = MonitorStream(spark, state_dir, delivery=delivery, **config)
    return _run_stream(
        job, read_parquet_stream(spark, options.runs, schemas.MONITOR_RUNS), options
    )


def _run_fleet(spark: SparkSession, options: argparse.Namespace) -> int:
    chat_config = options.chat and _expand_env_vars(
        dict(zip(("url", "chat_id"), options.chat))
    )
    job = FleetWatch(
        spark,
        options.state,
        lambda: read_workbook_files(spark, options.workbooks),
        send=_build_sender(chat_config, options.sender),
        max_senders=options.max_senders,
        sla_minutes=options.sla_minutes,
        critical_flags=options.critical_flags,
    )
    return _run_stream(job, stream_extract_files(spark, options.extracts), options)


def _archive(spark: SparkSession, options: argparse.Namespace) -> int:
    print(f"{AuditLog(spark, options.audit).archive(options.before)} rows archived")
    return 0


def _run_stream(
    job: MonitorStream | FleetWatch, stream: DataFrame, options: argparse.Namespace
) -> int:
    with _logged_execution(options.log_file):
        job.deliver()
        job.start(stream, interval=options.interval).awaitTermination()
    _print_delivery_summary(job.drained)
    return int(job.drained.refused > 0)


def _print_delivery_summary(summary: DeliverySummary) -> None:
    print(
        f"{summary.sent} alerts sent, {summary.refused} refused ({summary.rejected} for good)"
    )


def _read_config(file: Path) -> dict:
    """Parse a JSON config file into keyword arguments for `Monitor`."""
    config = json.loads(file.read_text("utf-8"), object_hook=_expand_env_vars)
    send = _build_sender(config.pop("chat", None), config.pop("sender", None))
    sources = {name: _build_source(config[name]) for name in ("occurrences", "sheet")}
    return {**config, **sources, "send": send}


def _expand_env_vars(section: dict) -> dict:
    """Expand ``${NAME}`` environment variables in values, to keep credentials out of the file."""

    def resolve_env_var(match: re.Match) -> str:
        if match[1] not in os.environ:
            raise UsageError(f"the environment variable {match[1]} is not set")
        return os.environ[match[1]]

    return {
        key: (
            re.sub(r"\$\{(\w+)\}", resolve_env_var, value)
            if isinstance(value, str)
            else value
        )
        for key, value in section.items()
    }


def _build_sender(chat_config: dict | None, function_name: str | None) -> Sender | None:
    if function_name:
        return pkgutil.resolve_name(function_name)
    return ChatSender(**chat_config) if chat_config else None


def _build_source(section: dict) -> Source:
    if section["format"] == "xlsx":
        return WorkbookSource(section["options"]["path"])
    return TableSource(**section)


@contextmanager
def _logged_execution(file: str | None) -> Iterator[None]:
    """Log a run in the format the log queries parse, so they also work on faultwatch's own logs."""
    formatter = logging.Formatter(LOG_FORMAT)
    formatter.converter = time.gmtime
    handler = (
        logging.FileHandler(file, encoding="utf-8") if file else logging.StreamHandler()
    )
    handler.setFormatter(formatter)
    _log.addHandler(handler)
    _log.setLevel(logging.INFO)
    try:
        _log.info(RUN_STARTED)
        yield
        _log.info(RUN_FINISHED)
    except Exception:
        _log.critical("run aborted", exc_info=True)
        raise
    finally:
        _log.removeHandler(handler)
        handler.close()
