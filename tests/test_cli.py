import json
import os
import re
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest

from faultwatch import schemas
from faultwatch.cli import main
from faultwatch.operators.log_analysis import log_run_summary
from faultwatch.plans.catalog import QUERIES
from faultwatch.sources.logs import parse_log_headers
from faultwatch.storage.outbox import Outbox
from tests import example
from tests.support import (
    utc_time,
    create_df,
    collect_sorted_rows,
    write_parquet,
    write_tables,
)
from tests.test_files import write
from tests.workbook_files import HEADER, build_workbook


@pytest.fixture
def data(tmp_path):
    return write_tables(
        tmp_path / "data", occurrences=example.OCCURRENCES, criticality=example.SHEET
    )


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_documentation_lists_every_query():
    page = (Path(__file__).parent.parent / "docs" / "queries.md").read_text("utf-8")
    assert re.findall(r"^\| `(\w+)`", page, re.MULTILINE) == list(QUERIES)


def test_query_command_accepts_only_supported_timestamp_arguments(
    spark, tmp_path, data
):
    output = str(tmp_path / "result")
    timestamp_args = [
        "--since",
        "2024-01-15T10:00",
        "--as-of",
        "2024-01-15T09:00-03:00",
    ]
    path_args = ["--data", data, "--output", output]
    assert main(["query", "snapshot_delta", *path_args, *timestamp_args], spark) == 0
    output_rows = collect_sorted_rows(spark.read.parquet(output).drop("breached"))
    assert output_rows == [row[:-1] for row in example.EXPECTED_COMPARISON]
    with pytest.raises(SystemExit):
        main(["query", "critical_groups", "--data", data, *timestamp_args], spark)


def test_cycles_run_from_config_file_and_write_parseable_log(
    spark, tmp_path, data, monkeypatch
):
    sheet_path, config_path, log_path = (
        tmp_path / name for name in ("sheet.xlsx", "monitor.json", "monitor.log")
    )
    sheet_path.write_bytes(build_workbook([HEADER, *example.SHEET]))
    settings = {
        "occurrences": {
            "format": "parquet",
            "options": {"path": "${TABLES}/occurrences.parquet"},
        },
        "sheet": {"format": "xlsx", "options": {"path": str(sheet_path)}},
        "state_dir": str(tmp_path / "state"),
        "output_dir": str(tmp_path / "output"),
    }
    config_path.write_text(json.dumps(settings))

    def run_cycle(data_dir, time):
        monkeypatch.setenv("TABLES", data_dir)
        return main(
            [
                "cycle",
                str(config_path),
                "--as-of",
                f"2024-01-15T{time}",
                "--log-file",
                str(log_path),
            ],
            spark,
        )

    assert [run_cycle(data, "10:00"), run_cycle(str(tmp_path / "gone"), "12:00")] == [
        0,
        1,
    ]
    alerts = Outbox(spark, str(tmp_path / "output" / "outbox")).read()
    assert collect_sorted_rows(alerts, "kind") == [("change",)] * 4 + [("contingency",)]
    lines = [
        (line_id, "own", line)
        for line_id, line in enumerate(log_path.read_text().splitlines())
    ]
    run_summaries = log_run_summary(
        parse_log_headers(create_df(spark, schemas.LOG_LINES, lines))
    )
    assert [
        outcome
        for _, outcome in collect_sorted_rows(run_summaries, "line_id", "outcome")
    ] == ["ok", "failed"]


@pytest.fixture
def chat(tmp_path, monkeypatch):
    """A folder that stands in for a chat, as ``stub_chat:send``. It refuses until it is made."""
    chat_dir = tmp_path / "chat"
    stub = SimpleNamespace(
        send=lambda alert_id, text: (chat_dir / alert_id).write_text(text, "utf-8")
    )
    monkeypatch.setitem(sys.modules, "stub_chat", stub)
    return chat_dir


@pytest.fixture
def config(tmp_path, data):
    def write_config(**settings):
        tables = {"occurrences": "occurrences", "sheet": "criticality"}
        for config_key, table in tables.items():
            settings[config_key] = {
                "format": "parquet",
                "options": {"path": f"{data}/{table}.parquet"},
            }
        dir_settings = {
            "state_dir": str(tmp_path / "state"),
            "output_dir": str(tmp_path / "output"),
        }
        (tmp_path / "monitor.json").write_text(json.dumps(settings | dir_settings))
        return str(tmp_path / "monitor.json")

    return write_config


def test_unset_environment_variable_exits_with_error(spark, config, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(
            ["cycle", config(chat={"url": "${NO_SUCH_VARIABLE}", "chat_id": "1"})],
            spark,
        )
    assert "NO_SUCH_VARIABLE is not set" in capsys.readouterr().err


@pytest.mark.parametrize("command", ["cycle", "watch"])
def test_monitor_exits_nonzero_until_alerts_are_sent(
    spark, tmp_path, config, chat, capsys, command
):
    write_parquet(
        tmp_path / "runs" / "1.parquet",
        schemas.MONITOR_RUNS,
        [(1, utc_time("10:00"), True)],
    )
    options = {
        "cycle": "--as-of=2024-01-15T10:00",
        "watch": f"--runs={tmp_path / 'runs'}",
    }
    arguments = [command, config(sender="stub_chat:send"), options[command]]
    assert main(arguments, spark) == 1
    chat.mkdir()
    assert main(arguments, spark) == 0
    assert capsys.readouterr().out.splitlines() == [
        "0 alerts sent, 4 refused (0 for good)",
        "4 alerts sent, 0 refused (0 for good)",
    ]


def test_fleet_command_ingests_files_and_sends_alerts(spark, tmp_path, chat, capsys):
    def write_extract(hour, *lines):
        partition_dir = (
            tmp_path
            / "extracts"
            / "source=east"
            / f"as_of=2024-01-15T{hour}%3A00%3A00Z"
        )
        write(
            partition_dir / "extract.txt",
            "\n".join([*lines, f"END;{len(lines)}"]).encode(),
        )

    for source in ("east", "west"):
        sheet_path = tmp_path / "workbooks" / f"source={source}" / "sheet.xlsx"
        write(sheet_path, build_workbook([HEADER, ("alfa", "x"), ("beta", "SIM")]))
        os.utime(sheet_path, (0, utc_time("00:00").timestamp()))
    path_args = [
        f"--{name}={tmp_path / name}" for name in ("extracts", "workbooks", "state")
    ]
    settings = [
        "--critical-flags",
        "X",
        "--sla-minutes",
        "60",
        "--sender",
        "stub_chat:send",
    ]

    write_extract(
        "10",
        "1;alfa;N;local;5;15/01/2024 08:00:00;",
        "2;beta;N;local;5;15/01/2024 08:00:00;",
    )
    assert main(["fleet", *path_args, *settings], spark) == 1
    chat.mkdir()
    write_extract("12")
    assert main(["fleet", *path_args, *settings], spark) == 0
    assert (
        capsys.readouterr().out.splitlines()[-1]
        == "4 alerts sent, 0 refused (0 for good)"
    )
    *changes, first_failure, second_failure = sorted(
        f.read_text("utf-8") for f in chat.iterdir()
    )
    assert changes == [
        "🔺 *+1* ALFA (1 open)\n📍 N\n⚡ LOCAL: 1 open, impact 5, ⏰ 1 past SLA",
        "🔻 *-1* ALFA (0 open)\n📍 N",
    ]
    assert "`west`" in first_failure and "Run 2 at 2024-01-15 12:00" in second_failure

    audit_path = str(tmp_path / "state" / "output" / "audit")
    assert main(["archive", audit_path, "--before", "2024-01-15T11:00"], spark) == 0
    assert capsys.readouterr().out == "3 rows archived\n"
