from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit, raise_error

from faultwatch import schemas
from faultwatch.schemas import LONG, STRING, struct
from faultwatch.sources.tables import READ_ERRORS
from faultwatch.storage import folders
from faultwatch.storage.audit import AuditLog, format_redacted_error
from faultwatch.storage.marks import WatermarkStore
from faultwatch.storage.merged import MergeTable, by_hash, by_id_range
from faultwatch.storage.outbox import Outbox
from faultwatch.storage.parts import Part, PartTable, publish, read_published
from faultwatch.storage.snapshots import (
    CorruptSnapshotError,
    SnapshotHistory,
    SnapshotStore,
)
from tests.support import (
    utc_time,
    get_executed_plan,
    create_df,
    count_scanned_rows,
    collect_sorted_rows,
)

ROW_SCHEMA = struct(key=STRING, value=LONG)
SNAPSHOT = [(None, 'SÃO "JOÃO"; 🌄', 2, None, 0), ("SUL", "A\\B", 1, -1, 1)]


def inject_failure(df):
    return df.withColumn("value", raise_error("interrupted").cast("long"))


def test_part_overwrite_is_atomic_and_deletes_no_files(spark, tmp_path):
    table = PartTable(spark, str(tmp_path), ROW_SCHEMA)
    table.write(create_df(spark, ROW_SCHEMA, [("a", 1)]), 9)
    table.append(create_df(spark, ROW_SCHEMA, [("b", 2)]))
    original_files = set(tmp_path.rglob("*"))

    with pytest.raises(READ_ERRORS):
        table.write(
            inject_failure(create_df(spark, ROW_SCHEMA, [("a", 3)]).repartition(2)), 9
        )
    assert collect_sorted_rows(table.read(numbered=True)) == [(9, "a", 1), (10, "b", 2)]

    table.write(create_df(spark, ROW_SCHEMA, []), 9)
    assert collect_sorted_rows(table.read(numbered=True)) == [(10, "b", 2)]
    assert original_files <= set(tmp_path.rglob("*"))


def test_listing_many_parts_uses_few_filesystem_calls(spark, tmp_path, monkeypatch):
    path = tmp_path / "odd [name] {a,b}*"
    for part_number in range(-1, 600):
        for attempt, filename in (
            (2, "_COMMITTED-2"),
            (10, "_COMMITTED-10_-7"),
            (11, "part-0"),
        ):
            attempt_dir = path / f"part={part_number}" / f"attempt={attempt}"
            attempt_dir.mkdir(parents=True)
            (attempt_dir / (filename if part_number != 599 else "part-0")).touch()
    matching_spy = Mock(wraps=folders.matching)
    monkeypatch.setattr(folders, "matching", matching_spy)
    table = PartTable(spark, str(path), ROW_SCHEMA)

    expected = [Part(n, f"{path}/part={n}/attempt=10", 10, -7) for n in range(-1, 599)]
    assert table.parts() == expected
    assert matching_spy.call_count == 3
    assert list(table.newest_first()) == expected[::-1]
    assert table.part(599) is table.part(600) is None


def test_read_published_returns_latest_version(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path))
    for value in (1, 2):
        publish(create_df(spark, ROW_SCHEMA, [("a", value)]), str(tmp_path))
    assert collect_sorted_rows(read_published(spark, str(tmp_path))) == [("a", 2)]


def test_compaction_preserves_merge_results(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), ROW_SCHEMA, ["key"], compact_every=2)
    expected = {"a": 0, "b": 0, None: 0}
    table.seed(create_df(spark, ROW_SCHEMA, expected.items()))
    batches = [
        ({"a": 1}, ["b"]),
        ({None: 2, "c": 2}, []),
        ({"b": 3}, ["a"]),
        ({}, []),
        ({"a": 5}, [None]),
    ]
    for batch_id, (upserts, deletes) in enumerate(batches):
        previous = expected
        expected = {
            key: value
            for key, value in (previous | upserts).items()
            if key not in deletes
        }
        deletes_df = create_df(spark, ROW_SCHEMA, [(key,) for key in deletes])
        table.merge(create_df(spark, ROW_SCHEMA, upserts.items()), batch_id, deletes_df)
        assert dict(collect_sorted_rows(table.read())) == expected
    assert dict(collect_sorted_rows(table.read(before=4))) == previous
    lookup_keys_df = create_df(spark, struct(key=STRING), [("c",), (None,)])
    assert collect_sorted_rows(table.read(only=lookup_keys_df)) == [("c", 2)]
    with pytest.raises(ValueError, match="already folded"):
        table.merge(create_df(spark, ROW_SCHEMA, []), 1)

    table.compact()
    assert dict(collect_sorted_rows(table.read())) == expected
    assert "Exchange" not in get_executed_plan(table.read())


@pytest.mark.parametrize("cell", [by_id_range, by_hash])
def test_small_batch_avoids_full_table_scan_and_rewrite(
    spark, tmp_path, configure, cell
):
    num_rows = 2_000_000
    schema = struct(key=LONG, value=LONG)
    table = MergeTable(
        spark, str(tmp_path), schema, ["key"], compact_every=2, cell=cell("key")
    )
    table.seed(
        spark.range(0, num_rows, 1, 2).select(
            col("id").alias("key"), lit(0).alias("value")
        )
    )
    for batch_id in range(5):
        upserts = [(num_rows - 1, batch_id), (num_rows + batch_id, 1)]
        deletes = [(batch_id,)]
        table.merge(
            create_df(spark, schema, upserts),
            batch_id,
            create_df(spark, schema, deletes),
        )
    layers = PartTable(spark, str(tmp_path / "base"), schema, "batch").parts()
    assert [layer.row_count for layer in layers] == [num_rows, 5, 9]

    configure({"spark.sql.adaptive.enabled": "false"})
    filtered_df = table.read(
        only=create_df(spark, struct(key=LONG), [(1,), (7,), (num_rows - 1,)])
    )
    assert count_scanned_rows(filtered_df) < num_rows / 5
    assert collect_sorted_rows(filtered_df) == [(7, 0), (num_rows - 1, 4)]


def test_failed_merge_preserves_previous_version(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), ROW_SCHEMA, ["key"], order=["value"])
    table.merge(create_df(spark, ROW_SCHEMA, [("a", 5), ("a", 4)]), 0)
    with pytest.raises(READ_ERRORS):
        table.merge(
            inject_failure(create_df(spark, ROW_SCHEMA, [("a", 6)]).repartition(2)), 1
        )
    assert collect_sorted_rows(table.read()) == [("a", 5)]
    table.merge(create_df(spark, ROW_SCHEMA, [("a", 3), ("b", 1)]), table.next_batch())
    assert collect_sorted_rows(table.read()) == [("a", 5), ("b", 1)]


def test_watermark_advance_is_monotonic_and_idempotent(spark, tmp_path):
    watermarks = WatermarkStore(spark, str(tmp_path))
    batches = [
        (0, []),
        (1, ["10:00", "08:00"]),
        (1, ["10:00", "08:00"]),
        (2, ["09:00"]),
        (10, ["11:00"]),
    ]
    for batch_id, event_times in batches:
        batch_df = create_df(
            spark,
            struct(time=schemas.TIMESTAMP),
            [(utc_time(time),) for time in event_times],
        )
        watermarks.advance(batch_df, "time", batch_id)
    assert watermarks.readings() == {
        1: utc_time("10:00"),
        2: utc_time("10:00"),
        10: utc_time("11:00"),
    }
    assert (watermarks.read(before=1), watermarks.read()) == (None, utc_time("11:00"))


def test_snapshots_round_trip_including_empty_snapshot(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    assert collect_sorted_rows(store.load()) == []
    for run_id, rows in ((1, SNAPSHOT), (1, SNAPSHOT), (2, [])):
        store.save(
            create_df(spark, schemas.SNAPSHOT, rows), run_id, utc_time(f"0{run_id}:00")
        )
    assert collect_sorted_rows(store.load(before=2)) == [(1, *row) for row in SNAPSHOT]
    assert (store.last_run_id(), collect_sorted_rows(store.load())) == (2, [])
    assert store.last_good_run(before=2) == {
        "last_good_run_id": 1,
        "last_good_at": utc_time("01:00"),
    }


# Each case deliberately corrupts a stored snapshot.
@pytest.mark.parametrize(
    "damage",
    [
        lambda text: text[:-9],
        lambda text: text.splitlines()[0],
        lambda text: text.replace('"breached":1', '"breached":"one"'),
        lambda text: text.replace("open_count", "count"),
    ],
    ids=["cut mid-line", "line lost", "wrong type", "count missing"],
)
def test_loading_corrupt_snapshot_raises(spark, tmp_path, damage):
    store = SnapshotStore(spark, str(tmp_path))
    store.save(
        create_df(spark, schemas.SNAPSHOT, SNAPSHOT).coalesce(1), 1, utc_time("10:00")
    )
    (file,) = tmp_path.rglob("part-*.json")
    file.write_text(damage(file.read_text("utf-8")), "utf-8")
    file.with_name(f".{file.name}.crc").unlink()
    with pytest.raises(CorruptSnapshotError):
        store.load()


def test_history_overwrites_only_specified_runs(spark, tmp_path):
    history = SnapshotHistory(spark, str(tmp_path))
    runs_schema = struct(run_id=LONG)

    def replace_runs(run_ids, rows):
        snapshots_df = create_df(spark, struct(*runs_schema, *schemas.SNAPSHOT), rows)
        history.replace(
            create_df(spark, runs_schema, [(run_id,) for run_id in run_ids]),
            snapshots_df,
        )

    replace_runs([1, 2, 100], [(1, "N", "A", 1), (2, "N", "A", 2), (100, "N", "A", 3)])
    replace_runs([2, 100], [(100, "N", "B", 4)])
    assert collect_sorted_rows(history.runs()) == [(1,), (2,), (100,)]
    assert collect_sorted_rows(history.read(), "run_id", "asset_group") == [
        (1, "A"),
        (100, "B"),
    ]
    assert collect_sorted_rows(history.read(100), "open_count") == [(4,)]
    assert "PartitionFilters: [isnotnull(run_block" in get_executed_plan(
        history.read(100)
    )


def test_outbox_deduplicates_alerts(spark, tmp_path):
    outbox = Outbox(spark, str(tmp_path))
    assert outbox.enqueue(create_df(spark, schemas.OUTBOX, [("a", 1), ("b", 1)])) == 2
    assert outbox.enqueue(create_df(spark, schemas.OUTBOX, [("b", 1), ("c", 1)])) == 1
    assert collect_sorted_rows(outbox.read(), "alert_id") == [("a",), ("b",), ("c",)]


def test_outbox_deduplicates_retries_regardless_of_batching(spark, tmp_path):
    def enqueue(*run_ids):
        alerts_df = create_df(
            spark, schemas.OUTBOX, [(f"alert {n}", n) for n in run_ids]
        )
        return Outbox(spark, str(tmp_path)).enqueue(
            alerts_df, span=(min(run_ids), max(run_ids))
        )

    assert [enqueue(10, 20), enqueue(30), enqueue(5)] == [2, 1, 1]
    assert [enqueue(20), enqueue(5, 10, 40)] == [0, 1]


def test_audit_log_keeps_earlier_runs_and_records_failure(spark, tmp_path):
    audit = AuditLog(spark, str(tmp_path))
    with audit.run(1, utc_time("10:00"), "east") as run, run.stage("extract") as stage:
        stage.row_count = 7
    with pytest.raises(OSError), audit.run(
        2, utc_time("12:00"), "east"
    ) as run, run.stage("extract"):
        raise OSError("link down\nand a long trace")
    assert collect_sorted_rows(audit.read()) == [
        (1, utc_time("10:00"), "east", "extract", "ok", 7, None),
        (2, utc_time("12:00"), "east", "extract", "failed", None, "OSError: link down"),
    ]


def test_archive_moves_fully_expired_runs_and_recovers_from_crash(
    spark, tmp_path, monkeypatch
):
    def make_row(run_id, time, source="east", stage="extract", status="ok"):
        return run_id, utc_time(time), source, stage, status, None, None

    expired_rows = [
        make_row(1, "01:00"),
        make_row(1, "01:00", "west"),
        make_row(3, "03:00", status="failed"),
    ]
    rows_spanning_cutoff = [
        make_row(4, "04:59", status="failed"),
        make_row(4, "05:00", stage="alert"),
    ]
    last_good_row = make_row(2, "02:00")
    recent_row = make_row(5, "06:00", "west")
    audit = AuditLog(spark, str(tmp_path))
    original_write = PartTable.write
    audit.append(
        create_df(
            spark,
            schemas.RUN_AUDIT,
            [*expired_rows, last_good_row, *rows_spanning_cutoff],
        )
    )

    def collect_archived_and_active():
        return collect_sorted_rows(
            audit.read_archive().drop("audit_date")
        ), collect_sorted_rows(audit.read())

    def fail_on_commit(table, df, number, tag=None):
        if tag is not None:
            raise OSError("power cut")
        return original_write(table, df, number)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PartTable, "write", fail_on_commit)
        audit.archive(utc_time("05:00"))
    audit.append(create_df(spark, schemas.RUN_AUDIT, [recent_row]))
    assert [len(rows) for rows in collect_archived_and_active()] == [0, 7]

    assert audit.archive(utc_time("05:00")) == 3
    audit.append(create_df(spark, schemas.RUN_AUDIT, [expired_rows[0], recent_row]))
    assert audit.archive(utc_time("05:00")) == 0
    assert collect_archived_and_active() == (
        expired_rows,
        [last_good_row, *rows_spanning_cutoff, recent_row],
    )
    assert any(tmp_path.rglob("audit_date=2024-01-15"))


# The hosts and passwords are dummy test values.
@pytest.mark.parametrize(
    "url",
    [
        "jdbc:x://dw.invalid?user=u&Password=made-up&a=1",
        "jdbc:x:thin:u/made-up@dw.invalid:1",
        "DSN=dw;UID=u;PWD=made-up;A=1",
    ],
)
def test_password_is_redacted_from_error_message(url):
    assert format_redacted_error(OSError(url)) == "OSError: " + url.replace(
        "made-up", "***"
    )
