import io
import json
import os
import urllib.request
from datetime import timedelta
from urllib.error import HTTPError

import pytest

from faultwatch import schemas
from faultwatch.jobs.delivery import Delivery, DeliverySummary
from faultwatch.jobs.redelivery import Redelivery
from faultwatch.jobs.senders import ChatSender
from faultwatch.schemas import STRING, struct
from faultwatch.storage.marks import MarkerStore
from faultwatch.storage.outbox import Outbox
from tests.support import utc_time, create_df, collect_sorted_rows

ALERT_SCHEMA = struct(alert_id=STRING, text=STRING)


@pytest.fixture
def channel(tmp_path):
    channel_dir = tmp_path / "channel"
    channel_dir.mkdir()
    return channel_dir


def make_file_sender(channel, refuse=(), reject=()):
    """Return a file-backed chat stub that times out on the alert IDs or texts in ``refuse``."""

    def send(alert_id, text, send_at=None):
        if alert_id in reject:
            raise HTTPError("", 400, "bad markup", None, None)
        if alert_id in refuse or text in refuse:
            raise TimeoutError("no answer")
        with open(channel / alert_id, "a") as file:
            file.write(f"<{text[:1]} {send_at:%M:%S}>" if send_at else f"<{text}>")

    return send


def read_received_messages(channel) -> dict:
    return {file.name: file.read_text() for file in channel.iterdir()}


def test_retries_only_failed_alerts(spark, tmp_path, channel):
    alerts = create_df(
        spark,
        ALERT_SCHEMA,
        [("a", "1"), ("a", "1"), ("b", "2"), ("c", "3"), ("old", "4")],
    )
    already_sent = create_df(spark, ALERT_SCHEMA, [("old",), ("unknown",)])
    path = str(tmp_path / "attempts")

    flaky_delivery = Delivery(
        spark, path, make_file_sender(channel, refuse=["b"]), max_senders=1
    )
    first_attempts = flaky_delivery.deliver(alerts, already_sent)
    assert collect_sorted_rows(first_attempts, "alert_id", "outcome", "error") == [
        ("a", "sent", None),
        ("b", "failed", "TimeoutError: no answer"),
        ("c", "sent", None),
    ]

    recovered_delivery = Delivery(spark, path, make_file_sender(channel))
    assert recovered_delivery.deliver(alerts, already_sent).count() == 1
    assert recovered_delivery.deliver(alerts, already_sent).count() == 0
    assert read_received_messages(channel) == {"a": "<1>", "b": "<2>", "c": "<3>"}


@pytest.fixture
def drain(spark, tmp_path, channel):
    """Enqueue a run's alerts and drain once with a new `Delivery`, simulating a process restart."""
    outbox = Outbox(spark, str(tmp_path / "outbox"))

    def enqueue_and_drain(run_id, texts_by_id, **faults):
        outbox.enqueue(
            create_df(spark, ALERT_SCHEMA, texts_by_id.items()), span=(run_id, run_id)
        )
        sender = make_file_sender(channel, **faults)
        return Delivery(spark, str(tmp_path / "attempts"), sender, split_at=2).drain(
            outbox
        )

    return enqueue_and_drain


def test_repeated_send_failures_do_not_rescan_processed_files(tmp_path, channel, drain):
    assert drain(1, {"a": "x", "b": "x"}, refuse=["b"]) == DeliverySummary(
        sent=1, waiting=1
    )
    for run_id, alert_id in ((2, "c"), (3, "d")):
        for directory in [tmp_path / "outbox", *tmp_path.glob("attempts/delivery=*")]:
            for file in directory.rglob("part-*.parquet"):
                file.write_text("unreadable on purpose")
        assert drain(run_id, {alert_id: "x"}, refuse=["b"]) == DeliverySummary(
            sent=1, waiting=1
        )
    assert drain(4, {}) == DeliverySummary(sent=1)
    assert read_received_messages(channel) == dict.fromkeys("abcd", "<x>")


def test_rejected_alert_is_dead_lettered_and_partial_send_resumes(
    spark, tmp_path, channel, drain
):
    first_summary = drain(
        1, {"bad": "x", "long": "aabbcc"}, refuse=["bb"], reject=["bad"]
    )
    assert first_summary == DeliverySummary(waiting=1, rejected=1)
    assert drain(2, {}, refuse=["bb"]) == DeliverySummary(waiting=1)
    assert drain(3, {}) == DeliverySummary(sent=1)
    assert read_received_messages(channel) == {"long": "<aa><bb><cc>"}
    assert collect_sorted_rows(
        Delivery(spark, str(tmp_path / "attempts"), print).dead_letters()
    ) == [("bad", "x", "rejected", "HTTPError: HTTP Error 400: bad markup")]


def test_drain_failure_before_marker_write_does_not_send_duplicates(
    channel, drain, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(MarkerStore, "put", None)
        drain(1, {"a": "x", "b": "x"}, refuse=["b"])
    assert drain(2, {"c": "x"}) == DeliverySummary(sent=3)
    assert read_received_messages(channel) == dict.fromkeys("abc", "<x>")


def test_secrets_are_redacted_from_send_errors(spark, tmp_path):
    def send(alert_id, text):
        # The token and password are dummy test values.
        raise OSError("/bot12:made-up/send as UID=u;PWD={made;up};x")

    attempts = Delivery(spark, str(tmp_path), send).deliver(
        create_df(spark, ALERT_SCHEMA, [("a", "x")])
    )
    assert collect_sorted_rows(attempts, "error") == [
        ("OSError: /bot***/send as UID=u;PWD=***;x",)
    ]


def test_redelivery_is_rate_limited_and_idempotent(spark, tmp_path, channel):
    long_text = "a" * 4096 + "b" * 4096 + "c"
    statuses = {
        "done": [502, 200],
        "bad": [429, 404],
        "tired": [None] * 5,
        "late": [429, 502, None, 429],
        "long": [],
        "next": [],
    }
    alerts = [
        (
            alert_id,
            1,
            "change",
            None,
            None,
            long_text if alert_id == "long" else alert_id,
            utc_time("10:00"),
        )
        for alert_id in statuses
    ]
    attempt_rows = [
        (alert_id, utc_time("09:50"), status)
        for alert_id in statuses
        for status in statuses[alert_id]
    ]
    outbox = create_df(spark, schemas.OUTBOX, alerts * 2)
    attempts = create_df(
        spark,
        schemas.SEND_ATTEMPTS,
        [(n, *row) for n, row in enumerate(attempt_rows)] * 2,
    )

    def make_job(**faults):
        return Redelivery(
            spark, str(tmp_path / "job"), make_file_sender(channel, **faults)
        )

    assert collect_sorted_rows(
        make_job(refuse=["b" * 4096]).run(outbox, attempts).drop("reason")
    ) == [
        ("bad", 2, "rejected", None, None, None),
        ("late", 4, "scheduled", 1, utc_time("10:06"), utc_time("10:06")),
        ("long", 0, "scheduled", 3, utc_time("10:00"), utc_time("10:00")),
        ("next", 0, "scheduled", 1, utc_time("10:00"), utc_time("10:00:09")),
        ("tired", 5, "exhausted", None, None, None),
    ]
    far_future = utc_time("10:30") + timedelta(days=400 * 365)
    resumed = (
        make_job()
        .run(outbox, attempts, not_before=far_future)
        .where("status = 'scheduled'")
    )
    assert collect_sorted_rows(resumed, "alert_id", "failures") == [("long", 1)]
    assert make_job().run(outbox, attempts).where("status = 'scheduled'").isEmpty()
    assert read_received_messages(channel) == {
        "long": "<a 00:00><b 30:03><c 30:06>",
        "next": "<n 00:09>",
        "late": "<l 06:00>",
    }
    assert collect_sorted_rows(
        make_job().dead_letters.read(), "alert_id", "status", "reason"
    ) == [
        ("bad", "rejected", "refused with status 404"),
        ("tired", "exhausted", "failed 5 times"),
    ]


def test_task_crash_during_send_loses_no_alerts(spark, tmp_path, channel):
    send = make_file_sender(channel)
    crash_marker = tmp_path / "died"

    def send_and_crash_once(alert_id, text):
        send(alert_id, text)
        if not crash_marker.exists():
            crash_marker.touch()
            os._exit(1)

    delivery = Delivery(
        spark, str(tmp_path / "attempts"), send_and_crash_once, max_senders=1
    )
    attempts = delivery.deliver(
        create_df(spark, ALERT_SCHEMA, [(alert_id, "x") for alert_id in "abc"])
    )
    assert collect_sorted_rows(attempts, "alert_id", "outcome") == [
        (alert_id, "sent") for alert_id in "abc"
    ]
    assert sorted(read_received_messages(channel).values()) == ["<x>", "<x>", "<x><x>"]


def test_long_alert_is_sent_in_chunks(spark, tmp_path, channel):
    delivery = Delivery(
        spark, str(tmp_path / "attempts"), make_file_sender(channel), split_at=5
    )
    delivery.deliver(create_df(spark, ALERT_SCHEMA, [("a", "ab\ncdefghi")]))
    assert read_received_messages(channel) == {"a": "<ab\n><cdefg><hi>"}


def test_chat_sender_posts_markdown_and_omits_url_from_repr(monkeypatch):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(request)
        return io.BytesIO()

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    # The URL and token are dummy test values.
    sender = ChatSender("https://chat.invalid/made-up-token/send", chat_id="42")
    sender("a", "🔺 *+1*")
    [request] = requests
    assert (request.get_method(), request.full_url) == ("POST", sender.url)
    assert json.loads(request.data) == {
        "chat_id": "42",
        "text": "🔺 *+1*",
        "parse_mode": "Markdown",
    }
    assert "token" not in repr(sender)
