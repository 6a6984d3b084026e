"""Senders for `Delivery`: picklable ``send(alert_id, text)`` callables that raise on failure."""

import json
import time
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime


@dataclass(frozen=True)
class DryRunSender:
    """Validates each message against the length ``limit`` without sending it."""

    limit: int

    def __call__(
        self, alert_id: str, text: str, send_at: datetime | None = None
    ) -> None:
        if len(text) > self.limit:
            raise ValueError(
                f"text has {len(text)} code points, over the limit of {self.limit}"
            )


@dataclass(frozen=True)
class ChatSender:
    """Posts each message to a chat bot's HTTP endpoint. The ``url`` may contain a secret token."""

    url: str = field(repr=False)
    chat_id: str
    timeout_seconds: float = 10
    pause_seconds: float = 0
    """Per-task delay before each message, to stay within the channel's rate limit."""

    def __call__(self, alert_id: str, text: str) -> None:
        time.sleep(self.pause_seconds)
        message = {"chat_id": self.chat_id, "text": text, "parse_mode": "Markdown"}
        request = urllib.request.Request(
            self.url, json.dumps(message).encode(), {"Content-Type": "application/json"}
        )
        urllib.request.urlopen(request, timeout=self.timeout_seconds).close()


@dataclass(frozen=True)
class ScheduledSender:
    """Adapts a sender for `Redelivery` by sleeping until each piece's ``send_at`` time."""

    send: Callable[[str, str], object]

    def __call__(self, alert_id: str, text: str, send_at: datetime) -> None:
        time.sleep(max(send_at.timestamp() - time.time(), 0))
        self.send(alert_id, text)
