"""Small random tables covering the edge cases the schemas allow. All data is synthetic.

Timestamps fall on or just off a coarse grid, so ties and exact boundary values are common. Tables
are skewed (one key holds about a third of the rows), contain duplicates and are unordered.
"""

import json
import random
from datetime import timedelta

from tests.support import utc_time

GROUPS = [
    *["Porto Azul"] * 6,
    *[
        " porto\u00a0azul\t",
        "PORTO\u2003 AZUL",
        "PORTO AZUI",
        "PRTO AZUI",
        "PORTO AZULES",
    ],
    *[
        "São_João*",
        "SA\u0303O_JOA\u0303O*",
        "SAO_JOAO*",
        "VILA [A;B] `1`",
        "Serra 🌄",
        "SERRA 🌅",
    ],
    *["LAGO", "LAGOA", "LAGOAS", "X", "", " \u3000", None],
]
SHEET_GROUPS = [
    "PORTO AZUL",
    "são_joão*",
    "vila [a;b] `1`",
    "serra 🌄",
    "lagoa",
    "LAGOAS",
    "Y",
    " ",
    None,
]
REGIONALS = ["Norte", "Norte", " NORTE ", "sul_2", "", None]
SCOPES = ["local", "LOCAL ", "feeder*", "", None]
FLAGS = [
    "SIM",
    " sim\u00a0",
    "s",
    "Yes",
    "true",
    "1",
    "NÃO",
    "SIM?",
    "X",
    "0",
    "",
    None,
]
IMPACTS = [None, None, -1, 0, 1, 7, 999, 1000, 1001, 5_000_000_000]
TIMESTAMP_OFFSETS = [
    timedelta(microseconds=n) for n in (0, 0, 0, 0, 0, 1, -1, 59_999_999, 60_000_000)
]
STAGES = ["extract", "extract", "matrix", "snapshot", "alert", "deliver"]

# Synthetic, deliberately malformed extract lines, state files and log lines.
MALFORMED_FIELDS = [
    *[
        "",
        '""',
        '"',
        '"a;b',
        'a"b;c"d',
        "1.5",
        "+1",
        " 1",
        "-",
        "٣",
        "9223372036854775808",
        "x;y",
    ],
    *[
        "31/02/2024 10:00:00",
        "1/1/2024 10:00:00",
        "15/01/2024 24:00:00",
        "15/01/2024 10:00:60",
    ],
    *[
        "15/01/0000 10:00:00",
        "15/01/2024 10:00:00 ",
        "29/02/2024 23:59:59",
        '"-007"',
        "7\n",
    ],
]
EDGE_CASE_BODIES = [
    *[
        None,
        "",
        "[",
        "null",
        "{}",
        '{"open_count": 1}',
        "[]",
        " [ ]\n",
        "[] x",
        "[][]",
        "[],[]",
    ],
    *["[1]", "[null]", "[[]]", "[{}]", "[{'open_count': 1}]", '[{"open_count": "1"}]'],
    *[
        '[{"open_count": 1.0}]',
        '[{"open_count": null}]',
        '[{"open_count": 1, "regional": 5}]',
    ],
    *['[{"open_count": 1, "impact": true}]', '[{"open_count": 1, "asset_group": {}}]'],
    *['[{"open_count": 2, "extra": [1, {"a": null}]}]', '[{"Open_Count": 1}]'],
]
MALFORMED_LOG_LINES = [
    *[
        "",
        "Traceback (most recent call last):",
        "  File 'job.py', line 3",
        "2024-01-15 10:0",
    ],
    *[
        "2024-02-30 10:00:00,000 - ERROR - no such day",
        "2024-01-15 10:00:00,000 - TRACE - x",
    ],
    *[
        "2024-01-15 10:00:60,000 - INFO - run started",
        " 2024-01-15 10:00:00,000 - INFO - x",
    ],
]
LOG_MESSAGES = [
    *[
        "run started",
        "run started",
        "run finished",
        "run started ",
        "",
        "a - b - c",
        "x\ny",
    ],
    *[
        "no answer from 'h1' after 30 s",
        "no answer from 'h22' after 4 s",
        "it's 1 'odd' quote 🚨",
    ],
]


class EdgeCaseTables:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def all(self) -> dict[str, list]:
        return {
            "occurrences": self.with_copies(self.occurrences()),
            "occurrence_changes": self.with_copies(self.changes()),
            "criticality": self.with_copies(self.sheet()),
            "criticality_edits": self.edits(),
            "extract_lines": self.shuffled(self.extract_lines()),
            "monitor_runs": self.shuffled(self.runs()),
            "state_files": self.state_files(),
            "run_audit": self.with_copies(self.audit()),
            "log_lines": self.shuffled(self.log_lines()),
            "outbox": self.with_copies(self.outbox()),
            "send_attempts": self.with_copies(self.attempts()),
            "group_customers": self.with_copies(self.customer_counts()),
        }

    def shuffled(self, rows) -> list:
        rows = list(rows)
        self.random.shuffle(rows)
        return rows

    def with_copies(self, rows) -> list:
        rows = list(rows)
        return self.shuffled(rows + self.random.choices(rows, k=len(rows) // 5))

    def instant(self, step_minutes: int = 120, steps: int = 24):
        grid_time = utc_time("00:00") + timedelta(
            minutes=step_minutes * self.random.randint(-6, steps - 6)
        )
        return grid_time + self.pick(TIMESTAMP_OFFSETS)

    def source(self) -> str:
        return self.pick(["big", "big", "big", "Big", "a_b", "c", "d", "e"])

    def values(self, opened_at) -> dict:
        minutes = self.pick([None, -120, 0, 30, 120, 120, 240, 480, 480, 1440, 30_000])
        closed_at = None if minutes is None else opened_at + timedelta(minutes=minutes)
        return {
            "asset_group": self.pick(GROUPS),
            "regional": self.pick(REGIONALS),
            "scope": self.pick(SCOPES),
            "impact": self.pick(IMPACTS),
            "opened_at": opened_at,
            "closed_at": closed_at and closed_at + self.pick(TIMESTAMP_OFFSETS),
        }

    def occurrences(self):
        for occurrence_id in range(400):
            opened_at = self.pick(
                [self.instant(), self.instant(30, 60), self.instant(7200, 9)]
            )
            parent_id = self.pick(
                [None, None, occurrence_id, 999, self.random.randrange(400)]
            )
            yield self.values(opened_at) | {
                "occurrence_id": occurrence_id,
                "loaded_at": opened_at
                + timedelta(hours=self.pick([-1, 0, 0, 2, 6, 90])),
                "parent_id": occurrence_id - 1 if occurrence_id < 40 else parent_id,
            }

    def changes(self):
        for index in range(300):
            is_deleted = self.random.random() < 0.15
            values = self.values(self.instant())
            if self.random.random() < 0.3:
                values = {"asset_group": "porto azul", "impact": self.pick([1, 1, 2])}
            yield values | {
                "change_id": index * 10**9,
                "occurrence_id": self.pick(
                    [7, *(self.random.randrange(360, 440) for _ in "ab")]
                ),
                "changed_at": self.instant(),
                "is_deleted": is_deleted,
            }

    def sheet(self):
        yield "Porto Azul", "SIM"
        yield "lago", "NÃO"
        for name in SHEET_GROUPS * 2:
            yield name, self.pick(FLAGS)

    def edits(self):
        return [
            (self.pick(GROUPS), self.pick(FLAGS), n, self.instant(720, 12))
            for n in range(80)
        ]

    def runs(self):
        timestamps = sorted(self.instant() for _ in range(40))
        if self.random.random() < 0.5:
            timestamps[10], timestamps[20] = timestamps[20], timestamps[10]
        return [
            (3 * n, as_of, n > 0 and self.random.random() < 0.7)
            for n, as_of in enumerate(timestamps)
        ]

    def extract_line(self) -> str:
        values = self.values(self.instant())
        fields = [self.random.randrange(8), *values.values()]
        fields[5:] = [
            timestamp and f"{timestamp:%d/%m/%Y %H:%M:%S}" for timestamp in fields[5:]
        ]
        texts = ["" if field is None else str(field) for field in fields]
        texts = [
            f'"{t}"' if ";" in t or self.random.random() < 0.1 else t for t in texts
        ]
        if self.random.random() < 0.5:
            texts[self.random.randrange(7)] = self.pick(MALFORMED_FIELDS)
        return ";".join(texts)

    def extract_lines(self):
        rows = []
        for source in ("big", "b", "c", "d", "e", "f"):
            for as_of in (
                utc_time("00:00"),
                utc_time("12:00"),
                utc_time("00:00", day=16),
            ):
                count = 60 if source == "big" else self.pick([0, 1, 30, 30])
                trailers = [[f"END;{count}"]] * 3 + [
                    [f"END;0{count}", ""],
                    [f"END;{count + 1}"],
                ]
                trailers += [
                    [],
                    [f"END;{count} "],
                    [f"END;{count}", "x"],
                    ["END;" + "0" * 19],
                ]
                lines = [
                    "occurrence_id;x",
                    "",
                    *(self.extract_line() for _ in range(count)),
                ]
                rows += [(source, as_of, line) for line in lines + self.pick(trailers)]
        return [(line_id, *row) for line_id, row in enumerate(rows)]

    def state_files(self):
        def make_body() -> str:
            entries = [
                {
                    "regional": self.pick(REGIONALS),
                    "asset_group": self.pick(SHEET_GROUPS[:3] + [None]),
                    "open_count": self.pick([0, 1, 2, 2**40]),
                    "impact": self.pick(IMPACTS),
                }
                for _ in range(self.random.randrange(6))
            ]
            return json.dumps(entries, indent=self.pick([None, 2]))

        rows = [
            (
                self.source(),
                self.random.randrange(15),
                self.instant(),
                self.random.random() < 0.8,
                text,
            )
            for text in self.shuffled(
                EDGE_CASE_BODIES + [make_body() for _ in range(70)]
            )
        ]
        rows += [
            (f"odd {n}", 1, utc_time("10:00"), True, text)
            for n, text in enumerate(EDGE_CASE_BODIES)
        ]
        rows += [
            ("never", 1, utc_time("10:00"), False, "[]"),
            ("late", 1, utc_time("00:00", 16), True, "[]"),
        ]
        return [(index, *row) for index, row in enumerate(rows)]

    def audit(self):
        for _ in range(700):
            run_id = 3 * self.random.randrange(2, 36) + self.pick([0] * 9 + [1])
            as_of = (
                utc_time("00:00")
                + timedelta(hours=run_id)
                + self.pick(TIMESTAMP_OFFSETS)
            )
            status = self.pick(["ok", "ok", "ok", "failed", "OK"])
            error = self.pick([None, "link_down", "Zero", "éclair", "🚨", "！"])
            row_count = self.pick([None, 0, 49, 50, 100, 100, 101])
            yield run_id, as_of, self.source(), self.pick(
                STAGES
            ), status, row_count, error

    def log_lines(self):
        for index in range(400):
            level = self.pick(
                ["DEBUG", "INFO", "INFO", "INFO", "WARNING", "ERROR", "CRITICAL"]
            )
            timestamp = f"{self.instant():%Y-%m-%d %H:%M:%S,%f}"[:-3]
            entry = f"{timestamp} - {level} - {self.pick(LOG_MESSAGES)}"
            yield index * 10**6, self.source(), self.pick(
                [entry, entry, self.pick(MALFORMED_LOG_LINES)]
            )

    def outbox(self):
        long_texts = [
            "x" * 4096,
            "a🔺" * 5000,
            "ab\n" * 3000,
            "\n" + "y" * 8192,
            "z" * 4096 + "\nz",
        ]
        for index in range(250):
            text = (
                long_texts[index]
                if index < 5
                else self.pick(["", "🔺 *+1*\nline", "b\n"])
            )
            kind = self.pick(["change"] * 5 + ["contingency", "Change"])
            snapshot_key = self.pick(["N", "N", None]), self.pick(
                ["A", "A", "A", "a", "É", "", None]
            )
            created_at = self.pick([self.instant(5, 12), self.instant(180, 60)])
            yield f"{index * 37 % 250:x}", self.pick(
                [1, 1, 2]
            ), kind, *snapshot_key, text, created_at

    def attempts(self):
        for attempt_id in range(500):
            alert_id = (
                f"{self.pick([9, *(self.random.randrange(270) for _ in 'ab')]):x}"
            )
            yield attempt_id, alert_id, self.instant(5, 16), self.pick(
                [200, 200, 400, 429, None]
            )

    def customer_counts(self):
        month_starts = [
            utc_time("00:00", day=1),
            utc_time("00:00", day=1) + timedelta(days=31),
        ]
        for index in range(60):
            counted_at = self.pick(
                [self.instant(14_400, 12), *month_starts]
            ) + self.pick(TIMESTAMP_OFFSETS)
            yield index, self.pick(GROUPS), counted_at, self.pick(
                [None, -1, 0, 3, 40, 500]
            )
