import pytest

from faultwatch.plans.health import debug_template_mining, log_template_mining
from tests.support import collect_sorted_rows, write_tables


def test_templates_mask_variable_tokens_and_preserve_new_errors(spark, tmp_path):
    # Synthetic log data.
    hosts = ["alder", "birch", "cedar", "dogwood", "elm"]
    baseline = [f"INFO - connected to {hosts[n % 5]} in {n}.5 s" for n in range(900)]
    baseline += [f"DEBUG - page sizes: {', '.join(['50'] * n)}" for n in (1, 2, 5000)]
    baseline += [f"WARNING - group '{host} hill' has no flag" for host in hosts * 20]
    lines = [f"2024-01-10 10:00:00,000 - {entry}" for entry in baseline]
    lines += [
        "  a traceback line",
        "2024-01-15 10:00:00,000 - ERROR - connected but every query timed out",
    ]
    rows = [
        (line_id, f"source {line_id % 2}", line) for line_id, line in enumerate(lines)
    ]

    templates = log_template_mining(spark, write_tables(tmp_path, log_lines=rows))
    assert collect_sorted_rows(
        templates, "level", "template", "entries", "sources", "is_rare", "is_new"
    ) == [
        ("DEBUG", "page sizes: <n>", 3, 2, False, False),
        ("ERROR", "connected but every query timed out", 1, 1, True, True),
        ("INFO", "connected to <*> in <n> s", 900, 2, False, False),
        ("WARNING", "group <s> has no flag", 100, 2, False, False),
    ]


@pytest.mark.parametrize(
    "states", ["refused reset", "refused reset closed lost busy stale"]
)
def test_unseen_token_or_exception_in_known_message_is_flagged_as_new(
    spark, tmp_path, states
):
    # Synthetic log data.
    def build_traceback(exception):
        return [
            "CRITICAL - run aborted",
            "Traceback (most recent call last):",
            "  x()",
            exception,
        ]

    def add_timestamps(day, texts):
        return [f"2024-01-{day} 10:00:00,000 - {t}" if " - " in t else t for t in texts]

    baseline = [
        f"ERROR - database connection {state}" for state in states.split()
    ] * 300
    lines = add_timestamps(
        10, baseline + build_traceback("OSError: disk 3 is full") * 40
    )
    lines += add_timestamps(
        15,
        ["ERROR - database connection hijacked", *build_traceback("MemoryError"), ""],
    )
    rows = [(line_id, "east", line) for line_id, line in enumerate(lines)]

    templates = log_template_mining(spark, write_tables(tmp_path, log_lines=rows))
    assert collect_sorted_rows(templates.where("is_new"), "template", "entries") == [
        ("database connection hijacked", 1),
        ("run aborted | MemoryError", 1),
    ]


def test_unquoted_values_do_not_inflate_template_count(spark, data_root):
    templates = debug_template_mining(spark, str(data_root / "sf0.1")).toPandas()
    assert 100 < len(templates) < 250 < templates.variants.sum() / 10
    assert {
        "warehouse link refused by <host>",
        "warehouse link reset by <host>",
    } <= set(templates.template)
