"""Build alerts as Markdown text with emoji, with deterministic ids that are stable on retry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    translate,
    when,
    zeroifnull,
)

from faultwatch.functions.instants import format_utc
from faultwatch.functions.lifecycle import BREACHED
from faultwatch.functions.text import escape_markdown
from faultwatch.operators.snapshots import SNAPSHOT_KEYS

CHANGE = "change"
CONTINGENCY = "contingency"
HIGH_IMPACT = "high_impact"
SLA = "sla"


def format_alerts(
    delta: DataFrame,
    breakdown: DataFrame,
    keys: Sequence[str] = SNAPSHOT_KEYS,
    only_changes: bool = True,
) -> DataFrame:
    """Add the message ``text`` and its component columns to each row of a snapshot delta.

    ``breakdown`` is the current snapshot per scope. The message has one line for each scope::

        🔺 *+2* VILA\\_NOVA (3 open)
        📍 NORTE
        ⚡ FEEDER: 1 open, impact 950, ⏰ 1 past SLA
        ⚡ LOCAL: 2 open, impact unknown
    """
    changes = delta.where(col("delta") != 0) if only_changes else delta
    join_key = struct(*keys).alias("_key")
    scopes = breakdown.select(join_key, _scope_struct(breakdown).alias("_scope"))
    aggregated_df = (
        changes.select("*", join_key)
        .join(scopes, "_key", "left")
        .groupBy("_key", *changes.columns)
        .agg(_collect_scopes(col("_scope")))
    )
    return _with_change_text(aggregated_df.drop("_key"))


def format_breakdown(
    breakdown: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Format messages like `format_alerts`, computing ``delta`` with ``aggregates`` to avoid a join.

    Scopes with no open occurrences are included in those aggregates but omitted from the message.
    """
    is_open = col("open_count") > 0
    aggregated_df = breakdown.groupBy(*keys).agg(
        F.sum("open_count").alias("current_count"),
        *(
            F.sum(when(is_open, col(name))).alias(name)
            for name in ("impact", "breached")
        ),
        _collect_scopes(when(is_open, _scope_struct(breakdown))),
        *aggregates,
    )
    return _with_change_text(aggregated_df)


def format_changes(counts: DataFrame) -> DataFrame:
    """Format a message for each changed key in the output of `with_previous_and_current_counts`."""
    breakdown = counts.groupBy(*SNAPSHOT_KEYS, "scope").agg(
        F.sum("current_count").alias("open_count"),
        *(F.sum(name).alias(name) for name in ("previous_count", "impact", "breached")),
    )
    delta = F.sum(col("open_count") - col("previous_count")).alias("delta")
    return format_breakdown(breakdown, SNAPSHOT_KEYS, delta).where(col("delta") != 0)


def change_alerts(messages: DataFrame) -> DataFrame:
    """Build outbox rows from formatted messages with ``source``, ``run_id`` and ``as_of``."""
    alerts = messages.withColumn("created_at", col("as_of"))
    return _with_alert_id(alerts, CHANGE, ["source", "run_id", *SNAPSHOT_KEYS])


def contingency_alerts(failed_runs: DataFrame) -> DataFrame:
    """Build outbox rows for failed runs, so a monitoring outage is not mistaken for no incidents.

    Expects ``source``, ``run_id``, ``as_of``, ``error``, ``last_good_run_id`` and ``last_good_at``.
    """
    last_good_run = concat_ws(
        " at ", col("last_good_run_id"), format_utc("last_good_at")
    )
    # Markdown code spans do not support escaping, so replace backticks that would end the span.
    source = translate("source", "`", "'")
    text = concat_ws(
        "\n",
        concat(
            *_to_string_columns(
                "🚨 *Contingency* `", source, "` could not be monitored"
            )
        ),
        concat(
            *_to_string_columns(
                "Run ", col("run_id"), " at ", format_utc("as_of"), " failed"
            )
        ),
        concat(*_to_string_columns("Cause: ", escape_markdown("error"))),
        when(col("last_good_run_id").isNull(), "Last good run: none").otherwise(
            concat(*_to_string_columns("Last good run: ", last_good_run))
        ),
    )
    alerts = failed_runs.withColumns({"text": text, "created_at": col("as_of")})
    return _with_alert_id(alerts, CONTINGENCY, ["source", "run_id"])


def high_impact_alerts(occurrences: DataFrame) -> DataFrame:
    """Build one outbox row per occurrence, with ``created_at`` set to its opening time."""
    text = concat_ws(
        "\n",
        concat(
            *_to_string_columns("🚨 *High impact* ", escape_markdown("asset_group"))
        ),
        _regional_line(),
        concat(
            *_to_string_columns(
                "⚡ ", _scope_name(col("scope")), ": impact ", col("impact")
            )
        ),
        concat(
            *_to_string_columns(
                "Occurrence ", col("occurrence_id"), " opened ", format_utc("opened_at")
            )
        ),
    )
    alerts = occurrences.withColumns({"text": text, "created_at": col("opened_at")})
    return _with_alert_id(alerts, HIGH_IMPACT, ["occurrence_id"])


def sla_alerts(alert_runs: DataFrame) -> DataFrame:
    """Build one outbox row per run, key and stage of `find_sla_alert_runs`, with a line per scope."""
    id_columns = ["run_id", *SNAPSHOT_KEYS, "stage"]
    aggregates = [F.sum("impact").alias("impact"), F.min("deadline").alias("deadline")]
    breakdown = alert_runs.groupBy(*id_columns, "as_of", "scope").agg(
        count("*").alias("open_count"), *aggregates
    )
    aggregated_df = breakdown.groupBy(
        *id_columns, col("as_of").alias("created_at")
    ).agg(
        F.sum("open_count").alias("current_count"),
        _collect_scopes(_scope_struct(breakdown)),
        *aggregates,
    )
    emoji = when(col("stage") == BREACHED, "⏰").otherwise("⏳")
    text = concat_ws(
        "\n",
        concat(
            *_to_string_columns(
                emoji, " *SLA* `", col("stage"), "` ", escape_markdown("asset_group")
            )
        ),
        _regional_line(),
        transform("_scopes", _scope_line),
        concat(*_to_string_columns("First deadline: ", format_utc("deadline"))),
    )
    return _with_alert_id(
        aggregated_df.withColumn("text", text).drop("_scopes"), SLA, id_columns
    )


def _with_change_text(changes: DataFrame) -> DataFrame:
    headline = concat(
        when(col("delta") > 0, "🔺").when(col("delta") < 0, "🔻").otherwise("➖"),
        *_to_string_columns(
            " *", col("signed_delta"), "* ", coalesce("group_markdown", lit("no group"))
        ),
        *_to_string_columns(" (", col("current_count"), " open)"),
    )
    text = concat_ws(
        "\n", headline, _regional_line(), transform("_scopes", _scope_line)
    )
    sign_prefix = when(col("delta") >= 0, "+").otherwise("")
    parts = {
        "signed_delta": concat(*_to_string_columns(sign_prefix, col("delta"))),
        "group_markdown": escape_markdown("asset_group"),
        "scope_lines": zeroifnull(array_size("_scopes")).cast("long"),
    }
    return changes.withColumns(parts).withColumn("text", text).drop("_scopes")


def _scope_struct(breakdown: DataFrame) -> Column:
    breached = col("breached") if "breached" in breakdown.columns else lit(0)
    return struct("scope", "open_count", "impact", breached.alias("breached"))


def _collect_scopes(scope: Column) -> Column:
    return sort_array(collect_list(scope)).alias("_scopes")


def _with_alert_id(
    alerts: DataFrame, kind: str, id_columns: Sequence[str]
) -> DataFrame:
    # JSON encoding distinguishes nulls from strings, and delimiters in values from those between them.
    values = array(*_to_string_columns(kind, *map(col, id_columns)))
    return alerts.withColumns(
        {"kind": lit(kind), "alert_id": sha2(to_json(values), 256)}
    )


def _regional_line() -> Column:
    return concat(*_to_string_columns("📍 ", escape_markdown("regional")))


def _scope_line(scope: Column) -> Column:
    impact = coalesce(scope["impact"].cast("string"), lit("unknown"))
    name = _scope_name(scope["scope"])
    totals = concat(
        *_to_string_columns(
            "⚡ ", name, ": ", scope["open_count"], " open, impact ", impact
        )
    )
    breaches = concat(*_to_string_columns("⏰ ", scope["breached"], " past SLA"))
    return concat_ws(", ", totals, when(scope["breached"] > 0, breaches))


def _scope_name(scope: Column) -> Column:
    return coalesce(escape_markdown(scope), lit("no scope"))


def _to_string_columns(*parts: Column | str) -> list[Column]:
    return [
        lit(part) if isinstance(part, str) else part.cast("string") for part in parts
    ]
