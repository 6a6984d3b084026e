"""Parse the criticality sheet, track its changes and reconcile it with occurrence data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    inline,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from faultwatch.functions.text import CRITICAL_FLAGS, clean_text, says_critical
from faultwatch.primitives.joins import as_of_join, lookup_join
from faultwatch.primitives.ordered import (
    checkpoint_ordered,
    prepare_ordered,
    next_value,
    previous_value,
    running_sum,
)


def parse_flags(
    sheet: DataFrame, critical_flags: tuple[str, ...] = CRITICAL_FLAGS
) -> DataFrame:
    """Parse raw ``conjunto`` and ``critico`` values into ``asset_group`` and ``is_critical``.

    Rows without a group name are dropped. Other columns are preserved.
    """
    parsed_columns = {
        "asset_group": clean_text("conjunto"),
        "is_critical": says_critical("critico", critical_flags),
    }
    return (
        sheet.withColumns(parsed_columns)
        .drop("conjunto", "critico")
        .dropna(subset="asset_group")
    )


def critical_names(
    sheet: DataFrame, critical_flags: tuple[str, ...] = CRITICAL_FLAGS
) -> DataFrame:
    """Return the distinct ``asset_group`` values flagged as critical in at least one row."""
    return (
        parse_flags(sheet, critical_flags)
        .where("is_critical")
        .select("asset_group")
        .distinct()
    )


def critical_groups(
    sheet: DataFrame, critical_flags: tuple[str, ...] = CRITICAL_FLAGS
) -> DataFrame:
    """Return the groups flagged as critical in any row, with a row count and a conflict flag."""
    return (
        _aggregate_sheet_groups(sheet, critical_flags)
        .where("is_critical")
        .drop("is_critical")
    )


def matrix_coverage(occurrences: DataFrame, sheet: DataFrame) -> DataFrame:
    """Return the ``status``, occurrence count and impact of each group in the warehouse or sheet.

    The ``unlisted`` and ``unnamed`` rows show what is silently excluded from monitoring.
    """
    totals = occurrences.groupBy("asset_group").agg(
        count("*").alias("occurrence_count"), F.sum("impact").alias("impact")
    )
    status = (
        when(col("asset_group").isNull(), "unnamed")
        .when(col("is_critical"), "critical")
        .when(~col("is_critical"), "not_critical")
        .otherwise("unlisted")
    )
    return totals.join(_aggregate_sheet_groups(sheet), "asset_group", "full").select(
        "asset_group",
        status.alias("status"),
        zeroifnull("occurrence_count").alias("occurrence_count"),
        "impact",
    )


def criticality_review(
    occurrences: DataFrame, sheet: DataFrame, percent: int = 80
) -> DataFrame:
    """Rank groups by customers interrupted and recommend flag changes (Pareto analysis).

    The top groups that together account for ``percent`` of total impact are major. The ``advice``
    is ``add`` for a major, non-critical group and ``review`` for a critical, non-major group.
    """
    impacts = (
        occurrences.dropna(subset="asset_group")
        .groupBy("asset_group")
        .agg(F.sum(greatest("impact", lit(0))).alias("impact"))
        .join(
            _aggregate_sheet_groups(sheet).select("asset_group", "is_critical"),
            "asset_group",
            "left",
        )
        .fillna({"is_critical": False})
    )
    ordered = prepare_ordered(
        impacts.withColumn("_fall", -col("impact")), [], ["_fall", "asset_group"]
    )
    total = ordered.rows().agg(F.sum("impact")).scalar()
    ranked = ordered.scan(
        impact_rank=running_sum(lit(1)), cumulative_impact=running_sum("impact")
    ).rows()
    preceding_impact = col("cumulative_impact") - col("impact")
    is_major = (
        preceding_impact.cast("decimal(20,0)") * 100
        < total.cast("decimal(20,0)") * percent
    )
    advice = (
        when(col("_major") == col("is_critical"), "keep")
        .when(col("_major"), "add")
        .otherwise("review")
    )
    return ranked.withColumn("_major", is_major).select(
        "asset_group",
        "impact",
        "impact_rank",
        "cumulative_impact",
        "is_critical",
        advice.alias("advice"),
    )


def criticality_periods(edits: DataFrame) -> DataFrame:
    """Build each group's criticality history (SCD Type 2) from timestamped flag edits."""
    keys = ["asset_group", "edited_at"]
    deduplicated_edits = (
        parse_flags(edits)
        .groupBy(*keys)
        .agg(max_by("is_critical", "edit_id").alias("is_critical"))
    )
    return (
        checkpoint_ordered(deduplicated_edits, ["asset_group"], ["edited_at"])
        .scan(was_critical=previous_value("is_critical"))
        .where(~col("is_critical").eqNullSafe(col("was_critical")))
        .scan(valid_to=next_value("edited_at"))
        .rows()
        .select(
            "asset_group",
            col("edited_at").alias("valid_from"),
            "valid_to",
            "is_critical",
        )
    )


def flags_at(edits: DataFrame, **timestamps: datetime) -> DataFrame:
    """Return each edited group's criticality as of the given timestamps, one column per keyword."""

    def is_critical_at(as_of: datetime) -> Column:
        sort_key = when(col("edited_at") <= as_of, struct("edited_at", "edit_id"))
        return coalesce(max_by("is_critical", sort_key), lit(False))

    columns = (is_critical_at(as_of).alias(name) for name, as_of in timestamps.items())
    return parse_flags(edits).groupBy("asset_group").agg(*columns)


def criticality_at_opening(occurrences: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the flag edit and criticality in effect when each occurrence opened."""
    matched = as_of_join(
        occurrences.select("asset_group", "opened_at", "occurrence_id"),
        parse_flags(edits),
        keys=["asset_group"],
        row_order=("opened_at", "occurrence_id"),
        event_order=("edited_at", "edit_id"),
    )
    was_critical = coalesce("is_critical", lit(False)).alias("was_critical")
    return matched.select("occurrence_id", "asset_group", "edit_id", was_critical)


def workbook_changes(versions: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Return the groups ``added`` or ``removed`` by each saved version of a source's workbook.

    ``versions`` lists all valid workbooks, so a version with no critical rows removes every group
    from monitoring.
    """
    versions = versions.select("source", "saved_at", "workbook_id")
    version_history = prepare_ordered(
        versions, ["source"], ["saved_at", "workbook_id"]
    ).scan(previous_id=previous_value("workbook_id"), next_id=next_value("workbook_id"))
    critical_rows = (
        parse_flags(sheet_rows)
        .where("is_critical")
        .select("workbook_id", "asset_group")
    )

    def build_change(id_col: str, previous_id_col: str, change_type: str) -> Column:
        return struct(
            col(id_col).alias("workbook_id"),
            col(previous_id_col).alias("previous_workbook_id"),
            lit(change_type).alias("movement"),
        )

    # Emit each critical group as added in its own version and removed in the next. For a group
    # that is critical in consecutive versions, the two changes cancel out.
    candidate_changes = array(
        build_change("workbook_id", "previous_id", "added"),
        build_change("next_id", "workbook_id", "removed"),
    )
    return (
        lookup_join(critical_rows, version_history.rows(), ["workbook_id"])
        .select("source", "asset_group", inline(candidate_changes))
        .dropna(subset="workbook_id")
        .groupBy("source", "workbook_id", "previous_workbook_id", "asset_group")
        .agg(F.min("movement").alias("movement"), F.max("movement").alias("_other"))
        .where(col("movement") == col("_other"))
        .drop("_other")
    )


def sheet_drift(
    in_use: DataFrame, copies: DataFrame, served: DataFrame, sheet: DataFrame
) -> DataFrame:
    """Detect criticality drift between each ``source``'s local copy and the central sheet.

    ``in_use`` has the ``is_valid`` flag of each source's workbook, and ``copies`` holds the rows of
    those workbooks. ``served`` lists the normalized groups a source is known to serve, or null.

    ``drift`` is ``unwatched`` if a group is critical only in the central sheet, ``absent`` if a
    served group is critical there but missing from the copy, ``overwatched`` if a group is critical
    only in the copy, and ``unlisted`` if it is critical in the copy but missing from the central
    sheet. A source that cannot be compared gets one row with a null group, marked
    ``invalid_workbook`` or ``no_workbook``.
    """
    local_flags = (
        parse_flags(copies)
        .unionByName(served, allowMissingColumns=True)
        .unionByName(in_use.select("source"), allowMissingColumns=True)
        .groupBy("source", "asset_group")
        .agg(bool_or("is_critical").alias("is_watched"))
    )
    central_flags = _aggregate_sheet_groups(sheet).select("asset_group", "is_critical")
    is_valid, is_watched, is_critical = map(
        col, ("is_valid", "is_watched", "is_critical")
    )
    drift = (
        when(is_valid.isNull(), "no_workbook")
        .when(~is_valid, "invalid_workbook")
        .when(is_critical & is_watched.isNull(), "absent")
        .when(is_critical & ~is_watched, "unwatched")
        .when(is_watched & ~is_critical, "overwatched")
        .when(is_watched & is_critical.isNull(), "unlisted")
    )
    joined = lookup_join(
        lookup_join(local_flags, central_flags, ["asset_group"], "left"),
        in_use,
        ["source"],
        "left",
    )
    group = when(is_valid, col("asset_group")).alias("asset_group")
    return (
        joined.select("source", group, drift.alias("drift"))
        .dropna(subset="drift")
        .distinct()
    )


def _aggregate_sheet_groups(
    sheet: DataFrame, critical_flags: tuple[str, ...] = CRITICAL_FLAGS
) -> DataFrame:
    return (
        parse_flags(sheet, critical_flags)
        .groupBy("asset_group")
        .agg(
            bool_or("is_critical").alias("is_critical"),
            count("*").alias("sheet_rows"),
            (bool_or("is_critical") != bool_and("is_critical")).alias("conflicting"),
        )
    )
