"""Clean, filter and validate warehouse occurrences for monitoring.

The warehouse may deliver exact duplicates of an occurrence. `deduplicate_occurrences` and
`get_critical_occurrences` remove them, and the other operator modules expect their output.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    col,
    count,
    lit,
    struct,
    when,
)

from faultwatch.functions.lifecycle import is_open_at
from faultwatch.functions.text import clean_text, is_blank
from faultwatch.primitives.columns import computed_once
from faultwatch.primitives.graph import find_roots, find_ancestor_edges
from faultwatch.primitives.joins import lookup_join
from faultwatch.session import materialize

TEXT_KEYS = ("asset_group", "regional", "scope")


def normalize_keys(df: DataFrame, columns: Sequence[str] = TEXT_KEYS) -> DataFrame:
    """Normalize the given text ``columns``, skipping any that are not in ``df``."""
    existing_columns = [name for name in columns if name in df.columns]
    return computed_once(df, **{name: clean_text(name) for name in existing_columns})


def deduplicate_occurrences(occurrences: DataFrame) -> DataFrame:
    """Deduplicate occurrences and normalize their keys. Prune unneeded columns before calling."""
    return normalize_keys(_drop_duplicates(occurrences))


def get_critical_occurrences(occurrences: DataFrame, groups: DataFrame) -> DataFrame:
    """Return deduplicated occurrences for the given ``groups``, with normalized keys.

    Filtering runs first so that deduplication only shuffles critical rows.
    """
    return _drop_duplicates(filter_by_groups(occurrences, groups))


def filter_by_groups(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Normalize keys and keep rows whose ``asset_group`` is in the pre-normalized ``groups``."""
    normalized = normalize_keys(df, ["asset_group"])
    matched = lookup_join(
        normalized, groups.dropna(subset="asset_group"), ["asset_group"], "left_semi"
    )
    return normalize_keys(matched, ["regional", "scope"])


def mark_critical(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Normalize keys and set ``is_critical`` by membership in ``groups``, which must be distinct."""
    flags = groups.select("asset_group", lit(True).alias("is_critical")).dropna()
    return lookup_join(normalize_keys(df), flags, ["asset_group"], "left").fillna(
        {"is_critical": False}
    )


def filter_active_occurrences(occurrences: DataFrame, as_of: datetime) -> DataFrame:
    """Return the occurrences open at ``as_of``. The filter is pushed down to the source."""
    return occurrences.where(is_open_at(as_of))


def build_normalization_report(occurrences: DataFrame) -> DataFrame:
    """Return each occurrence's normalized keys and whether any of them ``changed``."""
    raw = occurrences.select("occurrence_id", *TEXT_KEYS).distinct()
    normalized = normalize_keys(raw.withColumn("raw", struct(*TEXT_KEYS)))
    has_changed = reduce(
        or_, (~col(key).eqNullSafe(col("raw")[key]) for key in TEXT_KEYS)
    )
    return normalized.select("occurrence_id", *TEXT_KEYS, has_changed.alias("changed"))


def validate_occurrences(occurrences: DataFrame) -> DataFrame:
    """Deduplicate raw occurrences and add a ``problems`` array of failed validation rules."""
    parent_refs = occurrences.select("parent_id", lit(True).alias("_orphan")).dropna()
    all_ids = parent_refs.union(occurrences.select("occurrence_id", lit(False)))
    # Materialize first so Spark knows how small this side is before it shuffles the wide rows.
    unknown_parents = materialize(
        all_ids.groupBy("parent_id")
        .agg(bool_and("_orphan").alias("_orphan"))
        .where("_orphan")
    )
    rules = {
        "missing_group": is_blank(col("asset_group")),
        "missing_regional": is_blank(col("regional")),
        "missing_scope": is_blank(col("scope")),
        "missing_impact": col("impact").isNull(),
        "negative_impact": col("impact") < 0,
        "closed_before_opened": col("closed_at") < col("opened_at"),
        "unknown_parent": col("_orphan"),
    }
    violations = array_compact(
        array(*(when(condition, name) for name, condition in rules.items()))
    )
    joined = lookup_join(occurrences.distinct(), unknown_parents, ["parent_id"], "left")
    return joined.withColumn("problems", violations).drop("_orphan")


def resolve_incident_roots(occurrences: DataFrame) -> DataFrame:
    """Return each occurrence's ``root_id``, ``depth`` below that root and ``incident_size``.

    A root's parent is null or missing from the table. All three columns are null for occurrences
    in a cycle or leading into one. Only occurrences with a parent are included in the traversal.
    """
    node_ids = occurrences.select(col("occurrence_id").alias("node")).distinct()
    descendants = find_roots(
        _drop_dangling_edges(_get_parent_edges(occurrences), node_ids)
    )
    sizes = descendants.dropna().groupBy("root").agg((count("*") + 1).alias("size"))
    connected_nodes = lookup_join(descendants, sizes, ["root"], "left").unionByName(
        sizes.withColumns({"node": col("root"), "depth": lit(0)})
    )
    is_isolated = col("in_family").isNull()
    all_nodes = node_ids.join(
        connected_nodes.withColumn("in_family", lit(True)), "node", "left"
    )
    return all_nodes.select(
        col("node").alias("occurrence_id"),
        when(is_isolated, col("node")).otherwise(col("root")).alias("root_id"),
        when(is_isolated, 0).otherwise(col("depth")).alias("depth"),
        when(is_isolated, 1).otherwise(col("size")).alias("incident_size"),
    )


def resolve_roots_for_subset(subset: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Resolve ``root_id`` for ``subset``, traversing only its ancestors.

    The roots match those returned by `resolve_incident_roots`.
    """
    nodes = subset.select(col("occurrence_id").alias("node"))
    ancestor_edges = materialize(
        find_ancestor_edges(nodes, _get_parent_edges(occurrences))
    )
    all_node_ids = occurrences.select(col("occurrence_id").alias("node"))
    roots = find_roots(_drop_dangling_edges(ancestor_edges, all_node_ids))
    root = when(col("has_parent"), col("root")).otherwise(col("node"))
    return nodes.join(roots.withColumn("has_parent", lit(True)), "node", "left").select(
        col("node").alias("occurrence_id"), root.alias("root_id")
    )


def _get_parent_edges(occurrences: DataFrame) -> DataFrame:
    return (
        occurrences.select("occurrence_id", "parent_id").toDF("node", "parent").dropna()
    )


def _drop_dangling_edges(edges: DataFrame, node_ids: DataFrame) -> DataFrame:
    parent_ids = edges.select("parent").distinct()
    known_parents = lookup_join(
        node_ids.toDF("parent"), parent_ids, ["parent"], "left_semi"
    ).distinct()
    return lookup_join(edges, known_parents, ["parent"], "left_semi").distinct()


def _drop_duplicates(occurrences: DataFrame) -> DataFrame:
    if "occurrence_id" not in occurrences.columns:
        raise ValueError(
            "occurrence_id is needed to tell copies from look-alike occurrences"
        )
    return occurrences.distinct()
