"""Fuzzy matching for misspelled group names that the criticality sheet join would silently drop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
)

from faultwatch.functions.text import clean_text, without_accents
from faultwatch.primitives.graph import connected_components
from faultwatch.primitives.joins import lookup_join
from faultwatch.primitives.spelling import (
    find_nearest_within_two_edits,
    find_one_edit_edges,
)
from faultwatch.session import materialize


def group_name_suggestions(occurrences: DataFrame, sheet: DataFrame) -> DataFrame:
    """Match unlisted names to the nearest sheet name within edit distance 2, ignoring accents."""
    names = _normalized_names(occurrences, sheet)
    listed = names.where("is_listed")
    unlisted = names.where(~col("is_listed"))
    best_matches = find_nearest_within_two_edits(
        unlisted.select("text"),
        listed.select("text", col("asset_group").alias("label")),
    )
    return lookup_join(unlisted, best_matches, ["text"]).select(
        "asset_group", col("label").alias("suggestion"), "distance", "occurrence_count"
    )


def group_name_clusters(occurrences: DataFrame, sheet: DataFrame) -> DataFrame:
    """Cluster names into connected components at edit distance 1, ignoring accents.

    The most frequent name in each cluster is its canonical name.
    """
    names = _normalized_names(occurrences, sheet)
    components = connected_components(
        find_one_edit_edges(names.select("text").distinct())
    )
    clustered = lookup_join(
        names, components.toDF("text", "cluster"), ["text"], "left"
    ).withColumn("cluster", coalesce("cluster", "text"))
    most_frequent = min_by(
        "asset_group", struct(-col("occurrence_count"), "asset_group")
    )
    clusters = clustered.groupBy("cluster").agg(
        most_frequent.alias("canonical_name"), count("*").alias("cluster_size")
    )
    return lookup_join(clustered, clusters, ["cluster"]).select(
        "asset_group", "canonical_name", "cluster_size"
    )


def _normalized_names(occurrences: DataFrame, sheet: DataFrame) -> DataFrame:
    """Return the distinct group names with an accent-stripped ``text`` column for matching."""
    observed = occurrences.select("asset_group", lit(False).alias("is_listed"))
    listed = sheet.select(clean_text("conjunto"), lit(True))
    names = (
        observed.union(listed)
        .dropna()
        .groupBy("asset_group")
        .agg(
            count_if(~col("is_listed")).alias("occurrence_count"),
            bool_or("is_listed").alias("is_listed"),
        )
    )
    return materialize(names.withColumn("text", without_accents("asset_group")))
