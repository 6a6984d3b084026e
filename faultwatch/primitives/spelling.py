"""Exact edit-distance matching without a cross join.

An edit inserts, deletes or replaces one code point. Each string is expanded into blocking keys
such that similar strings always share at least one, and is then shuffled on those keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    levenshtein,
    lit,
    md5,
    overlay,
    sequence,
    struct,
    substring,
    unhex,
    xxhash64,
)

from faultwatch.primitives.joins import lookup_join
from faultwatch.session import materialize, get_parallelism

MAX_EDITS = 2

# The number of deletion keys is quadratic in string length, so longer strings use segment keys.
LONG_TEXT = 100
# If more candidates than this share a segment, the block is subdivided by their remaining text.
MAX_PARTNERS = 16


def find_one_edit_edges(texts: DataFrame) -> DataFrame:
    """Return enough edges to connect all distinct ``text`` values that are one edit apart.

    The blocking key is a position and the remainder after deleting zero or one code points there.
    Strings that share a key are all one edit apart, so linking each to the smallest is enough.
    Block size is bounded by the size of the alphabet.
    """
    position = col("position")
    delete_count = col("cut")
    remainder = overlay("text", lit(""), position + 1, delete_count)
    keyed = (
        _repartition_texts(texts)
        .withColumn("cut", _explode_range(0, 1))
        .where(delete_count <= F.length("text"))
        .withColumn("position", _explode_range(0, F.length("text") - delete_count))
        .select("text", "position", unhex(md5(remainder)).alias("remainder"))
    )
    min_text = F.min("text").over(Window.partitionBy("remainder", "position"))
    return keyed.select("text", min_text.alias("linked")).where(
        col("text") != col("linked")
    )


def find_nearest_within_two_edits(
    queries: DataFrame, candidates: DataFrame, long_text: int = LONG_TEXT
) -> DataFrame:
    """Return the ``label`` and ``distance`` of the nearest candidate for each query ``text``.

    Ties are broken by the smallest label. Queries with no candidate within two edits are dropped.
    """
    return (
        generate_candidate_pairs(queries, candidates, long_text)
        .withColumn("distance", levenshtein("query", "text", MAX_EDITS))
        .where(col("distance") >= 0)
        .groupBy("query")
        .agg(F.min(struct("distance", "label")).alias("nearest"))
        .select(col("query").alias("text"), "nearest.label", "nearest.distance")
    )


def generate_candidate_pairs(
    queries: DataFrame, candidates: DataFrame, long_text: int = LONG_TEXT
) -> DataFrame:
    """Generate query-candidate pairs that include each query's nearest match within two edits.

    Strings are matched on their remaining text (``rest``) within a block identified by the hash of
    their shared segments (``context``). Each iteration removes a third of every long string that
    is still in an oversized block.
    """
    initial_columns = {"context": lit(0).cast("long"), "rest": col("text")}
    queries = queries.withColumns(initial_columns)
    candidates = candidates.withColumns(initial_columns)
    all_queries = queries
    all_candidates = candidates
    segment_matches = []
    length = F.length("rest")
    while not (long_candidates := candidates.where(length > long_text)).isEmpty():
        candidate_keys = materialize(_generate_segment_keys(long_candidates, slack=0))
        query_keys = _generate_segment_keys(
            queries.where(length > long_text - MAX_EDITS), slack=MAX_EDITS
        )
        hot_keys = materialize(
            candidate_keys.groupBy("context").count().where(f"count > {MAX_PARTNERS}")
        )
        small_blocks = lookup_join(
            candidate_keys, hot_keys, ["context"], "left_anti"
        ).select("context", "text", "label")
        segment_matches.append(
            lookup_join(
                query_keys.withColumnRenamed("text", "query"), small_blocks, ["context"]
            )
        )
        queries, candidates = (
            materialize(
                lookup_join(side, hot_keys, ["context"], "left_semi").distinct()
            )
            for side in (query_keys, candidate_keys)
        )
        all_queries = all_queries.unionByName(queries)
        all_candidates = all_candidates.unionByName(candidates)

    pairs = _match_by_symmetric_delete(
        all_queries.where(length <= long_text + MAX_EDITS),
        all_candidates.where(length <= long_text),
    )
    for matches in segment_matches:
        pairs = pairs.union(matches.select(*pairs.columns))
    return pairs


def _match_by_symmetric_delete(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Pair queries with candidates using the symmetric delete algorithm.

    Strings within two edits become equal when at most two code points are deleted from each.
    """
    first_pos = col("first")
    second_pos = col("second")
    after_first_delete = _delete_char_at(col("rest"), first_pos)
    remainder = _delete_char_at(after_first_delete, second_pos)

    def generate_deletion_keys(texts: DataFrame) -> DataFrame:
        # The hint prevents a broadcast join: size estimates do not account for the exploded keys.
        return (
            _repartition_texts(texts)
            .withColumn("first", _explode_range(0, F.length("rest")))
            .withColumn(
                "second", _explode_range(first_pos, F.length(after_first_delete))
            )
            .withColumn("key", xxhash64("context", remainder))
            .hint("merge")
        )

    query_keys = generate_deletion_keys(queries).select(
        col("text").alias("query"), "key"
    )
    # Candidates that differ only at the deleted positions are equidistant via this key. Keeping
    # the smallest label bounds the join fan-out by the number of positions, not the table size.
    candidate_keys = (
        generate_deletion_keys(candidates)
        .join(query_keys, "key", "left_semi")
        .groupBy("key", remainder, first_pos, second_pos)
        .agg(F.min(struct("label", "text")).alias("best"))
    )
    return query_keys.join(candidate_keys, "key").select(
        "query", "best.text", "best.label"
    )


def _generate_segment_keys(texts: DataFrame, slack: int) -> DataFrame:
    """Generate blocking keys by hashing each segment into ``context`` and removing it from ``rest``.

    Two edits leave one of a string's three segments intact, shifted by at most two positions.
    After removing that segment from both strings, the remainders are still within two edits.
    """
    num_segments = MAX_EDITS + 1
    segment = col("segment")
    length = col("length")
    rest_length = F.length("rest")
    width = floor(length / num_segments).cast("int")
    start = segment * width + col("shift") + 1
    updated_columns = {
        "context": xxhash64(
            "context", length, segment, substring("rest", start, width)
        ),
        "rest": overlay("rest", lit(""), start, width),
    }
    return (
        texts.withColumn(
            "length", _explode_range(rest_length - slack, rest_length + slack)
        )
        .withColumn("segment", _explode_range(0, num_segments - 1))
        .withColumn("shift", _explode_range(-slack, slack))
        .where(start.between(1, rest_length - width + 1))
        .withColumns(updated_columns)
        .select(*texts.columns)
        .hint("merge")
    )


def _repartition_texts(texts: DataFrame) -> DataFrame:
    """Repartition before exploding, because a small input generates many keys."""
    return texts.repartition(get_parallelism(texts.sparkSession), xxhash64("text"))


def _explode_range(first: Column | int, last: Column | int) -> Column:
    return explode(sequence(lit(first), lit(last)))


def _delete_char_at(text: Column, position: Column) -> Column:
    """Delete the code point at a 0-based position; a no-op if the position equals the length."""
    return overlay(text, lit(""), position + 1, 1)
