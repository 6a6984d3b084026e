"""Mine log templates and flag new or rare messages.

An entry's ``shape`` is its masked message: the first line and the final exception of its traceback,
joined by ``|``, with regex-recognizable values masked. Tokens that vary within the same context are
then inferred from the distinct shapes and replaced with ``<*>``, giving each shape a ``pattern``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_size,
    avg,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    substring_index,
    transform,
    trim,
    try_element_at,
    unix_micros,
    when,
    xxhash64,
)

from faultwatch.functions.instants import to_micros
from faultwatch.operators.log_analysis import signature
from faultwatch.primitives.columns import computed_once
from faultwatch.primitives.joins import lookup_join
from faultwatch.session import materialize

# A pattern is stable if it has at most this many variants and averages at least this many entries
# per variant. Its variable tokens then form a fixed set, such as connection states, so an unseen
# value is worth reporting.
MIN_STABLE_COUNT = 20

_EXCEPTION_LINE = r"\n([\w.]+(?:Error|Exception|Interrupt|Exit)\b.*|[\w.-]+: .*)"
_MASKS = {
    r"(?<![^ =])(?:/|[A-Za-z]:\\)\S++": "<path>",
    r"(?<![^ =])[\w-]++(?:\.[\w-]++){2,}+(?![^ ])": "<host>",
    r"-?<n>(?:[ ,.:/-]++<n>)*+": "<n>",
}


def log_templates(
    entries: DataFrame,
    min_variants: int = 5,
    rare_threshold: float = 0.001,
    lookback: timedelta = timedelta(days=1),
) -> DataFrame:
    """Return one row per template in the `parse_log_entries` output, flagging rare and new ones.

    A token is variable if at least ``min_variants`` distinct tokens appear between the same two
    neighbors. A template is normally a pattern, with counts of ``variants`` and ``new_variants``.
    A new or rare variant of a stable pattern becomes a separate template, with ``variant_of`` set
    to that pattern, so that masking never hides a new failure mode.
    """
    aggregations = [
        F.sum("entries").alias("entries"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.min("first_line_id").alias("first_line_id"),
    ]
    masked_entries = entries.dropna(subset="logged_at").select(
        "level",
        _mask_message(col("message")).alias("shape"),
        "source",
        lit(1).alias("entries"),
        col("logged_at").alias("first_at"),
        col("logged_at").alias("last_at"),
        col("line_id").alias("first_line_id"),
    )
    stats = materialize(
        masked_entries.groupBy("level", "shape", "source").agg(*aggregations)
    )
    total_entries, end_micros = stats.agg(
        F.sum("entries"), unix_micros(F.max("last_at"))
    ).first()
    is_new = unix_micros("first_at") + to_micros(lookback) > lit(end_micros)

    shapes = materialize(
        stats.groupBy("level", "shape").agg(*aggregations).withColumn("is_new", is_new)
    )
    template_lookup = _assign_templates(
        materialize(_with_patterns(shapes, min_variants)), min_variants
    )
    share = col("entries") / lit(total_entries)
    return (
        lookup_join(stats, template_lookup, ["level", "shape"])
        .groupBy("level", "template")
        .agg(
            count_distinct("source").alias("sources"),
            *aggregations,
            count_distinct("shape").alias("variants"),
            count_distinct(when(col("is_new"), col("shape"))).alias("new_variants"),
            F.max("variant_of").alias("variant_of"),
        )
        .withColumns(
            {"share": share, "is_rare": share < rare_threshold, "is_new": is_new}
        )
    )


def _mask_message(message: Column) -> Column:
    exception = try_element_at(
        regexp_extract_all(message, lit(_EXCEPTION_LINE)), lit(-1)
    )
    lines = (substring_index(message, "\n", 1), exception)
    masked = trim(regexp_replace(concat_ws(" | ", *map(signature, lines)), r"\s+", " "))
    for regex, placeholder in _MASKS.items():
        masked = regexp_replace(masked, regex, placeholder)
    return masked


def _with_patterns(shapes: DataFrame, min_variants: int) -> DataFrame:
    """Add a ``pattern`` column with variable tokens replaced by wildcards.

    If at least half of a shape's tokens are variable, it is treated as a distinct message and used
    as its own pattern.
    """
    tokens = col("words")
    position = col("position")
    tokenized = computed_once(
        shapes, words=split("shape", "(?<=[ =])"), digest=xxhash64("level", "shape")
    )
    exploded = tokenized.select(
        "digest", "words", posexplode(tokens).alias("position", "word")
    ).select(
        "digest",
        "position",
        "word",
        get(tokens, position - 1).alias("before"),
        get(tokens, position + 1).alias("after"),
    )
    context_keys = ["before", "after"]
    cardinality = (
        exploded.select(*context_keys, "word").distinct().groupBy(*context_keys).count()
    )
    variable_positions = (
        lookup_join(
            exploded,
            cardinality.where(col("count") >= min_variants),
            context_keys,
            "left_semi",
        )
        .groupBy("digest")
        .agg(collect_list("position").alias("variable"))
    )

    def mask_token(token: Column, index: Column) -> Column:
        masked = regexp_replace(token, "[^ =]+", "<*>")
        return when(array_contains("variable", index), masked).otherwise(token)

    pattern = when(
        array_size("variable") * 2 < size(tokens),
        array_join(transform(tokens, mask_token), ""),
    )
    return tokenized.join(variable_positions, "digest", "left").select(
        *shapes.columns, coalesce(pattern, "shape").alias("pattern")
    )


def _assign_templates(shapes: DataFrame, min_variants: int) -> DataFrame:
    patterns = shapes.groupBy("level", "pattern").agg(
        count("*").alias("variants"),
        avg("entries").alias("usual_entries"),
        bool_and("is_new").alias("is_all_new"),
    )
    variants = col("variants")
    avg_entries = col("usual_entries")
    is_stable = (variants <= MIN_STABLE_COUNT) & (avg_entries >= MIN_STABLE_COUNT)
    is_anomalous = (col("is_new") & ~col("is_all_new")) | (
        col("entries") * MIN_STABLE_COUNT < avg_entries
    )
    is_standalone = is_stable & ((variants < min_variants) | is_anomalous)
    template = when(is_standalone | (variants == 1), col("shape")).otherwise(
        col("pattern")
    )
    return lookup_join(shapes, patterns, ["level", "pattern"]).select(
        "level",
        "shape",
        "is_new",
        template.alias("template"),
        when(is_standalone & (variants > 1), col("pattern")).alias("variant_of"),
    )
