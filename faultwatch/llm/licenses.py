"""Detect licence and rights statements with ordered regex rules, using built-in Spark SQL.

Each text is tokenized once for a keyword prefilter, and only rules with a matching keyword are
evaluated. Most texts contain no keyword and skip all rules. In the rest, each word is tagged with
its index, so a match includes its own position. Only match spans are shuffled, never the texts.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    flatten,
    inline_outer,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    trim,
    when,
    xxhash64,
)

from faultwatch.llm.frames import nested_literal, text_or_empty
from faultwatch.llm.license_rules import RULES, Rule
from faultwatch.primitives.columns import computed_once

# Every non-alphanumeric ASCII character is a word separator. They are listed individually because
# the regex engine tests listed characters several times faster than ranges.
_SEPARATOR = (
    "["
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]"
)
_GAP = r"(?: \d+:)"
_VERSION = r"( licen[cs]e)? (version |ver |v ?)?\d( \d)?"

_RULES_TYPE = (
    "array<struct<number: int, label: string, priority: int, base: boolean,"
    " keywords: array<string>, regex: string>>"
)


def find_licenses(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per match with its ``rule`` index, ``label``, ``version``, ``priority``, span.

    ``first_word`` and ``last_word`` are zero-based. A match is ``suppressed`` if it overlaps a
    higher-priority match or is contained in one of equal priority; for identical spans, the earlier
    rule takes precedence. Null and unmatched texts produce no rows. Duplicate rows count once.
    """
    matches = _resolve(
        _match_rules(docs, rules, id_column, text).where(col("rule").isNotNull()), rules
    )
    columns = (
        "rule",
        "label",
        "version",
        "priority",
        "first_word",
        "last_word",
        "suppressed",
    )
    return matches.select(col("document.id").alias(id_column), *columns)


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Aggregate the `find_licenses` matches into one row per document.

    ``n_base`` counts base-rule matches, including suppressed ones; ``first_word`` and ``last_word``
    are their minimum and maximum start positions, and ``base_labels`` their labels.
    ``resolved_labels`` lists the labels of all unsuppressed matches, and ``labels`` is the union of
    the two. Each list is distinct, sorted and comma-separated. ``score`` is 1 - 2 ** -priority of
    the highest-priority unsuppressed labelled match, or 0 if there is none.

    A null text is treated as empty: zero words, null positions and empty lists. Rows are
    deduplicated by id and text; a null id is treated like any other id.
    """
    is_base = col("base")
    is_resolved = ~col("suppressed") & col("label").isNotNull()

    def collect_labels(condition: Column) -> Column:
        return array_join(sort_array(collect_set(when(condition, col("label")))), ",")

    base_start = when(is_base, col("first_word"))
    max_priority = F.max(when(is_resolved, col("priority")).otherwise(0))
    summary = (
        _resolve(_match_rules(docs, rules, id_column, text), rules)
        .groupBy("document", "n_words")
        .agg(
            count(base_start).alias("n_base"),
            F.min(base_start).alias("first_word"),
            F.max(base_start).alias("last_word"),
            collect_labels(is_base).alias("base_labels"),
            collect_labels(is_base | is_resolved).alias("labels"),
            (1 - F.pow(0.5, max_priority)).alias("score"),
            collect_labels(is_resolved).alias("resolved_labels"),
        )
    )
    return summary.select(col("document.id").alias(id_column), *summary.columns[1:])


def _match_rules(
    docs: DataFrame, rules: Sequence[Rule], id_column: str, text: str
) -> DataFrame:
    """Return one row per match, plus a row with a null ``rule`` for each unmatched document."""
    keywords = sorted({keyword for rule in rules for keyword in rule.keywords})
    rule_table = [
        {**asdict(rule), "number": i, "regex": _build_regex(rule)}
        for i, rule in enumerate(rules)
    ]

    document_key = struct(col(id_column).alias("id"), xxhash64(text).alias("text_hash"))
    rows = docs.select(
        document_key.alias("document"), text_or_empty(text).alias("text")
    )
    # Full lower-casing is much faster than ASCII-only. It preserves word boundaries and can only
    # add prefilter hits, so the exact ASCII-only form is computed just for the few texts that pass.
    rows = computed_once(rows, words=_split_words(lower("text")))
    rows = computed_once(
        rows,
        n_words=size("words").cast("long"),
        present=array_intersect("words", nested_literal(keywords, "array<string>")),
    )
    has_keyword = size("present") > 0
    words = _split_words(
        translate("text", string.ascii_uppercase, string.ascii_lowercase)
    )
    tagged_words = transform(words, lambda word, i: concat(lit(" "), i, lit(":"), word))
    rows = computed_once(
        rows.drop("words"), tagged=when(has_keyword, array_join(tagged_words, ""))
    )

    def extract_matches(rule: Column) -> Column:
        raw_matches = regexp_extract_all("tagged", rule["regex"], 0)
        return transform(raw_matches, lambda match: _match_struct(rule, match))

    candidate_rules = F.filter(
        nested_literal(rule_table, _RULES_TYPE),
        lambda rule: arrays_overlap(rule["keywords"], "present"),
    )
    matches = when(has_keyword, flatten(transform(candidate_rules, extract_matches)))
    return rows.select("document", "n_words", inline_outer(matches))


def _split_words(text: Column) -> Column:
    return array_remove(split(text, _SEPARATOR), "")


def _build_regex(rule: Rule) -> str:
    """Build the rule's regex for tagged text such as " 7:cc 8:by", capturing only the version."""

    def rewrite_pattern(pattern: str) -> str:
        return re.sub(r"(?<!\\)\((?!\?)", "(?:", pattern).replace(" ", _GAP)

    version_pattern = rewrite_pattern(_VERSION) if rule.versioned else ""
    return f"{_GAP}(?:{rewrite_pattern(rule.pattern)})({version_pattern})?(?![^ ])"


def _match_struct(rule: Column, match: Column) -> Column:
    def parse_word_index(tagged_text: Column) -> Column:
        return trim(substring_index(tagged_text, ":", 1)).cast("long")

    version_text = regexp_extract_all(match, rule["regex"], 1)[0]
    version = array_join(regexp_extract_all(version_text, lit(r":v?(\d)"), 1), ".")
    return struct(
        rule["number"].alias("rule"),
        *(rule[name].alias(name) for name in ("label", "priority", "base")),
        when(version != "", version).alias("version"),
        parse_word_index(match).alias("first_word"),
        parse_word_index(substring_index(match, " ", -1)).alias("last_word"),
    )


def _resolve(matches: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Flag ``suppressed`` matches with one window pass in each direction, avoiding a self-join."""
    start = col("first_word")
    end = col("last_word")
    priority = col("priority")
    sort_keys = (start, -end, -priority, col("rule"))
    window = Window.partitionBy("document").rowsBetween(Window.unboundedPreceding, -1)
    preceding = window.orderBy(*sort_keys)
    following = window.orderBy(*(key.desc() for key in sort_keys))

    suppressed = lit(False)
    for level in sorted({rule.priority for rule in rules}):
        max_prev_end = F.max(when(priority == level, end)).over(preceding)
        next_start = F.min(when(priority == level, start)).over(following)
        contained = (priority == level) & (max_prev_end >= end)
        overlaps_higher = (priority < level) & (
            (max_prev_end >= start) | (next_start <= end)
        )
        suppressed |= coalesce(contained | overlaps_higher, lit(False))
    # Deduplicate first, map-side, so a heavily duplicated row cannot skew its window partition.
    return matches.distinct().withColumn("suppressed", suppressed)
