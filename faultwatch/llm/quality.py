"""Quality filters for documents that are too short, repetitive, or outliers for their language.

Each document has two histograms: one of character classes, and one of words, with a bin for each
common word in the language and one for all others. Each is compared with the language's reference
distribution by Jensen-Shannon distance. References are fitted on the corpus itself, as the median
proportion of each bin across MinHash clusters (the ``family`` column). This makes them robust to a
minority of low-quality documents and to large numbers of exact or near duplicates.

Only built-in Spark SQL functions are used, and document text is never shuffled.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    flatten,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    map_from_arrays,
    median,
    octet_length,
    regexp_replace,
    rint,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from faultwatch.llm.frames import (
    CARRIED,
    WORD,
    nested_literal,
    pack_columns,
    text_or_empty,
    unpack_columns,
)
from faultwatch.primitives.columns import computed_once
from faultwatch.session import materialize

METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = "#*$%&|<>"
# Prose is mostly spaces and lowercase or caseless letters. The ASCII ones are removed first, and
# are listed explicitly because the regex matches listed characters several times faster than ranges.
_PLAIN_ASCII = f"[ {string.ascii_lowercase}]+"
_PLAIN = r"[\s\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
# Classes for the remaining characters: symbols, uppercase letters, digits and sentence punctuation.
_MARKED_CLASSES = (_SYMBOLS, r"\p{Lu}\p{Lt}", r"\p{N}", ".,;:'’、。，")
_CHAR_BINS = len(_MARKED_CLASSES) + 3
# Maximum length of a common word. Function words such as articles and prepositions are short.
_FUNCTION_WORD_LETTERS = 5
# Texts are bucketed into bands by log length. Near duplicates of a text span up to two bands.
_LENGTH_BANDS = 8
_BANDS_PER_DOUBLING = 3
_BANDS_OF_COPIES = 2

_REFERENCES_TYPE = "array<struct<lang: string, common: array<string>, chars: array<double>, words: array<double>>>"


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds.

    Distances range from 0 (identical histograms) to 1 (no overlap). The character and word distances
    are evaluated jointly: each is divided by its threshold, and the sum of squares must not exceed
    1. A text containing an address or a table deviates on one axis, whereas low-quality text
    deviates strongly on one or moderately on both.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.3
    max_word_distance: float = 0.3
    """Threshold for very long texts. It is relaxed for shorter ones to allow for sampling noise."""
    min_words_for_word_test: int = 60
    common_words: int = 16
    min_reference_texts: int = 10
    """Minimum number of MinHash clusters passing the base rules to fit a language's reference."""
    max_languages: int = 1000
    """Limits the number of references. Exceeding it raises an error instead of truncating."""


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    text: str = "text",
    lang: str = "lang",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add `METRICS`, character and word distances, and a pass/fail result for each full text.

    ``base_failed`` flags documents with too few words or too many words in repeated trigrams.
    ``reason`` names the first failed rule, and ``kept`` is true if no rule failed.

    A null text has no words and fails. A document with a null language is compared with the nearest
    reference. If its language has no reference, its distances are null and only the base rules
    apply. Duplicate rows are preserved but count only once in the references.
    """
    df = pack_columns(
        docs, keep, text=text_or_empty(text), lang=col(lang).cast("string")
    )
    common_words = _find_common_words(df, rules)
    profiles_df = materialize(
        _compute_profiles(df, sorted(set().union(*common_words.values())))
    )

    is_too_short = col("n_words") < rules.min_words
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    profiles_df = profiles_df.withColumn("base_failed", is_too_short | is_repetitive)
    scored_df = _with_nearest_reference(
        profiles_df, _fit_references(profiles_df, common_words, rules)
    )

    # For n words over k + 1 bins, sampling noise has an expected divergence of k / (8 n ln 2) bits.
    noise = try_divide(lit(rules.common_words / (8 * math.log(2))), "n_words")
    word_score = col("word_distance") ** 2 / (rules.max_word_distance**2 + noise)
    has_enough_words = col("n_words") >= rules.min_words_for_word_test
    word_score = when(has_enough_words, word_score).otherwise(0)
    char_score = (col("char_distance") / rules.max_char_distance) ** 2
    outlier_reason = when(char_score > word_score, "odd_characters").otherwise(
        "odd_words"
    )
    reason = (
        when(is_too_short, "too_short")
        .when(is_repetitive, "repetitive")
        .when(char_score + word_score > 1, outlier_reason)
    )
    assessed_df = scored_df.withColumns({"kept": reason.isNull(), "reason": reason})
    return unpack_columns(
        assessed_df,
        *METRICS,
        "base_failed",
        "kept",
        "reason",
        "char_distance",
        "word_distance",
    )


def filter_quality_documents(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Return the documents that pass `assess_quality`."""
    df = pack_columns(docs, None, text=col(text), lang=col(lang))
    return unpack_columns(assess_quality(df, rules, keep=[CARRIED]).where("kept"))


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the square root of the base-2 Jensen-Shannon divergence of two probability arrays."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    terms = zip_with(left, right, lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2)
    return sqrt(F.abs(_array_sum(terms)))


def _find_common_words(df: DataFrame, rules: QualityRules) -> dict[str, list[str]]:
    """Return each language's top function words by document frequency, then alphabetical order.

    A word's highest-count length bands only break ties, so a heavily duplicated text cannot
    dominate the ranking.
    """
    band = floor(log2(octet_length("text") + 1) * _BANDS_PER_DOUBLING) % _LENGTH_BANDS
    band_counts = array(
        *(count_if(col("band") == index) for index in range(_LENGTH_BANDS))
    )
    trimmed_count = _array_sum(
        F.slice(sort_array("by_band"), 1, _LENGTH_BANDS - _BANDS_OF_COPIES)
    )
    is_frequent = col("count") >= rules.min_reference_texts / 2
    doc_freq_df = (
        df.where(col("lang").isNotNull())
        .withColumn("band", band)
        .select(
            "lang",
            "band",
            explode(array_distinct(_split_on_whitespace())).alias("word"),
        )
        .where(length("word") <= _FUNCTION_WORD_LETTERS)
        .groupBy("lang", "word")
        .agg(F.count("*").alias("count"), band_counts.alias("by_band"))
        .where(when(is_frequent, col("word").rlike(r"\A[\p{L}\p{M}]+\z")))
        .select("lang", "word", "count", trimmed_count.alias("breadth"))
    )
    # Spark applies the rank limit in each task first, so the per-language window stays small.
    rank_window = Window.partitionBy("lang").orderBy(
        desc("breadth"), desc("count"), "word"
    )
    rank = row_number().over(rank_window)
    top_words_df = doc_freq_df.withColumn("rank", rank).where(
        col("rank") <= rules.common_words
    )
    word_lists_df = top_words_df.groupBy("lang").agg(sort_array(collect_list("word")))
    common_words = dict(
        word_lists_df.orderBy("lang").limit(rules.max_languages + 1).collect()
    )
    if len(common_words) > rules.max_languages:
        raise ValueError(f"the corpus has more than {rules.max_languages} languages")
    return common_words


def _split_on_whitespace() -> Column:
    """Split ``text`` on each whitespace character. The result may contain empty strings."""
    return split("text", "[ \t\n\x0b\f\r]")


def _compute_profiles(df: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Compute each text's metrics, character class proportions and common word counts."""
    tokenized_df = computed_once(
        df,
        words=array_remove(_split_on_whitespace(), ""),
        lines=F.filter(split("text", "\n"), lambda line: line.rlike(WORD)),
        marked=regexp_replace(regexp_replace("text", _PLAIN_ASCII, ""), _PLAIN, ""),
        n_chars=length("text"),
    ).drop("text")
    counts_df = computed_once(
        tokenized_df,
        word_chars=length(array_join("words", "")),
        n_dup_lines=size("lines") - size(array_distinct("lines")),
        classes=array(
            *(
                length(regexp_replace("marked", f"[^{chars}]+", ""))
                for chars in _MARKED_CLASSES
            )
        ),
        n_words=size("words"),
        uses=F.filter("words", lambda word: word.isin(vocabulary)),
    ).withColumn("n_symbols", col("classes")[0])

    distinct_words = array_distinct("uses")
    word_counts = transform(
        distinct_words, lambda word: size("uses") - size(array_remove("uses", word))
    )
    other_classes = array(
        length("marked") - _array_sum(col("classes")),
        col("word_chars") - length("marked"),
        col("n_chars") - col("word_chars"),
    )
    return _with_repeated_word_count(counts_df).select(
        CARRIED,
        "lang",
        "family",
        *(col(name).cast("long") for name in METRICS),
        _to_proportions(concat("classes", other_classes), col("n_chars")).alias(
            "char_shares"
        ),
        map_from_arrays(distinct_words, word_counts).alias("word_counts"),
    )


def _with_repeated_word_count(df: DataFrame) -> DataFrame:
    """Add the number of ``words`` covered by a trigram that occurs more than once.

    Sorting integers is much faster than sorting strings, so each trigram is first packed into a
    long, with its hash in the high bits and its start index in the low bits. Only trigrams with
    matching hashes are compared as strings. The minimum hash (MinHash) is the text's ``family``,
    which most of its near duplicates share.
    """
    words = col("words")

    def pack_trigram(start: Column) -> Column:
        trigram_hash = xxhash64(words[start], words[start + 1], words[start + 2])
        return shiftleft(trigram_hash, 32).bitwiseOR(start)

    def unpack_trigram(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1).cast("int")
        content = array_join(F.slice(words, start + 1, 3), " ")
        return struct(content.alias("content"), start.alias("start"))

    starts = when(size(words) > 3, sequence(lit(0), size(words) - 3))
    df = computed_once(df, keys=sort_array(transform(starts, pack_trigram)))
    candidate_keys = array_distinct(
        _find_adjacent_duplicates(col("keys"), lambda key: shiftright(key, 32))
    )
    df = computed_once(
        df, windows=sort_array(transform(candidate_keys, unpack_trigram))
    )
    duplicate_starts = _find_adjacent_duplicates(
        col("windows"), lambda trigram: trigram["content"]
    )["start"]
    word_indices = transform(
        array_distinct(duplicate_starts), lambda start: sequence(start, start + 2)
    )
    count = coalesce(array_size(array_distinct(flatten(word_indices))), lit(0))
    minhash = shiftright(get("keys", 0), 32)
    return df.withColumns({"n_repeat_words": count, "family": minhash})


def _find_adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that have a duplicate ``key``. Some may appear twice."""
    indices = when(
        array_size(sorted_array) > 1, sequence(lit(1), array_size(sorted_array) - 1)
    )
    duplicate_indices = F.filter(
        indices, lambda i: key(sorted_array[i]) == key(sorted_array[i - 1])
    )
    return flatten(transform(duplicate_indices, lambda i: F.slice(sorted_array, i, 2)))


def _fit_references(
    profiles_df: DataFrame, common_words: Mapping[str, list[str]], rules: QualityRules
) -> list[dict]:
    lang_words = try_element_at(
        nested_literal(common_words, "map<string, array<string>>"), col("lang")
    )
    histograms = concat("char_shares", _word_proportions(lang_words))
    valid_df = profiles_df.where(
        ~col("base_failed") & col("lang").isin(list(common_words))
    )
    # Rounding makes the sums order-independent and bounds the distinct values the median must track.
    bins = range(_CHAR_BINS + rules.common_words + 1)
    means = array(*(rint(avg(rint(get("shares", index) * 10_000))) for index in bins))
    cluster_means_df = (
        computed_once(valid_df, shares=histograms)
        .groupBy("lang", "family")
        .agg(means.alias("shares"))
    )
    medians = array(*(median(get("shares", index)) for index in bins))
    medians_df = cluster_means_df.groupBy("lang").agg(
        F.count("*").alias("texts"), medians.alias("medians")
    )

    def smooth_and_normalise(values: list[float | None]) -> list[float]:
        smoothed = [value + 0.5 for value in values if value is not None]
        return [value / sum(smoothed) for value in smoothed]

    return [
        {
            "lang": row.lang,
            "common": common_words[row.lang],
            "chars": smooth_and_normalise(row.medians[:_CHAR_BINS]),
            "words": smooth_and_normalise(row.medians[_CHAR_BINS:]),
        }
        for row in medians_df.where(col("texts") >= rules.min_reference_texts).collect()
    ]


def _with_nearest_reference(
    profiles_df: DataFrame, references: list[dict]
) -> DataFrame:
    def is_applicable(reference: Column) -> Column:
        lang_matches_or_null = coalesce(reference["lang"] == col("lang"), lit(True))
        return lang_matches_or_null & (col("n_words") > 0)

    def compute_distances(reference: Column) -> Column:
        word_distance = jensen_shannon_distance(
            _word_proportions(reference["common"]), reference["words"]
        )
        char_distance = jensen_shannon_distance(col("char_shares"), reference["chars"])
        return struct(
            word_distance.alias("word_distance"), char_distance.alias("char_distance")
        )

    candidates = F.filter(nested_literal(references, _REFERENCES_TYPE), is_applicable)
    nearest = array_min(transform(candidates, compute_distances))
    return computed_once(profiles_df, nearest=nearest).select("*", "nearest.*")


def _word_proportions(common_words: Column) -> Column:
    counts = transform(
        common_words, lambda word: coalesce(try_element_at("word_counts", word), lit(0))
    )
    other_count = array(col("n_words") - _array_sum(counts))
    return _to_proportions(concat(counts, other_count), col("n_words"))


def _to_proportions(counts: Column, total: Column) -> Column:
    return transform(counts, lambda count: count / greatest(total, lit(1)))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
