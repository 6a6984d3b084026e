import re

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from faultwatch.llm import queries
from faultwatch.llm.license_rules import RULES, Rule
from faultwatch.llm.licenses import find_licenses, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    build_corpus,
    create_docs_from_texts,
    query_documents,
    write_documents,
)
from tests.llm.shuffles import count_shuffled_rows
from tests.support import assert_same_table, collect_sorted_rows

# Synthetic license notices mapped to their expected resolved labels.
NOTICES = {
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "CC BY-NC-SA 3.0 and CC-BY": "cc-by,cc-by-nc-sa",
    "see https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa",
    "the GNU Lesser General Public License, version 2.1": "lgpl",
    "GNU Affero General Public License v3": "agpl",
    "This work is licensed under the GNU General Public License, version 3.": "gpl",
    "It is not licensed under the GNU General Public License.": "",
    "Released under the MIT License. All rights reserved.": "mit,reserved",
    "SPDX-License-Identifier: Apache-2.0": "apache",
    "Permission is hereby granted, free of\n * charge, to any person obtaining a copy": "mit",
    "TOUS DROITS RÉSERVÉS": "reserved",
    "please send a cc by email": "",
    "er kommt mit dem Apache, and submit licensed goods": "",
}


def test_base_phrases_match_reference_sql(spark, tmp_path, documents):
    edge_cases = [
        "cc by",
        "CC_BY cc,by;CC\n\nBY acc by cc bye",
        "écc by cc byé cc by",
        "all rights reserved all rights ALL RIGHTS RESERVED general public license 2",
        "general publİc license",
        "cc by 4 " * 20_000,
    ]
    table = build_corpus(
        [*EDGE_CASE_TEXTS, *NOTICES, *edge_cases, *(row["text"] for row in documents)]
    )
    expected = query_documents(table, queries.BASE_LICENSE_PHRASES_SQL)
    actual = queries.license_scan(spark, write_documents(tmp_path, table)).toArrow()
    assert_same_table(actual.select(expected.column_names), expected)
    for row in actual.to_pylist():
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert 0 <= row["score"] <= 1 and (row["score"] > 0) == bool(
            row["resolved_labels"]
        )


def test_notices_resolve_to_most_specific_license(spark):
    rows_by_id = collect_by_id(scan_licenses(create_docs_from_texts(spark, NOTICES)))
    assert {
        text: rows_by_id[i].resolved_labels for i, text in enumerate(NOTICES)
    } == NOTICES
    assert rows_by_id[0].labels == "cc-by,cc-by-nc"


def test_matches_include_word_span_and_version(spark):
    matches_df = find_licenses(
        create_docs_from_texts(spark, ["Licensed under CC BY-NC 4.0.", None, "nothing"])
    )
    assert collect_sorted_rows(
        matches_df, "label", "version", "first_word", "last_word", "suppressed"
    ) == [
        ("cc-by", None, 2, 3, True),
        ("cc-by-nc", "4.0", 2, 6, False),
    ]


def test_suppression_matches_brute_force(spark):
    patterns = zip(
        ["a b", "a b c", "b c", "a b", "c d", "d", "b c a"], [1, 1, 1, 1, 2, 3, 2]
    )
    rules = [
        Rule(f"r{n}", priority, (p[0],), p) for n, (p, priority) in enumerate(patterns)
    ]
    texts = ["a b", "a b c", "a b c d", "b c a b d", "a b x b c x c d a b c a"]
    matches = find_licenses(create_docs_from_texts(spark, texts), rules).collect()

    def suppresses(match, other):
        if match.doc_id != other.doc_id or match == other:
            return False
        if match.priority != other.priority:
            overlaps = (
                match.first_word <= other.last_word
                and other.first_word <= match.last_word
            )
            return overlaps and match.priority > other.priority
        if (match.first_word, match.last_word) == (other.first_word, other.last_word):
            return match.rule < other.rule
        return (
            match.first_word <= other.first_word and other.last_word <= match.last_word
        )

    assert len(matches) > 20
    assert [m.suppressed for m in matches] == [
        any(suppresses(o, m) for o in matches) for m in matches
    ]


def test_duplicate_rows_are_counted_once(spark):
    docs = create_docs_from_texts(spark, ["cc by"])
    assert collect_sorted_rows(scan_licenses(docs.union(docs)), "doc_id", "n_base") == [
        (0, 1)
    ]


def test_duplicate_rows_are_aggregated_before_shuffle(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    docs = spark.range(0, 5000, numPartitions=4).selectExpr(
        "id % 1 AS doc_id", "'cc by' AS text"
    )
    assert count_shuffled_rows(scan_licenses(docs)) <= 4 + 1


def test_keyword_prefilter_has_no_false_negatives():
    assert len(RULES) >= 200
    for rule in RULES:

        @settings(
            max_examples=12, deadline=None, database=None, phases=[Phase.generate]
        )
        @given(
            st.from_regex(re.compile(rule.pattern.replace(r"\S+", "x")), fullmatch=True)
        )
        def assert_contains_keyword(match):
            assert set(rule.keywords) & set(match.split(" ")), rule

        assert_contains_keyword()
