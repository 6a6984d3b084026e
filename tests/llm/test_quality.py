import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from faultwatch.llm import queries
from faultwatch.llm.quality import assess_quality, jensen_shannon_distance
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    build_corpus,
    create_docs_from_rows,
    query_documents,
    write_documents,
)
from tests.support import assert_same_table


def make_distinct_words(count, start=0):
    return " ".join(f"w{n}" for n in range(start, start + count))


def test_base_metrics_match_reference_sql(spark, tmp_path, documents):
    rng = random.Random(3)
    boundary_texts = [
        make_distinct_words(49),
        make_distinct_words(50),
        f"{make_distinct_words(15)} {make_distinct_words(45)}",
        f"{make_distinct_words(15)} {make_distinct_words(44)}",
    ]
    random_texts = [
        "".join(rng.choices("ab  \n", k=size)) for size in (*range(40), 400_000)
    ]
    table = build_corpus(
        [
            *boundary_texts,
            *EDGE_CASE_TEXTS,
            *random_texts,
            *(row["text"] for row in documents),
        ]
    )
    expected = query_documents(table, queries.BASE_QUALITY_MEASURES_SQL)
    actual = queries.quality_verdicts(spark, write_documents(tmp_path, table)).toArrow()
    assert_same_table(actual.select(expected.column_names), expected)
    assert actual.sort_by("doc_id")["base_failed"].to_pylist()[:4] == [
        True,
        False,
        False,
        True,
    ]
    assert not any(row["kept"] and row["base_failed"] for row in actual.to_pylist())


def test_jensen_shannon_distance_ranges_from_zero_to_one(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances = (jensen_shannon_distance(lit(p), lit(q)) for p, q in pairs)
    assert spark.range(1).select(*distances).first() == pytest.approx(
        (0, 1, 0.557923), abs=1e-6
    )


def test_quality_verdicts_agree_with_held_out_labels(spark, data_dir):
    rows_by_id = collect_by_id(queries.quality_verdicts(spark, data_dir))
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    labelled_rows = [(rows_by_id[row["doc_id"]], row["quality"]) for row in labels]
    assert (
        np.mean(
            [
                row.kept
                for row, is_good in labelled_rows
                if is_good and not row.base_failed
            ]
        )
        > 0.98
    )
    assert np.mean([row.kept for row, is_good in labelled_rows if not is_good]) < 0.05


def test_reference_distributions_handle_duplicates_and_unlabelled_texts(
    spark, documents
):
    english_rows = [row for row in documents if row["lang"] == "en"][:200]
    prose = next(r["text"] for r in english_rows if 25 < r["text"].count(" the ") < 60)
    # Synthetic low-quality texts: all caps with exclamation marks, and prose without short words.
    all_caps = " ".join(f"{word.upper()}!!" for word in prose.split())
    keywords = " ".join(word for word in prose.split() if len(word) > 4)
    cases = [
        (prose, "en"),
        (prose, None),
        (all_caps, None),
        (keywords, "en"),
        (all_caps, "rare"),
    ]
    extra_texts = [*cases, *[(all_caps, "en")] * 400]
    rows = [
        dict(doc_id=-i, text=text, lang=lang)
        for i, (text, lang) in enumerate(extra_texts, 1)
    ]
    rows_by_id = collect_by_id(
        assess_quality(create_docs_from_rows(spark, english_rows + rows))
    )
    reasons = [rows_by_id[-i].reason for i in range(1, 7)]
    assert reasons == [
        None,
        None,
        "odd_characters",
        "odd_words",
        None,
        "odd_characters",
    ]
    assert rows_by_id[-5].char_distance is None


@pytest.mark.parametrize("style", [lambda word: f"{word.upper()}!!", str.lower])
def test_near_duplicate_majority_does_not_skew_reference_distribution(
    spark, documents, style
):
    english_rows = [row for row in documents if row["lang"] == "en"][:200]
    # Synthetic spam: one template of random short words with 600 different numeric suffixes.
    rng = random.Random(5)
    template = " ".join(style("".join(rng.choices("qxzj", k=4))) for _ in range(300))
    spam_rows = [
        dict(doc_id=-n, text=f"{template} {n}", lang="en") for n in range(1, 601)
    ]

    def get_kept_ids(rows):
        return set(
            collect_by_id(
                assess_quality(
                    create_docs_from_rows(spark, rows), keep=["doc_id"]
                ).where("kept")
            )
        )

    baseline_ids = get_kept_ids(english_rows)
    assert len(baseline_ids) > 100
    assert get_kept_ids(english_rows + spam_rows) == baseline_ids
