"""Test each document operator with empty input, nulls, duplicates and conflicting column names."""

import pytest
from pyspark.sql.functions import lit

from faultwatch.llm.language import fit_language_model, identify_languages
from faultwatch.llm.licenses import scan_licenses
from faultwatch.llm.mixing import mix_sources
from faultwatch.llm.piece_model import read_vocabulary
from faultwatch.llm.pieces import encode_pieces
from faultwatch.llm.quality import assess_quality
from faultwatch.llm.queries import (
    BYTE_LEVEL_TOKENIZER,
    PIECE_MODEL,
    resolve_tokenizer_path,
)
from faultwatch.llm.sharding import link_exact_duplicates, shard_documents
from faultwatch.llm.simhash import simhash_classes
from faultwatch.llm.token_counts import count_tokens
from tests.llm.corpora import create_docs_from_rows

CONFLICTING_COLUMNS = (
    "carried id values words label node block shard slot SCORE kept n_words n_tokens count draw"
    " fingerprint position a.b"
).split()

ROWS = [
    dict(doc_id=1, text="all rights reserved", lang="en", source="web"),
    dict(doc_id=1, text="all rights reserved", lang="en", source="web"),
    dict(doc_id=2, text="", lang=None, source=None),
    dict(doc_id=None, text=None, lang=None, source=None),
]

# Name -> (operator, expected output row count for ROWS).
OPERATORS = {
    "licenses": (scan_licenses, 3),
    "language": (lambda docs: identify_languages(docs, fit_language_model(docs)), 4),
    "quality": (assess_quality, 4),
    "simhash": (simhash_classes, 4),
    "mixing": (mix_sources, 2),
    "sharding": (
        lambda docs: shard_documents(docs, link_exact_duplicates(docs), 40),
        4,
    ),
    "pieces": (
        lambda docs: encode_pieces(
            docs, read_vocabulary(resolve_tokenizer_path(PIECE_MODEL))
        ),
        4,
    ),
    "tokens": (
        lambda docs: count_tokens(docs, resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER)),
        4,
    ),
}


def with_conflicting_columns(docs):
    return docs.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_case_rows_and_empty_input(spark, name):
    operator, expected_count = OPERATORS[name]
    result = operator(
        with_conflicting_columns(create_docs_from_rows(spark, ROWS))
    ).toArrow()
    assert len(result) == expected_count
    assert len({column.lower() for column in result.column_names}) == result.num_columns
    if "a.b" in result.column_names:
        assert {*result["a.b"].to_pylist(), *result["carried"].to_pylist()} == {"extra"}

    empty_result = operator(
        with_conflicting_columns(create_docs_from_rows(spark, []))
    ).toArrow()
    assert (len(empty_result), empty_result.column_names) == (0, result.column_names)
