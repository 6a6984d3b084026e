import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from faultwatch.llm import queries
from faultwatch.llm.batches import flatten_bytes
from faultwatch.llm.pretokens import MAX_KEY_BYTES, TokenCountTable, PretokenSplitter
from faultwatch.llm.token_counts import count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    build_corpus,
    create_docs_from_texts,
    write_documents,
)
from tests.support import get_executed_plan, collect_sorted_rows

SPLITTER = PretokenSplitter()
EDGE_CASE_TEXT_STRATEGY = st.text(
    st.sampled_from("'strevmld S1.\n\t é") | st.characters(codec="utf-8")
)


@pytest.fixture(scope="module")
def tokenizer_path():
    return queries.resolve_tokenizer_path(queries.BYTE_LEVEL_TOKENIZER)


def reference_token_counts(path, texts):
    tokenizer = Tokenizer.from_file(path)
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text("'strevl \n"), max_size=4))
def test_pretoken_boundaries_match_huggingface(texts):
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    offsets = SPLITTER.cuts(
        *flatten_bytes(pa.array([text.encode() for text in texts], pa.binary()))
    )
    assert np.diff(offsets).tolist() == [
        len(pretoken) for text in texts for pretoken, _ in pre_tokenize(text)
    ]


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.binary(min_size=1, max_size=MAX_KEY_BYTES), st.integers(1, MAX_KEY_BYTES)
    ),
    st.lists(st.binary(min_size=1, max_size=20)),
)
def test_lookup_returns_stored_count_or_zero_for_missing_keys(counts, other_keys):
    def flatten_keys(keys):
        return flatten_bytes(pa.array(keys, pa.binary()))

    table = TokenCountTable.build(
        *flatten_keys(list(counts)), np.array(list(counts.values()))
    )
    lookup_keys = [*counts, *other_keys, *(key + b"\0" for key in counts)]
    assert table.look_up(*flatten_keys(lookup_keys)).tolist() == [
        counts.get(key, 0) for key in lookup_keys
    ]


def test_token_counts_match_huggingface(spark, tmp_path, tokenizer_path, documents):
    boundary_texts = [" a" * 1024, " a" * 1025]
    texts = [
        *boundary_texts,
        *EDGE_CASE_TEXTS,
        "long text " * 250_000,
        *(r["text"] for r in documents),
    ]
    result_df = queries.token_counts(
        spark, write_documents(tmp_path, build_corpus(texts))
    )
    assert collect_sorted_rows(result_df) == [
        (i, len((text or "").encode()), count, count > 1024)
        for i, (text, count) in enumerate(
            zip(texts, reference_token_counts(tokenizer_path, texts))
        )
    ]
    assert "Exchange" not in get_executed_plan(result_df)


@pytest.mark.parametrize("limits", [{"sample_rows": 0}, {"table_entries": 3}])
def test_token_counts_are_independent_of_lookup_table_size(
    spark, tokenizer_path, limits
):
    result_df = count_tokens(
        create_docs_from_texts(spark, EDGE_CASE_TEXTS), tokenizer_path, **limits
    )
    expected = reference_token_counts(tokenizer_path, EDGE_CASE_TEXTS)
    assert collect_sorted_rows(result_df, "doc_id", "n_tokens") == list(
        enumerate(expected)
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            create_docs_from_texts(spark, ["a"]),
            queries.resolve_tokenizer_path("word_bpe_49k.json"),
        )
