import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from faultwatch.llm import queries
from faultwatch.llm.language import (
    fit_language_model,
    identify_languages,
    filter_identified_languages,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    collect_by_id,
    create_docs_from_rows,
    create_docs_from_texts,
    write_documents,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return fit_language_model(
        queries.read_documents(spark, data_dir), rows_per_language=100
    )


def test_predicts_held_out_documents_without_label_leakage(spark, tmp_path, documents):
    held_out_ids = {
        row["doc_id"] for row in documents if zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1
    }
    masked_rows = [
        {**row, "lang": "xx"} if row["doc_id"] in held_out_ids else row
        for row in documents
    ]
    input_dir = write_documents(tmp_path, pa.Table.from_pylist(masked_rows, SCHEMA))
    predictions = collect_by_id(queries.language_id(spark, input_dir))

    assert {
        doc_id for doc_id, row in predictions.items() if row.held_out
    } == held_out_ids
    assert all(
        0 <= row.score <= 1 and row.lang_pred != "xx" for row in predictions.values()
    )
    is_correct = [
        predictions[r["doc_id"]].lang_pred == r["lang"]
        for r in documents
        if r["doc_id"] in held_out_ids
    ]
    assert np.mean(is_correct) > 0.97


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    # Synthetic training texts.
    labelled = {
        "the cat sat": "en",
        "a hat, the end": "en",
        "le chat": "fr",
        "où est-il": "fr",
    }
    rows = [
        dict(doc_id=i, text=t, lang=lang)
        for i, (t, lang) in enumerate(labelled.items())
    ]
    fitted_model = fit_language_model(create_docs_from_rows(spark, rows), ridge=0.1)

    def extract_ngrams(text):
        padded = re.sub(r"\W+", " ", f" {text.lower()} ")
        return {
            padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
        }

    def compute_kernel(texts):
        pairs = [
            [(extract_ngrams(a), extract_ngrams(b)) for b in labelled] for a in texts
        ]
        return np.array(
            [[len(a & b) / (len(a) * len(b)) ** 0.5 for a, b in row] for row in pairs]
        )

    targets = np.array(
        [[lang == "en", lang == "fr"] for lang in labelled.values()], float
    )
    test_texts = ["The hat sat", "il est là"]
    expected = compute_kernel(test_texts) @ np.linalg.solve(
        compute_kernel(labelled) + 0.1 * np.eye(4), targets
    )
    languages, scores = fitted_model.predict(
        pa.array([text.encode() for text in test_texts])
    )
    assert languages.to_pylist() == ["en", "fr"]
    assert scores.to_pylist() == pytest.approx(expected.max(axis=1), abs=1e-3)


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = collect_by_id(
        identify_languages(
            create_docs_from_texts(spark, EDGE_CASE_TEXTS, lang=None), model
        )
    )
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        has_letter = any(map(str.isalpha, text or ""))
        assert predictions[doc_id].lang_pred in (
            model.languages if has_letter else ["und"]
        )
        assert has_letter or predictions[doc_id].score == 0


def test_long_text_is_not_truncated(spark, model, documents):
    german_text = next(
        r["text"] for r in documents if r["lang"] == "de" and len(r["text"]) > 2000
    )
    prediction = identify_languages(
        create_docs_from_texts(spark, ["the " * 200_000 + german_text]), model
    ).first()
    assert prediction.lang_pred == "de"


def test_filter_drops_unknown_scripts_and_unselected_languages(spark, model, documents):
    text_by_lang = {
        row["lang"]: row["text"]
        for row in documents
        if len(set(row["text"].split())) > 100
    }
    docs = create_docs_from_texts(
        spark,
        [
            text_by_lang["en"],
            text_by_lang["fr"],
            "совсем другой алфавит " * 20,
            "123",
            None,
        ],
    )
    assert collect_sorted_rows(filter_identified_languages(docs, model), "doc_id") == [
        (0,),
        (1,),
    ]
    assert collect_sorted_rows(
        filter_identified_languages(docs, model, languages=["fr"]), "doc_id"
    ) == [(1,)]


def test_untrained_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    docs = create_docs_from_texts(spark, ["some words", "123", None], lang=None)
    untrained_model = fit_language_model(docs)
    assert set(
        collect_sorted_rows(
            identify_languages(docs, untrained_model), "lang_pred", "score"
        )
    ) == {("und", 0)}
    assert collect_sorted_rows(
        filter_identified_languages(docs, untrained_model), "doc_id"
    ) == [(0,)]
