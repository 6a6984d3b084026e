import pyarrow as pa

import corpus_pipeline
from faultwatch.session import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    create_docs_from_rows,
    write_documents,
)
from tests.llm.test_odd_tables import with_conflicting_columns


def test_stages_transform_rows_and_preserve_columns(spark, data_dir, documents):
    skewed_rows = [
        {**row, "source": "big"} if row["doc_id"] % 2 else row for row in documents
    ]
    edge_case_rows = [
        dict(doc_id=-i, text=text) for i, text in enumerate(EDGE_CASE_TEXTS, 1)
    ]
    docs = with_conflicting_columns(
        create_docs_from_rows(spark, skewed_rows + edge_case_rows + skewed_rows[:20])
    )
    tables = [docs.toArrow()]
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        tables.append(docs.toArrow())
    assert all(table.column_names == tables[0].column_names for table in tables[:-1])
    raw, identified, cleaned, deduplicated, mixed, encoded = (
        table.to_pydict() for table in tables
    )

    assert set(raw["doc_id"]) > set(identified["doc_id"]) > set(cleaned["doc_id"])
    assert set(cleaned["doc_id"]) > set(deduplicated["doc_id"]) > set(mixed["doc_id"])
    assert len(set(identified["doc_id"])) > 0.97 * len(documents)
    assert len(set(deduplicated["text"])) == len(deduplicated["text"])
    assert mixed["source"].count("big") < 0.7 * deduplicated["source"].count("big")
    assert set(mixed["kept"]) == {"extra"}
    assert sorted(encoded["doc_id"]) == sorted(mixed["doc_id"]) and all(
        encoded["round_trips"]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    input_dir = write_documents(tmp_path, pa.Table.from_pylist([], SCHEMA))
    assert corpus_pipeline.run(spark, input_dir).count() == 0
