"""Small test corpora. All texts are synthetic, and some are intentionally malformed."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "a b a b a b c",
    "x\n\nx\n \n \nx\r\ny\nx",
    "12 34 -- 56",
    "no break em line\u0085next\x1cfile\x00nul",
    "İSTANBUL ÉCOLE Kelvin K ß ǅ",
    "it's I'M they're ''s 'tis '  'll\n've'd",
    "<|endoftext|> a <|endoftext|><|endoftext|>  <|endoftext",
    "日本語のテキスト、句読点。 emoji 👩‍👩‍👧 \U0001fae8's ▁marker",
    "#*$%&|<> ### $$$ <b>bold</b>",
    "  leading and trailing   ",
    "z" * 5000,
]


def build_corpus(texts, lang="en", source="web") -> pa.Table:
    rows = [
        dict(doc_id=i, text=text, lang=lang, source=source)
        for i, text in enumerate(texts)
    ]
    return pa.Table.from_pylist(rows, SCHEMA)


def create_docs_from_texts(spark, texts, **labels):
    return spark.createDataFrame(build_corpus(texts, **labels))


def create_docs_from_rows(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMA))


def write_documents(output_dir, table: pa.Table) -> str:
    pq.write_table(table, output_dir / "documents.parquet")
    return str(output_dir)


def query_documents(documents: pa.Table, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register("documents", documents)
        return connection.sql(query).to_arrow_table()


def collect_by_id(df, key="doc_id") -> dict:
    return {row[key]: row for row in df.collect()}
