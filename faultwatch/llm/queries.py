"""Predefined corpus queries. Each takes a SparkSession and a directory of ``<table>.parquet``.

The DuckDB reference queries cover the columns that can be reproduced exactly in SQL; the tests
compare them with the Spark results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, octet_length

from faultwatch.llm.embeddings import CollisionSearch, cluster_embeddings
from faultwatch.llm.frames import text_or_empty
from faultwatch.llm.language import fit_language_model, identify_languages
from faultwatch.llm.licenses import scan_licenses
from faultwatch.llm.mixing import MixTarget, mix_sources
from faultwatch.llm.piece_model import read_vocabulary
from faultwatch.llm.pieces import encode_pieces
from faultwatch.llm.quality import assess_quality
from faultwatch.llm.sharding import link_exact_duplicates, shard_documents
from faultwatch.llm.simhash import simhash_classes
from faultwatch.llm.token_counts import count_tokens

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"

# Per-document storage overhead in a shard, in addition to the text.
ROW_OVERHEAD_BYTES = 16


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, with columns ``doc_id``, ``text``, ``lang`` and ``source``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licenses and rights statements in each document."""
    return scan_licenses(read_documents(spark, data_dir))


BASE_LICENSE_PHRASES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
numbered AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
places AS (
    SELECT doc_id, place, CASE
        WHEN word = 'cc' AND lead(word) OVER onward = 'by' THEN 'cc-by'
        WHEN word = 'general' AND lead(word) OVER onward = 'public'
            AND lead(word, 2) OVER onward = 'license' THEN 'gpl'
        WHEN word = 'all' AND lead(word) OVER onward = 'rights'
            AND lead(word, 2) OVER onward = 'reserved' THEN 'reserved' END AS label
    FROM numbered WINDOW onward AS (PARTITION BY doc_id ORDER BY place) QUALIFY label IS NOT NULL)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id) GROUP BY doc_id, n_words
"""


def piece_encoding(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode back to its text."""
    vocabulary = read_vocabulary(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return encode_pieces(
        read_documents(spark, data_dir), vocabulary, verify=True, keep=["doc_id"]
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third are ``held_out`` from training for evaluation."""
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    model = fit_language_model(docs.where(~col("held_out")))
    return identify_languages(docs, model, keep=["doc_id", "held_out"])


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and flag whether it is suitable for training."""
    return assess_quality(read_documents(spark, data_dir), keep=["doc_id"])


BASE_QUALITY_MEASURES_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
numbered AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
windows AS (
    SELECT doc_id, place,
        word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS content
    FROM numbered WINDOW onward AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (
    SELECT doc_id, place FROM windows
    QUALIFY count(content) OVER (PARTITION BY doc_id, content) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS repeats
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS place FROM repeated) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeats, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return simhash_classes(
        read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )


def temperature_mix(
    spark: SparkSession, data_dir: str, target: MixTarget = MixTarget()
) -> DataFrame:
    """Temperature-sample the sources, returning which documents are used, how often and in what order."""
    return mix_sources(
        read_documents(spark, data_dir), target, keep=["doc_id", "source"]
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document, flagging those over a context of ``limit`` tokens."""
    tokenizer_path = resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER, tokenizer_dir)
    counts = count_tokens(
        read_documents(spark, data_dir), tokenizer_path, keep=["doc_id"]
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's cluster and its number of near-duplicates with the same label."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return cluster_embeddings(vectors, CollisionSearch(min_cosine=0.93))


def balanced_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 40
) -> DataFrame:
    """Build a shard manifest that balances row counts and co-locates exact duplicates.

    ``size`` and ``text_crc32`` let readers validate a shard; null text counts as zero bytes.
    ``law`` is the balancing criterion. Adding a shard rebalances all shards, so ``grown_shard``
    is null.
    """
    docs = read_documents(spark, data_dir)
    doc_metadata = docs.select(
        "doc_id",
        (octet_length(text_or_empty("text")).cast("long") + ROW_OVERHEAD_BYTES).alias(
            "size"
        ),
        crc32(text_or_empty("text")).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    manifest = shard_documents(doc_metadata, link_exact_duplicates(docs), num_shards)
    return manifest.withColumn("grown_shard", lit(None).cast("int"))
