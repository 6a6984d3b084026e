"""From raw documents to a token stream for training.

Each stage takes the SparkSession, the previous stage's output, and the data directory. All stages
except the last preserve the input schema. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from faultwatch.llm.language import fit_language_model, filter_identified_languages
from faultwatch.llm.mixing import resample
from faultwatch.llm.piece_model import read_vocabulary
from faultwatch.llm.pieces import encode_pieces
from faultwatch.llm.quality import filter_quality_documents
from faultwatch.llm.queries import PIECE_MODEL, read_documents, resolve_tokenizer_path
from faultwatch.llm.simhash import drop_near_duplicates
from faultwatch.session import build_session, materialize


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null or matches none of the corpus's labelled languages.

    Unlabelled documents can still pass. If no document is labelled, there is nothing to train the
    language model on, and only texts without any letters are dropped.
    """
    return filter_identified_languages(docs, fit_language_model(docs))


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive, or atypical prose for its language."""
    return filter_quality_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, null source included; drop blank texts."""
    return resample(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace text with round-trip-verified SentencePiece ids. Null text yields no ids."""
    vocabulary = read_vocabulary(resolve_tokenizer_path(PIECE_MODEL))
    return encode_pieces(
        docs, vocabulary, verify=True, keep=["doc_id", "lang", "source"]
    )


STAGES = [
    ("language_id", filter_by_language),
    ("quality_rules", filter_by_quality),
    ("simhash_dedup", deduplicate),
    ("temperature_mix", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing intermediate results in the shared folder."""
    docs = read_documents(spark, sf_dir)
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    for stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new Parquet folder for the encoded documents")
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.output)
