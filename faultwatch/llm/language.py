"""Language identification by kernel ridge regression over a string kernel.

The similarity of two texts is the number of character n-grams they share, over all lengths up to a
limit (the blended-spectrum presence kernel), normalized so that self-similarity is 1. A one-vs-rest
ridge regression is fitted per language. The Nystrom method restricts each regression to a weighted
sum of similarities with a few landmark texts, so model size is independent of corpus size, and
prediction is one matrix product per batch with no shuffle.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, row_number, xxhash64

from faultwatch.llm.batches import (
    iter_chunks,
    map_chunks,
    broadcast_object,
    encode_utf8,
)
from faultwatch.llm.frames import (
    CARRIED,
    broadcast_if_small,
    pack_columns,
    unpack_columns,
)
from faultwatch.primitives.joins import lookup_join
from faultwatch.session import materialize

UNDETERMINED = "und"

# N-grams are hashed to this many bits, which bounds the feature set size for any text length.
FEATURE_BITS = 20

_LETTER = r"\p{L}"
_SPACE = ord(" ")
_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_CHARS = 1 << 18
_TEXTS_PER_MATMUL = 64
_FITTING_TASKS = 8


@dataclass(frozen=True)
class NgramExtractor:
    """Extracts case-insensitive character n-grams, treating word separators as spaces."""

    longest: int
    folding: np.ndarray

    def features(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct n-gram hashes; empty if the text has no letters."""
        padded = f" {text.decode()} "
        unique_hashes = np.empty(0, np.uint32)
        if not any(map(str.isalpha, padded)):
            return unique_hashes
        code_points = self.folding.take(
            np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        )
        in_word = code_points != _SPACE
        code_points = code_points[np.append(in_word[:-1] | in_word[1:], True)]
        for start in range(0, len(code_points), _CHUNK_CHARS):
            chunk = code_points[start : start + _CHUNK_CHARS + self.longest - 1]
            hashes = np.sort(np.concatenate([unique_hashes, *self._hashes(chunk)]))
            unique_hashes = hashes[np.append(hashes[:-1] != hashes[1:], True)]
        return unique_hashes

    def _hashes(self, code_points: np.ndarray) -> Iterator[np.ndarray]:
        state = np.zeros(len(code_points) + 1, np.uint32)
        for offset in range(self.longest):
            state = (state[:-1] ^ code_points[offset:]) * _MULTIPLIER
            yield state >> (32 - FEATURE_BITS)


@dataclass(frozen=True)
class FeatureMatrix:
    """A matrix with one row per n-gram in the landmark texts."""

    row_of: np.ndarray
    """Maps feature hash to row index. Out-of-vocabulary n-grams map to the all-zero row 0."""
    values: np.ndarray

    def product(self, feature_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Multiply the texts' L2-normalized presence vectors by the matrix."""
        starts = range(0, len(feature_sets), _TEXTS_PER_MATMUL)
        return np.vstack(
            [self._block(feature_sets[s : s + _TEXTS_PER_MATMUL]) for s in starts]
        )

    def _block(self, feature_sets: Sequence[np.ndarray]) -> np.ndarray:
        sizes = np.array([len(features) for features in feature_sets])
        rows = self.row_of.take(np.concatenate(feature_sets))
        row_mask = np.zeros(len(self.values), bool)
        row_mask[rows] = True
        presence = np.zeros((len(sizes), np.count_nonzero(row_mask)), np.float32)
        presence[
            np.repeat(np.arange(len(sizes)), sizes), (np.cumsum(row_mask) - 1)[rows]
        ] = 1
        products = presence @ self.values[row_mask].astype(np.float32, copy=False)
        return products / np.sqrt(np.maximum(sizes, 1))[:, None]


@dataclass(frozen=True)
class LanguageModel:
    """A model returned by `fit_language_model`. Its weights take at most 4 MiB per language."""

    languages: tuple[str, ...]
    spectrum: NgramExtractor
    weights: FeatureMatrix | None
    """Landmark presence vectors times their coefficients, so scoring is one matrix product."""

    def predict(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return the highest-scoring language and its score for each UTF-8 text."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            feature_sets = [self.spectrum.features(text) for text in texts.to_pylist()]
            has_letters = np.array([len(features) > 0 for features in feature_sets])
            raw_scores = self.weights.product(feature_sets)[has_letters]
            predictions[has_letters] = np.array(self.languages, object)[
                raw_scores.argmax(axis=1)
            ]
            scores[has_letters] = raw_scores.max(axis=1).clip(0, 1).round(4)
        return pa.array(predictions, pa.string()), pa.array(scores)


def fit_language_model(
    labelled_docs: DataFrame,
    *,
    text: str = "text",
    label: str = "lang",
    id_column: str = "doc_id",
    rows_per_language: int = 2000,
    num_landmarks: int = 256,
    max_ngram_length: int = 4,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model on at most ``rows_per_language`` distinct, untruncated texts per language.

    Ids are only used for sampling, which is deterministic regardless of partitioning. Landmarks
    are selected round-robin across languages, so set ``num_landmarks`` to allow a few dozen each.
    Rows with no label or no letters are ignored; if none remain, the model always predicts ``und``.
    """
    extractor = NgramExtractor(max_ngram_length, _case_folding_table())
    sample = _draw_sample(labelled_docs, text, label, id_column, rows_per_language)
    labels = sample.select("label").distinct().take(num_landmarks + 1)
    languages = tuple(sorted(row.label for row in labels))
    if len(languages) > num_landmarks:
        raise ValueError(f"there are more languages than the {num_landmarks} landmarks")
    if not languages:
        return LanguageModel((), extractor, None)

    feature_sets = _landmark_features(sample, extractor, num_landmarks)
    basis = _presence_matrix(feature_sets)
    scale = 1 / np.sqrt([len(features) for features in feature_sets])
    landmark_kernel = basis.product(feature_sets) * scale
    gram, targets = _normal_equations(sample, extractor, basis, scale, languages)
    coefficients = np.linalg.lstsq(
        gram + ridge * landmark_kernel, targets, rcond=1e-10
    )[0]
    weights = basis.values @ (scale[:, None] * coefficients).astype(np.float32)
    return LanguageModel(languages, extractor, replace(basis, values=weights))


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, scoring each full text independently.

    Null texts and texts with no letters get ``und`` with score 0. Scripts not seen in training
    score near 0. Ties are broken alphabetically by language. Duplicate rows are preserved.
    """
    bc_model = broadcast_object(docs.sparkSession, model)
    schema = "lang_pred string, score double"
    return map_chunks(
        docs,
        keep,
        encode_utf8(text),
        lambda texts: bc_model.value.predict(texts),
        schema,
    )


def filter_identified_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    languages: Sequence[str] | None = None,
    min_score: float = 0.2,
    text: str = "text",
) -> DataFrame:
    """Keep documents predicted as one of ``languages`` (default: any) with at least ``min_score``.

    If the model has no languages and ``languages`` is not set, only texts that are null or have no
    letters are dropped, since that check needs no model.
    """
    if not model.languages and languages is None:
        return docs.where(col(text).rlike(_LETTER))
    allowed = list(model.languages if languages is None else languages)
    scored = identify_languages(
        pack_columns(docs, None, text=col(text)), model, keep=[CARRIED]
    )
    return unpack_columns(
        scored.where(col("lang_pred").isin(allowed) & (col("score") >= min_score))
    )


@cache
def _case_folding_table() -> np.ndarray:
    """Map letter and combining-mark code points to lower case, and all others to a space."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    for char in map(chr, range(sys.maxunicode + 1)):
        if unicodedata.category(char)[0] in "LM":
            table[ord(char)] = ord(char.lower()[0])
    return table


def _draw_sample(
    docs: DataFrame, text: str, label: str, id_column: str, size: int
) -> DataFrame:
    rows = docs.select(
        col(label).cast("string").alias("label"),
        col(text).alias("text"),
        pmod(xxhash64(id_column, text), lit(1 << 53)).alias("draw"),
    ).where(col("label").isNotNull() & col("text").rlike(_LETTER))
    label_counts = broadcast_if_small(materialize(rows.groupBy("label").count()))
    # Downsample to about twice the sample size before the shuffle to keep window partitions small.
    downsampled = lookup_join(rows, label_counts, ["label"]).where(
        col("draw") / (1 << 53) * col("count") < 2 * size
    )
    deduplicated = downsampled.groupBy("label", "text").agg(F.min("draw").alias("draw"))
    rank = row_number().over(Window.partitionBy("label").orderBy("draw"))
    return materialize(deduplicated.withColumn("turn", rank).where(col("turn") <= size))


def _landmark_features(
    sample: DataFrame, extractor: NgramExtractor, count: int
) -> list[np.ndarray]:
    bc_extractor = broadcast_object(sample.sparkSession, extractor)

    def featurize(texts: pa.Array) -> list[pa.Array]:
        hashes = [
            bc_extractor.value.features(text).astype(np.int32)
            for text in texts.to_pylist()
        ]
        return [pa.array(hashes, pa.list_(pa.int32()))]

    landmarks = sample.orderBy("turn", "label").limit(count)
    featurized = map_chunks(
        landmarks,
        ["turn", "label"],
        encode_utf8("text"),
        featurize,
        "features array<int>",
    )
    sorted_table = featurized.toArrow().sort_by(
        [("turn", "ascending"), ("label", "ascending")]
    )
    return [features.values.to_numpy() for features in sorted_table["features"]]


def _presence_matrix(feature_sets: Sequence[np.ndarray]) -> FeatureMatrix:
    vocabulary = np.unique(np.concatenate(feature_sets))
    feature_to_row = np.zeros(1 << FEATURE_BITS, np.int32)
    feature_to_row[vocabulary] = np.arange(1, len(vocabulary) + 1)
    presence = np.zeros((len(vocabulary) + 1, len(feature_sets)), bool)
    for column, features in enumerate(feature_sets):
        presence[feature_to_row[features], column] = True
    return FeatureMatrix(feature_to_row, presence)


def _normal_equations(
    sample: DataFrame,
    extractor: NgramExtractor,
    basis: FeatureMatrix,
    scale: np.ndarray,
    languages: Sequence[str],
) -> list[np.ndarray]:
    """Compute K'K and K'Y for the sample-to-landmark kernel matrix K and one-hot labels Y."""
    bc_state = broadcast_object(sample.sparkSession, (extractor, basis))
    shape = (len(scale), len(scale) + len(languages))

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_extractor, task_basis = bc_state.value
        sums = np.zeros(shape)
        for chunk in iter_chunks(batches):
            labels, texts = (column.to_pylist() for column in chunk.columns)
            kernel = (
                task_basis.product([task_extractor.features(text) for text in texts])
                * scale
            )
            one_hot = np.array(labels, object)[:, None] == np.array(languages, object)
            sums += kernel.T @ np.hstack([kernel, one_hot])
        yield pa.record_batch({"sums": [sums.ravel()]})

    partitioned = sample.select("label", encode_utf8("text").alias("text")).repartition(
        _FITTING_TASKS
    )
    partial_sums = partitioned.mapInArrow(
        sum_partition, "sums array<double>"
    ).toArrow()["sums"]
    total = sum(sums.values.to_numpy() for sums in partial_sums)
    return np.hsplit(total.reshape(shape), [len(scale)])
