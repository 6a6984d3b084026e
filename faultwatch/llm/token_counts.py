"""Exact token counts for a byte-level BPE tokenizer, without encoding most of the text.

Each pre-token is looked up in a broadcast table of frequent pre-tokens. Misses fall back to a
cache in the worker process, and only cache misses are encoded. Counting is task-local, so
pre-tokens are never shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from faultwatch.llm.batches import (
    iter_chunks,
    unflatten_bytes,
    flatten_bytes,
    map_chunks,
    broadcast_object,
    encode_utf8,
)
from faultwatch.llm.pretokens import MAX_KEY_BYTES, TokenCountTable, PretokenSplitter

_SAMPLING_TASKS = 4
_CACHE_ENTRIES = 1 << 18
_MAX_CACHED_BYTES = 64

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 and up.
_INVISIBLE_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
_BYTE_ALPHABET = {byte: 0x100 + index for index, byte in enumerate(_INVISIBLE_BYTES)}


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    sample_rows: int = 10_000,
    table_entries: int = 1 << 18,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add each text's UTF-8 size (``n_bytes``) and untruncated token count (``n_tokens``).

    No special tokens are added; a special token that appears in the text counts as one token. The
    broadcast table holds up to ``table_entries`` of the most frequent pre-tokens in a sample of
    about ``sample_rows`` documents. Both settings affect only performance, never the counts.

    Null and empty texts have zero bytes and zero tokens. Duplicate rows are preserved.
    """
    definition = _read_tokenizer_definition(tokenizer_path)
    top_pretokens = _frequent_pretokens(
        docs.select(encode_utf8(text)), sample_rows, table_entries
    )
    token_counts = np.fromiter(
        map(_build_count_fn(definition), top_pretokens.to_pylist()), np.uint8
    )
    table = TokenCountTable.build(*flatten_bytes(top_pretokens), token_counts)
    counter = broadcast_object(docs.sparkSession, TokenCounter(definition, table))

    def count_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            pc.binary_length(texts).cast(pa.int64()),
            pa.array(counter.value.count(texts)),
        ]

    return map_chunks(
        docs, keep, encode_utf8(text), count_batch, "n_bytes long, n_tokens long"
    )


class TokenCounter:
    """Counts tokens with a lookup table and an LRU cache, which each worker reuses across tasks."""

    def __init__(self, definition: str, table: TokenCountTable):
        self._definition = definition
        self._table = table
        self._splitter = PretokenSplitter()
        special_tokens = [
            token["content"] for token in json.loads(definition)["added_tokens"]
        ]
        self._special = "|".join(
            rf"\Q{text}\E" for text in sorted(special_tokens, key=len, reverse=True)
        )
        self._encode = self._cached = None

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. Texts must be non-null, valid UTF-8."""
        if not self._special:
            return self._count_ordinary(texts)
        segments = pc.split_pattern_regex(texts, self._special)
        counts = self._count_ordinary(segments.flatten())
        offsets = segments.offsets.to_numpy()
        return _segment_sums(counts, offsets) + np.diff(offsets) - 1

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        data, offsets = flatten_bytes(texts)
        boundaries = self._splitter.cuts(data, offsets)
        counts = self._table.look_up(data, boundaries)
        miss_indices = np.flatnonzero(counts == 0)
        misses = (
            unflatten_bytes(data, boundaries).take(miss_indices).dictionary_encode()
        )
        counts[miss_indices] = self._count_misses(misses.dictionary)[
            misses.indices.to_numpy()
        ]
        return _segment_sums(counts, np.searchsorted(boundaries, offsets))

    def _count_misses(self, pretokens: pa.Array) -> np.ndarray:
        if self._encode is None:
            self._encode = _build_count_fn(self._definition)
            self._cached = lru_cache(_CACHE_ENTRIES)(self._encode)
        counts = [
            (
                self._cached(pretoken)
                if len(pretoken) <= _MAX_CACHED_BYTES
                else self._encode(pretoken)
            )
            for pretoken in pretokens.to_numpy(zero_copy_only=False)
        ]
        return np.array(counts, np.int64)


def _read_tokenizer_definition(path: str) -> str:
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("single_word", "lstrip", "rstrip")
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_options
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    return definition


def _build_count_fn(definition: str) -> Callable[[bytes], int]:
    tokenize = Tokenizer.from_str(definition).model.tokenize
    return lambda pretoken: len(
        tokenize(pretoken.decode("latin-1").translate(_BYTE_ALPHABET))
    )


def _frequent_pretokens(texts: DataFrame, sample_rows: int, entries: int) -> pa.Array:
    """Return the most frequent pre-tokens in a sample of the texts.

    A fixed number of tasks each emit their top ``entries``, which bounds the driver-side merge.
    """

    def count_pretokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, partial_counts = PretokenSplitter(), []
        for chunk in iter_chunks(batches):
            data, offsets = flatten_bytes(chunk[0])
            pretokens, frequencies = (
                unflatten_bytes(data, splitter.cuts(data, offsets))
                .value_counts()
                .flatten()
            )
            chunk_counts = pa.table(
                {"pretoken": pretokens.cast(pa.binary()), "uses": frequencies}
            )
            partial_counts.append(
                chunk_counts.filter(
                    pc.less_equal(pc.binary_length(pretokens), MAX_KEY_BYTES)
                )
            )
            if sum(map(len, partial_counts)) > 4 * entries:
                partial_counts = [
                    _top_pretokens(pa.concat_tables(partial_counts), 2 * entries)
                ]
        if partial_counts:
            yield from _top_pretokens(
                pa.concat_tables(partial_counts), entries
            ).to_batches()

    sample = texts.sample(min(1.0, sample_rows / max(texts.count(), 1)), seed=0)
    partition_counts = sample.repartition(_SAMPLING_TASKS).mapInArrow(
        count_pretokens, "pretoken binary, uses long"
    )
    return _top_pretokens(partition_counts.toArrow(), entries)[
        "pretoken"
    ].combine_chunks()


def _top_pretokens(counts: pa.Table, entries: int) -> pa.Table:
    totals = counts.group_by("pretoken", use_threads=False).aggregate([("uses", "sum")])
    ranked = totals.sort_by([("uses_sum", "descending")]).slice(0, entries)
    return pa.table({"pretoken": ranked["pretoken"], "uses": ranked["uses_sum"]})


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.r_[0, np.cumsum(values)][offsets])
