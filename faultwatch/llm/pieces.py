"""Encode documents to SentencePiece ids and decode them back to text, without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from faultwatch.llm.batches import map_chunks, broadcast_object, encode_utf8
from faultwatch.llm.piece_model import Vocabulary
from faultwatch.llm.unigram import UnigramCodec


def encode_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    verify: bool = False,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``piece_ids`` and ``n_pieces`` for the most probable segmentation of each full text.

    Out-of-vocabulary characters use byte fallback. So does a literal whitespace marker, which
    preserves it through decoding. With ``verify``, the ids are decoded in the same task, and
    ``round_trips`` indicates whether the result matches the input.

    Null and empty texts produce no pieces. Ties between paths with equal scores go to the one with
    the longer final piece. Duplicate rows are preserved.
    """
    codec = broadcast_object(docs.sparkSession, UnigramCodec(vocabulary))

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = codec.value.encode(texts)
        results = [ids, ids.value_lengths().cast(pa.int64())]
        if verify:
            results.append(pc.equal(codec.value.decode(ids), texts))
        return results

    schema = "piece_ids array<int>, n_pieces long" + (
        ", round_trips boolean" if verify else ""
    )
    return map_chunks(docs, keep, encode_utf8(text), encode, schema)


def decode_pieces(
    df: DataFrame,
    vocabulary: Vocabulary,
    *,
    ids: str = "piece_ids",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Decode each array of piece ids into a ``decoded`` text column.

    Whitespace markers become spaces, and the dummy prefix added during encoding is removed. Byte
    pieces are combined into characters, with invalid UTF-8 replaced by U+FFFD. Control pieces are
    skipped, and null or unknown ids decode to a double question mark. A null or empty array decodes
    to an empty string.
    """
    codec = broadcast_object(df.sparkSession, UnigramCodec(vocabulary))

    def decode(id_lists: pa.ListArray) -> list[pa.Array]:
        texts = codec.value.decode(id_lists).to_pylist()
        return [
            pa.array([text.decode(errors="replace") for text in texts], pa.string())
        ]

    return map_chunks(
        df, keep, col(ids).try_cast("array<int>"), decode, "decoded string"
    )
