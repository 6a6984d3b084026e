"""Vectorized text processing on executors, using size-bounded Arrow batches."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.types import StructType

from faultwatch.llm.frames import CARRIED, pack_columns, text_or_empty, unpack_columns

CHUNK_SIZE = 2 << 20


def encode_utf8(text: str | Column) -> Column:
    """Encode text as UTF-8, treating null as empty and replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(text_or_empty(text)).cast("binary")


def map_chunks(
    df: DataFrame,
    keep: Sequence[str] | None,
    values: Column,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    result_ddl: str,
) -> DataFrame:
    """Apply ``compute`` to chunks of binary or array ``values``, adding ``result_ddl`` columns."""
    packed_df = pack_columns(df, keep, values=values)
    result_schema = StructType.fromDDL(result_ddl)
    names = [CARRIED, *result_schema.names]

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield pa.record_batch([chunk[0], *compute(chunk[1])], names=names)

    mapped_df = packed_df.mapInArrow(
        process_batches, StructType([packed_df.schema[CARRIED], *result_schema])
    )
    return unpack_columns(mapped_df, *result_schema.names)


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most `CHUNK_SIZE` bytes or elements in the last column.

    An oversized value gets its own chunk.
    """
    for batch in batches:
        values = batch.columns[-1]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        offsets = np.cumsum(np.r_[0, length_fn(values).fill_null(0).to_numpy()])
        start = 0
        while start < len(batch):
            max_stop = (
                np.searchsorted(offsets, offsets[start] + CHUNK_SIZE, "right") - 1
            )
            stop = max(int(max_stop), start + 1)
            yield batch.slice(start, stop - start)
            start = stop


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null binary values and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Rebuild a binary array from the output of `flatten_bytes`, without copying the bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definition. Each worker process deserializes it once."""
    return spark.sparkContext.broadcast(_Pickled(cloudpickle.dumps(value)))


class _Pickled:
    """A wrapper that unpickles to the object serialized in ``payload``."""

    def __init__(self, payload: bytes):
        self.payload = payload

    def __reduce__(self):
        return pickle.loads, (self.payload,)
