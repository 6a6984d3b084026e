"""Read WARC archives into a DataFrame with one row per record."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    get,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sha2,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from faultwatch.llm.batches import CHUNK_SIZE, iter_chunks

_VERSION = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_RECORD_DELIMITER = _BLANK_LINE + _VERSION
_CONTENT_LENGTH = re.compile(
    rb"\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r", re.IGNORECASE
)
_HTTP_CONTENT_TYPE = re.compile(
    rb"\ncontent-type:[ \t]*application/http", re.IGNORECASE
)

_RAW_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "head": pa.binary(),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "intact": pa.bool_(),
    }
)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc.gz`` and ``.warc`` files at ``path``, returning one row per record.

    Each row has the record's WARC headers, ``http_head`` if the record is an HTTP message, and the
    rest of the content block as ``payload``. Name-value payloads are also parsed into ``fields``.
    ``payload_bytes`` and the SHA-256 ``payload_digest`` are computed from the bytes read, so drop
    ``payload`` early if only those are needed. A record with a missing or incorrect length has
    ``intact`` set to false; it ends at the start of the next record, where parsing resumes.

    Each file is read by one task. Compressed files are streamed; uncompressed files are read whole.
    """
    # Spark splits the stream at every candidate record boundary. Only Content-Length can confirm one.
    compressed_df = spark.read.text(
        path, lineSep=_RECORD_DELIMITER.decode(), pathGlobFilter="*.warc.gz"
    )
    uncompressed_df = spark.read.text(path, wholetext=True, pathGlobFilter="*.warc")
    columns = (col("_metadata.file_path"), col("value").cast("binary"))
    raw_records = (
        compressed_df.select(*columns)
        .union(uncompressed_df.select(*columns))
        .mapInArrow(_parse_record_batches, from_arrow_schema(_RAW_RECORD_SCHEMA))
        .withColumns({name: _decode_utf8(name) for name in ("head", "http_head")})
    )
    is_warc_fields = _first_header_value("Content-Type").startswith(
        "application/warc-fields"
    )
    return raw_records.select(
        _first_header_value("WARC-Record-ID").alias("record_id"),
        _first_header_value("WARC-Type").alias("record_type"),
        _first_header_value("WARC-Target-URI").alias("url"),
        _first_header_value("WARC-Date").try_cast("timestamp").alias("captured_at"),
        _header_values("WARC-Concurrent-To").alias("concurrent_to"),
        _first_header_value("WARC-Refers-To").alias("refers_to"),
        _first_header_value("WARC-Payload-Digest").alias("declared_digest"),
        "http_head",
        when(is_warc_fields, _parse_fields(_decode_utf8("payload"))).alias("fields"),
        "payload",
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "intact",
        "file",
    )


def split_records(segments: Iterable[bytes]) -> Iterator[tuple[bytes, bytes, bool]]:
    """Yield ``(header, block, intact)`` for each record in a file split on the record delimiter.

    A segment may contain several records, and a record whose block contains the delimiter spans
    several segments. Only the current record is kept in memory.
    """
    buffer = bytearray()
    for index, segment in enumerate(chain(segments, [None])):
        if segment is not None:
            buffer += (_VERSION if index else b"") + segment + _BLANK_LINE
        while (record_start := buffer.find(_VERSION)) >= 0:
            block_start = buffer.find(_BLANK_LINE, record_start) + len(_BLANK_LINE)
            header = bytes(buffer[record_start:block_start])
            length_match = _CONTENT_LENGTH.search(header)
            block_end = block_start + int(length_match[1]) if length_match else None
            if (
                length_match
                and segment is not None
                and block_end + len(_BLANK_LINE) > len(buffer)
            ):
                break
            intact = bool(length_match) and buffer.startswith(_BLANK_LINE, block_end)
            if not intact:
                next_delimiter = buffer.find(_RECORD_DELIMITER, record_start)
                block_end = (
                    next_delimiter
                    if next_delimiter >= 0
                    else len(buffer) - len(_BLANK_LINE)
                )
            yield header, bytes(buffer[block_start:block_end]), intact
            del buffer[: block_end + len(_BLANK_LINE)]


def _parse_record_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for chunk in iter_chunks(batches)
        for row in zip(*chunk.to_pydict().values())
    )
    records, batch_bytes = [], 0
    for file_path, file_rows in groupby(rows, itemgetter(0)):
        for header, block, intact in split_records(map(itemgetter(1), file_rows)):
            http_head, payload = None, block
            if _HTTP_CONTENT_TYPE.search(header):
                http_head, _, payload = block.partition(_BLANK_LINE)
            records.append((file_path, header, http_head, payload, intact))
            batch_bytes += len(header) + len(block)
            if batch_bytes >= CHUNK_SIZE:
                yield pa.record_batch(list(zip(*records)), schema=_RAW_RECORD_SCHEMA)
                records, batch_bytes = [], 0
    if records:
        yield pa.record_batch(list(zip(*records)), schema=_RAW_RECORD_SCHEMA)


def _decode_utf8(column: str) -> Column:
    return make_valid_utf8(col(column).cast("string"))


def _header_values(name: str) -> Column:
    return regexp_extract_all("head", lit(rf"(?i)\n{name}:[ \t]*([^\r\n]*[^\s])"), 1)


def _first_header_value(name: str) -> Column:
    return get(_header_values(name), 0)


def _parse_fields(text: Column) -> Column:
    field_pattern = lit(r"(?md)^([^:\r\n]+): ?([^\r\n]*)")
    names, values = (regexp_extract_all(text, field_pattern, group) for group in (1, 2))
    return arrays_zip(names.alias("name"), values.alias("value"))
