"""Write web captures as WARC 1.1 archives with deduplicated payloads."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    length,
    lit,
    map_entries,
    md5,
    regexp_replace,
    replace,
    sha2,
    struct,
    timestamp_add,
    transform,
    translate,
    unix_seconds,
    when,
    zeroifnull,
)

from faultwatch.llm.batches import iter_chunks
from faultwatch.llm.frames import broadcast_if_small
from faultwatch.primitives.columns import computed_once
from faultwatch.primitives.joins import lookup_join
from faultwatch.session import materialize
from faultwatch.storage.folders import list_child_names, rename

_CRLF = "\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def write_archives(
    captures: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 100,
    compression_level: int = 1,
) -> None:
    """Write one ``.warc.gz`` file per partition to a new directory, one gzip member per record.

    ``captures`` has ``capture_id``, ``url``, ``captured_at``, the HTTP ``request_head`` and
    ``response_head`` without their trailing blank line, a binary ``payload``, and a ``metadata``
    map. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the capture with the
    smallest id is written as a response and the others as revisits that refer to it. Request and
    metadata records link to their response or revisit through ``WARC-Concurrent-To``.

    A null payload or response head is written as empty, and a null timestamp as the epoch. A null
    URL omits the header, and a null request or metadata omits that record. Null ids sort last. Line
    breaks in URLs and metadata are percent-encoded. Duplicate rows are all written, with the same
    record ids.
    """
    keyed_captures = _with_capture_keys(captures)
    revisits = broadcast_if_small(_find_revisits(keyed_captures, min_revisit_bytes))
    record_array = array(
        _request_record(), _response_or_revisit_record(), _metadata_record()
    )
    records = lookup_join(keyed_captures, revisits, ["key"], "left").select(
        explode(record_array).alias("record")
    )

    def compress_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            members = b"".join(
                _gzip(record, compression_level) for record in chunk[0].to_pylist()
            )
            if members[-1]:
                members += _gzip(b"", compression_level)
            yield pa.record_batch({"members": pa.array([members[:-1]], pa.binary())})

    # Spark's text writer commits each task's file once, on any file system, but ends every row with
    # a separator. A gzip member of under 16 MiB ends in a zero byte, so the separator supplies it.
    compressed_df = records.dropna().mapInArrow(compress_batches, "members binary")
    compressed_df.select(col("members").cast("string")).write.text(
        path, "none", lineSep="\0"
    )
    spark = captures.sparkSession
    for name in list_child_names(spark, path):
        if name.endswith(".txt"):
            rename(
                spark, f"{path}/{name}", f"{path}/{name.removesuffix('.txt')}.warc.gz"
            )


def _with_capture_keys(captures: DataFrame) -> DataFrame:
    """Fill nulls with defaults and add the ``key`` used to derive each capture's record ids."""
    epoch_seconds = zeroifnull(unix_seconds(col("captured_at").cast("timestamp")))
    utc_timestamp = timestamp_add(
        "SECOND", epoch_seconds, lit("1970-01-01").cast("timestamp_ntz")
    )
    df = captures.select(
        "capture_id",
        _escape_newlines(col("url")).alias("url"),
        concat(translate(utc_timestamp.cast("string"), " ", "T"), lit("Z")).alias(
            "date"
        ),
        "request_head",
        coalesce("response_head", lit("")).alias("response_head"),
        coalesce("payload", lit(b"")).alias("payload"),
        "metadata",
    )
    df = computed_once(df, digest=sha2("payload", 256))
    return computed_once(
        df, key=md5(concat_ws(_CRLF, "capture_id", "url", "date", "digest"))
    )


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Map each capture with a duplicate payload to its ``original``, without shuffling payloads."""
    capture_struct = struct(
        col("capture_id").isNull(), "capture_id", "key", "url", "date"
    )
    candidates = captures.where(length("payload") >= min_bytes)
    digests = materialize(
        candidates.select("digest", "key", capture_struct.alias("capture"))
    )
    originals = (
        digests.groupBy("digest")
        .agg(F.min("capture").alias("original"), count("*").alias("captures"))
        .where(col("captures") > 1)
    )
    duplicates = lookup_join(digests, originals, ["digest"]).where(
        col("key") != col("original.key")
    )
    return materialize(duplicates.select("key", "original").distinct())


def _response_or_revisit_record() -> Column:
    is_revisit = col("original").isNotNull()
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("key", "response"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": _record_id("original.key", "response"),
        "WARC-Refers-To-Target-URI": col("original.url"),
        "WARC-Refers-To-Date": col("original.date"),
        "Content-Type": lit("application/http; msgtype=response"),
    }
    payload = when(is_revisit, lit(b"")).otherwise(col("payload"))
    return _build_record(headers, concat(_http_head("response_head"), payload))


def _request_record() -> Column:
    return _attachment_record(
        "request", "application/http; msgtype=request", _http_head("request_head")
    )


def _metadata_record() -> Column:
    def format_field(field: Column) -> Column:
        name = _escape_newlines(field["key"])
        value = _escape_newlines(field["value"])
        return concat(name, lit(": "), value, lit(_CRLF))

    block = array_join(transform(map_entries("metadata"), format_field), "").cast(
        "binary"
    )
    return _attachment_record("metadata", "application/warc-fields", block)


def _attachment_record(record_type: str, content_type: str, block: Column) -> Column:
    headers = {
        "WARC-Type": lit(record_type),
        "WARC-Record-ID": _record_id("key", record_type),
        "WARC-Concurrent-To": _record_id("key", "response"),
        "Content-Type": lit(content_type),
    }
    return _build_record(headers, block)


def _build_record(headers: Mapping[str, Column], block: Column) -> Column:
    """Serialise a WARC record, omitting null headers. Return null if ``block`` is null."""
    common_headers = {
        "WARC-Date": "date",
        "WARC-Target-URI": "url",
        "Content-Length": length(block),
    }
    lines = (
        concat(lit(f"{name}: "), value)
        for name, value in {**headers, **common_headers}.items()
    )
    header_text = concat_ws(_CRLF, lit("WARC/1.1"), *lines, lit(_CRLF))
    return concat(header_text.cast("binary"), block, lit(2 * _CRLF.encode()))


def _http_head(column: str) -> Column:
    return concat(column, lit(2 * _CRLF)).cast("binary")


def _record_id(key_column: str, record_type: str) -> Column:
    """Build a version 8 UUID from the capture key. The variant digit encodes the record type."""
    variant = {"response": "8", "request": "9", "metadata": "a"}[record_type]
    uuid_template = f"<urn:uuid:$1-$2-8$3-{variant}$4-$5>"
    return regexp_replace(
        key_column, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", uuid_template
    )


def _escape_newlines(value: Column) -> Column:
    return replace(replace(value, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))


def _gzip(data: bytes, level: int) -> bytes:
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    return compressor.compress(data) + compressor.flush()
