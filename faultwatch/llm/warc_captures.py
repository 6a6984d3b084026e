"""Assemble WARC records into one nested row per capture.

Crawlers differ in which record of a transaction carries the WARC-Concurrent-To reference, and the
records may be in different files. Record ids are therefore joined in both directions, across the
whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from faultwatch.llm.frames import broadcast_if_small
from faultwatch.primitives.joins import lookup_join
from faultwatch.session import materialize

_ANCHOR_TYPES = ("response", "revisit", "resource")
_ATTACHED_TYPES = ("request", "metadata")


def assemble_captures(records: DataFrame, *, part_records: int = 10_000) -> DataFrame:
    """Nest the rows of `read_records` as ``response``, ``requests``, ``metadata`` and ``original``.

    Each response, revisit or resource record becomes the ``response`` of a capture, with its record
    id as the ``capture_id``. A request or metadata record is attached to the capture that it
    references or is referenced by, falling back to the capture of a record that it references. The
    lowest id breaks ties. Records not linked to any response form a capture with a null
    ``response``. For a revisit, ``original`` is the referenced record with the full payload, or
    null if it is missing from the archives.

    A capture is normally one row with ``part`` 0. If it has more than ``part_records`` attached
    records (e.g. a faulty crawler references the same id everywhere), they are hash-partitioned
    into parts of about that size.

    Records are deduplicated by id, preferring intact ones. Records with a null id and other types
    such as warcinfo are dropped. Any extra input columns are included in the nested structs.
    """
    type_column = col("record_type")
    capture_records = records.where(
        col("record_id").isNotNull()
        & type_column.isin(*_ANCHOR_TYPES, *_ATTACHED_TYPES)
    )
    packed = materialize(capture_records).select(
        "record_id",
        "concurrent_to",
        type_column.isin(*_ANCHOR_TYPES).alias("is_anchor"),
        struct("*").alias("record"),
    )
    record = col("record")

    def collect_sorted_records(record_type: str) -> Column:
        matching_records = collect_list(
            when(record["record_type"] == record_type, record)
        )
        return array_sort(matching_records, _compare_by_record_id)

    anchors = packed.where("is_anchor")
    members = anchors.select(
        col("record_id").alias("capture_id"),
        lit(0).alias("part"),
        "is_anchor",
        "record",
    ).unionByName(_assign_attachments(packed, part_records))
    captures = members.groupBy("capture_id", "part").agg(
        max_by(record, when(col("is_anchor"), _integrity_sort_key())).alias("response"),
        collect_sorted_records("request").alias("requests"),
        collect_sorted_records("metadata").alias("metadata"),
    )
    referenced_ids = (
        packed.select(record["refers_to"].alias("record_id")).dropna().distinct()
    )
    originals = (
        lookup_join(anchors, referenced_ids, ["record_id"], "left_semi")
        .groupBy(col("record_id").alias("source_id"))
        .agg(max_by(record, _integrity_sort_key()).alias("original"))
    )
    # Give captures without a reference a unique join key to avoid skew on null.
    refers_to = col("response.refers_to")
    fallback_key = concat_ws(" ", "capture_id", "part")
    keyed_captures = captures.withColumn("source_id", coalesce(refers_to, fallback_key))
    primary_record = coalesce("response", get("requests", 0), get("metadata", 0))
    return lookup_join(keyed_captures, originals, ["source_id"], "left").select(
        "capture_id",
        "part",
        primary_record["url"].alias("url"),
        primary_record["captured_at"].alias("captured_at"),
        "response",
        "requests",
        "metadata",
        when(refers_to.isNotNull(), col("original")).alias("original"),
    )


def metadata_value(name: str) -> Column:
    """Return the first value of field ``name`` in a capture's metadata records, or null."""
    fields = flatten(array_compact("metadata.fields"))
    return get(F.filter(fields, lambda field: field["name"] == name), 0)["value"]


def _assign_attachments(records: DataFrame, part_records: int) -> DataFrame:
    """Deduplicate request and metadata records and assign each a ``capture_id`` and ``part``."""
    owners = materialize(_resolve_owners(records))
    part_counts = owners.groupBy("owner").agg(
        ceil(count("*") / part_records).alias("parts")
    )
    oversized = broadcast_if_small(materialize(part_counts.where(col("parts") > 1)))
    deduplicated = (
        records.where(~col("is_anchor"))
        .groupBy("record_id")
        .agg(max_by("record", _integrity_sort_key()).alias("record"))
    )
    # Both sides have one row per id, so the join can reuse the deduplication shuffle.
    return deduplicated.join(
        lookup_join(owners, oversized, ["owner"], "left"), "record_id", "left"
    ).select(
        coalesce("owner", "record_id").alias("capture_id"),
        zeroifnull(pmod(xxhash64("record_id"), "parts")).cast("int").alias("part"),
        lit(False).alias("is_anchor"),
        "record",
    )


def _resolve_owners(records: DataFrame) -> DataFrame:
    """Resolve the owning capture of each request or metadata record linked to another record."""
    links = records.select(
        "record_id", "is_anchor", explode("concurrent_to").alias("named")
    )
    attachment_links = links.where(~col("is_anchor"))
    anchor_ids = records.where("is_anchor").select(col("record_id").alias("named"))
    links_to_anchors = lookup_join(
        attachment_links, anchor_ids, ["named"], "left_semi"
    ).select("record_id", "named")
    links_from_anchors = lookup_join(
        links.where("is_anchor"), anchor_ids, ["named"], "left_anti"
    )
    direct_owners = materialize(
        links_to_anchors.union(links_from_anchors.select("named", "record_id"))
        .groupBy("record_id")
        .agg(F.min("named").alias("owner"))
    )
    unresolved_links = lookup_join(
        attachment_links, direct_owners, ["record_id"], "left_anti"
    )
    indirect_owners = (
        lookup_join(
            unresolved_links,
            direct_owners.withColumnRenamed("record_id", "named"),
            ["named"],
            "left",
        )
        .groupBy("record_id")
        .agg(coalesce(F.min("owner"), F.min("named")).alias("owner"))
    )
    return direct_owners.union(indirect_owners)


def _integrity_sort_key() -> Column:
    return struct("record.intact", "record.payload_bytes", "record.file")


def _compare_by_record_id(one: Column, other: Column) -> Column:
    one, other = one["record_id"], other["record_id"]
    return when(one < other, -1).when(one > other, 1).otherwise(0)
