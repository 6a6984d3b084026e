"""Near-duplicate detection with SimHash: find fingerprints within a small Hamming distance.

Each text is read once and reduced to an 8-byte fingerprint. Fingerprints are deduplicated before
the search, so a group of exact duplicates adds only one point regardless of its size.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, format_string, lit, xxhash64

from faultwatch.llm.batches import map_chunks
from faultwatch.llm.components import connected_components
from faultwatch.llm.frames import pack_columns, text_or_empty, unpack_columns
from faultwatch.llm.pigeonhole import BITS, hamming_neighbours
from faultwatch.primitives.joins import get_latest_per_key, lookup_join
from faultwatch.session import materialize

SEED = 42

# Per-bit counts are summed as uint16, so blocks must be small enough to avoid overflow.
_SHINGLES_PER_BLOCK = 1 << 15


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the signed 64-bit SimHash of a UTF-8 text.

    The text is lowercased (A-Z only) and split on ASCII whitespace. A bit is set if it is set in
    more than half of the shingles' XXH64 hashes. A text with fewer than ``shingle_words`` words
    forms a single shingle; a text with no words returns 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = len(words) - width + 1
    for _ in range(0, num_shingles, _SHINGLES_PER_BLOCK):
        block = np.fromiter(islice(hashes, _SHINGLES_PER_BLOCK), np.uint64)
        bit_counts += (
            np.unpackbits(block.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def simhash_classes(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's integer id, hex ``fingerprint``, ``component_id`` and ``kept`` flag.

    Fingerprints within a Hamming distance of ``max_distance`` are linked, with no false negatives.
    ``component_id`` is the lowest id in the connected component, and that document is marked kept.

    Null and blank texts have fingerprint zero and are linked like any other. Duplicate rows are
    preserved. Rows with a null id create no links and are never marked kept.
    """

    def fingerprint_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [fingerprint(t, shingle_words) for t in texts.to_pylist()], pa.int64()
            )
        ]

    texts = docs.select(
        col(id_column).cast("long").alias("id"), col(text).alias("text")
    )
    text_bytes = text_or_empty("text").cast("binary")
    hashed = materialize(
        map_chunks(texts, ["id"], text_bytes, fingerprint_batch, "fingerprint long")
    )
    unique_fingerprints = materialize(
        hashed.where(col("id").isNotNull())
        .groupBy("fingerprint")
        .agg(F.min("id").alias("node"))
    )
    components = connected_components(
        hamming_neighbours(unique_fingerprints, max_distance)
    )
    clusters = unique_fingerprints.join(components, "node", "left").select(
        "fingerprint", coalesce("component", "node").alias("component_id")
    )
    return lookup_join(hashed, clusters, ["fingerprint"], "left").select(
        col("id").alias(id_column),
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
        coalesce(col("id") == col("component_id"), lit(False)).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate to one row per `simhash_classes` cluster, keeping the lowest document id."""
    clusters = simhash_classes(
        docs,
        shingle_words=shingle_words,
        max_distance=max_distance,
        id_column=id_column,
        text=text,
    )
    canonical_ids = clusters.where("kept").select(col(id_column).alias("id"))
    packed = pack_columns(
        docs, None, id=col(id_column).cast("long"), text_hash=xxhash64(text)
    )
    # The join reuses the deduplication shuffle, so the texts are shuffled only once.
    return unpack_columns(
        get_latest_per_key(packed, ["id"], ["text_hash"]).join(
            canonical_ids, "id", "left_semi"
        )
    )
