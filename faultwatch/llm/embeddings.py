"""Near-duplicate vector detection by counting collisions in one-dimensional random projections.

Similar unit vectors stay close under a random projection, so they fall within each other's window
in nearly all projections, while distant vectors do so in few (Huang et al., "Query-Aware
Locality-Sensitive Hashing", 2015). Cosine similarity is computed only for pairs with enough
collisions.

A window covers a fixed fraction of the vectors, so collision counting alone is quadratic in the
group size. Large groups are therefore first hashed into cells (LSH buckets) by the signs of further
projections, using as many independent splits (hash tables) as the target recall requires. Cells are
divided into blocks, and a task processes one tile (a pair of blocks) at a time. It emits only edge
counts and a spanning forest, never the pairs themselves.

Projections cannot separate a dense cluster of near-duplicates. However, vectors within half the
threshold angle of the same pivot all match each other, so pairs within such a *core* are counted
without being compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from faultwatch.llm.batches import iter_chunks, broadcast_object
from faultwatch.llm.components import connected_components, union_sets
from faultwatch.llm.frames import broadcast_if_small
from faultwatch.primitives.columns import computed_once
from faultwatch.primitives.joins import lookup_join
from faultwatch.session import materialize, get_parallelism

# Window half-width, in standard deviations of the projected distance of a pair at the threshold.
_WINDOW_DEVIATIONS = 2.0
# Shuffling a vector costs about as much as counting collisions for this many pairs.
_SHUFFLE_COST = 1000
_QUERIES_PER_STEP = 128
# Minimum number of sampled vectors that a pivot must cover.
_MIN_CORE_SAMPLE = 3
_NO_CORE = -1


@dataclass(frozen=True)
class CollisionSearch:
    """Finds pairs at ``min_cosine`` with probability ``recall``, higher for more similar pairs."""

    min_cosine: float = 0.93
    recall: float = 0.999
    projections: int = 32
    block_rows: int = 2048
    cell_bits: int | None = None
    """Number of sign bits per cell id. Defaults to the lowest-cost value for each group's size."""
    pivot_sample: int = 1024
    """Number of vectors sampled to find the large cores. This only affects performance."""
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.min_cosine < 1 and 0 < self.recall < 1):
            raise ValueError("min_cosine and recall must lie between 0 and 1")

    @property
    def window(self) -> float:
        """Half-width of the collision window around a vector's projection."""
        return _WINDOW_DEVIATIONS * math.sqrt(2 - 2 * self.min_cosine)

    @property
    def min_collisions(self) -> int:
        """Highest collision threshold with a false-negative rate within ``(1 - recall) / 2``."""
        n = self.projections
        p = math.erf(_WINDOW_DEVIATIONS / math.sqrt(2))
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(
            miss_rate <= (1 - self.recall) / 2 for miss_rate in accumulate(binomial_pmf)
        )

    def in_core(self, unit_vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Return a vector-by-pivot mask of pairs safely within half the threshold angle."""
        return unit_vectors @ pivots.T >= math.cos(0.499 * math.acos(self.min_cosine))

    def splitting(self, group_rows: int) -> tuple[int, int]:
        """Return the number of sign bits per cell and the number of splits.

        The split count keeps the false-negative rate from bucketing within ``(1 - recall) / 2``.
        """
        p_same_sign = 1 - math.acos(self.min_cosine) / math.pi

        def count_splits(bits: int) -> int:
            return (
                math.ceil(math.log((1 - self.recall) / 2, 1 - p_same_sign**bits))
                if bits
                else 1
            )

        bits = self.cell_bits
        if bits is None:
            bits = min(
                range(40),
                key=lambda n: count_splits(n) * (_SHUFFLE_COST + group_rows / 2**n),
            )
        return bits, count_splits(bits)

    def cells(self, unit_vectors: np.ndarray, group_rows: int) -> np.ndarray:
        """Return a vector-by-split matrix of cell ids."""
        bits, splits = self.splitting(group_rows)
        signs = unit_vectors @ self._lines(1, unit_vectors.shape[1], bits * splits) > 0
        return signs.reshape(len(unit_vectors), splits, bits) @ (1 << np.arange(bits))

    def candidates(
        self, queries: np.ndarray, data: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query batch's start offset and a query-by-data mask of candidate pairs."""
        directions = self._lines(0, data.shape[1], self.projections)
        centres = (queries @ directions).T
        projected = (data @ directions).T
        order = np.argsort(projected, axis=1)
        per_axis = list(zip(np.take_along_axis(projected, order, axis=1), centres))
        rank_type = np.min_scalar_type(len(data))
        ranks = np.argsort(order, axis=1).astype(rank_type)
        starts = np.array(
            [v.searchsorted(c - self.window) for v, c in per_axis], rank_type
        )
        ends = np.array(
            [v.searchsorted(c + self.window, "right") for v, c in per_axis], rank_type
        )
        widths = ends - starts
        min_collisions = self.min_collisions
        for offset in range(0, len(queries), _QUERIES_PER_STEP):
            batch = slice(offset, offset + _QUERIES_PER_STEP)
            counts = np.zeros(
                (len(queries[batch]), len(data)), np.min_scalar_type(self.projections)
            )
            for rank, start, width in zip(
                ranks, starts[:, batch, None], widths[:, batch, None]
            ):
                # Ranks below the window wrap around (unsigned), so one test checks both bounds.
                counts += (rank - start < width).view(np.uint8)
            yield offset, counts >= min_collisions

    def _lines(self, stream_id: int, dimensions: int, count: int) -> np.ndarray:
        return np.random.default_rng([self.seed, stream_id]).standard_normal(
            (dimensions, count)
        )


def cluster_embeddings(
    vectors: DataFrame,
    search: CollisionSearch = CollisionSearch(),
    *,
    id_column: str = "vec_id",
    vector: str = "embedding",
    group: str | None = "label",
) -> DataFrame:
    """Return each row's integer id, ``n_links``, ``component_id`` and ``kept`` flag.

    Two vectors are linked if they have the same ``group`` (ignored if None) and dimension, and
    their double-precision cosine similarity is at least ``search.min_cosine``. The component id is
    the smallest id in the connected component, and the row with that id is marked as kept.
    Identical vectors are deduplicated before the search and are always linked.

    A row with a null id or group, or a vector that is null, empty, zero or not all finite numbers,
    has no links and is kept. Repeated rows count as duplicates of each other.
    """
    df = vectors.select(
        col(id_column).cast("long").alias("id"),
        (lit(0) if group is None else col(group)).alias("label"),
        col(vector).alias("vector"),
    )
    content_hash = struct(
        xxhash64("label", "vector"), xxhash64(lit(1), "vector", "label")
    )
    df = computed_once(df, content=when(_is_valid_embedding(), content_hash))
    points = materialize(
        df.where(col("content").isNotNull())
        .groupBy("content", struct("label", size("vector")).alias("group"), "vector")
        .agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    )
    bucketed_df = _assign_cells_and_cores(points, search)
    tile_edges = materialize(_search_tiles(bucketed_df, search))
    edges = tile_edges.union(materialize(_edges_within_cores(bucketed_df)))
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(
        edges.select("node", array("root").alias("neighbours"))
    )
    cluster_lookup = (
        points.join(degrees, "node", "left")
        .join(components, "node", "left")
        .select(
            "content",
            (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
            coalesce("component", "node").alias("component"),
        )
    )
    component = coalesce("component", "id")
    return lookup_join(df, cluster_lookup, ["content"], "left").select(
        col("id").alias(id_column),
        zeroifnull("n_links").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("id")).alias("kept"),
    )


def _is_valid_embedding() -> Column:
    is_finite = forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    has_keys = col("id").isNotNull() & col("label").isNotNull()
    return has_keys & is_finite & exists("vector", lambda x: x != 0)


def _find_pivots(points: DataFrame, search: CollisionSearch) -> dict[int, np.ndarray]:
    """Return the centres of clusters large enough to appear in a sample, keyed by vector length."""
    sample = (
        points.orderBy(xxhash64("node")).limit(search.pivot_sample).select("vector")
    )
    vectors = sample.toArrow()["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    pivots = {}
    for length in np.unique(lengths).tolist():
        unit_vectors = _normalize_rows(vectors.filter(lengths == length))
        unassigned = search.in_core(unit_vectors, unit_vectors)
        pivot_indexes = []
        while (core_sizes := unassigned.sum(axis=0)).max() >= _MIN_CORE_SAMPLE:
            pivot_indexes.append(core_sizes.argmax())
            unassigned[np.flatnonzero(unassigned[:, pivot_indexes[-1]])] = False
        if pivot_indexes:
            pivots[length] = unit_vectors[pivot_indexes]
    return pivots


def _assign_cells_and_cores(points: DataFrame, search: CollisionSearch) -> DataFrame:
    pivots = broadcast_object(points.sparkSession, _find_pivots(points, search))
    group_sizes = materialize(
        points.groupBy("group").agg(F.count("*").alias("group_rows"))
    )
    joined_df = lookup_join(points, broadcast_if_small(group_sizes), ["group"]).select(
        "group", "group_rows", "node", "copies", "vector"
    )

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            shapes = np.c_[chunk["group_rows"], chunk["vector"].value_lengths()]
            for group_rows, length in np.unique(shapes, axis=0).tolist():
                subset = chunk.filter((shapes == (group_rows, length)).all(axis=1))
                unit_vectors = _normalize_rows(subset["vector"])
                cores = np.full(len(subset), _NO_CORE)
                if length in pivots.value:
                    in_core = search.in_core(unit_vectors, pivots.value[length])
                    cores = np.where(in_core.any(axis=1), in_core.argmax(axis=1), cores)
                cells = pa.array(
                    list(search.cells(unit_vectors, group_rows)), pa.list_(pa.int64())
                )
                yield subset.append_column("cells", cells).append_column(
                    "core", pa.array(cores)
                )

    schema = StructType(
        [*joined_df.schema, *StructType.fromDDL("cells array<long>, core long")]
    )
    return materialize(joined_df.mapInArrow(assign, schema))


def _edges_within_cores(bucketed_df: DataFrame) -> DataFrame:
    core_keys = ["group", "core"]
    members = bucketed_df.where(col("core") != _NO_CORE)
    totals = members.groupBy(*core_keys).agg(
        F.sum("copies").alias("size"), F.min("node").alias("root")
    )
    degree = (col("size") - col("copies")).alias("links")
    return lookup_join(members, totals, core_keys).select("node", degree, "root")


def _search_tiles(bucketed_df: DataFrame, search: CollisionSearch) -> DataFrame:
    """Search every pair of blocks in each cell. Skewed cells produce more tiles, not larger ones.

    A skewed cell's largest core gets separate blocks, which are numbered after the others and are
    never compared with each other.
    """
    cell_keys = ["group", "split", "cell"]
    members = bucketed_df.select("*", posexplode("cells").alias("split", "cell"))
    skewed_cells = broadcast_if_small(
        _find_skewed_cells(members, cell_keys, search.block_rows)
    )
    rest_blocks = coalesce("rest_blocks", lit(1))
    core_blocks = zeroifnull("core_blocks")
    in_main_core = col("core") == col("main_core")
    node_hash = xxhash64("node")
    block = when(in_main_core, rest_blocks + pmod(node_hash, core_blocks))
    n_partners = when(in_main_core, rest_blocks).otherwise(rest_blocks + core_blocks)
    tiles = (
        lookup_join(members, skewed_cells, cell_keys, "left")
        .withColumn("block", block.otherwise(pmod(node_hash, rest_blocks)))
        .withColumn(
            "partner", explode(when(n_partners > 0, sequence(lit(0), n_partners - 1)))
        )
        .select(
            *cell_keys,
            least("block", "partner").alias("low"),
            greatest("block", "partner").alias("high"),
            (col("block") <= col("partner")).alias("is_query"),
            (col("block") >= col("partner")).alias("is_datum"),
            F.slice("cells", 1, col("split")).alias("earlier_cells"),
            "node",
            "copies",
            "core",
            "vector",
        )
    )
    tile_keys = [*cell_keys, "low", "high"]
    # Tiles are compute-heavy for their size in bytes, so Spark must not coalesce these partitions.
    return (
        tiles.repartition(get_parallelism(bucketed_df.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(
            lambda tile: _search_tile(tile, search), "node long, links long, root long"
        )
    )


def _find_skewed_cells(
    members: DataFrame, cell: list[str], block_rows: int
) -> DataFrame:
    """Return block counts for cells that exceed ``block_rows`` or consist of a single core."""
    main_core = F.max(when(col("core") != _NO_CORE, struct("count", "core"))).alias(
        "main"
    )
    core_counts = members.groupBy(*cell, "core").count()
    cell_sizes = core_counts.groupBy(*cell).agg(F.sum("count").alias("rows"), main_core)
    core_rows = zeroifnull("main.count")
    return materialize(
        cell_sizes.where(
            (col("rows") > block_rows) | (col("rows") == core_rows)
        ).select(
            *cell,
            col("main.core").alias("main_core"),
            ceil(core_rows / block_rows).alias("core_blocks"),
            ceil((col("rows") - core_rows) / block_rows).alias("rest_blocks"),
        )
    )


def _search_tile(tile: pa.Table, search: CollisionSearch) -> pa.Table:
    """Return each linked node's degree (``links``) and smallest reachable node within the tile."""
    tile = tile.sort_by("node")
    nodes, copies, cores = (
        tile[name].to_numpy() for name in ("node", "copies", "core")
    )
    query_idx, data_idx = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_query", "is_datum")
    )
    unit_vectors = _normalize_rows(tile["vector"].combine_chunks())
    earlier_cells = _to_matrix(tile["earlier_cells"].combine_chunks())

    degrees = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for offset, is_candidate in search.candidates(
        unit_vectors[query_idx], unit_vectors[data_idx]
    ):
        batch_idx = query_idx[offset : offset + len(is_candidate)]
        if len(data_idx) == len(nodes):
            is_candidate &= batch_idx[:, None] < data_idx
        in_core = cores[batch_idx] != _NO_CORE
        is_candidate[in_core] &= cores[batch_idx[in_core], None] != cores[data_idx]
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        cosines = unit_vectors[batch_idx[rows]] @ unit_vectors[data_idx[columns]].T
        row, column = np.nonzero(
            is_candidate[np.ix_(rows, columns)] & (cosines >= search.min_cosine)
        )
        left = batch_idx[rows[row]]
        right = data_idx[columns[column]]
        # Avoid double counting: keep a pair only in the first split where it shares a cell.
        for cells in earlier_cells.T:
            is_new = cells[left] != cells[right]
            left, right = left[is_new], right[is_new]
        np.add.at(degrees, left, copies[right])
        np.add.at(degrees, right, copies[left])
        union_sets(roots, left, right)
    return pa.table({"node": nodes, "links": degrees, "root": nodes[roots]}).filter(
        degrees > 0
    )


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    values = lists.flatten().to_numpy()
    return values.reshape(len(lists), len(values) // len(lists))


def _normalize_rows(vectors: pa.ListArray) -> np.ndarray:
    matrix = _to_matrix(vectors).astype(np.float64)
    # Scale by the largest component first to avoid overflow or underflow when squaring.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
