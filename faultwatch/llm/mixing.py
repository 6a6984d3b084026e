"""Mix sources using temperature-scaled sampling weights under a token budget.

A source with a fraction p of the tokens gets a weight proportional to p ** exponent: 1 preserves
the original distribution, and 0 gives uniform weights. Each source is hashed into blocks. Every
epoch is a seeded permutation of those blocks, and the source is read in that order until its budget
is exhausted. Only block totals are ordered across a source, and any shuffle of documents is keyed
by block, so a source that dominates the corpus does not cause task skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    rint,
    sequence,
    struct,
    xxhash64,
)

from faultwatch.llm.frames import (
    CARRIED,
    WORD,
    broadcast_if_small,
    pack_columns,
    unpack_columns,
)
from faultwatch.primitives.columns import computed_once
from faultwatch.primitives.joins import get_latest_per_key, lookup_join
from faultwatch.primitives.ordered import (
    prepare_ordered,
    running_sum,
    split_skewed_keys,
)
from faultwatch.session import materialize

BLOCK_ROWS = 256

_BISECTION_ITERATIONS = 50


@dataclass(frozen=True)
class MixTarget:
    """Targets for the source mix. The epoch limit takes precedence over the entropy target."""

    token_budget: int | None = None
    """Total tokens in the mix. Defaults to the corpus token count."""
    entropy_bits: float | None = None
    """Target entropy of the source weights. Derived from ``flattening`` by default."""
    flattening: float = 0.8
    """Interpolation factor between the corpus entropy (0) and that of uniform weights (1)."""
    max_epochs: float = 4.0
    """Maximum number of passes over any source."""


@dataclass(frozen=True)
class SourceSizes:
    """Histogram of source sizes: distinct token totals and the number of sources with each.

    A corpus of T tokens has fewer than sqrt(2 T) distinct totals, regardless of the source count.
    """

    tokens: np.ndarray
    sources: np.ndarray

    def normaliser(self, exponent: float) -> float:
        """Return the sum of ``tokens ** exponent`` over all sources."""
        return float(self.sources @ self.tokens**exponent)

    def entropy(self, exponent: float) -> float:
        """Return the entropy of the weights in bits, which decreases as the exponent increases."""
        weights = self.tokens**exponent / self.normaliser(exponent)
        return float(self.sources @ (-weights * np.log2(weights)))

    def most_epochs(self, exponent: float, budget: float) -> float:
        """Return the smallest source's epoch count, which decreases as the exponent increases."""
        return budget * self.tokens.min() ** (exponent - 1) / self.normaliser(exponent)

    def budget(self, target: MixTarget) -> float:
        """Return the token budget, defaulting to the corpus token count."""
        return (
            self.normaliser(1) if target.token_budget is None else target.token_budget
        )

    def exponent(self, target: MixTarget) -> float:
        """Find the exponent in [0, 1] that meets the entropy target, subject to the epoch limit."""
        if not len(self.tokens):
            return 1.0
        budget, target_entropy = self.budget(target), target.entropy_bits
        if self.most_epochs(1, budget) > target.max_epochs:
            raise ValueError(
                f"the token budget needs more than {target.max_epochs} epochs"
            )
        if target_entropy is None:
            baseline = self.entropy(1)
            target_entropy = baseline + target.flattening * (
                math.log2(self.sources.sum()) - baseline
            )
        return max(
            _bisect(lambda exponent: self.entropy(exponent) <= target_entropy),
            _bisect(
                lambda exponent: self.most_epochs(exponent, budget) <= target.max_epochs
            ),
        )


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    *,
    tokens: Column | None = None,
    source: str = "source",
    id_column: str = "doc_id",
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per sampled document and ``epoch``, with ``n_tokens`` and source ``weight``.

    ``tokens`` is the document size and defaults to the word count of ``text``. Each source meets
    its budget to within half a document. ``position`` is the sample's relative offset in that
    budget, from 0 to 1; sorting by it interleaves the sources in proportion to their weights. The
    result depends on the ``seed`` and the ids, not on the input partitioning.

    A null source is treated as a separate source. Documents without tokens, such as null and empty
    texts, are dropped. Duplicate rows count as separate documents. Rows whose id (including null)
    is a skewed key are salted with their position in the table.
    """
    tokens = _word_count("text") if tokens is None else tokens
    df = pack_columns(
        docs, keep, id=col(id_column), source=col(source), n_tokens=tokens
    )
    df = _with_random_draws(df, seed)
    assigned_df = _with_token_counts(
        _assign_blocks(df, _block_counts(df, block_rows)), col("n_tokens")
    )
    sampled_df = _filter_within_budget(
        _with_token_midpoints(assigned_df).join(
            _build_block_schedule(assigned_df, target, seed), "block"
        )
    )
    return unpack_columns(sampled_df, "n_tokens", "weight", "epoch", "position")


def resample(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    *,
    text: str = "text",
    source: str = "source",
    id_column: str = "doc_id",
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Return each document unchanged, repeated as many times as `mix_sources` samples it.

    The block that exhausts a source's budget determines the repeat count of its other blocks. Only
    that cutoff block is shuffled; all other documents are repeated or dropped map-side.
    """
    df = pack_columns(docs, None, id=col(id_column), source=col(source), text=col(text))
    df = _with_random_draws(df, seed)
    tokens = _word_count("text")
    sources_df = _block_counts(df, block_rows)
    schedule_df = _build_block_schedule(
        _with_token_counts(_assign_blocks(df, sources_df), tokens), target, seed
    )
    last_blocks_df = get_latest_per_key(
        schedule_df.select("*", "block.*"), ["source"], ["start"]
    )
    cutoffs_df = materialize(
        lookup_join(sources_df, last_blocks_df.drop("block"), ["source"])
    )

    assigned_df = _assign_blocks(df, cutoffs_df)
    sort_key = struct(
        _block_sort_key(seed).alias("turn"), col("block.number").alias("number")
    )
    repeat_count = col("epoch") + (sort_key < struct("turn", "number")).cast("int")
    full_blocks_df = assigned_df.where(col("text").rlike(WORD)).select(
        CARRIED, explode(array_repeat(lit(0), repeat_count))
    )
    cutoff_docs_df = _with_token_counts(
        assigned_df.where(col("block.number") == col("number")), tokens
    )
    remainder_df = _filter_within_budget(_with_token_midpoints(cutoff_docs_df))
    return unpack_columns(
        full_blocks_df.select(CARRIED).union(remainder_df.select(CARRIED))
    )


def _word_count(text_col: str) -> Column:
    return regexp_count(text_col, lit(WORD))


def _with_random_draws(df: DataFrame, seed: int) -> DataFrame:
    """Add ``draw``, a seeded hash that determines a row's block and its order within the block."""
    unskewed_df, skewed_df = split_skewed_keys(df, ["id"])
    hashed_df = unskewed_df.withColumn("draw", xxhash64(lit(seed), "id"))
    if skewed_df is None:
        return hashed_df
    # Materialize the salted hashes so they stay the same across passes and task retries.
    salted_hash = xxhash64(lit(seed), "id", monotonically_increasing_id())
    return hashed_df.union(materialize(skewed_df.withColumn("draw", salted_hash)))


def _block_counts(df: DataFrame, block_rows: int) -> DataFrame:
    num_blocks = ceil(count("*") / block_rows).alias("blocks")
    return materialize(df.groupBy("source").agg(num_blocks))


def _assign_blocks(df: DataFrame, sources_df: DataFrame) -> DataFrame:
    block = struct("source", pmod("draw", "blocks").alias("number"))
    return lookup_join(df, broadcast_if_small(sources_df), ["source"]).withColumn(
        "block", block
    )


def _with_token_counts(df: DataFrame, tokens: Column) -> DataFrame:
    return computed_once(df, n_tokens=tokens.cast("long")).where(col("n_tokens") > 0)


def _with_token_midpoints(assigned_df: DataFrame) -> DataFrame:
    """Add ``middle``, the token offset of each document's midpoint within its block."""
    # Rows with the same id have the same draw. Hash the size too, so short rows don't sort first.
    block_window = Window.partitionBy("block").orderBy(
        xxhash64("draw", "n_tokens"), "id", "n_tokens"
    )
    cumulative_tokens = F.sum("n_tokens").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return assigned_df.withColumn("middle", cumulative_tokens - col("n_tokens") / 2)


def _filter_within_budget(df: DataFrame) -> DataFrame:
    offset = col("start") + col("middle")
    return df.where(offset < col("budget")).withColumn(
        "position", offset / col("budget")
    )


def _compute_budgets(blocks_df: DataFrame, target: MixTarget) -> DataFrame:
    """Compute ``source_tokens``, ``weight`` and the token ``budget`` for each source."""
    totals_df = blocks_df.groupBy("block.source").agg(
        F.sum("block_tokens").alias("source_tokens")
    )
    histogram = (
        totals_df.groupBy("source_tokens").count().toArrow().sort_by("source_tokens")
    )
    sizes = SourceSizes(
        *(column.to_numpy().astype(float) for column in histogram.columns)
    )
    exponent = sizes.exponent(target)
    weight = F.pow("source_tokens", exponent) / sizes.normaliser(exponent)
    return totals_df.withColumns(
        {"weight": weight, "budget": rint(weight * sizes.budget(target))}
    )


def _block_sort_key(seed: int) -> Column:
    """Return the seeded hash that orders a ``block`` within an ``epoch``."""
    return xxhash64(lit(seed), "epoch", "block")


def _build_block_schedule(
    assigned_df: DataFrame, target: MixTarget, seed: int
) -> DataFrame:
    """Return one row per sampled block and ``epoch``, with its ``start`` offset in the budget."""
    blocks_df = materialize(
        assigned_df.groupBy("block").agg(F.sum("n_tokens").alias("block_tokens"))
    )
    last_epoch = floor(col("budget") / col("source_tokens")).cast("int")
    block_epochs_df = materialize(
        lookup_join(
            blocks_df.select("*", "block.*"),
            _compute_budgets(blocks_df, target),
            ["source"],
        )
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn("turn", _block_sort_key(seed))
    )
    ordered_blocks = prepare_ordered(
        block_epochs_df, ["source"], ["epoch", "turn", "number"]
    )
    return (
        ordered_blocks.scan(end=running_sum("block_tokens"))
        .rows()
        .withColumn("start", col("end") - col("block_tokens"))
        .where(col("start") < col("budget"))
        .select("block", "weight", "budget", "epoch", "turn", "start")
    )


def _bisect(predicate: Callable[[float], bool]) -> float:
    """Return the smallest exponent in [0, 1] satisfying a monotonic predicate, or 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_ITERATIONS):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high
