import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from faultwatch.llm.mixing import MixTarget, SourceSizes, mix_sources, resample
from faultwatch.session import materialize
from tests.llm.corpora import create_docs_from_rows
from tests.llm.shuffles import count_shuffled_rows
from tests.support import collect_sorted_rows

SIZES = SourceSizes(np.array([100.0, 1000.0, 50_000.0]), np.array([3.0, 2.0, 1.0]))
MAX_DOC_LENGTH = 20


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    sources = ["huge"] * 1500 + ["fair"] * 300 + [None] * 100
    texts = [(source, "w " * rng.randint(1, MAX_DOC_LENGTH)) for source in sources]
    texts += [("fair", None), ("blank", ""), ("blank", " ")]
    return [
        dict(doc_id=i, source=source, text=text)
        for i, (source, text) in enumerate(texts)
    ]


def test_exponent_meets_target_entropy():
    exponent = SIZES.exponent(MixTarget(entropy_bits=1.5, max_epochs=1000))
    weights = np.array([100, 100, 100, 1000, 1000, 50_000]) ** exponent
    weights /= weights.sum()
    assert -(weights * np.log2(weights)).sum() == pytest.approx(1.5)


def test_max_epochs_takes_precedence_over_target_entropy():
    exponent = SIZES.exponent(MixTarget(entropy_bits=2.5, max_epochs=3))
    assert SIZES.most_epochs(exponent, 52_300) == pytest.approx(3)
    assert SIZES.entropy(exponent) < 2.5


def test_keeps_weights_when_entropy_is_met_and_rejects_infeasible_budget():
    assert SIZES.exponent(MixTarget(entropy_bits=0.1)) == 1
    with pytest.raises(ValueError, match="epochs"):
        SIZES.exponent(MixTarget(token_budget=10**6))


@pytest.mark.parametrize("budget", [5000, 20_000])
def test_sources_meet_token_budgets_with_at_most_one_partial_epoch(spark, rows, budget):
    target = MixTarget(token_budget=budget, entropy_bits=1.4)
    samples = mix_sources(
        create_docs_from_rows(spark, rows), target, block_rows=16
    ).collect()
    weights = {sample.source: sample.weight for sample in samples}
    assert set(weights) == {"huge", "fair", None}
    assert -sum(
        weight * np.log2(weight) for weight in weights.values()
    ) == pytest.approx(1.4)

    for source, weight in weights.items():
        source_samples = [sample for sample in samples if sample.source == source]
        for fraction in (0.25, 1):
            num_tokens = sum(
                sample.n_tokens
                for sample in source_samples
                if sample.position < fraction
            )
            assert (
                abs(num_tokens - fraction * weight * budget) <= MAX_DOC_LENGTH / 2 + 1
            )
        counts_by_id = Counter(sample.doc_id for sample in source_samples)
        repeat_counts = {
            counts_by_id[row["doc_id"]]
            for row in rows
            if row["source"] == source and row["text"]
        }
        assert max(repeat_counts) - min(repeat_counts) <= 1
        assert len({(sample.doc_id, sample.epoch) for sample in source_samples}) == len(
            source_samples
        )


def test_mix_depends_on_seed_but_not_partitioning(spark, rows, configure):
    docs = create_docs_from_rows(spark, rows)
    baseline = collect_sorted_rows(
        mix_sources(docs, block_rows=16), "doc_id", "epoch", "position"
    )
    assert baseline != collect_sorted_rows(
        mix_sources(docs, block_rows=16, seed=1), "doc_id", "epoch", "position"
    )
    configure({"spark.faultwatch.heavyKeyRows": "20"})
    repartitioned_df = mix_sources(docs.repartition(5), block_rows=16)
    assert baseline == collect_sorted_rows(
        repartitioned_df, "doc_id", "epoch", "position"
    )


def test_single_source_is_sampled_once_including_duplicates(spark, rows):
    docs = create_docs_from_rows(
        spark, [*rows[:50], rows[0], {**rows[1], "doc_id": None}]
    )
    assert collect_sorted_rows(
        mix_sources(docs), "doc_id", "text"
    ) == collect_sorted_rows(docs, "doc_id", "text")


@pytest.mark.parametrize("budget", [1, 5000, 20_000])
def test_resample_returns_same_documents_as_mix_sources(spark, rows, budget):
    docs = create_docs_from_rows(
        spark, [*rows, *rows[:30], {**rows[1], "doc_id": None}]
    )
    target = MixTarget(token_budget=budget, entropy_bits=1.4)
    expected = collect_sorted_rows(
        mix_sources(docs, target, block_rows=16), *docs.columns
    )
    assert collect_sorted_rows(resample(docs, target, block_rows=16)) == expected


def test_resample_shuffles_only_last_block_of_each_source(spark, rows, configure):
    resampled_df = resample(
        materialize(create_docs_from_rows(spark, rows)), block_rows=16
    )
    configure({"spark.sql.adaptive.enabled": "false"})
    assert 0 < count_shuffled_rows(resampled_df) <= 3 * 2 * 16


@pytest.mark.parametrize("crowded_id", [7, None])
def test_skewed_id_is_split_across_partitions_and_meets_budget(
    spark, configure, crowded_id
):
    configure(
        {"spark.faultwatch.heavyKeyRows": "100", "spark.sql.adaptive.enabled": "false"}
    )
    ids = [*[crowded_id] * 2000, *range(100, 600)]
    docs = create_docs_from_rows(
        spark, [dict(doc_id=doc_id, source="web", text="two words") for doc_id in ids]
    )
    target = MixTarget(token_budget=4000)
    mixed_df = mix_sources(docs, target, block_rows=16)
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in mixed_df.select(spark_partition_id()).collect()
    )
    assert (
        sum(partition_sizes.values())
        == 2000
        == resample(docs, target, block_rows=16).count()
    )
    assert max(partition_sizes.values()) < 600


def test_null_id_rows_are_sampled_without_length_bias(spark):
    docs = create_docs_from_rows(
        spark, [dict(source="web", text="w " * size) for size in range(1, 201)]
    )
    token_counts = [
        sample.n_tokens
        for sample in mix_sources(docs, MixTarget(token_budget=5000)).collect()
    ]
    assert 75 < np.mean(token_counts) < 125
