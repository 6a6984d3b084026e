import itertools
import random
import zlib
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count_distinct

from faultwatch.llm import queries
from faultwatch.llm.sharding import (
    allocate_move_quotas,
    link_exact_duplicates,
    shard_documents,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    build_corpus,
    create_docs_from_rows,
    create_docs_from_texts,
    write_documents,
)
from tests.support import collect_sorted_rows


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)


def test_duplicates_are_colocated_in_balanced_shards(spark, tmp_path, documents):
    texts = [*EDGE_CASE_TEXTS, *(row["text"] for row in documents)]
    rows_by_id = collect_by_id(
        queries.balanced_shards(spark, write_documents(tmp_path, build_corpus(texts)))
    )
    assert_balanced_and_contiguous(rows_by_id.values(), 40)
    shards_by_text = defaultdict(set)
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        assert (rows_by_id[doc_id].size, rows_by_id[doc_id].text_crc32) == (
            len(data) + 16,
            zlib.crc32(data),
        )
        shards_by_text[text].add(rows_by_id[doc_id].shard)
    assert all(len(shards) == 1 for shards in shards_by_text.values())


def test_oversized_group_fills_an_entire_shard(spark, configure):
    docs = create_docs_from_texts(spark, ["same"] * 100 + [str(n) for n in range(200)])
    sharded_rows = shard_documents(docs, link_exact_duplicates(docs), 6).collect()
    assert_balanced_and_contiguous(sharded_rows, 6)
    group_shard = next(row.shard for row in sharded_rows if row.doc_id == 0)
    assert {row.text for row in sharded_rows if row.shard == group_shard} == {"same"}

    configure({"spark.faultwatch.heavyKeyRows": "5"})
    repartitioned_df = shard_documents(
        docs.repartition(3), link_exact_duplicates(docs), 6
    )
    assert sorted(repartitioned_df.collect()) == sorted(sharded_rows)


def test_only_oversized_groups_are_split(spark):
    group_sizes = [500, 120, 110, 100, *[4] * 30, *[1] * 250]
    docs = create_docs_from_texts(
        spark,
        [str(group) for group, size in enumerate(group_sizes) for _ in range(size)],
    )
    sharded_df = shard_documents(docs, link_exact_duplicates(docs), 4)
    shard_counts_df = sharded_df.groupBy("text").agg(
        count_distinct("shard").alias("shards")
    )
    assert collect_sorted_rows(shard_counts_df.where("shards > 1"), "text") == [("0",)]


def test_refinement_reduces_edge_cut_when_all_shards_are_full(spark):
    rng = random.Random(9)
    pairs = itertools.combinations(range(200), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if rng.random() < (0.6 if a // 25 == b // 25 else 0.005)
    ]
    edges_df = spark.createDataFrame(edges, "one int, other int")

    def count_cut_edges(rounds):
        rows_by_id = collect_by_id(
            shard_documents(
                create_docs_from_texts(spark, [""] * 200),
                edges_df,
                4,
                max_rounds=rounds,
            )
        )
        assert_balanced_and_contiguous(rows_by_id.values(), 4)
        return sum(rows_by_id[a].shard != rows_by_id[b].shard for a, b in edges)

    assert count_cut_edges(6) < 0.5 * count_cut_edges(0)


def test_handles_null_ids_duplicate_ids_and_invalid_edges(spark):
    docs = create_docs_from_rows(
        spark, [{"doc_id": doc_id} for doc_id in (1, 1, 2, None, None, 3)]
    )
    edges_df = spark.createDataFrame(
        [(1, 1), (1, None), (2, 99), (2, 3), (3, 2)], "a long, b long"
    )
    sharded_df = shard_documents(docs, edges_df, 2)
    assert collect_sorted_rows(sharded_df, "doc_id") == collect_sorted_rows(
        docs, "doc_id"
    )
    rows_by_id = collect_by_id(sharded_df)
    assert_balanced_and_contiguous(rows_by_id.values(), 2)
    assert rows_by_id[2].shard == rows_by_id[3].shard


@settings(database=None, deadline=None)
@given(
    st.dictionaries(
        st.sampled_from(list(itertools.permutations(range(4), 2))), st.integers(1, 50)
    ),
    st.lists(st.integers(0, 20), min_size=4, max_size=4),
)
def test_move_quotas_respect_shard_capacity(requested_moves, free_capacity):
    quotas = allocate_move_quotas(requested_moves, free_capacity)
    assert all(0 <= quotas[move] <= requested_moves[move] for move in requested_moves)
    for shard, free_slots in enumerate(free_capacity):
        assert (
            sum(
                n * ((dst == shard) - (src == shard))
                for (src, dst), n in quotas.items()
            )
            <= free_slots
        )
