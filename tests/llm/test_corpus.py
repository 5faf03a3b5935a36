"""Test that results are joined back to every row, even when duplicates heavily skew the table."""

from collections import Counter
from contextlib import ExitStack

import pytest
from pyspark.sql.functions import length, lit, spark_partition_id

from mainstreet.llm.corpus import attach_results, freeing_shuffles, row_key, stored
from mainstreet.llm.jaccard_join import jaccard_join
from mainstreet.llm.queries import plan_standard_mix
from mainstreet.llm.sharding import assign_shards
from tests.llm.support import (
    documents,
    prose,
    collect_records,
    make_document_rows,
    with_clashing_columns,
)
from tests.support import row_multiset, metric_totals, session_settings

REPEATS = 600
ROWS = [
    *make_document_rows([prose(n, 12) for n in range(200)]),
    *make_document_rows([prose("repeated", 12)], first_id=-1) * REPEATS,
    *(
        (None, *row[1:])
        for row in make_document_rows([prose(-n, 12) for n in range(1, 201)])
    ),
]


@pytest.fixture
def crowded_docs(spark):
    return with_clashing_columns(documents(spark, ROWS))


@pytest.mark.parametrize("twin", [None, "twin"])
def test_duplicate_rows_are_spread_across_partitions(
    spark, crowded_docs, hot_key_paths, twin
):
    results_df = crowded_docs.select(
        row_key().alias("key"), length("text").alias("size")
    ).distinct()
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = attach_results(crowded_docs, row_key(), results_df, twin)
        rows = collect_records(
            joined_df.withColumn("task", spark_partition_id()), "size"
        )
    assert row_multiset((row["doc_id"], row["size"]) for row in rows) == row_multiset(
        (r[0], r[4]) for r in ROWS
    )
    assert max(Counter(row["task"] for row in rows).values()) < REPEATS / 3
    if twin:
        assert sorted(row[twin] for row in rows if row["doc_id"] == -1) == list(
            range(REPEATS)
        )
        assert {row[twin] for row in rows if row["doc_id"] != -1} == {0}


def test_duplicates_get_unique_shard_slots(crowded_docs):
    slots_df = assign_shards(crowded_docs, 8).select("shard", "slot")
    assert row_multiset(slots_df) == row_multiset(
        (position % 8, position // 8) for position in range(len(ROWS))
    )


def test_exactly_one_duplicate_is_marked_first(crowded_docs):
    joined_df = (
        jaccard_join(crowded_docs).filter("doc_id = -1").select("n_links", "is_first")
    )
    assert row_multiset(joined_df) == row_multiset(
        (REPEATS - 1, n == 0) for n in range(REPEATS)
    )


def test_duplicates_are_sampled_individually(crowded_docs):
    plan_df = plan_standard_mix(crowded_docs)
    sampled_size, target_size = plan_df.selectExpr(
        "sum(size * copies)", "max(target)"
    ).first()
    assert abs(sampled_size - target_size) <= 12


def test_attach_results_broadcasts_small_results_and_shuffles_once_to_number_rows(
    spark, sample_dir
):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    results_df = stored(
        docs.select(row_key().alias("key"), lit(1).alias("found")).limit(3), "few"
    )
    assert metric_totals(attach_results(docs, row_key(), results_df))["shuffled"] == 0
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        numbered_df = attach_results(docs, row_key(), results_df, "twin")
        assert metric_totals(numbered_df)["shuffled"] == docs.count() + 3


def test_overlapping_shuffle_cleanup_contexts_restore_session_config(spark):
    original_conf = spark.conf.getAll
    first = freeing_shuffles(spark)
    second = freeing_shuffles(spark)
    with ExitStack() as stack:
        with first:
            stack.enter_context(second)
    changed_conf = spark.conf.getAll.items() - original_conf.items()
    assert {value for _, value in changed_conf} <= {"false"}
