"""Tests that the Feistel shuffle is a bijection and produces balanced, reproducible shards."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from mainstreet.llm.sharding import Permutation, assign_shards, write_shards
from tests.llm.support import (
    documents,
    edge_case_rows,
    collect_records,
    make_document_rows,
    spark_hash,
)
from tests.support import row_multiset, get_executed_plan, session_settings


def round_robin_assignments(num_rows, num_shards):
    return row_multiset(
        (position % num_shards, position // num_shards) for position in range(num_rows)
    )


@pytest.mark.parametrize("size", [1, 2, 3, 17, 100, 1_057])
def test_permutation_is_a_bijection(spark, size):
    positions = spark.range(size).select(
        Permutation(size, seed=size).forward(col("id"))
    )
    assert sorted(position for (position,) in positions.collect()) == list(range(size))


@pytest.mark.parametrize("size", [1_057, 10**13 + 7])
def test_permutation_is_invertible(spark, size):
    permutation = Permutation(size, seed=5)
    permuted_df = spark.range(size - 1_057, size).withColumn(
        "position", permutation.forward(col("id"))
    )
    assert permuted_df.filter(
        permutation.backward(col("position")) != col("id")
    ).isEmpty()
    assert abs(permuted_df.corr("id", "position")) < 0.1


def test_shards_depend_on_seed_but_not_on_partitioning(spark):
    docs = documents(spark, make_document_rows(["same"] * 1_003))
    sharded_df = assign_shards(docs, 8)
    assert row_multiset(sharded_df.select("shard", "slot")) == round_robin_assignments(
        1_003, 8
    )
    assert sharded_df.filter("row_number != doc_id").isEmpty()
    assert "Python" not in get_executed_plan(sharded_df)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert row_multiset(assign_shards(docs.repartition(5), 8)) == row_multiset(
            sharded_df
        )
    assert (
        len(row_multiset(assign_shards(docs, 8, seed=1)) & row_multiset(sharded_df))
        < 10
    )


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, make_document_rows(["a"] * 50)), 2),
        f"{tmp_path}/out",
    )
    files = sorted(Path(f"{tmp_path}/out/shard=1").glob("*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert slots == list(range(25))


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    rows = collect_records(assign_shards(odd_docs, 4), "row_number", "shard", "slot")
    assert row_multiset(
        (row["shard"], row["slot"]) for row in rows
    ) == round_robin_assignments(len(edge_case_rows()), 4)
    assert assign_shards(no_docs, 4).isEmpty()


def test_shard_assignments_match_reference_feistel_network(spark):
    height, width, num_rows = 8, 7, 50

    def permute(index):
        for round_index in range(8):
            left, right = divmod(index, width)
            round_hash = spark_hash(np.int32(3), np.int32(round_index), np.int64(right))
            index = right * height + (left + round_hash) % height
        return index if index < num_rows else permute(index)

    docs = documents(
        spark, [(7 * n, "same", "en", "web", 4) for n in reversed(range(num_rows))]
    )
    sharded_df = assign_shards(docs, 4, seed=3).select("doc_id", "slot", "shard")
    assert row_multiset(sharded_df) == row_multiset(
        (7 * n, *divmod(permute(n), 4)) for n in range(num_rows)
    )
