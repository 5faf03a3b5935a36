"""Exact top-k inner-product search by no-random-access aggregation (Fagin, Lotem and Naor, 2003).

Candidates and queries are hash-partitioned into blocks of bounded size. Each task sorts one
candidate block by every dimension and scans the sorted lists in lockstep for one query block. The
values read so far give lower and upper bounds on every score, and a query terminates as soon as no
other candidate can enter its top k. Pruned rows cannot qualify later, so their bounds are not
recomputed.
"""

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc, xxhash64

from mainstreet.llm.batches import from_list_array
from mainstreet.llm.vector_codes import with_quantized_vector
from mainstreet.operators.ranking import top_per_group

# Scan fractions at which bounds are checked. Queries terminate near the start of correlated lists
# and near the end of independent ones, so checks are most frequent at both extremes.
SCAN_CHECK_FRACTIONS = (
    1 / 64,
    1 / 16,
    1 / 4,
    1 / 2,
    3 / 4,
    7 / 8,
    15 / 16,
    31 / 32,
    63 / 64,
    1,
)
MAX_BOUNDS_PER_BATCH = 1 << 19
# Track a query's candidates individually once at most this fraction of a block can enter its top k.
SMALL_CANDIDATE_FRACTION = 1 / 32
# Number of queries sampled at a scan depth before computing all rows' bounds for the other queries.
PROBE_FACTOR = 4


def quantize_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``(vec_id, vector)``, quantizing each ``embedding`` component x to ``floor(scale * x)``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. A component
    that overflows a bigint fails the job with an error naming the id. Other columns are dropped.
    """
    vectors = with_quantized_vector(embeddings.filter("vec_id IS NOT NULL"), scale)
    return vectors.selectExpr("bigint(vec_id) AS vec_id", "vector")


class SortedLists:
    """Matrix rows sorted by each column and scanned from both ends towards the middle.

    Positive weights score highest at the top of a list and negative weights at the bottom, so one
    scan serves all queries.
    """

    def __init__(self, vectors: np.ndarray):
        columns = np.ascontiguousarray(vectors.T)
        self._rows = np.argsort(columns)
        self._values = np.take_along_axis(columns, self._rows, axis=1)
        self._known = np.zeros_like(columns)
        self._unread = np.ones_like(columns)
        self._depth = 0

    def read(self, fraction: float) -> None:
        """Advance the scan until ``fraction`` of each list has been read."""
        size = self._rows.shape[1]
        depth = math.ceil(fraction * size / 2)
        for segment in (
            slice(self._depth, depth),
            slice(size - depth, size - self._depth),
        ):
            np.put_along_axis(
                self._known, self._rows[:, segment], self._values[:, segment], axis=1
            )
            np.put_along_axis(self._unread, self._rows[:, segment], 0, axis=1)
        self._depth = depth

    def bounds(self, queries: np.ndarray, rows: np.ndarray | slice) -> list[np.ndarray]:
        """Return lower and upper score bounds for ``rows``; scan frontiers bound the unread values."""
        frontier_scores = [
            queries * self._values[:, idx] for idx in (self._depth - 1, -self._depth)
        ]
        partial_scores = queries @ self._known[:, rows]
        unread = self._unread[:, rows]
        return [
            partial_scores + bound_fn(*frontier_scores) @ unread
            for bound_fn in (np.minimum, np.maximum)
        ]


def find_top_k_candidates(
    queries: np.ndarray,
    query_ids: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> Iterator[tuple[int, np.ndarray, float]]:
    """Yield each query's index, its top ``k`` row indices, and the fraction of the lists scanned.

    More than ``k`` rows are returned only on ties, in which case the lists were fully scanned.
    """
    lists = SortedLists(vectors)
    max_tracked = k + SMALL_CANDIDATE_FRACTION * len(ids)
    batch_size = MAX_BOUNDS_PER_BATCH // len(ids) + 1

    def get_candidate_mask(
        batch: list[int], rows: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        lower, upper = lists.bounds(queries[batch], rows)
        not_self = query_ids[batch, None] != ids[rows]
        kth = max(lower.shape[1] - k, 0)
        return not_self & (
            upper >= np.partition(np.where(not_self, lower, -np.inf), kth)[:, kth, None]
        )

    def prune_candidates(
        untracked: list[int], tracked: dict[int, np.ndarray]
    ) -> Iterator[tuple[int, np.ndarray]]:
        for query_idx, rows in tracked.items():
            yield query_idx, rows[get_candidate_mask([query_idx], rows)[0]]
        for batch in map(list, batched(untracked, batch_size)):
            yield from zip(batch, map(np.flatnonzero, get_candidate_mask(batch)))

    untracked, tracked = list(range(len(queries))), {}
    for fraction in SCAN_CHECK_FRACTIONS:
        if not untracked and not tracked:
            break
        lists.read(fraction)
        should_check = (
            fraction == 1
            or (
                get_candidate_mask(untracked[:PROBE_FACTOR]).sum(axis=1) <= max_tracked
            ).all()
        )
        queries_to_check, untracked = (
            (untracked, []) if should_check else ([], untracked)
        )
        results, tracked = prune_candidates(queries_to_check, tracked), {}
        for query_idx, rows in results:
            if len(rows) <= k or fraction == 1:
                yield query_idx, rows, fraction
            elif len(rows) <= max_tracked:
                tracked[query_idx] = rows
            else:
                untracked.append(query_idx)


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's vectors to a zero-padded matrix whose dtype keeps inner products exact."""
    vectors_by_table = [from_list_array(table["vector"]) for table in tables]
    num_dims = max(
        1, *(len(vector) for vectors in vectors_by_table for vector in vectors)
    )
    matrices = [
        np.zeros((len(vectors), num_dims), np.int64) for vectors in vectors_by_table
    ]
    for matrix, vectors in zip(matrices, vectors_by_table):
        for row, vector in zip(matrix, vectors):
            row[: len(vector)] = vector
    max_score = num_dims * math.prod(
        max(int(abs(matrix).max()), 1) for matrix in matrices
    )
    return [
        matrix.astype(float if max_score < 2**53 else object) for matrix in matrices
    ]


def _search_block(query_table: pa.Table, candidate_table: pa.Table, k: int) -> pa.Table:
    query_indices, rows, scores = [], [], []
    if len(query_table) and len(candidate_table):
        candidate_table = candidate_table.sort_by("vec_id")
        queries, vectors = _to_padded_matrices(query_table, candidate_table)
        query_ids = query_table["vec_id"].to_numpy()
        ids = candidate_table["vec_id"].to_numpy()
        for query_idx, candidate_rows, _ in find_top_k_candidates(
            queries, query_ids, vectors, ids, k
        ):
            exact_scores = vectors[candidate_rows] @ queries[query_idx]
            for idx in np.argsort(-exact_scores, kind="stable")[:k]:
                query_indices.append(query_idx)
                rows.append(candidate_rows[idx])
                scores.append(int(exact_scores[idx]))
                if not -(2**63) <= scores[-1] < 2**63:
                    pair = f"{query_ids[query_idx]} and {ids[candidate_rows[idx]]}"
                    raise OverflowError(
                        f"the score of the vectors {pair} is beyond a bigint"
                    )
    query_indices, rows, scores = (
        pa.array(values, pa.int64()) for values in (query_indices, rows, scores)
    )
    return pa.table(
        {
            "query_id": query_table["vec_id"].take(query_indices),
            "variant": query_table["variant"].take(query_indices),
            "vec_id": candidate_table["vec_id"].take(rows),
            "score": scores,
        }
    )


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int = 10, block_rows: int = 16_384
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's exact top ``k`` inner products.

    Both inputs use the schema returned by ``quantize_embeddings``. Candidates with the query's own
    id are excluded. Ties go to the smaller id, and if there are fewer than ``k`` candidates, all
    are returned. Shorter vectors are zero-padded, and a score that overflows a bigint fails the job
    with an error naming both ids. Queries are deduplicated, while duplicate candidate rows each
    get their own rank.
    """
    queries = queries.select(
        "vec_id", "vector", xxhash64("vector").alias("variant")
    ).distinct()
    candidates = candidates.select("vec_id", "vector")
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    block_counts = {
        "query_block": max(math.ceil(queries.count() / block_rows), 1),
        "candidate_block": max(math.ceil(candidates.count() / block_rows), parallelism),
    }

    def group_by_block_pair(df: DataFrame, partition_col: str, replication_col: str):
        return df.selectExpr(
            "*",
            f"int(pmod(xxhash64(vec_id, vector), {block_counts[partition_col]})) AS {partition_col}",
            f"explode(sequence(0, {block_counts[replication_col] - 1})) AS {replication_col}",
        ).groupBy(*block_counts)

    block_top_k = (
        group_by_block_pair(queries, "query_block", "candidate_block")
        .cogroup(group_by_block_pair(candidates, "candidate_block", "query_block"))
        .applyInArrow(
            lambda query_table, candidate_table: _search_block(
                query_table, candidate_table, k
            ),
            "query_id long, variant long, vec_id long, score long",
        )
    )
    order = [desc("score"), asc("vec_id")]
    global_top_k = top_per_group(block_top_k, ["query_id", "variant"], order, k)
    return global_top_k.selectExpr("query_id", "position AS rank", "vec_id", "score")
