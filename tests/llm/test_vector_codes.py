"""Test product quantization against pure Python. Vectors outside the sample table are synthetic."""

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from mainstreet.llm import exact_gemm, queries, vector_codes
from tests.llm.support import collect_records, with_clashing_columns
from tests.support import row_multiset, make_df

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def nearest_centroid(point, centroids):
    distances = [
        sum((a - b) ** 2 for a, b in zip(point, centroid)) for centroid in centroids
    ]
    return distances.index(min(distances)), min(distances)


def brute_force_quantize(rows, num_centroids=256):
    """Compute the expected query output for ``(vec_id, embedding, label)`` rows."""
    valid_rows = [
        (vec_id, [math.floor(1024 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    width = math.ceil(max(len(row[1]) for row in valid_rows) / 4)
    codes = [""] * len(valid_rows)
    errors = [0] * len(valid_rows)
    components = []
    for start in range(0, 4 * width, width):
        points = [
            (vector + [0] * 4 * width)[start : start + width]
            for _, vector, _ in valid_rows
        ]
        codebook = points[:num_centroids]
        for _ in range(4):
            clusters = defaultdict(list)
            for point in points:
                clusters[nearest_centroid(point, codebook)[0]].append(point)
            for index, cluster in clusters.items():
                codebook[index] = [
                    sum(column) // len(cluster) for column in zip(*cluster)
                ]
        for n, (index, distance) in enumerate(
            nearest_centroid(point, codebook) for point in points
        ):
            codes[n] += f"{index:02x}"
            errors[n] += distance
        components += [str(x) for centroid in codebook for x in centroid]
    error_by_label = Counter()
    for row, error in zip(valid_rows, errors):
        error_by_label[row[2]] += error
    digest = hashlib.sha256(",".join(components).encode()).hexdigest()
    return [
        (row[0], *encoded, error_by_label[row[2]], digest)
        for row, *encoded in zip(valid_rows, codes, errors)
    ]


def run_compression_query(spark, rows, data_dir):
    clashing_columns = (
        f"0 AS {name}" for name in ("vector", "code", "error", "label_error", "`a.b`")
    )
    embeddings_df = make_df(spark, EMBEDDINGS_SCHEMA, rows).selectExpr(
        "*", *clashing_columns
    )
    embeddings_df.repartition(3).write.parquet(f"{data_dir}/embeddings.parquet")
    return queries.compressed_vectors(spark, str(data_dir))


@settings(max_examples=300, deadline=None)
@given(st.integers(1, 64), st.integers(1, 40), st.randoms(use_true_random=True))
def test_dot_products_and_nearest_centroids_are_exact_at_every_magnitude(
    bits, width, rng
):
    def random_matrix(num_rows):
        values = [-(2 ** (bits - 1)), 2 ** (bits - 1) - 1]
        values += [rng.randint(*values) for _ in range(3)]
        return [rng.choices(values, k=width) for _ in range(num_rows)]

    points = random_matrix(4)
    centroids = random_matrix(3) * 2
    products = exact_gemm.dot_products(np.array(points), np.array(centroids), object)
    assert products.tolist() == [
        [math.sumprod(p, c) for c in centroids] for p in points
    ]
    indices, distances = exact_gemm.nearest(np.array(points), np.array(centroids))
    assert list(zip(indices.tolist(), distances.tolist())) == [
        nearest_centroid(p, centroids) for p in points
    ]


def test_limb_decomposition_avoids_float_rounding_errors():
    point = np.array([[2**29 + 1] * 2])
    centroids = np.array([[2**29 + 2] * 2, [2**29 + 1, 2**29]])
    rounded = (point.astype(float) @ centroids.T.astype(float)).astype(np.int64)
    assert rounded.tolist() != exact_gemm.dot_products(point, centroids).tolist()
    assert (
        exact_gemm.dot_products(point, centroids).tolist()
        == (point @ centroids.T).tolist()
    )
    assert [result.tolist() for result in exact_gemm.nearest(point, centroids)] == [
        [1],
        [1],
    ]


def test_query_matches_brute_force(spark, sample_dir):
    rows = queries.read_table(spark, sample_dir, "embeddings").collect()
    result_df = queries.compressed_vectors(spark, sample_dir)
    assert row_multiset(result_df) == row_multiset(brute_force_quantize(rows))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "string",
        "bigint",
        "bigint",
        "string",
    ]


@pytest.mark.parametrize("offset", [0, 2.0**18, -(2.0**40)])
def test_handles_invalid_rows_ties_and_large_values(
    spark, tmp_path, hot_key_paths, offset
):
    rng = random.Random(0)

    def random_vector():
        return [offset + rng.randint(-20, 20) / 2048 for _ in range(8)]

    rows = [
        (n, random_vector(), rng.choice([None, 1, 1, 1, 2])) for n in range(-5, 420)
    ]
    rows += [(500, rows[-1][1], 1)] * 200 + [
        (3, random_vector(), None),
        (None, random_vector(), 2),
    ]
    rows += [
        (-9 - n, invalid, 1)
        for n, invalid in enumerate([None, [None] * 8, [math.nan], [-math.inf]])
    ]
    assert row_multiset(run_compression_query(spark, rows, tmp_path)) == row_multiset(
        brute_force_quantize(rows)
    )


def test_handles_few_vectors_of_unequal_length(spark, tmp_path):
    rows = [(2, [], 1), (1, [-0.0001], None), (3, [0.5] * 5, 1)]
    assert row_multiset(run_compression_query(spark, rows, tmp_path)) == row_multiset(
        brute_force_quantize(rows)
    )


@pytest.mark.parametrize(
    ("rows", "codes"), [([], []), ([(1, None, 1), (2, [], 1)], ["00000000"])]
)
def test_handles_empty_tables_and_empty_vectors(spark, tmp_path, rows, codes):
    assert [
        row.code for row in run_compression_query(spark, rows, tmp_path).collect()
    ] == codes


def test_reported_error_matches_reconstruction_error(spark):
    rng = random.Random(1)
    rows = [(n, [rng.gauss(0, 1) for _ in range(6)], 0) for n in range(50)]
    vectors_df = vector_codes.with_quantized_vector(
        with_clashing_columns(make_df(spark, EMBEDDINGS_SCHEMA, rows))
    )
    codebooks = vector_codes.fit(vectors_df, parts=3, entries=5)
    records = collect_records(
        vector_codes.decode(vector_codes.encode(vectors_df, codebooks), codebooks)
    )
    assert len(records) == len(rows)
    assert all(
        nearest_centroid(row["vector"], [row["decoded"]])[1] == row["error"]
        for row in records
    )


@pytest.mark.parametrize(("value", "message"), [(1e300, "too large"), (1e9, "too far")])
def test_bigint_overflow_raises_error_with_vector_id(spark, value, message):
    embeddings_df = make_df(spark, EMBEDDINGS_SCHEMA, [(1, [0.0], 0), (77, [value], 0)])
    vectors_df = vector_codes.with_quantized_vector(embeddings_df)
    with pytest.raises(SparkRuntimeException, match=f"vector 77 is {message}"):
        vector_codes.encode(
            vectors_df, vector_codes.fit(vectors_df, 1, 1, passes=0)
        ).collect()
