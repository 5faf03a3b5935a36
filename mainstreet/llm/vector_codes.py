"""Product quantisation (Jégou et al., 2011): compress vectors to one byte per subvector.

Vectors are scaled to integers and all arithmetic is exact, so codebooks and codes are deterministic
across partitionings, retries and processors. Each training pass scans the vectors once, shuffles
only per-task partial sums for each centroid, and collects only the totals for the next codebooks.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    expr,
    format_string,
    raise_error,
    size,
    struct,
)

from mainstreet.llm import exact_gemm
from mainstreet.llm.batches import split_batches, find_run_starts
from mainstreet.llm.corpus import skew_join, private_name, stored

MAX_ENTRIES = 256
MAX_COMPONENTS_PER_BATCH = 1 << 16

_SUM_TYPE = pa.decimal128(38, 0)


def with_quantized_vector(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Add a ``vector`` column with ``floor(scale * x)`` for each component x of ``embedding``.

    Rows are dropped if the embedding is null or contains a null or non-finite value. A finite
    value that overflows a bigint when scaled fails the job with an error reporting its ``vec_id``.
    """
    is_finite = "forall(embedding, x -> abs(double(x)) < double('Infinity'))"
    overflow_error = (
        "raise_error(format_string('vector %s is too large to scale', string(vec_id)))"
    )
    scaled = f"{scale} * double(x)"
    component = (
        f"IF(abs({scaled}) < {float(2**63)!r}D, floor({scaled}), {overflow_error})"
    )
    vector = expr(f"transform(embedding, x -> {component})")
    return embeddings.filter(is_finite).withColumn("vector", vector)


def _to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    if lengths.max(initial=0) > width:
        raise ValueError(f"the codebooks are for vectors of at most {width} components")
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids, stored in ``entries`` with shape (subvector, centroid, component)."""

    entries: np.ndarray

    def sha256(self) -> str:
        """Return the SHA-256 digest of all components, serialised as comma-separated integers."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.flat)).encode()
        ).hexdigest()

    def cut(self, vectors: pa.Array) -> np.ndarray:
        """Zero-pad the vectors and split them into an array shaped (subvector, row, component)."""
        parts, _, width = self.entries.shape
        return (
            _to_padded_matrix(vectors, parts * width)
            .reshape(len(vectors), parts, width)
            .swapaxes(0, 1)
        )

    def sums(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the partial ``total`` and ``count`` for each component of each non-empty cluster."""
        totals = np.zeros(self.entries.shape, object)
        counts = np.zeros(self.entries.shape, np.int64)
        for batch in split_batches(batches, "vector", MAX_COMPONENTS_PER_BATCH):
            for part, points in enumerate(self.cut(batch["vector"])):
                assignments, _ = exact_gemm.nearest(points, self.entries[part])
                order = np.argsort(assignments)
                starts = find_run_starts(assignments[order])
                dtype = exact_gemm.select_dtype(
                    len(points) * exact_gemm.max_abs_value(points)
                )
                centroid_ids = assignments[order[starts]]
                totals[part, centroid_ids] += np.add.reduceat(
                    points[order].astype(dtype), starts
                )
                counts[part, centroid_ids] += np.diff(starts, append=len(points))[
                    :, None
                ]
        slots = np.flatnonzero(counts)
        total = pa.array(totals.ravel()[slots].tolist(), _SUM_TYPE)
        yield pa.record_batch(
            {"slot": slots, "total": total, "count": counts.ravel()[slots]}
        )

    def encode(self, vectors: pa.Array) -> pa.StructArray:
        """Return each vector's ``code`` and squared ``error``, which is null on bigint overflow."""
        assignments, distances = zip(
            *map(exact_gemm.nearest, self.cut(vectors), self.entries)
        )
        codes = [row.tobytes() for row in np.column_stack(assignments).astype(np.uint8)]
        errors = np.array(distances, object).sum(axis=0)
        errors = pa.array(np.where(errors < 1 << 63, errors, None), pa.int64())
        return pa.StructArray.from_arrays(
            [pa.array(codes, pa.binary()), errors], ["code", "error"]
        )

    def decode(self, codes: pa.Array) -> pa.Array:
        """Reconstruct vectors by concatenating each code's centroids. Null codes stay null."""
        parts = np.arange(len(self.entries))
        decoded = [
            None if code is None else self.entries[parts, list(code)].ravel()
            for code in codes.to_pylist()
        ]
        return pa.array(decoded, pa.list_(pa.int64()))


def _init_codebooks(vectors: DataFrame, parts: int, entries: int) -> Codebooks:
    (max_length,) = vectors.agg(F.max(size("vector"))).first()
    empty = Codebooks(
        np.zeros((parts, 0, math.ceil((max_length or 0) / parts)), np.int64)
    )
    seed_rows = (
        vectors.orderBy(asc_nulls_last("vec_id"), "vector").limit(entries).collect()
    )
    return Codebooks(
        empty.cut(pa.array([row.vector for row in seed_rows], pa.list_(pa.int64())))
    )


def _update_codebooks(vectors: DataFrame, codebooks: Codebooks) -> Codebooks:
    sums = (
        vectors.select("vector")
        .mapInArrow(codebooks.sums, "slot long, total decimal(38, 0), count long")
        .groupBy("slot")
        .agg(F.sum("total"), F.sum("count"))
    )
    entries = codebooks.entries.copy()
    for slot, total, count in zip(*sums.toArrow().to_pydict().values()):
        entries.flat[slot] = int(total) // count
    return Codebooks(entries)


def fit(
    vectors: DataFrame, parts: int = 4, entries: int = MAX_ENTRIES, passes: int = 4
) -> Codebooks:
    """Train a k-means codebook for each of ``parts`` equal-width, contiguous subvectors.

    Centroids are initialised from the first ``entries`` rows ordered by ``vec_id`` (nulls last),
    then by vector. Fewer rows give fewer centroids, and empty input gives empty codebooks. Each
    pass assigns every subvector to its nearest centroid, breaking ties by lowest index, and sets
    each non-empty cluster's centroid to the floor of its mean. Rows are not deduplicated.
    Vectors are zero-padded to the maximum length, rounded up to a multiple of ``parts``.
    """
    if parts < 1 or not 1 <= entries <= MAX_ENTRIES:
        raise ValueError(
            f"a code has at least one part, each with 1 to {MAX_ENTRIES} entries"
        )
    vectors = vectors.select("vec_id", "vector")
    codebooks = _init_codebooks(vectors, parts, entries)
    for _ in range(passes):
        codebooks = _update_codebooks(vectors, codebooks)
    return codebooks


def encode(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``code`` (one nearest-centroid byte per subvector) and ``error`` (squared distance).

    Requires no shuffle. If ``error`` overflows a bigint, the job fails and reports the ``vec_id``.
    """

    def encode_batches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = (pa.record_batch({"vector": column}) for column in columns)
        for batch in split_batches(batches, "vector", MAX_COMPONENTS_PER_BATCH):
            yield codebooks.encode(batch["vector"])

    result_col = private_name("both")
    encoded = vectors.withColumn(
        result_col, arrow_udf(encode_batches, "code binary, error long")("vector")
    )
    overflow_message = format_string(
        "vector %s is too far from all entries", expr("string(vec_id)")
    )
    error = coalesce(col(result_col)["error"], raise_error(overflow_message))
    return encoded.withColumns({"code": col(result_col)["code"], "error": error}).drop(
        result_col
    )


def decode(encoded: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``decoded``, the vector reconstructed from ``code``, or null if ``code`` is null."""

    def decode_batch(codes: pa.Array) -> pa.Array:
        return codebooks.decode(codes)

    return encoded.withColumn("decoded", arrow_udf(decode_batch, "array<long>")("code"))


def with_group_error(encoded: DataFrame, group_col: str = "label") -> DataFrame:
    """Add ``<group_col>_error``, the sum of ``error`` per group. Null keys form one group.

    The join splits any group with more rows than an average task across multiple tasks.
    """
    join_key = private_name("group")
    output_col = f"{group_col}_error"
    keyed = stored(
        encoded.drop(output_col).withColumn(join_key, struct(group_col)), "coded"
    )
    totals = stored(
        keyed.groupBy(join_key).agg(F.sum("error").alias(output_col)), "group-errors"
    )
    return skew_join(keyed, totals, [join_key]).drop(join_key)
