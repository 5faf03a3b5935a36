"""Quality-based data selection by importance resampling (Xie, Santurkar, Ma and Liang, 2023).

Two generative models over hashed unigrams and bigrams are fitted, one to the target text and one
to the raw corpus. A document's weight is its likelihood ratio. Adding Gumbel noise to the log
weights and taking the top k gives a weighted sample of k documents without replacement.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    desc,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from mainstreet.frames import repartition_if_small
from mainstreet.llm.batches import ngram_hashes, split_batches, word_hashes
from mainstreet.llm.corpus import (
    attach_results,
    private_name,
    row_key,
    stored,
    text_bytes,
)
from mainstreet.operators.ranking import with_running_total

BUCKETS = 1 << 17
MAX_EXAMPLES = 100_000


def features(text: bytes, buckets: int) -> np.ndarray:
    """Return the hash bucket of each unigram and bigram. Case and punctuation are significant."""
    unigrams = word_hashes(text)
    ngrams = np.concatenate([unigrams, ngram_hashes(unigrams, 2)])
    return (ngrams >> np.uint64(32)).astype(np.int64) % buckets


def _count(
    batches: Iterable[pa.RecordBatch], *, buckets: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets, np.int64)
    for batch in split_batches(batches, "bytes"):
        bucket_ids = [features(text, buckets) for text in batch["bytes"].to_pylist()]
        counts += np.bincount(np.concatenate(bucket_ids), minlength=buckets)
    nonempty_buckets = np.flatnonzero(counts)
    yield pa.record_batch(
        {"bucket": nonempty_buckets, "grams": counts[nonempty_buckets]}
    )


def bucket_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    """Count the n-grams in each hash bucket across all documents."""
    texts = repartition_if_small(docs.select(text_bytes().alias("bytes")))
    partial_counts = texts.mapInArrow(
        partial(_count, buckets=buckets), "bucket long, grams long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("grams").alias("grams")).toArrow()
    )
    counts = np.zeros(buckets)
    counts[totals["bucket"].to_numpy()] = totals["grams"].to_numpy()
    return counts


def sample_examples(
    docs: DataFrame, labelled: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return the documents for up to ``max_examples`` ids in ``labelled``, sampled by hash."""
    ids = (
        labelled.select("doc_id")
        .distinct()
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    return docs.join(broadcast(ids), "doc_id", "left_semi")


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, buckets: int = BUCKETS, smoothing: float = 8.0
) -> np.ndarray:
    """Return the log ratio of each bucket's probability in ``target`` to that in ``raw``.

    The target model uses the raw distribution as a prior, averaging ``smoothing`` pseudocounts per
    bucket. Sparse buckets thus have a ratio near 1, and an empty target gives uniform weights.
    """
    raw_counts = bucket_counts(raw, buckets) + 1
    raw_probs = raw_counts / raw_counts.sum()
    target_counts = bucket_counts(target, buckets) + smoothing * buckets * raw_probs
    return np.log(target_counts / target_counts.sum() / raw_probs)


def _compute_log_weights(
    batches: Iterable[pa.RecordBatch], *, model: Broadcast
) -> Iterator[pa.RecordBatch]:
    log_ratios = model.value
    for batch in split_batches(batches, "bytes"):
        weights = [
            log_ratios[features(text, len(log_ratios))].sum()
            for text in batch["bytes"].to_pylist()
        ]
        yield pa.record_batch({"key": batch["key"], "log_weight": np.array(weights)})


def _gumbel_noise(seed: int) -> Column:
    uniform = (shiftrightunsigned(xxhash64("key", lit(seed)), 12) + 0.5) / 2**52
    return -log(-log(uniform))


def resample(
    docs: DataFrame, log_ratios: np.ndarray, sample_size: int, seed: int = 0
) -> DataFrame:
    """Add ``log_weight``, ``draw`` (1-based sampling rank) and ``kept`` (``draw <= sample_size``).

    A text without words has log weight 0. The noise is a hash of the seed, id and text, so it is
    deterministic and breaks ties between equal weights. Duplicate rows get consecutive ranks.
    Ranking is range-partitioned, so ``sample_size`` can be as large as the corpus.
    """
    model = docs.sparkSession.sparkContext.broadcast(log_ratios)
    texts = repartition_if_small(
        docs.select(row_key().alias("key"), text_bytes().alias("bytes"))
    )
    schema = texts.select("key", lit(0.0).alias("log_weight")).schema
    weights = texts.mapInArrow(partial(_compute_log_weights, model=model), schema)
    weights = stored(weights.groupBy("key", "log_weight").count(), "importance-weights")
    perturbed = weights.withColumn("perturbed", col("log_weight") + _gumbel_noise(seed))
    order = [desc("perturbed"), asc("key")]
    ranked = with_running_total(perturbed, order, col("count"), "drawn")
    duplicate_index_col = private_name("twin")
    first_ranks = ranked.selectExpr("key", "log_weight", "drawn - count + 1 AS draw")
    return (
        attach_results(docs, row_key(), first_ranks, duplicate_index_col)
        .withColumn("draw", col("draw") + col(duplicate_index_col))
        .withColumn("kept", col("draw") <= sample_size)
        .drop(duplicate_index_col)
    )
