"""Sharded exact substring deduplication with suffix arrays (Lee et al., 2022).

A window is a substring of ``length`` bytes within one text. It is repeated if the same substring
starts anywhere else, which shows up as a long common prefix between adjacent suffix array entries.
Equal windows must land in the same shard, so windows are partitioned by content alone:

1. A window's anchor (minimizer) is its short substring with the smallest hash. Consecutive windows
   usually share it. Windows whose anchor occurs once in the corpus cannot repeat and are skipped.
2. Each remaining anchor is assigned a bucket (the ``home`` column), where possible the same as its
   neighbours in some text. Duplicated text is then shuffled as long passages, one overlap each.
3. Boilerplate that appears in many contexts creates a hot bucket. Its passages go through these
   steps again with a longer anchor that includes more context, up to the full window. That takes
   one row per window, so each batch of passages first deduplicates its windows with a local suffix
   sort. A frequently repeated phrase is therefore shuffled only once per batch.
4. Buckets are hash-partitioned into shards, and one task sorts each shard's suffixes on disk.

Hashes are used only for partitioning. The suffix array verifies every repeat on the actual bytes.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    lit,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    zip_with,
)
from pyspark.sql.types import StructType

from mainstreet.frames import repartition_if_small
from mainstreet.llm.batches import (
    combine_hashes,
    compute_offsets,
    split_batches,
    find_run_starts,
)
from mainstreet.llm.corpus import (
    attach_results,
    skew_join,
    row_key,
    stored,
    text_bytes,
    total,
)
from mainstreet.llm.spill import DiskList, MemoryBudget, create_disk_array
from mainstreet.llm.suffix_sort import sort_suffixes
from mainstreet.sources.scratch import LoopState

WINDOWS_PER_BATCH = 1 << 15
PASSAGE_WINDOWS = 8192
# More frequent anchors get their own bucket, which spreads heavily duplicated text across shards.
MAX_SHARED_BUCKET_OCCURRENCES = 64
# Buckets up to this size are faster to sort than to split, however small the other tasks are.
SMALL_BUCKET_BYTES = 1 << 17

_END, _SEPARATOR, _FIRST_BYTE = range(3)
_PASSAGE_ENTRY_DTYPE = np.dtype(
    [("digest", "V32"), ("start", np.int64), ("length", np.int64)]
)


@dataclass(frozen=True)
class ShardingConfig:
    """Shard and bucket size settings. They affect performance, never the result.

    Each shard holds about ``shard_bytes``. A bucket is split if it exceeds ``max_home_bytes`` or
    twice the average task size.
    """

    shard_bytes: int = 4 << 20
    max_home_bytes: int = 8 << 20
    memory: MemoryBudget = MemoryBudget()


def _anchor_sizes(length: int) -> list[int]:
    """Return anchor sizes in bytes: at most a third of a window, then most of it, then all."""
    min_size = 1 << (length // 6).bit_length()
    return sorted({min_size, length - (length - min_size) // 4, length})


def _compute_anchors(
    data: np.ndarray, length: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``size``-byte substrings and each window's anchor position."""
    hashes, hashed_bytes = data.astype(np.uint64), 1
    while step := min(hashed_bytes, size - hashed_bytes):
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        hashed_bytes = hashed_bytes + step
    bits = np.uint64(32)
    minima = hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, length - size + 1 - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return hashes, minima.astype(np.uint32)


def _find_anchor_runs(
    batches: Iterable[pa.RecordBatch], *, length: int, size: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows that share an anchor, with the anchor's occurrence count per run."""
    for batch in split_batches(batches, "bytes"):
        texts = batch["bytes"].to_pylist()
        data = np.frombuffer(b"".join(texts), np.uint8)
        offsets = compute_offsets(texts)
        text_bounds = np.concatenate([offsets, offsets - length + 1])
        for base in range(0, len(data) - length + 1, WINDOWS_PER_BATCH):
            hashes, positions = _compute_anchors(
                data[base : base + WINDOWS_PER_BATCH + length - 1], length, size
            )
            bounds = np.union1d(
                base + find_run_starts(positions),
                text_bounds.clip(base, base + len(positions)),
            )
            rows = np.searchsorted(offsets, bounds[:-1], "right") - 1
            in_text = bounds[:-1] + length <= offsets[rows + 1]
            rows = rows[in_text]
            starts = bounds[:-1][in_text]
            stops = bounds[1:][in_text]
            anchors = hashes[positions[starts - base]].view(np.int64)
            run_starts = find_run_starts(rows, anchors)
            run_stops = np.append(run_starts, len(rows))[1:]
            text_offsets = offsets[rows[run_starts]]
            copies = batch["copies"].to_numpy()[rows[run_starts]]
            yield pa.record_batch(
                {
                    "key": batch["key"].take(rows[run_starts]),
                    "start": (starts[run_starts] - text_offsets).astype(np.int32),
                    "stop": (stops[run_stops - 1] - text_offsets).astype(np.int32),
                    "anchor": anchors[run_starts],
                    "occurrences": ((run_stops - run_starts) * copies).astype(np.int32),
                }
            )


def _runs(mask: np.ndarray) -> np.ndarray:
    """Return a half-open ``(start, stop)`` row for each run of true values in ``mask``."""
    padded = np.concatenate([[False], mask, [False]])
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2)


def _find_batch_repeats(
    batches: Iterable[pa.RecordBatch], *, length: int, memory: MemoryBudget
) -> Iterator[pa.RecordBatch]:
    """Yield runs of repeated and of distinct windows, using one suffix array per batch.

    Runs with null ``bytes`` repeat within the batch. The other runs contain each distinct window
    of the batch once, for comparison with other batches.
    """
    for batch in split_batches(batches, "bytes"):
        texts = batch["bytes"].to_pylist()
        offsets = compute_offsets(texts) + np.arange(len(texts) + 1)
        symbols = np.frombuffer(b" ".join([*texts, b" "]), np.uint8) + np.uint16(
            _FIRST_BYTE
        )
        symbols[offsets[1:] - 1], symbols[-1] = _SEPARATOR, _END
        suffix_array, lcp = sort_suffixes(symbols, length, memory)
        is_repeated, is_first = np.zeros((2, len(suffix_array)), bool)
        matches = np.flatnonzero(lcp >= length)
        is_repeated[suffix_array[matches]] = is_repeated[suffix_array[matches - 1]] = (
            True
        )
        is_first[np.minimum.reduceat(suffix_array, np.flatnonzero(lcp < length))] = True
        runs = []
        for row, text in enumerate(texts):
            windows = slice(offsets[row], offsets[row + 1] - length)
            runs += [
                (row, start, stop, None) for start, stop in _runs(is_repeated[windows])
            ]
            for start, stop in _runs(is_first[windows]):
                runs.append((row, start, stop, text[start : stop + length - 1]))
        rows, starts, stops, substrings = zip(*runs)
        yield pa.record_batch(
            {
                "key": batch["key"].take(pa.array(rows)),
                "start": np.array(starts, np.int32),
                "stop": np.array(stops, np.int32),
                "bytes": pa.array(substrings, pa.binary()),
                "copies": batch["copies"].take(pa.array(rows)),
            }
        )


def _find_shard_repeats(
    batches: Iterable[pa.RecordBatch], *, length: int, memory: MemoryBudget
) -> Iterator[pa.RecordBatch]:
    """Yield runs of repeated windows in a shard. At most two copies of a passage are needed."""
    text = DiskList(np.uint16)
    entries = DiskList(_PASSAGE_ENTRY_DTYPE)
    for batch in split_batches(batches, "bytes"):
        for row in batch.to_pylist():
            entries.extend([(row["passage"], text.length, len(row["bytes"]))])
            symbols = np.frombuffer(row["bytes"], np.uint8) + np.uint16(_FIRST_BYTE)
            for _ in range(min(row["copies"], 2)):
                text.extend(symbols)
                text.extend([_SEPARATOR])
    text.extend([_END])
    suffix_array, lcp = sort_suffixes(text.finish(), length, memory)
    is_repeated = create_disk_array(len(suffix_array), bool)
    for block in memory.blocks(len(suffix_array)):
        matches = block.start + np.flatnonzero(lcp[block] >= length)
        is_repeated[suffix_array[matches]] = is_repeated[suffix_array[matches - 1]] = (
            True
        )

    passages = entries.finish()
    for block in memory.blocks(len(passages)):
        digests, runs = [], []
        for digest, start, size in passages[block].tolist():
            runs.append(_runs(is_repeated[start : start + size - length + 1]))
            digests += [digest] * len(runs[-1])
        starts, stops = np.concatenate(runs).astype(np.int32).T
        yield pa.record_batch(
            {"passage": pa.array(digests, pa.binary()), "first": starts, "after": stops}
        )


def _merge_spans(spans: DataFrame, *group_cols: str) -> DataFrame:
    """Merge overlapping or adjacent ``(start, stop)`` spans per ``key`` and ``group_cols``."""
    window_spec = Window.partitionBy("key", *group_cols).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_start = expr("max(if(reach >= start, NULL, start))").over(window_spec)
    labelled = (
        spans.repartition("key")
        .withColumn("reach", prev_max_stop)
        .withColumn("start", merged_start)
    )
    return labelled.groupBy("key", *group_cols, "start").agg(
        F.max("stop").alias("stop")
    )


def _extract_candidate_passages(
    texts: DataFrame, length: int, anchor_size: int
) -> DataFrame:
    """Return ``(key, start, home, bytes, copies)`` passages covering windows that may repeat."""
    run_fields = StructType.fromDDL("start int, stop int, anchor long, occurrences int")
    schema = StructType([texts.schema["key"], *run_fields])
    position_state = LoopState("passage-places")
    find_runs = partial(_find_anchor_runs, length=length, size=anchor_size)
    anchor_runs = stored(
        repartition_if_small(texts).mapInArrow(find_runs, schema), position_state
    )
    bucket_expr = f"shiftright(xxhash64(key), 1) + start DIV {PASSAGE_WINDOWS}"
    anchor_buckets = (
        anchor_runs.groupBy("anchor")
        .agg(expr("sum(occurrences) AS found"), expr(f"min({bucket_expr}) AS place"))
        .filter("found > 1")
        .selectExpr(
            "anchor",
            f"if(found > {MAX_SHARED_BUCKET_OCCURRENCES}, anchor, place) AS home",
        )
    )
    spans = _merge_spans(
        skew_join(anchor_runs, stored(anchor_buckets, "homes"), ["anchor"]), "home"
    )
    chunks = spans.selectExpr(
        "*", f"explode(sequence(start, stop - 1, {PASSAGE_WINDOWS})) AS cut"
    )
    size_expr = f"least(stop - cut, {PASSAGE_WINDOWS}) + {length - 1}"
    passage_ranges = chunks.groupBy("key").agg(
        expr(f"collect_list(struct(cut, home, {size_expr} AS size)) AS wanted")
    )
    passage_expr = (
        "struct(w.cut AS start, w.home, substring(bytes, w.cut + 1, w.size) AS bytes)"
    )
    return texts.join(stored(passage_ranges, position_state), "key").selectExpr(
        "key", f"inline(transform(wanted, w -> {passage_expr}))", "copies"
    )


def _digest() -> Column:
    return unhex(sha2("bytes", 256)).alias("passage")


def _find_repeated_windows(
    texts: DataFrame, length: int, sharding: ShardingConfig, anchor_sizes: Sequence[int]
) -> DataFrame:
    """Return ``(key, start, stop)`` runs of repeated window offsets in ``(key, bytes, copies)``."""
    anchor_size, *remaining_sizes = anchor_sizes
    passages = stored(
        _extract_candidate_passages(texts, length, anchor_size), "passages"
    )
    distinct = passages.groupBy("home", "bytes").agg(F.sum("copies").alias("copies"))
    distinct = stored(distinct.select("*", _digest()), "distinct-passages")
    passage_bytes = expr("length(bytes) * least(copies, 2)")
    spark = texts.sparkSession
    total_bytes = total(distinct, passage_bytes)
    parallelism = spark.sparkContext.defaultParallelism
    num_shards = max(math.ceil(total_bytes / sharding.shard_bytes), parallelism)
    bytes_per_task = total_bytes // max(
        num_shards, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    max_bucket_bytes = min(
        max(2 * bytes_per_task, SMALL_BUCKET_BYTES), sharding.max_home_bytes
    )

    def find_repeats_by_shard(df: DataFrame) -> DataFrame:
        find_repeats = partial(
            _find_shard_repeats, length=length, memory=sharding.memory
        )
        partitioned = df.repartition(num_shards, "home")
        return partitioned.mapInArrow(
            find_repeats, "passage binary, first int, after int"
        )

    bucket_sizes = distinct.groupBy("home").agg(F.sum(passage_bytes).alias("load"))
    hot_buckets = bucket_sizes.filter(f"load > {max_bucket_bytes}").select("home")
    if (
        not remaining_sizes
        or (hot_buckets := stored(hot_buckets, "crowded-homes")).isEmpty()
    ):
        repeats = find_repeats_by_shard(distinct)
    else:
        hot_passages = skew_join(distinct, hot_buckets, ["home"], "left_semi")
        hot_passages = hot_passages.selectExpr(
            "passage AS key", "bytes", "least(copies, 2) AS copies"
        )
        hot_repeats = _merge_spans(
            _find_hot_bucket_repeats(hot_passages, length, sharding, remaining_sizes)
        )
        repeats = find_repeats_by_shard(
            skew_join(distinct, hot_buckets, ["home"], "left_anti")
        ).union(hot_repeats)
    occurrences = passages.select("key", "start", _digest())
    return skew_join(
        occurrences, stored(repeats, "repeated-windows"), ["passage"]
    ).selectExpr("key", "start + first AS start", "start + after AS stop")


def _find_hot_bucket_repeats(
    passages: DataFrame,
    length: int,
    sharding: ShardingConfig,
    anchor_sizes: Sequence[int],
) -> DataFrame:
    """Run ``_find_repeated_windows`` on passages from hot buckets. Returned spans may overlap."""
    if anchor_sizes[0] < length:
        return _find_repeated_windows(
            stored(passages, "crowd"), length, sharding, anchor_sizes
        )
    find_repeats = partial(_find_batch_repeats, length=length, memory=sharding.memory)
    schema = "key binary, start int, stop int, bytes binary, copies long"
    runs = stored(passages.mapInArrow(find_repeats, schema), "crowd")
    deduplicated = runs.filter("bytes IS NOT NULL").selectExpr(
        "struct(key AS passage, start AS first) AS key", "bytes", "copies"
    )
    cross_batch_repeats = _find_repeated_windows(
        deduplicated, length, sharding, anchor_sizes
    ).selectExpr(
        "key.passage AS key", "key.first + start AS start", "key.first + stop AS stop"
    )
    return cross_batch_repeats.union(
        runs.filter("bytes IS NULL").select(*cross_batch_repeats.columns)
    )


def remove_repeats(
    docs: DataFrame, length: int = 200, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Add ``removed``, the maximal repeated byte spans ``(start, stop)``, and ``kept_bytes``.

    A byte is removed if it lies in a ``length``-byte substring that also occurs in another row or
    elsewhere in the same text, overlaps included. All occurrences are removed, including the
    original of an exact copy or duplicate row. Substrings never span texts, and texts shorter than
    ``length`` are unchanged. A span may end mid-character, so ``kept_bytes`` may be invalid UTF-8.
    """
    if length < 1:
        raise ValueError("a repeat is at least one byte long")
    texts = docs.select(row_key().alias("key"), text_bytes().alias("bytes"))
    texts = texts.withColumn("copies", lit(1))
    windows = _find_repeated_windows(texts, length, sharding, _anchor_sizes(length))
    spans = _merge_spans(windows.withColumn("stop", col("stop") + length - 1))
    removed = spans.groupBy("key").agg(
        sort_array(collect_list(struct("start", "stop"))).alias("removed")
    )
    annotated = attach_results(
        docs, row_key(), stored(removed, "removed-spans")
    ).withColumns({"removed": coalesce("removed", array()), "kept_bytes": text_bytes()})
    kept_segments = zip_with(
        array_prepend(col("removed.stop"), 0),
        array_append(col("removed.start"), F.length("kept_bytes")),
        lambda start, stop: substring("kept_bytes", start + 1, stop - start).cast(
            "string"
        ),
    )
    return annotated.withColumn(
        "kept_bytes", concat_ws("", kept_segments).cast("binary")
    )
