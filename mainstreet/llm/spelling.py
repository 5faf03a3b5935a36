"""Group spelling variants by mapping each word to a much more frequent word at edit distance 1.

To avoid all-pairs comparison, each word's edits are probed against broadcast Bloom filters of the
vocabulary, sharded by word length. Only the edits that pass are shuffled, as four numbers each, to
an exact join with the vocabulary that removes the false positives.

The filters grow with the vocabulary, but broadcast size is bounded: filters over ``filter_bytes``
are split into slices that are built, broadcast and probed sequentially, with the same result.
"""

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    explode,
    expr,
    least,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    translate,
)

from mainstreet.frames import repartition_if_small, union_all
from mainstreet.llm import edit_filter
from mainstreet.llm.batches import split_batches
from mainstreet.llm.corpus import skew_join, stored, total
from mainstreet.llm.edit_filter import (
    LANES,
    MAX_SHARD_WORD_LENGTH,
    NO_LETTER,
    FilterSlice,
    Layout,
    WordBatch,
)
from mainstreet.sources.scratch import LoopState

# ASCII letters, plus Latin-1 from its first accented letter onwards.
LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH = 7
# Gives a Bloom filter false positive rate of about 1 in 10,000.
BITS_PER_WORD = 24
FILTER_BYTES = 32 << 20
LETTERS_PER_BATCH = 1 << 16
# Words are small but generate many edits, so size tasks by probe count rather than bytes.
PROBES_PER_TASK = 1 << 25

_LANE_COLUMNS = [f"lane_{lane}" for lane in range(LANES)]
_EDITS_SCHEMA = "word_id long, place int, letter string, hash long"


def extract_words(
    docs: DataFrame, min_length: int = MIN_LENGTH, letter_pattern: str = LETTER_PATTERN
) -> DataFrame:
    """Return ``(doc_id, word)`` for every maximal sequence of at least ``min_length`` letters.

    Only A to Z are lowercased. Null or empty text yields no words, duplicate rows yield duplicate
    words, and other columns are ignored.
    """
    matches = regexp_extract_all(
        "text", lit(f"{letter_pattern}{{{max(min_length, 1)},}}"), 0
    )
    words = repartition_if_small(docs.select("doc_id", "text")).select(
        "doc_id", explode(matches).alias("word")
    )
    return words.withColumn("word", translate("word", ascii_uppercase, ascii_lowercase))


def count_words(
    words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = 2
) -> DataFrame:
    """Return ``(word, n)`` for each word that meets ``min_length`` and ``min_count``.

    Partial aggregation reduces even a very frequent word to one row per task before the shuffle.
    """
    eligible_words = words.filter(length("word") >= min_length)
    return (
        eligible_words.groupBy("word")
        .agg(count("*").alias("n"))
        .filter(col("n") >= min_count)
    )


def _index_vocabulary(vocabulary: DataFrame) -> DataFrame:
    """Materialize the vocabulary with each word's ``length``, ``hash``, ``shard`` and ``word_id``."""

    def add_key_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "word", LETTERS_PER_BATCH):
            lengths, hashes = WordBatch(batch["word"]).keys()
            batch = batch.append_column("length", pa.array(lengths))
            yield batch.append_column("hash", pa.array(hashes.view(np.int64)))

    grouped = vocabulary.filter("word IS NOT NULL AND n > 0").groupBy("word")
    word_counts = grouped.agg(F.sum("n").cast("long").alias("n"))
    keyed = word_counts.mapInArrow(
        add_key_columns, "word string, n long, length long, hash long"
    )
    indexed = keyed.withColumn("word_id", monotonically_increasing_id())
    return stored(
        indexed.withColumn("shard", least("length", lit(MAX_SHARD_WORD_LENGTH))),
        "words",
    )


def _collect_alphabet(words: DataFrame) -> np.ndarray:
    """Collect the distinct code points to the driver. The result size is bounded by Unicode."""
    letters = words.selectExpr("explode(array_distinct(split(word, ''))) AS letter")
    code_points = (
        letters.filter("letter != ''").select(F.ascii("letter")).distinct().toArrow()
    )
    return code_points.column(0).to_numpy().astype(np.uint64)


def _build_slice(words: DataFrame, layout: Layout, blocks: range) -> FilterSlice:
    """Build a Bloom filter slice in Spark, collecting only the aggregated ``blocks``."""

    def compute_bitmasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, hashes = (column.to_numpy() for column in batch.columns)
            keys = edit_filter.Keys(lengths, hashes.view(np.uint64))
            columns = [layout.blocks_of(keys), *edit_filter.lane_masks(keys)]
            yield pa.record_batch(columns, ["block", *_LANE_COLUMNS])

    block_masks = (
        words.filter(col("shard").between(*layout.shards_in(blocks)))
        .select("length", "hash")
        .mapInArrow(
            compute_bitmasks,
            ", ".join(f"{name} long" for name in ["block", *_LANE_COLUMNS]),
        )
        .filter(col("block").between(blocks[0], blocks[-1]))
        .groupBy("block")
        .agg(*(bit_or(name).alias(name) for name in _LANE_COLUMNS))
        .toArrow()
    )
    lanes = np.zeros((len(blocks), LANES), np.int64)
    for lane, name in enumerate(_LANE_COLUMNS):
        lanes[block_masks["block"].to_numpy() - blocks.start, lane] = block_masks[
            name
        ].to_numpy()
    return FilterSlice(layout, blocks, lanes.view(np.uint64))


def _probe_slice(
    words: DataFrame, alphabet: np.ndarray, filter_slice: FilterSlice
) -> DataFrame:
    """Materialize the candidate edits that pass one Bloom filter slice."""
    min_shard, max_shard = filter_slice.layout.shards_in(filter_slice.blocks)
    filter_broadcast = words.sparkSession.sparkContext.broadcast(
        (alphabet, filter_slice)
    )

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "word", LETTERS_PER_BATCH):
            for rows, positions, letter, hashes in WordBatch(
                batch["word"]
            ).likely_edits(*filter_broadcast.value):
                yield pa.record_batch(
                    {
                        "word_id": batch["word_id"].take(rows),
                        "place": positions.astype(np.int32),
                        "letter": pa.repeat(
                            "" if letter == NO_LETTER else chr(letter), len(rows)
                        ),
                        "hash": hashes.view(np.int64),
                    }
                )

    probe_words = words.filter(col("shard").between(min_shard, max_shard + 1))
    num_partitions = total(probe_words, "length") * len(alphabet) // PROBES_PER_TASK + 1
    repartitioned = probe_words.select("word_id", "word").repartition(
        num_partitions, "word_id"
    )
    edits = stored(repartitioned.mapInArrow(probe, _EDITS_SCHEMA), "likely-edits")
    filter_broadcast.destroy()
    return edits


def _find_candidate_edits(
    words: DataFrame, bits_per_word: int, filter_bytes: int
) -> DataFrame:
    layout = Layout.of(dict(words.groupBy("shard").count().collect()), bits_per_word)
    alphabet = _collect_alphabet(words)
    return union_all(
        _probe_slice(words, alphabet, _build_slice(words, layout, blocks))
        for blocks in layout.slices(filter_bytes)
    )


def _find_edit_neighbours(words: DataFrame, edits: DataFrame) -> DataFrame:
    """Return ``(word, near, near_n)`` in both directions for each verified pair one edit apart.

    The hash join runs first to avoid copying a long word for each of its false positives.
    """
    hash_matches = edits.join(
        words.selectExpr("hash", "word AS near", "n AS near_n"), "hash"
    )
    pairs = hash_matches.join(words.select("word_id", "word", "n"), "word_id")
    return pairs.filter(
        "overlay(word PLACING letter FROM place + 1 FOR 1) = near"
    ).selectExpr("stack(2, word, near, near_n, near, word, n) AS (word, near, near_n)")


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Return ``(word, root)`` for words with a form. Pointer jumping halves each chain per pass."""
    state = LoopState("roots")
    roots = stored(
        forms.filter("form IS NOT NULL").selectExpr("word", "form AS root"), state
    )
    while True:
        next_hops = roots.selectExpr("word AS root", "root AS further")
        joined = skew_join(roots.select("word", "root"), next_hops, ["root"], "left")
        update_exprs = [
            "word",
            "coalesce(further, root) AS root",
            "further IS NOT NULL AS moved",
        ]
        roots = stored(joined.selectExpr(*update_exprs), state)
        if roots.filter("moved").isEmpty():
            return roots.drop("moved")


def group_variants(
    vocabulary: DataFrame,
    dominance: int = 10,
    bits_per_word: int = BITS_PER_WORD,
    filter_bytes: int = FILTER_BYTES,
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` for each word in a ``(word, n)`` vocabulary.

    Two words are neighbours if they differ by one inserted, deleted or replaced code point. A
    word's ``form`` is its most frequent neighbour, with ties broken by code point order, if that
    neighbour occurs at least ``dominance`` times as often; otherwise it is null. ``root`` is the
    last word in the chain of forms.

    Words may have any length. Counts of duplicate words are summed. Rows with a null word or
    without a positive count are dropped, other columns are ignored, and empty input returns an
    empty result. ``bits_per_word`` and ``filter_bytes`` affect performance only.
    """
    if dominance <= 1:
        raise ValueError("dominance must exceed 1, or forms could lead in a circle")
    words = _index_vocabulary(vocabulary)
    neighbours = _find_edit_neighbours(
        words, _find_candidate_edits(words, bits_per_word, filter_bytes)
    )
    best_neighbour = expr("min(struct(-near_n AS rank, near)) AS best")
    neighbour_stats = neighbours.groupBy("word").agg(
        count("*").alias("n_near"), best_neighbour
    )
    is_dominant = f"-best.rank >= try_multiply(n, {dominance})"
    forms = words.join(neighbour_stats, "word", "left").selectExpr(
        "word",
        f"IF({is_dominant}, best.near, NULL) AS form",
        "n",
        "zeroifnull(n_near) AS n_near",
        f"IF({is_dominant}, -best.rank, NULL) AS form_n",
    )
    forms = stored(forms, "forms")
    return forms.join(_resolve_roots(forms), "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )
