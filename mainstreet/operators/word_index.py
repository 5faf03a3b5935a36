"""An inverted index from words to reviews, stored as posting lists of small integers.

Reviews are clustered by business and numbered within blocks of bounded size. The index has one row
per word and block, with the posting list in ``numbers``. Every review is also indexed under the
empty string with its IDs; these rows form the directory that maps numbers back to reviews.

Building the index shuffles the review text once. After that, only finished lists are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    size,
    sort_array,
)

from mainstreet.frames import compute_task_count, estimate_uncompressed_bytes
from mainstreet.functions.text import contains_any, words
from mainstreet.operators.questions import KEYWORDS
from mainstreet.operators.skew import SHARD_COLUMN, HotKeys, fits_broadcast
from mainstreet.sources.layout import look_up

# Keeps review numbers within a two-byte smallint and posting lists small.
BLOCK_REVIEWS = 16_384
# Approximate factor by which a review grows when exploded to one row per word.
WORD_ROWS_GROWTH = 8

_DIRECTORY_WORD = ""
_IDS = ("review_id", "business_id")


def estimate_input_bytes(review: DataFrame) -> int:
    """Estimate the uncompressed size of the IDs and text, used to size the indexing tasks."""
    return estimate_uncompressed_bytes(review.select(*_IDS, "review_text"))


def _assign_review_blocks(review: DataFrame) -> DataFrame:
    """Assign each review a ``block``, a ``number`` within it, and an integer ``business`` key.

    ``is_cut`` flags businesses whose reviews may span blocks: those at a block boundary, and hot
    ones, which are salted across several tasks.
    """
    text_df = review.select(*_IDS, "review_text")
    parallelism = review.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(
        parallelism,
        compute_task_count(
            review.sparkSession, WORD_ROWS_GROWTH * estimate_input_bytes(review)
        ),
    )
    if fits_broadcast(text_df):
        sharded_df = text_df.withColumns({SHARD_COLUMN: lit(0), "is_hot": lit(False)})
    else:
        sharded_df = HotKeys(text_df, ["business_id"], BLOCK_REVIEWS).scatter(
            text_df, flag="is_hot"
        )
    window_sql = "OVER (PARTITION BY bucket ORDER BY business_id)"
    first_block, last_block = (
        f"({window_fn} {window_sql} - 1) DIV {BLOCK_REVIEWS}"
        for window_fn in ("rank()", "count(*)")
    )
    return (
        sharded_df.withColumn(
            "bucket",
            expr(f"int(pmod(xxhash64(business_id, {SHARD_COLUMN}), {num_buckets}))"),
        )
        .repartitionById(num_buckets, "bucket")
        .selectExpr(
            "*",
            f"row_number() {window_sql} - 1 AS place",
            f"dense_rank() {window_sql} AS business",
            f"is_hot OR {first_block} != {last_block} AS is_cut",
        )
        .withColumns(
            {
                "block": expr(f"place DIV {BLOCK_REVIEWS} * {num_buckets} + bucket"),
                "number": expr(f"smallint(place % {BLOCK_REVIEWS})"),
            }
        )
    )


def build_posting_lists(review: DataFrame) -> DataFrame:
    """Build the index, adding each review row to the posting list of each of its distinct words.

    Rows also store ``review_rows`` and ``whole_businesses`` counts, so words can be counted without
    reading the lists. A business that may span blocks gets separate rows with its ``business_id``.
    """
    distinct_words = coalesce(array_distinct(words("review_text")), array())
    is_directory = f"word = '{_DIRECTORY_WORD}'"
    return (
        _assign_review_blocks(review)
        .select(
            "*", explode(array_append(distinct_words, _DIRECTORY_WORD)).alias("word")
        )
        .selectExpr(
            *("word", "block", "bucket", "number"),
            "IF(is_cut OR business_id IS NULL, NULL, business) AS whole",
            f"IF({is_directory}, review_id, NULL) AS review_id",
            f"IF({is_directory} OR is_cut, business_id, NULL) AS business_id",
        )
        # Grouping by bucket reuses the existing partitioning and avoids another shuffle.
        .groupBy("word", "block", "bucket", *_IDS)
        .agg(
            sort_array(collect_list("number")).alias("numbers"),
            count("*").alias("review_rows"),
            size(collect_set("whole")).alias("whole_businesses"),
        )
        .drop("bucket")
    )


def get_distinct_words(index_df: DataFrame) -> DataFrame:
    """Return the distinct words in the index."""
    return index_df.filter(col("word") != _DIRECTORY_WORD).select("word").distinct()


def entries(index_df: DataFrame, lists: DataFrame | None = None) -> DataFrame:
    """Expand the posting ``lists`` (all by default) into ``(word, review_id, business_id)`` rows.

    Only the directory blocks referenced by these lists are read.
    """
    is_directory = col("word") == _DIRECTORY_WORD
    number_col = explode("numbers").alias("number")
    lists = index_df.filter(~is_directory) if lists is None else lists
    directory_df = look_up(index_df.filter(is_directory), lists.select("block"))
    postings_df = lists.select("word", "block", number_col)
    return postings_df.join(
        directory_df.select("block", number_col, *_IDS), ["block", "number"]
    )["word", *_IDS]


def summarize_vocabulary(
    index_df: DataFrame, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Count review rows and distinct businesses per word, and flag words containing a keyword."""
    by_word = index_df.filter(col("word") != _DIRECTORY_WORD).groupBy("word")
    counts_df = by_word.agg(
        F.sum("review_rows").alias("review_rows"),
        expr("sum(whole_businesses) + count(DISTINCT business_id) AS business_count"),
    )
    return counts_df.withColumn("is_keyword", contains_any("word", keywords))


def search(
    index_df: DataFrame, vocabulary_df: DataFrame, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Return index entries for exactly the reviews containing a keyword, without scanning text.

    Keywords are matched against ``vocabulary_df``, and only the matching posting lists are read.
    Keywords must be alphabetic, which guarantees that a match falls within a single word.
    """
    if not all(keyword.isalpha() for keyword in keywords):
        raise ValueError(f"the word index finds only runs of letters: {keywords}")
    matches_df = vocabulary_df.select("word").filter(contains_any("word", keywords))
    return entries(
        index_df, look_up(index_df.select("word", "block", "numbers"), matches_df)
    )
