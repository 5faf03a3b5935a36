"""Exact frequent itemset mining over many segments at once, each with its own minimum support.

The ``basket_items`` input holds distinct rows of ``(segment, min_support, basket, item)``. It is
scanned more than once, so pass a materialized table. Itemsets are sorted arrays.

Patterns are grown level by level, following FP-growth (Han, Pei and Yin, 2000), but projected
baskets are stored as rows instead of a tree. Each *frontier* row counts the baskets that contain
the frequent itemset ``prefix`` and could extend it with the later items in ``tail``. Identical rows
are merged and all counting uses partial aggregation, so neither a huge segment nor an item present
in every basket is concentrated in a single task.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count_distinct,
    explode,
    expr,
    inline,
    sort_array,
)

from mainstreet.frames import union_all
from mainstreet.functions.arrays import (
    elements_after,
    extend_with_subsets,
    leave_one_out,
)
from mainstreet.operators.skew import skew_join
from mainstreet.sources import files
from mainstreet.sources.scratch import LoopState, materialize, scratch_path

# Once pruning leaves only short tails, a final pass counts all remaining levels. It runs when no
# tail exceeds SHORT_TAIL and the expanded frontier stays within the growth factor plus allowance.
SHORT_TAIL = 14
FINAL_PASS_GROWTH = 16
FINAL_PASS_ALLOWANCE = 50_000

_SEGMENT = ("segment", "min_support")
# An empty array with the same element type as ``items``.
_EMPTY_PREFIX = "slice(items, 1, 0) AS prefix"


class LevelCheckpointStore:
    """Checkpoints each itemset level as soon as it is counted and reuses existing checkpoints."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self._spark = spark
        self._path = path
        self._partition_by = list(partition_by)

    def has(self, name: str) -> bool:
        """Return whether a complete checkpoint exists for this level."""
        return files.exists(self._spark, f"{self._path}/{name}")

    def keep(self, name: str, level: DataFrame) -> DataFrame:
        """Return the checkpointed level, computing and writing ``level`` only if it is missing."""
        path = f"{self._path}/{name}"
        files.write_once(
            self._spark, path, level.write.partitionBy(self._partition_by).parquet
        )
        return (
            self._spark.read.schema(level.schema).parquet(path).select(*level.columns)
        )


def count_baskets(basket_items: DataFrame) -> DataFrame:
    """Return the ``basket_count`` for each non-empty segment."""
    return basket_items.groupBy("segment").agg(
        count_distinct("basket").alias("basket_count")
    )


def build_baskets(
    basket_items: DataFrame, itemsets: DataFrame, totals: Sequence[str] = ()
) -> DataFrame:
    """Return one row per basket with its frequent items in a sorted ``items`` array.

    The array size is bounded by the number of frequent items, however many rows the basket has.
    """
    frequent_items = itemsets.filter("size = 1").selectExpr(
        "segment", "items[0] AS item"
    )
    return (
        skew_join(basket_items, frequent_items, ["segment", "item"], "left_semi")
        .groupBy(*_SEGMENT, "basket", *totals)
        .agg(sort_array(collect_list("item")).alias("items"))
    )


def _sum_columns(totals: Sequence[str]) -> list[Column]:
    return [expr(f"sum({name}) AS {name}") for name in totals]


def _aggregate_itemsets(
    rows: DataFrame, items: Column, totals: Sequence[str]
) -> DataFrame:
    occurrences = rows.select(*_SEGMENT, items.alias("items"), *totals)
    return occurrences.groupBy(*_SEGMENT, "items").agg(*_sum_columns(totals))


def _find_frequent(rows: DataFrame, items: Column, totals: Sequence[str]) -> DataFrame:
    frequent_itemsets = _aggregate_itemsets(rows, items, totals).filter(
        "support_count >= min_support"
    )
    return frequent_itemsets.selectExpr(
        "segment", "items", "size(items) AS size", *totals
    )


def _extend_prefix() -> Column:
    return expr("explode(transform(tail, item -> array_append(prefix, item)))")


def _group_last_items_by_prefix(itemsets: DataFrame) -> DataFrame:
    prefix = expr("slice(items, 1, size(items) - 1) AS prefix")
    last_items = expr("sort_array(collect_list(element_at(items, -1))) AS last_items")
    return itemsets.groupBy("segment", prefix).agg(last_items)


def _expand_frontier(frontier: DataFrame, totals: Sequence[str]) -> DataFrame:
    """Extend the prefix with each tail item, using the items after it as the new tail."""
    prefix = expr("array_append(prefix, item) AS prefix")
    return (
        frontier.selectExpr("*", "posexplode(tail) AS (place, item)")
        .filter("place + 1 < size(tail)")
        .groupBy(*_SEGMENT, prefix, elements_after("tail", "place").alias("tail"))
        .agg(*_sum_columns(totals))
    )


def _init_frontier(
    basket_items: DataFrame, singletons: DataFrame, totals: Sequence[str]
) -> DataFrame:
    baskets = build_baskets(basket_items, singletons, totals)
    return _expand_frontier(
        baskets.selectExpr("*", _EMPTY_PREFIX, "items AS tail"), totals
    )


def _advance_frontier(
    frontier: DataFrame, level: DataFrame, totals: Sequence[str]
) -> DataFrame:
    """Prune tail items that are not frequent with their prefix, then expand to the next level."""
    matched = skew_join(
        frontier, _group_last_items_by_prefix(level), ["segment", "prefix"]
    )
    return _expand_frontier(
        matched.withColumn("tail", array_intersect("last_items", "tail")), totals
    )


def _fits_final_pass(frontier: DataFrame) -> bool:
    row_count, max_tail_size, subset_count = frontier.selectExpr(
        "count(*)",
        "zeroifnull(max(size(tail)))",
        f"zeroifnull(sum(shiftleft(1L, least(size(tail), {SHORT_TAIL}))))",
    ).first()
    return (
        max_tail_size <= SHORT_TAIL
        and subset_count <= FINAL_PASS_GROWTH * row_count + FINAL_PASS_ALLOWANCE
    )


def mine_frequent_itemsets(
    basket_items: DataFrame,
    totals: Sequence[str] = (),
    max_size: int | None = None,
    folder: LevelCheckpointStore | None = None,
) -> DataFrame:
    """Return all itemsets that meet ``min_support`` as ``(segment, items, size, support_count)``.

    ``totals`` names extra columns of ``basket_items`` that are constant within a basket; each is
    summed over the baskets containing the itemset. A run that was interrupted or limited by
    ``max_size`` resumes from the levels checkpointed in ``folder``.
    """
    spark = basket_items.sparkSession
    folder = folder or LevelCheckpointStore(spark, scratch_path(spark, "itemsets"))
    totals = ["support_count", *totals]
    basket_items = basket_items.selectExpr("*", "1L AS support_count")

    levels = [
        folder.keep("size-1", _find_frequent(basket_items, array("item"), totals))
    ]
    checkpoint = LoopState("frontier")
    for size in range(2, max_size + 1) if max_size else count(2):
        if size == 2:
            frontier = checkpoint.save(_init_frontier(basket_items, levels[0], totals))
        else:
            frontier = checkpoint.save(_advance_frontier(frontier, levels[-1], totals))
        name = f"size-{size}"
        if not max_size and not folder.has(name) and _fits_final_pass(frontier):
            all_extensions = explode(extend_with_subsets("prefix", "tail"))
            levels.append(
                folder.keep(
                    f"{name}-and-up", _find_frequent(frontier, all_extensions, totals)
                )
            )
            break
        levels.append(
            folder.keep(name, _find_frequent(frontier, _extend_prefix(), totals))
        )
    return union_all(levels)


def candidate_triples(basket_items: DataFrame) -> DataFrame:
    """Return triples whose pairs are all frequent, with ``support_count`` and ``is_frequent``.

    These are the candidates an Apriori-style search must count, including those with zero support.
    """
    levels = mine_frequent_itemsets(basket_items, max_size=2)
    pairs = levels.filter("size = 2")
    extensions = _group_last_items_by_prefix(pairs)
    second_extensions = extensions.selectExpr(
        "segment", "prefix[0] AS second", "last_items AS of_second"
    )
    first_extensions = extensions.selectExpr("*", "explode(last_items) AS second")
    candidates = materialize(
        skew_join(first_extensions, second_extensions, ["segment", "second"])
        .selectExpr("*", "explode(array_intersect(last_items, of_second)) AS third")
        .selectExpr("segment", "array(prefix[0], second, third) AS items"),
        "candidate-triples",
    )
    totals = ["support_count"]
    frontier = _init_frontier(
        basket_items.selectExpr("*", "1L AS support_count"), levels, totals
    )
    support_counts = _aggregate_itemsets(
        _advance_frontier(frontier, pairs, totals), _extend_prefix(), totals
    )
    return candidates.join(support_counts, ["segment", "items"], "left").selectExpr(
        "segment",
        "items",
        "coalesce(support_count, 0) AS support_count",
        "coalesce(support_count >= min_support, false) AS is_frequent",
    )


def count_itemsets_per_level(itemsets: DataFrame) -> DataFrame:
    """Return ``itemset_count`` per segment and size; ``is_deepest`` flags a segment's max size."""
    return (
        itemsets.groupBy("segment", "size")
        .agg(F.count("*").alias("itemset_count"))
        .groupBy("segment")
        .agg(expr("collect_list(struct(size, itemset_count)) AS sizes"))
        .selectExpr("segment", "inline(sizes)", "array_max(sizes.size) AS deepest")
        .selectExpr("segment", "size", "itemset_count", "size = deepest AS is_deepest")
    )


def find_closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return itemsets with no superset of equal support; ``is_maximal`` means no frequent superset.

    Support is anti-monotone, so it is enough to check supersets with one more item.
    """
    supersets = (
        itemsets.select("segment", inline(leave_one_out("items")), "support_count")
        .groupBy("segment", col("rest").alias("items"))
        .agg(F.max("support_count").alias("superset_support"))
    )
    return (
        itemsets.join(supersets, ["segment", "items"], "left")
        .filter("NOT superset_support <=> support_count")
        .selectExpr(*itemsets.columns, "superset_support IS NULL AS is_maximal")
    )


def contained_sets(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Pair each basket with each of its segment's ``itemsets`` that it contains, as ``subset``.

    Both inputs have ``segment`` and sorted ``items``. Prefixes are matched one item at a time, so
    a basket is never joined to an itemset whose prefix it does not contain.
    """
    prefixes_sql = "explode(transform(items, (item, place) -> slice(items, 1, place + 1))) AS items"
    extensions = _group_last_items_by_prefix(
        itemsets.selectExpr("segment", prefixes_sql).distinct()
    )
    extensions = materialize(extensions, "set-prefixes")
    (depth,) = extensions.selectExpr("zeroifnull(max(size(prefix))) + 1").first()
    frontier = baskets.selectExpr("*", _EMPTY_PREFIX)
    levels = []
    for _ in range(depth):
        matched = skew_join(frontier, extensions, ["segment", "prefix"])
        extended = matched.withColumn("tail", array_intersect("last_items", "items"))
        extended = extended.select(*baskets.columns, _extend_prefix().alias("prefix"))
        frontier = materialize(extended, "contained-sets")
        levels.append(frontier)
    full_itemsets = itemsets.selectExpr("segment", "items AS prefix").distinct()
    full_matches = skew_join(
        union_all(levels), full_itemsets, ["segment", "prefix"], "left_semi"
    )
    return full_matches.selectExpr(*baskets.columns, "prefix AS subset")
