"""Exact co-occurrence counts for item pairs, robust to very wide baskets.

A basket of w items contains w * (w - 1) / 2 pairs, nearly all infrequent when w is large. With a
minimum support of m, each item's m - 1 widest baskets are therefore skipped during candidate
generation: every frequent pair is still generated by another basket. These *deferred* baskets are
only used to verify the candidate pairs by lookup. This is the prefix filter of Chaudhuri, Ganti and
Kaushik (2006). The remaining items of a wide basket are split into blocks and counted separately.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    collect_list,
    count,
    desc,
    explode,
    expr,
    sort_array,
)

from mainstreet.functions.arrays import elements_after
from mainstreet.operators.ranking import top_per_group
from mainstreet.operators.skew import skew_join
from mainstreet.sources.scratch import materialize

ITEMS_PER_BLOCK = 500


def _blocks(basket_items: DataFrame) -> DataFrame:
    block = expr("pmod(xxhash64(item), block_count) AS block")
    items = sort_array(collect_list("item")).alias("items")
    return basket_items.groupBy("basket", "block_count", block).agg(items)


def _pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    """Generate the pairs within each distinct block, weighted by how often the block occurs."""
    weighted_blocks = (
        blocks.filter("size(items) > 1")
        .groupBy("items")
        .agg(count("*").alias("weight"))
    )
    return weighted_blocks.selectExpr(
        "*", "posexplode(items) AS (place, item_1)"
    ).select(
        "item_1", explode(elements_after("items", "place")).alias("item_2"), "weight"
    )


def _pairs_across_blocks(blocks: DataFrame) -> DataFrame:
    """Generate cross-block item pairs, using one group for each pair of blocks in a basket."""
    block_pair_keys = ["basket", "low", "high"]
    num_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        blocks.selectExpr("*", "explode(sequence(0, block_count - 1)) AS other")
        .filter("block != other")
        .selectExpr("*", "least(block, other) AS low", "greatest(block, other) AS high")
        # An explicit partition count stops AQE from coalescing these small but expensive groups.
        .repartition(num_partitions, *block_pair_keys)
        .groupBy(*block_pair_keys)
        .agg(collect_list("items").alias("sides"))
        .selectExpr("explode(sides[0]) AS one", "get(sides, 1) AS others")
        .selectExpr("one", "explode(others) AS other")
        .selectExpr(
            "least(one, other) AS item_1",
            "greatest(one, other) AS item_2",
            "1L AS weight",
        )
    )


def _sum_pair_weights(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_1", "item_2").agg(F.sum("weight").alias("support_count"))


def _add_deferred_counts(
    counts: DataFrame,
    deferred_items: DataFrame,
    wide_basket_items: DataFrame,
    min_support: int,
) -> DataFrame:
    """Add each candidate pair's support from the baskets that were deferred for either item."""
    deferred_baskets = materialize(
        deferred_items.groupBy("item").agg(collect_list("basket")), "deferred"
    )
    counts = materialize(counts, "proposed-pairs")
    for item_col in ("item_1", "item_2"):
        counts = skew_join(
            counts,
            deferred_baskets.toDF(item_col, f"{item_col}_deferred"),
            [item_col],
            "left",
        )
    deferred_sql = "array_union(coalesce(item_1_deferred, array()), coalesce(item_2_deferred, array()))"
    candidates = materialize(
        counts.selectExpr(
            "item_1", "item_2", "support_count AS weight", f"{deferred_sql} AS unasked"
        ).filter(f"weight + size(unasked) >= {min_support}"),
        "hopeful-pairs",
    )
    matches = candidates.selectExpr("item_1", "item_2", "explode(unasked) AS basket")
    for item_col in ("item_1", "item_2"):
        item_lookup = wide_basket_items.selectExpr("basket", f"item AS {item_col}")
        matches = skew_join(matches, item_lookup, ["basket", item_col], "left_semi")
    matches = matches.selectExpr("item_1", "item_2", "1L AS weight")
    return _sum_pair_weights(candidates.drop("unasked").unionByName(matches))


def count_frequent_pairs(
    basket_items: DataFrame,
    min_support: int = 1,
    items_per_block: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Return ``(item_1, item_2, support_count)`` for pairs in at least ``min_support`` baskets.

    ``basket_items`` must contain distinct, non-null ``(basket, item)`` rows. ``item_1`` is the
    smaller item.
    """
    basket_items = materialize(basket_items.select("basket", "item"), "members")
    widths = basket_items.groupBy("basket").agg(count("*").alias("width"))
    widths = materialize(widths.filter(f"width > {items_per_block}"), "wide-baskets")
    if widths.isEmpty():
        counts = _sum_pair_weights(
            _pairs_within_blocks(
                _blocks(basket_items.selectExpr("*", "1L AS block_count"))
            )
        )
        return counts.filter(f"support_count >= {min_support}")

    narrow_basket_items = skew_join(basket_items, widths, ["basket"], "left_anti")
    wide_basket_items = materialize(
        skew_join(basket_items, widths, ["basket"]), "wide-members"
    )
    deferred_items = top_per_group(
        wide_basket_items, ["item"], [desc("width"), asc("basket")], min_support - 1
    )
    prefix_items = wide_basket_items.join(
        deferred_items, ["basket", "item"], "left_anti"
    )
    wide_blocks = _blocks(
        _with_block_count(materialize(prefix_items, "proposing"), items_per_block)
    )
    blocks = _blocks(
        narrow_basket_items.selectExpr("*", "1L AS block_count")
    ).unionByName(wide_blocks)
    counts = _sum_pair_weights(
        _pairs_within_blocks(blocks).unionByName(_pairs_across_blocks(wide_blocks))
    )
    if min_support > 1:
        counts = _add_deferred_counts(
            counts, deferred_items, wide_basket_items, min_support
        )
    return counts.filter(f"support_count >= {min_support}")


def _with_block_count(basket_items: DataFrame, items_per_block: int) -> DataFrame:
    block_count = ceil(count("*") / items_per_block).alias("block_count")
    return skew_join(
        basket_items, basket_items.groupBy("basket").agg(block_count), ["basket"]
    )
