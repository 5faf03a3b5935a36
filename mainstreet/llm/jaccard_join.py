"""An exact n-gram Jaccard self-join by recursive partitioning of the metric space.

Texts are deduplicated first. Each candidate component of their sets (``shingles``) is a region.
Spark recursively splits regions too large for one task around pivots, and splitting continues
inside the tasks (``voronoi``). A region that a few pivots cannot split is partitioned into tiles of
bounded size, which use many pivots. Tasks return link counts and a spanning forest instead of the
pairs, so the output stays linear in the number of documents.
"""

import math
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    length,
    sha2,
    unhex,
    xxhash64,
)

from mainstreet.frames import union_all
from mainstreet.llm import voronoi
from mainstreet.llm.batches import to_list_array, from_list_array
from mainstreet.llm.corpus import (
    attach_results,
    skew_join,
    private_name,
    row_key,
    stored,
    text_bytes,
    total,
)
from mainstreet.llm.shingles import (
    SimilarityConfig,
    find_candidate_components,
    shingle_sets,
)
from mainstreet.operators.graph import find_connected_components, symmetrize_edges
from mainstreet.operators.ranking import top_per_group

BLOCK_BYTES = 4 << 20
# Task capacity in weighted sets: each set counts once per 512 shingles, and at least once.
MAX_SETS_PER_TASK = 2048
_SET_WEIGHT_EXPR = "greatest(size(shingles) / 512, 1)"

_MEMBER_COLUMNS = ("region", "vertex", "copies", "marks", "shingles")
# The two lowest bits of the marks bitmask encode the tile side, followed by one bit per level.
_TILE_BITS = 2
_MAX_LEVELS = 40


def _assign_voronoi_cells(
    members: pa.Table, pivots: pa.Table, threshold: Fraction
) -> pa.Table:
    home_cells, membership = np.empty(0, np.int64), []
    if len(members):
        pivot_sets = from_list_array(pivots.sort_by("position")["shingles"])
        home_cells, membership = voronoi.regions(
            from_list_array(members["shingles"]), pivot_sets, threshold
        )
    cells = to_list_array([np.flatnonzero(row) for row in membership], np.int64)
    return members.append_column("home", pa.array(home_cells)).append_column(
        "cells", cells
    )


def _assign_tiles(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Partition unsplit regions into tiles of one or two hash buckets (``part``).

    A set is replicated only to buckets containing one of its rarest shingles, as every match must
    contain one. Each set in a sparse region therefore gets few tiles, regardless of region size.
    """
    join_keys = ["region", "shingle"]
    prefixes = members.select("region", "vertex", "part").join(
        sets["vertex", "rarest"], "vertex"
    )
    postings = stored(
        prefixes.select("*", explode("rarest").alias("shingle")).drop("rarest"), "held"
    )
    inverted_index = stored(
        postings.groupBy(*join_keys).agg(collect_set("part").alias("others")), "holders"
    )
    grouped = skew_join(postings, inverted_index, join_keys).groupBy("region", "vertex")
    candidates = grouped.agg(
        array_distinct(flatten(collect_set("others"))).alias("others")
    )
    tile_expr = "concat(region, '/', least(part, other), 'x', greatest(part, other))"
    side_expr = "CASE WHEN part < other THEN 1 WHEN part > other THEN 2 ELSE 0 END"
    return (
        members.join(candidates, ["region", "vertex"])
        .withColumn("other", explode("others"))
        .withColumns({"region": expr(tile_expr), "marks": expr(f"marks | {side_expr}")})
        .select(*_MEMBER_COLUMNS)
    )


def _split_large_regions(
    members: DataFrame, level: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return the Voronoi subregions of large regions, and the sets of those that do not shrink.

    ``parts`` is a region's number of hash buckets, half a task each; ``part`` is a set's bucket.
    """
    members = members.withColumn(
        "part", expr(f"pmod(xxhash64(vertex, {level}), parts)")
    )
    hash_order = [xxhash64("vertex", "region"), col("vertex")]
    pivots = top_per_group(members, ["region"], hash_order, voronoi.PIVOTS).selectExpr(
        "region AS around",
        "explode(sequence(0, parts - 1)) AS for_part",
        "position",
        "shingles",
    )
    schema = members.selectExpr(
        "*", "bigint(NULL) AS home", "array(bigint(NULL)) AS cells"
    ).schema
    assigned = (
        members.groupBy("region", "part")
        .cogroup(stored(pivots, "pivots").groupBy("around", "for_part"))
        .applyInArrow(
            lambda bucket, bucket_pivots: _assign_voronoi_cells(
                bucket, bucket_pivots, threshold
            ),
            schema,
        )
    )
    assigned = stored(assigned, "placed-sets")
    cell_members = assigned.withColumn("cell", explode("cells"))
    cell_sizes = cell_members.groupBy("region", "cell").agg(
        expr("double(count(*)) AS sets"), expr("count_if(cell = home) AS at_home")
    )
    reduces_pairs = (
        f"sum(sets * sets) <= {voronoi.MAX_PAIRS_LEFT} * pow(sum(at_home), 2)"
    )
    split_flags = cell_sizes.groupBy("region").agg(
        expr(f"{reduces_pairs} AND {level < _MAX_LEVELS} AS gains")
    )
    split_regions = stored(
        split_flags.filter("gains").select("region"), "split-regions"
    )

    replica_bit = f"if(cell = home, 0, {1 << (_TILE_BITS + level)}L)"
    children = skew_join(
        cell_members, split_regions, ["region"], "left_semi"
    ).withColumns(
        {
            "region": expr("concat(region, '/', cell)"),
            "marks": expr(f"marks | {replica_bit}"),
        }
    )
    return children.select(*_MEMBER_COLUMNS), skew_join(
        assigned, split_regions, ["region"], "left_anti"
    )


def partition_into_regions(
    sets: DataFrame, threshold: Fraction, task_sets: int
) -> DataFrame:
    """Split candidate components until each region fits one task, and return the region members."""
    members = sets.join(find_candidate_components(sets), "vertex").selectExpr(
        "string(island) AS region", "vertex", "copies", "0L AS marks", "shingles"
    )
    finished = []
    for level in count():
        members = stored(members, "regions")
        num_buckets = expr(f"ceil(2 * sum({_SET_WEIGHT_EXPR}) / {task_sets}) AS parts")
        large_regions = stored(
            members.groupBy("region").agg(num_buckets).filter("parts > 2"),
            "large-regions",
        )
        if large_regions.isEmpty():
            return union_all([*finished, members])
        finished.append(skew_join(members, large_regions, ["region"], "left_anti"))
        to_split = stored(
            skew_join(members, large_regions, ["region"]), "large-region-sets"
        )
        members, unsplit = _split_large_regions(to_split, level, threshold)
        finished.append(_assign_tiles(unsplit, sets))


def _join_region(members: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each matched set's count of linked documents and component root within the region."""
    vertices, copies, marks = (
        members[name].to_numpy() for name in ("vertex", "copies", "marks")
    )
    link_counts = np.zeros(len(members), np.int64)
    roots = np.arange(len(members))
    for member, neighbors in voronoi.find_similar_pairs(
        from_list_array(members["shingles"]), marks, threshold
    ):
        link_counts[member] += copies[neighbors].sum()
        link_counts[neighbors] += copies[member]
        should_merge = np.zeros(len(members), bool)
        should_merge[roots[neighbors]] = True
        roots[should_merge[roots]] = roots[member]
    result = pa.table(
        {"vertex": vertices, "partners": link_counts, "root": vertices[roots]}
    )
    return result.filter(link_counts > 0)


def _cluster_similar_sets(
    sets: DataFrame, threshold: Fraction, task_sets: int
) -> DataFrame:
    """Return ``(vertex, label, partners)`` for each matched set.

    ``label`` is its connected component, and ``partners`` counts linked documents with other texts.
    """
    links = partition_into_regions(sets, threshold, task_sets).groupBy("region")
    links = links.applyInArrow(
        lambda region: _join_region(region, threshold),
        "vertex long, partners long, root long",
    )
    links = stored(links, "region-links")
    forest = stored(
        symmetrize_edges(links.selectExpr("vertex AS src", "root AS dst")),
        "link-forest",
    )
    link_counts = links.groupBy("vertex").agg(F.sum("partners").alias("partners"))
    return find_connected_components(forest).join(link_counts, "vertex")


def jaccard_join(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.75,
    task_sets: int = MAX_SETS_PER_TASK,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster near-duplicates; add ``n_shingles``, ``n_links``, ``component_id`` and ``is_first``.

    Each document becomes a set of distinct shingles of ``shingle_size`` words, with A-Z lowercased.
    A shorter text is one shingle, and a text without words has an empty set and no links. Two rows
    are linked if their Jaccard similarity is at least ``threshold``, which includes duplicate texts
    and rows. Shingles are compared by 64-bit hash. ``component_id`` is the smallest id in the row's
    connected component. ``is_first`` flags exactly one row per component: the first by id.
    """
    config = SimilarityConfig(
        shingle_size, Fraction(threshold).limit_denominator(1_000_000)
    )
    digest = unhex(sha2("bytes", 256)).alias("digest")
    texts = docs.select(row_key().alias("key"), text_bytes().alias("bytes"))
    rows = stored(
        texts.select("key", digest, length("bytes").alias("length")), "text-digests"
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        math.ceil(total(rows, col("length") + 64) / block_bytes), parallelism
    )
    distinct_texts = (
        texts.groupBy("bytes").agg(F.count("*").alias("copies")).select("*", digest)
    )
    sets = stored(shingle_sets(distinct_texts, config, num_blocks), "shingle-sets")

    clusters = _cluster_similar_sets(sets, config.threshold, task_sets)
    by_text = sets.join(clusters, "vertex", "left").selectExpr(
        "digest",
        "n_shingles",
        "if(n_shingles > 0, copies - 1 + zeroifnull(partners), 0) AS n_links",
        "coalesce(label, vertex) AS label",
    )
    by_row = skew_join(rows, stored(by_text, "text-groups"), ["digest"]).drop(
        "digest", "length"
    )
    by_row = stored(by_row.distinct(), "document-groups")
    min_keys = by_row.groupBy("label").agg(
        F.min("key").alias("first"), F.min("key.id").alias("id")
    )
    results = skew_join(by_row, min_keys, ["label"]).selectExpr(
        "key",
        "n_shingles",
        "n_links",
        "if(n_shingles > 0, id, key.id) AS component_id",
        "n_shingles = 0 OR key = first AS is_first",
    )
    dup_index_col = private_name("twin")
    joined = attach_results(docs, row_key(), results, dup_index_col)
    return joined.withColumn(
        "is_first", expr(f"is_first AND {dup_index_col} = 0")
    ).drop(dup_index_col)
