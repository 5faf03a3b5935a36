"""The undirected friend graph and its metrics.

Users get integer vertex ids once, so iterations shuffle integers instead of user ids. Every join
on the edges uses ``operators.skew`` and every step ends in a partial aggregate, so even a user
connected to a third of the graph is spread across tasks. State is checkpointed to shared storage.
"""

import math
from functools import cached_property
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id

from mainstreet.frames import union_all
from mainstreet.operators.skew import SkewedSide, avg_rows_per_partition, skew_join
from mainstreet.sources.scratch import LoopState, materialize

# Iterations that run as one query plan before the state is checkpointed and tested for convergence.
CHECKPOINT_INTERVAL = 5
# Maximum hops from a vertex to its representative. At 3, a pass cuts a long path to about 1/4.
MERGE_RADIUS = 3

_BOTH_DIRECTIONS = "stack(2, src, dst, dst, src) AS (src, dst)"


def relabel(
    edges: DataFrame, labels: DataFrame, shard_rows: int | None = None
) -> DataFrame:
    """Replace both endpoints of each edge using the ``(vertex, label)`` mapping in ``labels``."""
    relabelled = edges
    for endpoint in ("src", "dst"):
        labelled = SkewedSide(relabelled, [endpoint], edges, shard_rows).join(
            labels.toDF(endpoint, "_label")
        )
        relabelled = labelled.drop(endpoint).withColumnRenamed("_label", endpoint)
    return relabelled


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate ``(src, dst)`` edges, drop self-loops and emit each edge in both directions."""
    canonical_edges = edges.filter("src != dst").selectExpr(
        "least(src, dst)", "greatest(src, dst)"
    )
    return canonical_edges.toDF("src", "dst").distinct().selectExpr(_BOTH_DIRECTIONS)


class FriendGraph:
    """Undirected graph with an edge between two distinct known users if either lists the other.

    ``users`` holds ``(user_id, vertex)``, with vertex ids assigned in user id order. ``arcs`` holds
    each edge once in each direction, as ``(src, dst)``.
    """

    def __init__(self, user_table: DataFrame, user_friend: DataFrame):
        sorted_users = user_table.select("user_id").orderBy("user_id")
        vertices = sorted_users.withColumn("vertex", monotonically_increasing_id())
        self.users = materialize(vertices, "vertices")
        directed_edges = relabel(
            user_friend.selectExpr("user_id AS src", "friend AS dst"), self.users
        )
        self.arcs = materialize(symmetrize_edges(directed_edges), "arcs")

    @cached_property
    def degrees(self) -> DataFrame:
        """``(vertex, degree)`` for users with at least one edge."""
        return materialize(
            self.arcs.groupBy("src").count().toDF("vertex", "degree"), "degrees"
        )

    def arcs_with_loops(self) -> DataFrame:
        """Return the edges plus a self-loop for each non-isolated vertex.

        The self-loop carries a vertex's own state forward, avoiding a second join per iteration.
        """
        return self.arcs.unionByName(
            self.degrees.selectExpr("vertex AS src", "vertex AS dst")
        )

    def per_user(self, *metric_dfs: DataFrame) -> DataFrame:
        """Left-join all users to ``metric_dfs``, each of which has at most one row per vertex."""
        result = self.users
        for metric_df in metric_dfs:
            result = result.join(metric_df, "vertex", "left")
        return result

    def named_groups(self, labels: DataFrame, prefix: str) -> DataFrame:
        """Return each user's group as ``<prefix>_id`` (its smallest user id) and ``<prefix>_size``.

        ``labels`` holds ``(vertex, label)``; an unlabelled user forms a singleton group.
        """
        labelled = self.per_user(labels).selectExpr(
            "user_id", "coalesce(label, vertex) AS label"
        )
        labelled = materialize(labelled, "groups")
        groups = labelled.groupBy("label").agg(
            F.min("user_id").alias(f"{prefix}_id"), F.count("*").alias(f"{prefix}_size")
        )
        return skew_join(labelled, groups, ["label"]).drop("label")


def _label_by_min_hash(edges: DataFrame, seed: int, shard_rows: int) -> DataFrame:
    """Label each vertex with the vertex that has the smallest hash within ``MERGE_RADIUS`` hops."""
    min_hash_label = expr(f"min_by(label, xxhash64(label, {seed})) AS label")
    candidates = edges.selectExpr("src AS vertex", "explode(array(src, dst)) AS label")
    skewed_edges = SkewedSide(edges, ["src"], shard_rows=shard_rows)
    for _ in range(MERGE_RADIUS - 1):
        propagated = skewed_edges.join(
            candidates.groupBy("vertex").agg(min_hash_label).toDF("src", "label")
        )
        candidates = propagated.selectExpr(
            "explode(array(src, dst)) AS vertex", "label"
        )
    return candidates.groupBy("vertex").agg(min_hash_label)


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(vertex, label)`` for the endpoints of symmetric ``edges``, labelled by component.

    Each pass contracts vertices with the same nearby representative. This shrinks any graph by a
    constant factor, so the number of passes is logarithmic in its size, regardless of diameter
    (Lacki, Mirrokni and Wlodarczyk, 2018). Each label is the id of a vertex in the component.
    """
    checkpoint = LoopState("contracted-arcs")
    label_maps = []
    shard_rows = avg_rows_per_partition(edges)
    while not label_maps or not edges.isEmpty():
        label_maps.append(
            materialize(
                _label_by_min_hash(edges, len(label_maps), shard_rows), "merges"
            )
        )
        edges = checkpoint.save(
            symmetrize_edges(
                relabel(edges.filter("src < dst"), label_maps[-1], shard_rows)
            )
        )
    return resolve_final_labels(label_maps, shard_rows)


def components(graph: FriendGraph) -> DataFrame:
    """Return each user's connected component as ``(user_id, component_id, component_size)``."""
    return graph.named_groups(find_connected_components(graph.arcs), "component")


def resolve_final_labels(
    label_maps: list[DataFrame], shard_rows: int | None = None
) -> DataFrame:
    """Compose successive ``(vertex, label)`` mappings to get each vertex's final label.

    The mappings get smaller, so composing them in reverse order joins the largest only once.
    """
    labels = label_maps[-1]
    for label_map in reversed(label_maps[:-1]):
        skewed_labels = SkewedSide(label_map, ["label"], shard_rows=shard_rows)
        joined = skewed_labels.join(labels.toDF("label", "later"), "left")
        labels = joined.selectExpr("vertex", "coalesce(later, label) AS label")
    return labels


def _relative_error_bound(state: DataFrame, damping: float) -> float:
    """Return an upper bound on the relative error of any ``due`` value.

    A residual of 1 in every equation gives each value an error equal to itself; a residual of the
    vertex's degree gives an error of ``degree / (1 - damping)``. The bound covers the actual
    residuals with a mix of the two, so large absolute errors at hubs do not delay convergence.
    """
    (min_rank_per_edge,) = state.selectExpr("greatest(min(old / degree), 0)").first()
    scale_sql = f"1 + {(1 - damping) * min_rank_per_edge}D * degree"
    (max_residual,) = state.selectExpr(
        f"zeroifnull(max(abs(due - old) / ({scale_sql})))"
    ).first()
    return 2 * max_residual / (1 - max_residual) if max_residual < 1 else math.inf


def influence(
    graph: FriendGraph, damping: float = 0.85, tolerance: float = 0.004
) -> DataFrame:
    """Compute PageRank as ``(user_id, degree, score)``. Scores sum to 1.

    The scores are proportional to the solution of ``x = 1 + damping * (sum of x / degree over the
    neighbours)``, each with a relative error of at most ``tolerance``. Edges are undirected, so
    Chebyshev acceleration applies and needs about a quarter of the steps of power iteration: the
    next ``x`` is a weighted sum of the right-hand side, ``due``, and ``x`` from two steps earlier.
    """
    initial_rank = f"{1 / (1 - damping)}D"
    state = graph.degrees.selectExpr(
        "vertex AS src", "degree", f"{initial_rank} AS x", f"{initial_rank} AS old"
    )
    agg_exprs = [
        expr("count(*) - 1 AS degree"),
        expr(f"1 + {damping}D * sum(x / degree) FILTER (WHERE src != dst) AS due"),
        expr("max(x) FILTER (WHERE src = dst) AS own"),
        expr("max(old) FILTER (WHERE src = dst) AS older"),
    ]
    checkpoint, weight = LoopState("influence"), 1.0
    with SkewedSide(graph.arcs_with_loops(), ["src"]) as edges:
        for iteration in count(1):
            next_rank_sql = f"older + {weight}D * (due - older) AS x"
            aggregated = edges.join(state.drop("due")).groupBy("dst").agg(*agg_exprs)
            state = aggregated.selectExpr(
                "dst AS src", "degree", next_rank_sql, "own AS old", "due"
            )
            weight = 1 / (1 - damping**2 * (2 if iteration == 1 else weight) / 4)
            if iteration % CHECKPOINT_INTERVAL == 0:
                state = checkpoint.save(state)
                if _relative_error_bound(state, damping) <= tolerance:
                    break
    # Isolated users have rank 1, and every iteration preserves the initial mean rank of the rest.
    total_rank = graph.users.count() + graph.degrees.count() * damping / (1 - damping)
    return graph.per_user(state.withColumnRenamed("src", "vertex")).selectExpr(
        "user_id",
        "zeroifnull(degree) AS degree",
        f"coalesce(due, 1) / {total_rank}D AS score",
    )


def find_nearest_source(graph: FriendGraph, sources: DataFrame) -> DataFrame:
    """Find each user's nearest user in ``sources``, returning ``(user_id, hops, source_id)``.

    Ties are broken by the smallest source id. Both values are null if no source is reachable.
    The breadth-first search expands one layer per iteration. An edge can lead back at most one
    layer, so older layers are excluded from later shuffles.
    """
    source_vertices = graph.users.join(
        sources.select("user_id").distinct(), "user_id", "left_semi"
    )
    layers = [
        materialize(
            source_vertices.selectExpr("vertex", "0 AS hops", "vertex AS source"),
            "layers",
        )
    ]
    nearest_source = expr("min(struct(hops + int(src != dst) AS hops, source)) AS best")
    with SkewedSide(graph.arcs_with_loops(), ["src"]) as edges:
        for start_hops in count(0, CHECKPOINT_INTERVAL):
            active = layers[-1].filter(f"hops >= {start_hops - 1}")
            for hops in range(start_hops, start_hops + CHECKPOINT_INTERVAL):
                messages = edges.join(active.withColumnRenamed("vertex", "src"))
                messages = messages.filter(f"src = dst OR hops = {hops}")
                active = (
                    messages.groupBy("dst")
                    .agg(nearest_source)
                    .selectExpr("dst AS vertex", "best.*")
                )
            layers.append(materialize(active.filter(f"hops > {start_hops}"), "layers"))
            if (
                layers[-1]
                .filter(f"hops = {start_hops + CHECKPOINT_INTERVAL}")
                .isEmpty()
            ):
                break
    distances = skew_join(
        union_all(layers), graph.users.toDF("source_id", "source"), ["source"]
    )
    return graph.per_user(distances).select("user_id", "hops", "source_id")


def count_triangles(graph: FriendGraph) -> DataFrame:
    """Return ``(user_id, degree, triangle_count, clustering)``; clustering is null below degree 2.

    Each edge is oriented from its lower-degree endpoint. This bounds the out-degree by the square
    root of the number of directed edges and avoids enumerating a hub's neighbour pairs. Each edge
    is shuffled with only the neighbours that rank above both of its endpoints.
    """
    edges = graph.arcs
    for endpoint in ("src", "dst"):
        edges = skew_join(
            edges,
            graph.degrees.toDF(endpoint, f"{endpoint}_degree"),
            [endpoint],
            like=graph.arcs,
        )
    oriented_edges = edges.filter(
        "src_degree < dst_degree OR (src_degree = dst_degree AND src < dst)"
    )
    sorted_neighbours = expr(
        "sort_array(collect_list(struct(dst_degree, dst))).dst AS above"
    )
    adjacency = materialize(
        oriented_edges.groupBy("src").agg(sorted_neighbours), "upward"
    )
    candidates = adjacency.selectExpr(
        "*", "posexplode(slice(above, 1, size(above) - 1)) AS (place, dst)"
    )
    candidates = candidates.selectExpr(
        "src", "dst", "slice(above, place + 2, size(above)) AS above"
    )
    triangle_vertices = (
        skew_join(candidates, adjacency.toDF("dst", "above_dst"), ["dst"])
        .selectExpr("src", "dst", "explode(array_intersect(above, above_dst)) AS third")
        .selectExpr("explode(array(src, dst, third)) AS vertex")
    )
    return graph.per_user(
        graph.degrees, triangle_vertices.groupBy("vertex").count()
    ).selectExpr(
        "user_id",
        "zeroifnull(degree) AS degree",
        "zeroifnull(count) AS triangle_count",
        "try_divide(zeroifnull(count), double(degree) * (degree - 1) / 2) AS clustering",
    )
