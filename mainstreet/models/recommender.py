"""Recommend businesses that a user may review next, based on review co-occurrence.

A user transitions from a business either to one of its *neighbours* or to any unreviewed business,
in proportion to its popularity. Neighbours are businesses that appear close together in users'
review histories. A user's score for a business is this transition probability, averaged over the
businesses that they have reviewed.

The exact top-k is computed from prefixes of the popularity ranking and the neighbour lists, which
are scanned only as deep as they can still change a user's result. Only the few candidates that can
still reach the top-k are looked up beyond that depth. The cost therefore scales with the number of
reviews rather than with users times businesses.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    col,
    desc,
    expr,
    lead,
    lit,
    monotonically_increasing_id,
)

from mainstreet.frames import compute_task_count, union_all
from mainstreet.operators.ranking import (
    replicate_rows,
    top_per_group,
    with_running_total,
)
from mainstreet.operators.skew import grid_join, rows_per_task, skew_join
from mainstreet.sources.scratch import materialize

FIRST_DEPTH = 16
# Spark applies the per-user window limit before the shuffle only for limits of up to 1,000.
MAX_RUNNERS_UP = 512
# Bytes a task needs to aggregate and rank one user-business candidate row.
OFFER_BYTES = 200
# Inflate upper bounds by this factor so that rounding errors cannot push a score above them.
ROUNDING_MARGIN = 1 + 1e-9


def _deterministic_sum(name: str) -> Column:
    """Sum doubles as decimals, so that row order and partitioning cannot affect ties."""
    return expr(f"double(sum(CAST({name} AS decimal(28, 18)))) AS {name}")


def _count_cooccurrences(history: DataFrame, window_size: int) -> DataFrame:
    """Count how often two businesses are at most ``window_size`` reviews apart in a user's history.

    Long histories are split into chunks, each overlapping the next by ``window_size`` reviews.
    """
    chunk_size = max(rows_per_task(history.sparkSession), window_size)
    order = [col("first_time"), col("business_id")]
    primary_chunk, overlap_chunk = (
        f"greatest(step - {offset}, 0) DIV {chunk_size}"
        for offset in (1, 1 + window_size)
    )
    window = Window.partitionBy("user_id", "stretch").orderBy("step")
    following = [
        lead("business_id", offset).over(window) for offset in range(1, window_size + 1)
    ]
    return (
        with_running_total(history, order, lit(1), "step", keys=["user_id"])
        .selectExpr(
            "*", f"explode(sequence({overlap_chunk}, {primary_chunk})) AS stretch"
        )
        .withColumn("following", array_compact(array(*following)))
        .filter(f"stretch = {primary_chunk}")
        .selectExpr("business_id AS one", "explode(following) AS other")
        .groupBy(expr("least(one, other) AS low"), expr("greatest(one, other) AS high"))
        .count()
        .selectExpr(
            "stack(2, low, high, high, low) AS (business_id, neighbour)", "count"
        )
    )


def _with_surrogate_key(rows: DataFrame, name: str) -> DataFrame:
    """Add a monotonically increasing id column ``name``, materialized to keep the ids stable."""
    return materialize(
        rows.withColumn(name, monotonically_increasing_id()), f"{name}-numbers"
    )


def _select_top_candidates(
    candidates: DataFrame, count: int, *extra_keys: str
) -> DataFrame:
    scored = candidates.withColumn("score", expr("base + double(pull) / reviewed"))
    return top_per_group(
        scored, ["member", *extra_keys], [desc("score"), asc("business")], count
    )


def _can_reach_threshold_sql(score: str) -> str:
    return f"({score} + double(slack) / reviewed) * {ROUNDING_MARGIN}D >= bar"


@dataclass(frozen=True)
class _TopKSearch:
    """Search for each user's top ``count`` businesses, using integer surrogate keys.

    ``member`` is the user key. ``ranking`` has ``(rank, business, popularity)``. ``lists`` holds
    the neighbours of each ``source`` with their transition probability (``pull``), rank (``place``)
    and ``popularity``. A candidate's ``base`` is the popularity component of its score. A user's
    ``slack`` is an upper bound on the ``pull`` that their unread list entries can add to any
    business, or null once all entries have been read.
    """

    ranking: DataFrame
    lists: DataFrame
    count: int

    def _with_reach(
        self, users: DataFrame, unread_lists: DataFrame, depth: int
    ) -> DataFrame:
        """Add each user's ``slack``, scan limits and shard count for this depth."""
        slack = unread_lists.groupBy("member").agg(F.sum("pull").alias("slack"))
        # Scanning to this rank covers at least ``count`` businesses the user has not reviewed.
        last_rank = f"reviewed + {self.count} + IF(slack IS NULL, 0, {depth})"
        users_with_bounds = (
            users.join(slack, "member", "left")
            .selectExpr("*", f"{last_rank} AS last_rank")
            .selectExpr("*", f"last_rank + reviewed * {depth + 1} AS most_offers")
            .selectExpr(
                "*",
                f"ceil(most_offers / {rows_per_task(users.sparkSession)}) AS shards",
            )
        )
        return materialize(users_with_bounds, "users")

    def _candidates(
        self, history: DataFrame, users: DataFrame, depth: int
    ) -> DataFrame:
        """Return the unreviewed businesses in the list prefixes, with their partial ``pull`` sums.

        Rows are partitioned by user, and also by ``shard`` if a user has too many for one task.
        """
        popular = skew_join(
            replicate_rows(users, "last_rank", "rank"), self.ranking, ["rank"]
        )
        visits = skew_join(history, users, ["member"])
        neighbours = skew_join(
            visits, self.lists.filter(f"place <= {depth}"), ["source"], like=history
        )
        user_cols = ("member", "reviewed", "slack", "shards")
        base_score = "elsewhere * popularity AS base"
        candidate_dfs = [
            popular.selectExpr(*user_cols, "business", base_score, "NULL AS pull"),
            neighbours.selectExpr(*user_cols, "business", base_score, "pull"),
            visits.selectExpr(
                *user_cols, "source AS business", "NULL AS base", "NULL AS pull"
            ),
        ]
        spark = users.sparkSession
        max_rows = users.agg(F.sum("most_offers")).first()[0] or 0
        num_partitions = max(
            compute_task_count(spark, OFFER_BYTES * max_rows),
            spark.sparkContext.defaultParallelism,
        )
        return (
            union_all(candidate_dfs)
            .withColumn("shard", expr("pmod(xxhash64(business), shards)"))
            .repartition(num_partitions, "member", "shard")
            .groupBy(*user_cols, "shard", "business")
            .agg(
                expr("IF(count(base) = count(*), max(base), NULL) AS base"),
                expr("zeroifnull(sum(pull)) AS pull"),
            )
            .filter("base IS NOT NULL")
        )

    def _shortlist(self, candidates: DataFrame, length: int) -> DataFrame:
        """Filter each user's top ``length`` candidates to those that can still reach the top-k."""

        def prune_candidates(rows: DataFrame, *extra_keys: str) -> DataFrame:
            kth_score = expr(f"max(IF(position = {self.count}, score, NULL))")
            threshold = kth_score.over(Window.partitionBy("member", *extra_keys))
            ranked = _select_top_candidates(rows, length, *extra_keys).withColumn(
                "bar", threshold
            )
            return ranked.filter(
                f"position <= {self.count} OR {_can_reach_threshold_sql('score')}"
            )

        by_shard = materialize(
            prune_candidates(candidates, "shard").drop("bar"), "shortlist"
        )
        multi_shard = by_shard.filter("shards > 1")
        if multi_shard.isEmpty():
            return by_shard
        return by_shard.filter("shards = 1").unionByName(
            prune_candidates(multi_shard).drop("bar")
        )

    def _completed(
        self, shortlist: DataFrame, unread_lists: DataFrame, depth: int
    ) -> DataFrame:
        """Complete each candidate's ``pull`` sum with the list entries beyond ``depth``."""
        candidate_keys = shortlist.select("member", "business")
        lookups = materialize(
            grid_join(candidate_keys, unread_lists.drop("pull"), ["member"]), "lookups"
        )
        matches = skew_join(
            lookups, self.lists.filter(f"place > {depth}"), ["source", "business"]
        )
        combined = shortlist.unionByName(
            matches["member", "business", "pull"], allowMissingColumns=True
        )
        passthrough_cols = (F.max(name).alias(name) for name in ("base", "reviewed"))
        return combined.groupBy("member", "business").agg(
            F.sum("pull").alias("pull"), *passthrough_cols
        )

    def _unsure(
        self, users: DataFrame, top_k: DataFrame, last_shortlisted: DataFrame
    ) -> DataFrame:
        """Return the users for whom a business outside the shortlist could reach the k-th score."""
        next_popular = self.ranking.selectExpr("rank - 1 AS last_rank", "popularity")
        thresholds = top_k.filter(f"position = {self.count}").select(
            "member", col("score").alias("bar")
        )
        return (
            skew_join(
                users.filter("slack IS NOT NULL"), next_popular, ["last_rank"], "left"
            )
            .join(thresholds, "member")
            .join(last_shortlisted.select("member", "score"), "member", "left")
            .filter(_can_reach_threshold_sql("greatest(elsewhere * popularity, score)"))
            .select("member", "reviewed", "elsewhere")
        )

    def best(self, history: DataFrame, users: DataFrame, depth: int) -> DataFrame:
        """Return the top-k as ``(member, position, business, score)`` rows.

        The scan depth increases only for users whose result is still unresolved.
        """
        output_cols = ("member", "position", "business", "score")
        results = []
        while True:
            next_probabilities = self.lists.filter(f"place = {depth + 1}").select(
                "source", "pull"
            )
            unread_lists = materialize(
                skew_join(history, next_probabilities, ["source"]), "unread-lists"
            )
            users = self._with_reach(users, unread_lists, depth)
            length = self.count + min(depth, MAX_RUNNERS_UP)
            shortlist = self._shortlist(self._candidates(history, users, depth), length)
            results.append(shortlist.filter("slack IS NULL").select(*output_cols))
            if unread_lists.isEmpty():
                return union_all(results)
            completed = self._completed(
                shortlist.filter("slack IS NOT NULL"), unread_lists, depth
            )
            top_k = materialize(
                _select_top_candidates(completed, self.count).select(*output_cols),
                "best",
            )
            unresolved = self._unsure(
                users, top_k, shortlist.filter(f"position = {length}")
            )
            users = materialize(unresolved, "users")
            depth = 4 * depth
            results.append(top_k.join(users, "member", "left_anti"))
            if users.isEmpty():
                return union_all(results)
            history = materialize(
                skew_join(history, users, ["member"], "left_semi"), "history"
            )


@dataclass(frozen=True)
class Recommender:
    """Item-to-item recommender backed by three tables of any size.

    ``history`` has ``(user_id, business_id)``. ``businesses`` has each business's ``popularity``,
    its popularity ``rank``, and ``elsewhere``, the probability of not transitioning to a neighbour.
    ``neighbours`` has ``(business_id, neighbour, pull, place)``, where ``pull`` is the transition
    probability and ``place`` is its rank among the business's neighbours.
    """

    history: DataFrame
    businesses: DataFrame
    neighbours: DataFrame

    @classmethod
    def fit(
        cls, reviews: DataFrame, window_size: int = 5, smoothing: float = 100.0
    ) -> "Recommender":
        """Fit the model to the reviews.

        Each co-occurrence count is reduced by one to discount chance pairs, and
        ``smoothing`` shrinks rarely reviewed businesses towards the popularity baseline.
        """
        history = materialize(
            reviews.dropna(subset=["user_id", "business_id"])
            .groupBy("user_id", "business_id")
            .agg(F.min("review_date").alias("first_time")),
            "history",
        )
        reviewer_counts = history.groupBy("business_id").agg(
            F.count("*").alias("users")
        )
        cooccurrences = materialize(
            _count_cooccurrences(history, window_size).filter("count > 1"),
            "close-pairs",
        )
        # A business is in at most 2 * window_size pairs per user, so ``pull`` sums to less than 1.
        probability = (
            f"(count - 1) / ({2 * window_size} * users + {smoothing}D) AS pull"
        )
        transitions = skew_join(cooccurrences, reviewer_counts, ["business_id"])
        transitions = materialize(
            transitions.selectExpr("business_id", "neighbour", probability), "pulls"
        )
        by_probability = [desc("pull"), asc("neighbour")]
        neighbours = with_running_total(
            transitions, by_probability, lit(1), "place", keys=["business_id"]
        )

        by_popularity = [desc("users"), asc("business_id")]
        transition_totals = transitions.groupBy("business_id").agg(
            _deterministic_sum("pull")
        )
        businesses = (
            with_running_total(reviewer_counts, by_popularity, lit(1), "rank")
            .join(transition_totals, "business_id", "left")
            .selectExpr(
                "business_id",
                f"users / {history.count()} AS popularity",
                "rank",
                "1 - zeroifnull(pull) AS elsewhere",
            )
        )
        businesses = materialize(businesses, "businesses")
        return cls(
            history.drop("first_time"),
            businesses,
            materialize(neighbours, "neighbours"),
        )

    def _search(self, businesses: DataFrame, count: int) -> _TopKSearch:
        sources = businesses.selectExpr("business_id", "business AS source")
        targets = businesses.selectExpr(
            "business_id AS neighbour", "business", "popularity"
        )
        neighbour_lists = skew_join(self.neighbours, sources, ["business_id"])
        neighbour_lists = skew_join(
            neighbour_lists, targets, ["neighbour"], like=self.neighbours
        )
        # Use decimals so that sums do not depend on row order or scan depth.
        probability = "CAST(pull AS decimal(18, 18)) AS pull"
        neighbour_lists = neighbour_lists.selectExpr(
            "source", "business", "popularity", "place", probability
        )
        ranking = businesses.select("rank", "business", "popularity")
        return _TopKSearch(
            ranking, materialize(neighbour_lists, "neighbour-lists"), count
        )

    def recommend(self, count: int = 10, depth: int = FIRST_DEPTH) -> DataFrame:
        """Return each user's top ``count`` unreviewed businesses, with ``position`` and ``score``.

        ``depth`` is the initial scan depth of the neighbour lists. It affects only performance.
        """
        # Assign surrogate keys in business_id order, since they are used to break ties.
        businesses = _with_surrogate_key(
            self.businesses.orderBy("business_id"), "business"
        )
        visits = skew_join(self.history, businesses, ["business_id"])
        visits = materialize(visits.drop("business_id", "rank"), "visits")
        users = (
            visits.groupBy("user_id")
            .agg(
                F.count("*").alias("reviewed"),
                _deterministic_sum("elsewhere"),
                _deterministic_sum("popularity"),
            )
            .withColumn(
                "elsewhere", expr("try_divide(elsewhere / reviewed, 1 - popularity)")
            )
        )
        users = _with_surrogate_key(users.drop("popularity"), "member")
        user_ids = users["member", "user_id"]
        business_ids = businesses["business", "business_id"]
        history = skew_join(visits, user_ids, ["user_id"])
        history = materialize(
            history.selectExpr("member", "business AS source"), "history"
        )
        top_k = self._search(businesses, count).best(
            history, users.drop("user_id"), depth
        )
        recommendations = skew_join(
            materialize(top_k, "best"), business_ids, ["business"]
        )
        return recommendations.join(user_ids, "member").select(
            "user_id", "position", "business_id", "score"
        )
