"""Mix sources to target weights using systematic sampling (Madow, 1949).

Within a source, documents are assigned consecutive intervals whose lengths equal their expected
copy counts. All intervals are shifted by one random offset, and a document is emitted once per
integer in its interval. Each copy count is therefore the expected value rounded up or down, and
rounding errors do not accumulate.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    explode,
    expr,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from mainstreet.frames import repartition_if_small
from mainstreet.llm.corpus import (
    WORD_PATTERN,
    attach_results,
    skew_join,
    private_name,
    row_key,
    stored,
    total,
    text_or_empty,
)
from mainstreet.operators.ranking import with_running_total

# Fixed-point scale for expected copy counts. Integers make results independent of summation order.
COPY_SCALE = 1 << 24


def cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, cycling ``weights`` over sources in code point order, nulls last."""
    sources = docs.select("source").distinct()
    numbered = with_running_total(sources, [asc_nulls_last("source")], lit(1), "number")
    weight_index = ((col("number") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source", lit(list(map(float, weights)))[weight_index].alias("weight")
    )


def _allocate_budget(
    sources: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """Allocate ``budget`` by ``weight``, redistributing the excess from capped sources."""
    cap = max_repeats * col("source_size")
    weight = col("weight")
    budget_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= budget_per_weight * weight
        n_capped, capped_size, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, budget_per_weight * weight))
        budget_per_weight = (budget - max_repeats * capped_size) / uncapped_weight
        prev_n_capped = n_capped


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` (words), ``source_size``, the source's ``target`` in words, and ``copies``.

    A budget of ``share`` times the total word count is allocated by ``weights``, a table of
    ``(source, weight)``. Each target is capped at ``max_repeats`` times its source's size, and the
    excess is redistributed. Sources without a positive weight and documents without words get no
    copies. Documents are sorted by size, so a source's sampled word count differs from its target
    by less than its longest document. Results are deterministic for a given seed.
    """
    key = row_key("source")
    group = struct("source").alias("group")
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
    sizes = repartition_if_small(docs.select("doc_id", "text", "source")).select(
        key.alias("key"), group, size
    )
    sizes = stored(sizes.groupBy("key", "group", "size").count(), "document-sizes")

    source_weights = weights.groupBy(group).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = sizes.groupBy("group").agg(expr("sum(size * count) AS source_size"))
    sources = sources.join(source_weights, "group", "left")
    sources = stored(
        sources.withColumn("weight", expr("greatest(weight, 0)")), "source-sizes"
    )
    targets = _allocate_budget(
        sources, share * total(sources, "source_size"), float(max_repeats)
    )

    expected_copies = (
        f"if(size > 0, bigint(round(target / source_size * {COPY_SCALE})), 0)"
    )
    cumulative = with_running_total(
        skew_join(sizes, targets, ["group"]).withColumn(
            "expected", expr(expected_copies)
        ),
        [col("size"), xxhash64("key", lit(seed)), col("key")],
        expr("expected * count"),
        "reached",
        keys=["group"],
    )
    start_col, length_col, dup_index_col = map(
        private_name, ("start", "length", "twin")
    )
    intervals = cumulative.selectExpr(
        "key",
        "size",
        "source_size",
        "target",
        f"pmod(xxhash64(group, {seed}), {COPY_SCALE}) + reached - expected * count AS {start_col}",
        f"expected AS {length_col}",
    )
    lower_bound = f"{start_col} + {dup_index_col} * {length_col}"
    n_copies = expr(
        f"int(({lower_bound} + {length_col}) DIV {COPY_SCALE} - ({lower_bound}) DIV {COPY_SCALE})"
    )
    plan = attach_results(docs, key, intervals, dup_index_col).withColumn(
        "copies", n_copies
    )
    return plan.drop(start_col, length_col, dup_index_col)


def explode_copies(plan: DataFrame) -> DataFrame:
    """Explode the output of ``plan_mix`` to one row per copy, with a zero-based ``copy`` index."""
    copy_indices = when(col("copies") > 0, sequence(lit(0), col("copies") - 1))
    return plan.withColumn("copy", explode(copy_indices))
