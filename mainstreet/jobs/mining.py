"""Mine category association rules for a cohort and write them to a folder.

The folder contains these tables, each written as soon as it is computed::

    cohort.parquet                  the category rows of the cohort's businesses
    wrong_id_lengths.parquet        cohort rows that fail data quality checks; still mined
    unknown_spellings.parquet
    itemsets/LEVEL/segment=/size=   the frequent itemsets
    strong_rules.parquet

Existing outputs are reused, so an interrupted run resumes where it stopped.
"""

import hashlib

from pyspark.sql import DataFrame

from mainstreet.frames import run_in_parallel
from mainstreet.operators import cohort, itemsets, rules
from mainstreet.operators.cohort import DEFAULT_COHORT_CONFIG, CohortConfig
from mainstreet.operators.constraints import require_parents
from mainstreet.operators.rules import DEFAULT_THRESHOLDS, Thresholds
from mainstreet.sources import files
from mainstreet.sources.scratch import materialize
from mainstreet.sources.store import Store


def get_or_build_cohort(
    source_store: Store,
    output_store: Store,
    config: CohortConfig = DEFAULT_COHORT_CONFIG,
    rebuild: bool = False,
) -> DataFrame:
    """Return the stored cohort, building it if it is missing or ``rebuild`` is set.

    Raises ``ConstraintError`` if it references a business missing from ``source_store``, which can
    happen with a stale cohort.
    """
    business_df = source_store.read("business")
    cohort_table = output_store.table("cohort", cohort.COHORT_SCHEMA)
    cohort_table.create(
        cohort.build_cohort(
            business_df, source_store.read("business_category"), config
        ),
        rebuild,
    )
    require_parents(cohort_table.read(), "business_id", business_df, "business_id")
    return cohort_table.read()


def materialize_itemsets(
    members_df: DataFrame, output_store: Store, max_size: int | None = None
) -> DataFrame:
    """Mine and store frequent itemsets up to ``max_size``, partitioned by segment and size.

    Levels that are already checkpointed are reused.
    """
    checkpoints = itemsets.LevelCheckpointStore(
        output_store.spark, f"{output_store.root}/itemsets", ["segment", "size"]
    )
    return itemsets.mine_frequent_itemsets(
        members_df, max_size=max_size, folder=checkpoints
    )


def _check_run_settings(output_store: Store, *settings: object) -> None:
    """Refuse to continue the results of a run with other settings."""
    digest = hashlib.sha256(repr(settings).encode()).hexdigest()
    if files.list_names(output_store.spark, f"{output_store.root}/_settings") not in (
        [],
        [digest],
    ):
        raise ValueError(
            f"{output_store.root} holds results for other settings; take a new folder"
        )
    files.make_folder(output_store.spark, f"{output_store.root}/_settings/{digest}")


def mine(
    source_store: Store,
    output_folder: str,
    config: CohortConfig = DEFAULT_COHORT_CONFIG,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Build and validate the cohort, mine frequent itemsets, and return the stored strong rules."""
    output_store = Store(source_store.spark, output_folder)
    _check_run_settings(output_store, config, thresholds)
    cohort_df = get_or_build_cohort(source_store, output_store, config)

    def write_quality_reports() -> None:
        output_store.table("wrong_id_lengths").create(
            cohort.wrong_id_lengths(cohort_df)
        )
        output_store.table("unknown_spellings").create(
            cohort.unknown_spellings(cohort_df, config)
        )

    def write_strong_rules() -> None:
        members_df = materialize(
            cohort.build_segment_members(cohort_df, config), "members"
        )
        scored_df = rules.score_rules(
            materialize_itemsets(members_df, output_store),
            itemsets.count_baskets(members_df),
        )
        output_store.table("strong_rules").create(
            rules.strong_rules(scored_df, thresholds)
        )

    run_in_parallel(source_store.spark, write_quality_reports, write_strong_rules)
    return output_store.read("strong_rules")
