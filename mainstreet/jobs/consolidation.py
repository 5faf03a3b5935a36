"""Merge duplicate business listings under one id and remap the child rows that reference them.

The smallest id in each duplicate group becomes the canonical id. Rows of other businesses are
unchanged, so consolidation is idempotent. Existing output tables are not overwritten, so an
interrupted run can be retried.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from mainstreet.frames import parallel_map, union_all
from mainstreet.operators import bloom
from mainstreet.operators.comparing import count_rows_per_key, verify_absent
from mainstreet.operators.listings import find_duplicate_listings
from mainstreet.schema import TEXT, columns
from mainstreet.sources.scratch import materialize, scratch_scope
from mainstreet.sources.store import Store, Table

# Maps each child table to its row count column in the report.
CHILD_COUNTS = {
    "business_category": "category_rows",
    "review": "review_rows",
    "tip": "tip_rows",
    "checkin": "checkin_rows",
}
# Deduplication key within a merged listing, by table. Reviews and tips are never deduplicated.
SAME_ROW = {"business_category": "trim(category)", "checkin": "checkin_date"}

_ID = ["business_id"]


def retired_ids(store: Store) -> Table:
    """Return the table that maps each retired ``business_id`` to its canonical ``listing_id``."""
    return store.table("retired_ids", columns(business_id=TEXT, listing_id=TEXT))


def _moved(
    rows: DataFrame, id_mapping_df: DataFrame, dedup_key: str | None
) -> DataFrame:
    """Remap child ``rows`` to their canonical id. Only rows of merged listings are deduplicated."""
    value_columns = rows.drop(*_ID).columns
    if not dedup_key:
        joined_df = bloom.bloom_join(rows, id_mapping_df, _ID, "left")
        return joined_df.selectExpr(
            "coalesce(listing_id, business_id) AS business_id", *value_columns
        )
    deduplicated_df = (
        bloom.bloom_join(rows, id_mapping_df, _ID, "inner")
        .groupBy("listing_id", expr(f"{dedup_key} AS same"))
        .agg(*(F.min(name).alias(name) for name in value_columns))
        .selectExpr("listing_id AS business_id", *value_columns)
    )
    return bloom.anti_join(rows, id_mapping_df, _ID).unionByName(deduplicated_df)


def _build_report(given: Store, output: Store) -> DataFrame:
    retired_df = retired_ids(output).read()
    dfs_to_count = {
        count_column: output.read(table) for table, count_column in CHILD_COUNTS.items()
    }
    dfs_to_count["folded"] = retired_df.selectExpr("listing_id AS business_id")
    # Pre-aggregate by business so that a hot key contributes only one row to the join.
    input_counts_df = (
        union_all(given.read(table).select(*_ID) for table in SAME_ROW)
        .groupBy(*_ID)
        .count()
        .join(retired_df, _ID, "left")
        .groupBy(coalesce("listing_id", "business_id").alias("business_id"))
        .agg(F.sum("count").alias("rows_before"))
    )
    output_count_expr = " + ".join(CHILD_COUNTS[table] for table in SAME_ROW)
    return (
        output.read("business")
        .select(*_ID)
        .join(count_rows_per_key(dfs_to_count, *_ID), _ID, "left")
        .join(input_counts_df, _ID, "left")
        .fillna(0)
        .selectExpr(
            "business_id",
            "folded + 1 AS listing_size",
            *CHILD_COUNTS.values(),
            f"rows_before - ({output_count_expr}) AS dropped_rows",
        )
    )


def consolidate(given: Store, output: Store) -> DataFrame:
    """Write the merged businesses, their four child tables and ``retired_ids`` to ``output``.

    Returns one row per remaining business with its ``listing_size``, child table row counts and
    ``dropped_rows``. Raises ``MismatchError`` if an output row references a retired id.
    """
    with scratch_scope():
        listings_df = find_duplicate_listings(given.read("business"))
        id_mapping_df = materialize(
            listings_df.select("business_id", "listing_id"), "listings"
        )
        retired_ids(output).create(id_mapping_df.filter("business_id != listing_id"))
        retired_df = retired_ids(output).read().select(*_ID)

        def write_table(name: str) -> None:
            if name in CHILD_COUNTS:
                df = _moved(given.read(name), id_mapping_df, SAME_ROW.get(name))
            else:
                df = bloom.anti_join(given.read(name), retired_df, _ID)
            output.table(name).create(df)
            verify_absent(
                output.read(name).select(*_ID), retired_df, f"the table {name}"
            )

        parallel_map(given.spark, write_table, ["business", *CHILD_COUNTS])
    return _build_report(given, output)
