"""Audit a store's keys and values, and enforce the tip key, which real data violates most often."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last, lit

from mainstreet.frames import parallel_map, union_all, union_with_label
from mainstreet.operators import constraints
from mainstreet.operators.cohort import ID_LENGTH
from mainstreet.operators.skew import skew_join
from mainstreet.schema import FOREIGN_KEYS, PRIMARY_KEYS, TABLES, ForeignKey
from mainstreet.sources.store import Store

# Data quality rules per table. Tables with an after_sign_up rule get member_since joined in.
VALUE_RULES = {
    "business": {
        "id_length": f"length(business_id) = {ID_LENGTH}",
        "city_filled": "trim(city) != ''",
        "on_the_globe": "abs(latitude) <= 90 AND abs(longitude) <= 180",
        "stars_in_halves": "stars BETWEEN 1 AND 5 AND stars % 0.5 = 0",
    },
    "business_category": {
        "category_tidy": "category = trim(category) AND category != ''"
    },
    "user_table": {
        "id_length": f"length(user_id) = {ID_LENGTH}",
        "counts_not_negative": "least(review_count, useful, funny, cool, fans) >= 0",
        "stars_on_scale": "average_stars BETWEEN 1 AND 5",
    },
    "user_friend": {"not_self": "user_id != friend"},
    "user_elite": {"after_sign_up": "elite >= year(member_since)"},
    "review": {
        "counts_not_negative": "least(useful, funny, cool) >= 0",
        "stars_on_scale": "stars BETWEEN 1 AND 5",
        "after_sign_up": "review_date >= member_since",
    },
    "tip": {"after_sign_up": "tip_date >= member_since"},
}


def key_report(store: Store) -> DataFrame:
    """Return primary key violations by table, with keys as strings in ``key_1`` and ``key_2``."""

    def find_violations(table: str) -> DataFrame:
        key_1, key_2 = (*PRIMARY_KEYS[table], "NULL")[:2]
        return constraints.key_violations(
            store.read(table), PRIMARY_KEYS[table]
        ).selectExpr(
            f"string({key_1}) AS key_1",
            f"string({key_2}) AS key_2",
            "row_count",
            "problem",
        )

    return union_with_label(
        {table: find_violations(table) for table in PRIMARY_KEYS}, "table_name"
    )


def orphan_report(store: Store) -> DataFrame:
    """Return orphaned foreign key values by child table and column."""

    def find_orphans(fk: ForeignKey) -> DataFrame:
        child = store.read(fk.table)
        parent = store.read(fk.parent)
        return constraints.orphans(child, fk.column, parent, fk.parent_column).select(
            lit(fk.table).alias("child_table"),
            lit(fk.column).alias("child_column"),
            "*",
        )

    return union_all(map(find_orphans, FOREIGN_KEYS))


def check_value_rules(store: Store) -> DataFrame:
    """Count the checked and failed rows for each rule in ``VALUE_RULES``."""
    sign_up_dates = store.read("user_table").select("user_id", "member_since")

    def count_violations(table: str) -> DataFrame:
        df, rules = store.read(table), VALUE_RULES[table]
        if "after_sign_up" in rules:
            df = skew_join(
                df.drop("review_text", "tip_text"), sign_up_dates, ["user_id"], "left"
            )
        return constraints.count_rule_violations(df, rules)

    return union_with_label(
        {table: count_violations(table) for table in VALUE_RULES}, "table_name"
    )


def audit_keys(store: Store, output: Store) -> None:
    """Write the ``key_violations`` and ``orphans`` report tables without removing any rows."""
    checks = {"key_violations": key_report, "orphans": orphan_report}
    parallel_map(
        store.spark, lambda name: output.table(name).create(checks[name](store)), checks
    )


def enforce_tip_key(store: Store, run_id: str) -> DataFrame:
    """Deduplicate tips by text and timestamp; move rejects to ``tip_set_aside`` and return them.

    Keeps the tip with the most compliments, breaking ties by smallest user id, then business id.
    """
    order_by = [
        desc_nulls_last("compliment_count"),
        asc_nulls_last("user_id"),
        asc_nulls_last("business_id"),
    ]
    valid, rejected = constraints.split_by_primary_key(
        store.read("tip"), PRIMARY_KEYS["tip"], order_by
    )
    rejected_table = store.table("tip_set_aside", TABLES["tip"])
    batch_id = f"keyed.{run_id}"
    # Write the rejected rows first so that a failure between the two writes loses no data.
    rejected_table.append(rejected, batch_id)
    store.table("tip").replace(valid, batch_id)
    return rejected_table.read_batch(batch_id)
