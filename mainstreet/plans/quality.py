"""Data quality queries that report or remove invalid rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull

from mainstreet.jobs import audit, cleaning
from mainstreet.operators import cohort, listings, repairs
from mainstreet.plans._workspace import (
    create_empty_store,
    read_table,
    read_tables,
    create_working_copy,
)
from mainstreet.schema import PRIMARY_KEYS, TABLES
from mainstreet.sources.store import Store


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values of the six primary keys that are duplicated or contain a null."""
    return audit.key_report(Store(spark, data_dir))


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values of the seven foreign keys that have no parent row."""
    return audit.orphan_report(Store(spark, data_dir))


def cohort_id_length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mining cohort rows whose business ID has an invalid length."""
    cohort_df = cohort.build_cohort(
        *read_tables(spark, data_dir, "business", "business_category")
    )
    return cohort.wrong_id_lengths(cohort_df)


def cohort_city_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mining cohort rows whose city does not match an accepted spelling."""
    cohort_df = cohort.build_cohort(
        *read_tables(spark, data_dir, "business", "business_category")
    )
    return cohort.unknown_spellings(cohort_df)


def enforce_tip_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate tips by text and timestamp, adding the number of duplicates dropped per key."""
    store = create_working_copy(spark, data_dir)
    key_columns = list(PRIMARY_KEYS["tip"])
    dropped_counts = audit.enforce_tip_key(store, "first").groupBy(*key_columns).count()
    deduped_df = store.read("tip").join(dropped_counts, key_columns, "left")
    return deduped_df.select(
        *TABLES["tip"].names, zeroifnull("count").alias("dropped_count")
    )


def enforce_store_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a store satisfying all thirteen key constraints; count rows by table and outcome."""
    return cleaning.clean_store(Store(spark, data_dir), create_empty_store(spark))


def duplicate_business_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return businesses listed under more than one ID."""
    return listings.find_duplicate_listings(read_table(spark, data_dir, "business"))


def value_rule_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failing rows per table and validation rule (e.g. no review before sign-up)."""
    return audit.check_value_rules(Store(spark, data_dir))


def city_spelling_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case, accent and whitespace variants of the canonical city names in each state."""
    return repairs.find_spelling_variants(
        read_table(spark, data_dir, "business"), "city", ["state"]
    )


def postal_code_city_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find businesses whose city is missing or differs from their postal code's majority city."""
    business = read_table(spark, data_dir, "business").filter("postal_code != ''")
    addresses = business.select("postal_code", "business_id", "city")
    return repairs.find_majority_mismatches(addresses, ["postal_code"], "city")
