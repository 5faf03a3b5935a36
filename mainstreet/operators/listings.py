"""Categories, rankings and duplicate detection for business listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count, desc, desc_nulls_last, trim

from mainstreet.functions.text import normalize_text
from mainstreet.operators.ranking import top_per_group
from mainstreet.operators.skew import skew_join


def get_distinct_categories(business_category: DataFrame) -> DataFrame:
    """Return distinct ``(business_id, category)`` pairs, dropping nulls and trimming categories."""
    non_null_categories = business_category.dropna(subset=["business_id", "category"])
    return non_null_categories.select(
        "business_id", trim("category").alias("category")
    ).distinct()


def get_top_rated_businesses(
    business: DataFrame, business_category: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` businesses per state, city and category by stars, then review count."""
    rated = business.dropna(subset=["stars", "city"]).withColumn("city", trim("city"))
    group_keys = ["state", "city", "category"]
    order_by = [desc("stars"), desc_nulls_last("review_count"), asc("business_id")]
    categorized = rated.join(get_distinct_categories(business_category), "business_id")
    top_rated = top_per_group(categorized, group_keys, order_by, top_n)
    return top_rated.select(
        *group_keys, "position", "business_id", "stars", "review_count"
    )


def find_duplicate_listings(business: DataFrame) -> DataFrame:
    """Find businesses with the same coordinates and name, after normalizing spaces and case.

    Each row has its duplicate group's smallest id as ``listing_id`` and size as ``listing_size``.
    """
    dedup_keys = ["name", "latitude", "longitude"]
    normalized = business.dropna(subset=dedup_keys).select(
        "business_id", normalize_text("name").alias("name"), "latitude", "longitude"
    )
    duplicate_groups = (
        normalized.groupBy(*dedup_keys)
        .agg(F.min("business_id").alias("listing_id"), count("*").alias("listing_size"))
        .filter("listing_size > 1")
    )
    return skew_join(normalized, duplicate_groups, dedup_keys).select(
        "business_id", "listing_id", "listing_size"
    )
