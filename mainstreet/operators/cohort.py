"""Build baskets for frequent itemset mining from businesses and their categories.

Each business is a basket and its categories are the items. The mining operators take baskets as
*members*: distinct rows of ``(segment, min_support, basket, item)``.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    contains,
    expr,
    inline,
    length,
    lit,
    struct,
    trim,
)

from mainstreet.frames import create_local_df
from mainstreet.functions.text import contains_any
from mainstreet.operators import constraints
from mainstreet.operators.listings import get_distinct_categories
from mainstreet.operators.skew import skew_join
from mainstreet.schema import INTEGER, TEXT, columns
from mainstreet.sources.scratch import materialize

COHORT_SCHEMA = columns(business_id=TEXT, category=TEXT, city=TEXT)

# Cohort defaults: the anchor category, the cities, and each segment's city substring mapped to its
# minimum support (the number of baskets an itemset needs to be frequent).
ANCHOR_CATEGORY = "Restaurants"
CITIES = ("Dallas", "Las Vegas", "Phoenix", "Denver")
MIN_SUPPORT_BY_SEGMENT = {"Dallas": 5, "Las": 40, "Phoenix": 40, "Denver": 5}

# Validation rules for cohort rows: the expected ID length and the accepted city spellings.
ID_LENGTH = 22
CITY_SPELLINGS = (
    "Dallas",
    "Denver",
    "Las Vegas",
    "N Las Vegas",
    "N. Las Vegas",
    "North Las Vegas",
    "Phoenix",
    "Phoenix Valley",
    "South Las Vegas",
)


@dataclass(frozen=True)
class CohortConfig:
    """Cohort definition: businesses in category ``anchor`` whose city contains one of ``cities``.

    Each key of ``supports`` defines a segment of businesses whose city contains that substring.
    A business can belong to several segments. All matching is case-sensitive.
    """

    anchor: str = ANCHOR_CATEGORY
    cities: tuple[str, ...] = CITIES
    supports: Mapping[str, int] = field(default_factory=MIN_SUPPORT_BY_SEGMENT.copy)
    spellings: tuple[str, ...] = CITY_SPELLINGS

    def __post_init__(self) -> None:
        if not self.supports or "" in self.supports or min(self.supports.values()) < 1:
            raise ValueError(
                f"segments need a name and a support of at least 1: {self.supports}"
            )

    def segments(self, spark: SparkSession) -> DataFrame:
        """Return one ``(segment, min_support)`` row per segment."""
        return create_local_df(
            spark, self.supports.items(), columns(segment=TEXT, min_support=INTEGER)
        )

    def segments_of(self, city_column: str) -> Column:
        """Return an array of ``(segment, min_support)`` for segments matching ``city_column``."""
        segments = [
            struct(lit(segment).alias("segment"), lit(support).alias("min_support"))
            for segment, support in self.supports.items()
        ]
        return F.filter(
            array(*segments), lambda entry: contains(city_column, entry["segment"])
        )


DEFAULT_COHORT_CONFIG = CohortConfig()


def _filter_by_anchor_category(
    business: DataFrame, business_category: DataFrame, anchor: str
) -> DataFrame:
    anchor_ids_df = business_category.filter(trim("category") == anchor).select(
        "business_id"
    )
    matched_df = business.join(anchor_ids_df.distinct(), "business_id", "left_semi")
    return matched_df.select("business_id", trim("city").alias("city"))


def build_cohort(
    business: DataFrame,
    business_category: DataFrame,
    config: CohortConfig = DEFAULT_COHORT_CONFIG,
) -> DataFrame:
    """Return all category rows for the cohort, with spaces trimmed from category and city."""
    in_cities_df = business.filter(contains_any("city", config.cities))
    categories_df = business_category.select(
        "business_id", trim("category").alias("category")
    )
    selected_df = _filter_by_anchor_category(
        in_cities_df, business_category, config.anchor
    )
    return skew_join(categories_df, selected_df, ["business_id"])


def wrong_id_lengths(cohort: DataFrame) -> DataFrame:
    """Return cohort rows with an invalid business ID length, adding an ``id_length`` column."""
    invalid_df = constraints.find_invalid_lengths(cohort, "business_id", ID_LENGTH)
    return invalid_df.withColumn("id_length", length("business_id"))


def unknown_spellings(
    cohort: DataFrame, config: CohortConfig = DEFAULT_COHORT_CONFIG
) -> DataFrame:
    """Return cohort rows whose city is not one of the accepted spellings."""
    return constraints.find_disallowed_values(cohort, "city", config.spellings)


def build_segment_members(
    cohort: DataFrame, config: CohortConfig = DEFAULT_COHORT_CONFIG
) -> DataFrame:
    """Convert the cohort to basket members for each configured segment."""
    items_df = cohort.filter("category IS NOT NULL").distinct()
    members_df = items_df.select(
        inline(config.segments_of("city")), "business_id", "category"
    )
    return members_df.toDF("segment", "min_support", "basket", "item")


def build_city_members(
    business: DataFrame,
    business_category: DataFrame,
    anchor: str = ANCHOR_CATEGORY,
    min_count: int = 5,
    min_percent: int = 1,
) -> DataFrame:
    """Build basket members for the ``anchor`` category, with one segment per space-trimmed city.

    A frequent itemset needs at least ``min_count`` baskets and ``min_percent`` of its city's total.
    """
    selected_df = _filter_by_anchor_category(
        business.filter("city IS NOT NULL"), business_category, anchor
    )
    support_expr = (
        f"greatest({min_count}, (count(*) * {min_percent} + 99) DIV 100) AS min_support"
    )
    supports_df = materialize(
        selected_df.groupBy("city").agg(expr(support_expr)), "city-supports"
    )
    return (
        skew_join(selected_df, supports_df, ["city"])
        .join(get_distinct_categories(business_category), "business_id")
        .selectExpr(
            "city AS segment",
            "min_support",
            "business_id AS basket",
            "category AS item",
        )
    )
