"""Schemas and key constraints for the eight store tables and the raw delivery table."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
# Ratings are used as grouping keys, so store them as exact decimals.
RATING = DecimalType(3, 2)
# Timestamps are timezone-naive, so results do not depend on the session time zone.
TIME = TimestampNTZType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in types.items()])


def extend_schema(schema: StructType, **types: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns appended."""
    return StructType(schema.fields + columns(**types).fields)


TABLES = {
    "business": columns(
        business_id=TEXT,
        name=TEXT,
        city=TEXT,
        state=TEXT,
        postal_code=TEXT,
        latitude=DOUBLE,
        longitude=DOUBLE,
        stars=RATING,
        review_count=INTEGER,
    ),
    "business_category": columns(business_id=TEXT, category=TEXT),
    "user_table": columns(
        user_id=TEXT,
        name=TEXT,
        review_count=INTEGER,
        member_since=TIME,
        useful=INTEGER,
        funny=INTEGER,
        cool=INTEGER,
        fans=INTEGER,
        average_stars=RATING,
    ),
    "user_elite": columns(user_id=TEXT, elite=INTEGER),
    "user_friend": columns(user_id=TEXT, friend=TEXT),
    "review": columns(
        review_id=TEXT,
        business_id=TEXT,
        user_id=TEXT,
        stars=RATING,
        useful=INTEGER,
        funny=INTEGER,
        cool=INTEGER,
        review_text=TEXT,
        review_date=TIME,
    ),
    "tip": columns(
        business_id=TEXT,
        user_id=TEXT,
        tip_text=TEXT,
        tip_date=TIME,
        compliment_count=INTEGER,
    ),
    "checkin": columns(business_id=TEXT, checkin_date=TIME),
}

FEED_NAMES = ("business", "user", "tip", "checkin", "review")
# One row per line of a JSON Lines feed file. line_id increases monotonically within a file.
FEED_LINES = columns(
    line_id=BIGINT, feed=TEXT, file_name=TEXT, received_at=TIME, raw_line=TEXT
)

PRIMARY_KEYS = {
    "business": ("business_id",),
    "user_table": ("user_id",),
    "checkin": ("business_id", "checkin_date"),
    "user_friend": ("user_id", "friend"),
    "user_elite": ("user_id", "elite"),
    "tip": ("tip_text", "tip_date"),
}


@dataclass(frozen=True)
class ForeignKey:
    """Constraint that every non-null ``table.column`` value exists in ``parent.parent_column``."""

    table: str
    column: str
    parent: str
    parent_column: str


CHECKIN_BUSINESS = ForeignKey("checkin", "business_id", "business", "business_id")

FOREIGN_KEYS = (
    CHECKIN_BUSINESS,
    ForeignKey("tip", "business_id", "business", "business_id"),
    ForeignKey("business_category", "business_id", "business", "business_id"),
    ForeignKey("tip", "user_id", "user_table", "user_id"),
    ForeignKey("user_friend", "user_id", "user_table", "user_id"),
    ForeignKey("user_friend", "friend", "user_table", "user_id"),
    ForeignKey("user_elite", "user_id", "user_table", "user_id"),
)
