"""Constants and helpers for the star rating scale."""

from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit

MIN_STARS = 1.0
NEUTRAL_STARS = 3.0
MAX_STARS = 5.0


def clamp_stars(stars: Column | str) -> Column:
    """Clamp ``stars`` to the range from ``MIN_STARS`` to ``MAX_STARS``."""
    return least(greatest(stars, lit(MIN_STARS)), lit(MAX_STARS))
