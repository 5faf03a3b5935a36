"""DuckDB SQL equivalents of the queries in ``plans.streams``."""

from mainstreet.plans.analysis_sql import VISITS_CTE, VOTES_BY_STARS
from mainstreet.plans.loading_sql import DELIVERY_CTE, NEW_ROWS

STREAM_FEED_LOAD = f"""
WITH {DELIVERY_CTE},
written AS ({NEW_ROWS} UNION ALL SELECT line_id, 'quarantine' FROM lines WHERE reason IS NOT NULL)
SELECT file_name, target, count(*) AS row_count
FROM written JOIN lines USING (line_id) GROUP BY ALL
"""

STREAM_BUSINESS_UPSERT = f"""
WITH {DELIVERY_CTE},
delivered AS (FROM new_business JOIN latest USING (line_id))
SELECT *, NULL::BIGINT AS source_line_id FROM business ANTI JOIN delivered USING (business_id)
UNION ALL FROM delivered
"""

STREAM_PUBLISH_CHECKED_TIPS = """
SELECT tip.*, CASE
    WHEN tip.business_id IS NOT NULL AND b.business_id IS NULL THEN 'unknown_business'
    WHEN tip.user_id IS NOT NULL AND u.user_id IS NULL THEN 'unknown_user'
    ELSE 'published' END AS status
FROM tip
    LEFT JOIN business b ON b.business_id = tip.business_id
    LEFT JOIN user_table u ON u.user_id = tip.user_id
"""

STREAM_UNIQUE_CHECKINS = """
SELECT DISTINCT * FROM checkin WHERE business_id IS NOT NULL AND checkin_date IS NOT NULL
"""

STREAM_VOTES_BY_STARS = VOTES_BY_STARS

STREAM_HOLIDAY_CHECKINS = f"""
WITH {VISITS_CTE}
SELECT business_id, holiday, name, state, count(*) AS checkin_count
FROM visits JOIN business USING (business_id) WHERE holiday IS NOT NULL GROUP BY ALL
"""

STREAM_DAILY_REVIEWS = f"""
WITH {DELIVERY_CTE},
timed AS (
    SELECT review_date, stars, received_at > review_date + INTERVAL 168 HOUR AS late
    FROM new_review JOIN good USING (line_id) WHERE review_date IS NOT NULL
)
SELECT review_date::DATE AS review_day, count(*) FILTER (WHERE NOT late) AS on_time_count,
    count(*) FILTER (WHERE late) AS late_count, avg(stars) FILTER (WHERE NOT late) AS avg_stars
FROM timed GROUP BY review_day
"""

STREAM_CATEGORY_SUPPORT = f"""
WITH {DELIVERY_CTE},
segments(segment, min_support) AS (
    VALUES ('Dallas', 5), ('Las', 40), ('Phoenix', 40), ('Denver', 5)
),
restaurants AS (
    SELECT line_id, city FROM new_business JOIN latest USING (line_id)
    WHERE regexp_matches(city, 'Dallas|Las Vegas|Phoenix|Denver')
        AND line_id IN (SELECT line_id FROM new_business_category WHERE category = 'Restaurants')
)
SELECT segment, category, count(DISTINCT line_id) AS support_count,
    count(DISTINCT line_id) >= min_support AS is_frequent
FROM restaurants JOIN new_business_category USING (line_id) JOIN segments ON contains(city, segment)
GROUP BY segment, min_support, category
"""
