"""DuckDB SQL equivalents of the queries in ``plans.quality``."""

from mainstreet.jobs.audit import VALUE_RULES
from mainstreet.plans.mining_sql import RESTAURANT_COHORT

PRIMARY_KEY_VIOLATIONS = """
WITH key_values(table_name, key_1, key_2, width) AS (
    SELECT 'business', business_id, NULL, 1 FROM business
    UNION ALL SELECT 'user_table', user_id, NULL, 1 FROM user_table
    UNION ALL SELECT 'checkin', business_id, checkin_date::VARCHAR, 2 FROM checkin
    UNION ALL SELECT 'user_friend', user_id, friend, 2 FROM user_friend
    UNION ALL SELECT 'user_elite', user_id, elite::VARCHAR, 2 FROM user_elite
    UNION ALL SELECT 'tip', tip_text, tip_date::VARCHAR, 2 FROM tip
)
SELECT table_name, key_1, key_2, count(*) AS row_count,
    if(key_1 IS NULL OR (width = 2 AND key_2 IS NULL), 'null_key', 'duplicate') AS problem
FROM key_values
GROUP BY table_name, key_1, key_2, width
HAVING row_count > 1 OR problem = 'null_key'
"""

FOREIGN_KEY_ORPHANS = " UNION ALL ".join(
    f"""SELECT '{child}' AS child_table, '{column}' AS child_column, {column} AS missing_value,
        count(*) AS row_count
    FROM {child}
    WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {parent})
    GROUP BY {column}"""
    for child, column, parent in (
        ("checkin", "business_id", "business_id FROM business"),
        ("tip", "business_id", "business_id FROM business"),
        ("business_category", "business_id", "business_id FROM business"),
        ("tip", "user_id", "user_id FROM user_table"),
        ("user_friend", "user_id", "user_id FROM user_table"),
        ("user_friend", "friend", "user_id FROM user_table"),
        ("user_elite", "user_id", "user_id FROM user_table"),
    )
)

COHORT_ID_LENGTH_CHECK = f"""
SELECT *, length(business_id)::INTEGER AS id_length FROM ({RESTAURANT_COHORT})
WHERE length(business_id) != 22
"""

COHORT_CITY_CHECK = f"""
SELECT * FROM ({RESTAURANT_COHORT})
WHERE city NOT IN (
    'Dallas', 'Denver', 'Las Vegas', 'N Las Vegas', 'N. Las Vegas', 'North Las Vegas', 'Phoenix',
    'Phoenix Valley', 'South Las Vegas'
)
"""

ENFORCE_TIP_KEY = """
SELECT *, count(*) OVER (PARTITION BY tip_text, tip_date) - 1 AS dropped_count
FROM tip
WHERE tip_text IS NOT NULL AND tip_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tip_text, tip_date
    ORDER BY compliment_count DESC NULLS LAST, user_id NULLS LAST, business_id NULLS LAST
) = 1
"""

DUPLICATE_BUSINESS_LISTINGS = """
SELECT business_id, min(business_id) OVER listing AS listing_id,
    count(*) OVER listing AS listing_size
FROM business
WHERE name IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
WINDOW listing AS (
    PARTITION BY latitude, longitude,
        translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz')
)
QUALIFY listing_size > 1
"""

_SIGN_UPS = "LEFT JOIN (SELECT user_id, member_since FROM user_table) USING (user_id)"

VALUE_RULE_FAILURES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{rule}' AS rule, count({condition}) AS checked_rows,
        count(*) FILTER (WHERE NOT ({condition})) AS failed_rows
    FROM {table} {_SIGN_UPS if "member_since" in condition else ""}"""
    for table, rules in VALUE_RULES.items()
    for rule, condition in rules.items()
)


def _formatting_penalty_sql(column: str) -> str:
    return rf"""(
        ({column} != trim(regexp_replace({column}, '[\s\v\p{{Z}}]+', ' ', 'g'), ' '))::INTEGER
        + (NOT regexp_matches({column}, '\p{{Lu}}'))::INTEGER
        + (NOT regexp_matches({column}, '\p{{Ll}}'))::INTEGER
    )"""


_ALPHANUMERIC_CITY = r"regexp_replace(coalesce(city, ''), '[^\p{L}\p{N}]', '', 'g')"

CITY_SPELLING_REPAIRS = f"""
WITH spellings AS (
    SELECT state, city, count(*) AS row_count, lower(strip_accents({_ALPHANUMERIC_CITY})) AS letters,
        rank() OVER (PARTITION BY state, letters ORDER BY {_formatting_penalty_sql("city")}, row_count DESC) AS place
    FROM business WHERE {_ALPHANUMERIC_CITY} != '' GROUP BY state, city
)
SELECT state, city, row_count, arg_min(city, place) OVER same_name AS usual_spelling
FROM spellings
WINDOW same_name AS (PARTITION BY state, letters)
QUALIFY place > 1 AND count(*) FILTER (WHERE place = 1) OVER same_name = 1
"""

POSTAL_CODE_CITY_REPAIRS = f"""
WITH majorities AS (
    SELECT postal_code, city AS usual_value, count(*) AS votes FROM business
    WHERE postal_code != '' AND {_ALPHANUMERIC_CITY} != ''
    GROUP BY postal_code, city
    QUALIFY votes >= 3 AND votes > sum(votes) OVER (PARTITION BY postal_code) / 2
)
SELECT postal_code, business_id, city, usual_value, votes
FROM business JOIN majorities USING (postal_code)
WHERE {_ALPHANUMERIC_CITY} = '' OR city != usual_value AND {_formatting_penalty_sql("usual_value")} <= {_formatting_penalty_sql("city")}
"""

ENFORCE_STORE_KEYS = """
WITH known_business AS (SELECT business_id FROM business),
known_user AS (SELECT user_id FROM user_table),
checked(table_name, key_1, key_2, is_orphan) AS (
    SELECT 'business', business_id, '', false FROM business
    UNION ALL SELECT 'user_table', user_id, '', false FROM user_table
    UNION ALL SELECT 'business_category', (row_number() OVER ())::VARCHAR, '',
        business_id IS NOT NULL AND business_id NOT IN (FROM known_business) FROM business_category
    UNION ALL SELECT 'checkin', business_id, checkin_date::VARCHAR,
        business_id NOT IN (FROM known_business) FROM checkin
    UNION ALL SELECT 'user_friend', user_id, friend,
        user_id NOT IN (FROM known_user) OR friend NOT IN (FROM known_user) FROM user_friend
    UNION ALL SELECT 'user_elite', user_id, elite::VARCHAR,
        user_id NOT IN (FROM known_user) FROM user_elite
    UNION ALL SELECT 'tip', tip_text, tip_date::VARCHAR,
        business_id IS NOT NULL AND business_id NOT IN (FROM known_business)
        OR user_id IS NOT NULL AND user_id NOT IN (FROM known_user) FROM tip
),
outcomes AS (
    SELECT table_name, CASE WHEN key_1 IS NULL OR key_2 IS NULL THEN 'null_key'
        WHEN is_orphan THEN 'orphan'
        WHEN row_number() OVER (PARTITION BY table_name, key_1, key_2, is_orphan) = 1 THEN 'kept'
        ELSE 'duplicate' END AS outcome, 1 AS one
    FROM checked
)
SELECT table_name, outcome, count(one) AS row_count
FROM unnest(['business', 'business_category', 'user_table', 'user_elite', 'user_friend', 'tip',
        'checkin']) AS names(table_name)
    CROSS JOIN unnest(['kept', 'null_key', 'orphan', 'duplicate']) AS kinds(outcome)
    LEFT JOIN outcomes USING (table_name, outcome)
GROUP BY ALL
"""
