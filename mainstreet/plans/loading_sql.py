"""DuckDB SQL for the expected results of ``plans.loading``."""

from mainstreet.schema import PRIMARY_KEYS, TABLES

# Shared CTEs: ``lines`` validates every line, ``latest`` selects the latest valid line for each
# business, user and review, and ``new_TABLE`` holds the incoming rows for each table.
DELIVERY_CTE = """
loaded_keys(feed, kind, is_list, keys) AS (VALUES
    ('business', 'text', false,
        ['business_id', 'name', 'city', 'state', 'postal_code', 'categories']),
    ('business', 'double', false, ['latitude', 'longitude']),
    ('business', 'rating', false, ['stars']),
    ('business', 'integer', false, ['review_count']),
    ('user', 'text', false, ['user_id', 'name', 'friends']),
    ('user', 'integer', false, ['review_count', 'useful', 'funny', 'cool', 'fans']),
    ('user', 'time', false, ['member_since']),
    ('user', 'rating', false, ['average_stars']),
    ('user', 'integer', true, ['elite']),
    ('tip', 'text', false, ['business_id', 'user_id', 'text']),
    ('tip', 'time', false, ['date']),
    ('tip', 'integer', false, ['compliment_count']),
    ('checkin', 'text', false, ['business_id']),
    ('checkin', 'time', true, ['date']),
    ('review', 'text', false, ['review_id', 'business_id', 'user_id', 'text']),
    ('review', 'rating', false, ['stars']),
    ('review', 'integer', false, ['useful', 'funny', 'cool']),
    ('review', 'time', false, ['date'])
),
objects AS (
    SELECT *, CASE WHEN json_valid(raw_line) THEN
        CASE WHEN json_type(raw_line) = 'OBJECT' THEN raw_line::JSON END END AS doc
    FROM feed_lines WHERE feed IN (SELECT feed FROM loaded_keys)
),
loaded_values AS (
    SELECT line_id, key, kind, is_list, json_type(doc, key) IN ('OBJECT', 'ARRAY') AS nested,
        unnest(CASE WHEN is_list THEN string_split(nullif(doc ->> key, ''), ',')
            ELSE [doc ->> key] END) AS text
    FROM objects JOIN (SELECT *, unnest(keys) AS key FROM loaded_keys) USING (feed)
),
unfit_values AS (
    FROM (SELECT *, trim(text, ' ') AS token FROM loaded_values WHERE text IS NOT NULL)
    WHERE nested OR NOT CASE kind
        WHEN 'text' THEN true
        WHEN 'integer' THEN regexp_full_match(token, '[0-9.eE+-]+')
            AND coalesce(try_cast(token AS INTEGER) = try_cast(token AS DOUBLE), false)
        WHEN 'time' THEN length(token) = 19
            AND try_strptime(token, '%Y-%m-%d %H:%M:%S') IS NOT NULL
        WHEN 'rating' THEN regexp_full_match(token, '[0-9.eE+-]+')
            AND try_cast(token AS DECIMAL(3, 2)) IS NOT NULL
        ELSE regexp_full_match(token, '[0-9.eE+-]+')
            AND coalesce(isfinite(try_cast(token AS DOUBLE)), false)
    END
),
unfit AS (
    SELECT line_id, string_agg(DISTINCT key, '|' ORDER BY key) AS bad_keys
    FROM unfit_values GROUP BY line_id
),
lines AS MATERIALIZED (
    SELECT *, CASE WHEN doc IS NULL THEN 'malformed'
        WHEN bad_keys IS NOT NULL THEN 'unfit_value' END AS reason
    FROM objects LEFT JOIN unfit USING (line_id)
),
good AS MATERIALIZED (SELECT * FROM lines WHERE reason IS NULL),
latest AS (
    SELECT line_id FROM (SELECT *, doc ->> (feed || '_id') AS id FROM good) WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed, id ORDER BY received_at DESC, line_id DESC) = 1
),
new_business AS (
    SELECT doc ->> 'business_id' AS business_id, doc ->> 'name' AS name, doc ->> 'city' AS city,
        doc ->> 'state' AS state, doc ->> 'postal_code' AS postal_code,
        (doc ->> 'latitude')::DOUBLE AS latitude, (doc ->> 'longitude')::DOUBLE AS longitude,
        (doc ->> 'stars')::DECIMAL(3, 2) AS stars,
        (doc ->> 'review_count')::INTEGER AS review_count, line_id
    FROM good WHERE feed = 'business'
),
new_business_category AS (
    SELECT doc ->> 'business_id' AS business_id,
        trim(unnest(string_split(nullif(doc ->> 'categories', ''), ',')), ' ') AS category, line_id
    FROM good WHERE feed = 'business'
),
new_user_table AS (
    SELECT doc ->> 'user_id' AS user_id, doc ->> 'name' AS name,
        (doc ->> 'review_count')::INTEGER AS review_count,
        (doc ->> 'member_since')::TIMESTAMP AS member_since, (doc ->> 'useful')::INTEGER AS useful,
        (doc ->> 'funny')::INTEGER AS funny, (doc ->> 'cool')::INTEGER AS cool,
        (doc ->> 'fans')::INTEGER AS fans,
        (doc ->> 'average_stars')::DECIMAL(3, 2) AS average_stars, line_id
    FROM good WHERE feed = 'user'
),
new_user_elite AS (
    SELECT doc ->> 'user_id' AS user_id,
        unnest(string_split(nullif(doc ->> 'elite', ''), ','))::INTEGER AS elite, line_id
    FROM good WHERE feed = 'user'
),
new_user_friend AS (
    SELECT doc ->> 'user_id' AS user_id,
        trim(unnest(string_split(nullif(doc ->> 'friends', ''), ',')), ' ') AS friend, line_id
    FROM good WHERE feed = 'user'
),
new_tip AS (
    SELECT doc ->> 'business_id' AS business_id, doc ->> 'user_id' AS user_id,
        doc ->> 'text' AS tip_text, try_cast(doc ->> 'date' AS TIMESTAMP) AS tip_date,
        (doc ->> 'compliment_count')::INTEGER AS compliment_count, line_id
    FROM good WHERE feed = 'tip'
),
new_checkin AS (
    SELECT doc ->> 'business_id' AS business_id,
        unnest(string_split(nullif(doc ->> 'date', ''), ','))::TIMESTAMP AS checkin_date, line_id
    FROM good WHERE feed = 'checkin'
),
new_review AS (
    SELECT doc ->> 'review_id' AS review_id, doc ->> 'business_id' AS business_id,
        doc ->> 'user_id' AS user_id, (doc ->> 'stars')::DECIMAL(3, 2) AS stars,
        (doc ->> 'useful')::INTEGER AS useful, (doc ->> 'funny')::INTEGER AS funny,
        (doc ->> 'cool')::INTEGER AS cool, doc ->> 'text' AS review_text,
        try_cast(doc ->> 'date' AS TIMESTAMP) AS review_date, line_id
    FROM good WHERE feed = 'review'
)"""

# The source line ID and target table of every incoming row.
NEW_ROWS = " UNION ALL ".join(
    f"SELECT line_id, '{t}' AS target FROM new_{t}" for t in TABLES
)


def _loaded_rows_sql(table: str) -> str:
    return f"SELECT * EXCLUDE (line_id) FROM new_{table}"


LOAD_BUSINESS = f"WITH {DELIVERY_CTE} {_loaded_rows_sql('business')}"
LOAD_BUSINESS_CATEGORY = f"WITH {DELIVERY_CTE} {_loaded_rows_sql('business_category')}"
LOAD_USER = f"WITH {DELIVERY_CTE} {_loaded_rows_sql('user_table')}"
LOAD_USER_ELITE = f"WITH {DELIVERY_CTE} {_loaded_rows_sql('user_elite')}"
LOAD_USER_FRIEND = f"WITH {DELIVERY_CTE} {_loaded_rows_sql('user_friend')}"
LOAD_TIP = f"WITH {DELIVERY_CTE} {_loaded_rows_sql('tip')}"
LOAD_CHECKIN = f"WITH {DELIVERY_CTE} {_loaded_rows_sql('checkin')}"
LOAD_REVIEW = f"WITH {DELIVERY_CTE} {_loaded_rows_sql('review')}"

QUARANTINE_BAD_LINES = f"""
WITH {DELIVERY_CTE}
SELECT line_id, feed, file_name, reason, bad_keys FROM lines WHERE reason IS NOT NULL
"""

# SQL expression for the JSON type of the ``value`` column.
JSON_TYPE = """CASE json_type(value)
    WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
    WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END"""

FEED_KEY_PROFILE = f"""
WITH {DELIVERY_CTE},
keyed AS (SELECT feed, doc, unnest(json_keys(doc)) AS json_key FROM objects)
SELECT feed, json_key, {JSON_TYPE} AS json_type, count(*) AS line_count
FROM (SELECT feed, json_key, json_extract(doc, json_key) AS value FROM keyed)
GROUP BY ALL
"""

_TABLE_COUNTS = " UNION ALL ".join(
    f"SELECT 'table', '{t}', count(*) FROM new_{t}" for t in TABLES
)
_BAD_KEY_COUNTS = " UNION ALL ".join(
    f"""SELECT 'bad_keys', '{table}', count(*) FROM (
        SELECT 1 FROM new_{table} GROUP BY {", ".join(key_columns)}
        HAVING count(*) > 1 OR {key_columns[0]} IS NULL OR {key_columns[-1]} IS NULL)"""
    for table, key_columns in PRIMARY_KEYS.items()
)

LOAD_AND_PUBLISH = f"""
WITH {DELIVERY_CTE}
SELECT 'rejected' AS stage, feed AS name, count(reason) AS row_count
FROM (SELECT DISTINCT feed FROM loaded_keys) LEFT JOIN lines USING (feed) GROUP BY feed
UNION ALL {_TABLE_COUNTS}
UNION ALL {_BAD_KEY_COUNTS}
UNION ALL SELECT 'orphans', 'checkin', count(business_id)
    FROM new_checkin ANTI JOIN new_business USING (business_id)
UNION ALL SELECT 'collection', 'Business', count(*) FROM new_business
UNION ALL SELECT 'collection', 'Users', count(*) FROM new_user_table
UNION ALL SELECT 'collection', 'Review', count(*) FROM new_review
UNION ALL SELECT 'collection', 'Checkin', count(*) FROM new_checkin
UNION ALL SELECT 'collection', 'Tip', count(*) FROM new_tip
"""

LOAD_FILES_STRICT = f"""
WITH {DELIVERY_CTE},
offered AS (SELECT line_id, count(*) AS n FROM ({NEW_ROWS}) GROUP BY line_id)
SELECT feed, file_name, count(*) AS line_count, count(reason) AS bad_line_count,
    min(line_id) FILTER (WHERE reason IS NOT NULL) AS first_bad_line_id,
    if(count(reason) = 0, 'loaded', 'refused') AS status,
    if(count(reason) = 0, coalesce(sum(n), 0), 0)::BIGINT AS rows_loaded
FROM lines LEFT JOIN offered USING (line_id)
GROUP BY feed, file_name
"""

RESUME_INTERRUPTED_LOAD = f"WITH {DELIVERY_CTE} " + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM new_{table}) AS row_count,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM ({_loaded_rows_sql(table)}))) AS distinct_row_count"""
    for table in TABLES
)

FEED_TO_CATEGORY_RATING = f"""
WITH {DELIVERY_CTE}
SELECT category, state, avg(stars) AS avg_stars
FROM new_business JOIN latest USING (line_id) JOIN new_business_category USING (line_id)
WHERE review_count > 500
GROUP BY category, state
ORDER BY avg_stars DESC NULLS FIRST
"""

CAP_CHECKINS_TO_LINE_COUNT = f"""
WITH {DELIVERY_CTE}
SELECT business_id, checkin_date FROM new_checkin
QUALIFY row_number() OVER (ORDER BY checkin_date, business_id NULLS LAST)
    <= (SELECT count(*) FROM good WHERE feed = 'checkin')
"""
